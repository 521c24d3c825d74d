"""End-to-end tests for the corpus CLI commands. All texts, pages and chat turns are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from clickweir.llm import cli
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_documents, make_unique_words


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command, with `~` expanded to `tmp_path`, and reads an output table."""

    def run_command(command: str, output_table: str):
        cli.main(command.replace("~", str(tmp_path)).split())
        return spark.read.parquet(f"{tmp_path}/{output_table}")

    return run_command


def test_filters_can_be_chained_from_raw_text_to_tokens(spark, run, tmp_path):
    passage = make_unique_words("passage", 60)
    item = make_unique_words("item", 20)
    texts = [make_unique_words(0, 60) + passage] * 2 + [
        make_unique_words(2, 60) + passage,
        make_unique_words(3, 60) + item,
    ]
    make_documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/raw")
    make_documents(spark, [(0, item)]).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(f"{tmp_path}/items")
    make_documents(spark, [(0, None)]).withColumn("toxic", F.lit(0)).write.parquet(
        f"{tmp_path}/labels"
    )

    assert run("rate ~/raw ~/labels ~/rated", "rated").where("kept").count() == 4
    assert (
        run("cut-repeats ~/raw ~/unique", "unique").where("size(removed) > 0").count()
        == 3
    )
    assert run("drop-toxic ~/raw ~/labels ~/civil", "civil").count() == 4
    assert run("drop-duplicates ~/civil ~/distinct", "distinct").count() == 3
    assert run("drop-leaks ~/distinct ~/items ~/clean", "clean").count() == 2
    deduped_df = run("cut-passages ~/clean ~/fresh --min-words 40", "fresh")
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(0, " ".join(texts[0])), (2, " ".join(make_unique_words(2, 60)) + " ")],
    )
    assert (
        run("shard ~/fresh ~/shards --by doc_id", "shards").where("shard = 0").count()
        == 2
    )
    assert (
        run("tokenize ~/shards ~/tokens", "tokens")
        .where("size(token_ids) >= 60")
        .count()
        == 2
    )


def test_fetches_archived_pages_via_index(spark, run, tmp_path):
    pages_df = make_documents(spark, [(n, f"<p>{n}</p>") for n in range(30)])
    url = F.format_string("http://%d.example/", F.col("doc_id") % 10).alias("url")
    pages_df.select(
        F.col("doc_id").alias("page_id"), url, F.col("text").alias("html")
    ).write.parquet(f"{tmp_path}/pages")
    assert run("archive ~/pages ~/crawl", "crawl/index").count() == 30
    fetched_df = run(
        "fetch ~/fetched --index ~/crawl/index --url https://www.7.example", "fetched"
    )
    assert_same_rows(
        fetched_df.select("page_id", "payload"),
        [(n, b"<p>%d</p>" % n) for n in (7, 17, 27)],
    )


def test_quarantines_chats_with_unknown_layout(spark, run, tmp_path):
    chats_df = make_documents(
        spark, [(1, json.dumps({"role": "user", "text": "hi"})), (2, "no JSON")]
    )
    chats_df.withColumnsRenamed({"doc_id": "conv_id", "text": "record"}).write.parquet(
        f"{tmp_path}/chats"
    )
    assert collect_rows(
        run("format-chats ~/chats ~/out", "out/formatted").select("text")
    ) == [("### user: hi</turn>\n",)]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/unknown").select("conv_id", "text")
    ) == [(2, "no JSON")]
