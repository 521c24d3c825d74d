"""Tests for the built-in queries against reference SQL and on empty tables, and for the pipeline on synthetic data."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clickweir.llm import queries
from clickweir.llm.chat_audit import conversation_digests
from clickweir.llm.chat_layouts import normalize_turns
from clickweir.llm.chat_template import format_conversations
from clickweir.llm.tasks import materialize
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    make_unique_words,
    split_words,
)


@pytest.fixture(scope="module")
def empty_corpus(spark, shop_data, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "benchmark", "pages"):
        queries.table(spark, shop_data, name).limit(0).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
        (queries.quality_verdicts, queries.QUALITY_MEASURES_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
    ],
    ids=["archived_pages", "quality_verdicts", "near_duplicates"],
)
def test_results_match_reference_sql(spark, shop_data, query, statement):
    sql_columns = run_sql(shop_data, statement)[0]
    assert_matches_sql(
        query(spark, shop_data).select(*sql_columns), shop_data, statement
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.archived_pages,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.document_shards,
        queries.exact_repeats,
        queries.near_duplicates,
        queries.benchmark_leaks,
        queries.token_round_trip,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_near_duplicates_include_link_counts(spark, tmp_path):
    """Only adjacent documents in the chain are linked. A copy with a new ID adds a link; a duplicate row doesn't."""
    chain = [
        (n, make_unique_words("chain", 120)[10 * n : 10 * n + 100]) for n in range(3)
    ]
    rows = [
        *chain,
        chain[0],
        (3, chain[2][1]),
        (1, make_unique_words("alone", 30)),
        (None, None),
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    linked_rows = [
        (0, 96, 0, 1),
        (0, 96, 0, 1),
        (1, 96, 0, 3),
        (2, 96, 0, 2),
        (3, 96, 0, 2),
    ]
    assert_same_rows(
        queries.near_duplicates(spark, str(tmp_path)),
        [*linked_rows, (1, 26, 1, 0), (None, 0, None, 0)],
    )


def test_empty_chat_input_returns_no_conversations(spark):
    turns_df = normalize_turns(spark.createDataFrame([], "conv_id long, record string"))
    assert conversation_digests(format_conversations(turns_df)).collect() == []


def test_each_pipeline_stage_removes_only_its_target_content(spark, tmp_path):
    """The toxic documents are synthetic test data."""
    rng = random.Random(0)
    passage = make_unique_words("passage", 60)
    benchmark_item = make_unique_words("item", 20)
    clean = [(n, " ".join(make_unique_words(n, 120))) for n in range(100)] + list(
        enumerate(EDGE_CASE_TEXTS, 100)
    )
    clean += [
        (None, " ".join(make_unique_words("no id", 30))),
        (110, " ".join(make_unique_words("first", 80) + passage)),
    ]
    toxic = [
        (
            n,
            make_unique_words(n, 100)
            + rng.sample(["idiot", "loser", "scum", "clown"], 3),
        )
        for n in range(200, 220)
    ]
    duplicates = [
        clean[0],
        (300, make_unique_words(1, 120)),
        (301, replace_words(make_unique_words(2, 120), 0, 60)),
    ]
    overlapping = [
        (400, make_unique_words("second", 70) + passage),
        (500, make_unique_words("leak", 90) + benchmark_item),
    ]
    labels = [(n, int(n >= 200)) for n in [*range(50), *range(200, 210)]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    make_documents(spark, [(0, benchmark_item)]).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    docs_df = input_df = make_documents(spark, clean + toxic + duplicates + overlapping)
    expected_by_stage = [
        clean + duplicates + overlapping,
        clean + overlapping,
        clean + overlapping,
        clean + overlapping[:1],
    ]
    for (_, stage), rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(docs_df.select("doc_id"), [(doc_id,) for doc_id, _ in rows])

    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    assert all(
        row.is_lossless and row.n_tokens == len(row.token_ids) for row in encoded
    )
    texts = {row.doc_id: reference_tokenizer.decode(row.token_ids) for row in encoded}
    assert split_words(texts.pop(400)) == make_unique_words("second", 70)
    assert texts == {doc_id: text or "" for doc_id, text in clean}
