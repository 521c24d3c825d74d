"""Tests for k-d tree sharding: shard sizes, slot assignment and shard boundaries."""

import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickweir.llm import sharding
from clickweir.llm.queries import document_shards
from clickweir.llm.sharding import assign_shards, write_shards
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents


def group_by_shard(assignments_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in assignments_df.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def test_partitions_grid_into_square_shards(spark):
    grid_df = make_documents(spark, [(n, f"{n:04d}") for n in range(1024)])
    grid_df = grid_df.withColumns(
        {"x": F.expr("doc_id % 32"), "y": F.expr("doc_id div 32 * 1000.0")}
    )
    shards = group_by_shard(assign_shards(grid_df, ["x", "y"], target_bytes=64 * 20))
    assert sorted(shards) == list(range(16))
    for rows in shards.values():
        assert (
            len(rows) == 64
            and len({(row.doc_id % 32 // 8, row.doc_id // 256) for row in rows}) == 1
        )


def test_splits_hot_keys_and_colocates_small_groups(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RUN_ROWS", 50)
    rng = random.Random(0)
    texts = [f"{n} " + "x" * rng.randrange(200) for n in range(1000)] * 2 + [
        "hot" * 30
    ] * 1000
    source = F.expr("string(if(doc_id % 3 = 0, doc_id % 7, null))")
    docs_df = make_documents(spark, enumerate(texts)).withColumn("source", source)
    assignments_df = assign_shards(docs_df, ["source"], 7)
    shards = group_by_shard(assignments_df)
    sizes = [sum(row.size for row in rows) for rows in shards.values()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) < 0.015 * max(sizes)
    shard_by_doc_id = {
        row.doc_id: shard for shard, rows in shards.items() for row in rows
    }
    assert all(
        shard_by_doc_id[n] == shard_by_doc_id[n + 1000]
        for n in range(1000)
        if len(texts[n]) < 90
    )
    assert_same_rows(
        assignments_df, assign_shards(docs_df.repartition(5), ["source"], 7)
    )


def test_assigns_one_slot_per_edge_case_row(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, "no id")]
    weight = F.expr(
        "get(array(double('nan'), double('inf'), 1e308D, -1e308D), int(doc_id))"
    )
    assignments_df = assign_shards(
        make_documents(spark, rows).withColumn("weight", weight), ["weight", "size"], 20
    )
    assert group_by_shard(assignments_df).keys() <= set(range(20))
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded_rows
    ]
    assert_same_rows(assignments_df.select("doc_id", "size", "text_crc32"), expected)
    with pytest.raises(ValueError):
        assign_shards(assignments_df, ["size"])


def test_writes_one_file_per_shard_in_slot_order(spark, tmp_path):
    rows = [(n, "x" * 300 + str(n)) for n in range(200)] + [
        *enumerate(EDGE_CASE_TEXTS[:-1], 200),
        (None, "no id"),
    ] * 2
    docs_df = make_documents(spark, rows)
    assignments_df = assign_shards(docs_df, ["doc_id"], 2)
    summary_df = write_shards(docs_df, assignments_df, f"{tmp_path}/shards")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").drop("shard"), docs_df.drop("shard")
    )
    shards = group_by_shard(assignments_df)
    assert_same_rows(
        summary_df,
        [
            (shard, len(shard_rows), sum(row.size for row in shard_rows))
            for shard, shard_rows in shards.items()
        ],
    )
    for shard, shard_rows in shards.items():
        [file] = tmp_path.glob(f"shards/shard={shard}/*.parquet")
        ordered_ids = [
            row.doc_id for row in sorted(shard_rows, key=lambda row: row.slot)
        ]
        assert pq.ParquetFile(file).read()["doc_id"].to_pylist() == sorted(
            ordered_ids, key=ordered_ids.index
        )
    assert write_shards(
        docs_df.limit(0), assignments_df.limit(0), f"{tmp_path}/none"
    ).isEmpty()


def test_document_shards_query_balances_shard_sizes(spark, large_shop_data):
    shards = group_by_shard(document_shards(spark, large_shop_data))
    sizes = [sum(row.size for row in shards[shard]) for shard in range(40)]
    assert max(sizes) - min(sizes) <= max(
        row.size for rows in shards.values() for row in rows
    )
