"""Tests for versioned output tables and the shared folder for intermediate results."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from clickweir.session import session_defaults, clone_session
from clickweir.sinks.versioned import VersionedTable
from clickweir.storage import (
    CHECKPOINT_DIR_SETTING,
    create_scratch_folder,
    get_shared_folder,
)
from tests.compare import assert_same_rows
from tests.samples import make_dataframe

SCHEMA = StructType().add("page", "string").add("views", "long")


def make_page_views_df(spark, views_by_page: dict):
    return make_dataframe(
        spark,
        ({"page": page, "views": count} for page, count in views_by_page.items()),
        SCHEMA,
    )


def make_versioned_table(spark, folder: Path, **options) -> VersionedTable:
    return VersionedTable(spark, str(folder), ["page"], SCHEMA, **options)


def test_upserts_keep_latest_value_per_key_across_compactions(spark, tmp_path):
    rng = random.Random(0)
    expected = {}
    table = make_versioned_table(spark, tmp_path, fold_every=2, keep_seconds=0)
    assert table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        VersionedTable.open(spark, str(tmp_path))
    for batch_id in range(11):
        updates = dict.fromkeys(
            rng.sample([None, "", "a", "b", "c", "d", "e"], rng.randrange(4)), batch_id
        )
        snapshot_df = table.read()
        snapshot_rows = list(expected.items())
        table.upsert(make_page_views_df(spark, updates), batch_id)
        expected |= updates
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(snapshot_df, snapshot_rows)
    assert len(list(tmp_path.iterdir())) == 3


def test_upsert_ignores_replayed_batch(spark, tmp_path):
    make_versioned_table(spark, tmp_path).upsert(
        make_page_views_df(spark, {"a": 1, "b": 1}), 0
    )
    make_versioned_table(spark, tmp_path).upsert(make_page_views_df(spark, {"b": 2}), 1)
    make_versioned_table(spark, tmp_path).upsert(
        make_page_views_df(spark, {"b": 99}), 1
    )
    assert_same_rows(
        VersionedTable.open(spark, str(tmp_path)).read(), [("a", 1), ("b", 2)]
    )
    with pytest.raises(ValueError, match="don't belong together"):
        make_versioned_table(spark, tmp_path).upsert(make_page_views_df(spark, {}), 0)


def test_uncommitted_batch_is_ignored_on_read_and_rewritten_on_retry(spark, tmp_path):
    table = make_versioned_table(spark, tmp_path)
    table.replace(make_page_views_df(spark, {"a": 1}), 0)
    table.replace(make_page_views_df(spark, {"half": 1}), 1)
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert_same_rows(table.read(), [("a", 1)])
    make_versioned_table(spark, tmp_path).replace(
        make_page_views_df(spark, {"b": 2}), 1
    )
    assert_same_rows(table.read(), [("b", 2)])


def test_writer_deletes_only_its_own_versions(spark, tmp_path):
    make_versioned_table(spark, tmp_path).replace(
        make_page_views_df(spark, {"a": 0}), 0
    )
    table = make_versioned_table(spark, tmp_path, keep_seconds=0)
    for batch_id in range(1, 5):
        table.replace(make_page_views_df(spark, {"a": batch_id}), batch_id)
    assert sorted(int(folder.name.split("-")[-1]) for folder in tmp_path.iterdir()) == [
        0,
        3,
        4,
    ]


def test_snapshot_remains_readable_after_ten_overwrites(spark, tmp_path):
    table = make_versioned_table(spark, tmp_path)
    table.replace(make_page_views_df(spark, {"a": 0}), 0)
    snapshot_df = VersionedTable.open(spark, str(tmp_path)).read()
    for batch_id in range(1, 11):
        table.replace(make_page_views_df(spark, {"a": batch_id}), batch_id)
    assert_same_rows(snapshot_df, [("a", 0)])


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second and first.startswith(get_shared_folder(spark))


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    configured_session = SimpleNamespace(
        conf={CHECKPOINT_DIR_SETTING: "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_session_config_overrides_defaults_and_clone_is_isolated(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    codec_key = "spark.sql.parquet.compression.codec"
    with session_defaults(spark, {partitions_key: "3", codec_key: "zstd"}):
        clone = clone_session(spark, {partitions_key: "2"})
        assert [spark.conf.get(partitions_key), spark.conf.get(codec_key)] == [
            "8",
            "zstd",
        ]
    assert [
        clone.conf.get(partitions_key),
        clone.conf.get(codec_key),
        spark.conf.get(codec_key, None),
    ] == ["2", "zstd", None]
