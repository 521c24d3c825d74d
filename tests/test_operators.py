"""The operators for large groups, against plain Python."""

import random
import statistics
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from clickweir.operators import skew
from clickweir.operators.ordering import SLICE, OrderedGroups, Reach, Running, Shift
from clickweir.operators.ranking import (
    median_per_key,
    with_row_number,
    top_overall,
    top_per_group,
)
from clickweir.operators.skew import explode_range, find_hot_keys
from tests.compare import assert_same_rows

ROW_COUNTS_BY_KEY = {"hot": 150, None: 60, "pair": 2, "single": 1, "mid": 9}


def make_ordered_rows() -> list[tuple]:
    rng = random.Random(0)
    values = [*range(-9, 9), None, None, None]
    return [
        (key, step, rng.choice(values))
        for key, size in ROW_COUNTS_BY_KEY.items()
        for step in range(size)
    ]


def values_by_key() -> dict:
    return {
        key: [value for *_, value in rows]
        for key, rows in groupby(make_ordered_rows(), lambda row: row[0])
    }


@pytest.fixture
def rows(spark, small_keys_are_hot):
    shuffled = random.Random(1).sample(
        make_ordered_rows(), sum(ROW_COUNTS_BY_KEY.values())
    )
    return spark.createDataFrame(shuffled, "key string, step int, value int")


@pytest.fixture(params=["none hot", "some hot", "only tiny ones hot", "all hot"])
def groups(request, rows):
    if request.param == "all hot":
        return OrderedGroups.all_hot(rows, ["key"], ["step"])
    hot = {
        "none hot": [],
        "some hot": ["hot", None],
        "only tiny ones hot": ["mid", "single"],
    }[request.param]
    return OrderedGroups.of(rows, ["key"], ["step"], hot)


def test_running_figures_cover_their_reach(groups):
    functions = {F.sum: sum, F.min: min, F.max: max}
    figures = {
        f"{f.__name__}_{reach.name}": Running(f, "value", reach)
        for f in functions
        for reach in Reach
    }

    def expected(figure: Running, values: list, step: int):
        first = {Reach.ONWARDS: step, Reach.AFTER: step + 1}.get(figure.reach)
        end = {Reach.BEFORE: step, Reach.UP_TO: step + 1}.get(figure.reach)
        covered = [value for value in values[first:end] if value is not None]
        return functions[figure.function](covered) if covered else None

    values = values_by_key()
    assert_same_rows(
        groups.running(**figures).to_frame().select("key", "step", *figures),
        [
            (key, step, *(expected(f, values[key], step) for f in figures.values()))
            for key, step, _ in make_ordered_rows()
        ],
    )


def test_neighbours_are_found_across_slices(groups):
    shifts = {
        "back_3": Shift("value", -3),
        "back_1": Shift("value", -1),
        "ahead_2": Shift("value", 2),
    }
    value_at = {(key, step): value for key, step, value in make_ordered_rows()}
    assert_same_rows(
        groups.shifted(**shifts).select("key", "step", *shifts),
        [
            (
                key,
                step,
                *(value_at.get((key, step + s.offset)) for s in shifts.values()),
            )
            for key, step in value_at
        ],
    )


def test_lists_are_whole_and_in_order(groups):
    listed = groups.listed("step", "steps", size=Running(F.sum, F.lit(1)))
    assert_same_rows(
        listed,
        [(key, list(range(size)), size) for key, size in ROW_COUNTS_BY_KEY.items()],
    )


def test_copies_of_one_row_are_sliced_too(spark, small_keys_are_hot):
    copies = spark.range(8000, numPartitions=8).select(
        F.lit("hot").alias("key"), F.lit(1).alias("step")
    )
    groups = OrderedGroups.all_hot(copies, ["key"], ["step"])
    assert groups.sliced.groupBy(SLICE).count().agg(F.max("count")).first()[0] <= 2000
    places = groups.running(place=Running(F.sum, F.lit(1))).to_frame().select("place")
    assert_same_rows(places, [(place,) for place in range(1, 8001)])


def test_hot_keys_are_large_both_in_share_and_in_rows(spark):
    key = F.expr(
        "CASE id % 6 WHEN 0 THEN -1 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id END"
    ).alias("key")
    assert find_hot_keys(spark.range(300_000).select(key), "key") == [-1, None]
    assert find_hot_keys(spark.range(3_000).select(key), "key") == []
    assert find_hot_keys(spark.range(0).select(key), "key") == []


@pytest.mark.parametrize("size", [10_000, 20_000])
def test_more_rows_make_more_tasks_and_not_larger_ones(spark, monkeypatch, size):
    """One key holds a tenth of the rows, which is less than a shuffle partition's share but too much for one sort."""
    for name, value in {
        "SORT_ROWS": 500,
        "MIN_HOT_ROWS": 20,
        "PROBE_FRACTION": 1.0,
    }.items():
        monkeypatch.setattr(skew, name, value)
    rows = spark.range(size).selectExpr(
        "if(id % 10 = 0, -1, id DIV 10) AS key", "id AS step"
    )
    groups = OrderedGroups.of(rows, ["key"], ["step"], find_hot_keys(rows, "key"))
    placed = groups.running(place=Running(F.sum, F.lit(1))).to_frame()
    found = placed.select(
        "step", "place", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in found) == [
        (step, step % 10 or step // 10 + 1) for step in range(size)
    ]
    assert max(Counter(row.task for row in found).values()) <= 1000


@pytest.mark.parametrize("min_hot_rows", [1, 10**9])
def test_medians_are_exact(rows, monkeypatch, min_hot_rows):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", min_hot_rows)
    present = {
        key: [value for value in values if value is not None]
        for key, values in values_by_key().items()
    }
    expected = [
        (key, float(statistics.median(values)))
        for key, values in present.items()
        if values
    ]
    assert_same_rows(median_per_key(rows, "key", "value", "median"), expected)


def test_rows_are_numbered_in_order(rows):
    named = sorted((step, key) for key, step, _ in make_ordered_rows() if key)
    numbers = with_row_number(
        rows.dropna(subset="key"), ["step", "key"], "number"
    ).select("number", "step", "key")
    assert_same_rows(numbers, [(number, *row) for number, row in enumerate(named, 1)])


def test_top_lists(rows):
    leaders = top_per_group(rows, ["key"], [F.desc("step")], 2).select(
        "key", "rank", "step"
    )
    assert_same_rows(
        leaders,
        [
            (key, n, size - n)
            for key, size in ROW_COUNTS_BY_KEY.items()
            for n in (1, 2)
            if n <= size
        ],
    )
    assert_same_rows(
        top_overall(rows, [F.desc("step")], 2).select("rank", "step"),
        [(1, 149), (2, 148)],
    )


def test_counting_up_crosses_blocks(spark, monkeypatch):
    monkeypatch.setattr(skew, "COUNTING_BLOCK", 4)
    counted = explode_range(spark.range(10), "id", "number").collect()
    assert Counter(map(tuple, counted)) == Counter(
        (last, n) for last in range(10) for n in range(1, last + 1)
    )
