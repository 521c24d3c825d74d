"""Hot key detection and data skew mitigation."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.storage import stored

# A key with fewer rows than this is cheap for one task, regardless of its share of the data.
MIN_HOT_ROWS = 5_000
PROBE_FRACTION = 0.01
# Even with few shuffle partitions, a key with more than an eighth of the rows counts as hot.
MIN_SHARES = 8
COUNTING_BLOCK = 10_000
# A task holds one uncompressed copy of its rows per sort order, which takes a few hundred MB at this size.
SORT_ROWS = 400_000


class HotKeys(list):
    """Hot key values, plus the number of `tasks` needed to sort all rows at `SORT_ROWS` rows per task."""

    def __init__(self, values: Iterable, num_tasks: int):
        super().__init__(values)
        self.tasks = num_tasks


def shuffle_partitions(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    return int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism


def find_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Find the values of `key` with more rows than an evenly sized shuffle partition or a single sort task.

    The result size is bounded by the number of partitions or sort tasks. Row counts are estimated from a
    1% sample of the key column. The estimate affects only partitioning, never query results.
    """
    num_partitions = max(shuffle_partitions(rows.sparkSession), MIN_SHARES)
    key_counts = (
        rows.select(key)
        .sample(PROBE_FRACTION, seed=0)
        .rollup(key)
        .agg(F.grouping(key).alias("is_total"), F.count("*").alias("size"))
        .where(F.col("size") >= MIN_HOT_ROWS * PROBE_FRACTION)
        .orderBy(F.desc("is_total"), F.desc("size"))
    )
    top_counts = key_counts.limit(num_partitions + 1).collect()
    sample_size = top_counts[0]["size"] if top_counts else 0
    num_tasks = math.ceil(sample_size / PROBE_FRACTION / SORT_ROWS)
    if num_tasks > num_partitions:
        num_partitions, top_counts = (
            num_tasks,
            key_counts.limit(num_tasks + 1).collect(),
        )
    return HotKeys(
        (
            row[key]
            for row in top_counts[1:]
            if row["size"] * num_partitions > sample_size
        ),
        num_tasks,
    )


def null_safe_isin(key: str, values: Sequence) -> Column:
    """Like `isin`, but null matches null and the result is never null."""
    is_in_values = F.col(key).isin([value for value in values if value is not None])
    return F.when(F.col(key).isNull(), None in values).otherwise(is_in_values)


def salted_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join on `key`, salting hot keys in `rows` and replicating their `lookup` rows for each salt.

    The salt is a hash of the whole row, so only distinct rows are spread across tasks.
    """
    num_salts = F.when(
        null_safe_isin(key, find_hot_keys(rows, key)),
        shuffle_partitions(rows.sparkSession),
    ).otherwise(1)
    salted_df = rows.withColumn("_lane", F.pmod(F.hash(*rows.columns), num_salts))
    replicated_df = lookup.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(stored(replicated_df), [key, "_lane"]).drop("_lane")


def explode_range(rows: DataFrame, last: str, name: str) -> DataFrame:
    """Repeat each row with column `name` ranging from 1 to the value of column `last`.

    The sequence is generated in blocks spread across tasks, so a huge range is never built as a single array.
    """
    block_starts = F.sequence(F.lit(1).cast("bigint"), last, F.lit(COUNTING_BLOCK))
    blocks = rows.where(F.col(last) >= 1).withColumn(name, F.explode(block_starts))
    block_values = F.sequence(name, F.least(F.col(name) + COUNTING_BLOCK - 1, last))
    return blocks.repartition(*blocks.columns).withColumn(name, F.explode(block_values))
