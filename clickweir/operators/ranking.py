"""Top-N queries and exact order statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.columns import ColumnOrName
from clickweir.operators.ordering import OrderedGroups, Reach, Running
from clickweir.operators.skew import find_hot_keys
from clickweir.storage import checkpoint_eagerly


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `n` rows of each group, ranked from 1.

    Spark applies the limit in every task before the shuffle, so even a huge group shuffles only a few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def top_overall(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top `n` rows with a 1-based `rank`. Only those rows are sorted in a single partition."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as `output_col`, without a single-partition sort."""
    return (
        OrderedGroups.all_hot(df, [], order_by)
        .running(**{output_col: Running(F.sum, F.lit(1))})
        .to_frame()
    )


def with_cumulative_counts(histogram: OrderedGroups) -> DataFrame:
    """Add the cumulative sum of `count` as `last_position` and its sum over the whole group as `total`."""
    return histogram.running(
        last_position=Running(F.sum, "count"),
        total=Running(F.sum, "count", Reach.WHOLE),
    ).to_frame()


def covers_position(position: Column) -> Column:
    """Check whether a row from `with_cumulative_counts` holds the value at the 1-based `position`."""
    return position.between(
        F.col("last_position") - F.col("count") + 1, F.col("last_position")
    )


def median_per_key(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of `value_col` for each `key` that has non-null values.

    Spark's `median` holds all distinct values of a key in memory. This uses their cumulative counts instead.
    """
    histogram = checkpoint_eagerly(
        df.where(F.col(value_col).isNotNull()).groupBy(key, value_col).count()
    )
    cumulative = with_cumulative_counts(
        OrderedGroups.of(histogram, [key], [value_col], find_hot_keys(histogram, key))
    )
    is_middle = covers_position(F.expr("(total + 1) div 2")) | covers_position(
        F.expr("total div 2 + 1")
    )
    return (
        cumulative.where(is_middle).groupBy(key).agg(F.avg(value_col).alias(output_col))
    )
