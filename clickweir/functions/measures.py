"""Business metric definitions shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweir.functions.columns import ColumnOrName, as_column


def is_conversion() -> Column:
    """Return whether a click has a positive conversion value; never null. Refunds are not conversions."""
    return F.coalesce(F.col("conversion_value") > 0, F.lit(False))


def count_conversions() -> Column:
    return F.count_if(is_conversion())


def net_revenue() -> Column:
    """Sum revenue net of refunds, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum("conversion_value"), F.lit(0.0))


def count_bounces() -> Column:
    return F.count_if("is_bounce")


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)
