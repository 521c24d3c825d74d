"""Sketches for approximate distinct counts in bounded memory."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 buckets give a standard error of 0.8%. A HyperLogLog sketch then takes at most 16 KB, and only a few
# bytes per value at low cardinality.
SKETCH_LG_SLOTS = 14


def sketch_key(column: str) -> Column:
    """Hash a string column for use as sketch input. Sketches would otherwise skip empty strings, which must count."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))


def hll_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of the column's non-null values."""
    return F.hll_sketch_agg(sketch_key(column), SKETCH_LG_SLOTS)


def theta_sketch(column: str) -> Column:
    """Build a Theta sketch (at most 256 KB) of the column's non-null values.

    The sketch supports intersection and is unaffected by input order or duplicates.
    """
    return F.theta_sketch_agg(sketch_key(column), SKETCH_LG_SLOTS)
