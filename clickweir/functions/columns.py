"""Small helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def all_not_null(names: Iterable[str]) -> Column:
    """Return true where all named columns are non-null. Unlike `dropna`, this is pushed down to a Parquet scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in names), F.lit(True))


def evaluated_once(expression: Column) -> Column:
    """Wrap a `select` or `withColumn` expression so it is evaluated once per row, regardless of downstream use.

    The optimizer inlines a projected expression into every filter on it, which would parse each row
    several times. A generator acts as an optimization barrier, and this one yields exactly one row.
    """
    return F.explode(F.array(expression))
