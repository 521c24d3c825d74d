"""Skew-tolerant window functions over ordered groups.

A Spark window processes each group in a single task, and a crawler or a stuck session id can account for a third
of all clicks. `OrderedGroups` uses a plain window for non-skewed groups. Hot groups are range-partitioned into
slices that are processed in parallel, and only a few rows per slice are exchanged to combine the results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickweir.functions.columns import ColumnOrName, as_column
from clickweir.operators.skew import HotKeys, null_safe_isin, shuffle_partitions
from clickweir.storage import checkpoint_eagerly

SLICE = "_slice"


class Reach(Enum):
    """The window frame of a running aggregate, relative to the current row."""

    BEFORE = auto()
    UP_TO = auto()
    ONWARDS = auto()
    AFTER = auto()
    WHOLE = auto()


class Running(NamedTuple):
    """`F.sum`, `F.min` or `F.max` of `value` over a window frame."""

    function: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    reach: Reach = Reach.UP_TO

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        """Aggregate over an expanding frame, reversing the sort if needed, because a shrinking frame is quadratic."""
        direction = F.desc if self.reach in (Reach.ONWARDS, Reach.AFTER) else F.asc
        frame_ends = {
            Reach.BEFORE: -1,
            Reach.AFTER: -1,
            Reach.WHOLE: Window.unboundedFollowing,
        }
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        frame = window.rowsBetween(
            Window.unboundedPreceding, frame_ends.get(self.reach, Window.currentRow)
        )
        return self.function(self.value).over(frame)


class Shift(NamedTuple):
    """A lead (positive `offset`) or lag (negative `offset`) of a column; null beyond the group's boundaries."""

    column: ColumnOrName
    offset: int

    def over(self, window: WindowSpec) -> Column:
        return (F.lead if self.offset > 0 else F.lag)(
            self.column, abs(self.offset)
        ).over(window)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, ascending with nulls first."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame | None = None
    sliced: DataFrame | None = None
    slices: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot_keys: Sequence,
    ) -> Self:
        """Range-partition only the groups whose first key is in `hot_keys`, as returned by `find_hot_keys`.

        Its size estimate also scales the task count with the row count. By default, Spark never exceeds the
        session's shuffle partitions and coalesces them by compressed size, while a sort needs many times that size.
        """
        required_tasks = hot_keys.tasks if isinstance(hot_keys, HotKeys) else 1
        num_partitions = max(required_tasks, shuffle_partitions(df.sparkSession))
        is_hot = null_safe_isin(keys[0], hot_keys)
        non_skewed_df = df.where(~is_hot) if hot_keys else df
        if required_tasks > 1:
            non_skewed_df = non_skewed_df.repartition(num_partitions, *keys)
        # Duplicate clicks compress so well that Spark's size-based coalescing would leave far too few slices.
        groups = (
            cls.all_hot(df.where(is_hot), keys, order_by, num_partitions)
            if hot_keys
            else cls(keys, order_by)
        )
        return replace(groups, ordinary=non_skewed_df)

    @classmethod
    def all_hot(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        num_slices: int | None = None,
    ) -> Self:
        """Range-partition every group into slices. Empty `keys` treats all rows as one group.

        By default, the slice count depends on the size of `df`. Slices are equally sized regardless of the data
        distribution. Tied rows are split by their source partition id.
        """
        tagged = df.withColumn("_origin", F.spark_partition_id())
        range_cols = [*keys, *order_by, "_origin"]
        partitioned = (
            tagged.repartitionByRange(num_slices, *range_cols)
            if num_slices
            else tagged.repartitionByRange(*range_cols)
        )
        # Checkpoint so that slice assignments stay the same across downstream uses and retries.
        sliced = checkpoint_eagerly(
            partitioned.drop("_origin").withColumn(SLICE, F.spark_partition_id())
        )
        return cls(keys, order_by, sliced=sliced, slices=sliced.rdd.getNumPartitions())

    def to_frame(self) -> DataFrame:
        parts = [
            part.drop(SLICE)
            for part in (self.ordinary, self.sliced)
            if part is not None
        ]
        return reduce(DataFrame.unionByName, parts)

    def where(self, condition: Column) -> Self:
        return self._map(lambda df: df.where(condition), lambda df: df.where(condition))

    def then_by(self, column: str) -> Self:
        """Append a running aggregate column, such as a row number, to the sort order as a tiebreaker."""
        return replace(self, order=[*self.order, column])

    def running(self, **figures: Running) -> Self:
        """Add one column per running aggregate."""
        return self._map(
            lambda df: df.withColumns(
                {name: agg.over(self.keys, self.order) for name, agg in figures.items()}
            ),
            lambda df: self._running_across_slices(df, figures),
        )

    def shifted(self, **shifts: Shift) -> DataFrame:
        """Return the rows with one lead or lag column added per shift."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return self._map(
            lambda df: df.withColumns(
                {name: shift.over(window) for name, shift in shifts.items()}
            ),
            lambda df: self._shifted_across_slices(df, shifts),
        ).to_frame()

    def listed(self, column: str, name: str, **aggregates: Running) -> DataFrame:
        """Return one row per group, with `aggregates` and a sort column's non-null values in the array `name`.

        The array is a single value, so use this only when the result needs a whole group in one row.
        """
        entry = F.when(F.col(column).isNotNull(), F.struct(*self.order))
        partial_aggs = [F.sort_array(F.collect_list(entry))[column].alias(name)]
        partial_aggs += [
            agg.function(agg.value).alias(alias) for alias, agg in aggregates.items()
        ]
        merge_aggs = [
            F.flatten(F.sort_array(F.collect_list(F.struct(SLICE, name)))[name]).alias(
                name
            )
        ]
        merge_aggs += [
            agg.function(alias).alias(alias) for alias, agg in aggregates.items()
        ]
        return self._map(
            lambda df: df.groupBy(*self.keys).agg(*partial_aggs),
            lambda df: df.groupBy(*self.keys, SLICE)
            .agg(*partial_aggs)
            .groupBy(*self.keys)
            .agg(*merge_aggs),
        ).to_frame()

    def _map(
        self,
        ordinary_fn: Callable[[DataFrame], DataFrame],
        sliced_fn: Callable[[DataFrame], DataFrame],
    ) -> Self:
        return replace(
            self,
            ordinary=None if self.ordinary is None else ordinary_fn(self.ordinary),
            sliced=None if self.sliced is None else sliced_fn(self.sliced),
        )

    def _one_slice_per_task(self, df: DataFrame) -> DataFrame:
        """Repartition by slice id, since a window's hash partitioning could put several slices in one task."""
        return df.repartitionById(max(self.slices, 1), SLICE)

    def _running_across_slices(
        self, df: DataFrame, figures: Mapping[str, Running]
    ) -> DataFrame:
        """Compute running aggregates, padding each slice with two rows that summarize the earlier and later slices."""
        slice_keys = [SLICE, *self.keys]
        values = df.withColumns(
            {name: as_column(agg.value) for name, agg in figures.items()}
            | {"_side": F.lit(0)}
        )
        if self.slices > 1:
            values = values.unionByName(
                self._stand_ins(values, figures), allowMissingColumns=True
            )
        results = {
            name: agg._replace(value=name).over(slice_keys, ["_side", *self.order])
            for name, agg in figures.items()
        }
        return (
            self._one_slice_per_task(values)
            .withColumns(results)
            .where("_side = 0")
            .drop("_side")
        )

    def _stand_ins(
        self, values: DataFrame, figures: Mapping[str, Running]
    ) -> DataFrame:
        def summarize(side: int, frame: Reach) -> Column:
            aggs = [Running(agg.function, name, frame) for name, agg in figures.items()]
            return F.struct(
                F.lit(side).alias("_side"),
                *(agg.over(self.keys, [SLICE]).alias(agg.value) for agg in aggs)
            )

        slice_totals = values.groupBy(SLICE, *self.keys).agg(
            *(agg.function(name).alias(name) for name, agg in figures.items())
        )
        summaries = slice_totals.withColumn(
            "_sides", F.array(summarize(-1, Reach.BEFORE), summarize(1, Reach.AFTER))
        )
        return summaries.select(SLICE, *self.keys, F.inline("_sides"))

    def _shifted_across_slices(
        self, df: DataFrame, shifts: Mapping[str, Shift]
    ) -> DataFrame:
        """Compute leads and lags within each slice, then resolve cross-slice values using only the boundary rows."""
        slice_window = Window.partitionBy(SLICE, *self.keys).orderBy(*self.order)
        group_window = Window.partitionBy(*self.keys).orderBy(SLICE, "_position")
        max_offset = max(abs(shift.offset) for shift in shifts.values())
        is_boundary = (F.row_number().over(slice_window) <= max_offset) | F.lead(
            F.lit(1), max_offset
        ).over(slice_window).isNull()
        # Wrap values in a struct to distinguish a missing row from a row whose value is null.
        wrapped = {
            name: Shift(F.struct(as_column(s.column).alias("value")), s.offset)
            for name, s in shifts.items()
        }

        shifted_df = self._one_slice_per_task(df).withColumns(
            {name: shift.over(slice_window) for name, shift in wrapped.items()}
            | {"_position": F.row_number().over(slice_window), "_at_end": is_boundary}
        )
        boundary_df = shifted_df.where("_at_end").withColumns(
            {
                name: F.coalesce(name, s.over(group_window))
                for name, s in wrapped.items()
            }
        )
        combined_df = (
            shifted_df.where(~F.col("_at_end"))
            .unionByName(boundary_df)
            .drop("_position", "_at_end")
        )
        return combined_df.withColumns({name: F.col(name)["value"] for name in shifts})
