"""Skew-resistant window operations over ordered groups of rows.

A window partitioned by policy puts a master policy's entire history in a single task. This module
range-partitions large groups into slices that are processed in parallel with exact results:

* The first row of each slice is copied to the previous slice, so ``lead`` works across boundaries.
* Running totals are offset by the sum of the preceding slices, which is one value per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from duebook.operators.skew import bounded_slice_sample
from duebook.sources.sizes import is_small

_POSITION = "_position"
_CUTS_PASSED = "_cuts_passed"
_SLICE = "_slice"
_LENT = "_lent"
_CONTINUES = "_continues"
_CARRY = "_carry"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key, treating null as a regular key value.

    Spark also applies the ``row_number`` filter before the shuffle, so each task shuffles at most
    one row per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered groups of rows. Create with ``of``, add window columns, then call ``rows``."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Group by ``keys``, or treat all rows as one group if ``keys`` is empty.

        The ``order`` columns sort ascending and must uniquely identify each row within its group.
        """
        if keys and is_small(df):
            return cls(df, keys, order, sliced=False)
        boundaries, boundary_count = _find_slice_boundaries(df, keys, order)
        if keys and not boundary_count:
            return cls(df, keys, order, sliced=False)
        return cls(
            _assign_slices(df, keys, order, boundaries, boundary_count),
            keys,
            order,
            sliced=True,
        )

    def rows(self) -> DataFrame:
        """Return the original rows with the columns added so far."""
        if not self.sliced:
            return self.frame
        return self.frame.where(F.col(_LENT) == 0).drop(_SLICE, _LENT, _CONTINUES)

    def with_next(self, *columns: str) -> "OrderedGroups":
        """Add ``has_next`` and, for each column, the next row's value as ``next_<column>``."""
        window = self._window()
        lead_columns = {f"next_{name}": F.lead(name).over(window) for name in columns}
        has_next = F.lead(F.lit(True), default=False).over(window)
        return replace(
            self, frame=self.frame.withColumns({**lead_columns, "has_next": has_next})
        )

    def with_running_totals(self, **measures: Column) -> "OrderedGroups":
        """Add a per-group running total of each non-null measure, including the current row."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self.frame.withColumns(
            {
                name: F.sum(measure).over(running_window)
                for name, measure in measures.items()
            }
        )
        if not self.sliced:
            return replace(self, frame=df)

        offsets = F.col(_CARRY)
        join_condition = F.col(_SLICE) == offsets[_SLICE]
        for key in self.keys:
            join_condition &= F.col(key).eqNullSafe(offsets[key])
        df = df.join(
            F.broadcast(self._carries(measures)), join_condition, "left"
        ).withColumns(
            {
                name: F.col(name) + F.coalesce(offsets[name], F.lit(0))
                for name in measures
            }
        )
        return replace(self, frame=df.drop(_CARRY))

    def with_runs(self, *columns: str) -> "OrderedGroups":
        """Number the runs of consecutive rows with equal ``columns``, using null-safe equality.

        Adds ``run``, starting at 1 in each group, and ``ends_run``, true on a run's last row.
        """
        ends_run = ~F.col("has_next")
        for name in columns:
            ends_run |= ~F.col(name).eqNullSafe(F.col(f"next_{name}"))
        lead_df = self.with_next(*columns).frame
        flagged_groups = replace(self, frame=lead_df.withColumn("ends_run", ends_run))
        end_flag = F.col("ends_run").cast("long")
        counted_df = flagged_groups.with_running_totals(run=end_flag).frame
        return replace(
            self, frame=counted_df.withColumn("run", F.col("run") - end_flag + 1)
        )

    def _window(self) -> WindowSpec:
        # Partitioning by _CONTINUES keeps the same groups but allows filter pushdown in `_carries`.
        slice_columns = (_SLICE, _CONTINUES) if self.sliced else ()
        return Window.partitionBy(*self.keys, *slice_columns).orderBy(*self.order)

    def _carries(self, measures: dict[str, Column]) -> DataFrame:
        """Return each slice's offsets (its group's preceding totals), one row per boundary."""
        slice_totals = (
            self.frame.where(F.col(_CONTINUES) & (F.col(_LENT) == 0))
            .groupBy(*self.keys, _SLICE)
            .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        )
        running_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        offsets = (F.sum(name).over(running_window).alias(name) for name in measures)
        next_slice = (F.col(_SLICE) + 1).alias(_SLICE)
        return slice_totals.select(
            F.struct(*self.keys, next_slice, *offsets).alias(_CARRY)
        )


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[Column, int]:
    """Return a sorted array of the sort keys at which groups are split, and its length.

    Boundaries are collected eagerly so that every downstream use and task retry sees the same ones.
    """
    sample, samples_per_slice = bounded_slice_sample(df.select(*keys, *order))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    boundaries = (
        sample.withColumn(_SLICE, F.floor((row_number - 1) / samples_per_slice))
        .where(F.col(_SLICE) > 0)
        .groupBy(*keys, _SLICE)
        .agg(F.min(F.struct(*keys, *order)).alias(_POSITION))
        .agg(F.sort_array(F.collect_list(_POSITION)).alias("cuts"))
        .toArrow()
    )
    return df.sparkSession.createDataFrame(boundaries).scalar(), len(
        boundaries["cuts"][0]
    )


def _assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: Column,
    boundary_count: int,
) -> DataFrame:
    """Assign rows to slices by binary search and copy each boundary row to the previous slice."""
    sort_key = F.col(_POSITION)
    slice_index = F.col(_CUTS_PASSED)
    indexed_df = df.withColumns(
        {_POSITION: F.struct(*keys, *order), _CUTS_PASSED: F.lit(0)}
    )
    for bit in reversed(range(boundary_count.bit_length())):
        candidate = slice_index + 2**bit
        at_or_after = F.get(boundaries, candidate - 1) <= sort_key
        indexed_df = indexed_df.withColumn(
            _CUTS_PASSED, F.when(at_or_after, candidate).otherwise(slice_index)
        )

    is_boundary = F.get(boundaries, slice_index - 1) == sort_key
    slices = F.when(is_boundary, F.array(slice_index, slice_index - 1)).otherwise(
        F.array(slice_index)
    )
    sliced_df = indexed_df.select(
        *df.columns, F.posexplode(slices).alias(_LENT, _SLICE)
    )

    next_boundary = F.get(boundaries, F.col(_SLICE))
    has_next_slice = next_boundary.isNotNull()
    for key in keys:
        has_next_slice &= F.col(key).eqNullSafe(next_boundary[key])
    return sliced_df.withColumn(_CONTINUES, has_next_slice)
