"""Ranks, running totals and lag/lead values for groups too large for a single task.

A window function sorts each group in a single task. This module instead range-partitions the rows
into slices of roughly equal size and runs the window within each slice. Only a slice's first and
last group can span multiple slices, so a summary of at most two rows per slice is enough to carry
state across slice boundaries. Joining the summary back reuses the shuffle required by the window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.workspace import materialize

_SLICE_COLUMN = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def _cross_slice_window() -> WindowSpec:
    return Window.partitionBy(f"{_SLICE_COLUMN}.group").orderBy(
        f"{_SLICE_COLUMN}.number"
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Range-partitioned rows with a fixed order in each group. Null is a valid group key."""

    sliced: DataFrame
    borders: DataFrame
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> OrderedGroups:
        """Order ``df`` within groups. An empty ``group_by`` treats all rows as one group.

        Range boundaries are sampled, so the slices are materialized to keep them stable.
        """
        group_key = F.struct(*group_by) if group_by else F.lit(0)
        slice_key = F.struct(
            group_key.alias("group"), F.spark_partition_id().alias("number")
        )
        sliced = materialize(
            df.repartitionByRange(*group_by, *order_by).withColumn(
                _SLICE_COLUMN, slice_key
            )
        )
        boundary_keys = F.array(F.min(_SLICE_COLUMN), F.max(_SLICE_COLUMN)).alias(
            "ends"
        )
        boundaries = sliced.groupBy(f"{_SLICE_COLUMN}.number").agg(boundary_keys)
        return cls(
            sliced, boundaries.select(F.explode("ends").alias(_SLICE_COLUMN)), order_by
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by ``condition``, preserving their order."""
        return replace(self, sliced=materialize(self.sliced.where(condition)))

    def with_running_totals(self, **weights: Column) -> OrderedGroups:
        """Add each weight's sum over preceding rows and over the whole group.

        The columns are named ``<name>_before`` and ``<name>_total`` respectively.
        """
        slice_window = self._within_slice()
        cross_slice_window = _cross_slice_window()
        boundary_sums = (
            self._at_borders()
            .groupBy(_SLICE_COLUMN)
            .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        )
        group_window = cross_slice_window.rowsBetween(*_UNBOUNDED_FRAME)
        carryover = boundary_sums.select(
            _SLICE_COLUMN,
            *(
                _sum_preceding(F.col(name), cross_slice_window).alias(
                    f"_carried_{name}"
                )
                for name in weights
            ),
            *(
                F.sum(name).over(group_window).alias(f"_carried_all_{name}")
                for name in weights
            ),
        )
        columns = {}
        for name, weight in weights.items():
            slice_total = F.sum(weight).over(
                slice_window.rowsBetween(*_UNBOUNDED_FRAME)
            )
            columns[f"{name}_total"] = F.coalesce(f"_carried_all_{name}", slice_total)
            slice_offset = F.zeroifnull(f"_carried_{name}")
            columns[f"{name}_before"] = slice_offset + _sum_preceding(
                weight, slice_window
            )
        return self._extended(carryover, columns)

    def with_rank(self, value_col: str, output_col: str) -> OrderedGroups:
        """Add the rank by ``value_col``, the first sort key. Ties share a rank and leave a gap.

        The remaining sort keys only distribute large ties across slices. Rows that continue a tie
        inherit their rank from the slice where it started. Ranking is intended for a few large
        groups, which all touch slice boundaries, so every group is summarised.
        """
        cross_slice_window = _cross_slice_window()
        local_rank = F.rank().over(
            Window.partitionBy(_SLICE_COLUMN).orderBy(self.order[0])
        )
        slice_stats = (
            self.sliced.withColumn("_rank", local_rank)
            .groupBy(_SLICE_COLUMN)
            .agg(
                F.count("*").alias("rows"),
                F.min_by(value_col, "_rank").alias("head"),
                F.max_by(value_col, "_rank").alias("tail"),
                F.max("_rank").alias("tail_rank"),
            )
        )
        offset = _sum_preceding(F.col("rows"), cross_slice_window)
        slice_stats = slice_stats.withColumns(
            {
                "_carried_rows": offset,
                "continues": (offset > 0)
                & F.lag("tail").over(cross_slice_window).eqNullSafe(F.col("head")),
            }
        )
        last_tie_starts_in_slice = (F.col("tail_rank") > 1) | ~F.col("continues")
        tie_rank = F.when(
            last_tie_starts_in_slice, F.col("_carried_rows") + F.col("tail_rank")
        )
        previous_tie_rank = F.max(tie_rank).over(
            cross_slice_window.rowsBetween(*_PRECEDING_FRAME)
        )
        carryover = slice_stats.select(
            _SLICE_COLUMN,
            "_carried_rows",
            F.when(F.col("continues"), previous_tie_rank).alias("_carried_rank"),
        )
        rank = F.coalesce(
            F.when(local_rank == 1, F.col("_carried_rank")),
            F.col("_carried_rows") + local_rank,
        )
        return self._extended(carryover, {output_col: rank})

    def with_previous(self, value: Column, output_col: str) -> OrderedGroups:
        """Add the previous row's ``value``, or null on a group's first row.

        ``value`` must not be null, and the sort order must be ascending with no ties.
        """
        return self._with_neighbour(value, output_col, F.lag, F.max_by)

    def with_next(self, value: Column, output_col: str) -> OrderedGroups:
        """Add the next row's ``value``, with the same requirements as ``with_previous``."""
        return self._with_neighbour(value, output_col, F.lead, F.min_by)

    def _with_neighbour(
        self, value: Column, output_col: str, offset_fn, boundary_agg
    ) -> OrderedGroups:
        boundary_expr = boundary_agg(value, F.struct(*self.order)).alias("edge")
        boundary_values = self._at_borders().groupBy(_SLICE_COLUMN).agg(boundary_expr)
        carryover = boundary_values.select(
            _SLICE_COLUMN,
            offset_fn("edge").over(_cross_slice_window()).alias("_carried_edge"),
        )
        adjacent_value = F.coalesce(
            offset_fn(value).over(self._within_slice()), "_carried_edge"
        )
        return self._extended(carryover, {output_col: adjacent_value})

    def _at_borders(self) -> DataFrame:
        """Return the rows of each slice's first and last group, broadcasting two keys per slice."""
        return self.sliced.join(F.broadcast(self.borders), _SLICE_COLUMN, "semi")

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE_COLUMN).orderBy(*self.order)

    def _extended(
        self, carryover: DataFrame, columns: dict[str, Column]
    ) -> OrderedGroups:
        temp_cols = [name for name in carryover.columns if name.startswith("_carried_")]
        joined = self.sliced.join(carryover, _SLICE_COLUMN, "left")
        return replace(self, sliced=joined.withColumns(columns).drop(*temp_cols))


def _sum_preceding(weight: Column, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(weight).over(window.rowsBetween(*_PRECEDING_FRAME)), F.lit(0)
    )
