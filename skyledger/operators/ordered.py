"""Skew-aware window functions for groups of any size.

Spark processes each window partition in a single task, so skewed groups are range-partitioned into *slices*. The
window runs within each slice, and contributions from the other slices are joined in from one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.operators.joins import join_null_safe
from skyledger.operators.skew import SkewedKeys, Operator, by_key, get_grouping_columns
from skyledger.session import materialize


@dataclass(frozen=True)
class GroupOrder:
    """A window partitioned by ``keys`` and sorted ascending on the ``by`` columns. Null keys are included.

    ``within`` optionally specifies coarser shuffle keys, which must be functionally dependent on ``keys``.
    """

    keys: Sequence[str]
    by: Sequence[str]
    within: Sequence[str] = ()

    def scan(
        self,
        df: DataFrame,
        settle: Operator,
        operator: Operator,
        busy: SkewedKeys | None = None,
    ) -> DataFrame:
        """Apply ``operator(settle(df))`` with skew handling. ``operator`` must use this class's window methods.

        ``settle`` must deduplicate rows on the key and sort columns. See ``skew.by_key`` for ``busy``.
        """
        return by_key(
            df,
            self.within or self.keys,
            lambda non_skewed: operator(settle(non_skewed)),
            lambda skewed: operator(self._sliced(settle(skewed))).drop("slice"),
            busy,
        )

    def groups(self, df: DataFrame, *extra_keys: Column | str) -> GroupedData:
        """Group by ``keys`` and any ``extra_keys``, for aggregations within ``scan``."""
        return df.groupBy(get_grouping_columns(df, *self.keys, *extra_keys))

    def with_previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the previous row's ``value``, or null for a group's first row. ``value`` must not be null."""
        last_value = F.max_by(value, F.struct(*self.by))
        return self._with_window(
            df,
            name,
            value,
            lambda column, window: F.lag(column).over(window),
            last_value,
            F.coalesce,
        )

    def with_next(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the next row's ``value``, or null for a group's last row. ``value`` must not be null."""
        first_value = F.min_by(value, F.struct(*self.by))
        return self._with_window(
            df,
            name,
            value,
            lambda column, window: F.lead(column).over(window),
            first_value,
            F.coalesce,
        )

    def with_earlier_max(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the maximum ``value`` over all preceding rows, or null if there are none."""

        def preceding_max(column: Column, window: WindowSpec) -> Column:
            return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

        return self._with_window(
            df, name, value, preceding_max, F.max(value), F.greatest
        )

    def with_earlier_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the sum of ``value`` over all preceding rows, or 0 if there are none."""

        def preceding_sum(column: Column, window: WindowSpec) -> Column:
            return F.coalesce(
                F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            )

        def add_offset(slice_sum: Column, offset: Column) -> Column:
            return F.coalesce(slice_sum + offset, slice_sum)

        return self._with_window(
            df, name, value, preceding_sum, F.sum(value), add_offset
        )

    def with_size(self, df: DataFrame, name: str) -> DataFrame:
        """Add the number of rows in the whole group."""

        def partition_sum(column: Column, window: WindowSpec) -> Column:
            return F.sum(column).over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )

        def resolve_size(slice_size: Column, group_size: Column) -> Column:
            return F.coalesce(group_size, slice_size)

        return self._with_window(
            df, name, F.lit(1), partition_sum, F.count("*"), resolve_size
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Range-partition rows into slices, materialized because recomputing them would change the boundaries."""
        num_slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned = df.repartitionByRange(num_slices, *self.keys, *self.by)
        return materialize(partitioned.withColumn("slice", F.spark_partition_id()))

    def _with_window(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        window_fn: Callable[[Column, WindowSpec], Column],
        summary: Column,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Apply ``window_fn`` within each slice and across the slices' ``summary`` values, then combine the results."""
        if "slice" not in df.columns:
            ordered_window = Window.partitionBy(
                get_grouping_columns(df, *self.keys)
            ).orderBy(*self.by)
            return df.withColumn(name, window_fn(value, ordered_window))

        slice_keys = [*self.keys, "slice"]
        group_window = Window.partitionBy(*self.keys)
        cross_slice_results = (
            df.groupBy(*slice_keys)
            .agg(summary.alias("summary"))
            .select(
                *slice_keys,
                window_fn(F.col("summary"), group_window.orderBy("slice")).alias(
                    "carried"
                ),
                F.count("*").over(group_window).alias("slices"),
            )
        )
        # Each slice boundary splits at most one group, so the broadcast has at most two rows per slice.
        split_groups = F.broadcast(
            cross_slice_results.filter("slices > 1").drop("slices")
        )
        slice_results = df.withColumn(
            name, window_fn(value, Window.partitionBy(*slice_keys).orderBy(*self.by))
        )
        joined = join_null_safe(slice_results, split_groups, slice_keys, "left")
        return joined.withColumn(name, combine(F.col(name), F.col("carried"))).drop(
            "carried"
        )
