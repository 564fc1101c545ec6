"""Top-N rows, latest values and order statistics per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.values import drop_missing
from skyledger.operators.skew import get_grouping_columns


def top_rows(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in ``place``.

    Spark applies a constant limit on a row number both before and after the shuffle, so each map task
    emits at most ``count`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(
        Window.partitionBy(get_grouping_columns(frame, *keys)).orderBy(*order)
    )
    return frame.withColumn("place", row_number).filter(F.col("place") <= count)


def get_top_row_per_group(
    frame: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, ordered by ``order_cols`` descending with nulls last."""
    return top_rows(frame, keys, [F.desc(name) for name in order_cols], 1).drop("place")


def get_latest_value(
    frame: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the last loaded non-null value per key, skipping incomplete keys. Ties go to the highest value."""
    candidates_df = drop_missing(
        frame.select(*keys, value_col, "load_ts_utc"), *keys, value_col
    )
    return get_top_row_per_group(candidates_df, keys, ["load_ts_utc", value_col]).drop(
        "load_ts_utc"
    )


def get_latest_values(
    frame: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Like ``get_latest_value``, but resolve several columns independently. A column with no values yields null."""
    latest_aggs = [
        F.expr(
            f"max(IF({name} IS NULL, NULL, struct(load_ts_utc, {name}))).{name} AS {name}"
        )
        for name in value_cols
    ]
    return drop_missing(frame, *keys).groupBy(*keys).agg(*latest_aggs)


def compute_order_statistics(
    frame: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ``size``, ``mean``, ``median``, ``lowest`` and ``highest`` of each group's non-null values.

    Spark's ``median`` holds each group in memory. This sorts instead, which can spill to disk and is faster.
    """
    ordered_window = Window.partitionBy(get_grouping_columns(frame, *keys)).orderBy(
        value_col
    )
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_size = F.count("*").over(group_window)
    median = F.when(group_size % 2 == 1, F.col(value_col)).otherwise(
        (F.col(value_col) + F.lead(value_col).over(ordered_window)) / 2
    )
    return (
        frame.filter(F.col(value_col).isNotNull())
        .select(
            *keys,
            group_size.alias("size"),
            F.avg(value_col).over(group_window).alias("mean"),
            median.alias("median"),
            F.min(value_col).over(group_window).alias("lowest"),
            F.max(value_col).over(group_window).alias("highest"),
            F.row_number().over(ordered_window).alias("place"),
        )
        .filter("place = (size + 1) div 2")
        .drop("place")
    )
