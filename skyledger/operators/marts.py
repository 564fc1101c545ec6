"""Daily summary, trends and location summary marts, plus period rollups and longer-range trends.

All marts are built from *totals*: sums, counts, minimums and maximums per date and point. These partial aggregates
are mergeable, so one scan serves all marts and late-arriving records can be added without rereading old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.times import explode_periods
from skyledger.functions.values import all_not_null
from skyledger.operators.counting import (
    BLOCK_ROWS,
    explode_first_block,
    explode_remaining_blocks,
)
from skyledger.operators.joins import join_null_safe
from skyledger.operators.records import FORECAST, OBSERVED
from skyledger.schemas import POINT

DAY_KEY = ["event_date", *POINT]
# Moving average window size for the trends mart, in rows per point.
TREND_WINDOW_ROWS = 7

_ADDITIVE_COLUMNS = [
    "temp_sum",
    "temp_count",
    "pred_sum",
    "pred_count",
    "obs_count",
    "forecast_count",
]
_SUMMARY_MEASURES = [
    name for name in schemas.DAILY_SUMMARY.names if name not in DAY_KEY
]


def aggregate_records(
    staged: DataFrame, keys: Sequence[Column | str] = DAY_KEY, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate staged records into totals by ``keys`` (date and point by default). Null keys are included."""
    return staged.groupBy(*keys).agg(
        F.sum("temp_c").alias("temp_sum"),
        F.count("temp_c").alias("temp_count"),
        F.sum("pred_temp_c").alias("pred_sum"),
        F.count("pred_temp_c").alias("pred_count"),
        F.count_if(F.col("record_type") == OBSERVED).alias("obs_count"),
        F.count_if(F.col("record_type") == FORECAST).alias("forecast_count"),
        F.min("temp_c").alias("min_actual_temp"),
        F.max("temp_c").alias("max_actual_temp"),
        *extra_aggregates,
    )


def sum_totals(grouped: GroupedData, *extra_aggregates: Column) -> DataFrame:
    """Merge the totals in each group and compute any extra aggregates."""
    return grouped.agg(
        *[F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS],
        F.min("min_actual_temp").alias("min_actual_temp"),
        F.max("max_actual_temp").alias("max_actual_temp"),
        *extra_aggregates,
    )


def with_means(totals: DataFrame) -> DataFrame:
    """Add the mean actual and forecast temperatures, weighting all records equally."""
    return totals.withColumns(
        {
            "avg_actual_temp": F.try_divide("temp_sum", "temp_count"),
            "avg_forecast_temp": F.try_divide("pred_sum", "pred_count"),
        }
    )


def daily_summary(totals: DataFrame) -> DataFrame:
    """Return mean, minimum and maximum temperatures and record counts per date and point."""
    return with_means(totals).select(schemas.DAILY_SUMMARY.names)


def compute_daily_means(totals: DataFrame) -> DataFrame:
    """Return mean actual and forecast temperatures per date and point, with the error (forecast minus actual)."""
    error = F.col("avg_forecast_temp") - F.col("avg_actual_temp")
    return with_means(totals).select(
        *schemas.DAILY_MEANS.names, error.alias("forecast_error")
    )


def temp_trends(totals: DataFrame) -> DataFrame:
    """Return the daily means with a moving average over each point's last seven rows.

    The window is row-based, so missing dates widen its date range. Use ``calendar_trends`` for calendar-day windows.
    """
    window = (
        Window.partitionBy(*POINT)
        .orderBy(F.asc_nulls_last("event_date"))
        .rowsBetween(1 - TREND_WINDOW_ROWS, 0)
    )
    return compute_daily_means(totals).withColumn(
        "moving_avg_7d_actual", F.avg("avg_actual_temp").over(window)
    )


def location_summary(totals: DataFrame) -> DataFrame:
    """Return all-time temperature statistics and record counts per point."""
    return with_means(sum_totals(totals.groupBy(*POINT))).selectExpr(
        *POINT,
        "obs_count + forecast_count AS total_records",
        "avg_actual_temp AS overall_actual_temp",
        "avg_forecast_temp AS overall_forecast_temp",
        "min_actual_temp",
        "max_actual_temp",
        "obs_count AS total_obs_records",
        "forecast_count AS total_forecast_records",
    )


def build_mart_overview(
    summary: DataFrame, trends: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return one row per point with metrics from all three marts, for reconciliation."""
    summary_counts = summary.groupBy(*POINT).agg(
        F.count("*").alias("summary_days"),
        F.sum(F.col("obs_count") + F.col("forecast_count")).alias("summary_records"),
    )
    latest_trends = trends.groupBy(*POINT).agg(
        F.max("event_date").alias("last_date"),
        F.max_by("moving_avg_7d_actual", "event_date").alias("last_moving_avg"),
    )
    overall = locations.select(*POINT, "total_records", "overall_actual_temp")
    return join_null_safe(
        join_null_safe(summary_counts, overall, POINT, "left"),
        latest_trends,
        POINT,
        "left",
    )


def calendar_trends(
    totals: DataFrame, window_sizes: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute calendar-day moving averages for every date from a point's first observation to its last."""
    if max(window_sizes) > BLOCK_ROWS:
        raise ValueError(f"A moving average may span {BLOCK_ROWS} days at most.")
    date_window = Window.partitionBy(*POINT).orderBy("event_date")
    observed = (
        with_means(totals)
        .filter(all_not_null(*DAY_KEY, "avg_actual_temp"))
        .withColumn(
            "stride",
            F.coalesce(
                F.datediff(F.lead("event_date").over(date_window), "event_date"),
                F.lit(1),
            ),
        )
    )
    columns = [
        F.date_add("event_date", "days_after").alias("event_date"),
        *POINT,
        F.when(F.col("days_after") == 0, F.col("avg_actual_temp")).alias(
            "avg_actual_temp"
        ),
    ]
    window_columns, zero_counts = {}, {}
    for days in window_sizes:
        window = date_window.rowsBetween(1 - days, 0)
        window_columns[f"moving_avg_{days}d"] = F.avg("avg_actual_temp").over(window)
        window_columns[f"days_{days}d"] = F.count("avg_actual_temp").over(window)
        zero_counts[f"days_{days}d"] = F.lit(0)
    # Every window is empty after a gap's first block, so the remaining dates can skip the window functions.
    first_block = (
        explode_first_block(observed, "days_after", F.col("stride"))
        .select(columns)
        .withColumns(window_columns)
    )
    remaining_blocks = (
        explode_remaining_blocks(observed, "days_after", F.col("stride"))
        .select(columns)
        .withColumns(zero_counts)
    )
    return first_block.unionByName(remaining_blocks, allowMissingColumns=True)


def period_summary(totals: DataFrame) -> DataFrame:
    """Return weekly and monthly summaries per point and across all points."""
    period_key = ["grain", "period_start"]
    periods = totals.filter(all_not_null(*DAY_KEY)).select(
        "*", explode_periods("event_date", "week", "month")
    )
    scope = F.when(F.grouping("lat") == 1, "all").otherwise("point").alias("scope")
    period_totals = sum_totals(
        periods.groupingSets([period_key + POINT, period_key], *period_key, *POINT),
        scope,
    )
    return with_means(period_totals).select(
        *period_key, "scope", *POINT, *_SUMMARY_MEASURES
    )
