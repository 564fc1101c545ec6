"""Forecast ingestion, aggregation and joins to observations.

The *actual* for a point and timestamp is its most recently loaded non-null observed temperature. Actuals
are unique per key, so duplicate observations never cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.times import (
    DAY,
    date_of,
    interval,
    explode_periods,
    steps_between,
)
from skyledger.functions.values import (
    all_not_null,
    first_match,
    nan_to_null,
    drop_missing,
)
from skyledger.operators.joins import lookup_join
from skyledger.operators.ordered import GroupOrder
from skyledger.operators.ranking import get_top_row_per_group, compute_order_statistics
from skyledger.operators.skew import by_key
from skyledger.schemas import POINT

TARGET_KEY = [*POINT, "forecast_ts_utc"]
MODEL_TARGET_KEY = [*POINT, "model_name", "forecast_ts_utc"]
ISSUE_KEY = [*MODEL_TARGET_KEY, "issued_ts_utc"]


def lead_time() -> Column:
    """Return the interval between a forecast's issue time and target time."""
    return F.col("forecast_ts_utc") - F.col("issued_ts_utc")


def lead_day() -> Column:
    """Return the lead time in whole days."""
    return (
        steps_between("issued_ts_utc", "forecast_ts_utc", DAY)
        .cast("int")
        .alias("lead_day")
    )


def _normalized_model_name() -> Column:
    return F.lower(F.trim("model_name"))


def filter_complete(forecasts: DataFrame) -> DataFrame:
    """Convert NaN to null and keep forecasts that have a point, a model, both timestamps and a value."""
    return drop_missing(forecasts, *ISSUE_KEY, "pred_temp_c")


def filter_issued_before_target(
    forecasts: DataFrame, max_lead_time: timedelta | None = None
) -> DataFrame:
    """Keep complete forecasts issued before their target time, optionally within ``max_lead_time``."""
    issued_before_target = filter_complete(forecasts).filter(
        "issued_ts_utc < forecast_ts_utc"
    )
    return (
        issued_before_target.filter(lead_time() <= interval(max_lead_time))
        if max_lead_time
        else issued_before_target
    )


def issue_values(forecasts: DataFrame) -> DataFrame:
    """Deduplicate complete forecasts to the last loaded row per point, model, target time and issue time."""
    return get_top_row_per_group(forecasts, ISSUE_KEY, ["load_ts_utc", "pred_temp_c"])


def get_latest_model_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return each model's latest forecast per point and target time. Expects complete forecasts."""
    return get_top_row_per_group(
        forecasts, MODEL_TARGET_KEY, ["issued_ts_utc", "load_ts_utc", "pred_temp_c"]
    )


def observed_temps(hourly: DataFrame) -> DataFrame:
    """Return the observed temperatures that have a point and a timestamp, with their load time."""
    required_cols = [*POINT, "obs_ts_utc", "temp_c"]
    return drop_missing(hourly.select(*required_cols, "load_ts_utc"), *required_cols)


def get_latest_observations(
    temps: DataFrame, time_cols: Sequence[str] = ("obs_ts_utc",)
) -> DataFrame:
    """Deduplicate ``observed_temps`` output to the last loaded row per point and timestamp.

    ``time_cols`` may list timestamp components instead, so a downstream window ordered by them avoids another sort.
    """
    return get_top_row_per_group(temps, [*POINT, *time_cols], ["load_ts_utc", "temp_c"])


def actuals(hourly: DataFrame) -> DataFrame:
    """Return the actual ``temp_c`` for each point and ``obs_ts_utc``."""
    return get_latest_observations(observed_temps(hourly)).drop("load_ts_utc")


def join_actuals(
    forecasts: DataFrame, observations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``temp_c`` from ``actuals`` on each forecast's point and target time.

    The join co-locates each target's forecasts, so deduplicating them afterwards needs no shuffle.
    """
    target_actuals = observations.selectExpr(
        *POINT, "obs_ts_utc AS forecast_ts_utc", "temp_c"
    )
    # Hint a sort-merge join: observations compress so well that Spark would otherwise broadcast
    # millions of rows based on file size alone.
    return lookup_join(forecasts, target_actuals.hint("merge"), TARGET_KEY, how)


def validate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Clean incoming forecasts and add a rejection ``reason``, which is null for valid rows."""
    rejection_rules = {
        "no_time": ~all_not_null("forecast_ts_utc", "issued_ts_utc"),
        "no_coordinates": ~all_not_null(*POINT),
        "no_value": F.col("pred_temp_c").isNull(),
        "no_model": F.coalesce("model_name", F.lit("")) == "",
        "issued_after_target": F.col("issued_ts_utc") > F.col("forecast_ts_utc"),
    }
    cleaned = nan_to_null(forecasts).withColumn("model_name", _normalized_model_name())
    return cleaned.withColumn("reason", first_match(rejection_rules))


def last_deliveries(delivered: DataFrame) -> DataFrame:
    """Keep the row with the latest load timestamp per issue key, regardless of arrival order."""
    return get_top_row_per_group(
        delivered, ISSUE_KEY, ["load_ts_utc", "pred_temp_c", "model_version"]
    )


def upsert_forecasts(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` by issue key, leaving all other existing rows unchanged."""
    return lookup_join(existing, updates, ISSUE_KEY, "left_anti").unionByName(
        updates.select(schemas.FORECAST.names)
    )


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return each model's latest forecast per point and target time, with its change from the previous issue."""
    order = GroupOrder(MODEL_TARGET_KEY, ["issued_ts_utc"])

    def aggregate_issues(issues: DataFrame) -> DataFrame:
        return order.groups(
            order.with_previous(issues, "before", F.col("pred_temp_c"))
        ).agg(
            F.max("issued_ts_utc").alias("issued_ts_utc"),
            F.max_by("pred_temp_c", "issued_ts_utc").alias("pred_temp_c"),
            F.max_by(F.col("pred_temp_c") - F.col("before"), "issued_ts_utc").alias(
                "change_c"
            ),
            F.count("*").alias("issues"),
        )

    return order.scan(filter_complete(forecasts), issue_values, aggregate_issues)


def day_ahead_consensus(
    forecasts: DataFrame, min_lead_time: timedelta = DAY
) -> DataFrame:
    """Compute the mean, median and spread across models for each point and target time.

    Only forecasts issued and loaded at least ``min_lead_time`` before the target time are used.
    """
    cutoff = F.col("forecast_ts_utc") - interval(min_lead_time)
    eligible = filter_complete(
        forecasts.withColumn("model_name", _normalized_model_name())
    ).filter((F.col("issued_ts_utc") <= cutoff) & (F.col("load_ts_utc") <= cutoff))
    ensemble_stats = by_key(
        eligible,
        TARGET_KEY,
        lambda df: compute_order_statistics(
            get_latest_model_forecasts(df), TARGET_KEY, "pred_temp_c"
        ),
    )
    return ensemble_stats.selectExpr(
        *TARGET_KEY,
        "size AS models",
        "mean AS mean_temp",
        "median AS median_temp",
        "highest - lowest AS spread",
    )


def estimate_coverage(forecasts: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct points and (point, time) targets per model by day, week and month, with about 1% error.

    HyperLogLog sketches are built once per day. Longer periods union the daily point sketches and sum the
    daily target counts, since each target belongs to exactly one day.
    """
    daily_sketches = (
        drop_missing(forecasts, *MODEL_TARGET_KEY)
        .groupBy("model_name", date_of("forecast_ts_utc").alias("date"))
        .agg(
            F.count("*").alias("forecast_count"),
            F.hll_sketch_agg(F.xxhash64(*POINT), sketch_bits).alias("points"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.xxhash64(*TARGET_KEY), sketch_bits)
            ).alias("targets"),
        )
    )
    return (
        daily_sketches.select("*", explode_periods("date", "day", "week", "month"))
        .groupBy("model_name", "grain", "period_start")
        .agg(
            F.sum("forecast_count").alias("forecast_count"),
            F.hll_sketch_estimate(F.hll_union_agg("points")).alias("points"),
            F.sum("targets").alias("targets"),
        )
    )
