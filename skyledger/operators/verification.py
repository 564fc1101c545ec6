"""Forecast verification against observations. A positive error means the forecast was too warm."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import DAY
from skyledger.functions.values import drop_missing
from skyledger.operators.as_of import values_as_of
from skyledger.operators.forecasts import (
    TARGET_KEY,
    actuals,
    day_ahead_consensus,
    filter_issued_before_target,
    lead_day,
    join_actuals,
)
from skyledger.operators.hourly import HOUR_KEY
from skyledger.operators.joins import lookup_join, adaptive_lookup_join
from skyledger.operators.places import match_forecast_points
from skyledger.operators.ranking import get_latest_value
from skyledger.operators.skew import detect_skewed_keys
from skyledger.schemas import POINT
from skyledger.session import materialize


def _forecast_error() -> Column:
    return F.col("pred_temp_c") - F.col("temp_c")


def compute_accuracy_by_lead(forecasts: DataFrame, hourly: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and root mean squared error per model version and lead day."""
    valid_forecasts = drop_missing(forecasts, *POINT, "pred_temp_c").filter(
        "issued_ts_utc < forecast_ts_utc"
    )
    return (
        join_actuals(valid_forecasts, actuals(hourly), "left")
        .groupBy("model_name", "model_version", lead_day())
        .agg(
            F.count("*").alias("forecast_count"),
            F.count("temp_c").alias("matched"),
            F.avg(_forecast_error()).alias("bias"),
            F.avg(F.abs(_forecast_error())).alias("mae"),
            F.sqrt(F.avg(_forecast_error() * _forecast_error())).alias("rmse"),
        )
    )


def compute_skill_vs_persistence(
    forecasts: DataFrame, hourly: DataFrame, max_baseline_age: timedelta = DAY
) -> DataFrame:
    """Score each model against persistence (the latest actual as of issue time). Skill above 0 beats the baseline."""
    observations = actuals(hourly)
    valid_forecasts = filter_issued_before_target(forecasts)
    issue_key = [*POINT, "issued_ts_utc"]
    persistence = observations.withColumnsRenamed(
        {"obs_ts_utc": "issued_ts_utc", "temp_c": "baseline"}
    )
    baselines = values_as_of(
        valid_forecasts,
        persistence,
        POINT,
        "issued_ts_utc",
        "baseline",
        max_baseline_age,
    )
    return (
        lookup_join(
            join_actuals(valid_forecasts, observations),
            baselines.hint("merge"),
            issue_key,
            busy=detect_skewed_keys(valid_forecasts, issue_key),
        )
        .groupBy("model_name", lead_day())
        .agg(
            F.count("*").alias("pairs"),
            F.avg(F.abs(_forecast_error())).alias("model_mae"),
            F.expr("avg(abs(baseline - temp_c)) AS baseline_mae"),
        )
        .withColumn("skill", 1 - F.try_divide("model_mae", "baseline_mae"))
    )


def best_model_per_point(
    forecasts: DataFrame,
    hourly: DataFrame,
    horizon: timedelta = 2 * DAY,
    min_pairs: int = 24,
) -> DataFrame:
    """Select the model with the lowest mean absolute error up to ``horizon`` at each point, breaking ties by name."""
    point_window = Window.partitionBy(*POINT)
    has_lowest_mae = F.col("mae") <= F.col("lowest") + 1e-9
    return (
        join_actuals(filter_issued_before_target(forecasts, horizon), actuals(hourly))
        .groupBy(*POINT, "model_name")
        .agg(F.avg(F.abs(_forecast_error())).alias("mae"), F.count("*").alias("pairs"))
        .filter(F.col("pairs") >= min_pairs)
        .withColumns(
            {
                "candidates": F.count("*").over(point_window),
                "lowest": F.min("mae").over(point_window),
            }
        )
        .withColumn(
            "winner",
            F.min(F.when(has_lowest_mae, F.col("model_name"))).over(point_window),
        )
        .filter("model_name = winner")
        .drop("lowest", "winner")
    )


def compute_frost_scores(
    forecasts: DataFrame, hourly: DataFrame, threshold_c: float = 0.0
) -> DataFrame:
    """Compute contingency scores for forecasts of temperatures below ``threshold_c``, per model and lead day.

    A small mean error can hide missed warnings. ``threat_score`` excludes the many true negatives (frost
    neither forecast nor observed), so a model cannot score well by never predicting frost.
    """
    frost_predicted = F.col("pred_temp_c") < threshold_c
    frost_observed = F.col("temp_c") < threshold_c
    return (
        join_actuals(filter_issued_before_target(forecasts), actuals(hourly))
        .groupBy("model_name", lead_day())
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(frost_predicted & frost_observed).alias("hits"),
            F.count_if(~frost_predicted & frost_observed).alias("misses"),
            F.count_if(frost_predicted & ~frost_observed).alias("false_alarms"),
        )
        .selectExpr(
            "*",
            "try_divide(hits, hits + misses) AS hit_rate",
            "try_divide(false_alarms, hits + false_alarms) AS false_alarm_ratio",
            "try_divide(hits, hits + misses + false_alarms) AS threat_score",
        )
    )


def compute_error_by_spread(forecasts: DataFrame, hourly: DataFrame) -> DataFrame:
    """Compute the day-ahead consensus error by ensemble spread, in one-degree bins.

    If the error grows with the spread, the spread is a useful measure of uncertainty.
    """
    consensus = (
        day_ahead_consensus(forecasts)
        .filter("models > 1")
        .withColumnRenamed("mean_temp", "pred_temp_c")
    )
    observations = actuals(hourly).withColumnRenamed("obs_ts_utc", "forecast_ts_utc")
    return (
        consensus.join(observations.hint("merge"), TARGET_KEY)
        .groupBy("models", F.floor("spread").alias("spread_from"))
        .agg(
            F.count("*").alias("targets"), F.avg(F.abs(_forecast_error())).alias("mae")
        )
    )


def compute_accuracy_at_nearest_site(
    forecasts: DataFrame, hourly: DataFrame, sites: DataFrame, bin_km: int = 5
) -> DataFrame:
    """Compute each model's error against the site nearest to each forecast point, in distance bins of ``bin_km``.

    This also scores gridded forecasts, whose coordinates never exactly match an observation's.
    """
    nearest_sites = match_forecast_points(forecasts, sites).filter(
        F.col("location_name").isNotNull()
    )
    distance_bin = (F.floor(F.col("distance_km") / bin_km) * bin_km).alias(
        "distance_from_km"
    )
    site_lookup = materialize(
        nearest_sites.select(*POINT, "location_name", distance_bin)
    )
    site_forecasts = lookup_join(
        filter_issued_before_target(forecasts), site_lookup, POINT
    ).withColumnRenamed("forecast_ts_utc", "obs_ts_utc")
    return (
        adaptive_lookup_join(
            site_forecasts,
            get_latest_value(hourly, HOUR_KEY, "temp_c").hint("merge"),
            HOUR_KEY,
        )
        .groupBy("model_name", "distance_from_km")
        .agg(
            F.count("*").alias("pairs"),
            F.avg(_forecast_error()).alias("bias"),
            F.avg(F.abs(_forecast_error())).alias("mae"),
        )
    )
