"""An in-house forecast of next-day hourly temperatures, issued at midnight using only observations.

The baseline (``usual``) is each point's typical temperature at that time of day over recent weeks. A linear model
learns how much of today's deviation from that baseline persists into tomorrow.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import DAY, date_of, interval, timestamp_ntz_literal
from skyledger.functions.values import clamp, is_finite, total
from skyledger.learning.quality import report_quality
from skyledger.operators.forecasts import get_latest_observations, observed_temps
from skyledger.operators.joins import with_group_aggregates
from skyledger.operators.skew import by_key, get_grouping_columns
from skyledger.plans.transform import add_forecasts
from skyledger.schemas import POINT, DOUBLE, STRING, columns
from skyledger.session import materialize, create_local_df
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

MODEL = Table("next_day_coefficients", columns(feature=STRING, coefficient=DOUBLE))
MODEL_NAME = "inhouse"

FEATURES = {
    "constant": "1D",
    "same_hour": "departure",
    "whole_day": "day_departure",
    "evening": "evening_departure",
    "evening_fading": "evening_departure * exp(-hour(forecast_ts_utc) / 8)",
    "whole_day_fading": "day_departure * exp(-hour(forecast_ts_utc) / 8)",
}

_BASELINE_DAYS = 21
# Departures are clamped to this limit because larger ones are mostly sensor spikes.
_MAX_DEPARTURE_C = 10.0


def build_examples(hourly: DataFrame) -> DataFrame:
    """Build one example per observation: the target time a day later, the features as of midnight, and the label."""
    return by_key(
        observed_temps(hourly),
        POINT,
        _build_examples_from_temps,
        partial(_build_examples_from_temps, busy=True),
    )


def _build_examples_from_temps(temps: DataFrame, busy: bool = False) -> DataFrame:
    date = date_of("obs_ts_utc")
    time_parts = {
        "time_of_day": F.col("obs_ts_utc") - date.cast("timestamp_ntz"),
        "day": F.unix_date(date),
    }
    actuals = get_latest_observations(temps.withColumns(time_parts), list(time_parts))
    finite_temp = F.when(is_finite("temp_c"), F.col("temp_c"))
    time_of_day_window = Window.partitionBy(
        get_grouping_columns(actuals, *POINT, "time_of_day")
    ).orderBy("day")
    baseline_window = time_of_day_window.rangeBetween(1 - _BASELINE_DAYS, 0)
    hourly_features = (
        actuals.withColumn("date", date)
        .withColumns(
            {
                "days": F.count(finite_temp).over(baseline_window),
                "summed": F.sum(finite_temp).over(baseline_window),
                "extremes": F.min(finite_temp).over(baseline_window)
                + F.max(finite_temp).over(baseline_window),
                "outcome": F.max(finite_temp).over(
                    time_of_day_window.rangeBetween(1, 1)
                ),
            }
        )
        .withColumn(
            "usual",
            F.expr(
                "nvl(IF(days > 3, (summed - extremes) / (days - 2), summed / days), 0)"
            ),
        )
        .withColumn(
            "departure", clamp(F.col("temp_c") - F.col("usual"), _MAX_DEPARTURE_C)
        )
    )
    recency_weight = F.exp(F.hour("obs_ts_utc") / 1.5)
    daily_aggs = {
        "day_departure": F.avg("departure"),
        "late_departures": F.sum(recency_weight * F.col("departure")),
        "lateness": F.sum(recency_weight),
    }
    return with_group_aggregates(
        hourly_features, [*POINT, "date"], daily_aggs, busy
    ).select(
        (F.col("obs_ts_utc") + interval(DAY)).alias("forecast_ts_utc"),
        F.date_add("date", 1).cast("timestamp_ntz").alias("issued_ts_utc"),
        *POINT,
        F.col("temp_c").alias("baseline_temp_c"),
        "usual",
        "departure",
        "day_departure",
        F.expr("late_departures / lateness AS evening_departure"),
        "outcome",
    )


def fit(train_df: DataFrame) -> DataFrame:
    """Fit least-squares coefficients. Spark sums the feature products and the driver solves the 6x6 system."""
    target = clamp(F.col("outcome") - F.col("usual"), _MAX_DEPARTURE_C)
    design_matrix = train_df.filter(F.col("outcome").isNotNull()).select(
        *[F.expr(sql).alias(name) for name, sql in FEATURES.items()],
        target.alias("target"),
    )
    sums = design_matrix.selectExpr(
        *[f"nvl(sum({a} * {b}), 0)" for a in FEATURES for b in design_matrix.columns]
    ).first()
    normal_equations = np.reshape(sums, (len(FEATURES), -1))
    coefficients = np.linalg.solve(
        normal_equations[:, :-1] + np.eye(len(FEATURES)), normal_equations[:, -1]
    )
    return create_local_df(
        train_df.sparkSession, zip(FEATURES, coefficients.tolist()), MODEL.schema
    ).coalesce(1)


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``pred_temp_c`` and ``model_name`` to rows from ``build_examples``."""
    predicted_departure = total(
        F.expr(FEATURES[feature]) * coefficient
        for feature, coefficient in model.collect()
    )
    return examples.withColumns(
        {
            "pred_temp_c": F.col("usual") + predicted_departure,
            "model_name": F.lit(MODEL_NAME),
        }
    )


def train(
    warehouse: Warehouse, hourly: DataFrame, cutoff: datetime, run_ts: datetime
) -> DataFrame:
    """Fit on actuals before ``cutoff``, then issue and store forecasts for each midnight before ``run_ts``."""
    issued_ts = F.col("issued_ts_utc")
    examples = materialize(
        build_examples(
            hourly.filter(F.col("obs_ts_utc") < timestamp_ntz_literal(run_ts))
        )
    )
    with warehouse.transaction():
        model = warehouse.replace(
            MODEL,
            fit(
                examples.filter(
                    F.col("forecast_ts_utc") < timestamp_ntz_literal(cutoff)
                )
            ),
        )
        predictions = predict(
            examples.filter(
                (issued_ts >= timestamp_ntz_literal(cutoff))
                & (issued_ts < timestamp_ntz_literal(run_ts))
            ),
            model,
        )
        metadata_cols = {
            "model_version": F.lit(cutoff.date().isoformat()),
            "load_ts_utc": timestamp_ntz_literal(run_ts),
        }
        add_forecasts(warehouse, predictions.withColumns(metadata_cols))
        report_quality(
            warehouse,
            "next_day",
            predictions.filter(F.col("outcome").isNotNull()),
            mae="avg(abs(pred_temp_c - outcome))",
            baseline_mae="avg(abs(baseline_temp_c - outcome))",
        )
    return predictions.select(
        "forecast_ts_utc",
        "issued_ts_utc",
        *POINT,
        "pred_temp_c",
        "model_name",
        "baseline_temp_c",
    )
