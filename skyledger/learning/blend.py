"""Ensemble forecast that combines bias-corrected models using inverse-variance weighting."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, interval, timestamp_ntz_literal
from skyledger.functions.values import clamp
from skyledger.learning import correction
from skyledger.learning.quality import report_quality
from skyledger.operators.forecasts import (
    TARGET_KEY,
    filter_complete,
    lead_time,
    lead_day,
    get_latest_model_forecasts,
)
from skyledger.schemas import INT, DOUBLE, STRING, columns
from skyledger.session import cached, materialize
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

OFFSETS = Table("blend_offsets", correction.MODEL.schema)
WEIGHTS = Table(
    "blend_weights", columns(model_name=STRING, lead_day=INT, weight=DOUBLE)
)

NOTICE = 6 * HOUR

# The prior assumes an error of about 2 degrees for models with little or no history.
_PRIOR_VARIANCE = 4.0
_PRIOR_ROWS = 20


def _filter_by_min_lead_time(
    forecasts: DataFrame, min_lead_time: timedelta
) -> DataFrame:
    return filter_complete(forecasts).filter(lead_time() >= interval(min_lead_time))


def get_eligible_forecasts(
    forecasts: DataFrame, min_lead_time: timedelta = NOTICE
) -> DataFrame:
    """Return the latest forecast per model, point and target time among those issued at least ``min_lead_time`` ahead."""
    return get_latest_model_forecasts(
        _filter_by_min_lead_time(forecasts, min_lead_time)
    ).select(correction.ISSUE_COLUMNS)


def fit(train_df: DataFrame, offsets: DataFrame) -> DataFrame:
    """Compute inverse-variance weights from the bias-corrected errors, per model and lead day."""
    error = clamp(
        F.col("temp_c") - F.col("corrected_temp_c"), correction.LARGEST_ERROR_C
    )
    weight = (F.count("*") + _PRIOR_ROWS) / (
        F.sum(error * error) + _PRIOR_ROWS * _PRIOR_VARIANCE
    )
    return (
        correction.predict(train_df, offsets)
        .groupBy("model_name", lead_day())
        .agg(weight.alias("weight"))
    )


def predict(
    eligible_forecasts: DataFrame, offsets: DataFrame, weights: DataFrame
) -> DataFrame:
    """Compute the unweighted mean and the weighted blend of the available models per point and target time."""
    return (
        correction.predict(eligible_forecasts, offsets)
        .select("*", lead_day())
        .join(weights, ["model_name", "lead_day"], "left")
        .fillna({"weight": 1 / _PRIOR_VARIANCE})
        .groupBy(*TARGET_KEY)
        .agg(
            F.count("*").alias("models"),
            F.avg("pred_temp_c").alias("plain_mean"),
            F.expr("sum(weight * corrected_temp_c) / sum(weight) AS blended_temp_c"),
        )
    )


def train(
    warehouse: Warehouse, forecasts: DataFrame, hourly: DataFrame, cutoff: datetime
) -> DataFrame:
    """Fit on target times before ``cutoff`` and return blended forecasts for target times at or after it."""
    history_df = get_latest_model_forecasts(
        correction.build_training_examples(
            _filter_by_min_lead_time(forecasts, NOTICE), hourly, cutoff
        )
    )
    with cached(
        history_df.select(*correction.ISSUE_COLUMNS, "temp_c")
    ) as train_df, warehouse.transaction():
        offsets = warehouse.replace(OFFSETS, correction.fit(train_df))
        weights = warehouse.replace(WEIGHTS, fit(train_df, offsets))
    blended_df = materialize(
        predict(
            get_eligible_forecasts(
                forecasts.filter(
                    F.col("forecast_ts_utc") >= timestamp_ntz_literal(cutoff)
                )
            ),
            offsets,
            weights,
        )
    )
    report_quality(
        warehouse,
        "blend",
        correction.with_holdout_actuals(blended_df, hourly, cutoff).filter(
            F.col("temp_c").isNotNull()
        ),
        mae="avg(abs(blended_temp_c - temp_c))",
        baseline_mae="avg(abs(plain_mean - temp_c))",
    )
    return blended_df
