"""Bias correction for each forecast model, both overall and per point."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import timestamp_ntz_literal
from skyledger.functions.values import clamp, is_finite
from skyledger.learning.group_means import GroupMeans
from skyledger.learning.quality import report_quality
from skyledger.operators.forecasts import (
    actuals,
    issue_values,
    filter_issued_before_target,
    join_actuals,
)
from skyledger.schemas import POINT, DOUBLE, STRING, columns
from skyledger.session import materialize
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

MODEL = Table(
    "correction_offsets",
    columns(model_name=STRING, lat=DOUBLE, lon=DOUBLE, estimate=DOUBLE),
)
ISSUE_COLUMNS = [
    *POINT,
    "model_name",
    "issued_ts_utc",
    "forecast_ts_utc",
    "pred_temp_c",
]

# Training errors are clamped to this magnitude because larger ones are mostly sensor spikes.
LARGEST_ERROR_C = 8.0

_OFFSETS = GroupMeans(broad=["model_name"], narrow=POINT, prior_rows=15, default=0.0)


def build_training_examples(
    forecasts: DataFrame, hourly: DataFrame, cutoff: datetime
) -> DataFrame:
    """Join forecasts to actuals for target times before ``cutoff``. Later observations are excluded to avoid leakage."""
    actuals_df = actuals(
        hourly.filter(F.col("obs_ts_utc") < timestamp_ntz_literal(cutoff))
    )
    joined_df = join_actuals(
        forecasts.filter(F.col("forecast_ts_utc") < timestamp_ntz_literal(cutoff)),
        actuals_df,
    )
    return joined_df.filter(is_finite("temp_c") & is_finite("pred_temp_c"))


def with_holdout_actuals(
    forecasts: DataFrame, hourly: DataFrame, cutoff: datetime
) -> DataFrame:
    """Left join forecasts to the actual ``temp_c`` observed at or after ``cutoff``."""
    return join_actuals(
        forecasts,
        actuals(hourly.filter(F.col("obs_ts_utc") >= timestamp_ntz_literal(cutoff))),
        "left",
    )


def build_holdout_examples(
    forecasts: DataFrame, hourly: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build the holdout set: one row per forecast issued at or after ``cutoff``, with its actual if available."""
    holdout_df = filter_issued_before_target(forecasts).filter(
        F.col("issued_ts_utc") >= timestamp_ntz_literal(cutoff)
    )
    return issue_values(with_holdout_actuals(holdout_df, hourly, cutoff)).select(
        *ISSUE_COLUMNS, "temp_c"
    )


def fit(train_df: DataFrame) -> DataFrame:
    """Estimate bias offsets (actual minus forecast) per model and per (model, point)."""
    return _OFFSETS.fit(
        train_df, clamp(F.col("temp_c") - F.col("pred_temp_c"), LARGEST_ERROR_C)
    )


def predict(forecasts: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``corrected_temp_c``. Unseen points fall back to the model-level offset; unseen models are not corrected."""
    with_offset_df = _OFFSETS.predict(forecasts, model, "offset")
    return with_offset_df.withColumn(
        "corrected_temp_c", F.col("pred_temp_c") + F.col("offset")
    ).drop("offset")


def train(
    warehouse: Warehouse, forecasts: DataFrame, hourly: DataFrame, cutoff: datetime
) -> DataFrame:
    """Fit on target times before ``cutoff`` and return the bias-corrected forecasts issued at or after it."""
    model = warehouse.replace(
        MODEL,
        fit(
            issue_values(
                build_training_examples(
                    filter_issued_before_target(forecasts), hourly, cutoff
                )
            )
        ),
    )
    corrected_df = predict(build_holdout_examples(forecasts, hourly, cutoff), model)
    scored_df = materialize(
        corrected_df.select(*ISSUE_COLUMNS, "corrected_temp_c", "temp_c")
    )
    report_quality(
        warehouse,
        "correction",
        scored_df.filter(F.col("temp_c").isNotNull()),
        mae="avg(abs(corrected_temp_c - temp_c))",
        baseline_mae="avg(abs(pred_temp_c - temp_c))",
    )
    return scored_df
