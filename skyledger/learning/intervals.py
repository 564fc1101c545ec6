"""Prediction intervals for forecasts, estimated from the residuals after bias correction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, step_number
from skyledger.learning import correction
from skyledger.learning.quality import report_quality
from skyledger.operators.forecasts import (
    issue_values,
    filter_issued_before_target,
    lead_day,
)
from skyledger.schemas import INT, DOUBLE, STRING, columns
from skyledger.session import cached, materialize
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

OFFSETS = Table("interval_offsets", correction.MODEL.schema)
BANDS = Table(
    "interval_bands",
    columns(model_name=STRING, lead_day=INT, below=DOUBLE, above=DOUBLE),
)

_BAND_KEY = ["model_name", "lead_day"]


def fit(
    examples: DataFrame,
    coverage: float = 0.8,
    calibration_fraction: float = 0.35,
    prior_rows: int = 30,
) -> DataFrame:
    """Compute residual quantiles per model and lead day, plus an overall row with null keys.

    In-sample residuals understate the error. Residuals are therefore measured on the latest ``calibration_fraction``
    of the examples, corrected with offsets fitted only on the earlier ones, as future forecasts will be.
    Each group's interval is shrunk towards the overall one; with ``prior_rows`` examples the two have equal weight.
    """
    target_hour = step_number("forecast_ts_utc", HOUR)
    is_calibration = (
        target_hour
        >= examples.select(
            F.percentile_approx(target_hour, 1 - calibration_fraction, 100)
        ).first()[0]
    )
    training_offsets = materialize(correction.fit(examples.filter(~is_calibration)))
    residuals = correction.predict(
        examples.filter(is_calibration), training_offsets
    ).select(
        "model_name",
        lead_day(),
        (F.col("temp_c") - F.col("corrected_temp_c")).alias("error"),
    )
    quantiles = F.percentile_approx(
        "error", [(1 - coverage) / 2, (1 + coverage) / 2], 1000
    )
    group_weight = F.count("*") / (F.count("*") + prior_rows)
    groups = residuals.groupingSets([_BAND_KEY, []], *_BAND_KEY)
    bands = materialize(
        groups.agg(quantiles.alias("ends"), group_weight.alias("trust"))
    )
    overall_bounds = bands.filter(F.col("lead_day").isNull()).select("ends").scalar()
    shrunk_bounds = F.zip_with(
        "ends", "overall", lambda bound, prior: prior + F.col("trust") * (bound - prior)
    )
    return bands.withColumn("overall", overall_bounds).select(
        *_BAND_KEY, shrunk_bounds[0].alias("below"), shrunk_bounds[1].alias("above")
    )


def predict(forecasts: DataFrame, offsets: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``low_temp_c`` and ``high_temp_c``. An unseen model or lead day falls back to the overall interval."""
    overall_bounds = (
        bands.filter(F.col("lead_day").isNull())
        .select(F.struct("below", "above"))
        .scalar()
    )
    bounds = {
        name: F.col("corrected_temp_c")
        + F.coalesce(bound_col, overall_bounds[bound_col], F.lit(0.0))
        for name, bound_col in {"low_temp_c": "below", "high_temp_c": "above"}.items()
    }
    return (
        correction.predict(forecasts, offsets)
        .select("*", lead_day())
        .join(bands, _BAND_KEY, "left")
        .withColumns(bounds)
        .select(*forecasts.columns, *bounds)
    )


def train(
    warehouse: Warehouse, forecasts: DataFrame, hourly: DataFrame, cutoff: datetime
) -> DataFrame:
    """Fit on targets before ``cutoff``, and return the forecasts issued since then with 80% prediction intervals."""
    history = issue_values(
        correction.build_training_examples(
            filter_issued_before_target(forecasts), hourly, cutoff
        )
    )
    with cached(
        history.select(*correction.ISSUE_COLUMNS, "temp_c")
    ) as examples, warehouse.transaction():
        offsets = warehouse.replace(OFFSETS, correction.fit(examples))
        bands = warehouse.replace(BANDS, fit(examples))
    scored = materialize(
        predict(
            correction.build_holdout_examples(forecasts, hourly, cutoff), offsets, bands
        )
    )
    report_quality(
        warehouse,
        "intervals",
        scored.filter(F.col("temp_c").isNotNull()),
        coverage="avg(INT(temp_c BETWEEN low_temp_c AND high_temp_c))",
        mean_width="avg(high_temp_c - low_temp_c)",
    )
    return scored.drop("temp_c")
