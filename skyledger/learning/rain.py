"""Estimate wet-day probability with a two-state Markov chain per location."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from skyledger.learning.group_means import GroupMeans
from skyledger.learning.quality import report_quality
from skyledger.operators.daily import DATE_KEY
from skyledger.operators.ranking import get_latest_value
from skyledger.operators.skew import per_location
from skyledger.schemas import DOUBLE, STRING, columns
from skyledger.session import materialize
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

MODEL = Table(
    "rain_chances",
    columns(wet_before=BooleanType(), location_name=STRING, estimate=DOUBLE),
)

_PROBABILITY_ESTIMATOR = GroupMeans(
    broad=["wet_before"], narrow=["location_name"], prior_rows=30, default=0.5
)


@per_location
def examples(daily: DataFrame, wet_mm: float = 1.0) -> DataFrame:
    """Label each date with ``wet`` and ``wet_before``, dropping dates whose previous day has no value."""
    previous_day_window = (
        Window.partitionBy("location_name")
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(-1, -1)
    )
    return (
        get_latest_value(daily, DATE_KEY, "precip_total")
        .select(*DATE_KEY, (F.col("precip_total") >= wet_mm).alias("wet"))
        .withColumn("wet_before", F.max("wet").over(previous_day_window))
        .filter(F.col("wet_before").isNotNull())
    )


def fit(train_df: DataFrame) -> DataFrame:
    """Estimate the probability of a wet day following a wet or a dry day, overall and per location."""
    return _PROBABILITY_ESTIMATOR.fit(train_df, F.col("wet").cast("double"))


def predict(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``wet_probability`` to rows with a ``location_name`` and ``wet_before``."""
    return _PROBABILITY_ESTIMATOR.predict(df, model, "wet_probability")


def train(warehouse: Warehouse, daily: DataFrame, cutoff: date) -> DataFrame:
    """Fit on dates before ``cutoff``, and return the rest with their predicted probability and observed outcome."""
    labelled_df = materialize(examples(daily))
    train_df = labelled_df.filter(F.col("obs_date") < cutoff)
    scored = predict(
        labelled_df.filter(F.col("obs_date") >= cutoff),
        warehouse.replace(MODEL, fit(train_df)),
    )
    report_quality(
        warehouse,
        "rain",
        scored.withColumn("wet_share", train_df.selectExpr("avg(INT(wet))").scalar()),
        brier="avg(pow(wet_probability - INT(wet), 2))",
        baseline_brier="avg(pow(wet_share - INT(wet), 2))",
    )
    return scored.select(*DATE_KEY, "wet_probability", "wet")
