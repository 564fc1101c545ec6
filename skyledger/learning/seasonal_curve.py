"""Fit an annual temperature cycle with a linear trend independently for each location."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.linalg import lower_triangle, solve_symmetric
from skyledger.functions.values import total, with_non_inlined_column
from skyledger.operators.daily import DATE_KEY
from skyledger.operators.ranking import get_latest_value
from skyledger.operators.skew import per_location
from skyledger.schemas import LONG, DOUBLE, STRING, columns
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

MODEL = Table(
    "seasonal_curves",
    columns(
        location_name=STRING,
        days=LONG,
        base_temp=DOUBLE,
        trend_per_year=DOUBLE,
        cos_coef=DOUBLE,
        sin_coef=DOUBLE,
        rmse=DOUBLE,
    ),
)

YEAR_ZERO = date(2024, 1, 1)
DAYS_PER_YEAR = 365.25


def _build_regression_terms(date_col: Column) -> dict[str, Column]:
    """Return the regression terms for a date, keyed by coefficient name."""
    years = F.datediff(date_col, F.lit(YEAR_ZERO)) / DAYS_PER_YEAR
    return {
        "trend_per_year": years,
        "cos_coef": F.cos(years * math.tau),
        "sin_coef": F.sin(years * math.tau),
    }


def curve_temp(date_col: Column) -> Column:
    """Return the fitted temperature for a date. Rows must include the location's coefficient columns."""
    return F.col("base_temp") + total(
        F.col(name) * term for name, term in _build_regression_terms(date_col).items()
    )


@per_location
def fit(daily: DataFrame, min_days: int = 365) -> DataFrame:
    """Compute least-squares coefficients and ``rmse`` for each location with at least ``min_days`` daily means."""
    terms = _build_regression_terms(F.col("obs_date"))
    term_names = list(terms)
    moments = (
        get_latest_value(daily, DATE_KEY, "temp_mean")
        .withColumns(terms)
        .groupBy("location_name")
        .agg(
            F.count("*").alias("days"),
            F.struct(
                *[F.avg(name).alias(name) for name in [*term_names, "temp_mean"]]
            ).alias("means"),
            lower_triangle(term_names, F.covar_pop).alias("covariance"),
            F.array(*[F.covar_pop(name, "temp_mean") for name in term_names]).alias(
                "with_temp"
            ),
            # The collected list is bounded: at most one value per calendar date.
            F.collect_list(F.struct("obs_date", "temp_mean")).alias("values"),
        )
        .filter(F.col("days") >= min_days)
    )
    intercept = F.col("means.temp_mean") - total(
        F.col(name) * F.col("means")[name] for name in term_names
    )
    # Sum the squared residuals directly. Deriving the sum from variances would lose precision for a close fit.
    residual_sum_squares = F.aggregate(
        "values",
        F.lit(0.0),
        lambda acc, obs: acc + (obs["temp_mean"] - curve_temp(obs["obs_date"])) ** 2,
    )
    return (
        with_non_inlined_column(
            moments, "slopes", solve_symmetric("covariance", "with_temp")
        )
        .withColumns(
            {name: F.col("slopes")[index] for index, name in enumerate(term_names)}
        )
        .withColumn("base_temp", intercept)
        .select(
            "location_name",
            "days",
            "base_temp",
            *term_names,
            F.sqrt(residual_sum_squares / F.col("days")).alias("rmse"),
        )
    )


def train(warehouse: Warehouse, daily: DataFrame) -> DataFrame:
    """Fit, store and return the curves."""
    return warehouse.replace(MODEL, fit(daily))
