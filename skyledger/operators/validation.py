"""Data quality checks on loaded tables. Each returns a report with one row per check and a ``passed`` column."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.errors import ValidationError
from skyledger.functions.values import all_not_null
from skyledger.operators.ingest import RAW_KEY

log = logging.getLogger(__name__)

# The columns that must never be null, for the staging view and each mart.
REQUIRED_COLUMNS = {
    "staging": ["event_ts_utc", "event_date", "lat", "lon", "record_type"],
    "daily_summary": ["event_date", "lat", "lon"],
    "temp_trends": ["event_date", "lat", "lon"],
    "location_summary": ["lat", "lon"],
}


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``. Rows are weighted by the ``copies`` column if present."""

    def count_rows(df: DataFrame) -> Column:
        return F.zeroifnull(F.sum("copies")) if "copies" in df.columns else F.count("*")

    counts = [
        df.agg(F.lit(name).alias("table_name"), count_rows(df).alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, counts)


def build_load_report(
    raw: DataFrame, hourly: DataFrame, daily: DataFrame, final: DataFrame
) -> DataFrame:
    """Check that the four loaded tables are non-empty. Duplicate raw keys are counted but never fail the load."""
    non_empty_checks = count_table_rows(
        {"raw": raw, "hourly": hourly, "daily": daily, "final": final}
    ).selectExpr(
        "table_name || '_rows' AS check_name",
        "row_count AS observed",
        "row_count > 0 AS passed",
    )
    duplicate_keys = raw.groupBy(*RAW_KEY).count().filter(F.col("count") > 1)
    return non_empty_checks.union(
        duplicate_keys.agg(F.lit("raw_duplicate_keys"), F.count("*"), F.lit(True))
    )


def not_null(model_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each of ``columns`` in a single pass over the rows that contain any.

    Rows are weighted by the ``copies`` column if present.
    """
    weight = F.col("copies") if "copies" in df.columns else F.lit(1)
    null_counts = df.filter(~all_not_null(*columns)).agg(
        *[
            F.zeroifnull(F.sum(F.when(F.col(name).isNull(), weight))).alias(name)
            for name in columns
        ]
    )
    return null_counts.unpivot([], list(columns), "column_name", "failing_rows").select(
        F.lit(model_name).alias("model_name"),
        "*",
        (F.col("failing_rows") == 0).alias("passed"),
    )


def build_not_null_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """Check each model's required columns for nulls."""
    reports = [
        not_null(name, df, REQUIRED_COLUMNS[name]) for name, df in models.items()
    ]
    return reduce(DataFrame.union, reports)


def enforce_checks(report: DataFrame) -> list[dict]:
    """Log and return all checks in a report; raise ``ValidationError`` if any failed."""
    checks = [row.asDict() for row in report.collect()]
    for check in checks:
        log.info("Check %s", check)
    failures = [
        ", ".join(
            f"{field}={value}" for field, value in check.items() if field != "passed"
        )
        for check in checks
        if not check["passed"]
    ]
    if failures:
        raise ValidationError("Failed checks: " + "; ".join(failures))
    return checks
