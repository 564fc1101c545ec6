"""Table definitions and partitioning for the daily job."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.errors import LoadError
from skyledger.schemas import STRING, columns

# Spark's partition name for rows with a null partition value.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MAX_DAYS_PER_GRAIN = {"day": 1, "week": 7, "month": 31}


class Partitioning(NamedTuple):
    """Partition spec: a time column with a day, week or month ``grain``, or a low-cardinality expression with none."""

    column: str
    grain: str | None = None


UNPARTITIONED = Partitioning("'all'")


def partition_name(value: date | str | None) -> str:
    """Convert a partition value to its partition name."""
    return DEFAULT_PARTITION if value is None else str(value)


@dataclass(frozen=True)
class Table:
    """Definition of a warehouse table. Time-based partitions are named after their start date."""

    name: str
    schema: StructType
    partition_by: Partitioning = UNPARTITIONED

    @property
    def partition(self) -> Column:
        """The expression that computes a row's partition value."""
        column, grain = self.partition_by
        if grain is None:
            return F.expr(column)
        return (
            F.to_date(column) if grain == "day" else F.trunc(F.to_date(column), grain)
        )

    def check_columns(self, df: DataFrame) -> None:
        """Raise ``LoadError`` if any table column is missing from ``df`` or has a different type."""
        actual_types = dict(df.dtypes)
        if mismatched := [
            field.name
            for field in self.schema
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]:
            raise LoadError(
                f"Columns of table {self.name} are missing or of another type: {mismatched}."
            )

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Return a predicate for rows in the given partitions. It is never null and supports Parquet pushdown."""
        column, grain = self.partition_by
        non_null_partitions = sorted(set(partitions) - {DEFAULT_PARTITION})
        if grain is None:
            predicate = F.expr(column).isin(non_null_partitions)
        else:
            data_type = self.schema[column].dataType.simpleString()
            range_predicates = [
                f"{column} >= CAST(DATE '{first}' AS {data_type}) "
                f"AND {column} < CAST(DATE '{last}' + INTERVAL 1 {grain} AS {data_type})"
                for first, last in _find_contiguous_ranges(
                    non_null_partitions, _MAX_DAYS_PER_GRAIN[grain]
                )
            ]
            predicate = F.expr(" OR ".join(range_predicates) or "false")
        is_null = F.expr(column).isNull()
        return (
            is_null | predicate
            if DEFAULT_PARTITION in partitions
            else ~is_null & predicate
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partitions in ``df``. Safe to collect, as the date range bounds their number."""
        return sorted(
            partition_name(value)
            for (value,) in df.select(self.partition).distinct().collect()
        )


def _find_contiguous_ranges(
    partitions: list[str], max_step_days: int
) -> list[list[date]]:
    """Group sorted date partitions into contiguous ``[first, last]`` ranges."""
    ranges = []
    for start in map(date.fromisoformat, partitions):
        if ranges and (start - ranges[-1][1]).days <= max_step_days:
            ranges[-1][1] = start
        else:
            ranges.append([start, start])
    return ranges


def by_day(time_col: str) -> Partitioning:
    """Partition by the date of a column."""
    return Partitioning(time_col, "day")


def by_week(time_col: str) -> Partitioning:
    """Partition by the week of a column."""
    return Partitioning(time_col, "week")


def by_month(time_col: str) -> Partitioning:
    """Partition by the month of a column."""
    return Partitioning(time_col, "month")


def _quarantine_table(name: str, schema: StructType) -> Table:
    return Table(
        name, columns(schema, reason=STRING, load_id=STRING), Partitioning("load_id")
    )


SITES = Table("sites", schemas.SITES)
RAW = Table("raw", schemas.RAW, by_day("ingest_ts_utc"))
RAW_STAGE = Table("raw_stage", schemas.RAW)
HOURLY = Table("hourly", schemas.HOURLY, by_week("obs_ts_utc"))
DAILY = Table("daily", schemas.DAILY, by_month("obs_date"))
FORECAST = Table("forecast", schemas.FORECAST, by_day("issued_ts_utc"))
FINAL = Table("final", schemas.FINAL, by_week("event_ts_utc"))

DAILY_SUMMARY = Table("daily_summary", schemas.DAILY_SUMMARY, by_week("event_date"))
TEMP_TRENDS = Table("temp_trends", schemas.TEMP_TRENDS, by_month("event_date"))
LOCATION_SUMMARY = Table("location_summary", schemas.LOCATION_SUMMARY)

# Current versions (null valid_to) go to the default partition; versions closed by earlier runs are never rewritten.
HISTORY = Table("final_history", schemas.HISTORY, by_day("valid_to"))

RAW_ARCHIVE = Table("raw_archive", RAW.schema, RAW.partition_by)
HISTORY_ARCHIVE = Table("history_archive", HISTORY.schema, HISTORY.partition_by)

REJECTED_RESPONSES = _quarantine_table("rejected_responses", schemas.LANDED_PAYLOADS)
REJECTED_PAYLOADS = _quarantine_table("rejected_payloads", schemas.RAW)
REJECTED_FORECASTS = _quarantine_table("rejected_forecasts", schemas.FORECAST)
REJECTED_RECORDS = _quarantine_table("rejected_records", schemas.FINAL)
REJECTED_VERSIONS = _quarantine_table("rejected_versions", schemas.FINAL)
QUARANTINE_TABLES = [
    REJECTED_RESPONSES,
    REJECTED_PAYLOADS,
    REJECTED_FORECASTS,
    REJECTED_RECORDS,
    REJECTED_VERSIONS,
]
