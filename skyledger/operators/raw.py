"""Query, audit and deduplicate the raw table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import (
    DAY,
    SECOND,
    date_of,
    interval,
    timestamp_ntz_literal,
    step_number,
    steps_between,
)
from skyledger.functions.values import first_match
from skyledger.operators.ingest import RAW_KEY
from skyledger.operators.ranking import get_top_row_per_group
from skyledger.schemas import POINT
from skyledger.session import materialize
from skyledger.sources.tables import RAW

_TIE_BREAK_COLUMNS = ["response_json", "lat", "lon", "ingest_id", "api_url"]


def _payload_hash() -> Column:
    """Hash the payload into a 32-byte key to avoid grouping on kilobytes of JSON."""
    return F.unhex(F.sha2("response_json", 256)).alias("digest")


def newest_payload(raw_df: DataFrame) -> DataFrame:
    """Return the most recently ingested raw row, or no rows if the table is empty."""
    latest_ts = raw_df.select(F.max("ingest_ts_utc")).scalar()
    order = [F.desc(name) for name in ["location_name", *_TIE_BREAK_COLUMNS]]
    return raw_df.filter(F.col("ingest_ts_utc") == latest_ts).orderBy(*order).limit(1)


def get_latest_payload_per_location(raw_df: DataFrame) -> DataFrame:
    """Return the most recently ingested raw row for each named location.

    The latest timestamps come from the two key columns alone and prune partitions before payloads are read. They
    are materialized because Spark would otherwise estimate them to be as large as the payloads and shuffle both.
    """
    latest_df = materialize(
        raw_df.groupBy("location_name").agg(
            F.max("ingest_ts_utc").alias("ingest_ts_utc")
        )
    )
    pruned_df = raw_df.filter(RAW.in_partitions(RAW.partitions_of(latest_df.dropna())))
    return get_top_row_per_group(
        pruned_df.join(latest_df, RAW_KEY, "left_semi"),
        ["location_name"],
        _TIE_BREAK_COLUMNS,
    )


def find_duplicate_keys(raw_df: DataFrame) -> DataFrame:
    """Return duplicate merge keys, flagging those whose rows have conflicting coordinates or payloads."""
    return (
        raw_df.groupBy(*RAW_KEY, *POINT, _payload_hash())
        .count()
        .groupBy(*RAW_KEY)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
        .filter(F.col("row_count") > 1)
        .withColumn("conflicting", F.col("variants") > 1)
    )


def deduplicate_reruns(raw_df: DataFrame) -> DataFrame:
    """Keep the earliest row per location name, point and payload, adding the row count and last ingest time."""
    return (
        raw_df.groupBy(_payload_hash(), "location_name", *POINT)
        .agg(
            F.min(F.struct("ingest_ts_utc", "ingest_id", "api_url")).alias("earliest"),
            F.first("response_json").alias("response_json"),
            F.max("ingest_ts_utc").alias("last_ingest_ts_utc"),
            F.count("*").alias("copies"),
        )
        .select(
            "location_name",
            *POINT,
            "earliest.*",
            "response_json",
            "last_ingest_ts_utc",
            "copies",
            F.octet_length("response_json").cast("long").alias("json_bytes"),
        )
    )


def compute_dedup_savings(deduplicated_df: DataFrame) -> DataFrame:
    """Compute the bytes saved by ``deduplicate_reruns`` for each group of duplicates."""
    return deduplicated_df.select(
        "location_name",
        *POINT,
        F.col("ingest_ts_utc").alias("first_ingest_ts_utc"),
        "last_ingest_ts_utc",
        "copies",
        "json_bytes",
        (F.col("json_bytes") * (F.col("copies") - 1)).alias("bytes_saved"),
    )


def check_freshness(
    raw_df: DataFrame,
    sites_df: DataFrame,
    checked_at: datetime,
    lookback_days: int = 7,
    stale_after: timedelta = DAY,
) -> DataFrame:
    """Return each location's last ingest before ``checked_at``, freshness status and count of recent missed days."""
    days_ago = F.datediff(
        date_of(timestamp_ntz_literal(checked_at)), date_of("ingest_ts_utc")
    )
    ingests_df = (
        raw_df.filter(
            F.col("location_name").isNotNull()
            & (F.col("ingest_ts_utc") < timestamp_ntz_literal(checked_at))
        )
        .groupBy(
            "location_name",
            F.when(days_ago.between(1, lookback_days), days_ago).alias("recent_day"),
        )
        .agg(F.max("ingest_ts_utc").alias("ingest_ts_utc"))
        .groupBy("location_name")
        .agg(
            F.max("ingest_ts_utc").alias("last_ingest_ts_utc"),
            F.count("recent_day").alias("days_seen"),
        )
    )
    status_conditions = {
        "unlisted": F.col("listed").isNull(),
        "never": F.col("last_ingest_ts_utc").isNull(),
        "stale": F.col("last_ingest_ts_utc")
        < timestamp_ntz_literal(checked_at - stale_after),
    }
    listed_df = sites_df.select("location_name", F.lit(True).alias("listed"))
    return listed_df.join(ingests_df, "location_name", "full").select(
        "location_name",
        "last_ingest_ts_utc",
        (lookback_days - F.coalesce("days_seen", F.lit(0)))
        .cast("int")
        .alias("missed_days"),
        first_match(status_conditions, "fresh").alias("status"),
    )


def ingest_spans(raw_df: DataFrame) -> DataFrame:
    """Convert each ingest with a location name to a (``first_seen``, ``last_seen``) span for ``merge_spans``."""
    return raw_df.filter(F.col("location_name").isNotNull()).selectExpr(
        "location_name", "ingest_ts_utc AS first_seen", "ingest_ts_utc AS last_seen"
    )


def merge_spans(spans_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each location's spans that are at most ``max_gap`` apart."""

    def merge_by_group(df: DataFrame, group_id: Column) -> DataFrame:
        bounds = [
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        ]
        return (
            df.withColumn("part", group_id)
            .groupBy("location_name", "part")
            .agg(*bounds)
            .drop("part")
        )

    # Spans that start in the same time bucket of width max_gap always merge, so only buckets need sorting.
    buckets_df = merge_by_group(spans_df, step_number("first_seen", max_gap))
    location_window = Window.partitionBy("location_name").orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        location_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    follows_gap = F.col("first_seen") - previous_end > interval(max_gap)
    return merge_by_group(
        buckets_df.withColumn("after_silence", follows_gap),
        F.count_if("after_silence").over(location_window),
    )


def silences(spans_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find ingestion gaps longer than ``max_gap`` in each location's merged spans.

    An ongoing gap has a null ``resumed_at`` and is measured up to the latest ingest across all locations.
    """
    resumed_at = F.lead("first_seen").over(
        Window.partitionBy("location_name").orderBy("first_seen")
    )
    latest_ts = spans_df.select(F.max("last_seen")).scalar()
    return (
        spans_df.withColumn("resumed_at", resumed_at)
        .withColumn("until", F.coalesce("resumed_at", latest_ts))
        .filter(F.col("until") - F.col("last_seen") > interval(max_gap))
        .select(
            "location_name",
            "last_seen",
            "resumed_at",
            steps_between("last_seen", "until", SECOND).alias("silent_seconds"),
        )
    )
