"""Streaming jobs that process landed responses and raw payloads."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.operators import ingest, payloads, raw
from skyledger.operators.hourly import current_hours
from skyledger.plans.quarantine import quarantining
from skyledger.schemas import LONG, STRING, TIMESTAMP_NTZ, columns
from skyledger.session import cached, materialize, spread
from skyledger.sources.tables import (
    HOURLY,
    RAW,
    REJECTED_PAYLOADS,
    REJECTED_RESPONSES,
    Table,
    by_day,
)
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.sink import build_exactly_once_writer
from skyledger.streaming.touched import AffectedDays

# Tracks the source file ID for each raw key, so a late-arriving older file cannot overwrite newer data.
RAW_FILES = Table(
    "raw_files",
    columns(
        location_name=STRING,
        ingest_ts_utc=TIMESTAMP_NTZ,
        nameless_id=LONG,
        file_id=LONG,
    ),
    RAW.partition_by,
)
# Streaming rewrites partitions far more often than the daily job, so it creates the table with daily partitions.
_HOURLY_BY_DAY = replace(HOURLY, partition_by=by_day("obs_ts_utc"))
INGEST_SPANS = Table(
    "ingest_spans",
    columns(location_name=STRING, first_seen=TIMESTAMP_NTZ, last_seen=TIMESTAMP_NTZ),
)
INGEST_GAPS = Table(
    "silences",
    columns(
        location_name=STRING,
        last_seen=TIMESTAMP_NTZ,
        resumed_at=TIMESTAMP_NTZ,
        silent_seconds=LONG,
    ),
)


def merge_responses(landed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert responses into the raw table, keeping the highest file ID per key regardless of arrival order."""

    def merge_max_file_ids(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(incoming_df.select(existing_df.columns))
        return combined_df.groupBy(*ingest.RESPONSE_KEY).agg(
            F.max("file_id").alias("file_id")
        )

    def process_batch(store: Warehouse, batch_df: DataFrame, load_id: str) -> None:
        with cached(ingest.validate_responses(batch_df)) as validated_df:
            with quarantining(
                store,
                REJECTED_RESPONSES,
                validated_df.filter("reason IS NOT NULL"),
                load_id,
            ):
                incoming_df = materialize(ingest.deduplicate_responses(validated_df))
                partitions = RAW.partitions_of(incoming_df)
                store.upsert(
                    RAW,
                    ingest.filter_newer_responses(
                        incoming_df, store.read(RAW_FILES, partitions)
                    ),
                    ingest.merge_raw,
                    partitions,
                )
                store.upsert(RAW_FILES, incoming_df, merge_max_file_ids, partitions)

    return build_exactly_once_writer(
        landed, warehouse, "merge_responses", process_batch
    )


def unpack_payloads(raw_rows: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the latest payload values into the hourly table, using each payload's ingest time as the load time."""

    def process_batch(store: Warehouse, batch_df: DataFrame, load_id: str) -> None:
        with cached(payloads.validate_payloads(spread(batch_df))) as validated_df:
            with quarantining(
                store,
                REJECTED_PAYLOADS,
                validated_df.filter("reason IS NOT NULL"),
                load_id,
            ):
                hourly_df = payloads.hourly_rows(validated_df.filter("reason IS NULL"))
                table = store.as_stored(_HOURLY_BY_DAY)
                AffectedDays(
                    store, table, hourly_df, ["location_name"], "obs_ts_utc"
                ).merge(current_hours)

    return build_exactly_once_writer(
        raw_rows, warehouse, "unpack_payloads", process_batch
    )


def alert_silences(
    raw_rows: DataFrame, warehouse: Warehouse, patience: timedelta = timedelta(hours=26)
) -> DataStreamWriter:
    """Maintain a table of ingestion gaps, where no payload arrived for a location for longer than ``patience``.

    Any payload advances event time for all locations, and a late payload may split or remove a gap. Alerts are
    therefore recomputed from the spans of continuous ingestion; a location with no gaps needs only one span row.
    """

    def process_batch(store: Warehouse, batch_df: DataFrame, _: str) -> None:
        spans_df = store.replace(
            INGEST_SPANS,
            raw.merge_spans(store.read(INGEST_SPANS).unionByName(batch_df), patience),
        )
        store.replace(INGEST_GAPS, raw.silences(spans_df, patience))

    return build_exactly_once_writer(
        raw.ingest_spans(raw_rows), warehouse, "alert_silences", process_batch
    )
