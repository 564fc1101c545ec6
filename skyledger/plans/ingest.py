"""Ingestion and deduplication for the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger import schemas
from skyledger.operators.ingest import (
    merge_raw,
    validate_responses,
    deduplicate_responses,
)
from skyledger.operators.raw import deduplicate_reruns, compute_dedup_savings
from skyledger.plans.quarantine import quarantining
from skyledger.session import cached
from skyledger.sources.tables import RAW, RAW_STAGE, REJECTED_RESPONSES
from skyledger.sources.warehouse import Warehouse


def ingest_responses(warehouse: Warehouse, landed: DataFrame, load_id: str) -> None:
    """Stage the valid responses and upsert them into their daily partitions of the raw table.

    Raises ``EmptyLoadError`` if no response is valid. On any failure, both tables are left unchanged.
    """
    with cached(validate_responses(landed), for_joins=False) as validated:
        with quarantining(
            warehouse,
            REJECTED_RESPONSES,
            validated.filter("reason IS NOT NULL"),
            load_id,
            first=True,
        ):
            staged = deduplicate_responses(validated).select(schemas.RAW.names)
            warehouse.upsert(
                RAW, warehouse.replace(RAW_STAGE, staged, allow_empty=False), merge_raw
            )


def drop_reruns(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the raw table, keeping the earliest copy of each payload, and return a savings report."""
    with warehouse.transaction():
        return compute_dedup_savings(
            warehouse.replace(RAW, deduplicate_reruns(warehouse.read(RAW)))
        )
