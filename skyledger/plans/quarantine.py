"""Quarantine handling for rows rejected during a load."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import as_utc
from skyledger.session import side_by_side
from skyledger.sources.tables import QUARANTINE_TABLES, Table
from skyledger.sources.warehouse import StagedWrite, Warehouse


def make_run_id(run_ts: datetime, job: str = "run") -> str:
    """Return a path-safe ID for a job's load at ``run_ts``."""
    return f"{job}-{as_utc(run_ts):%Y%m%dT%H%M%S}"


def write_with_quarantine(
    warehouse: Warehouse, table: Table, validated: DataFrame, load_id: str
) -> tuple[StagedWrite, StagedWrite]:
    """Stage the valid rows for ``table`` and the rejected rows (non-null ``reason``) in a single write."""
    with_load_id = validated.withColumn(
        "load_id", F.when(F.col("reason").isNotNull(), load_id)
    )
    return warehouse.draft(
        table, with_load_id, F.coalesce("load_id", table.partition.cast("string"))
    ).split(load_id)


def quarantine(
    warehouse: Warehouse, table: Table, rejected: DataFrame | StagedWrite, load_id: str
) -> None:
    """Write rejected rows and their ``reason`` to the ``load_id`` partition. A rerun overwrites only that partition.

    The rows are committed in a separate transaction, so they remain available for debugging if the load later fails.
    """
    if not isinstance(rejected, StagedWrite):
        rejected = rejected.withColumn("load_id", F.lit(load_id)).select(
            table.schema.names
        )
    warehouse.reopen().replace(table, rejected, [load_id])


@contextmanager
def quarantining(
    warehouse: Warehouse,
    table: Table,
    rejected: DataFrame | StagedWrite,
    load_id: str,
    *,
    first: bool = False,
) -> Iterator[None]:
    """Open a transaction that commits only after ``rejected`` has been written to quarantine.

    Set ``first`` to write the rows before the block runs if they share an unpopulated cache, or both would compute it.
    """
    with warehouse.transaction(), side_by_side(warehouse.spark) as submit:
        if first:
            quarantine(warehouse, table, rejected, load_id)
        else:
            submit(quarantine, warehouse, table, rejected, load_id)
        yield


def summarize_quarantine(warehouse: Warehouse) -> DataFrame:
    """Count quarantined rows by quarantine table, load and reason."""
    counts = [
        warehouse.read(table)
        .groupBy(F.lit(table.name).alias("table_name"), "load_id", "reason")
        .count()
        for table in QUARANTINE_TABLES
    ]
    return reduce(DataFrame.union, counts).withColumnRenamed("count", "row_count")


def clear_quarantines(warehouse: Warehouse) -> None:
    """Truncate the quarantine tables. Call this once their rows have been handled."""
    with warehouse.transaction():
        for table in QUARANTINE_TABLES:
            warehouse.create(table)
