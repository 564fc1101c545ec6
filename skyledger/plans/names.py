"""Canonicalize location names across the raw, hourly and daily tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.names import (
    build_canonical_names,
    count_name_collisions,
    apply_canonical_names,
)
from skyledger.session import materialize, side_by_side, step_scope
from skyledger.sources.tables import DAILY, HOURLY, RAW, SITES, Table
from skyledger.sources.warehouse import Warehouse


def unify_names(warehouse: Warehouse) -> DataFrame:
    """Atomically apply canonical location names to the three tables, without dropping or merging rows.

    Returns each table's original names with their ``canonical_name``, ``row_count`` and ``clashing_rows`` (rows whose
    key now collides with a row of another spelling). Only partitions containing a renamed row are rewritten.
    """
    tables = [warehouse.as_stored(table) for table in (RAW, HOURLY, DAILY)]
    report_key = ["table_name", "location_name"]
    with step_scope(warehouse.spark) as retain, warehouse.transaction(), side_by_side(
        warehouse.spark
    ) as submit:
        row_keys = reduce(
            DataFrame.union, [_read_keys(warehouse, table) for table in tables]
        )
        counts = materialize(
            row_keys.groupBy(report_key).agg(F.count("*").alias("row_count"))
        )
        name_mapping = materialize(build_canonical_names(counts, warehouse.read(SITES)))
        for table in tables:
            submit(
                _rename_locations,
                warehouse,
                table,
                name_mapping.filter("location_name != canonical_name"),
            )
        report = (
            counts.join(name_mapping, "location_name")
            .join(count_name_collisions(row_keys, name_mapping), report_key, "left")
            .fillna(0, "clashing_rows")
        )
        return retain(
            report.select(*report_key, "canonical_name", "row_count", "clashing_rows")
        )


def _read_keys(warehouse: Warehouse, table: Table) -> DataFrame:
    time_col = F.col(table.partition_by.column).cast("timestamp_ntz").alias("time")
    named_rows = warehouse.read(table).filter("location_name IS NOT NULL")
    return named_rows.select(
        F.lit(table.name).alias("table_name"), "location_name", time_col
    )


def _rename_locations(warehouse: Warehouse, table: Table, changes: DataFrame) -> None:
    if affected_partitions := table.partitions_of(
        warehouse.read(table).join(changes, "location_name", "left_semi")
    ):
        warehouse.replace(
            table,
            apply_canonical_names(warehouse.read(table, affected_partitions), changes),
            affected_partitions,
        )
