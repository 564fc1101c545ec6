"""Create and list warehouse tables, and register them as SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.operators.records import build_staging_model
from skyledger.plans.daily_run import PROGRESS_KEY
from skyledger.plans.marts import STAGING_VIEW
from skyledger.schemas import INT, STRING, columns
from skyledger.session import create_local_df
from skyledger.sources.tables import (
    DAILY,
    FINAL,
    FORECAST,
    HOURLY,
    RAW,
    RAW_STAGE,
    Table,
)
from skyledger.sources.warehouse import Warehouse

_COLUMN_LISTING_SCHEMA = columns(
    table_name=STRING, column_name=STRING, column_position=INT, data_type=STRING
)


def create_tables(warehouse: Warehouse) -> None:
    """Create or truncate the five main tables, and create the raw staging table if it does not exist.

    Also resets the daily job's checkpoint, so any run can be reprocessed.
    """
    with warehouse.transaction():
        warehouse.set_mark(PROGRESS_KEY, None)
        for table in (RAW, HOURLY, DAILY, FORECAST, FINAL):
            warehouse.create(table)
        if not warehouse.exists(RAW_STAGE):
            warehouse.create(RAW_STAGE)


def register_existing_table(warehouse: Warehouse, table: Table, path: str) -> None:
    """Register existing Parquet files as a table's initial data, after validating that they have its columns."""
    table.check_columns(warehouse.spark.read.parquet(path))
    warehouse.adopt(table, path)


def list_columns(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of each stored table."""
    rows = [
        (table.name, field.name, position, field.dataType.simpleString())
        for table in warehouse.tables()
        for position, field in enumerate(table.schema, start=1)
    ]
    return create_local_df(warehouse.spark, rows, _COLUMN_LISTING_SCHEMA)


def publish_views(warehouse: Warehouse) -> None:
    """Register each table's current snapshot as a temp view of the same name, along with the staging view.

    Time-partitioned tables also expose a ``part`` column with the start date of each row's partition.
    """
    for table in warehouse.tables():
        df = (
            warehouse.read_partitioned(table)
            if table.partition_by.grain
            else warehouse.read(table)
        )
        df.createOrReplaceTempView(table.name)
    build_staging_model(warehouse.read(FINAL)).createOrReplaceTempView(STAGING_VIEW)
