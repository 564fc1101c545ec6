"""Dashboard datasets, served from the stored marts and final table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import dashboards, records
from skyledger.sources.tables import DAILY_SUMMARY, FINAL, TEMP_TRENDS, Table
from skyledger.sources.warehouse import Warehouse


def build_datasets(
    warehouse: Warehouse, start: date, end: date
) -> dict[str, DataFrame]:
    """Build each chart's dataset for a date range, keyed by name. Partitions outside the range are pruned."""
    staging = records.build_staging_model(
        _read_date_range(warehouse, FINAL, start, end)
    )
    return {
        "trend_series": dashboards.trend_series(
            _read_date_range(warehouse, TEMP_TRENDS, start, end), start, end
        ),
        "range_series": dashboards.range_series(
            _read_date_range(warehouse, DAILY_SUMMARY, start, end), start, end
        ),
        "summary_kpis": dashboards.summary_kpis(staging, start, end),
        "records": records.filter_date_range(staging, start, end),
    }


def query_dashboard(warehouse: Warehouse, filters: DataFrame) -> DataFrame:
    """Return the series and headline metrics per user filter; see ``operators.dashboards.compute_filter_series``."""
    summary, trends, final = map(warehouse.read, (DAILY_SUMMARY, TEMP_TRENDS, FINAL))
    return dashboards.compute_filter_series(
        filters, summary, trends, records.build_staging_model(final)
    )


def _read_date_range(
    warehouse: Warehouse, table: Table, start: date, end: date
) -> DataFrame:
    first_partition = F.trunc(F.lit(start), table.partition_by.grain)
    return (
        warehouse.read_partitioned(table)
        .filter(F.col("part").between(first_partition, end))
        .drop("part")
    )
