"""Streaming jobs that process hourly observations."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger import schemas
from skyledger.functions.values import drop_missing
from skyledger.operators import daily, dashboards, history, marts, records
from skyledger.operators.hourly import HOUR_KEY
from skyledger.operators.ranking import top_rows
from skyledger.plans.quarantine import quarantining
from skyledger.schemas import INT, LONG, POINT, DOUBLE, TIMESTAMP_NTZ, columns
from skyledger.session import cached
from skyledger.sources.tables import REJECTED_RECORDS, TEMP_TRENDS, Table, by_day
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.sink import build_exactly_once_writer
from skyledger.streaming.touched import AffectedDays

_OBSERVATION_KEY_SCHEMA = columns(lat=DOUBLE, lon=DOUBLE, obs_ts_utc=TIMESTAMP_NTZ)

READING_LOG = Table(
    "reading_log",
    columns(**{name: schemas.HOURLY[name].dataType for name in daily.READING_COLUMNS}),
    by_day("obs_ts_utc"),
)
LIVE_DAILY = Table(
    "live_daily", columns(schemas.DAILY_WEATHER, readings=LONG), by_day("obs_date")
)

LOAD_LOG = Table(
    "load_log",
    columns(_OBSERVATION_KEY_SCHEMA, load_ts_utc=TIMESTAMP_NTZ, temp_c=DOUBLE),
    by_day("obs_ts_utc"),
)
OBSERVATION_HISTORY = Table(
    "observation_history",
    columns(
        _OBSERVATION_KEY_SCHEMA,
        version=INT,
        temp_c=DOUBLE,
        valid_from=TIMESTAMP_NTZ,
        valid_to=TIMESTAMP_NTZ,
    ),
    by_day("obs_ts_utc"),
)

SLIDING_KPIS = Table(
    "sliding_kpis",
    columns(
        lat=DOUBLE,
        lon=DOUBLE,
        window_start=TIMESTAMP_NTZ,
        window_end=TIMESTAMP_NTZ,
        obs_count=LONG,
        avg_temp=DOUBLE,
        min_temp=DOUBLE,
        max_temp=DOUBLE,
    ),
    by_day("window_start"),
)
# SLIDING_KPIS plus the sum and count columns needed to update the average incrementally.
_SLIDING_TOTALS = replace(
    SLIDING_KPIS, schema=columns(SLIDING_KPIS.schema, temp_sum=DOUBLE, temp_count=LONG)
)

TREND_TOTALS = Table("trend_totals", schemas.DAILY_TOTALS, TEMP_TRENDS.partition_by)


def roll_up_days(hourly: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain daily aggregates as hourly observations and their corrections arrive.

    A correction can invalidate a daily min or max, which a running aggregate cannot retract. Instead, readings
    are logged and the days affected by each micro-batch are re-aggregated from the log.
    """

    def process_batch(store: Warehouse, batch_df: DataFrame, _: str) -> None:
        affected_days = AffectedDays(
            store, READING_LOG, batch_df, ["location_name"], "obs_ts_utc"
        )
        affected_days.rewrite(
            LIVE_DAILY,
            daily.day_figures(affected_days.log(daily.current_readings)),
            "obs_date",
        )

    readings_df = drop_missing(hourly.select(READING_LOG.schema.names), *HOUR_KEY)
    return build_exactly_once_writer(
        readings_df, warehouse, "roll_up_days", process_batch
    )


def track_observations(hourly: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the SCD Type 2 history of observed temperatures.

    Loads with unchanged values stay in the log, as they may start a new version if an earlier load arrives late.
    """

    def process_batch(store: Warehouse, batch_df: DataFrame, _: str) -> None:
        affected_days = AffectedDays(store, LOAD_LOG, batch_df, POINT, "obs_ts_utc")
        affected_days.rewrite(
            OBSERVATION_HISTORY,
            history.build_observation_history(
                affected_days.log(history.observation_loads)
            ),
        )

    loads_df = drop_missing(
        hourly.select(LOAD_LOG.schema.names), *history.OBSERVATION_KEY
    )
    return build_exactly_once_writer(
        loads_df, warehouse, "track_observations", process_batch
    )


def publish_sliding_kpis(hourly: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain KPIs for each (lat, lon) point over 24-hour sliding windows.

    Each micro-batch's aggregates are merged into the stored totals for the affected days, so the query is stateless.
    """

    def process_batch(store: Warehouse, batch_df: DataFrame, _: str) -> None:
        with cached(dashboards.sliding_kpis(batch_df), for_joins=False) as kpis_df:
            AffectedDays(store, _SLIDING_TOTALS, kpis_df, POINT, "window_start").merge(
                dashboards.add_sliding_kpis
            )

    return build_exactly_once_writer(
        records.placed(records.to_observation_records(hourly)),
        warehouse,
        "publish_sliding_kpis",
        process_batch,
    )


def update_trends(
    hourly: DataFrame, forecasts: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Incrementally update the trends mart from the observation and forecast streams.

    A late record also affects the next six rows for its point, regardless of date gaps. Each point in a
    micro-batch is therefore recomputed from its daily totals, starting at the batch's earliest affected month.
    """

    def process_batch(store: Warehouse, batch_df: DataFrame, load_id: str) -> None:
        with quarantining(
            store, REJECTED_RECORDS, records.get_incomplete_records(batch_df), load_id
        ):
            with cached(
                marts.aggregate_records(
                    records.build_staging_model(records.placed(batch_df))
                )
            ) as batch_totals_df:
                _update_trends(store, batch_totals_df)

    return build_exactly_once_writer(
        records.union_records(hourly, forecasts),
        warehouse,
        "update_trends",
        process_batch,
    )


def _update_trends(warehouse: Warehouse, batch_totals_df: DataFrame) -> None:
    affected_months = TREND_TOTALS.partitions_of(batch_totals_df)
    if not affected_months:
        return
    totals_df = warehouse.read(TREND_TOTALS, affected_months).unionByName(
        batch_totals_df
    )
    warehouse.replace(
        TREND_TOTALS,
        marts.sum_totals(totals_df.groupBy(*marts.DAY_KEY)),
        affected_months,
    )

    affected_points_df = batch_totals_df.select(POINT).distinct()

    def read_affected_totals(partitions: list[str]) -> DataFrame:
        return warehouse.read(TREND_TOTALS, partitions).join(
            affected_points_df, POINT, "left_semi"
        )

    all_months = warehouse.partitions(TREND_TOTALS)
    start_index = all_months.index(affected_months[0])
    prior_months = all_months[:start_index]
    refresh_months = all_months[start_index:]
    lookback_df = top_rows(
        read_affected_totals(prior_months),
        POINT,
        [F.desc("event_date")],
        marts.TREND_WINDOW_ROWS - 1,
    ).drop("place")
    recomputed_df = marts.temp_trends(
        lookback_df.unionByName(read_affected_totals(refresh_months))
    )
    unaffected_df = warehouse.read(TEMP_TRENDS, refresh_months).join(
        affected_points_df, POINT, "left_anti"
    )
    warehouse.replace(
        TEMP_TRENDS,
        unaffected_df.unionByName(
            recomputed_df.filter(TEMP_TRENDS.in_partitions(refresh_months))
        ),
        refresh_months,
    )
