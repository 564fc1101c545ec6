"""Streaming jobs that ingest and score forecasts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.times import DAY
from skyledger.operators.forecasts import (
    ISSUE_KEY,
    TARGET_KEY,
    issue_values,
    filter_issued_before_target,
    last_deliveries,
    get_latest_observations,
    observed_temps,
    validate_forecasts,
    join_actuals,
)
from skyledger.operators.ranking import get_top_row_per_group
from skyledger.operators.skew import by_key, day_key, get_grouping_columns
from skyledger.plans.quarantine import quarantining
from skyledger.schemas import POINT, DOUBLE, STRING, TIMESTAMP_NTZ, columns
from skyledger.sources.tables import FORECAST, REJECTED_FORECASTS, Table, by_day
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.sink import build_exactly_once_writer
from skyledger.streaming.touched import AffectedDays

_FORECAST_KEY_SCHEMA = columns(
    lat=DOUBLE,
    lon=DOUBLE,
    forecast_ts_utc=TIMESTAMP_NTZ,
    model_name=STRING,
    issued_ts_utc=TIMESTAMP_NTZ,
)

# Log of predicted and observed values. Observation rows have a null model name and issue time.
SCORING_LOG = Table(
    "scoring_log",
    columns(_FORECAST_KEY_SCHEMA, value=DOUBLE, load_ts_utc=TIMESTAMP_NTZ),
    by_day("forecast_ts_utc"),
)
FORECAST_ERRORS = Table(
    "forecast_errors",
    columns(
        _FORECAST_KEY_SCHEMA, pred_temp_c=DOUBLE, temp_c=DOUBLE, forecast_error=DOUBLE
    ),
    SCORING_LOG.partition_by,
)


def take_in_forecasts(forecasts: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Validate incoming forecasts and upsert them into the forecast table, keeping one row per issue key."""

    def process_batch(store: Warehouse, validated_df: DataFrame, load_id: str) -> None:
        with quarantining(
            store,
            REJECTED_FORECASTS,
            validated_df.filter("reason IS NOT NULL"),
            load_id,
        ):
            accepted_df = validated_df.filter("reason IS NULL").drop("reason")
            AffectedDays(store, FORECAST, accepted_df, POINT, "issued_ts_utc").merge(
                last_deliveries
            )

    return build_exactly_once_writer(
        validate_forecasts(forecasts), warehouse, "take_in_forecasts", process_batch
    )


def score_forecasts(
    forecasts: DataFrame,
    hourly: DataFrame,
    warehouse: Warehouse,
    horizon: timedelta = DAY,
) -> DataStreamWriter:
    """Maintain the error of every forecast within ``horizon`` that has a matching observation.

    A stream-stream join cannot retract a match that a correction supersedes. Instead, both streams are logged
    and the days affected by each micro-batch are recomputed from the log.
    """

    def get_latest_records(logged: DataFrame) -> DataFrame:
        return get_top_row_per_group(logged, ISSUE_KEY, ["load_ts_utc", "value"])

    def process_batch(store: Warehouse, batch_df: DataFrame, _: str) -> None:
        affected_days = AffectedDays(
            store, SCORING_LOG, batch_df, POINT, "forecast_ts_utc"
        )
        affected_days.rewrite(
            FORECAST_ERRORS,
            _compute_forecast_errors(affected_days.log(get_latest_records)),
        )

    predicted_df = filter_issued_before_target(forecasts, horizon).selectExpr(
        *ISSUE_KEY, "pred_temp_c AS value", "load_ts_utc"
    )
    observed_df = observed_temps(hourly).withColumnsRenamed(
        {"obs_ts_utc": "forecast_ts_utc", "temp_c": "value"}
    )
    combined_df = predicted_df.unionByName(observed_df, allowMissingColumns=True)
    return build_exactly_once_writer(
        combined_df, warehouse, "score_forecasts", process_batch
    )


def _compute_forecast_errors(logged: DataFrame) -> DataFrame:
    matched_df = by_key(
        logged,
        day_key(POINT, "forecast_ts_utc"),
        _match_actuals_by_window,
        _match_actuals_in_stages,
    )
    return matched_df.withColumn(
        "forecast_error", F.expr("pred_temp_c - temp_c")
    ).select(FORECAST_ERRORS.schema.names)


def _match_actuals_by_window(logged: DataFrame) -> DataFrame:
    """Match forecasts to actuals with a window. Rows are already co-located by target, so no shuffle is needed."""
    observation = F.when(F.col("model_name").isNull(), F.struct("load_ts_utc", "value"))
    actual_temp = F.max(observation).over(
        Window.partitionBy(get_grouping_columns(logged, *TARGET_KEY))
    )["value"]
    matched_df = logged.withColumn("temp_c", actual_temp).filter(
        "model_name IS NOT NULL AND temp_c IS NOT NULL"
    )
    return issue_values(matched_df.withColumnRenamed("value", "pred_temp_c"))


def _match_actuals_in_stages(logged: DataFrame) -> DataFrame:
    is_observed = F.col("model_name").isNull()
    predicted_df = logged.filter(~is_observed).withColumnRenamed("value", "pred_temp_c")
    observed_df = logged.filter(is_observed).withColumnsRenamed(
        {"forecast_ts_utc": "obs_ts_utc", "value": "temp_c"}
    )
    return issue_values(
        join_actuals(predicted_df, get_latest_observations(observed_df))
    )
