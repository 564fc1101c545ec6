"""Task size stays bounded as row counts grow, and shuffles keep related time series rows in the same partition."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from skyledger import Warehouse, schemas
from skyledger.learning import homogenize, next_day, sensor_anomalies
from skyledger.operators import dashboards, history, payloads, records, series, skew
from skyledger.operators.hourly import current_hours
from skyledger.session import TASK_SIZES, materialize, create_local_df
from skyledger.sources.inputs import input_path, read_input
from skyledger.sources.tables import HOURLY
from skyledger.streaming import forecasts, touched

PLACES, HOURS, TASK_ROWS = 400, 48, 400


@pytest.fixture
def hourly(spark):
    """Return two days of synthetic hourly readings for each location."""
    return (
        spark.range(PLACES * HOURS, numPartitions=4)
        .selectExpr(
            f"concat('place ', id DIV {HOURS}) AS location_name",
            f"timestampadd(HOUR, id % {HOURS}, TIMESTAMP_NTZ '2026-03-02 00:00:00') AS obs_ts_utc",
            f"id DIV {HOURS} / 10 AS lat",
            "1D AS lon",
            "DOUBLE(id % 7) AS temp_c",
            "150D AS rel_humidity_pct",
            "2D AS wind_speed_ms",
            "0D AS precip_mm",
            "TIMESTAMP_NTZ '2026-03-05 00:00:00' AS load_ts_utc",
        )
        .select(schemas.HOURLY.names)
    )


@pytest.fixture
def small_tasks(settings):
    settings({skew.BUSY_KEY_ROWS: "1000", skew.TASK_ROWS: str(TASK_ROWS)})


def max_rows_per_task(df) -> int:
    """Return the row count of the largest Spark partition."""
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_preview_sample_limits_rows_per_task(hourly, small_tasks, monkeypatch):
    task_sizes = []
    original_top_rows = dashboards.top_rows

    def top_rows_spy(df, *args):
        task_sizes.append(max_rows_per_task(df))
        return original_top_rows(df, *args)

    monkeypatch.setattr(dashboards, "top_rows", top_rows_spy)
    assert dashboards.preview_sample(hourly).count() == PLACES * HOURS
    assert max(task_sizes) < 3 * TASK_ROWS


@pytest.mark.parametrize("busy_rows", ["1", "1000000"])
def test_homogenize_shuffles_series_by_region_in_blocks(
    spark, settings, monkeypatch, busy_rows
):
    settings({skew.BUSY_KEY_ROWS: busy_rows})
    shuffle_row_counts = []

    def by_key_spy(df, *args):
        shuffle_row_counts.append(df.count())
        return skew.by_key(df, *args)

    monkeypatch.setattr(homogenize, "by_key", by_key_spy)
    sites_df = spark.range(5).selectExpr(
        "STRING(id) AS location_name", "10D AS lat", "20D AS lon"
    )
    daily_means_df = spark.range(1000).selectExpr(
        "STRING(id % 5) AS location_name",
        "date_add(DATE '2025-01-01', INT(id DIV 5)) AS obs_date",
        "sin(id DIV 5) + IF(id % 5 = 0 AND id >= 500, 3, 0) AS temp_mean",
    )
    shifts_df = (
        homogenize.fit(daily_means_df, sites_df)
        .dropna()
        .selectExpr("location_name", "STRING(start_date)")
    )
    assert shifts_df.collect() == [("0", "2025-04-11")]
    assert max(shuffle_row_counts) <= 40


def test_quality_flags_limit_rows_per_task(hourly, small_tasks):
    assert max_rows_per_task(series.compute_quality_flags(hourly)) < 3 * TASK_ROWS


def test_next_day_examples_limit_rows_per_task(hourly, small_tasks):
    assert max_rows_per_task(next_day.build_examples(hourly)) < 3 * TASK_ROWS


def count_split_days(df, timestamp_col) -> int:
    """Count the (point, date) groups that span more than one Spark partition."""
    point_days = df.withColumn("task", F.spark_partition_id()).groupBy(
        "lat", F.to_date(timestamp_col)
    )
    return (
        point_days.agg(F.count_distinct("task").alias("tasks"))
        .filter("tasks > 1")
        .count()
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_forecast_scoring_shuffles_once_above_broadcast_threshold(
    hourly, warehouse, monkeypatch
):
    monkeypatch.setattr(touched, "MOST_BROADCAST_DAYS", 0)
    obs_df = hourly.selectExpr(
        "lat", "lon", "obs_ts_utc AS forecast_ts_utc", "temp_c AS value", "load_ts_utc"
    )
    forecast_cols = {
        "model_name": F.lit("model"),
        "issued_ts_utc": F.expr("forecast_ts_utc - INTERVAL 1 HOUR"),
    }
    combined_df = obs_df.withColumns(forecast_cols).unionByName(
        obs_df, allowMissingColumns=True
    )
    corrected_df = combined_df.filter("lat = 0 AND model_name IS NULL").withColumn(
        "value", F.col("value") + 1
    )
    for batch_df in (combined_df, corrected_df):
        days = touched.AffectedDays(
            warehouse, forecasts.SCORING_LOG, batch_df, schemas.POINT, "forecast_ts_utc"
        )
        errors_df = forecasts._compute_forecast_errors(days.log(lambda df: df))
        assert get_executed_plan(errors_df).count("Exchange") == 1
        days.rewrite(forecasts.FORECAST_ERRORS, errors_df)
    counts_df = (
        warehouse.read(forecasts.FORECAST_ERRORS).groupBy("forecast_error").count()
    )
    assert dict(counts_df.collect()) == {-1: HOURS, 0: (PLACES - 1) * HOURS}


def test_second_snapshot_colocates_rows_by_point_and_day(spark, hourly, small_tasks):
    history_df = create_local_df(spark, [], schemas.HISTORY)
    for run_ts in (datetime(2026, 3, 31), datetime(2026, 4, 1)):
        final_df = records.with_load_timestamp(
            records.to_observation_records(hourly), run_ts
        )
        history_df = history.build_snapshot(
            materialize(history_df), final_df, run_ts, history.VALUES_AND_LOAD_TIME
        ).drop("reason")
    assert history_df.count() == 2 * PLACES * HOURS
    assert count_split_days(history_df, "event_ts_utc") == 0


def test_sensor_features_limit_rows_per_task(hourly, small_tasks):
    assert (
        max_rows_per_task(sensor_anomalies._compute_block_features(hourly))
        < 3 * TASK_ROWS
    )


@pytest.fixture
def plain_session(spark):
    """Return a session with Spark's default task size settings."""
    session = spark.newSession()
    for key in TASK_SIZES:
        session.conf.unset(key)
    return session


def test_read_input_configures_task_sizes_unless_overridden(
    plain_session, hourly, tmp_path
):
    hourly.write.parquet(input_path(tmp_path, "hourly_obs"))
    overrides = {"spark.sql.files.openCostInBytes": "2m"}
    plain_session.conf.set(*overrides, *overrides.values())
    assert read_input(plain_session, tmp_path, "hourly_obs").count() == PLACES * HOURS
    assert {
        key: plain_session.conf.get(key) for key in TASK_SIZES
    } == TASK_SIZES | overrides


def test_warehouse_configures_task_sizes_on_external_session(plain_session, tmp_path):
    assert Warehouse(plain_session, str(tmp_path)).read(HOURLY).isEmpty()
    assert {key: plain_session.conf.get(key) for key in TASK_SIZES} == TASK_SIZES


def test_tables_use_zstd_compression_unless_overridden(hourly, warehouse, settings):
    assert all(
        file.endswith(".zstd.parquet")
        for file in warehouse.replace(HOURLY, hourly).inputFiles()
    )
    settings({"spark.sql.parquet.compression.codec": "snappy"})
    assert all(
        file.endswith(".snappy.parquet")
        for file in warehouse.replace(HOURLY, hourly).inputFiles()
    )


def test_changes_only_snapshot_colocates_rows_by_point_and_day(
    spark, hourly, small_tasks
):
    records_df = records.union_records(
        hourly, create_local_df(spark, [], schemas.FORECAST)
    )
    empty_df = create_local_df(spark, [], schemas.HISTORY)
    history_df = history.build_snapshot(
        empty_df, records_df, datetime(2026, 4, 1), history.VALUES, changes_only=True
    )
    assert count_split_days(history_df, "event_ts_utc") == 0


def test_observation_history_colocates_rows_by_point_and_day(hourly, small_tasks):
    assert (
        count_split_days(history.build_observation_history(hourly), "obs_ts_utc") == 0
    )


@pytest.mark.parametrize(
    "most_days, busy_rows", [(1000, "1000"), (0, "1000"), (0, "1")]
)
def test_merge_deduplicates_only_affected_days_with_any_strategy(
    hourly, warehouse, settings, monkeypatch, most_days, busy_rows
):
    settings({skew.BUSY_KEY_ROWS: busy_rows})
    monkeypatch.setattr(touched, "MOST_BROADCAST_DAYS", most_days)
    existing_df = hourly.filter("lat < 0.25").replace("place 2", None)
    warehouse.replace(HOURLY, existing_df.union(existing_df))
    batch_df = hourly.filter("lat = 0 AND day(obs_ts_utc) = 2").withColumn(
        "temp_c", F.lit(30.0)
    )
    touched.AffectedDays(
        warehouse, HOURLY, batch_df, ["location_name"], "obs_ts_utc"
    ).merge(current_hours)
    counts_df = (
        warehouse.read(HOURLY)
        .groupBy("location_name")
        .agg(F.count("*"), F.expr("count_if(temp_c = 30)"))
    )
    assert set(counts_df.collect()) == {
        ("place 0", 72, 24),
        ("place 1", 96, 0),
        (None, 96, 0),
    }


def test_merge_shuffles_once_above_broadcast_threshold(
    hourly, warehouse, small_tasks, monkeypatch
):
    monkeypatch.setattr(touched, "MOST_BROADCAST_DAYS", 0)
    warehouse.replace(HOURLY, hourly)
    written_dfs = []
    monkeypatch.setattr(
        warehouse, "replace", lambda table, df, partitions: written_dfs.append(df)
    )
    touched.AffectedDays(
        warehouse, HOURLY, hourly, ["location_name"], "obs_ts_utc"
    ).merge(current_hours)
    assert len(written_dfs[0].collect()) == PLACES * HOURS
    assert "ReusedExchange" in get_executed_plan(
        written_dfs[0]
    ) and "Join" not in get_executed_plan(written_dfs[0])
    assert count_split_days(written_dfs[0], "obs_ts_utc") == 0


def test_snapshot_shuffles_each_value_once(spark, hourly):
    empty_df = create_local_df(spark, [], schemas.HISTORY)
    final_df = records.to_observation_records(hourly)
    history_df = history.build_snapshot(
        empty_df, final_df, datetime(2026, 4, 1), history.VALUES_AND_LOAD_TIME
    )
    _, pre_shuffle_plan = get_executed_plan(history_df).split("Exchange")
    assert "struct(" not in pre_shuffle_plan


def test_revision_tasks_are_sized_by_hourly_rows_not_payload_count(hourly, small_tasks):
    timestamps = F.lit(
        [f"2026-03-{2 + hour // 24:02}T{hour % 24:02}:00" for hour in range(HOURS)]
    )
    measure_cols = [
        F.array_repeat("temp_c", HOURS).alias(key)
        for key in payloads.MEASURE_KEYS.values()
    ]
    payload_json = F.to_json(
        F.struct(F.struct(timestamps.alias("time"), *measure_cols).alias("hourly"))
    )
    fetches_df = hourly.filter("hour(obs_ts_utc) = 0").withColumnRenamed(
        "obs_ts_utc", "ingest_ts_utc"
    )
    raw_df = fetches_df.select(
        "location_name",
        "ingest_ts_utc",
        *schemas.POINT,
        payload_json.alias("response_json"),
    )
    assert max_rows_per_task(payloads.find_temperature_revisions(raw_df)) < TASK_ROWS


def test_only_rejected_payloads_retain_response_json(spark):
    valid_json = json.dumps(
        {
            "hourly": {
                "time": ["2026-03-02T00:00"],
                **dict.fromkeys(payloads.MEASURE_KEYS.values(), [1]),
            }
        }
    )
    rows = [("a", valid_json), (None, valid_json), ("b", "{}")]
    raw_df = create_local_df(
        spark,
        rows,
        schemas.columns(location_name=schemas.STRING, response_json=schemas.STRING),
    )
    validated_df = payloads.validate_payloads(raw_df).select("reason", "response_json")
    assert dict(validated_df.collect()) == {
        None: None,
        "no_name": valid_json,
        "no_hourly": "{}",
    }


def count_sorts(df) -> int:
    """Count the Sort operators in the physical plan. Each one buffers a copy of its task's rows."""
    return get_executed_plan(df).count("- Sort [")


def test_quality_flags_use_one_sort(hourly):
    assert count_sorts(series.compute_quality_flags(hourly)) == 1


@pytest.mark.parametrize("busy_rows", ["1", "1000000"])
def test_stuck_run_ends_at_gap_or_off_hour_temperature_but_ignores_other_readings(
    hourly, settings, busy_rows
):
    settings({skew.BUSY_KEY_ROWS: busy_rows})
    constant_df = hourly.filter(
        "lat = 0 AND day(obs_ts_utc) = 2 AND hour(obs_ts_utc) != 6"
    ).withColumn("temp_c", F.lit(5.0))
    half_hour_cols = {
        "obs_ts_utc": F.expr("obs_ts_utc + INTERVAL 30 MINUTES"),
        "temp_c": F.expr("IF(hour(obs_ts_utc) = 11, temp_c, NULL)"),
    }
    flags_df = series.compute_quality_flags(
        constant_df.union(
            constant_df.filter("hour(obs_ts_utc) IN (2, 11)").withColumns(
                half_hour_cols
            )
        )
    )
    stuck_hours = [
        row.obs_ts_utc.hour for row in flags_df.filter("flag = 'stuck'").collect()
    ]
    assert sorted(stuck_hours) == [*range(6), *range(12, 24)]


def test_next_day_examples_sort_once_by_time_of_day_and_once_by_date(hourly):
    assert count_sorts(next_day.build_examples(hourly)) == 2


def test_sensor_features_use_one_sort(hourly):
    assert count_sorts(sensor_anomalies._compute_block_features(hourly)) == 1


def test_run_length_excludes_trailing_missing_hours(hourly):
    constant_df = hourly.filter("lat = 0 AND hour(obs_ts_utc) < 3").withColumn(
        "temp_c", F.lit(5.0)
    )
    assert [
        row.run_length for row in sensor_anomalies.features(constant_df).collect()
    ] == [3] * 6


def test_columns_that_vary_within_a_day_are_adjacent_in_snapshot_shuffle(
    spark, hourly, monkeypatch
):
    shuffle_inputs = []

    def by_key_spy(df, *args):
        shuffle_inputs.append(df)
        return skew.by_key(df, *args)

    monkeypatch.setattr(history, "by_key", by_key_spy)
    empty_df = create_local_df(spark, [], schemas.HISTORY)
    final_df = records.to_observation_records(hourly)
    history.build_snapshot(
        empty_df, final_df, datetime(2026, 4, 1), history.VALUES_AND_LOAD_TIME
    )
    first_index, last_index = (
        i
        for i, (left, right) in enumerate(zip(*shuffle_inputs[0].take(2)))
        if left != right
    )
    assert last_index == first_index + 1


@pytest.mark.parametrize("changes_only", [False, True])
def test_snapshot_sorts_each_value_once(spark, hourly, changes_only):
    records_df = records.union_records(
        hourly, create_local_df(spark, [], schemas.FORECAST)
    )
    empty_df = create_local_df(spark, [], schemas.HISTORY)
    history_df = history.build_snapshot(
        empty_df, records_df, datetime(2026, 4, 1), history.VALUES, changes_only
    )
    _, pre_sort_plan = get_executed_plan(history_df).split("- Sort [")
    assert "struct(" not in pre_sort_plan
