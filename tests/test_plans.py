"""Tests that physical plans scale to large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from skyledger.learning import climate_groups, correction
from skyledger.operators import (
    daily,
    dashboards,
    history,
    hourly,
    ingest,
    marts,
    raw,
    records,
    series,
    skew,
    verification,
)
from skyledger.plans.setup import publish_views
from skyledger.queries.catalog import QUERIES
from skyledger.session import cached, materialize
from skyledger.sources.inputs import input_path
from skyledger.sources.tables import DEFAULT_PARTITION, HISTORY, HOURLY, RAW
from tests import rows
from tests.compare import count_files_read
from tests.rows import RUN_TS, at, day, make_df

# Disable auto-broadcast and lower the thresholds so that a few thousand rows trigger skew handling.
SKEW_JOIN_CONF = {
    skew.BUSY_KEY_ROWS: "1000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
}


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_date_filter_and_column_pruning_are_pushed_down(spark, data_dir, capsys):
    plan = capture_plan(QUERIES["dashboard_summary_kpis"](spark, data_dir), capsys)
    assert (
        "GreaterThanOrEqual(obs_ts_utc,2026-03-01T00:00), LessThan(obs_ts_utc,2026-03-29T00:00)"
        in plan
    )
    assert "ReadSchema: struct<obs_ts_utc:timestamp_ntz,temp_c:double>" in plan


@pytest.mark.parametrize("name", ["ingest_freshness", "validate_loaded_tables"])
def test_raw_key_checks_prune_payload_column(spark, data_dir, capsys, name):
    assert "response_json" not in capture_plan(QUERIES[name](spark, data_dir), capsys)


@pytest.mark.parametrize("name", ["convert_to_utc_and_metric", "payload_revisions"])
def test_payload_is_parsed_once(spark, data_dir, capsys, name):
    assert capture_plan(QUERIES[name](spark, data_dir), capsys).count("from_json(") == 1


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("staged_records_in_range", 0),
        ("dashboard_range_series", 1),
        ("snapshot_as_of", 1),
        ("broken_records", 1),
        ("day_ahead_consensus", 1),
        ("degree_days", 1),
        ("hourly_quality_flags", 1),
        ("latest_forecasts", 1),
        ("local_day_rollup", 1),
        ("rain_events", 1),
        ("smoothed_daily_temps", 1),
        ("snapshot_audit", 1),
        ("snapshot_key_collisions", 1),
        ("warm_spells", 1),
        ("yearly_climate_indices", 1),
    ],
)
def test_windows_share_shuffle_and_run_in_jvm(spark, data_dir, capsys, name, shuffles):
    plan = capture_plan(QUERIES[name](spark, data_dir), capsys)
    assert count("Exchange", plan) == shuffles
    assert not re.search("Python|SinglePartition|CartesianProduct|NestedLoop", plan)


def test_corrections_are_partially_deduplicated_before_shuffle(spark, capsys):
    plan = capture_plan(
        hourly.current_hours(make_df(spark, [rows.obs(), rows.obs()])), capsys
    )
    assert "row_number(), 1, Partial" in plan


@pytest.fixture
def crowded(spark, settings, monkeypatch):
    """Return a factory for skewed DataFrames that repeat one row thousands of times across several partitions.

    The data is treated as having too many hot keys to list, which leaves skew handling to Spark's AQE.
    """
    settings(SKEW_JOIN_CONF)
    monkeypatch.setattr(skew, "_MOST_LISTED", 0)

    def make_skewed_df(row):
        single_row_df = make_df(spark, [row])
        repeated_df = spark.range(40_000, numPartitions=4).select(
            single_row_df.select(F.struct("*")).scalar().alias("row")
        )
        return materialize(repeated_df.select("row.*"))

    return make_skewed_df


def assert_uses_skew_join(df, capsys):
    assert df.collect()
    assert "skew=true" in capture_plan(df, capsys)


def test_forecast_accuracy_uses_skew_join(spark, crowded, capsys):
    assert_uses_skew_join(
        verification.compute_accuracy_by_lead(
            crowded(rows.forecast()), crowded(rows.obs())
        ),
        capsys,
    )


def test_forecast_correction_uses_skew_join(spark, crowded, capsys):
    model_df = materialize(
        correction.fit(
            make_df(spark, [rows.forecast()]).withColumn("temp_c", F.lit(1.0))
        )
    )
    assert_uses_skew_join(
        correction.predict(crowded(rows.forecast()), model_df), capsys
    )


def test_raw_merge_and_latest_payload_lookup_use_skew_join(spark, crowded, capsys):
    existing_df = crowded(rows.raw("[1]"))
    assert_uses_skew_join(
        ingest.merge_raw(existing_df, make_df(spark, [rows.raw("[2]")])), capsys
    )
    assert_uses_skew_join(raw.get_latest_payload_per_location(existing_df), capsys)


def test_hourly_upsert_uses_skew_join(spark, crowded, capsys):
    existing_df = crowded(rows.obs()).union(make_df(spark, [rows.obs(at(1))]))
    with cached(
        hourly.detect_hourly_changes(
            existing_df, make_df(spark, [rows.obs(at(1), load_ts_utc=RUN_TS)])
        )
    ) as changes_df:
        assert_uses_skew_join(hourly.upsert_hours(existing_df, changes_df), capsys)


def test_daily_upsert_uses_skew_join(spark, crowded, capsys):
    with cached(
        daily.build_corrected_daily(make_df(spark, [rows.obs()]), RUN_TS)
    ) as daily_df:
        assert_uses_skew_join(
            daily.upsert_days(crowded(rows.daily_archive_row(day(5))), daily_df), capsys
        )


def test_snapshot_deduplicates_source_and_uses_skew_join(spark, crowded, capsys):
    with cached(
        history.validate_snapshot_rows(
            crowded(rows.final(temp_c=1.0)).union(crowded(rows.final(None)))
        )
    ) as validated_df:
        assert rows.values(validated_df, "reason") == [None, "null_key"]
        source_df = validated_df.filter("reason IS NULL").drop("reason")
        assert_uses_skew_join(
            history.apply_snapshot(crowded(rows.version(at())), source_df, RUN_TS),
            capsys,
        )


def test_snapshot_validation_uses_one_shuffle(spark, capsys):
    assert (
        count(
            "Exchange",
            capture_plan(
                history.validate_snapshot_rows(
                    make_df(spark, [rows.final(), rows.final()])
                ),
                capsys,
            ),
        )
        == 1
    )


@pytest.mark.parametrize("changes_only", [False, True])
def test_snapshot_build_uses_one_shuffle(spark, settings, capsys, changes_only):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source_df = records.union_records(
        make_df(spark, [rows.obs()]), make_df(spark, [rows.forecast()])
    )
    snapshot_df = history.build_snapshot(
        make_df(spark, [rows.version(at())]),
        source_df,
        RUN_TS,
        history.VALUES,
        changes_only,
    )
    assert count("Exchange", capture_plan(snapshot_df, capsys)) == 1


@pytest.mark.parametrize(
    ("table", "source", "column", "end"),
    [
        (RAW, "raw_payloads", "ingest_ts_utc", "03-24"),
        (HOURLY, "hourly_obs", "obs_ts_utc", "03-30"),
        (HISTORY, "final_history", "valid_to", "03-24"),
    ],
)
def test_adopted_table_partition_filters_are_pushed_down_as_time_ranges(
    warehouse, data_dir, capsys, table, source, column, end
):
    warehouse.adopt(table, input_path(data_dir, source))
    range_filter = f"And(GreaterThanOrEqual({column},2026-03-23T00:00),LessThan({column},2026-{end}T00:00))"
    plan = capture_plan(
        warehouse.read(table, ["2026-03-23", DEFAULT_PARTITION]), capsys
    )
    assert f"PushedFilters: [Or(IsNull({column}),{range_filter})]" in plan


def test_sql_on_written_table_prunes_partitions(spark, warehouse):
    warehouse.replace(
        HOURLY,
        make_df(
            spark,
            [rows.obs(at(days=offset)) for offset in (0, 7, 14)] + [rows.obs(None)],
        ),
    )
    warehouse.append(HOURLY, make_df(spark, [rows.obs(at(days=21))]), ["2026-03-16"])
    publish_views(warehouse)
    assert count_files_read(spark.sql("SELECT * FROM hourly")) == 5
    assert (
        count_files_read(spark.sql("SELECT * FROM hourly WHERE part >= '2026-03-09'"))
        == 2
    )


def test_latest_payload_lookup_skips_irrelevant_dates(spark, capsys):
    raw_df = materialize(
        make_df(spark, [rows.raw(ingest_ts_utc=at(days=offset)) for offset in range(4)])
    )
    plan = capture_plan(raw.get_latest_payload_per_location(raw_df), capsys)
    assert (
        "GreaterThanOrEqual(ingest_ts_utc,2026-03-04T00:00), LessThan(ingest_ts_utc,2026-03-05T00:00)"
        in plan
    )


def test_not_null_checks_compute_counts_in_one_pass(spark, data_dir):
    assert not any(
        data_dir in file
        for file in QUERIES["models_not_null"](spark, data_dir).inputFiles()
    )


def test_simple_aggregations_trigger_no_jobs_during_planning(spark):
    def make_failing_df(row):
        return (
            make_df(spark, [row])
            .repartition(1)
            .filter(F.raise_error("read too early").isNull())
        )

    climate_groups.build_climate_features(
        make_failing_df(rows.daily_archive_row(day(0)))
    )
    series.find_gaps(make_failing_df(rows.obs()))


def test_coarse_level_of_large_model_is_broadcast(spark, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20000"})
    points_df = spark.range(50_000).selectExpr(
        "'gale' AS model_name", "IF(id = 0, NULL, sin(id)) AS lat", "lat AS lon"
    )
    model_df = materialize(points_df.withColumn("estimate", F.lit(1.0)))
    forecasts_df = spark.range(10**6).selectExpr(
        "string(id % 4) AS model_name", "0D AS lat", "id / 7 AS lon"
    )
    plan = capture_plan(
        correction.predict(
            forecasts_df.withColumn("pred_temp_c", F.lit(1.0)), model_df
        ),
        capsys,
    )
    assert count("BroadcastHashJoin", plan) and not re.search(
        r"hashpartitioning\(model_name#\d+, \d+\)", plan
    )


def test_date_filters_without_coordinates_use_salted_join_keys(spark):
    date_ranges = [
        dict(start_date=day(-days_before), end_date=day(days_after))
        for days_before in range(40)
        for days_after in range(40)
    ]
    filters_df = make_df(
        spark,
        [
            dict(filter_id=0, asked_ts_utc=at(), lat=None, lon=None, **date_range)
            for date_range in date_ranges
        ],
    )
    daily_df = spark.createDataFrame(
        [(day(0), None, None)], "event_date date, lat double, lon double"
    )
    rows_per_salt = rows.values(
        dashboards.join_matching_days(filters_df, daily_df).groupBy("lane").count(),
        "count",
    )
    assert sum(rows_per_salt) == 1600 and max(rows_per_salt) < 400


@pytest.mark.parametrize("daily_steps", [False, True])
def test_gap_fill_after_outlier_timestamp_runs_in_multiple_tasks(spark, daily_steps):
    hourly_df = make_df(spark, [rows.obs(at(days=-20_000)), rows.obs()])
    filled_df = series.fill_gaps(hourly_df)
    if daily_steps:
        filled_df = marts.calendar_trends(
            marts.aggregate_records(
                records.build_staging_model(records.to_observation_records(hourly_df))
            )
        )
    partition_sizes = rows.values(
        filled_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert (
        sum(partition_sizes)
        == filled_df.distinct().count()
        == 1 + 20_000 * (1 if daily_steps else 24)
    )
    assert max(partition_sizes) <= 0.6 * sum(partition_sizes)


@pytest.mark.parametrize(
    ("name", "shuffles"), [("calendar_trends", 2), ("hourly_fill_gaps", 1)]
)
def test_filling_long_gaps_separately_adds_no_input_shuffle(
    spark, data_dir, name, shuffles
):
    result_df = QUERIES[name](spark, data_dir)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) == shuffles
