"""Tests that the daily job's steps avoid redundant scans of large tables. All data is synthetic."""

import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from skyledger import LoadError
from skyledger.operators import history, skew
from skyledger.plans import marts
from skyledger.plans.daily_run import run_daily
from skyledger.plans.history import snapshot_final
from skyledger.plans.quarantine import make_run_id
from skyledger.sources.tables import (
    DAILY_SUMMARY,
    FINAL,
    FORECAST,
    HISTORY,
    HOURLY,
    REJECTED_RECORDS,
    REJECTED_VERSIONS,
)
from tests.rows import (
    NAN,
    RUN_TS,
    at,
    final,
    forecast,
    make_df,
    landed,
    obs,
    raw,
    values,
    version,
)

NUM_ROWS = 6000


@contextmanager
def finished_stages(spark):
    """Yield a list that is populated on exit with the metrics of every Spark stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages += [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_rows_read(stages) -> int:
    return sum(stage.inputRecords() for stage in stages)


@pytest.fixture
def forecasts(spark):
    """Return one day of hourly forecasts for each of many points."""
    return make_df(
        spark, [forecast(at(i % 24), lat=float(i // 24)) for i in range(NUM_ROWS)]
    )


def test_final_table_is_scanned_once_for_checks_and_marts_and_once_for_history(
    spark, warehouse, forecasts
):
    warehouse.replace(FORECAST, forecasts)
    responses_df = make_df(spark, [landed(1)])
    scan_counts = {}
    run_daily(warehouse, responses_df, RUN_TS, last_step="final")
    for step in ("marts", "not_null", "history"):
        with finished_stages(spark) as stages:
            run_daily(warehouse, responses_df, RUN_TS, last_step=step)
        scan_counts[step] = count_rows_read(stages) // NUM_ROWS
    assert scan_counts == {"marts": 1, "not_null": 0, "history": 1}


@pytest.mark.parametrize("size", [0, 4])
def test_cached_totals_include_duplicate_and_incomplete_records(spark, warehouse, size):
    warehouse.replace(
        FINAL,
        make_df(spark, [final(), final(), final(None, None), final(lat=None)]).limit(
            size
        ),
    )
    with marts.cached_totals(warehouse.read(FINAL)) as totals:
        report = values(marts.load_report(warehouse, totals))
    assert ("final_rows", size, size > 0) in report
    assert report == values(marts.load_report(warehouse))


def test_run_stopped_after_validation_unpersists_totals_and_resumes(spark, warehouse):
    responses_df = make_df(spark, [landed(1)])
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    rdd_ids_before = set(get_persistent_rdds())
    run_daily(warehouse, responses_df, RUN_TS, last_step="validate")
    assert set(get_persistent_rdds()) <= rdd_ids_before
    run_daily(warehouse.reopen(), responses_df, RUN_TS)
    assert values(warehouse.read(DAILY_SUMMARY), "avg_actual_temp", "obs_count") == [
        (15, 2)
    ]


@pytest.mark.parametrize("adopted", [False, True])
def test_not_null_report_counts_each_null_in_final_table_once(
    spark, warehouse, tmp_path, adopted
):
    final_df = make_df(
        spark,
        [
            final(),
            final(None),
            final(None, lat=None),
            *[final(lon=None, record_type=None)] * 3,
        ],
    )
    if adopted:
        final_df.write.parquet(str(tmp_path / "outside"))
        warehouse.adopt(FINAL, str(tmp_path / "outside"))
    else:
        warehouse.replace(FINAL, final_df)
    null_counts = values(
        marts.not_null_report(warehouse).filter("model_name = 'staging'"),
        "column_name",
        "failing_rows",
    )
    assert dict(null_counts) == {
        "event_ts_utc": 2,
        "event_date": 2,
        "lat": 1,
        "lon": 3,
        "record_type": 3,
    }


def test_precomputed_counts_contribute_to_skewed_keys_and_total_rows(spark, settings):
    settings({skew.BUSY_KEY_ROWS: "1000"})
    df = spark.range(5000).selectExpr("-1L AS key")
    key_counts_df = spark.range(10_000).selectExpr(
        "nullif(id, 0) AS key", "IF(id < 2, 5000, 3) AS copies"
    )
    skewed_keys = skew.detect_skewed_keys(df, ["key"], key_counts_df)
    _, skewed_df = skewed_keys.split(df.union(key_counts_df.select("key")))
    assert values(skewed_df.distinct(), "key") == [None, -1, 1]
    assert skewed_keys.total_rows == pytest.approx(45_000, rel=0.15)


def test_snapshot_detects_skew_from_summary_without_changing_results(
    spark, warehouse, settings, monkeypatch
):
    settings({skew.BUSY_KEY_ROWS: "20"})
    history_df = make_df(spark, [version(at()), *[version(at(), lat=7.0)] * 30])
    final_df = make_df(
        spark,
        [
            final(),
            final(),
            final(None),
            *[final(lat=9.0, temp_c=float(temp)) for temp in range(30)],
        ],
    )
    marts.rebuild_marts(warehouse, final_df)
    skewed_lats = []
    results = []
    original_decide_in_steps = history._decide_in_steps

    def spy_decide_in_steps(combined_df, **kwargs):
        skewed_lats.append(values(combined_df.select("lat").distinct(), "lat"))
        return original_decide_in_steps(combined_df, **kwargs)

    monkeypatch.setattr(history, "_decide_in_steps", spy_decide_in_steps)
    for summary_df in (
        None,
        warehouse.read(DAILY_SUMMARY),
        warehouse.read(DAILY_SUMMARY).filter(F.lit(False)),
    ):
        warehouse.replace(HISTORY, history_df)
        snapshot_final(warehouse, final_df, RUN_TS, summary=summary_df)
        results.append(
            [values(warehouse.read(table)) for table in (HISTORY, REJECTED_VERSIONS)]
        )
    assert skewed_lats == [[7, 9], [7, 9], [7]]
    assert results[0] == results[1] == results[2]


def test_snapshot_merges_and_writes_in_one_stage_and_scans_history_once(
    spark, warehouse
):
    warehouse.replace(
        HISTORY,
        make_df(
            spark, [version(at(), event_ts_utc=at(hour)) for hour in range(NUM_ROWS)]
        ),
    )
    with finished_stages(spark) as stages:
        snapshot_final(
            warehouse, make_df(spark, [final(temp_c=1.0), final(None)]), RUN_TS
        )
    (write_stage,) = [stage for stage in stages if stage.outputRecords()]
    assert (
        write_stage.shuffleReadRecords() == write_stage.outputRecords() == NUM_ROWS + 2
    )
    assert write_stage.numTasks() >= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert count_rows_read(stages) // NUM_ROWS == 1


@pytest.mark.parametrize("busy_rows", ["1", "1000000"])
def test_snapshot_retains_invalid_versions_and_quarantines_invalid_source_rows(
    spark, warehouse, settings, busy_rows
):
    settings({skew.BUSY_KEY_ROWS: busy_rows})
    existing_versions = [
        version(at()),
        version(at()),
        version(at(), lat=None),
        version(at(), RUN_TS, lat=2.0),
    ]
    warehouse.replace(HISTORY, make_df(spark, existing_versions))
    final_df = make_df(
        spark,
        [
            final(temp_c=1.0),
            final(lat=None),
            final(lat=3.0),
            final(temp_c=None, lat=3.0),
        ]
        * 2,
    )
    for _ in range(2):
        snapshot_final(warehouse, final_df, RUN_TS)
        periods = values(warehouse.read(HISTORY), "lat", "valid_to")
        assert periods == [
            (None, None),
            (1.5, None),
            (1.5, RUN_TS),
            (1.5, RUN_TS),
            (2, RUN_TS),
        ]
        rejected = values(
            warehouse.read_partitioned(REJECTED_VERSIONS), "lat", "reason", "load_id"
        )
        assert rejected == [
            (None, "null_key", make_run_id(RUN_TS)),
            *[(3, "conflict", make_run_id(RUN_TS))] * 2,
        ]

    snapshot_final(warehouse, final_df.limit(0), RUN_TS)
    assert values(warehouse.read(HISTORY), "lat", "valid_to") == periods
    assert warehouse.read(REJECTED_VERSIONS).isEmpty()


def test_empty_initial_snapshot_creates_empty_tables(spark, warehouse):
    snapshot_final(warehouse, make_df(spark, [final()]).limit(0), RUN_TS)
    assert all(
        warehouse.exists(table) and warehouse.read(table).isEmpty()
        for table in (HISTORY, REJECTED_VERSIONS)
    )


def test_history_is_unchanged_when_quarantine_write_fails(spark, warehouse):
    warehouse.replace(HISTORY, make_df(spark, [version(at())]))
    warehouse.folder.write_text(
        REJECTED_VERSIONS.name, "A file in place of the table's folder."
    )
    with pytest.raises(LoadError, match=REJECTED_VERSIONS.name):
        snapshot_final(
            warehouse, make_df(spark, [final(temp_c=1.0), final(None)]), RUN_TS
        )
    assert values(warehouse.read(HISTORY), "temp_c", "valid_to") == [(10, None)]


def test_rebuild_final_with_quarantine_scans_forecasts_once(
    spark, warehouse, forecasts
):
    warehouse.replace(FORECAST, forecasts.union(make_df(spark, [forecast(lat=None)])))
    with finished_stages(spark) as stages:
        marts.rebuild_final(warehouse, RUN_TS, quarantine_unplaced=True)
    assert count_rows_read(stages) // NUM_ROWS == 1
    assert [warehouse.read(table).count() for table in (FINAL, REJECTED_RECORDS)] == [
        NUM_ROWS,
        1,
    ]


def test_rebuild_final_quarantines_records_missing_time_or_coordinates_and_keeps_duplicates(
    spark, warehouse
):
    warehouse.replace(HOURLY, make_df(spark, [obs(), obs(None), obs(lat=NAN)] * 2))
    warehouse.replace(
        FORECAST,
        make_df(spark, [forecast(pred_temp_c=None), forecast(at(days=14), lon=None)]),
    )
    marts.rebuild_final(warehouse, RUN_TS, quarantine_unplaced=True)
    assert values(warehouse.read(FINAL), "record_type") == ["FCST", "OBS", "OBS"]
    assert warehouse.partitions(FINAL) == ["2026-02-23"]
    assert (
        values(warehouse.read(REJECTED_RECORDS), "reason")
        == ["no_coordinates"] * 3 + ["no_time"] * 2
    )

    for table in (HOURLY, FORECAST):
        warehouse.create(table)
    marts.rebuild_final(warehouse, RUN_TS, quarantine_unplaced=True)
    assert all(warehouse.read(table).isEmpty() for table in (FINAL, REJECTED_RECORDS))
