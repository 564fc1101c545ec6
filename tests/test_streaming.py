"""Tests that streaming jobs match the batch result for any arrival order and recover from a post-commit crash."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from skyledger import session
from skyledger.queries import streams_sql
from skyledger.sources.inputs import input_path, stream_input
from skyledger.sources.pointer import StatePointer, WarehouseState
from skyledger.sources.tables import (
    FORECAST,
    HOURLY,
    RAW,
    REJECTED_FORECASTS,
    REJECTED_PAYLOADS,
    REJECTED_RECORDS,
    REJECTED_RESPONSES,
    TEMP_TRENDS,
)
from skyledger.streaming import forecasts, observations, payloads, touched
from skyledger.streaming.catalog import JOB_INPUTS, JOBS, build_inbox_writer
from tests.compare import assert_same_rows, run_sql
from tests.odd_data import write_input
from tests.rows import at, day, forecast, make_df, landed, obs, payload, raw, values

EXPECTED_RESULTS = {
    "merge_responses": (RAW, streams_sql.STREAM_INGEST_MERGE),
    "unpack_payloads": (HOURLY, streams_sql.STREAM_HOURLY_FROM_RAW),
    "alert_silences": (payloads.INGEST_GAPS, streams_sql.STREAM_INGEST_SILENCES),
    "roll_up_days": (observations.LIVE_DAILY, streams_sql.STREAM_DAILY_ROLLUP),
    "track_observations": (
        observations.OBSERVATION_HISTORY,
        streams_sql.STREAM_OBSERVATION_HISTORY,
    ),
    "publish_sliding_kpis": (
        observations.SLIDING_KPIS,
        streams_sql.STREAM_SLIDING_KPIS,
    ),
    "update_trends": (TEMP_TRENDS, streams_sql.STREAM_TEMP_TRENDS),
    "take_in_forecasts": (FORECAST, streams_sql.STREAM_FORECAST_INTAKE),
    "score_forecasts": (forecasts.FORECAST_ERRORS, streams_sql.STREAM_FORECAST_ERRORS),
}


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Return a helper that writes rows to the inbox and runs a job until all available input is processed."""
    inbox = tmp_path / "inbox"

    def write_inputs_and_run(job, **rows_by_source):
        for name in JOB_INPUTS[job]:
            write_input(
                name,
                rows_by_source.get(name, []),
                inbox / name / f"{len(list(inbox.glob('*/*')))}.parquet",
            )
        build_inbox_writer(job, warehouse, str(inbox)).trigger(
            availableNow=True
        ).start().awaitTermination()

    return write_inputs_and_run


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_with_out_of_order_input_and_post_commit_crash(
    warehouse, deliver, odd_rows, odd_dir, monkeypatch, name
):
    job, (table, reference_sql) = JOBS[name], EXPECTED_RESULTS[name]
    shuffled_inputs = {
        source: random.Random(5).sample(odd_rows[source], len(odd_rows[source]))
        for source in JOB_INPUTS[job]
    }
    first_batch, second_batch, third_batch = [
        {source: rows[i::3] for source, rows in shuffled_inputs.items()}
        for i in range(3)
    ]
    warehouse.adopt(RAW, input_path(odd_dir, "raw_payloads"))
    original_switch = StatePointer.switch

    def commit_and_crash(self, changes):
        original_switch(self, changes)
        if WarehouseState().updated(changes).marks:
            raise RuntimeError("crash before Spark notes the batch as done")

    deliver(job, **first_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash before"
    ):
        patch.setattr(StatePointer, "switch", commit_and_crash)
        deliver(job, **second_batch)
    deliver(job, **third_batch)
    assert_same_rows(
        warehouse.read(table).toArrow(),
        run_sql(reference_sql, odd_dir).rename_columns(table.schema.names),
    )


def test_merge_ignores_stale_file_and_deduplicates_file_with_null_location(
    warehouse, deliver
):
    null_location_row = landed(3, location_name=None, response_text="[3]")
    invalid_row = landed(4, lat_text="")
    deliver(
        payloads.merge_responses,
        landed_payloads=[
            landed(2, response_text="[2]"),
            null_location_row,
            invalid_row,
        ],
    )
    deliver(
        payloads.merge_responses,
        landed_payloads=[landed(1, response_text="[1]"), null_location_row],
    )
    assert values(warehouse.read(RAW), "response_json") == ["[2]", "[3]"]
    assert values(warehouse.read(REJECTED_RESPONSES), "reason") == ["bad_lat"]


def test_ingest_gap_alert_opens_closes_and_is_retracted_by_late_payload(
    warehouse, deliver
):
    def ingest_and_get_alerts(*rows):
        deliver(payloads.alert_silences, raw_payloads=list(rows))
        return values(warehouse.read(payloads.INGEST_GAPS))

    assert ingest_and_get_alerts(
        raw(), raw(location_name="Birch", ingest_ts_utc=at(27))
    ) == [("Alder", at(), None, 27 * 3600)]
    assert ingest_and_get_alerts(raw(ingest_ts_utc=at(30))) == [
        ("Alder", at(), at(30), 30 * 3600)
    ]
    assert ingest_and_get_alerts(raw(ingest_ts_utc=at(26))) == []
    assert values(warehouse.read(payloads.INGEST_SPANS)) == [
        ("Alder", at(), at(30)),
        ("Birch", at(27), at(27)),
    ]


def test_late_record_updates_trend_in_later_months_for_its_point_only(
    warehouse, deliver
):
    deliver(
        observations.update_trends,
        hourly_obs=[obs(at(days=70), 10.0), obs(at(days=70), 3.0, lat=9.0)],
    )
    deliver(
        observations.update_trends,
        hourly_obs=[obs(at(), 20.0)],
        forecasts=[forecast(None)],
    )
    assert values(warehouse.read(TEMP_TRENDS), "moving_avg_7d_actual") == [3, 15, 20]
    assert values(warehouse.read(REJECTED_RECORDS), "record_type", "reason") == [
        ("FCST", "no_time")
    ]


def test_invalid_payloads_and_forecasts_are_quarantined_with_reason(warehouse, deliver):
    deliver(payloads.unpack_payloads, raw_payloads=[raw("[]"), raw(location_name=None)])
    invalid_forecasts = [
        forecast(None),
        forecast(lon=None),
        forecast(pred_temp_c=None),
        forecast(model_name=" "),
    ]
    deliver(
        forecasts.take_in_forecasts,
        forecasts=[*invalid_forecasts, forecast(issued_ts_utc=at(1))],
    )
    assert values(warehouse.read(REJECTED_PAYLOADS), "reason") == [
        "no_hourly",
        "no_name",
    ]
    expected_reasons = [
        "issued_after_target",
        "no_coordinates",
        "no_model",
        "no_time",
        "no_value",
    ]
    assert values(warehouse.read(REJECTED_FORECASTS), "reason") == expected_reasons


def test_log_compaction_preserves_latest_correction(warehouse, deliver, monkeypatch):
    monkeypatch.setattr(touched, "MOST_APPENDS", 2)
    for load_hour, temp in [(5, 30.0), (9, 20.0), (7, 40.0), (8, 50.0)]:
        deliver(
            observations.roll_up_days,
            hourly_obs=[obs(at(), temp, load_ts_utc=at(load_hour)), obs(at(1), 10.0)],
        )
    assert values(warehouse.read(observations.READING_LOG), "temp_c") == [
        10,
        10,
        20,
        50,
    ]
    assert values(warehouse.read(observations.LIVE_DAILY), "temp_max", "readings") == [
        (20, 2)
    ]


def test_batch_merges_only_with_rows_for_affected_locations_and_dates(spark, warehouse):
    existing_rows = [
        obs(at(0), 1.0),
        obs(at(-24), 2.0),
        obs(at(0), 3.0, location_name="Birch"),
        obs(at(days=9), 4.0),
    ]
    warehouse.replace(
        HOURLY, make_df(spark, [*existing_rows, obs(at(0), 5.0, location_name=None)])
    )
    affected_days = touched.AffectedDays(
        warehouse,
        HOURLY,
        make_df(spark, [obs(at(5), 6.0)]),
        ["location_name"],
        "obs_ts_utc",
    )
    affected_days.merge(lambda df: df.withColumn("temp_c", -df.temp_c))
    assert values(warehouse.read(HOURLY), "temp_c") == [-6, -1, 2, 3, 4, 5]


def make_inputs_for_days(*days):
    """Build rows for each input whose timestamps and windows all fall on the given days."""
    return {
        "raw_payloads": [raw(payload(first=at(20, day))) for day in days],
        "hourly_obs": [obs(at(20, day)) for day in days],
        "forecasts": [forecast(at(20, day)) for day in days],
    }


@pytest.mark.parametrize(
    "name", sorted(set(JOBS) - {"merge_responses", "alert_silences", "update_trends"})
)
def test_single_row_batch_rewrites_only_affected_partition(
    warehouse, deliver, tmp_path, name
):
    deliver(JOBS[name], **make_inputs_for_days(2, 3, 4))
    files_before = set(warehouse.read(EXPECTED_RESULTS[name][0]).inputFiles())
    deliver(JOBS[name], **make_inputs_for_days(3))
    replaced_files = files_before - set(
        warehouse.read(EXPECTED_RESULTS[name][0]).inputFiles()
    )
    assert (
        set()
        < replaced_files
        == {file for file in files_before if f"part={day(3)}" in file}
        < files_before
    )
    assert not list(tmp_path.glob("warehouse/_streams/*/state"))


def test_micro_batches_clean_up_intermediate_tables(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path / "shared"))
    for i in range(20):
        write_input("forecasts", [forecast(at(i))], tmp_path / "inbox" / f"{i}.parquet")
    stream_df = stream_input(spark, str(tmp_path / "inbox"), "forecasts", batch_bytes=1)
    forecasts.take_in_forecasts(stream_df, warehouse).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert (
        warehouse.mark("take_in_forecasts.last_batch"),
        warehouse.read(FORECAST).count(),
    ) == (19, 20)
    assert list((tmp_path / "shared").iterdir()) == []
