"""Test the command-line interface."""

import pytest

from skyledger.cli import main
from skyledger.learning.catalog import TRAINERS
from skyledger.plans.catalog import MAINTENANCE_JOBS
from skyledger.queries.catalog import QUERIES
from skyledger.queries.common import create_scratch_warehouse
from skyledger.sources.tables import DAILY, FORECAST, HISTORY, HOURLY, RAW, SITES
from tests.odd_data import write_data_dir, write_input
from tests.rows import forecast, landed, payload, site, values


def test_setup_stream_run_and_query_end_to_end(spark, tmp_path, capsys):
    root, responses_path, output_path = (
        str(tmp_path / name) for name in ("warehouse", "landed.parquet", "result")
    )
    write_input("landed_payloads", [landed(1)], tmp_path / "landed.parquet")
    write_input("forecasts", [forecast(pred_temp_c=16.0)], tmp_path / "old.parquet")
    write_input(
        "forecasts",
        [forecast(pred_temp_c=18.0, model_name="mist")],
        tmp_path / "forecasts" / "new.parquet",
    )

    assert main(["setup", root]) == 0
    assert main(["adopt", root, "forecast", str(tmp_path / "old.parquet")]) == 0
    assert main(["stream", root, "take_in_forecasts", str(tmp_path)]) == 0
    assert (
        main(
            [
                "run",
                root,
                responses_path,
                "--run-time",
                "2026-04-01",
                "--last-step",
                "marts",
            ]
        )
        == 0
    )
    assert (
        "Steps run: ingest, hourly, daily, final, validate, marts\n"
        in capsys.readouterr().out
    )
    assert (
        main(
            [
                "sql",
                root,
                "SELECT forecast_error FROM temp_trends",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(output_path), "forecast_error") == [2]

    assert main(["status", root]) == 0
    assert "run-20260401T000000; finished steps: ingest" in capsys.readouterr().out

    match_all = dict(
        filter_id=1,
        asked_ts_utc=None,
        lat=None,
        lon=None,
        start_date=None,
        end_date=None,
    )
    filters_path = (
        write_data_dir({"dashboard_filters": [match_all]}, tmp_path / "asked")
        + "/dashboard_filters.parquet"
    )
    assert (
        main(["dashboards", root, filters_path, "--output", f"{output_path}-charts"])
        == 0
    )
    assert values(
        spark.read.parquet(f"{output_path}-charts"), "avg_actual_temp", "obs_count"
    ) == [(15, 2), (15, 2)]
    assert main(["setup", root]) == 0


def test_stream_resumes_after_historical_replay(warehouse, tmp_path):
    command = [
        "stream",
        warehouse.folder.root,
        "take_in_forecasts",
        str(tmp_path / "inbox"),
    ]
    assert (
        main(
            [
                *command,
                "--replay",
                write_data_dir({"forecasts": [forecast()]}, tmp_path / "past"),
            ]
        )
        == 0
    )
    write_input(
        "forecasts",
        [forecast(model_name="mist")],
        tmp_path / "inbox" / "forecasts" / "new.parquet",
    )
    assert main(command) == 0
    assert values(warehouse.read(FORECAST), "model_name") == ["gale", "mist"]


@pytest.mark.parametrize("responses", ["unusable.parquet", "missing.parquet"])
def test_failed_load_returns_exit_code_1(spark, tmp_path, responses):
    write_input(
        "landed_payloads", [landed(1, response_text="")], tmp_path / "unusable.parquet"
    )
    assert (
        main(
            [
                "run",
                str(tmp_path / "warehouse"),
                str(tmp_path / responses),
                "--run-time",
                "2026-04-01",
            ]
        )
        == 1
    )


def test_lists_and_runs_built_in_queries(spark, odd_dir, capsys):
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert main(["query", "dashboard_summary_kpis", odd_dir]) == 0
    assert "obs_count" in capsys.readouterr().out


def test_run_ingests_fetched_responses_and_external_body_files(warehouse, tmp_path):
    root = warehouse.folder.root
    run_until_hourly = ["--last-step", "hourly", "--run-time"]
    write_input("sites", [site("Alder", 1.0)], tmp_path / "sites.parquet")
    write_input(
        "landed_payloads",
        [landed(1, location_name="Birch", response_text=None)],
        tmp_path / "log.parquet",
    )
    (tmp_path / "1.json").write_text(payload([7]))

    assert main(["adopt", root, "sites", str(tmp_path / "sites.parquet")]) == 0
    assert (
        main(
            [
                "fetch",
                root,
                str(tmp_path / "landed"),
                "--url",
                tmp_path.as_uri() + "/{lat}.json",
            ]
        )
        == 0
    )
    assert (
        main(["run", root, str(tmp_path / "landed"), *run_until_hourly, "2026-04-01"])
        == 0
    )
    assert (
        main(
            [
                "run",
                root,
                f"{tmp_path}/log.parquet",
                f"--bodies={tmp_path}",
                *run_until_hourly,
                "2026-04-02",
            ]
        )
        == 0
    )
    assert values(warehouse.read(HOURLY), "location_name", "temp_c") == [
        ("Alder", 7),
        ("Birch", 7),
    ]


@pytest.mark.parametrize(
    ("command", "name"),
    [("maintain", job) for job in MAINTENANCE_JOBS]
    + [("train", model) for model in TRAINERS],
)
def test_maintenance_and_training_write_to_warehouse(spark, odd_dir, command, name):
    warehouse = create_scratch_warehouse(
        spark, odd_dir, SITES, RAW, HOURLY, DAILY, FORECAST, HISTORY
    )
    if name == "unify_names":
        # Empty the sites table: it lists every spelling in the data, which would leave nothing to rename.
        warehouse.create(SITES)
    version_before = warehouse.version()
    assert main([command, warehouse.folder.root, name, "--run-time", "2026-04-01"]) == 0
    assert warehouse.version() > version_before
