"""Tests that each query with reference SQL matches it, on both the sample data and edge-case data."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.operators.skew import BUSY_KEY_ROWS
from skyledger.queries.catalog import QUERIES
from tests.compare import assert_same_rows, run_sql

SKEW_AWARE_QUERIES = """
    broken_records daily_archive_upsert day_ahead_consensus degree_days felt_temperature_days
    forecast_accuracy_by_lead forecast_skill_vs_persistence hourly_fill_gaps hourly_gaps hourly_quality_flags
    hourly_upsert_from_raw latest_forecasts local_day_rollup merge_nearby_points nearest_site_accuracy
    neighbour_temp_check payload_revisions rain_events smoothed_daily_temps snapshot_audit snapshot_compact
    snapshot_final_table snapshot_key_collisions snapshot_value_changes stream_daily_rollup stream_forecast_errors
    stream_observation_history temp_anomaly_vs_normal warm_spells yearly_climate_indices
""".split()


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


CASES = [
    (name, dataset)
    for name in QUERIES
    if get_reference_sql(name)
    for dataset in ("sample", "odd")
]
CASES += [(name, "odd_with_busy_keys") for name in SKEW_AWARE_QUERIES]


@pytest.fixture(scope="module")
def results(request, spark, data_dir, odd_dir):
    """Map each selected case to a future of its query and reference SQL rows. Small jobs run best a few at a time."""
    skew_session = spark.newSession()
    skew_session.conf.set(BUSY_KEY_ROWS, "3")
    setups = {
        "sample": (spark, data_dir),
        "odd": (spark, odd_dir),
        "odd_with_busy_keys": (skew_session, odd_dir),
    }

    def run_case(name, dataset):
        session, input_dir = setups[dataset]
        return QUERIES[name](session, input_dir).toArrow(), run_sql(
            get_reference_sql(name), input_dir
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_case, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(results, case):
    actual, expected = results.pop(case).result()
    assert len(expected) > 0
    assert_same_rows(actual, expected)
