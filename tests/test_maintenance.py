"""Tests that archiving and location name normalization neither lose nor duplicate rows."""

import pytest

from skyledger import LoadError, Warehouse
from skyledger.plans.archive import archive_expired
from skyledger.plans.names import unify_names
from skyledger.sources.tables import (
    DAILY,
    HISTORY,
    HISTORY_ARCHIVE,
    HOURLY,
    RAW,
    RAW_ARCHIVE,
    SITES,
)
from tests.rows import (
    daily_archive_row,
    at,
    day,
    make_df,
    obs,
    raw,
    site,
    values,
    version,
)


@pytest.fixture
def fail_writing(monkeypatch):
    """Return a helper that injects a write failure for one table and asserts that the job raises."""
    original_write = Warehouse._write

    def run_with_write_failure(failing_table, job, *job_args):
        def write_or_fail(self, table, *args, **kwargs):
            if table.name == failing_table.name:
                raise LoadError("disk full")
            return original_write(self, table, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            LoadError, match="disk full"
        ):
            patch.setattr(Warehouse, "_write", write_or_fail)
            job(*job_args)

    return run_with_write_failure


def test_archives_expired_rows_once_and_keeps_latest_per_location(
    spark, warehouse, fail_writing
):
    payloads = [raw(ingest_ts_utc=at(hour)) for hour in (0, 0, 1, 2, 30)] + [
        raw(location_name=None)
    ]
    versions = [
        version(at(), at(1)),
        version(at(1), at(2)),
        version(at(2), at(3)),
        version(at(-99)),
    ]
    warehouse.replace(RAW, make_df(spark, payloads))
    warehouse.replace(HISTORY, make_df(spark, versions))

    fail_writing(HISTORY, archive_expired, warehouse, at(2))
    assert [
        warehouse.read(table).count() for table in (RAW, RAW_ARCHIVE, HISTORY_ARCHIVE)
    ] == [6, 0, 0]
    for cutoff in (at(1), at(2), at(2)):
        archive_expired(warehouse, cutoff)
    expected = {
        RAW_ARCHIVE: payloads[:3],
        RAW: payloads[3:],
        HISTORY_ARCHIVE: versions[:2],
        HISTORY: versions[2:],
    }
    for table, rows in expected.items():
        assert values(warehouse.read(table)) == values(make_df(spark, rows))


def test_unify_names_prefers_site_name_then_most_frequent_spelling(
    spark, warehouse, fail_writing
):
    warehouse.replace(SITES, make_df(spark, [site("alder"), site("Alder")]))
    names = ["alder", "Alder", " ALDER", " ALDER", "élm", "Élm ", "elm", None]
    hourly_rows = [
        *(obs(location_name=name) for name in names),
        obs(None, location_name="Alder"),
    ]
    warehouse.replace(HOURLY, make_df(spark, hourly_rows))
    warehouse.replace(
        DAILY,
        make_df(
            spark,
            [
                daily_archive_row(day(0), location_name=name)
                for name in ["élm", "ALDER"]
            ],
        ),
    )

    fail_writing(DAILY, unify_names, warehouse)
    assert values(warehouse.read(HOURLY)) == values(make_df(spark, hourly_rows))
    assert values(unify_names(warehouse)) == [
        ("daily", "ALDER", "Alder", 1, 0),
        ("daily", "élm", "élm", 1, 0),
        ("hourly", " ALDER", "Alder", 2, 2),
        ("hourly", "Alder", "Alder", 2, 1),
        ("hourly", "alder", "alder", 1, 0),
        ("hourly", "elm", "elm", 1, 0),
        ("hourly", "Élm ", "élm", 1, 1),
        ("hourly", "élm", "élm", 1, 1),
    ]
    assert values(warehouse.read(HOURLY), "location_name") == [
        None,
        *["Alder"] * 4,
        "alder",
        "elm",
        "élm",
        "élm",
    ]
    version_before = warehouse.version()
    unify_names(warehouse)
    assert warehouse.version() == version_before
