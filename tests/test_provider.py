"""Tests for fetching responses, using local files with synthetic payloads in place of the provider."""

import pytest

from skyledger import schemas
from skyledger.plans.ingest import ingest_responses
from skyledger.session import materialize
from skyledger.sources.provider import fetch_responses
from skyledger.sources.tables import RAW, REJECTED_RESPONSES
from tests.rows import NAN, make_df, payload, site, values


def test_fetches_all_sites_with_coordinates_and_isolates_failures(
    spark, warehouse, tmp_path
):
    (tmp_path / "Asia").mkdir()
    (tmp_path / "Asia" / "Tokyo_0.00001_-120.json").write_text(payload([1]))
    (tmp_path / "UTC_1.5_2.5.json").write_text(payload([2]))
    sites = [
        site("Alder", 1e-5, -120.0, "Asia/Tokyo"),
        site("Birch"),
        site("Down", 9.0),
        site("Lost", NAN),
    ]

    def fetch_all():
        url_template = tmp_path.as_uri() + "/{tz}_{lat}_{lon}.json"
        return materialize(
            fetch_responses(
                make_df(spark, sites), url_template, connections=2, attempts=2
            )
        )

    landed_df, refetched_df = fetch_all(), fetch_all()
    assert landed_df.schema == schemas.LANDED_PAYLOADS
    file_ids = values(landed_df, "file_id") + values(refetched_df, "file_id")
    assert len(file_ids) == 6 and file_ids == sorted(set(file_ids))

    ingest_responses(warehouse, landed_df, "load")
    assert values(
        warehouse.read(RAW), "location_name", "lat", "lon", "response_json"
    ) == [
        ("Alder", 1e-5, -120, payload([1])),
        ("Birch", 1.5, 2.5, payload([2])),
    ]
    assert values(warehouse.read(REJECTED_RESPONSES), "location_name", "reason") == [
        ("Down", "no_body")
    ]


def test_rejects_too_many_connections_for_unique_file_ids(spark):
    with pytest.raises(ValueError, match="connections"):
        fetch_responses(
            make_df(spark, [site("Alder")]), "file:///{lat}", connections=5000
        )
