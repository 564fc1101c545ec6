"""Tests for ingesting landed files into the raw table."""

from datetime import timedelta

import pytest

from skyledger import EmptyLoadError, LoadError
from skyledger.plans import ingest
from skyledger.sources.landing import (
    LANDING_FORMATS,
    attach_response_bodies,
    read_landed,
)
from skyledger.sources.tables import RAW, RAW_STAGE, REJECTED_RESPONSES
from tests.rows import START_TS, at, make_df, landed, raw, values


def test_upsert_updates_text_and_coordinates_and_inserts_unmatched_rows(
    spark, warehouse
):
    existing_rows = [
        raw("[0]", ingest_id="first", api_url="kept"),
        raw("[0]"),
        raw("[0]", location_name="alder"),
    ]
    warehouse.replace(
        RAW, make_df(spark, [*existing_rows, raw("[0]", ingest_ts_utc=at(days=5))])
    )
    responses = [
        landed(9, response_text="[9]", lat_text=" -7.25 "),
        landed(
            2,
            response_text="[2]",
            fetched_ts_utc=START_TS + timedelta(milliseconds=999),
        ),
        landed(3, response_text="[3]", fetched_ts_utc=START_TS + timedelta(seconds=1)),
        landed(4, response_text="[4]", location_name=None),
        landed(5, response_text="[4]", location_name=None),
    ]
    ingest.ingest_responses(warehouse, make_df(spark, responses), "load")
    assert values(
        warehouse.read_with_actions(RAW),
        "action",
        "response_json",
        "lat",
        "ingest_id",
        "api_url",
    ) == [
        ("inserted", "[3]", 1.5, None, None),
        *[("inserted", "[4]", 1.5, None, None)] * 2,
        *[("kept", "[0]", 1.5, None, None)] * 2,
        ("updated", "[9]", -7.25, None, None),
        ("updated", "[9]", -7.25, "first", "kept"),
    ]


def test_rejected_responses_have_a_reason_and_replay_is_idempotent(spark, warehouse):
    # The malformed response bodies are synthetic.
    responses = [
        landed(1),
        landed(2, response_text=None),
        landed(3, response_text='{"hourly": '),
        landed(4, lat_text="1,5"),
        landed(5, lon_text="1e2"),
    ]
    for _ in range(2):
        ingest.ingest_responses(warehouse, make_df(spark, responses), "load")
        assert values(warehouse.read(RAW)) == values(make_df(spark, [raw()]))
        reasons = values(warehouse.read(REJECTED_RESPONSES), "file_id", "reason")
        assert reasons == [
            (2, "no_body"),
            (3, "bad_json"),
            (4, "bad_lat"),
            (5, "bad_lon"),
        ]


def test_empty_load_or_failed_merge_leaves_raw_and_stage_unchanged(
    spark, warehouse, monkeypatch
):
    ingest.ingest_responses(
        warehouse, make_df(spark, [landed(1, response_text="[1]")]), "first"
    )
    with pytest.raises(EmptyLoadError):
        ingest.ingest_responses(
            warehouse, make_df(spark, [landed(2, response_text="")]), "second"
        )
    monkeypatch.setattr(
        ingest,
        "merge_raw",
        lambda target_df, _: target_df.filter("raise_error('boom') IS NULL"),
    )
    with pytest.raises(LoadError):
        ingest.ingest_responses(
            warehouse, make_df(spark, [landed(3, response_text="[3]")]), "third"
        )
    assert [
        values(warehouse.read(table), "response_json") for table in (RAW, RAW_STAGE)
    ] == [["[1]"], ["[1]"]]
    assert values(warehouse.read(REJECTED_RESPONSES), "load_id") == ["second"]


@pytest.mark.parametrize("file_format", LANDING_FORMATS)
def test_landed_files_round_trip(spark, tmp_path, file_format):
    special_chars_row = landed(
        1,
        location_name='Höhe, "B" ',
        lat_text=" 1.5 ",
        response_text='{\n "a": "\\"é\\""\n}',
    )
    responses_df = make_df(
        spark,
        [special_chars_row, landed(2, fetched_ts_utc=at(2.5, 7), response_text=None)],
    )
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    responses_df.write.options(
        **LANDING_FORMATS[file_format], **whitespace_options
    ).save(str(tmp_path / "landed"), file_format)
    assert values(read_landed(spark, str(tmp_path / "landed"), file_format)) == values(
        responses_df
    )


def test_attaches_response_bodies_from_separate_files(spark, tmp_path):
    (tmp_path / "1.json").write_text('{\n"a": 1\n}')
    (tmp_path / "notes.json").write_text("{}")
    fetches_df = make_df(spark, [landed(1), landed(2)]).drop("response_text")
    assert values(
        attach_response_bodies(fetches_df, str(tmp_path)), "file_id", "response_text"
    ) == [(1, '{\n"a": 1\n}'), (2, None)]


def test_drop_reruns_keeps_earliest_row_per_duplicate_group(spark, warehouse):
    duplicates = [
        raw('"é"', ingest_ts_utc=at(days=days), ingest_id=str(days))
        for days in (2, 1, 3)
    ]
    warehouse.replace(
        RAW, make_df(spark, [*duplicates, raw('"é"', lat=None, ingest_id="elsewhere")])
    )
    assert values(ingest.drop_reruns(warehouse), "copies", "bytes_saved") == [
        (1, 0),
        (3, 8),
    ]
    assert values(warehouse.read(RAW), "ingest_id") == ["1", "elsewhere"]
    assert warehouse.read(RAW).schema == RAW.schema
