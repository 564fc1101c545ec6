"""Test column expressions for timestamps, JSON, distances and small linear systems."""

import json
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.functions import geo, json_text, linalg, times
from skyledger.schemas import STRING, TIMESTAMP_NTZ, columns
from skyledger.session import create_local_df

# Synthetic test cases: valid and deliberately malformed JSON.
JSON_CASES = [
    *["{}", " [1, 2]\n", "null", "0", '"a"', '{"a": 1, "a": 2}', '{"\\u00e9": "\\"]"}'],
    *[
        "",
        " ",
        "{",
        "{} x",
        "{}{}",
        "1, 2",
        "1]",
        '1, {"_seal": 0}]',
        "[1,]",
        "{'a': 1}",
        "NaN",
        "01",
        '"a\tb"',
    ],
]


def is_valid_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


def test_json_validation_requires_exactly_one_standard_value(spark):
    texts_df = create_local_df(
        spark, [(text,) for text in [*JSON_CASES, None]], columns(text=STRING)
    )
    actual = texts_df.select(
        json_text.is_json("text"), json_text.is_object("text")
    ).collect()
    expected = [
        (is_valid_json(text), is_valid_json(text) and text.startswith("{"))
        for text in JSON_CASES
    ]
    assert actual == [*expected, (False, False)]


def test_object_fields_preserves_types_and_keeps_last_duplicate_key(spark):
    text = '{"n": "1", "o": "{}", "b": "true", "l": [["]"], 2], "k": 1, "k": {"x": 1}, "": null, "e": -1e3}'
    fields_df = spark.range(1).select(
        F.inline(json_text.object_fields(json_text.to_json_skeleton(F.lit(text))))
    )
    assert dict(fields_df.select("name", "json_type").collect()) == {
        **dict.fromkeys("nob", "string"),
        **{"l": "array", "k": "object", "": "null", "e": "number"},
    }


def test_floor_time_rounds_down_before_epoch_and_in_dst_gap(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 58, 500_000),
        datetime(2026, 3, 8, 2, 30, 1, 999_999),
    ]
    floored_df = create_local_df(
        spark, [(ts,) for ts in timestamps], columns(time=TIMESTAMP_NTZ)
    ).select(
        times.floor_time("time", times.SECOND), times.floor_time("time", times.HOUR)
    )
    assert floored_df.collect() == [
        (t.replace(microsecond=0), t.replace(minute=0, second=0, microsecond=0))
        for t in timestamps
    ]


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    noon = datetime(2026, 3, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(times.timestamp_ntz_literal(noon)).first()[
        0
    ] == datetime(2026, 3, 1, 10)


def test_distance_across_antimeridian(spark):
    pair_df = spark.sql(
        "SELECT 0D AS lat, 179.5D AS lon, named_struct('lat', 0D, 'lon', -179.5D) AS other"
    )
    assert pair_df.select(geo.distance_km("other")).first()[0] == pytest.approx(
        np.radians(6371)
    )


def test_linear_solver_and_whitening_match_numpy(spark):
    rng = np.random.default_rng(0)
    matrix = np.cov(rng.normal(size=(4, 9)))
    target = rng.normal(size=4)
    lower_triangle = [row[: index + 1].tolist() for index, row in enumerate(matrix)]
    df = spark.range(1).select(
        F.lit(lower_triangle).alias("matrix"), F.lit(target.tolist()).alias("target")
    )
    solution, whitening = df.select(
        linalg.solve_symmetric("matrix", "target"), linalg.whitening("matrix")
    ).first()
    assert solution == pytest.approx(np.linalg.solve(matrix, target))
    assert sum(whitening, []) == pytest.approx(
        np.linalg.inv(np.linalg.cholesky(matrix))[np.tril_indices(4)]
    )
