"""A small synthetic dataset with far more data quality issues than real data.

Values are sampled from short lists, so ties, duplicates, nulls, NaN and boundary values are common.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.sources.inputs import INPUT_SCHEMAS
from tests import rows
from tests.rows import NAN, at

LOCATION_NAMES = ["Alder", "alder", "Alder ", 'Höhe, "B"/2', "Ａ", "\U0001f327", ""]
POINTS = [
    (1.5, 2.5),
    (1.505, 2.5),
    (1.51, 2.5),
    (1.6, 2.6),
    (1.4, 2.4),
    (0.0, 179.999),
    (0.0, -180.0),
    (90.0, 7.0),
]
EDGE_CASE_POINTS = [
    (None, 2.5),
    (1.5, None),
    (NAN, 2.5),
    (None, None),
    (95.0, 2.5),
    (89.999, -120.0),
]
TEMPS = [-0.1, 0.0, 2.0, 2.0, 12.5, 18.0, 61.0, None, NAN]
ONE_MICROSECOND = timedelta(microseconds=1)
LOAD_TIMESTAMPS = [
    at(days=2),
    at(days=27) - ONE_MICROSECOND,
    at(days=27),
    at(days=29),
    at(days=40),
]
RUN_TIMESTAMPS = [
    at(days=26),
    at(12, days=28),
    at(days=29),
    at(12, days=30),
    rows.RUN_TS,
]

# Synthetic response bodies, deliberately corrupted for the tests.
INVALID_PAYLOADS = [
    "[1, 2]",
    "null",
    '"text"',
    '{"error": true, "reason": {"code": 7, "list": [[1], {"a": "]"}]}, "reason.code": 8}',
    '{"hourly": []}',
    '{"hourly": {}}',
    rows.payload([]),
    rows.payload([1.0, "2"]),
    rows.payload([1.0, True]),
    rows.payload(hourly={"precipitation": 0}),
    rows.payload(hourly={"precipitation": [1]}),
    rows.payload(hourly={"time": ["2026-02-30T00:00", "2026-03-01T00:00"]}),
    rows.payload(hourly={"time": ["2026-03-01 00:00", None]}),
]
MALFORMED_JSON = ["", " ", "<html>", rows.payload()[:-9], rows.payload() + "]", "1, 2"]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    pick = random.Random(seed).choice

    def random_point() -> dict:
        return dict(
            zip(["lat", "lon"], pick(POINTS[:5] * 3 + POINTS + EDGE_CASE_POINTS))
        )

    def random_name() -> dict:
        return dict(location_name=pick([*LOCATION_NAMES, None]))

    def random_event_ts() -> datetime:
        return (
            at(pick([0, 1, 2, 2.5, 3, 9, 10, 16, 23]), pick([-1, 0, 7, 8, 14, 27, 28]))
            - pick([0] * 9 + [1]) * ONE_MICROSECOND
        )

    def random_ingest_ts() -> datetime:
        return at(pick([0, 0, 2, 13]), pick([22, 23, 27, 28, 29, 30]))

    def random_valid_payload() -> str:
        units = pick(
            [
                None,
                "metric",
                {
                    "temperature_2m": "°F",
                    "wind_speed_10m": "km/h",
                    "precipitation": "inch",
                },
            ]
        )
        units = pick(
            [
                units,
                {
                    "temperature_2m": "K",
                    "wind_speed_10m": "mph",
                    "relative_humidity_2m": None,
                },
            ]
        )
        temps = [pick([1, 2.5, 41.0, None]) for _ in range(4)]
        times = [
            at(pick([0, 1, 2, 2.5, 23]), pick([7, 27, 28])).isoformat()[
                : pick([16, 19])
            ]
            for _ in temps
        ]
        offset = pick([0, 3600, -19800, "3600", 1.5, None])
        body = rows.payload(
            temps, hourly={"time": times}, hourly_units=units, utc_offset_seconds=offset
        )
        return json.dumps(
            json.loads(body), indent=pick([None, 1]), ensure_ascii=pick([True, False])
        )

    bodies = (
        [random_valid_payload() for _ in range(50)] + INVALID_PAYLOADS + MALFORMED_JSON
    )
    coordinates = ["1.5", " -2.25 ", "+3", "0.0"] * 5 + [
        "1,5",
        "1e3",
        "NaN",
        "",
        "4\n",
        None,
    ]
    observations = [
        rows.obs(
            pick([random_event_ts()] * 20 + [None]),
            pick(TEMPS),
            rel_humidity_pct=pick([0.0, 100.0, 100.5, None]),
            wind_speed_ms=pick([0.0, 3.0, -1.0, NAN]),
            precip_mm=pick([0.0, 0.4, 2.0, -0.5, None, NAN]),
            load_ts_utc=pick(LOAD_TIMESTAMPS),
            **random_name(),
            **random_point(),
        )
        for _ in range(1500)
    ]
    steady_observations = [
        rows.obs(
            at(hour + pick([0] * 25 + [0.5]), 7),
            pick([5.0] * 12 + [15.1, None]),
            location_name="Steady",
        )
        for hour in range(400)
    ]
    forecasts = [
        rows.forecast(
            pick([target_ts] * 30 + [None]),
            pick(TEMPS),
            issued_ts_utc=pick(
                [
                    target_ts - timedelta(hours=lead)
                    for lead in (-1, 0, 1, 6, 24, 25, 48, 49)
                ]
                + [None]
            ),
            model_name=pick(["gale"] * 6 + ["mist"] * 6 + ["GALE ", " ", None]),
            model_version=pick(["1.9", "1.10", None]),
            load_ts_utc=pick([*LOAD_TIMESTAMPS, target_ts - timedelta(hours=24), None]),
            **random_point(),
        )
        for target_ts in [random_event_ts() for _ in range(4000)]
    ]
    archive = [
        rows.daily_archive_row(
            date(2024, 1, 1)
            + timedelta(
                days=pick([*range(25, 95), *range(390, 460), *range(788, 800)])
            ),
            pick(TEMPS),
            location_name=pick(LOCATION_NAMES),
            temp_min=pick(TEMPS),
            precip_total=pick([0.0, 1.0, 3.0, NAN]),
            load_ts_utc=pick(LOAD_TIMESTAMPS),
        )
        for _ in range(2000)
    ]
    heat_wave_rows = [
        rows.daily_archive_row(rows.day(-i), float(i % 47), location_name="Steady")
        for i in range(1, 400)
    ]
    history = [
        rows.version(
            pick(RUN_TIMESTAMPS),
            pick([*RUN_TIMESTAMPS, None, None, None]),
            event_ts_utc=pick([at(0), at(1), at(9, 7), at(2.5, 7), at(16, 27), None]),
            load_ts_utc=pick(RUN_TIMESTAMPS),
            **pick(
                [
                    dict(temp_c=pick(TEMPS)),
                    dict(temp_c=None, pred_temp_c=pick(TEMPS), record_type="FCST"),
                ]
            ),
            **random_point(),
        )
        for _ in range(700)
    ]
    zones = [
        "America/New_York",
        "Asia/Kathmandu",
        "Europe/Berlin",
        "europe/berlin",
        "+02:00",
        "auto",
        None,
    ]
    bounds = [rows.day(-5), rows.day(0), rows.day(7), rows.day(27), None]
    return {
        "landed_payloads": [
            rows.landed(
                (i * 37) % 151,
                fetched_ts_utc=random_ingest_ts()
                + pick([0, 1, 999_999]) * ONE_MICROSECOND,
                lat_text=pick(coordinates),
                lon_text=pick(coordinates),
                response_text=pick([*bodies, None]),
                **random_name(),
            )
            for i in range(150)
        ],
        "raw_payloads": [
            rows.raw(
                body,
                ingest_ts_utc=random_ingest_ts(),
                **random_name(),
                **random_point(),
            )
            for body in bodies * 4
        ]
        + [
            rows.raw(ingest_id=pick(["a", None]), ingest_ts_utc=at(pick([20, 23]), 30))
            for _ in range(6)
        ],
        "hourly_obs": observations + observations[:100] + steady_observations,
        "forecasts": forecasts + forecasts[:200],
        "daily_archive": archive + archive[:100] + heat_wave_rows,
        "final_history": history + history[:50],
        "sites": [
            rows.site(n, *p, z)
            for n, p, z in zip(
                LOCATION_NAMES[:-1], [POINTS[0], *POINTS[::2], POINTS[5]], zones
            )
        ]
        + [rows.site("Silent", 1.55, 2.55), rows.site("Nowhere", None, NAN)],
        "dashboard_filters": [
            dict(
                filter_id=i,
                asked_ts_utc=at(),
                start_date=pick(bounds),
                end_date=pick(bounds),
                **random_point(),
            )
            for i in range(200)
        ],
    }


def write_input(name: str, table_rows: list[dict], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(table_rows, to_arrow_schema(INPUT_SCHEMAS[name])), path
    )


def write_data_dir(tables: dict[str, list[dict]], folder: Path) -> str:
    """Write every input table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name in INPUT_SCHEMAS:
        write_input(name, tables.get(name, []), folder / f"{name}.parquet")
    return str(folder)
