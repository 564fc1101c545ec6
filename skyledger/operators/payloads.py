"""Validate and flatten the provider's JSON payloads.

A payload is *valid* if it is an object whose ``hourly`` object has five non-empty arrays of equal length:
valid timestamps formatted as ``yyyy-MM-ddTHH:mm[:ss]``, and four measures containing numbers or nulls.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger import schemas
from skyledger.functions.json_text import (
    is_json,
    is_object,
    object_fields,
    to_json_skeleton,
    parse_object,
)
from skyledger.functions.times import SECOND, date_of, interval, timestamp_ntz_literal
from skyledger.functions.values import (
    first_match,
    drop_missing,
    with_non_inlined_column,
)
from skyledger.operators.hourly import HOUR_KEY
from skyledger.operators.ordered import GroupOrder
from skyledger.operators.skew import detect_skewed_keys
from skyledger.schemas import LONG, MEASURES, POINT, DOUBLE, STRING, columns
from skyledger.session import materialize

# Maps each measure column to its key in the payload.
MEASURE_KEYS = {
    "temp_c": "temperature_2m",
    "rel_humidity_pct": "relative_humidity_2m",
    "wind_speed_ms": "wind_speed_10m",
    "precip_mm": "precipitation",
}

# For each measure column, the conversions from the provider's possible units to the column's unit.
UNIT_CONVERSIONS = {
    "temp_c": {"°C": lambda value: value, "°F": lambda value: (value - 32) / 1.8},
    "rel_humidity_pct": {"%": lambda value: value},
    "wind_speed_ms": {
        "m/s": lambda value: value,
        "km/h": lambda value: value / 3.6,
        "mph": lambda value: value * 0.44704,
    },
    "precip_mm": {"mm": lambda value: value, "inch": lambda value: value * 25.4},
}

_ARRAY_KEYS = ["time", *MEASURE_KEYS.values()]
_PAYLOAD_SCHEMA = columns(
    hourly=columns(
        time=ArrayType(STRING),
        **dict.fromkeys(MEASURE_KEYS.values(), ArrayType(DOUBLE)),
    ),
    hourly_units=columns(**dict.fromkeys(MEASURE_KEYS.values(), STRING)),
    utc_offset_seconds=LONG,
)
# Any JSON value parses as a string, so this schema exposes array shapes regardless of element type.
_UNTYPED_PAYLOAD_SCHEMA = columns(
    hourly=columns(**dict.fromkeys(_ARRAY_KEYS, ArrayType(STRING)))
)
# Approximate JSON size of one timestamp and its four measures.
_BYTES_PER_HOUR = 36
_TIMESTAMP_LIST_PATTERN = (
    r"\A(?:(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d)?+(?:,|\z))++\z"
)


def _parse_timestamps(ts_strings: Column) -> Column:
    return ts_strings.try_cast("array<timestamp_ntz>")


def _all_valid_timestamps(ts_strings: Column) -> Column:
    matches_format = F.array_join(ts_strings, ",", "null").rlike(
        _TIMESTAMP_LIST_PATTERN
    )
    return matches_format & F.forall(
        _parse_timestamps(ts_strings), lambda ts: ts.isNotNull()
    )


def _array_lengths(hourly: Column) -> Column:
    """Return the distinct lengths of the five arrays, with null for a missing array."""
    return F.array_distinct(
        F.array(*[F.array_size(hourly[key]) for key in _ARRAY_KEYS])
    )


def parse_payloads(raw_df: DataFrame) -> DataFrame:
    """Parse ``response_json`` into a ``payload`` column, which is null for invalid payloads."""
    hourly = F.col("document.hourly")
    is_valid = (F.size(_array_lengths(hourly)) == 1) & _all_valid_timestamps(
        hourly["time"]
    )
    payload = F.when(
        is_valid,
        F.col("document").withField("hourly.time", _parse_timestamps(hourly["time"])),
    )
    documents_df = with_non_inlined_column(
        raw_df, "document", parse_object("response_json", _PAYLOAD_SCHEMA)
    )
    return with_non_inlined_column(documents_df, "payload", payload).drop("document")


def with_validation_status(parsed_df: DataFrame) -> DataFrame:
    """Add ``verdict``: 'ok' or the first failed validation check. Only invalid payloads are reparsed."""
    needs_reparse = F.col("payload").isNull() & is_json("response_json")
    untyped_hourly = F.when(
        needs_reparse, parse_object("response_json", _UNTYPED_PAYLOAD_SCHEMA)["hourly"]
    )
    lengths = _array_lengths(F.col("untyped"))
    status_conditions = {
        "ok": F.col("payload").isNotNull(),
        "no_hourly": F.col("untyped").isNull(),
        "missing_array": F.exists(lengths, lambda length: length.isNull()),
        "unequal_arrays": F.size(lengths) > 1,
        "empty_arrays": lengths[0] == 0,
        "bad_time": ~_all_valid_timestamps(F.col("untyped.time")),
    }
    reparsed_df = with_non_inlined_column(parsed_df, "untyped", untyped_hourly)
    return reparsed_df.withColumn(
        "verdict", first_match(status_conditions, "bad_value")
    ).drop("untyped")


def get_invalid_payloads(parsed_df: DataFrame) -> DataFrame:
    """Return the raw rows with invalid payloads, with the validation status as ``reason``."""
    invalid_df = with_validation_status(parsed_df.filter(F.col("payload").isNull()))
    return invalid_df.select(*schemas.RAW.names, F.col("verdict").alias("reason"))


def validate_payloads(raw_df: DataFrame) -> DataFrame:
    """Parse raw rows and add a rejection ``reason``: the failed check, or 'no_name' for a null location name.

    Only rejected rows keep ``response_json``, for quarantine. Accepted rows only need the parsed ``payload``.
    """
    reason = F.expr(
        "CASE WHEN verdict != 'ok' THEN verdict WHEN location_name IS NULL THEN 'no_name' END"
    )
    validated_df = with_validation_status(parse_payloads(raw_df)).withColumn(
        "reason", reason
    )
    return validated_df.withColumn(
        "response_json", F.when(F.col("reason").isNotNull(), F.col("response_json"))
    )


def clear_valid_payload_json(parsed_df: DataFrame) -> DataFrame:
    """Set ``response_json`` to null for valid payloads, which halves the row size before caching."""
    return parsed_df.withColumn(
        "response_json", F.when(F.col("payload").isNull(), F.col("response_json"))
    )


def explode_payload_hours(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each valid payload into one row per array index, without time zone or unit conversion.

    The location name and coordinates come from the raw row. ``passthrough_cols`` are copied to every output row.
    """
    measure_arrays = [
        F.col("payload.hourly")[key].alias(name) for name, key in MEASURE_KEYS.items()
    ]
    hours = F.arrays_zip(
        F.col("payload.hourly.time").alias("obs_ts_utc"), *measure_arrays
    )
    return parsed_df.select(
        "location_name",
        "ingest_ts_utc",
        *POINT,
        *passthrough_cols,
        F.posexplode(hours).alias("hour_index", "hour"),
    ).select(
        "location_name",
        "ingest_ts_utc",
        "hour_index",
        "hour.obs_ts_utc",
        date_of("hour.obs_ts_utc").alias("obs_date"),
        *POINT,
        *[f"hour.{name}" for name in MEASURES],
        *passthrough_cols,
    )


def hourly_rows(parsed_df: DataFrame, load_ts: datetime | None = None) -> DataFrame:
    """Convert payloads to hourly table rows. ``load_ts`` defaults to each row's ingest timestamp."""
    load_ts_col = timestamp_ntz_literal(load_ts) if load_ts else F.col("ingest_ts_utc")
    return (
        explode_payload_hours(parsed_df)
        .withColumn("load_ts_utc", load_ts_col)
        .select(schemas.HOURLY.names)
    )


def _explode_utc_hours(parsed_df: DataFrame) -> DataFrame:
    """Explode payloads into hourly rows with UTC timestamps and the payload's ``units``."""
    offset = F.try_multiply(
        interval(SECOND), F.coalesce("payload.utc_offset_seconds", F.lit(0))
    )
    with_metadata_df = parsed_df.withColumns(
        {"offset": offset, "units": F.col("payload.hourly_units")}
    )
    hourly_df = explode_payload_hours(with_metadata_df, "offset", "units")
    return hourly_df.withColumn("obs_ts_utc", F.try_subtract("obs_ts_utc", "offset"))


def normalize_payload_hours(parsed_df: DataFrame) -> DataFrame:
    """Return hourly rows converted to UTC and to the units in the column names.

    Values with no unit are left unchanged. Values with an unknown unit become null.
    """

    def convert_measure(name: str) -> Column:
        unit = F.col("units")[MEASURE_KEYS[name]]
        value = F.when(unit.isNull(), F.col(name))
        for symbol, convert in UNIT_CONVERSIONS[name].items():
            value = value.when(unit == symbol, convert(F.col(name)))
        return value.alias(name)

    return _explode_utc_hours(parsed_df).select(
        "location_name", "ingest_ts_utc", "obs_ts_utc", *map(convert_measure, MEASURES)
    )


def extract_provider_forecasts(parsed_df: DataFrame, run_ts: datetime) -> DataFrame:
    """Return the hours later than their payload's ingest timestamp as forecast table rows."""
    is_fahrenheit = F.col("units")[MEASURE_KEYS["temp_c"]] == "°F"
    celsius = F.when(
        is_fahrenheit, UNIT_CONVERSIONS["temp_c"]["°F"](F.col("temp_c"))
    ).otherwise(F.col("temp_c"))
    return (
        drop_missing(_explode_utc_hours(parsed_df), *POINT, "temp_c")
        .filter(F.col("obs_ts_utc") > F.col("ingest_ts_utc"))
        .withColumnsRenamed(
            {"obs_ts_utc": "forecast_ts_utc", "ingest_ts_utc": "issued_ts_utc"}
        )
        .groupBy("forecast_ts_utc", "issued_ts_utc", *POINT)
        .agg(F.max(celsius).alias("pred_temp_c"))
        .withColumns(
            {
                "model_name": F.lit("provider"),
                "model_version": F.lit(None).cast("string"),
                "load_ts_utc": timestamp_ntz_literal(run_ts),
            }
        )
    )


def find_temperature_revisions(raw_df: DataFrame) -> DataFrame:
    """Return each location's hours whose temperature changed between ingests."""
    order = GroupOrder(HOUR_KEY, ["ingest_ts_utc"])

    def deduplicate_per_ingest(df: DataFrame) -> DataFrame:
        return order.groups(df, "ingest_ts_utc").agg(F.max("temp_c").alias("temp_c"))

    def summarize_revisions(ingests_df: DataFrame) -> DataFrame:
        return order.groups(
            order.with_previous(ingests_df, "before", F.col("temp_c"))
        ).agg(
            F.count("*").alias("deliveries"),
            F.count_if(F.col("temp_c") != F.col("before")).alias("changes"),
            F.min_by("temp_c", "ingest_ts_utc").alias("first_temp"),
            F.max_by("temp_c", "ingest_ts_utc").alias("last_temp"),
            F.max(F.abs(F.col("temp_c") - F.col("before"))).alias("largest_change"),
        )

    hourly_df = drop_missing(
        explode_payload_hours(parse_payloads(raw_df)), "location_name", "temp_c"
    )
    json_bytes = raw_df.agg(F.sum(F.octet_length("response_json"))).first()[0] or 0
    # An hour key can only be skewed if its location has many payloads, which is detectable without parsing.
    skewed_keys = replace(
        detect_skewed_keys(raw_df, ["location_name"]),
        total_rows=json_bytes // _BYTES_PER_HOUR,
    )
    return order.scan(
        hourly_df, deduplicate_per_ingest, summarize_revisions, skewed_keys
    ).filter(F.col("changes") > 0)


def _field_paths(json_col: str) -> Column:
    """Return the distinct paths and types of a JSON object's fields, including one level of nested objects."""

    def build_entry(path: Column, field: Column) -> Column:
        return F.struct(path.alias("field_path"), field["json_type"].alias("json_type"))

    def expand_field(field: Column) -> Column:
        nested_json = F.when(field["json_type"] == "object", field["text"]).otherwise(
            "{}"
        )
        children = F.transform(
            object_fields(nested_json),
            lambda child: build_entry(
                F.concat_ws(".", field["name"], child["name"]), child
            ),
        )
        return F.concat(F.array(build_entry(field["name"], field)), children)

    return F.array_distinct(
        F.flatten(F.transform(object_fields(to_json_skeleton(json_col)), expand_field))
    )


def detect_schema_drift(raw_df: DataFrame) -> DataFrame:
    """Count JSON objects by ingest date, field path and type, with the date each path and type first appeared."""
    objects_df = with_non_inlined_column(
        raw_df, "is_object", is_object("response_json")
    ).filter("is_object")
    # Append one null entry per object to compute the daily totals in the same pass.
    fields = F.concat(_field_paths("response_json"), F.array(F.lit(None)))
    counts_df = materialize(
        objects_df.select(
            date_of("ingest_ts_utc").alias("ingest_date"), F.inline_outer(fields)
        )
        .groupBy("ingest_date", "field_path", "json_type")
        .agg(F.count("*").alias("payloads"))
    )
    # At most one row per calendar date, so it is safe to broadcast.
    daily_totals_df = F.broadcast(
        counts_df.filter("field_path IS NULL").selectExpr(
            "ingest_date", "payloads AS objects"
        )
    )
    return (
        counts_df.filter("field_path IS NOT NULL")
        .join(daily_totals_df, "ingest_date")
        .selectExpr(*counts_df.columns, "payloads / objects AS share")
        .withColumn(
            "first_seen",
            F.min("ingest_date").over(Window.partitionBy("field_path", "json_type")),
        )
    )
