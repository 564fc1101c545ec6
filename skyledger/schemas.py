"""Schemas of the input files and the main tables. Every column is nullable.

Timestamps are timezone-naive and represent UTC. A *location* is a ``location_name``; a *point* is an exact
``lat`` and ``lon`` pair. The two do not map one to one.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
INT = IntegerType()

POINT = ["lat", "lon"]
MEASURES = ["temp_c", "rel_humidity_pct", "wind_speed_ms", "precip_mm"]


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by those in ``column_types``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


LANDED_PAYLOADS = columns(
    file_id=LONG,
    fetched_ts_utc=TIMESTAMP_NTZ,
    location_name=STRING,
    lat_text=STRING,
    lon_text=STRING,
    api_url=STRING,
    response_text=STRING,
)

RAW = columns(
    ingest_id=STRING,
    ingest_ts_utc=TIMESTAMP_NTZ,
    location_name=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    api_url=STRING,
    response_json=STRING,
)

HOURLY = columns(
    location_name=STRING,
    obs_ts_utc=TIMESTAMP_NTZ,
    lat=DOUBLE,
    lon=DOUBLE,
    temp_c=DOUBLE,
    rel_humidity_pct=DOUBLE,
    wind_speed_ms=DOUBLE,
    precip_mm=DOUBLE,
    load_ts_utc=TIMESTAMP_NTZ,
)

DAILY_WEATHER = columns(
    location_name=STRING,
    obs_date=DATE,
    temp_max=DOUBLE,
    temp_min=DOUBLE,
    temp_mean=DOUBLE,
    precip_total=DOUBLE,
    wind_speed_avg=DOUBLE,
)

DAILY = columns(DAILY_WEATHER, load_ts_utc=TIMESTAMP_NTZ)

FORECAST = columns(
    forecast_ts_utc=TIMESTAMP_NTZ,
    issued_ts_utc=TIMESTAMP_NTZ,
    lat=DOUBLE,
    lon=DOUBLE,
    pred_temp_c=DOUBLE,
    model_name=STRING,
    model_version=STRING,
    load_ts_utc=TIMESTAMP_NTZ,
)

FINAL = columns(
    event_ts_utc=TIMESTAMP_NTZ,
    lat=DOUBLE,
    lon=DOUBLE,
    temp_c=DOUBLE,
    pred_temp_c=DOUBLE,
    record_type=STRING,
    load_ts_utc=TIMESTAMP_NTZ,
)

HISTORY = columns(
    FINAL,
    scd_id=STRING,
    updated_at=TIMESTAMP_NTZ,
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
)

DAILY_MEANS = columns(
    event_date=DATE,
    lat=DOUBLE,
    lon=DOUBLE,
    avg_actual_temp=DOUBLE,
    avg_forecast_temp=DOUBLE,
)

DAILY_SUMMARY = columns(
    DAILY_MEANS,
    min_actual_temp=DOUBLE,
    max_actual_temp=DOUBLE,
    obs_count=LONG,
    forecast_count=LONG,
)

TEMP_TRENDS = columns(DAILY_MEANS, forecast_error=DOUBLE, moving_avg_7d_actual=DOUBLE)

LOCATION_SUMMARY = columns(
    lat=DOUBLE,
    lon=DOUBLE,
    total_records=LONG,
    overall_actual_temp=DOUBLE,
    overall_forecast_temp=DOUBLE,
    min_actual_temp=DOUBLE,
    max_actual_temp=DOUBLE,
    total_obs_records=LONG,
    total_forecast_records=LONG,
)

DAILY_TOTALS = columns(
    event_date=DATE,
    lat=DOUBLE,
    lon=DOUBLE,
    temp_sum=DOUBLE,
    temp_count=LONG,
    pred_sum=DOUBLE,
    pred_count=LONG,
    obs_count=LONG,
    forecast_count=LONG,
    min_actual_temp=DOUBLE,
    max_actual_temp=DOUBLE,
)

SITES = columns(location_name=STRING, lat=DOUBLE, lon=DOUBLE, tz_name=STRING)

DASHBOARD_FILTERS = columns(
    filter_id=LONG,
    asked_ts_utc=TIMESTAMP_NTZ,
    lat=DOUBLE,
    lon=DOUBLE,
    start_date=DATE,
    end_date=DATE,
)
