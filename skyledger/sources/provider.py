"""Fetch each site's response from the provider API, running the requests on the executors."""

from __future__ import annotations

import time
from collections.abc import Iterator
from http.client import HTTPException
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger import schemas
from skyledger.functions.geo import has_valid_coordinates

# File IDs combine the fetch time in microseconds with the partition ID, so they are unique and increase across runs.
MAX_CONNECTIONS = 1024
_ROWS_PER_BATCH = 100


def fetch_responses(
    sites_df: DataFrame,
    url_template: str,
    connections: int = 8,
    timeout_s: float = 60,
    attempts: int = 3,
) -> DataFrame:
    """Return one landed row per site with valid coordinates. Write the result first, or every action refetches it.

    ``url_template`` may contain ``{lat}``, ``{lon}`` and ``{tz}``. The URL is stored with each row, so it must not
    contain secrets. At most ``connections`` requests run concurrently. If all attempts for a site fail, it gets a
    null body, which ingestion quarantines without blocking the other sites.
    """
    if not 0 < connections <= MAX_CONNECTIONS:
        raise ValueError(f"connections must be from 1 to {MAX_CONNECTIONS}.")
    landed_schema = to_arrow_schema(schemas.LANDED_PAYLOADS)

    # Nested functions are serialized with the task, so executors do not need this package installed.
    def fetch_body(url: str) -> str | None:
        for attempt in range(attempts):
            time.sleep(attempt**2)
            try:
                with urlopen(url, timeout=timeout_s) as response:
                    return response.read().decode(errors="replace")
            except (OSError, HTTPException):
                continue
        return None

    def fetch_site(site: dict, timestamp_us: int) -> dict:
        lat, lon = (
            f"{site[name]:.12f}".rstrip("0").removesuffix(".")
            for name in ("lat", "lon")
        )
        url = url_template.format(
            lat=lat, lon=lon, tz=quote(site["tz_name"] or "UTC", safe="")
        )
        return {
            "file_id": timestamp_us * MAX_CONNECTIONS + TaskContext.get().partitionId(),
            "fetched_ts_utc": timestamp_us,
            "location_name": site["location_name"],
            "lat_text": lat,
            "lon_text": lon,
            "api_url": url,
            "response_text": fetch_body(url),
        }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        timestamp_us = 0
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                rows = []
                for site in batch.slice(offset, _ROWS_PER_BATCH).to_pylist():
                    timestamp_us = max(timestamp_us + 1, time.time_ns() // 1000)
                    rows.append(fetch_site(site, timestamp_us))
                yield pa.RecordBatch.from_pylist(rows, landed_schema)

    return (
        sites_df.where(has_valid_coordinates())
        .repartition(connections, "location_name")
        .mapInArrow(fetch_partition, schemas.LANDED_PAYLOADS)
    )
