"""Registry of functions that train each model on the warehouse tables, keyed by model name."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.learning import (
    blend,
    climate_groups,
    correction,
    homogenize,
    intervals,
    next_day,
    rain,
    seasonal_curve,
    sensor_anomalies,
)
from skyledger.sources.tables import DAILY, FORECAST, HOURLY, SITES
from skyledger.sources.warehouse import Warehouse

# Each trainer takes the warehouse, the holdout cutoff and the run time, and returns the scored rows.
TRAINERS: dict[str, Callable[[Warehouse, datetime, datetime], DataFrame]] = {
    "correction": lambda warehouse, cutoff, _: correction.train(
        warehouse, warehouse.read(FORECAST), warehouse.read(HOURLY), cutoff
    ),
    "intervals": lambda warehouse, cutoff, _: intervals.train(
        warehouse, warehouse.read(FORECAST), warehouse.read(HOURLY), cutoff
    ),
    "blend": lambda warehouse, cutoff, _: blend.train(
        warehouse, warehouse.read(FORECAST), warehouse.read(HOURLY), cutoff
    ),
    "next_day": lambda warehouse, cutoff, run_ts: next_day.train(
        warehouse, warehouse.read(HOURLY), cutoff, run_ts
    ),
    "rain": lambda warehouse, cutoff, _: rain.train(
        warehouse, warehouse.read(DAILY), cutoff.date()
    ),
    "climate_groups": lambda warehouse, *_: climate_groups.train(
        warehouse, warehouse.read(DAILY)
    ),
    "seasonal_curve": lambda warehouse, *_: seasonal_curve.train(
        warehouse, warehouse.read(DAILY)
    ),
    "sensor_anomalies": lambda warehouse, *_: sensor_anomalies.train(
        warehouse, warehouse.read(HOURLY)
    ),
    "homogenize": lambda warehouse, *_: homogenize.train(
        warehouse, warehouse.read(DAILY), warehouse.read(SITES)
    ),
}
