"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.queries import (
    climate,
    dashboards,
    forecasts,
    history,
    maintenance,
    marts,
    models,
    observations,
    payloads,
    places,
    runs,
    streams,
)

QUERY_MODULES = [runs, maintenance, payloads, observations, marts, dashboards, history]
QUERY_MODULES += [forecasts, climate, places, streams, models]

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
