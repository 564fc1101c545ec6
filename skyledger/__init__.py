"""Weather data engineering on Spark: from landed provider responses to marts and change history."""

from skyledger.errors import (
    EmptyLoadError,
    LoadError,
    UnsoundPayloadError,
    ValidationError,
)
from skyledger.session import build_session
from skyledger.sources.warehouse import Warehouse

__all__ = [
    "EmptyLoadError",
    "LoadError",
    "UnsoundPayloadError",
    "ValidationError",
    "Warehouse",
    "build_session",
]
