"""Helpers for missing values, null-safe comparison and other common column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, so that aggregates skip it and it sorts lowest."""
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns(
        {name: F.expr(f"nanvl(`{name}`, NULL)") for name in double_cols}
    )


def all_not_null(*col_names: str) -> Column:
    """Return true where all the given columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))


def drop_missing(df: DataFrame, *col_names: str) -> DataFrame:
    """Replace NaN with null in every double column, then drop rows with a null in any of the given columns."""
    return nan_to_null(df).filter(all_not_null(*col_names))


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Returns false for NaN and +/-infinity, and null for null."""
    return F.abs(value) < float("inf")


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the terms, or 0 if there are none."""
    terms = list(terms)
    return reduce(operator.add, terms) if terms else F.lit(0.0)


def array_sum(array_col: Column) -> Column:
    """Return the sum of an array as a double, or 0 if it is empty."""
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it for each array element."""
    return F.transform(F.array(value), body)[0]


def clamp(value: Column, limit: Column | float) -> Column:
    """Clamp ``value`` to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def first_match(conditions: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first true condition, or ``default`` if none matches."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(default))


def next_non_null(col_name: str, window_spec: WindowSpec) -> Column:
    """Return the next non-null value in the window. Uses ``lead`` because an unbounded frame is rescanned per row."""
    return F.expr(f"lead(`{col_name}`) IGNORE NULLS").over(window_spec)


def with_non_inlined_column(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    Catalyst inlines a plain projection into every filter that references it, repeating expensive work such
    as JSON parsing. Generator output is never inlined.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))
