"""Null-safe and skew-aware join helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.values import all_not_null
from skyledger.operators.skew import (
    SkewedKeys,
    detect_skewed_keys,
    get_grouping_columns,
)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def adaptive_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``lookup_join``, leaving skew to adaptive query execution (AQE) when ``df`` is too costly to sample.

    AQE splits a skewed key only if both sides come directly from a shuffle. A side that was just deduplicated would
    skip its shuffle in a regular join, but a null-safe join hashes the keys differently and so forces one.
    """
    return join_null_safe(df, lookup.filter(all_not_null(*keys)), keys, how)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column], busy: bool
) -> DataFrame:
    """Add aggregates per non-null key, using a window, or a join if groups may be skewed (``busy``)."""
    if busy:
        aggregated = df.groupBy(*keys).agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        return adaptive_lookup_join(df, aggregated, keys)
    window = Window.partitionBy(get_grouping_columns(df, *keys))
    return df.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    busy: SkewedKeys | None = None,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` table with at most one row per key.

    Rows with skewed keys avoid a shuffle because their few matching lookup rows are broadcast. Pass those keys
    as ``busy`` when that is cheaper than detecting them in ``df``. Null keys never match.
    """
    keys = list(keys)
    if busy is None:
        busy = detect_skewed_keys(df, keys)
    if not busy:
        return df.join(lookup, keys, how)
    if not busy.are_few:
        return adaptive_lookup_join(df, lookup, keys, how)
    non_skewed, skewed = busy.split(df)
    _, skewed_lookup = busy.split(lookup)
    return non_skewed.join(lookup, keys, how).unionByName(
        skewed.join(F.broadcast(skewed_lookup), keys, how)
    )
