"""As-of lookups against a time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import interval, step_number
from skyledger.operators.ordered import GroupOrder
from skyledger.operators.skew import detect_skewed_keys

_TOLERANCES_PER_BLOCK = 7


def values_as_of(
    lookups: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Return the latest series value at or before each distinct key and timestamp in ``lookups``.

    ``series`` must have one non-null value per key and timestamp. Lookups with no value within ``tolerance``
    are dropped. Both inputs are unioned and sorted within time blocks, and a value is replicated into the
    next block if it is still within tolerance there.
    """
    block_length = _TOLERANCES_PER_BLOCK * tolerance
    block = step_number(time_col, block_length)
    last_block = step_number(F.col(time_col) + interval(tolerance), block_length)
    series_rows = series.select(
        *keys,
        time_col,
        value_col,
        F.explode(F.sequence(block, last_block)).alias("block"),
    )
    lookup_rows = lookups.select(*keys, time_col, block.alias("block"))
    order = GroupOrder([*keys, "block"], [time_col, "asked"])

    def resolve_lookups(merged: DataFrame) -> DataFrame:
        reading = F.when(~F.col("asked"), F.struct(time_col, value_col))
        return (
            order.with_earlier_max(merged, "latest", reading)
            .filter(
                F.col("asked")
                & (F.col(time_col) - F.col("latest")[time_col] <= interval(tolerance))
            )
            .select(*keys, time_col, F.col("latest")[value_col].alias(value_col))
        )

    combined = series_rows.unionByName(
        lookup_rows.distinct(), allowMissingColumns=True
    ).withColumn("asked", F.col(value_col).isNull())
    return order.scan(
        combined, lambda df: df, resolve_lookups, detect_skewed_keys(lookups, keys)
    )
