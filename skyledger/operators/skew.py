"""Data skew handling: separate execution plans for skewed and non-skewed keys.

One location, point or hour may account for a third of a table. Its rows must be pre-aggregated across many tasks,
which costs a shuffle per step. All other keys are cheaper to repartition once, so that every step then runs within
the partition. Both plans are exact and process all rows, so which keys count as skewed affects only performance.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import DOUBLE

Operator = Callable[..., DataFrame]

# Session config key for the approximate row count at which a key is considered skewed.
BUSY_KEY_ROWS = "spark.skyledger.busyKeyRows"
_DEFAULT_BUSY_KEY_ROWS = "200000"
# Session config key for the approximate maximum number of non-skewed rows per task.
TASK_ROWS = "spark.skyledger.taskRows"
_DEFAULT_TASK_ROWS = "500000"

_SIGHTINGS = 20
_MOST_LISTED = 1000
_KEY_HASH = "key_hash"


@dataclass(frozen=True)
class SkewedKeys:
    """Hashes of the skewed values of ``keys`` in a dataset of approximately ``total_rows`` rows.

    If there are too many to list, every key is treated as skewed.
    """

    keys: Sequence[str]
    hashes: Sequence[int]
    total_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def are_few(self) -> bool:
        """Whether there are at most ``_MOST_LISTED`` skewed keys."""
        return len(self.hashes) <= _MOST_LISTED

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` by key into (non-skewed, skewed) DataFrames."""
        if self and self.are_few:
            is_skewed = F.expr(
                f"xxhash64({', '.join(self.keys)}) IN ({', '.join(map(str, self.hashes))})"
            )
        else:
            is_skewed = F.lit(bool(self))
        return rows.filter(~is_skewed), rows.filter(is_skewed)


def detect_skewed_keys(
    rows: DataFrame, keys: Sequence[str], extra_counts: DataFrame | None = None
) -> SkewedKeys:
    """Detect skewed keys from their frequency in a small sample. Scans the key columns once.

    ``extra_counts`` accounts for additional rows without scanning them. It holds their keys and a ``copies`` count.
    """
    skew_threshold = int(
        rows.sparkSession.conf.get(BUSY_KEY_ROWS, _DEFAULT_BUSY_KEY_ROWS)
    )
    sample_threshold = min(_SIGHTINGS, skew_threshold)
    fraction = sample_threshold / skew_threshold
    key_hash = F.xxhash64(*map(F.expr, keys))
    sample = rows.sample(fraction, seed=0).select(key_hash.alias(_KEY_HASH))
    if extra_counts is not None:
        # Stochastic rounding lets the many low-frequency keys contribute proportionally to the total.
        num_samples = (F.col("copies") * fraction + F.rand(seed=0)).cast("int")
        sample = sample.union(
            extra_counts.select(F.explode(F.array_repeat(key_hash, num_samples)))
        )
    counts = sample.rollup(_KEY_HASH).count()
    counts_by_hash = dict(
        counts.filter(F.col("count") >= sample_threshold)
        .orderBy(F.desc("count"))
        .take(_MOST_LISTED + 2)
    )
    sample_size = counts_by_hash.pop(None, 0)
    return SkewedKeys(
        keys, sorted(counts_by_hash), sample_size * skew_threshold // sample_threshold
    )


def by_key(
    rows: DataFrame,
    keys: Sequence[str],
    operator: Operator,
    skew_operator: Operator | None = None,
    busy: SkewedKeys | None = None,
) -> DataFrame:
    """Apply an operator that processes each key independently, shuffling non-skewed keys only once.

    Skewed keys are passed without repartitioning to ``skew_operator``, which defaults to ``operator``. ``busy`` can
    supply the skewed values of some or all key columns when that is cheaper than detecting them in ``rows``.
    """
    if busy is None:
        busy = detect_skewed_keys(rows, keys)
    non_skewed, skewed = busy.split(rows)
    result = operator(
        _repartition_by_row_count(non_skewed, keys, busy.total_rows)
    ).drop(_KEY_HASH)
    return result.unionByName((skew_operator or operator)(skewed)) if busy else result


def day_key(location_cols: Sequence[str], time: str) -> list[str]:
    """Return ``by_key`` keys that partition by location and date, so rows compress well in shuffles and files."""
    return [*location_cols, f"CAST({time} AS DATE)"]


def get_grouping_columns(rows: DataFrame, *keys: Column | str) -> list[Column | str]:
    """Return grouping columns that let an aggregation or window inside ``by_key`` avoid an extra shuffle."""
    return [_KEY_HASH, *keys] if _KEY_HASH in rows.columns else list(keys)


def _repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], total_rows: int
) -> DataFrame:
    """Repartition by key, sizing partitions by row count. Spark uses compressed bytes, a poor proxy for memory use.

    Windows and aggregations hash floating-point and computed keys differently, so an integer hash replaces such keys.
    """
    if any(
        key not in rows.columns or rows.schema[key].dataType == DOUBLE for key in keys
    ):
        rows, keys = rows.withColumn(_KEY_HASH, F.hash(*map(F.expr, keys))), [_KEY_HASH]
    spark = rows.sparkSession
    num_partitions = -(
        -total_rows // int(spark.conf.get(TASK_ROWS, _DEFAULT_TASK_ROWS))
    )
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > spark.sparkContext.defaultParallelism
        else rows.repartition(*keys)
    )


def per_location(operator: Operator) -> Operator:
    """Decorate a per-location operator to run through ``by_key``, keyed on its first argument's ``location_name``."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        return by_key(rows, ["location_name"], lambda df: operator(df, *args, **kwargs))

    return wrapper
