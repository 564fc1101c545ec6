"""Shared Spark helpers for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import add_package_to_worker_path

BROADCAST_ROWS = 500_000

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on Python workers and cap the Arrow batch size unless it is already configured.

    Executors hold several off-heap copies of each batch, and text batches fill any size limit. To further reduce memory
    use, Arrow shares NumPy's allocator, since each allocator retains its peak allocation.
    """
    add_package_to_worker_path(spark)
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "15m")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def valid_text() -> Column:
    """Return ``text()`` with invalid UTF-8 sequences replaced by the Unicode replacement character."""
    return F.make_valid_utf8(text())


def document_key() -> Column:
    """Build a non-null join key from the document ID and a hash of its text."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text()).alias("text_hash"),
    )


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is small, to avoid shuffling document text.

    Larger DataFrames fall back to a regular shuffle join. Runs a count unless ``row_count`` is provided.
    """
    return (
        F.broadcast(df)
        if (df.count() if row_count is None else row_count) <= BROADCAST_ROWS
        else df
    )


def with_results(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing any input columns with the same names."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )
