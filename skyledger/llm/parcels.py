"""Batch large numbers of small entries to reduce shuffle overhead.

A corpus has hundreds of words per row, and the overhead of a shuffled row far exceeds the size of a word hash. Each
task therefore packs all its entries for a bucket into one row of arrays, and Spark groups these rows by ``bucket``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from skyledger.llm.arrays import lengths_to_offsets, runs, sum_by
from skyledger.llm.words import text_bytes


def bucket_count(spark: SparkSession, total: int, max_per_bucket: int) -> int:
    """Return the number of buckets needed to hold ``total`` at ``max_per_bucket`` each, with at least one per core."""
    return max(-(-total // max_per_bucket), spark.sparkContext.defaultParallelism)


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket id."""
    return (hashes.view(np.uint64) % np.uint64(num_buckets)).view(np.int64)


def pack(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row per non-empty bucket, preserving their order within each bucket."""
    bucket_ids, offsets, order = _group_by_bucket(bucket)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids, **list_columns})


def unpack(packed: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Flatten the named columns of packed rows into one NumPy array per column."""
    return [pc.list_flatten(packed[name]).to_numpy() for name in names]


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values`` between consecutive offsets."""
    buffers = map(pa.py_buffer, (offsets * np.int64(values.itemsize), values))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *buffers]
    ).cast(pa.binary())


class PackedLayout:
    """A packed row layout that stores each column as the raw bytes of a NumPy array.

    Spark converts arrays element by element on every transfer to or from Python, but copies binary values in bulk.
    """

    def __init__(self, **dtypes: type) -> None:
        self._types = {name: np.dtype(dtype) for name, dtype in dtypes.items()}
        self.schema = ", ".join(["bucket int", *(f"{name} binary" for name in dtypes)])

    def pack(self, bucket: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack entries into one row per non-empty bucket, preserving their order within each bucket."""
        bucket_ids, offsets, order = _group_by_bucket(bucket)
        packed = {"bucket": bucket_ids}
        for (name, dtype), values in zip(self._types.items(), columns, strict=True):
            packed[name] = to_binary_array(
                offsets, values[order].astype(dtype, copy=False)
            )
        return pa.record_batch(packed)

    def unpack(self, packed: pa.Table, *names: str) -> list[np.ndarray]:
        """Decode the named columns of packed rows into NumPy arrays. Defaults to all columns in the layout."""
        return [
            text_bytes(packed[name].combine_chunks())[0].view(self._types[name])
            for name in names or self._types
        ]

    def unpack_in_parts(
        self, packed: pa.Table, entries_per_chunk: int = 2**17
    ) -> Iterator[list[np.ndarray]]:
        """Like ``unpack``, but decode a few rows at a time to avoid holding two copies of the bucket in memory."""
        name, dtype = next(iter(self._types.items()))
        entry_offsets = (
            lengths_to_offsets(pc.binary_length(packed[name]).to_numpy())[:-1]
            // dtype.itemsize
        )
        return (
            self.unpack(packed.slice(start, count))
            for start, count in zip(*runs(entry_offsets // entries_per_chunk))
        )


def sum_entries(packed_df: DataFrame) -> DataFrame:
    """Return one unpacked row per key, using the first array column as the key and summing the others."""
    fields = [
        StructField(field.name, field.dataType.elementType)
        for field in packed_df.drop("bucket").schema
    ]
    names = [field.name for field in fields]

    def sum_bucket(bucket: pa.Table) -> pa.Table:
        return pa.table(sum_by(*unpack(bucket, *names)), names)

    return packed_df.groupBy("bucket").applyInArrow(sum_bucket, StructType(fields))


def _group_by_bucket(bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-empty bucket ids, their offsets, and the indices that stably sort the entries by bucket."""
    bucket = bucket.astype(np.min_scalar_type(bucket.max(initial=0)))
    order = np.argsort(bucket, kind="stable")
    starts, lengths = runs(bucket[order])
    return (
        bucket[order[starts]].astype(np.int32),
        lengths_to_offsets(lengths).astype(np.int32),
        order,
    )
