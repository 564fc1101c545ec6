"""Partition documents into size-bounded shards using extendible hashing (Fagin et al., 1979).

A shard contains the documents that share a hash prefix of ``depth`` bits. All documents start in one bucket, and a
bucket splits on the next bit only if it exceeds the byte limit. Adding documents therefore splits some shards without
repartitioning the others.

The directory is indexed by hash prefix, with ``_LEVEL_BITS`` bits per level. Deeper levels are built only for entries
that are still too large, so a few deep buckets do not double the size of the whole directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm.documents import broadcast_if_small, document_key, text, with_results
from skyledger.session import materialize, step_scope

MAX_BYTES = 2**24

_HASH_BITS = 60
_LEVEL_BITS = 12


def assign_shards(docs: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Assign each row to a shard, adding or replacing ``n_bytes`` (UTF-8 text size), ``shard`` and ``depth``.

    A shard's name is ``h`` followed by its hash prefix in binary. The hash covers both ``doc_id`` and text, so
    duplicate texts are spread across shards. Null text counts as 0 bytes. Duplicate rows have the same hash and cannot
    be split by prefix; if they exceed the limit, they go to overflow pages, which are shards with a name suffix. A
    shard exceeds ``max_bytes`` only if it consists of a single oversized document.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive.")
    df = docs.select(
        F.struct("*").alias("row"),
        F.shiftrightunsigned(F.xxhash64(document_key()), 64 - _HASH_BITS).alias("hash"),
        F.octet_length(text()).cast("long").alias("n_bytes"),
    )
    levels, has_overflow = _build_directory(df.drop("row"), max_bytes)
    for bits, level in levels.items():
        entries = broadcast_if_small(
            level.selectExpr(f"entry AS entry_{bits}", f"bucket AS bucket_{bits}")
        )
        df = df.join(
            entries,
            _hash_prefix("hash", _HASH_BITS, bits) == F.col(f"entry_{bits}"),
            "left",
        )
    df = df.select(
        "row",
        "hash",
        "n_bytes",
        F.coalesce(*(f"bucket_{bits}" for bits in levels)).alias("bucket"),
    )
    shard_name = F.expr(
        f"'h' || left(lpad(bin(hash), {_HASH_BITS}, '0'), bucket.depth)"
    )
    df = df.withColumns({"shard": shard_name, "depth": F.col("bucket.depth")})
    if has_overflow:
        df = df.filter("NOT bucket.overflows").unionByName(
            _assign_overflow_pages(df.filter("bucket.overflows"), max_bytes)
        )
    return with_results(df, "n_bytes", "depth", "shard")


def write_shards(docs: DataFrame, folder: str, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Write the output of ``assign_shards`` to a new ``folder``, partitioned by shard, and read it back."""
    sharded_docs = assign_shards(docs, max_bytes)
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return read_shards(docs.sparkSession, folder, sharded_docs.schema)


def read_shards(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read a sharded dataset. Filters on ``shard`` use partition pruning. An empty dataset requires ``schema``."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(folder)


def _build_directory(
    doc_sizes: DataFrame, max_bytes: int
) -> tuple[dict[int, DataFrame], bool]:
    """Return the directory levels keyed by prefix length in bits, and whether any bucket overflows."""
    levels, has_overflow = {}, False
    with step_scope(doc_sizes.sparkSession) as retain:
        doc_sizes = materialize(doc_sizes)
        for bits in range(_LEVEL_BITS, _HASH_BITS + 1, _LEVEL_BITS):
            levels[bits] = level = retain(
                _build_directory_level(doc_sizes, bits, max_bytes)
            )
            num_unassigned, num_overflowing = level.selectExpr(
                "count_if(bucket IS NULL)", "count_if(bucket.overflows)"
            ).first()
            has_overflow |= num_overflowing > 0
            if not num_unassigned:
                break
            unassigned = broadcast_if_small(
                level.filter("bucket IS NULL"), num_unassigned
            )
            doc_sizes = materialize(
                doc_sizes.join(
                    unassigned,
                    _hash_prefix("hash", _HASH_BITS, bits) == F.col("entry"),
                    "left_semi",
                )
            )
    return levels, has_overflow


def _build_directory_level(
    doc_sizes: DataFrame, bits: int, max_bytes: int
) -> DataFrame:
    """Map each ``entry`` (a ``bits``-bit prefix) to its shallowest ``bucket`` that fits or cannot be split, if any."""
    entries = doc_sizes.groupBy(
        _hash_prefix("hash", _HASH_BITS, bits).alias("entry")
    ).agg(
        *map(
            F.expr,
            [
                "sum(n_bytes) AS bytes",
                "count(*) AS rows",
                "min(hash) AS lowest",
                "max(hash) AS highest",
            ],
        )
    )
    entry_depths = entries.withColumn(
        "depth", F.explode(F.sequence(F.lit(bits - _LEVEL_BITS), F.lit(bits)))
    )
    # Each window partition holds the entries of one bucket, so it has at most 2**_LEVEL_BITS rows.
    bucket_window = Window.partitionBy("depth", _hash_prefix("entry", bits, "depth"))
    within_limit = F.sum("bytes").over(bucket_window) <= max_bytes
    is_leaf = within_limit | (
        F.min("lowest").over(bucket_window) == F.max("highest").over(bucket_window)
    )
    bucket = F.struct(
        "depth",
        (~within_limit & (F.sum("rows").over(bucket_window) > 1)).alias("overflows"),
    )
    buckets = entry_depths.select("entry", F.when(is_leaf, bucket).alias("bucket"))
    return buckets.groupBy("entry").agg(F.min("bucket").alias("bucket"))


def _hash_prefix(column: str, bits: int, depth: int | str) -> Column:
    return F.expr(f"shiftright({column}, {bits} - {depth})")


def _assign_overflow_pages(df: DataFrame, max_bytes: int) -> DataFrame:
    """Assign rows with the same hash to overflow pages, per input partition so that no single task gets them all."""
    window_spec = Window.partitionBy("hash", "origin")
    rows_per_page = F.greatest(
        F.floor(max_bytes / F.greatest(F.max("n_bytes").over(window_spec), F.lit(1))),
        F.lit(1),
    )
    page = F.floor(
        (F.row_number().over(window_spec.orderBy(F.col("row").cast("string"))) - 1)
        / rows_per_page
    )
    with_partition_id = df.withColumn("origin", F.spark_partition_id())
    return with_partition_id.withColumn(
        "shard", F.concat_ws("-", "shard", "origin", page)
    ).drop("origin")
