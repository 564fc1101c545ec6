"""Read and write compressed token ids, sorted by ascending ``doc_id``.

A token folder holds two Parquet tables, so that Spark's commit protocol handles executor loss on any file system:

- ``blocks``: ``part`` (partition id), ``offset`` (the block's token offset within its partition), ``doc_ids``,
  ``lengths`` (tokens per document) and ``payload``, the token ids of whole documents as one ``range_coder`` block.
- ``parts``: ``part`` and ``part_start``, the number of tokens in all preceding partitions. It is written last.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.documents import broadcast_if_small, prepare_workers, valid_text
from skyledger.llm.range_coder import decode_block, encode_block
from skyledger.llm.tokenizing import Encoder, job_encoder
from skyledger.llm.words import slice_by_bytes

_BLOCKS_SCHEMA = (
    "part int, offset long, doc_ids array<long>, lengths array<long>, payload binary"
)
_PARTS_SCHEMA = "part int, part_start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = 2**21,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the token ids to a new ``folder``.

    A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` sort first, and ties are broken by a hash
    of the text. A block is flushed once it reaches ``block_ids`` tokens; documents are never split across blocks.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    broadcast_definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = job_encoder(broadcast_definition.value, folder)
        offset = 0
        for doc_ids, lengths, ids in _tokenize_into_blocks(
            batches, encoder, end_id, block_ids
        ):
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "offset": [offset],
                    "doc_ids": pa.ListArray.from_arrays([0, len(lengths)], doc_ids),
                    "lengths": pa.ListArray.from_arrays([0, len(lengths)], lengths),
                    "payload": [encode_block(ids, max(encoder.vocabulary, end_id + 1))],
                }
            )
            offset += len(ids)

    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), valid_text().alias("text")
    ).withColumn("tie", F.xxhash64("text"))
    sorted_docs = keyed_docs.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    sorted_docs.mapInArrow(encode_partition, _BLOCKS_SCHEMA).write.parquet(
        f"{folder}/blocks"
    )

    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{folder}/blocks")
    part_sizes = (
        blocks.select("part", F.explode("lengths").alias("ids"))
        .groupBy("part")
        .agg(F.sum("ids").alias("ids"))
    )
    # The unpartitioned window is small: it has only one row per file.
    part_start = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Decode and verify a token folder. A corrupt block fails the read.

    Returns one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32``
    (checksum of its token ids as little-endian uint32) and, if ``with_ids`` is set, ``ids``.
    """
    prepare_workers(spark)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_start, doc_ids, lengths, payload in zip(*batch.columns):
                ids, offsets = decode_block(payload.as_py()), lengths_to_offsets(
                    lengths.values.to_numpy()
                )
                columns = {
                    "doc_id": doc_ids.values,
                    "start": block_start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids_crc32": [
                        zlib.crc32(ids[start:end])
                        for start, end in pairwise(offsets.tolist())
                    ],
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids.astype(np.int32)
                    )
                yield pa.record_batch(columns)

    parts = broadcast_if_small(
        spark.read.schema(_PARTS_SCHEMA).parquet(f"{folder}/parts")
    )
    blocks = (
        spark.read.schema(_BLOCKS_SCHEMA)
        .parquet(f"{folder}/blocks")
        .join(parts, "part")
    )
    blocks_with_start = blocks.selectExpr(
        "part_start + offset AS start", "doc_ids", "lengths", "payload"
    )
    return blocks_with_start.mapInArrow(
        decode_partition, _DOCUMENTS_SCHEMA + (", ids array<int>" if with_ids else "")
    )


def _tokenize_into_blocks(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, block_ids: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize a partition and yield each block's document ids, document lengths and token ids."""
    doc_ids, lengths, ids = [], [], []
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], 2 * block_ids):
            tokens, offsets = encoder.encode(batch["text"][chunk])
            doc_ids.append(pa.array(batch["doc_id"][chunk].to_pylist(), pa.int64()))
            lengths.append(np.diff(offsets) + 1)
            ids.append(np.insert(tokens, offsets[1:], end_id))
            if sum(map(len, ids)) >= block_ids:
                yield pa.concat_arrays(doc_ids), np.concatenate(
                    lengths
                ), np.concatenate(ids)
                doc_ids, lengths, ids = [], [], []
    if ids:
        yield pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)
