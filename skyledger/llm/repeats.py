"""Exact substring deduplication using suffix arrays.

A *window* is ``length`` consecutive bytes of one text, and its *anchor* (minimizer) is the minimum hash of its byte
n-grams. Equal windows have equal anchors, so partitioning windows by anchor preserves every match. Adjacent windows
usually share an anchor and are grouped into a *chunk*. Each shard's chunks are concatenated into one string whose
suffixes are sorted by ``induced_sort``; a window is repeated if its suffix shares a prefix of ``length`` bytes with
another window's suffix.

To reduce shuffle volume, chunks whose anchor occurs only once are filtered out, and identical chunks are deduplicated
into one row with a copy count. Each anchor is assigned to a shard by the location of its first occurrence, so the
overlapping chunks of a passage usually go to the same shard, merged into one *excerpt*. An excerpt lists its chunks in
the ``pieces`` column.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import hash_byte_ngrams, is_run_start, concat_ranges, runs
from skyledger.llm.documents import document_key, prepare_workers, text
from skyledger.llm.induced_sort import MAX_LCP_LIMIT, sort_suffixes
from skyledger.llm.parcels import bucket_count
from skyledger.llm.spill import SpillDirectory
from skyledger.llm.words import text_bytes
from skyledger.operators.joins import adaptive_lookup_join
from skyledger.session import materialize, drop_step_tables, shared_folder, step_scope
from skyledger.sources.folders import Folder

_CHUNK_SCHEMA = (
    "document struct<doc_id: long, text_hash: long>, start long, size long, "
    "anchor long, digest binary, periodic boolean"
)
_MATCH_COLUMNS = ["digest", "first", "end"]
_SCAN_BYTES = 2**15

# Anchors that first occur in the same block of this many bytes share a shard, unless their own chunks exceed this size.
_NEIGHBOURHOOD_BYTES = 2**16


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    shard_bytes: int = 2**23,
    crowd_bytes: int = 2**26,
    memory_items: int = 2**22,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes and matches never cross document boundaries. All occurrences are removed,
    including overlapping ones, so duplicate texts and duplicate rows of at least ``length`` bytes end up empty.
    Nothing is removed from null, empty or shorter texts.

    For each input row, return ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges as ``start`` and ``end``
    byte offsets) and ``kept`` (the remaining bytes). A span may start or end inside a multi-byte character.

    The remaining parameters only affect performance. ``shard_bytes`` is the target shard size. An anchor whose
    distinct chunks exceed ``crowd_bytes`` is treated as skewed and split. Tasks spill arrays and queues larger than
    ``memory_items`` to the shared folder.
    """
    spans = find_repeated_spans(docs, length, shard_bytes, crowd_bytes, memory_items)
    spans_by_doc = spans.groupBy("document").agg(
        F.expr("sort_array(collect_list(struct(start, end))) AS spans")
    )
    df = _encode_documents(docs).join(spans_by_doc, "document", "left")
    df = df.withColumn("spans", F.coalesce("spans", F.array()))
    remaining = F.arrow_udf(_remove_spans, "binary")("bytes", "spans")
    return df.select(
        "document.doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        remaining.alias("kept"),
    )


def find_repeated_spans(
    docs: DataFrame, length: int, shard_bytes: int, crowd_bytes: int, memory_items: int
) -> DataFrame:
    """Return the ``start`` and ``end`` of each maximal span of repeated bytes in each ``document``."""
    if not 1 <= length <= MAX_LCP_LIMIT:
        raise ValueError(f"length must lie between 1 and {MAX_LCP_LIMIT}.")
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = _encode_documents(docs).filter(F.length("bytes") >= length)
    with step_scope(spark) as retain:
        chunks = _filter_repeated_anchors(
            materialize(
                texts.mapInArrow(
                    partial(_split_into_chunks, length=length), _CHUNK_SCHEMA
                )
            )
        )
        distinct_chunks = materialize(
            chunks.groupBy("anchor", "digest", "size").agg(
                F.count("*").alias("copies"),
                F.min(F.struct("document", "start")).alias("place"),
            )
        )
        anchor_stats = distinct_chunks.groupBy("anchor").agg(
            F.sum("size").alias("load"), F.min("place").alias("origin")
        )
        chunks_with_stats = adaptive_lookup_join(
            distinct_chunks, anchor_stats, ["anchor"]
        )
        excerpts = materialize(
            _merge_into_excerpts(
                chunks_with_stats.select(
                    "digest", "size", "copies", "place.*", _shard_key(crowd_bytes)
                )
            )
        )
        keyed_excerpts, total_bytes = _split_skewed_anchors(
            _with_excerpt_bytes(excerpts, texts), excerpts, length, crowd_bytes
        )
        folder = quote(Folder(spark, shared_folder(spark)).root, safe=":/@")
        search = partial(
            _search_shard, length=length, folder=folder, memory_items=memory_items
        )
        shards = keyed_excerpts.repartition(
            bucket_count(spark, total_bytes, shard_bytes), "route"
        )
        matches = materialize(
            shards.mapInArrow(search, "digest binary, first long, end long")
        )
        spans = chunks.join(matches, "digest").selectExpr(
            "document", "start + first AS start", "start + end AS end"
        )
        return retain(
            _group_overlapping_spans(spans, "document").agg(*_span_bounds()).drop("run")
        )


def _encode_documents(docs: DataFrame) -> DataFrame:
    return docs.select(
        document_key().alias("document"), text().cast("binary").alias("bytes")
    )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the metadata of each chunk. A chunk is ``periodic`` if two of its own windows may be equal."""
    for batch in batches:
        data, offsets = text_bytes(batch["bytes"])
        scans = [
            _scan(data, offsets, scan_start, length)
            for scan_start in range(0, len(data) - length + 1, _SCAN_BYTES)
        ]
        starts, anchors = map(np.concatenate, zip(*scans))
        row_ids = np.searchsorted(offsets, starts, "right") - 1
        window_counts = (
            np.minimum(
                np.append(starts[1:], len(data)), offsets[row_ids + 1] - length + 1
            )
            - starts
        )

        # A single position can anchor at most this many windows, so only repeated anchors produce longer runs.
        max_windows = length - _anchor_bytes(length) + 1
        chunk_counts = -(-window_counts // max_windows)
        run_ids = np.repeat(np.arange(len(starts)), chunk_counts)
        chunk_offsets = max_windows * concat_ranges(0, chunk_counts)
        starts = starts[run_ids] + chunk_offsets
        sizes = (
            np.minimum(window_counts[run_ids] - chunk_offsets, max_windows) + length - 1
        )

        content = data.tobytes()
        digests = []
        periodic = []
        for start, size in zip(starts.tolist(), sizes.tolist()):
            chunk = content[start : start + size]
            window_overlap = chunk[size - length : length]
            digests.append(xxhash.xxh3_128_digest(chunk))
            periodic.append(chunk.find(window_overlap, size - length + 1) >= 0)
        yield pa.record_batch(
            {
                "document": batch["document"].take(row_ids[run_ids]),
                "start": starts - offsets[row_ids[run_ids]],
                "size": sizes,
                "anchor": anchors[run_ids].view(np.int64),
                "digest": digests,
                "periodic": periodic,
            }
        )


def _anchor_bytes(length: int) -> int:
    return -(-length * 4 // 25)


def _scan(
    data: np.ndarray, offsets: np.ndarray, scan_start: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of the windows in one slice of a batch that start a text or have a new anchor."""
    lookback = min(scan_start, 1)
    anchors = hash_byte_ngrams(
        data[scan_start - lookback : scan_start + _SCAN_BYTES + length - 1],
        _anchor_bytes(length),
    )
    ngrams_covered = 1
    ngrams_per_window = length - _anchor_bytes(length) + 1
    while ngrams_covered < ngrams_per_window:
        step = min(ngrams_covered, ngrams_per_window - ngrams_covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        ngrams_covered = ngrams_covered + step
    is_start = is_run_start(anchors)[lookback:]
    anchors = anchors[lookback:]
    is_start[
        offsets[
            slice(*np.searchsorted(offsets, [scan_start, scan_start + len(is_start)]))
        ]
        - scan_start
    ] = True
    starts = scan_start + np.flatnonzero(is_start)
    starts = starts[
        starts + length <= offsets[np.searchsorted(offsets, starts, "right")]
    ]
    return starts, anchors[starts - scan_start]


def _filter_repeated_anchors(chunks: DataFrame) -> DataFrame:
    """Keep the chunks whose anchor occurs more than once. Other chunks cannot contain a repeated window."""
    anchors = chunks.groupBy("anchor").agg(
        F.expr("count(*) > 1 OR any(periodic) AS recurs")
    )
    repeated_anchors = materialize(anchors.filter("recurs").select("anchor"))
    candidates = materialize(
        chunks.drop("periodic").join(repeated_anchors, "anchor", "left_semi")
    )
    drop_step_tables(chunks, repeated_anchors)
    return candidates


def _shard_key(crowd_bytes: int) -> Column:
    """Return the partition key for an anchor's chunks, or null if their total size exceeds ``crowd_bytes``."""
    locality_key = F.xxhash64(
        "origin.document", F.expr(f"origin.start DIV {_NEIGHBOURHOOD_BYTES}")
    )
    partition_key = F.when(
        F.col("load") <= _NEIGHBOURHOOD_BYTES, locality_key
    ).otherwise(F.col("anchor"))
    return F.when(F.col("load") <= crowd_bytes, partition_key).alias("route")


def _merge_into_excerpts(keyed_chunks: DataFrame) -> DataFrame:
    """Merge overlapping chunks that have the same document and partition key."""
    chunk_list = F.collect_list(
        F.struct("digest", "copies", "start", "size", F.lit(0).alias("shift"))
    ).alias("pieces")
    return _group_overlapping_spans(
        keyed_chunks.withColumn("end", F.expr("start + size")), "document", "route"
    ).agg(*_span_bounds(), chunk_list)


def _with_excerpt_bytes(excerpts: DataFrame, texts: DataFrame) -> DataFrame:
    """Join excerpts to their texts and return the ``route``, ``start``, ``pieces`` and ``bytes`` of each."""
    excerpts_by_doc = excerpts.groupBy("document").agg(
        F.expr("collect_list(struct(route, start, end, pieces)) AS wanted")
    )
    joined = texts.join(excerpts_by_doc, "document")
    sliced = joined.withColumn(
        "bytes",
        F.arrow_udf(_slice_texts, "array<binary>")(
            "bytes", "wanted.start", "wanted.end"
        ),
    )
    exploded = sliced.select(F.inline(F.arrays_zip("wanted", "bytes")))
    return exploded.select("wanted.route", "wanted.start", "wanted.pieces", "bytes")


def _slice_texts(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
    excerpts = [
        [content[start:end] for start, end in zip(*bounds)] for content, *bounds in rows
    ]
    return pa.array(excerpts, pa.list_(pa.binary()))


def _split_skewed_anchors(
    excerpts_with_bytes: DataFrame, excerpts: DataFrame, length: int, crowd_bytes: int
) -> tuple[DataFrame, int]:
    """Split excerpts with a null ``route`` into windows keyed by their own hash. Also return the total byte count.

    A frequently quoted phrase is a typical cause of a skewed anchor. Rekeying spreads its windows across all shards
    while keeping equal windows co-located. A window that is itself a hot key carries its total copy count instead, so
    it does not need to be co-located with its duplicates.
    """
    window_bytes_sql = f"aggregate(pieces, 0L, (total, piece) -> total + (piece.size - {length - 1}) * {length})"
    totals = excerpts.selectExpr(
        "any(route IS NULL)", f"sum(IF(route IS NULL, {window_bytes_sql}, end - start))"
    )
    has_skew, total_bytes = totals.first()
    if not has_skew:
        return excerpts_with_bytes, total_bytes or 0
    excerpts_with_bytes = materialize(excerpts_with_bytes)
    chunks = excerpts_with_bytes.filter("route IS NULL").selectExpr(
        "start AS offset", "bytes", "inline(pieces)"
    )
    chunks = chunks.selectExpr(
        "digest",
        "copies",
        "substring(bytes, int(start - offset + 1), int(size)) AS bytes",
    )
    windows = (
        chunks.distinct()
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.length("bytes") - length))
        )
        .withColumn("bytes", F.substring("bytes", F.col("shift") + 1, length))
        .withColumn("window", F.unhex(F.md5("bytes")))
    )
    window_counts = windows.groupBy("window").agg(
        F.sum("copies").alias("total"), F.count("*").alias("places")
    )
    hot_windows = materialize(
        window_counts.filter(F.col("places") * length > crowd_bytes)
    )
    windows = windows.join(hot_windows, "window", "left").selectExpr(
        "IF(total IS NULL, xxhash64(window), xxhash64(digest, shift)) AS route",
        "0L AS start",
        f"array(struct(digest, coalesce(total, copies) AS copies, 0L AS start, {length}L AS size, shift)) AS pieces",
        "bytes",
    )
    return (
        excerpts_with_bytes.filter("route IS NOT NULL").unionByName(windows),
        total_bytes,
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch], length: int, folder: str, memory_items: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of repeated bytes in each chunk of a shard."""
    with SpillDirectory(folder, memory_items) as spill:
        shard, chunk_batches = _assemble_shard(batches, spill)
        # Duplicate rows each produce the same excerpt. This is harmless, as its chunks already have multiple copies.
        copy_counts = spill.array(len(shard), np.uint8)
        for chunks in chunk_batches:
            for start, size, count in zip(
                *(chunks[name].to_pylist() for name in ("start", "size", "copies"))
            ):
                copy_counts[start : start + size - length + 1] = min(count, 2)

        is_repeated = _find_repeated_windows(shard, copy_counts, length, spill)
        for chunks in chunk_batches:
            window_counts = chunks["size"].to_numpy() - length + 1
            row_ids, window_offsets = np.repeat(
                np.arange(len(chunks)), window_counts
            ), concat_ranges(0, window_counts)
            (matches,) = is_repeated[
                chunks["start"].to_numpy()[row_ids] + window_offsets
            ].nonzero()
            starts, counts = runs(matches - np.arange(len(matches)) + row_ids[matches])
            row_ids = row_ids[matches[starts]]
            span_starts = (
                window_offsets[matches[starts]] + chunks["shift"].to_numpy()[row_ids]
            )
            yield pa.record_batch(
                [
                    chunks["digest"].take(row_ids),
                    span_starts,
                    span_starts + counts + length - 1,
                ],
                _MATCH_COLUMNS,
            )


def _assemble_shard(
    batches: Iterator[pa.RecordBatch], spill: SpillDirectory
) -> tuple[np.ndarray, list[pa.RecordBatch]]:
    """Concatenate a shard's excerpts and return the buffer and its chunks, with ``start`` relative to that buffer."""
    segments, chunk_batches, size = [], [], 0
    for batch in batches:
        data, offsets = text_bytes(batch["bytes"])
        offset_deltas = (size + offsets[:-1] - batch["start"].to_numpy())[
            pc.list_parent_indices(batch["pieces"])
        ]
        chunks = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        chunks = chunks.drop_columns("start").append_column(
            "start", pc.add(chunks["start"], offset_deltas)
        )
        # take() copies the rows, so they do not keep the input batch's buffers alive.
        chunk_batches += map(
            chunks.take, np.array_split(np.arange(len(chunks)), 1 + len(chunks) // 4096)
        )
        segments.append(
            (size, spill.write(data) if size > 8 * spill.memory_items else data)
        )
        size += len(data)
    shard = spill.array(size, np.uint8)
    for start, data in segments:
        data = spill.take(data, np.uint8) if isinstance(data, str) else data
        shard[start : start + len(data)] = data
    return shard, chunk_batches


def _find_repeated_windows(
    shard: np.ndarray, copy_counts: np.ndarray, length: int, spill: SpillDirectory
) -> np.ndarray:
    """Return a mask of the byte offsets at which a repeated window starts.

    A window is repeated if its run of equal prefixes in the suffix array contains at least two copies.
    """
    is_repeated = spill.array(len(shard), bool)
    prev_position = np.empty(0, np.int64)
    prev_run_id = np.empty(0, np.int64)
    run_id = 0
    for positions, lcp in sort_suffixes(shard, 256, length, spill):
        run_ids = run_id + np.cumsum(lcp < length)
        run_id = run_ids[-1]
        is_window = copy_counts.take(positions) > 0
        positions = np.concatenate([prev_position, positions[is_window]])
        run_ids = np.concatenate([prev_run_id, run_ids[is_window]])
        starts, counts = runs(run_ids)
        is_repeated[
            positions[
                np.repeat(
                    (counts > 1) | (copy_counts.take(positions[starts]) > 1), counts
                )
            ]
        ] = True
        prev_position = positions[-1:]
        prev_run_id = run_ids[-1:]
    return is_repeated


def _group_overlapping_spans(spans: DataFrame, *keys: str) -> GroupedData:
    """Group adjacent or overlapping spans that have the same keys (gaps and islands)."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = spans.withColumn("gap", F.col("start") > prev_max_end).withColumn(
        "run", F.count_if("gap").over(window_spec)
    )
    return with_run_ids.groupBy(*keys, "run")


def _span_bounds() -> list[Column]:
    return [F.min("start").alias("start"), F.max("end").alias("end")]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    remaining = []
    for content, doc_spans in zip(texts.to_pylist(), spans.to_pylist()):
        starts, ends = [0, *(span["end"] for span in doc_spans)], [
            *(span["start"] for span in doc_spans),
            len(content),
        ]
        remaining.append(
            b"".join(content[start:end] for start, end in zip(starts, ends))
        )
    return pa.array(remaining, pa.binary())
