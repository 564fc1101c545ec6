"""Detect benchmark contamination using SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Text is tokenized into lowercase alphanumeric words, so matching ignores case, punctuation and line breaks. An
item-sized window slides over each text with a stride of one word. If the 64-bit SimHash of its shingles is within
Hamming distance ``radius`` of the item's, their exact weighted Jaccard similarity is computed. Shingles are
down-weighted by how many items in the full benchmark contain them, so shared templates contribute little.

Items of similar length share a window width: the length rounded down to three significant bits. Every window of
that width within an item is indexed, so an exact copy of the item always has a window at distance 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import lengths_to_offsets, concat_ranges
from skyledger.llm.documents import (
    broadcast_if_small,
    document_key,
    prepare_workers,
    valid_text,
)
from skyledger.llm.words import (
    Words,
    normalize_texts,
    shingles,
    slice_by_bytes,
    split_words,
)
from skyledger.session import materialize, read_step_tables, step_scope

_MATCH_ARROW_TYPE = pa.struct(
    [("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())]
)
_MATCHES_SCHEMA = "array<struct<item_id: long, similarity: double, first_word: long>>"
_MAX_SHINGLE_WEIGHT = 4
_FINGERPRINT_BLOCKS = 4
_TILE_SIZE = 2048


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    radius: int = 11,
    shingle_size: int = 2,
    block_bytes: int = 2**20,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and ``matches``, with one entry per matched item.

    Each match holds the ``item_id``, the highest window ``similarity`` (at least ``threshold``), and that window's
    ``first_word`` offset. Ties resolve to the earliest window. Texts and items that are null or have no words never
    match, duplicate items are counted once, and an item shorter than a shingle must match in full.

    The corpus is scanned once per ``block_bytes`` of benchmark data, with only the current block broadcast. The result
    is independent of the block count. A larger ``radius`` finds more near-duplicates but increases the cost per item.
    """
    matches_df = _with_matches(
        docs, benchmark, threshold, radius, shingle_size, block_bytes
    )
    return matches_df.select(
        "row.doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    radius: int = 11,
    shingle_size: int = 2,
    block_bytes: int = 2**20,
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving all input columns."""
    matches_df = _with_matches(
        docs, benchmark, threshold, radius, shingle_size, block_bytes
    )
    return matches_df.where(F.size("matches") == 0).select("row.*")


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float,
    radius: int,
    shingle_size: int,
    block_bytes: int,
) -> DataFrame:
    """Return each ``row`` with its ``matches``. Matches for blocks after the first are materialized and joined back."""
    spark = docs.sparkSession
    prepare_workers(spark)
    items_df = benchmark.select(
        F.col("item_id").cast("long"), valid_text().alias("text")
    )
    num_blocks = (
        1
        + (items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0)
        // block_bytes
    )
    items_df = items_df.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), num_blocks)
    ).distinct()
    join_key = document_key().alias("document")
    block_results = []

    def find_matches(index_broadcast: Broadcast) -> Column:
        return F.arrow_udf(
            lambda texts: index_broadcast.value.matches(texts, threshold),
            _MATCHES_SCHEMA,
        )(valid_text())

    with step_scope(spark) as persist_result:
        common_shingles_df = materialize(_find_common_shingles(items_df, shingle_size))

        def broadcast_block_index(block: int) -> Broadcast:
            tables = (
                df.where(F.col("block") == block).toArrow()
                for df in (items_df, common_shingles_df)
            )
            return spark.sparkContext.broadcast(
                _BenchmarkIndex(*tables, shingle_size, radius)
            )

        for index_broadcast in map(broadcast_block_index, range(1, num_blocks)):
            block_results.append(
                materialize(
                    docs.select(
                        join_key,
                        F.explode_outer(find_matches(index_broadcast)).alias("match"),
                    ).dropna()
                )
            )
            index_broadcast.destroy()
        df = docs.select(
            F.struct("*").alias("row"),
            join_key,
            find_matches(broadcast_block_index(0)).alias("matches"),
        )
        if block_results:
            extra_matches_df = (
                read_step_tables(block_results)
                .groupBy("document")
                .agg(F.collect_set("match").alias("further"))
            )
            df = df.join(
                broadcast_if_small(persist_result(extra_matches_df)), "document", "left"
            )
            df = df.withColumn(
                "matches", F.concat("matches", F.coalesce("further", F.array()))
            )
    return df.select("row", F.sort_array("matches").alias("matches"))


def _find_common_shingles(items_df: DataFrame, size: int) -> DataFrame:
    """Return, per ``block``, the shingles shared by multiple items in the full benchmark, with their ``weight``.

    The weight decreases by one each time the number of items containing the shingle doubles, to a minimum of 1.
    """

    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingles(split_words(normalize_texts(texts)), size)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))

    distinct_shingles = F.array_distinct(
        F.arrow_udf(hash_shingles, "array<long>")("text")
    )
    counts_df = (
        items_df.select("block", F.explode_outer(distinct_shingles).alias("shingle"))
        .groupBy("block", "shingle")
        .count()
    )
    # Each window partition has at most one row per block.
    item_count = F.sum("count").over(Window.partitionBy("shingle"))
    weight = _MAX_SHINGLE_WEIGHT - sum(
        (item_count >= 2**exponent).cast("int")
        for exponent in range(1, _MAX_SHINGLE_WEIGHT)
    )
    return (
        counts_df.dropna()
        .select("block", "shingle", weight.alias("weight"))
        .where(F.col("weight") < _MAX_SHINGLE_WEIGHT)
    )


class HammingIndex:
    """An index for finding all 64-bit fingerprints within Hamming distance ``radius`` of a query.

    When split into four 16-bit blocks, a matching pair differs by at most ``radius // 4`` bits in at least one block.
    Each block's lookup table therefore indexes a fingerprint under every key within that distance of its block value.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self.fingerprints = fingerprints
        self.radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(2**16)) <= radius // _FINGERPRINT_BLOCKS
        ).astype(np.uint16)
        self.tables = []
        for block in fingerprints.view(np.uint16).reshape(-1, _FINGERPRINT_BLOCKS).T:
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=2**16)
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self.tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), postings)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of pairs within the radius, once per matching block."""
        matches = [(np.empty(0, np.int64), np.empty(0, np.int32))]
        batch_size = max(2**36 // max(len(self.tables[0][2]), 2**16), 1)
        for batch_start in range(0, len(queries), batch_size):
            blocks = (
                queries[batch_start : batch_start + batch_size]
                .view(np.uint16)
                .reshape(-1, _FINGERPRINT_BLOCKS)
                .T
            )
            for keys, (occupied, offsets, postings) in zip(blocks, self.tables):
                hits = np.flatnonzero(occupied.take(keys))
                keys = keys[hits].astype(np.int64)
                starts = offsets.take(keys)
                counts = offsets.take(keys + 1) - starts
                query_idx = np.repeat(batch_start + hits, counts)
                fingerprint_idx = postings.take(concat_ranges(starts, counts))
                in_radius = (
                    np.bitwise_count(
                        queries.take(query_idx)
                        ^ self.fingerprints.take(fingerprint_idx)
                    )
                    <= self.radius
                )
                matches.append((query_idx[in_radius], fingerprint_idx[in_radius]))
        return tuple(map(np.concatenate, zip(*matches)))


def window_simhashes(
    hashes: np.ndarray, weights: np.ndarray, widths: list[int]
) -> list[np.ndarray]:
    """Compute the SimHash of every sliding window of shingles, for each window width."""
    simhashes = [
        np.empty(max(len(hashes) - width + 1, 0), np.uint64) for width in widths
    ]
    tile_size = max(_TILE_SIZE, *widths)
    dtype = np.min_scalar_type(-int(weights.max(initial=1)) * max(widths) - 1)
    for start in range(0, len(hashes), tile_size):
        tile_slice = slice(start, start + tile_size + max(widths) - 1)
        signs = np.unpackbits(hashes[tile_slice].view(np.uint8)).view(
            np.int8
        ) * np.int8(2) - np.int8(1)
        sums_by_width = {
            1: signs.astype(dtype).reshape(-1, 64)
            * weights[tile_slice, None].astype(dtype)
        }
        for width, fingerprints in zip(widths, simhashes):
            if start < len(fingerprints):
                fingerprints[start : start + tile_size] = np.packbits(
                    _window_sums(sums_by_width, width)[:tile_size] > 0
                ).view(np.uint64)
    return simhashes


def _window_sums(cache: dict[int, np.ndarray], width: int) -> np.ndarray:
    """Compute rolling sums over ``width`` rows from half-window sums, memoizing them for reuse by other widths."""
    if width not in cache:
        left = _window_sums(cache, width // 2)
        right = _window_sums(cache, width - width // 2)[width // 2 :]
        cache[width] = left[: len(right)] + right
    return cache[width]


class _ShingleBag(NamedTuple):
    """An item's distinct shingles in ascending order, with their counts and weights."""

    shingles: np.ndarray
    counts: np.ndarray
    weights: np.ndarray

    def similarity(self, window: np.ndarray) -> float:
        """Return the weighted Jaccard similarity to a window. Shingles absent from the item get the maximum weight."""
        indices = np.searchsorted(self.shingles[:-1], window)
        window_counts = np.bincount(
            indices[self.shingles[indices] == window], minlength=len(self.shingles)
        )
        union = self.weights @ np.maximum(
            self.counts, window_counts
        ) + _MAX_SHINGLE_WEIGHT * (len(window) - window_counts.sum())
        return self.weights @ np.minimum(self.counts, window_counts) / union

    def best_window(
        self, text_hashes: np.ndarray, starts: list[int]
    ) -> tuple[int, float]:
        """Return the word offset and similarity of the earliest best item-sized window. ``starts`` must be sorted."""
        size, best = self.counts.sum(), (0, 0.0)
        for start in starts:
            window = slice(max(start, 0), max(start + size, 0))
            if (similarity := self.similarity(text_hashes[window])) > best[1]:
                best = window.start, similarity
            if similarity == 1:
                break
        return best


class _ItemIndex:
    """Hamming indexes, one per window width, for the items whose shingles are ``size`` words long."""

    def __init__(
        self,
        item_indices: np.ndarray,
        words: Words,
        size: int,
        radius: int,
        common_shingles: pa.Table,
    ) -> None:
        self.size, self.bags, self.indexes = size, {}, {}
        hashes, offsets = shingles(words, size)
        common_index = pd.Index(common_shingles["shingle"].to_numpy().view(np.uint64))
        # Missing shingles have index -1, which selects the appended maximum weight.
        weights = np.append(common_shingles["weight"].to_numpy(), _MAX_SHINGLE_WEIGHT)

        windows_by_width = {}
        for item_idx in item_indices.tolist():
            item_hashes = hashes[offsets[item_idx] : offsets[item_idx + 1]]
            distinct_shingles, counts = np.unique(item_hashes, return_counts=True)
            self.bags[item_idx] = _ShingleBag(
                distinct_shingles,
                counts,
                weights[common_index.get_indexer(distinct_shingles)],
            )
            dropped_bits = max(len(item_hashes).bit_length() - 3, 0)
            width = len(item_hashes) >> dropped_bits << dropped_bits
            (fingerprints,) = window_simhashes(
                item_hashes, np.ones(len(item_hashes), np.int8), [width]
            )
            windows_by_width.setdefault(width, []).extend(
                (simhash, item_idx, offset)
                for offset, simhash in enumerate(fingerprints)
            )
        for width, entries in windows_by_width.items():
            fingerprints, item_indices, window_offsets = map(np.array, zip(*entries))
            self.indexes[width] = (
                HammingIndex(fingerprints, radius),
                item_indices,
                window_offsets,
            )

    def candidates(self, words: Words) -> Iterator[tuple[int, int, int, float]]:
        """Yield the text index, item index, word offset and exact similarity for each candidate pair's best window.

        Texts are padded with zero-weight shingles, so a window can extend past one text without overlapping another.
        """
        hashes, offsets = shingles(words, self.size)
        padding = max(self.indexes) // 4
        weights, hashes = (
            np.insert(row, offsets.repeat(padding), 0)
            for row in (np.ones(len(hashes), np.int8), hashes)
        )
        text_starts = offsets + padding * np.arange(1, len(offsets) + 1)
        fingerprints = window_simhashes(hashes, weights, list(self.indexes))
        for queries, (width, (index, item_indices, window_offsets)) in zip(
            fingerprints, self.indexes.items()
        ):
            starts, entries = index.search(queries)
            rows = np.searchsorted(text_starts[1:-1], starts + width // 2, "right")
            in_bounds = (starts >= text_starts[rows] - padding) & (
                starts + width <= text_starts[rows + 1]
            )
            relative_starts = starts - window_offsets[entries] - text_starts[rows]
            candidates_pdf = pd.DataFrame(
                {"row": rows, "number": item_indices[entries], "start": relative_starts}
            )[in_bounds]
            for (
                row,
                item_idx,
            ), candidate_starts in candidates_pdf.drop_duplicates().groupby(
                ["row", "number"]
            )["start"]:
                text_hashes = hashes[text_starts[row] : text_starts[row + 1] - padding]
                yield row, item_idx, *self.bags[item_idx].best_window(
                    text_hashes, sorted(candidate_starts)
                )


class _BenchmarkIndex:
    """A search index over one block of benchmark items and its common shingles."""

    def __init__(
        self, items: pa.Table, common_shingles: pa.Table, shingle_size: int, radius: int
    ) -> None:
        self.ids = items["item_id"].to_pylist()
        words = split_words(normalize_texts(items["text"].combine_chunks()))
        sizes = np.minimum(np.diff(words.offsets), shingle_size)
        self.kinds = [
            _ItemIndex(
                np.flatnonzero(sizes == size), words, size, radius, common_shingles
            )
            for size in set(sizes.tolist()) - {0}
        ]

    def matches(self, texts: pa.Array, threshold: float) -> pa.Array:
        """Return each text's matches with a similarity of at least ``threshold``."""
        matches_by_text = [[] for _ in range(len(texts))]
        for batch in slice_by_bytes(texts, 2**19):
            words = split_words(normalize_texts(texts[batch]))
            for row, item_idx, first_word, similarity in chain(
                *(index.candidates(words) for index in self.kinds)
            ):
                if similarity >= threshold:
                    matches_by_text[batch.start + row].append(
                        (self.ids[item_idx], similarity, first_word)
                    )
        return pa.array(matches_by_text, pa.list_(_MATCH_ARROW_TYPE))
