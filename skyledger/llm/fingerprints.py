"""Order MinHash fingerprints (Marçais et al., 2019), which reflect edit distance, unlike order-agnostic plain MinHash.

Each k-mer (``k`` consecutive UTF-8 bytes) is paired with its occurrence number in the text, so repeats stay distinct.
For each of several permutations of these pairs, the ``tuple_size`` smallest are sorted by text position and hashed as a
tuple. Two texts match on a tuple only if they contain those k-mers in the same order.

Each pair is binned into one permutation, where it ranks ahead of all pairs from other bins. A single sort therefore
covers all permutations, and only underfilled bins, which occur in short texts, need to rank the remaining pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    GOLDEN_GAMMA,
    hash_byte_ngrams,
    mix64,
    concat_ranges,
    runs,
)
from skyledger.llm.documents import prepare_workers

PICKS_PER_TUPLE = 2

_HEX_DIGITS_PER_TUPLE = 8
_LOW_32_MASK = np.uint64(2**32 - 1)


def fingerprint_documents(
    docs: DataFrame,
    k: int = 8,
    tuple_size: int = PICKS_PER_TUPLE,
    num_tuples: int = 128,
) -> DataFrame:
    """Return the ``doc_id`` and ``fingerprint`` of each row."""
    return docs.select(
        "doc_id",
        fingerprint(F.col("text"), k, tuple_size, num_tuples).alias("fingerprint"),
    )


def fingerprint(
    text: Column, k: int = 8, tuple_size: int = PICKS_PER_TUPLE, num_tuples: int = 128
) -> Column:
    """Compute the fingerprint of a full text as ``num_tuples`` hashes of eight hex digits each.

    Identical texts have identical fingerprints, and null text is treated as empty. A text shorter than ``k`` is a
    single k-mer. If a text has fewer than ``tuple_size`` k-mers, every tuple contains all of them.
    """
    prepare_workers(SparkSession.active())

    def sketch(texts: pa.Array) -> pa.Array:
        signatures = (
            compute_signature(content or b"", k, tuple_size, num_tuples)
            for content in texts.to_pylist()
        )
        return pa.array(map(bytes.hex, signatures), pa.string())

    return F.arrow_udf(sketch, "string")(text.cast("binary"))


def estimate_similarity(
    a: Column, b: Column, tuple_size: int = PICKS_PER_TUPLE
) -> Column:
    """Estimate the fraction of k-mers (0 to 1) that two texts share in the same order.

    A tuple matches only if all its k-mers do, so this takes the ``tuple_size``-th root of the tuple match rate.
    """
    tuple_hashes = [
        F.regexp_extract_all(col, F.lit("." * _HEX_DIGITS_PER_TUPLE), 0)
        for col in (a, b)
    ]
    match_flags = F.zip_with(*tuple_hashes, lambda left, right: left == right)
    return F.pow(
        F.size(F.array_remove(match_flags, False))
        * _HEX_DIGITS_PER_TUPLE
        / F.length(a),
        1 / tuple_size,
    )


def compute_signature(
    content: bytes, k: int, tuple_size: int, num_tuples: int
) -> bytes:
    """Compute the signature of one text as concatenated four-byte tuple hashes."""
    if not content:
        return bytes(4 * num_tuples)
    kmer_size = min(k, len(content))
    kmers = (
        hash_byte_ngrams(np.frombuffer(content, np.uint8), kmer_size) >> 32
    ) ^ np.uint64(kmer_size)
    packed_kmers = np.sort(kmers << 32 | np.arange(len(kmers), dtype=np.uint64))
    positions = packed_kmers & _LOW_32_MASK
    sorted_kmers = packed_kmers & ~_LOW_32_MASK
    occurrences = concat_ranges(0, runs(sorted_kmers)[1]).view(np.uint64)
    pairs = np.sort(mix64(sorted_kmers | occurrences) & ~_LOW_32_MASK | positions)

    hashes = np.arange(1, num_tuples + 1, dtype=np.uint64)
    for selected_positions in np.sort(
        _select_min_hashes(pairs, min(tuple_size, len(pairs)), num_tuples)
        & _LOW_32_MASK
    ).T:
        hashes = mix64(hashes * GOLDEN_GAMMA + kmers[selected_positions])
    return (hashes >> 32).astype(">u4").tobytes()


def _select_min_hashes(
    pairs: np.ndarray, tuple_size: int, num_tuples: int
) -> np.ndarray:
    """Select the first ``tuple_size`` pairs per permutation. Each packs a hash (high 32 bits) and a position (low)."""
    bin_offsets = np.append(
        np.searchsorted(
            pairs, np.arange(num_tuples, dtype=np.uint64) * 2**32 // num_tuples << 32
        ),
        len(pairs),
    )
    selected_pairs = pairs.take(
        bin_offsets[:-1, None] + np.arange(tuple_size), mode="clip"
    )
    underfilled_bins = np.flatnonzero(np.diff(bin_offsets) < tuple_size)[:, None]
    if len(underfilled_bins):
        ranks = (
            mix64((pairs >> 32) + (underfilled_bins.view(np.uint64) + 1) * GOLDEN_GAMMA)
            | 1
        )
        pair_idx = np.arange(len(pairs))
        ranks[
            (bin_offsets[underfilled_bins] <= pair_idx)
            & (pair_idx < bin_offsets[underfilled_bins + 1])
        ] = 0
        selected_pairs[underfilled_bins[:, 0]] = pairs[
            np.argpartition(ranks, tuple_size - 1)[:, :tuple_size]
        ]
    return selected_pairs
