"""Test Order MinHash against a reference implementation and check its sensitivity to edits."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.arrays import GOLDEN_GAMMA, hash_byte_ngrams, mix64
from skyledger.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    estimate_similarity,
    compute_signature,
)
from tests.llm.corpus import (
    make_docs_df,
    replace_words,
    in_order,
    make_edge_case_rows,
    prose,
)


def mix_scalar(value):
    return int(mix64(np.array([value % 2**64], np.uint64))[0])


def reference_fingerprint(content, k, tuple_size, num_tuples):
    """Yield the signature by brute force, ranking all (k-mer, occurrence) pairs under every permutation."""
    size = min(k, len(content))
    kmers = [
        value >> 32 ^ size
        for value in hash_byte_ngrams(np.frombuffer(content, np.uint8), size).tolist()
    ]
    occurrences, hashes = Counter(), []
    for kmer in kmers:
        hashes.append(mix_scalar(kmer << 32 | occurrences[kmer]) >> 32)
        occurrences[kmer] += 1
    for permutation in range(num_tuples):
        fallbacks = [
            mix_scalar(value + (permutation + 1) * int(GOLDEN_GAMMA))
            for value in hashes
        ]
        ranks = [
            (0, value) if value * num_tuples >> 32 == permutation else (1, fallback)
            for value, fallback in zip(hashes, fallbacks)
        ]
        tuple_hash = permutation + 1
        for position in sorted(
            sorted(range(len(kmers)), key=ranks.__getitem__)[:tuple_size]
        ):
            tuple_hash = mix_scalar(tuple_hash * int(GOLDEN_GAMMA) + kmers[position])
        yield (tuple_hash >> 32).to_bytes(4)


@pytest.mark.parametrize(
    "text", ["a", "abcdefghi", "ab" * 40, prose(1, 6), prose(2, 60)]
)
@pytest.mark.parametrize("k, picks", [(8, 2), (3, 3), (20, 1)])
def test_signatures_match_reference_implementation(text, k, picks):
    assert compute_signature(text.encode(), k, picks, 16) == b"".join(
        reference_fingerprint(text.encode(), k, picks, 16)
    )


def compute_similarities(spark, text, candidates):
    similarity = estimate_similarity(
        fingerprint(F.lit(text)), fingerprint(F.col("text"))
    )
    return [
        value
        for _, value in in_order(
            make_docs_df(spark, list(enumerate(candidates))).select(
                "doc_id", similarity
            )
        )
    ]


def test_similarity_decreases_with_more_edits(spark):
    text = prose(1, 600)
    scores = compute_similarities(
        spark,
        text,
        [
            text,
            *(replace_words(text, 1, count) for count in (10, 80, 250)),
            prose(2, 600, "fr"),
        ],
    )
    assert scores[0] == 1 and scores[-1] == 0
    assert all(previous > current for previous, current in zip(scores, scores[1:]))


def test_reordering_and_repetition_reduce_similarity(spark):
    chunks = [random.Random(seed).randbytes(400).hex() for seed in range(10)]
    reordered, tripled = compute_similarities(
        spark, "".join(chunks), ["".join(reversed(chunks)), "".join(chunks) * 3]
    )
    assert reordered < 0.5 and tripled < 0.5


def test_handles_edge_case_rows_and_empty_tables(spark):
    expected = [
        (doc_id, compute_signature((text or "").encode(), 8, 2, 128).hex())
        for doc_id, text in make_edge_case_rows()
    ]
    assert in_order(
        fingerprint_documents(make_docs_df(spark, make_edge_case_rows()))
    ) == in_order(expected)
    assert len({signature for _, signature in expected}) == len(
        {text or "" for _, text in make_edge_case_rows()}
    )
    assert fingerprint_documents(make_docs_df(spark, [])).collect() == []
