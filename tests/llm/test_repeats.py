"""Test suffix sorting and repeated substring removal against brute-force reference implementations."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.induced_sort import sort_suffixes
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.spill import SpillDirectory
from tests.llm.corpus import (
    make_docs_df,
    write_data_dir,
    replace_words,
    in_order,
    make_edge_case_rows,
    prose,
    read_rows,
)

SHARDS = {
    "empty": b"",
    "one byte": b"a",
    "one run": b"a" * 700,
    "rising": bytes(range(256)),
    "falling": bytes(range(255, -1, -1)),
    "periodic": b"abaab" * 400,
    "two symbols": bytes(random.Random(1).choices(b"\x00\xff", k=9000)),
    "prose with copies": (prose(1, 900) * 3 + prose(2, 14_000)).encode(),
}


@pytest.mark.parametrize("memory_items", [500, 2**20])
@pytest.mark.parametrize("name", SHARDS)
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, name, memory_items):
    shard, max_lcp = SHARDS[name], 60
    with SpillDirectory(str(tmp_path), memory_items) as spill:
        blocks = list(
            sort_suffixes(np.frombuffer(shard, np.uint8), 256, max_lcp, spill)
        )
        assert bool(os.listdir(tmp_path)) == (len(shard) > memory_items)
    assert not os.listdir(tmp_path)

    suffix_array = [
        position for positions, _ in blocks for position in positions.tolist()
    ]
    lcp_array = [length for _, lengths in blocks for length in lengths.tolist()]
    neighbours = list(zip(suffix_array, suffix_array[1:]))
    assert sorted(suffix_array) == list(range(len(shard)))
    assert all(shard[a:] > shard[b:] for a, b in neighbours)
    prefixes = [
        os.path.commonprefix([shard[a : a + max_lcp], shard[b : b + max_lcp]])
        for a, b in neighbours
    ]
    assert lcp_array[1:] == list(map(len, prefixes))


def brute_force_remove_repeats(rows, length):
    """Yield each document's ID, size in bytes, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removed[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(text), list(map(tuple, spans)), np.frombuffer(text, np.uint8)[
            ~removed
        ].tobytes()


def make_rows_with_repeats(length):
    passage = prose(1, 200)[:length]
    base_text = prose(2, 300)
    return [
        (1, f"A{passage}B"),
        (2, f"C{passage}D"),
        (3, f"E{passage[:-1]}F"),
        (4, passage[: length // 2]),
        (5, passage[length // 2 :]),
        (6, f"{prose(3, 150)}|{prose(3, 150)}"),
        (7, "z" * length),
        (8, "q" * (length + 1)),
        (9, "ab " * length),
        (10, f"é{prose(4, 150)}é"),
        (11, f"©{prose(4, 150)}è"),
        *[(20 + i, replace_words(base_text, i, i % 4)) for i in range(30)],
    ]


@pytest.mark.parametrize(
    "length, options",
    [
        (400, {}),
        (40, {"shard_bytes": 20_000, "memory_items": 2000}),
        (40, {"crowd_bytes": 100}),
        (1, {}),
    ],
)
def test_remove_repeats_matches_brute_force(spark, length, options):
    rows = make_rows_with_repeats(length) + (
        make_edge_case_rows() if length > 1 else []
    )
    actual_df = remove_repeats(make_docs_df(spark, rows), length, **options)
    assert in_order(actual_df) == in_order(brute_force_remove_repeats(rows, length))


def test_query_returns_counts_and_digests(spark, data_root):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_remove_repeats(
            read_rows(data_root / "sf0.001"), 400
        )
    ]
    assert in_order(
        queries.repeated_passages(spark, data_root / "sf0.001")
    ) == in_order(expected)


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert (
        queries.repeated_passages(spark, write_data_dir(tmp_path, [])).collect() == []
    )
