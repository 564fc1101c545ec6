"""Test that SimHash search detects injected benchmark items without flagging clean documents."""

import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.decontamination import (
    HammingIndex,
    drop_leaks,
    find_leaks,
    window_simhashes,
)
from tests.llm.corpus import (
    make_docs_df,
    write_data_dir,
    replace_words,
    in_order,
    make_edge_case_rows,
    prose,
    read_rows,
)

BENCHMARK_ITEMS = [
    (item_id, prose(f"item {item_id}", 14 + 3 * item_id)) for item_id in range(20)
]


def make_benchmark_df(spark, items):
    return make_docs_df(spark, items).withColumnRenamed("doc_id", "item_id")


def get_matches_by_id(spark, rows, items=BENCHMARK_ITEMS, **options):
    results = find_leaks(
        make_docs_df(spark, rows), make_benchmark_df(spark, items), **options
    ).collect()
    assert len(results) == len(rows)
    return {row.doc_id: in_order(row.matches) for row in results if row.contaminated}


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: i % 14]) for i in range(4000)
    ]
    probes = rng.choice(fingerprints, len(flip_masks)) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).search(probes))) == set(
        zip(*expected)
    )


def test_window_simhashes_match_signs_of_weighted_bit_sums():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 4200, np.uint64)
    weights = rng.integers(1, 5, 4200)
    weighted_bits = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64) * 2.0 - 1
    ) * weights[:, None]
    widths = [1, 7, 56, 5000]
    for width, actual in zip(widths, window_simhashes(hashes, weights, widths)):
        sums = [
            weighted_bits[start : start + width].sum(axis=0)
            for start in range(len(hashes) - width + 1)
        ]
        assert actual.tolist() == [
            np.packbits(total > 0).view(np.uint64)[0] for total in sums
        ]


@pytest.mark.parametrize("block_bytes", [2**22, 2500])
def test_detects_items_regardless_of_position_and_formatting(spark, block_bytes):
    rows = [
        (item_id, f"{prose(item_id, item_id)} {text} {prose(-item_id, 19 - item_id)}")
        for item_id, text in BENCHMARK_ITEMS
    ]
    rows += [
        (50, "“" + BENCHMARK_ITEMS[3][1].upper().replace(" ", ",\n") + "”"),
        (51, f"{BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[0][1]}"),
    ]
    expected = {item_id: [(item_id, 1.0, item_id)] for item_id, _ in BENCHMARK_ITEMS}
    expected |= {50: [(3, 1.0, 0)], 51: [(0, 1.0, 17), (1, 1.0, 0)]}
    assert (
        get_matches_by_id(spark, rows + make_edge_case_rows(), block_bytes=block_bytes)
        == expected
    )


def test_detects_lightly_edited_items_but_not_fragments(spark):
    rows = [
        (item_id, f"{prose(item_id, 30)} {replace_words(text, item_id, 1)} the end")
        for item_id, text in BENCHMARK_ITEMS[8:]
    ]
    truncated_rows = [
        (100 + item_id, text[: len(text) // 2]) for item_id, text in BENCHMARK_ITEMS
    ]
    split_rows = [(200, BENCHMARK_ITEMS[5][1][:70]), (201, BENCHMARK_ITEMS[5][1][70:])]
    matches = get_matches_by_id(spark, rows + truncated_rows + split_rows)
    assert set(matches) == {doc_id for doc_id, _ in rows}
    assert all(
        item_id == doc_id and 0.8 <= similarity < 1
        for doc_id, [(item_id, similarity, _)] in matches.items()
    )


def test_similarity_is_weighted_jaccard_of_shingles(spark):
    unique_words = [f"w{i}" for i in range(58)]
    items = [
        (1, " ".join(["which", "one", *unique_words])),
        (2, "which one is it then"),
    ]
    matches = get_matches_by_id(
        spark, [(1, " ".join(["that", "one", *unique_words, "more"]))], items
    )
    # 58 shingles of weight 4 are shared. "which one" occurs in two items and has weight 3; "that one" has weight 4.
    assert matches == {1: [(1, pytest.approx(232 / 239), 0)]}


def test_similarity_is_independent_of_benchmark_block_size(spark):
    items = [
        (item_id, f"choose the best answer to this question {text}")
        for item_id, text in BENCHMARK_ITEMS[8:]
    ]
    rows = [
        (item_id, f"{prose(item_id, 10)} {replace_words(text, item_id, 2)}")
        for item_id, text in items
    ]
    single_block_matches = get_matches_by_id(spark, rows, items)
    assert len(single_block_matches) > len(rows) / 2
    assert (
        get_matches_by_id(spark, rows, items, block_bytes=2000) == single_block_matches
    )


def test_detects_slightly_truncated_item(spark):
    words = [f"w{i}" for i in range(41)]
    matches = get_matches_by_id(
        spark, [(1, " ".join(words[2:]))], [(7, " ".join(words))]
    )
    assert matches == {1: [(7, pytest.approx(38 / 40), 0)]}


def test_handles_edge_case_benchmark_items(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "..."),
        (4, "zebra"),
        (None, BENCHMARK_ITEMS[0][1]),
        BENCHMARK_ITEMS[1],
        BENCHMARK_ITEMS[1],
    ]
    rows = [
        (1, "a Zebra!"),
        (2, BENCHMARK_ITEMS[0][1]),
        (3, BENCHMARK_ITEMS[1][1]),
        *make_edge_case_rows(),
    ]
    assert get_matches_by_id(spark, rows, items) == {
        1: [(4, 1.0, 1)],
        2: [(None, 1.0, 0)],
        3: [(1, 1.0, 0)],
    }
    assert get_matches_by_id(spark, rows, []) == {}


def test_drop_leaks_preserves_clean_rows(spark):
    clean_df = drop_leaks(
        make_docs_df(spark, [BENCHMARK_ITEMS[0], *make_edge_case_rows()]),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    assert in_order(clean_df) == in_order(make_docs_df(spark, make_edge_case_rows()))


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    items = [text for _, text in read_rows(data_dir, "benchmark", ["item_id", "text"])]
    texts = dict(read_rows(data_dir))
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, data_dir)
        .filter("contaminated")
        .collect()
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert all(
        any(item[:30] in texts[doc_id] or item[-30:] in texts[doc_id] for item in items)
        for doc_id in flagged_ids
    )


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert (
        queries.benchmark_leaks(
            spark, write_data_dir(tmp_path, [], BENCHMARK_ITEMS)
        ).collect()
        == []
    )
