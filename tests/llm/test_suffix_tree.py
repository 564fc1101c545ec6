"""Test the suffix tree model against a dictionary-based reference implementation."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import arrays, queries, suffix_tree, words
from tests.llm.corpus import (
    make_docs_df,
    write_data_dir,
    in_order,
    make_edge_case_rows,
    read_rows,
)


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def contexts(text, depth):
    """Return ``(context, token)`` pairs, where the context is the preceding ``depth`` tokens."""
    padded = [None] * depth + tokens(text)
    return [
        (tuple(padded[i - depth : i]), padded[i]) for i in range(depth, len(padded))
    ]


def brute_force_scores(
    train_rows, rows, depth, min_count, min_divergence=0.01, smoothing=4.0
):
    next_counts = defaultdict(Counter)
    for context, token in (
        pair for _, text in train_rows for pair in contexts(text, depth)
    ):
        for length in range(depth + 1):
            next_counts[context[depth - length :]][token] += 1
    totals = {state: counts.total() for state, counts in next_counts.items()}

    def prob(state, token, left_out=0):
        count = next_counts[state][token] - left_out
        total = totals[state] - left_out
        n_types = len(next_counts[state])
        if not state:
            return (count + 1) / (total + n_types + 1)
        return (count + smoothing * n_types * prob(state[1:], token, left_out)) / (
            total + smoothing * n_types
        )

    def is_informative(state):
        gains = (
            n * math.log(prob(state, t, 1) / prob(state[1:], t, 1))
            for t, n in next_counts[state].items()
        )
        return (
            totals[state] >= min_count and sum(gains) >= min_divergence * totals[state]
        )

    nodes = {
        state[start:]
        for state in totals
        if not state or is_informative(state)
        for start in range(len(state) + 1)
    }
    for doc_id, text in rows:
        pairs = [
            (next(c[s:] for s in range(depth + 1) if c[s:] in nodes), token)
            for c, token in contexts(text, depth)
        ]
        base_score = sum(math.log10(prob((), token)) for _, token in pairs)
        n_known = sum(token in next_counts[()] for _, token in pairs)
        yield doc_id, len(pairs), n_known, base_score, sum(
            math.log10(prob(*pair)) for pair in pairs
        )


def make_patterned_text(seed):
    rng = random.Random(seed)
    phrases = [
        "the red fox runs",
        "a red door opens",
        "the old door",
        "runs",
        "a b c d",
        "x b c e",
    ]
    return " ".join(
        rng.choice([*phrases, f"rare{rng.randrange(500)}"]) for _ in range(40)
    )


def get_state_depths(model):
    return [
        *model.tree.depth[model.tree.kept],
        *(depth for row in model.branches.collect() for depth in row.depth),
    ]


def assert_close(actual, expected):
    for actual_row, expected_row in zip(
        in_order(actual), in_order(expected), strict=True
    ):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=1e-9)


@pytest.mark.parametrize("depth, min_share", [(3, 1e-3), (1, 2e-5), (0, 0.5)])
def test_scores_match_brute_force(spark, monkeypatch, depth, min_share):
    monkeypatch.setattr(suffix_tree, "_TOKENS_PER_BUCKET", 1000)
    monkeypatch.setattr("skyledger.operators.counting.BLOCK_ROWS", 3)
    train_rows = [
        (i, make_patterned_text(i)) for i in range(120)
    ] + make_edge_case_rows()
    rows = train_rows[100:] + [
        (200, make_patterned_text(200)),
        (201, "never seen before"),
    ]
    min_count = math.ceil(min_share * sum(len(tokens(text)) for _, text in train_rows))
    model = suffix_tree.train(make_docs_df(spark, train_rows), depth, min_count)
    assert max(get_state_depths(model)) == depth
    assert_close(
        suffix_tree.score(make_docs_df(spark, rows), model),
        brute_force_scores(train_rows, rows, depth, min_count),
    )


def test_rare_context_is_retained_regardless_of_corpus_size(spark):
    rows = [
        (1, "north wind blows cold"),
        (2, "north wind blows cold"),
        (3, "south wind blows warm"),
    ]
    train_rows = rows + [(i, "tick tock " * 5000) for i in range(10, 40)]
    model = suffix_tree.train(make_docs_df(spark, train_rows))
    assert_close(
        suffix_tree.score(make_docs_df(spark, rows), model),
        brute_force_scores(train_rows, rows, 3, 1),
    )


@pytest.mark.parametrize("busy_fill", [1e-9, 0.02, 1e9])
def test_hot_context_threshold_does_not_affect_scores(spark, monkeypatch, busy_fill):
    monkeypatch.setattr(suffix_tree, "_BUSY_FILL", busy_fill)
    train_rows = [(i, make_patterned_text(i)) for i in range(60)]
    rows = train_rows[50:] + [
        (200, make_patterned_text(200)),
        (201, "never seen before"),
    ]
    model = suffix_tree.train(make_docs_df(spark, train_rows))
    assert (model.branches.isEmpty(), len(model.tree.context) == 1) == (
        busy_fill == 1e-9,
        busy_fill == 1e9,
    )
    assert_close(
        suffix_tree.score(make_docs_df(spark, rows), model),
        brute_force_scores(train_rows, rows, 3, 1),
    )


def test_query_returns_exact_counts_and_beats_baseline_on_held_out_texts(
    spark, data_dir
):
    rows = read_rows(data_dir)
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    actual = queries.text_likelihoods(spark, data_dir).collect()
    expected = [row[:4] for row in brute_force_scores(train_rows, rows, 0, 1)]
    assert_close(
        [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in actual],
        expected,
    )
    assert {row.train_tokens for row in actual} == {
        sum(len(tokens(text)) for _, text in train_rows)
    }
    assert {row.doc_id for row in actual if not row.held_out} == {
        doc_id for doc_id, _ in train_rows
    }
    beats_baseline = [row.score > row.base_score for row in actual if row.held_out]
    assert sum(beats_baseline) > 0.8 * len(beats_baseline)


def test_empty_tables(spark, tmp_path):
    assert queries.text_likelihoods(spark, write_data_dir(tmp_path, [])).collect() == []
    empty_model = suffix_tree.train(make_docs_df(spark, []))
    assert in_order(
        suffix_tree.score(make_docs_df(spark, [(1, "a b")]), empty_model)
    ) == [(1, 3, 0, 0.0, 0.0)]


def test_salting_replicates_only_hot_words_without_left_outer_join(spark):
    tree = suffix_tree.Tree(
        *map(np.array, ([0, 7], [0, 0], [0, 1], [100, 50], [True, True]))
    )
    salted_df = suffix_tree._replicate_counts_per_salt(
        tree, spark.range(10).toDF("word"), buckets=3
    )
    assert in_order(salted_df.select("word", "salt")) == in_order(
        [(word, 0) for word in range(10)] + [(7, 1), (7, 2)]
    )
    assert "LeftOuter" not in salted_df._jdf.queryExecution().executedPlan().toString()


def test_tokens_are_shuffled_as_binary_and_branches_are_stored_with_zstd(spark):
    docs_df = make_docs_df(spark, [(i, make_patterned_text(i)) for i in range(20)])
    model = suffix_tree.train(docs_df)
    batches_df = suffix_tree._partition_ngrams_by_branch(
        docs_df.select("text"), model.tree, model.depth, suffix_tree._Wave(4)
    )
    assert {dtype for _, dtype in batches_df.drop("bucket").dtypes} == {"binary"}
    assert {file.split(".")[-2] for file in model.branches.inputFiles()} == {"zstd"}


@pytest.mark.parametrize("known", [[], [0], [5, -7, 5 + 2**40, 5 - 2**50]])
def test_hash_lookup_handles_low_bit_collisions(known):
    hashes = [0, 5, -7, 5 + 2**40, 5 - 2**50, 5 + 2**41, 2**40]
    actual = arrays.positions(np.array(known, np.int64), np.array(hashes))
    assert actual.tolist() == [
        known.index(value) if value in known else -1 for value in hashes
    ]


@pytest.mark.parametrize(
    "values", [[], [7, 0, 7, 3], [2**60 - 1, 1, 2**60 - 1, 0], [2**60, 1, 2**63 - 1, 1]]
)
def test_dense_rank_handles_small_and_large_integers(values):
    ranks, distinct = arrays.dense_rank(np.array(values, np.int64))
    assert (distinct.tolist(), distinct[ranks].tolist()) == (
        sorted(set(values)),
        values,
    )


def test_only_tokens_unseen_in_their_branch_back_off_to_trunk(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_BUSY_FILL", 1e9)
    backoff_words = []
    original_trunk_scores = suffix_tree._trunk_scores

    def spy_trunk_scores(backoff_df, *args):
        backoff_words.extend(
            word
            for batch in backoff_df.collect()
            for word in np.frombuffer(batch.word, np.int64)
        )
        return original_trunk_scores(backoff_df, *args)

    monkeypatch.setattr(suffix_tree, "_trunk_scores", spy_trunk_scores)
    train_rows = [(i, make_patterned_text(i % 3)) for i in range(9)]
    rows = [*train_rows, (200, "never seen before")]
    model = suffix_tree.train(make_docs_df(spark, train_rows))
    assert_close(
        suffix_tree.score(make_docs_df(spark, rows), model),
        brute_force_scores(train_rows, rows, 3, 1),
    )
    assert len([word for word in backoff_words if word != suffix_tree._END]) == 3


def test_small_model_scores_much_larger_corpus(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_TOKENS_PER_BUCKET", 1000)
    monkeypatch.setattr("skyledger.operators.counting.BLOCK_ROWS", 3)
    rows = [(i, make_patterned_text(i)) for i in range(150)] + [
        (200, "tick tock " * 3000)
    ]
    model = suffix_tree.train(make_docs_df(spark, rows[:8]))
    assert_close(
        suffix_tree.score(make_docs_df(spark, rows), model),
        brute_force_scores(rows[:8], rows, 3, 1),
    )


def test_branch_bucket_can_span_multiple_rows(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "bucket_count", lambda *_: 1)
    rows = [
        (doc_id, " ".join(f"word{i}" for i in range(doc_id, 12000)))
        for doc_id in range(3)
    ]
    model = suffix_tree.train(make_docs_df(spark, rows[1:]))
    assert 1 < model.branches.count() < 10
    assert_close(
        suffix_tree.score(make_docs_df(spark, rows), model),
        brute_force_scores(rows[1:], rows, 3, 1),
    )


def test_split_words_respects_document_boundaries_and_hashes_every_byte():
    long_words = [
        "x" * size + suffix for size in (7, 8, 15, 16, 24, 40) for suffix in "aba"
    ]
    texts = ["", "a", "", "", "b c", " d\t", "e", *long_words, ""]
    actual = words.split_words(pa.array(texts))
    expected = [word for text in texts for word in text.split()]
    assert np.diff(actual.offsets).tolist() == [len(text.split()) for text in texts]
    assert [
        "".join(texts)[start : start + size]
        for start, size in zip(actual.starts, actual.lengths)
    ] == expected
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )
