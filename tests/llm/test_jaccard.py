"""Test the grouped prefix join against a brute-force all-pairs comparison."""

import re
from itertools import combinations

import duckdb
import pytest

from skyledger.llm import jaccard, queries
from skyledger.llm.queries_sql import NEAR_DUPLICATES
from tests.llm.corpus import (
    make_docs_df,
    write_data_dir,
    replace_words,
    in_order,
    make_edge_case_rows,
    prose,
)


def shingle_set(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_clusters(rows, shingle_size, threshold_pct):
    shingle_sets = [shingle_set(text, shingle_size) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            for i in merged:
                clusters[i] = merged
    min_ids = [
        min({rows[i][0] for i in members} - {None}, default=None)
        for members in clusters
    ]
    return in_order(
        (row[0], len(shingles), min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


def make_near_duplicate_rows():
    """Build variants of an omitted base text, an edit chain, and pairs at and just below 80% and 90% similarity."""
    rows = [(i, replace_words(prose(1, 200), i, i % 7 + 1)) for i in range(70)]
    chain_text = prose(2, 200)
    for i in range(130, 100, -1):
        rows.append((i, chain_text := replace_words(chain_text, i, 2)))
    for i, (full_length, prefix_length) in enumerate(
        [(102, 92), (102, 91), (104, 84), (104, 83)]
    ):
        words = [f"w{i}x{position}" for position in range(full_length)]
        rows += [
            (200 + 2 * i, " ".join(words)),
            (201 + 2 * i, " ".join(words[:prefix_length])),
        ]
    return [
        *rows,
        (300, "ÉCOLE a b"),
        (301, "école a b"),
        (302, "École  A\nb"),
        (None, rows[0][1]),
    ]


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 50), (2, 100)])
def test_clusters_match_brute_force(spark, size, percent):
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    clusters_df = jaccard.find_near_duplicate_clusters(
        make_docs_df(spark, rows), size, percent / 100
    )
    assert in_order(clusters_df) == brute_force_clusters(rows, size, percent)


def test_pairs_cover_similar_texts_and_link_exact_duplicates_to_representative(spark):
    rows = make_near_duplicate_rows()[:-1]
    shingles = {doc_id: shingle_set(text, 5) for doc_id, text in rows}
    pairs = [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    ]
    duplicates = [
        (400, rows[3][1]),
        (401, rows[3][1]),
        (401, rows[3][1]),
        (402, None),
        (403, None),
    ]
    expected = [pair for pair in pairs if pair[2] >= 0.8] + [(3, 400, 1), (3, 401, 1)]
    assert in_order(
        jaccard.find_similar_pairs(make_docs_df(spark, rows + duplicates))
    ) == in_order(expected)


def test_tiling_and_additional_leaders_do_not_change_clusters(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_FEW_PARTNERS", 0)
    monkeypatch.setattr(jaccard, "_CLASSES_PER_TILE", 3)
    monkeypatch.setattr("skyledger.llm.documents.BROADCAST_ROWS", 0)
    rows = make_near_duplicate_rows()
    assert in_order(
        jaccard.find_near_duplicate_clusters(make_docs_df(spark, rows))
    ) == brute_force_clusters(rows, 5, 80)


def test_large_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    pair_counts = []
    original_verified = jaccard._PrefixJoin.verified

    def spy_verified(join, pairs):
        pair_counts.append(pairs.count())
        return original_verified(join, pairs)

    monkeypatch.setattr(jaccard._PrefixJoin, "verified", spy_verified)
    rows = [(i, replace_words(prose(1, 200), i, 1)) for i in range(1500)]
    results = jaccard.find_near_duplicate_clusters(make_docs_df(spark, rows)).collect()
    assert {row.component_id for row in results} == {0}
    assert sum(pair_counts) < 20 * len(rows)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = prose(1, 200)
    docs = make_docs_df(
        spark,
        [
            (5, text),
            (3, replace_words(text, 1, 1)),
            (None, text),
            (3, text),
            *make_edge_case_rows(),
        ],
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        3,
        900,
        901,
        902,
        903,
        904,
        906,
        907,
        908,
        909,
        910,
        911,
        911,
        None,
        None,
        -(2**63),
        2**63 - 1,
    ]
    assert in_order(deduplicated_df.select("doc_id")) == in_order(zip(expected))


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(NEAR_DUPLICATES).fetchall()
    assert in_order(queries.near_duplicates(spark, data_dir)) == in_order(expected)


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert queries.near_duplicates(spark, write_data_dir(tmp_path, [])).collect() == []


def test_exploded_shingles_are_not_auto_broadcast(spark, monkeypatch):
    plans = []
    original_members = jaccard._PrefixJoin.members

    def spy_members(join):
        members_df = original_members(join)
        plans.append(members_df._jdf.queryExecution().sparkPlan().toString())
        return members_df

    monkeypatch.setattr(jaccard._PrefixJoin, "members", spy_members)
    rows = [(1, prose(1, 200)), (2, replace_words(prose(1, 200), 1, 1))]
    assert in_order(
        jaccard.find_near_duplicate_clusters(make_docs_df(spark, rows))
    ) == brute_force_clusters(rows, 5, 80)
    assert plans and not any("Broadcast" in plan for plan in plans)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None


def test_texts_are_joined_once_per_shared_passage_not_per_shingle(spark, monkeypatch):
    entry_counts = []
    original_remaining_pairs = jaccard._PrefixJoin.remaining_pairs

    def spy_remaining_pairs(join, members_df, entries_df):
        entry_counts.append(entries_df.count())
        return original_remaining_pairs(join, members_df, entries_df)

    monkeypatch.setattr(jaccard._PrefixJoin, "remaining_pairs", spy_remaining_pairs)
    rows = [(i, f"{prose(1, 200)} ending{i}") for i in range(12)]
    pairs_df = jaccard.find_similar_pairs(make_docs_df(spark, rows)).select(
        "doc_a", "doc_b"
    )
    assert in_order(pairs_df) == in_order(combinations(range(12), 2))
    assert entry_counts == [len(rows)]
