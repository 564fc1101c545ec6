"""Test extendible hashing against a reference implementation that splits buckets recursively."""

import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries, sharding
from skyledger.llm.documents import document_key
from tests.llm.corpus import (
    make_docs_df,
    write_data_dir,
    in_order,
    make_edge_case_rows,
    prose,
    read_rows,
)

ROWS = [(i, prose(i % 700, 1 + i % 40)) for i in range(1500)]


def split(entries, limit, prefix=""):
    """Map each document ID to its shard by recursively splitting ``(doc_id, hash_bits, size)`` entries."""
    if sum(size for *_, size in entries) <= limit or len(entries) == 1:
        return {doc_id: f"h{prefix}" for doc_id, *_ in entries}
    halves = [
        split(
            [e for e in entries if e[1].startswith(prefix + bit)], limit, prefix + bit
        )
        for bit in "01"
    ]
    return halves[0] | halves[1]


def shards(spark, rows, limit):
    return dict(
        sharding.assign_shards(make_docs_df(spark, rows), limit)
        .select("doc_id", "shard")
        .collect()
    )


@pytest.mark.parametrize("limit", [200, 5000, 10**9])
def test_only_oversized_buckets_split(spark, limit):
    hashed = (
        make_docs_df(spark, ROWS)
        .select("doc_id", F.xxhash64(document_key()), F.octet_length("text"))
        .collect()
    )
    entries = [
        (doc_id, f"{key_hash % 2**64:064b}", size) for doc_id, key_hash, size in hashed
    ]
    assert shards(spark, ROWS, limit) == split(entries, limit)


def test_adding_documents_only_splits_existing_shards(spark):
    before = shards(spark, ROWS[:1200], 5000)
    after = shards(spark, ROWS, 5000)
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0
        < sum(after[doc_id] == shard for doc_id, shard in before.items())
        < len(before)
    )


def test_writes_all_edge_case_and_duplicate_rows_within_size_limit(spark, tmp_path):
    docs_df = make_docs_df(
        spark, make_edge_case_rows() + ROWS[:100] + [(7, prose(7, 20))] * 200
    )
    written_df = sharding.write_shards(docs_df, f"{tmp_path}/shards", 4000)
    assert in_order(written_df.drop("n_bytes", "depth", "shard")) == in_order(
        docs_df.drop("shard")
    )
    shard_sizes = (
        written_df.groupBy("shard").agg(F.sum("n_bytes"), F.count("*")).collect()
    )
    assert all(size <= 4000 or row_count == 1 for _, size, row_count in shard_sizes)
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        f"shard={shard}" for shard, *_ in shard_sizes
    }


def test_query_returns_every_document(spark, data_dir):
    expected = [(doc_id, len(text.encode())) for doc_id, text in read_rows(data_dir)]
    assert (
        in_order(queries.hash_shards(spark, data_dir).select("doc_id", "n_bytes"))
        == expected
    )


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert queries.hash_shards(spark, write_data_dir(tmp_path, [])).collect() == []
