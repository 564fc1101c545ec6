"""Test that token files store exactly the tokenizer's IDs, in order, and that corruption is detected."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.range_coder import CorruptBlockError, decode_block, encode_block
from skyledger.llm.token_files import read_tokens, tokenizer_path, write_tokens
from skyledger.llm.tokenizing import Encoder
from tests.llm.corpus import (
    make_docs_df,
    write_data_dir,
    in_order,
    make_edge_case_rows,
    prose,
    read_rows,
)

WORD_BPE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(WORD_BPE))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(tokenizer_path(WORD_BPE)).read_text(encoding="utf-8"))


@pytest.mark.parametrize("count", [0, 1, 2, 17, 1000, 60_000])
@pytest.mark.parametrize("vocabulary", [1, 3, 256, 49_408, 300_000])
def test_blocks_round_trip(count, vocabulary):
    ids = (np.random.default_rng(count).zipf(1.2, count) - 2) % vocabulary
    assert np.array_equal(decode_block(encode_block(ids, vocabulary)), ids)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)

    def bits_per_token(ids):
        return 8 * len(encode_block(ids, 49_408)) / len(ids)

    second_order_ids = [1, 2]
    while len(second_order_ids) < 200_000:
        second_order_ids.append((second_order_ids[-1] + 3 * second_order_ids[-2]) % 61)
    assert 6 < bits_per_token(rng.integers(0, 64, 200_000)) < 6.5
    assert bits_per_token(np.tile(rng.permutation(61), 3000)) < 1
    assert bits_per_token(np.array(second_order_ids)) < 1


@pytest.mark.parametrize("place", [0, 5, 9, 30, -1])
def test_rejects_corrupt_block(place):
    # Deliberately corrupted for the test.
    block = bytearray(encode_block(np.arange(500), 500))
    block[place] ^= 1
    with pytest.raises(CorruptBlockError):
        decode_block(bytes(block))


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError):
        encode_block(np.array([5]), 5)


EDGE_CASE_STRINGS = [
    *"aZéİẞΣжǅªµ'.,!$ \n\t\x0b\x1c\x85 ́̌日1=<|",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "J",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    assert encoder.by_word
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_fast_path_character_encoding_matches_tokenizer(tokenizer, encoder):
    text = " ".join(
        f"{char} {char}x{char}, x{char}x" for char in map(chr, range(33, 0x500))
    )
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_across_multiple_blocks(spark, tmp_path, name):
    rows = make_edge_case_rows() + [(i, prose(i, 200)) for i in range(40)]
    write_tokens(
        make_docs_df(spark, rows),
        f"{tmp_path}/tokens",
        tokenizer_path(name),
        end_id=2,
        block_ids=1000,
    )
    actual = read_tokens(spark, f"{tmp_path}/tokens").orderBy("start").collect()

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert in_order((row.doc_id, row.ids) for row in actual) == in_order(expected)
    assert [row.doc_id for row in actual] == [
        doc_id for doc_id, _ in in_order(expected)
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0] + [row.n_tokens for row in actual[:-1]]
    ).tolist()
    assert spark.read.parquet(f"{tmp_path}/tokens/blocks").count() > 10


def test_query_returns_offsets_and_checksums(spark, data_root, tokenizer, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected, offset = [], 0
    for doc_id, text in sorted(read_rows(data_root / "sf0.001")):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert in_order(queries.token_round_trip(spark, data_root / "sf0.001")) == expected


def test_empty_table_produces_empty_token_files(spark, tmp_path):
    assert queries.token_round_trip(spark, write_data_dir(tmp_path, [])).collect() == []
