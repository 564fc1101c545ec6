"""Split Arrow string arrays into hashed words without creating a Python object per text or word."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_GAMMA,
    uint64_windows,
    mix64,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)

_ASCII_SYMBOLS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


class Words(NamedTuple):
    """The words of a batch of texts as flat arrays. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 byte buffer of non-null texts and each text's offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int = 2**20) -> Iterator[slice]:
    """Slice ``texts`` into evenly sized chunks of up to roughly ``target_bytes``. A single text is never split."""
    offsets = text_bytes(texts)[1]
    chunk_starts = np.searchsorted(
        offsets, np.linspace(0, offsets[-1], offsets[-1] // target_bytes + 2)[:-1]
    )
    return (
        slice(*bounds)
        for bounds in pairwise(sorted({*chunk_starts.tolist(), len(texts)}))
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace every character except letters, combining marks and digits with a space."""
    data, offsets = text_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " ")
    )
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(_ASCII_SYMBOLS_TO_SPACES)),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, returning each word's 64-bit hash and its byte range in ``text_bytes``."""
    data, offsets = text_bytes(texts)
    in_word = np.zeros(len(data) + 2, bool)
    np.logical_and(data != 32, data - np.uint8(9) > 4, out=in_word[1:-1])
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    # Where no whitespace separates adjacent texts, insert a word end and a word start at the same offset.
    if len(
        missing_boundaries := offsets[
            in_word[offsets] & in_word[offsets + 1] & is_run_start(offsets)
        ].repeat(2)
    ):
        boundaries = np.insert(
            boundaries,
            np.searchsorted(boundaries, missing_boundaries),
            missing_boundaries,
        )
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - starts
    return Words(
        _hash_words(data, starts, lengths),
        np.searchsorted(starts, offsets),
        starts,
        lengths,
    )


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-word shingles in text order, and each text's offsets into them.

    A text with fewer than ``size`` words produces one shingle of all its words; a text with no words produces none.
    """
    counts = np.diff(words.offsets)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], size - 1), 0)
    starts = words.offsets[:-1] + np.arange(len(counts)) * (size - 1)
    counts = np.maximum(counts - size + 1, np.minimum(counts, 1))
    hashes = np.zeros(max(len(padded) - size + 1, 0), np.uint64)
    for shift in range(size):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift + len(hashes)]
    return mix64(hashes[concat_ranges(starts, counts)]), lengths_to_offsets(counts)


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    chunks = uint64_windows(data)
    hashes = mix64(chunks[starts] & BYTE_MASKS.take(lengths, mode="clip"))

    def hash_chunks(word_indices: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        masked_chunks = chunks[starts[word_indices] + byte_offsets] & BYTE_MASKS.take(
            lengths[word_indices] - byte_offsets, mode="clip"
        )
        return mix64(masked_chunks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA)

    long_words = np.flatnonzero(lengths > 8)
    hashes[long_words] += hash_chunks(long_words, np.array([8]))
    long_words = long_words[lengths[long_words] > 16]
    n_extra_chunks = (lengths[long_words] - 9) // 8
    hashes[long_words] += np.add.reduceat(
        hash_chunks(
            np.repeat(long_words, n_extra_chunks), 8 * concat_ranges(2, n_extra_chunks)
        ),
        lengths_to_offsets(n_extra_chunks)[:-1],
    )
    return mix64(hashes + lengths.view(np.uint64))
