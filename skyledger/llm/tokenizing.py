"""Turning texts into token ids inside a task."""

from __future__ import annotations

from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from skyledger.llm.arrays import lengths_to_offsets, concat_ranges
from skyledger.llm.words import split_words, text_bytes

# Marks that often close a word, and the Latin, Greek and Cyrillic letters.
_CLOSING_PUNCTUATION = "!#$%&)*,.:;?"
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x250), *range(0x391, 0x482)])))

# Words in awkward company: a tokenizer that encodes them the same one by one is taken to do so with all words.
_PROBE_TEXT = f"It's  a\ttest:\n\nOne, 2 three...\r\n\x0bΟΔΟΣ \u0301e x\x0cy{_CLOSING_PUNCTUATION} Straße; ÉTÉ?! <|endoftext|>."

_MAX_CACHED_WORDS = 2**21
_MAX_CACHED_IDS = 2**24


class Encoder:
    """Gives exactly the ids of a ``tokenizers`` definition, without special tokens around them.

    Most words of a corpus are repeats. If the tokenizer marks word ends and drops white space, a text's ids are those
    of its words, so each distinct word goes to the tokenizer once. The memory of words is emptied when it is full.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary = max(tokenizer.get_vocab().values()) + 1
        self._model, self._mark_ids = tokenizer.model, lru_cache(4096)(self._text_ids)
        marks_word_ends = getattr(self._model, "end_of_word_suffix", None)
        self.by_word = bool(marks_word_ends) and None not in (
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
        )
        if self.by_word:
            self._spelling = self._letter_spellings()
            self._letters = frozenset(map(chr, self._spelling))
            self.by_word = self._text_ids(_PROBE_TEXT) == [
                *chain.from_iterable(map(self._word_ids, _PROBE_TEXT.split()))
            ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and each text's offsets among them."""
        if not self.by_word:
            return _flatten_ids(map(self._text_ids, texts.to_pylist()))
        if len(self._hashes) > _MAX_CACHED_WORDS or len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        words = split_words(texts)
        codes, hashes = pd.factorize(
            words.hashes, sort=True, size_hint=len(words.hashes) // 4
        )
        entry = self._hashes.searchsorted(hashes)
        new = self._hashes[entry] != hashes
        example = np.empty(len(hashes), np.int64)
        example[codes] = np.arange(len(codes))
        data = text_bytes(texts)[0].tobytes()
        places = zip(
            words.starts[example[new]].tolist(), words.lengths[example[new]].tolist()
        )
        self._remember(
            entry[new],
            hashes[new],
            (data[start : start + length].decode() for start, length in places),
        )

        spans = self._spans[entry + lengths_to_offsets(new)[:-1]].take(codes)
        counts = spans & 2**32 - 1
        return (
            self._ids.take(concat_ranges(spans >> 32, counts)),
            lengths_to_offsets(counts)[words.offsets],
        )

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word: str) -> list[int]:
        """Plain letters go straight to the tokenizer's model, as the steps ahead of it cost three times as much."""
        stem = word.rstrip(_CLOSING_PUNCTUATION)
        if not self._letters.issuperset(stem):
            return self._text_ids(word)
        tokens = self._model.tokenize(stem.translate(self._spelling))
        return [token.id for token in tokens] + self._mark_ids(word[len(stem) :])

    def _letter_spellings(self) -> dict[int, str]:
        """What the tokenizer hands its model for each letter that does not split a word."""
        normalize = self._tokenizer.normalizer.normalize_str
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        pieces = {ord(letter): split(normalize(f"a{letter}a")) for letter in _LETTERS}
        return {
            letter: found[0][0][1:-1]
            for letter, found in pieces.items()
            if len(found) == 1
        }

    def _remember(
        self, places: np.ndarray, hashes: np.ndarray, words: Iterable[str]
    ) -> None:
        """A word's span holds where its ids start above bit 32, and their number below."""
        ids, offsets = _flatten_ids(map(self._word_ids, words))
        self._hashes = np.insert(self._hashes, places, hashes)
        self._spans = np.insert(
            self._spans, places, len(self._ids) + offsets[:-1] << 32 | np.diff(offsets)
        )
        self._ids = np.concatenate([self._ids, ids])

    def _forget(self) -> None:
        """Leave only an entry above all hashes, so that every search ends at an entry."""
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._spans, self._ids = np.zeros(1, np.int64), np.empty(0, np.int32)


def _flatten_ids(lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = array("i"), [0]
    for some in lists:
        ids.fromlist(some)
        offsets.append(len(ids))
    return np.array(ids, np.int32), np.array(offsets)


@lru_cache(maxsize=1)
def job_encoder(definition: str, job: str) -> Encoder:
    """The encoder that the tasks of one ``job`` share within a worker process."""
    return Encoder(definition)
