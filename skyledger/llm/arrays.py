"""NumPy helpers for the work inside tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# The masks that keep the first 0 to 8 bytes of a little-endian integer.
BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one. Zero stays zero."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def remainder(values: np.ndarray, divisor: int) -> np.ndarray:
    """``values % divisor`` by way of the quotient, which NumPy finds several times faster."""
    return values - values // divisor * divisor


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive segments of these lengths start, and then where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    lengths.cumsum(out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal ones."""
    opens = np.empty(len(values), bool)
    opens[:1] = True
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal values."""
    (starts,) = is_run_start(values).nonzero()
    ends = np.empty_like(starts)
    ends[:-1], ends[-1:] = starts[1:], len(values)
    return starts, ends - starts


class HashIndex:
    """Looks up 64-bit numbers among distinct ``known`` ones. One cell of a sparse table settles most cases."""

    def __init__(self, known: np.ndarray) -> None:
        self._known = known
        self._bits = (4 * len(known) + 2**12).bit_length()
        cells = self._cells(known)
        numbers = np.arange(len(known), dtype=np.int32)
        self._guesses = np.zeros(2**self._bits, np.int32)
        self._guesses[cells] = numbers
        self._guesses[cells[self._guesses.take(cells) != numbers]] = -1
        crowded = np.flatnonzero(self._guesses.take(cells) < 0)
        self._crowd = pd.Index(known[crowded])
        self._crowd_guesses = np.append(crowded, 0)

    def hits(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the known values, and their positions among the known."""
        if not len(self._known):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        guesses = self._guesses.take(self._cells(values)).astype(np.int64)
        unsure = np.flatnonzero(guesses < 0)
        guesses[unsure] = self._crowd_guesses[self._crowd.get_indexer(values[unsure])]
        places = np.flatnonzero(self._known.take(guesses) == values)
        return places, guesses.take(places)

    def positions(self, values: np.ndarray) -> np.ndarray:
        """The position of each value among the known, or -1."""
        (places, positions), found = self.hits(values), np.full(len(values), -1)
        found[places] = positions
        return found

    def _cells(self, values: np.ndarray) -> np.ndarray:
        cells = values.view(np.uint64) * GOLDEN_GAMMA
        cells >>= 64 - self._bits
        return cells.view(np.int64)


def positions(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The position of each hash among distinct ``known`` ones, or -1."""
    return HashIndex(known).positions(hashes)


def dense_rank(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each natural number among the distinct ones, and those in ascending order.

    Where there is room, a number carries its place in its last bits, as a plain sort is far faster than ``argsort``.
    """
    bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + bits > 63:
        return np.unique(values, return_inverse=True)[::-1]
    placed = np.sort(values << bits | np.arange(len(values)))
    ascending = placed >> bits
    ranks = np.empty(len(values), np.int64)
    opens = is_run_start(ascending)
    ranks[placed & (2**bits - 1)] = opens.cumsum() - 1
    return ranks, ascending[opens]


def sum_by(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """The distinct keys in order of appearance, and each column's sum for each of them."""
    codes, distinct = pd.factorize(keys)
    return [
        distinct,
        *(
            np.bincount(codes, column, len(distinct)).astype(column.dtype)
            for column in columns
        ),
    ]


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """For each byte, the little-endian integer made of the eight bytes from there on, with zeros past the end."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_byte_ngrams(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` bytes, built by doubling the covered length."""
    covered = min(size, 8)
    hashes = mix64(
        uint64_windows(data)[: max(len(data) - covered + 1, 0)] & BYTE_MASKS[covered]
    )
    while covered < size:
        step = min(covered, size - covered)
        hashes = hashes[:-step] * GOLDEN_GAMMA + hashes[step:]
        hashes ^= hashes >> 29
        covered += step
    return hashes
