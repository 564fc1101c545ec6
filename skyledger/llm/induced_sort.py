"""Build the suffix array and LCP array of one shard by external-memory induced sorting (SA-IS).

Based on Nong, Zhang and Chan (2009) and Bingmann, Fischer and Osipov (2013). A suffix is *S-type* if it is smaller
than the next suffix and *L-type* otherwise; an S-type suffix that follows an L-type one is *LMS* (leftmost S-type).
The sorted LMS suffixes induce the order of the L-type suffixes, which in turn induce the order of the S-type ones.
The LMS suffixes are sorted by recursing on a reduced text with one symbol per LMS substring, the span from one LMS
position to the next.

Each suffix passes through a disk-backed priority queue as a packed pair of its position and the length of its longest
common prefix (LCP) with its neighbour, so LCP values are induced along with the order.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable

import numpy as np

from skyledger.llm.arrays import is_run_start, concat_ranges, runs
from skyledger.llm.spill import RankQueue, SpillDirectory

# Blocks of (positions, lcp), where each LCP is relative to the previous suffix in the stream.
Suffixes = Iterable[tuple[np.ndarray, np.ndarray]]

# Queue entries are processed in vectorized blocks of up to _BLOCK_SIZE, or one at a time when fewer than
# _SMALL_BATCH_SIZE are ready, as in a run of one repeated symbol.
_BLOCK_SIZE = 2**14
_SMALL_BATCH_SIZE = 48
_LCP_BITS = 16
MAX_LCP_LIMIT = 2**_LCP_BITS - 1


def sort_suffixes(
    symbols: np.ndarray, alphabet_size: int, max_lcp: int, spill_dir: SpillDirectory
) -> Suffixes:
    """Return all suffixes in descending order, with LCP values that are exact up to a cap of ``max_lcp``."""
    if not len(symbols):
        return []
    text = _RecursionLevel(symbols, alphabet_size, spill_dir)
    reduced_suffixes = sort_suffixes(*_name_lms_substrings(text), max_lcp, spill_dir)
    return _induce_all(text, _to_lms_suffixes(text, reduced_suffixes, max_lcp), max_lcp)


class _RecursionLevel:
    """The symbols, suffix types, LMS positions and bucket sizes of one recursion level."""

    def __init__(
        self, symbols: np.ndarray, alphabet_size: int, spill_dir: SpillDirectory
    ) -> None:
        self.symbols = symbols
        self.alphabet = alphabet_size
        self.spill = spill_dir
        self.rises = spill_dir.array(len(symbols), bool)
        for block in reversed(_block_slices(len(symbols) - 1)):
            curr = symbols[block]
            succ = symbols[block.start + 1 : block.stop + 1]
            run_ends = np.minimum.accumulate(
                np.where(curr != succ, np.arange(len(curr)), len(curr))[::-1]
            )[::-1]
            self.rises[block] = np.append(curr < succ, self.rises[block.stop])[run_ends]

        # The ascending pass covers L-type and LMS suffixes; the descending pass covers all suffixes.
        self.upward_counts = spill_dir.array(alphabet_size, np.int64)
        self.counts = spill_dir.array(alphabet_size, np.int64)
        lms_positions = spill_dir.array(len(symbols) // 2 + 1, np.int64)
        num_lms = 0
        for block in _block_slices(len(symbols)):
            positions = np.arange(block.start, block.stop)
            is_lms = self.is_valley(positions)
            np.add.at(self.counts, symbols[block], 1)
            np.add.at(
                self.upward_counts, symbols[block][is_lms | ~self.rises[block]], 1
            )
            block_lms = positions[is_lms]
            lms_positions[num_lms : num_lms + len(block_lms)] = block_lms
            num_lms += len(block_lms)
        lms_positions[num_lms] = len(symbols)
        self.valleys = lms_positions[:num_lms]
        self.stretch_bounds = lms_positions[: num_lms + 1]

    def is_valley(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the positions that start an LMS suffix."""
        return self.rises.take(positions) & ~self.rises.take(positions - 1, mode="clip")

    def extend(
        self,
        a: np.ndarray,
        b: np.ndarray,
        min_lcp: np.ndarray | int,
        max_lcp: np.ndarray | int,
    ) -> np.ndarray:
        """Compute the LCP of each suffix pair up to ``max_lcp``, given that the first ``min_lcp`` symbols match."""
        upper_bound = np.minimum(max_lcp, len(self.symbols) - np.maximum(a, b))
        lcp = np.minimum(min_lcp, upper_bound)
        active = np.flatnonzero(lcp < upper_bound)
        while len(active):
            offsets = lcp[active]
            active = active[
                self.symbols.take(a[active] + offsets)
                == self.symbols.take(b[active] + offsets)
            ]
            lcp[active] += 1
            active = active[lcp[active] < upper_bound[active]]
        return lcp


class _InductionPass:
    """One pass that induces L-type suffixes (ascending) or S-type suffixes (descending) from its seeds.

    Suffixes with the same first symbol form a bucket of consecutive ranks, with induced suffixes before seeds. A
    suffix's rank, which is its queue key, is therefore known at push time. A ``max_lcp`` of 0 disables LCP tracking.
    """

    def __init__(self, text: _RecursionLevel, ascending: bool, max_lcp: int) -> None:
        self.text = text
        self.upward = ascending
        self.limit = max_lcp
        bucket_sizes, direction = (
            (text.upward_counts, 1) if ascending else (text.counts, -1)
        )
        self.front, self.back, self.last_source = (
            text.spill.array(text.alphabet, np.int64) for _ in range(3)
        )
        np.cumsum(bucket_sizes[::direction], out=self.back[::direction])
        np.subtract(self.back, bucket_sizes, out=self.front)
        self.queue = RankQueue(int(bucket_sizes.sum()), text.spill)
        # Monotonic stack of the popped entries, numbered from 2, whose LCP is smaller than all later ones. The
        # sentinel numbered 1 gives the first suffix in each bucket an LCP of 0.
        self.low_numbers = np.ones(max_lcp + 3, np.int64)
        self.low_values = np.full(max_lcp + 3, -1)
        self.lows = 1
        self.popped, self.previous = 2, len(text.symbols)

    def run(self, seeds: Suffixes) -> Suffixes:
        """Yield the seeds and all suffixes they induce. Seeds must arrive in the reverse of the pass's order."""
        for positions, lcp in _shift_lcp_to_next(seeds):
            order, symbols, _, lengths = self._by_symbol(positions)
            ranks = -concat_ranges(1 - self.back[symbols], lengths)
            self.back[symbols] -= lengths
            self.queue.push(ranks, (positions << _LCP_BITS | lcp)[order])
        if self.upward:
            last_symbol = self.text.symbols[-1]
            self.queue.push_one(
                int(self.front[last_symbol]), len(self.text.symbols) - 1 << _LCP_BITS
            )
            self.front[last_symbol] += 1
        num_ready = 0
        while self.queue:
            num_ready = self.queue.ready(
                min(8 * max(num_ready, _SMALL_BATCH_SIZE), _BLOCK_SIZE)
            )
            entries = self.queue.pop(
                num_ready if num_ready >= _SMALL_BATCH_SIZE else _SMALL_BATCH_SIZE
            )
            (
                self._induce_together
                if num_ready >= _SMALL_BATCH_SIZE
                else self._induce_singly
            )(entries)
            self.popped += len(entries)
            yield entries >> _LCP_BITS, entries & MAX_LCP_LIMIT

    def _induce_singly(self, entries: np.ndarray) -> None:
        """For each popped entry, push the suffix starting one position earlier if this pass induces its type.

        An induced suffix's LCP with its neighbour is one more than the LCP of their source suffixes, which is the
        minimum LCP popped between them. An entry with an LCP of 0 had no known neighbour, so it is compared directly.
        """
        arrays = (
            self.text.symbols,
            self.text.rises,
            self.front,
            self.last_source,
            self.low_numbers,
            self.low_values,
        )
        symbols, is_s_type, bucket_heads, last_source, stack_indices, stack_lcps = map(
            memoryview, arrays
        )
        max_lcp = self.limit
        ascending = self.upward
        depth = self.lows
        prev = self.previous
        push = self.queue.push_one
        for index, entry in enumerate(memoryview(entries), self.popped):
            position = entry >> _LCP_BITS
            lcp = entry & MAX_LCP_LIMIT
            if max_lcp:
                if not lcp:
                    upper_bound = min(max_lcp, len(symbols) - max(prev, position))
                    while (
                        lcp < upper_bound
                        and symbols[prev + lcp] == symbols[position + lcp]
                    ):
                        lcp += 1
                    entries[index - self.popped] = entry | lcp
                depth = bisect_left(stack_lcps, lcp, 0, depth) + 1
                stack_indices[depth - 1], stack_lcps[depth - 1], prev = (
                    index,
                    lcp,
                    position,
                )
            if position and is_s_type[position - 1] != ascending:
                symbol = symbols[position - 1]
                if max_lcp:
                    lcp = min(
                        stack_lcps[
                            bisect_right(stack_indices, last_source[symbol], 0, depth)
                        ]
                        + 1,
                        max_lcp,
                    )
                    last_source[symbol] = index
                push(bucket_heads[symbol], position - 1 << _LCP_BITS | lcp)
                bucket_heads[symbol] += 1
        self.lows, self.previous = depth, prev

    def _induce_together(self, entries: np.ndarray) -> None:
        """Run a vectorized ``_induce_singly``. No entry in the batch may induce another entry in it."""
        positions = entries >> _LCP_BITS
        lcp = self._with_seams_closed(entries, positions) if self.limit else None
        (sources,) = (
            (self.text.rises.take(positions - 1) != self.upward) & (positions > 0)
        ).nonzero()
        if len(sources):
            order, symbols, starts, lengths = self._by_symbol(positions[sources] - 1)
            sources = sources[order]
            induced = positions[sources] - 1 << _LCP_BITS
            if self.limit:
                induced |= np.minimum(
                    self._between_sources(lcp, sources, symbols, starts) + 1, self.limit
                )
                self.last_source[symbols] = self.popped + sources[starts + lengths - 1]
            self.queue.push(concat_ranges(self.front[symbols], lengths), induced)
            self.front[symbols] += lengths
        if self.limit:
            self._note_lows(lcp)

    def _with_seams_closed(
        self, entries: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        (missing_lcp,) = (entries & MAX_LCP_LIMIT == 0).nonzero()
        prev_positions = np.where(
            missing_lcp > 0, positions[missing_lcp - 1], self.previous
        )
        entries[missing_lcp] |= self.text.extend(
            prev_positions, positions[missing_lcp], 0, self.limit
        )
        self.previous = int(positions[-1])
        return (entries & MAX_LCP_LIMIT).astype(np.int32)

    def _between_sources(
        self,
        lcp: np.ndarray,
        sources: np.ndarray,
        symbols: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        min_lcp = np.empty(len(sources), np.int32)
        min_lcp[1:] = np.minimum.reduceat(np.concatenate([lcp, lcp[:1]]), sources + 1)[
            :-1
        ]
        self.low_values[self.lows] = self.limit
        prior_min = self.low_values[
            self.low_numbers[: self.lows].searchsorted(
                self.last_source[symbols], "right"
            )
        ]
        min_lcp[starts] = np.minimum(
            prior_min, np.minimum.accumulate(lcp)[sources[starts]]
        )
        return min_lcp

    def _note_lows(self, lcp: np.ndarray) -> None:
        reverse_cummin = np.minimum.accumulate(lcp[::-1])
        (min_indices,) = is_run_start(reverse_cummin)[::-1].nonzero()
        num_retained = int(
            self.low_values[: self.lows].searchsorted(reverse_cummin[-1])
        )
        self.lows = num_retained + len(min_indices)
        self.low_numbers[num_retained : self.lows] = self.popped + min_indices
        self.low_values[num_retained : self.lows] = lcp[min_indices]

    def _by_symbol(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the stable sort order by first symbol, the distinct symbols, and their run starts and lengths."""
        symbols = self.text.symbols.take(positions)
        order = symbols.argsort(kind="stable")
        symbols = symbols[order]
        starts, lengths = runs(symbols)
        return order, symbols[starts].astype(np.int64), starts, lengths


def _induce_all(
    text: _RecursionLevel, lms_suffixes: Suffixes, max_lcp: int
) -> Suffixes:
    """Induce all suffixes in descending order from the LMS suffixes in descending order."""

    def induce_l_type() -> Suffixes:
        for positions, lcp in _coalesce_blocks(
            _InductionPass(text, True, max_lcp).run(lms_suffixes)
        ):
            is_l_type = ~text.rises.take(positions)
            yield positions[is_l_type], lcp[is_l_type]

    yield from _coalesce_blocks(
        _InductionPass(text, False, max_lcp).run(induce_l_type())
    )


def _name_lms_substrings(text: _RecursionLevel) -> tuple[np.ndarray, int]:
    """Return the reduced text and its alphabet size. Inducing from unsorted seeds suffices to sort LMS substrings."""
    # LMS positions are never adjacent, so position // 2 is a unique lookup key.
    lms_lookup = text.spill.array(
        len(text.symbols) // 2 + 1, np.min_scalar_type(len(text.valleys))
    )
    descending_ranks = text.spill.array(len(text.valleys), lms_lookup.dtype)
    blocks = _block_slices(len(text.valleys))
    for block in blocks:
        lms_lookup[text.valleys[block] // 2] = np.arange(block.start, block.stop)

    unsorted_lms = (
        (text.valleys[block], np.zeros(block.stop - block.start, np.int32))
        for block in blocks
    )
    num_names, prev_position, prev_length = 0, 0, 0
    for positions, _ in _induce_all(text, unsorted_lms, 0):
        positions = positions[text.is_valley(positions)]
        if len(positions):
            lms_indices = lms_lookup[positions // 2].astype(np.int64)
            lengths = text.stretch_bounds[lms_indices + 1] - positions + 1
            compare_lengths = lengths * (lengths == _shift_right(lengths, prev_length))
            is_new_name = (
                text.extend(
                    _shift_right(positions, prev_position),
                    positions,
                    0,
                    compare_lengths,
                )
                < lengths
            )
            descending_ranks[lms_indices] = num_names + np.cumsum(is_new_name)
            num_names = num_names + int(is_new_name.sum())
            prev_position = positions[-1]
            prev_length = lengths[-1]

    reduced_text = text.spill.array(len(text.valleys), np.min_scalar_type(num_names))
    for block in blocks:
        reduced_text[block] = num_names - descending_ranks[block]
    return reduced_text, num_names


def _to_lms_suffixes(
    text: _RecursionLevel, reduced_suffixes: Suffixes, max_lcp: int
) -> Suffixes:
    """Map suffixes of the reduced text back to LMS suffixes, converting LCPs from LMS substrings to symbols."""
    prev_position = len(text.symbols)
    for lms_indices, reduced_lcp in reduced_suffixes:
        positions = text.valleys[lms_indices]
        min_lcp = text.stretch_bounds[lms_indices + reduced_lcp] - positions
        yield positions, text.extend(
            _shift_right(positions, prev_position), positions, min_lcp, max_lcp
        )
        prev_position = positions[-1]


def _coalesce_blocks(suffixes: Suffixes) -> Suffixes:
    """Merge small blocks into ones large enough to benefit from vectorization."""
    blocks, size = [], 0
    for block in suffixes:
        blocks.append(block)
        size += len(block[0])
        if size >= _BLOCK_SIZE:
            yield tuple(map(np.concatenate, zip(*blocks)))
            blocks, size = [], 0
    if blocks:
        yield tuple(map(np.concatenate, zip(*blocks)))


def _shift_lcp_to_next(suffixes: Suffixes) -> Suffixes:
    """Realign LCP values so that each is relative to the next suffix instead of the previous one."""
    pending = np.empty(0, np.int64)
    for positions, lcp in suffixes:
        if len(positions):
            yield np.concatenate([pending, positions[:-1]]), lcp[1 - len(pending) :]
            pending = positions[-1:]
    yield pending, np.zeros(len(pending), np.int32)


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    return np.concatenate([[fill_value], values[:-1]])


def _block_slices(length: int) -> list[slice]:
    return [
        slice(start, min(start + 4 * _BLOCK_SIZE, length))
        for start in range(0, length, 4 * _BLOCK_SIZE)
    ]
