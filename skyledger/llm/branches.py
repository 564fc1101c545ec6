"""Task-local training and scoring for the branches of a suffix tree.

A *branch* is a low-frequency context whose parent is high-frequency, plus all longer contexts that have it as a suffix.
A single task receives every token that follows a branch, so it can count and prune those states independently of other
tasks. A *slot* is a (trunk state, next word) pair, and its *label* is the hash of that pair.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from skyledger.llm.arrays import GOLDEN_GAMMA, HashIndex, positions, dense_rank
from skyledger.llm.parcels import PackedLayout, to_binary_array

# Each bucket stores its states, the slots observed after each state (``kinds`` of them) with their counts, and the
# trunk predictions for its slots. Slots and counts are encoded as byte planes. The arrays are split evenly into chunks,
# one per row. ``depth`` holds each state's depth, and ``trunk`` lists the trunk states that the branches descend from.
_COLUMN_DTYPES = {
    "context": np.int64,
    "kinds": np.int32,
    "slot": np.uint8,
    "count": np.uint8,
    "label": np.int64,
    "base": np.float64,
    "chance": np.float64,
}
_STORAGE_LAYOUT = PackedLayout(**_COLUMN_DTYPES)
_CHUNK_ENTRIES = 2**14
SCHEMA = f"{_STORAGE_LAYOUT.schema}, piece int, depth array<int>, trunk array<int>"


class GrowthConfig(NamedTuple):
    """Thresholds for keeping a context as a state, and the strength of smoothing toward its parent."""

    min_count: int
    min_divergence: float
    smoothing: float

    def passes(self, total: np.ndarray, gain: np.ndarray) -> np.ndarray:
        """Return a mask of the contexts that meet both the count and divergence thresholds."""
        return (total >= self.min_count) & (gain >= self.min_divergence * total)


class Predictions(NamedTuple):
    """Per-slot probabilities: at the root (``base``), at its state (``chance``), and leave-one-out (``held_out``)."""

    label: np.ndarray
    base: np.ndarray
    chance: np.ndarray
    held_out: np.ndarray


class Tokens(NamedTuple):
    """A batch of tokens, each with a ``word``, a trunk ``state``, its ``depth``, and a column of ``contexts``."""

    word: np.ndarray
    state: np.ndarray
    depth: np.ndarray
    contexts: np.ndarray

    def beyond_trunk(
        self, token_idx: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token indices that have a context ``level`` words longer than their branch, and those contexts."""
        flat_idx = (self.depth[token_idx] + level) * len(self.word) + token_idx
        in_bounds = flat_idx < self.contexts.size
        return token_idx[in_bounds], self.contexts.take(flat_idx[in_bounds])


def labels(words: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Hash each (state, word) pair into a slot label."""
    return words + states * GOLDEN_GAMMA.view(np.int64)


def grow_branches(
    bucket: int, tokens: Tokens, trunk: Predictions, config: GrowthConfig
) -> pa.Table:
    """Grow and prune a bucket's branches, and return the retained states as packed rows (empty if none remain)."""
    # Sorting gives frequent words small indices and groups equal probabilities, which improves compression.
    order = np.argsort(-trunk.base)
    trunk = Predictions(*(values[order] for values in trunk))
    slots = positions(trunk.label, labels(tokens.word, tokens.state))
    slot_bits = len(order).bit_length()
    token_idx = np.arange(len(slots))
    held_out = trunk.held_out[slots]
    deepest_state = np.full(len(slots), -1)
    levels = []
    state_offset = 0
    for level in range(len(tokens.contexts)):
        token_idx, context = tokens.beyond_trunk(token_idx, level)
        codes, context = pd.factorize(context)
        total = np.bincount(codes)
        is_frequent = total >= config.min_count
        active_idx = np.flatnonzero(is_frequent[codes])
        token_idx = token_idx[active_idx]
        codes = is_frequent.cumsum()[codes[active_idx]] - 1
        context = context[is_frequent]
        total = total[is_frequent]
        pair_idx, pairs = dense_rank(codes << slot_bits | slots[token_idx])
        state_idx = pairs >> slot_bits
        slot = pairs & (2**slot_bits - 1)
        count = np.bincount(pair_idx)
        num_slots = np.bincount(state_idx)
        sample_token = np.empty(len(context), np.int64)
        parent_prob = np.empty(len(pairs))
        sample_token[codes], parent_prob[pair_idx] = token_idx, held_out[token_idx]
        backoff_weight = config.smoothing * num_slots
        child_prob = (count - 1 + backoff_weight[state_idx] * parent_prob) / (
            total - 1 + backoff_weight
        )[state_idx]
        keep_mask = config.passes(
            total, np.bincount(state_idx, count * np.log(child_prob / parent_prob))
        )
        state_levels = np.full(len(context), level)
        levels.append(
            (
                context,
                state_levels,
                sample_token,
                deepest_state[sample_token],
                num_slots,
                keep_mask,
                state_offset + state_idx,
                slot,
                count,
            )
        )
        deepest_state[token_idx], held_out[token_idx] = (
            state_offset + codes,
            child_prob[pair_idx],
        )
        state_offset += len(context)

    (
        context,
        state_levels,
        sample_token,
        parent,
        num_slots,
        keep_mask,
        state_idx,
        slot,
        count,
    ) = map(np.concatenate, zip(*levels))
    del levels
    for level in range(len(tokens.contexts) - 1, 0, -1):
        keep_mask[parent[keep_mask & (state_levels == level)]] = True
    states = np.flatnonzero(keep_mask)
    entries = np.flatnonzero(keep_mask[state_idx])
    encoded_entries = _to_byte_planes(slot[entries]), _to_byte_planes(count[entries])
    binary_columns = [
        context[states],
        num_slots[states],
        *encoded_entries,
        trunk.label,
        trunk.base,
        trunk.chance,
    ]
    list_columns = {
        "depth": tokens.depth[sample_token[states]] + state_levels[states] + 1,
        "trunk": pd.unique(tokens.state[sample_token[states]]),
    }
    num_chunks = max(len(entries), len(order)) // _CHUNK_ENTRIES + 1
    columns = {
        "bucket": np.full(num_chunks, bucket, np.int32),
        "piece": np.arange(num_chunks, dtype=np.int32),
    }
    for (name, dtype), values in zip(
        _COLUMN_DTYPES.items(), binary_columns, strict=True
    ):
        columns[name] = to_binary_array(
            _chunk_offsets(len(values), num_chunks), values.astype(dtype, copy=False)
        )
    for name, values in list_columns.items():
        columns[name] = pa.ListArray.from_arrays(
            _chunk_offsets(len(values), num_chunks), values.astype(np.int32)
        )
    return pa.table(columns).slice(0, num_chunks if len(states) else 0)


class BranchIndex:
    """An in-memory index over one bucket's rows, used for scoring."""

    def __init__(self, rows: pa.Table, smoothing: float) -> None:
        context, num_slots, slots, counts, label, self._base, self._chance = (
            _STORAGE_LAYOUT.unpack(rows.sort_by("piece"))
        )
        state_idx = np.repeat(np.arange(len(context)), num_slots)
        slots = _from_byte_planes(slots)
        self._counts = _from_byte_planes(counts)
        self._states, self._slots, self._pairs = map(
            HashIndex, (context, label, state_idx * len(label) + slots)
        )
        self._trust = smoothing * num_slots.astype(float)
        self._weight = np.bincount(state_idx, self._counts) + self._trust

    def chances(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return whether each token has a slot in this bucket, and its probability at the root and its deepest state.

        A token without a slot was never observed after a state in this bucket, so those states only scale the trunk
        prediction. For such a token, the returned values are multipliers for the two trunk probabilities instead.
        """
        slots = self._slots.positions(labels(tokens.word, tokens.state))
        # Missing slots have index -1, which selects the appended default of 1.
        root_probs, probs = (
            np.append(values, 1)[slots] for values in (self._base, self._chance)
        )
        token_idx = np.arange(len(slots))
        for level in range(len(tokens.contexts)):
            token_idx, context = tokens.beyond_trunk(token_idx, level)
            state_hits, states = self._states.hits(context)
            token_idx = token_idx[state_hits]
            token_slots = slots[token_idx]
            smoothed_counts = self._trust[states] * probs[token_idx]
            pair_hits, pairs = self._pairs.hits(
                np.where(token_slots < 0, -1, states * len(self._base) + token_slots)
            )
            smoothed_counts[pair_hits] += self._counts[pairs]
            probs[token_idx] = smoothed_counts / self._weight[states]
        return slots >= 0, root_probs, probs


def _chunk_offsets(length: int, num_chunks: int) -> np.ndarray:
    return (np.arange(num_chunks + 1) * length // num_chunks).astype(np.int32)


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Split int32 values into byte planes, least significant first, so small values produce long runs of zeros."""
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.ravel()


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    return np.stack(planes.reshape(4, -1), axis=1).ravel().view("<i4")
