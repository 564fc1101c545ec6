"""Block format for token files, based on an adaptive context-mixing range coder.

The probability of the next token ID is a weighted sum of three predictions: the ID that recently followed the last two
IDs (order 2), the ID that recently followed the last ID (order 1), and the frequencies of all IDs so far (order 0).
Separate weights are learned for each combination of the two contexts' confidence levels and whether they agree.

A block is split into lanes that are coded in lockstep and share one model, so each step takes only a few vectorized
operations. The model is reset for every block and uses only integer arithmetic, so blocks can be decoded
independently and on any platform.

Block layout (little-endian): the magic bytes ``TKR1``; a CRC-32 of the rest of the block; the token count, vocabulary
size, lane count and a CRC-32 of the token IDs (32 bits each); the word count of each lane (16 bits each); and the
encoded words of all lanes (32 bits each).
"""

from __future__ import annotations

import math
import struct
import zlib

import numpy as np

from skyledger.llm.arrays import lengths_to_offsets

_MAGIC = b"TKR1"
_HEADER = struct.Struct("<IIII")
_WORD_BASE = 2**32
_WEIGHT_BITS = 8
_WEIGHT_UPDATE_INTERVAL = 8


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _AdaptiveModel:
    """Context-mixing model that predicts the next token ID of each lane and adapts to the observed IDs.

    Each context table entry is packed as ``prediction * 4 + confidence``. A hit increments the confidence (up to 3)
    and a miss decrements it. A miss at confidence 0 replaces the prediction.
    """

    def __init__(self, vocab_size: int, num_lanes: int) -> None:
        self.bits = min(vocab_size.bit_length() + 4, 32 - _WEIGHT_BITS)
        self.order1 = np.zeros(vocab_size, np.int32)
        self.order2 = np.zeros(2**17, np.int32)
        self.last = self.last_two = np.zeros(num_lanes, np.int64)
        self.outcomes = np.tile([4, 1, 1], (32, 1))
        self.counts = np.zeros(vocab_size, np.int64)
        self.steps = 0
        self.new_ids = []
        self.new_outcomes = []
        self._rescale()
        self._weigh()

    def predict(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split each lane's range and return the widths of one order-0 frequency unit and of the two predictions."""
        entry1 = self.order1.take(self.last)
        entry2 = self.order2.take(self.last_two)
        self.guess1, self.guess2 = entry1 >> 2, entry2 >> 2
        self.sure1, self.sure2 = entry1.astype(np.int8) & 3, entry2.astype(np.int8) & 3
        self.state = (
            (self.guess1 == self.guess2).view(np.int8) * 16
            + self.sure2 * 4
            + self.sure1
        )
        weight_unit = ranges >> _WEIGHT_BITS
        state = self.state.astype(np.int64)
        width1 = weight_unit * self.weight1.take(state)
        width2 = weight_unit * self.weight2.take(state)
        return (ranges - width1 - width2) >> self.bits, width1, width2

    def interval(
        self, ids: np.ndarray, unit: np.ndarray, width1: np.ndarray, width2: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each ID's interval in its lane's range under the mixed distribution."""
        index = ids.astype(np.int64)
        start = (
            unit * self.below.take(index)
            + width1 * (ids > self.guess1)
            + width2 * (ids > self.guess2)
        )
        size = unit * self.frequency.take(index)
        for prediction, width in ((self.guess1, width1), (self.guess2, width2)):
            (hits,) = (ids == prediction).nonzero()
            size[hits] += width[hits]
        return start, size

    def find(
        self,
        codes: np.ndarray,
        unit: np.ndarray,
        width1: np.ndarray,
        width2: np.ndarray,
    ) -> np.ndarray:
        """Return the IDs whose intervals contain ``codes``.

        Subtracting the widths of the two predictions reduces the search to an order-0 table lookup.
        """
        lower_width = np.where(self.guess1 < self.guess2, width1, width2)
        for prediction, width in (
            (np.minimum(self.guess1, self.guess2), lower_width),
            (np.maximum(self.guess1, self.guess2), width1 + width2 - lower_width),
        ):
            end = unit * self.below.take(prediction) + width
            codes = np.minimum(codes, np.maximum(codes, end) - width)
        if self.id_at is None:
            all_ids = np.arange(
                len(self.counts), dtype=np.min_scalar_type(len(self.counts))
            )
            self.id_at = all_ids.repeat(self.frequency.view(np.int64))
        return self.id_at.take((codes // unit).view(np.int64), mode="clip").astype(
            np.int32
        )

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with the ID observed in each lane."""
        hit1 = (ids == self.guess1).view(np.int8)
        hit2 = (ids == self.guess2).view(np.int8)
        for table, context, prediction, confidence, hit in (
            (self.order1, self.last, self.guess1, self.sure1, hit1),
            (self.order2, self.last_two, self.guess2, self.sure2, hit2),
        ):
            unclamped = confidence + hit + hit - 1
            new_confidence = (
                unclamped
                + (unclamped < 0).view(np.int8)
                - (unclamped > 3).view(np.int8)
            )
            table[context] = (
                prediction + (ids - prediction) * (confidence == 0)
            ) * 4 + new_confidence
        index = ids.astype(np.int64)
        self.last, self.last_two = index, (self.last * 40503 + index) & (
            len(self.order2) - 1
        )
        self.new_ids.append(ids)
        self.new_outcomes.append(3 * self.state + np.maximum(hit1, hit2 + hit2))
        self.steps += 1
        if self.steps.bit_count() == 1:
            self._rescale()
        if self.steps % _WEIGHT_UPDATE_INTERVAL == 1:
            self._weigh()

    def _rescale(self) -> None:
        """Normalize the counts into order-0 frequencies. Called each time the step count doubles."""
        self.counts += np.bincount(
            np.array(self.new_ids, np.int32).ravel(), minlength=len(self.counts)
        )
        counts = 64 * self.counts + 1
        frequency = 1 + counts * (2**self.bits - len(counts)) // counts.sum()
        self.frequency, self.below = frequency.view(np.uint64), lengths_to_offsets(
            frequency
        ).view(np.uint64)
        self.new_ids, self.id_at = [], None

    def _weigh(self) -> None:
        """Weight each order, per state, by how often it was the highest order to predict correctly."""
        self.outcomes += np.bincount(
            np.array(self.new_outcomes, np.int8).ravel(), minlength=96
        ).reshape(32, 3)
        weights = 1 + self.outcomes * (2**_WEIGHT_BITS - 3) // self.outcomes.sum(
            axis=1, keepdims=True
        )
        _, self.weight1, self.weight2 = weights.T.astype(np.uint64, "C")
        self.new_outcomes = []


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress token IDs into a block. IDs must be less than ``vocab_size``, which is at most 2**23."""
    if not 0 < vocab_size <= 2**23 or (
        len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size
    ):
        raise ValueError(
            "Ids must lie below the vocabulary size, and that between 1 and 2**23."
        )
    num_lanes = max(math.isqrt(4 * len(ids)), len(ids) // 2**15, 1)
    id_matrix = np.zeros((num_lanes, -(-len(ids) // num_lanes)), np.int32)
    id_matrix.reshape(-1)[: len(ids)] = ids

    model = _AdaptiveModel(vocab_size, num_lanes)
    low = np.zeros(num_lanes, np.uint64)
    ranges = np.full(num_lanes, 2**64 - 1, np.uint64)
    # A lane emits at most one word per step, plus two on flush. Words may exceed 32 bits until carries are propagated.
    words = np.zeros((num_lanes, id_matrix.shape[1] + 2), np.uint64)
    flat_words = words.reshape(-1)
    cursor = np.arange(num_lanes) * words.shape[1]
    for step_ids in id_matrix.T.copy():
        start, ranges = model.interval(step_ids, *model.predict(ranges))
        model.learn(step_ids)
        low += start
        flat_words[cursor[(low < start).nonzero()] - 1] += 1
        (renorm_lanes,) = (ranges < _WORD_BASE).nonzero()
        pos = cursor[renorm_lanes]
        renorm_low = low[renorm_lanes]
        flat_words[pos], cursor[renorm_lanes], low[renorm_lanes] = (
            renorm_low >> 32,
            pos + 1,
            renorm_low << 32,
        )
        ranges[renorm_lanes] <<= 32
    flat_words[cursor], flat_words[cursor + 1] = low >> 32, low & (_WORD_BASE - 1)
    lengths = cursor % words.shape[1] + 2
    emitted_words = words[np.arange(words.shape[1]) < lengths[:, None]]

    header = _HEADER.pack(
        len(ids), vocab_size, num_lanes, zlib.crc32(ids.astype("<u4"))
    )
    body = (
        header
        + lengths.astype("<u2").tobytes()
        + _propagate_carries(emitted_words).tobytes()
    )
    return _MAGIC + struct.pack("<I", zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into little-endian uint32 token IDs. Raise ``CorruptBlockError`` if the block is corrupt."""
    body = block[8:]
    if len(body) < _HEADER.size or block[:8] != _MAGIC + struct.pack(
        "<I", zlib.crc32(body)
    ):
        raise CorruptBlockError("The bytes of a token block do not match its checksum.")
    num_ids, vocab_size, num_lanes, checksum = _HEADER.unpack_from(body)
    cursor = (
        lengths_to_offsets(
            np.frombuffer(body, "<u2", num_lanes, _HEADER.size).astype(np.int64)
        )[:-1]
        + 2
    )
    # Copy once up front: the buffer may be unaligned, in which case NumPy would copy all of it at every step.
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + 2 * num_lanes).copy()

    model = _AdaptiveModel(vocab_size, num_lanes)
    codes = words[cursor - 2].astype(np.uint64) << 32 | words[cursor - 1]
    ranges = np.full(num_lanes, 2**64 - 1, np.uint64)
    id_matrix = np.empty((-(-num_ids // num_lanes), num_lanes), "<u4")
    for row in id_matrix:
        widths = model.predict(ranges)
        row[:] = step_ids = model.find(codes, *widths)
        start, ranges = model.interval(step_ids, *widths)
        model.learn(step_ids)
        codes -= start
        (renorm_lanes,) = (ranges < _WORD_BASE).nonzero()
        pos = cursor[renorm_lanes]
        codes[renorm_lanes], cursor[renorm_lanes] = (
            codes[renorm_lanes] << 32 | words.take(pos, mode="clip"),
            pos + 1,
        )
        ranges[renorm_lanes] <<= 32

    ids = id_matrix.T.ravel()[:num_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("The ids of a token block do not match its checksum.")
    return ids


def _propagate_carries(words: np.ndarray) -> np.ndarray:
    """Add each word's carry to the preceding word. The first word of a lane never overflows."""
    carry_indices = np.flatnonzero(words >= _WORD_BASE)
    while len(carry_indices):
        words[carry_indices] -= np.uint64(_WORD_BASE)
        words[carry_indices - 1] += np.uint64(1)
        carry_indices = carry_indices[words[carry_indices - 1] >= _WORD_BASE] - 1
    return words.astype("<u4")
