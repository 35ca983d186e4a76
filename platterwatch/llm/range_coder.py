"""An adaptive, context-mixing range coder for one block of token ids.

Three models predict each token. The order-0 model assigns probabilities from the token frequencies seen so far. The
order-1 and order-2 models each predict a single likely token from the previous one or two tokens. The three are mixed
linearly, with weights learned from the hit rate at each confidence level. All model state is reset for each block.

The block is split into lanes that are processed in lockstep. Lanes share the models but have separate coding intervals,
so each vectorized step codes one token per lane. Integer-only arithmetic keeps the output identical across platforms.
"""

import struct

import numpy as np

IDS_PER_LANE = 512

_COUNT_BITS, _WEIGHT_BITS, _WORD_BITS = 20, 8, 32
_TOTAL_BITS = _COUNT_BITS + _WEIGHT_BITS
_WORD_RADIX = 2**_WORD_BITS

# Every token id has a minimum order-0 frequency of 1. Cap these reserved frequencies at half of the total.
MAX_VOCABULARY = 2 ** (_COUNT_BITS - 1)

# Token count and vocabulary size (maximum token id + 1).
_HEADER = struct.Struct("<QI")


def encode(token_ids: np.ndarray) -> bytes:
    """Encode token ids as a header, a 16-bit word count per lane, and the lanes' interleaved 32-bit words."""
    vocabulary = int(token_ids.max(initial=0)) + 1
    if vocabulary > MAX_VOCABULARY:
        raise ValueError(f"ids must be below {MAX_VOCABULARY}")
    num_lanes, num_steps = _lane_shape(len(token_ids))
    padded_ids = np.zeros(num_lanes * num_steps, np.int32)
    padded_ids[: len(token_ids)] = token_ids
    model = _MixtureModel(vocabulary, num_lanes)
    low, width = np.zeros(num_lanes, np.uint64), np.full(
        num_lanes, _WORD_RADIX**2 - 1, np.uint64
    )
    carry = np.zeros(num_lanes, bool)
    words, cursors = np.zeros((num_steps + 1) * num_lanes, np.uint64), np.arange(
        num_lanes
    )

    def add_to_low(increment: np.ndarray | np.uint64) -> None:
        np.add(low, increment, out=low)
        np.logical_or(carry, low < increment, out=carry)

    def renormalize(lanes: np.ndarray) -> None:
        lane_low, offsets = low[lanes], cursors[lanes]
        words[offsets] = (lane_low >> _WORD_BITS) + carry[lanes] * np.uint64(
            _WORD_RADIX
        )
        low[lanes], carry[lanes], cursors[lanes] = (
            lane_low << _WORD_BITS,
            False,
            offsets + num_lanes,
        )
        width[lanes] <<= _WORD_BITS

    for step_ids in np.ascontiguousarray(padded_ids.reshape(num_lanes, num_steps).T):
        model.predict()
        start, size = model.learn(step_ids)
        width >>= _TOTAL_BITS
        add_to_low(width * start)
        width *= size
        renormalize(np.flatnonzero(width < _WORD_RADIX))
    add_to_low(np.uint64(_WORD_RADIX - 1))
    renormalize(np.arange(num_lanes))

    counts = cursors // num_lanes
    words = words.reshape(-1, num_lanes)[: counts.max()]
    for word_index in range(len(words) - 1, 0, -1):
        words[word_index - 1] += words[word_index] >> _WORD_BITS
    payload = words[np.arange(len(words))[:, None] < counts]
    return (
        _HEADER.pack(len(token_ids), vocabulary)
        + counts.astype("<u2").tobytes()
        + payload.astype("<u4").tobytes()
    )


def decode(encoded: bytes | memoryview) -> np.ndarray:
    """Decode the output of ``encode`` into token ids, as little-endian unsigned 32-bit integers."""
    num_tokens, vocabulary = _HEADER.unpack_from(encoded)
    num_lanes, num_steps = _lane_shape(num_tokens)
    counts = np.frombuffer(encoded, "<u2", num_lanes, _HEADER.size)
    words = np.zeros((num_steps + 2, num_lanes), np.uint32)
    words[np.arange(len(words))[:, None] < counts] = np.frombuffer(
        encoded, "<u4", offset=_HEADER.size + counts.nbytes
    )
    model = _MixtureModel(vocabulary, num_lanes)
    code = words[0].astype(np.uint64) << _WORD_BITS | words[1]
    width = np.full(num_lanes, _WORD_RADIX**2 - 1, np.uint64)
    words = words.ravel()
    cursors = np.arange(num_lanes) + 2 * num_lanes

    padded_ids = np.empty((num_steps, num_lanes), np.int32)
    for step_ids in padded_ids:
        model.predict()
        width >>= _TOTAL_BITS
        step_ids[:] = model.find((code // width).astype(np.int32))
        start, size = model.learn(step_ids)
        code -= width * start
        width *= size
        to_refill = np.flatnonzero(width < _WORD_RADIX)
        offsets = cursors[to_refill]
        code[to_refill], cursors[to_refill] = (
            code[to_refill] << _WORD_BITS | words[offsets],
            offsets + num_lanes,
        )
        width[to_refill] <<= _WORD_BITS
    return padded_ids.T.astype("<u4", order="C").ravel()[:num_tokens]


def _lane_shape(num_tokens: int) -> tuple[int, int]:
    num_lanes = max(1, -(-num_tokens // IDS_PER_LANE))
    return num_lanes, -(-num_tokens // num_lanes)


class _NextTokenPredictor:
    """Store one predicted token id per context, with a saturating confidence counter (0-3) tracking hits and misses."""

    def __init__(self, num_contexts: int) -> None:
        self._table = np.zeros(num_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts, self._entries = contexts, self._table.take(contexts)
        self.ids, self.confidence = self._entries >> 2, self._entries & 3

    def learn(self, token_ids: np.ndarray) -> np.ndarray:
        """Update the table with the observed tokens and return a mask of the correctly predicted lanes.

        A miss at confidence 0 replaces the predicted token. If several lanes share a context, the last write wins.
        """
        hits = self.ids == token_ids
        misses = ~hits
        zero_confidence = self.confidence == 0
        entries = (
            self._entries + (hits & (self.confidence < 3)) - (misses & ~zero_confidence)
        )
        entries += (misses & zero_confidence) * ((token_ids << 2) - entries)
        self._table[self._contexts] = entries
        return hits


class _MixtureModel:
    """Model each lane's next-token distribution as intervals within ``[0, 2 ** _TOTAL_BITS)``, ordered by token id."""

    _PAIR_BITS = 18
    _STATES = 32
    _REWEIGH_STEPS = 8

    def __init__(self, vocabulary: int, num_lanes: int) -> None:
        self._counts = np.zeros(vocabulary, np.int64)
        self._uncounted = []
        self._order1, self._order2 = _NextTokenPredictor(
            vocabulary
        ), _NextTokenPredictor(2**self._PAIR_BITS)
        self._last = self._before_last = np.zeros(num_lanes, np.int64)
        # Outcome counts per state: no hit, order-1 hit only, order-2 hit only, both hit.
        self._outcomes = np.zeros((self._STATES, 4), np.int64)
        self._step = self._recount_at = 0

    def predict(self) -> None:
        """Mix the order-0, order-1 and order-2 predictions for each lane's next token."""
        if self._step == self._recount_at:
            self._recount()
        if self._step % self._REWEIGH_STEPS == 0:
            self._reweigh()
        order1, order2 = self._order1, self._order2
        order1.predict(self._last)
        order2.predict(
            (self._before_last * 0x9E3779B1 + self._last * 0x85EBCA77 >> 13)
            & (2**self._PAIR_BITS - 1)
        )
        self._states = (
            order2.confidence * 8 + order1.confidence * 2 + (order1.ids == order2.ids)
        ).astype(np.intp)
        self._scale, self._mass1, self._mass2 = (
            weights.take(self._states) for weights in self._weights
        )

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the token id whose interval contains each target cumulative frequency.

        Subtract the order-1 and order-2 probability mass below the target, then look it up in the order-0 table.
        """
        pred1, pred2 = self._order1.ids, self._order2.ids
        offset1 = (
            targets
            - self._scale * self._starts.take(pred1)
            - self._mass2 * (pred2 < pred1)
        )
        offset2 = (
            targets
            - self._scale * self._starts.take(pred2)
            - self._mass1 * (pred1 <= pred2)
        )
        targets = (
            targets
            - np.minimum(offset1, self._mass1) * (offset1 > 0)
            - np.minimum(offset2, self._mass2) * (offset2 > 0)
        )
        if self._owners is None:
            vocabulary = len(self._sizes)
            self._owners = np.repeat(
                np.arange(vocabulary, dtype=np.min_scalar_type(vocabulary)), self._sizes
            )
        return self._owners.take(targets // self._scale)

    def learn(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval starts and sizes for the observed token ids, and update the models with those ids."""
        order1 = self._order1
        order2 = self._order2
        indices = ids.astype(np.int64)
        hits1 = order1.learn(ids)
        hits2 = order2.learn(ids)
        starts = (
            self._scale * self._starts.take(indices)
            + self._mass1 * (order1.ids < ids)
            + self._mass2 * (order2.ids < ids)
        )
        sizes = (
            self._scale * self._sizes.take(indices)
            + self._mass1 * hits1
            + self._mass2 * hits2
        )
        outcomes = self._states * 4 + (hits2.view(np.uint8) * 2 + hits1)
        self._outcomes += np.bincount(outcomes, minlength=self._outcomes.size).reshape(
            -1, 4
        )
        self._uncounted.append(indices)
        self._before_last, self._last, self._step = self._last, indices, self._step + 1
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def _recount(self) -> None:
        """Rebuild the order-0 frequency table. Frequencies stabilize over time, so rebuilds back off exponentially."""
        if self._uncounted:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
        remaining_mass = 2**_COUNT_BITS - len(self._counts)
        counts = self._counts if self._step else np.ones_like(self._counts)
        self._sizes = (1 + counts * remaining_mass // counts.sum()).astype(np.int32)
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes
        self._uncounted, self._owners, self._recount_at = [], None, 4 * self._step + 2

    def _reweigh(self) -> None:
        """Recompute the mixing weights from recent outcomes, crediting each hit to the highest-order correct model."""
        totals = self._outcomes.sum(axis=1) + 2
        weight1 = (self._outcomes[:, 1] << _WEIGHT_BITS) // totals
        weight2 = (self._outcomes[:, 2:].sum(axis=1) << _WEIGHT_BITS) // totals
        self._weights = np.array(
            [
                2**_WEIGHT_BITS - weight1 - weight2,
                weight1 << _COUNT_BITS,
                weight2 << _COUNT_BITS,
            ],
            np.int32,
        )
        self._outcomes -= self._outcomes >> 2
