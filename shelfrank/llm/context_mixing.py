"""Logistic context mixing (Mahoney, 2005): task-side NumPy routines that model bytes given their contexts.

A *window* is an unsigned 64-bit integer with the target byte in its lowest byte and the seven preceding bytes above it.
For each target bit, one predictor per context length looks up how often a 0 and a 1 followed that context. Their log
odds are combined in a weighted sum, with a gate selecting the weights from the long contexts' observation counts. An
adaptive probability map then refines the sum using the preceding bits of the target byte.

Short contexts have low cardinality and share fixed-size hash tables. Long contexts keep growing in number and would
collide too often in those tables, so each gets its own entries, keyed by a wide hash.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np

from shelfrank.llm.batches import bounds, segment_ids, splitmix64_mix

# Context length in bytes for each predictor. Short contexts map to the number of counter pairs in their hash table.
SHORT_CONTEXTS = {1: 2**16, 2: 2**19, 3: 2**21}
LONG_CONTEXTS = (5, 7)
N_COUNTERS = 2 * sum(SHORT_CONTEXTS.values())

_N_PREDICTORS = len(SHORT_CONTEXTS) + len(LONG_CONTEXTS)
_SMOOTHING = np.float32(0.25)
_CONFIDENCE_LEVELS = 8
_MAX_LOGIT = 12
_KNOTS = 2 * _MAX_LOGIT + 2
_LEARNING_RATE = 0.05
_STEP_WINDOWS = 256
_CHUNK_WINDOWS = 16 * _STEP_WINDOWS
_BUCKET_BITS = 21

_BIT_POSITIONS = np.arange(8)
_TABLE_OFFSETS = bounds(np.array(list(SHORT_CONTEXTS.values())))
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])

# Indexed by byte and bit position: a sentinel 1 followed by the preceding bits of the byte or nibble.
_BYTE_PREFIXES = (np.arange(256)[:, None] | 256) >> (8 - _BIT_POSITIONS)
_NIBBLE_PREFIXES = (_BYTE_PREFIXES & ((1 << _BIT_POSITIONS % 4) - 1)) | (
    1 << _BIT_POSITIONS % 4
)


class KeyCounts(NamedTuple):
    """Sorted distinct ``keys`` and their occurrence counts (``times``)."""

    keys: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> Self:
        """Sum ``counts`` by key."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return cls(unique_keys, np.bincount(inverse, counts).astype(np.int64))

    @classmethod
    def merged(cls, partials: Sequence[Self]) -> Self:
        """Merge partial counts, which must not all be empty. A stable sort takes advantage of the presorted inputs."""
        keys = np.concatenate([partial.keys for partial in partials])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        counts = np.concatenate([partial.times for partial in partials])[order]
        last_indices = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
        return cls(
            keys[last_indices],
            np.diff(np.cumsum(counts, out=counts)[last_indices], prepend=0),
        )


class Predictors(NamedTuple):
    """Short-context ``counters``, and counts of (context hash, next byte) keys per long context length (``tallies``).

    ``starts`` holds the offset of each bucket of keys with the same leading bits, which avoids searching the keys.
    """

    counters: np.ndarray
    tallies: dict[int, KeyCounts]
    starts: dict[int, np.ndarray]

    @classmethod
    def of(cls, counters: np.ndarray, windows: np.ndarray, counts: np.ndarray) -> Self:
        """Build the predictors for one or more shards of windows."""
        counts_by_order = {
            order: KeyCounts.of(_long_context_keys(windows, order), counts)
            for order in LONG_CONTEXTS
        }
        bucket_sizes = (
            np.bincount(_bucket_ids(key_counts.keys), minlength=2**_BUCKET_BITS)
            for key_counts in counts_by_order.values()
        )
        return cls(
            counters,
            counts_by_order,
            dict(zip(counts_by_order, map(bounds, bucket_sizes))),
        )

    def seen(self, windows: np.ndarray) -> np.ndarray:
        """Return next-bit counts, indexed by bit value, predictor, window and bit position."""
        counts = np.empty((2, _N_PREDICTORS, len(windows), 8), np.float32)
        pair_indices = _counter_pair_indices(windows)
        bits = _unpack_target_bits(windows).view(bool)
        counts[:, : len(pair_indices)] = np.moveaxis(
            self.counters.reshape(-1, 2).take(pair_indices, axis=0), -1, 0
        )
        for predictor, (order, key_counts) in enumerate(
            self.tallies.items(), len(pair_indices)
        ):
            matches, mismatches = _count_continuations(
                key_counts, self.starts[order], _long_context_keys(windows, order)
            )
            counts[0, predictor], counts[1, predictor] = np.where(
                bits, mismatches, matches
            ), np.where(bits, matches, mismatches)
        return counts


class Mixer(NamedTuple):
    """Predictor ``weights`` for each gate, and the adaptive probability map's ``corrections`` at its knots."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> Self:
        """Create an initial mixer with higher weights for longer contexts and zero corrections."""
        raw_weights = 2.0 ** np.arange(_N_PREDICTORS)
        weights = np.repeat(
            (raw_weights / raw_weights.sum())[:, None], _CONFIDENCE_LEVELS**2, axis=1
        )
        return cls(weights.astype(np.float32), np.zeros(256 * _KNOTS, np.float32))

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> Self:
        """Rebuild a mixer from the output of :meth:`as_vector`."""
        weights, corrections = np.split(
            vector.astype(np.float32), [_N_PREDICTORS * _CONFIDENCE_LEVELS**2]
        )
        return cls(weights.reshape(_N_PREDICTORS, -1), corrections)

    def as_vector(self) -> np.ndarray:
        """Flatten all parameters into one array."""
        return np.concatenate([self.weights.ravel(), self.corrections])


class _Prediction(NamedTuple):
    logits: np.ndarray
    knots: np.ndarray
    fractions: np.ndarray


def assign_shards(windows: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard ID of each window. Windows that share a long context go to the same shard."""
    return (
        splitmix64_mix(_extract_contexts(windows, min(LONG_CONTEXTS))) % n_shards
    ).astype(np.int64)


def update_bit_counts(
    counters: np.ndarray, windows: np.ndarray, counts: np.ndarray
) -> None:
    """Add the windows' occurrence ``counts`` to the short-context ``counters`` in place."""
    for start in range(0, len(windows), _CHUNK_WINDOWS):
        chunk = slice(start, start + _CHUNK_WINDOWS)
        indices = 2 * _counter_pair_indices(windows[chunk]) + _unpack_target_bits(
            windows[chunk]
        )
        np.add.at(
            counters,
            indices.ravel(),
            np.broadcast_to(counts[chunk, None], indices.shape).ravel(),
        )


def train_mixer(
    predictors: Predictors, windows: np.ndarray, counts: np.ndarray
) -> Mixer:
    """Train a mixer online with mini-batch AdaGrad, in one pass over the windows and their counts.

    Training uses leave-one-out counts, so the mixer learns how reliable the predictors are on unseen text.
    """
    mixer = Mixer.untrained()
    squared_grad_sums = [np.ones_like(param) for param in mixer]
    for batch, inputs, gates, window_counts, context_counts in _iter_training_steps(
        predictors, windows, counts
    ):
        logits, knots, fractions = _predict(mixer, batch, inputs, gates)
        # Weight each window by its relative frequency in its context, so very common windows do not skew the weights.
        errors = (
            (_unpack_target_bits(batch) - 1 / (1 + np.exp(-logits)))
            * window_counts
            / context_counts
        )
        weight_grads = [
            np.bincount(
                gates.ravel(), (errors * log_odds).ravel(), mixer.weights.shape[1]
            )
            for log_odds in inputs
        ]
        sparse_knot_grads = np.ravel([knots, knots + 1]), np.ravel(
            [errors * (1 - fractions), errors * fractions]
        )
        gradients = np.array(weight_grads), np.bincount(
            *sparse_knot_grads, len(mixer.corrections)
        )
        for param, squared_grad_sum, gradient in zip(
            mixer, squared_grad_sums, gradients
        ):
            squared_grad_sum += gradient**2
            param += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return mixer


def code_lengths(
    predictors: Predictors, mixer: Mixer, windows: np.ndarray
) -> np.ndarray:
    """Return each target byte's code length in bits. For any context, ``2 ** -bits`` sums to 1 over all 256 bytes."""
    lengths = np.empty(len(windows))
    for start in range(0, len(windows), _CHUNK_WINDOWS):
        chunk = slice(start, start + _CHUNK_WINDOWS)
        logits = _predict(
            mixer,
            windows[chunk],
            *_compute_mixer_inputs(*predictors.seen(windows[chunk]))
        ).logits
        lengths[chunk] = np.log1p(
            np.exp(np.where(_unpack_target_bits(windows[chunk]), -logits, logits))
        ).sum(axis=1)
    return lengths / np.log(2)


def _iter_training_steps(
    predictors: Predictors, windows: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the windows, mixer inputs, gates, window counts and longest-context counts for each training step.

    None of these depend on the mixer, so they are precomputed for many steps at once.
    """
    order = np.argsort(splitmix64_mix(windows))
    for chunk_start in range(0, len(order), _CHUNK_WINDOWS):
        chunk = order[chunk_start : chunk_start + _CHUNK_WINDOWS]
        chunk_windows = windows[chunk]
        window_counts = counts[chunk, None]
        (zeros, ones), bits = predictors.seen(chunk_windows), _unpack_target_bits(
            chunk_windows
        )
        zeros = np.maximum(zeros - (1 - bits), 0)
        ones = np.maximum(ones - bits, 0)
        (inputs, gates), context_counts = (
            _compute_mixer_inputs(zeros, ones),
            zeros[-1] + ones[-1] + 1,
        )
        for start in range(0, len(chunk), _STEP_WINDOWS):
            step = slice(start, start + _STEP_WINDOWS)
            yield chunk_windows[step], inputs[:, step], gates[step], window_counts[
                step
            ], context_counts[step]


def _compute_mixer_inputs(
    zeros: np.ndarray, ones: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log odds of each predictor and the gate that selects their weights."""
    confidence = np.minimum(
        np.log2(zeros[-2:] + ones[-2:] + 2) / 2, _CONFIDENCE_LEVELS - 1
    ).astype(np.intp)
    return (
        np.log((ones + _SMOOTHING) / (zeros + _SMOOTHING)),
        confidence[0] * _CONFIDENCE_LEVELS + confidence[1],
    )


def _predict(
    mixer: Mixer, windows: np.ndarray, inputs: np.ndarray, gates: np.ndarray
) -> _Prediction:
    mixed = np.clip(
        (mixer.weights.take(gates, axis=1) * inputs).sum(axis=0),
        -_MAX_LOGIT,
        _MAX_LOGIT,
    )
    lower_knots = np.floor(mixed + _MAX_LOGIT)
    fractions = mixed + _MAX_LOGIT - lower_knots
    knots = _lookup_by_byte(_BYTE_PREFIXES * _KNOTS, windows) + lower_knots.astype(
        np.intp
    )
    logits = (
        mixed
        + mixer.corrections.take(knots) * (1 - fractions)
        + mixer.corrections[1:].take(knots) * fractions
    )
    return _Prediction(logits, knots, fractions)


def _unpack_target_bits(windows: np.ndarray) -> np.ndarray:
    return np.unpackbits(windows.astype(np.uint8)[:, None], axis=1)


def _lookup_by_byte(table: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return table.take(windows.astype(np.uint8), axis=0)


def _extract_contexts(windows: np.ndarray, order: int) -> np.ndarray:
    return windows & ((256**order - 1) << 8)


def _long_context_keys(windows: np.ndarray, order: int) -> np.ndarray:
    """Pack the context hash above the target byte, so keys with the same context are adjacent when sorted."""
    return (splitmix64_mix(_extract_contexts(windows, order)) << 8) | (windows & 0xFF)


def _bucket_ids(keys: np.ndarray) -> np.ndarray:
    return (keys >> (64 - _BUCKET_BITS)).astype(np.intp)


def _count_continuations(
    key_counts: KeyCounts, bucket_offsets: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each key and bit position, count matching and mismatching next bits after the same context and bit prefix."""
    buckets = _bucket_ids(keys)
    starts = bucket_offsets.take(buckets)
    sizes = bucket_offsets.take(buckets + 1) - starts
    key_indices = segment_ids(sizes).astype(np.intp)
    entries = (starts - bounds(sizes)[:-1]).take(key_indices) + np.arange(
        len(key_indices)
    )
    diff_bits = key_counts.keys.take(entries) ^ keys.take(key_indices)
    # Ignore entries from other contexts that share the bucket.
    counts = key_counts.times.take(entries) * (diff_bits <= 0xFF)
    counts_by_prefix_len = np.bincount(
        _lookup_by_byte(_LEADING_ZEROS * len(keys), diff_bits) + key_indices,
        counts,
        9 * len(keys),
    ).reshape(9, -1)
    return (
        np.array(list(accumulate(counts_by_prefix_len[:0:-1]))[::-1]).T,
        counts_by_prefix_len[:8].T,
    )


def _counter_pair_indices(windows: np.ndarray) -> np.ndarray:
    """Return the counter pair index per predictor, window and bit. A nibble's four bits share a cache line."""
    nibble_prefixes = _lookup_by_byte(_NIBBLE_PREFIXES, windows)
    nibble_contexts = np.stack([np.zeros_like(windows), (windows & 0xF0) | 1])
    pair_indices = np.empty((len(SHORT_CONTEXTS), len(windows), 8), np.intp)
    for predictor, (order, size) in enumerate(SHORT_CONTEXTS.items()):
        line_offsets = (
            splitmix64_mix(_extract_contexts(windows, order) | nibble_contexts)
            & (size - 16)
        ).astype(np.intp) + _TABLE_OFFSETS[predictor]
        np.add(
            np.repeat(line_offsets.T, 4).reshape(-1, 8),
            nibble_prefixes,
            out=pair_indices[predictor],
        )
    return pair_indices
