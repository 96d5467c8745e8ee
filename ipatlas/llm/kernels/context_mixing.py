"""A bitwise context-mixing model based on Mahoney (2005), vectorized over many bytes.

Each bit is predicted from its counts under several hashed contexts: the previous one, two and three bytes, and the
full prefix of its unit. A mixer takes a weighted sum of their log-odds, with weights selected by position in the word
and by each context's confidence level, and an adaptive probability map refines the sum. Both are trained online,
predicting a mini-batch of bytes and then updating.

A *key* packs a 56-bit context hash and the next byte. A *follower* packs a count and the next byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from ipatlas.llm.kernels.blocks import mix64
from ipatlas.llm.kernels.packing import flatten_binary
from ipatlas.llm.kernels.units import CONTEXT_BYTES

CONTEXT_ORDERS = (1, 2, 3)
NUM_PREDICTORS = len(CONTEXT_ORDERS) + 1
PRIOR = 0.05
# Base-2 logarithm of the minimum count for each nonzero confidence level.
CONFIDENCE_THRESHOLDS = (0, 1, 2, 3, 5, 7, 9, 12, 16)
LOGIT_LIMIT = 12
EVENTS_PER_STEP = 64
MIXER_LEARNING_RATE = 0.1
MAP_LEARNING_RATE = 0.05

_NUM_CONFIDENCE_LEVELS = len(CONFIDENCE_THRESHOLDS) + 1
_CONFIDENCE_BY_COUNT = np.searchsorted(CONFIDENCE_THRESHOLDS, np.arange(65))
_WEIGHTS_SHAPE = (2, _NUM_CONFIDENCE_LEVELS, _NUM_CONFIDENCE_LEVELS, NUM_PREDICTORS)
_MAP_SHAPE = (256, 2 * LOGIT_LIMIT + 2)
_WEIGHTS = int(np.prod(_WEIGHTS_SHAPE))
_KNOTS = int(np.prod(_MAP_SHAPE))
_LEARNING_RATES = np.repeat(
    [MIXER_LEARNING_RATE, MAP_LEARNING_RATE], [_WEIGHTS, _KNOTS]
)
_BIT_SHIFTS = np.arange(7, -1, -1)
_BIT_SIGNS = 2 * (np.arange(256)[:, None] >> _BIT_SHIFTS & 1) - 1
_MIDDLE_KNOTS = (
    _WEIGHTS
    + ((np.arange(256)[:, None] | 256) >> _BIT_SHIFTS + 1) * _MAP_SHAPE[1]
    + LOGIT_LIMIT
)
_SCORING_BATCH_SIZE = 512


class Lane:
    """A sorted partition of unit pieces, deduplicated into *events*: a byte together with its prefix in the piece.

    ``slots`` maps each event to its indices in ``keys``, and ``key_counts`` holds their counts in this lane.
    ``is_shared`` marks keys whose context can also occur in other lanes: the low-order contexts, and the prefixes of
    the first and last piece.
    """

    def __init__(self, pieces: pa.Table):
        self.pieces = pieces.sort_by("rank")
        self._uses: list[tuple[np.ndarray, np.ndarray]] = []
        keys, self.counts, self.in_head, at_boundary = map(
            np.concatenate, zip(*self._events())
        )
        self.values = keys[:, 0].astype(np.uint8)
        self.keys, self.slots = np.unique(keys.view(np.int64), return_inverse=True)
        self.key_counts, self.is_shared = np.zeros(len(self.keys), np.int64), np.ones(
            len(self.keys), bool
        )
        np.add.at(
            self.key_counts, self.slots.ravel(), np.repeat(self.counts, NUM_PREDICTORS)
        )
        self.is_shared[self.slots[:, -1]] = at_boundary

    def _events(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the events at each byte position across all pieces, recording each piece's event in ``_uses``."""
        data, offsets = flatten_binary(self.pieces["piece"].combine_chunks())
        data = np.frombuffer(data, np.uint8)
        sizes = np.diff(offsets)
        counts = self.pieces["count"].to_numpy()
        is_head = data[offsets[:-1] + CONTEXT_BYTES - 1] == ord(" ")
        num_events = 0
        active, (recent_bytes, prefix_hash) = np.arange(len(sizes)), np.zeros(
            (2, len(sizes)), np.uint64
        )
        for position in range(sizes.max()):
            in_bounds = sizes[active] > position
            active, recent_bytes, prefix_hash = (
                active[in_bounds],
                recent_bytes[in_bounds],
                prefix_hash[in_bounds],
            )
            value = data[offsets[active] + position].astype(np.uint64)
            next_hash = mix64(mix64(prefix_hash + value + 1))
            if position >= CONTEXT_BYTES:
                is_new = np.r_[True, next_hash[1:] != next_hash[:-1]]
                group_starts = np.flatnonzero(is_new)
                ngram_hashes = (
                    mix64(
                        mix64(
                            recent_bytes[group_starts] << 64 - 8 * order | order << 16
                        )
                    )
                    for order in CONTEXT_ORDERS
                )
                keys = (
                    np.stack([*ngram_hashes, prefix_hash[group_starts]], axis=1)
                    >> 8
                    << 8
                    | value[group_starts, None]
                )
                at_boundary = np.isin(
                    prefix_hash[group_starts],
                    prefix_hash[(active == 0) | (active == len(sizes) - 1)],
                )
                yield keys, np.add.reduceat(counts[active], group_starts), is_head[
                    active[group_starts]
                ], at_boundary
                self._uses.append((active, num_events + np.cumsum(is_new) - 1))
                num_events += len(group_starts)
            recent_bytes, prefix_hash = recent_bytes << 8 | value, next_hash

    def predictions(self, shared: pa.Table) -> ContextPredictions:
        """Build predictions from local counts and ``shared``, the corpus-wide ``followers`` of each shared ``context``."""
        follower_lists = shared["followers"].combine_chunks()
        followers = follower_lists.flatten().to_numpy()
        contexts = shared["context"].take(follower_lists.value_parent_indices())
        all_keys, inverse = np.unique(
            np.r_[self.keys, contexts.to_numpy() << 8 | followers & 255],
            return_inverse=True,
        )
        local_indices = inverse[: len(self.keys)]
        counts = np.zeros(len(all_keys), np.int64)
        counts[local_indices] = self.key_counts
        counts[inverse[len(local_indices) :]] = followers >> 8
        return ContextPredictions(all_keys, counts, local_indices)

    def piece_sums(self, event_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.pieces))
        for pieces, events in self._uses:
            sums[pieces] += event_values[events]
        return sums


class ContextPredictions:
    """For the sorted keys at ``key_indices``, counts of how often each bit prefix of the byte followed the context."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, key_indices: np.ndarray):
        differences = np.r_[np.uint64(256), (keys[1:] ^ keys[:-1]).view(np.uint64)]
        self._alike = np.empty((len(key_indices), 9), np.int64)
        for prefix_bits in range(9):
            is_new = differences >= 256 >> prefix_bits
            self._alike[:, prefix_bits] = np.add.reduceat(
                counts, np.flatnonzero(is_new)
            )[np.cumsum(is_new)[key_indices] - 1]

    def of(self, slots: np.ndarray, left_out: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds of each bit's actual value and its confidence level. ``left_out`` uses leave-one-out counts."""
        prefix_counts = self._alike[slots] - left_out
        totals = prefix_counts[..., :-1]
        matches = prefix_counts[..., 1:]
        return (
            np.log((matches + PRIOR) / (totals - matches + PRIOR)),
            _CONFIDENCE_BY_COUNT[np.frexp(totals)[1]],
        )


@dataclass
class Mixer:
    """Model parameters (``values``: mixer weights, then map corrections) and their accumulated squared gradients."""

    values: np.ndarray = field(
        default_factory=lambda: np.repeat([1 / NUM_PREDICTORS, 0], [_WEIGHTS, _KNOTS])
    )
    squares: np.ndarray = field(default_factory=lambda: np.ones(_WEIGHTS + _KNOTS))

    @property
    def weights(self) -> np.ndarray:
        """Mixer weights, indexed by ``in_head``, longest-context confidence, predictor confidence and predictor."""
        return self.values[:_WEIGHTS].reshape(_WEIGHTS_SHAPE)

    @property
    def corrections(self) -> np.ndarray:
        """Map corrections, indexed by bit prefix (with a leading 1) and integer log-odds of a 1 from ``-LOGIT_LIMIT``."""
        return self.values[_WEIGHTS:].reshape(_MAP_SHAPE)

    def code(
        self,
        lane: Lane,
        events: np.ndarray,
        predictions: Sequence[np.ndarray],
        learn: bool = False,
    ) -> np.ndarray:
        """Return each event's code length in bits. If ``learn`` is set, take an AdaGrad step after predicting."""
        (inputs, levels), signs = predictions, _BIT_SIGNS[lane.values[events]]
        weight_set = lane.in_head[events, None] * _NUM_CONFIDENCE_LEVELS + levels[:, -1]
        weight_indices = (
            weight_set[:, None] * _NUM_CONFIDENCE_LEVELS + levels
        ) * NUM_PREDICTORS + np.arange(NUM_PREDICTORS)[:, None]
        mixed = (self.values[weight_indices] * inputs).sum(axis=1)
        bucket, fraction = np.divmod(
            np.clip(mixed * signs, -LOGIT_LIMIT, LOGIT_LIMIT), 1
        )
        knots = _MIDDLE_KNOTS[lane.values[events]] + bucket.astype(int)
        refined = mixed + signs * (
            (1 - fraction) * self.values[knots] + fraction * self.values[knots + 1]
        )
        if learn:
            counts = lane.counts[events, None]
            num_params = len(self.values)
            mixer_error = counts * _error_probability(mixed)
            map_error = counts * signs * _error_probability(refined)
            gradient = np.bincount(
                weight_indices.ravel(),
                (mixer_error[:, None] * inputs).ravel(),
                num_params,
            )
            gradient += np.bincount(
                knots.ravel(), (map_error * (1 - fraction)).ravel(), num_params
            )
            gradient += np.bincount(
                knots.ravel() + 1, (map_error * fraction).ravel(), num_params
            )
            self.squares += gradient**2
            self.values += _LEARNING_RATES * gradient / np.sqrt(self.squares)
        return np.logaddexp(0, -refined).sum(axis=1) / np.log(2)


def _error_probability(log_odds: np.ndarray) -> np.ndarray:
    """Return the probability assigned to the incorrect bit value."""
    return (1 - np.tanh(log_odds / 2)) / 2


def count_shared_contexts(pieces: pa.Table) -> pa.Table:
    """Return each shared ``context`` that a ``lane`` needs, with the lane's partial counts as ``followers``."""
    lane = Lane(pieces)
    keys = lane.keys[lane.is_shared]
    counts = lane.key_counts[lane.is_shared]
    contexts, group_starts = np.unique(keys >> 8, return_index=True)
    offsets = np.r_[0, np.cumsum(counts > 0)][np.r_[group_starts, len(keys)]].astype(
        np.int32
    )
    followers = pa.ListArray.from_arrays(
        offsets, (counts << 8 | keys & 255)[counts > 0]
    )
    return pa.table(
        {
            "lane": pa.repeat(pieces["lane"][0], len(contexts)),
            "context": contexts,
            "followers": followers,
        }
    )


def train_lane(pieces: pa.Table, shared: pa.Table) -> pa.Table:
    """Train a new mixer on a lane's events in hash order, weighting each event by its count.

    Returns the ``index``, ``value`` and sum of squared gradients (``squares``) of each updated parameter.
    """
    lane, mixer = Lane(pieces), Mixer()
    predictions = lane.predictions(shared)
    order = np.argsort(lane.slots[:, -1])
    for events in np.split(order, range(EVENTS_PER_STEP, len(order), EVENTS_PER_STEP)):
        mixer.code(
            lane, events, predictions.of(lane.slots[events], left_out=True), learn=True
        )
    updated = np.flatnonzero(squared_gradients := mixer.squares - Mixer().squares)
    return pa.table(
        {
            "index": updated,
            "value": mixer.values[updated],
            "squares": squared_gradients[updated],
        }
    )


def score_lane(pieces: pa.Table, shared: pa.Table, mixer: Mixer) -> pa.Table:
    """Return each piece's code length in held-out text (``bits``) and in training text (``own_bits``, leave-one-out)."""
    lane = Lane(pieces)
    predictions = lane.predictions(shared)

    def compute_code_lengths(event_indices: np.ndarray, left_out: bool) -> np.ndarray:
        costs = np.zeros(len(lane.counts))
        for events in np.split(
            event_indices,
            range(_SCORING_BATCH_SIZE, len(event_indices), _SCORING_BATCH_SIZE),
        ):
            costs[events] = mixer.code(
                lane, events, predictions.of(lane.slots[events], left_out)
            )
        return lane.piece_sums(costs)

    held_out_bits = compute_code_lengths(np.arange(len(lane.counts)), False)
    training_bits = compute_code_lengths(np.flatnonzero(lane.counts), True)
    return pa.table(
        {
            "unit_id": lane.pieces["unit_id"],
            "bits": held_out_bits,
            "own_bits": training_bits,
        }
    )
