"""Bit-by-bit reference implementation of context mixing, using literal contexts instead of hashes."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np

from tests.llm import plain

_EVIDENCE_THRESHOLDS = (1, 2, 4, 8, 32, 128, 512, 4096, 65536)


class ReferenceModel:
    """Context-mixing model over *events*, each a sequence of context bytes followed by the byte to encode."""

    def __init__(
        self, training_texts: list[str], weights: np.ndarray, corrections: np.ndarray
    ):
        self.weights = weights
        self.corrections = corrections
        self._squares = [np.ones(weights.shape), np.ones(corrections.shape)]
        self._counts = Counter(
            (context, f"{event[-1]:08b}"[:prefix_length])
            for text in training_texts
            for event in self._events(text)
            for context in self._contexts(event)
            for prefix_length in range(1, 9)
        )

    @staticmethod
    def units(text: str) -> Iterator[bytes]:
        history = b"   "
        for token in [
            *(word.encode() + b" " for word in plain.split_words(plain.lower(text))),
            b"\n",
        ]:
            yield history + token[:3]
            yield from (
                token[start : start + 27] for start in range(0, len(token) - 3, 24)
            )
            history = (history + token)[-3:]

    def text_bits(self, text: str, left_out: bool) -> float:
        predictions = (
            prediction
            for event in self._events(text)
            for prediction in self._bits(event, left_out)
        )
        return math.fsum(
            -math.log2(_sigmoid(refined_logit if label else -refined_logit))
            for label, *_, refined_logit in predictions
        )

    def learn(self, event_counts: dict[bytes, int]) -> None:
        gradients = [np.zeros(self.weights.shape), np.zeros(self.corrections.shape)]
        for event, count in event_counts.items():
            for label, inputs, knot_weights, mixed_logit, refined_logit in self._bits(
                event, left_out=True
            ):
                for gradient, features, logit in zip(
                    gradients, (inputs, knot_weights), (mixed_logit, refined_logit)
                ):
                    for index, feature in features.items():
                        gradient[index] += count * (label - _sigmoid(logit)) * feature
        param_groups = ((self.weights, 0.1), (self.corrections, 0.05))
        for (params, learning_rate), gradient, squared_gradient_sum in zip(
            param_groups, gradients, self._squares
        ):
            squared_gradient_sum += gradient**2
            params += learning_rate * gradient / np.sqrt(squared_gradient_sum)

    def _events(self, text: str) -> Iterator[bytes]:
        return (
            unit[:end] for unit in self.units(text) for end in range(4, len(unit) + 1)
        )

    @staticmethod
    def _contexts(event: bytes) -> list[tuple[int, bytes]]:
        return list(enumerate([event[-2:-1], event[-3:-1], event[-4:-1], event[:-1]]))

    def _bits(self, event: bytes, left_out: bool) -> Iterator[tuple]:
        """Yield each bit's value, inputs by gate, two knot interpolation weights, and mixed and refined logits of a 1."""
        bit_string = f"{event[-1]:08b}"
        for index, bit in enumerate(bit_string):
            bit_counts = [
                [
                    self._counts[context, bit_string[:index] + candidate]
                    - (left_out and candidate == bit)
                    for candidate in "01"
                ]
                for context in self._contexts(event)
            ]
            levels = [
                sum(zeros + ones >= threshold for threshold in _EVIDENCE_THRESHOLDS)
                for zeros, ones in bit_counts
            ]
            in_word_prefix = int(event[2:3] == b" ")
            inputs = {
                (in_word_prefix, levels[-1], levels[predictor], predictor): math.log(
                    (ones + 0.05) / (zeros + 0.05)
                )
                for predictor, (zeros, ones) in enumerate(bit_counts)
            }
            mixed_logit = sum(
                self.weights[gate] * value for gate, value in inputs.items()
            )
            knot, fraction = divmod(min(max(mixed_logit, -12), 12) + 12, 1)
            row = int("1" + bit_string[:index], 2)
            knot_weights = {
                (row, int(knot)): 1 - fraction,
                (row, int(knot) + 1): fraction,
            }
            refined_logit = mixed_logit + sum(
                self.corrections[knot_index] * weight
                for knot_index, weight in knot_weights.items()
            )
            yield int(bit), inputs, knot_weights, mixed_logit, refined_logit


def _sigmoid(logit: float) -> float:
    return 1 / (1 + math.exp(-logit))
