"""A small network that classifies a *bag* of passages, trained on bag-level labels only.

One hidden layer encodes each passage. Gated attention weights the passages within a bag, and a logistic output
unit scores their weighted mean (Ilse, Tomczak and Welling, "Attention-based deep multiple instance
learning", 2018). Bags are stored contiguously, with their lengths in ``sizes``, and must be non-empty.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ledgermart.llm.arrays import sizes_to_offsets, enumerate_lists

_HIDDEN_UNITS = 32
_ATTENTION_UNITS = 16
_BAGS_PER_STEP = 48
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-4


class Activations(NamedTuple):
    """Forward pass outputs. ``pooled`` and ``scores`` are per bag; the rest are per passage."""

    encoded: np.ndarray
    content: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    """A gated attention classifier, with weights keyed by name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, features: int, seed: int = 0) -> AttentionNetwork:
        """Create a randomly initialized network that scores every bag 0.5."""
        rng = np.random.default_rng(seed)
        shapes = {
            "encoder": (features, _HIDDEN_UNITS),
            "content": (_HIDDEN_UNITS, _ATTENTION_UNITS),
            "gate": (_HIDDEN_UNITS, _ATTENTION_UNITS),
            "attention": (_ATTENTION_UNITS,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        zero_init_sizes = {
            "encoder_bias": _HIDDEN_UNITS,
            "output": _HIDDEN_UNITS,
            "output_bias": 1,
        }
        return cls(
            weights | {name: np.zeros(size) for name, size in zero_init_sizes.items()}
        )

    def forward(self, passages: np.ndarray, sizes: np.ndarray) -> Activations:
        """Run the forward pass and return the bag scores and intermediate activations."""
        weights = self.weights
        offsets = sizes_to_offsets(sizes)[:-1]
        encoded = np.tanh(passages @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gates = _sigmoid(encoded @ weights["gate"])
        attention_logits = (content * gates) @ weights["attention"]
        attention = np.exp(
            attention_logits
            - np.repeat(np.maximum.reduceat(attention_logits, offsets), sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, offsets), sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(encoded, content, gates, attention, pooled, scores)

    def gradients(
        self, passages: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean log loss over the bags."""
        weights = self.weights
        encoded, content, gates, attention, pooled, scores = self.forward(
            passages, sizes
        )
        errors = (scores - labels) / len(labels)
        weighted_errors = attention * np.repeat(errors, sizes)
        d_attention_logits = weighted_errors * (
            (encoded - np.repeat(pooled, sizes, axis=0)) @ weights["output"]
        )
        d_product = np.outer(d_attention_logits, weights["attention"])
        d_content = d_product * gates * (1 - content**2)
        d_gate = d_product * content * gates * (1 - gates)
        d_encoded_via_attention = (
            d_content @ weights["content"].T + d_gate @ weights["gate"].T
        )
        d_encoder = (
            np.outer(weighted_errors, weights["output"]) + d_encoded_via_attention
        ) * (1 - encoded**2)
        return {
            "encoder": passages.T @ d_encoder,
            "encoder_bias": d_encoder.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_attention_logits @ (content * gates),
            "output": errors @ pooled,
            "output_bias": errors.sum(keepdims=True),
        }

    def fit(
        self,
        passages: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int = 0,
    ) -> None:
        """Train in place with Adam on random minibatches of bags, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        offsets = sizes_to_offsets(sizes)
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(value) for name, value in self.weights.items()}
            for _ in range(2)
        )
        for step in range(1, steps + 1):
            bag_ids = rng.integers(len(sizes), size=_BAGS_PER_STEP)
            batch_indices, positions = enumerate_lists(sizes[bag_ids])
            batch = passages[offsets[bag_ids][batch_indices] + positions].astype(float)
            step_size = (
                _LEARNING_RATE
                * (1 - step / steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(
                batch, sizes[bag_ids], labels[bag_ids]
            ).items():
                gradient += _WEIGHT_DECAY * self.weights[name]
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.001 * (gradient**2 - exp_avg_sq[name])
                self.weights[name] -= (
                    step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
