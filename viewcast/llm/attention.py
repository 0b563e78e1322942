"""A multiple instance learning network that learns passage relevance from bag-level labels.

Each passage is encoded, gated attention weights the encodings within a bag, and their weighted
mean is scored (Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning", 2018).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from viewcast.llm.arrays import offsets_to_row_indices
from viewcast.llm.passages import N_FEATURES, Bags

_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_BATCH_SIZE = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 3e-4


class ForwardOutput(NamedTuple):
    """Forward pass activations. The first five fields are per passage, the last two per bag."""

    inputs: np.ndarray
    encodings: np.ndarray
    content: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork(NamedTuple):
    """Network weights. Gradients and optimiser moments have the same shapes."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    scorer: np.ndarray
    scorer_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> AttentionNetwork:
        """Initialise a network with a zeroed output layer, so every bag scores 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        return cls(
            init_weights(N_FEATURES, _ENCODING_SIZE),
            np.zeros(_ENCODING_SIZE),
            init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
            init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
            init_weights(_ATTENTION_SIZE),
            np.zeros(_ENCODING_SIZE),
            np.zeros(1),
        )

    def forward(self, bags: Bags) -> ForwardOutput:
        bag_starts = bags.bounds[:-1]
        bag_indices = offsets_to_row_indices(bags.bounds)
        inputs = bags.features / 255
        encodings = np.tanh(inputs @ self.encoder + self.encoder_bias)
        content = np.tanh(encodings @ self.content)
        gates = _sigmoid(encodings @ self.gate)
        attn_logits = (content * gates) @ self.attention
        attention = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, bag_starts)[bag_indices]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * encodings, bag_starts)
        scores = _sigmoid(pooled @ self.scorer + self.scorer_bias)
        return ForwardOutput(
            inputs, encodings, content, gates, attention, pooled, scores
        )

    def gradient(self, bags: Bags, labels: np.ndarray) -> AttentionNetwork:
        """Compute the gradient of the mean cross-entropy loss. ``d_x`` denotes dL/dx."""
        output = self.forward(bags)
        bag_indices = offsets_to_row_indices(bags.bounds)
        d_logits = (output.scores - labels) / len(labels)
        weighted_grads = output.attention * d_logits[bag_indices]
        d_attn_logits = weighted_grads * (
            (output.encodings - output.pooled[bag_indices]) @ self.scorer
        )
        d_gated = np.outer(d_attn_logits, self.attention) * output.gates
        d_content = d_gated * (1 - output.content**2)
        d_gate = d_gated * output.content * (1 - output.gates)
        d_encodings = np.outer(weighted_grads, self.scorer)
        d_encodings += d_content @ self.content.T + d_gate @ self.gate.T
        d_encoder = d_encodings * (1 - output.encodings**2)
        return AttentionNetwork(
            output.inputs.T @ d_encoder,
            d_encoder.sum(axis=0),
            output.encodings.T @ d_content,
            output.encodings.T @ d_gate,
            d_attn_logits @ (output.content * output.gates),
            d_logits @ output.pooled,
            d_logits.sum(keepdims=True),
        )


def train(bags: Bags, labels: np.ndarray, n_steps: int, seed: int) -> AttentionNetwork:
    """Train with Adam on random mini-batches, with an L2 penalty and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    network = AttentionNetwork.untrained(rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1) if len(labels) else ():
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        grads = network.gradient(bags.take(batch_indices), labels[batch_indices])
        lr = (
            _LEARNING_RATE
            * (1 - step / n_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            grad += _WEIGHT_DECAY * weights
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weights -= lr * m / (np.sqrt(v) + 1e-8)
    return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
