"""Multiple instance learning classifier with gated attention pooling (Ilse, Tomczak and Welling, 2018).

    embedding = tanh(instance @ encoder + encoder_bias)
    attention = softmax over the bag of (tanh(embedding @ content) * sigmoid(embedding @ gate)) @ relevance
    score     = sigmoid(sum(attention * embedding) @ head + head_bias)

Only bags are labeled. The attention layer learns which instances explain each label.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tractile.kernels import ragged

CODE_SIZE, ATTENTION_SIZE = 32, 16
N_STEPS = 1500
BAGS_PER_STEP = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


class Activations(NamedTuple):
    codes: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Gated attention network. ``offsets`` splits the rows of ``instances`` into bags, which must be non-empty."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, n_features: int, rng: np.random.Generator) -> "GatedAttention":
        """Initialize the hidden layers randomly and the head to zero, so that every bag scores 0.5."""
        hidden_shapes = {
            "encoder": (n_features, CODE_SIZE),
            "content": (CODE_SIZE, ATTENTION_SIZE),
            "gate": (CODE_SIZE, ATTENTION_SIZE),
            "relevance": (ATTENTION_SIZE,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in hidden_shapes.items()
        }
        return cls(
            weights
            | {
                "encoder_bias": np.zeros(CODE_SIZE),
                "head": np.zeros(CODE_SIZE),
                "head_bias": np.zeros(1),
            }
        )

    def forward(self, instances: np.ndarray, offsets: np.ndarray) -> Activations:
        weights = self.weights
        bag_ids = ragged.owners(offsets)
        starts = offsets[:-1]
        embeddings = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(embeddings @ weights["content"])
        gate = _sigmoid(embeddings @ weights["gate"])
        attention_logits = (content * gate) @ weights["relevance"]
        attention = np.exp(
            attention_logits - np.maximum.reduceat(attention_logits, starts)[bag_ids]
        )
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * embeddings, starts)
        return Activations(
            embeddings,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ weights["head"] + weights["head_bias"]),
        )

    def gradients(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss with respect to all weights."""
        weights = self.weights
        bag_ids = ragged.owners(offsets)
        embeddings, content, gate, attention, pooled, scores = self.forward(
            instances, offsets
        )
        d_logits = (scores - labels) / len(labels)
        d_attention_logits = (
            d_logits[bag_ids]
            * attention
            * ((embeddings - pooled[bag_ids]) @ weights["head"])
        )
        d_product = np.outer(d_attention_logits, weights["relevance"])
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_embeddings = np.outer(d_logits[bag_ids] * attention, weights["head"])
        d_embeddings = (
            d_embeddings + d_content @ weights["content"].T + d_gate @ weights["gate"].T
        ) * (1 - embeddings**2)
        return {
            "encoder": instances.T @ d_embeddings,
            "encoder_bias": d_embeddings.sum(axis=0),
            "content": embeddings.T @ d_content,
            "gate": embeddings.T @ d_gate,
            "relevance": d_attention_logits @ (content * gate),
            "head": d_logits @ pooled,
            "head_bias": d_logits.sum(keepdims=True),
        }


def fit(
    instances: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    seed: int = 0,
) -> GatedAttention:
    """Train with Adam and linear learning rate decay, sampling bags in proportion to ``counts``."""
    rng = np.random.default_rng(seed)
    network = GatedAttention.untrained(instances.shape[1], rng)
    if not len(labels):
        return network
    bag_sizes = np.diff(offsets)
    first_moment, second_moment = (
        {name: np.zeros_like(value) for name, value in network.weights.items()}
        for _ in range(2)
    )
    for step, batch in enumerate(
        rng.choice(len(labels), (N_STEPS, BAGS_PER_STEP), p=counts / counts.sum()), 1
    ):
        rows = ragged.expand_ranges(offsets[batch], bag_sizes[batch])[1]
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / N_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in network.gradients(
            instances[rows], ragged.counts_to_offsets(bag_sizes[batch]), labels[batch]
        ).items():
            gradient += WEIGHT_DECAY * network.weights[name]
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.001 * (gradient**2 - second_moment[name])
            network.weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return network
