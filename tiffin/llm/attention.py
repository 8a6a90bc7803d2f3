"""Gated attention pooling for multiple instance learning (Ilse, Tomczak and Welling, ICML 2018).

An instance ``x`` is encoded as ``h = tanh(x W + b)``. Its attention weight is the softmax, within its bag, of
``w @ (tanh(h V) * sigmoid(h U))``. A logistic unit scores the attention-weighted sum of the bag's ``h``.
Bags are passed as a single instance matrix and an array of bag sizes. Bags must not be empty.
"""

from typing import NamedTuple

import numpy as np

from tiffin.llm.buffers import expand_counts

HIDDEN_DIM = 24
ATTENTION_DIM = 12
BATCH_SIZE = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4


class Weights(NamedTuple):
    """The network's parameters, or their gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass activations. The first four fields are per instance and the last two are per bag."""

    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialize weights so that attention is uniform and every bag scores 0.5."""

    def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

    content = init_layer(HIDDEN_DIM, ATTENTION_DIM)
    gate = init_layer(HIDDEN_DIM, ATTENTION_DIM)
    encoder = init_layer(num_features, HIDDEN_DIM)
    output_bias = np.zeros(1)
    return Weights(
        encoder,
        np.zeros(HIDDEN_DIM),
        content,
        gate,
        np.zeros(ATTENTION_DIM),
        np.zeros(HIDDEN_DIM),
        output_bias,
    )


def forward(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Run the forward pass and return the activations, including the bag scores."""
    bag_offsets = np.cumsum(bag_sizes) - bag_sizes
    hidden = np.tanh(instances @ weights.encoder + weights.encoder_bias)
    content = np.tanh(hidden @ weights.content)
    gate = _sigmoid(hidden @ weights.gate)
    attention_logits = (content * gate) @ weights.attention
    attention = np.exp(
        attention_logits
        - np.repeat(np.maximum.reduceat(attention_logits, bag_offsets), bag_sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, bag_offsets), bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * hidden, bag_offsets)
    scores = _sigmoid(pooled @ weights.output + weights.output_bias)
    return Activations(hidden, content, gate, attention, pooled, scores)


def compute_gradients(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss between bag scores and labels."""
    hidden, content, gate, attention, pooled, scores = forward(
        weights, instances, bag_sizes
    )
    grad_logits = (scores - labels) / len(labels)
    grad_instance = np.repeat(grad_logits, bag_sizes) * attention
    grad_attention_logits = grad_instance * (
        hidden @ weights.output - np.repeat(pooled @ weights.output, bag_sizes)
    )
    grad_gated = np.outer(grad_attention_logits, weights.attention)
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_hidden = (
        np.outer(grad_instance, weights.output)
        + grad_content @ weights.content.T
        + grad_gate @ weights.gate.T
    )
    grad_encoded = grad_hidden * (1 - hidden**2)
    return Weights(
        encoder=instances.T @ grad_encoded,
        encoder_bias=grad_encoded.sum(axis=0),
        content=hidden.T @ grad_content,
        gate=hidden.T @ grad_gate,
        attention=grad_attention_logits @ (content * gate),
        output=grad_logits @ pooled,
        output_bias=grad_logits.sum(keepdims=True),
    )


def train(
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> Weights:
    """Train on bag-level labels using Adam with random mini-batches. Return the initial weights if there are no bags."""
    rng = np.random.default_rng(seed)
    weights = init_weights(instances.shape[1], rng)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    bag_offsets = np.cumsum(bag_sizes) - bag_sizes
    for step in range(1, steps + 1 if len(labels) else 0):
        batch = rng.choice(len(labels), min(BATCH_SIZE, len(labels)), replace=False)
        bag_indices, positions = expand_counts(bag_sizes[batch])
        grads = compute_gradients(
            weights,
            instances[bag_offsets[batch][bag_indices] + positions],
            bag_sizes[batch],
            labels[batch],
        )
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            grad = grad + WEIGHT_DECAY * weight
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weight -= (
                learning_rate
                * (first_moment / (1 - 0.9**step))
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * values))
