"""A small byte-level convolutional text classifier, implemented in NumPy.

Texts are split into chunks that overlap by the filter width minus one, so every byte window is
covered. Each chunk passes through an embedding, a convolution, max pooling and a hidden layer. The
hidden activations are averaged over all chunks to predict the text's probability.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

STRIDE = 192
FILTER_WIDTH = 5
CHUNK_BYTES = STRIDE + FILTER_WIDTH - 1

_EMBEDDING_SIZE = 8
_FILTERS = 32
_HIDDEN_UNITS = 16
# This byte never occurs in UTF-8.
_PADDING = 0xFF
# Chunks per convolution block, sized so that their activations fit in the CPU cache.
_BLOCK_SIZE = 32
_BATCH_TEXTS, _BATCH_CHUNKS_PER_TEXT = 48, 4
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.02


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split a text into overlapping chunks, one per row, aligning the last with the text's end."""
    byte_values = np.frombuffer(text.ljust(CHUNK_BYTES, bytes([_PADDING])), np.uint8)
    last_start = len(byte_values) - CHUNK_BYTES
    starts = np.minimum(np.arange(0, last_start + STRIDE, STRIDE), last_start)
    return sliding_window_view(byte_values, CHUNK_BYTES)[starts]


class ByteNetwork(NamedTuple):
    """The weights of the network, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize random weights with a zero output layer, so every prediction is 0.5."""
        fan_in = FILTER_WIDTH * _EMBEDDING_SIZE
        hidden = rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN_UNITS))
        weights = (
            rng.normal(0, 0.5, (256, _EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, (fan_in, _FILTERS)),
            # Pooled values are all positive, so centre the weights to avoid dead ReLU units.
            hidden - hidden.mean(axis=0),
            np.full(_HIDDEN_UNITS, 0.1),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Predict the probability of label 1 for each chunked text."""
        chunks, text_indices, chunk_weights = _stack_chunks(texts)
        blocks = (
            chunks[start : start + _BLOCK_SIZE]
            for start in range(0, len(chunks), _BLOCK_SIZE)
        )
        pooled = np.concatenate(
            [self._convolve(block)[1].max(axis=0) for block in blocks]
        )
        return self._combine(pooled, text_indices, chunk_weights)[1]

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> "ByteNetwork":
        """Compute mean cross-entropy gradients, which flow only through each filter's maximum."""
        chunks, text_indices, chunk_weights = _stack_chunks(texts)
        windows, activations = self._convolve(chunks)
        max_indices = activations.argmax(axis=0)
        pooled = activations.max(axis=0)
        hidden_activations, probabilities = self._combine(
            pooled, text_indices, chunk_weights
        )

        grad_logits = (probabilities - labels) / len(texts)
        grad_chunks = (grad_logits[text_indices] * chunk_weights).astype(pooled.dtype)
        grad_hidden = np.outer(grad_chunks, self.output) * (hidden_activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        chunk_indices = np.arange(len(chunks))[:, None]
        argmax_bytes = sliding_window_view(chunks, FILTER_WIDTH, axis=1)[
            chunk_indices, max_indices
        ].ravel()
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        return ByteNetwork(
            np.column_stack(
                [np.bincount(argmax_bytes, column, 256) for column in grad_embedded.T]
            ),
            np.einsum("cfw,cf->wf", windows[max_indices, chunk_indices], grad_pooled),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_chunks @ hidden_activations,
            grad_logits.sum(keepdims=True),
        )

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and filter activations, indexed by position and chunk."""
        byte_windows = sliding_window_view(chunks.T, FILTER_WIDTH, axis=0)
        windows = self.embedding.take(byte_windows, axis=0).reshape(
            -1, len(self.filters)
        )
        shape = (STRIDE, len(chunks), -1)
        return windows.reshape(shape), (windows @ self.filters).reshape(shape)

    def _combine(
        self, pooled: np.ndarray, text_indices: np.ndarray, chunk_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations of each chunk and the probability of each text."""
        hidden_activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        logits = np.bincount(
            text_indices, (hidden_activations * self.output).sum(axis=1) * chunk_weights
        )
        return hidden_activations, 0.5 + 0.5 * np.tanh((logits + self.output_bias) / 2)


def fit(
    texts: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train all layers with AdamW, sampling random chunks from a mini-batch of texts per step."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step in range(1, steps + 1) if texts else ():
        batch_indices = rng.integers(len(texts), size=_BATCH_TEXTS)
        batch = [
            rng.permutation(texts[index])[:_BATCH_CHUNKS_PER_TEXT]
            for index in batch_indices
        ]
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        gradients = network.gradients(batch, labels[batch_indices])
        for weights, gradient, exp_avg, exp_avg_sq in zip(
            network, gradients, first_moments, second_moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            denom = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8
            weights -= learning_rate * (
                exp_avg / (1 - 0.9**step) / denom + _WEIGHT_DECAY * weights
            )
    return network


def _stack_chunks(
    texts: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all chunks, each chunk's text index, and its weight in that text's mean."""
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    text_indices = np.repeat(np.arange(len(texts)), counts)
    return np.concatenate(texts), text_indices, 1 / counts[text_indices]
