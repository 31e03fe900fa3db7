"""A small byte-level convolutional text classifier implemented in NumPy.

Bytes are embedded and convolved with learned filters. The activations are max-pooled over chunks
that cover the text with 50% overlap. Each chunk passes through a hidden layer, and the results are
mean-pooled to produce one probability. A chunk consists of two adjacent cells (blocks of
``CELL_BYTES`` bytes), so each position is convolved only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm.arrays import lengths_to_offsets, concat_ranges
from tillbook.llm.fitting import Adam, sigmoid

EMBEDDING, WIDTH, FILTERS, HIDDEN = 8, 4, 32, 32
CELL_BYTES = 64
# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
_CELLS_PER_CHUNK = 64
_BATCH_SIZE = 16
_LEARNING_RATE = 0.02


class _ForwardCache(NamedTuple):
    """Intermediate values from the forward pass that are needed for backpropagation."""

    windows: np.ndarray
    winners: np.ndarray
    first_cells: np.ndarray
    chunk_counts: np.ndarray
    cells: np.ndarray
    chunks: np.ndarray
    hidden: np.ndarray
    summary: np.ndarray
    probabilities: np.ndarray


class ByteNetwork:
    """Byte-level CNN for binary classification. An untrained network scores every text 0.5."""

    def __init__(self, seed: int = 0) -> None:
        self._random = np.random.default_rng(seed)
        fan_in = WIDTH * EMBEDDING
        weights = {
            "embedding": self._random.normal(size=(256, EMBEDDING)),
            "filters": self._random.normal(size=(FILTERS, fan_in)) / np.sqrt(fan_in),
            "filter_bias": np.full(FILTERS, -2.0),
            "hidden": self._random.normal(size=(FILTERS, HIDDEN)) / np.sqrt(FILTERS),
            "hidden_bias": np.zeros(HIDDEN),
            "output": np.zeros(HIDDEN),
            "output_bias": np.zeros(1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        return self._forward(texts).probabilities

    def fit(self, texts: Sequence[bytes], labels: np.ndarray, num_steps: int) -> None:
        """Train on ``num_steps`` random mini-batches, decaying the learning rate linearly to 0."""
        optimizer = Adam(self.weights)
        for step in range(num_steps if len(texts) else 0):
            batch_idx = self._random.choice(
                len(texts), min(_BATCH_SIZE, len(texts)), replace=False
            )
            gradients = self.gradients([texts[i] for i in batch_idx], labels[batch_idx])
            optimizer.step(gradients, _LEARNING_RATE * (1 - step / num_steps))

    def _forward(self, texts: Sequence[bytes]) -> _ForwardCache:
        weights = self.weights
        cell_counts = np.array(
            [max(2, -(-(len(text) + WIDTH - 1) // CELL_BYTES)) for text in texts]
        )
        windows = _extract_byte_windows(texts, cell_counts)
        pool_indices = np.empty((len(windows), FILTERS), np.uint8)
        cells = np.empty((len(windows), FILTERS), weights["filters"].dtype)
        for start in range(0, len(windows), _CELLS_PER_CHUNK):
            cell_slice = slice(start, start + _CELLS_PER_CHUNK)
            inputs = (
                weights["embedding"]
                .take(windows[cell_slice], axis=0)
                .reshape(-1, WIDTH * EMBEDDING)
            )
            activations = (weights["filters"] @ inputs.T).reshape(-1, CELL_BYTES)
            max_idx = activations.argmax(axis=1)
            pool_indices[cell_slice] = max_idx.reshape(FILTERS, -1).T
            cells[cell_slice] = (
                activations[np.arange(len(max_idx)), max_idx].reshape(FILTERS, -1).T
            )
        first_cells = concat_ranges(
            lengths_to_offsets(cell_counts)[:-1], cell_counts - 1
        )
        chunks = (
            np.maximum(cells[first_cells], cells[first_cells + 1])
            + weights["filter_bias"]
        )
        hidden = np.maximum(chunks @ weights["hidden"] + weights["hidden_bias"], 0)
        sums = np.add.reduceat(
            hidden, lengths_to_offsets(cell_counts - 1)[:-1], dtype=np.float64
        )
        pooled = sums / (cell_counts - 1)[:, None]
        scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return _ForwardCache(
            windows,
            pool_indices,
            first_cells,
            cell_counts - 1,
            cells,
            chunks,
            hidden,
            pooled,
            scores,
        )

    def gradients(
        self, texts: Sequence[bytes], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each weight array."""
        weights = self.weights
        cache = self._forward(texts)
        grad_logits = (cache.probabilities - labels) / len(texts)
        grad_chunk_logits = np.repeat(
            grad_logits / cache.chunk_counts, cache.chunk_counts
        ).astype(cache.cells.dtype)
        grad_hidden = np.outer(grad_chunk_logits, weights["output"]) * (
            cache.hidden > 0
        )
        grad_chunks = grad_hidden @ weights["hidden"].T
        first_is_max = (
            cache.cells[cache.first_cells] >= cache.cells[cache.first_cells + 1]
        )
        grad_cells = np.zeros_like(cache.cells)
        grad_cells[cache.first_cells] = grad_chunks * first_is_max
        grad_cells[cache.first_cells + 1] += grad_chunks * ~first_is_max
        max_windows = cache.windows[np.arange(len(cache.cells))[:, None], cache.winners]
        tap_indices = (
            np.arange(FILTERS * WIDTH).reshape(FILTERS, WIDTH) * 256 + max_windows
        )
        grad_taps = np.bincount(
            tap_indices.ravel(), grad_cells.repeat(WIDTH), FILTERS * WIDTH * 256
        )
        grad_taps = grad_taps.reshape(FILTERS * WIDTH, 256)
        return {
            "embedding": grad_taps.T @ weights["filters"].reshape(-1, EMBEDDING),
            "filters": (grad_taps @ weights["embedding"]).reshape(FILTERS, -1),
            "filter_bias": grad_chunks.sum(axis=0),
            "hidden": cache.chunks.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": cache.summary.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def _extract_byte_windows(
    texts: Sequence[bytes], cell_counts: np.ndarray
) -> np.ndarray:
    """Return the convolution window at each position in each cell, padded so none spans texts."""
    padding = _PADDING * (WIDTH - 1)
    sizes = cell_counts * CELL_BYTES
    padded = (
        (padding + text).ljust(size, _PADDING) for text, size in zip(texts, sizes)
    )
    buffer = np.frombuffer(b"".join([*padded, padding]), np.uint8)
    return sliding_window_view(buffer, WIDTH).reshape(-1, CELL_BYTES, WIDTH)
