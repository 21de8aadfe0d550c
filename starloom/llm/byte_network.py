"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks that cover it entirely. Each chunk goes through a byte
embedding, a 1D convolution and global max pooling. A hidden layer maps the pooled features to a
logit, and the sigmoid of the mean logit across chunks is the text's probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.adam import Weights, minimise, init_layer_weights
from starloom.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    segment_ids,
    segment_positions,
)

CHUNK_BYTES = 128
CHUNK_STRIDE = 112
FILTER_WIDTH = 5
EMBEDDING_SIZE = 8
FILTERS = 32
HIDDEN_UNITS = 16
# Padding symbol for texts shorter than one chunk.
PADDING = 256

_CHUNKS_PER_BLOCK = 24
_BATCH_TEXTS_PER_CLASS = 24
_BATCH_CHUNKS_PER_TEXT = 4
_LEARNING_RATE = 0.01


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks, one per row, and the number of chunks per text.

    Every text has at least one chunk, and its last chunk is aligned to the end of the text.
    """
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_counts = 1 + -(-last_start // CHUNK_STRIDE)
    text_indices = segment_ids(chunk_counts)
    starts = offsets[text_indices] + np.minimum(
        segment_positions(chunk_counts) * CHUNK_STRIDE, last_start[text_indices]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
        starts
    ].astype(np.int16)
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_indices, None]] = PADDING
    return chunks, chunk_counts


@dataclass(frozen=True)
class ByteNetwork:
    weights: Weights

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network that predicts a probability of 0.5 for every text."""
        return cls(
            {
                "embedding": rng.normal(0, 0.5, (PADDING + 1, EMBEDDING_SIZE)).astype(
                    np.float32
                ),
                "filters": init_layer_weights(
                    rng, FILTER_WIDTH * EMBEDDING_SIZE, FILTERS
                ),
                "hidden": init_layer_weights(rng, FILTERS, HIDDEN_UNITS),
                "hidden_bias": np.zeros(HIDDEN_UNITS, np.float32),
                "output": np.zeros(HIDDEN_UNITS, np.float32),
                "output_bias": np.zeros(1, np.float32),
            }
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks, chunk_counts = chunk_texts(texts)
        # Process chunks in small blocks so that the activations fit in the CPU cache.
        blocks = np.split(
            chunks, range(_CHUNKS_PER_BLOCK, len(chunks), _CHUNKS_PER_BLOCK)
        )
        pooled = np.concatenate(
            [
                self._responses(_convolution_windows(block)).max(axis=0)
                for block in blocks
            ]
        )
        return self._combine(self._hidden(pooled), chunk_counts)

    def fit(
        self,
        chunks_by_label: Sequence[Sequence[np.ndarray]],
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Train on class-balanced mini-batches sampled from the chunked texts for labels 0 and 1."""
        labels = np.repeat([0, 1], _BATCH_TEXTS_PER_CLASS)

        def compute_batch_gradients() -> Weights:
            texts = (
                chunks_by_label[label][rng.integers(len(chunks_by_label[label]))]
                for label in labels
            )
            sampled = [
                chunks[rng.permutation(len(chunks))[:_BATCH_CHUNKS_PER_TEXT]]
                for chunks in texts
            ]
            return self.gradients(
                np.concatenate(sampled), np.array(list(map(len, sampled))), labels
            )

        minimise(self.weights, compute_batch_gradients, steps, _LEARNING_RATE)

    def gradients(
        self, chunks: np.ndarray, chunk_counts: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute gradients of the mean cross-entropy. Only each filter's argmax window per chunk contributes."""
        weights = self.weights
        windows = _convolution_windows(chunks)
        activations = self._responses(windows)
        pooled = activations.max(axis=0)
        hidden = self._hidden(pooled)
        errors = (self._combine(hidden, chunk_counts) - labels) / (
            chunk_counts * len(labels)
        )
        grad_output = np.repeat(errors, chunk_counts).astype(pooled.dtype)
        grad_hidden = np.outer(grad_output, weights["output"]) * (hidden > 0)
        grad_pooled = grad_hidden @ weights["hidden"].T

        max_windows = windows[
            activations.argmax(axis=0), np.arange(len(chunks))[:, None]
        ]
        embedded = (
            weights["embedding"]
            .take(max_windows, axis=0)
            .reshape(len(chunks), FILTERS, -1)
        )
        grad_embedded = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
            -1, EMBEDDING_SIZE
        )
        symbols = max_windows.ravel().astype(np.intp)
        return {
            "embedding": np.stack(
                [np.bincount(symbols, grad, PADDING + 1) for grad in grad_embedded.T],
                axis=1,
            ),
            "filters": np.einsum("cfw,cf->wf", embedded, grad_pooled),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_output @ hidden,
            "output_bias": grad_output.sum(keepdims=True),
        }

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        embedded = (
            self.weights["embedding"]
            .take(windows, axis=0)
            .reshape(-1, FILTER_WIDTH * EMBEDDING_SIZE)
        )
        return (embedded @ self.weights["filters"]).reshape(len(windows), -1, FILTERS)

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(
            pooled @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )

    def _combine(self, hidden: np.ndarray, chunk_counts: np.ndarray) -> np.ndarray:
        logit_sums = np.add.reduceat(
            hidden @ self.weights["output"],
            sizes_to_offsets(chunk_counts)[:-1],
            dtype=np.float64,
        )
        return 0.5 + 0.5 * np.tanh(
            (logit_sums / chunk_counts + self.weights["output_bias"]) / 2
        )


def _convolution_windows(chunks: np.ndarray) -> np.ndarray:
    """Return sliding windows of bytes with shape (positions, chunks, FILTER_WIDTH)."""
    return sliding_window_view(chunks.T, FILTER_WIDTH, axis=0)
