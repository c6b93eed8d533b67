"""A small byte-level convolutional network and its training loop, implemented in NumPy.

Bytes are embedded, convolved with filters of several widths and max-pooled over each window. A
softmax layer maps the pooled features to class probabilities (Kim, "Convolutional Neural Networks
for Sentence Classification", 2014).
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from duebook.llm.workers import flatten, positions_in_runs

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)
EMBEDDING_SIZE = 8
# Small enough for a batch's feature maps to fit in the CPU cache.
BATCH_WINDOWS = 32

_PADDING = 256
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int16)
_IS_LETTER = np.zeros(_PADDING + 1, bool)
_IS_LETTER[[*string.ascii_lowercase.encode(), *range(0x80, 0x100)]] = True


def iter_windows(
    texts: pa.Array, at_once: int = 4096
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split UTF-8 texts into windows and yield (text indices, symbols) in batches of ``at_once``.

    Windows overlap just enough for every filter to be applied at every position. The last window
    of a text is padded, and an empty text produces no windows.
    """
    content, offsets = flatten(texts)
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_ids = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = offsets[text_ids] + positions_in_runs(window_counts) * WINDOW_BYTES
    span = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
    windows = sliding_window_view(np.pad(_LOWER_CASE[content], (0, span)), span)
    for i in range(0, len(text_ids), at_once):
        batch_text_ids = text_ids[i : i + at_once]
        batch_starts = starts[i : i + at_once]
        in_bounds = (
            np.arange(span) < (offsets[batch_text_ids + 1] - batch_starts)[:, None]
        )
        yield batch_text_ids, np.where(in_bounds, windows[batch_starts], _PADDING)


class ByteNetwork(NamedTuple):
    """Network weights. Narrow filters are zero-padded so one matrix product applies all filters."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def classify(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities per text, averaged over windows weighted by letter count."""
        totals = np.zeros((len(texts), len(self.output_bias)))
        for text_ids, symbols in iter_windows(texts):
            batches = np.split(
                symbols, range(BATCH_WINDOWS, len(symbols), BATCH_WINDOWS)
            )
            pooled = np.concatenate(
                [self._convolve(batch)[2].max(axis=0) for batch in batches]
            )
            letter_counts = _IS_LETTER[symbols].sum(axis=1, keepdims=True)
            np.add.at(
                totals, text_ids, self._softmax(self._activate(pooled)) * letter_counts
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Return the gradient of a batch's mean cross-entropy loss with respect to each weight."""
        ngrams, inputs, feature_maps = self._convolve(symbols)
        window_ids = np.arange(len(symbols))
        max_indices = feature_maps.argmax(axis=0), window_ids[:, None]
        hidden = self._activate(feature_maps.max(axis=0))
        d_logits = self._softmax(hidden)
        d_logits[window_ids, labels] -= 1
        d_logits /= len(symbols)

        d_pooled = (d_logits @ self.output.T) * (hidden > 0)
        d_inputs = d_pooled[:, :, None] * self.filters.T
        d_embedding = np.zeros_like(self.embedding)
        np.add.at(
            d_embedding,
            ngrams[max_indices].ravel(),
            d_inputs.reshape(-1, EMBEDDING_SIZE),
        )
        d_filters = np.einsum(
            "wfi,wf->if", inputs[max_indices], d_pooled
        ) * _filter_mask(len(self.filter_bias))
        return ByteNetwork(
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def _convolve(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-grams, embeddings and feature maps, each shaped (position, window, ...)."""
        ngrams = sliding_window_view(symbols.T, _MAX_FILTER_WIDTH, axis=0)
        inputs = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        shape = (WINDOW_BYTES, len(symbols), -1)
        return ngrams, inputs.reshape(shape), (inputs @ self.filters).reshape(shape)

    def _activate(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.filter_bias, 0)

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    filters_per_width: int,
    steps: int,
    seed: int = 0,
) -> ByteNetwork:
    """Train the network with Adam on windows from non-empty texts.

    Classes are sampled in proportion to the square root of their size, so minority classes are
    learned without giving a single mislabelled text as much weight as a whole language.
    """
    rng = np.random.default_rng(seed)
    text_ids, symbols = map(np.concatenate, zip(*iter_windows(texts)))
    window_labels = labels[text_ids]
    sample_weights = np.bincount(window_labels)[window_labels] ** -0.5
    batches = rng.choice(
        len(symbols),
        (steps, 2 * BATCH_WINDOWS),
        p=sample_weights / sample_weights.sum(),
    )

    network = _init_network(
        filters_per_width * len(FILTER_WIDTHS), labels.max() + 1, rng
    )
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step, batch in enumerate(batches, start=1):
        learning_rate = (
            0.02 * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        gradients = network.gradients(symbols[batch], window_labels[batch])
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weights -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return network


def _init_network(
    num_filters: int, num_classes: int, rng: np.random.Generator
) -> ByteNetwork:
    weights = (
        rng.normal(0, 0.5, (_PADDING + 1, EMBEDDING_SIZE)),
        rng.normal(0, 0.2, (_MAX_FILTER_WIDTH * EMBEDDING_SIZE, num_filters))
        * _filter_mask(num_filters),
        np.zeros(num_filters),
        rng.normal(0, 0.1, (num_filters, num_classes)),
        np.zeros(num_classes),
    )
    return ByteNetwork(*(array.astype(np.float32) for array in weights))


def _filter_mask(num_filters: int) -> np.ndarray:
    """Return a mask of the inputs that fall within each filter's width."""
    widths = np.repeat(FILTER_WIDTHS, num_filters // len(FILTER_WIDTHS))
    return (
        np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    )
