"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy.

K-max pooling keeps each filter's top activations in rank order (Kalchbrenner et al., 2014), so the
network can learn whether one discriminative word is enough or several are required.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from demandcast.llm.optimizer import Adam, sigmoid
from demandcast.llm.text_batches import ALPHANUMERIC, TextBatch, lengths_to_offsets

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
MAXIMA_PER_FILTER = 3
DIMENSIONS = 8
# A word vector is a sum of hashed embedding rows: two for the word, so that a single collision does
# not conflate two words, and one each for a short and a long stem, to generalise to unseen forms.
STEM_BYTES = (4, 6)
VIEWS = 2 + len(STEM_BYTES)
BUCKETS = 2**18

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDING_ROW = VIEWS * BUCKETS
_WIDTH_OF_FILTER = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
# All filters are zero-padded to the maximum width.
_FILTER_MASK = (
    np.repeat(np.arange(_MAX_FILTER_WIDTH), DIMENSIONS) < _WIDTH_OF_FILTER[:, None]
)
# Log-likelihood ratio above which an embedding row's association with the label is significant.
_SIGNIFICANCE_THRESHOLD = 7.5
_WORDS_PER_STEP = 2**16


def embedding_rows(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return every word's embedding row indices, with each text left-padded, and the per-text bounds."""
    lowered = texts.lower_ascii()
    starts, ends, bounds = lowered.words(ALPHANUMERIC)
    word_hashes = lowered.hashes(starts, ends)
    stem_hashes = (
        lowered.hashes(starts, np.minimum(ends, starts + size)) for size in STEM_BYTES
    )
    rows = (
        np.column_stack([word_hashes, word_hashes >> 32, *stem_hashes]) & (BUCKETS - 1)
    ).astype(np.int32)
    rows += np.arange(VIEWS, dtype=np.int32) * BUCKETS
    padded = np.insert(
        rows, np.repeat(bounds[:-1], _MAX_FILTER_WIDTH - 1), _PADDING_ROW, axis=0
    )
    return padded, bounds + (_MAX_FILTER_WIDTH - 1) * np.arange(len(bounds))


@dataclass(frozen=True)
class TextCNN:
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Predict each text's probability of label 1 from the top activations of every filter."""
        hidden, _ = self._pooled(self._windows(rows), bounds)
        return self._decided(hidden.astype(float))

    def gradients(
        self, rows: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Backpropagate mean log loss. Return `dense_parameters` gradients, pooled words' rows and their gradients."""
        windows = self._windows(rows)
        hidden, top_indices = self._pooled(windows, bounds)
        grad_logits = (self._decided(hidden) - labels) / len(labels)
        grad_pooled = grad_logits[:, None, None] * self.output * (hidden > 0)
        grad_filters = (
            np.einsum("tmf,tmfw->fw", grad_pooled, windows[top_indices]) * _FILTER_MASK
        )
        grad_dense = [
            grad_filters,
            grad_pooled.sum(axis=(0, 1)),
            np.tensordot(grad_logits, hidden, 1),
            grad_logits.sum(),
        ]
        word_rows = _append_padding(rows)[
            (top_indices[..., None] + np.arange(_MAX_FILTER_WIDTH)).ravel()
        ]
        grad_words = (grad_pooled[..., None] * self.filters).reshape(-1, DIMENSIONS)
        update_mask = (word_rows[:, 0] != _PADDING_ROW) & grad_words.any(axis=1)
        return grad_dense, word_rows[update_mask], grad_words[update_mask]

    def dense_parameters(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def _pooled(
        self, windows: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return top-k ReLU activations (0 if a text has too few) and window indices, shaped (text, rank, filter)."""
        conv_out = self.filters @ windows.T
        filter_idx = np.arange(len(self.filters))
        top_values, top_indices = [], []
        for _ in range(MAXIMA_PER_FILTER):
            max_idx = np.array(
                [
                    start + conv_out[:, start:end].argmax(axis=1)
                    for start, end in pairwise(bounds)
                ]
            )
            top_values.append(conv_out[filter_idx, max_idx])
            top_indices.append(max_idx)
            conv_out[filter_idx, max_idx] = -np.inf
        return np.maximum(np.stack(top_values, axis=1) + self.filter_bias, 0), np.stack(
            top_indices, axis=1
        )

    def _decided(self, hidden: np.ndarray) -> np.ndarray:
        return sigmoid(np.tensordot(hidden, self.output) + self.output_bias)

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        vectors = sum(
            self.embeddings.take(view, axis=0) for view in _append_padding(rows).T
        )
        return np.hstack(
            [vectors[shift : shift + len(rows)] for shift in range(_MAX_FILTER_WIDTH)]
        )


def train_cnn(
    texts: list[np.ndarray], labels: np.ndarray, steps: int, batch_size: int, seed: int
) -> TextCNN:
    """Train on texts encoded by `embedding_rows`, using Adam for the dense layers and SGD for embeddings.

    Long texts reduce the batch size and step count, which bounds training cost without truncating any text.
    """
    rng = np.random.default_rng(seed)
    network = _init_network(texts, labels, rng)
    optimizer = Adam(network.dense_parameters(), rate=0.01)
    lengths = np.array([*map(len, texts)])
    while texts and steps > 0:
        batch = rng.integers(len(texts), size=batch_size)
        batch = batch[lengths_to_offsets(lengths[batch])[:-1] < _WORDS_PER_STEP]
        rows = np.concatenate([texts[index] for index in batch])
        steps -= 1 + len(rows) // _WORDS_PER_STEP
        grad_dense, word_rows, grad_words = network.gradients(
            rows, lengths_to_offsets(lengths[batch]), labels[batch]
        )
        optimizer.descend(grad_dense)
        np.subtract.at(
            network.embeddings,
            word_rows,
            0.1 * grad_words[:, None, :].astype(np.float32),
        )
    return network


def _append_padding(rows: np.ndarray) -> np.ndarray:
    """Append padding rows after the last text."""
    return np.pad(
        rows, ((0, _MAX_FILTER_WIDTH - 1), (0, 0)), constant_values=_PADDING_ROW
    )


def _init_network(
    texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> TextCNN:
    """Initialise embeddings from how far each row's positive rate exceeds the base rate, where significant.

    Max pooling propagates gradients only to the words it selects. With random initialisation it would
    rarely select the few discriminative words in a long text, and would overfit to spurious ones instead.
    """
    doc_counts = np.zeros((2, _PADDING_ROW + 1), np.float32)
    for rows, label in zip(texts, labels):
        doc_counts[label, rows.ravel()] += 1
    base_rate = (labels.sum() + 0.1) / (len(labels) + 1)
    pos_rate = (doc_counts[1] + 1e-3 * base_rate) / (doc_counts.sum(axis=0) + 1e-3)
    log_lift = np.log(pos_rate / base_rate)
    log_ratio = doc_counts[1] * log_lift + doc_counts[0] * np.log(
        (1 - pos_rate).clip(min=1e-9) / (1 - base_rate)
    )
    excess_rate = np.where(
        log_ratio > _SIGNIFICANCE_THRESHOLD, (pos_rate - base_rate).clip(min=0), 0
    )[:_PADDING_ROW]
    embeddings = np.zeros((_PADDING_ROW + 1, DIMENSIONS), np.float32)
    embeddings[np.arange(_PADDING_ROW), np.arange(_PADDING_ROW) // BUCKETS] = (
        excess_rate
    )

    is_seeded_dim = np.tile(np.arange(DIMENSIONS) < VIEWS, _MAX_FILTER_WIDTH)
    filters = (
        rng.normal(0, 0.1, _FILTER_MASK.shape)
        + is_seeded_dim / _WIDTH_OF_FILTER[:, None]
    ) * _FILTER_MASK
    output = np.full((MAXIMA_PER_FILTER, len(filters)), 0.1 / MAXIMA_PER_FILTER)
    dense_params = (
        filters,
        -rng.uniform(0, 1, len(filters)),
        output,
        [np.log(base_rate / (1 - base_rate))],
    )
    return TextCNN(
        embeddings, *(np.array(values, np.float32) for values in dense_params)
    )
