"""Document quality scoring with a linear-chain conditional random field (CRF; Lafferty et al., 2001).

Each line is labelled good or bad. Emission scores use the features of the line and its two
neighbours, and transition weights model dependencies between adjacent labels. A document's score
is the length-weighted mean of its lines' forward-backward marginals.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demandcast.llm.corpus import labelled_sample, text_or_empty, extend_schema
from demandcast.llm.expressions import WHITESPACE
from demandcast.llm.optimizer import Adam, sigmoid
from demandcast.llm.text_batches import (
    TextBatch,
    lengths_to_offsets,
    iter_text_chunks,
    segment_sums,
)

# Character classes whose byte ratios are line features. Two extra classes cover other ASCII and non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    WHITESPACE,
    ".",
    ",;:'\"()-",
    "!?",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES) + (byte > 127),
    )
    for byte in range(256)
)
N_FEATURES = _N_CHAR_CLASSES + 5
_MAX_TRAINING_CHAIN = 64


@dataclass(frozen=True)
class LineCRF:
    """A linear-chain CRF over lines.

    `weights` maps `inputs` to a line's log-odds of being good; `transitions[a, b]` scores label b following a.
    """

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def inputs(self, features: np.ndarray, chain_offsets: np.ndarray) -> np.ndarray:
        """Build the design matrix: standardised features, their hinge terms, neighbour features and a bias term.

        At chain boundaries, the line's own features replace those of the missing neighbour.
        """
        scaled = ((features - self.mean) / self.scale).clip(-8, 8)
        lag = np.roll(scaled, 1, axis=0)
        lead = np.roll(scaled, -1, axis=0)
        lag[chain_offsets[:-1]], lead[chain_offsets[1:] - 1] = (
            scaled[chain_offsets[:-1]],
            scaled[chain_offsets[1:] - 1],
        )
        hinge_terms = (scaled - 1).clip(min=0), (scaled + 1).clip(max=0)
        # Scaling down neighbour features regularises them more strongly, so a line's own features dominate.
        return np.column_stack(
            [scaled, *hinge_terms, lag / 8, lead / 8, np.ones(len(scaled))]
        )

    def forward_backward(
        self, emissions: np.ndarray, chain_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's forward and backward log-odds, vectorised across chains.

        The forward term covers lines up to and including this one; the backward term covers those after it.
        """
        (stay_bad, to_good), (to_bad, stay_good) = self.transitions
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        first_idx = chain_offsets[:-1]
        last_idx = chain_offsets[1:] - 1
        for step in range(1, np.diff(chain_offsets).max()):
            is_active = last_idx - first_idx >= step
            first_idx = first_idx[is_active]
            last_idx = last_idx[is_active]
            prev_logits = forward[first_idx + step - 1]
            next_logits = emissions[last_idx - step + 1] + backward[last_idx - step + 1]
            forward[first_idx + step] += np.logaddexp(
                to_good, stay_good + prev_logits
            ) - np.logaddexp(stay_bad, to_bad + prev_logits)
            backward[last_idx - step] = np.logaddexp(
                to_bad, stay_good + next_logits
            ) - np.logaddexp(stay_bad, to_good + next_logits)
        return forward, backward

    def marginals(self, features: np.ndarray, chain_offsets: np.ndarray) -> np.ndarray:
        """Return each line's marginal probability of being good."""
        return sigmoid(
            sum(
                self.forward_backward(
                    self.inputs(features, chain_offsets) @ self.weights, chain_offsets
                )
            )
        )

    def gradients(
        self, inputs: np.ndarray, labels: np.ndarray, chain_offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Return negative log-likelihood gradients for weights and transitions: expected minus observed counts."""
        emissions = inputs @ self.weights
        forward, backward = self.forward_backward(emissions, chain_offsets)
        next_idx = np.delete(np.arange(len(labels)), chain_offsets[:-1])
        prev_logits = forward[next_idx - 1]
        next_logits = emissions[next_idx] + backward[next_idx]
        pair_scores = self.transitions.reshape(4, 1) + np.array(
            [
                np.zeros_like(prev_logits),
                next_logits,
                prev_logits,
                prev_logits + next_logits,
            ]
        )
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        observed = np.bincount(2 * labels[next_idx - 1] + labels[next_idx], minlength=4)
        expected = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)
        return [
            (sigmoid(forward + backward) - labels) @ inputs,
            (expected - observed).reshape(2, 2),
        ]


def fit_line_crf(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_bytes: int = 16 * 2**20,
    max_lines: int = 200_000,
    steps: int = 150,
    penalty: float = 1.0,
) -> LineCRF:
    """Fit a CRF on a sample of labelled text limited by `max_documents`, `max_bytes` and `max_lines`.

    `labels` has `doc_id` and `label` (1 for good). Lines inherit their document's label. Every third
    document is concatenated with the previous one, so the model also sees label transitions within
    a chain. With no labelled documents, the model scores every line 0.5.
    """
    sample = labelled_sample(docs, labels, max_documents, max_bytes)
    feature_batches, line_counts = [], []
    for _, texts in iter_text_chunks(sample.to_batches()):
        if sum(map(len, feature_batches)) < max_lines:
            features, _, chain_offsets = line_features(texts)
            feature_batches.append(features)
            line_counts.extend(np.diff(chain_offsets))
    initial_parameters = np.zeros(5 * N_FEATURES + 1), np.zeros((2, 2))
    if not line_counts:
        return LineCRF(np.zeros(N_FEATURES), np.ones(N_FEATURES), *initial_parameters)

    features = np.concatenate(feature_batches)[:max_lines]
    line_labels = np.repeat(
        sample["label"].to_numpy()[: len(line_counts)].astype(int), line_counts
    )[:max_lines]
    chain_starts = np.delete(lengths_to_offsets(line_counts), np.s_[2::3]).clip(
        max=len(features)
    )
    chain_offsets = np.unique(
        [*chain_starts, *range(0, len(features), _MAX_TRAINING_CHAIN), len(features)]
    )
    model = LineCRF(
        features.mean(axis=0), features.std(axis=0).clip(min=0.05), *initial_parameters
    )
    inputs = model.inputs(features, chain_offsets)
    parameters = [model.weights, model.transitions]
    optimizer = Adam(parameters, rate=0.1)
    for _ in range(steps):
        gradients = model.gradients(inputs, line_labels, chain_offsets)
        optimizer.descend(
            [
                gradient + penalty * param
                for gradient, param in zip(gradients, parameters)
            ]
        )
    return model


def score_quality(docs: DataFrame, model: LineCRF) -> DataFrame:
    """Return each row's `doc_id`, quality `score` between 0 and 1, and `line_scores` in line order.

    Text is split on \\n, and a null or empty text is one empty line. Scores depend only on the text.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_chunks(batches):
            features, lengths, chain_offsets = line_features(texts)
            marginals = model.marginals(features, chain_offsets)
            scores = (
                segment_sums(marginals * lengths, chain_offsets)
                / segment_sums(lengths, chain_offsets)
            ).clip(0, 1)
            line_scores = pa.ListArray.from_arrays(chain_offsets, marginals)
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "score": scores, "line_scores": line_scores}
            )

    schema = extend_schema(
        docs.select("doc_id"), "score double, line_scores array<double>"
    )
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        score_batches, schema
    )


def line_features(texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-line features, line lengths in bytes (at least 1), and each text's offsets into those arrays."""
    newlines = np.flatnonzero(texts.data == ord("\n"))
    line_offsets = np.sort(np.concatenate([texts.bounds, newlines + 1]))
    chain_offsets = np.searchsorted(newlines, texts.bounds) + np.arange(
        len(texts.bounds)
    )
    n_lines = len(line_offsets) - 1
    lengths = np.diff(line_offsets)
    bin_ids = np.repeat(
        np.arange(n_lines) * _N_CHAR_CLASSES, lengths
    ) + texts.translated(_BYTE_TO_CHAR_CLASS)
    class_counts = np.bincount(bin_ids, minlength=n_lines * _N_CHAR_CLASSES).reshape(
        n_lines, _N_CHAR_CLASSES
    )

    starts, ends, _ = texts.words()
    word_offsets = np.searchsorted(starts, line_offsets)
    word_line_ids = np.repeat(
        np.arange(n_lines, dtype=np.uint64), np.diff(word_offsets)
    )
    keys = word_line_ids << 32 | texts.hashes(starts, ends) >> 32

    def mean_by_line(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, word_offsets) / np.diff(word_offsets).clip(min=1)

    def repetition_ratio(values: np.ndarray) -> np.ndarray:
        return mean_by_line(np.diff(values, prepend=~values[:1]) == 0)

    lengths = lengths.clip(min=1)
    word_length_stats = np.log1p(mean_by_line(ends - starts)), mean_by_line(
        ends - starts <= 3
    )
    columns = (
        class_counts / lengths[:, None],
        np.log(lengths),
        *word_length_stats,
        repetition_ratio(keys),
        repetition_ratio(np.sort(keys)),
    )
    return np.column_stack(columns), lengths, chain_offsets
