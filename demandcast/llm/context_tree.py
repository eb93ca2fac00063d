"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over bytes, learned from counts.

Each byte is modelled as eight binary decisions. Each decision, conditioned on the earlier bits of the
byte, has a tree whose nodes are the contexts of 0 to `depth` preceding bytes. A node averages its
Krichevsky-Trofimov (KT) estimate with the product of its children, which mixes all depths at once. The
weighted probabilities depend only on counts, so training is a single aggregation of byte n-grams.

The tree is distributed. Subtrees below a two-byte context are weighted in separate tasks;
only the top two levels, at most 257 * 255 nodes, are collected to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from demandcast.llm.text_batches import TextBatch, sliding_uint64

SPLIT_DEPTH, MAX_DEPTH = 2, 6
# This byte never occurs in UTF-8, so it serves as both start padding and the end-of-text symbol.
BOUNDARY = 0xFF
_GRAMS_PER_GROUP = 10_000


def byte_grams(texts: TextBatch, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed n-gram for every byte and end-of-text marker, along with per-text offsets.

    The symbol is the most significant byte, followed by its context from newest to oldest.
    """
    padded = np.insert(texts.data, np.repeat(texts.bounds, depth), BOUNDARY)
    grams = sliding_uint64(padded)[:-depth] & np.uint64(256 ** (depth + 1) - 1)
    ends = texts.bounds[1:] + depth * np.arange(len(texts.bounds) - 1)
    padding_indices = (ends[:, None] + np.arange(1, depth)).ravel()
    return np.delete(grams, padding_indices).view(np.int64), texts.bounds + np.arange(
        len(texts.bounds)
    )


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one depth. A key is the context plus one byte: a leading 1 and the symbol's bit prefix."""

    keys: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @staticmethod
    def gather(
        keys: np.ndarray, counts: np.ndarray, log_children: np.ndarray | None
    ) -> tuple[TreeLevel, np.ndarray]:
        """Sum bit counts and child log probabilities by key; `log_children` is None for leaves.

        Returns the level and the node index of each input.
        """
        nodes, node_indices = np.unique(keys, return_inverse=True)
        zeros, ones = totals = np.array(
            [np.bincount(node_indices, bit_counts, len(nodes)) for bit_counts in counts]
        )
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if log_children is None:
            return TreeLevel(nodes, totals, log_kt, np.ones(len(nodes))), node_indices
        log_sum = np.logaddexp(
            log_kt, np.bincount(node_indices, log_children, len(nodes))
        )
        return (
            TreeLevel(nodes, totals, log_sum - math.log(2), np.exp(log_kt - log_sum)),
            node_indices,
        )

    def parents(self) -> tuple[TreeLevel, np.ndarray]:
        return TreeLevel.gather(_parent_keys(self.keys), self.counts, self.log_weighted)

    def mix(
        self,
        node_indices: np.ndarray,
        bits: np.ndarray,
        child_probability: np.ndarray | float,
    ) -> np.ndarray:
        """Return each bit's probability by mixing its node's KT estimate with the child's probability."""
        estimate = (self.counts[bits, node_indices] + 0.5) / (
            self.counts.sum(axis=0)[node_indices] + 1
        )
        return child_probability + self.own_share[node_indices] * (
            estimate - child_probability
        )


def code_lengths(grams: DataFrame, depth: int) -> DataFrame:
    """Return `key`, `n_all` and the code length in `bits` for materialized `byte_grams` counts.

    The code length is -log2 of the symbol's weighted probability given all training counts.
    """
    recent_context = shiftright("key", 8 * (depth - SPLIT_DEPTH)) % 256**SPLIT_DEPTH
    group = pmod(xxhash64(recent_context), lit(grams.count() // _GRAMS_PER_GROUP + 1))
    subtrees = grams.withColumn("group", group).groupBy("group")

    def summarize_subtrees(table: pa.Table) -> pa.Table:
        level, *_ = _compute_subtree_weights(table, depth)
        return pa.table(
            [_parent_keys(level.keys), *level.counts, level.log_weighted],
            ["node", "zeros", "ones", "log"],
        )

    summaries = subtrees.applyInArrow(
        summarize_subtrees, "node bigint, zeros double, ones double, log double"
    )
    sums = summaries.groupBy("node").sum("zeros", "ones", "log").toArrow()
    nodes, zeros, ones, log_children = (column.to_numpy() for column in sums.columns)
    depth_one_level, _ = TreeLevel.gather(nodes, np.array([zeros, ones]), log_children)
    top_levels = grams.sparkSession.sparkContext.broadcast(
        [vars(depth_one_level), vars(depth_one_level.parents()[0])]
    )

    def compute_code_lengths(table: pa.Table) -> pa.Table:
        level, node_indices, bits, probability = _compute_subtree_weights(table, depth)
        keys = level.keys
        for level in (TreeLevel(**fields) for fields in top_levels.value):
            keys = _parent_keys(keys)
            probability = level.mix(
                np.searchsorted(level.keys, keys)[node_indices], bits, probability
            )
        code_length = -np.log2(probability).reshape(-1, 8).sum(axis=1)
        return table.select(["key", "n_all"]).append_column(
            "bits", pa.array(code_length)
        )

    return subtrees.applyInArrow(
        compute_code_lengths, "key bigint, n_all bigint, bits double"
    )


def _compute_subtree_weights(
    grams: pa.Table, depth: int
) -> tuple[TreeLevel, np.ndarray, np.ndarray, np.ndarray]:
    """Return the `SPLIT_DEPTH` level and the node index, bit and probability of each n-gram's eight decisions."""
    key = grams["key"].to_numpy()[:, None]
    remaining_bits = np.arange(8, 0, -1)
    symbol = key >> 8 * depth
    context = key % 256**depth
    bits = (symbol >> (remaining_bits - 1) & 1).ravel()
    counts = np.repeat(grams["n_train"].to_numpy(), 8) * np.array([1 - bits, bits])
    level, node_indices = TreeLevel.gather(
        (context << 8 | (256 | symbol) >> remaining_bits).ravel(), counts, None
    )
    probability = level.mix(node_indices, bits, 0.0)
    for _ in range(depth - SPLIT_DEPTH):
        level, parent_indices = level.parents()
        node_indices = parent_indices[node_indices]
        probability = level.mix(node_indices, bits, probability)
    return level, node_indices, bits, probability


def _parent_keys(keys: np.ndarray) -> np.ndarray:
    """Drop the oldest context byte from each key."""
    return keys >> 16 << 8 | keys & 0xFF


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[inverse]
