"""Count words or byte n-grams across a corpus and sum their values per document.

Counts are exact, with no pruning. Each task pre-aggregates its texts before the shuffle. To map
values back to documents, a bounded number of the most frequent keys is broadcast and looked up
locally. All other keys go through a join, which therefore has no hot keys.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    shiftright,
)

from demandcast.llm.corpus import extend_schema
from demandcast.llm.text_batches import TextBatch, iter_text_chunks, segment_sums
from demandcast.session import materialize

# Returns a flat array of all texts' keys (int64, below 2 ** 62) and each text's offsets into it.
KeyExtractor = Callable[[TextBatch], tuple[np.ndarray, np.ndarray]]

MAX_BROADCAST_KEYS = 2**20
_MAX_KEYS_IN_TASK = 1_500_000


def count_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count each `key` in the `text` column over all rows (`n_all`) and over `training` rows (`n_train`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts: list[tuple[np.ndarray, np.ndarray]] = []
        for rows, chunk in iter_text_chunks(batches):
            keys, offsets = extract_keys(chunk)
            is_training = np.repeat(
                rows["training"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            partial_counts.append(
                np.unique(keys << 1 | is_training, return_counts=True)
            )
            if (
                sum(len(tagged_keys) for tagged_keys, _ in partial_counts)
                > _MAX_KEYS_IN_TASK
            ):
                partial_counts = [_merge_counts(partial_counts)]
                if len(partial_counts[0][0]) > _MAX_KEYS_IN_TASK // 2:
                    yield pa.record_batch(list(partial_counts.pop()), ["tagged", "n"])
        if partial_counts:
            yield pa.record_batch(list(_merge_counts(partial_counts)), ["tagged", "n"])

    counts = texts.select("text", "training").mapInArrow(
        count_partition, "tagged bigint, n bigint"
    )
    by_key = counts.groupBy(shiftright("tagged", 1).alias("key"))
    return by_key.agg(
        F.sum("n").alias("n_all"),
        F.sum(col("n") * (col("tagged") % 2)).alias("n_train"),
    )


def sum_over_keys(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    key_values: DataFrame,
    max_broadcast: int,
) -> DataFrame:
    """Return each row's `document`, `n_keys`, and each value column of `key_values` summed over the row's keys.

    `key_values` has `key`, `n_all` and value columns of type double. It is read three times, so materialize it.
    """
    value_cols = [name for name in key_values.columns if name not in ("key", "n_all")]
    tier = floor(4 * log2("n_all"))
    capacity = max_broadcast
    min_broadcast_tier = float("inf")
    for tier_id, keys_in_tier in sorted(
        key_values.groupBy(tier).count().collect(), reverse=True
    ):
        if (capacity := capacity - keys_in_tier) >= 0:
            min_broadcast_tier = tier_id
    frequent = (
        key_values.where(tier >= min_broadcast_tier)
        .select("key", *value_cols)
        .toArrow()
    )
    # Missing keys get index -1, so append a zero as their default value.
    lookup = frequent["key"].to_numpy(), {
        name: np.append(frequent[name].to_numpy(), 0.0) for name in value_cols
    }
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(lookup)

    def sum_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = pd.Index(broadcast_lookup.value[0])
        columns = broadcast_lookup.value[1]
        for rows, chunk in iter_text_chunks(batches):
            keys, offsets = extract_keys(chunk)
            positions = index.get_indexer(keys)
            missing = np.flatnonzero(positions < 0)
            rare_keys = pa.ListArray.from_arrays(
                np.searchsorted(missing, offsets), keys[missing]
            )
            sums = {
                name: segment_sums(column.take(positions), offsets)
                for name, column in columns.items()
            }
            yield pa.record_batch(
                {
                    "document": rows["document"],
                    "n_keys": np.diff(offsets),
                    "rare": rare_keys,
                    **sums,
                }
            )

    fields = ", ".join(
        [
            "n_keys bigint",
            "rare array<bigint>",
            *(f"{name} double" for name in value_cols),
        ]
    )
    partial_sums = texts.select("document", "text").mapInArrow(
        sum_frequent_keys, extend_schema(texts.select("document"), fields)
    )
    partial_sums = materialize(
        partial_sums.withColumn("row", monotonically_increasing_id())
    )
    rare_values = partial_sums.select("row", explode("rare").alias("key")).join(
        key_values.where(tier < min_broadcast_tier), "key"
    )
    rare_sums = rare_values.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in value_cols)
    )
    totals = (
        (col(name) + coalesce(f"rare_{name}", lit(0.0))).alias(name)
        for name in value_cols
    )
    return partial_sums.join(rare_sums, "row", "left").select(
        "document", "n_keys", *totals
    )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)
