"""Pack token ids into training sequences with best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split, and nothing is truncated. Segments are assigned,
longest first, to the sequence with the smallest remaining capacity that fits them. A segment tree
indexed by remaining capacity finds that sequence in logarithmic time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from demandcast.llm.corpus import text_or_empty
from demandcast.llm.text_batches import (
    lengths_to_offsets,
    iter_text_chunks,
    segment_positions,
)
from demandcast.llm.tokenizer import Tokenizer, Vocabulary
from demandcast.session import broadcast_if_small, materialize
from demandcast.sources.files import HadoopPath

POSITION_TYPE = "<u2"
LAYOUT_FILE = "_layout.json"
# Bytes of text packed at a time: enough segments to fill sequences tightly while bounding memory.
POOL_BYTES = 5 * 2**20
SHARD_BYTES = 16 * 2**20


class CapacityTree:
    """Segment tree of open sequences by remaining capacity. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def offer(self, sequence_id: int, remaining: int) -> None:
        self._sequences[remaining].append(sequence_id)
        self._set(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the (sequence id, remaining capacity) that best fits `length`, or return None if none fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        remaining = node - self._leaves
        sequence_id = self._sequences[remaining].pop()
        if not self._sequences[remaining]:
            self._set(remaining, 0)
        return sequence_id, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._most[node] != value:
            self._most[node] = value
            value = max(value, self._most[node ^ 1])
            node = node // 2


def best_fit(lengths: list[int], capacity: int) -> np.ndarray:
    """Return each segment's 0-based sequence id from best-fit bin packing in the given order."""
    tree = CapacityTree(capacity)
    n_sequences = 0
    assignments = []
    for length in lengths:
        sequence_id, remaining = tree.take_tightest(length) or (n_sequences, capacity)
        n_sequences = max(n_sequences, sequence_id + 1)
        tree.offer(sequence_id, remaining - length)
        assignments.append(sequence_id)
    return np.array(assignments)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per packed sequence, keyed by `shard` and `sequence`, with its segments in order.

    - `input_ids`: `sequence_length` ids of the vocabulary's `id_type`, padded with its `end_id`.
    - `position_ids`: one `POSITION_TYPE` value per token, restarting at 0 in each segment; 0 for padding.
    - `cu_seqlens`: 0 followed by each segment's end offset, as variable-length attention expects.
    - `doc_ids`, `doc_offsets`: each segment's source document and its token offset in that document.

    Every input row, including duplicates, is packed once and terminated with `end_id`; a null or empty
    text yields only that token. Rows are hash-partitioned into shards of about `shard_bytes` of text,
    which spreads sources and copies evenly and makes the result independent of input order.
    """
    if not 1 <= sequence_length <= 2**16:
        raise ValueError("a sequence holds between 1 and 65,536 ids")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(Vocabulary(broadcast_ranks.value))
        next_sequence_id = 0
        for rows, pool in iter_text_chunks(batches, POOL_BYTES):
            columns = _pack_pool(
                rows["doc_id"],
                *tokenizer.encode(pool),
                sequence_length,
                tokenizer.end_id,
            )
            n_sequences = len(columns["input_ids"])
            shard = np.full(n_sequences, TaskContext.get().partitionId())
            yield pa.record_batch(
                {
                    "shard": shard,
                    "sequence": next_sequence_id + np.arange(n_sequences),
                    **columns,
                }
            )
            next_sequence_id += n_sequences
            pa.default_memory_pool().release_unused()

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = (
        "shard bigint, sequence bigint, input_ids binary, position_ids binary, cu_seqlens array<int>, "
        f"doc_ids array<{id_type}>, doc_offsets array<bigint>"
    )
    return _assign_shards(texts, shard_bytes).mapInArrow(pack_shard, schema)


def write_packed(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    sequence_length: int = 2048,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write packed sequences as Parquet to a new directory, add a layout metadata file, and read them back."""
    pack_documents(docs, vocabulary, sequence_length, shard_bytes).write.parquet(path)
    layout = {"sequence_length": sequence_length, "end_id": vocabulary.end_id}
    dtypes = {"input_ids": vocabulary.id_type, "position_ids": POSITION_TYPE}
    (HadoopPath(docs.sparkSession, path) / LAYOUT_FILE).create_json(layout | dtypes)
    return docs.sparkSession.read.parquet(path)


def as_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: str, sequence_length: int
) -> np.ndarray:
    """Decode an `input_ids` or `position_ids` column into a matrix for a data loader."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(
        -1, sequence_length
    )


def _assign_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Hash-partition the rows, using round-robin for rows whose duplicates would overflow a shard."""
    row_hash = xxhash64("doc_id", "text")
    size = col("size")
    is_skewed = (col("rows") > 1) & (size > shard_bytes)
    by_hash = texts.groupBy(row_hash.alias("draw"))
    sizes = materialize(
        by_hash.agg(
            F.count("*").alias("rows"), F.sum(octet_length("text") + 1).alias("size")
        )
    )
    bytes_by_skew = dict(sizes.groupBy(is_skewed).agg(F.sum(size)).collect())
    hash_shards, skew_shards = (
        bytes_by_skew.get(flag, 0) // shard_bytes + 1 for flag in (False, True)
    )
    if True not in bytes_by_skew:
        return texts.repartition(hash_shards, row_hash).sortWithinPartitions(row_hash)
    hot_keys = broadcast_if_small(sizes.filter(is_skewed))
    regular, skewed = (
        texts.join(hot_keys, row_hash == col("draw"), how)
        for how in ("left_anti", "left_semi")
    )
    return (
        regular.repartition(hash_shards, row_hash)
        .union(skewed.repartition(skew_shards))
        .sortWithinPartitions(row_hash)
    )


def _pack_pool(
    doc_ids: pa.Array,
    tokens: np.ndarray,
    bounds: np.ndarray,
    capacity: int,
    pad_id: int,
) -> dict[str, pa.Array]:
    doc_lengths = np.diff(bounds)
    n_segments = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_segments)
    offset = capacity * segment_positions(n_segments)
    length = np.minimum(doc_lengths[doc_idx] - offset, capacity)
    longest_first = np.argsort(-length, kind="stable")
    assignments = best_fit(length[longest_first].tolist(), capacity)
    order = longest_first[np.argsort(assignments, kind="stable")]
    doc_idx = doc_idx[order]
    offset = offset[order]
    length = length[order]
    sequence_ids = np.sort(assignments)

    segment_bounds = lengths_to_offsets(np.bincount(sequence_ids))
    cu_lengths = lengths_to_offsets(length)
    start = cu_lengths[:-1] - cu_lengths[segment_bounds[sequence_ids]]
    input_ids = np.full((len(segment_bounds) - 1, capacity), pad_id, tokens.dtype)
    position_ids = np.zeros(input_ids.shape, POSITION_TYPE)
    position_range = np.arange(capacity)
    for row, dst, src, count in np.column_stack(
        [sequence_ids, start, bounds[doc_idx] + offset, length]
    ).tolist():
        input_ids[row, dst : dst + count] = tokens[src : src + count]
        position_ids[row, dst : dst + count] = position_range[:count]
    cu_seqlens = np.insert(start + length, segment_bounds[:-1], 0).astype(np.int32)
    return {
        "input_ids": pa.array([row.tobytes() for row in input_ids]),
        "position_ids": pa.array([row.tobytes() for row in position_ids]),
        "cu_seqlens": pa.ListArray.from_arrays(
            segment_bounds + np.arange(len(segment_bounds)), cu_seqlens
        ),
        "doc_ids": pa.ListArray.from_arrays(segment_bounds, doc_ids.take(doc_idx)),
        "doc_offsets": pa.ListArray.from_arrays(segment_bounds, offset),
    }
