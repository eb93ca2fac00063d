"""Exact Jaccard self-join on word shingles, using count-vector R-trees to cluster near-duplicates.

1. Documents with identical shingle sets are linked up front and reduced to one representative.
2. The representatives are blocked into cells by size and prefix filtering: similar sets have
   similar sizes and share one of their rarest shingles. All documents with such a signature go
   to the cell keyed by their minimum id.
3. An R-tree over each cell's count vectors prunes members that cannot match within that cell.
4. Only the remaining documents' sets are shuffled. They are used to verify the R-tree's candidate
   pairs, skipping pairs that are already known to be connected.
5. The resulting edges are grouped into connected components.

A cell too large for one task is split into tiles, so runtime is linear in cluster size as long as
the cluster is well connected. Only members left outside it are compared with their entire cell.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from demandcast.llm.components import connected_components
from demandcast.llm.corpus import (
    select_distinct_documents,
    select_keyed_texts,
    extend_schema,
    exclude_documents,
)
from demandcast.llm.count_rtree import (
    CountRTree,
    as_points,
    count_vector,
    meets_jaccard_threshold,
)
from demandcast.llm.shingles import (
    compute_frequency_levels,
    counter_index,
    shingle_sets,
)
from demandcast.llm.text_batches import lengths_to_offsets, iter_text_chunks
from demandcast.session import broadcast_if_small, materialize

# Cell partitions are limited by shingle count as well as by document count.
SHINGLES_PER_PARTITION = 2**20
# Anchors are replicated to every partition of a cell and total about an eighth of one partition.
_ANCHOR_RARITY = 8
# Most cells have only a few members, so several cells are batched into each Python UDF call.
_MEMBERS_PER_CALL = 32


@dataclass(frozen=True)
class ShingleJoin:
    """A similarity join after candidate generation. `copies` maps a `doc_id` to the `original` with the same set."""

    threshold: Fraction
    profiles: DataFrame
    copies: DataFrame
    members: DataFrame
    sets: DataFrame

    def classes(self) -> DataFrame:
        """Return each row's `document`, `doc_id`, `n_shingles` and `component_id` (the minimum id in its cluster).

        Rows with the same id always share a cluster. Rows with a null id get a null `component_id`.
        """
        initial_labels = materialize(self._label(_anchored_tiles(self.members)))
        outlier_labels = self._label(_outlier_tiles(self.members, initial_labels))
        edges = (
            initial_labels.union(outlier_labels)
            .select("doc_id", "label")
            .union(self.copies)
        )
        clusters = self.profiles.join(
            connected_components(edges).toDF("doc_id", "root"), "doc_id", "left"
        )
        return clusters.select(
            "document",
            "doc_id",
            "n_shingles",
            coalesce("root", "doc_id").alias("component_id"),
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives: `doc_id` (the smaller id), `other_id` and `similarity`.

        A near-duplicate cluster has quadratically many pairs, which `classes` avoids enumerating.
        """
        threshold = self.threshold
        n_partitions = col("parts")

        def verify_tile(tile: pa.Table) -> pa.Table:
            tokens, candidates = _find_candidate_pairs(tile, threshold)
            overlap = np.array(
                [_intersection_size(tokens[i], tokens[j]) for i, j in candidates], int
            )
            size_sums = np.array([*map(len, tokens)])[candidates].sum(axis=1)
            columns = [
                *(tile["doc_id"].take(side) for side in candidates.T),
                overlap / (size_sums - overlap),
            ]
            return pa.table(columns, ["one", "other", "similarity"]).filter(
                meets_jaccard_threshold(overlap, size_sums, threshold)
            )

        tiles = self.members.withColumn(
            "tile",
            explode(_tile_ids(_partition_id(n_partitions), n_partitions, n_partitions)),
        )
        schema = extend_schema(
            tiles.select("doc_id", "doc_id").toDF("one", "other"), "similarity double"
        )
        matches = (
            self._by_tile(tiles)
            .applyInArrow(verify_tile, schema)
            .filter(col("one") != col("other"))
        )
        ordered_ids = least("one", "other").alias("doc_id"), greatest(
            "one", "other"
        ).alias("other_id")
        return matches.select(*ordered_ids, "similarity").distinct()

    def _label(self, tiles: DataFrame) -> DataFrame:
        """Assign one `label` to each connected component within a tile, preferring an anchor's label.

        A label is always the id of a connected document, so pairs that already share one skip verification.
        """
        threshold = self.threshold

        def label_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("anchor", "descending"), ("label", "ascending")])
            tokens, candidates = _find_candidate_pairs(tile, threshold)
            labels = tile["label"].combine_chunks().dictionary_encode()
            cluster_ids = labels.indices.to_pylist()
            for i, j in candidates.tolist():
                size_sum = len(tokens[i]) + len(tokens[j])
                if cluster_ids[i] != cluster_ids[j] and meets_jaccard_threshold(
                    _intersection_size(tokens[i], tokens[j]), size_sum, threshold
                ):
                    root_id, merged_id = sorted((cluster_ids[i], cluster_ids[j]))
                    cluster_ids = [
                        root_id if cluster_id == merged_id else cluster_id
                        for cluster_id in cluster_ids
                    ]
            return tile.select(["cell", "doc_id"]).append_column(
                "label", labels.dictionary.take(cluster_ids)
            )

        return self._by_tile(tiles).applyInArrow(
            label_tile, tiles.select("cell", "doc_id", "label").schema
        )

    def _by_tile(self, tiles: DataFrame) -> GroupedData:
        return self.sets.join(broadcast_if_small(tiles), "doc_id").groupBy(
            "cell", "tile"
        )


def shingle_join(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    part_documents: int = 128,
    counter_bits: int = 20,
) -> ShingleJoin:
    """Self-join documents whose `width`-word shingle sets have a Jaccard similarity of at least `similarity`.

    Shingles are compared as 64-bit hashes. Null texts and texts without words never match.
    `part_documents` and `counter_bits` only affect performance; raise `counter_bits` for very large corpora.
    """
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need a word, and the similarity lies above 0 and at most at 1"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = select_keyed_texts(docs, "doc_id")
    profiles = materialize(
        _build_set_profiles(
            texts,
            width,
            threshold,
            compute_frequency_levels(texts, width, 2**counter_bits),
        )
    )
    eligible = profiles.filter((col("n_shingles") > 0) & col("doc_id").isNotNull())
    duplicates = _with_min_doc_id(eligible, "digest", "original").filter(
        col("doc_id") != col("original")
    )
    duplicates = materialize(duplicates.select("doc_id", "digest", "original"))
    representatives = eligible.join(
        broadcast_if_small(duplicates), ["doc_id", "digest"], "left_anti"
    )

    members = materialize(
        _prune_cell_members(
            materialize(_assign_cells(representatives, part_documents)), threshold
        )
    )
    candidate_ids = broadcast_if_small(members.select("doc_id").distinct())
    sets = materialize(
        _compute_shingle_sets(
            texts.join(candidate_ids, "doc_id", "left_semi"), width
        ).distinct()
    )
    return ShingleJoin(threshold, profiles, duplicates.drop("digest"), members, sets)


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep rows whose id is null or the minimum of its cluster, with all columns. Duplicate rows are kept once."""
    clusters = shingle_join(docs, **settings).classes()
    is_near_duplicate = (
        (col("doc_id") != col("component_id")).eqNullSafe(True).alias("is_surplus")
    )
    duplicates = materialize(
        clusters.groupBy("document", is_near_duplicate)
        .count()
        .filter("is_surplus OR count > 1")
    )
    unique_docs = exclude_documents(docs, duplicates)
    exact_duplicates = duplicates.filter("NOT is_surplus")
    return (
        unique_docs
        if exact_duplicates.isEmpty()
        else unique_docs.union(select_distinct_documents(docs, exact_duplicates))
    )


def _build_set_profiles(
    texts: DataFrame, width: int, threshold: Fraction, levels: np.ndarray
) -> DataFrame:
    """Summarize each row's shingle set as its size, digest, count vector, and `rare` and `common` signatures."""
    broadcast_levels = texts.sparkSession.sparkContext.broadcast(levels)

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_text_chunks(batches):
            sets = shingle_sets(chunk, width)
            rare, common = zip(
                *(
                    _prefix_signatures(tokens, broadcast_levels.value, threshold)
                    for tokens in sets
                )
            )
            columns = {
                "n_shingles": [len(tokens) for tokens in sets],
                "digest": [blake2b(tokens, digest_size=16).digest() for tokens in sets],
                "point": [_pack_counts(count_vector(tokens)) for tokens in sets],
                "rare": pa.array(rare),
                "common": pa.array(common),
            }
            yield pa.record_batch(
                {"document": rows["document"], "doc_id": rows["doc_id"], **columns}
            )

    fields = "n_shingles bigint, digest binary, point binary, rare array<bigint>, common array<bigint>"
    return texts.mapInArrow(
        profile_batches, extend_schema(texts.select("document", "doc_id"), fields)
    )


def _prefix_signatures(
    tokens: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's prefix-filter signatures, split into rare (frequency level 0) and common.

    A prefix holds the rarest shingles, one more than a matching set can be missing, each tagged with
    a size bucket. Buckets are powers of two, and a pair is compared in the bucket of its larger set.
    Matches from a higher bucket are larger than this set, so they can be missing fewer of its shingles.
    """
    size = len(tokens)
    token_levels = levels[counter_index(tokens, len(levels))]
    rarest_first = tokens[np.argsort(token_levels, kind="stable")].view(np.int64)
    n_rare = size - np.count_nonzero(token_levels)
    size_bucket, *larger_buckets = range(
        size.bit_length(), floor(size / threshold).bit_length() + 1
    )
    min_overlap_ratios = {size_bucket: threshold} | dict.fromkeys(
        larger_buckets, 2 * threshold / (1 + threshold)
    )
    prefixes = [
        rarest_first[: size - ceil(ratio * size) + 1] ^ bucket
        for bucket, ratio in min_overlap_ratios.items()
    ]
    return np.concatenate([prefix[:n_rare] for prefix in prefixes]), np.concatenate(
        [prefix[n_rare:] for prefix in prefixes]
    )


def _pack_counts(vector: np.ndarray) -> bytes:
    """Serialize counts in the smallest dtype that fits, prefixed with a one-byte item size."""
    downcast = vector.astype(np.min_scalar_type(vector.max()))
    return bytes([downcast.itemsize]) + downcast.tobytes()


def _unpack_counts(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"u{packed[0]}", offset=1)


def _assign_cells(profiles: DataFrame, part_documents: int) -> DataFrame:
    """Return one row per cell member, with its `point` and the `load` it adds to a cell partition."""
    rare, common = (
        profiles.select(explode(column).alias("signature"), "doc_id")
        for column in ("rare", "common")
    )
    # The frequency counters bound the documents per rare signature, so a window is safe and avoids a second shuffle.
    signature_window = Window.partitionBy("signature")
    assignments = rare.withColumns(
        {
            "cell": F.min("doc_id").over(signature_window),
            "holders": count("*").over(signature_window),
        }
    )
    assignments = (
        assignments.filter(col("holders") > 1)
        .drop("holders")
        .unionByName(_with_min_doc_id(common, "signature", "cell"))
    )
    members = assignments.select("cell", "doc_id").distinct()
    # Use integers so that a cell's total load does not depend on summation order.
    load = greatest("n_shingles", lit(ceil(SHINGLES_PER_PARTITION / part_documents)))
    return members.join(
        profiles.select("doc_id", "point", load.alias("load")), "doc_id"
    ).distinct()


def _with_min_doc_id(df: DataFrame, key_col: str, output_col: str) -> DataFrame:
    """Keep rows whose key occurs more than once, adding the key's minimum `doc_id` as `output_col`.

    AQE only splits a skewed join key if neither side ends in an aggregate, so the aggregate is materialized first.
    """
    key_stats = df.groupBy(key_col).agg(
        F.min("doc_id").alias(output_col), count("*").alias("holders")
    )
    return df.join(
        materialize(key_stats.filter(col("holders") > 1).select(key_col, output_col)),
        key_col,
    )


def _prune_cell_members(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Add each cell's partition count, `parts`. In single-partition cells, drop members with no R-tree candidate."""
    columns = ["cell", "doc_id", "load", "parts"]

    def prune_cells(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("cell")
        vectors = [_unpack_counts(point) for point in cells["point"].to_pylist()]
        has_candidate = np.zeros(len(vectors), bool)
        for start, end in pairwise(
            lengths_to_offsets(cells["cell"].value_counts().field("counts"))
        ):
            has_candidate[
                start
                + CountRTree(as_points(vectors[start:end])).possible_pairs(threshold)
            ] = True
        return cells.select(columns).filter(has_candidate)

    cell_sizes = members.groupBy("cell").agg(
        F.ceil(F.sum("load") / SHINGLES_PER_PARTITION).alias("parts")
    )
    large_cells = broadcast_if_small(materialize(cell_sizes.filter(col("parts") > 1)))
    large = members.join(large_cells, "cell").select(*columns)
    small = members.join(large_cells, "cell", "left_anti").withColumn(
        "parts", lit(1).cast("long")
    )
    batch_id = pmod(xxhash64("cell"), lit(members.count() // _MEMBERS_PER_CALL + 1))
    return (
        small.withColumn("batch", batch_id)
        .groupBy("batch")
        .applyInArrow(prune_cells, large.schema)
        .union(large)
    )


def _compute_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_text_chunks(batches):
            shingles = [tokens.tobytes() for tokens in shingle_sets(chunk, width)]
            yield pa.record_batch({"doc_id": rows["doc_id"], "shingles": shingles})

    return texts.select("doc_id", "text").mapInArrow(
        shingle_batches, extend_schema(texts.select("doc_id"), "shingles binary")
    )


def _partition_id(n_partitions: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_partitions)


def _anchored_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per cell partition, replicating a few anchors to all of them to connect clusters across tiles."""
    n_partitions = col("parts")
    is_anchor = (n_partitions > 1) & (_partition_id(_ANCHOR_RARITY * n_partitions) == 0)
    tiles = when(is_anchor, sequence(lit(0), n_partitions - 1)).otherwise(
        array(_partition_id(n_partitions))
    )
    label = col("doc_id").alias("label")
    return members.select(
        "cell", "doc_id", label, is_anchor.alias("anchor"), explode(tiles).alias("tile")
    )


def _outlier_tiles(members: DataFrame, initial_labels: DataFrame) -> DataFrame:
    """Build tiles that compare members outside a large cell's main cluster with each other and that whole cluster."""
    labels = initial_labels.groupBy("cell", "doc_id").agg(F.min("label").alias("label"))
    large = materialize(
        members.filter(col("parts") > 1).join(labels, ["cell", "doc_id"])
    )
    clusters = large.groupBy("cell", "label").agg(F.sum("load").alias("load"))
    main_cluster = F.max(struct("load", "label"))
    cells = clusters.groupBy("cell").agg(
        main_cluster["label"].alias("main"),
        F.ceil(main_cluster["load"] / SHINGLES_PER_PARTITION).alias("main_parts"),
        F.ceil((F.sum("load") - main_cluster["load"]) / SHINGLES_PER_PARTITION).alias(
            "stray_parts"
        ),
    )
    is_outlier = col("label") != col("main")
    n_outlier_parts = col("stray_parts")
    n_main_parts = col("main_parts")
    partition_id = when(is_outlier, _partition_id(n_outlier_parts)).otherwise(
        n_outlier_parts + _partition_id(n_main_parts)
    )
    tiles = _tile_ids(
        partition_id,
        when(is_outlier, n_outlier_parts + n_main_parts).otherwise(n_outlier_parts),
        n_outlier_parts + n_main_parts,
    )
    unresolved = large.join(
        broadcast_if_small(materialize(cells.filter(n_outlier_parts > 0))), "cell"
    )
    return unresolved.select(
        "cell",
        "doc_id",
        "label",
        (~is_outlier).alias("anchor"),
        explode(tiles).alias("tile"),
    )


def _tile_ids(partition_id: Column, n_compared: Column, n_partitions: Column) -> Column:
    """Return the tile ids that pair `partition_id` with each of the first `n_compared` partitions of its cell."""
    other_ids = sequence(lit(0), n_compared - 1)
    return transform(
        other_ids,
        lambda other_id: least(partition_id, other_id) * n_partitions
        + greatest(partition_id, other_id),
    )


def _find_candidate_pairs(
    tile: pa.Table, threshold: Fraction
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return a tile's shingle sets and the candidate index pairs that remain after R-tree pruning."""
    tokens = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    return tokens, CountRTree(as_points([*map(count_vector, tokens)])).possible_pairs(
        threshold
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))
