"""Detect benchmark contamination in training documents by winnowing, using only built-in functions.

The minimum word n-gram hash in each sliding window is kept as a fingerprint (Schleimer,
Wilkerson and Aiken, 2003). Two texts that share a passage select the same n-gram from it, so joining
on fingerprints has no false negatives. Each match is then extended to the full passage and verified
word by word, so hash collisions cause no false positives.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from demandcast.llm.corpus import select_keyed_texts, exclude_documents
from demandcast.llm.expressions import (
    count_matches,
    let,
    lower_ascii,
    extract_matches,
    map_sliding_windows,
)
from demandcast.session import broadcast_if_small, materialize

# Runs of digits, letters and non-ASCII characters.
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class Winnowing:
    """Fingerprints n-grams of `gram` words. Texts sharing `guarantee` consecutive words share a fingerprint."""

    gram: int
    guarantee: int

    def fingerprints(self, words: Column) -> Column:
        """Return the selected n-grams as (position, fingerprint), breaking ties by leftmost position."""
        width = self.guarantee - self.gram + 1

        def select_fingerprints(hashes: Column) -> Column:
            # Encode the position in the low bits so it can be recovered from the window minimum.
            ranks = transform(
                hashes,
                lambda gram_hash, i: gram_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(i),
            )
            min_ranks = (
                array_distinct(map_sliding_windows(ranks, width, least))
                if width > 1
                else ranks
            )
            positions = transform(
                min_ranks, lambda rank: rank.bitwiseAND(_POSITION_MASK).cast("int")
            )
            return transform(
                positions,
                lambda i: struct(i.alias("position"), hashes[i].alias("fingerprint")),
            )

        return let(map_sliding_windows(words, self.gram, xxhash64), select_fingerprints)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return the matched word count `n_hit`, `item_ids` and word `spans` per contaminated `document`.

    A passage is any `window` consecutive words of a benchmark item (`item_id`, `text`), or all of
    a shorter item. Punctuation and ASCII case are ignored. Spans are maximal runs of matched
    words, as zero-based (start, end) with an exclusive end. Items without words match nothing, rows
    with the same id form one item, and items with a null id match but are omitted from `item_ids`.
    """
    if not 1 <= gram <= window:
        raise ValueError("a gram needs between 1 and `window` words")
    texts = select_keyed_texts(docs)
    passages = materialize(_extract_passages(benchmark, window))
    candidates = materialize(_find_candidates(texts, passages, window, gram))
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("document")), "document", "left_semi"
    )
    candidate_passages = (
        candidate_texts.join(candidates, "document")
        .select("document", "places", _words().alias("words"))
        .select("document", "words", inline("places"))
        .select(
            "document",
            "start",
            "length",
            F.slice("words", col("start") + 1, col("length")).alias("passage"),
        )
    )
    verified_matches = candidate_passages.join(passages, ["passage", "length"]).groupBy(
        "document"
    )
    overlaps = verified_matches.agg(
        collect_set(struct("start", "length")).alias("places"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    positions = transform(
        "places",
        lambda span: sequence(span["start"], span["start"] + span["length"] - 1),
    )
    hits = overlaps.withColumn("hit", sort_array(array_distinct(flatten(positions))))
    return hits.select(
        "document",
        size("hit").cast("long").alias("n_hit"),
        "item_ids",
        let(col("hit"), _contiguous_spans).alias("spans"),
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and `find_overlaps` results, defaulting to 0 and empty arrays."""
    word_counts = select_keyed_texts(docs).select(
        "document", count_matches(col("text"), _WORD).alias("n_words")
    )
    return word_counts.join(
        find_overlaps(docs, benchmark, **kwargs), "document", "left"
    ).select(
        "document.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("item_ids", "spans")),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop rows that contain a benchmark passage, preserving all columns."""
    return exclude_documents(docs, find_overlaps(docs, benchmark, **kwargs))


def _words() -> Column:
    return extract_matches(lower_ascii(col("text")), _WORD)


def _extract_passages(benchmark: DataFrame, window: int) -> DataFrame:
    def build_passages(words: Column) -> Column:
        return when(size(words).between(1, window), array(words)).otherwise(
            map_sliding_windows(words, window, array)
        )

    passages = benchmark.select(
        "item_id", explode(let(_words(), build_passages)).alias("passage")
    )
    return passages.distinct().withColumn("length", size("passage"))


def _find_candidates(
    texts: DataFrame, passages: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return candidate (start, length) spans as `places` for each document with a fingerprint match.

    The guarantee is lowered to the shortest passage, and passages shorter than `gram` are hashed whole.
    """
    lengths = sorted(
        row.length for row in passages.select("length").distinct().collect()
    )
    schemes = [
        Winnowing(
            gram, min((length for length in lengths if length >= gram), default=window)
        )
    ]
    schemes += [Winnowing(length, length) for length in lengths if length < gram]

    def select_anchors(scheme: Winnowing) -> DataFrame:
        first_fingerprint = scheme.fingerprints(col("passage"))[0]
        scheme_passages = passages.filter(least("length", lit(gram)) == scheme.gram)
        return scheme_passages.select(
            "length", inline(array(first_fingerprint))
        ).withColumnRenamed("position", "offset")

    index = materialize(
        reduce(DataFrame.union, map(select_anchors, schemes)).distinct()
    )
    fingerprints = let(
        _words(),
        lambda words: concat(*(scheme.fingerprints(words) for scheme in schemes)),
    )
    hits = texts.select("document", inline(fingerprints)).join(
        broadcast_if_small(index), "fingerprint"
    )
    starts = hits.withColumn("start", col("position") - col("offset")).filter(
        col("start") >= 0
    )
    return starts.groupBy("document").agg(
        collect_set(struct("start", "length")).alias("places")
    )


def _contiguous_spans(positions: Column) -> Column:
    """Merge sorted positions into contiguous (start, end) spans with an exclusive end."""
    starts = F.filter(
        positions, lambda position, i: ~get(positions, i - 1).eqNullSafe(position - 1)
    )
    ends = F.filter(
        positions, lambda position, i: ~get(positions, i + 1).eqNullSafe(position + 1)
    )
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
    )
