"""Removal of boilerplate: lines that many documents share. Built-in functions only."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
)

from demandcast.llm.corpus import select_keyed_texts
from demandcast.llm.expressions import WHITESPACE, let, lower_ascii
from demandcast.session import materialize


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Every row's `doc_id`, `n_lines`, `n_dropped` and the `text` that is left.

    Lines end at \\n and compare without their outer blanks and the case of A-Z. A line of at least
    `min_length` code points that `min_documents` documents hold goes from all of them; the other
    lines stay as they are, in order. Repeats of a line in a document, and repeats of a whole row,
    count once. A null or empty text is one empty line, and a text that loses every line is empty.

    Lines are counted as 128-bit hashes. Counts are summed before the shuffle, and the join back
    is one that adaptive execution splits, so a line in every document overloads no task.
    """
    texts = select_keyed_texts(docs)
    lines = split("text", "\n")
    key = btrim(col("line"), lit(WHITESPACE))
    hashed = materialize(
        texts.select("document", posexplode(lines).alias("position", "line"))
        .filter(length(key) >= min_length)
        .select("document", "position", unhex(md5(lower_ascii(key))).alias("line_hash"))
    )
    spread = (
        hashed.select("line_hash", "document").distinct().groupBy("line_hash").count()
    )
    common = materialize(
        spread.filter(col("count") >= min_documents).select("line_hash")
    )
    dropped = hashed.join(common, "line_hash", "left_semi").groupBy("document")
    marked = texts.join(
        dropped.agg(collect_set("position").alias("dropped")), "document", "left"
    ).select(
        "document.doc_id",
        lines.alias("lines"),
        coalesce("dropped", array()).alias("dropped"),
    )
    positions = array_except(sequence(lit(0), size("lines") - 1), col("dropped"))
    kept = let(
        col("lines"),
        lambda bound: transform(positions, lambda position: bound[position]),
    )
    return marked.select(
        "doc_id",
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
        array_join(kept, "\n").alias("text"),
    )
