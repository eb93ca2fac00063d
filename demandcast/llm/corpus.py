"""Corpus loading, document keys and bounded sampling for classifier training."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    min_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from demandcast.llm.expressions import uniform
from demandcast.session import broadcast_if_small, materialize, create_small_dataframe


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build a join key from the id and text hash. It is never null, so rows with a null id still match."""
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the `document` key, `text` and any `extra_cols`."""
    return docs.select(
        document_key().alias("document"), text_or_empty().alias("text"), *extra_cols
    )


def extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    """Return the schema of `df` with the fields in `fields_ddl` appended."""
    return StructType([*df.schema, *StructType.fromDDL(fields_ddl)])


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded_keys` on the `document` key, preserving all columns."""
    return _join_on_document_key(docs, excluded_keys, "left_anti").select("row.*")


def select_distinct_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Deterministically select one row of `docs` for each `document` in `selected_keys`."""
    grouped_docs = _join_on_document_key(docs, selected_keys, "left_semi").groupBy(
        "document"
    )
    return grouped_docs.agg(min_by("row", to_json("row")).alias("row")).select("row.*")


def hash_sample(df: DataFrame, size: int) -> DataFrame:
    """Deterministically sample at most `size` rows by hashing `doc_id`."""
    sample_key = uniform(xxhash64("doc_id"))
    # Pre-filter to keep the final sort small regardless of the partition count.
    return (
        df.filter(sample_key * df.count() < 2 * size + 100)
        .orderBy(sample_key)
        .limit(size)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Sample `text` and `label` within the document and byte limits, in deterministic order.

    `labels` has `doc_id` and `label`. Only labels 0 and 1 are used, and an id with both is labelled
    1. A text that exceeds the remaining `max_bytes` budget is skipped, never truncated.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample = docs.select("doc_id", "text").join(
        broadcast(hash_sample(valid_labels, max_documents)), "doc_id"
    )
    sample = materialize(
        sample.groupBy("doc_id", "label").agg(F.max(text_or_empty()).alias("text"))
    )
    sort_key = xxhash64("doc_id")
    selected_rows, remaining_bytes = [], max_bytes
    for _, doc_id, size in sorted(
        sample.select(sort_key, "doc_id", octet_length("text")).collect()
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
            selected_rows.append({"doc_id": doc_id})
    ids = broadcast(
        create_small_dataframe(
            docs.sparkSession, selected_rows, sample.select("doc_id").schema
        )
    )
    return (
        sample.join(ids, "doc_id")
        .select(sort_key.alias("order"), "text", "label")
        .toArrow()
        .sort_by("order")
    )


def _join_on_document_key(
    docs: DataFrame, document_keys: DataFrame, how: str
) -> DataFrame:
    """Join on the document key, broadcasting the keys when small enough to avoid shuffling the texts."""
    keys = broadcast_if_small(materialize(document_keys.select("document")))
    return docs.select(document_key().alias("document"), struct("*").alias("row")).join(
        keys, "document", how
    )
