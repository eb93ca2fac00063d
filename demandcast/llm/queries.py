"""Predefined queries over a directory with the Parquet tables `documents`, `labels` and `benchmark`.

Each query takes a SparkSession and that directory, and applies one operator to all documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    row_number,
    sha2,
    size,
    sort_array,
    transform,
)

from demandcast.llm import (
    decontamination,
    jaccard_join,
    language_model,
    line_crf,
    line_dedup,
    mixing,
    packing,
    quality_rules,
    secret_scan,
    toxicity,
)
from demandcast.llm.corpus import read_corpus
from demandcast.llm.tokenizer import Vocabulary
from demandcast.session import materialize, resolve_work_dir

# Weights assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign `SOURCE_WEIGHTS` round-robin to the sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def packed_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and write them as packed sequences of 2,048 tokens."""
    return packing.write_packed(
        read_corpus(spark, data_dir),
        Vocabulary.load(),
        resolve_work_dir(spark, output_dir),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a data mix the same size as the corpus."""
    docs = read_corpus(spark, data_dir)
    sampling_inputs = materialize(mixing.compute_sampling_inputs(docs, "doc_id"))
    assigned = mixing.fit_mix(sampling_inputs, source_weights(docs)).assign(
        sampling_inputs
    )
    sampled_words = col("copies") * col("size")
    return assigned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
        "rate",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality line by line, with a quarter of the labels held out."""
    docs = read_corpus(spark, data_dir)
    held_out = _fold_id(4) == 2
    crf = line_crf.fit_line_crf(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return line_crf.score_quality(docs, crf).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.7).cast("int").alias("predicted"),
        size(F.filter("line_scores", lambda score: score < 0.5))
        .cast("long")
        .alias("n_bad_lines"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document with quality rules whose accuracies are learned without labels."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = quality_rules.evaluate_quality(read_corpus(spark, data_dir))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "p_good")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    clusters = jaccard_join.shingle_join(
        read_corpus(spark, data_dir), width=3, similarity=0.9
    ).classes()
    return clusters.select("doc_id", "n_shingles", "component_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials and random-looking tokens in every document."""
    docs = read_corpus(spark, data_dir)
    model = secret_scan.fit_randomness(secret_scan.samples_from_corpus(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 10-gram."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.contamination_report(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity with a fifth of the labels held out, and flag documents using per-language thresholds."""
    held_out = _fold_id(5) == 0
    flagged = toxicity.flag_toxic(
        read_corpus(spark, data_dir),
        _read_labels(spark, data_dir, "toxic").filter(~held_out),
    )
    predicted = (
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return flagged.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with context-tree weighting and unigram models trained on six of seven folds."""
    docs = read_corpus(spark, data_dir)
    held_out = _fold_id(7) == 2
    ctw_scores = language_model.context_tree_scores(docs, ~held_out).dropDuplicates(
        ["document"]
    )
    joined_scores = language_model.unigram_scores(docs, ~held_out).join(
        ctw_scores, "document"
    )
    return joined_scores.withColumn("doc_id", col("document.doc_id")).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents and return a digest of each document's remaining text."""
    cleaned = line_dedup.drop_common_lines(read_corpus(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


QUERIES = (
    packed_sequences,
    source_mix,
    quality_scores,
    quality_verdicts,
    near_duplicates,
    secret_spans,
    benchmark_overlap,
    toxicity_scores,
    language_model_scores,
    common_line_removal,
)


def _fold_id(n_folds: int) -> Column:
    """Assign a fold from the CRC-32 of `doc_id` cast to string. A null id is treated as an empty string."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % n_folds


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )
