"""Toxicity scoring with a convolutional classifier and per-language decision thresholds."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    try_divide,
)

from demandcast.llm.corpus import labelled_sample, text_or_empty, extend_schema
from demandcast.llm.text_batches import iter_text_chunks, splitmix64_finalize
from demandcast.llm.text_cnn import TextCNN, embedding_rows, train_cnn
from demandcast.session import broadcast_if_small, materialize

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 12_000,
    max_bytes: int = 32 * 2**20,
    steps: int = 500,
    batch_size: int = 32,
    seed: int = 0,
) -> TextCNN:
    """Train the classifier on a labelled sample capped at `max_documents` and `max_bytes`.

    `labels` has `doc_id` and `label` (1 for toxic). Exact and near-duplicates are removed, or every word
    of a heavily duplicated toxic text would look toxic. Without labelled documents every score is 0.1.
    """
    deduped: dict[tuple[bytes, int], np.ndarray] = {}
    for batch, texts in iter_text_chunks(
        labelled_sample(docs, labels, max_documents, max_bytes).to_batches()
    ):
        indices, offsets = embedding_rows(texts)
        for doc_indices, label in zip(
            np.split(indices, offsets[1:-1]), batch["label"].to_pylist()
        ):
            deduped.setdefault((_bigram_minhash(doc_indices), label), doc_indices)
    return train_cnn(
        list(deduped.values()),
        np.array([label for _, label in deduped], int),
        steps,
        batch_size,
        seed,
    )


def score_toxicity(docs: DataFrame, model: TextCNN) -> DataFrame:
    """Return each row's `doc_id`, `lang` and a `score` from 0 to 1 that depends only on the text.

    Null texts and texts without words get the baseline score, where no convolution filter activates.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            scores = TextCNN(**broadcast_weights.value).probabilities(
                *embedding_rows(texts)
            )
            yield batch.drop_columns("text").append_column("score", pa.array(scores))

    schema = extend_schema(docs.select("doc_id", "lang"), "score double")
    return docs.select("doc_id", "lang", text_or_empty().alias("text")).mapInArrow(
        score_batches, schema
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, min_toxic: int = 5
) -> DataFrame:
    """Return the best-F1 `threshold` for each `lang` (including null) with at least `min_toxic` toxic labels.

    Candidates are spaced 0.01 apart, and ties go to the one nearest 0.5. F1 is computed from a histogram
    of all labelled scores. Use labels that were held out from training.
    """
    step, toxic_count = col("step"), col("toxic")
    labelled = scores.join(
        labels.filter(col("label").isin(0, 1)).select("doc_id", "label").distinct(),
        "doc_id",
    )
    histogram = labelled.groupBy(
        "lang", floor(col("score") * THRESHOLD_STEPS).alias("bin")
    ).agg(F.sum("label").alias("toxic"), count("*").alias("documents"))
    flagged = (col("bin") >= step).cast("int")
    candidates = histogram.withColumn(
        "step", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    )
    f1_scores = candidates.groupBy("lang", "step").agg(
        F.sum(toxic_count).alias("n_toxic"),
        try_divide(
            2 * F.sum(flagged * toxic_count),
            F.sum(flagged * col("documents") + toxic_count),
        ).alias("f1"),
    )
    ranking_key = struct("f1", -F.abs(step - DEFAULT_THRESHOLD * THRESHOLD_STEPS), step)
    eligible = f1_scores.filter(col("n_toxic") >= min_toxic)
    return eligible.groupBy("lang").agg(
        max_by(step / THRESHOLD_STEPS, ranking_key).alias("threshold")
    )


def flag_toxic(
    docs: DataFrame, labels: DataFrame, holdout_modulus: int = 8, **fit_kwargs
) -> DataFrame:
    """Return `score_toxicity` rows with the per-language `threshold` and `flagged` (score >= threshold).

    About one in `holdout_modulus` labels is held out from training to calibrate the thresholds.
    Languages with too few toxic labels in the holdout fall back to `DEFAULT_THRESHOLD`.
    """
    is_holdout = pmod(F.hash("doc_id"), lit(holdout_modulus)) == 0
    scores = materialize(
        score_toxicity(
            docs, fit_toxicity(docs, labels.filter(~is_holdout), **fit_kwargs)
        )
    )
    thresholds = materialize(
        calibrate_thresholds(scores, labels.filter(is_holdout)).withColumnRenamed(
            "lang", "of"
        )
    )
    joined = scores.join(
        broadcast_if_small(thresholds), col("lang").eqNullSafe(col("of")), "left"
    ).drop("of")
    return joined.fillna({"threshold": DEFAULT_THRESHOLD}).withColumn(
        "flagged", col("score") >= col("threshold")
    )


def _bigram_minhash(embedding_indices: np.ndarray) -> bytes:
    """Return a small MinHash signature of a text's word bigrams, which near-duplicates almost always share."""
    word_ids = embedding_indices[:, 0].astype(np.uint64)
    return np.sort(splitmix64_finalize(word_ids[:-1] << 32 | word_ids[1:]))[
        :3
    ].tobytes()
