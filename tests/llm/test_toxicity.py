"""Tests for toxicity classification. The insults are made-up nonsense words."""

import numpy as np
import pyarrow as pa
import pytest

from demandcast.llm.text_batches import TextBatch
from demandcast.llm.text_cnn import TextCNN, embedding_rows, train_cnn
from demandcast.llm.toxicity import calibrate_thresholds, flag_toxic
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_document_rows,
    generate_prose,
)

LABEL_SCHEMA = "doc_id bigint, label int"
INSULTS = ("Zorgle", "blatwick,", "SNURF!", "wuzzock")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_model = train_cnn([], np.zeros(0, int), 0, 1, 0)
    float64_params = (param.astype(float) for param in initial_model.dense_parameters())
    model = TextCNN(
        rng.normal(size=initial_model.embeddings.shape) / 4, *float64_params
    )
    indices, offsets = embedding_rows(
        TextBatch.of(pa.array(["one two three four", "", "two five"]))
    )
    labels = np.array([1, 0, 0])
    dense_grads, word_indices, word_grads = model.gradients(indices, offsets, labels)
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, word_indices, word_grads[:, None, :])

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - model.probabilities(indices, offsets))
        ).mean()

    for param, gradient in zip(
        [model.embeddings, *model.dense_parameters()], [embedding_grads, *dense_grads]
    ):
        direction = rng.normal(size=param.shape) * (gradient != 0)
        base_loss = compute_loss()
        param += 1e-7 * direction
        assert (
            0
            != (gradient * direction).sum()
            == pytest.approx((compute_loss() - base_loss) / 1e-7, rel=1e-3)
        )


def test_training_cost_is_bounded_for_very_long_texts(monkeypatch):
    batch_word_counts = []
    original_gradients = TextCNN.gradients

    def spy_gradients(model, indices, *args):
        batch_word_counts.append(len(indices))
        return original_gradients(model, indices, *args)

    monkeypatch.setattr(TextCNN, "gradients", spy_gradients)
    indices, _ = embedding_rows(TextBatch.of(pa.array(["word " * 300_000])))
    train_cnn([indices], np.array([1]), steps=10, batch_size=32, seed=0)
    assert batch_word_counts == [len(indices)] * 2


def test_flags_unseen_toxic_documents_regardless_of_insult_position(spark):
    texts = [
        f"{generate_prose(n, 60)} {INSULTS[n % 4] if n % 5 == 0 else ''} {generate_prose(-n - 9, 20)}"
        for n in range(600)
    ]
    rows = [
        *make_document_rows(texts),
        *EDGE_CASE_ROWS,
        (700, f"{generate_prose(-7, 20_000)} zorgle", "xx", None),
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(450)] + [(1, None)], LABEL_SCHEMA
    )
    scored_rows = flag_toxic(create_documents_df(spark, rows), labels_df).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.flagged} == {
        *range(0, 600, 5),
        700,
    }


def test_single_insult_is_not_flagged_when_labelled_non_toxic(spark):
    def make_text(n):
        insult_count = {0: 4, 1: 1}.get(n % 5, 0)
        return " ".join(
            f"{generate_prose((n, i), 20)} {INSULTS[(n + i) % 4] * (i < insult_count)}"
            for i in range(4)
        )

    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(450)], LABEL_SCHEMA
    )
    flagged_rows = (
        flag_toxic(
            create_documents_df(spark, make_document_rows(map(make_text, range(600)))),
            labels_df,
        )
        .filter("flagged")
        .collect()
    )
    assert {row.doc_id for row in flagged_rows} == {*range(0, 600, 5)}


def test_score_is_independent_of_other_texts_in_batch():
    initial_model = train_cnn([], np.zeros(0, int), 0, 1, 0)
    embeddings = (
        np.random.default_rng(0).normal(size=initial_model.embeddings.shape) / 4
    )
    model = TextCNN(embeddings, *initial_model.dense_parameters())

    def score_texts(*texts):
        return model.probabilities(
            *embedding_rows(TextBatch.of(pa.array(texts)))
        ).tolist()

    texts = [
        generate_prose(1, 50),
        "",
        "one",
        "",
        "tie tie tie tie",
        generate_prose(2, 3),
    ]
    assert score_texts(*texts) == pytest.approx(
        [score_texts(text)[0] for text in texts]
    )


def test_thresholds_are_calibrated_per_language(spark):
    scores_by_lang = {
        "low": (0.105, 0.305),
        None: (0.755, 0.905),
        "even": (0.1, 0.9),
        "scarce": (0.0, 0.1),
    }
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
        for _ in range(2 if lang == "scarce" else 6)
    ]
    schema = "doc_id long, lang string, score double, label int"
    scored_df = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], schema)
    thresholds_df = calibrate_thresholds(scored_df.drop("label"), scored_df)
    assert dict(thresholds_df.collect()) == {"low": 0.3, None: 0.76, "even": 0.5}


def test_flags_nothing_without_labels(spark):
    scored_rows = flag_toxic(
        create_documents_df(spark, EDGE_CASE_ROWS),
        spark.createDataFrame([], LABEL_SCHEMA),
    ).collect()
    assert {
        (round(row.score, 6), row.threshold, row.flagged) for row in scored_rows
    } == {(0.1, 0.5, False)}
