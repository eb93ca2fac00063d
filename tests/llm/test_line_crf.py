from itertools import pairwise, product

import numpy as np
import pytest

from demandcast.llm.line_crf import LineCRF, fit_line_crf, score_quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    junk,
    make_document_rows,
    generate_prose,
)

LABEL_SCHEMA = "doc_id bigint, label int"


def enumerate_labellings(crf, emissions):
    """Return all label sequences for one chain and their probabilities."""
    paths = np.array(list(product((0, 1), repeat=len(emissions))))
    weights = np.exp(
        paths @ emissions + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    return paths, weights / weights.sum()


def test_marginals_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    crf = LineCRF(np.zeros(2), np.ones(2), rng.normal(size=11), rng.normal(size=(2, 2)))
    features = rng.normal(size=(10, 2))
    labels = rng.integers(2, size=10)
    offsets = np.array([0, 1, 7, 10])
    inputs = crf.inputs(features, offsets)

    def enumerate_paths():
        return [
            (*enumerate_labellings(crf, inputs[a:b] @ crf.weights), labels[a:b])
            for a, b in pairwise(offsets)
        ]

    def compute_loss():
        return -sum(
            np.log(probs[(paths == true_path).all(axis=1)][0])
            for paths, probs, true_path in enumerate_paths()
        )

    expected = np.concatenate([probs @ paths for paths, probs, _ in enumerate_paths()])
    assert crf.marginals(features, offsets) == pytest.approx(expected)
    for params, gradient in zip(
        (crf.weights, crf.transitions), crf.gradients(inputs, labels, offsets)
    ):
        for i in range(params.size):
            base_loss = compute_loss()
            params.flat[i] += 1e-7
            assert gradient.flat[i] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-4
            )


def test_classifies_held_out_documents_and_lines_of_mixed_document(spark):
    rows = make_document_rows(
        [junk(n // 3) if n % 3 == 0 else generate_prose(n, 120) for n in range(400)]
    )
    labels_df = spark.createDataFrame(
        [(n, int(n % 3 > 0)) for n in range(300)] + [(300, None), (None, 1)],
        LABEL_SCHEMA,
    )
    lines = [
        generate_prose(1, 39),
        generate_prose(2, 39),
        generate_prose(3, 39),
        junk(1),
        junk(4),
    ]
    crf = fit_line_crf(create_documents_df(spark, rows), labels_df)
    scored_rows = score_quality(
        create_documents_df(
            spark, [*rows, *EDGE_CASE_ROWS, (500, "\n".join(lines), None, None)]
        ),
        crf,
    ).collect()
    scores_by_id = {row.doc_id: row for row in scored_rows}
    assert all((scores_by_id[n].score >= 0.7) == (n % 3 > 0) for n in range(300, 400))
    assert all(0 <= row.score <= 1 for row in scored_rows) and len(
        scored_rows
    ) == 401 + len(EDGE_CASE_ROWS)
    assert [len(scores_by_id[n].line_scores) for n in (9001, 9002, 9003)] == [1, 1, 3]
    mixed_doc = scores_by_id[500]
    line_lengths = [len(line.encode()) + 1 for line in lines]
    assert mixed_doc.line_scores[0] > 0.9 > 0.1 > mixed_doc.line_scores[-1]
    assert mixed_doc.score == pytest.approx(
        np.average(mixed_doc.line_scores, weights=line_lengths), abs=1e-3
    )


def test_scores_are_one_half_without_labels(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    scores_df = score_quality(
        docs_df, fit_line_crf(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
    )
    assert {row.score for row in scores_df.collect()} == {0.5}
