"""Tests for secret scanning. All credentials are synthetic."""

import random
import re
import string
from collections import Counter

import pytest

from demandcast.llm.secret_scan import find_secrets, fit_randomness, samples_from_corpus
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_document_rows,
    generate_prose,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_randomness(
        samples_from_corpus(
            create_documents_df(
                spark, make_document_rows([generate_prose(n, 300) for n in range(100)])
            )
        )
    )


def find_expected_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_known_patterns_are_reported_with_code_point_offsets(spark, model):
    rng = random.Random(0)
    fragments = [
        "ToKeN",
        "api_key'",
        "secret",
        "=",
        " : ",
        '"',
        "AKIA",
        "AB12CD",
        "09af" * 4,
        "x",
        " ",
        "😀",
        "\n",
    ]
    texts = [
        "".join(rng.choices(fragments, [2, 1, 1, 4, 1, 1, 2, 4, 6, 1, 2, 1, 1], k=60))
        for _ in range(200)
    ]
    rows = EDGE_CASE_ROWS + make_document_rows(
        [*texts, "é passwd=12345678 token=1234567 " * 5000]
    )
    result_rows = find_secrets(create_documents_df(spark, rows), model).collect()
    pattern_matches = Counter(
        (doc_id, tuple(span for span in spans if span.kind != "random"))
        for doc_id, spans in result_rows
    )
    assert pattern_matches == Counter(
        (doc_id, find_expected_secret_spans(text)) for doc_id, text, *_ in rows
    )
    assert {span.kind for _, spans in pattern_matches for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        for _ in range(100)
    ]
    identifiers = [
        "_".join(re.findall("[a-z]+", generate_prose(1000 + n, 6))) for n in range(100)
    ]
    spans_by_doc = dict(
        find_secrets(
            create_documents_df(
                spark,
                make_document_rows([f"sée {token}." for token in keys + identifiers]),
            ),
            model,
        ).collect()
    )
    assert (
        sum(
            spans_by_doc[n] == [("random", 4, 4 + len(key))]
            for n, key in enumerate(keys)
        )
        >= 97
    )
    assert not any(spans_by_doc[n] for n in range(100, 200))


def test_scan_falls_back_to_known_patterns_without_samples_of_both_classes(spark):
    samples_df = spark.createDataFrame(
        [("Zx81Qw", True), (None, False), ("x", None)],
        "value string, is_random boolean",
    )
    result_df = find_secrets(
        create_documents_df(
            spark, make_document_rows(["Zx81QwZx81QwZx81Qw secret=made-up-1"])
        ),
        fit_randomness(samples_df),
    )
    assert result_df.first().spans == [("assign", 19, 35)]


def test_scan_does_not_shuffle(spark, model, capsys):
    find_secrets(create_documents_df(spark, EDGE_CASE_ROWS), model).explain()
    assert "Exchange" not in capsys.readouterr().out
