import random
import re
from collections import Counter

import numpy as np
import pytest

from demandcast.llm.quality_rules import (
    BAD,
    RULES,
    fit_label_model,
    evaluate_quality,
    text_signals,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    junk,
    make_document_rows,
    generate_prose,
    words,
)


def compute_expected_signals(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_signals_match_reference(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\t"], [5, 5, 1, 1], k=size))
        for size in range(5, 200, 3)
    ]
    rows = EDGE_CASE_ROWS + make_document_rows(repetitive_texts)
    signals_df = text_signals(create_documents_df(spark, rows))
    signals_df = signals_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert Counter(signals_df.collect()) == Counter(
        compute_expected_signals(*row[:2]) for row in rows
    )


def test_expectation_maximisation_recovers_rule_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.98, 0.9, 0.8, 0.7, 0.95])
    accuracy_on_bad = np.array([0.6, 0.9, 0.75, 0.55, 0.8])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((200_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((200_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.015)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.015)


def test_rejects_junk_but_keeps_document_with_one_bad_vote(spark):
    text_with_prices = (
        f"{generate_prose(0, 100)} {' '.join(f'or ${n}k' for n in range(16))}."
    )
    texts = [
        text_with_prices,
        *(generate_prose(n, 100) for n in range(1, 100)),
        *map(junk, range(24)),
        "Too short to keep.",
    ]
    quality_by_id = {
        row.doc_id: row
        for row in evaluate_quality(
            create_documents_df(spark, make_document_rows(texts))
        ).collect()
    }
    assert {doc_id for doc_id, row in quality_by_id.items() if row.kept} == set(
        range(100)
    )
    assert BAD in quality_by_id[0].votes
    assert quality_by_id[124].base_failed and quality_by_id[124].p_good > 0.5


def test_keeps_all_documents_in_clean_corpus(spark):
    quality_df = evaluate_quality(
        create_documents_df(
            spark,
            make_document_rows([generate_prose(n, 20 + 9 * n) for n in range(60)]),
        )
    )
    assert quality_df.filter("NOT kept").isEmpty()


def test_raises_on_too_many_rules(spark):
    with pytest.raises(ValueError):
        evaluate_quality(create_documents_df(spark, []), RULES * 2)
