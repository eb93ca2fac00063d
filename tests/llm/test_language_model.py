import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from demandcast.llm.language_model import context_tree_scores, unigram_scores
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    junk,
    lowercase_ascii,
    make_document_rows,
    generate_prose,
    words,
)


def get_bit_contexts(text, depth):
    """Yield (earlier bits in the byte, previous `depth` bytes in reverse order, bit) for each bit of the text."""
    data = b"\xff" * depth + lowercase_ascii(text).encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for position in range(8):
            yield bits[:position], data[offset - depth : offset][::-1], int(
                bits[position]
            )


def weighted(events):
    """Compute the context tree weighting (CTW) probability of (context, bit) events by its recursive definition."""
    kt_estimate = Fraction(1)
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else kt_estimate
    )


@pytest.mark.parametrize("depth, max_broadcast", [(2, 1000), (4, 5)])
def test_context_tree_scores_match_reference_ctw(spark, depth, max_broadcast):
    texts = [
        "The cat, the hat",
        "that é\x00",
        "",
        "the cat that",
        "THE hat é!",
        None,
        "zq",
    ]
    trees = defaultdict(list)
    for prefix, *event in (
        bit_context
        for text in texts[:4]
        for bit_context in get_bit_contexts(text, depth)
    ):
        trees[prefix].append(event)
    scores_df = context_tree_scores(
        create_documents_df(spark, make_document_rows(texts)),
        col("doc_id") < 4,
        depth,
        max_broadcast,
    )
    for text, row in zip(texts, sorted(scores_df.collect()), strict=True):
        ratios = [
            weighted([*trees[key], event]) / weighted(trees[key])
            for key, *event in get_bit_contexts(text, depth)
        ]
        assert row.log10_probability == pytest.approx(sum(map(math.log10, ratios)))
        assert row.bits_per_byte == pytest.approx(
            -8 * sum(map(math.log2, ratios)) / len(ratios)
        )


def test_held_out_prose_compresses_better_than_junk_regardless_of_tree_partitioning(
    spark, monkeypatch
):
    docs_df = create_documents_df(
        spark,
        make_document_rows([junk(1), *(generate_prose(n, 200) for n in range(60))]),
    )
    is_training = col("doc_id") > 1
    baseline = [
        row.bits_per_byte
        for row in sorted(context_tree_scores(docs_df, is_training).collect())
    ]
    monkeypatch.setattr("demandcast.llm.context_tree._GRAMS_PER_GROUP", 100)
    assert [
        row.bits_per_byte
        for row in sorted(context_tree_scores(docs_df, is_training).collect())
    ] == pytest.approx(baseline)
    assert baseline[1] < 2.5 < 5 < baseline[0]


def test_untrained_tree_scores_eight_bits_per_byte(spark):
    scores = context_tree_scores(
        create_documents_df(spark, EDGE_CASE_ROWS), lit(None).cast("boolean")
    ).collect()
    assert [row.bits_per_byte for row in scores] == pytest.approx(
        [8] * len(EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize("max_broadcast", [0, 50, 10**6])
def test_unigram_scores_match_reference_regardless_of_broadcast_limit(
    spark, max_broadcast
):
    rows = EDGE_CASE_ROWS + make_document_rows(
        [generate_prose(n, 50).title() for n in range(30)]
    )
    tokens = {
        doc_id: [*words(lowercase_ascii(text)), None] for doc_id, text, *_ in rows
    }
    counts = Counter(
        token
        for doc_id, _, _, source in rows
        if source != "b"
        for token in tokens[doc_id]
    )
    scores = unigram_scores(
        create_documents_df(spark, rows), ~col("source").eqNullSafe("b"), max_broadcast
    ).collect()
    assert Counter(row.document.doc_id for row in scores) == Counter(
        row[0] for row in rows
    )
    smoothed_total = counts.total() + len(counts) + 1
    for document, *actual in scores:
        token_counts = [counts[token] for token in tokens[document.doc_id]]
        expected_score = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        assert actual == [
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            pytest.approx(expected_score),
        ]
