import math
import random
from collections import Counter, defaultdict

import pytest

from demandcast.llm.mixing import fit_mix, compute_sampling_inputs, mix_documents
from demandcast.llm.queries import source_weights
from demandcast.session import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df

WEIGHT_SCHEMA = "source string, weight double"


def make_corpus(words_by_source):
    rng, rows = random.Random(0), []
    for source, remaining in words_by_source.items():
        while remaining:
            size = min(remaining, int(rng.lognormvariate(3, 1)) + 1)
            rows.append((len(rows), "w " * size, "en", source))
            remaining -= size
    return rows


def fit_and_assign_mix(docs_df, weights_df, **mix_options):
    inputs_df = materialize(compute_sampling_inputs(docs_df, "doc_id", "source"))
    return fit_mix(inputs_df, weights_df, **mix_options).assign(inputs_df).collect()


def test_sampling_rates_meet_capped_targets_and_copy_counts_approximate_them(spark):
    rows = make_corpus(
        {"tiny": 1000, "small": 7000, "mid": 12_000, None: 70_000, "unlisted": 10_000}
    )
    weights_df = spark.createDataFrame(
        [("tiny", 6.0), ("small", 1.0), ("mid", 1.0), (None, 1.0), (None, 1.0)],
        WEIGHT_SCHEMA,
    )
    by_source = defaultdict(list)
    for row in fit_and_assign_mix(create_documents_df(spark, rows), weights_df):
        by_source[row.source].append(row)
    # Redistributing the excess from "tiny" pushes "small" over its cap too; "mid" and null split the other 76,000 words.
    for source, target in {
        "tiny": 3000,
        "small": 21_000,
        "mid": 76_000 / 3,
        None: 152_000 / 3,
        "unlisted": 0,
    }.items():
        source_rows = by_source[source]
        assert source_rows[0].target == pytest.approx(target)
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-4
        )
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-3
        )
        assert all(
            math.floor(row.rate) <= row.copies <= min(math.ceil(row.rate), 3)
            for row in source_rows
        )
        tilt_params = [
            math.log(row.rate) / row.size for row in source_rows if 0 < row.rate < 3
        ]
        assert tilt_params == pytest.approx(tilt_params[:1] * len(tilt_params))


def test_copy_counts_are_independent_of_row_order_and_partitioning(spark):
    rows = EDGE_CASE_ROWS + make_corpus({"b": 9000, "c": 20_000})
    docs_df = create_documents_df(spark, rows)
    expected_copies = Counter()
    for row in fit_and_assign_mix(docs_df, source_weights(docs_df)):
        expected_copies[row.doc_id] += row.copies
    mixed_df = mix_documents(
        create_documents_df(spark, rows[::-1]).repartition(5), source_weights(docs_df)
    )
    assert (
        Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
        == +expected_copies
    )
    assert expected_copies[9001] == expected_copies[9003] == 0


def test_assigns_max_copies_when_share_exceeds_all_caps(spark):
    docs_df = create_documents_df(spark, make_corpus({"a": 300, "b": 500}))
    assert {
        row.copies
        for row in fit_and_assign_mix(
            docs_df, source_weights(docs_df), share=5, max_copies=2
        )
    } == {2}


def test_source_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = create_documents_df(
        spark, [(0, "", "", source) for source in (None, "😀", "a", "￿", "B", "a")]
    )
    assert dict(source_weights(docs_df).collect()) == {
        "B": 5,
        "a": 2,
        "￿": 1,
        "😀": 5,
        None: 2,
    }
