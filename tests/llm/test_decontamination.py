import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, split

from demandcast.llm.decontamination import Winnowing, contamination_report
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lowercase_ascii,
    make_document_rows,
    generate_prose,
)

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text)))


def compute_expected_contamination(doc_id, text, items):
    tokens = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        size = min(len(item), 10)
        ngrams = {
            item[start : start + size] for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(tokens)):
            if tokens[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return doc_id, len(tokens), len(hit_positions), tuple(sorted(matched_ids - {None}))


@pytest.mark.parametrize("sizes", [(10, 11, 25, 40), (1, 3, 4, 5, 7, 9, 10, 30)])
def test_winnowing_finds_all_matches_with_tied_hashes(spark, sizes):
    rng = random.Random(2)

    def generate_text(size):
        return " ".join(rng.choices(["a", "B,", "é"], [8, 8, 1], k=size))

    items = [
        *((size, generate_text(size) if size > 1 else "One") for size in sizes),
        (50, None),
        (51, "?!"),
    ]
    items += [items[0], (None, generate_prose(-3, 12)), (52, "tie " * 12)]
    rows = EDGE_CASE_ROWS + make_document_rows(
        [generate_text(size) for size in range(120)]
    )
    report = contamination_report(
        create_documents_df(spark, rows), spark.createDataFrame(items, ITEM_SCHEMA)
    ).collect()
    expected = Counter(
        compute_expected_contamination(doc_id, text, items) for doc_id, text, *_ in rows
    )
    assert (
        Counter(
            (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in report
        )
        == expected
    )
    assert all(
        sum(end - start for start, end in row.spans) == row.n_hit for row in report
    )


def test_span_requires_ten_consecutive_matching_words(spark):
    item = [f"w{n}" for n in range(30)]
    texts = [
        " ".join(["x", *item[3:13], "y", "z", *item[15:]]).upper(),
        " ".join([*item[:9], "x", *item[9:18]]),
    ]
    report_df = contamination_report(
        create_documents_df(spark, make_document_rows(texts)),
        spark.createDataFrame([(7, "-".join(item))], ITEM_SCHEMA),
    )
    assert sorted(report_df.collect()) == [
        (0, 28, 25, [7], [(1, 11), (13, 28)]),
        (1, 19, 0, [], []),
    ]


def test_winnowing_has_expected_fingerprint_density(spark):
    fingerprints = Winnowing(gram=5, guarantee=10).fingerprints(
        split(lit(generate_prose(0, 3000)), r"\s")
    )
    assert spark.range(1).select(F.size(fingerprints)).first()[0] == pytest.approx(
        3000 * 2 / 7, rel=0.1
    )
