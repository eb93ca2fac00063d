from collections import Counter

from demandcast.llm.line_dedup import drop_common_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lowercase_ascii,
    make_document_rows,
    generate_prose,
)


def compute_expected_line_dedup(rows, min_documents):
    def normalize(line):
        return lowercase_ascii(line.strip(" \t\n\v\f\r"))

    documents = {(doc_id, text or "") for doc_id, text, *_ in rows}
    doc_frequency = Counter(
        line
        for _, text in documents
        for line in set(map(normalize, text.split("\n")))
        if line
    )
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_frequency[normalize(line)] < min_documents
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def test_drops_lines_meeting_threshold_ignoring_case_and_surrounding_whitespace(spark):
    texts = [
        "Menu\nfirst\n\npair",
        " MENU\t\r\npair\npair\n",
        "menu",
        "É\nmenu \nlast",
        "é",
        "é",
    ]
    assert sorted(
        drop_common_lines(
            create_documents_df(spark, make_document_rows(texts)), min_documents=3
        ).collect()
    ) == [
        (0, 4, 1, "first\n\npair"),
        (1, 4, 1, "pair\npair\n"),
        (2, 1, 1, ""),
        (3, 3, 1, "É\nlast"),
        (4, 1, 0, "é"),
        (5, 1, 0, "é"),
    ]


def test_edge_case_rows_match_reference(spark):
    rows = EDGE_CASE_ROWS + make_document_rows(
        [
            *(f"{generate_prose(n, 60)}\nfooter {n % 7}" for n in range(10)),
            "footer 1\nown\n" * 20_000,
        ]
    )
    assert Counter(
        drop_common_lines(create_documents_df(spark, rows), min_documents=2).collect()
    ) == Counter(compute_expected_line_dedup(rows, 2))
