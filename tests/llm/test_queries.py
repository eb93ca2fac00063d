"""Tests for the built-in queries and corpus pipeline on sample, edge-case and empty tables."""

from collections import Counter

import duckdb
import pandas as pd
import pytest
from pyspark.sql.functions import arrays_zip, col, inline, lit, when

import corpus_pipeline
from demandcast.llm import queries, statements
from demandcast.llm.corpus import labelled_sample, read_corpus
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    junk,
    make_document_rows,
    generate_prose,
)

PER_DOCUMENT_QUERIES = [
    query for query in queries.QUERIES if query is not queries.packed_sequences
]
# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = "document row size draw stratum score label words lines position copies training cell held_out a.b".split()


def write_tables(spark, output_dir, document_rows, label_rows, benchmark_rows):
    docs_df = create_documents_df(spark, document_rows).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(
        label_rows, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{output_dir}/labels.parquet")
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    """Write clean documents 0-39, then an exact duplicate, a near-duplicate, a benchmark leak and junk text."""
    clean_texts = [generate_prose(n, 150) for n in range(40)]
    texts = [
        *clean_texts,
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{generate_prose(50, 90)} {generate_prose(99, 15)}",
        *map(junk, range(60, 68)),
    ]
    label_rows = [(n, int(n < 43), n % 2) for n in range(51)] + [
        (9001, 0, 0),
        (9009, 1, None),
        (9009, 0, 1),
        (None, 1, 1),
    ]
    benchmark_rows = [
        (1, generate_prose(99, 30)),
        (2, None),
        (None, "nowhere to be found"),
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        EDGE_CASE_ROWS + make_document_rows(texts),
        label_rows,
        benchmark_rows,
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), [], [], [])


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_query_returns_one_complete_result_per_input_row(
    spark, odd_corpus, empty_corpus, query
):
    result_df = query(spark, odd_corpus)
    empty_df = query(spark, empty_corpus)
    result_rows = result_df.collect()
    input_rows = read_corpus(spark, odd_corpus).collect()
    assert Counter(row.doc_id for row in result_rows) == Counter(
        row.doc_id for row in input_rows
    )
    missing_fields = {
        (row.doc_id, name)
        for row in result_rows
        for name in result_df.columns
        if pd.isna(row[name])
    }
    assert missing_fields <= {(None, "doc_id"), (None, "component_id")}
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.common_line_removal, statements.COMMON_LINE_REMOVAL_SQL),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["lines", "benchmark"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            query(spark, medium_dir), connection.sql(statement).to_arrow_table()
        )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_scores_ignore_held_out_labels_languages_and_sources(
    spark, odd_corpus, tmp_path, query
):
    baseline_rows = (
        query(spark, odd_corpus).select("doc_id", "held_out", "score").collect()
    )
    is_held_out = col("doc_id").isin(
        [row.doc_id for row in baseline_rows if row.held_out]
    )
    flipped_labels = {
        name: when(is_held_out, 1 - col(name)).otherwise(col(name))
        for name in ("quality", "toxic")
    }
    read_corpus(spark, odd_corpus, "labels").withColumns(flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    modified_df = read_corpus(spark, odd_corpus).withColumns(
        {"lang": lit("xx"), "source": lit("x")}
    )
    modified_df.repartition(2).write.parquet(f"{tmp_path}/documents.parquet")
    new_scores = dict(query(spark, str(tmp_path)).select("doc_id", "score").collect())
    assert new_scores == pytest.approx(
        {row.doc_id: row.score for row in baseline_rows}, abs=1e-6
    )


def test_labelled_sample_respects_row_and_byte_limits(spark):
    docs_df = create_documents_df(
        spark, make_document_rows(["x" * 5000, *(["ten bytes."] * 99)])
    )
    labels_df = docs_df.select("doc_id", lit(1).alias("label"))
    assert labelled_sample(docs_df, labels_df, 7, 10**6).num_rows == 7
    assert (
        labelled_sample(docs_df, labels_df, 100, 205)["text"].to_pylist()
        == ["ten bytes."] * 20
    )


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, odd_corpus, tmp_path
):
    packed_df = corpus_pipeline.run(spark, odd_corpus, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == read_corpus(spark, odd_corpus).dtypes for df in stage_dfs)
    filtered, deduplicated, decontaminated, mixed = (
        Counter(row[0] for row in df.select("doc_id").collect()) for df in stage_dfs
    )
    assert filtered == Counter([*range(43), 9006, 9009, 9009, None, -(2**63)])
    assert filtered - deduplicated == Counter(
        [40, 41, 9009]
    ) and deduplicated - decontaminated == Counter([42])
    assert mixed.keys() <= decontaminated.keys() and mixed != decontaminated
    segments = packed_df.select(inline(arrays_zip("doc_ids", "doc_offsets"))).collect()
    assert Counter(doc_id for doc_id, offset in segments if offset == 0) == mixed


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
    assert queries.packed_sequences(spark, empty_corpus).collect() == []
