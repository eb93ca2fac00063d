"""Tests for the CSV jobs. All file contents, including malformed records, are synthetic."""

from collections import Counter
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    raise_error,
    spark_partition_id,
    unix_seconds,
    when,
)

from demandcast.operators.profiling import with_inferred_types
from demandcast.period import STUDY_PERIOD
from demandcast.plans.csv_files import (
    infer_csv_schemas,
    reformat_csv_dates,
    ingest_csv,
    filter_csv_by_date,
    filter_csv_to_period,
)
from demandcast.sources.csv import read_csv, read_csv_permissive, write_csv

RAW_METER_CSV = """id,Date,kWh.day
a,2011-12-31,1
b,2011-12-31 10:00:00,2
" c,""x"" ", 2012-01-01 , 3
d,2014-02-27T23:59:59,
e,2014-02-28,5
,junk,
,,
"""
FIELD_STRATEGY = st.none() | st.text(
    st.sampled_from(" \t\r\n,\"'\\#é再\U0001f50ca1"), min_size=1, max_size=6
)


def read_folder_contents(folder):
    return {path.name: path.read_bytes() for path in folder.iterdir()}


def read_csv_row_counts(spark, path):
    return Counter(map(tuple, read_csv(spark, str(path)).collect()))


@pytest.fixture
def meters(tmp_path):
    folder = tmp_path / "meters"
    folder.mkdir()
    (folder / "export.csv").write_text(RAW_METER_CSV)
    return folder


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(FIELD_STRATEGY, FIELD_STRATEGY, FIELD_STRATEGY), min_size=60))
def test_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, rows):
    path = tmp_path_factory.mktemp("csv") / "rows"
    write_csv(spark.createDataFrame(rows, "a string, b string, c string"), str(path))
    assert read_csv_row_counts(spark, path) == Counter(rows)


def test_round_trip_preserves_whitespace_and_control_characters(spark, tmp_path):
    texts = [" ", "\t", None, "\x00a\x00", "\x00", '\\"', "#"]
    for schema, rows in {
        "a string": [(text,) for text in texts],
        "a string, b string": list(zip(texts, texts)),
    }.items():
        write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "rows"))
        assert read_csv_row_counts(spark, tmp_path / "rows") == Counter(rows)


@pytest.mark.parametrize("task_bytes", [700, 2**27])
@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
def test_parsing_is_independent_of_partition_count(
    spark, tmp_path, task_bytes, header_end
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", task_bytes)
    lines = (
        ' a ,\n,\r\n   \n\r\nid,note\rb,"say ""hi"", x"\r\n5" nail,c\nd,"two\nlines",\n'
    )
    (tmp_path / "large.csv").write_bytes(f"id,note{header_end}{lines * 100}".encode())
    parsed_df = read_csv_permissive(session, str(tmp_path / "large.csv"))
    valid_rows = [
        (" a ", None),
        (None, None),
        ("id", "note"),
        ("b", 'say "hi", x'),
        ('5" nail', "c"),
    ]
    expected = [*((*row, None) for row in valid_rows), (None, None, 'd,"two')]
    assert Counter(parsed_df.collect()) == dict.fromkeys(
        [*expected, ('lines"', None, None)], 100
    )
    assert (parsed_df.select(spark_partition_id()).distinct().count() > 1) == (
        task_bytes == 700
    )
    with pytest.raises(PySparkException, match="does not fit"):
        read_csv(session, str(tmp_path / "large.csv")).count()


@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
def test_multiline_mode_handles_mixed_line_endings(spark, tmp_path, header_end):
    lines = 'a,"two\nlines"\r\n"b\r\nc",1\n  \n\r\nd,2\r\ne\r\nf,3,4\n'
    (tmp_path / "notes.csv").write_bytes(f"id,note{header_end}{lines}".encode())
    parsed_df = read_csv_permissive(spark, str(tmp_path / "notes.csv"), multiline=True)
    valid_rows = [("a", "two\nlines"), ("b\r\nc", "1"), ("d", "2"), ("e", None)]
    assert parsed_df.columns[:2] == ["id", "note"]
    assert parsed_df.collect() == [
        *((*row, None) for row in valid_rows),
        (None, None, "f,3,4"),
    ]


def test_ingest_classifies_every_line_and_quarantines_malformed_records(
    spark, tmp_path
):
    expected_by_line = {
        "a,2012-01-02,1": ("whole", "a", "2012-01-02", "1", None, 1),
        '"b""",2012-01-02 10:00:00': (
            "short",
            'b"',
            "2012-01-02 10:00:00",
            None,
            None,
            1,
        ),
        "c,2015-01-01,": ("whole", "c", "2015-01-01", None, None, 0),
        "d,2012-01-02,7,500": ("overlong", None, None, None, "d,2012-01-02,7,500", 0),
        'e,2012-01-02,"7': ("bad_quotes", None, None, None, 'e,2012-01-02,"7', 0),
        "\t": ("short", "\t", None, None, None, 0),
        "  ": ("blank", None, None, None, None, 0),
        "": ("blank", None, None, None, None, 0),
    }
    csv_text = "id,Date,kwhr\n" + "".join(
        line + line_ending
        for line in expected_by_line
        for line_ending in ("\n", "\r\n")
    )
    (tmp_path / "raw.csv").write_bytes(csv_text.encode())
    audit_df = ingest_csv(
        spark, str(tmp_path / "raw.csv"), str(tmp_path / "out"), "Date", STUDY_PERIOD
    )
    assert Counter(audit_df.collect()) == Counter(2 * list(expected_by_line.values()))
    assert read_csv_row_counts(spark, tmp_path / "out") == {
        ("a", "2012-01-02", "1"): 2,
        ('b"', "2012-01-02", None): 2,
    }
    expected_rejected = {
        ("d,2012-01-02,7,500", "overlong"): 2,
        ('e,2012-01-02,"7', "bad_quotes"): 2,
    }
    assert read_csv_row_counts(spark, tmp_path / "out_rejected") == expected_rejected

    for _ in range(2):
        filter_csv_by_date(spark, str(tmp_path / "raw.csv"), "Date")
    assert (
        read_csv_row_counts(spark, tmp_path / "raw.csv_rejected") == expected_rejected
    )
    filter_csv_by_date(
        spark, str(tmp_path / "raw.csv"), "Date", destination=str(tmp_path / "out")
    )
    assert not read_csv_row_counts(spark, tmp_path / "out_rejected")


def test_period_filter_compares_timestamps_and_preserves_source(
    spark, meters, tmp_path
):
    original_contents = read_folder_contents(meters)
    for _ in range(2):
        filter_csv_to_period(
            spark, str(meters), str(tmp_path / "out"), "Date", STUDY_PERIOD
        )
    expected = [
        ("b", "2011-12-31", "2"),
        (' c,"x" ', "2012-01-01", " 3"),
        ("d", "2014-02-27", None),
    ]
    assert read_csv_row_counts(spark, tmp_path / "out") == Counter(expected)
    assert read_csv(spark, str(tmp_path / "out")).columns == ["id", "Date", "kWh.day"]
    assert read_folder_contents(meters) == original_contents


def test_rejects_files_with_mismatched_column_order(spark, meters):
    (meters / "other.csv").write_text("kWh.day,Date,id\n1,2012-01-01,z\n")
    original_contents = read_folder_contents(meters)
    with pytest.raises(Exception, match="CSV header does not conform"):
        filter_csv_by_date(spark, str(meters), "Date")
    assert read_folder_contents(meters) == original_contents


def test_reads_spreadsheet_exports_with_bom_and_crlf(spark, meters):
    (meters / "other.csv").write_bytes(
        "id,Date,kWh.day\r\nz,2012-01-01,1\r\n".encode("utf-8-sig")
    )
    assert read_csv_row_counts(spark, meters)["z", "2012-01-01", "1"] == 1


def test_date_filter_accepts_single_bound_and_single_file(spark, meters):
    filter_csv_by_date(
        spark, str(meters / "export.csv"), "Date", before=date(2012, 1, 1)
    )
    assert {row[0] for row in read_csv_row_counts(spark, meters / "export.csv")} == {
        "a",
        "b",
    }


def test_in_place_filter_nulls_invalid_dates_and_backs_up_source(
    spark, meters, tmp_path
):
    original_contents = read_folder_contents(meters)
    filter_csv_by_date(spark, str(meters), "Date")
    row_counts = read_csv_row_counts(spark, meters)
    assert row_counts.total() == 6 and row_counts[None, None, None] == 1
    [backup_dir] = tmp_path.glob(".meters.replaced-*")
    assert read_folder_contents(backup_dir) == original_contents


def test_failed_write_preserves_existing_files(spark, meters, tmp_path):
    original_contents = read_folder_contents(meters)
    failing_expr = when(col("id") == "e", raise_error("disk trouble")).otherwise(
        col("id")
    )
    with pytest.raises(PySparkException, match="disk trouble"):
        write_csv(
            read_csv(spark, str(meters)).withColumn("id", failing_expr), str(meters)
        )
    assert read_folder_contents(meters) == original_contents


def test_interrupted_directory_swap_is_rolled_back_on_next_run(spark, meters, tmp_path):
    meters.rename(tmp_path / ".meters.outgoing")
    filter_csv_by_date(spark, str(meters), "Date")
    assert read_csv_row_counts(spark, meters).total() == 6


def test_reformat_preserves_all_rows_and_converts_nan_to_null(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        "date,sunshine\n20120229,NaN\n20120229,NaN\n,Infinity\n,\n"
    )
    reformat_csv_dates(spark, str(tmp_path / "raw.csv"), str(tmp_path / "out"))
    assert read_csv_row_counts(spark, tmp_path / "out") == {
        ("2012-02-29", None): 2,
        (None, "Infinity"): 1,
        (None, None): 1,
    }


def test_reformat_fails_without_output_on_invalid_date(spark, tmp_path):
    (tmp_path / "raw.csv").write_text("date,sunshine\n20120229,1\n20120230,2\n")
    with pytest.raises(PySparkException, match="20120230"):
        reformat_csv_dates(spark, str(tmp_path / "raw.csv"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_types_are_inferred_from_all_values(spark, tmp_path):
    columns = {
        "whole": (["1", "-20120101", ""], "integer"),
        "real": (["1", "NaN", "-Infinity"], "double"),
        "day": (["2012-02-29", "", ""], "date"),
        "moment": (
            ["2012-02-29", "2012-03-01T10:00:00.25", "2012-03-01 10:00:00"],
            "timestamp",
        ),
        "one_word": (["1.5", "2", "Null"], "string"),
        "suffixed": (["1.5", "7d", "2"], "string"),
        "no_such_day": (["2012-02-29", "2012-02-30", ""], "string"),
        "mixed": (["2012", "2012-02-29", ""], "string"),
        "blank": (["", "", ""], "string"),
    }
    lines = [
        columns,
        *zip(*(values for values, _ in columns.values()), strict=True),
        [""] * len(columns),
    ]
    path = tmp_path / "unknown.csv"
    path.write_text("".join(",".join(line) + "\n" for line in lines))
    assert infer_csv_schemas(spark, {"feed": str(path)}).collect() == [
        ("feed", name, position, data_type, 4, values.count("") + 1)
        for position, (name, (values, data_type)) in enumerate(columns.items(), start=1)
    ]
    typed_row = with_inferred_types(read_csv(spark, str(path))).first()
    assert typed_row[:5] == (1, 1.0, date(2012, 2, 29), datetime(2012, 2, 29), "1.5")


def test_type_inference_preserves_large_integers_and_timezone_offsets(spark, tmp_path):
    lines = f"{10**19},{10**40},2012-03-01 10:00:00+05:00\n1,1,2012-03-01T10:00:00Z\n"
    (tmp_path / "wide.csv").write_text(f"wide,wider,moment\n{lines}")
    typed_df = with_inferred_types(read_csv(spark, str(tmp_path / "wide.csv")))
    utc_hours_df = typed_df.withColumn("moment", unix_seconds("moment") % 86_400 / 3600)
    assert utc_hours_df.collect() == [(10**19, str(10**40), 5), (1, "1", 10)]
