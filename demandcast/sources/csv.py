"""Read and write CSV files with a header, preserving arbitrary text on a round trip.

By default every line is a row, whether it ends in LF, CRLF or CR, so files of any size can be split
across tasks. With `multiline`, quoted fields may contain line breaks, and each file is read by one task.
The caller chooses the mode; multiline is detected automatically only for `write_csv` output directories.
Blank lines are skipped, and empty fields are read as null.
"""

import csv
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, DateType, StringType, StructField, StructType

from demandcast.functions.dates import parse_moment
from demandcast.operators.cleaning import column_named
from demandcast.schemas import MALFORMED_COLUMN
from demandcast.sources.files import HadoopPath

# Keeps output files small enough for one task, in case embedded line breaks make them unsplittable.
ROWS_PER_FILE = 5_000_000
# A line's structure relative to the header. Bad quotes means an unclosed quote or text after a closing quote.
SHAPE_COLUMN = "line_shape"
WHOLE = "whole"
SHORT = "short"
OVERLONG = "overlong"
BAD_QUOTES = "bad_quotes"
BLANK = "blank"

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
}
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_LINE_BREAKS_MARKER = "_has_line_breaks.json"
_Reader = DataFrameReader | DataStreamReader


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, failing the job on any malformed row.

    A schema is applied by position, ignoring the header, and requires every field. Without one,
    columns are named from the header and read as strings, short rows are padded with nulls, and
    all files in a directory must have the same header.
    """
    df = read_csv_permissive(spark, path, schema, multiline=multiline)
    error_expr = raise_error(
        concat(lit(f"a row of {path} does not fit: "), left(MALFORMED_COLUMN, lit(200)))
    )
    return df.filter(
        when(col(MALFORMED_COLUMN).isNull(), True).otherwise(error_expr)
    ).drop(MALFORMED_COLUMN)


def read_csv_permissive(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read like `read_csv`, but keep malformed rows, with the raw line in `MALFORMED_COLUMN`."""
    return read_csv_with_shape(spark, path, schema, multiline=multiline).drop(
        SHAPE_COLUMN
    )


def read_csv_with_shape(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read like `read_csv_permissive`, and classify each line's structure in `SHAPE_COLUMN`."""
    return _parse_csv_rows(spark.read, HadoopPath(spark, path), schema, multiline)


def read_csv_with_blank_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read like `read_csv_with_shape`, but include a row for each blank line. This requires a second scan."""
    df = read_csv_with_shape(spark, path)
    blank_lines = (
        spark.read.text(path)
        .toDF("line")
        .filter(col("line").rlike(r"\A[\x00-\x20]*\z"))
    )
    return df.union(
        _apply_schema(
            _split_lines(blank_lines),
            df.drop(MALFORMED_COLUMN, SHAPE_COLUMN).schema,
            pad=True,
        )
    )


def stream_csv(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    *,
    files_per_batch: int = 10_000,
    multiline: bool = False,
) -> DataFrame:
    """Stream the CSV files that land in a directory, parsing them like `read_csv_permissive`."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _parse_csv_rows(
        reader, HadoopPath(spark, input_dir), schema, multiline
    ).drop(SHAPE_COLUMN)


def write_csv(frame: DataFrame, path: str) -> None:
    """Write a DataFrame as a directory of CSV files, replacing `path` only if the whole write succeeds.

    The files are staged next to `path` and swapped in at the end, so the DataFrame may read
    from `path` itself. Previous contents are backed up alongside it as `.<name>.replaced-<id>`.
    """
    with replacing_csv(frame, path):
        pass


@contextmanager
def replacing_csv(frame: DataFrame, path: str) -> Iterator[None]:
    """Write like `write_csv`, running the `with` block between staging and the swap. An exception aborts the swap."""
    target = HadoopPath(frame.sparkSession, path)
    recover_csv(frame.sparkSession, path)
    row_text = concat_ws(
        "", *(column_named(name) for name, dtype in frame.dtypes if dtype == "string")
    )
    observation = Observation()
    observed_df = frame.observe(
        observation,
        count_if(row_text.contains("\n") | row_text.contains("\r")).alias("rows"),
    )
    # Quote values when the only column is a string, or a blank value would be written as a blank line.
    is_single_string_column = [dtype for _, dtype in frame.dtypes] == ["string"]
    with target.sibling("incoming").staging() as staging_dir:
        writer = observed_df.write.options(
            **_CSV_OPTIONS,
            lineSep="\n",
            quoteAll=is_single_string_column,
            maxRecordsPerFile=ROWS_PER_FILE,
        )
        writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(
            staging_dir.path
        )
        if observation.get["rows"]:
            (staging_dir / _LINE_BREAKS_MARKER).create_json(observation.get)
        yield
        try:
            if target.exists():
                target.move_to(target.sibling("outgoing"))
            staging_dir.move_to(target)
        finally:
            recover_csv(frame.sparkSession, path)


def recover_csv(spark: SparkSession, path: str) -> None:
    """Finish or roll back a `write_csv` swap: back up the old files if the new ones are in place, else restore them."""
    target = HadoopPath(spark, path)
    outgoing_dir = target.sibling("outgoing")
    if outgoing_dir.exists():
        backup_dir = target.sibling(f"replaced-{uuid.uuid4().hex}")
        outgoing_dir.move_to(backup_dir if target.exists() else target)


def _parse_csv_rows(
    reader: _Reader, source: HadoopPath, schema: str | None, multiline: bool
) -> DataFrame:
    has_multiline_marker = (
        not source.is_file() and (source / _LINE_BREAKS_MARKER).exists()
    )
    declared_schema = StructType.fromDDL(schema) if schema else None
    reader = reader.options(**_CSV_OPTIONS, enforceSchema=bool(declared_schema))
    if multiline or has_multiline_marker:
        reader = reader.options(multiLine=True, lineSep="\n")
        header = (
            declared_schema.names
            if declared_schema
            else reader.csv(source.path).columns
        )
        names = [name.removesuffix("\r") for name in header]
        records = _read_multiline_records(
            reader, source.path, header, may_end_in_crlf=not has_multiline_marker
        )
    else:
        # Lines contain no CR or LF, so each is read as one field. Unlike the text source, the CSV source skips headers.
        lines = reader.csv(
            source.path,
            schema="line string" if declared_schema else None,
            sep="\r",
            quote="\n",
        )
        names = (
            declared_schema.names
            if declared_schema
            else _parse_header(lines.columns, source.path)
        )
        records = _split_lines(lines.toDF("line"))
    return _apply_schema(
        records, declared_schema or _build_string_schema(names), pad=not declared_schema
    ).filter(col(SHAPE_COLUMN) != BLANK)


def _parse_header(header: list[str], path: str) -> list[str]:
    """Parse column names from a header line, appending the column index to empty or duplicate names."""
    if not header:
        raise ValueError(f"{path} has no header")
    [names] = csv.reader(header)
    name_counts = Counter(name.lower() for name in names)
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(names)
    ]


def _extract_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is invalid."""
    prefixed_line = concat(lit(","), line)
    quoted_fields = when(
        prefixed_line.rlike(rf"\A(?:,(?:{_FIELD_PATTERN}))*+\z"),
        regexp_extract_all(prefixed_line, lit(f",({_FIELD_PATTERN})"), 1),
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def _split_lines(lines: DataFrame) -> DataFrame:
    """Split each `line` into `fields`. The generator blocks predicate pushdown, so no line is split twice."""
    return lines.select(
        "line", explode(array(_extract_fields(col("line")))).alias("fields")
    )


def _read_multiline_records(
    reader: _Reader, path: str, header: list[str], may_end_in_crlf: bool
) -> DataFrame:
    """Read multiline records in `_split_lines` format. Spark finds record boundaries and returns corrupt records raw."""
    parsed_df = reader.csv(
        path,
        schema=_build_string_schema([*header, MALFORMED_COLUMN]),
        columnNameOfCorruptRecord=MALFORMED_COLUMN,
    )
    fields = [coalesce(column_named(name), lit("")) for name in header]
    if may_end_in_crlf:
        fields[-1] = regexp_replace(fields[-1], r"\r\z", "")
    quoted_fields = (
        concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        for field in fields
    )
    line = coalesce(
        btrim(col(MALFORMED_COLUMN), lit("\r\n")), concat_ws(",", *quoted_fields)
    )
    return _split_lines(parsed_df.select(line.alias("line")))


def _build_string_schema(names: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _apply_schema(records: DataFrame, schema: StructType, pad: bool) -> DataFrame:
    """Name and cast the fields according to `schema`, and add `MALFORMED_COLUMN` and `SHAPE_COLUMN`.

    Each step is a separate projection. If nested in a single one, a field's expressions would be
    planned, compiled and evaluated again wherever a later step references it.
    """
    line = col("line")
    shape = col(SHAPE_COLUMN)
    field_count = size("fields")
    classified_df = records.withColumn(
        SHAPE_COLUMN,
        when(trim(line) == "", BLANK)
        .when(col("fields").isNull(), BAD_QUOTES)
        .when(field_count < len(schema), SHORT)
        .when(field_count > len(schema), OVERLONG)
        .otherwise(WHOLE),
    )
    text_cols = [f"text_{i}" for i in range(len(schema))]
    cast_types = {
        text_col: field.dataType
        for text_col, field in zip(text_cols, schema)
        if field.dataType != StringType()
    }
    typed_cols = {text_col: f"typed_{text_col}" for text_col in cast_types}
    is_parseable = shape.isin(WHOLE, SHORT)
    parsed_df = (
        classified_df.withColumns(
            {
                text_col: when(is_parseable, get("fields", i))
                for i, text_col in enumerate(text_cols)
            }
        )
        .withColumns(
            {text_col: _unquote_field(col(text_col)) for text_col in text_cols}
        )
        .withColumns(
            {
                typed_cols[text_col]: _cast_field(col(text_col), data_type)
                for text_col, data_type in cast_types.items()
            }
        )
    )
    is_malformed = shape.isin(OVERLONG, BAD_QUOTES, *(() if pad else (SHORT,)))
    for text_col, typed_col in typed_cols.items():
        is_malformed |= isnotnull(text_col) & isnull(typed_col)
    output_cols = (
        col(typed_cols.get(text_col, text_col)).alias(name)
        for text_col, name in zip(text_cols, schema.names)
    )
    row = struct(*output_cols, when(is_malformed, line).alias(MALFORMED_COLUMN), shape)
    return parsed_df.select(inline(array(row)))


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field(field: Column, data_type: DataType) -> Column:
    return (
        parse_moment(field).cast("date")
        if data_type == DateType()
        else field.try_cast(data_type)
    )
