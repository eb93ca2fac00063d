"""Jobs that prepare CSV files for loading.

Ragged files are supported: short lines are padded and blank lines skipped. Lines with too many fields or
invalid quoting are written verbatim, with a rejection reason, to the destination path plus `REJECTED_SUFFIX`.
"""

from collections.abc import Callable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, when

from demandcast.operators.calendar import build_calendar, date_spine
from demandcast.operators.cleaning import (
    column_named,
    reformat_compact_dates,
    passes_date_filter,
    trim_by_date,
)
from demandcast.operators.profiling import infer_column_types
from demandcast.period import Period
from demandcast.schemas import MALFORMED_COLUMN
from demandcast.sources.csv import (
    SHAPE_COLUMN,
    read_csv,
    read_csv_with_blank_lines,
    read_csv_with_shape,
    recover_csv,
    replacing_csv,
    write_csv,
)
from demandcast.sources.files import HadoopPath

REJECTED_SUFFIX = "_rejected"


def reformat_csv_dates(
    spark: SparkSession,
    source: str,
    destination: str,
    date_column: str = "date",
    *,
    multiline: bool = False,
) -> None:
    """Copy a CSV, converting yyyyMMdd dates to ISO format. Nothing is published if any date is invalid."""
    _rewrite(
        spark,
        source,
        destination,
        lambda df: reformat_compact_dates(df, date_column),
        multiline,
    )


def filter_csv_by_date(
    spark: SparkSession,
    source: str,
    date_column: str = "date",
    *,
    after: date | None = None,
    before: date | None = None,
    destination: str | None = None,
    date_format: str | None = None,
    multiline: bool = False,
) -> None:
    """Filter a CSV to rows strictly between `after` and `before`, formatting dates as 'yyyy-MM-dd'.

    If no destination is given, the source is replaced once the output is fully written.
    """

    def apply_date_filter(df: DataFrame) -> DataFrame:
        return trim_by_date(df, date_column, after, before, date_format)

    _rewrite(spark, source, destination or source, apply_date_filter, multiline)


def filter_csv_to_period(
    spark: SparkSession,
    source: str,
    destination: str,
    date_column: str,
    period: Period,
    *,
    multiline: bool = False,
) -> None:
    bounds = {"after": period.day_before, "before": period.day_after}
    filter_csv_by_date(
        spark,
        source,
        date_column,
        **bounds,
        destination=destination,
        multiline=multiline,
    )


def ingest_csv(
    spark: SparkSession, source: str, destination: str, date_column: str, period: Period
) -> DataFrame:
    """Filter a ragged CSV to the period and return an audit row for every input data line.

    Each row holds the line's `shape`, its fields, the `raw_line` if it was rejected, and `is_kept`.
    """
    filter_csv_to_period(spark, source, destination, date_column, period)
    lines = read_csv_with_blank_lines(spark, source)
    column_names = lines.drop(MALFORMED_COLUMN, SHAPE_COLUMN).columns
    is_kept = passes_date_filter(
        column_names, date_column, period.day_before, period.day_after
    )
    return lines.select(
        col(SHAPE_COLUMN).alias("shape"),
        *map(column_named, column_names),
        col(MALFORMED_COLUMN).alias("raw_line"),
        when(is_kept, 1).otherwise(0).alias("is_kept"),
    )


def write_calendar_csv(
    spark: SparkSession,
    period: Period,
    definitions_path: str,
    dates_path: str,
    holidays: DataFrame | None = None,
) -> None:
    """Write the calendar with its date attributes and the date spine as separate CSVs."""
    write_csv(build_calendar(spark, period, holidays), definitions_path)
    write_csv(date_spine(spark, period), dates_path)


def infer_csv_schemas(
    spark: SparkSession, sources: Mapping[str, str], *, multiline: bool = False
) -> DataFrame:
    """Infer the column types of each CSV in `sources`, a mapping of name to path."""
    profiles = (
        infer_column_types(read_csv(spark, path, multiline=multiline)).select(
            lit(name).alias("source"), "*"
        )
        for name, path in sources.items()
    )
    return reduce(DataFrame.union, profiles)


def _rewrite(
    spark: SparkSession,
    source: str,
    destination: str,
    transform: Callable[[DataFrame], DataFrame],
    multiline: bool,
) -> None:
    """Transform a CSV's valid rows, rereading the source only to write rejected lines or clear stale ones."""
    recover_csv(spark, source)
    raw_df = read_csv_with_shape(spark, source, multiline=multiline)
    observation = Observation()
    valid_df = raw_df.observe(
        observation, count(MALFORMED_COLUMN).alias("misfits")
    ).filter(col(MALFORMED_COLUMN).isNull())
    rejected_path = HadoopPath(spark, destination.rstrip("/") + REJECTED_SUFFIX)
    with replacing_csv(
        transform(valid_df.drop(MALFORMED_COLUMN, SHAPE_COLUMN)), destination
    ):
        if observation.get["misfits"] or (
            rejected_path.exists() and destination != source
        ):
            write_csv(
                raw_df.select(MALFORMED_COLUMN, SHAPE_COLUMN)
                .toDF("line", "reason")
                .dropna(),
                rejected_path.path,
            )
