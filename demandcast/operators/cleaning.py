"""General-purpose cleaning for rows ingested from text files or other databases."""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from demandcast.functions.dates import (
    format_iso_date,
    parse_moment,
    require_compact_date,
)
from demandcast.functions.numbers import strict_cast


def quoted(name: str) -> str:
    """Quote a column name so Spark resolves it literally; CSV headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    return col(quoted(name))


def any_null(columns: Sequence[str]) -> Column:
    """Return true if any of the given columns is null."""
    return reduce(operator.or_, (column_named(name).isNull() for name in columns))


def blank_to_null(raw_df: DataFrame) -> DataFrame:
    """Replace empty strings with null, matching the CSV reader's behaviour."""
    return raw_df.withColumns(
        {name: nullif(column_named(name), lit("")) for name in raw_df.columns}
    )


def drop_empty_rows(raw_df: DataFrame) -> DataFrame:
    """Drop the rows that are null in every column."""
    return raw_df.filter(coalesce(*map(column_named, raw_df.columns)).isNotNull())


def is_strictly_between(
    timestamp: Column, after: date | None, before: date | None
) -> Column:
    """Check a timestamp against optional exclusive bounds, each taken as 00:00 on its date."""
    in_range = lit(True)
    if after:
        in_range &= timestamp > lit(after.isoformat()).cast("timestamp_ntz")
    if before:
        in_range &= timestamp < lit(before.isoformat()).cast("timestamp_ntz")
    return in_range


def trim_by_date(
    raw_df: DataFrame,
    date_column: str = "date",
    after: date | None = None,
    before: date | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Filter to non-empty rows strictly between the bounds and format their dates as 'yyyy-MM-dd'.

    The comparison includes the time of day, so 10:00 on the `after` date is kept. Rows with
    unparseable dates are dropped if either bound is set, and otherwise kept with a null date.
    """
    filtered = raw_df.filter(
        passes_date_filter(raw_df.columns, date_column, after, before, date_format)
    )
    return filtered.withColumn(
        date_column,
        format_iso_date(parse_moment(column_named(date_column), date_format)),
    )


def passes_date_filter(
    columns: Sequence[str],
    date_column: str,
    after: date | None,
    before: date | None,
    date_format: str | None = None,
) -> Column:
    """Return the `trim_by_date` predicate: within the bounds and non-null in at least one of `columns`."""
    in_range = is_strictly_between(
        parse_moment(column_named(date_column), date_format), after, before
    )
    return coalesce(*map(column_named, columns)).isNotNull() & in_range


def reformat_compact_dates(raw_df: DataFrame, date_column: str = "date") -> DataFrame:
    """Convert yyyyMMdd dates to 'yyyy-MM-dd' and NaN strings to null; an invalid date fails the job."""
    # Use a regex because the first call to `lower` in each JVM spends seconds loading Unicode tables.
    cleaned_columns = {
        name: when(~column_named(name).rlike(r"(?i)\Anan\z"), column_named(name))
        for name in raw_df.columns
    }
    cleaned_columns[date_column] = format_iso_date(
        require_compact_date(column_named(date_column))
    )
    return raw_df.withColumns(cleaned_columns)


def coerce_types(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Cast `date` to date and all other non-key columns to double; an unparseable value fails the job."""
    target_types = {
        name: "date" if name == "date" else "double"
        for name in df.columns
        if name not in keys
    }
    return df.withColumns(
        {
            name: strict_cast(column_named(name), target_types[name], name)
            for name, current_type in df.dtypes
            if target_types.get(name, current_type) != current_type
        }
    )
