"""Date parsing and day labels, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    datediff,
    expr,
    lit,
    raise_error,
    to_timestamp_ntz,
    trim,
    try_to_timestamp,
    weekday,
    when,
)

DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
SATURDAY = 5


def parse_compact_date(value: Column) -> Column:
    """Parse a yyyyMMdd number or string as a date, returning null if it is invalid."""
    text = value.cast("string")
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_text.try_cast("date"))


def require_compact_date(value: Column) -> Column:
    """Like `parse_compact_date`, but fail the job on an invalid non-null value."""
    message = concat(lit("not a yyyyMMdd date: "), value.cast("string"))
    return when(
        value.isNotNull(), coalesce(parse_compact_date(value), raise_error(message))
    )


def parse_moment(text: Column, date_format: str | None = None) -> Column:
    """Parse 'yyyy-MM-dd' with an optional 'HH:mm:ss' as timestamp_ntz, returning null if invalid.

    Other formats require a `date_format` and are never inferred, since 01/02/2013 is ambiguous.
    """
    if date_format:
        parse_args = (trim(text), lit(date_format))
        return when(
            try_to_timestamp(*parse_args).isNotNull(), to_timestamp_ntz(*parse_args)
        )
    is_iso_format = text.rlike(rf"\A *{DAY_PATTERN}(?:{TIME_PATTERN})? *\z")
    return when(is_iso_format, text.try_cast("timestamp_ntz"))


def format_iso_date(value: Column) -> Column:
    """Format a date or timestamp as a 'yyyy-MM-dd' string."""
    return value.cast("date").cast("string")


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Return true where the date column is in `dates`.

    The list is sent to Spark as one SQL expression, since `isin` would send each date separately.
    """
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"{column} IN ({literals})") if literals else lit(False)


def weekend_flag(day: Column) -> Column:
    """Return 1 for Saturdays and Sundays, and 0 for other days."""
    return (weekday(day) >= SATURDAY).cast("int")


def day_type(is_weekend: Column) -> Column:
    """Return 'Weekend' where the flag is 1, and 'Weekday' otherwise."""
    return when(is_weekend == 1, "Weekend").otherwise("Weekday")


def delay_in_days(received_at: Column, usage_date: Column) -> Column:
    """Return the days from the usage date to the arrival date; clock skew can make this negative."""
    return datediff(received_at.cast("date"), usage_date)
