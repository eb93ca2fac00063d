"""Measurement parsing and exact aggregates that do not depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DecimalType

# Values of this magnitude or more are meter error codes, not measurements.
MAX_MEASUREMENT = 1e9
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Holds any valid measurement to nine decimal places and still fits in a 64-bit long.
_EXACT_DECIMAL_TYPE = DecimalType(18, 9)


def valid_measurement_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN, infinite or an error code."""
    return when(F.abs(value) < MAX_MEASUREMENT, value)


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return when(F.abs(value) < float("inf"), value)


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null unless it is a valid measurement.

    A plain cast is too permissive: it also accepts 'NaN', '7d' and hexadecimal forms.
    """
    return when(
        text.rlike(rf"\A *{NUMBER_PATTERN} *\z"),
        valid_measurement_or_null(text.try_cast("double")),
    )


def strict_cast(value: Column, data_type: str, name: str) -> Column:
    """Cast a column, failing the job if a non-null value cannot be converted."""
    converted = value.try_cast(data_type)
    message = concat(lit(f"{name} is not a {data_type}: "), value.cast("string"))
    return when(value.isNotNull(), coalesce(converted, raise_error(message)))


def exact_sum(value: Column) -> Column:
    """Sum valid measurements as decimals, each rounded to nine places."""
    return F.sum(value.cast(_EXACT_DECIMAL_TYPE))


def rounded_quotient(total: Column, count: Column, result_type: DecimalType) -> Column:
    """Return `total / count` rounded once, half away from zero, or null if the count is 0.

    Decimal division would cause double rounding, which can change the last digit. Truncating
    the quotient with one extra digit preserves everything needed to round correctly. A quotient
    that overflows `result_type` fails the job.
    """
    digits = result_type.scale + 1
    truncated = when(count > 0, call_function("div", total * lit(10**digits), count))
    quotient = truncated.cast("decimal(19,0)") * lit(Decimal(1).scaleb(-digits))
    return strict_cast(quotient, result_type.simpleString(), "the mean")


def exact_mean(value: Column, result_type: DecimalType) -> Column:
    """Aggregate the non-null values into an exact mean, rounded once to `result_type`."""
    return rounded_quotient(exact_sum(value), F.count(value), result_type)


def mean_of_pair(left: Column, right: Column) -> Column:
    """Return the mean of two values, falling back to whichever is not null."""
    return coalesce((left + right) / 2, left, right)


def to_exact_decimal(value: Column) -> Column:
    """Cast a valid measurement or delta to decimal so it can be subtracted exactly from a running total."""
    return value.cast("decimal(25,15)")
