"""Column expressions for strings and arrays that run in near-linear time in the input length."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    concat,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    translate,
    zip_with,
)

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda references it for every element."""
    return transform(F.array(value), lambda x: body(x))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1)."""
    return (shiftrightunsigned(hash_value, 12) + 0.5) / 2.0**52


def map_sliding_windows(
    values: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply `combine` to each sliding window of `width` elements; shorter inputs yield an empty array."""

    def map_windows(array: Column) -> Column:
        first_elements = F.slice(array, 1, greatest(size(array) - (width - 1), lit(0)))
        return transform(
            first_elements,
            lambda first, i: combine(first, *(array[i + k] for k in range(1, width))),
        )

    return let(values, map_windows)


def total(values: Column, zero: float = 0) -> Column:
    return aggregate(values, lit(zero), lambda acc, x: acc + x)


def running_totals(values: Column) -> Column:
    """Compute the prefix sums of an integer array using a Hillis-Steele scan."""

    def add_shifted(sums: Column, step: Column) -> Column:
        shifted = concat(array_repeat(lit(0), F.pow(lit(2), step).cast("int")), sums)
        return zip_with(sums, F.slice(shifted, 1, size(sums)), lambda x, y: x + y)

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(steps, array, add_shifted)

    return let(values.cast("array<int>"), scan)
