"""Data quality checks for key, calendar and range constraints, which Parquet does not enforce."""

from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    length,
    lit,
    pmod,
    shiftright,
    struct,
    to_json,
    unix_date,
    when,
)
from pyspark.sql.types import DecimalType

from demandcast.errors import IntegrityError
from demandcast.functions.numbers import exact_sum, valid_measurement_or_null
from demandcast.operators.cleaning import any_null
from demandcast.period import Period
from demandcast.schemas import CITY_MEAN_TYPE, MAX_ID_LENGTH


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that contain a null or are duplicated, with `reason` and `n_rows`."""
    has_null = any_null(keys)
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("n_rows"))
        .filter(has_null | (col("n_rows") > 1))
        .select(
            *keys,
            when(has_null, "null_key").otherwise("repeated_key").alias("reason"),
            "n_rows",
        )
    )


def outside_calendar(
    df: DataFrame, calendar: DataFrame, date_column: str = "date"
) -> DataFrame:
    """Return rows with a non-null `date` whose parsed value in `date_column` is not in the calendar."""
    calendar_dates = calendar.select(col("date").alias(date_column))
    return df.filter(col("date").isNotNull()).join(
        calendar_dates, date_column, "left_anti"
    )


def find_overlong_ids(df: DataFrame) -> DataFrame:
    """Return rows whose household id exceeds the warehouse limit, with its `observed` length."""
    id_lengths = df.withColumn("observed", length("household_id").cast("double"))
    return id_lengths.filter(col("observed") > MAX_ID_LENGTH)


def find_overflowing_means(
    df: DataFrame, target_type: DecimalType = CITY_MEAN_TYPE
) -> DataFrame:
    """Return dates whose `observed` mean `kwhr` would overflow `target_type` after rounding."""
    limit = 10 ** (target_type.precision - target_type.scale) - Decimal(5).scaleb(
        -target_type.scale - 1
    )
    value = valid_measurement_or_null(col("kwhr"))
    overflows = F.abs(exact_sum(value)) >= count(value) * lit(limit)
    by_date = df.dropna(subset="date").groupBy("date")
    return (
        by_date.agg(avg(value).alias("observed"), overflows.alias("overflows"))
        .filter("overflows")
        .drop("overflows")
    )


def make_table_validator(
    keys: Sequence[str], period: Period | None = None
) -> Callable[[DataFrame], None]:
    """Return a validator that raises `IntegrityError` on key violations; a valid table is scanned once.

    The key must be unique and non-null, its household id within the length limit, and its date in `period`.
    """
    rules = {"null key": any_null(keys), "repeated key": col("count") > 1}
    if "household_id" in keys:
        rules["overlong id"] = length("household_id") > MAX_ID_LENGTH
    if period:
        rules["date outside the calendar"] = ~period.contains(col("date"))
    violated_rule = coalesce(
        *(when(is_violated, rule) for rule, is_violated in rules.items())
    )

    def is_valid(df: DataFrame) -> bool:
        """Check keys using a bitmap of dates, so only one row per series and 64-day bucket is shuffled."""
        epoch_day = unix_date("date")
        day_bit = call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(epoch_day, lit(64))
        )
        is_invalid_row = reduce(
            or_,
            (
                is_violated
                for rule, is_violated in rules.items()
                if rule != "repeated key"
            ),
        )
        buckets = df.groupBy(
            *(name for name in keys if name != "date"), shiftright(epoch_day, 6)
        )
        has_violation = bool_or(is_invalid_row) | (
            count("*") > bit_count(bit_or(day_bit))
        )
        return (
            buckets.agg(has_violation.alias("is_broken")).filter("is_broken").count()
            == 0
        )

    def validate(df: DataFrame) -> None:
        if "date" in keys and ("date", "date") in df.dtypes and is_valid(df):
            return
        checked_keys = (
            df.groupBy(*keys)
            .count()
            .select(violated_rule.alias("rule"), to_json(struct(*keys)).alias("key"))
        )
        violations = (
            checked_keys.dropna(subset="rule")
            .groupBy("rule")
            .agg(count("*"), F.min("key"))
            .collect()
        )
        if violations:
            raise IntegrityError(
                "; ".join(
                    f"{rule}: {n}, such as {example}"
                    for rule, n, example in sorted(violations)
                )
            )

    return validate
