"""Parsing and validation of raw meter CSV rows, in which every column is a string."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from demandcast.functions.dates import parse_moment
from demandcast.functions.numbers import parse_number
from demandcast.operators.cleaning import drop_empty_rows, is_strictly_between
from demandcast.operators.readings import key_rejection_reason
from demandcast.period import Period
from demandcast.schemas import MALFORMED_COLUMN, READING_KEY


def parse_rows(raw_df: DataFrame, period: Period) -> DataFrame:
    """Add the parsed `day` and `value`, and the first rejection `reason`, if any."""
    rejection_reasons = [
        key_rejection_reason(period, col("day")),
        when(col("kwhr").isNotNull() & col("value").isNull(), "bad_number"),
    ]
    if MALFORMED_COLUMN in raw_df.columns:
        rejection_reasons.insert(
            0, when(col(MALFORMED_COLUMN).isNotNull(), "malformed_row")
        )
    parsed_columns = {
        "day": parse_moment(col("date")).cast("date"),
        "value": parse_number(col("kwhr")),
    }
    return raw_df.withColumns(parsed_columns).withColumn(
        "reason", coalesce(*rejection_reasons)
    )


def parse_untrimmed_rows(raw_df: DataFrame, period: Period) -> DataFrame:
    """Apply `parse_rows` to a raw export, skipping empty and out-of-range rows but not unparseable dates."""
    in_range = is_strictly_between(
        parse_moment(col("date")), period.day_before, period.day_after
    )
    return parse_rows(
        drop_empty_rows(raw_df).filter(coalesce(in_range, lit(True))), period
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return valid rows as typed readings, without deduplicating."""
    valid_rows = parsed.filter(col("reason").isNull())
    return valid_rows.select(
        "household_id", col("day").alias("date"), col("value").alias("kwhr")
    )


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return invalid rows with their original values and rejection `reason`."""
    return parsed.dropna(subset="reason").drop("day", "value")


def max_reading_per_key(parsed: DataFrame) -> DataFrame:
    """Return the maximum `kwhr` and the count (`n_rows`) of each key's valid rows."""
    return (
        accepted_rows(parsed)
        .groupBy(*READING_KEY)
        .agg(F.max("kwhr").alias("kwhr"), count("*").alias("n_rows"))
    )


def invalid_or_duplicate_rows(
    parsed: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Return parsed rows that are invalid or whose key is in `duplicate_keys`."""
    duplicate_flags = duplicate_keys.select(
        "household_id", col("date").alias("day"), lit(True).alias("is_repeated")
    )
    flagged = parsed.join(duplicate_flags, ["household_id", "day"], "left")
    return flagged.filter(col("reason").isNotNull() | col("is_repeated")).select(
        parsed.columns
    )


def rows_to_quarantine(candidates: DataFrame) -> DataFrame:
    """Return all candidates with their `reason`, except one valid row with the maximum value per key.

    Both steps partially aggregate before the shuffle, so a hot key cannot cause skew.
    """
    tiebreak_columns = [name for name in candidates.columns if name != "value"]
    by_key = candidates.filter(col("reason").isNull()).groupBy("household_id", "day")
    deduplicated = by_key.agg(
        F.max(struct("value", *tiebreak_columns)).alias("chosen")
    ).select("chosen.*")
    quarantined = candidates.exceptAll(deduplicated.select(candidates.columns))
    return rejected_rows(quarantined.fillna({"reason": "repeated_key"}))
