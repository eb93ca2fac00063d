"""Deduplicate raw meter deliveries to one reading per household and day.

A factory-default id shared by many meters can heavily skew the data, so deduplication uses
an aggregate, which benefits from partial aggregation before the shuffle, instead of a window.
Afterwards each household has at most one row per day and is safe to window or group by.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, struct, when

from demandcast.functions.numbers import valid_measurement_or_null
from demandcast.period import Period
from demandcast.schemas import HOUSEHOLD_KEY, MAX_ID_LENGTH, READING_KEY
from demandcast.session import find_skewed_keys, spread


def has_valid_key(period: Period | None) -> Column:
    """Check for a valid id length and a date in the period (any non-null date if `period` is None)."""
    date_col = col("date")
    has_valid_date = period.contains(date_col) if period else date_col.isNotNull()
    return has_valid_date & length("household_id").between(1, MAX_ID_LENGTH)


def key_rejection_reason(period: Period, date_col: Column) -> Column:
    """Return the rejection reason for an invalid id or date, or null if both are valid."""
    id_length = length("household_id")
    return (
        when(date_col.isNull(), "bad_date")
        .when(id_length.isNull() | (id_length == 0), "missing_id")
        .when(id_length > MAX_ID_LENGTH, "long_id")
        .when(~period.contains(date_col), "outside_calendar")
    )


def version() -> Column:
    """Return the sort key for versions of a reading: arrival time, then value, with nulls first."""
    return struct("received_at", "kwhr")


def accepted_deliveries(deliveries: DataFrame, period: Period | None) -> DataFrame:
    """Return the deliveries with a valid key, replacing invalid measurements with null."""
    return deliveries.filter(has_valid_key(period)).select(
        *READING_KEY,
        valid_measurement_or_null(col("kwhr")).alias("kwhr"),
        "received_at",
        lit(1).cast("bigint").alias("n_deliveries"),
    )


def rejected_deliveries(deliveries: DataFrame, period: Period) -> DataFrame:
    """Return the deliveries with an invalid key, adding a rejection `reason` column."""
    return deliveries.withColumn(
        "reason", key_rejection_reason(period, col("date"))
    ).dropna(subset="reason")


def newest_versions(
    accepted: DataFrame, key_order: Sequence[str] = ("date", "household_id")
) -> DataFrame:
    """Return the latest version of each reading and its delivery count. Tasks sort by `key_order`.

    Results from separate batches can be unioned and re-aggregated in any order.
    """
    return (
        accepted.groupBy(*key_order)
        .agg(
            F.max(version()).alias("newest"),
            F.sum("n_deliveries").alias("n_deliveries"),
        )
        .select(*READING_KEY, "newest.kwhr", "newest.received_at", "n_deliveries")
    )


def latest_readings(deliveries: DataFrame, period: Period | None) -> DataFrame:
    """Return the latest delivered `kwhr` for each household and day, even if it is null."""
    return newest_versions(accepted_deliveries(deliveries, period)).select(
        *READING_KEY, "kwhr"
    )


def readings_by_household(deliveries: DataFrame, period: Period) -> DataFrame:
    """Return the rows of `latest_readings`, partitioned by household and sized for feature generation.

    Most readings have no duplicates, so partial aggregation would sort entire input splits for little
    benefit. Only skewed ids are pre-aggregated; all others are shuffled once.
    """
    accepted = accepted_deliveries(deliveries, period)
    skewed_keys = find_skewed_keys(accepted, HOUSEHOLD_KEY)
    pre_aggregated = newest_versions(
        accepted.join(skewed_keys, "household_id", "left_semi")
    )
    versions = accepted.join(skewed_keys, "household_id", "left_anti").unionByName(
        pre_aggregated
    )
    # This key order lets downstream per-household windows reuse the sort.
    readings = newest_versions(
        spread(versions, HOUSEHOLD_KEY, deliveries.count()), READING_KEY
    )
    return readings.select(*READING_KEY, "kwhr")


def with_area(df: DataFrame, households: DataFrame) -> DataFrame:
    """Add each household's `area_id`, or null if the households table has none.

    That table grows with the data, so Spark chooses the join strategy from its measured size.
    """
    return df.join(households.select("household_id", "area_id"), "household_id", "left")
