"""Gap detection and imputation for daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from demandcast.functions.numbers import mean_of_pair
from demandcast.schemas import HOUSEHOLD_KEY


def neighbour_mean(value_column: str, keys: Sequence[str | Column]) -> Column:
    """Return the mean of a series' non-null values on the previous and next calendar days."""
    window = Window.partitionBy(*keys).orderBy("date")

    def get_value_at(offset: int) -> Column:
        is_adjacent = lead("date", offset).over(window) == date_add("date", offset)
        return when(is_adjacent, lead(value_column, offset).over(window))

    return mean_of_pair(get_value_at(-1), get_value_at(1))


def find_gaps(readings: DataFrame) -> DataFrame:
    """Find each run of missing or null days between a household's non-null readings."""
    window = Window.partitionBy(*HOUSEHOLD_KEY).orderBy("date")
    non_null_readings = readings.withColumn(
        "position", row_number().over(window)
    ).dropna(subset="kwhr")
    previous_date = lag("date").over(window)
    return non_null_readings.select(
        *HOUSEHOLD_KEY,
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("date", 1).alias("gap_end"),
        (datediff("date", previous_date) - 1).alias("n_days"),
        (col("position") - lag("position").over(window) - 1).alias("n_null_days"),
    ).filter(col("n_days") > 0)


def fill_gaps(readings: DataFrame) -> DataFrame:
    """Build a continuous daily series per household, with a `status` of measured, filled or missing.

    Each reading is exploded into one row per day until the next reading, avoiding a calendar join.
    """
    next_date = lead("date").over(Window.partitionBy(*HOUSEHOLD_KEY).orderBy("date"))
    intervals = readings.withColumn("until", coalesce(date_sub(next_date, 1), "date"))
    exploded = intervals.select(
        "*", explode(sequence(lit(0), datediff("until", "date"))).alias("offset")
    )
    series = exploded.select(
        *HOUSEHOLD_KEY,
        date_add("date", "offset").alias("date"),
        when(col("offset") == 0, col("kwhr")).alias("measured"),
    ).withColumn(
        "kwhr", coalesce("measured", neighbour_mean("measured", HOUSEHOLD_KEY))
    )
    status = (
        when(col("measured").isNotNull(), "measured")
        .when(col("kwhr").isNotNull(), "filled")
        .otherwise("missing")
    )
    return series.select(*HOUSEHOLD_KEY, "date", "kwhr", status.alias("status"))
