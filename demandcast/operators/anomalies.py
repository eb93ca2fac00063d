"""Detect readings that are outliers relative to the household's recent consumption."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    shiftright,
    size,
    sort_array,
    transform,
    unix_date,
    when,
)

from demandcast.schemas import READING_KEY

# Values are compared as fixed-point integers (1e-9 kWh) so rounding errors cannot affect the result.
_UNITS_PER_KWH = 10**9


def anomalous_readings(
    readings: DataFrame,
    history_days: int = 30,
    min_history: int = 14,
    mad_threshold: int = 6,
) -> DataFrame:
    """Return readings more than `mad_threshold` median absolute deviations (MAD) from the trailing median.

    Readings with fewer than `min_history` values in the preceding `history_days` days are skipped.
    For an even number of values, the lower median is used.
    """
    units = col("units")
    median = col("median")
    mad = col("spread")
    window = (
        Window.partitionBy("household_id")
        .orderBy(unix_date("date"))
        .rangeBetween(-history_days, -1)
    )
    kwh_decimal = col("kwhr").cast("decimal(18,9)")
    scaled = readings.dropna(subset="kwhr").withColumn(
        "units", (kwh_decimal * _UNITS_PER_KWH).cast("long")
    )
    eligible = scaled.withColumn("history", collect_list(units).over(window)).filter(
        size("history") >= min_history
    )
    # Use explode so the median is evaluated once per row instead of once per absolute deviation.
    with_median = eligible.withColumn("median", explode(array(_median(col("history")))))
    with_mad = with_median.withColumn(
        "spread", _median(transform("history", lambda value: F.abs(value - median)))
    )
    return with_mad.filter(
        F.abs(units - median) > mad.cast("decimal(19,0)") * mad_threshold
    ).select(
        *READING_KEY,
        _to_kwh(units).alias("kwhr"),
        when(units > median, "high").otherwise("low").alias("kind"),
        size("history").alias("n_history"),
        _to_kwh(median).alias("median_kwhr"),
        _to_kwh(mad).alias("spread_kwhr"),
    )


def _median(values: Column) -> Column:
    """Return the lower median of an array, which must have the same length as the `history` column."""
    return sort_array(values)[shiftright(size("history") - 1, 1)]


def _to_kwh(units: Column) -> Column:
    return (units.cast("decimal(19,0)") / _UNITS_PER_KWH).cast("double")
