"""Consumption reports. A `series` holds `consumption` by date, either city-wide or per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    date_add,
    date_sub,
    desc,
    explode,
    month,
    row_number,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
    year,
)
from pyspark.sql.types import DecimalType

from demandcast.functions.dates import day_type
from demandcast.functions.numbers import exact_mean, exact_sum
from demandcast.operators.weather import get_weather_join_keys
from demandcast.period import Period
from demandcast.schemas import CITY_MEAN_TYPE, GROUP_MEAN_TYPE, MEAN_TEMPERATURE_TYPE


def daily_means(
    readings: DataFrame,
    keys: Sequence[str] = (),
    mean_type: DecimalType = GROUP_MEAN_TYPE,
) -> DataFrame:
    """Compute daily mean `consumption`, with counts of readings and non-null values."""
    return readings.groupBy(*keys, "date").agg(
        exact_mean(col("kwhr"), mean_type).alias("consumption"),
        count("*").alias("n_households"),
        count("kwhr").alias("n_values"),
    )


def city_average(readings: DataFrame) -> DataFrame:
    """Compute the city's daily mean consumption. Decimal overflow fails the job."""
    return daily_means(readings, mean_type=CITY_MEAN_TYPE).select("date", "consumption")


def monthly_summary(
    series: DataFrame, weather: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute monthly mean consumption and temperature over the days that have weather data."""
    return (
        series.join(weather, get_weather_join_keys(weather, keys))
        .groupBy(*keys, year("date").alias("year"), month("date").alias("month"))
        .agg(
            exact_mean(col("consumption"), _mean_type(keys)).alias("avg_consumption"),
            exact_mean(col("mean_temp"), MEAN_TEMPERATURE_TYPE).alias("avg_temp"),
            count("*").alias("total_days"),
        )
    )


def extremes(
    series: DataFrame, weather: DataFrame, calendar: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the 'Highest' and 'Lowest' consumption days, including ties, with temperature and calendar flags.

    Extremes are computed over the full series, so one without weather data is dropped, not replaced.
    """
    series_window = Window.partitionBy(*keys)
    value = col("consumption")
    flagged = series.withColumns(
        {
            "is_highest": value == F.max(value).over(series_window),
            "is_lowest": value == F.min(value).over(series_window),
        }
    )
    labels = array(when(col("is_highest"), "Highest"), when(col("is_lowest"), "Lowest"))
    return (
        flagged.filter(col("is_highest") | col("is_lowest"))
        .withColumn("type", explode(array_compact(labels)))
        .join(weather, get_weather_join_keys(weather, keys))
        .join(calendar.select("date", "is_weekend", "is_holiday"), "date")
        .select(
            *keys,
            "type",
            "date",
            "consumption",
            "mean_temp",
            "is_weekend",
            "is_holiday"
        )
    )


def weekday_vs_weekend(
    series: DataFrame, calendar: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute mean consumption and day counts for weekdays and weekends, as defined by the calendar."""
    flagged = series.join(calendar.select("date", "is_weekend"), "date")
    return flagged.groupBy(*keys, day_type(col("is_weekend")).alias("day_type")).agg(
        exact_mean(col("consumption"), _mean_type(keys)).alias("avg_consumption"),
        count("*").alias("total_days"),
    )


def city_monthly_summary(series: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the city's monthly report in chronological order."""
    return monthly_summary(series, weather).drop("total_days").orderBy("year", "month")


def city_extremes(
    series: DataFrame, weather: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the city's highest and lowest consumption days, highest first."""
    extreme_days = extremes(series, weather, calendar).withColumnRenamed(
        "consumption", "avg_kwh"
    )
    return extreme_days.orderBy(desc("avg_kwh"), "type", "date")


def city_weekday_vs_weekend(series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the city's weekday and weekend means, weekdays first."""
    return weekday_vs_weekend(series, calendar).orderBy("day_type")


def holiday_effect(
    readings: DataFrame, calendar: DataFrame, period: Period, max_offset_days: int = 28
) -> DataFrame:
    """Compare each holiday's mean consumption with a baseline for the same households.

    The baseline uses non-holiday calendar dates with the same `dow` within `max_offset_days` of the holiday.
    """
    holidays = calendar.filter(col("is_holiday") == 1).select(
        col("date").alias("holiday"), "dow", "is_weekend"
    )
    date_range = sequence(
        date_sub("holiday", max_offset_days), date_add("holiday", max_offset_days)
    )
    on_holiday = col("date") == col("holiday")
    candidate_days = holidays.withColumn("date", explode(date_range))
    same_dow_days = candidate_days.join(
        calendar.select("date", "dow", "is_holiday"), ["date", "dow"]
    )
    comparison_days = period.lookup(
        same_dow_days.filter(on_holiday | (col("is_holiday") == 0))
    )
    household_means = (
        readings.join(comparison_days, "date")
        .groupBy("holiday", "dow", "is_weekend", "household_id")
        .agg(
            avg(when(on_holiday, col("kwhr"))).alias("own"),
            avg(when(~on_holiday, col("kwhr"))).alias("usual"),
        )
        .dropna(subset=["own", "usual"])
    )
    return household_means.groupBy(
        col("holiday").alias("date"), "dow", "is_weekend"
    ).agg(
        count("*").alias("n_households"),
        avg("own").alias("holiday_kwhr"),
        avg("usual").alias("usual_kwhr"),
        (avg("own") - avg("usual")).alias("extra_kwhr"),
    )


def temperature_response(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit a least-squares regression of `kwhr` on `mean_temp` per household and compute their correlation."""
    observations = readings.join(weather.select("date", "mean_temp"), "date").dropna(
        subset=["kwhr", "mean_temp"]
    )
    temperature_varies = F.min("mean_temp") < F.max("mean_temp")
    consumption_varies = F.min("kwhr") < F.max("kwhr")
    covariance = covar_pop("kwhr", "mean_temp")
    slope = when(
        consumption_varies, try_divide(covariance, var_pop("mean_temp"))
    ).otherwise(0.0)
    intercept = when(
        consumption_varies, avg("kwhr") - slope * avg("mean_temp")
    ).otherwise(F.min("kwhr"))
    correlation = try_divide(covariance, sqrt(var_pop("mean_temp") * var_pop("kwhr")))
    return observations.groupBy("household_id").agg(
        count("*").alias("n_days"),
        when(temperature_varies, slope).alias("slope"),
        when(temperature_varies, intercept).alias("intercept"),
        when(temperature_varies & consumption_varies, correlation).alias("correlation"),
    )


def largest_consumers(area_readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` households by total consumption for each area and month.

    Spark applies the rank limit in every task before the shuffle, so even the largest area
    shuffles only `top_n` candidates per task and month.
    """
    totals = (
        area_readings.filter(col("area_id").isNotNull() & col("kwhr").isNotNull())
        .groupBy(
            "area_id",
            year("date").alias("year"),
            month("date").alias("month"),
            "household_id",
        )
        .agg(exact_sum(col("kwhr")).alias("total_kwhr"), count("*").alias("n_days"))
    )
    rank_window = Window.partitionBy("area_id", "year", "month").orderBy(
        desc("total_kwhr"), "household_id"
    )
    return (
        totals.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .select(
            "area_id", "year", "month", "rank", "household_id", "total_kwhr", "n_days"
        )
    )


def monthly_totals(readings: DataFrame) -> DataFrame:
    """Compute monthly control totals for reconciling a load with its source."""
    return readings.groupBy(
        year("date").alias("year"), month("date").alias("month")
    ).agg(
        count("*").alias("n_rows"),
        count_distinct("household_id").alias("n_households"),
        count("kwhr").alias("n_values"),
        exact_sum(col("kwhr")).alias("total_kwhr"),
    )


def _mean_type(keys: Sequence[str]) -> DecimalType:
    return GROUP_MEAN_TYPE if keys else CITY_MEAN_TYPE
