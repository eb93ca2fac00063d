"""Evaluation of external forecasters' predictions against actual readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, struct, year

from demandcast.functions import metrics
from demandcast.functions.numbers import valid_measurement_or_null
from demandcast.operators.readings import has_valid_key, latest_readings
from demandcast.period import Period
from demandcast.schemas import READING_KEY


def filter_eligible_forecasts(forecast_log: DataFrame, period: Period) -> DataFrame:
    """Return complete forecasts issued before their target date, renaming `target_date` to `date`.

    Forecasts with an invalid id or date cannot match a reading, so they are filtered out early.
    """
    forecasts = forecast_log.select(
        "forecaster",
        "household_id",
        col("target_date").alias("date"),
        "issued_at",
        valid_measurement_or_null(col("predicted")).alias("predicted"),
    )
    return forecasts.dropna().filter(
        has_valid_key(period) & (col("issued_at").cast("date") < col("date"))
    )


def standing_forecasts(counting: DataFrame) -> DataFrame:
    """Return the latest forecast per forecaster, household and date. Results can be unioned and deduplicated again."""
    return (
        counting.groupBy("date", "household_id", "forecaster")
        .agg(F.max(struct("issued_at", "predicted")).alias("last"))
        .select("forecaster", *READING_KEY, "last.*")
    )


def paired(standing: DataFrame, readings: DataFrame) -> DataFrame:
    """Inner join forecasts to readings with a non-null `kwhr`."""
    return standing.join(readings.dropna(subset="kwhr"), list(READING_KEY))


def score_forecasts(
    standing: DataFrame, readings: DataFrame, *group_columns: str | Column
) -> DataFrame:
    """Join forecasts to actuals and compute error metrics by forecaster and `group_columns`."""
    return (
        paired(standing, readings)
        .groupBy("forecaster", *group_columns)
        .agg(
            count("*").alias("n_pairs"),
            metrics.mae("kwhr", "predicted").alias("mae"),
            metrics.bias("kwhr", "predicted").alias("bias"),
            metrics.r2("kwhr", "predicted").alias("r2"),
        )
    )


def monthly_accuracy(
    forecast_log: DataFrame, deliveries: DataFrame, period: Period
) -> DataFrame:
    """Score each forecaster by month. Deliveries for dates without forecasts are dropped before the shuffle."""
    target_dates = (
        forecast_log.select(col("target_date").alias("date"))
        .filter(period.contains(col("date")))
        .distinct()
    )
    readings = latest_readings(
        deliveries.join(period.lookup(target_dates), "date", "left_semi"), period
    )
    latest_forecasts = standing_forecasts(
        filter_eligible_forecasts(forecast_log, period)
    )
    return score_forecasts(
        latest_forecasts,
        readings,
        year("date").alias("year"),
        month("date").alias("month"),
    )
