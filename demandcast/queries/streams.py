"""Streaming queries over the raw tables' files. Reruns with the same `output_dir` process only new files."""

from pyspark.sql import DataFrame, SparkSession

from demandcast.plans.study import Study
from demandcast.sources.inputs import read_input, stream_input
from demandcast.streaming.forecasts import ForecastScores, NextDayForecasts
from demandcast.streaming.readings import (
    AreaRollingWeekStats,
    ArrivalMonitor,
    DailyAverage,
    ReadingsUpsert,
)


def stream_energy_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the stream of meter readings into the readings table."""
    return ReadingsUpsert(spark, output_dir).catch_up(
        stream_input(spark, data_dir, "energy")
    )


def stream_daily_average(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the city's daily mean, handling late, duplicate and corrected readings."""
    return DailyAverage(spark, output_dir).catch_up(
        stream_input(spark, data_dir, "energy")
    )


def stream_area_rolling_week(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each area's trailing seven-day mean and peak."""
    job = AreaRollingWeekStats(
        spark, read_input(spark, data_dir, "households"), output_dir
    )
    return job.catch_up(stream_input(spark, data_dir, "energy"))


def stream_next_day_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh each household's latest features and next-day forecast as its readings arrive."""
    study = Study(spark, data_dir)
    job = NextDayForecasts(spark, study.saved_model, study.weather, output_dir)
    return job.catch_up(stream_input(spark, data_dir, "energy")).select(
        "household_id",
        "as_of",
        "forecast_date",
        "consumption",
        "lag_7",
        "rm_30",
        "method",
        "y_pred",
    )


def stream_forecast_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each forecaster's daily error from the streams of readings and issued forecasts."""
    streams = (
        stream_input(spark, data_dir, name) for name in ("energy", "forecast_log")
    )
    return ForecastScores(spark, output_dir).catch_up(*streams)


def stream_late_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each day's incoming readings, and how many were late, incomplete or future-dated."""
    return ArrivalMonitor(spark, output_dir).catch_up(
        stream_input(spark, data_dir, "energy")
    )
