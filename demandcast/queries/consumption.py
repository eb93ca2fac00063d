"""Consumption reports at city, area and household level."""

from pyspark.sql import DataFrame, SparkSession

from demandcast.ml.segments import cluster_profiles, weekly_profiles
from demandcast.operators import estimates, reports
from demandcast.operators.calendar import apply_calendar_changes
from demandcast.plans.study import Study, create_workspace
from demandcast.schemas import AREA_KEY, DATE_KEY, HOUSEHOLD_KEY


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the city's mean daily consumption and mean temperature for each month."""
    study = Study(spark, data_dir)
    return reports.city_monthly_summary(study.city_series, study.weather)


def consumption_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the city's days of highest and lowest consumption, with temperature and day flags."""
    study = Study(spark, data_dir)
    return reports.city_extremes(study.city_series, study.weather, study.calendar)


def weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the city's mean daily consumption on weekdays and at weekends."""
    study = Study(spark, data_dir)
    return reports.city_weekday_vs_weekend(study.city_series, study.calendar)


def holiday_effect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply manual overrides to the stored calendar and compare each holiday's consumption with non-holidays."""
    study, warehouse = create_workspace(spark, data_dir, output_dir)
    calendar_table = warehouse.table("date_definitions")
    updated_calendar = apply_calendar_changes(
        calendar_table.read() if calendar_table.exists() else study.calendar,
        study.raw("calendar_changes"),
    )
    return reports.holiday_effect(
        study.readings,
        warehouse.publish("date_definitions", updated_calendar, DATE_KEY),
        study.period,
    )


def household_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each household's mean daily consumption and the mean temperature for each month."""
    study = Study(spark, data_dir)
    return reports.monthly_summary(study.household_series, study.weather, HOUSEHOLD_KEY)


def household_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each household's days of highest and lowest consumption."""
    study = Study(spark, data_dir)
    extremes_df = reports.extremes(
        study.household_series, study.weather, study.calendar, HOUSEHOLD_KEY
    )
    return extremes_df.withColumnRenamed("consumption", "kwhr")


def household_weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each household's mean consumption on weekdays and at weekends."""
    study = Study(spark, data_dir)
    return reports.weekday_vs_weekend(
        study.household_series, study.calendar, HOUSEHOLD_KEY
    )


def household_temperature_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each household's consumption to outdoor temperature."""
    study = Study(spark, data_dir)
    return reports.temperature_response(study.readings, study.weather)


def household_profile_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster households by weekly load profile and publish the cluster centroids."""
    study, warehouse = create_workspace(spark, data_dir, output_dir)
    clusters = cluster_profiles(weekly_profiles(study.readings))
    warehouse.publish("profile_centres", clusters.centres)
    return clusters.members


def area_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings to a daily mean per area; unassigned households are grouped under a null area."""
    return Study(spark, data_dir).area_series.drop("n_values")


def area_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each area's mean daily consumption and local mean temperature for each month."""
    study = Study(spark, data_dir)
    return reports.monthly_summary(study.area_series, study.area_weather, AREA_KEY)


def area_largest_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten households by consumption for each area and month."""
    return reports.largest_consumers(Study(spark, data_dir).area_readings)


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of household consumption for each day."""
    return estimates.daily_quantiles(Study(spark, data_dir).readings)


def sampled_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily mean and its standard error from a 10% random sample of households."""
    study = Study(spark, data_dir)
    return estimates.sampled_daily_average(study.raw("energy"), study.period)
