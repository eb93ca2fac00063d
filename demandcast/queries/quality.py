"""Data quality checks for constraint violations, gaps, late arrivals and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from demandcast.functions.dates import parse_compact_date
from demandcast.operators import audits, estimates, gaps, integrity
from demandcast.operators.anomalies import anomalous_readings
from demandcast.operators.calendar import build_calendar, date_spine
from demandcast.operators.features import audit_feature_coverage
from demandcast.period import get_session_period
from demandcast.plans.study import Study
from demandcast.schemas import DATE_KEY, READING_KEY
from demandcast.sources.inputs import read_input


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the primary keys in the raw meter and weather data that are duplicated or contain a null."""
    energy = integrity.find_key_violations(
        read_input(spark, data_dir, "energy"), READING_KEY
    )
    weather = integrity.find_key_violations(
        read_input(spark, data_dir, "weather"), DATE_KEY
    )
    return _union_violations(energy, weather, "reason", "n_rows")


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw meter and weather rows whose date is not in the calendar."""
    period = get_session_period(spark)
    calendar = period.lookup(date_spine(spark, period))
    energy = read_input(spark, data_dir, "energy")
    weather = read_input(spark, data_dir, "weather").withColumn(
        "day", parse_compact_date(col("date"))
    )
    return _union_violations(
        integrity.outside_calendar(energy, calendar),
        integrity.outside_calendar(weather, calendar, "day"),
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the IDs and daily means that exceed the limits of the warehouse's column types."""
    energy = read_input(spark, data_dir, "energy")
    id_violations = integrity.find_overlong_ids(energy).select(
        lit("id_too_long").alias("rule"), *READING_KEY, "observed"
    )
    mean_violations = integrity.find_overflowing_means(energy).withColumn(
        "rule", lit("mean_overflow")
    )
    return id_violations.unionByName(mean_violations, allowMissingColumns=True)


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the households that reported on each date, to help choose the analysis period."""
    return audits.daily_coverage(
        read_input(spark, data_dir, "energy"), get_session_period(spark)
    )


def covered_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar for the longest contiguous date range with sufficient coverage and plausible readings."""
    period = audits.find_longest_covered_period(daily_coverage(spark, data_dir))
    return (
        build_calendar(spark, period)
        if period
        else build_calendar(spark, get_session_period(spark)).limit(0)
    )


def energy_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw readings by load outcome: loaded, superseded by another version, or rejected with a reason."""
    return audits.count_load_outcomes(
        read_input(spark, data_dir, "energy"), get_session_period(spark)
    )


def household_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each household's meter sends duplicate, conflicting or late readings."""
    return audits.delivery_audit(read_input(spark, data_dir, "energy"))


def daily_average_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much late and corrected readings changed each daily mean from its initial value."""
    return audits.mean_revisions(
        read_input(spark, data_dir, "energy"), get_session_period(spark)
    )


def household_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges with missing values, which row-based lags skip."""
    return gaps.find_gaps(Study(spark, data_dir).readings)


def household_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers relative to each household's recent consumption, such as spikes, sign errors and outages."""
    return anomalous_readings(Study(spark, data_dir).readings)


def household_fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each household's daily series by imputing values from neighbouring days."""
    return gaps.fill_gaps(Study(spark, data_dir).readings)


def feature_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each calendar date appears in the daily feature table, with the reason if it is dropped."""
    study = Study(spark, data_dir)
    return audit_feature_coverage(
        study.city_series, study.weather, date_spine(spark, study.period)
    )


def approx_active_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many households reported in each week, each month and the whole period."""
    return estimates.active_households(
        read_input(spark, data_dir, "energy"), get_session_period(spark)
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IDs in the meter feed, such as a factory default ID."""
    return estimates.find_heavy_hitters(read_input(spark, data_dir, "energy"))


def _union_violations(
    energy: DataFrame, weather: DataFrame, *detail_cols: str
) -> DataFrame:
    date_text = col("date").cast("string").alias("date_text")
    energy = energy.select(
        lit("energy").alias("table_name"), "household_id", date_text, *detail_cols
    )
    weather = weather.select(
        lit("weather").alias("table_name"), date_text, *detail_cols
    )
    return energy.unionByName(weather, allowMissingColumns=True)
