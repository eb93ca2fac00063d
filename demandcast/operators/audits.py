"""Audits of the raw meter feed: coverage, duplicates, delays and revisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_sub,
    desc,
    explode,
    lit,
    median,
    row_number,
    when,
)

from demandcast.functions.dates import delay_in_days
from demandcast.functions.numbers import exact_mean, finite_or_null
from demandcast.operators.cleaning import any_null
from demandcast.operators.readings import (
    accepted_deliveries,
    key_rejection_reason,
    latest_readings,
    version,
)
from demandcast.period import Period
from demandcast.schemas import GROUP_MEAN_TYPE

# A reading is due the day after its consumption date.
DUE_AFTER_DAYS = 1


def daily_coverage(
    deliveries: DataFrame, period: Period, min_values: int = 500
) -> DataFrame:
    """Return reading counts and summary statistics per date, including dates outside the period."""
    return (
        latest_readings(deliveries, period=None)
        .groupBy("date")
        .agg(
            count("*").alias("n_households"),
            count("kwhr").alias("n_values"),
            avg("kwhr").alias("mean_kwhr"),
            F.min("kwhr").alias("min_kwhr"),
            F.max("kwhr").alias("max_kwhr"),
            (count("kwhr") < min_values).cast("int").alias("is_thin"),
        )
        .withColumn("in_calendar", period.contains(col("date")).cast("int"))
    )


def find_longest_covered_period(
    coverage: DataFrame, min_count_ratio: float = 0.5, max_mean_ratio: float = 5
) -> Period | None:
    """Find the longest run of consecutive valid days in `daily_coverage` output, preferring the latest on ties.

    A day is valid if its value count is at least `min_count_ratio` times the median count, and
    its absolute mean is at most `max_mean_ratio` times the median absolute mean. This excludes
    both the first weeks of a rollout and days that report cumulative register totals.
    """
    days = coverage.filter(col("n_values") > 0).select(
        "date", "n_values", F.abs("mean_kwhr").alias("level")
    )
    global_window = Window.partitionBy()
    is_covered = col("n_values") >= min_count_ratio * median("n_values").over(
        global_window
    )
    is_plausible = col("level") <= max_mean_ratio * median("level").over(global_window)
    longest_run = (
        days.withColumn("is_ordinary", is_covered & is_plausible)
        .filter("is_ordinary")
        .withColumn("run", date_sub("date", row_number().over(Window.orderBy("date"))))
        .groupBy("run")
        .agg(
            count("*").alias("length"),
            F.min("date").alias("start"),
            F.max("date").alias("end"),
        )
        .orderBy(desc("length"), desc("end"))
        .first()
    )
    return Period(longest_run.start, longest_run.end) if longest_run else None


def count_load_outcomes(deliveries: DataFrame, period: Period) -> DataFrame:
    """Count deliveries by outcome: loaded, superseded or a rejection reason. Counts sum to the input row count."""
    key_counts = (
        deliveries.groupBy("date", "household_id")
        .count()
        .withColumn("fault", key_rejection_reason(period, col("date")))
    )
    is_loaded = col("fault").isNull().cast("bigint")
    drop_reason = coalesce("fault", lit("superseded"))
    outcome_counts = create_map(
        lit("loaded"), is_loaded, drop_reason, col("count") - is_loaded
    )
    return (
        key_counts.select(explode(outcome_counts).alias("outcome", "n_rows"))
        .groupBy("outcome")
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter(col("n_rows") > 0)
    )


def delivery_audit(deliveries: DataFrame) -> DataFrame:
    """Summarise duplicate readings, conflicting values and arrival delays per household.

    The median is computed from a histogram of delays to avoid sorting every row of a hot key.
    """
    rows = deliveries.filter(col("household_id").isNotNull())
    value = finite_or_null(col("kwhr"))
    has_date = col("date").isNotNull()
    duplicate_stats = (
        rows.groupBy("household_id", "date")
        .agg(
            count("*").alias("n_rows"), (F.min(value) < F.max(value)).alias("conflicts")
        )
        .groupBy("household_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("date").alias("n_dates"),
            count_if(has_date & col("conflicts")).alias("n_conflicts"),
        )
    )

    delay = delay_in_days(col("received_at"), col("date")).alias("delay")
    cumulative_window = Window.partitionBy("household_id").orderBy("delay")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    delay_stats = (
        rows.filter(has_date & col("received_at").isNotNull())
        .groupBy("household_id", delay)
        .count()
        .withColumn(
            "past_half",
            2 * F.sum("count").over(cumulative_window)
            >= F.sum("count").over(full_window),
        )
        .groupBy("household_id")
        .agg(
            F.min(when(col("past_half"), col("delay"))).alias("median_delay"),
            F.max("delay").alias("max_delay"),
        )
    )
    return duplicate_stats.join(delay_stats, "household_id", "left")


def mean_revisions(deliveries: DataFrame, period: Period) -> DataFrame:
    """Compare each day's mean as of its due date with its final mean."""
    is_on_time = delay_in_days(col("received_at"), col("date")) <= DUE_AFTER_DAYS
    readings = (
        accepted_deliveries(deliveries, period)
        .groupBy("date", "household_id")
        .agg(
            F.max(when(is_on_time, version())).kwhr.alias("first"),
            F.max(version()).kwhr.alias("final"),
        )
    )
    return (
        readings.groupBy("date")
        .agg(
            count("first").alias("n_first"),
            count("final").alias("n_final"),
            exact_mean(col("first"), GROUP_MEAN_TYPE).alias("first_consumption"),
            exact_mean(col("final"), GROUP_MEAN_TYPE).alias("final_consumption"),
        )
        .withColumn("revision", col("final_consumption") - col("first_consumption"))
    )


def arrival_counts(deliveries: DataFrame) -> DataFrame:
    """Count total, incomplete, late and future-dated deliveries per arrival date."""
    delay = delay_in_days(col("received_at"), col("date"))
    is_incomplete = any_null(("household_id", "date", "kwhr"))
    return (
        deliveries.filter(col("received_at").isNotNull())
        .groupBy(col("received_at").cast("date").alias("arrival_date"))
        .agg(
            count("*").alias("n_rows"),
            count_if(is_incomplete).alias("n_incomplete"),
            count_if(delay > DUE_AFTER_DAYS).alias("n_late"),
            count_if(delay < 0).alias("n_future"),
            F.max(delay).alias("max_delay"),
        )
    )
