"""The calendar dimension: date attributes, weekends and holidays in England and Wales."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    concat,
    date_add,
    date_sub,
    dayofmonth,
    dayofyear,
    explode,
    floor,
    lit,
    make_date,
    next_day,
    sequence,
    weekday,
    when,
)

from demandcast.functions.dates import weekend_flag
from demandcast.period import Period
from demandcast.schemas import DAY_ATTRIBUTES

# Years in which other days replaced the last Monday of May (2012: the Diamond Jubilee).
MOVED_SPRING_HOLIDAYS = {2012: (date(2012, 6, 4), date(2012, 6, 5))}


def with_date_parts(df: DataFrame) -> DataFrame:
    """Add `dow` (Monday is 0), `day`, `month`, `year`, `doy` and `is_weekend`, derived from `date`."""
    date_col = col("date")
    return df.withColumns(
        {
            "dow": weekday(date_col),
            "day": dayofmonth(date_col),
            "month": F.month(date_col),
            "year": F.year(date_col),
            "doy": dayofyear(date_col),
            "is_weekend": weekend_flag(date_col),
        }
    )


def date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row for each date in the period."""
    offsets = spark.range(period.days, numPartitions=1)
    days = offsets.select(
        date_add(lit(period.first), col("id").cast("int")).alias("date")
    )
    return days.filter(period.contains(col("date")))


def build_calendar(
    spark: SparkSession, period: Period, holidays: DataFrame | None = None
) -> DataFrame:
    """Build the period's calendar with date parts and weekend and holiday flags.

    Uses the dates in `holidays` if provided, otherwise the rule-based holidays.
    """
    if holidays is not None:
        return with_holiday_flag(
            with_date_parts(date_spine(spark, period)), holidays, period
        )
    year_dates = sequence(_date_in_year(1, 1), _date_in_year(12, 31))
    days = _holidays_by_year(spark, period).select(
        explode(year_dates).alias("date"), "holidays"
    )
    return (
        with_date_parts(days.filter(period.contains(col("date"))))
        .withColumn("is_holiday", array_contains("holidays", col("date")).cast("int"))
        .select("date", *DAY_ATTRIBUTES)
    )


def with_holiday_flag(
    days: DataFrame,
    holidays: DataFrame,
    period: Period,
    flag_column: str = "is_holiday",
) -> DataFrame:
    """Add a 0/1 flag for dates in both the period and `holidays`, ignoring duplicate holidays."""
    holiday_dates = (
        holidays.select("date").filter(period.contains(col("date"))).distinct()
    )
    return days.join(
        period.lookup(holiday_dates.withColumn(flag_column, lit(1))), "date", "left"
    ).fillna({flag_column: 0})


def apply_calendar_changes(calendar: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply manual overrides: add or remove holidays (removal takes precedence) and drop withdrawn dates."""
    change_type = col("change_type")
    holiday_override = F.min(
        when(change_type == "add_holiday", 1).when(change_type == "remove_holiday", 0)
    ).alias("revised")
    active_days = calendar.join(withdrawn_dates(changes), "date", "left_anti")
    joined = active_days.join(
        changes.groupBy("date").agg(holiday_override), "date", "left"
    )
    return joined.withColumn("is_holiday", coalesce("revised", "is_holiday")).select(
        calendar.columns
    )


def holidays(changes: DataFrame, period: Period) -> DataFrame:
    """Return the period's rule-based holidays with manual overrides applied (removal takes precedence)."""
    rule_holidays = _holidays_by_year(changes.sparkSession, period).select(
        explode("holidays").alias("date"), lit("rule").alias("change_type")
    )
    change_type = col("change_type")
    overrides = changes.filter(
        change_type.isin("add_holiday", "remove_holiday")
    ).select("date", "change_type")
    return (
        rule_holidays.unionByName(overrides)
        .filter(period.contains(col("date")))
        .groupBy("date")
        .agg(
            bool_or(change_type == "rule").alias("ruled"),
            bool_or(change_type == "remove_holiday").alias("removed"),
        )
        .filter(~col("removed"))
        .select(
            "date",
            when(col("ruled"), "rule").otherwise("added").alias("origin"),
            weekday("date").alias("dow"),
        )
    )


def withdrawn_dates(changes: DataFrame) -> DataFrame:
    """Return the distinct dates that manual overrides remove from the calendar."""
    return (
        changes.filter(col("change_type") == "withdraw")
        .select("date")
        .dropna()
        .distinct()
    )


def _holidays_by_year(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per year overlapping the period, with an array of its rule-based holidays."""
    years = spark.range(period.first.year, period.last.year + 1, numPartitions=1)
    years = _with_easter(years.select(col("id").cast("int").alias("year")))

    spring_holidays = array(_monday_after(_date_in_year(5, 24)))
    for year, moved_dates in MOVED_SPRING_HOLIDAYS.items():
        spring_holidays = when(col("year") == year, lit(list(moved_dates))).otherwise(
            spring_holidays
        )

    new_year = _date_in_year(1, 1)
    christmas = _date_in_year(12, 25)
    boxing_day = _date_in_year(12, 26)
    other_holidays = array(
        new_year,
        when(weekend_flag(new_year) == 1, _monday_after(new_year)),
        date_sub("easter", 2),
        col("easter"),
        date_add("easter", 1),
        _monday_after(_date_in_year(4, 30)),
        _monday_after(_date_in_year(8, 24)),
        christmas,
        boxing_day,
        when(weekend_flag(christmas) == 1, _date_in_year(12, 27)),
        when(weekend_flag(boxing_day) == 1, _date_in_year(12, 28)),
    )
    return years.select(
        "year", concat(array_compact(other_holidays), spring_holidays).alias("holidays")
    )


def _with_easter(years: DataFrame) -> DataFrame:
    """Add Western Easter Sunday, using Lichtenberg's form of the Gauss formula."""
    year, century, cycle, moon = (
        col(name) for name in ("year", "century", "cycle", "moon")
    )
    lunar_shift = 15 + floor((3 * century + 3) / 4) - floor((8 * century + 13) / 25)
    days_after_equinox = moon - floor((moon + floor(cycle / 11)) / 29)
    full_moon = date_add(_date_in_year(3, 21), days_after_equinox.cast("int"))
    return (
        years.withColumns({"century": floor(year / 100), "cycle": year % 19})
        .withColumn("moon", (19 * cycle + lunar_shift) % 30)
        .select("year", next_day(full_moon, "Sun").alias("easter"))
    )


def _date_in_year(month: int, day: int) -> Column:
    return make_date("year", lit(month), lit(day))


def _monday_after(date_col: Column) -> Column:
    return next_day(date_col, "Mon")
