"""The date range that jobs process."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

# A century of daily weather or calendar rows is a few megabytes.
MAX_BROADCAST_DAYS = 36_600
FIRST_DAY_SETTING = "spark.demandcast.firstDay"
LAST_DAY_SETTING = "spark.demandcast.lastDay"


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`, excluding any `withdrawn` dates.

    The period also bounds the size of a series: once readings are deduplicated by day,
    no household, area or city has more than `days` rows, regardless of the number of deliveries.
    """

    first: date
    last: date
    withdrawn: tuple[date, ...] = ()

    @classmethod
    def of(cls, calendar: DataFrame) -> Period:
        """Create a period containing exactly the dates in a calendar table."""
        calendar_dates = {
            row.date for row in calendar.select("date").dropna().distinct().collect()
        }
        if not calendar_dates:
            raise ValueError("the calendar has no dates")
        full_range = cls(min(calendar_dates), max(calendar_dates))
        return cls(
            full_range.first,
            full_range.last,
            tuple(day for day in full_range.dates() if day not in calendar_dates),
        )

    @property
    def days(self) -> int:
        """The number of days from `first` to `last` inclusive, or 0 if the bounds are reversed."""
        return max((self.last - self.first).days + 1, 0)

    @property
    def day_before(self) -> date:
        return self.first - timedelta(days=1)

    @property
    def day_after(self) -> date:
        return self.last + timedelta(days=1)

    def dates(self) -> list[date]:
        all_dates = (self.first + timedelta(days=offset) for offset in range(self.days))
        return [day for day in all_dates if day not in self.withdrawn]

    def months(self) -> dict[str, Period]:
        """Split the period into monthly periods, keyed by 'yyyy-MM'."""
        month_groups = groupby(self.dates(), key=lambda day: day.isoformat()[:7])
        dates_by_month = ((month, list(days)) for month, days in month_groups)
        return {
            month: replace(self, first=days[0], last=days[-1])
            for month, days in dates_by_month
        }

    def contains(self, date_col: Column) -> Column:
        """Return an in-period predicate that supports Parquet pushdown. It is null for a null date."""
        in_range = date_col.between(self.first, self.last)
        return (
            in_range & ~date_col.isin(list(self.withdrawn))
            if self.withdrawn
            else in_range
        )

    def dates_in(self, df: DataFrame) -> list[date]:
        """Return the sorted, distinct values of the `date` column that fall within the period."""
        distinct_dates = df.filter(self.contains(col("date"))).select("date").distinct()
        return sorted(row.date for row in distinct_dates.collect())

    def lookup(self, daily_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a lookup table with at most one row per day of this period.

        Periods longer than `MAX_BROADCAST_DAYS` get no hint, allowing a shuffle join instead.
        """
        return broadcast(daily_df) if self.days <= MAX_BROADCAST_DAYS else daily_df


# Few households report before 2012, and on 2014-02-28 meters sent cumulative register totals.
STUDY_PERIOD = Period(date(2012, 1, 1), date(2014, 2, 27))


def get_session_period(spark: SparkSession) -> Period:
    """Return the default period for jobs: `STUDY_PERIOD`, with any bounds overridden in the session config."""
    first, last = (
        spark.conf.get(setting, None)
        for setting in (FIRST_DAY_SETTING, LAST_DAY_SETTING)
    )
    return Period(
        date.fromisoformat(first) if first else STUDY_PERIOD.first,
        date.fromisoformat(last) if last else STUDY_PERIOD.last,
    )
