import hashlib
from datetime import date

from dateutil.easter import easter

from demandcast.operators.calendar import build_calendar, date_spine
from demandcast.period import STUDY_PERIOD, Period
from demandcast.plans.csv_files import write_calendar_csv

# Expected holidays in the study period, by year.
STUDY_HOLIDAYS = {
    2012: "01-01 01-02 04-06 04-08 04-09 05-07 06-04 06-05 08-27 12-25 12-26",
    2013: "01-01 03-29 03-31 04-01 05-06 05-27 08-26 12-25 12-26",
    2014: "01-01",
}
# SHA-256 of the study period's calendar written as a single CSV file.
STUDY_CALENDAR_DIGEST = (
    "24dc03f5c63dc7c83bd2d75b470241cfcad8e6610aa6f2a2e97cb1450670a03f"
)


def flagged(spark, period):
    return [
        row.date
        for row in build_calendar(spark, period).filter("is_holiday = 1").collect()
    ]


def test_calendar_flags_study_period_holidays(spark):
    expected = [
        f"{year}-{day}" for year, days in STUDY_HOLIDAYS.items() for day in days.split()
    ]
    assert [day.isoformat() for day in flagged(spark, STUDY_PERIOD)] == expected


def test_calendar_csv_is_byte_for_byte_reproducible(spark, tmp_path):
    write_calendar_csv(
        spark, STUDY_PERIOD, str(tmp_path / "definitions"), str(tmp_path / "dates")
    )
    [definitions_file], [dates_file] = (
        (tmp_path / name).glob("*.csv") for name in ("definitions", "dates")
    )
    assert (
        hashlib.sha256(definitions_file.read_bytes()).hexdigest()
        == STUDY_CALENDAR_DIGEST
    )
    assert dates_file.read_text().split() == [
        "date",
        *map(date.isoformat, STUDY_PERIOD.dates()),
    ]


def test_easter_matches_dateutil_over_eight_centuries(spark):
    holidays = flagged(spark, Period(date(1700, 1, 1), date(2499, 12, 31)))
    spring_sundays = [
        day for day in holidays if day.month in (3, 4) and day.weekday() == 6
    ]
    assert spring_sundays == [easter(year) for year in range(1700, 2500)]


def test_weekend_holidays_have_substitute_days(spark):
    holidays = flagged(spark, Period(date(2021, 12, 1), date(2022, 1, 31)))
    assert [day.day for day in holidays] == [25, 26, 27, 28, 1, 3]


def test_reversed_period_is_empty(spark):
    reversed_period = Period(date(2012, 3, 2), date(2012, 3, 1))
    assert build_calendar(spark, reversed_period).isEmpty()
    assert date_spine(spark, reversed_period).isEmpty()


def test_period_with_gaps_round_trips_through_date_spine(spark):
    period = Period(date(2012, 1, 30), date(2012, 2, 3), withdrawn=(date(2012, 2, 1),))
    assert Period.of(date_spine(spark, period)) == period
    assert {label: month.first.day for label, month in period.months().items()} == {
        "2012-01": 30,
        "2012-02": 2,
    }
