"""Tests for reports, features and splits, using time series simple enough to verify by hand."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, least, lit, when

from demandcast.operators import features, reports
from demandcast.operators.audits import daily_coverage, find_longest_covered_period
from demandcast.operators.calendar import build_calendar
from demandcast.operators.cleaning import coerce_types
from demandcast.operators.splits import with_random_position, with_split_roles
from demandcast.operators.weather import patch_weather_gaps
from demandcast.period import STUDY_PERIOD, Period
from demandcast.plans.study import Study
from demandcast.schemas import HOUSEHOLD_KEY, RAW_TABLE_SCHEMAS, WAREHOUSE_TABLE_SCHEMAS
from tests.comparison import assert_same_rows


def day(day_number):
    return date(2011, 12, 31) + timedelta(days=day_number)


@pytest.fixture(scope="module")
def ramp(spark):
    """Return a 50-day series starting on 2012-01-01 where mean consumption equals the day number."""
    rows = [
        (household_id, day(n), n + offset)
        for n in range(1, 51)
        for household_id, offset in (("a", -0.5), ("b", 0.5))
    ]
    return reports.city_average(
        spark.createDataFrame(rows, WAREHOUSE_TABLE_SCHEMAS["energy"])
    )


@pytest.fixture(scope="module")
def weather(spark):
    return spark.createDataFrame(
        [(day(n), *[2.0] * 9) for n in range(1, 51)], WAREHOUSE_TABLE_SCHEMAS["weather"]
    )


@pytest.fixture(scope="module")
def calendar(spark):
    return build_calendar(spark, STUDY_PERIOD)


def collect_features_by_date(series_df, weather_df, calendar_df):
    return {
        row.date: row
        for row in features.build_model_features(
            features.build_model_input(series_df, weather_df, calendar_df)
        ).collect()
    }


def test_features_of_linear_series(ramp, weather, calendar):
    rows_by_date = collect_features_by_date(ramp, weather, calendar)
    assert sorted(rows_by_date) == [day(n) for n in range(8, 50)]
    columns = (
        "consumption",
        "y_next",
        "lag_7",
        "rm_7",
        "rm_14",
        "rm_30",
        "rs_7",
        "rs_14",
        "dow_sin",
        "doy_sin",
    )
    expected = {
        8: (8, 9, 1, 5, 4.5, 4.5, 2.160247, 2.449490, -0.781831, 0.137185),
        30: (30, 31, 23, 27, 23.5, 15.5, 2.160247, 4.183300, 0, 0.493468),
        49: (49, 50, 42, 46, 42.5, 34.5, 2.160247, 4.183300, -0.974928, 0.746588),
    }
    for day_number, values in expected.items():
        assert [
            rows_by_date[day(day_number)][column] for column in columns
        ] == pytest.approx(values, abs=1e-6)


def test_lag_and_lead_include_incomplete_rows_and_skip_missing_days(
    ramp, weather, calendar
):
    snow_depth = when(col("date") != day(20), col("snow_depth"))
    rows_by_date = collect_features_by_date(
        ramp,
        weather.withColumn("snow_depth", snow_depth).where(col("date") != day(30)),
        calendar,
    )
    assert day(20) not in rows_by_date and rows_by_date[day(21)].lag_1 == 20
    assert day(30) not in rows_by_date and (
        rows_by_date[day(29)].y_next,
        rows_by_date[day(31)].lag_1,
    ) == (31, 29)


def test_optimized_household_features_match_generic_implementation(spark, odd_dir):
    study = Study(spark, odd_dir)
    inputs_df = features.build_model_input(
        study.household_series, study.weather, study.calendar, HOUSEHOLD_KEY
    )
    assert_same_rows(
        study.household_features,
        features.build_model_features(inputs_df, HOUSEHOLD_KEY),
        tolerance=0,
    )


def test_reports_of_linear_series(ramp, weather, calendar):
    assert [
        row.avg_consumption
        for row in reports.city_monthly_summary(ramp, weather).collect()
    ] == [16, 41]
    day_types_df = reports.city_weekday_vs_weekend(ramp, calendar)
    assert day_types_df.collect() == [
        ("Weekday", 25, 35),
        ("Weekend", Decimal("26.6667"), 15),
    ]


def test_extremes_include_ties_and_do_not_fall_back_when_weather_is_missing(
    ramp, weather, calendar
):
    capped_df = ramp.withColumn("consumption", least("consumption", lit(49)))
    rows = reports.city_extremes(
        capped_df, weather.where(col("date") != day(1)), calendar
    ).collect()
    assert [(row.type, row.date) for row in rows] == [
        ("Highest", day(49)),
        ("Highest", day(50)),
    ]


def test_weather_patch_overwrites_only_target_date_and_adds_no_rows(spark):
    cases = {1: (3, None, 7), 2: (3, 9, 7), 3: (None, None, 7), 4: (None, 9, None)}
    rows = [
        (site, day(10 + n), value)
        for site, values in cases.items()
        for n, value in enumerate(values)
    ]
    rows += [(4, day(9), 1), (5, day(10), 1), (5, day(12), 2)]
    df = coerce_types(
        spark.createDataFrame(rows, "site int, date date, cloud_cover int"), ["site"]
    )
    patched = patch_weather_gaps(df, [("cloud_cover", day(11))], ["site"]).collect()
    assert {row.site: row.cloud_cover for row in patched if row.date == day(11)} == {
        1: 5,
        2: 5,
        3: 7,
        4: None,
    }
    assert {row for row in patched if row.date != day(11)} == {
        row for row in rows if row[1] != day(11)
    }


def test_coercion_casts_numeric_strings_and_rejects_non_numeric_strings(spark):
    df = spark.createDataFrame(
        [("2012-01-01", Decimal("1.5"), " 2e1 ")],
        "date string, a decimal(7,4), b string",
    )
    assert coerce_types(df).collect() == [(day(1), 1.5, 20.0)]
    with pytest.raises(PySparkException, match="b is not a double"):
        coerce_types(df.withColumn("b", concat("b", lit("kWh")))).collect()


def test_split_roles_at_series_length_thresholds(spark):
    rows = [
        (size, day(n), 1.0, 2.0) for size in (1, 15, 35, 36, 781) for n in range(size)
    ]
    split_df = with_split_roles(
        spark.createDataFrame(
            rows, "size int, date date, consumption double, y_next double"
        ),
        ["size"],
    )
    actual_counts = Counter((row.size, row.role) for row in split_df.collect())
    expected_counts = {
        1: (0, 0, 0, 1),
        15: (0, 10, 3, 2),
        35: (0, 24, 7, 4),
        36: (35, 0, 0, 1),
        781: (35, 536, 135, 75),
    }
    for size, counts in expected_counts.items():
        assert (
            tuple(
                actual_counts[size, role]
                for role in ("warmup", "fit", "validation", "test")
            )
            == counts
        )


def test_random_positions_are_deterministic_permutation(spark):
    def compute_positions(num_partitions, seed):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        df = with_random_position(
            session.range(100_000, numPartitions=num_partitions), ["id"], seed
        )
        return df.toPandas().set_index("id").position.sort_index()

    positions = compute_positions(1, seed=1)
    assert sorted(positions) == list(range(100_000))
    assert positions.equals(compute_positions(7, seed=1))
    assert abs(positions.corr(compute_positions(1, seed=2))) < 0.02
    assert abs(positions.corr(positions.index.to_series())) < 0.02


def test_covered_period_excludes_low_coverage_days_and_cumulative_readings(spark):
    def get_household_count(day_number):
        return 2 if day_number < 5 or day_number == 8 else 10

    rows = [
        (f"H{h}", day(n), 9000.0 if n == 30 else 9.0, None)
        for n in range(1, 33)
        for h in range(get_household_count(n))
    ]
    coverage_df = daily_coverage(
        spark.createDataFrame(rows, RAW_TABLE_SCHEMAS["energy"]), STUDY_PERIOD
    )
    assert find_longest_covered_period(coverage_df) == Period(day(9), day(29))
