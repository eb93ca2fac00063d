from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from demandcast.functions import dates, metrics, numbers
from demandcast.schemas import CITY_MEAN_TYPE, GROUP_MEAN_TYPE


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(spark, request):
    """Yield a helper that applies a column function to a list of values, with ANSI mode on and off."""

    def apply(column_fn, values, data_type):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(column_fn(col("x"))).collect()]

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield apply
    spark.conf.unset("spark.sql.ansi.enabled")


def city_mean(column):
    return numbers.exact_mean(column, CITY_MEAN_TYPE)


def test_parse_number_accepts_only_plain_numbers(evaluate):
    valid = {
        " 7.5 ": 7.5,
        "+.5": 0.5,
        "5.": 5.0,
        "-1e2": -100.0,
        "999999999.5": 999999999.5,
    }
    invalid = [
        "1e9",
        "7,5",
        "7 kWh",
        "NaN",
        "Infinity",
        "7d",
        "0x1p3",
        "٧",
        ".",
        "1e",
        "1\n",
        "9" * 5000,
        None,
    ]
    assert evaluate(numbers.parse_number, [*valid, *invalid], "string") == [
        *valid.values()
    ] + [None] * len(invalid)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1.0, 1.0001], "1.0001"),
        ([-1.0, -1.0001, None], "-1.0001"),
        ([999.99994], "999.9999"),
        ([0.0001] * 10_000 + [0.0] * 10_001, "0.0000"),
        ([None], None),
    ],
)
def test_exact_mean_rounds_half_up_without_double_rounding(evaluate, values, expected):
    assert evaluate(city_mean, values, "double") == [expected and Decimal(expected)]


@pytest.mark.parametrize("value", [999.99995, -1000.0])
def test_exact_mean_raises_on_decimal_overflow(evaluate, value):
    with pytest.raises(PySparkException, match="the mean is not a decimal"):
        evaluate(city_mean, [value], "double")


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.decimals(-999_999_999, 999_999_999, places=5), min_size=1, max_size=6
        ),
        min_size=20,
    )
)
def test_exact_mean_matches_decimal_arithmetic(spark, groups):
    rows = [
        (group_id, float(value))
        for group_id, group in enumerate(groups)
        for value in group
    ]
    means_df = (
        spark.createDataFrame(rows, "g int, x double")
        .groupBy("g")
        .agg(numbers.exact_mean(col("x"), GROUP_MEAN_TYPE))
    )
    expected = [
        (sum(group) / len(group)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for group in groups
    ]
    assert dict(means_df.collect()) == dict(enumerate(expected))


def test_compact_dates_require_eight_digits_and_valid_date(evaluate):
    values = [20120229, 20120230, 120517, 0, -20120101, 201201011, None]
    assert (
        evaluate(dates.parse_compact_date, values, "int")
        == [date(2012, 2, 29)] + [None] * 6
    )
    assert evaluate(dates.require_compact_date, ["20120229", None], "string") == [
        date(2012, 2, 29),
        None,
    ]
    with pytest.raises(PySparkException, match="not a yyyyMMdd date: 20120230"):
        evaluate(dates.require_compact_date, ["20120230"], "string")


def test_timestamp_parsing_is_strict_and_ignores_session_timezone(evaluate):
    dst_gap_ts = datetime(2012, 3, 11, 2, 30)
    midnight = datetime(2012, 1, 5)
    valid = {
        " 2012-03-11 02:30:00 ": dst_gap_ts,
        "2012-03-11T02:30:00": dst_gap_ts,
        "2012-01-05": midnight,
    }
    invalid = [
        "2012-02-30",
        "2012-1-5",
        "2012",
        "2012-01-05 24:00:00",
        "2012-01-05 10:00",
        "05/01/2012",
        "2012-01-05\n",
    ]
    assert evaluate(dates.parse_moment, [*valid, *invalid], "string") == [
        *valid.values()
    ] + [None] * len(invalid)


def test_timestamp_parsing_uses_explicit_format(evaluate):
    parsed = evaluate(
        lambda column: dates.parse_moment(column, "dd/MM/yyyy"),
        ["05/01/2012", "31/02/2012", "x"],
        "string",
    )
    assert parsed == [datetime(2012, 1, 5), None, None]


def test_null_weekend_flag_defaults_to_weekday(evaluate):
    assert evaluate(dates.day_type, [1, 0, None], "int") == [
        "Weekend",
        "Weekday",
        "Weekday",
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], 0.5),
        ([(1.0, 3.0), (3.0, 1.0)], -3.0),
        ([(0.1, 0.1)] * 7, 1.0),
        ([(0.1, 0.1)] * 6 + [(0.1, 0.2)], 0.0),
        ([(1.0, 1.0)], None),
    ],
)
def test_r2(spark, pairs, expected):
    [score] = (
        spark.createDataFrame(pairs, "y_next double, y_pred double")
        .agg(metrics.r2())
        .first()
    )
    assert score == pytest.approx(expected)
