"""Feature engineering for the forecaster: target, lags, rolling statistics, weather and seasonal terms.

Each window partition holds one series with one row per day, so the calendar bounds its
size. All lags and window frames over a series share one shuffle and one sort.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    cos,
    count,
    element_at,
    lead,
    lit,
    posexplode,
    sin,
    stddev_samp,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DecimalType

from demandcast.functions.numbers import exact_sum, rounded_quotient
from demandcast.operators.calendar import with_date_parts
from demandcast.operators.cleaning import any_null, coerce_types
from demandcast.operators.splits import latest_rows
from demandcast.operators.weather import get_weather_join_keys
from demandcast.schemas import (
    DAY_ATTRIBUTES,
    HOUSEHOLD_KEY,
    READING_KEY,
    WEATHER_MEASURES,
)

LAGS = (1, 2, 7)
ROLLING_MEAN_WINDOWS = (7, 14, 30)
ROLLING_STD_WINDOWS = (7, 14)
# The number of trailing rows needed to compute a row's features, including the row itself.
HISTORY_ROWS = max(*ROLLING_MEAN_WINDOWS, *ROLLING_STD_WINDOWS, max(LAGS) + 1)
# The length of each seasonal cycle, in days.
CYCLES = {"dow": 7.0, "doy": 365.25}

HISTORY_INPUTS = (
    *(f"lag_{n}" for n in LAGS),
    *(f"rm_{n}" for n in ROLLING_MEAN_WINDOWS),
    *(f"rs_{n}" for n in ROLLING_STD_WINDOWS),
    "delta_1",
)
SEASONAL_INPUTS = tuple(
    f"{cycle}_{component}" for cycle in CYCLES for component in ("sin", "cos")
)
MODEL_INPUTS = ("consumption", *HISTORY_INPUTS, *WEATHER_MEASURES, *SEASONAL_INPUTS)
FEATURE_COLUMNS = ("date", "consumption", "y_next", *MODEL_INPUTS[1:])

# In the warehouse's feature table, the seasonal columns hold copies of these rolling means.
WAREHOUSE_COPIES = {
    "dow_sin": "rm_7",
    "dow_cos": "rm_7",
    "doy_sin": "rm_14",
    "doy_cos": "rm_30",
}
WAREHOUSE_MEAN = DecimalType(11, 8)


def build_model_input(
    series: DataFrame, weather: DataFrame, calendar: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join weather and calendar columns to `consumption`, dropping dates missing from either."""
    joined = series.join(weather, get_weather_join_keys(weather, keys)).join(
        calendar, "date"
    )
    return joined.select(
        *keys, "date", "consumption", *WEATHER_MEASURES, *DAY_ATTRIBUTES
    )


def with_row_history(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add `y_next` and the lag and rolling features using row-based windows, which skip missing days."""
    window = Window.partitionBy(*keys).orderBy("date")
    return _with_history(
        series,
        value_at=lambda offset: lead("consumption", offset).over(window),
        last=lambda n: window.rowsBetween(1 - n, 0),
    )


def with_day_history(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the `with_row_history` columns using calendar-day windows, plus the longest mean's non-null count."""
    window = Window.partitionBy(*keys).orderBy("day_number")
    max_window_days = max(ROLLING_MEAN_WINDOWS)
    value_count = (
        count("consumption")
        .over(window.rangeBetween(1 - max_window_days, 0))
        .cast("int")
    )
    history = _with_history(
        series.withColumn("day_number", unix_date("date")),
        value_at=lambda offset: F.max("consumption").over(
            window.rangeBetween(offset, offset)
        ),
        last=lambda n: window.rangeBetween(1 - n, 0),
    )
    return history.withColumn(f"n_{max_window_days}", value_count).drop("day_number")


def seasonal_terms(dow: Column, doy: Column) -> dict[str, Column]:
    """Return cyclical sine and cosine encodings of day of week and day of year."""
    terms = {}
    for (cycle, length), position in zip(CYCLES.items(), (dow, doy), strict=True):
        angle = 2 * math.pi * position / length
        terms |= {f"{cycle}_sin": sin(angle), f"{cycle}_cos": cos(angle)}
    return terms


def with_inputs(inputs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add `y_next` and all model features to `build_model_input` output, keeping incomplete rows."""
    return _with_seasonal_terms(with_row_history(coerce_types(inputs, keys), keys))


def build_model_features(inputs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build the training table from `build_model_input` output.

    Incomplete rows are dropped last, so they still contribute to other rows' lags and rolling means.
    """
    return with_inputs(inputs, keys).select(*keys, *FEATURE_COLUMNS).dropna()


def household_series(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each household's `consumption` on dates that have weather data."""
    matched_readings = readings.join(weather.select("date"), "date", "left_semi")
    return matched_readings.select(*READING_KEY, col("kwhr").alias("consumption"))


def household_features(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Build the equivalent of `build_model_features` for every household.

    Only three columns go through the shuffle and the window; date-level features are
    computed once per day and joined afterwards.
    """
    history = with_row_history(household_series(readings, weather), HOUSEHOLD_KEY)
    date_features = day_inputs(weather).dropna()
    # Non-null lags imply non-null rolling statistics; omitting those from the check lets Spark prune unused ones.
    complete_rows = history.dropna(
        subset=["consumption", "y_next", *(f"lag_{n}" for n in LAGS)]
    )
    return complete_rows.join(date_features, "date").select(
        *HOUSEHOLD_KEY, *FEATURE_COLUMNS
    )


def latest_inputs(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each household's latest feature row, even if incomplete, with its `recent` consumption values."""
    window = Window.partitionBy(*HOUSEHOLD_KEY).orderBy("date")
    recent_rows = latest_rows(
        household_series(readings, weather), HISTORY_ROWS, HOUSEHOLD_KEY
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Wrap values in structs because `collect_list` drops nulls.
    recent_values = collect_list(struct("consumption")).over(full_window).consumption
    history = with_row_history(recent_rows, HOUSEHOLD_KEY).withColumns(
        {"recent": recent_values, "next_date": lead("date").over(window)}
    )
    date_features = day_inputs(weather)
    return (
        history.filter(col("next_date").isNull())
        .join(date_features, "date")
        .select(*READING_KEY, *MODEL_INPUTS, "recent")
    )


def rows_to_forecast(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the `household_features` rows plus each household's latest row (null `y_next`) in one pass."""
    is_latest = (
        lead("date").over(Window.partitionBy(*HOUSEHOLD_KEY).orderBy("date")).isNull()
    )
    history = with_row_history(
        household_series(readings, weather), HOUSEHOLD_KEY
    ).withColumn("is_latest", is_latest)
    rows = history.join(day_inputs(weather), "date").filter(
        col("is_latest") | ~any_null(FEATURE_COLUMNS)
    )
    return rows.select(*HOUSEHOLD_KEY, *FEATURE_COLUMNS)


def day_inputs(weather: DataFrame) -> DataFrame:
    """Return the date-level features: weather, date parts and seasonal terms."""
    return _with_seasonal_terms(with_date_parts(weather))


def build_warehouse_features(inputs: DataFrame) -> DataFrame:
    """Build the warehouse feature table with decimal values and calendar flags, dropping only unlabelled rows."""
    window = Window.orderBy("date")
    value = col("consumption")
    rolling_windows = {
        f"rm_{n}": window.rowsBetween(1 - n, 0) for n in ROLLING_MEAN_WINDOWS
    }
    exact_means = {
        name: rounded_quotient(
            exact_sum(value).over(spec), count(value).over(spec), WAREHOUSE_MEAN
        )
        for name, spec in rolling_windows.items()
    }
    copied_columns = (
        col(source).alias(name) for name, source in WAREHOUSE_COPIES.items()
    )
    return (
        with_row_history(inputs)
        .withColumns(exact_means)
        .dropna(subset="y_next")
        .select(
            "date",
            "consumption",
            "y_next",
            *HISTORY_INPUTS,
            *WEATHER_MEASURES,
            "is_weekend",
            "is_holiday",
            *copied_columns,
        )
    )


def audit_feature_coverage(
    daily: DataFrame, weather: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Label each calendar date with 'kept' or the first reason it is missing from `build_model_features` output."""
    days = (
        calendar.select("date")
        .join(daily.withColumn("has_readings", lit(True)), "date", "left")
        .join(weather.withColumn("has_weather", lit(True)), "date", "left")
    )
    # Only dates with both readings and weather form the model's series; partitioning isolates them.
    presence_flags = ("has_readings", "has_weather")
    row_number = F.row_number().over(
        Window.partitionBy(*presence_flags).orderBy("date")
    )
    status = (
        when(col("has_readings").isNull(), "no_readings")
        .when(col("has_weather").isNull(), "no_weather")
        .when(row_number <= max(LAGS), "short_history")
        .when(col("y_next").isNull(), "no_target")
        .when(any_null(WEATHER_MEASURES), "null_weather")
        .when(any_null(HISTORY_INPUTS), "null_consumption")
        .otherwise("kept")
    )
    return with_row_history(days, presence_flags).select("date", status.alias("fate"))


def unpivot_inputs(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the model inputs to long format, with each input's 1-based `position` and `value`.

    Grouping the result by position keeps an aggregation narrow enough for Spark's code generation.
    Computing several statistics for each input column in wide format does not.
    """
    unpivoted = df.select(
        *id_columns, posexplode(array(*MODEL_INPUTS)).alias("index", "value")
    )
    return unpivoted.select(*id_columns, (col("index") + 1).alias("position"), "value")


def input_name() -> Column:
    """Return the name of the model input at `position`."""
    return element_at(lit(list(MODEL_INPUTS)), col("position")).alias("feature")


def _with_history(
    series: DataFrame,
    value_at: Callable[[int], Column],
    last: Callable[[int], WindowSpec],
) -> DataFrame:
    columns = {"y_next": value_at(1)}
    columns |= {f"lag_{n}": value_at(-n) for n in LAGS}
    columns |= {
        f"rm_{n}": avg("consumption").over(last(n)) for n in ROLLING_MEAN_WINDOWS
    }
    columns |= {
        f"rs_{n}": stddev_samp("consumption").over(last(n)) for n in ROLLING_STD_WINDOWS
    }
    return series.withColumns(columns).withColumn(
        "delta_1", col("consumption") - col("lag_1")
    )


def _with_seasonal_terms(df: DataFrame) -> DataFrame:
    return df.withColumns(seasonal_terms(col("dow"), col("doy")))
