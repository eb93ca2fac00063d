"""Validate, deduplicate and impute weather data to produce one row per site and day."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, struct, when

from demandcast.functions.dates import parse_compact_date
from demandcast.functions.numbers import valid_measurement_or_null
from demandcast.operators.gaps import neighbour_mean
from demandcast.period import Period
from demandcast.schemas import AREA_KEY, MALFORMED_COLUMN, WEATHER_MEASURES

# Known outages of the city's weather station, as (measure, date) pairs.
KNOWN_GAPS = (("cloud_cover", date(2012, 3, 2)),)


@dataclass(frozen=True)
class WeatherValidationResult:
    """Valid rows to load, and raw rows to quarantine with their rejection `reason`."""

    accepted: DataFrame
    rejected: DataFrame


def validate_weather(
    raw_df: DataFrame, date_col: Column, period: Period, keys: Sequence[str] = ()
) -> WeatherValidationResult:
    """Validate and deduplicate raw weather by site and `date_col`, the parsed date expression.

    Identical duplicates collapse to one row. If a key has conflicting values, all its rows are rejected,
    since the correct one is unknown. Valid rows outside the period are neither loaded nor rejected.
    """
    rejection_reasons = [
        when(col(name).isNull(), "null_key") for name in (*keys, "date")
    ]
    rejection_reasons.append(when(col("day").isNull(), "bad_date"))
    if MALFORMED_COLUMN in raw_df.columns:
        rejection_reasons.insert(
            0, when(col(MALFORMED_COLUMN).isNotNull(), "malformed_row")
        )
    flagged = raw_df.withColumn("day", date_col).withColumn(
        "reason", coalesce(*rejection_reasons)
    )
    candidates = flagged.filter(col("reason").isNull() & period.contains(col("day")))

    measures = struct(
        *(valid_measurement_or_null(col(name)).alias(name) for name in WEATHER_MEASURES)
    )
    daily_bounds = candidates.groupBy(*keys, "day").agg(
        F.min(measures).alias("low"), F.max(measures).alias("high")
    )
    is_consistent = col("low").eqNullSafe(col("high"))

    conflicts = candidates.join(
        daily_bounds.filter(~is_consistent), [*keys, "day"], "left_semi"
    )
    rejected = flagged.dropna(subset="reason").unionByName(
        conflicts.withColumn("reason", lit("conflict"))
    )
    return WeatherValidationResult(
        accepted=daily_bounds.filter(is_consistent).select(
            *keys, col("day").alias("date"), "high.*"
        ),
        rejected=rejected.drop("day"),
    )


def patch_weather_gaps(
    weather: DataFrame,
    gaps: Iterable[tuple[str, date]] = KNOWN_GAPS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Overwrite each (measure, date) in `gaps` with the mean of the adjacent days, even if it is not null."""
    date_col = col("date")
    for measure, gap_date in gaps:
        # Only the gap date and its two adjacent days need to share a window partition.
        partition_key = when(
            F.abs(datediff(date_col, lit(gap_date))) <= 1, lit(gap_date)
        ).otherwise(date_col)
        fill_value = neighbour_mean(measure, [*keys, partition_key])
        weather = weather.withColumn(
            measure, when(date_col == gap_date, fill_value).otherwise(col(measure))
        )
    return weather


def impute_missing_weather(weather: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Impute null measures from the adjacent days and count the imputed values in `n_filled`."""
    fill_values = {name: neighbour_mean(name, keys) for name in WEATHER_MEASURES}
    n_filled = sum(
        (col(name).isNull() & value.isNotNull()).cast("int")
        for name, value in fill_values.items()
    )
    imputed_cols = (
        coalesce(name, value).alias(name) for name, value in fill_values.items()
    )
    return weather.select(*keys, "date", *imputed_cols, n_filled.alias("n_filled"))


def get_weather_join_keys(weather: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the join keys: the date and any series keys that are also present in `weather`."""
    return [name for name in (*keys, "date") if name in weather.columns]


def clean_city_weather(
    raw_df: DataFrame, period: Period, date_col: Column | None = None
) -> WeatherValidationResult:
    """Validate city weather and patch its known gaps. Dates are parsed as yyyyMMdd unless `date_col` is given."""
    result = validate_weather(
        raw_df,
        parse_compact_date(col("date")) if date_col is None else date_col,
        period,
    )
    return WeatherValidationResult(patch_weather_gaps(result.accepted), result.rejected)


def area_weather(raw_df: DataFrame, period: Period) -> WeatherValidationResult:
    """Validate each area's weather and impute missing measures."""
    result = validate_weather(raw_df, parse_compact_date(col("date")), period, AREA_KEY)
    return WeatherValidationResult(
        impute_missing_weather(result.accepted, AREA_KEY), result.rejected
    )
