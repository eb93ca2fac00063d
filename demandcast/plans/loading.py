"""Jobs that load readings and weather into the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from demandcast.errors import IntegrityError
from demandcast.functions.dates import parse_moment
from demandcast.operators import meter_text, weather
from demandcast.operators.features import build_model_input, build_warehouse_features
from demandcast.operators.integrity import make_table_validator
from demandcast.operators.readings import latest_readings, rejected_deliveries
from demandcast.operators.reports import city_average
from demandcast.period import Period
from demandcast.plans.warehouse import Warehouse
from demandcast.schemas import (
    AREA_KEY,
    DATE_KEY,
    METER_CSV_SCHEMA,
    READING_KEY,
    WAREHOUSE_TABLE_SCHEMAS,
    WEATHER_CSV_SCHEMA,
)
from demandcast.session import broadcast_if_small, materialize, run_concurrently
from demandcast.sources.csv import read_csv, read_csv_permissive

_PROGRESS_KEY = "loaded_in_run"


@dataclass(frozen=True)
class WarehouseInputFiles:
    """Paths to the four CSV inputs of a warehouse build."""

    energy: str
    weather: str
    calendar: str
    date_definitions: str

    @classmethod
    def in_folder(cls, folder: str) -> WarehouseInputFiles:
        return cls(
            *(
                f"{folder}/{name}"
                for name in ("energy", "weather", "calendar", "date_definitions")
            )
        )


def load_readings(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Overwrite `energy` with the latest valid reading for each household and day."""
    warehouse.quarantine("energy", rejected_deliveries(deliveries, warehouse.period))
    return warehouse.publish(
        "energy", latest_readings(deliveries, warehouse.period), READING_KEY
    )


def load_meter_csv(
    warehouse: Warehouse, path: str, *, strict: bool = False, multiline: bool = False
) -> DataFrame:
    """Overwrite `energy` from a date-filtered meter CSV, keeping the maximum value per key.

    Every input row is either loaded or quarantined. In strict mode, any row that would
    be quarantined fails the load instead, leaving the warehouse unchanged.
    """
    raw_df = read_csv_permissive(
        warehouse.spark, path, METER_CSV_SCHEMA, multiline=multiline
    )
    parsed = meter_text.parse_rows(raw_df, warehouse.period)
    deduplicated = materialize(meter_text.max_reading_per_key(parsed))
    duplicate_keys = broadcast_if_small(deduplicated.filter(col("n_rows") > 1))
    rejected = meter_text.rows_to_quarantine(
        materialize(meter_text.invalid_or_duplicate_rows(parsed, duplicate_keys))
    )
    if strict and (rejection_counts := rejected.groupBy("reason").count().collect()):
        raise IntegrityError(
            f"{path} has rows that cannot be loaded: {dict(sorted(rejection_counts))}"
        )
    warehouse.quarantine("energy", rejected)
    # No key validation is needed: parsing checked every id and date, and aggregation made the keys unique.
    return warehouse.publish("energy", deduplicated.drop("n_rows"))


def load_weather(
    warehouse: Warehouse, raw_df: DataFrame, date_col: Column | None = None
) -> DataFrame:
    """Overwrite `weather` from raw rows. Dates are parsed as yyyyMMdd unless `date_col` is given."""
    result = weather.clean_city_weather(raw_df, warehouse.period, date_col)
    warehouse.quarantine("weather", result.rejected)
    return warehouse.publish("weather", result.accepted, DATE_KEY)


def load_weather_csv(
    warehouse: Warehouse, path: str, *, multiline: bool = False
) -> DataFrame:
    """Overwrite `weather` from a CSV with ISO dates."""
    raw_df = materialize(
        read_csv_permissive(
            warehouse.spark, path, WEATHER_CSV_SCHEMA, multiline=multiline
        )
    )
    return load_weather(warehouse, raw_df, parse_moment(col("date")).cast("date"))


def load_area_weather(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Overwrite `area_weather`, imputing missing measures from the adjacent days."""
    result = weather.area_weather(raw_df, warehouse.period)
    warehouse.quarantine("area_weather", result.rejected)
    return warehouse.publish("area_weather", result.accepted, (*AREA_KEY, *DATE_KEY))


def build_warehouse(
    warehouse: Warehouse, files: WarehouseInputFiles, *, multiline: bool = False
) -> DataFrame:
    """Rebuild every table from the CSV inputs and return the model input view.

    Tables are replaced only after all are written and validated, so a failed build leaves the previous
    versions readable. The loaded calendar defines which dates the warehouse accepts from then on.
    """
    spark = warehouse.spark
    previous_period = warehouse.period
    calendar, definitions = (
        read_csv(spark, getattr(files, name), WAREHOUSE_TABLE_SCHEMAS[name])
        for name in ("calendar", "date_definitions")
    )
    warehouse.period = Period.of(calendar)
    try:
        with warehouse.publishing_together():
            _, date_dim, city_weather, readings = run_concurrently(
                spark,
                lambda: warehouse.publish("calendar", calendar, DATE_KEY),
                lambda: warehouse.publish("date_definitions", definitions, DATE_KEY),
                lambda: load_weather_csv(warehouse, files.weather, multiline=multiline),
                lambda: load_meter_csv(warehouse, files.energy, multiline=multiline),
            )
            city_series = warehouse.publish(
                "avg_consumption", city_average(readings), DATE_KEY, warehouse
            )
            warehouse.publish(
                "features_daily",
                build_warehouse_features(
                    build_model_input(city_series, city_weather, date_dim)
                ),
                DATE_KEY,
            )
    except Exception:
        warehouse.period = previous_period
        raise
    return warehouse.create_view()


def backfill_readings(
    warehouse: Warehouse,
    deliveries: DataFrame,
    *,
    months_per_pass: int = 24,
    stop_before: Callable[[str], bool] | None = None,
) -> dict[str, int]:
    """Backfill missing months into `energy` and return the run number for each month loaded so far.

    Each pass over the source stages several months, then commits them one at a time, each
    together with its progress metadata. `stop_before` is called with each 'yyyy-MM' just
    before its commit and can return True to stop the run, e.g. when a maintenance window closes.
    """
    table = warehouse.table("energy")
    progress = table.notes().get(_PROGRESS_KEY, {})
    run_number = max(progress.values(), default=0) + 1
    pending_months = {
        month: period
        for month, period in warehouse.period.months().items()
        if month not in progress
    }

    try:
        for batch in batched(pending_months, months_per_pass):
            batch_period = replace(
                pending_months[batch[0]], last=pending_months[batch[-1]].last
            )
            staged = table.stage(
                latest_readings(deliveries, batch_period),
                make_table_validator(READING_KEY, batch_period),
            )
            for month in batch:
                if stop_before and stop_before(month):
                    return progress
                progress = {**progress, month: run_number}
                table.commit(
                    staged.only(month),
                    replacing=[month],
                    notes={_PROGRESS_KEY: progress},
                )
        return progress
    finally:
        if table.exists():
            warehouse.declare("energy")
