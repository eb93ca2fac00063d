"""Derive the main tables from a directory of raw inputs."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandcast.errors import ModelError
from demandcast.ml.forecaster import Forecaster, load_latest_model
from demandcast.operators import features, reports, weather
from demandcast.operators.calendar import build_calendar
from demandcast.operators.readings import (
    latest_readings,
    readings_by_household,
    with_area,
)
from demandcast.operators.splits import with_split_roles
from demandcast.period import Period, get_session_period
from demandcast.plans.warehouse import Warehouse
from demandcast.schemas import AREA_KEY, HOUSEHOLD_KEY, READING_KEY
from demandcast.session import spread
from demandcast.sources.inputs import read_input

WAREHOUSE_SETTING = "spark.demandcast.warehouse"
MODEL_SETTING = "spark.demandcast.modelTable"


class Study:
    """Lazy DataFrames over the raw tables, which let Spark optimize each query end to end.

    If `WAREHOUSE_SETTING` points to a warehouse, its stored readings, weather, date attributes,
    daily means and household features are read instead of recomputed, unless they are stale
    relative to their upstream tables.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, period: Period | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        warehouse_dir = spark.conf.get(WAREHOUSE_SETTING, None)
        self.source = Warehouse(spark, warehouse_dir) if warehouse_dir else None
        self.period = period or (
            self.source.period if self.source else get_session_period(spark)
        )

    def raw(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def calendar(self) -> DataFrame:
        """The calendar lookup table, with a broadcast hint if it is small enough."""
        df = self._stored_or(
            "date_definitions", lambda: build_calendar(self.spark, self.period)
        )
        return self.period.lookup(df)

    @cached_property
    def weather(self) -> DataFrame:
        """The city weather lookup table, with a broadcast hint if it is small enough."""
        df = self._stored_or(
            "weather",
            lambda: weather.clean_city_weather(
                self.raw("weather"), self.period
            ).accepted,
        )
        return self.period.lookup(df)

    @cached_property
    def readings(self) -> DataFrame:
        df = self._stored_or(
            "energy", lambda: latest_readings(self.raw("energy"), self.period)
        )
        return df.select(*READING_KEY, "kwhr")

    @cached_property
    def household_readings(self) -> DataFrame:
        """The readings partitioned by household, with partitions sized for feature generation.

        The partition count scales with the row count of the source table.
        """
        if self._is_stored("energy"):
            return spread(self.readings, HOUSEHOLD_KEY, self.readings.count())
        return readings_by_household(self.raw("energy"), self.period)

    @cached_property
    def city_series(self) -> DataFrame:
        return self._stored_or(
            "avg_consumption", lambda: reports.city_average(self.readings)
        )

    @cached_property
    def city_input(self) -> DataFrame:
        return features.build_model_input(self.city_series, self.weather, self.calendar)

    @cached_property
    def city_split(self) -> DataFrame:
        return with_split_roles(features.build_model_features(self.city_input))

    @cached_property
    def area_readings(self) -> DataFrame:
        return with_area(self.readings, self.raw("households"))

    @cached_property
    def area_series(self) -> DataFrame:
        return reports.daily_means(self.area_readings, AREA_KEY)

    @cached_property
    def area_weather(self) -> DataFrame:
        return weather.area_weather(self.raw("area_weather"), self.period).accepted

    @cached_property
    def area_features(self) -> DataFrame:
        model_input = features.build_model_input(
            self.area_series, self.area_weather, self.calendar, AREA_KEY
        )
        return features.build_model_features(model_input, AREA_KEY)

    @cached_property
    def household_series(self) -> DataFrame:
        return self.readings.withColumnRenamed("kwhr", "consumption")

    @cached_property
    def household_features(self) -> DataFrame:
        return self._stored_or(
            "household_features",
            lambda: features.household_features(self.household_readings, self.weather),
        )

    @cached_property
    def household_split(self) -> DataFrame:
        """The household features with their split roles, partitioned like `household_readings`."""
        df = self.household_features
        if self._is_stored("household_features"):
            df = spread(df, HOUSEHOLD_KEY, df.count())
        return with_split_roles(df, HOUSEHOLD_KEY)

    @cached_property
    def saved_model(self) -> Forecaster:
        """The model used for scoring.

        In order of precedence: the latest model in the warehouse table named by `MODEL_SETTING`,
        the warehouse's promoted model, or the latest model in the `saved_models` input.
        """
        model_table = self.spark.conf.get(MODEL_SETTING, None)
        if model_table and not self.source:
            raise ModelError(f"name the warehouse that holds {model_table}")
        if model_table or (self.source and self.source.is_current("promoted_model")):
            return load_latest_model(
                self.source.read(model_table or "promoted_model"), hidden=None
            )
        return load_latest_model(self.raw("saved_models"))

    def _is_stored(self, name: str) -> bool:
        return self.source is not None and self.source.is_current(name)

    def _stored_or(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        if not self._is_stored(name):
            return compute()
        table = self.source.table(name)
        return table.read(self.period.months() if table.layout else None).filter(
            self.period.contains(col("date"))
        )


def create_workspace(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Study, Warehouse]:
    """Create the input `Study` and output `Warehouse`. The warehouse's calendar, if any, sets both periods."""
    warehouse = Warehouse(spark, output_dir)
    study = Study(spark, data_dir, warehouse.calendar_period())
    warehouse.period = study.period
    return study, warehouse
