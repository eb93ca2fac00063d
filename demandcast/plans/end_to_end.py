"""A resumable pipeline from raw CSV files to a saved and evaluated model."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from demandcast.errors import ResumeError
from demandcast.ml.schedule import TrainingSettings
from demandcast.operators import reports
from demandcast.operators.features import build_model_features
from demandcast.operators.splits import (
    FIT,
    VALIDATION,
    filter_by_roles,
    with_split_roles,
)
from demandcast.period import Period, get_session_period
from demandcast.plans.csv_files import (
    reformat_csv_dates,
    filter_csv_to_period,
    write_calendar_csv,
)
from demandcast.plans.loading import WarehouseInputFiles, build_warehouse
from demandcast.plans.training import train_and_evaluate
from demandcast.plans.warehouse import Warehouse
from demandcast.schemas import DATE_KEY
from demandcast.sources.files import HadoopPath

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForecastPipeline:
    """The end-to-end forecasting pipeline for one period.

    `input_dir` contains `energy` (date column `Date`) and `weather` (yyyyMMdd dates), each a directory
    or a `.csv` file. Outputs go to `csv/`, `warehouse/` and `progress/` under `output_dir`. Set `multiline`
    if quoted input fields may contain line breaks.
    """

    input_dir: str
    output_dir: str
    period: Period | None = None
    settings: TrainingSettings = TrainingSettings()
    multiline: bool = False

    def run(self, spark: SparkSession) -> DataFrame:
        """Run all incomplete stages and return a one-row summary.

        A stage is complete once its marker file exists. Stages never publish partial outputs,
        so an interrupted stage is safe to rerun. Raises `ResumeError` if the input files or
        settings have changed, to avoid mixing outputs from different runs.
        """
        warehouse = Warehouse(
            spark,
            f"{self.output_dir}/warehouse",
            self.period or get_session_period(spark),
        )
        run_fingerprint = repr(
            (self._input_digest(spark), warehouse.period, self.settings, self.multiline)
        )
        for name, stage in self.stages(warehouse).items():
            marker = HadoopPath(spark, f"{self.output_dir}/progress/{name}.json")
            if not marker.exists():
                log.info("running stage %s", name)
                stage()
                marker.create_json(run_fingerprint)
            elif marker.read_json() != run_fingerprint:
                raise ResumeError(
                    f"{self.output_dir} holds a run with other inputs or settings"
                )
        return _build_run_summary(warehouse)

    def stages(self, warehouse: Warehouse) -> dict[str, Callable[[], object]]:
        spark, period = warehouse.spark, warehouse.period
        energy_path, weather_path = self._inputs(spark)
        files = WarehouseInputFiles.in_folder(f"{self.output_dir}/csv")
        reformatted_path = f"{self.output_dir}/csv/weather_reformatted"
        csv_options = {"multiline": self.multiline}
        return {
            "reformat_weather": lambda: reformat_csv_dates(
                spark, weather_path, reformatted_path, **csv_options
            ),
            "calendar": lambda: write_calendar_csv(
                spark, period, files.date_definitions, files.calendar
            ),
            "trim_energy": lambda: filter_csv_to_period(
                spark, energy_path, files.energy, "Date", period, **csv_options
            ),
            "trim_weather": lambda: filter_csv_to_period(
                spark, reformatted_path, files.weather, "date", period
            ),
            "warehouse": lambda: build_warehouse(warehouse, files),
            "reports": lambda: publish_reports(warehouse),
            "features": lambda: warehouse.publish(
                "features_daily",
                build_model_features(warehouse.create_view()),
                DATE_KEY,
            ),
            "training": lambda: train_and_evaluate(warehouse, self.settings),
        }

    def _inputs(self, spark: SparkSession) -> list[str]:
        folders = (
            HadoopPath(spark, f"{self.input_dir}/{name}")
            for name in ("energy", "weather")
        )
        return [
            folder.path if folder.exists() else f"{folder.path}.csv"
            for folder in folders
        ]

    def _input_digest(self, spark: SparkSession) -> int:
        """Hash the input files' paths, sizes and modification times without reading their contents."""
        files = spark.read.format("binaryFile").load(self._inputs(spark))
        return files.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]


def publish_reports(warehouse: Warehouse) -> None:
    """Publish the monthly, extremes and weekday vs. weekend reports from a built warehouse."""
    city_series, weather, calendar = map(
        warehouse.read, ("avg_consumption", "weather", "date_definitions")
    )
    warehouse.publish_all(
        monthly_summary=reports.city_monthly_summary(city_series, weather),
        consumption_extremes=reports.city_extremes(city_series, weather, calendar),
        weekday_vs_weekend=reports.city_weekday_vs_weekend(city_series, calendar),
    )


def _build_run_summary(warehouse: Warehouse) -> DataFrame:
    features = warehouse.read("features_daily")
    datasets = {
        "energy_rows": warehouse.read("energy"),
        "weather_rows": warehouse.read("weather"),
        "view_rows": warehouse.create_view(),
        "feature_rows": features,
        "train_rows": filter_by_roles(with_split_roles(features), FIT, VALIDATION),
    }
    row_counts = (
        df.agg(count("*")).scalar().alias(name) for name, df in datasets.items()
    )
    metrics = (F.max(name).alias(name) for name in ("baseline_mae", "model_mae", "r2"))
    return (
        warehouse.read("city_predictions")
        .agg(count("*").alias("test_rows"), *metrics)
        .select(*row_counts, "*")
    )
