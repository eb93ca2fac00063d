"""Streaming jobs that generate and score forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from demandcast.functions.numbers import to_exact_decimal
from demandcast.ml.forecaster import Forecaster
from demandcast.ml.outlook import next_day
from demandcast.operators.features import HISTORY_ROWS, latest_inputs
from demandcast.operators.forecast_log import (
    filter_eligible_forecasts,
    paired,
    standing_forecasts,
)
from demandcast.operators.readings import accepted_deliveries, newest_versions
from demandcast.operators.splits import latest_rows
from demandcast.period import Period
from demandcast.schemas import HOUSEHOLD_KEY, READING_KEY
from demandcast.session import materialize
from demandcast.sources.tables import household_bucket_layout
from demandcast.streaming.job import (
    MicroBatch,
    MergeOnReadTable,
    StreamJob,
    build_signed_deltas,
)


class NextDayForecasts(StreamJob):
    """Maintain each household's latest inputs and next-day forecast.

    Readings are updated but never deleted, so a day that has left a household's history
    window is never needed again. Only that window is kept as state, in `buckets` partitions.
    Each micro-batch recomputes forecasts and writes rows only for the households it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: Forecaster,
        weather: DataFrame,
        work_dir: str | None = None,
        period: Period | None = None,
        buckets: int = 16,
    ):
        super().__init__(spark, work_dir, period)
        self.model = model
        self.weather = weather
        self.tails = MergeOnReadTable(
            self.table("tails", household_bucket_layout(buckets)), _get_recent_readings
        )
        self.forecasts = MergeOnReadTable(
            self.table("forecasts", household_bucket_layout(buckets)),
            _get_latest_forecasts,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return accepted_deliveries(stream, self.period)

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        with self.tails.upserting(
            batch_df.join(self.weather.select("date"), "date", "left_semi"), batch
        ) as new_readings:
            _, recent_readings = self.tails.before_and_after(
                new_readings, new_readings.select(*HOUSEHOLD_KEY).distinct()
            )
            new_forecasts = next_day(
                self.model, latest_inputs(recent_readings, self.weather)
            ).drop("recent")
            self.forecasts.upsert(
                new_forecasts.withColumn("batch", lit(batch.number).cast("bigint")),
                batch,
            )

    def result(self) -> DataFrame:
        return self.forecasts.read().drop("batch")


class ForecastScores(StreamJob):
    """Maintain error metrics per forecaster and target date from the delivery and forecast streams.

    A stream-stream join cannot retract a pair when either side is updated, so both sides are stored.
    Each micro-batch updates the exact error totals by adding new pairs and subtracting superseded ones.
    """

    def prepare(self, deliveries: DataFrame, forecast_log: DataFrame) -> DataFrame:
        readings = accepted_deliveries(deliveries, self.period)
        return readings.unionByName(
            filter_eligible_forecasts(forecast_log, self.period),
            allowMissingColumns=True,
        )

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        readings = MergeOnReadTable.of(self, "readings", newest_versions)
        forecasts = MergeOnReadTable.of(self, "forecasts", standing_forecasts)
        batch_df = materialize(batch_df)
        is_forecast = col("forecaster").isNotNull()
        with (
            readings.upserting(batch_df.filter(~is_forecast), batch) as new_readings,
            forecasts.upserting(batch_df.filter(is_forecast), batch) as new_forecasts,
        ):
            affected_keys = new_readings.select(*READING_KEY).union(
                new_forecasts.select(*READING_KEY)
            )
            pairs = map(
                paired,
                forecasts.before_and_after(new_forecasts, affected_keys),
                readings.before_and_after(new_readings, affected_keys),
            )
            sign = col("sign")
            error = col("predicted") - col("kwhr")
            by_forecaster_and_date = build_signed_deltas(*pairs).groupBy(
                "forecaster", col("date").alias("target_date")
            )
            score_deltas = by_forecaster_and_date.agg(
                F.sum(sign).alias("n_pairs"),
                F.sum(to_exact_decimal(sign * F.abs(error))).alias("absolute_errors"),
                F.sum(to_exact_decimal(sign * error)).alias("errors"),
            )
            batch.update_once(self.table("scores"), score_deltas, self._add_up)

    def result(self) -> DataFrame:
        return self.table("scores").read().drop("absolute_errors", "errors")

    @staticmethod
    def _add_up(partial_totals: DataFrame) -> DataFrame:
        sum_col_by_metric = {"mae": "absolute_errors", "bias": "errors"}
        sum_exprs = (
            F.sum(name).alias(name) for name in ("n_pairs", *sum_col_by_metric.values())
        )
        totals = (
            partial_totals.groupBy("forecaster", "target_date")
            .agg(*sum_exprs)
            .filter(col("n_pairs") > 0)
        )
        return totals.withColumns(
            {
                metric: col(name).cast("double") / col("n_pairs")
                for metric, name in sum_col_by_metric.items()
            }
        )


def _get_recent_readings(versions: DataFrame) -> DataFrame:
    return latest_rows(newest_versions(versions), HISTORY_ROWS, HOUSEHOLD_KEY)


def _get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    latest = max_by(struct(*forecasts.columns), "batch").alias("latest")
    return forecasts.groupBy(*HOUSEHOLD_KEY).agg(latest).select("latest.*")
