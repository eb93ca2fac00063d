"""Streaming jobs that incrementally maintain meter readings and their aggregates."""

from functools import partial

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, date_add, explode, nullif, when

from demandcast.functions.dates import is_in_dates
from demandcast.functions.numbers import (
    exact_sum,
    to_exact_decimal,
    rounded_quotient,
    strict_cast,
)
from demandcast.operators import meter_text
from demandcast.operators.audits import arrival_counts
from demandcast.operators.readings import (
    accepted_deliveries,
    newest_versions,
    rejected_deliveries,
    with_area,
)
from demandcast.period import Period
from demandcast.schemas import CITY_MEAN_TYPE, GROUP_MEAN_TYPE, READING_KEY
from demandcast.session import materialize
from demandcast.streaming.job import (
    MicroBatch,
    MergeOnReadTable,
    StreamJob,
    build_signed_deltas,
)


class CsvIngest(StreamJob):
    """Appends valid rows from incoming meter CSV files to a typed log and quarantines invalid rows."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return meter_text.parse_untrimmed_rows(stream, self.period)

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        batch_df.persist()
        try:
            batch.append_once(
                self.table("quarantine"), meter_text.rejected_rows(batch_df)
            )
            batch.append_once(
                self.table("readings_log"), meter_text.accepted_rows(batch_df)
            )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return self.table("readings_log").read()


class ReadingsUpsert(StreamJob):
    """Maintains the latest version of each reading, along with its delivery count."""

    @property
    def readings(self) -> MergeOnReadTable:
        return MergeOnReadTable.of(self, "readings", newest_versions)

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        batch.append_once(
            self.table("quarantine"), rejected_deliveries(batch_df, self.period)
        )
        self.readings.upsert(accepted_deliveries(batch_df, self.period), batch)

    def result(self) -> DataFrame:
        return self.readings.read().drop("received_at")


class DailyAverage(StreamJob):
    """Maintains the city's daily mean from exact totals, adding new readings and subtracting replaced ones."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return accepted_deliveries(stream, self.period)

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        readings = MergeOnReadTable.of(self, "readings", newest_versions)
        with readings.upserting(batch_df, batch) as updates_df:
            sign, kwhr = col("sign"), col("kwhr")
            by_day = build_signed_deltas(
                *readings.before_and_after(updates_df, updates_df.select(*READING_KEY))
            ).groupBy("date")
            deltas_df = by_day.agg(
                exact_sum(sign * kwhr).alias("total"),
                F.sum(sign).alias("n_households"),
                F.sum(sign * kwhr.isNotNull().cast("int")).alias("n_values"),
            )
            batch.update_once(self.table("daily"), deltas_df, self._add_up)

    def result(self) -> DataFrame:
        # Means are stored as a wider decimal so an outlier that is later corrected cannot overflow and fail the stream.
        consumption = strict_cast(
            col("consumption"), CITY_MEAN_TYPE.simpleString(), "the mean"
        )
        return (
            self.table("daily")
            .read()
            .select(
                "date", consumption.alias("consumption"), "n_households", "n_values"
            )
        )

    @staticmethod
    def _add_up(partials_df: DataFrame) -> DataFrame:
        count_aggs = (F.sum(name).alias(name) for name in ("n_households", "n_values"))
        daily_df = partials_df.groupBy("date").agg(
            F.sum("total").cast("decimal(28,9)").alias("total"), *count_aggs
        )
        return daily_df.withColumn(
            "consumption",
            rounded_quotient(col("total"), col("n_values"), GROUP_MEAN_TYPE),
        )


class AreaRollingWeekStats(StreamJob):
    """Maintains each area's rolling seven-day mean and peak, assuming a static households table.

    Each batch adds new readings to the daily area totals and subtracts replaced ones. Only those totals
    are exploded into weekly windows. A day is rescanned only if its peak reading was revised downward.
    """

    span_days = 7

    def __init__(
        self,
        spark: SparkSession,
        households: DataFrame,
        folder: str | None = None,
        period: Period | None = None,
    ):
        super().__init__(spark, folder, period)
        self.households = households
        self.readings = MergeOnReadTable.of(self, "readings", newest_versions)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return accepted_deliveries(stream, self.period)

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        area_days = self.table("area_days")
        sign = col("sign")
        kwhr = col("kwhr")
        with self.readings.upserting(batch_df, batch) as updates_df:
            before_df, after_df = self.readings.before_and_after(
                updates_df, updates_df.select(*READING_KEY)
            )
            deltas_df = self._by_area_and_day(
                build_signed_deltas(before_df, after_df)
            ).agg(
                F.sum(sign).alias("n_values"),
                F.sum(to_exact_decimal(sign * kwhr)).alias("total"),
                F.max(when(sign > 0, kwhr)).alias("peak"),
                F.max(when(sign < 0, kwhr)).alias("replaced"),
            )
            retracted_peak = when(
                col("peak").isNull() | (col("peak") < col("replaced")), col("replaced")
            )
            batch.update_once(
                area_days,
                deltas_df.withColumn("lowered", retracted_peak),
                partial(self._add_up, after_df),
            )

        window_ends = array(
            *(date_add("date", offset) for offset in range(self.span_days))
        )
        by_week = (
            area_days.read()
            .withColumn("week_end", explode(window_ends))
            .groupBy("area_id", "week_end")
        )
        self.table("weeks").replace(
            by_week.agg(
                F.sum("n_values").alias("n_values"),
                (F.sum("total").cast("double") / F.sum("n_values")).alias("mean_kwhr"),
                F.max("peak").alias("peak_kwhr"),
            )
        )

    def result(self) -> DataFrame:
        return self.table("weeks").read()

    def _by_area_and_day(self, readings_df: DataFrame) -> GroupedData:
        return (
            with_area(readings_df, self.households)
            .dropna(subset=["area_id", "kwhr"])
            .groupBy("area_id", "date")
        )

    def _add_up(self, after_df: DataFrame, partials_df: DataFrame) -> DataFrame:
        totals_df = materialize(
            partials_df.groupBy("area_id", "date")
            .agg(
                F.sum("n_values").alias("n_values"),
                F.sum("total").alias("total"),
                nullif(F.max("peak"), F.max("lowered")).alias("peak"),
            )
            .filter(col("n_values") > 0)
        )
        stale_dates = self.period.dates_in(totals_df.filter(col("peak").isNull()))
        if not stale_dates:
            return totals_df
        latest_df = newest_versions(
            self.readings.read(stale_dates).unionByName(
                after_df.filter(is_in_dates("date", stale_dates))
            )
        )
        peaks_df = self._by_area_and_day(latest_df).agg(F.max("kwhr").alias("found"))
        joined_df = totals_df.join(peaks_df, ["area_id", "date"], "left")
        return joined_df.withColumn("peak", coalesce("peak", "found")).drop("found")


class ArrivalMonitor(StreamJob):
    """Counts deliveries by arrival date. Spark's state store holds one row per day."""

    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return arrival_counts(stream)

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.table("arrivals").upsert(batch_df, ["arrival_date"])

    def result(self) -> DataFrame:
        return self.table("arrivals").read()
