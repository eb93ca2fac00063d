"""Shared building blocks for streaming jobs: checkpointed queries and idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from demandcast.errors import ResumeError
from demandcast.functions.dates import is_in_dates
from demandcast.period import Period, get_session_period
from demandcast.session import broadcast_if_small, materialize, resolve_work_dir
from demandcast.sources.tables import TableLayout, StagedWrite, Table, monthly_layout


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch. After a restart, Spark replays the last batch with the same query and batch IDs."""

    query: str
    number: int

    def is_new_to(self, table: Table) -> bool:
        """Return False if an earlier attempt already committed this batch to the table."""
        last_commit = table.notes()
        if last_commit.get("query", self.query) != self.query:
            raise ResumeError(
                f"{table.path} was written by another stream, or its checkpoint was lost"
            )
        return last_commit.get("batch", -1) < self.number

    def commit(
        self, table: Table, staged: StagedWrite, replacing: Collection[str] = ()
    ) -> None:
        table.commit(
            staged, replacing, notes={"query": self.query, "batch": self.number}
        )

    def append_once(self, table: Table, df: DataFrame) -> None:
        if self.is_new_to(table):
            self.commit(table, table.stage(df))

    def update_once(
        self,
        table: Table,
        deltas_df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Idempotently overwrite a small table of running totals with `merge` applied to its rows and the deltas."""
        if self.is_new_to(table):
            df = (
                deltas_df.unionByName(table.read(), allowMissingColumns=True)
                if table.exists()
                else deltas_df
            )
            self.commit(table, table.stage(merge(df)), replacing=table.folders())


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one directory and resumes from it on restart."""

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        period: Period | None = None,
    ):
        self.spark = spark
        self.folder = resolve_work_dir(spark, folder)
        self.period = period or get_session_period(spark)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before `foreachBatch`."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Apply one micro-batch to the job's tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last processed batch."""

    def table(self, name: str, layout: TableLayout | None = None) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", layout)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '10 minutes', or else process available input and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.process(
                batch_df,
                MicroBatch(
                    self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                ),
            )

        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()


@dataclass(frozen=True)
class MergeOnReadTable:
    """A keyed table whose upsert cost scales with the batch size rather than the table size.

    With copy-on-write, a few late rows in each batch would force a rewrite of every affected partition.
    Instead, batches are appended, and reads merge the versions of each key with `collapse`, which
    must accept its own output. A partition is compacted once `max_pieces` batches have written to it.
    """

    table: Table
    collapse: Callable[[DataFrame], DataFrame]
    max_pieces: int = 32

    @classmethod
    def of(
        cls, job: StreamJob, name: str, collapse: Callable[[DataFrame], DataFrame]
    ) -> MergeOnReadTable:
        """Create a table partitioned by month. Its key must include the date."""
        return cls(job.table(name, monthly_layout()), collapse)

    def upsert(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        batch.append_once(self.table, self.collapse(batch_df))
        self._compact()

    @contextmanager
    def upserting(self, batch_df: DataFrame, batch: MicroBatch) -> Iterator[DataFrame]:
        """Like `upsert`, but yield the staged batch before committing it to the table."""
        staged = self.table.stage(self.collapse(batch_df))
        yield self.table.read_staged(staged)
        if batch.is_new_to(self.table):
            batch.commit(self.table, staged)
        self._compact()

    def before_and_after(
        self, updates_df: DataFrame, keys_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows for the given keys before and after merging in the deduplicated `updates_df`.

        The scan is pruned to the keys' partitions and dates. If `keys_df` is small enough to
        broadcast, only the matching rows are shuffled.
        """
        if not self.table.folders():
            return updates_df.limit(0), updates_df
        stored_df = self.table.read(self.table.layout.partitions_of(keys_df))
        if "date" in keys_df.columns:
            stored_df = stored_df.filter(
                is_in_dates(
                    "date",
                    (row.date for row in keys_df.select("date").distinct().collect()),
                )
            )
        before_df = materialize(
            self.collapse(
                stored_df.join(
                    broadcast_if_small(keys_df), keys_df.columns, "left_semi"
                )
            )
        )
        return before_df, self.collapse(before_df.unionByName(updates_df))

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return one row per key, optionally filtered to `dates` (requires monthly partitioning)."""
        partitions = self.table.folders()
        if dates is not None:
            months = {day.isoformat()[:7] for day in dates}
            partitions = {
                month: fragments
                for month, fragments in partitions.items()
                if month in months
            }
        uncompacted = {
            name for name, fragments in partitions.items() if len(fragments) > 1
        }
        df = self.table.read(partitions.keys() - uncompacted)
        if uncompacted:
            df = df.unionByName(self.collapse(self.table.read(uncompacted)))
        return df if dates is None else df.filter(is_in_dates("date", dates))

    def _compact(self) -> None:
        to_compact = [
            name
            for name, fragments in self.table.folders().items()
            if len(fragments) >= self.max_pieces
        ]
        if to_compact:
            self.table.commit(
                self.table.stage(self.collapse(self.table.read(to_compact))),
                replacing=to_compact,
            )


def build_signed_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Union old and new rows with a `sign` column (-1 for old, +1 for new) for updating running totals."""
    return before_df.withColumn("sign", lit(-1)).unionByName(
        after_df.withColumn("sign", lit(1))
    )
