"""Spark session defaults, the shared directory for intermediate results, and small job helpers."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# A task holds several sort buffers at once; for this many feature rows they total up to about 400 MB.
ROWS_PER_TASK = 1_000_000

_WRITES_SETTING = "spark.demandcast.unsortedWrites"
_WRITES_LOCK = Lock()
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Jobs and micro-batches reuse more distinct stages than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("demandcast").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    Only a local-mode session may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="demandcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_work_dir(spark: SparkSession, chosen: str | None = None) -> str:
    """Return `chosen` if given, otherwise a unique path under the shared directory."""
    return chosen or f"{get_shared_dir(spark)}/demandcast-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that it can be reused without recomputation and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def spread(df: DataFrame, keys: Iterable[str], max_rows: int) -> DataFrame:
    """Repartition a DataFrame of at most `max_rows` rows by key, with up to about `ROWS_PER_TASK` rows per task.

    The partition count is a multiple of the default parallelism, so tasks run in full waves.
    Spark sizes tasks by shuffle bytes, which makes them far too large when rows widen downstream.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        cores * max(math.ceil(max_rows / (cores * ROWS_PER_TASK)), 1), *keys
    )


def find_skewed_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Return the keys with over a tenth of `ROWS_PER_TASK` rows. There are few, so the result has a broadcast hint."""
    counts = df.groupBy(*keys).count()
    return broadcast(
        materialize(counts.where(col("count") > ROWS_PER_TASK // 10).drop("count"))
    )


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 64) -> Iterator[None]:
    """Enable concurrent output writers, so a task keeps one file open per table partition instead of sorting.

    A task that reaches `open_files` partitions sorts its remaining rows. An existing session limit takes precedence.
    Spark reads the limit during both planning and execution, so it stays set until the last overlapping write ends.
    """

    def get_active_write_count() -> int:
        return int(spark.conf.get(_WRITES_SETTING, "0"))

    with _WRITES_LOCK:
        if is_first_writer := spark.conf.get(OPEN_FILES_SETTING, None) is None:
            spark.conf.set(OPEN_FILES_SETTING, open_files)
        if is_ref_counted := is_first_writer or get_active_write_count() > 0:
            spark.conf.set(_WRITES_SETTING, get_active_write_count() + 1)
    try:
        yield
    finally:
        if is_ref_counted:
            with _WRITES_LOCK:
                spark.conf.set(_WRITES_SETTING, get_active_write_count() - 1)
                if not get_active_write_count():
                    spark.conf.unset(OPEN_FILES_SETTING)


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps as concurrent Spark jobs. A failure is raised only after all steps have finished."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def broadcast_if_small(keys_df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Add a broadcast hint to materialized keys with at most `max_rows` rows; otherwise return them unchanged."""
    return broadcast(keys_df) if keys_df.count() <= max_rows else keys_df


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few records, such as scores, via Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )
