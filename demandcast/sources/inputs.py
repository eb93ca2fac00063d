"""Read the raw Parquet tables in a data directory with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from demandcast.schemas import RAW_TABLE_SCHEMAS
from demandcast.sources.files import HadoopPath

# Large enough to keep a cluster busy with a backlog, small enough that a failed batch is cheap to retry.
DEFAULT_BATCH_BYTES = 256 * 1024**3


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(RAW_TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a raw table as a file stream, with about `batch_bytes` per micro-batch."""
    reader = spark.readStream.schema(RAW_TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    path = f"{data_dir}/{name}.parquet"
    # A file stream accepts a literal path only for a directory, so pass a single file as a glob pattern.
    return reader.parquet(
        f"{data_dir}/{{{name}.parquet}}" if HadoopPath(spark, path).is_file() else path
    )
