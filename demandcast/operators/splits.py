"""Chronological splits, latest-row selection and random permutations of feature rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

WARMUP = "warmup"
FIT = "fit"
VALIDATION = "validation"
TEST = "test"

# Random permutations use at most 2**20 hash buckets, which bounds the size of the offsets table.
_MAX_BUCKET_BITS = 20


def residual() -> Column:
    """Return the training target: the change from current consumption to the next value."""
    return col("y_next") - col("consumption")


def with_split_roles(
    features: DataFrame,
    keys: Sequence[str] = (),
    warmup_rows: int = 35,
    train_fraction: float = 0.9,
    fit_fraction: float = 0.8,
) -> DataFrame:
    """Split each series chronologically, adding `row_index`, `role` and `y_delta`.

    The first rows have incomplete rolling windows and are labelled 'warmup', unless that would
    cover the entire series. The remaining rows are 'fit', 'validation' and 'test', in that order.
    """
    date_window = Window.partitionBy(*keys).orderBy("date")
    series_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed = features.withColumns(
        {
            "row_index": row_number().over(date_window).cast("bigint") - 1,
            "n_rows": count("*").over(series_window),
        }
    )
    n_warmup = when(col("n_rows") > warmup_rows, warmup_rows).otherwise(0)
    position = col("row_index") - n_warmup
    n_train = floor((col("n_rows") - n_warmup) * train_fraction)
    role = (
        when(position < 0, WARMUP)
        .when(position < floor(n_train * fit_fraction), FIT)
        .when(position < n_train, VALIDATION)
        .otherwise(TEST)
    )
    return indexed.withColumns({"role": role, "y_delta": residual()}).drop("n_rows")


def input_names(split_df: DataFrame, keys: Sequence[str] = ()) -> list[str]:
    """Return the feature column names, excluding keys, the target and columns added by `with_split_roles`."""
    return [
        name
        for name in split_df.columns
        if name not in (*keys, "date", "y_next", "row_index", "role", "y_delta")
    ]


def filter_by_roles(split_df: DataFrame, *roles: str) -> DataFrame:
    return split_df.filter(col("role").isin(*roles))


def latest_rows(df: DataFrame, n_rows: int, keys: Sequence[str] = ()) -> DataFrame:
    """Return the latest `n_rows` rows of each series. Tasks apply the limit before the shuffle."""
    recency = row_number().over(Window.partitionBy(*keys).orderBy(desc("date")))
    return (
        df.withColumn("recency", recency)
        .filter(col("recency") <= n_rows)
        .drop("recency")
    )


def with_random_position(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Add a zero-based `position` in a pseudorandom order determined by `seed` and each row's key.

    To avoid a single-partition sort, each hash bucket is ranked separately and offset by the row
    count of the preceding buckets, so the result is independent of the number of buckets. The
    input is read twice and should be materialized.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = min((8 * n_partitions).bit_length(), _MAX_BUCKET_BITS)
    hashed = df.withColumn("draw", xxhash64(lit(seed), *keys))
    hashed = hashed.withColumn("slice", shiftrightunsigned("draw", 64 - bucket_bits))
    bucket_offset = F.sum("count").over(Window.orderBy("slice")) - col("count")
    offsets = (
        hashed.groupBy("slice").count().select("slice", bucket_offset.alias("offset"))
    )
    rank = row_number().over(Window.partitionBy("slice").orderBy("draw", *keys))
    return hashed.join(broadcast(offsets), "slice").select(
        *df.columns, (col("offset") + rank - 1).alias("position")
    )
