"""Approximate aggregations using sketches and sampling, for when exact results are not required."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    shiftrightunsigned,
    sqrt,
    stddev_samp,
    struct,
    trunc,
    when,
    xxhash64,
)

from demandcast.operators.readings import has_valid_key, latest_readings
from demandcast.period import Period

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_quantiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate daily `kwhr` quantiles with a relative rank error of about 1/`accuracy`."""
    estimates = percentile_approx("kwhr", list(QUANTILES.values()), accuracy)
    return (
        readings.dropna(subset="kwhr")
        .groupBy("date")
        .agg(count("*").alias("n_values"), estimates.alias("estimates"))
        .select(
            "date",
            "n_values",
            *(col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES))
        )
    )


def active_households(
    deliveries: DataFrame, period: Period, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct households per week, per month and overall; 14 bits give about 0.8% error.

    Each row is added to a single HyperLogLog sketch for its (week, month) pair. The weekly,
    monthly and overall estimates come from unions of those sketches.
    """
    sketches = (
        deliveries.filter(has_valid_key(period))
        .groupBy(
            trunc("date", "week").alias("week"), trunc("date", "month").alias("month")
        )
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("household_id", precision_bits).alias("senders"),
        )
        .withColumn("all", lit(period.first))
    )
    return (
        sketches.unpivot(
            ["n_rows", "senders"], ["week", "month", "all"], "period", "period_start"
        )
        .groupBy("period", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("senders")).alias("n_households"),
        )
    )


def find_heavy_hitters(deliveries: DataFrame, min_support: float = 0.015) -> DataFrame:
    """Find household ids whose fraction of all rows with a non-null id exceeds `min_support`.

    The first pass selects about 1/`min_support` candidates in bounded memory. The second counts
    only those candidates, which avoids shuffling the full set of ids.
    """
    ids = deliveries.select("household_id").dropna()
    candidates = ids.freqItems(["household_id"], support=min_support).first()[0]
    candidate_id = when(col("household_id").isin(candidates), col("household_id"))
    counts = ids.groupBy(candidate_id.alias("household_id")).agg(
        count("*").alias("estimated_rows")
    )
    return (
        counts.agg(
            collect_list(struct("*")).alias("suspects"),
            F.sum("estimated_rows").alias("total_rows"),
        )
        .select(inline("suspects"), "total_rows")
        .filter(
            col("household_id").isNotNull()
            & (col("estimated_rows") > min_support * col("total_rows"))
        )
    )


def sampled_daily_average(
    deliveries: DataFrame, period: Period, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Estimate the daily mean and its standard error from a random `fraction` of households.

    Sampling is based on a hash of the id, so the same households are selected on every day and
    in every run, and the rest are filtered out before the first shuffle.
    """
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "household_id"), 11) / float(
        2**53
    )
    return (
        latest_readings(deliveries.filter(uniform_hash < fraction), period)
        .dropna(subset="kwhr")
        .groupBy("date")
        .agg(
            count("*").alias("n_sampled"),
            avg("kwhr").alias("estimate"),
            (stddev_samp("kwhr") / sqrt(count("*"))).alias("std_error"),
        )
    )
