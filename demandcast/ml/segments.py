"""Segment households by clustering their weekly consumption profiles."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    transform,
    try_divide,
    when,
)

from demandcast.functions.numbers import exact_sum
from demandcast.session import materialize, run_concurrently, create_small_dataframe

WEEKDAYS = range(7)
CENTRES_SCHEMA = "cluster int, n_households bigint, centre array<double>"

_PROFILES_PER_TASK = 500_000


@dataclass(frozen=True)
class Segments:
    """Cluster centroids, and each household's assigned `cluster` and `distance` to its centroid."""

    members: DataFrame
    centres: DataFrame


def weekly_profiles(readings: DataFrame, min_mean_kwh: float = 0.001) -> DataFrame:
    """Compute each household's seven day-of-week means (Monday first), normalised by their average.

    Households missing a day of the week or with near-zero consumption have no usable profile and are dropped.
    """
    by_weekday = (
        when(F.weekday("date") == weekday, col("kwhr")) for weekday in WEEKDAYS
    )
    means = (
        try_divide(exact_sum(value).cast("double"), count(value))
        for value in by_weekday
    )
    return (
        readings.groupBy("household_id")
        .agg(array(*means).alias("means"))
        .withColumn(
            "level", sum(col("means")[weekday] for weekday in WEEKDAYS) / len(WEEKDAYS)
        )
        .filter(col("level") > min_mean_kwh)
        .select(
            "household_id",
            transform("means", lambda mean: mean / col("level")).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, n_restarts: int = 8, seed: int = 42
) -> Segments:
    """Cluster profiles using the lowest-cost k-means run. Clusters are numbered by minimum household id."""
    spark = profiles.sparkSession
    profiles = materialize(profiles)
    n_profiles = profiles.count()
    labelled = profiles.withColumn("label", lit(0))
    if n_profiles:
        # K-means samples initial centroids per partition, so fix the partitioning and order for reproducibility.
        repartitioned = profiles.repartition(
            1 + n_profiles // _PROFILES_PER_TASK, "household_id"
        )
        points = repartitioned.sortWithinPartitions("household_id").withColumn(
            "features", array_to_vector("profile")
        )
        points = materialize(points)
        labelled = _fit_best_kmeans(
            points, n_clusters, range(seed, seed + n_restarts)
        ).transform(points)

    cluster_stats = labelled.groupBy("label").agg(
        F.min("household_id").alias("first_member"),
        count("*").alias("n_households"),
        array(*(avg(col("profile")[weekday]) for weekday in WEEKDAYS)).alias("centre"),
    )
    sorted_clusters = sorted(cluster_stats.collect(), key=lambda row: row.first_member)
    records = (
        {**row.asDict(), "cluster": cluster_id}
        for cluster_id, row in enumerate(sorted_clusters)
    )
    centroids = create_small_dataframe(spark, records, f"label int, {CENTRES_SCHEMA}")

    distance = sqrt(
        sum(
            (col("profile")[weekday] - col("centre")[weekday]) ** 2
            for weekday in WEEKDAYS
        )
    )
    members = labelled.join(broadcast(centroids), "label")
    return Segments(
        members=members.select(
            "household_id", "profile", "cluster", distance.alias("distance")
        ),
        centres=centroids.drop("label"),
    )


def _fit_best_kmeans(points: DataFrame, n_clusters: int, seeds: range) -> KMeansModel:
    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters,
            seed=seed,
            initSteps=3,
            maxIter=100,
            tol=1e-9,
            predictionCol="label",
        ).fit(points)

    points.persist()
    try:
        models = run_concurrently(
            points.sparkSession, *(partial(fit_kmeans, seed) for seed in seeds)
        )
        return min(models, key=lambda model: model.summary.trainingCost)
    finally:
        points.unpersist()
