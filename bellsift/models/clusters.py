"""Accumulation patterns: k-means clustering of daily picks by their daily and weekly net flow profile."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    forall,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from bellsift.functions.numbers import parse_decimal_number
from bellsift.runtime.session import run_concurrently
from bellsift.runtime.workspace import materialize
from bellsift.sources.tables import DAILY_FLOW_CELLS

NUM_CLUSTERS = 6
# k-means converges to a local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 60
TOLERANCE = 0.01


def build_flow_profiles(daily_picks_df: DataFrame) -> DataFrame:
    """Parse each pick's nine flow cells into a `profile` array, dropping picks with any non-numeric cell."""
    # Adding zero normalizes -0.0 to 0.0, so that equal profiles always compare equal.
    profile = transform(
        array(*DAILY_FLOW_CELLS), lambda cell: parse_decimal_number(cell) + 0.0
    )
    profiles_df = daily_picks_df.select("run_date", "symbol", profile.alias("profile"))
    return profiles_df.where(forall("profile", lambda flow: flow.isNotNull()))


def _fit_kmeans(points: DataFrame, clusters: int, seed: int) -> KMeansModel:
    return KMeans(
        k=clusters,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        predictionCol="cluster_no",
    ).fit(points)


def _summarize_clusters(assigned_df: DataFrame) -> DataFrame:
    centroid = array(
        *(avg(col("profile")[index]) for index in range(len(DAILY_FLOW_CELLS)))
    )
    return assigned_df.groupBy("cluster_no").agg(
        count("*").alias("size"),
        centroid.alias("mean"),
        (F.min("profile") != F.max("profile")).alias("is_mixed"),
    )


def _distance_to_centroid() -> Column:
    diffs = zip_with("profile", "mean", lambda flow, mean: flow - mean)
    return sqrt(aggregate(diffs, lit(0.0), lambda acc, x: acc + x * x))


def _find_farthest_profile(members_df: DataFrame) -> Row | None:
    """Return the profile farthest from its centroid, among clusters with more than one distinct profile."""
    return (
        members_df.where("is_mixed")
        .orderBy(desc("distance"), "profile")
        .select("profile")
        .first()
    )


def cluster_profiles(
    profiles_df: DataFrame, clusters: int = NUM_CLUSTERS, seeds: Sequence[int] = SEEDS
) -> tuple[DataFrame, DataFrame]:
    """Return the assignments (`cluster_no` and `distance` to the centroid) and each cluster's size and centroid.

    If k-means leaves a cluster empty, the profile farthest from its centroid is reassigned to it.
    A cluster stays empty only when there are too few distinct profiles.
    """
    points = materialize(profiles_df).withColumn("features", array_to_vector("profile"))
    if points.isEmpty():
        assigned_df = points.withColumn("cluster_no", lit(0))
    else:
        models = run_concurrently(
            points.sparkSession,
            *(partial(_fit_kmeans, points, clusters, seed) for seed in seeds)
        )
        assigned_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(points)
    while True:
        summary_df = materialize(_summarize_clusters(assigned_df))
        members_df = assigned_df.join(broadcast(summary_df), "cluster_no").withColumn(
            "distance", _distance_to_centroid()
        )
        empty_clusters = set(range(clusters)) - {
            row.cluster_no for row in summary_df.collect()
        }
        outlier = _find_farthest_profile(members_df) if empty_clusters else None
        if outlier is None:
            break
        new_cluster = when(
            col("profile") == lit(outlier.profile), min(empty_clusters)
        ).otherwise(col("cluster_no"))
        assigned_df = assigned_df.withColumn("cluster_no", new_cluster)
    centroid_cols = (
        col("mean")[index].alias(cell) for index, cell in enumerate(DAILY_FLOW_CELLS)
    )
    return (
        members_df.select("run_date", "symbol", "cluster_no", "distance"),
        summary_df.select("cluster_no", "size", *centroid_cols),
    )
