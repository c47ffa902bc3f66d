"""K-means clustering of 24-hour power profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from windrow.feed import DATE_COL
from windrow.functions.expressions import array, double, named_columns
from windrow.functions.times import HOURS_PER_DAY

CENTROIDS_SCHEMA = "cluster_id int, centre array<double>"


def build_daily_profiles(cleaned: DataFrame) -> DataFrame:
    """Build a `profile` array of hourly power for each turbine-day that has all 24 values."""
    return (
        cleaned.filter("power_output IS NOT NULL")
        .groupBy(DATE_COL, "turbine_id")
        .agg(
            *named_columns(
                avg_power_output_mw="avg(power_output)",
                profile="sort_array(collect_list(struct(timestamp, power_output))).power_output",
            )
        )
        .filter(f"size(profile) = {HOURS_PER_DAY}")
    )


def fit_centroids(
    profiles: DataFrame, num_clusters: int = 6, seed: int = 1, max_iterations: int = 500
) -> DataFrame:
    """Fit up to `num_clusters` k-means centroids, numbered in ascending order of total output.

    Raises `RuntimeError` unless k-means converges in fewer than `max_iterations` iterations.
    """
    centroids = []
    if not profiles.isEmpty():
        # The block solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(
            featuresCol="profile", k=num_clusters, seed=seed, tol=0.01, solver="row"
        )
        model = k_means.setMaxIter(max_iterations).fit(profiles)
        if model.summary.numIter >= max_iterations:
            raise RuntimeError(
                f"the centres did not converge in {max_iterations} iterations"
            )
        centroids = sorted(model.clusterCenters(), key=sum)
    centroids_sql = array(array(map(double, centroid)) for centroid in centroids)
    return profiles.sparkSession.sql(
        f"SELECT posexplode(CAST({centroids_sql} AS ARRAY<ARRAY<DOUBLE>>)) AS (cluster_id, centre)"
    )


def assign_clusters(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Replace each profile with the ID of, and Euclidean distance to, its nearest centroid."""
    sorted_centroids = centroids.selectExpr(
        "sort_array(collect_list(struct(cluster_id, centre))).centre"
    )
    squared_diffs = (
        "zip_with(profile, centre, (own, typical) -> (own - typical) * (own - typical))"
    )
    distances = f"transform(centres, centre -> sqrt(aggregate({squared_diffs}, 0D, (a, b) -> a + b)))"
    return (
        profiles.withColumn("centres", sorted_centroids.scalar())
        .select("*", *named_columns(distances=distances))
        .selectExpr(
            *profiles.drop("profile").columns,
            "int(array_position(distances, array_min(distances))) - 1 AS cluster_id",
            "array_min(distances) AS distance_mw",
        )
    )
