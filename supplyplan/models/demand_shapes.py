"""Find typical demand patterns over the horizon by running k-means on cumulative profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from supplyplan.functions.calendar import date_array
from supplyplan.operators.dispo import clean_cells, aggregate_by_material_week
from supplyplan.settings import Horizon
from supplyplan.storage import checkpoint

PROFILES_PER_TASK = 50_000
MIN_TASKS = 8


def build_demand_profiles(export: DataFrame, horizon: Horizon) -> DataFrame:
    """Return the cumulative share of total demand by week for each material with demand."""
    weekly_demand = aggregate_by_material_week(
        clean_cells(export, horizon), ["gross_demand"]
    ).where("gross_demand > 0")
    cumulative_sql = "aggregate(weeks, 0L, (total, week) -> total + IF(week.week_start <= monday, week.gross_demand, 0))"
    return (
        weekly_demand.groupBy("codenumber")
        .agg(
            expr("sum(gross_demand) AS total_demand"),
            expr("collect_list(struct(week_start, gross_demand)) AS weeks"),
        )
        .withColumn("mondays", date_array(horizon))
        .selectExpr(
            "codenumber",
            "total_demand",
            f"transform(mondays, monday -> {cumulative_sql} / total_demand) AS profile",
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each material's ``cluster_id`` and its Euclidean ``distance`` to the cluster centroid.

    Initial centroids are sampled per partition, so rows are first repartitioned and sorted
    deterministically. This makes the clusters reproducible for the same input.
    """
    profiles = checkpoint(profiles)
    num_profiles = profiles.count()
    if num_profiles == 0:
        return profiles.selectExpr(
            "* EXCEPT (profile)", "0 AS cluster_id", "0D AS distance"
        )
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    num_partitions = max(num_profiles // PROFILES_PER_TASK, MIN_TASKS)
    partitioned = vectors.repartition(
        num_partitions, "codenumber"
    ).sortWithinPartitions("codenumber")
    # Unlike the block solver, the row solver handles fewer distinct profiles than clusters.
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=100,
        tol=2e-3,
        solver="row",
        predictionCol="cluster_id",
    )
    assignments = k_means.fit(partitioned).transform(vectors)
    centroid = vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    centroids = assignments.groupBy("cluster_id").agg(centroid)
    squared_diffs_sql = "zip_with(profile, centre, (x, c) -> (x - c) * (x - c))"
    return assignments.join(broadcast(centroids), "cluster_id").selectExpr(
        "codenumber",
        "total_demand",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS distance",
    )
