"""Cluster hosts by their event activity to guide policy assignment."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.plans.vocabulary import ANY_APPROVAL, EventKind
from fleetlens.session import run_in_parallel
from fleetlens.sources.snapshot import Source, open_snapshot
from fleetlens.storage.scratch import materialize

ACTIVITY_SHARES = {
    "new_share": EventKind(starts=("New unapproved",)),
    "approval_share": ANY_APPROVAL,
    "enforcement_share": EventKind(
        starts=("Execution", "Write", "Process termination")
    ),
    "health_share": EventKind(starts=("Agent", "Cache check")),
}


def host_activity_clusters(
    spark: SparkSession,
    source: Source,
    *,
    clusters: int = 5,
    min_events: int = 20,
    restarts: int = 5,
) -> DataFrame:
    """Cluster active hosts by their share of new-file, approval, enforcement and agent health events.

    ``distance`` is the Euclidean distance to the cluster centroid and shows how atypical a host is. K-means can
    converge to a poor local optimum, so the lowest-cost model of several seeded restarts is used.
    """
    snapshot = open_snapshot(spark, source)
    hosts_df = materialize(
        snapshot.events()
        .filter("host_id IS NOT NULL")
        .groupBy("host_id")
        .agg(
            F.expr("count(*) AS event_count"),
            *(
                (F.count_if(kind.test(snapshot)) / F.count("*")).alias(name)
                for name, kind in ACTIVITY_SHARES.items()
            ),
        )
        .filter(F.col("event_count") >= min_events)
    )
    # Spark's k-means fails if k exceeds the number of distinct points.
    clusters = hosts_df.select(*ACTIVITY_SHARES).distinct().limit(clusters).count()
    if clusters < 2:
        return hosts_df.selectExpr("*", "0 AS cluster", "0D AS distance")

    features_df = hosts_df.withColumn(
        "features", array_to_vector(F.array(*ACTIVITY_SHARES))
    )
    clustered_df = (
        _fit_best_model(features_df, clusters, restarts)
        .transform(features_df)
        .drop("features")
    )
    centroids_df = clustered_df.groupBy("cluster").agg(
        *(F.expr(f"avg({name}) AS mean_{name}") for name in ACTIVITY_SHARES)
    )
    squared_distance = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in ACTIVITY_SHARES
    )
    with_centroids_df = join_lookups(clustered_df, Lookup(centroids_df, "cluster"))
    return with_centroids_df.selectExpr(
        *hosts_df.columns, "cluster", f"sqrt({squared_distance}) AS distance"
    )


def _fit_best_model(
    features_df: DataFrame, clusters: int, restarts: int
) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # Every iteration lowers the cost, so k-means always converges. maxIter is maxed out to avoid stopping early.
        k_means = KMeans(
            k=clusters, initSteps=clusters, seed=seed, maxIter=2**31 - 1, tol=2e-3
        )
        return k_means.setPredictionCol("cluster").fit(features_df)

    return min(
        run_in_parallel(features_df.sparkSession, fit, range(restarts)),
        key=lambda model: model.summary.trainingCost,
    )
