"""Cluster companies into peer groups by financial statement composition."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyvane import scratch
from tallyvane.models.training import repartition_deterministically
from tallyvane.sources.reports import Reports
from tallyvane.statements.reshape import SHARES

_MAX_FIT_ATTEMPTS = 10


def cluster_companies(
    shares: DataFrame, reports: Reports, n_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each company to a k-means cluster, identified by its smallest company id.

    Writes cluster sizes and centroids to the ``clusters`` report.
    """
    points = scratch.checkpoint(shares)
    features = array_to_vector(F.array(*SHARES))
    # Deduplicate points and weight them by count, so duplicates cannot produce several centroids.
    weighted_points = points.groupBy(*SHARES).agg(
        F.count("*").cast("double").alias("weight")
    )
    distinct_count = weighted_points.count()
    n_clusters = min(n_clusters, distinct_count)
    if n_clusters < 2:
        assignments = points.withColumn("prediction", F.lit(0))
    else:
        training = repartition_deterministically(
            weighted_points, list(SHARES), distinct_count
        )
        model = _fit_kmeans(training.withColumn("features", features), n_clusters, seed)
        assignments = model.transform(points.withColumn("features", features))

    centroids = assignments.groupBy("prediction").agg(
        F.min("company_id").alias("cluster_id"),
        F.count("*").alias("size"),
        *[F.avg(share).alias(f"mean_{share}") for share in SHARES],
    )
    squared_distance = " + ".join(f"pow({share} - mean_{share}, 2)" for share in SHARES)
    # Broadcast the centroids, which have only one row per cluster.
    return assignments.join(
        F.broadcast(reports.write("clusters", centroids)), "prediction"
    ).selectExpr(
        "company_id",
        "fiscal_year",
        "cluster_id",
        f"sqrt({squared_distance}) as distance",
    )


def _fit_kmeans(points: DataFrame, n_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a different initialisation if any cluster is empty."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=n_clusters,
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=200,
            weightCol="weight",
        )
        model = kmeans.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model
    raise RuntimeError(
        f"found no {n_clusters} non-empty clusters in {_MAX_FIT_ATTEMPTS} starts"
    )
