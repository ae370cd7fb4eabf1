"""Cluster items by usage trend, independent of usage volume."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tidegate.functions.literals import literal_array
from tidegate.operators.history import SnapshotCalendar, usage_series
from tidegate.storage import materialize


def compute_usage_shapes(snapshots: DataFrame) -> DataFrame:
    """Compute the ``shape`` vector of each item with positive usage in at least two snapshots.

    The vector has one value per snapshot: ln(1 + usage), mean-centered per item, or 0 where the
    item has no usage.
    """
    series = usage_series(
        snapshots.filter(F.col("usage_count") > 0), SnapshotCalendar.of(snapshots)
    )
    observed = F.array_compact("series")
    log_mean = F.aggregate(
        observed, F.lit(0.0), lambda acc, x: acc + F.log1p(x)
    ) / F.size(observed)
    # Use array_repeat so the mean is evaluated once per item instead of once per snapshot.
    shape = F.zip_with(
        "series",
        F.array_repeat(log_mean, F.size("series")),
        lambda usage, mean: F.ifnull(F.log1p(usage) - mean, F.lit(0.0)),
    )
    return series.filter(F.size(observed) >= 2).select(
        "qid", F.size(observed).alias("snapshots_seen"), shape.alias("shape")
    )


def cluster_trends(
    snapshots: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Return each item's k-means ``cluster_id`` and its ``distance`` to the cluster centroid."""
    shapes = materialize(compute_usage_shapes(snapshots), "shapes")
    shapes = shapes.withColumn("features", array_to_vector("shape"))
    first_row = shapes.select("shape").first()
    if (
        first_row is None
        or shapes.filter(F.col("shape") != F.lit(first_row["shape"])).isEmpty()
    ):
        # K-means fails unless there are at least two distinct feature vectors.
        clustered = shapes.withColumn("cluster_id", F.lit(0))
    else:
        kmeans = KMeans(
            k=num_clusters, seed=seed, predictionCol="cluster_id", maxIter=30, tol=1e-3
        )
        clustered = kmeans.fit(shapes).transform(shapes)

    # Recompute the centroids: the model's centers are the means of the second-to-last assignment.
    means = dict(
        clustered.groupBy("cluster_id")
        .agg(Summarizer.mean(F.col("features")))
        .collect()
    )
    centroids = [means[i].tolist() if i in means else None for i in range(num_clusters)]
    centroid = literal_array(centroids, ArrayType(DoubleType()))[F.col("cluster_id")]
    residuals = F.zip_with("shape", centroid, lambda value, mean: value - mean)
    distance = F.sqrt(F.aggregate(residuals, F.lit(0.0), lambda acc, x: acc + x * x))
    return clustered.select(
        "qid", "snapshots_seen", "cluster_id", distance.alias("distance")
    )
