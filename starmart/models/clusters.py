"""K-means customer segmentation, as an alternative to the fixed VIP thresholds."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from starmart.concurrency import run_concurrently
from starmart.plans.customers import purchase_history
from starmart.storage.scratch import materialize

Point = Sequence[float]

FEATURES = ("total_sales", "total_orders", "recency_days")
SCALED_FEATURES = tuple(f"_{feature}" for feature in FEATURES)


def cluster_customers(
    sales_df: DataFrame, as_of: date, k: int = 5, n_init: int = 8
) -> DataFrame:
    """Group customers into ``k`` clusters by recency, orders and spend, numbered by ascending spend.

    ``distance`` is the Euclidean distance to the cluster mean over the standardized log features.
    Fewer than ``k`` clusters are returned only if there are fewer distinct feature vectors.
    """
    history_df = materialize(purchase_history(sales_df, lit(as_of)))
    if history_df.isEmpty():
        return history_df.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})

    scaled_df = _standardize_features(history_df)
    assigned_df, means = _assign_clusters(
        scaled_df, _fit_best_centroids(scaled_df, k, n_init), k
    )
    distances = [
        when(col("cluster_id") == cluster_id, sqrt(_squared_distance(mean)))
        for cluster_id, mean in means.items()
    ]
    return assigned_df.select(
        *history_df.columns, "cluster_id", coalesce(*distances).alias("distance")
    )


def _standardize_features(history_df: DataFrame) -> DataFrame:
    """Add standardized log features. The log keeps outlier accounts from dominating clusters."""
    log_features = {
        name: log1p(greatest(feature, lit(0)))
        for name, feature in zip(SCALED_FEATURES, FEATURES, strict=True)
    }
    stats = history_df.agg(
        *(array(avg(x), stddev_pop(x)) for x in log_features.values())
    ).first()
    return history_df.withColumns(
        {
            name: (log_features[name] - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(SCALED_FEATURES, stats, strict=True)
        }
    )


def _fit_best_centroids(df: DataFrame, k: int, n_init: int) -> list[Point]:
    """Fit k-means ``n_init`` times on all customers and return the lowest-cost centroids.

    A single run may converge to a poor local optimum.
    """
    training_df = df.select(array_to_vector(array(*SCALED_FEATURES)).alias("features"))

    def fit(seed: int) -> KMeansModel:
        # The default block solver fails when there are fewer distinct points than clusters.
        return KMeans(k=k, seed=seed, solver="row", maxIter=50, tol=0.005).fit(
            training_df
        )

    models = run_concurrently(
        df.sparkSession, [partial(fit, seed) for seed in range(n_init)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _assign_clusters(
    df: DataFrame, centroids: list[Point], k: int
) -> tuple[DataFrame, dict[int, Point]]:
    """Assign each point to its nearest centroid, returning the assignments and cluster means.

    While fewer than ``k`` clusters are non-empty, the point farthest from its centroid becomes a
    new centroid.
    """
    while True:
        centroids = sorted(centroids)
        candidates = [
            struct(
                _squared_distance(centroid).alias("gap"),
                lit(cluster_id).alias("cluster_id"),
            )
            for cluster_id, centroid in enumerate(centroids)
        ]
        nearest_df = df.withColumn("nearest", array_min(array(*candidates)))
        assigned_df = nearest_df.select(*df.columns, "nearest.*")
        clusters = (
            assigned_df.groupBy("cluster_id")
            .agg(
                array(*map(avg, SCALED_FEATURES)).alias("mean"),
                F.max(struct("gap", array(*SCALED_FEATURES))).alias("worst"),
            )
            .collect()
        )
        max_squared_distance, farthest_point = max(
            cluster.worst for cluster in clusters
        )
        if len(clusters) == k or max_squared_distance == 0:
            return assigned_df, {
                cluster.cluster_id: cluster.mean for cluster in clusters
            }
        centroids = [centroids[cluster.cluster_id] for cluster in clusters] + [
            farthest_point
        ]


def _squared_distance(centroid: Point) -> Column:
    return sum(
        (col(name) - value) ** 2
        for name, value in zip(SCALED_FEATURES, centroid, strict=True)
    )
