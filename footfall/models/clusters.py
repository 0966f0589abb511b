"""K-means clustering of users by views, likes, messages and active days."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    count_distinct,
    count_if,
    log1p,
)

from footfall.functions.events import has_user_id, is_message_event, is_like, is_view
from footfall.functions.periods import before, to_event_date
from footfall.session import run_concurrently
from footfall.sinks.scratch import Scratch, cached

BEHAVIOUR_COLUMNS = ("views", "likes", "messages", "active_days")

USERS_PER_PARTITION = 2_000_000


def aggregate_user_behaviour(activity: DataFrame, as_of: date) -> DataFrame:
    """Count views, likes, messages and active days per user."""
    return (
        activity.filter(has_user_id() & before(as_of))
        .groupBy("user_id")
        .agg(
            count_if(is_view()).alias("views"),
            count_if(is_like()).alias("likes"),
            count_if(is_message_event()).alias("messages"),
            count_distinct(to_event_date()).alias("active_days"),
        )
    )


def cluster_users_by_behaviour(
    activity: DataFrame, as_of: date, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each user's behaviour counts and ``cluster``, numbered from least to most active.

    The features are ln(1 + count) of each behaviour. Many users share a feature vector, so the model is fitted on
    distinct vectors weighted by user count. Of ``num_runs`` seeded runs, the one with the lowest cost is kept.
    """
    with Scratch(activity.sparkSession, "clusters") as scratch:
        users, metrics = scratch.save_and_measure(
            aggregate_user_behaviour(activity, as_of), users=count("*")
        )
        # MLlib samples initial centroids by row position, so partition and sort the points deterministically.
        points = (
            users.groupBy(*BEHAVIOUR_COLUMNS)
            .agg(count("*").alias("users"))
            .repartition(
                2 + metrics["users"] // USERS_PER_PARTITION, *BEHAVIOUR_COLUMNS
            )
            .sortWithinPartitions(*BEHAVIOUR_COLUMNS)
            .select(array_to_vector(array(*_log_features())).alias("features"), "users")
        )
        centroids = _fit_centroids(points, num_clusters, num_runs) or [
            [0.0] * len(BEHAVIOUR_COLUMNS)
        ]
        distances = array(*[_squared_distance(centroid) for centroid in centroids])
        nearest_cluster = array_position(distances, array_min(distances)) - 1
        return scratch.result(users).withColumn("cluster", nearest_cluster.cast("int"))


def compute_centroids(clustered_users: DataFrame) -> DataFrame:
    """Return the user count and mean log features of each cluster."""
    means = [
        avg(feature).alias(f"log_{name}")
        for name, feature in zip(BEHAVIOUR_COLUMNS, _log_features())
    ]
    return clustered_users.groupBy("cluster").agg(count("*").alias("users"), *means)


def _fit_centroids(
    points: DataFrame, num_clusters: int, num_runs: int
) -> list[list[float]]:
    with cached(points):
        # MLlib fails with fewer points than clusters; in that case, use the points themselves as centroids.
        centroids = [row.features.toArray() for row in points.take(num_clusters + 1)]
        if len(centroids) > num_clusters:
            estimators = [
                KMeans(
                    k=num_clusters, weightCol="users", maxIter=50, tol=0.01, seed=seed
                )
                for seed in range(num_runs)
            ]
            models = run_concurrently(
                points.sparkSession, lambda estimator: estimator.fit(points), estimators
            )
            # Floating-point sums vary slightly between runs, so compare costs to six significant digits.
            centroids = min(
                models, key=lambda model: float(f"{model.summary.trainingCost:.6g}")
            ).clusterCenters()
    return sorted((centroid.round(6).tolist() for centroid in centroids), key=sum)


def _log_features() -> list[Column]:
    return [log1p(name) for name in BEHAVIOUR_COLUMNS]


def _squared_distance(centroid: list[float]) -> Column:
    return sum(
        (feature - mean) ** 2 for feature, mean in zip(_log_features(), centroid)
    )
