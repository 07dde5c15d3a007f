"""Clustering of days into types, such as morning commute or leisure, by hourly traffic profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    lit,
    sqrt,
    transform,
    zip_with,
)

from tollflow.analytics.volumes import hourly_counts
from tollflow.functions.clock import HOURS_PER_DAY
from tollflow.functions.scopes import ROUTE
from tollflow.session import materialize

_MAX_ITERATIONS = 50
_NUM_INITIALIZATIONS = 3


def cluster_day_profiles(minutes: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster route-days with k-means on each hour's share of the daily traffic.

    ``distance`` is the Euclidean distance to the centroid of the cluster's final members; a large
    value indicates a day that fits no cluster well.
    """
    shares = transform("hourly", lambda vehicles: vehicles / col("day_vehicles"))
    profiles = materialize(
        hourly_counts(minutes).withColumn("profile", shares).drop("hourly")
    )
    route_day_cols = [*ROUTE, "transit_date", "day_vehicles"]
    if profiles.isEmpty():
        return profiles.select(
            *route_day_cols, lit(0).alias("cluster_no"), lit(0.0).alias("distance")
        )

    features = profiles.withColumn("features", array_to_vector("profile"))
    clustered = _fit_best_model(features, num_clusters).transform(features)
    centroid = array(*[avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)])
    centroids = broadcast(clustered.groupBy("cluster_no").agg(centroid.alias("mean")))
    squared_diffs = zip_with("profile", "mean", lambda share, mean: (share - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(centroids, "cluster_no").select(
        *route_day_cols, "cluster_no", distance.alias("distance")
    )


def _fit_best_model(features: DataFrame, num_clusters: int) -> KMeansModel:
    """Return the lowest-cost model across seeds, as one run may waste clusters on outliers."""
    # The block solver fails if there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=num_clusters,
        maxIter=_MAX_ITERATIONS,
        solver="row",
        predictionCol="cluster_no",
    )
    models = [
        k_means.setSeed(seed).fit(features) for seed in range(_NUM_INITIALIZATIONS)
    ]
    return min(models, key=lambda model: model.summary.trainingCost)
