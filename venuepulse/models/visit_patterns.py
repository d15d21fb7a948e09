"""Clustering of businesses by their hourly check-in distribution."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    sqrt,
    zip_with,
)

from venuepulse.plans.events import (
    build_activity_events,
    get_timestamped_events,
    sum_measures_by,
)
from venuepulse.runtime.scratch import materialize
from venuepulse.runtime.session import map_concurrently

_HOURS = range(24)
# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def cluster_visit_patterns(
    checkins: DataFrame, num_clusters: int = 4, min_checkins: int = 20
) -> DataFrame:
    """Assign each business a ``cluster`` by its 24 hourly check-in shares, with its ``distance`` to the centroid."""
    profiles = materialize(_build_hourly_profiles(checkins, min_checkins))
    if profiles.isEmpty():
        return profiles.drop("profile").withColumns(
            {"cluster": lit(0), "distance": lit(0.0)}
        )
    features = profiles.withColumn("features", array_to_vector("profile"))

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct profiles than clusters.
        return KMeans(
            k=num_clusters, seed=seed, maxIter=50, solver="row", predictionCol="cluster"
        ).fit(features)

    models = map_concurrently(checkins.sparkSession, fit, _SEEDS)
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        features
    )
    # The model's centroids lag its assignments by one iteration, so recompute them (one row per cluster).
    centroids = clustered.groupBy("cluster").agg(
        array(*(avg(col("profile")[hour]) for hour in _HOURS)).alias("mean")
    )
    squared_diffs = zip_with("profile", "mean", lambda share, mean: (share - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(broadcast(centroids), "cluster").select(
        "business_id", "checkin_count", "cluster", distance.alias("distance")
    )


def _build_hourly_profiles(checkins: DataFrame, min_checkins: int) -> DataFrame:
    visits = get_timestamped_events(build_activity_events(checkins)).withColumn(
        "hour", F.hour("time")
    )
    shares = array(*(count_if(col("hour") == hour) / count("*") for hour in _HOURS))
    return sum_measures_by(visits, "business_id", profile=shares).filter(
        col("checkin_count") >= min_checkins
    )
