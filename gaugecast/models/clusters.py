"""K-means clustering of devices."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.errors import NotConvergedError
from gaugecast.scratch import materialize

_MAX_ITERATIONS = 300
_SEEDS = range(42, 52)


def assign_clusters(
    profiles: DataFrame, columns: Sequence[str], k: int = 5
) -> DataFrame:
    """Add a zero-based `cluster` column by running k-means on the unscaled columns.

    Produces `k` non-empty clusters, or one per distinct profile if there are fewer than `k`.
    """
    profiles, features = materialize(profiles), F.array(*columns)
    distinct_points = sorted(
        row[0] for row in profiles.select(features).distinct().limit(k + 1).collect()
    )
    if len(distinct_points) <= k:
        cluster_cases = (
            F.when(features == F.lit(point), cluster_id)
            for cluster_id, point in enumerate(distinct_points)
        )
        return profiles.withColumn("cluster", F.coalesce(*cluster_cases, F.lit(0)))

    points = profiles.withColumn("_point", array_to_vector(features))
    for seed in _SEEDS:
        kmeans = KMeans(
            featuresCol="_point",
            predictionCol="cluster",
            k=k,
            maxIter=_MAX_ITERATIONS,
            tol=0,
            seed=seed,
        )
        model = kmeans.fit(points)
        clustered = model.transform(points).drop("_point")
        if (
            model.summary.numIter < _MAX_ITERATIONS
            and clustered.select("cluster").distinct().count() == k
        ):
            return clustered
    raise NotConvergedError(
        f"k-means did not settle, or left a cluster empty, from each of {len(_SEEDS)} starts"
    )
