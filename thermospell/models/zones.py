"""Cluster stations into climate zones by their seasonal temperature profiles."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    col,
    collect_list,
    count,
    get,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from thermospell.sources.storage import checkpoint

MONTHS = 12
MIN_VALUES_PER_MONTH = 20
NUM_ZONES = 4
NUM_RESTARTS = 6
# Effectively unlimited: every k-means iteration lowers the cost, so it always converges.
_MAX_ITERATIONS = 2**31 - 1


def build_seasonal_profiles(maxima: DataFrame) -> DataFrame:
    """Return a ``profile`` of twelve monthly means for each ``station`` with enough values in every month."""
    return (
        maxima.groupBy("station", F.month("obs_date").alias("month"))
        .agg(avg("daily_max").alias("mean"), count("*").alias("values"))
        .filter(col("values") >= MIN_VALUES_PER_MONTH)
        .groupBy("station")
        .agg(sort_array(collect_list(struct("month", "mean")))["mean"].alias("profile"))
        .filter(size("profile") == MONTHS)
    )


def assign_zones(profiles: DataFrame, num_zones: int = NUM_ZONES) -> DataFrame:
    """Return each station's ``zone``, numbered from coolest to warmest, and its ``distance`` to the centroid."""
    clustered = _cluster(
        checkpoint(profiles.withColumn("features", array_to_vector("profile"))),
        num_zones,
    )
    centroid = array(*[avg(col("profile")[month]) for month in range(MONTHS)])
    centroids = clustered.groupBy("cluster").agg(centroid.alias("centre")).collect()
    centroids.sort(key=lambda row: (sum(row.centre), row.centre))

    cluster_ids = lit([row.cluster for row in centroids]).cast("array<int>")
    zone = array_position(cluster_ids, col("cluster")).cast("int")
    zone_centroid = get(
        lit([row.centre for row in centroids]).cast("array<array<double>>"), zone - 1
    )
    return clustered.select(
        "station",
        zone.alias("zone"),
        (_array_sum(col("profile")) / MONTHS).alias("annual_mean"),
        sqrt(
            _array_sum(zip_with("profile", zone_centroid, lambda a, b: (a - b) ** 2))
        ).alias("distance"),
    )


def _cluster(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster`` from the best of several seeded k-means runs, as one run may hit a poor local optimum."""
    # MLlib fails if k exceeds the number of distinct points.
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.withColumn("cluster", lit(0))
    # One init step per cluster yields enough initial centroids, even for a few very unevenly spaced profiles.
    kmeans = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=_MAX_ITERATIONS,
        predictionCol="cluster",
    )
    fit = inheritable_thread_target(profiles.sparkSession)(
        lambda seed: kmeans.fit(profiles, {kmeans.seed: seed})
    )
    with ThreadPoolExecutor(NUM_RESTARTS) as pool:
        best_model = min(
            pool.map(fit, range(NUM_RESTARTS)),
            key=lambda model: model.summary.trainingCost,
        )
    return best_model.transform(profiles)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
