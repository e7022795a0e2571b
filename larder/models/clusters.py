"""Cluster products by their day-of-week sales distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import array_sum, safe_divide, total
from larder.session import materialize

DEFAULT_NUM_CLUSTERS = 4
_WEEKDAYS = range(7)


def product_demand_clusters(
    sales: DataFrame, num_clusters: int = DEFAULT_NUM_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Cluster products with k-means on their share of quantity sold on each day of the week.

    Produces exactly ``num_clusters`` clusters unless there are fewer distinct profiles. ``distance`` is the
    Euclidean distance from a product's profile to its cluster centroid.
    """
    products = materialize(_build_weekday_profiles(sales))
    k = products.select("profile").distinct().limit(num_clusters).count()
    assignments = products.withColumn("cluster", F.lit(0))
    if k > 1:
        features = products.withColumn("features", array_to_vector(F.col("profile")))
        kmeans = KMeans(k=k, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster")
        assignments = kmeans.fit(features).transform(features).drop("features")

    # K-means can leave clusters empty; fill each with the profile farthest from its centroid.
    while len(centroids := _compute_centroids(assignments)) < k:
        farthest = (
            _add_centroid_distance(assignments, centroids)
            .agg(F.max_by("profile", "distance"))
            .first()[0]
        )
        updated_cluster = F.when(
            F.col("profile") == F.lit(farthest), max(centroids) + 1
        ).otherwise(F.col("cluster"))
        assignments = assignments.withColumn("cluster", updated_cluster)
    return _add_centroid_distance(assignments, centroids).select(
        "product_name", "qty_sold", "cluster_no", "distance"
    )


def _build_weekday_profiles(sales: DataFrame) -> DataFrame:
    quantity = F.col("qty_sold")
    # Scale by 10**6 to whole numbers, which are exact as doubles, so equal proportions give identical shares.
    weekday_totals = (
        total(F.when(F.weekday("date") == day, quantity)) for day in _WEEKDAYS
    )
    shares = (
        safe_divide(weekday_total * 10**6, total(quantity) * 10**6)
        for weekday_total in weekday_totals
    )
    valid_sales = sales.filter("product_name IS NOT NULL AND qty_sold > 0")
    return valid_sales.groupBy("product_name").agg(
        total(quantity).alias("qty_sold"), F.array(*shares).alias("profile")
    )


def _compute_centroids(assignments: DataFrame) -> dict[int, list[float]]:
    means = F.array(*(F.avg(F.get("profile", day)) for day in _WEEKDAYS))
    return dict(sorted(assignments.groupBy("cluster").agg(means).collect()))


def _add_centroid_distance(
    assignments: DataFrame, centroids: dict[int, list[float]]
) -> DataFrame:
    """Add a one-based ``cluster_no`` and each profile's Euclidean distance from its centroid."""
    cluster_no = F.array_position(
        F.lit(list(centroids)).cast("array<int>"), F.col("cluster")
    ).cast("int")
    centroid = F.get(
        F.lit(list(centroids.values())).cast("array<array<double>>"),
        F.col("cluster_no") - 1,
    )
    squared_diffs = F.zip_with(
        "profile", centroid, lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(array_sum(squared_diffs))
    return assignments.withColumn("cluster_no", cluster_no).withColumn(
        "distance", distance
    )
