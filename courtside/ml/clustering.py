"""k-means on short dense vectors: fit, assign, and the rows nearest to each centre."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.vectors import as_vector, nearest_centre


def fit_kmeans(df: DataFrame, values: str, k: int, max_iter: int = 20, seed: int = 11):
    """k-means with parallel k-means++ (k-means||) seeding."""
    data = df.withColumn("_v", as_vector(values))
    return KMeans(k=k, maxIter=max_iter, seed=seed, initMode="k-means||", featuresCol="_v").fit(data)


def centres_of(model) -> list[list[float]]:
    return [list(map(float, c)) for c in model.clusterCenters()]


def assign(df: DataFrame, key: str, values: str, centres: list[list[float]]) -> DataFrame:
    """Each row's nearest centre (ties to the lower index) and its squared distance."""
    nc = nearest_centre(values, centres)
    return df.select(key, nc["cluster"].alias("cluster"), nc["sq_distance"].alias("sq_distance"))


def exemplars(assigned: DataFrame, key: str, n: int = 20) -> DataFrame:
    """Per cluster its n closest rows, ties by key. ``row_number() <= n`` lets Spark cut
    each task's rows to n per cluster before the shuffle, so a large cluster stays cheap."""
    w = Window.partitionBy("cluster").orderBy(F.col("sq_distance").asc(), F.col(key).asc())
    return (
        assigned.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("cluster", "rank", key, "sq_distance")
    )
