"""Numeric vector columns: min-max scaling, principal components, slot selection,
LIBSVM text and per-dimension summaries. Vectors are ``array<double>`` outside
``pyspark.ml`` and ``VectorUDT`` inside it."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_vector(col: str):
    return array_to_vector(F.transform(F.col(col), lambda x: x.cast("double")))


def minmax_scale(df: DataFrame, key: str, col: str, out: str = "scaled") -> DataFrame:
    """Each dimension rescaled to [0, 1] by its min and max (0.5 where they are equal)."""
    from pyspark.ml.feature import MinMaxScaler

    v = df.where(F.col(col).isNotNull()).select(key, as_vector(col).alias("_v"))
    model = MinMaxScaler(inputCol="_v", outputCol="_s").fit(v)
    return _with_missing(df, key, col, model.transform(v).select(key, vector_to_array("_s").alias(out)), out)


def _with_missing(df: DataFrame, key: str, col: str, done: DataFrame, out: str) -> DataFrame:
    """Rows without a vector come back with a null result."""
    missing = df.where(F.col(col).isNull()).select(key, F.lit(None).cast("array<double>").alias(out))
    return done.unionByName(missing)


def pca_project(df: DataFrame, key: str, col: str, k: int = 2, out: str = "projection") -> DataFrame:
    """Rows projected, uncentred, on the top-k eigenvectors of the sample covariance."""
    from pyspark.ml.feature import PCA

    v = df.where(F.col(col).isNotNull()).select(key, as_vector(col).alias("_v"))
    model = PCA(k=k, inputCol="_v", outputCol="_p").fit(v)
    return _with_missing(df, key, col, model.transform(v).select(key, vector_to_array("_p").alias(out)), out)


def slice_slots(df: DataFrame, key: str, col: str, indices: list[int], out: str = "sliced") -> DataFrame:
    """The values at the given 0-based positions, in the given order, as doubles."""
    sliced = F.array(*[F.col(col)[i].cast("double") for i in indices])
    return df.select(key, F.when(F.col(col).isNotNull(), sliced).alias(out))


def squared_distances(values: str, centres: list[list[float]]):
    """Array of squared Euclidean distances from ``values`` to each centre.

    The centres are model parameters (k x d numbers) carried in the plan."""
    cs = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    return F.transform(
        cs,
        lambda c: F.aggregate(
            F.zip_with(F.col(values), c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x
        ),
    )


def nearest_centre(values: str, centres: list[list[float]]) -> DataFrame:
    """struct(cluster, sq_distance): the nearest centre, ties to the lower index."""
    d = squared_distances(values, centres)
    best = F.array_min(d)
    return F.struct((F.array_position(d, best) - 1).cast("int").alias("cluster"), best.alias("sq_distance"))


def assemble_features(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Numeric columns into one ``VectorUDT`` column (nulls kept as NaN)."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep").transform(df)


def feature_summary(df: DataFrame, col: str) -> DataFrame:
    """Mean and sample variance of each dimension of an array column, in one aggregate."""
    from pyspark.ml.stat import Summarizer

    v = df.where(F.col(col).isNotNull()).select(as_vector(col).alias("_v"))
    s = v.select(Summarizer.metrics("mean", "variance").summary(F.col("_v")).alias("s"))
    return s.select(vector_to_array("s.mean").alias("mean"), vector_to_array("s.variance").alias("variance"))
