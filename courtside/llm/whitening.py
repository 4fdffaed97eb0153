"""Whitening of embeddings: turned and scaled so that their components are uncorrelated and vary alike.

Vectors are rounded to a grid of whole numbers, on which many are equal. Equal ones are grouped, weigh
in the covariance by their number, and are whitened once; every row then gets its vector's result.
Sums of the whole numbers are exact, so the centre is too."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.storage import stored

STEPS = 64  # grid points per unit
ORIGIN = 1_000_000
LARGEST = float(1 << 56)  # entries from here on have no place on the grid
RESULT = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vector on the grid. Rows without a vector or with an entry that is
    null, not finite or beyond the grid are left out, and so are vectors of another length than most."""

    def usable(entry: Column) -> Column:
        return entry.isNotNull() & (F.abs(entry.cast("double")) < LARGEST)

    rows = embeddings.select("vec_id", "embedding").filter((F.size("embedding") > 0) & F.forall("embedding", usable))
    lengths = rows.groupBy(F.size("embedding").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    x = F.transform("embedding", lambda entry: F.floor(entry.cast("double") * STEPS) + ORIGIN)
    return rows.filter(F.size("embedding") == (usual.length if usual else 0)).select("vec_id", x.alias("x"))


def whole(values: np.ndarray, factor: int) -> np.ndarray:
    """The values as 64-bit integers if their products with ``factor`` fit, else as integers of any size."""
    largest = int(np.abs(values).max(initial=0))
    return values if largest * factor < 1 << 62 else values.astype(object)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def weighted_sums(distinct: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and their sum in each dimension, by weight."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            weights = batch.column("weight").to_numpy()
            total = total + (whole(matrix(batch.column("x")), int(weights.sum())) * weights[:, None]).sum(axis=0).astype(object)
        if np.ndim(total):
            sums = [Decimal(int(v)) for v in total]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums))), pa.array(sums, pa.decimal128(38))], ["place", "part"])

    parts = distinct.select("x", "weight").mapInArrow(add, "place long, part decimal(38,0)")
    sums = parts.groupBy("place").agg(F.sum("part").alias("sum")).orderBy("place").collect()
    return distinct.agg(F.sum("weight")).first()[0] or 0, [int(row["sum"]) for row in sums]


def deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n`` times the distance of each entry from the mean, which is a whole number."""
    x = whole(x, 2 * n)
    return x * n - np.array(sums, x.dtype)


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    return (deviations(x, n, sums) / n).astype(float)


def covariance(rows: DataFrame, read, n: int) -> np.ndarray:
    """The covariance of the vectors that ``read`` takes from each batch, already centred. One
    square matrix per task is added up."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            vectors = read(batch)
            product = (vectors * batch.column("weight").to_numpy()[:, None]).T @ vectors
            total = product if total is None else total + product
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["cell", "part"])

    parts = rows.mapInArrow(multiply, "cell long, part double")
    cells = parts.groupBy("cell").agg(F.sum("part").alias("sum")).orderBy("cell").collect()
    side = int(len(cells) ** 0.5)
    return np.array([row["sum"] for row in cells]).reshape(side, side) / max(n, 1)


def main_axes(spread: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues in falling order and their unit eigenvectors as columns, the largest
    entry of each positive. Directions without variance are left out."""
    values, axes = np.linalg.eigh(spread)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    kept = values > max(values.max(initial=0), 0) * len(spread) * np.finfo(float).eps
    values, axes = values[kept], axes[:, kept]
    return values, axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(len(values))])


def whiten(embeddings: DataFrame, components: int = 32, by_count: bool = True) -> DataFrame:
    """Whitens every vector by the covariance of all.

    Takes ``vec_id`` and ``embedding`` and ignores other columns. Returns for each row with a usable
    vector (see ``grid_vectors``) and each of the first ``components`` components: ``vec_id``,
    ``component`` from 1 by falling variance, ``n`` vectors fitted, ``deviation`` (the sum over the
    dimensions of (n x - sum of x) squared, exact; null beyond 38 digits), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (how far the whitened covariance is from
    the identity). Equal vectors weigh by their number, or once each if ``by_count`` is false. Repeated rows are
    rows of their own. Components without variance are left out, so equal vectors alone give no row."""
    spark = embeddings.sparkSession
    rows = grid_vectors(embeddings)
    distinct = stored(rows.groupBy("x").agg((F.count("*") if by_count else F.lit(1)).cast("long").alias("weight")), "distinct-vectors")
    n, sums = weighted_sums(distinct)
    spread = covariance(distinct, lambda batch: centred(matrix(batch.column("x")), n, sums), n) if n else np.zeros((1, 1))
    values, axes = main_axes(spread, components)
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    if not len(values):
        return spark.createDataFrame([], f"vec_id {kind}, {RESULT}")
    scaled = axes / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = deviations(matrix(batch.column("x")), n, sums)
            squares = (whole(away, int(np.abs(away).max(initial=0)) * len(sums)) ** 2).sum(axis=1)
            exact = [Decimal(int(s)) if s < 10**38 else None for s in squares]
            whitened = (away / n).astype(float) @ scaled
            lists = pa.FixedSizeListArray.from_arrays(pa.array(whitened.ravel()), len(values)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(exact, pa.decimal128(38)), lists], [*batch.schema.names, "deviation", "whitened"]
            )

    schema = "x array<long>, weight long, deviation decimal(38,0), whitened array<double>"
    vectors = stored(distinct.mapInArrow(project, schema), "whitened-vectors")
    left = covariance(vectors.select("weight", "whitened"), lambda batch: matrix(batch.column("whitened")), n)
    error = float(np.abs(left - np.eye(len(values))).max())
    shares = F.array(*[F.lit(float(v)) for v in values / np.trace(spread)])
    return rows.join(vectors, "x").select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
