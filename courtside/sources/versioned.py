"""Versioned tables as numbered Parquet snapshots.

Version N lives in ``<path>/version=N``. A version counts once its ``_SUCCESS`` marker
exists, so a reader never sees a half-written snapshot. Later versions may add columns;
reads merge the schemas of all complete versions, so older rows show them as null.
One writer per table is assumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the versions whose snapshot finished writing, ascending."""
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return []
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def write_version(df: DataFrame, path: str) -> int:
    """Writes ``df`` as the next version and returns its number."""
    versions = complete_versions(df.sparkSession, path)
    n = versions[-1] + 1 if versions else 0
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/version={n}")
    return n


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The latest complete version, or ``version``; columns of all versions, merged."""
    versions = complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version under {path}")
    v = versions[-1] if version is None else version
    if v not in versions:
        raise ValueError(f"version {v} is not complete; complete versions: {versions}")
    base = path.rstrip("/")
    df = (
        spark.read.option("basePath", base)
        .option("mergeSchema", "true")
        .parquet(*[f"{base}/version={x}" for x in versions])
    )
    return df.where(F.col("version") == v).drop("version")
