"""Reading the input tables of a folder, one parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Explicit schemas for tables that may be stored partitioned, so partition columns keep
# their text type instead of being inferred as dates and integers.
SCHEMAS = {
    "track_log": (
        "log_id BIGINT, url STRING, referer STRING, guid STRING, session_id STRING, track_time STRING, "
        "ip STRING, province_id INT, city_id INT, user_agent STRING, ds STRING, hour STRING"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Parquet table ``name`` stored as ``<folder>/<name>.parquet`` (one file, or a folder,
    possibly partitioned)."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, name: str, **partition) -> DataFrame:
    """Catalog table ``name``, optionally limited to one partition (``ds="2028-01-03"``);
    the equality filters on partition columns prune the files read."""
    from pyspark.sql import functions as F

    df = spark.table(name)
    for col, value in partition.items():
        df = df.where(F.col(col) == F.lit(value))
    return df
