"""Partitioned report and hit tables: create once, then replace single partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.session import path_exists

DAILY_VISIT_DDL = "pv BIGINT, uv BIGINT, second_num BIGINT, session_num BIGINT, date STRING"


def ensure_table(spark: SparkSession, table: str, ddl: str, partition_cols: list[str], location: str) -> None:
    """Creates a parquet table at ``location`` partitioned by ``partition_cols`` if absent.
    Partitions that the location already holds, as a new catalog finds it, become visible."""
    if spark.catalog.tableExists(table):
        return
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{location}'"
    )
    if path_exists(spark, location):
        spark.catalog.recoverPartitions(table)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Writes ``df`` partitioned by ``partition_cols``, replacing only the partitions
    that occur in ``df`` and keeping all others (dynamic partition overwrite).

    Rows are first clustered by the partition values (a rebalance, which adaptive
    execution splits further when one partition holds far more rows than the others),
    so each folder is written by few tasks instead of every task writing into every folder."""
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
