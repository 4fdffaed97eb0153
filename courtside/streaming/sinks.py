"""Micro-batch sinks that make a replayed batch replace, never duplicate, its output.

Each batch is written under its batch id, so a retried batch overwrites its own rows.
Readers then fold the batches: the latest row per key for update-mode aggregates, the
last batch for complete mode, or everything for append-style outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_writer(path: str):
    """foreachBatch function writing batch N to ``<path>/batch_id=N`` (replace on retry)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """All written batches with their ``batch_id``."""
    return spark.read.schema(f"{ddl}, batch_id BIGINT").parquet(path)


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode output: each key's row from the newest batch that touched it."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def last_batch(changes: DataFrame) -> DataFrame:
    """For complete-mode output: the rows of the newest batch."""
    newest = changes.agg(F.max("batch_id")).first()[0]
    return changes.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


# Spark types a database sink accepts: atomic types only.
JDBC_ATOMIC_TYPES = {
    "string", "boolean", "tinyint", "smallint", "int", "bigint", "float", "double", "date", "timestamp",
}


def check_jdbc_target(df: DataFrame, table: str) -> None:
    """Refuses a bad table name or a non-atomic column before the stream starts."""
    import re

    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?", table or ""):
        raise ValueError(f"invalid table name {table!r}")
    bad = [f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields
           if f.dataType.simpleString() not in JDBC_ATOMIC_TYPES]
    if bad:
        raise TypeError(f"columns a database table cannot hold: {', '.join(bad)}")


def _table_exists(conn, table: str) -> bool:
    """Whether ``[schema.]table`` exists; databases store unquoted names in upper or lower case."""
    schema, _, name = table.rpartition(".")
    meta = conn.getMetaData()
    for s_name, t_name in ((schema, name), (schema.upper(), name.upper()), (schema.lower(), name.lower())):
        rs = meta.getTables(None, s_name or None, t_name, None)
        if rs.next():
            return True
    return False


def jdbc_batch_writer(url: str, table: str, run_id: str, properties: dict | None = None, batch_rows: int = 1000):
    """foreachBatch function appending each batch to a JDBC table in round trips of
    ``batch_rows`` rows. Rows carry ``run_id`` and ``batch_id``; before inserting, rows of the
    same batch of the same run are deleted, so a replayed batch replaces its earlier attempt and
    leaves other streams' rows alone. Batch ids start anew with every checkpoint, so ``run_id``
    must stand for the checkpoint."""
    props = dict(properties or {})

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        jvm = spark.sparkContext._jvm
        conn = jvm.java.sql.DriverManager.getConnection(url, props.get("user"), props.get("password"))
        try:
            if _table_exists(conn, table):
                stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE run_id = ? AND batch_id = ?")
                stmt.setString(1, run_id)
                stmt.setLong(2, batch_id)
                stmt.executeUpdate()
        finally:
            conn.close()
        (
            batch.withColumn("run_id", F.lit(run_id)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("append")
            .option("batchsize", str(batch_rows))
            .jdbc(url, table, properties=props)
        )

    return write
