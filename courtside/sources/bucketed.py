"""Tables stored in buckets of some keys, so that later joins on these keys need not move them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_bucketed(df: DataFrame, table: str, keys: list[str], buckets: int, location: str) -> DataFrame:
    """Writes ``df`` to a new catalog table in ``buckets`` by ``keys``, sorted within each, and returns
    it. Rows are dealt out first, so every bucket is one file.

    Choose buckets for the size of the table: a join on the keys has as many tasks."""
    dealt = df.repartition(buckets, *keys)
    dealt.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", location).saveAsTable(table)
    return df.sparkSession.table(table)
