"""The most frequent words of a stream in a summary of fixed size.

A summary holds at most ``size`` words with counts, and the exact number of all words under the null
word. Summaries are merged by adding their counts; if too many words remain, all lose as much as the first
one to drop has. So a count is never too high, and too low by the total over ``size`` at most, however the
stream was divided."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import path_exists
from courtside.streaming.sinks import batch_writer, last_batch, read_batches

SUMMARY = "word string, count bigint"


def merge_summaries(counts: DataFrame, size: int) -> DataFrame:
    """One summary of the rows (``word``, ``count``) of several, or of plain word counts."""
    sums = counts.groupBy("word").agg(F.sum("count").alias("count"))
    top = sums.filter("word is not null").orderBy(F.desc("count"), "word").limit(size + 1).collect()
    lost = top[size]["count"] if len(top) > size else 0
    rows = [(r.word, r["count"] - lost) for r in top[:size] if r["count"] > lost]
    total = sums.filter("word is null").agg(F.sum("count")).first()[0] or 0
    return counts.sparkSession.createDataFrame([*rows, (None, total)], SUMMARY)


def summary_writer(path: str, size: int):
    """foreachBatch function that merges a batch of words into the summary of the batches before it."""
    write = batch_writer(path)

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = batch.groupBy("word").agg(F.count("*").alias("count")).persist()
        rows = counts.union(counts.select(F.lit(None).cast("string"), F.sum("count")))
        if path_exists(spark, path):
            earlier = read_batches(spark, path, SUMMARY).filter(F.col("batch_id") < batch_id)
            rows = rows.union(last_batch(earlier))
        write(merge_summaries(rows, size), batch_id)
        counts.unpersist()

    return add


def frequent_words(summary: DataFrame, share: float, error: float) -> DataFrame:
    """Words that make up ``share`` of all at least, with the ``total``. A summary of 2 / ``error``
    words misses none, and lists none below ``share`` - ``error``."""
    total = summary.filter("word is null").agg(F.max("count")).first()[0] or 0
    least = (share - error / 2) * total
    return summary.filter(F.col("word").isNotNull() & (F.col("count") >= least)).withColumn("total", F.lit(total).cast("bigint"))
