"""The busiest stretch of time of each group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def peak_windows(df: DataFrame, key: str, time: str, minutes: int) -> DataFrame:
    """Per ``key``: rows (``comments``), days with a row, the most rows in any window of
    ``minutes`` (``peak``) and the earliest row that opens such a window (``peak_start``).

    A window is its start's slice of time from the start on, plus the next slice up to the
    same place in it. So every slice gets the rows of the next one as well, set back by a
    slice, and running sums give all windows; no task needs more of a group than two slices."""
    length = minutes * 60_000_000
    moments = df.groupBy(key, F.unix_micros(time).alias("at")).agg(F.count(F.lit(1)).alias("n"))
    start = F.col("at") - F.pmod("at", F.lit(length))
    own = F.struct(start.alias("slice"), F.col("at"), F.col("n").alias("own"), F.lit(0).cast("bigint").alias("later"))
    back = F.struct(
        (start - length).alias("slice"), (F.col("at") - length).alias("at"), F.lit(0).cast("bigint").alias("own"), F.col("n").alias("later")
    )
    rows = moments.select(key, F.explode(F.array(own, back)).alias("r")).select(key, "r.*")
    in_slice = Window.partitionBy(key, "slice")
    before = in_slice.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    held = F.sum("own").over(in_slice) + F.coalesce(F.sum(F.col("later") - F.col("own")).over(before), F.lit(0))
    best = F.max(F.struct(F.col("held"), (-F.col("at")).alias("back")))
    return (
        rows.withColumn("held", held)
        .where(F.col("own") > 0)
        .groupBy(key, F.floor(F.col("at") / DAY_MICROS).alias("day"))
        .agg(F.sum("own").alias("own"), best.alias("best"))
        .groupBy(key)
        .agg(F.sum("own").alias("comments"), F.count(F.lit(1)).alias("days"), F.max("best").alias("best"))
        .select(key, "comments", "days", F.col("best.held").alias("peak"), F.timestamp_micros(-F.col("best.back")).alias("peak_start"))
    )
