"""Numbering and running values in a global order, without a window over a heavy key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import materialize

# Rows that one task sums up at a time.
BLOCK = 1_000_000


def consecutive_ids(df: DataFrame, col: str, id_col: str = "id") -> DataFrame:
    """Distinct values of ``col`` numbered 0..n-1, all on the JVM and without gathering the
    values anywhere. Each row gets its partition number and its position in the
    partition (``monotonically_increasing_id``); the result is checkpointed so the numbers
    are fixed; each partition's offset is the running sum of the partition sizes before
    it, computed on the small one-row-per-partition count table and broadcast back."""
    tagged = materialize(
        df.select(col).distinct().select(
            col, F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m")
        )
    )
    sizes = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single ordered window over it is small by construction.
    before = F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_p", F.coalesce(before, F.lit(0)).alias("_off"))
    local = F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_p").select(col, (F.col("_off") + local).cast("int").alias(id_col))


def ordered_index(df: DataFrame, order: list, idx: str = "_idx") -> DataFrame:
    """Rows numbered 0..n-1 in a global order. The sort range-partitions on the whole key,
    so even one heavy key is spread over many tasks; each task's rows are numbered
    locally and shifted by the sizes of the partitions before it. The numbered rows are
    checkpointed, so the numbers are fixed for every later use."""
    tagged = materialize(
        df.orderBy(*order).select(
            *df.columns, F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m")
        )
    )
    sizes = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single ordered window over it is small by construction.
    before = F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_p", F.coalesce(before, F.lit(0)).alias("_off"))
    local = F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_p").select(*df.columns, (F.col("_off") + local).alias(idx))


def value_changes(df: DataFrame, keys: list[str], order: list[str], value: str) -> DataFrame:
    """Per key: rows and how often ``value`` differs from the previous row's in ``order``
    (null-safe). Each row is joined with its predecessor by global row number instead of
    a window per key, so a key holding a large share of the rows is still spread evenly."""
    numbered = ordered_index(df.select(*keys, *order, value), [*keys, *order])
    prev = numbered.select(
        *[F.col(k).alias(f"_prev_{k}") for k in keys], F.col(value).alias("_prev_v"), (F.col("_idx") + 1).alias("_idx")
    )
    same_key = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_prev_{k}") for k in keys])
    changed = (
        numbered.join(prev, "_idx")
        .where(same_key & ~F.col(value).eqNullSafe(F.col("_prev_v")))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    rows = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(changed, keys, "left").fillna(0, ["changes"])


def running_sums(df: DataFrame, key: str, order: list[str], value: str, out: str) -> DataFrame:
    """The sum of ``value`` over the rows of ``key`` up to and including each row in ``order``.

    All rows are summed up in one global order, block by block, and each key's sum before its first row
    is taken off again. So a key with a large share of the rows is spread over many tasks."""
    rows = ordered_index(df, [key, *order]).withColumn("_block", F.floor(F.col("_idx") / BLOCK))
    blocks = rows.groupBy("_block").agg(F.sum(value).alias("_in_block"))
    before = F.sum("_in_block").over(Window.orderBy("_block")) - F.col("_in_block")  # one row per million
    within = F.sum(value).over(Window.partitionBy("_block").orderBy("_idx"))
    summed = rows.withColumn("_within", within).join(F.broadcast(blocks.select("_block", before.alias("_before"))), "_block")
    summed = materialize(summed.select(*df.columns, "_idx", (F.col("_before") + F.col("_within")).alias("_sum")))
    starts = summed.groupBy(key).agg(F.min_by(F.col("_sum") - F.col(value), "_idx").alias("_start"))
    return summed.join(starts, key).select(*df.columns, (F.col("_sum") - F.col("_start")).alias(out))
