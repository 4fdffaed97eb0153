"""Stored sets of each day's visitors, from which the exact visitors of any period can be counted.

Visitors are numbered once. A day's set is a row of bits, cut into pieces of 32,768 numbers, so sets merge
by a bitwise or, and merging the same visitor twice changes nothing. Hits that arrive late only add rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.operators.relational import consecutive_ids
from courtside.session import materialize, path_exists

DAY = 86_400


def numbers(spark: SparkSession, path: str) -> DataFrame:
    """``visitor`` and ``number`` of everybody seen so far."""
    if not path_exists(spark, f"{path}/numbers"):
        return spark.createDataFrame([], "visitor string, number long")
    return spark.read.parquet(f"{path}/numbers")


def add_visits(visits: DataFrame, path: str) -> None:
    """Adds visits (``date``, ``visitor``) to the sets stored under ``path``. Reads none of the visits
    added before. Adding the same visits again, as after a failure, changes no count."""
    spark = visits.sparkSession
    visits = materialize(visits.distinct())
    known = numbers(spark, path)
    new = consecutive_ids(visits.select("visitor").join(known, "visitor", "left_anti"), "visitor", "place")
    first = known.agg(F.max("number")).first()[0]
    offset = 1 if first is None else first + 1
    new.select("visitor", (F.col("place") + F.lit(offset).cast("long")).alias("number")).write.mode("append").parquet(f"{path}/numbers")
    numbered = visits.join(numbers(spark, path), "visitor")
    pieces = numbered.groupBy("date", F.bitmap_bucket_number("number").alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("visitors")
    )
    pieces.write.mode("append").parquet(f"{path}/days")


def visitors_between(spark: SparkSession, path: str, first: str, last: str) -> int:
    """Distinct visitors from ``first`` to ``last`` (yyyy-MM-dd), both included."""
    days = spark.read.parquet(f"{path}/days").filter(F.col("date").between(first, last))
    pieces = days.groupBy("piece").agg(F.bitmap_count(F.bitmap_or_agg("visitors")).alias("n"))
    return pieces.agg(F.sum("n")).first()[0] or 0


def rolling_visitors(spark: SparkSession, path: str, spans: dict[str, int]) -> DataFrame:
    """Per stored date the distinct visitors of the last so many days, one column per entry of
    ``spans``. Each piece of the sets is followed over the calendar on its own."""
    days = spark.read.parquet(f"{path}/days")
    # A piece also needs the dates on which nobody of it came. There are only as many as days in the log.
    dates = F.array(*[F.lit(r.date) for r in days.select("date").distinct().collect()]).cast("array<string>")
    grid = days.select("piece").distinct().select("piece", F.explode(dates).alias("date"))
    rows = grid.unionByName(days, allowMissingColumns=True)
    merged = rows.groupBy("piece", "date").agg(F.bitmap_or_agg("visitors").alias("visitors"))
    order = F.unix_timestamp(F.to_timestamp("date", "yyyy-MM-dd"))

    def during(length: int):
        reach = Window.partitionBy("piece").orderBy(order).rangeBetween(-(length - 1) * DAY, 0)
        return F.bitmap_or_agg("visitors").over(reach)

    sets = merged.select("date", *[during(length).alias(name) for name, length in spans.items()])
    return sets.groupBy("date").agg(*[F.sum(F.bitmap_count(name)).alias(name) for name in spans])
