"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.storage import stored


def tie_larger(links: DataFrame) -> DataFrame:
    """Every node ties its larger neighbours to the smallest of itself and its neighbours."""
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    least = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return ends.join(least, "node").filter("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))


def tie_smaller(links: DataFrame) -> DataFrame:
    """Every node ties its smaller neighbours and itself to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").filter("b <> least").select("b", "least")
    return others.union(least).toDF("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    Takes two long columns, the ends of each link, and returns ``node`` and ``component`` for
    every node with a link to another one. Loops, repeated links and links with a null end add
    nothing. Alternates two star steps until no link changes, which takes a number of rounds
    that grows with the logarithm of the longest chain. Every round is a table of its own."""
    left, right = links.columns
    current = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).filter(
        F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b"))
    )
    state = None
    while True:
        current = stored(tie_smaller(tie_larger(current)), "links")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        state = now
