"""Items that share visitors.

A visitor of a few items links all pairs of them. A crawler that opens every page would link all
pairs there are, so visitors of very many items are handled apart: items with the same set of such
visitors form a class, and of a class only the items with the fewest visitors can be among
an item's most similar ones, unless an ordinary visitor links them as well."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import materialize


def related_items(visits: DataFrame, item: str, visitor: str, n: int = 5, least_together: int = 2, many: int = 500) -> DataFrame:
    """The ``n`` items most similar to each one by the visitors of both over the visitors of either.

    Takes one row per visit; repeated ones change nothing. Returns ``item``, ``rank``, ``related`` (ties in
    its order), ``together`` and ``similarity``. Pairs with fewer than ``least_together`` visitors of both
    do not count. ``many`` is the number of items from which a visitor is handled apart. It sets
    the cost only: results are exact for any value."""
    visits = materialize(visits.select(F.col(item).alias("item"), F.col(visitor).alias("visitor")).distinct())
    busy = materialize(visits.groupBy("visitor").count().where(F.col("count") > many).select("visitor"))
    sizes = visits.groupBy("item").agg(F.count(F.lit(1)).alias("size"))

    # Few visitors can be busy: at most all visits / many.
    busy_visits = visits.join(busy, "visitor", "left_semi")
    sets = busy_visits.groupBy("item").agg(F.sha2(F.to_json(F.array_sort(F.collect_set("visitor"))), 256).alias("class"))
    items = materialize(sizes.join(sets, "item", "left"))
    members = materialize(busy_visits.join(items, "item").select("class", "visitor").distinct())
    shared = members.join(members.withColumnRenamed("class", "other_class"), "visitor")
    shared = materialize(shared.groupBy("class", "other_class").agg(F.count(F.lit(1)).alias("busy")))

    # Pairs with an ordinary visitor, plus the busy visitors of both.
    few = visits.join(busy, "visitor", "left_anti")
    pairs = few.join(few.withColumnRenamed("item", "related"), "visitor").where("item < related")
    pairs = pairs.groupBy("item", "related").agg(F.count(F.lit(1)).alias("ordinary"))
    others = items.toDF("related", "related_size", "other_class")
    linked = pairs.join(items, "item").join(others, "related").join(shared, ["class", "other_class"], "left")
    linked = linked.select("item", "related", "size", "related_size", (F.col("ordinary") + F.coalesce("busy", F.lit(0))).alias("together"))
    linked = materialize(linked.where(F.col("together") >= least_together))
    mirrored = linked.select(F.col("related").alias("item"), F.col("item").alias("related"), F.col("related_size").alias("size"), F.col("size").alias("related_size"), "together")

    # One more than n of each class, as an item is not related to itself.
    smallest = Window.partitionBy("other_class").orderBy("related_size", "related")
    heads = others.where("other_class IS NOT NULL").withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= n + 1)
    by_busy = items.join(shared.where(F.col("busy") >= least_together), "class").join(heads, "other_class").where("item <> related")
    by_busy = by_busy.select("item", "related", "size", "related_size", F.col("busy").alias("together"))

    # A pair found both ways has its full count in the first.
    found = linked.union(mirrored).union(by_busy).groupBy("item", "related", "size", "related_size").agg(F.max("together").alias("together"))
    found = found.withColumn("similarity", F.col("together") / (F.col("size") + F.col("related_size") - F.col("together")))
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), "related")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("item", "rank", "related", "together", "similarity")
