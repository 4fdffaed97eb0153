"""Taste vectors of users and items, learned by alternating least squares from counts."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.relational import consecutive_ids
from courtside.session import materialize


class Factors(NamedTuple):
    model: ALSModel
    user_ids: DataFrame  # the user column and its number ``u``
    item_ids: DataFrame  # the item column and its number ``i``

    @property
    def users(self) -> DataFrame:
        return self.user_ids.join(self.model.userFactors.withColumnRenamed("id", "u"), "u").drop("u")

    @property
    def items(self) -> DataFrame:
        return self.item_ids.join(self.model.itemFactors.withColumnRenamed("id", "i"), "i").drop("i")

    def best_new_items(self, n: int, known: DataFrame) -> DataFrame:
        """The ``n`` items with the highest ``score`` for each user, less the pairs in ``known``. Users
        are taken by how many items they know, so that each gets at most twice as many candidates as it needs."""
        user, item = self.user_ids.columns[0], self.item_ids.columns[0]
        degrees = known.groupBy(user).agg(F.ceil(F.log2(F.count("*"))).alias("degree")).join(self.user_ids, user)
        degrees = materialize(degrees.select("u", "degree"))
        found = []
        for r in degrees.select("degree").distinct().orderBy("degree").collect():  # a few dozen at most
            users = degrees.filter(F.col("degree") == r.degree).select("u")
            found.append(self.model.recommendForUserSubset(users, n + 2**r.degree))
        best = reduce(DataFrame.union, found).select("u", F.explode("recommendations").alias("r"))
        scored = best.select("u", F.col("r.i").alias("i"), F.col("r.rating").cast("double").alias("score"))
        return scored.join(self.user_ids, "u").join(self.item_ids, "i").drop("u", "i").join(known, [user, item], "left_anti")


def fit_factors(counts: DataFrame, user: str, item: str, count: str, rank: int, iters: int, reg: float) -> Factors:
    """A count is a strength of interest; a missing pair means little interest."""
    users = materialize(consecutive_ids(counts, user, "u"))
    items = materialize(consecutive_ids(counts, item, "i"))
    data = counts.join(users, user).join(items, item).select("u", "i", count)
    als = ALS(rank=rank, maxIter=iters, regParam=reg, userCol="u", itemCol="i", ratingCol=count, implicitPrefs=True, seed=11)
    return Factors(als.fit(data), users, items)
