"""Frequent item sets and association rules over baskets (FP-growth)."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _exact_support(min_support: float, n: int) -> float:
    """A support value whose ``ceil(support * n)`` in floating point equals the exact
    ``ceil(min_support * n)``; 0.2 * 15 is 3.0000000000000004 in doubles."""
    if n == 0:
        return min_support
    min_count = math.ceil(Fraction(str(min_support)) * n)
    return max(min_count - 0.5, 0.0) / n


def fit_fpgrowth(baskets: DataFrame, items: str, min_support: float, min_confidence: float):
    n = baskets.count()
    fp = FPGrowth(itemsCol=items, minSupport=_exact_support(min_support, n), minConfidence=min_confidence)
    return fp.fit(baskets), n


def frequent_itemsets(baskets: DataFrame, items: str = "items", min_support: float = 0.2) -> DataFrame:
    """Item sets contained in at least ceil(min_support * N) baskets; baskets hold no repeats."""
    model, _ = fit_fpgrowth(baskets, items, min_support, 0.0)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq"), F.size("items").alias("size")
    )


def association_rules(
    baskets: DataFrame, items: str = "items", min_support: float = 0.2, min_confidence: float = 0.6
) -> DataFrame:
    """Rules with one consequent: confidence, support and lift."""
    model, _ = fit_fpgrowth(baskets, items, min_support, min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "confidence",
        "support",
        "lift",
    )
