"""Repeatable sampling, splits and class rebalancing keyed by a hash of each row's id,
so the result never depends on partitioning, row order or retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.hashing import hash_unit


def sample_fraction(df: DataFrame, key: str, fraction: float, seed) -> DataFrame:
    """Bernoulli sample without replacement: rows whose hash_unit(seed, key) < fraction."""
    return df.where(hash_unit(seed, key) < F.lit(float(fraction)))


def sample_n(df: DataFrame, key: str, n: int, seed) -> DataFrame:
    """Exactly n rows (all if fewer): the n smallest hash_unit(seed, key), ties by key.
    Planned as a take-ordered, so each task sends at most n rows to the final merge."""
    h = hash_unit(seed, key)
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def train_test_split(df: DataFrame, key: str, train_weight: float, seed, col: str = "split") -> DataFrame:
    """Adds ``split`` = 'train' when hash_unit(seed, key) < train_weight, else 'test'."""
    return df.withColumn(col, F.when(hash_unit(seed, key) < F.lit(float(train_weight)), "train").otherwise("test"))


def rebalance(df: DataFrame, key: str, label: str, plan: dict) -> DataFrame:
    """Keeps a row when hash_unit(seed of its label, key) < rate of its label.

    ``plan`` maps a label to (rate, seed); labels not in the plan are dropped."""
    cond = F.lit(False)
    for value, (rate, seed) in plan.items():
        cond = cond | ((F.col(label) == value) & (hash_unit(seed, key) < F.lit(float(rate))))
    return df.where(cond)
