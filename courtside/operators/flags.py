"""Flag arrays decoded to names through a lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def decode_flags(df: DataFrame, key: str, flags: str, names: DataFrame) -> DataFrame:
    """(key, names): the names of the positions whose flag is 1, in position order; null for a
    null array. Takes one row per ``key``.

    ``names`` is a lookup table (index, 0-based; name). Only set flags are joined with it, and
    a position without a name adds nothing."""
    positions = F.filter(F.transform(flags, lambda f, i: F.when(f == 1, i)), lambda i: i.isNotNull())
    is_set = df.select(key, F.col(flags).isNotNull().alias("known"), F.explode_outer(positions).alias("index"))
    named = is_set.join(names.select("index", "name"), "index", "left").groupBy(key).agg(
        F.first("known").alias("known"),
        F.array_sort(F.collect_set(F.when(F.col("name").isNotNull(), F.struct("index", "name")))).alias("found"),
    )
    return named.select(key, F.when(F.col("known"), F.col("found.name")).alias("names"))
