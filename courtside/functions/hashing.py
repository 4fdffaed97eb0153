"""Repeatable pseudo-random numbers that do not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_unit(seed, key) -> Column:
    """A number in [0, 1): the first 8 hex digits of md5('<seed>:<key>') over 2^32.

    ``seed`` is a Python value or a column; ``key`` a column name or column. The key is
    cast to text, so a bigint id hashes as its decimal digits.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(seed_col, F.lit(":"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
