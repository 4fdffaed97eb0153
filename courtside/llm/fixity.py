"""Fixity audit of web archive replicas with Merkle trees.

Every record is hashed. The records that start in one range of offsets form a node, and up to 16
neighbouring nodes form one of the next level, up to one root per archive file. Two replicas are
compared from the roots down, and only below nodes that differ, so sound files cost one
comparison each and damage is located without reading the records again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.storage import stored

FAN_OUT_BITS = 4


def hash_tree(records: DataFrame, range_bytes: int = 1 << 20, levels_above: int = 3) -> DataFrame:
    """The Merkle tree of each archive file.

    Takes ``file``, ``offset`` and ``record`` (the record's bytes) and ignores other columns. Returns
    ``file``, ``level``, ``node`` and ``hash``. At level 0 a node is an offset with its record; at
    level 1 it is a range of ``range_bytes``, and above it 16 nodes of the level below. ``levels_above``
    such levels reach a root as long as a file has at most 16 to that power ranges; of a longer
    one some top nodes remain side by side, which changes no result. A null record has a hash of its own.
    Records of one offset form one node, whatever their order; how often each stands there counts.
    Records without a file or an offset have no place and are left out."""
    hashed = records.filter("file IS NOT NULL AND offset IS NOT NULL").select(
        "file", F.col("offset").alias("node"), F.coalesce(F.sha2("record", 256), F.lit("null")).alias("hash")
    )
    # Copies are counted first, so a record that is repeated very often does not fill one task.
    copies = F.array_sort(F.collect_list(F.concat_ws("*", "hash", "copies")))
    leaf = F.sha2(F.concat_ws(",", copies), 256).alias("hash")
    leaves = hashed.groupBy("file", "node", "hash").agg(F.count(F.lit(1)).alias("copies")).groupBy("file", "node").agg(leaf)
    leaves = stored(leaves.select("file", F.lit(0).alias("level"), "node", "hash"), "record-hashes")
    bits = (range_bytes - 1).bit_length()
    levels, below = [leaves], leaves
    for level in range(1, levels_above + 2):
        step = bits if level == 1 else FAN_OUT_BITS
        # Bounded by the records of one range, then by the fan-out.
        children = F.array_sort(F.collect_list(F.struct("node", "hash")))
        digest = F.sha2(F.concat_ws(",", F.transform(children, lambda c: F.concat_ws(":", c.node, c.hash))), 256)
        below = stored(
            below.groupBy("file", F.shiftright("node", step).alias("parent"))
            .agg(digest.alias("hash"))
            .select("file", F.lit(level).alias("level"), F.col("parent").alias("node"), "hash"),
            "range-hashes",
        )
        levels.append(below)
    return reduce(DataFrame.union, levels)


def compare_trees(left: DataFrame, right: DataFrame, range_bytes: int = 1 << 20) -> DataFrame:
    """Offsets at which two replicas differ, found from the roots down.

    Returns ``file``, ``offset`` and ``state``: ``missing`` (nothing is left there in the right replica), ``added``
    (only there is something) or ``changed``, also if one of several records of the offset is gone. Files that only one replica has differ in all their records. Equal replicas, and
    two empty ones, give no rows."""
    left, right = stored(left, "left-tree"), stored(right, "right-tree")
    top = max(tree.agg(F.max("level")).first()[0] or 0 for tree in (left, right))
    suspects = None
    for level in range(top, -1, -1):
        a, b = (t.filter(F.col("level") == level).select("file", "node", F.col("hash").alias(n)) for t, n in ((left, "a"), (right, "b")))
        if suspects is not None:
            step = (range_bytes - 1).bit_length() if level == 0 else FAN_OUT_BITS
            parent = F.shiftright("node", step).alias("parent")
            a, b = (t.withColumn("parent", parent).join(suspects, ["file", "parent"], "left_semi").drop("parent") for t in (a, b))
        differing = a.join(b, ["file", "node"], "full").filter(~F.col("a").eqNullSafe(F.col("b")))
        if level:
            suspects = stored(differing.select("file", F.col("node").alias("parent")), "suspect-ranges")
    state = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "added").otherwise("changed")
    return differing.select("file", F.col("node").alias("offset"), state.alias("state"))


def audit_replicas(left: DataFrame, right: DataFrame, range_bytes: int = 1 << 20) -> DataFrame:
    """Builds the trees of two replicas and returns the records in which they differ."""
    return compare_trees(hash_tree(left, range_bytes), hash_tree(right, range_bytes), range_bytes)
