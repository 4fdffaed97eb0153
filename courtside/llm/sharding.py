"""Places rows on shards with a consistent-hash ring whose shards have a bounded load.

The ring has 65,536 places. Every shard owns a number of them (its virtual nodes), and a row
belongs to the first owner clockwise from the place its key hashes to. If that shard is full,
the row goes on clockwise to the next one with room. Rows of one place all take the same way,
so the walk is worked out once on the counts of the places, a table of fixed size, and the rows
are then placed by joins and built-in functions."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACES = 1 << 16


def owners(shards: int, virtual_nodes: int) -> list[list[int]]:
    """For every place of the ring, all shards in the order in which a row meets them."""
    nodes = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            nodes.setdefault(int.from_bytes(digest, "big") % PLACES, shard)
    for shard in set(range(shards)) - set(nodes.values()):  # all its nodes met others
        nodes[next(p for p in range(PLACES) if p not in nodes)] = shard
    last_seen: dict[int, int] = {}
    ways: list[list[int]] = [[]] * PLACES
    for at in range(2 * PLACES - 1, -1, -1):  # twice around, against the clock
        if (owner := nodes.get(at % PLACES)) is not None:
            last_seen[owner] = at
            way = sorted(last_seen, key=last_seen.get)
        if at < PLACES:
            ways[at] = way
    return ways


def walk(counts: dict[int, int], ways: list[list[int]], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Splits every place's rows among shards: place, first and last rank of the rows, their
    shard, and the slot of the first. In each round all rows still on their way try their next
    shard, in the order of the ring."""
    room, used = list(room), [0] * len(room)
    waiting = {place: 0 for place in sorted(counts)}  # the first rank still on its way
    out = []
    for step in range(len(room)):
        for place, start in list(waiting.items()):
            shard = ways[place][step]
            taken = min(counts[place] - start, room[shard])
            if taken:
                out.append((place, start + 1, start + taken, shard, used[shard] - start - 1))
                room[shard] -= taken
                used[shard] += taken
                waiting[place] = start + taken
            if waiting[place] == counts[place]:
                del waiting[place]
    return out


def place_on_ring(docs: DataFrame, shards: int = 8, virtual_nodes: int = 256, slack: float = 0.0) -> DataFrame:
    """Gives every row a shard and a slot in it.

    Takes ``doc_id`` and ``text`` and ignores other columns. Returns ``doc_id``, ``size`` (UTF-8
    bytes of the text plus one), ``text_crc32``, ``shard`` and ``slot`` (from 0, without gaps).
    No shard holds more than its share of the rows plus ``slack`` of it; at 0 the counts differ
    by one at most. The key is the doc_id; rows that repeat it, or have none, start from one
    place and are told apart by their texts. Null texts have no bytes."""
    keyed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("doc_id").alias("hash"),
    ).withColumn("place", F.shiftrightunsigned("hash", 48).cast("int"))
    # One count for each place of the ring at most.
    counts = {r.place: r["count"] for r in keyed.groupBy("place").count().collect()}
    rows = sum(counts.values())
    share, more = divmod(rows, shards)
    room = [int((share + (i < more)) * (1 + slack)) for i in range(shards)]
    ways = walk(counts, owners(shards, virtual_nodes), room)
    plan = docs.sparkSession.createDataFrame(ways, "place int, first long, last long, shard int, shift long")
    ranked = keyed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("place").orderBy("hash", "doc_id", "text_crc32", "size"))
    )
    return ranked.join(
        F.broadcast(plan), (ranked.place == plan.place) & F.col("rank").between(F.col("first"), F.col("last"))
    ).select("doc_id", "size", "text_crc32", "shard", (F.col("rank") + F.col("shift")).alias("slot"))
