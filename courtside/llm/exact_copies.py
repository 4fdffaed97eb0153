"""Exact duplicates by an index of live text digests, held in cuckoo filters.

The digests are dealt out to partitions. Each partition keeps a cuckoo filter whose slots also
name the stored row, so a short-code hit is checked against the full digest at once. Digests can
be added and withdrawn; a filter that overflows is built anew at twice the size from the stored
digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.storage import stored

SLOTS = 4
MAX_MOVES = 200
ROWS_PER_PARTITION = 500_000

# The order in which changes reach an index.
LIVE, WITHDRAWN, ARRIVED = range(3)


class CuckooIndex:
    """Finds the stored row of a digest. ``digests`` holds the full digests by row, None where
    one was withdrawn."""

    def __init__(self, buckets: int = 1024):
        self.digests: list[bytes | None] = []
        self.clear(buckets)

    def clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.buckets: list[list[tuple[int, int]]] = [[] for _ in range(buckets)]

    def places(self, digest: bytes) -> tuple[int, int, int]:
        """The digest's short code and its two buckets, either of which gives the other."""
        code = int.from_bytes(digest[:2], "little")
        one = int.from_bytes(digest[2:10], "little") & self.mask
        return code, one, self.other(one, code)

    def other(self, bucket: int, code: int) -> int:
        return bucket ^ ((code + 1) * 0x5BD1E995 & self.mask)

    def find(self, digest: bytes) -> int | None:
        code, one, two = self.places(digest)
        for held, row in self.buckets[one] + self.buckets[two]:
            if held == code and self.digests[row] == digest:
                return row
        return None

    def add(self, digest: bytes) -> int:
        """Stores a digest that is not in the index."""
        self.digests.append(digest)
        if not self.put(digest, len(self.digests) - 1):
            self.grow()
        return len(self.digests) - 1

    def put(self, digest: bytes, row: int) -> bool:
        code, one, two = self.places(digest)
        at = one if len(self.buckets[one]) < SLOTS else two
        for move in range(MAX_MOVES):
            if len(self.buckets[at]) < SLOTS:
                self.buckets[at].append((code, row))
                return True
            moved = self.buckets[at].pop(move % SLOTS)
            self.buckets[at].append((code, row))
            code, row = moved
            at = self.other(at, code)
        return False

    def grow(self) -> None:
        live = [(digest, row) for row, digest in enumerate(self.digests) if digest is not None]
        buckets = 2 * (self.mask + 1)
        while True:
            self.clear(buckets)
            if all(self.put(digest, row) for digest, row in live):
                return
            buckets *= 2

    def withdraw(self, digest: bytes) -> None:
        row = self.find(digest)
        if row is not None:
            code, one, two = self.places(digest)
            held = self.buckets[one] if (code, row) in self.buckets[one] else self.buckets[two]
            held.remove((code, row))
            self.digests[row] = None


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``digest``, the SHA-256 of the text with A to Z in lower case. Null texts
    count as empty."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(v.as_buffer().to_pybytes().lower() if v.is_valid else b"").digest() for v in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "digest"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(digest, "doc_id long, digest binary")


def update_index(arrived: DataFrame, live: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """The live digests after some were withdrawn and others arrived.

    ``live`` is an earlier result: ``digest``, ``keep_id`` (the largest doc_id that has it) and
    ``group_size`` (the number of its rows). ``withdrawn`` holds digests to forget first;
    unknown ones change nothing. ``arrived`` has ``doc_id`` and ``digest``."""

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per digest and batch, so a text with very many copies moves as a few rows."""
        for batch in batches:
            sums = pa.table(batch).group_by("digest").aggregate([("doc_id", "max"), ([], "count_all")])
            yield from sums.select(["digest", "doc_id_max", "count_all"]).rename_columns(names).to_batches()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, keep, sizes = CuckooIndex(), [], []
        for batch in batches:
            for digest, doc, size, step in zip(*(c.to_pylist() for c in batch.columns)):
                if step == WITHDRAWN:
                    index.withdraw(digest)
                elif (row := index.find(digest)) is None:
                    index.add(digest)
                    keep.append(doc)
                    sizes.append(size)
                else:
                    keep[row] = max((k for k in (keep[row], doc) if k is not None), default=None)
                    sizes[row] += size
        rows = [x for x in zip(index.digests, keep, sizes) if x[0] is not None]
        for at in range(0, len(rows), 10_000):
            columns = zip(*rows[at : at + 10_000])
            kinds = pa.binary(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = ["digest", "keep_id", "group_size"]
    schema = "digest binary, keep_id long, group_size long"
    changes = arrived.select("digest", "doc_id").mapInArrow(sum_up, schema).withColumn("step", F.lit(ARRIVED))
    rows = arrived.count()
    if live is not None:
        changes = changes.union(live.select(*names, F.lit(LIVE)))
        rows += live.count()
    if withdrawn is not None:
        changes = changes.union(withdrawn.selectExpr("digest", "null", "0", str(WITHDRAWN)))
    setting = int(arrived.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        changes.repartition(max(setting, rows // ROWS_PER_PARTITION), "digest")
        .sortWithinPartitions("step")
        .mapInArrow(apply, schema)
    )


def exact_groups(docs: DataFrame) -> DataFrame:
    """Groups documents whose texts are equal but for the case of A to Z.

    Takes ``doc_id`` and ``text``, ignores other columns, and returns one row per input row:
    ``doc_id``, ``keep_id`` (the largest doc_id of the group, which stays), ``group_size``, ``kept``
    and ``text_sha256``. Null and empty texts are one group. Rows that repeat a doc_id are the same
    document: with equal texts they stay or go together."""
    marked = stored(text_digests(docs), "text-digests")
    index = update_index(marked)
    return marked.join(index, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Keeps the documents that stay, with their columns as they are."""
    return docs.join(exact_groups(docs).filter("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
