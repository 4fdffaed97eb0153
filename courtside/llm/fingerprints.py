"""Near-duplicate documents by SimHash fingerprints, searched with a covering code.

The anchors are the words of the perfect Hamming code on the first 63 bits: every 63-bit
string lies within one bit of exactly one anchor. If two fingerprints differ in at most ``d``
bits, some string lies within half of ``d`` (rounded up) of both, and so its anchor lies within
that distance plus one of both. Copying each fingerprint to all anchors that near therefore
brings every linked pair together at some anchor, and an anchor gathers few fingerprints,
however many documents there are."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.components import connected_components
from courtside.llm.storage import stored

CODE_BITS = 63
COVERING_RADIUS = 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """A bit is set if it is set in over half of the shingles' hashes. Without words: zero."""
    import xxhash

    words = text.lower().split()  # of bytes: only ASCII letters and ASCII white space count
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], 42) for a, b in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the 64-bit fingerprint as a long) of every row's whole text.
    Null texts count as empty."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(value.as_buffer().to_pybytes() if value.is_valid else b"", shingle_words) for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(mark, "doc_id long, bits long")


def anchor_masks(radius: int) -> np.ndarray:
    """For each syndrome the changes of up to ``radius`` bits that lead from a string with that
    syndrome to a code word. Position i of the code (from 1) has the syndrome i. Rows are
    filled up with the change that their syndrome has first."""
    masks = [[] for _ in range(CODE_BITS + 1)]
    for n in range(radius + 1):
        for places in combinations(range(1, CODE_BITS + 1), n):
            syndrome = change = 0
            for place in places:
                syndrome ^= place
                change |= 1 << place - 1
            masks[syndrome].append(change)
    width = max(map(len, masks))
    return np.array([m + m[:1] * (width - len(m)) for m in masks], np.uint64)


def syndromes(values: np.ndarray) -> np.ndarray:
    """The exclusive or of the positions of all set bits among the first 63."""
    out = np.zeros(len(values), np.uint8)
    for i in range(6):
        parity = np.uint64(sum(1 << place - 1 for place in range(1, CODE_BITS + 1) if place >> i & 1))
        out |= (np.bitwise_count(values & parity) & 1) << np.uint8(i)
    return out


def runs_of(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[np.ndarray]]:
    """The columns of sorted batches, cut only between different keys."""
    rest = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if rest:
            columns = [np.concatenate(pair) for pair in zip(rest, columns)]
        keys = columns[batch.schema.get_field_index(key)]
        cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        yield [c[:cut] for c in columns]
        rest = [c[cut:] for c in columns]
    if rest:
        yield rest


def linked_in_runs(keys: np.ndarray, bits: np.ndarray, max_bits: int) -> np.ndarray:
    """For each row the first row of its key that it is linked with, directly or by others."""
    first = np.arange(len(keys))
    pairs, step = [], 1
    near = np.arange(len(keys))
    while True:
        near = near[near < len(keys) - step]
        near = near[keys[near] == keys[near + step]]
        if not near.size:
            break
        found = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= max_bits]
        pairs.append((found, found + step))
        step += 1
    if pairs:
        a, b = (np.concatenate(side) for side in zip(*pairs))
        while True:
            least = np.minimum(first[a], first[b])
            if (first[a] == first[b]).all():
                break
            np.minimum.at(first, a, least)
            np.minimum.at(first, b, least)
    return first


def near_fingerprints(marked: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that differ in at most ``max_bits`` bits, as pairs of
    ``node`` values. Takes distinct ``bits`` with their ``node``. Of each linked set that meets
    at an anchor, every member is linked to one of it, not to all."""
    radius = COVERING_RADIUS + (max_bits + 1) // 2

    def to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = anchor_masks(radius)
        low = np.uint64((1 << CODE_BITS) - 1)
        for batch in batches:
            bits = batch.column("bits").to_numpy().view(np.uint64)
            changes = masks[syndromes(bits)]
            new = np.ones(changes.shape, bool)
            new[:, 1:] = changes[:, 1:] != changes[:, :1]
            rows, _ = np.nonzero(new)
            anchors = ((bits & low)[:, None] ^ changes)[new]
            for at in range(0, len(rows), 1 << 18):
                part = rows[at : at + (1 << 18)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[at : at + len(part)].view(np.int64)), *(c.take(pa.array(part)) for c in batch.columns)],
                    ["anchor", "bits", "node"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, bits, nodes in runs_of(batches, "anchor"):
            first = linked_in_runs(anchors, bits.view(np.uint64), max_bits)
            tied = np.flatnonzero(first != np.arange(len(first)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(nodes[first[tied]])], ["node", "other"])

    copies = marked.select("bits", "node").mapInArrow(to_anchors, "anchor long, bits long, node long")
    return (
        copies.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compare, "node long, other long")
        .distinct()
    )


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups documents whose fingerprints are linked, directly or through others.

    Takes ``doc_id`` and ``text``, ignores other columns, and returns for every row ``doc_id``,
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id of its group.
    Null and empty texts have the fingerprint zero and are linked like any other. Rows that
    repeat a doc_id are marked row by row. Documents with one fingerprint count once in the
    search."""
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected_components(near_fingerprints(distinct, max_bits))
    named = distinct.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group, with its columns as they are."""
    groups = simhash_groups(docs, shingle_words, max_bits)
    return docs.join(groups.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
