"""Finds benchmark items inside long documents by MinHash containment search.

An item of 40 words shares next to nothing with a document of 5,000, so neither whole is
compared. Items are partitioned by size, and for each size documents are cut into overlapping
windows a little longer than the items. The least hashes of a window and of an item inside it
then agree often enough to find nearly every item. What is found is checked by the exact share
of the item's shingles that the document holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import text_slices, texts_of
from courtside.llm.storage import stored
from courtside.llm.words import BASE, mixed, powers, shingles, words_of

HASHES = 40
# Bits of the tables that tell a task which hashes can match at all. Their size is fixed; what
# they let through without need falls away in the join.
TABLE_BITS = 24


def size_class(n: np.ndarray) -> np.ndarray:
    """The smallest power of two, from 4 on, that is no less than n."""
    return 1 << np.maximum(np.ceil(np.log2(np.maximum(n, 1))), 2).astype(np.int64)


def signature_keys(least: np.ndarray, function: int, size: int) -> np.ndarray:
    """One key for a least hash, the number of its function and its size partition."""
    return mixed(least + np.full(1, (function * 64 + size.bit_length()) * BASE % (1 << 64), np.uint64))


def lists_of(values: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    """The distinct values of each row, as lists. ``rows`` says whose value each one is."""
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    before = np.searchsorted(rows[new], np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(before), pa.array(values[new].view(np.int64)))


def item_signatures(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """``item_id``, ``keys`` (signature) and ``shingles`` of every item that has a shingle."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = powers(BASE, HASHES + 1)[1:]
        for batch in batches:
            words = words_of(texts_of(batch))
            found, first = shingles(words, shingle_words)
            sets = lists_of(found, words.texts[first], batch.num_rows)
            keys = []
            for row in sets:
                values = row.values.to_numpy().view(np.uint64)
                size = int(size_class(np.array(len(values))))
                least = [(values * factor).min(keepdims=True) for factor in factors] if len(values) else []
                keys.append([int(signature_keys(v, i, size).view(np.int64)[0]) for i, v in enumerate(least)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), pa.array(keys, pa.list_(pa.int64())), sets], ["item_id", "keys", "shingles"]
            )

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return (
        benchmark.select("item_id", F.col("text").cast("binary").alias("text"))
        .mapInArrow(sign, f"item_id {kind}, keys array<long>, shingles array<long>")
        .filter("size(shingles) > 0")
    )


def bit_table(items: DataFrame, column: str) -> np.ndarray:
    """True at the last TABLE_BITS bits of every value in the list column."""
    places = items.select(F.explode(column).alias("v")).select(F.col("v").bitwiseAND((1 << TABLE_BITS) - 1).alias("v")).distinct()
    table = np.zeros(1 << TABLE_BITS, bool)
    table[places.toArrow().column("v").to_numpy()] = True
    return table


def listed(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    return table[values & np.uint64(len(table) - 1)]


def window_keys(found: np.ndarray, texts: np.ndarray, sizes: list[int], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signature keys of all windows that an item may have, and the text of each.

    For items of up to ``size`` shingles a window spans three blocks of half that size and
    starts at every block, so it holds any run of ``size`` shingles whole."""
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    if not len(found):
        return keys[0], owners[0]
    text_starts = np.flatnonzero(np.diff(texts, prepend=-1))
    lengths = np.diff(text_starts, append=len(texts))
    for i, factor in enumerate(powers(BASE, HASHES + 1)[1:]):
        values, block, starts, n, owner = found * factor, 1, text_starts, lengths, texts[text_starts]
        for size in sizes:
            # Blocks of this size from the smaller blocks found before.
            step = size // 2 // block
            blocks = -(-n // step)
            before = np.cumsum(blocks) - blocks
            within = np.arange(blocks.sum()) - np.repeat(before, blocks)
            values = np.minimum.reduceat(values, np.repeat(starts, blocks) + within * step)
            block, starts, n = size // 2, before, blocks
            left = np.repeat(n, n) - within
            window = values.copy()
            for ahead in (1, 2):
                has = np.flatnonzero(left > ahead)
                window[has] = np.minimum(window[has], values[has + ahead])
            made = signature_keys(window, i, size)
            hit = np.flatnonzero(listed(table, made))
            keys.append(made[hit])
            owners.append(np.repeat(owner, n)[hit])
    return np.concatenate(keys), np.concatenate(owners)


def with_word_counts(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``text`` and ``words``, the number of words in it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.bincount(words_of(texts_of(batch)).texts, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts)], ["item_id", "text", "words"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    rows = benchmark.select("item_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(count, f"item_id {kind}, text binary, words long")


def contaminated(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """Pairs of a document and an item of which it holds at least the share ``containment``.

    Takes ``doc_id`` and ``text``, ``item_id`` and ``text``; ignores other columns. Returns
    ``doc_id``, ``item_id`` and ``containment``: the share of the item's distinct shingles of
    ``shingle_words`` words that occur in the document. An item with fewer words is one shingle and
    must occur whole; documents are read once more for each such length. Null and empty texts match
    nothing. Repeated rows give one pair."""
    items = stored(with_word_counts(benchmark), "benchmark-items")
    short = items.filter(F.col("words").between(1, shingle_words - 1)).select("words").distinct().collect()
    found = search_items(docs, items.filter(F.col("words") >= shingle_words), shingle_words, containment)
    for r in short:
        found = found.union(search_items(docs, items.filter(F.col("words") == r.words), r.words, containment))
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")) if short else found


def search_items(docs: DataFrame, benchmark: DataFrame, shingle_words: int, containment: float) -> DataFrame:
    """The pairs of ``contaminated`` for items with at least ``shingle_words`` words."""
    items = stored(item_signatures(benchmark, shingle_words), "benchmark-signatures")
    context = docs.sparkSession.sparkContext
    key_table, shingle_table = (context.broadcast(bit_table(items, c)) for c in ("keys", "shingles"))
    distinct_sizes = items.select(F.size("shingles").alias("n")).distinct().toArrow().column("n").to_numpy()
    sizes = sorted({int(s) for s in size_class(distinct_sizes)})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            words = words_of(texts_of(batch))
            found, first = shingles(words, shingle_words)
            texts = words.texts[first]
            keys, owners = window_keys(found, texts, sizes, key_table.value)
            hit = listed(shingle_table.value, found)
            out = pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    lists_of(keys, owners, batch.num_rows),
                    lists_of(found[hit], texts[hit], batch.num_rows),
                ],
                ["doc_id", "keys", "shingles"],
            )
            yield out.filter(pa.array(np.bincount(owners, minlength=batch.num_rows) > 0))

    kind = docs.schema["doc_id"].dataType.simpleString()
    hits = stored(
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
            search, f"doc_id {kind}, keys array<long>, shingles array<long>"
        ),
        "benchmark-hits",
    )
    candidates = (
        hits.select("doc_id", F.explode("keys").alias("key"))
        .join(items.select("item_id", F.explode("keys").alias("key")), "key")
        .select("doc_id", "item_id")
        .distinct()
    )
    shared = F.size(F.array_intersect("shingles", "item_shingles")) / F.size("item_shingles")
    return (
        candidates.join(hits, "doc_id")
        .join(items.select("item_id", F.col("shingles").alias("item_shingles")), "item_id")
        .select("doc_id", "item_id", shared.alias("containment"))
        .filter(F.col("containment") >= containment)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """Keeps the documents that hold no benchmark item, with their columns as they are."""
    found = contaminated(docs, benchmark, shingle_words, containment).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
