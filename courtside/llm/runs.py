"""Runs of words that repeat verbatim anywhere in the documents, in the middle of a line or over
several lines.

Every window of ``min_words`` words is named by the least hash among its shorter runs, its
anchor. Equal windows have equal anchors, wherever they stand, so only windows whose anchor
occurs again are compared. Neighbouring windows mostly share their anchor and form one stretch.
Where all stretches of an anchor have the same words they are compared whole, else window by
window. Either way the first place of the same words is their source, and neighbours that follow
one source are joined to the longest passage."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.batches import text_slices, texts_of
from courtside.llm.storage import stored
from courtside.llm.words import BASE, Words, mixed, powers, shingles, words_of

PLACES = "doc_id long, text_hash int, anchor long, key long, word long, n long, start long, end long"


class Stretches(NamedTuple):
    windows: np.ndarray  # hash of each window
    first: np.ndarray  # position of each window's first word among all words
    edges: np.ndarray  # number of the first window of each stretch
    sizes: np.ndarray  # windows in each stretch
    anchors: np.ndarray  # anchor of each stretch


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` values in a row."""
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[: len(values) - rest], values[rest:])


def stretches(words: Words, min_words: int) -> Stretches:
    """The windows of all texts, in stretches of neighbours with one anchor."""
    windows, first = shingles(words, min_words)
    if not len(first):
        return Stretches(windows, first, *(np.zeros(0, np.int64),) * 2, windows)
    part = (min_words + 1) // 2
    found, at = shingles(words, part)
    parts = np.zeros(len(words.hashes), np.uint64)
    parts[at] = found
    least, texts = sliding_least(parts, min_words - part + 1)[first], words.texts[first]
    edges = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (texts[1:] != texts[:-1])))
    return Stretches(windows, first, edges, np.diff(edges, append=len(first)), least[edges])


def places(
    batch: pa.RecordBatch, words: Words, first: np.ndarray, last: np.ndarray, anchors: np.ndarray, keys: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    """Rows for runs from the word at ``first`` to the one at ``last``."""
    texts = words.texts[first]
    columns = {
        "doc_id": batch.column("doc_id").take(pa.array(texts)),
        "text_hash": batch.column("text_hash").take(pa.array(texts)),
        "anchor": pa.array(anchors.view(np.int64)),
        "key": pa.array(keys.view(np.int64)),
        "word": pa.array(first - np.searchsorted(words.texts, texts)),
        "n": pa.array(sizes),
        "start": pa.array(words.starts[first]),
        "end": pa.array(words.ends[last]),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def whole_stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """Every stretch, with a hash of all its words as ``key``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            words = words_of(texts_of(batch))
            windows, first, edges, sizes, anchors = stretches(words, min_words)
            if len(first):
                within = np.arange(len(first)) - np.repeat(edges, sizes)
                keys = mixed(np.add.reduceat(windows * powers(BASE, sizes.max())[within], edges))
                yield places(batch, words, first[edges], first[edges + sizes - 1] + min_words - 1, anchors, keys, sizes)

    return docs.mapInArrow(read, PLACES)


def single_windows(docs: DataFrame, min_words: int) -> DataFrame:
    """Every window that has one of the ``anchors`` of its row, with a hash of its words as ``key``.

    In text such as one word said over and over, a window equals others of its own stretch. The
    hash takes in how many came before, so that such texts are matched from their start on."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            words = words_of(texts_of(batch))
            windows, first, _, sizes, anchors = stretches(words, min_words)
            wanted = np.isin(anchors, batch.column("anchors").flatten().to_numpy().view(np.uint64))
            chosen = np.flatnonzero(np.repeat(wanted, sizes))
            if len(chosen):
                stretch = np.repeat(np.arange(len(sizes)), sizes)[chosen]
                order = np.lexsort((windows[chosen], stretch))
                chosen, stretch = chosen[order], stretch[order]
                found, count = windows[chosen], np.arange(len(chosen))
                new = np.append(True, (found[1:] != found[:-1]) | (stretch[1:] != stretch[:-1]))
                before = count - np.maximum.accumulate(np.where(new, count, 0))
                keys = mixed(found + before.astype(np.uint64) * np.uint64(BASE))
                at = first[chosen]
                yield places(batch, words, at, at + min_words - 1, anchors[stretch], keys, np.ones(len(at), np.int64))

    return docs.mapInArrow(read, PLACES)


def repeated_places(docs: DataFrame, min_words: int) -> DataFrame:
    """Stretches and windows whose anchor occurs again, so that equal words have equal keys.

    All stretches are found twice, as that costs less than a table of them."""
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.hash("text").alias("text_hash"))
    found = whole_stretches(texts, min_words)
    again = found.groupBy("anchor").agg(F.count("*").alias("places"), (F.min("key") != F.max("key")).alias("differ")).filter("places > 1")
    shared = stored(found.join(again.drop("places"), "anchor"), "shared-stretches")
    anchors = shared.filter("differ").groupBy("text_hash").agg(F.collect_set("anchor").alias("anchors"))
    windows = single_windows(texts.join(anchors, "text_hash"), min_words)
    return stored(shared.filter("not differ").select(windows.columns).union(windows).drop("anchor"), "repeated-places")


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Every run of at least ``min_words`` words that also stands elsewhere, word for word.

    Takes ``doc_id`` and ``text`` and ignores other columns. Case, line breaks and other bytes
    between words do not count. Returns ``doc_id``, ``start`` and ``length`` (in UTF-8 bytes of
    the text), ``n_words``, ``cluster`` (a number), ``cluster_size``, ``keep_id`` and ``kept``. The kept
    run of a cluster is the first by doc_id and holds all words of each other one, which may be
    shorter. Runs may overlap by less than ``min_words`` words. Rows that repeat a doc_id with the
    same text count once."""
    here = F.struct("doc_id", "text_hash", "word")
    found = repeated_places(docs, min_words)
    sources = found.groupBy("key").agg(F.min(here).alias("source"), F.count("*").alias("places")).filter("places > 1").drop("places")
    document = ["doc_id", "text_hash"]
    order = Window.partitionBy(*document).orderBy("word")
    follows = lambda word: F.struct("source.doc_id", "source.text_hash", F.col("source.word") - F.col("word"), word)
    runs = stored(
        found.join(sources, "key")
        .repartition(*document)
        .dropDuplicates([*document, "word"])
        .withColumn("new", ~follows(F.col("word")).eqNullSafe(F.lag(follows(F.col("word") + F.col("n"))).over(order)))
        .withColumn("run", F.sum(F.col("new").cast("long")).over(order))
        .groupBy(*document, "run")
        .agg(
            F.min("word").alias("word"),
            F.min("start").alias("start"),
            (F.max("end") - F.min("start")).alias("length"),
            (F.max(F.col("word") + F.col("n")) - F.min("word") + min_words - 1).alias("n_words"),
            F.min("source").alias("source"),
        )
        .withColumn("kept", F.col("source").eqNullSafe(here)),
        "runs",
    )
    # The source of a run lies within one kept run, the last that starts no later.
    kept = runs.filter("kept").groupBy(F.struct(*document).alias("home")).agg(F.collect_list("word").alias("words"))
    home = F.struct("source.doc_id", "source.text_hash")
    named = runs.withColumn("home", home).join(kept, "home").withColumn(
        "cluster", F.xxhash64("home", F.array_max(F.filter("words", lambda w: w <= F.col("source.word"))))
    )
    sizes = named.groupBy("cluster").agg(F.count("*").alias("cluster_size")).filter("cluster_size > 1")
    return named.join(sizes, "cluster").select(
        "doc_id", "start", "length", "n_words", "cluster", "cluster_size", F.col("source.doc_id").alias("keep_id"), "kept"
    )
