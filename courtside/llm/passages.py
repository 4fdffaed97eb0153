"""Passages that repeat across documents, exactly or nearly, by MinHash banding of paragraphs.

A paragraph is a line of text. Equal paragraphs are one class from the start. Classes whose
MinHash signatures agree in some band are candidates, the exact Jaccard similarity of their word
shingles decides, and connected classes form one cluster, of which one paragraph stays.

Most of a band's members are near copies of one text. So each is first compared with a few
others of its band only. Members that this has not brought into one cluster are then compared
across the clusters, so no link between different texts is missed. Short bit maps of their
shingles rule out most of those pairs inside the join, before any row is made of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import text_slices, texts_of
from courtside.llm.components import connected_components
from courtside.llm.contamination import lists_of
from courtside.llm.storage import stored
from courtside.llm.words import BASE, Words, mixed, powers, shingles, words_of


# Longs in the bit map of a paragraph's shingles.
MAP_LONGS = 8


def tuned_bands(similarity: float, recall: float, rows: int) -> int:
    """The number of bands of ``rows`` hashes that find pairs of this similarity with this recall."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def long_lines(texts: list[bytes], min_words: int) -> tuple[list[bytes], np.ndarray, np.ndarray, Words]:
    """Lines of at least ``min_words`` words, the number of their text, their start in it, and
    their words."""
    owners, starts, lines = [], [], []
    for i, text in enumerate(texts):
        at = 0
        for line in text.split(b"\n"):
            if len(line) >= 2 * min_words - 1:
                owners.append(i)
                starts.append(at)
                lines.append(line)
            at += len(line) + 1
    counts = np.bincount(words_of(lines).texts, minlength=len(lines))
    kept = np.flatnonzero(counts >= min_words)
    lines = [lines[i] for i in kept]
    return lines, np.array(owners, np.int64)[kept], np.array(starts, np.int64)[kept], words_of(lines)


def line_hashes(words: Words, n: int) -> np.ndarray:
    """A hash of all words of each line, in order."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * powers(BASE, len(words.hashes)), dtype=np.uint64)])
    edges = np.searchsorted(words.texts, np.arange(n + 1))
    inverse = powers(pow(BASE, -1, 1 << 64), len(words.hashes) + 1)
    return mixed((sums[edges[1:]] - sums[edges[:-1]]) * inverse[edges[:-1]])


def paragraphs(docs: DataFrame, min_words: int, shingle_words: int, bands: int, band_rows: int) -> DataFrame:
    """``doc_id``, ``start``, ``length`` (UTF-8 bytes), ``n_words``, ``class`` (hash of the words) and
    ``bands`` of every long line."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = powers(BASE, bands * band_rows + 1)[1:]
        for batch in (part for whole in batches for part in text_slices(whole)):
            lines, owners, starts, words = long_lines(texts_of(batch), min_words)
            if not lines:
                continue
            found, first = shingles(words, shingle_words)
            edges = np.searchsorted(words.texts[first], np.arange(len(lines)))
            keys = np.zeros((len(lines), bands), np.uint64)
            for i, factor in enumerate(factors):
                band = i // band_rows
                keys[:, band] = mixed(keys[:, band] * factors[0] + np.minimum.reduceat(found * factor, edges) + np.uint64(band))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(owners)),
                    pa.array(starts),
                    pa.array([len(line) for line in lines], pa.int64()),
                    pa.array(np.bincount(words.texts, minlength=len(lines))),
                    pa.array(line_hashes(words, len(lines)).view(np.int64)),
                    pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel().view(np.int64)), bands).cast(pa.list_(pa.int64())),
                ],
                ["doc_id", "start", "length", "n_words", "class", "bands"],
            )

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        sign, "doc_id long, start long, length long, n_words long, class long, bands array<long>"
    )


def bit_maps(values: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    """A bit map for each row, with the bit set that each of its values falls on."""
    size = 64 * MAP_LONGS
    bits = np.zeros((n, size), np.uint8)
    bits[rows, (values % np.uint64(size)).astype(np.int64)] = 1
    longs = np.packbits(bits, axis=1).view(np.int64)
    return pa.FixedSizeListArray.from_arrays(pa.array(longs.ravel()), MAP_LONGS).cast(pa.list_(pa.int64()))


def shingle_sets(docs: DataFrame, classes: DataFrame, min_words: int, shingle_words: int) -> DataFrame:
    """``class``, ``shingles`` (distinct) and ``map`` (their bit map) of the given classes, read again
    from the documents that hold their first paragraph."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            lines, owners, starts, words = long_lines(texts_of(batch), min_words)
            found, first = shingles(words, shingle_words)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(owners)),
                    pa.array(starts),
                    lists_of(found, words.texts[first], len(lines)),
                    bit_maps(found, words.texts[first], len(lines)),
                ],
                ["doc_id", "start", "shingles", "map"],
            )

    first = classes.select("class", "first.doc_id", "first.start")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(first.select("doc_id").distinct(), "doc_id", "left_semi")
    found = texts.mapInArrow(read, "doc_id long, start long, shingles array<long>, map array<long>")
    return found.join(first, ["doc_id", "start"]).select("class", "shingles", "map").dropDuplicates(["class"])


def neighbours(members: DataFrame) -> DataFrame:
    """Pairs of each member of a band with its band's first member and with the one before it.

    Members come in falling order of the company that they have in all their bands. The text that
    a group of near copies was made from shares most bands with them, so it comes first."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = first = last = None
        for batch in batches:
            keys, classes = batch.column("band").to_numpy(), batch.column("class").to_numpy()
            if not len(keys):
                continue
            if band is None:
                band, first, last = keys[0], classes[0], classes[0]
            keys, classes = np.append(band, keys), np.append(last, classes)
            new = np.append(True, keys[1:] != keys[:-1])
            firsts = np.append(first, classes[1:])[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
            a = np.concatenate([classes[1:], classes[1:]])
            b = np.concatenate([firsts[1:], np.where(new[1:], classes[1:], classes[:-1])])
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)[a != b]), pa.array(np.maximum(a, b)[a != b])], ["a", "b"])
            band, first, last = keys[-1], firsts[-1], classes[-1]

    company = members.groupBy("class").agg(F.sum("size").alias("company"))
    return (
        members.join(company, "class")
        .select("band", "class", "company")
        .repartition("band")
        .sortWithinPartitions("band", F.desc("company"), F.xxhash64("band", "class"))
        .mapInArrow(pair, "a long, b long")
        .distinct()
    )


def across_clusters(members: DataFrame, clusters: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of members of one band that are in different clusters and may be similar.

    A bit that only one of two maps has set stands for a shingle that only one of the two has. Of
    similar sets few shingles are in one alone, so pairs with more such bits are no links."""
    named = members.join(clusters.toDF("class", "cluster"), "class", "left").withColumn("cluster", F.coalesce("cluster", "class"))
    split = named.groupBy("band").agg((F.min("cluster") != F.max("cluster")).alias("split")).filter("split").select("band")
    maps = sets.select("class", F.size("shingles").alias("n"), *(F.col("map")[i].alias(f"map{i}") for i in range(MAP_LONGS)))
    open_members = stored(named.join(split, "band", "left_semi").drop("size").join(maps, "class"), "open-bands")
    a, b = open_members.alias("a"), open_members.alias("b")
    apart = sum((F.bit_count(F.col(f"a.map{i}").bitwiseXOR(F.col(f"b.map{i}"))) for i in range(MAP_LONGS)), F.lit(0))
    near = apart * (1 + similarity) <= (F.col("a.n") + F.col("b.n")) * (1 - similarity) + 1e-6
    return (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.cluster") < F.col("b.cluster")) & near)
        .select(F.least("a.class", "b.class").alias("a"), F.greatest("a.class", "b.class").alias("b"))
        .distinct()
    )


def similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose exact Jaccard similarity reaches the bound."""
    shared = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("right")), "b")
        .filter(shared / (F.size("left") + F.size("right") - shared) >= similarity)
        .select("a", "b")
    )


def repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.999,
    band_rows: int = 3,
) -> DataFrame:
    """Every paragraph of at least ``min_words`` words that has an exact or near copy elsewhere.

    Takes ``doc_id`` and ``text`` and ignores other columns. Returns ``doc_id``, ``start`` and
    ``length`` (in UTF-8 bytes of the text), ``n_words``, ``cluster`` (a number), ``cluster_size``,
    ``keep_id`` (the smallest doc_id of the cluster, whose first paragraph stays) and ``kept``. Null and
    empty texts have no paragraph. Rows that repeat a doc_id with the same text repeat its
    paragraphs, which then count as copies of each other."""
    bands = tuned_bands(similarity, recall, band_rows)
    found = stored(paragraphs(docs, min_words, shingle_words, bands, band_rows), "paragraphs")
    classes = stored(
        found.groupBy("class").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.first("bands").alias("bands")), "paragraph-classes"
    )
    members = classes.select("class", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    members = stored(members.join(shared, "band").select("class", "band", "size"), "band-members")
    needed = classes.join(members.select("class").distinct(), "class", "left_semi")
    sets = stored(shingle_sets(docs, needed, min_words, shingle_words), "paragraph-shingles")
    links = stored(similar(neighbours(members), sets, similarity), "paragraph-links")
    more = similar(across_clusters(members, connected_components(links), sets, similarity), sets, similarity)
    clusters = connected_components(links.union(more)).toDF("class", "cluster")
    named = found.drop("bands").join(clusters, "class", "left").withColumn("cluster", F.coalesce("cluster", "class"))
    sizes = named.groupBy("cluster").agg(F.count("*").alias("cluster_size"), F.min(F.struct("doc_id", "start")).alias("first"))
    return named.join(sizes.filter("cluster_size > 1"), "cluster").select(
        "doc_id",
        "start",
        "length",
        "n_words",
        "cluster",
        "cluster_size",
        F.col("first.doc_id").alias("keep_id"),
        (F.struct("doc_id", "start") == F.col("first")).alias("kept"),
    )
