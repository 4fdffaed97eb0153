"""Cuts unspaced text into its most probable words, and finds words that the dictionary lacks."""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.text import Dictionary
from courtside.session import materialize

# Functions of this module run in Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HAN_RUN = "([一-龥]+)"


def best_cut(length: int, words: dict[int, dict[int, float]]) -> tuple[list[int], float]:
    """Sizes of the pieces of the likeliest cut and its log weight. ``words`` holds the log weight of
    each word by its start and size, and of all single characters. Found from the end backwards; of equally
    likely cuts the one whose first differing piece is longer wins."""
    best, sizes = [0.0] * (length + 1), [0] * length
    for i in reversed(range(length)):
        best[i] = -math.inf
        for size in sorted(words[i], reverse=True):
            weight = words[i][size] + best[i + size]
            if weight > best[i] + 1e-9 or not sizes[i]:
                best[i], sizes[i] = weight, size
    cut, i = [], 0
    while i < length:
        cut.append(sizes[i])
        i += sizes[i]
    return cut, best[0]


def likely_words(docs: DataFrame, table: DataFrame, key: str = "comment_id", text: str = "content") -> DataFrame:
    """The likeliest ``words`` of each text and their ``log_likelihood``, given one row per ``key``.

    A piece has the probability of its dictionary weight among all weights, a single character that is
    no word that of weight 1. All places where a word of the dictionary stands are found by a join, so the
    dictionary may be large; the best way through them is then followed text by text."""
    weight = F.greatest(F.col("weight"), F.lit(1))
    words = table.groupBy("word").agg(F.max(weight).alias("weight"))
    total, longest = words.agg(F.sum("weight"), F.max(F.length("word"))).first()
    # What separates words becomes a line break, so places count from the start of their run.
    runs = docs.select(key, F.regexp_replace(text, Dictionary(table).cut_class, "\n").alias("text"))
    places = runs.select(key, F.posexplode(F.split("text", "\n", -1)).alias("run", "signs")).filter("signs <> ''")
    places = places.select(key, "run", "signs", F.explode(F.sequence(F.lit(1), F.length("signs"))).alias("start"))
    sizes = F.sequence(F.lit(1), F.least(F.lit(longest or 1), F.length("signs") - F.col("start") + 1))
    pieces = places.select(key, "run", "start", F.explode(F.transform(sizes, lambda n: F.substring("signs", F.col("start"), n))).alias("word"))
    found = pieces.join(words, "word").groupBy(key).agg(
        F.collect_list(F.struct("run", "start", F.length("word").alias("size"), "weight")).alias("found")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, logs = [], []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
                known = defaultdict(dict)
                for p in places or []:
                    known[p["run"], p["start"] - 1][p["size"]] = math.log(p["weight"] / total)
                pieces, log = [], 0.0
                for run, signs in enumerate((text or "").split("\n")):
                    lone = {1: math.log(1 / (total or 1))}
                    sizes, likelihood = best_cut(len(signs), {i: lone | known.get((run, i), {}) for i in range(len(signs))})
                    log, start = log + likelihood, 0
                    for size in sizes:
                        pieces.append(signs[start : start + size])
                        start += size
                out.append(pieces)
                logs.append(log)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(out, pa.list_(pa.string())), pa.array(logs, pa.float64())], [key, "words", "log_likelihood"]
            )

    kind = docs.schema[key].dataType.simpleString()
    return runs.join(found, key, "left").mapInArrow(cut, f"{key} {kind}, words array<string>, log_likelihood double")


def word_places(runs: DataFrame, longest: int) -> DataFrame:
    """Every string of up to ``longest`` characters at each of its places, with the characters right
    before and after it, or an empty text at the edge of a run."""
    starts = runs.select("run", F.explode(F.sequence(F.lit(1), F.length("run"))).alias("start"))
    sizes = F.sequence(F.lit(1), F.least(F.lit(longest), F.length("run") - F.col("start") + 1))
    return starts.select("run", "start", F.explode(sizes).alias("size")).select(
        F.substring("run", F.col("start"), F.col("size")).alias("word"),
        F.when(F.col("start") > 1, F.substring("run", F.col("start") - 1, F.lit(1))).otherwise("").alias("before"),
        F.substring("run", F.col("start") + F.col("size"), F.lit(1)).alias("after"),
    )


def find_words(texts: DataFrame, text: str, least_count: int = 5, least_cohesion: float = 3.0, least_freedom: float = 1.0, longest: int = 4) -> DataFrame:
    """Strings of Han characters that behave like words: ``word``, ``count``, ``cohesion`` and ``freedom``.

    Cohesion says how much more often the parts of a string stand together than by chance, at its
    weakest joint. Freedom is the entropy of its neighbours, on the side where it is less."""
    runs = texts.select(F.explode(F.regexp_extract_all(text, F.lit(HAN_RUN), F.lit(1))).alias("run"))
    signs = runs.agg(F.sum(F.length("run"))).first()[0] or 0
    counts = word_places(runs, longest).groupBy("word").agg(F.count("*").alias("count"))
    counts = materialize(counts.filter(F.col("count") >= least_count))  # parts are as frequent as the whole
    joints = counts.select("word", "count", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("cut")).filter("cut < length(word)")
    parts = joints.select("word", "count", F.expr("left(word, cut)").alias("head"), F.expr("substring(word, cut + 1)").alias("tail"))
    heads, tails = (counts.select(F.col("word").alias(p), F.col("count").alias(f"{p}_count")) for p in ("head", "tail"))
    chance = F.log(F.col("count") * F.lit(float(signs)) / (F.col("head_count") * F.col("tail_count")))
    firm = parts.join(heads, "head").join(tails, "tail").groupBy("word", "count").agg(F.min(chance).alias("cohesion"))
    firm = materialize(firm.filter(F.col("cohesion") >= least_cohesion))
    places = word_places(runs, longest).filter("length(word) > 1").join(firm.select("word"), "word", "left_semi")
    # Both sides at once: each place counts for the character before it and for the one after it.
    sides = places.select("word", F.posexplode(F.array("before", "after")).alias("side", "sign"))
    seen = sides.groupBy("word", "side", "sign").agg(F.count("*").alias("n"))
    entropy = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
    freedom = seen.groupBy("word", "side").agg(entropy.alias("entropy")).groupBy("word").agg(F.min("entropy").alias("freedom"))
    return firm.join(freedom, "word").filter(F.col("freedom") >= least_freedom)
