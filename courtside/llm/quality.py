"""A text quality classifier that needs no labels.

Simple labellers look at one trait of a text each and call it good or bad, or abstain. They
overlap, so how often they agree tells how far each can be trusted: expectation-maximisation
estimates that on the counts of their vote patterns over all documents. The resulting posterior
labels train a linear scorer on hashed word shapes, which also judges what no labeller knows."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import text_slices, texts_of
from courtside.llm.storage import stored
from courtside.llm.words import BASE, mixed, powers

FEATURES = 512
TRAINING_ROWS = 10_000
BAD, GOOD, ABSTAIN = 1, 0, -1


class Labeller(NamedTuple):
    """Calls a text bad if a trait of it lies above ``bound``, and abstains on texts with fewer
    than ``least`` words."""

    trait: str
    bound: float
    least: int


LABELLERS = (
    Labeller("odd_words", 0.25, 4),  # words that are not letters with at most one closing mark
    Labeller("signs", 0.03, 4),  # characters that are rare in prose
    Labeller("capitals", 0.4, 4),  # of all ASCII letters
    Labeller("closed_words", 0.5, 8),  # words that end a sentence
    Labeller("stutter", 0.1, 8),  # words that repeat the one before
    Labeller("repeats", 0.3, 20),  # word pairs that came before
)


def character_kinds() -> np.ndarray:
    """0 for ASCII white space, 1 for small and non-ASCII letters, 2 for capitals, 3 for digits,
    and its own number for any other sign."""
    kinds = np.arange(256, dtype=np.uint64)
    kinds[[0x20, *range(0x09, 0x0E)]] = 0
    kinds[list(range(1, 9))] = 9
    kinds[ord("a") : ord("z") + 1] = kinds[0x80:] = 1
    kinds[ord("A") : ord("Z") + 1] = 2
    kinds[ord("0") : ord("9") + 1] = 3
    return kinds


def share(hits: np.ndarray, owners: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.bincount(owners[hits], minlength=len(totals)) / np.maximum(totals, 1)


def traits_and_features(texts: list[bytes]) -> tuple[np.ndarray, dict[str, np.ndarray], np.ndarray]:
    """Words, traits and hashed features of each text. The features are the shares of its word
    shapes (runs of like characters count once) and its traits in steps of a twentieth."""
    n = len(texts)
    joined = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    kinds = character_kinds()[joined]
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    edges = np.flatnonzero(np.diff((kinds != 0).view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    owners = np.searchsorted(text_starts, starts, "right") - 1
    words = np.bincount(owners, minlength=n)

    def hashed(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(BASE, len(values)), dtype=np.uint64)])
        return mixed((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), len(values) + 1)[starts])

    turns = np.append(True, kinds[1:] != kinds[:-1]) & (kinds != 0)
    before = np.concatenate([[0], np.cumsum(turns)])
    shape = hashed(kinds[turns], before[starts], before[ends])
    same = hashed(joined.astype(np.uint64) + np.uint64(1), starts, ends)
    last, length = joined[ends - 1], ends - starts
    closing = np.isin(last, np.frombuffer(b".,;:!?)", np.uint8))
    turned = before[ends] - before[starts]
    first = kinds[starts]
    letters = (first == 1) | (first == 2)
    # Shapes a, A, Aa, and these with one closing mark.
    core = turned - closing
    plain = letters & ((core == 1) | ((core == 2) & (first == 2) & (kinds[np.minimum(starts + 1, ends - 1)] == 1)))
    plain &= ~closing | (length == 1) | (kinds[np.maximum(ends - 2, 0)] < 3)
    rare = (kinds >= 9) & ~np.isin(joined, np.frombuffer(b".,;:!?()'\"-", np.uint8))
    capital, letter = kinds == 2, (kinds == 2) | ((joined >= ord("a")) & (joined <= ord("z")))
    per_text = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[text_starts])
    pair = np.flatnonzero(owners[1:] == owners[:-1])
    keys = same[pair] * np.full(1, BASE, np.uint64) + same[pair + 1] + owners[pair].astype(np.uint64)
    _, firsts = np.unique(keys, return_index=True)
    repeated = np.ones(len(pair), bool)
    repeated[firsts] = False
    traits = {
        "odd_words": share(~plain, owners, words),
        "signs": per_text(rare) / np.maximum([len(t) for t in texts], 1),
        "capitals": per_text(capital) / np.maximum(per_text(letter), 1),
        "closed_words": share(np.isin(last, np.frombuffer(b".!?", np.uint8)), owners, words),
        "stutter": share(pair[same[pair] == same[pair + 1]], owners, words),
        "repeats": share(pair[repeated], owners, words),
    }
    features = np.bincount(owners * FEATURES + (shape % FEATURES).astype(np.int64), minlength=n * FEATURES).reshape(n, FEATURES)
    features = features / np.maximum(words, 1)[:, None]
    for i, values in enumerate(traits.values()):
        step = np.minimum(values * 20, 20).astype(np.uint64)
        features[np.arange(n), (mixed(step + np.uint64(1000 * (i + 1))) % FEATURES).astype(np.int64)] += 1
    return words, traits, features


def votes(words: np.ndarray, traits: dict[str, np.ndarray]) -> np.ndarray:
    """One row per text, one column per labeller."""
    return np.stack([np.where(words < l.least, ABSTAIN, traits[l.trait] > l.bound) for l in LABELLERS], axis=1).astype(np.int32)


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that a text is bad, for each pattern of votes. Estimates how often bad
    texts occur and how often each labeller is right on bad and on good ones."""
    cast = patterns != ABSTAIN
    bad = np.where(cast, patterns, 0).sum(axis=1) >= 2  # to begin with, two must agree
    posterior = np.where(bad, 0.9, 0.1)
    for _ in range(rounds):
        odds = np.zeros(len(patterns))
        for weight, sign in ((counts * posterior, 1), (counts * (1 - posterior), -1)):
            total = (weight[:, None] * cast).sum(axis=0)
            says_bad = ((weight[:, None] * (patterns == BAD)).sum(axis=0) + 0.5) / (total + 1)
            says = np.where(patterns == BAD, np.log(says_bad), np.log(1 - says_bad))
            odds += sign * (np.log(weight.sum() + 1) + np.where(cast, says, 0).sum(axis=1))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return posterior


class Scorer(NamedTuple):
    """Weights of the features and an intercept, positive for good texts. Without weights, ``good``
    decides: the probability that a text is good by its pattern of votes."""

    weights: np.ndarray | None
    intercept: float
    good: dict[tuple[int, ...], float]

    def scores(self, words: np.ndarray, traits: dict[str, np.ndarray], features: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.array([self.good.get(tuple(v), 0.5) for v in votes(words, traits).tolist()])
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.intercept, -50, 50)))


def fit_scorer(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> Scorer:
    """The label model sees the votes on all documents. The scorer is fitted on about
    ``training_rows`` of them, chosen by a hash of their doc_id. If these are all good or all bad, there is
    nothing to fit, and the label model decides alone."""
    rows = docs.count()
    limit = int(min(1.0, training_rows / max(rows, 1)) * (1 << 32))
    chosen = F.shiftrightunsigned(F.xxhash64("doc_id"), 32) < limit

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            words, traits, features = traits_and_features(texts_of(batch))
            picked = batch.column("chosen").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(votes(words, traits).tolist(), pa.list_(pa.int32())),
                    pa.array([f if p else None for f, p in zip(features, picked)], pa.list_(pa.float64())),
                ],
                ["votes", "features"],
            )

    texts = docs.select(F.col("text").cast("binary").alias("text"), chosen.alias("chosen"))
    seen = stored(texts.mapInArrow(read, "votes array<int>, features array<double>"), "quality-votes")
    # One row per pattern, of which there are 3 to the number of labellers at most.
    patterns = seen.groupBy("votes").count().collect()
    if not patterns:
        return Scorer(None, 0.0, {})
    bad = label_model(np.array([p.votes for p in patterns]), np.array([p["count"] for p in patterns]))
    labels = docs.sparkSession.createDataFrame([(p.votes, float(b)) for p, b in zip(patterns, bad)], "votes array<int>, bad double")
    training = seen.filter("features is not null").join(F.broadcast(labels), "votes").select(
        array_to_vector("features").alias("features"),
        (F.col("bad") < 0.5).cast("double").alias("label"),
        F.abs(2 * F.col("bad") - 1).alias("weight"),
    )
    good = {tuple(p.votes): 1 - float(b) for p, b in zip(patterns, bad)}
    if training.select("label").distinct().count() < 2:
        return Scorer(None, 0.0, good)
    model = LogisticRegression(maxIter=40, regParam=1e-4, weightCol="weight").fit(training)
    return Scorer(model.coefficients.toArray(), float(model.intercept), good)


def score_quality(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Scores every document.

    Takes ``doc_id`` and ``text``, ignores other columns, and returns for every row ``doc_id``,
    ``score`` (the probability that the text is good) and ``kept`` (a score of at least 0.5). Null and
    empty texts have no words and are rejected. Equal texts score alike."""
    scorer = fit_scorer(docs, training_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            words, traits, features = traits_and_features(texts_of(batch))
            scores = np.where(words > 0, scorer.scores(words, traits, features), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(score, "doc_id long, score double").withColumn("kept", F.col("score") >= 0.5)


def drop_poor_texts(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Keeps the documents that the scorer accepts, with their columns as they are."""
    rejected = score_quality(docs, training_rows).filter("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
