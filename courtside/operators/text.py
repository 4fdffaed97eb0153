"""Comment text: dictionary segmentation, stop-word removal, tokens, term statistics.

Segmentation is a forward longest-match walk written as a Spark ``aggregate`` over the
character positions of each text. Dictionary matches are found with hash joins of each
position's candidate pieces against the word table, which Spark broadcasts while it is small,
and the positions are gathered back on the partitioning the input already has,
so segmenting adds no shuffle of its own."""

from __future__ import annotations

import sys

import re

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from courtside.session import materialize

# Functions of this module run in Python workers; ship them by value so executors do
# not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STOP_TAGS = ("stop", "w")


class Dictionary:
    """A segmenting dictionary table (word, weight, tag) prepared for lookups.

    Only the few cut characters (tag 'w') and removable words (tags 'stop', 'w') are
    read to the driver; the word list itself stays a DataFrame."""

    def __init__(self, table: DataFrame):
        small = table.where(F.col("tag").isin(*STOP_TAGS)).select("word", "tag").collect()
        self.cut_chars = sorted({r.word for r in small if r.tag == "w" and len(r.word) == 1})
        extra = "".join(re.escape(c) for c in self.cut_chars)
        self.cut_class = r"[^\p{L}\p{Nd}]" + (f"|[{extra}]" if extra else "")
        self.removed = sorted({r.word for r in small})
        # Words holding a cut character can never match inside a run of text.
        words = table.select("word").where((F.length("word") > 1) & ~F.col("word").rlike(self.cut_class)).distinct()
        self.words = words
        self.max_len = words.agg(F.max(F.length("word"))).first()[0] or 1


def segment_docs(docs: DataFrame, dictionary: Dictionary, key: str = "comment_id", text: str = "content") -> DataFrame:
    """(key, words) for documents given one row per key.

    Each character position gets its candidate pieces of 2..max_len characters; one
    join per length marks the pieces that are dictionary words, and the
    longest marked length is the position's match. Positions are gathered back per
    document (the input's partitioning by key is reused, so this adds no shuffle) and
    walked left to right: skip cut characters, take the longest match, else one
    character. Text is cut at white space, punctuation, anything not a letter or digit
    and the dictionary's 'w' characters."""
    t = F.col(text)
    lengths = range(2, dictionary.max_len + 1)
    positions = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
        lambda i: F.struct(
            i.alias("i"), F.substring(t, i, 1).alias("ch"), *[F.substring(t, i, n).alias(f"c{n}") for n in lengths]
        ),
    )
    # Only position 1 carries the text, so a long text is not copied once per character.
    ex = docs.select(key, text, F.explode(positions).alias("p")).select(
        key, F.when(F.col("p.i") == 1, t).alias(text), "p.*"
    )
    for n in lengths:
        hits = dictionary.words.where(F.length("word") == n).select(
            F.col("word").alias(f"c{n}"), F.lit(True).alias(f"m{n}")
        )
        ex = ex.join(hits, f"c{n}", "left")
    cut = dictionary.cut_class
    best = F.lit(1)
    for n in lengths:  # the last test wrapped is the longest length, so it wins
        best = F.when(F.col(f"m{n}").isNotNull(), F.lit(n)).otherwise(best)
    # n = 0 marks a cut character; computed here, in generated code, not in the walk.
    best = F.when(F.col("ch").rlike(cut), F.lit(0)).otherwise(best)
    gathered = ex.groupBy(key).agg(
        F.max(F.when(F.col("i") == 1, t)).alias(text),
        F.array_sort(F.collect_list(F.struct(F.col("i"), best.alias("n")))).alias("best"),
    )
    start = F.struct(F.lit(1).alias("nxt"), F.array().cast("array<string>").alias("words"))

    def step(acc, i):
        n = F.element_at(F.col("best"), i)["n"]
        take = F.struct((i + n).alias("nxt"), F.concat(acc["words"], F.array(F.substring(t, i, n))).alias("words"))
        skip = F.struct((i + 1).alias("nxt"), acc["words"].alias("words"))
        return F.when(i < acc["nxt"], acc).when(n == 0, skip).otherwise(take)

    walked = F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), start, step)["words"]
    empty = F.array().cast("array<string>")
    return gathered.select(key, F.when(F.length(t) > 0, walked).otherwise(empty).alias("words"))


def remove_stop_words(words, dictionary: Dictionary) -> Column:
    """Drops words tagged 'stop' or 'w' and white-space-only pieces, keeping order."""
    w = F.col(words) if isinstance(words, str) else words
    return F.filter(w, lambda x: ~x.isin(dictionary.removed) & ~x.rlike(r"^\s*$"))


def one_per_id(df: DataFrame, key: str, *cols: str) -> DataFrame:
    """One row per ``key`` (rows sharing a key are copies)."""
    return df.select(key, *cols).dropDuplicates([key])


def segmented(comments: DataFrame, dictionary: Dictionary, stop: bool = True, extra: tuple = ()) -> DataFrame:
    """comment_id, its words (stop words removed when ``stop``) and ``extra`` columns,
    one row per comment id."""
    docs = one_per_id(comments, "comment_id", "content", *extra)
    seg = segment_docs(docs.select("comment_id", "content"), dictionary)
    if stop:
        seg = seg.select("comment_id", remove_stop_words("words", dictionary).alias("words"))
    return seg.join(docs.select("comment_id", *extra), "comment_id") if extra else seg


def term_counts(docs: DataFrame, key: str = "comment_id", words: str = "words") -> DataFrame:
    """(key, term, tf, doc_freq): occurrences per document and documents per term.

    Document frequencies are a second aggregate joined back on the term; the join side
    is one row per term, which adaptive execution broadcasts when the vocabulary is small."""
    tf = docs.select(key, F.explode(words).alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))
    tf = materialize(tf)  # both join sides read it; compute the words once
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
    return tf.join(dfreq, "term").select(key, "term", "tf", "doc_freq")


def tf_idf(docs: DataFrame, key: str = "comment_id", words: str = "words", n_docs: int | None = None) -> DataFrame:
    """Weights tf * ln((N + 1) / (df + 1)) scaled to unit length per document (0 if all 0).

    ``n_docs`` (N) can be given when it is cheaper to count from the raw table."""
    if n_docs is None:
        n_docs = docs.select(key).distinct().count()
    counts = term_counts(docs, key, words)
    raw = F.col("tf") * F.log((F.lit(n_docs) + 1.0) / (F.col("doc_freq") + 1.0))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return (
        counts.withColumn("raw", raw)
        .withColumn("norm", norm)
        .select(key, "term", F.when(F.col("norm") > 0, F.col("raw") / F.col("norm")).otherwise(0.0).alias("weight"))
    )


def chi_square_terms(docs: DataFrame, label: str = "label", key: str = "comment_id", words: str = "words",
                     k: int = 50) -> DataFrame:
    """The k terms whose presence is most tied to the label (Pearson chi-square of the
    presence-by-label table, no continuity correction), smallest p-value first, ties by
    larger chi2 then term. The few label totals are model parameters read once."""
    totals = docs.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    n = float(sum(r.n for r in totals))
    presence = docs.select(key, label, F.explode(F.array_distinct(words)).alias("term"))
    per = presence.groupBy("term", label).agg(F.count(F.lit(1)).alias("n_tl"))
    by_term = per.groupBy("term").agg(
        F.map_from_entries(F.collect_list(F.struct(label, "n_tl"))).alias("m"), F.sum("n_tl").alias("n_t")
    )

    def cell(obs, expected):
        return F.when(expected > 0, (obs - expected) * (obs - expected) / expected).otherwise(F.lit(0.0))

    chi = F.lit(0.0)
    for r in totals:
        obs = F.coalesce(F.col("m")[F.lit(r[label])], F.lit(0)).cast("double")
        present_exp = F.col("n_t") * F.lit(float(r.n)) / F.lit(n)
        absent_exp = (F.lit(n) - F.col("n_t")) * F.lit(float(r.n)) / F.lit(n)
        chi = chi + cell(obs, present_exp) + cell(F.lit(float(r.n)) - obs, absent_exp)
    order = [F.col("chi2").desc(), F.col("term").asc()]
    top = by_term.select("term", chi.alias("chi2")).orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one window is cheap.
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "term", "chi2")
    return ranked.withColumn("p_value", chi2_sf_1dof("chi2"))


@F.pandas_udf(DoubleType())
def chi2_sf_1dof(chi2):
    """Upper tail of chi-square with one degree of freedom: erfc(sqrt(x / 2))."""
    import math

    return chi2.map(lambda x: math.erfc(math.sqrt(max(x, 0.0) / 2.0)))
