"""Multinomial naive Bayes on TF-IDF weights, with the model held as tables.

Learning is a handful of aggregates over (document, term) rows and scoring is a join with the table of
terms, so no vocabulary ever passes through the driver. Several models, such as one per fold, can be learnt
at once: ``by`` names the columns that tell their documents apart."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from courtside.ml.classify import POSITIVE
from courtside.session import materialize


class Model(NamedTuple):
    terms: DataFrame  # ``term``, ``idf`` and ``odds``: how much a unit of the term speaks for the positive class
    classes: DataFrame  # ``odds`` of the positive class before a term is seen


def term_rows(docs: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, term, tf). Documents without words keep one row with a null term."""
    return docs.select(*keys, F.explode_outer("words").alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("tf"))


def per_model(rows: list[Row], by: str | None, column: str) -> Column:
    """A number of each model as an expression."""
    if by is None:
        return F.lit(float(rows[0][column] or 0))
    if not rows:
        return F.lit(None).cast("double")
    return F.create_map(*[F.lit(v) for r in rows for v in (r[by], float(r[column]))])[F.col(by)]


def fit(docs: DataFrame, by: str | None = None, smoothing: float = 1.0) -> Model:
    """Learns from ``comment_id``, ``words`` and ``label``, one row per document and model. A term
    weighs tf * ln((N + 1) / (df + 1)), scaled to unit length per document."""
    model, positive = [by] if by else [], F.col("label") == POSITIVE
    sizes = docs.groupBy(*model).agg(F.count("*").alias("n"), F.count_if(positive).alias("n_positive"))
    tf = materialize(term_rows(docs, [*model, "comment_id", "label"]).filter("term is not null"))
    n = per_model(sizes.collect(), by, "n")
    idf = tf.groupBy(*model, "term").agg(F.count("*").alias("df")).select(*model, "term", F.log((n + 1) / (F.col("df") + 1)).alias("idf"))
    raw = F.col("tf") * F.col("idf")
    length = F.sqrt(F.sum(raw * raw).over(Window.partitionBy(*model, "comment_id")))
    weights = tf.join(idf, [*model, "term"]).withColumn("weight", F.when(length > 0, raw / length).otherwise(0.0))
    sums = materialize(weights.groupBy(*model, "term", "idf").agg(
        F.sum(F.when(positive, F.col("weight")).otherwise(0.0)).alias("positive"),
        F.sum(F.when(positive, 0.0).otherwise(F.col("weight"))).alias("negative"),
    ))
    totals = sums.groupBy(*model).agg(*[(F.sum(c) + smoothing * F.count("*")).alias(c) for c in ("positive", "negative")]).collect()
    chances = [F.log((F.col(c) + smoothing) / per_model(totals, by, c)) for c in ("positive", "negative")]
    prior = F.log((F.col("n_positive") + smoothing) / (F.col("n") - F.col("n_positive") + smoothing))
    return Model(sums.select(*model, "term", "idf", (chances[0] - chances[1]).alias("odds")), sizes.select(*model, prior.alias("odds")))


def score(docs: DataFrame, model: Model, keep: list[str], by: str | None = None) -> DataFrame:
    """The ``keep`` columns, which must tell documents apart, with ``predicted`` and ``p_positive``. Terms
    that the model does not know count for nothing."""
    keys = [by, *keep] if by else keep
    known = term_rows(docs, keys).join(model.terms, [*([by] if by else []), "term"], "left")
    raw = F.col("tf") * F.col("idf")
    sums = known.groupBy(*keys).agg(F.sum(raw * F.col("odds")).alias("sum"), F.sqrt(F.sum(raw * raw)).alias("length"))
    seen = F.when(F.col("length") > 0, F.col("sum") / F.col("length")).otherwise(0.0)
    return sums.withColumn("total", per_model(model.classes.collect(), by, "odds") + seen).select(
        *keep, F.when(F.col("total") > 0, POSITIVE).otherwise("negative").alias("predicted"), (1 / (1 + F.exp(-F.col("total")))).alias("p_positive")
    )


def save(model: Model, path: str) -> None:
    """The classes are written last and mark a complete model."""
    model.terms.write.mode("overwrite").parquet(f"{path}/terms")
    model.classes.write.mode("overwrite").parquet(f"{path}/classes")


def load(spark: SparkSession, path: str) -> Model:
    return Model(spark.read.parquet(f"{path}/terms"), spark.read.parquet(f"{path}/classes"))
