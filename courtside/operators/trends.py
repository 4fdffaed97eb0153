"""Words that stand out on a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import materialize


def standout_words(texts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words per ``date`` that most exceed what their use on all days lets expect.

    Takes ``date`` and ``words`` (an array), one row per text. A word counts once per text. Returns
    ``date``, ``rank``, ``word``, ``texts``, ``expected`` and ``score``. Only counts per date and word are
    ranked, and every task sends on at most ``n`` words of a date."""
    texts = materialize(texts.select("date", F.array_distinct("words").alias("words")))  # read twice
    days = materialize(texts.groupBy("date").agg(F.count(F.lit(1)).alias("day_texts")))
    total = days.agg(F.sum("day_texts")).first()[0] or 0
    used = texts.select("date", F.explode("words").alias("word"))
    counts = materialize(used.groupBy("date", "word").agg(F.count(F.lit(1)).alias("texts")))
    overall = counts.groupBy("word").agg(F.sum("texts").alias("word_texts"))
    expected = F.col("day_texts").cast("double") * F.col("word_texts") / F.lit(float(total))
    rated = (
        counts.join(overall, "word")
        .join(days, "date")
        .withColumn("expected", expected)
        .where("texts > expected")
        .withColumn("score", F.col("texts") * F.log(F.col("texts") / F.col("expected")))
    )
    order = Window.partitionBy("date").orderBy(F.desc("score"), "word")
    ranked = rated.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("date", "rank", "word", "texts", "expected", "score")
