"""Sequences of steps that many sessions share."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import materialize


def frequent_paths(hits: DataFrame, session: str, order: list[str], step: str, one_in: int = 10) -> DataFrame:
    """Paths of two or more steps that at least one in ``one_in`` sessions take, other steps between them allowed.

    Returns ``path`` (an array), ``sessions`` and ``share`` of all sessions. Steps that too few sessions
    have are left out first, as no frequent path holds them. What stays of a session is one row, so a
    session should be a visit and not all that a visitor ever did."""
    hits = materialize(hits.select(session, *order, step))
    total = hits.select(session).distinct().count()
    least = max(-(-total // one_in), 1)
    common = hits.groupBy(step).agg(F.count_distinct(session).alias("n")).where(F.col("n") >= least).select(step)
    in_order = F.array_sort(F.collect_list(F.struct(*order, step)))
    # Each step is an item set of its own, as PrefixSpan expects.
    sequence = F.transform(in_order, lambda hit: F.array(hit[step])).alias("sequence")
    sequences = materialize(hits.join(common, step).groupBy(session).agg(sequence))
    # Spark takes a share of the sequences given. Half a session less keeps rounding from moving the bound.
    kept = max(sequences.count(), 1)
    miner = PrefixSpan(minSupport=min((least - 0.5) / kept, 1.0), maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(sequences).where(F.size("sequence") > 1)
    return found.select(F.flatten("sequence").alias("path"), F.col("freq").alias("sessions"), (F.col("freq") / F.lit(total)).alias("share"))
