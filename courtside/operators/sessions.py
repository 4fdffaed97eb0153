"""Visits grouped into sessions, and the moves inside sessions.

A visitor such as a crawler may hold a large share of all rows, so no step needs all rows of
one visitor in one task: moves join each hit with its successor in a global order, and sessions
are first built per visitor and day and then joined across days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.relational import ordered_index
from courtside.session import materialize


def url_section(url: str) -> Column:
    """First folder of a url's path in lower case, '' if it has none."""
    bare = F.substring_index(F.substring_index(url, "?", 1), "#", 1)
    scheme = F.instr(bare, "://")
    rest = F.when(scheme > 0, F.substring(bare, scheme + 3, F.length(bare))).otherwise(bare)
    return F.lower(F.coalesce(F.get(F.split(rest, "/", -1), F.lit(1)), F.lit("")))


def next_values(df: DataFrame, key: str, order: list[str], value: str) -> DataFrame:
    """``value`` of every row and ``next``, that of the row after it within ``key``; null for
    the last one."""
    numbered = ordered_index(df.select(key, *order, value), [key, *order])
    after = numbered.select(
        (F.col("_idx") - 1).alias("_idx"), F.col(key).alias("_next_key"), F.col(value).alias("_next_value")
    )
    same = F.col(key) == F.col("_next_key")
    return numbered.join(after, "_idx", "left").select(value, F.when(same, F.col("_next_value")).alias("next"))


def inactivity_sessions(visits: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessions of visitors: a visit more than ``gap`` after the visitor's previous one starts
    a new session.

    Takes ``guid``, ``visit_time`` and ``url``, one row per visit. Returns ``guid``,
    ``session_start``, ``session_end``, ``visits`` and ``pages`` (distinct urls)."""
    pause = F.expr(f"INTERVAL {gap}")
    # Visits of one second to one page are one row from here on.
    counted = visits.groupBy("guid", "visit_time", "url").agg(F.count(F.lit(1)).alias("n"))
    by_day = Window.partitionBy("guid", F.to_date("visit_time")).orderBy("visit_time")
    before = F.lag("visit_time").over(by_day)
    opens = before.isNull() | (F.col("visit_time") > before + pause)
    started = counted.withColumn("opened", F.when(opens, F.col("visit_time")))
    pieces = materialize(started.withColumn("piece", F.max("opened").over(by_day)).drop("opened"))

    spans = pieces.groupBy("guid", "piece").agg(F.max("visit_time").alias("piece_end"))
    by_guid = Window.partitionBy("guid").orderBy("piece")
    before = F.lag("piece_end").over(by_guid)
    opens = before.isNull() | (F.col("piece") > before + pause)
    spans = spans.withColumn("opened", F.when(opens, F.col("piece")))
    sessions = spans.select("guid", "piece", F.max("opened").over(by_guid).alias("session_start"))
    return (
        pieces.join(sessions, ["guid", "piece"])
        .groupBy("guid", "session_start")
        .agg(
            F.max("visit_time").alias("session_end"),
            F.sum("n").alias("visits"),
            F.count_distinct("url").alias("pages"),
        )
    )
