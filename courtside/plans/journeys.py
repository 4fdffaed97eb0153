"""Where visitors come from and go to: acquisition by campaign, moves between site sections and
hits that reach the click log late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.times import parse_date
from courtside.functions.urls import CAMPAIGN_PREFIX, section_name
from courtside.operators.clickstream import event_day, has_url
from courtside.operators.paths import frequent_paths
from courtside.operators.related import related_items
from courtside.operators.sessions import next_values, url_section
from courtside.operators.visitor_sets import add_visits, rolling_visitors
from courtside.session import fresh_path, materialize
from courtside.sources.tables import read_table


def campaign_acquisition(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale campaign: the visitors whose first hit was its page, and how many of them came
    back on a later day. Visitors who came without a campaign form the null one."""
    hits = read_table(spark, folder, "track_log").where(has_url() & (F.length("guid") > 0))
    visitors = hits.groupBy("guid").agg(
        F.min(F.struct("track_time", "log_id", "url")).alias("first"), F.max(event_day()).alias("last_day")
    )
    came_back = F.col("last_day") > event_day("first.track_time")
    return (
        visitors.groupBy(section_name("first.url", CAMPAIGN_PREFIX).alias("campaign"))
        .agg(F.count(F.lit(1)).alias("visitors"), F.count_if(came_back).alias("returned"))
        .withColumn("return_rate", F.col("returned") / F.col("visitors"))
    )


def section_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Moves from each site section to the next one within a session, with their share of all
    moves from there. The last hit of a session moves to null, an exit."""
    log = read_table(spark, folder, "track_log").where(has_url() & (F.length("session_id") > 0))
    hits = log.dropDuplicates(["log_id"]).select("session_id", "track_time", "log_id", url_section("url").alias("from_section"))
    moves = (
        next_values(hits, "session_id", ["track_time", "log_id"], "from_section")
        .groupBy("from_section", F.col("next").alias("to_section"))
        .agg(F.count(F.lit(1)).alias("moves"))
    )
    totals = moves.groupBy("from_section").agg(F.sum("moves").alias("total"))
    return moves.join(totals, "from_section").select(
        "from_section", "to_section", "moves", (F.col("moves") / F.col("total")).alias("share")
    )


def late_hits_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: hits that reached the log only after it, the visitors that a report made on the
    day itself misses, and the last day on which hits arrived. Tells which reports to rerun."""
    hits = read_table(spark, folder, "track_log").where(has_url()).dropDuplicates(["log_id"])
    day = event_day()
    visitors = hits.groupBy(day.alias("date"), "guid").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(F.col("ds") > day).alias("late"), F.max("ds").alias("last_ds")
    )
    missed = (F.length("guid") > 0) & (F.col("hits") == F.col("late"))
    return (
        visitors.groupBy("date")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("late").alias("late_hits"),
            F.count_if(missed).alias("missed_visitors"),
            F.max("last_ds").alias("last_ds"),
        )
        .select("date", "hits", "late_hits", (F.col("late_hits") / F.col("hits")).alias("late_share"), "missed_visitors", "last_ds")
    )


def active_visitors_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Distinct visitors per day and over the 7 and 30 days up to it, from one stored visitor set per
    day. The sets are kept under ``path``, where ``add_visits`` takes late hits and ``visitors_between``
    counts any other period."""
    path = path or fresh_path(spark, "tables", "visitor_sets")
    hits = read_table(spark, folder, "track_log").where(has_url() & (F.length("guid") > 0))
    visits = hits.select(F.substring("track_time", 1, 10).alias("date"), F.col("guid").alias("visitor"))
    add_visits(visits.where(parse_date("date").isNotNull()), path)
    report = rolling_visitors(spark, path, {"daily": 1, "weekly": 7, "monthly": 30})
    return report.withColumn("stickiness", F.col("daily") / F.col("monthly"))


def visitor_activity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every visitor's last day, active days and hits, each scored from 1 to 5 by the share of visitors
    with a smaller value."""
    log = read_table(spark, folder, "track_log").where(has_url() & (F.length("guid") > 0))
    hits = log.select("log_id", "guid", F.substring("track_time", 1, 10).alias("date")).distinct()
    days = hits.groupBy("guid", "date").agg(F.count(F.lit(1)).alias("n"))
    visitors = materialize(days.groupBy("guid").agg(
        F.max("date").alias("last_date"), F.count(F.lit(1)).alias("active_days"), F.sum("n").alias("hits")
    ))
    total = visitors.count()
    scored = visitors
    for value, score in (("last_date", "recency"), ("active_days", "frequency"), ("hits", "volume")):
        # Few values differ: even of hits, as many values as n take n * n / 2 hits.
        sizes = visitors.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
        below = F.sum("n").over(Window.orderBy(value)) - F.col("n")
        scored = scored.join(sizes.select(value, (F.floor(5 * below / F.lit(total)) + 1).cast("int").alias(score)), value)
    return scored.select("guid", "last_date", "active_days", "hits", "recency", "frequency", "volume")


def related_match_pages(spark: SparkSession, folder: str) -> DataFrame:
    """For each match page the five others that its visitors also open most, to link them on the page."""
    match = F.regexp_extract("url", "/match/([0-9]+)", 1)
    visits = read_table(spark, folder, "track_log").where(F.length("guid") > 0).select(match.alias("match"), "guid")
    return related_items(visits.where("match <> ''"), "match", "guid").withColumnRenamed("item", "match")


def frequent_visit_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of site sections that at least a tenth of all sessions pass through."""
    log = read_table(spark, folder, "track_log").where(has_url() & (F.length("session_id") > 0))
    hits = log.dropDuplicates(["log_id"]).select("session_id", "track_time", "log_id", url_section("url").alias("section"))
    found = frequent_paths(hits, "session_id", ["track_time", "log_id"], "section")
    return found.select(F.array_join("path", "/").alias("path"), F.size("path").alias("steps"), "sessions", "share")


# Reference answers in DuckDB SQL over the same tables, used by the tests.
CAMPAIGN_ACQUISITION_SQL = """
WITH h AS (SELECT DISTINCT ON (log_id) * FROM track_log WHERE url <> '' AND guid <> ''),
o AS (SELECT *, row_number() OVER (PARTITION BY guid ORDER BY track_time, log_id) AS place,
             max(track_time[:10]) OVER (PARTITION BY guid) AS last_day FROM h),
v AS (SELECT lower(nullif(regexp_extract(url, 'sale/([A-Za-z0-9]+)', 1), '')) AS campaign,
             last_day > track_time[:10] AS back FROM o WHERE place = 1)
SELECT campaign, count(*) AS visitors, count(*) FILTER (WHERE back) AS returned,
       count(*) FILTER (WHERE back) / count(*) AS return_rate FROM v GROUP BY campaign
"""

SECTION_FLOW_SQL = """
WITH h AS (SELECT DISTINCT ON (log_id) * FROM track_log WHERE url <> '' AND session_id <> ''),
s AS (SELECT session_id, track_time, log_id,
             lower(coalesce(split_part(regexp_replace(regexp_extract(url, '^[^?#]*'), '^.*?://', ''), '/', 2), '')) AS from_section
      FROM h),
m AS (SELECT from_section, lead(from_section) OVER (PARTITION BY session_id ORDER BY track_time, log_id) AS to_section FROM s)
SELECT from_section, to_section, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_section) AS share FROM m GROUP BY 1, 2
"""

LATE_HITS_REPORT_SQL = """
WITH h AS (SELECT DISTINCT ON (log_id) track_time[:10] AS date, guid, ds FROM track_log WHERE url <> ''),
g AS (SELECT date, count(*) AS missed_visitors FROM
        (SELECT date, guid FROM h WHERE guid <> '' GROUP BY ALL HAVING bool_and(ds > date)) GROUP BY date)
SELECT date, count(*) AS hits, count(*) FILTER (WHERE ds > date) AS late_hits,
       count(*) FILTER (WHERE ds > date) / count(*) AS late_share,
       coalesce(any_value(missed_visitors), 0) AS missed_visitors, max(ds) AS last_ds
FROM h LEFT JOIN g USING (date) GROUP BY date
"""

ACTIVE_VISITORS_REPORT_SQL = r"""
WITH v AS (SELECT DISTINCT substr(track_time, 1, 10) AS date, guid FROM track_log
           WHERE url <> '' AND guid <> '' AND regexp_full_match(substr(track_time, 1, 10), '\d{4}-\d{2}-\d{2}')
             AND try_cast(substr(track_time, 1, 10) AS DATE) IS NOT NULL),
d AS (SELECT DISTINCT date FROM v),
c AS (SELECT d.date, count(DISTINCT v.guid) FILTER (WHERE v.date = d.date) AS daily,
             count(DISTINCT v.guid) FILTER (WHERE v.date::DATE > d.date::DATE - 7) AS weekly, count(DISTINCT v.guid) AS monthly
      FROM d JOIN v ON v.date::DATE BETWEEN d.date::DATE - 29 AND d.date::DATE GROUP BY d.date)
SELECT date, daily, weekly, monthly, daily / monthly AS stickiness FROM c
"""

VISITOR_ACTIVITY_SCORES_SQL = """
WITH h AS (SELECT DISTINCT log_id, guid, substr(track_time, 1, 10) AS date FROM track_log WHERE url <> '' AND guid <> ''),
v AS (SELECT guid, max(date) AS last_date, count(DISTINCT date) AS active_days, count(*) AS hits FROM h GROUP BY guid),
r AS (SELECT *, rank() OVER (ORDER BY last_date) - 1 AS a, rank() OVER (ORDER BY active_days) - 1 AS b,
             rank() OVER (ORDER BY hits) - 1 AS c, count(*) OVER () AS n FROM v)
SELECT guid, last_date, active_days, hits, 1 + 5 * a // n AS recency, 1 + 5 * b // n AS frequency, 1 + 5 * c // n AS volume FROM r
"""

RELATED_MATCH_PAGES_SQL = """
WITH v AS (SELECT DISTINCT regexp_extract(url, '/match/([0-9]+)', 1) AS match, guid FROM track_log
           WHERE guid <> '' AND regexp_matches(url, '/match/[0-9]')),
n AS (SELECT match, count(*) AS n FROM v GROUP BY match),
p AS (SELECT a.match, b.match AS related, count(*) AS together FROM v a JOIN v b USING (guid)
      WHERE a.match <> b.match GROUP BY 1, 2 HAVING count(*) > 1),
s AS (SELECT p.*, together / (x.n + y.n - together) AS similarity
      FROM p JOIN n x ON x.match = p.match JOIN n y ON y.match = related)
SELECT match, row_number() OVER (PARTITION BY match ORDER BY similarity DESC, related) AS rank, related, together, similarity
FROM s QUALIFY rank <= 5
"""
