"""Click-log jobs over ``track_log`` (typed hits) and ``track_lines`` (raw text lines)."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.messages import track_line_fields
from courtside.functions.times import parse_date
from courtside.functions.urls import TOPIC_PREFIX, first_match, register_url_functions
from courtside.operators import clickstream as ops
from courtside.session import fresh_path, shared_path, use_utc
from courtside.sources.bucketed import write_bucketed
from courtside.sources.files import scan_numbered_lines
from courtside.sources.partitioned import DAILY_VISIT_DDL, ensure_table, overwrite_partitions
from courtside.sources.sql_scripts import packaged_script, run_sql_script
from courtside.sources.tables import read_table

TRACK_COLUMNS = ["url", "guid", "session_id", "track_time", "ds", "hour"]
TRACK_HITS_DDL = "url STRING, guid STRING, session_id STRING, track_time STRING, ds STRING, hour STRING"


def _track_log(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "track_log")


def _first_day(track_log: DataFrame) -> str:
    return track_log.agg(F.min("ds")).first()[0]


def _daily_visit_table(spark: SparkSession, table: str | None, location: str | None) -> str:
    table = table or "daily_visit"
    location = location or shared_path(spark, "tables", table)
    ensure_table(spark, table, DAILY_VISIT_DDL, ["date"], location)
    return table


def daily_visit_report(
    spark: SparkSession,
    folder: str,
    day: str | None = None,
    hour: str | None = None,
    table: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Runs the stored daily visit script for ``day`` (and ``hour`` if given), replacing
    that date's partition of the report table, and returns the partition.

    The script filters on the ``ds`` (and ``hour``) partition columns, so on a
    partitioned log only that day's files are read. Without ``day`` the first day of
    the log is reported."""
    log = _track_log(spark, folder)
    day = day or _first_day(log)
    table = _daily_visit_table(spark, table, location)
    run_sql_script(
        spark, packaged_script("daily_visit.sql"), {"table": table, "date": day, "hour": hour}, track_log=log
    )
    return spark.table(table).where(F.col("date") == day).select("date", "pv", "uv", "second_num", "session_num")


def daily_visit_backfill(
    spark: SparkSession,
    folder: str,
    first_day: str | None = None,
    last_day: str | None = None,
    table: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Runs the daily visit script once per day from ``first_day`` to ``last_day``
    (inclusive) and returns the report table for that range. Each run replaces one
    date partition, so repeating a backfill changes nothing. Defaults: the log's span."""
    log = _track_log(spark, folder)
    if first_day is None or last_day is None:
        lo, hi = log.agg(F.min("ds"), F.max("ds")).first()
        first_day, last_day = first_day or lo, last_day or hi
    table = _daily_visit_table(spark, table, location)
    script = packaged_script("daily_visit.sql")
    days = spark.sql(
        "SELECT explode(sequence(to_date(:a), to_date(:b))) AS d", args={"a": first_day, "b": last_day}
    ).collect()
    for row in days:
        run_sql_script(spark, script, {"table": table, "date": str(row.d), "hour": None}, track_log=log)
    return (
        spark.table(table)
        .where(F.col("date").between(first_day, last_day))
        .select("date", "pv", "uv", "second_num", "session_num")
    )


def daily_visit_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """The daily visit report for every ``ds`` of the log in one aggregation plan, without
    writing the report table (the backfill gives the same rows, one partition per day)."""
    log = _track_log(spark, folder).where(ops.has_url())
    return ops.daily_visit(log.select(F.col("ds").alias("date"), "session_id", "guid"))


def parsed_track_lines(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    """Log lines with the decoded struct ``f`` of each, from the text files at ``source`` or
    from the folder's table of lines."""
    use_utc(spark)
    lines = scan_numbered_lines(spark, source) if source else read_table(spark, folder, "track_lines")
    return lines.withColumn("f", track_line_fields("line"))


def daily_visit_from_lines(spark: SparkSession, folder: str, report_path: str | None = None,
                           source: str | None = None) -> DataFrame:
    """Daily visit report from raw tab-separated lines, per calendar day of track time.

    Malformed lines (blank, under 18 fields, an invalid day) are dropped and their count
    is written to a one-row report table at ``report_path``."""
    lines = parsed_track_lines(spark, folder, source)
    day = parse_date(F.substring("f.track_time_text", 1, 10))
    good = (~F.col("f.blank")) & (F.col("f.n_fields") >= 18) & day.isNotNull()
    hits = lines.select(
        good.alias("good"),
        F.substring("f.track_time_text", 1, 10).alias("date"),
        F.col("f.url").alias("url"),
        F.col("f.guid").alias("guid"),
        F.col("f.session_id").alias("session_id"),
    )
    report_path = report_path or fresh_path(spark, "reports", "daily_visit_from_lines")
    hits.agg(F.count_if(~F.col("good")).alias("malformed_lines")).write.mode("overwrite").parquet(report_path)
    return ops.daily_visit(hits.where(F.col("good") & (F.length("url") > 0)))


def parse_track_lines(spark: SparkSession, folder: str, quarantine_path: str | None = None,
                      source: str | None = None) -> DataFrame:
    """Good lines as typed hit rows; rejected lines go to a quarantine table with a reason."""
    lines = parsed_track_lines(spark, folder, source)
    quarantine_path = quarantine_path or fresh_path(spark, "quarantine", "track_lines")
    (
        lines.where(F.col("f.reason").isNotNull())
        .select("file_name", "line_no", "line", F.col("f.reason").alias("reason"))
        .write.mode("overwrite")
        .parquet(quarantine_path)
    )
    return lines.where(F.col("f.reason").isNull()).select(
        "file_name",
        "line_no",
        F.col("f.hit_id").alias("hit_id"),
        F.col("f.url").alias("url"),
        F.col("f.guid").alias("guid"),
        F.col("f.session_id").alias("session_id"),
        F.col("f.track_time").alias("track_time"),
    )


def load_track_partitions(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Loads good raw lines into a hit table partitioned by ds and hour of track time,
    replacing only the partitions present in the input. Empty urls are kept. Without
    ``path`` the table lives under the shared folder, one table per input folder."""
    lines = parsed_track_lines(spark, folder)
    ok = (~F.col("f.blank")) & (F.col("f.n_fields") >= 18) & F.col("f.track_time").isNotNull()
    hits = lines.where(ok).select(
        F.col("f.url").alias("url"),
        F.col("f.guid").alias("guid"),
        F.col("f.session_id").alias("session_id"),
        F.col("f.track_time_text").alias("track_time"),
        F.substring("f.track_time_text", 1, 10).alias("ds"),
        F.substring("f.track_time_text", 12, 2).alias("hour"),
    )
    path = path or shared_path(spark, "tables", "track_hits", hashlib.md5(folder.encode()).hexdigest()[:12])
    overwrite_partitions(hits, path, ["ds", "hour"])
    return spark.read.schema(TRACK_HITS_DDL).parquet(path).select(*TRACK_COLUMNS)


def daily_pv_uv(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_pv_uv(_track_log(spark, folder))


def daily_uv_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_uv_approx(_track_log(spark, folder))


def second_hop_rate(spark: SparkSession, folder: str) -> DataFrame:
    return ops.second_hop_rate(_track_log(spark, folder))


def campaign_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """PV and UV per day and campaign, written in SQL with the ``sale_name`` function."""
    log = _track_log(spark, folder)
    register_url_functions(spark)
    return spark.sql(
        "SELECT substring(track_time, 1, 10) AS date, sale_name(url) AS campaign, "
        "count(1) AS pv, count(DISTINCT guid) AS uv "
        "FROM {log} WHERE contains(url, 'sale') "
        "GROUP BY substring(track_time, 1, 10), sale_name(url)",
        log=log,
    )


def topic_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return ops.topic_traffic(_track_log(spark, folder))


def campaign_visitor_journeys(spark: SparkSession, folder: str) -> DataFrame:
    return ops.campaign_visitor_journeys(_track_log(spark, folder))


def topic_visitor_journeys(spark: SparkSession, folder: str, table: str | None = None, buckets: int = 16) -> DataFrame:
    """Every hit of the visitors who ever opened a topic page, from a log stored in buckets by visitor.

    ``table`` names that stored log; without it the log is stored anew. Any number of such lookups can
    then use it without shuffling it again."""
    if table is None:
        table = f"track_log_by_guid_{uuid.uuid4().hex[:12]}"
        log = _track_log(spark, folder).select("log_id", "guid", "session_id", "track_time", "url")
        write_bucketed(ops.with_part(log), table, ["guid", "part"], buckets, shared_path(spark, "tables", table))
    log = spark.table(table)
    return ops.hits_of(log, log.where(F.col("url").rlike(f"{TOPIC_PREFIX}/[A-Za-z0-9]+") & (F.length("guid") > 0)).select("guid"))


def session_durations(spark: SparkSession, folder: str) -> DataFrame:
    return ops.session_durations(_track_log(spark, folder))


def weekly_visit_report(spark: SparkSession, folder: str) -> DataFrame:
    return ops.weekly_visit_report(_track_log(spark, folder))


def province_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return ops.province_daily_traffic(_track_log(spark, folder))


def hourly_traffic_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ops.hourly_traffic_profile(_track_log(spark, folder))


def visitor_return_rate(spark: SparkSession, folder: str, within_days: int = 7) -> DataFrame:
    return ops.visitor_return_rate(_track_log(spark, folder), within_days)


def referer_campaign_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return ops.referer_campaign_traffic(_track_log(spark, folder))


def session_entry_pages(spark: SparkSession, folder: str) -> DataFrame:
    return ops.session_entry_pages(_track_log(spark, folder))


# Default url patterns for hit tagging: match, news and video pages with their ids.
URL_PATTERNS = {"match_tag": "match/[0-9]+", "news_tag": "news/[0-9]+", "video_tag": "video/[0-9]+"}


def url_pattern_tags(spark: SparkSession, folder: str, patterns: dict[str, str] | None = None) -> DataFrame:
    """One row per hit id with the first match of each url pattern, lower-cased."""
    patterns = patterns or URL_PATTERNS
    log = _track_log(spark, folder).select("log_id", "url").dropDuplicates(["log_id"])
    return log.select("log_id", *[first_match("url", p).alias(name) for name, p in patterns.items()])


# Reference answers in DuckDB SQL over the same tables, used by the tests.
DAILY_VISIT_REPORT_SQL = """
WITH s AS (
  SELECT ds, session_id, max(guid) AS guid, count(*) AS hits
  FROM track_log
  WHERE ds = (SELECT min(ds) FROM track_log) AND url IS NOT NULL AND length(url) > 0
  GROUP BY ds, session_id)
SELECT ds AS date, CAST(sum(hits) AS BIGINT) AS pv, count(DISTINCT guid) AS uv,
       count(*) FILTER (WHERE hits >= 2) AS second_num, count(*) AS session_num
FROM s GROUP BY ds
"""

DAILY_VISIT_BACKFILL_SQL = """
WITH s AS (
  SELECT ds, session_id, max(guid) AS guid, count(*) AS hits
  FROM track_log WHERE url IS NOT NULL AND length(url) > 0
  GROUP BY ds, session_id)
SELECT ds AS date, CAST(sum(hits) AS BIGINT) AS pv, count(DISTINCT guid) AS uv,
       count(*) FILTER (WHERE hits >= 2) AS second_num, count(*) AS session_num
FROM s GROUP BY ds
"""

_LINES_CTE = r"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\t+$', '') AS s FROM track_lines),
p AS (
  SELECT file_name, line_no, s, string_split(s, chr(9)) AS f FROM l),
q AS (
  SELECT file_name, line_no, regexp_matches(s, '^\s*$') AS blank, len(f) AS n,
         f[1] AS hit_id, f[2] AS url, f[6] AS guid, f[11] AS session_id, f[18] AS tt
  FROM p)
"""

DAILY_VISIT_FROM_LINES_SQL = _LINES_CTE + """,
g AS (
  SELECT substr(tt, 1, 10) AS date, session_id, guid FROM q
  WHERE NOT blank AND n >= 18 AND length(url) > 0
    AND regexp_matches(substr(tt, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    AND try_strptime(substr(tt, 1, 10), '%Y-%m-%d') IS NOT NULL),
s AS (SELECT date, session_id, max(guid) AS guid, count(*) AS hits FROM g GROUP BY date, session_id)
SELECT date, CAST(sum(hits) AS BIGINT) AS pv, count(DISTINCT guid) AS uv,
       count(*) FILTER (WHERE hits >= 2) AS second_num, count(*) AS session_num
FROM s GROUP BY date
"""

PARSE_TRACK_LINES_SQL = _LINES_CTE + """
SELECT file_name, line_no, hit_id, url, guid, session_id,
       strptime(tt, '%Y-%m-%d %H:%M:%S') AS track_time
FROM q
WHERE NOT blank AND n >= 18 AND length(url) > 0
  AND regexp_matches(tt, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
  AND try_strptime(tt, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

LOAD_TRACK_PARTITIONS_SQL = _LINES_CTE + """
SELECT url, guid, session_id, tt AS track_time, substr(tt, 1, 10) AS ds, substr(tt, 12, 2) AS hour
FROM q
WHERE NOT blank AND n >= 18
  AND regexp_matches(tt, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
  AND try_strptime(tt, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

DAILY_PV_UV_SQL = """
SELECT substr(track_time, 1, 10) AS date, count(*) AS pv,
       count(DISTINCT CASE WHEN length(guid) > 0 THEN guid END) AS uv
FROM track_log WHERE url IS NOT NULL AND length(url) > 0
GROUP BY 1
"""

SECOND_HOP_RATE_SQL = """
WITH s AS (
  SELECT substr(track_time, 1, 10) AS date, session_id, count(*) AS hits
  FROM track_log WHERE url IS NOT NULL AND length(url) > 0 AND length(session_id) > 0
  GROUP BY 1, 2)
SELECT date, count(*) FILTER (WHERE hits >= 2) AS second_num, count(*) AS session_num,
       (count(*) FILTER (WHERE hits >= 2))::DOUBLE / count(*) AS second_rate
FROM s GROUP BY date
"""

CAMPAIGN_TRAFFIC_SQL = """
SELECT substr(track_time, 1, 10) AS date,
       CASE WHEN regexp_matches(url, 'sale/[A-Za-z0-9]+')
            THEN lower(substr(regexp_extract(url, 'sale/[A-Za-z0-9]+'), 6)) END AS campaign,
       count(*) AS pv, count(DISTINCT guid) AS uv
FROM track_log WHERE contains(url, 'sale')
GROUP BY 1, 2
"""

TOPIC_TRAFFIC_SQL = """
SELECT substr(track_time, 1, 10) AS date,
       CASE WHEN regexp_matches(url, 'zhuanti/[A-Za-z0-9]+')
            THEN lower(substr(regexp_extract(url, 'zhuanti/[A-Za-z0-9]+'), 9)) END AS topic,
       count(*) AS pv, count(DISTINCT guid) AS uv
FROM track_log WHERE contains(url, 'zhuanti')
GROUP BY 1, 2
"""

CAMPAIGN_VISITOR_JOURNEYS_SQL = """
SELECT log_id, guid, session_id, track_time, url FROM track_log
WHERE guid IN (SELECT guid FROM track_log
               WHERE regexp_matches(url, 'sale/[A-Za-z0-9]+') AND length(guid) > 0)
"""

TOPIC_VISITOR_JOURNEYS_SQL = CAMPAIGN_VISITOR_JOURNEYS_SQL.replace("sale/", "zhuanti/")

SESSION_DURATIONS_SQL = """
WITH h AS (
  SELECT session_id, guid, strptime(track_time, '%Y-%m-%d %H:%M:%S') AS ts FROM track_log
  WHERE length(session_id) > 0 AND url IS NOT NULL AND length(url) > 0
    AND regexp_matches(track_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND try_strptime(track_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT session_id, count(*) AS hits, count(DISTINCT guid) AS guids, min(ts) AS first_time,
       max(ts) AS last_time, CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS duration_s
FROM h GROUP BY session_id
"""

WEEKLY_VISIT_REPORT_SQL = """
WITH h AS (
  SELECT try_strptime(substr(track_time, 1, 10), '%Y-%m-%d')::DATE AS day, guid FROM track_log
  WHERE url IS NOT NULL AND length(url) > 0
    AND regexp_matches(substr(track_time, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')),
w AS (SELECT day - CAST((dayofweek(day) + 6) % 7 AS INTEGER) AS week_start, guid FROM h WHERE day IS NOT NULL)
SELECT week_start, week_start + 6 AS week_end,
       CAST(floor((dayofyear(week_start + CAST(6 - dayofweek(week_start) AS INTEGER)) - 1) / 7) + 1 AS INTEGER) AS week_of_year,
       count(*) AS pv, count(DISTINCT CASE WHEN length(guid) > 0 THEN guid END) AS uv
FROM w GROUP BY week_start
"""

URL_PATTERN_TAGS_SQL = """
SELECT DISTINCT log_id,
  CASE WHEN url IS NULL OR trim(url) = '' OR NOT regexp_matches(url, 'match/[0-9]+') THEN NULL
       ELSE lower(regexp_extract(url, 'match/[0-9]+')) END AS match_tag,
  CASE WHEN url IS NULL OR trim(url) = '' OR NOT regexp_matches(url, 'news/[0-9]+') THEN NULL
       ELSE lower(regexp_extract(url, 'news/[0-9]+')) END AS news_tag,
  CASE WHEN url IS NULL OR trim(url) = '' OR NOT regexp_matches(url, 'video/[0-9]+') THEN NULL
       ELSE lower(regexp_extract(url, 'video/[0-9]+')) END AS video_tag
FROM track_log
"""

PROVINCE_DAILY_TRAFFIC_SQL = """
SELECT substr(track_time, 1, 10) AS date, province_id, count(*) AS pv,
       count(DISTINCT CASE WHEN length(guid) > 0 THEN guid END) AS uv
FROM track_log WHERE url IS NOT NULL AND length(url) > 0
GROUP BY 1, 2
"""

HOURLY_TRAFFIC_PROFILE_SQL = r"""
WITH h AS (
  SELECT strptime(track_time, '%Y-%m-%d %H:%M:%S') AS ts, guid FROM track_log
  WHERE url IS NOT NULL AND length(url) > 0
    AND regexp_matches(track_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND try_strptime(track_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS pv,
       count(DISTINCT CASE WHEN length(guid) > 0 THEN guid END) AS uv, count(DISTINCT CAST(ts AS DATE)) AS days
FROM h GROUP BY 1
"""

VISITOR_RETURN_RATE_SQL = r"""
WITH v AS (
  SELECT DISTINCT guid, try_strptime(substr(track_time, 1, 10), '%Y-%m-%d')::DATE AS day FROM track_log
  WHERE url IS NOT NULL AND length(url) > 0 AND length(guid) > 0
    AND regexp_matches(substr(track_time, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')),
r AS (
  SELECT day, EXISTS (SELECT 1 FROM v w WHERE w.guid = v.guid AND w.day > v.day AND w.day <= v.day + 7) AS returned
  FROM v WHERE day IS NOT NULL)
SELECT day, count(*) AS visitors, count(*) FILTER (WHERE returned) AS returned,
       (count(*) FILTER (WHERE returned))::DOUBLE / count(*) AS return_rate
FROM r GROUP BY day
"""

REFERER_CAMPAIGN_TRAFFIC_SQL = """
SELECT substr(track_time, 1, 10) AS date,
       CASE WHEN regexp_matches(referer, 'sale/[A-Za-z0-9]+')
            THEN lower(substr(regexp_extract(referer, 'sale/[A-Za-z0-9]+'), 6)) END AS campaign,
       count(*) AS pv, count(DISTINCT guid) AS uv
FROM track_log WHERE contains(referer, 'sale')
GROUP BY 1, 2
"""

SESSION_ENTRY_PAGES_SQL = """
WITH f AS (
  SELECT substr(track_time, 1, 10) AS date, session_id, arg_min(url, (track_time, log_id)) AS entry_url
  FROM track_log WHERE url IS NOT NULL AND length(url) > 0 AND length(session_id) > 0
  GROUP BY 1, 2)
SELECT date, entry_url, count(*) AS sessions FROM f GROUP BY 1, 2
"""
