"""Click-log reports: page views (PV), unique visitors (UV), sessions, second-hop
rate, campaign and topic traffic, session lengths and weekly totals.

Every report is one or two chained aggregations. Spark plans each as a partial
(map-side) aggregate followed by one shuffle on the grouping key, so a hot key such
as a crawler's guid or the empty session id is collapsed before it is shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import materialize
from courtside.functions.times import parse_date, parse_datetime, week_monday, week_of_year
from courtside.functions.urls import CAMPAIGN_PREFIX, TOPIC_PREFIX, section_name

VISITOR_PARTS = 8


def has_url(url: str = "url"):
    return F.col(url).isNotNull() & (F.length(url) > 0)


def event_day(track_time: str = "track_time"):
    """The day of a hit: the first 10 characters of its time text."""
    return F.substring(track_time, 1, 10)


def daily_visit(log: DataFrame, date: str = "date", session: str = "session_id", guid: str = "guid") -> DataFrame:
    """Per day: pv, uv, second_num and session_num over sessions.

    Input rows are hits that already passed the url filter. Per (day, session) the hit
    count and the greatest guid are taken; then per day pv = sum of hits, uv = distinct
    session guids, second_num = sessions with two or more hits, session_num = sessions.
    """
    sessions = log.groupBy(date, session).agg(F.max(guid).alias("guid"), F.count(F.lit(1)).alias("hits"))
    return sessions.groupBy(F.col(date).alias("date")).agg(
        F.sum("hits").cast("bigint").alias("pv"),
        F.count_distinct("guid").alias("uv"),
        F.count_if(F.col("hits") >= 2).alias("second_num"),
        F.count(F.lit(1)).alias("session_num"),
    )


def daily_pv_uv(track_log: DataFrame) -> DataFrame:
    """Per day of event time: hits with a url (pv) and distinct non-empty guids (uv)."""
    return (
        track_log.where(has_url())
        .groupBy(event_day().alias("date"))
        .agg(
            F.count(F.lit(1)).alias("pv"),
            F.count_distinct(F.when(F.length("guid") > 0, F.col("guid"))).alias("uv"),
        )
    )


def daily_uv_approx(track_log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct non-empty guids per day from mergeable HLL sketches.

    Each task builds a fixed-size sketch per day, so state and shuffle volume stay
    bounded however many visitors a day has. With lg_k = 14 the relative error is
    about 0.8 %; small days are counted exactly by the sketch's list mode."""
    return (
        track_log.where(has_url() & (F.length("guid") > 0))
        .groupBy(event_day().alias("date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("guid", lg_k)).alias("uv_approx"))
    )


def second_hop_rate(track_log: DataFrame, min_hits: int = 2) -> DataFrame:
    """Per day: sessions, sessions with at least ``min_hits`` hits, and their share."""
    sessions = (
        track_log.where(has_url() & (F.length("session_id") > 0))
        .groupBy(event_day().alias("date"), "session_id")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    return (
        sessions.groupBy("date")
        .agg(
            F.count_if(F.col("hits") >= min_hits).alias("second_num"),
            F.count(F.lit(1)).alias("session_num"),
        )
        .withColumn("second_rate", F.col("second_num").cast("double") / F.col("session_num"))
    )


def section_traffic(track_log: DataFrame, prefix: str, name_col: str) -> DataFrame:
    """PV and UV per day and section name taken from urls holding ``prefix``.

    A url that holds the prefix but no '<prefix>/<name>' match falls in the null group."""
    return (
        track_log.where(F.col("url").contains(prefix))
        .groupBy(event_day().alias("date"), section_name("url", prefix).alias(name_col))
        .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("guid").alias("uv"))
    )


def campaign_traffic(track_log: DataFrame) -> DataFrame:
    return section_traffic(track_log, CAMPAIGN_PREFIX, "campaign")


def topic_traffic(track_log: DataFrame) -> DataFrame:
    return section_traffic(track_log, TOPIC_PREFIX, "topic")


def campaign_visitor_journeys(track_log: DataFrame) -> DataFrame:
    """Every hit of the visitors who ever opened a sale campaign page.

    The visitor set is written once, so the join's own shuffles feed it directly. Adaptive execution turns the join into a
    broadcast when the set's measured size is small and keeps a sort-merge join
    (with skew splitting for a crawler's guid) when it is not."""
    visitors = (
        track_log.where(F.col("url").rlike(f"{CAMPAIGN_PREFIX}/[A-Za-z0-9]+") & (F.length("guid") > 0))
        .select("guid")
        .distinct()
    )
    return track_log.join(materialize(visitors), "guid", "left_semi").select("log_id", "guid", "session_id", "track_time", "url")


def session_durations(track_log: DataFrame) -> DataFrame:
    """Per session id over all days: hits, distinct guids, first and last time, seconds between."""
    ts = parse_datetime("track_time")
    return (
        track_log.where(has_url() & (F.length("session_id") > 0) & ts.isNotNull())
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_distinct("guid").alias("guids"),
            F.min(ts).alias("first_time"),
            F.max(ts).alias("last_time"),
        )
        .withColumn("duration_s", F.unix_seconds("last_time") - F.unix_seconds("first_time"))
    )


def weekly_visit_report(track_log: DataFrame) -> DataFrame:
    """PV and UV per Monday-to-Sunday week, with the US week number of its Monday."""
    day = parse_date(event_day())
    return (
        track_log.where(has_url())
        .select(week_monday(day).alias("week_start"), "guid")
        .where(F.col("week_start").isNotNull())
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("pv"),
            F.count_distinct(F.when(F.length("guid") > 0, F.col("guid"))).alias("uv"),
        )
        .select(
            "week_start",
            F.date_add("week_start", 6).alias("week_end"),
            week_of_year("week_start").alias("week_of_year"),
            "pv",
            "uv",
        )
    )


def province_daily_traffic(track_log: DataFrame) -> DataFrame:
    """PV and UV (distinct non-empty guids) per day and province; a null province is its own group."""
    return (
        track_log.where(has_url())
        .groupBy(event_day().alias("date"), "province_id")
        .agg(
            F.count(F.lit(1)).alias("pv"),
            F.count_distinct(F.when(F.length("guid") > 0, F.col("guid"))).alias("uv"),
        )
    )


def hourly_traffic_profile(track_log: DataFrame) -> DataFrame:
    """PV, UV and active days per hour of day of the event time, over the whole log."""
    ts = parse_datetime("track_time")
    return (
        track_log.where(has_url() & ts.isNotNull())
        .groupBy(F.hour(ts).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("pv"),
            F.count_distinct(F.when(F.length("guid") > 0, F.col("guid"))).alias("uv"),
            F.count_distinct(F.to_date(ts)).alias("days"),
        )
    )


def visitor_return_rate(track_log: DataFrame, within_days: int = 7) -> DataFrame:
    """Per day: visitors (non-empty guid, url present) and how many of them come back on a
    later day within ``within_days``.

    Visits are first reduced to distinct (guid, day), so a visitor's window holds at most
    one row per day, and the next visit day comes from ``lead`` instead of pairing days."""
    day = parse_date(event_day())
    visits = (
        track_log.where(has_url() & (F.length("guid") > 0))
        .select("guid", day.alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    nxt = F.lead("day").over(Window.partitionBy("guid").orderBy("day"))
    back = visits.withColumn("returned", F.coalesce(F.datediff(nxt, F.col("day")) <= within_days, F.lit(False)))
    return (
        back.groupBy("day")
        .agg(F.count(F.lit(1)).alias("visitors"), F.count_if("returned").alias("returned"))
        .withColumn("return_rate", F.col("returned").cast("double") / F.col("visitors"))
    )


def referer_campaign_traffic(track_log: DataFrame) -> DataFrame:
    """PV and UV per day and campaign named in the referer: the traffic a sale page sends
    on. A referer holding 'sale' without a '<sale>/<name>' match is the null campaign."""
    return (
        track_log.where(F.col("referer").contains(CAMPAIGN_PREFIX))
        .groupBy(event_day().alias("date"), section_name("referer", CAMPAIGN_PREFIX).alias("campaign"))
        .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("guid").alias("uv"))
    )


def session_entry_pages(track_log: DataFrame) -> DataFrame:
    """Per day, the entry url of each session (its first hit with a url, by track time then
    log id) and how many sessions enter there. ``min_by`` is a partial aggregate, so a long
    session is reduced before its rows are shuffled."""
    first = (
        track_log.where(has_url() & (F.length("session_id") > 0))
        .groupBy(event_day().alias("date"), "session_id")
        .agg(F.min_by("url", F.struct("track_time", "log_id")).alias("entry_url"))
    )
    return first.groupBy("date", "entry_url").agg(F.count(F.lit(1)).alias("sessions"))


def with_part(log: DataFrame) -> DataFrame:
    """Deals every visitor's hits into parts, as a crawler's would not fit one bucket."""
    return log.withColumn("part", F.pmod(F.xxhash64("log_id"), F.lit(VISITOR_PARTS)).cast("int"))


def hits_of(log: DataFrame, visitors: DataFrame) -> DataFrame:
    """Every hit of the given visitors (``guid``). A log stored in buckets of ``guid`` and ``part`` stays
    where it is; only the visitors are moved to it, once for each part."""
    every = visitors.distinct().withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(VISITOR_PARTS - 1))))
    return log.join(every, ["guid", "part"], "left_semi").select("log_id", "guid", "session_id", "track_time", "url")
