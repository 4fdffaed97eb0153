"""Streaming jobs run over a message table until it is drained, returning the final
result. Checkpoints and outputs live under the shared folder; pass ``checkpoint`` and
``sink`` to resume an earlier run instead of starting a new one."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.messages import visit_fields
from courtside.operators.sessions import inactivity_sessions
from courtside.session import fresh_path, use_utc
from courtside.sources.tables import read_table
from courtside.streaming import jobs
from courtside.streaming.frequent import SUMMARY, frequent_words, summary_writer
from courtside.streaming.live_totals import TOTALS, live_area_totals, timer_state
from courtside.streaming.sinks import batch_writer, check_jdbc_target, last_batch, latest_per_key, read_batches


def _paths(spark: SparkSession, name: str, checkpoint: str | None, sink: str | None) -> tuple[str, str]:
    return checkpoint or fresh_path(spark, "checkpoints", name), sink or fresh_path(spark, "streams", name)


def _source(spark: SparkSession, folder: str, table: str, ddl: str, source: str | None, max_files: int | None):
    use_utc(spark)
    return jobs.read_stream(spark, source or f"{folder.rstrip('/')}/{table}.parquet", ddl, max_files)


def stream_daily_area_sales(spark: SparkSession, folder: str, checkpoint: str | None = None, sink: str | None = None,
                            source: str | None = None, max_files: int | None = None) -> DataFrame:
    ckpt, out = _paths(spark, "daily_area_sales", checkpoint, sink)
    orders = jobs.valid_order_stream(_source(spark, folder, "order_messages", jobs.ORDER_DDL, source, max_files))
    jobs.run_to_end(jobs.daily_area_sales(orders), out, ckpt, "update")
    changes = read_batches(spark, out, "date STRING, area_id INT, amount BIGINT, orders BIGINT")
    return latest_per_key(changes, ["date", "area_id"])


def stream_sliding_area_sales(spark: SparkSession, folder: str, length: str = "10 seconds", slide: str = "2 seconds",
                              checkpoint: str | None = None, sink: str | None = None, source: str | None = None,
                              max_files: int | None = None, watermark: str | None = None) -> DataFrame:
    """Sliding-window sales. ``watermark`` (an event-time delay) lets closed windows
    leave the state store; orders later than it are then discarded."""
    ckpt, out = _paths(spark, "sliding_area_sales", checkpoint, sink)
    orders = jobs.valid_order_stream(
        _source(spark, folder, "order_messages", jobs.ORDER_DDL, source, max_files), event_delay=watermark
    )
    jobs.run_to_end(jobs.sliding_area_sales(orders, length, slide), out, ckpt, "update")
    changes = read_batches(
        spark, out, "window_start TIMESTAMP, window_end TIMESTAMP, area_id INT, amount BIGINT, orders BIGINT"
    )
    return latest_per_key(changes, ["window_start", "area_id"])


def stream_seeded_area_totals(spark: SparkSession, folder: str, checkpoint: str | None = None, sink: str | None = None,
                              source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per order message, the running total of its day and area, started from the opening
    amounts. The stream stores valid orders, each once, and totals are summed when they are
    read, so an order counts in its own place however late it comes."""
    ckpt, out = _paths(spark, "seeded_area_totals", checkpoint, sink)
    orders = jobs.valid_order_stream(_source(spark, folder, "order_messages", jobs.ORDER_DDL, source, max_files))
    jobs.run_to_end(jobs.area_orders(orders), out, ckpt, "append")
    stored = read_batches(spark, out, jobs.AREA_ORDERS_DDL).drop("batch_id")
    return jobs.seeded_area_totals(stored, read_table(spark, folder, "area_openings"))


def stream_live_area_totals(spark: SparkSession, folder: str, delay: str = "7 days", checkpoint: str | None = None,
                            sink: str | None = None, source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per order message, the running total of its day and area, written with the micro-batch that
    brings the message. Orders that come longer than ``delay`` after their own time are left out, and so the
    state of past days can go."""
    ckpt, out = _paths(spark, "live_area_totals", checkpoint, sink)
    orders = jobs.valid_order_stream(_source(spark, folder, "order_messages", jobs.ORDER_DDL, source, max_files), event_delay=delay)
    keyed = orders.withColumn("area_key", F.concat_ws("_", "date", F.col("area_id").cast("string")))
    with timer_state(spark):
        jobs.run_to_end(live_area_totals(keyed, read_table(spark, folder, "area_openings")), out, ckpt, "append")
    return read_batches(spark, out, TOTALS).drop("batch_id")


def stream_area_sales_alerts(spark: SparkSession, folder: str, threshold: int = 1000, checkpoint: str | None = None,
                             sink: str | None = None, source: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Per order message: the running total of its day and area (started from the opening
    amounts) and whether this message made the total reach ``threshold``."""
    totals = stream_seeded_area_totals(spark, folder, checkpoint, sink, source, max_files)
    crossed = (F.col("running_total") >= threshold) & (F.col("running_total") - F.col("amount") < threshold)
    return totals.withColumn("crossed", crossed)


def stream_daily_uv(spark: SparkSession, folder: str, checkpoint: str | None = None, sink: str | None = None,
                    source: str | None = None, max_files: int | None = None, state_days: str | None = None) -> DataFrame:
    ckpt, out = _paths(spark, "daily_uv", checkpoint, sink)
    visits = jobs.valid_visit_stream(_source(spark, folder, "visit_messages", jobs.VISIT_DDL, source, max_files))
    jobs.run_to_end(jobs.daily_uv(visits, state_days), out, ckpt, "update")
    return latest_per_key(read_batches(spark, out, "date STRING, uv BIGINT"), ["date"])


def stream_daily_uv_approx(spark: SparkSession, folder: str, checkpoint: str | None = None, sink: str | None = None,
                           source: str | None = None, max_files: int | None = None) -> DataFrame:
    ckpt, out = _paths(spark, "daily_uv_approx", checkpoint, sink)
    visits = jobs.valid_visit_stream(_source(spark, folder, "visit_messages", jobs.VISIT_DDL, source, max_files))
    jobs.run_to_end(jobs.daily_uv_sketch(visits), out, ckpt, "update")
    return latest_per_key(read_batches(spark, out, "date STRING, uv_approx BIGINT"), ["date"])


def stream_batch_word_count(spark: SparkSession, folder: str, checkpoint: str | None = None, sink: str | None = None,
                            source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Word counts per 2-second arrival interval, counted inside each micro-batch by
    ``foreachBatch`` (no aggregation state). An interval split across micro-batches is
    summed when the batches are read back."""
    ckpt, out = _paths(spark, "batch_word_count", checkpoint, sink)
    words = jobs.words(_source(spark, folder, "word_messages", jobs.WORD_DDL, source, max_files))
    write = batch_writer(out)
    jobs.run_to_end(words, out, ckpt, "append", foreach=lambda b, i: write(jobs.batch_word_counts(b), i))
    counts = read_batches(spark, out, "batch_start TIMESTAMP, word STRING, count BIGINT")
    return counts.groupBy("batch_start", "word").agg(F.sum("count").cast("bigint").alias("count"))


def stream_running_word_count(spark: SparkSession, folder: str, checkpoint: str | None = None, sink: str | None = None,
                              source: str | None = None, max_files: int | None = None) -> DataFrame:
    ckpt, out = _paths(spark, "running_word_count", checkpoint, sink)
    words = jobs.words(_source(spark, folder, "word_messages", jobs.WORD_DDL, source, max_files))
    jobs.run_to_end(jobs.running_word_counts(words), out, ckpt, "complete")
    return last_batch(read_batches(spark, out, "word STRING, count BIGINT"))


def stream_frequent_words(spark: SparkSession, folder: str, share: float = 0.01, error: float = 0.001,
                          checkpoint: str | None = None, sink: str | None = None, source: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Words that make up ``share`` of the stream so far, from a summary whose size depends on the
    allowed ``error`` alone. Counts are within ``error`` of the total."""
    ckpt, out = _paths(spark, "frequent_words", checkpoint, sink)
    words = jobs.words(_source(spark, folder, "word_messages", jobs.WORD_DDL, source, max_files))
    jobs.run_to_end(words, out, ckpt, "append", foreach=summary_writer(out, round(2 / error)))
    return frequent_words(last_batch(read_batches(spark, out, SUMMARY)), share, error)


def stream_visit_sessions(spark: SparkSession, folder: str, gap: str = "30 minutes", checkpoint: str | None = None,
                          sink: str | None = None, source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Sessions per visitor, split where a visitor pauses for more than ``gap``.

    The stream stores valid visits, each once, and sessions are cut when they are read. So a
    message counts at its own time however late it comes, and may join two sessions."""
    ckpt, out = _paths(spark, "visit_sessions", checkpoint, sink)
    messages = jobs.drop_replays(_source(spark, folder, "visit_messages", jobs.VISIT_DDL, source, max_files))
    visit = visit_fields(F.regexp_replace("value", ",+$", ""))
    visits = messages.select(visit.alias("v")).where("v.reason IS NULL").select("v.guid", "v.visit_time", "v.url")
    jobs.run_to_end(visits, out, ckpt, "append")
    return inactivity_sessions(read_batches(spark, out, "guid STRING, visit_time TIMESTAMP, url STRING"), gap)


SALES_COLUMNS = ["msg_offset", "area_id", "order_id", "amount", "order_time"]


def stream_sales_to_database(spark: SparkSession, folder: str, url: str | None = None, table: str = "order_sales",
                             properties: dict | None = None, checkpoint: str | None = None, sink: str | None = None,
                             source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Parsed orders appended batch by batch to a table; a replayed batch replaces its
    earlier rows. With ``url`` the target is a JDBC table (round trips of 1,000 rows);
    without it the same batch-keyed writes go to a Parquet table under the shared folder."""
    from courtside.streaming.sinks import jdbc_batch_writer

    ckpt, out = _paths(spark, "sales_to_database", checkpoint, sink)
    orders = jobs.valid_order_stream(_source(spark, folder, "order_messages", jobs.ORDER_DDL, source, max_files))
    rows = orders.select(*SALES_COLUMNS)
    check_jdbc_target(rows, table)
    if url:
        run_id = hashlib.md5(ckpt.encode()).hexdigest()
        jobs.run_to_end(rows, out, ckpt, "append", foreach=jdbc_batch_writer(url, table, run_id, properties))
        written = spark.read.jdbc(url, table, properties=properties or {})
        return written.where(F.col("run_id") == run_id).select(*SALES_COLUMNS)
    jobs.run_to_end(rows, out, ckpt, "append")
    ddl = "msg_offset BIGINT, area_id INT, order_id INT, amount INT, order_time TIMESTAMP"
    return read_batches(spark, out, ddl).select(*SALES_COLUMNS)


# Reference answers in DuckDB SQL over the same tables, used by the tests.
_VALID = r"""
WITH m AS (SELECT DISTINCT ON (msg_offset) * FROM order_messages ORDER BY msg_offset),
p AS (SELECT msg_offset, arrival_ts, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM m),
v AS (
  SELECT msg_offset, arrival_ts, CAST(trim(f[1]) AS INTEGER) AS area_id, CAST(trim(f[2]) AS INTEGER) AS order_id,
         CAST(trim(f[3]) AS INTEGER) AS amount, strptime(f[4], '%Y-%m-%d %H:%M:%S') AS order_time,
         substr(f[4], 1, 10) AS date
  FROM p
  WHERE len(f) = 4 AND regexp_matches(f[1], '^\s*[0-9]+\s*$') AND regexp_matches(f[2], '^\s*[0-9]+\s*$')
    AND regexp_matches(f[3], '^\s*[0-9]+\s*$')
    AND regexp_matches(f[4], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL)
"""

STREAM_DAILY_AREA_SALES_SQL = _VALID + """
SELECT date, area_id, CAST(sum(amount) AS BIGINT) AS amount, count(*) AS orders FROM v GROUP BY 1, 2
"""

STREAM_SLIDING_AREA_SALES_SQL = _VALID + """,
w AS (SELECT area_id, amount, epoch(order_time)::BIGINT AS t FROM v),
x AS (SELECT area_id, amount, (t // 2) * 2 - k * 2 AS s FROM w, range(0, 5) r(k))
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 10) * 1000000) AS window_end,
       area_id, CAST(sum(amount) AS BIGINT) AS amount, count(*) AS orders
FROM x GROUP BY s, area_id
"""

STREAM_SEEDED_AREA_TOTALS_SQL = _VALID + """,
k AS (SELECT msg_offset, date || '_' || CAST(area_id AS VARCHAR) AS area_key, amount, arrival_ts FROM v)
SELECT msg_offset, k.area_key, amount,
       CAST(coalesce(o.opening_amount, 0)
            + sum(amount) OVER (PARTITION BY k.area_key ORDER BY arrival_ts, msg_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM k LEFT JOIN area_openings o ON o.area_key = k.area_key
"""

STREAM_AREA_SALES_ALERTS_SQL = f"""
WITH t AS ({STREAM_SEEDED_AREA_TOTALS_SQL})
SELECT msg_offset, area_key, amount, running_total,
       running_total >= 1000 AND running_total - amount < 1000 AS crossed
FROM t
"""

_VISITS = r"""
WITH p AS (SELECT string_split(value, ',') AS f FROM visit_messages),
v AS (SELECT substr(f[1], 1, 10) AS date, f[2] AS guid FROM p
      WHERE len(f) = 3 AND length(f[2]) > 0
        AND regexp_matches(f[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
        AND try_strptime(f[1], '%Y-%m-%d %H:%M:%S') IS NOT NULL)
"""

STREAM_DAILY_UV_SQL = _VISITS + "SELECT date, count(DISTINCT guid) AS uv FROM v GROUP BY date"

STREAM_RUNNING_WORD_COUNT_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_offset) * FROM word_messages ORDER BY msg_offset),
w AS (SELECT unnest(string_split(value, ' ')) AS word FROM m)
SELECT word, count(*) AS count FROM w WHERE length(word) > 0 GROUP BY word
"""

STREAM_BATCH_WORD_COUNT_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_offset) * FROM word_messages ORDER BY msg_offset),
w AS (SELECT make_timestamp((epoch_us(arrival_ts) // 2000000) * 2000000) AS batch_start,
             unnest(string_split(value, ' ')) AS word FROM m)
SELECT batch_start, word, count(*) AS count FROM w WHERE length(word) > 0 GROUP BY 1, 2
"""

STREAM_SALES_TO_DATABASE_SQL = _VALID + """
SELECT msg_offset, area_id, order_id, amount, order_time FROM v
"""

STREAM_VISIT_SESSIONS_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_offset) string_split(rtrim(value, ','), ',') AS f FROM visit_messages),
v AS (SELECT f[2] AS guid, try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS visit_time, f[3] AS url FROM m
      WHERE len(f) = 3 AND f[2] <> '' AND regexp_full_match(f[1], '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')),
o AS (SELECT *, lag(visit_time) OVER (PARTITION BY guid ORDER BY visit_time) AS prev FROM v WHERE visit_time IS NOT NULL),
s AS (SELECT *, count(*) FILTER (WHERE prev IS NULL OR visit_time > prev + INTERVAL 30 MINUTE)
                OVER (PARTITION BY guid ORDER BY visit_time) AS n FROM o)
SELECT guid, min(visit_time) AS session_start, max(visit_time) AS session_end, count(*) AS visits, count(DISTINCT url) AS pages
FROM s GROUP BY guid, n
"""
