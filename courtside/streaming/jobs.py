"""Streaming jobs. Each builds a streaming DataFrame from a message source and starts a
query whose output goes to a batch-id keyed sink (see ``sinks``). ``run_*`` helpers run
a job until the source is drained (``availableNow``) and return the folded result.

Replayed messages are dropped by their offset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.messages import message_words, order_fields, visit_fields
from courtside.operators.relational import running_sums
from courtside.streaming.sinks import batch_writer

ORDER_DDL = "msg_offset BIGINT, broker_partition INT, msg_key STRING, value STRING, arrival_ts TIMESTAMP"
VISIT_DDL = "msg_offset BIGINT, broker_partition INT, value STRING, arrival_ts TIMESTAMP"
WORD_DDL = "msg_offset BIGINT, value STRING, arrival_ts TIMESTAMP"


def _as_stream_path(spark: SparkSession, path: str) -> str:
    """The file stream source watches folders; a single file is given as a one-file glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, ddl: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or file) read as a stream, files in arrival order."""
    reader = spark.readStream.schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_as_stream_path(spark, path))


def read_broker_stream(spark: SparkSession, bootstrap: str, topic: str, **options) -> DataFrame:
    """A Kafka topic as the message table shape: msg_offset, broker_partition, msg_key,
    value (text), arrival_ts (the broker timestamp). Message keys are carried but unused.
    Needs the Kafka connector on the classpath."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .options(**options)
        .load()
    )
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("broker_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrival_ts"),
    )


def drop_replays(stream: DataFrame, delay: str | None = None) -> DataFrame:
    """Keeps one copy per msg_offset.

    By default every offset is remembered, so no message is lost however late it comes. With
    ``delay`` the state is bounded: copies are recognised by offset and arrival time, and messages
    that arrived longer than that before the latest one are dropped."""
    if delay is None:
        return stream.dropDuplicates(["msg_offset"])
    return stream.withWatermark("arrival_ts", delay).dropDuplicates(["msg_offset", "arrival_ts"])


def valid_order_stream(stream: DataFrame, event_delay: str | None = None) -> DataFrame:
    """Valid, de-duplicated orders.

    By default no message and no state is ever dropped. With ``event_delay`` there is a
    watermark on the order's own time: replays are dropped by (msg_offset, order_time),
    and orders later than the delay are discarded, so windowed state can expire too."""
    o = order_fields("value")
    src = stream if event_delay else drop_replays(stream)
    valid = (
        src.withColumn("o", o)
        .where(F.col("o.reason").isNull())
        .select(
            "msg_offset",
            F.col("o.area_id").alias("area_id"),
            F.col("o.order_id").alias("order_id"),
            F.col("o.amount").alias("amount"),
            F.col("o.order_time").alias("order_time"),
            F.substring("o.time_text", 1, 10).alias("date"),
            "arrival_ts",
        )
    )
    if event_delay:
        valid = valid.withWatermark("order_time", event_delay).dropDuplicates(["msg_offset", "order_time"])
    return valid


def daily_area_sales(orders: DataFrame) -> DataFrame:
    """Running amount and order count per (date, area); no state is ever dropped, so a
    late order still updates the day in its own time."""
    return orders.groupBy("date", "area_id").agg(
        F.sum("amount").cast("bigint").alias("amount"), F.count(F.lit(1)).alias("orders")
    )


def sliding_area_sales(orders: DataFrame, length: str = "10 seconds", slide: str = "2 seconds") -> DataFrame:
    """Amount per area over event-time windows ``length`` long every ``slide``.

    Each order lands in length/slide windows. When ``orders`` carries an event-time
    watermark (``valid_order_stream(..., event_delay=...)``), windows older than the
    watermark are closed and their state dropped."""
    return (
        orders.groupBy(F.window("order_time", length, slide).alias("w"), "area_id")
        .agg(F.sum("amount").cast("bigint").alias("amount"), F.count(F.lit(1)).alias("orders"))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "area_id", "amount", "orders"
        )
    )


AREA_ORDERS_DDL = "msg_offset BIGINT, area_key STRING, amount INT, arrival_ts TIMESTAMP"


def area_orders(orders: DataFrame) -> DataFrame:
    """Orders with the key of their day and area (``date_area``)."""
    key = F.concat_ws("_", "date", F.col("area_id").cast("string"))
    return orders.select("msg_offset", key.alias("area_key"), "amount", "arrival_ts")


def seeded_area_totals(orders: DataFrame, openings: DataFrame) -> DataFrame:
    """One row per order: the running total of its area key in order of arrival, started from
    the opening amount of that key (0 if none). Takes the stored rows of ``area_orders``.

    Totals run in one global order of all orders, so a busy area's day is spread over many tasks."""
    totals = running_sums(orders, "area_key", ["arrival_ts", "msg_offset"], "amount", "so_far")
    total = F.col("so_far") + F.coalesce("opening_amount", F.lit(0))
    return totals.join(openings, "area_key", "left").select("msg_offset", "area_key", "amount", total.cast("bigint").alias("running_total"))


def valid_visit_stream(stream: DataFrame) -> DataFrame:
    v = visit_fields("value")
    return (
        stream.withColumn("v", v)
        .where(F.col("v.reason").isNull())
        .select(F.substring("v.time_text", 1, 10).alias("date"), F.col("v.guid").alias("guid"), "msg_offset", "arrival_ts")
    )


def daily_uv(visits: DataFrame, state_days: str | None = None) -> DataFrame:
    """Exact distinct guids per day. Each (day, guid) is kept once in state; with
    ``state_days`` set, days older than the watermark on the day are dropped."""
    src = visits.withColumn("day_ts", F.to_timestamp("date", "yyyy-MM-dd"))
    if state_days:
        src = src.withWatermark("day_ts", state_days)
    return src.dropDuplicates(["day_ts", "date", "guid"]).groupBy("date").agg(F.count(F.lit(1)).alias("uv"))


def daily_uv_sketch(visits: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct guids per day; state is one fixed-size HLL sketch per day."""
    return visits.groupBy("date").agg(F.hll_sketch_estimate(F.hll_sketch_agg("guid", lg_k)).alias("uv_approx"))


def words(stream: DataFrame) -> DataFrame:
    return drop_replays(stream).select("arrival_ts", F.explode(message_words("value")).alias("word"))


def batch_word_counts(words_df: DataFrame, interval: str = "2 seconds") -> DataFrame:
    """Word counts per arrival interval, computed inside each micro-batch with no state."""
    return words_df.groupBy(F.window("arrival_ts", interval).start.alias("batch_start"), "word").agg(
        F.count(F.lit(1)).alias("count")
    )


def running_word_counts(words_df: DataFrame) -> DataFrame:
    return words_df.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start(df: DataFrame, sink_path: str, checkpoint: str, mode: str, foreach=None, available_now: bool = True):
    """Starts ``df`` with a batch-id keyed sink and returns the StreamingQuery."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(foreach or batch_writer(sink_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")
    return writer.start()


def run_to_end(df: DataFrame, sink_path: str, checkpoint: str, mode: str, foreach=None) -> None:
    q = start(df, sink_path, checkpoint, mode, foreach)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
