import pytest
from pyspark.sql import functions as F

from courtside.plans import streams as plans
from tests.compare import assert_same, duckdb_rows
from tests.conftest import data_dir

CASES = [
    ("stream_daily_area_sales", plans.STREAM_DAILY_AREA_SALES_SQL),
    ("stream_sliding_area_sales", plans.STREAM_SLIDING_AREA_SALES_SQL),
    ("stream_seeded_area_totals", plans.STREAM_SEEDED_AREA_TOTALS_SQL),
    ("stream_daily_uv", plans.STREAM_DAILY_UV_SQL),
    ("stream_batch_word_count", plans.STREAM_BATCH_WORD_COUNT_SQL),
    ("stream_running_word_count", plans.STREAM_RUNNING_WORD_COUNT_SQL),
    ("stream_sales_to_database", plans.STREAM_SALES_TO_DATABASE_SQL),
    ("stream_area_sales_alerts", plans.STREAM_AREA_SALES_ALERTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_single_pass_matches_reference_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same(getattr(plans, name)(spark, folder), folder, sql)


def _split_by_arrival(spark, folder, table, target, parts):
    """Writes the table as ``parts`` files in arrival order, one append per file."""
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    ranked = df.withColumn("_k", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy("arrival_ts", "msg_offset")))
    for i in range(1, parts + 1):
        ranked.where(F.col("_k") == i).drop("_k").coalesce(1).write.mode("append").parquet(target)


@pytest.mark.parametrize("name,table,sql", [
    ("stream_daily_area_sales", "order_messages", plans.STREAM_DAILY_AREA_SALES_SQL),
    ("stream_seeded_area_totals", "order_messages", plans.STREAM_SEEDED_AREA_TOTALS_SQL),
    ("stream_daily_uv", "visit_messages", plans.STREAM_DAILY_UV_SQL),
    ("stream_running_word_count", "word_messages", plans.STREAM_RUNNING_WORD_COUNT_SQL),
    ("stream_live_area_totals", "order_messages", plans.STREAM_SEEDED_AREA_TOTALS_SQL),
    ("stream_batch_word_count", "word_messages", plans.STREAM_BATCH_WORD_COUNT_SQL),
    ("stream_sales_to_database", "order_messages", plans.STREAM_SALES_TO_DATABASE_SQL),
])
def test_stop_and_restart_equals_batch_answer(spark, scratch, name, table, sql):
    folder = data_dir("sf0.001")
    staged = f"{scratch}/staged"
    _split_by_arrival(spark, folder, table, staged, 4)
    files = sorted(__import__("glob").glob(f"{staged}/part-*.parquet"), key=__import__("os").path.getmtime)
    source = f"{scratch}/source"
    __import__("os").makedirs(source)
    kw = dict(checkpoint=f"{scratch}/ckpt", sink=f"{scratch}/sink", source=source, max_files=1)
    import os
    import shutil

    def stage(i, f):
        # The file source takes files in modification-time order; make it the arrival order.
        target = shutil.copy(f, source)
        os.utime(target, (1_800_000_000 + i, 1_800_000_000 + i))

    for i, f in enumerate(files[:2]):
        stage(i, f)
    getattr(plans, name)(spark, folder, **kw).collect()
    for i, f in enumerate(files[2:], start=2):
        stage(i, f)
    result = getattr(plans, name)(spark, folder, **kw)
    assert_same(result, folder, sql)


def test_approx_uv_within_bounds(spark):
    folder = data_dir("sf0.01")
    got = {r.date: r.uv_approx for r in plans.stream_daily_uv_approx(spark, folder).collect()}
    _, exact = duckdb_rows(folder, plans.STREAM_DAILY_UV_SQL)
    exact = dict(exact)
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert (got[d] == n) if n < 100 else abs(got[d] - n) <= 0.05 * n


def test_database_target_is_checked_before_start(spark):
    from courtside.streaming.sinks import check_jdbc_target

    df = spark.createDataFrame([(1, [1])], "a int, b array<int>")
    with pytest.raises(TypeError):
        check_jdbc_target(df.select("b"), "orders")
    with pytest.raises(ValueError):
        check_jdbc_target(df.select("a"), "orders; drop table x")
    check_jdbc_target(df.select("a"), "sales.orders")


def test_bounded_state_options_keep_in_order_results(spark, scratch):
    """With arrival-ordered input and generous bounds, bounding state changes nothing."""
    folder = data_dir("sf0.001")
    staged = f"{scratch}/staged"
    _split_by_arrival(spark, folder, "visit_messages", staged, 1)
    got = plans.stream_daily_uv(spark, folder, checkpoint=f"{scratch}/c1", sink=f"{scratch}/s1",
                                source=staged, state_days="400 days")
    assert_same(got, folder, plans.STREAM_DAILY_UV_SQL)
    got = plans.stream_sliding_area_sales(spark, folder, checkpoint=f"{scratch}/c2", sink=f"{scratch}/s2",
                                          watermark="400 days")
    assert_same(got, folder, plans.STREAM_SLIDING_AREA_SALES_SQL)


def test_replayed_batch_replaces_its_rows(spark, scratch):
    from courtside.streaming.sinks import batch_writer, read_batches

    write = batch_writer(f"{scratch}/sink")
    first = spark.createDataFrame([(1, 10), (2, 20)], "msg_offset bigint, amount int")
    write(first, 0)
    write(spark.createDataFrame([(3, 30)], "msg_offset bigint, amount int"), 1)
    write(first, 0)  # the same batch delivered again after a failure
    rows = sorted((r.msg_offset, r.batch_id) for r in read_batches(spark, f"{scratch}/sink", "msg_offset BIGINT, amount INT").collect())
    assert rows == [(1, 0), (2, 0), (3, 1)]


def test_messages_out_of_order_are_not_lost(spark, scratch):
    """Old files that come last, one per batch, give the totals of a single batch."""
    from pyspark.sql import functions as F

    from courtside.streaming import jobs

    orders = spark.read.parquet(f"{data_dir('sf0.001')}/order_messages.parquet")
    middle = orders.approxQuantile("msg_offset", [0.25, 0.5, 0.75], 0.0)
    part = sum((F.col("msg_offset") > m).cast("int") for m in middle)
    for i in (3, 2, 1, 0):
        orders.where(part == i).coalesce(1).write.mode("append").parquet(f"{scratch}/late")
    stream = jobs.read_stream(spark, f"{scratch}/late", jobs.ORDER_DDL, max_files_per_trigger=1)
    jobs.run_to_end(jobs.valid_order_stream(stream), f"{scratch}/out", f"{scratch}/state", "append")
    want = jobs.valid_order_stream(orders).count()
    got = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/out").count()
    assert got == want > 400
