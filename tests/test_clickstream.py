import pytest

from courtside.plans import clickstream as plans
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("daily_visit_report", plans.DAILY_VISIT_REPORT_SQL),
    ("daily_visit_from_lines", plans.DAILY_VISIT_FROM_LINES_SQL),
    ("parse_track_lines", plans.PARSE_TRACK_LINES_SQL),
    ("load_track_partitions", plans.LOAD_TRACK_PARTITIONS_SQL),
    ("daily_pv_uv", plans.DAILY_PV_UV_SQL),
    ("second_hop_rate", plans.SECOND_HOP_RATE_SQL),
    ("campaign_traffic", plans.CAMPAIGN_TRAFFIC_SQL),
    ("topic_traffic", plans.TOPIC_TRAFFIC_SQL),
    ("campaign_visitor_journeys", plans.CAMPAIGN_VISITOR_JOURNEYS_SQL),
    ("topic_visitor_journeys", plans.TOPIC_VISITOR_JOURNEYS_SQL),
    ("session_durations", plans.SESSION_DURATIONS_SQL),
    ("weekly_visit_report", plans.WEEKLY_VISIT_REPORT_SQL),
    ("url_pattern_tags", plans.URL_PATTERN_TAGS_SQL),
    ("province_daily_traffic", plans.PROVINCE_DAILY_TRAFFIC_SQL),
    ("hourly_traffic_profile", plans.HOURLY_TRAFFIC_PROFILE_SQL),
    ("visitor_return_rate", plans.VISITOR_RETURN_RATE_SQL),
    ("referer_campaign_traffic", plans.REFERER_CAMPAIGN_TRAFFIC_SQL),
    ("session_entry_pages", plans.SESSION_ENTRY_PAGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, scale):
    folder = data_dir(scale) if scale != "odd" else data_dir("odd")
    assert_same(getattr(plans, name)(spark, folder), folder, sql)


def test_backfill_is_repeatable(spark, scratch):
    folder = data_dir("sf0.001")
    kw = dict(table="dv_backfill_test", location=f"{scratch}/dv")
    first = plans.daily_visit_backfill(spark, folder, "2027-12-27", "2028-01-03", **kw).collect()
    again = plans.daily_visit_backfill(spark, folder, "2027-12-27", "2028-01-03", **kw).collect()
    assert sorted(first) == sorted(again)
    assert_same(
        plans.daily_visit_backfill(spark, folder, "2027-12-27", "2028-01-03", **kw),
        folder,
        plans.DAILY_VISIT_BACKFILL_SQL.replace("WHERE url", "WHERE ds BETWEEN '2027-12-27' AND '2028-01-03' AND url"),
    )


def test_report_keeps_other_dates_and_reads_one_partition(spark, scratch):
    folder = data_dir("sf0.001")
    kw = dict(table="dv_report_test", location=f"{scratch}/dv")
    plans.daily_visit_report(spark, folder, day="2027-12-28", **kw)
    plans.daily_visit_report(spark, folder, day="2027-12-29", **kw)
    plans.daily_visit_report(spark, folder, day="2027-12-29", hour="99", **kw)
    dates = {r.date for r in spark.table("dv_report_test").collect()}
    assert dates == {"2027-12-28"}


def test_missing_script_parameter_raises_before_spark():
    from courtside.sources.sql_scripts import bind_markers

    with pytest.raises(KeyError, match="hour"):
        bind_markers("SELECT * FROM t WHERE ds = ${date} AND hour = '${hour}'", {"date": "x"})
    text, args = bind_markers("SELECT * FROM t WHERE ds = '${date}'", {"date": "x", "other": 1})
    assert text == "SELECT * FROM t WHERE ds = :date" and args == {"date": "x"}


def test_load_track_partitions_replaces_only_written_partitions(spark, scratch):
    folder = data_dir("sf0.001")
    path = f"{scratch}/hits"
    spark.createDataFrame(
        [("u", "g", "s", "1999-01-01 00:00:00", "1999-01-01", "00")],
        "url string, guid string, session_id string, track_time string, ds string, hour string",
    ).write.partitionBy("ds", "hour").parquet(path)
    once = plans.load_track_partitions(spark, folder, path=path).collect()
    twice = plans.load_track_partitions(spark, folder, path=path).collect()
    assert sorted(once) == sorted(twice)
    assert any(r.ds == "1999-01-01" for r in twice)


def test_report_reads_only_its_partition_of_a_partitioned_log(spark, scratch):
    from courtside.sources.sql_scripts import bind_markers, load_script, packaged_script
    from courtside.sources.tables import read_table

    flat = data_dir("sf0.001")
    part = f"{scratch}/log"
    read_table(spark, flat, "track_log").write.partitionBy("ds", "hour").parquet(f"{part}/track_log.parquet")
    log = read_table(spark, part, "track_log")
    assert dict(log.dtypes)["ds"] == "string" and dict(log.dtypes)["hour"] == "string"
    text, args = bind_markers(load_script(packaged_script("daily_visit.sql")),
                              {"table": "dv_plan_test", "date": "2027-12-28", "hour": "05"})
    select = text[text.index("SELECT"):]
    plan = spark.sql("EXPLAIN FORMATTED " + select, args=args, track_log=log).first()[0]
    import re

    filters = re.search(r"PartitionFilters: \[(.*)\]", plan).group(1)
    assert re.search(r"\(ds#\d+ = 2027-12-28\)", filters) and re.search(r"\(hour#\d+ = 05\)", filters)
    kw = dict(table="dv_part_test", location=f"{scratch}/dv")
    from_parts = plans.daily_visit_report(spark, part, day="2027-12-28", **kw).collect()
    from_flat = plans.daily_visit_report(spark, flat, day="2027-12-28", table="dv_flat_test",
                                         location=f"{scratch}/dv2").collect()
    assert from_parts == from_flat and from_parts


def test_all_days_report_equals_backfill(spark):
    folder = data_dir("sf0.01")
    assert_same(plans.daily_visit_all_days(spark, folder), folder, plans.DAILY_VISIT_BACKFILL_SQL)


def test_lookups_do_not_move_a_bucketed_log(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were many visitors
    plan = plans.topic_visitor_journeys(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    log_side = plan[plan.index("SortMergeJoin") : plan.index("FileScan")]
    assert "Exchange" not in log_side and "Exchange" in plan
