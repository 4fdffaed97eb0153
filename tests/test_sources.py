import glob
import os

from courtside.sources import files
from courtside.sources.versioned import complete_versions, read_version, write_version


def test_text_and_delimited_fields(spark, scratch):
    path = f"{scratch}/lines"
    with open(path, "w", encoding="utf-8") as fh:
        # Lines made up for the test: a trailing separator, a bad number, a blank and a short line.
        fh.write("1|a|2.5|\n2|b|x\n\n3\n")
    lines = files.scan_text(spark, path)
    got = files.scan_delimited(lines, "|", {0: ("id", "int"), 1: ("name", "string"), 2: ("score", "double"), 3: ("extra", "string")}).collect()
    assert [tuple(x) for x in got] == [(1, "a", 2.5, ""), (2, "b", None, None), (None, None, None, None), (3, None, None, None)]


def test_csv_json_and_parquet_readers(spark, scratch):
    # A headerless CSV made up for the test, with a repeated header row and empty fields.
    with open(f"{scratch}/s.csv", "w") as fh:
        fh.write("1,u1,on\nid,usercode,val\n2,,\n")
    rows = files.scan_csv(spark, f"{scratch}/s.csv", "id STRING, usercode STRING, val STRING").collect()
    assert [tuple(x) for x in rows] == [("1", "u1", "on"), ("id", "usercode", "val"), ("2", None, None)]
    with open(f"{scratch}/p.json", "w") as fh:
        fh.write('{"name":"a","age":"30"}\n{"name":"b"}\n')
    people = files.scan_json(spark, f"{scratch}/p.json", "name STRING, age STRING").collect()
    assert [tuple(x) for x in people] == [("a", "30"), ("b", None)]
    spark.range(5).selectExpr("id * id AS sq").write.parquet(f"{scratch}/t")
    assert sorted(x.sq for x in files.scan_parquet(spark, f"{scratch}/t").collect()) == [0, 1, 4, 9, 16]


def test_single_file_export_replaces_earlier_output(spark, scratch):
    df = spark.range(100).repartition(4)
    files.export_delimited(df, f"{scratch}/out", single_file=True)
    files.export_delimited(df.limit(10), f"{scratch}/out", single_file=True)
    parts = glob.glob(f"{scratch}/out/part-*")
    assert len(parts) == 1
    assert len(open(parts[0]).read().splitlines()) == 10


def test_libsvm_round_trip_restores_zeros(spark, scratch):
    df = spark.createDataFrame([(1, [0.0, 2.5, 0.0, -1.0]), (0, [0.0, 0.0, 0.0, 0.0])], "label int, v array<double>")
    files.export_lines(files.to_libsvm_lines(df, "label", "v"), f"{scratch}/svm")
    text = sorted(open(p).read() for p in glob.glob(f"{scratch}/svm/part-*") if os.path.getsize(p))
    assert "1.0 2:2.5 4:-1.0\n" in "".join(text)
    back = sorted((x.label, tuple(x.features)) for x in files.scan_libsvm(spark, f"{scratch}/svm", 4).collect())
    assert back == [(0.0, (0.0, 0.0, 0.0, 0.0)), (1.0, (0.0, 2.5, 0.0, -1.0))]


def test_versions_merge_columns_and_skip_unfinished(spark, scratch):
    path = f"{scratch}/v"
    assert write_version(spark.createDataFrame([(1, "a")], "id int, x string"), path) == 0
    assert write_version(spark.createDataFrame([(2, "b", 7)], "id int, x string, y int"), path) == 1
    os.makedirs(f"{path}/version=2")
    spark.createDataFrame([(3, "c")], "id int, x string").write.parquet(f"{path}/version=2/unfinished")
    assert complete_versions(spark, path) == [0, 1]
    assert [tuple(x) for x in read_version(spark, path, 0).collect()] == [(1, "a", None)]
    assert [tuple(x) for x in read_version(spark, path).collect()] == [(2, "b", 7)]


def test_new_catalog_entry_sees_partitions_written_before(spark, scratch):
    from courtside.sources.partitioned import ensure_table, overwrite_partitions

    path = f"{scratch}/report"
    ensure_table(spark, "kept_report", "pv BIGINT, date STRING", ["date"], path)
    overwrite_partitions(spark.createDataFrame([(1, "2028-01-03")], "pv long, date string"), path, ["date"])
    spark.sql("DROP TABLE kept_report")
    ensure_table(spark, "kept_report", "pv BIGINT, date STRING", ["date"], path)
    assert [tuple(r) for r in spark.table("kept_report").collect()] == [(1, "2028-01-03")]
    spark.sql("DROP TABLE kept_report")


def test_log_lines_from_text_files_keep_their_numbers(spark, scratch):
    from courtside.plans.clickstream import daily_visit_from_lines, parse_track_lines

    def line(i):  # made up for the test
        return "\t".join([str(i), f"http://a/{i}", "", "", "", "g", "", "", "", "", f"s{i % 3}", "", "", "", "", "", "", "2028-01-03 10:00:00"])

    os.makedirs(f"{scratch}/logs")
    for name, n in (("a.log", 500), ("b.log", 20)):
        with open(f"{scratch}/logs/{name}", "w") as f:
            f.writelines(("" if i % 10 == 0 else line(i)) + "\n" for i in range(1, n + 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")  # many blocks of one file
    try:
        got = parse_track_lines(spark, scratch, f"{scratch}/bad", source=f"{scratch}/logs").collect()
        days = daily_visit_from_lines(spark, scratch, source=f"{scratch}/logs").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.file_name, r.line_no) for r in got) == [(f, i) for f, n in (("a.log", 500), ("b.log", 20)) for i in range(1, n + 1) if i % 10]
    assert all(r.hit_id == str(r.line_no) for r in got)
    assert spark.read.parquet(f"{scratch}/bad").count() == 52
    assert [(r.date, r.pv, r.session_num) for r in days] == [("2028-01-03", 468, 3)]


def test_settings_from_csv_files(spark, scratch):
    from courtside.plans.preferences import settings_extract

    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/a.csv", "w") as f:  # made up for the test
        f.write('id,udid,usercode,platform,name,val,createtime,os\n')
        f.write('1,d,,android,score_push, 1,2028-01-01,"say ""hi"", twice"\n2,d,"",ios,other,1,t,o\n3,d,"",ios,score_push,on,t,o\n')
    got = settings_extract(spark, scratch, f"{scratch}/out", source=f"{scratch}/csv").orderBy("id").collect()
    assert [tuple(r) for r in got] == [
        ("1", "d", None, "android", "score_push", " 1", "2028-01-01", 'say "hi", twice'), ("3", "d", "", "ios", "score_push", "on", "t", "o")
    ]
