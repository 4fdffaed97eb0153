import random
from itertools import accumulate

from courtside.operators import relational as r


def test_catalog_partition(spark, scratch):
    from courtside.sources.tables import scan_table

    spark.createDataFrame([(1, "d1"), (2, "d2")], "v int, ds string").write.partitionBy("ds").saveAsTable(
        "scan_table_test", path=f"{scratch}/t")
    assert [x.v for x in scan_table(spark, "scan_table_test", ds="d2").collect()] == [2]


def test_vector_summary_and_assembly(spark):
    from courtside.operators.vectors import assemble_features, feature_summary

    df = spark.createDataFrame([([1.0, 2.0],), ([3.0, 6.0],), (None,)], "v array<double>")
    s = feature_summary(df, "v").first()
    assert s.mean == [2.0, 4.0] and s.variance == [2.0, 8.0]
    a = assemble_features(spark.createDataFrame([(1, 2.5)], "x int, y double"), ["x", "y"]).first()
    assert list(a.features) == [1.0, 2.5]


def test_consecutive_ids_are_dense_and_unique(spark):
    df = spark.createDataFrame([(f"u{i % 37}",) for i in range(200)], "u string").repartition(5)
    ids = r.consecutive_ids(df, "u", "id").collect()
    assert sorted(x.id for x in ids) == list(range(37))
    assert len({x.u for x in ids}) == 37


def test_value_changes_with_one_heavy_key(spark):
    rnd = random.Random(7)
    rows = [("hot", f"t{i:05d}", rnd.choice(["1", "0", None])) for i in range(3000)]
    rows += [("cold", f"t{i:05d}", v) for i, v in enumerate(["1", "1", "0", None, None, "0"])]
    df = spark.createDataFrame(rows, "k string, t string, v string").repartition(9)
    got = {r.k: (r.rows, r.changes) for r in r_changes(df).collect()}

    def expect(key):
        vals = [v for k, _, v in sorted(rows) if k == key]
        return len(vals), sum(1 for a, b in zip(vals, vals[1:]) if a != b)

    assert got == {"hot": expect("hot"), "cold": expect("cold")} and got["cold"] == (6, 3)
    idx = r.ordered_index(df, ["k", "t"]).orderBy("_idx").collect()
    assert [x._idx for x in idx] == list(range(len(rows)))
    assert [(x.k, x.t) for x in idx] == sorted((k, t) for k, t, _ in rows)


def r_changes(df):
    return r.value_changes(df, ["k"], ["t"], "v")


def test_running_sums_of_a_heavy_key_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(r, "BLOCK", 70)
    rng = random.Random(3)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), i, rng.randint(-5, 9)) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, at int, v int").repartition(7)
    got = {x.at: x.total for x in r.running_sums(df, "k", ["at"], "v", "total").collect()}
    want = {}
    for key in ("hot", "a", "b"):
        mine = [(at, v) for k, at, v in rows if k == key]
        want |= dict(zip((at for at, _ in mine), accumulate(v for _, v in mine)))
    assert got == want
