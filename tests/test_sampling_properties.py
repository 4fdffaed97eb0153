from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from courtside.operators import sampling


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    ids=st.lists(st.integers(min_value=0, max_value=10_000), min_size=1, max_size=60),
    parts=st.integers(min_value=1, max_value=7),
    fraction=st.floats(min_value=0.0, max_value=1.0),
)
def test_samples_and_splits_ignore_partitioning(spark, ids, parts, fraction):
    df = spark.createDataFrame([(i,) for i in ids], "k bigint")
    one = df.coalesce(1)
    many = df.repartition(parts)
    pick = lambda d: sorted(r.k for r in sampling.sample_fraction(d, "k", fraction, 11).collect())
    assert pick(one) == pick(many)
    n = max(1, len(ids) // 3)
    first = lambda d: [r.k for r in sampling.sample_n(d, "k", n, 1).collect()]
    assert first(one) == first(many)
    split = sampling.train_test_split(many, "k", fraction, 1234).collect()
    assert len(split) == len(ids) and {r.split for r in split} <= {"train", "test"}
    assert {r.k for r in split if r.split == "train"}.isdisjoint({r.k for r in split if r.split == "test"})


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(
    st.tuples(st.sampled_from(["d1", "d2"]), st.sampled_from(["", "s1", "s2", "s3"]), st.sampled_from(["", "g1", "g2", "G3"])),
    min_size=1, max_size=40,
))
def test_daily_visit_matches_python(spark, rows):
    from courtside.operators.clickstream import daily_visit

    df = spark.createDataFrame(rows, "date string, session_id string, guid string")
    got = {r.date: (r.pv, r.uv, r.second_num, r.session_num) for r in daily_visit(df).collect()}
    expected = {}
    for d in {r[0] for r in rows}:
        sessions = {}
        for day, s, g in rows:
            if day == d:
                hits, best = sessions.get(s, (0, None))
                sessions[s] = (hits + 1, g if best is None or g > best else best)
        expected[d] = (
            sum(h for h, _ in sessions.values()),
            len({g for _, g in sessions.values()}),
            sum(1 for h, _ in sessions.values() if h >= 2),
            len(sessions),
        )
    assert got == expected
