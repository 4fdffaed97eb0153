import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from courtside.plans import comments, journeys, streams, users, videos
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("job,sql", [
    (journeys.campaign_acquisition, journeys.CAMPAIGN_ACQUISITION_SQL),
    (journeys.section_flow, journeys.SECTION_FLOW_SQL),
    (journeys.late_hits_report, journeys.LATE_HITS_REPORT_SQL),
    (journeys.active_visitors_report, journeys.ACTIVE_VISITORS_REPORT_SQL),
    (journeys.visitor_activity_scores, journeys.VISITOR_ACTIVITY_SCORES_SQL),
    (journeys.related_match_pages, journeys.RELATED_MATCH_PAGES_SQL),
    (comments.comment_burst_rooms, comments.COMMENT_BURST_ROOMS_SQL),
    (users.user_profile, users.USER_PROFILE_SQL),
    (users.team_follow_recency, users.TEAM_FOLLOW_RECENCY_SQL),
    (videos.decode_genre_flags, videos.DECODE_GENRE_FLAGS_SQL),
    (streams.stream_visit_sessions, streams.STREAM_VISIT_SESSIONS_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)


def test_sections(spark):
    from courtside.operators.sessions import url_section

    # Addresses made up for the test.
    urls = {"http://a.example/SALE/X?y=1": "sale", "a.example": "", "a.example/b#c/d": "b", "x?u=http://a/b": "", "h://": "", "h://a//b": ""}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_section("url").alias("s")).collect()
    assert {r.url: r.s for r in rows} == urls


def test_sessions_cross_midnight_and_end_after_the_gap(spark):
    from courtside.operators.sessions import inactivity_sessions

    def at(text):
        return dt.datetime.fromisoformat(text)

    # Visits made up for the test: a pause of exactly the gap goes on, one second more does not.
    visits = [("v", "2028-01-01 23:50:00", "a"), ("v", "2028-01-02 00:20:00", "b"), ("v", "2028-01-02 00:20:00", "b"),
              ("v", "2028-01-02 00:50:01", "a"), ("w", "2028-01-02 00:00:00", "a")]
    df = spark.createDataFrame(visits, "guid string, t string, url string")
    got = inactivity_sessions(df.select("guid", F.to_timestamp("t").alias("visit_time"), "url"))
    rows = got.select("guid", F.date_format("session_start", "dd HH:mm:ss"), F.date_format("session_end", "dd HH:mm:ss"), "visits", "pages")
    assert sorted(map(tuple, rows.collect())) == [
        ("v", "01 23:50:00", "02 00:20:00", 3, 2), ("v", "02 00:50:01", "02 00:50:01", 1, 1), ("w", "02 00:00:00", "02 00:00:00", 1, 1)
    ]


def test_follow_recency_as_of_a_moment(spark):
    folder, moment = data_dir("sf0.01"), "2027-12-01 00:00:00"
    got = users.team_follow_recency(spark, folder, as_of=moment)
    sql = users.TEAM_FOLLOW_RECENCY_SQL.replace("max(followed_at) OVER ()", f"TIMESTAMPTZ '{moment}+00'").replace(
        "FROM team_follow_times",
        f"FROM (SELECT * REPLACE (CASE WHEN followed_at <= TIMESTAMPTZ '{moment}+00' THEN followed_at END AS followed_at) FROM team_follow_times)",
    )
    assert_same(got, folder, sql)


def test_comments_from_json_lines(spark, scratch):
    # Comments made up for the test.
    lines = ['{"comment_id":9007199254740993,"content":" \\"x\\"\\\\\\n😀 ","posted_at":"2028-01-03T01:02:03.000004+01:00"}', '{"comment_id":1,"content":""}']
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch}/in")
    for _ in range(2):
        got = comments.load_comment_json(spark, f"{scratch}/in", f"{scratch}/out")
    rows = {r.comment_id: r for r in got.withColumn("at", F.unix_micros("posted_at")).collect()}
    first = rows[9007199254740993]
    assert len(rows) == 2 and first.content == ' "x"\\\n😀 ' and first.room_id is None
    assert first.at == int(dt.datetime(2028, 1, 3, 0, 2, 3, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + 4
    assert rows[1].content == "" and rows[1].posted_at is None


def test_recommended_teams_are_new_and_the_best(spark, scratch):
    got = users.team_recommendations(spark, data_dir("sf0.01"), out_path=f"{scratch}/model").collect()
    of_users = {r.usercode: r.features for r in spark.read.parquet(f"{scratch}/model/users").collect()}
    of_teams = {r.team: r.features for r in spark.read.parquet(f"{scratch}/model/teams").collect()}
    followed = defaultdict(set)
    for r in users._follows(spark, data_dir("sf0.01")).collect():
        followed[r.usercode].add(r.team)
    best = defaultdict(dict)
    for r in got:
        best[r.usercode][r["rank"]] = r
    liked, others = [], []
    for user, features in of_users.items():
        scores = {t: sum(a * b for a, b in zip(features, v)) for t, v in of_teams.items()}
        new = sorted((s for t, s in scores.items() if t not in followed[user]), reverse=True)
        liked += [s for t, s in scores.items() if t in followed[user]]
        others += new
        mine = best[user]
        assert sorted(mine) == list(range(1, min(5, len(new)) + 1))
        assert not {r.team for r in mine.values()} & followed[user]
        assert all(abs(mine[i + 1].score - new[i]) < 1e-4 for i in range(len(mine)))
    assert sum(liked) / len(liked) - sum(others) / len(others) >= 0.3


def test_team_clusters_have_the_nearest_centre(spark, scratch):
    got = users.team_factor_clusters(spark, data_dir("sf0.01"), out_path=f"{scratch}/model").collect()
    of_teams = {r.team: r.features for r in spark.read.parquet(f"{scratch}/model/teams").collect()}
    centres = {r.cluster: r.centre for r in spark.read.parquet(f"{scratch}/model/centres").collect()}
    assert len(got) == len(of_teams) and {r.team for r in got} == set(of_teams)
    for r in got:
        far = {c: sum((a - b) ** 2 for a, b in zip(of_teams[r.team], v)) for c, v in centres.items()}
        assert abs(far[r.cluster] - r.sq_distance) < 1e-6 and min(far.values()) > r.sq_distance - 1e-6
    cost = spark.read.parquet(f"{scratch}/model/cost").first().cost
    assert abs(cost - sum(r.sq_distance for r in got)) < 1e-6


def test_late_visits_join_stored_days(spark, scratch):
    from courtside.operators.visitor_sets import add_visits, rolling_visitors, visitors_between

    def visits(*rows):
        return spark.createDataFrame(rows, "date string, visitor string")

    add_visits(visits(("2028-01-01", "a"), ("2028-01-01", "b"), ("2028-01-03", "a")), scratch)
    late = visits(("2028-01-01", "c"), ("2028-01-01", "a"), ("2028-01-02", "b"))
    add_visits(late, scratch)
    add_visits(late, scratch)  # as after a failure
    got = {r.date: (r.one, r.two) for r in rolling_visitors(spark, scratch, {"one": 1, "two": 2}).collect()}
    assert got == {"2028-01-01": (3, 3), "2028-01-02": (1, 3), "2028-01-03": (1, 2)}
    assert [visitors_between(spark, scratch, "2028-01-02", last) for last in ("2028-01-01", "2028-01-02", "2028-12-31")] == [0, 1, 2]


def test_visitor_sets_span_several_pieces(spark, scratch):
    from courtside.operators.visitor_sets import add_visits, rolling_visitors

    ids = spark.range(100_000).select(F.col("id").cast("string").alias("visitor"), (F.col("id") % 2).alias("day"))
    add_visits(ids.select(F.concat(F.lit("2028-01-0"), (F.col("day") + 1).cast("string")).alias("date"), "visitor"), scratch)
    got = {r.date: (r.one, r.two) for r in rolling_visitors(spark, scratch, {"one": 1, "two": 2}).collect()}
    assert got == {"2028-01-01": (50_000, 50_000), "2028-01-02": (50_000, 100_000)}


@pytest.mark.parametrize("many", [0, 1, 3, 100])
def test_related_items_with_and_without_crawlers(spark, many):
    import random

    from courtside.operators.related import related_items

    # Visits made up for the test: crawlers open all or half of the pages, others a few.
    rng = random.Random(5)
    pages = [str(i) for i in range(40)]
    visits = {(p, "crawler") for p in pages} | {(p, "half") for p in pages[::2]} | {(p, "third") for p in pages[::3]}
    visits |= {(rng.choice(pages), f"v{rng.randrange(30)}") for _ in range(90)}
    seen = defaultdict(set)
    for page, visitor in visits:
        seen[page].add(visitor)
    want = set()
    for a in pages:
        both = [(len(seen[a] & seen[b]), len(seen[a] | seen[b]), b) for b in pages if a != b]
        best = sorted((-n / either, b, n) for n, either, b in both if n > 1)[:5]
        want |= {(a, i, b, n, -s) for i, (s, b, n) in enumerate(best, 1)}
    df = spark.createDataFrame([*visits, *visits], "page string, visitor string")
    assert set(map(tuple, related_items(df, "page", "visitor", many=many).collect())) == want
    assert related_items(df.limit(0), "page", "visitor").count() == 0


def _passes(steps, path):
    rest = iter(steps)
    return all(step in rest for step in path)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frequent_paths_match_a_level_by_level_search(spark, scale):
    from tests.compare import duckdb_rows

    folder = data_dir(scale)
    _, rows = duckdb_rows(folder, """
        SELECT list(lower(coalesce(split_part(regexp_replace(regexp_extract(url, '^[^?#]*'), '^.*?://', ''), '/', 2), '')) ORDER BY track_time, log_id)
        FROM (SELECT DISTINCT ON (log_id) * FROM track_log WHERE url <> '' AND session_id <> '') GROUP BY session_id""")
    sessions = [r[0] for r in rows]
    steps = {s for session in sessions for s in session}
    level, want = [()], {}
    while level:
        found = {}
        for path in (p + (s,) for p in level for s in steps):
            n = sum(_passes(session, path) for session in sessions)
            if n * 10 >= len(sessions):
                found[path] = n
        want |= found
        level = list(found)
    got = {(r.path, r.steps, r.sessions, round(r.share, 9)) for r in journeys.frequent_visit_paths(spark, folder).collect()}
    assert got == {("/".join(p), len(p), n, round(n / len(sessions), 9)) for p, n in want.items() if len(p) > 1}


def test_frequent_paths_at_the_bound(spark):
    from courtside.operators.paths import frequent_paths

    # Sessions made up for the test: 3 of 30 go from a to b and back to a, 2 from b to c, one has no common step.
    visits = ["aba"] * 3 + ["bc"] * 2 + ["a"] * 12 + ["b"] * 12 + ["z"]
    rows = [(i, at, step) for i, steps in enumerate(visits) for at, step in enumerate(steps)]
    df = spark.createDataFrame(rows, "visit long, at long, step string")
    got = {("".join(r.path), r.sessions, r.share) for r in frequent_paths(df, "visit", ["at"], "step").collect()}
    assert got == {(p, 3, 0.1) for p in ("ab", "ba", "aa", "aba")}
    assert frequent_paths(df.limit(0), "visit", ["at"], "step").count() == 0
