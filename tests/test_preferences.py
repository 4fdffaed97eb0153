from itertools import combinations
import math

import pytest

from courtside.plans import preferences as plans
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("settings_extract", plans.SETTINGS_EXTRACT_SQL),
    ("settings_share", plans.SETTINGS_SHARE_SQL),
    ("settings_top_ratio", plans.SETTINGS_TOP_RATIO_SQL),
    ("recover_team_dumps", plans.RECOVER_TEAM_DUMPS_SQL),
    ("team_follow_share", plans.TEAM_FOLLOW_SHARE_SQL),
    ("team_baskets", plans.TEAM_BASKETS_SQL),
    ("team_preference_matrix", plans.TEAM_PREFERENCE_MATRIX_SQL),
    ("team_matrix_text_round_trip", plans.TEAM_MATRIX_TEXT_ROUND_TRIP_SQL),
    ("team_feature_summary", plans.TEAM_FEATURE_SUMMARY_SQL),
    ("top_teams_per_league", plans.TOP_TEAMS_PER_LEAGUE_SQL),
    ("league_follow_share", plans.LEAGUE_FOLLOW_SHARE_SQL),
    ("setting_value_changes", plans.SETTING_VALUE_CHANGES_SQL),
    ("device_setting_snapshot", plans.DEVICE_SETTING_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same(getattr(plans, name)(spark, folder), folder, sql)


def _brute_force_itemsets(baskets, min_support):
    n = len(baskets)
    need = -(-int(round(min_support * 10)) * n // 10)  # ceil(min_support * n) for tenths
    counts = {}
    singles = {}
    for b in baskets:
        for x in b:
            singles[x] = singles.get(x, 0) + 1
    frequent = sorted(x for x, c in singles.items() if c >= need)
    for size in range(1, len(frequent) + 1):
        found = False
        for combo in combinations(frequent, size):
            c = sum(1 for b in baskets if set(combo) <= b)
            if c >= need:
                counts[combo] = c
                found = True
        if not found:
            break
    return counts, n


def test_itemsets_and_rules_match_brute_force(spark):
    folder = data_dir("sf0.01")
    baskets = [set(r.teams) for r in plans.team_baskets(spark, folder).collect()]
    expected, n = _brute_force_itemsets(baskets, 0.2)
    got = {tuple(r.items): r.freq for r in plans.team_frequent_itemsets(spark, folder).collect()}
    assert got == expected
    rules = {}
    for items, freq in expected.items():
        if len(items) < 2:
            continue
        for c in items:
            ante = tuple(x for x in items if x != c)
            conf = freq / expected[ante]
            if conf >= 0.6:
                rules[(ante, c)] = (round(conf, 9), round(freq / n, 9), round(conf / (expected[(c,)] / n), 9))
    got_rules = {
        (tuple(r.antecedent), r.consequent): (round(r.confidence, 9), round(r.support, 9), round(r.lift, 9))
        for r in plans.team_association_rules(spark, folder).collect()
    }
    assert got_rules == rules


def test_exact_support_threshold():
    from courtside.ml.mining import _exact_support

    # 0.2 * 15 is slightly above 3 in doubles; the threshold must stay 3 baskets.
    assert math.ceil(_exact_support(0.2, 15) * 15) == 3
    assert math.ceil(_exact_support(0.2, 16) * 16) == 4


def test_conf_json_variants(spark):
    from courtside.functions.json_settings import json_settings

    # Configuration records made up for the test, including deliberately broken ones.
    rows = [
        ("1", '"{""top_menu"":""1,3"",""onlycare"":""0"",""room_id"":""5""}"'),
        ("2", '{"top_menu":"2,4","onlycare":1,"room_id":91160}'),
        ("3", "{'top_menu':'7','room_id':'1'}"),
        ("4", '{"top_menu":"3","room_id":"39823","room_id":"39824"}'),
        ("5", '{"top_menu":"3"'),
        ("6", "null"),
        ("7", "[]"),
        ("8", ""),
        ("9", None),
        ("10", "not json"),
        ("11", '{"top_menu":"1","extra":{"a":[1,2]},"onlycare":150}'),
        ("12", '  {"top_menu":""}  '),
        ("13", '{"top_menu":"1"}}'),
        ("14", '{"top_menu":"1"} {}'),
        ("15", '{"top_menu":"1"},{"top_menu":"2"}'),
        ("16", '{"top_menu":"1"}] }'),
        ("17", '{"top_menu":1.50,"onlycare":-2E+3 ,"room_id":true}'),
        ("18", '{"other":"{\\"room_id\\":1.0}","room_id": 10.0}'),
        ("19", '{"top_menu":null}'),
    ]
    df = spark.createDataFrame(rows, "id string, conf_str string")
    s = json_settings("conf_str")
    got = {r.id: (r.a, r.b, r.c) for r in df.select("id", s["top_menu"].alias("a"), s["onlycare"].alias("b"), s["room_id"].alias("c")).collect()}
    assert got["1"] == ("1,3", "0", "5")
    assert got["2"] == ("2,4", "1", "91160")
    assert got["3"] == ("7", None, "1")
    assert got["4"] == ("3", None, "39824")
    assert got["17"] == ("1.50", "-2E+3", "true")
    assert got["18"] == (None, None, "10.0")
    assert got["19"] == (None, None, None)
    for k in ("5", "6", "7", "8", "9", "10", "13", "14", "15", "16"):
        assert got[k] == (None, None, None), k
    assert got["11"] == ("1", "150", None)
    assert got["12"] == ("", None, None)


def test_versioned_snapshots(spark, scratch):
    folder = data_dir("sf0.01")
    path = f"{scratch}/versions"
    v0 = plans.versioned_conf_snapshots(spark, folder, path=path)
    rows = v0.collect()
    assert all(r.menu_items is None for r in rows)
    assert len(rows) == spark.read.parquet(f"{folder}/user_conf.parquet").count()
    from courtside.sources.versioned import read_version

    latest = read_version(spark, path).collect()
    assert all(r.top_menu is not None for r in latest)
    assert all(r.menu_items == (0 if r.top_menu == "" else len(r.top_menu.split(","))) for r in latest)


def test_formula_features(spark):
    rows = plans.formula_features(spark, data_dir("sf0.01")).collect()
    assert len(rows) > 1400 and all(r.label in (0.0, 1.0) for r in rows)
    assert len({len(r.features) for r in rows}) == 1


def test_row_dumps_back_to_columns_and_items(spark):
    from courtside.operators.preferences import recover_row_dumps

    # Made-up dump lines in the two saved shapes.
    lines = spark.createDataFrame([("[u1,Team A,club,League X]",), ("u2,Team B,club,League Y",), ("[u3,Team C,club",)],
                                  "value string")
    got = [tuple(r) for r in recover_row_dumps(lines, ["usercode", "name", "type", "league"]).collect()]
    assert got == [("u1", "Team A", "club", "League X"), ("u2", "Team B", "club", "League Y"), ("u3", "Team C", "club", None)]
    baskets = spark.createDataFrame([("([7,a,b)",), ("(9)",)], "value string")
    got = [(r.id, r.items) for r in recover_row_dumps(baskets).collect()]
    assert got == [("7", ["a", "b"]), ("9", [])]
