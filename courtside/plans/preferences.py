"""User-preference jobs over ``user_settings``, ``user_conf`` and ``followed_teams``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.json_settings import json_settings
from courtside.ml.mining import association_rules, frequent_itemsets
from courtside.operators import preferences as ops
from courtside.session import fresh_path, use_utc
from courtside.sources.files import export_delimited, export_lines, scan_csv
from courtside.sources.tables import read_table
from courtside.sources.versioned import read_version, write_version


def _teams(spark: SparkSession, folder: str) -> DataFrame:
    return ops.repair_team_rows(read_table(spark, folder, "followed_teams"))


def settings_extract(spark: SparkSession, folder: str, out_path: str | None = None, source: str | None = None) -> DataFrame:
    """Rows of the three chosen settings, all eight columns, exported as one CSV file.
    ``source`` names headerless CSV files to read instead of the folder's table."""
    if source:
        # With any other null text than the default, a quoted empty value stays empty.
        settings = scan_csv(spark, source, ", ".join(f"{c} STRING" for c in ops.SETTINGS_COLUMNS), escape='"', nullValue="\0")
    else:
        settings = read_table(spark, folder, "user_settings").select(*ops.SETTINGS_COLUMNS)
    chosen = ops.chosen_settings(settings)
    export_delimited(chosen, out_path or fresh_path(spark, "exports", "settings_extract"), single_file=True)
    return chosen


def settings_share(spark: SparkSession, folder: str) -> DataFrame:
    chosen = ops.chosen_settings(read_table(spark, folder, "user_settings"))
    return ops.preference_share(chosen, "usercode", ["name", "val"])


def setting_value_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and setting: rows (one per id) and how often the value changed from one
    row to the next in createtime order (ties by id). Users without a usercode are left out."""
    from courtside.operators.relational import value_changes

    settings = ops.drop_header_rows(read_table(spark, folder, "user_settings"))
    rows = settings.where(F.col("usercode").isNotNull()).select("id", "usercode", "name", "val", "createtime")
    return value_changes(rows.dropDuplicates(["id"]), ["usercode", "name"], ["createtime", "id"], "val")


def device_setting_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per device (udid) and setting: the latest value by createtime, ties by the larger id,
    with its time. ``max_by`` is a partial aggregate, so a device with many rows is
    reduced before it is shuffled."""
    settings = ops.drop_header_rows(read_table(spark, folder, "user_settings"))
    latest = F.max_by(F.struct("val", "createtime"), F.struct("createtime", "id"))
    return settings.groupBy("udid", "name").agg(latest.alias("_l")).select(
        "udid", "name", F.col("_l.val").alias("val"), F.col("_l.createtime").alias("createtime")
    )


def settings_top_ratio(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    return ops.top_ratio(settings_share(spark, folder), n)


def flatten_conf(conf: DataFrame) -> DataFrame:
    s = json_settings("conf_str")
    return conf.select(
        "id", "udid", "usercode", "platform",
        s["top_menu"].alias("top_menu"), s["onlycare"].alias("onlycare"), s["room_id"].alias("room_id"),
    )


def user_conf_flatten(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Configuration JSON pulled into columns; also written as a delimited table."""
    flat = flatten_conf(read_table(spark, folder, "user_conf"))
    export_delimited(flat, out_path or fresh_path(spark, "exports", "user_conf_flat"))
    return flat


def team_follow_share(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    share = ops.preference_share(_teams(spark, folder), "usercode", ["name", "type", "league"])
    export_delimited(share, out_path or fresh_path(spark, "exports", "team_follow_share"), single_file=True)
    return share


def league_follow_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and league: follow rows, the user's total and the league's share (a null
    league is its own group), the league-level view of team_follow_share."""
    return ops.preference_share(_teams(spark, folder), "usercode", ["league"])


def team_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return ops.baskets(_teams(spark, folder), "usercode", "name")


def team_frequent_itemsets(spark: SparkSession, folder: str, min_support: float = 0.2) -> DataFrame:
    return frequent_itemsets(team_baskets(spark, folder), "teams", min_support)


def team_association_rules(
    spark: SparkSession, folder: str, min_support: float = 0.2, min_confidence: float = 0.6
) -> DataFrame:
    return association_rules(team_baskets(spark, folder), "teams", min_support, min_confidence)


def team_matrix(spark: SparkSession, folder: str) -> DataFrame:
    teams = _teams(spark, folder)
    return ops.preference_matrix(teams, "usercode", "name", ops.item_list(teams, "name"))


def team_preference_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return team_matrix(spark, folder).select("usercode", "teams", "counts")


def top_teams_per_league(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    teams = _teams(spark, folder).where(F.col("league").isNotNull())
    return ops.top_items_per_group(teams, "league", "name", "usercode", n)


def team_feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.item_count_summary(_teams(spark, folder), "usercode", "name")


def recover_team_dumps(spark: SparkSession, folder: str) -> DataFrame:
    return _teams(spark, folder)


def matrix_lines(matrix: DataFrame, items: list[str]) -> DataFrame:
    """Header 'usercode,<items>' then 'usercode,<counts>' per user, header first."""
    header = matrix.sparkSession.createDataFrame([(0, "usercode," + ",".join(items))], "k int, value string")
    rows = matrix.select(
        F.lit(1).alias("k"),
        F.concat_ws(",", F.col("usercode"), F.array_join(F.transform("counts", lambda c: c.cast("string")), ",")).alias("value"),
    )
    return header.unionByName(rows).orderBy("k", "value").select("value")


def parse_matrix_lines(lines: DataFrame) -> DataFrame:
    """Header lines dropped; usercode = first field, counts = the other fields as doubles."""
    parts = F.split("value", ",", -1)
    return lines.where(~F.startswith("value", F.lit("usercode,"))).select(
        F.get(parts, 0).alias("usercode"),
        F.transform(F.slice(parts, 2, F.size(parts) - 1), lambda x: x.try_cast("double")).alias("counts"),
    )


def team_matrix_text_round_trip(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Exports the user-by-team matrix as one text file and parses it back."""
    teams = _teams(spark, folder)
    items = ops.item_list(teams, "name")
    matrix = ops.preference_matrix(teams, "usercode", "name", items)
    path = out_path or fresh_path(spark, "exports", "team_matrix")
    export_lines(matrix_lines(matrix, items), path, single_file=True)
    return parse_matrix_lines(spark.read.text(path))


def versioned_conf_snapshots(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Version 0: flattened id, usercode, top_menu. Version 1: rows with a top_menu and
    a new column menu_items. Returns version 0 as read after both writes."""
    path = path or fresh_path(spark, "versioned", "user_conf")
    flat = flatten_conf(read_table(spark, folder, "user_conf")).select("id", "usercode", "top_menu")
    write_version(flat, path)
    pieces = F.when(F.col("top_menu") == "", F.lit(0)).otherwise(F.size(F.split("top_menu", ",", -1)))
    write_version(flat.where(F.col("top_menu").isNotNull()).withColumn("menu_items", pieces), path)
    return read_version(spark, path, 0).select("id", "usercode", "top_menu", "menu_items")


def formula_features(spark: SparkSession, folder: str, formula: str = "enabled ~ platform + os") -> DataFrame:
    """Label and one-hot feature vector from an R-style formula over setting rows.

    ``enabled`` is 1.0 when a row's value reads as on ('1', 'true', 'on'
    after trimming, any case), else 0.0; string terms are one-hot coded, nulls kept as
    their own level."""
    from pyspark.ml.feature import RFormula
    from pyspark.ml.functions import vector_to_array

    use_utc(spark)
    rows = ops.drop_header_rows(read_table(spark, folder, "user_settings"))
    on = F.lower(F.trim("val")).isin("1", "true", "on")
    data = rows.select("id", "platform", "os", F.when(on, 1.0).otherwise(0.0).alias("enabled"))
    model = RFormula(formula=formula, handleInvalid="keep").fit(data)
    return model.transform(data).select("id", "label", vector_to_array("features").alias("features"))


# Reference answers in DuckDB SQL over the same tables, used by the tests.
_SETTINGS_CHOSEN = """
SELECT * FROM user_settings
WHERE NOT (id = 'id' AND name = 'name')
  AND name IN ('video_default_replay', 'show_bullet_comments', 'score_push')
"""

SETTINGS_EXTRACT_SQL = _SETTINGS_CHOSEN

SETTINGS_SHARE_SQL = f"""
WITH c AS (SELECT usercode, name, val, count(*) AS cnt FROM ({_SETTINGS_CHOSEN}) GROUP BY ALL),
s AS (SELECT *, CASE WHEN usercode IS NOT NULL THEN CAST(sum(cnt) OVER (PARTITION BY usercode) AS BIGINT) END AS tot FROM c)
SELECT usercode, name, val, cnt AS "count", tot AS "sum", cnt::DOUBLE / tot AS ratio FROM s
"""

SETTINGS_TOP_RATIO_SQL = f"""
WITH s AS ({SETTINGS_SHARE_SQL}), r AS (
  SELECT CAST(row_number() OVER (ORDER BY ratio DESC, "count" DESC, usercode, name, val NULLS LAST) AS INTEGER) AS rank, *
  FROM s WHERE usercode IS NOT NULL)
SELECT * FROM r WHERE rank <= 1000
"""

_TEAMS_REPAIRED = """
SELECT CASE WHEN prefix(usercode, '[') THEN substr(usercode, 2) ELSE usercode END AS usercode,
       name, type,
       CASE WHEN suffix(league, ']') THEN substr(league, 1, length(league) - 1) ELSE league END AS league
FROM followed_teams
"""

RECOVER_TEAM_DUMPS_SQL = _TEAMS_REPAIRED

TEAM_FOLLOW_SHARE_SQL = f"""
WITH c AS (SELECT usercode, name, type, league, count(*) AS cnt FROM ({_TEAMS_REPAIRED}) GROUP BY ALL)
SELECT usercode, name, type, league, cnt AS "count",
       CAST(sum(cnt) OVER (PARTITION BY usercode) AS BIGINT) AS "sum",
       cnt::DOUBLE / sum(cnt) OVER (PARTITION BY usercode) AS ratio
FROM c
"""

TEAM_BASKETS_SQL = f"""
SELECT usercode, list(DISTINCT name ORDER BY name) AS teams, CAST(count(DISTINCT name) AS INTEGER) AS n_teams
FROM ({_TEAMS_REPAIRED}) GROUP BY usercode
"""

_GRID = f"""
WITH rep AS ({_TEAMS_REPAIRED}),
names AS (SELECT DISTINCT name FROM rep),
users AS (SELECT DISTINCT usercode FROM rep),
c AS (SELECT usercode, name, count(*)::DOUBLE AS n FROM rep GROUP BY 1, 2),
g AS (SELECT u.usercode, nm.name, coalesce(c.n, 0.0) AS n
      FROM users u CROSS JOIN names nm LEFT JOIN c ON c.usercode = u.usercode AND c.name = nm.name)
"""

TEAM_PREFERENCE_MATRIX_SQL = _GRID + """
SELECT usercode, list(name ORDER BY name) AS teams, list(n ORDER BY name) AS counts FROM g GROUP BY usercode
"""

TEAM_MATRIX_TEXT_ROUND_TRIP_SQL = _GRID + """
SELECT usercode, list(n ORDER BY name) AS counts FROM g GROUP BY usercode
"""

TEAM_FEATURE_SUMMARY_SQL = _GRID + """
SELECT name, avg(n) AS mean, var_samp(n) AS variance FROM g GROUP BY name
"""

TOP_TEAMS_PER_LEAGUE_SQL = f"""
WITH f AS (SELECT league, name, count(DISTINCT usercode) AS followers
           FROM ({_TEAMS_REPAIRED}) WHERE league IS NOT NULL GROUP BY 1, 2),
r AS (SELECT league, CAST(row_number() OVER (PARTITION BY league ORDER BY followers DESC, name) AS INTEGER) AS rank,
             name, followers FROM f)
SELECT * FROM r WHERE rank <= 3
"""

LEAGUE_FOLLOW_SHARE_SQL = f"""
WITH c AS (SELECT usercode, league, count(*) AS cnt FROM ({_TEAMS_REPAIRED}) GROUP BY ALL)
SELECT usercode, league, cnt AS "count", CAST(sum(cnt) OVER (PARTITION BY usercode) AS BIGINT) AS "sum",
       cnt::DOUBLE / sum(cnt) OVER (PARTITION BY usercode) AS ratio
FROM c
"""

SETTING_VALUE_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT ON (id) * FROM user_settings
           WHERE NOT (id = 'id' AND name = 'name') AND usercode IS NOT NULL ORDER BY id),
o AS (SELECT usercode, name, val,
             lag(val) OVER (PARTITION BY usercode, name ORDER BY createtime, id) AS prev,
             row_number() OVER (PARTITION BY usercode, name ORDER BY createtime, id) AS rn
      FROM d)
SELECT usercode, name, count(*) AS "rows", count(*) FILTER (WHERE rn > 1 AND prev IS DISTINCT FROM val) AS changes
FROM o GROUP BY 1, 2
"""

DEVICE_SETTING_SNAPSHOT_SQL = """
SELECT udid, name, arg_max(val, (createtime, id)) AS val, max(createtime) AS createtime
FROM user_settings WHERE NOT (id = 'id' AND name = 'name')
GROUP BY udid, name
"""
