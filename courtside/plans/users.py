"""What is known of each user: a profile over all tables, recent follows, and teams they may
like by learned taste vectors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.text import strip_leading, strip_trailing
from courtside.ml import clustering
from courtside.ml.factors import fit_factors
from courtside.operators.preferences import drop_header_rows
from courtside.session import fresh_path, materialize, use_utc
from courtside.sources.tables import read_table


def user_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user named in any table, with what each table counts for them. Every table
    is aggregated per user on its own, so its counts do not depend on the others."""
    use_utc(spark)
    settings = drop_header_rows(read_table(spark, folder, "user_settings"))
    teams = read_table(spark, folder, "followed_teams").withColumn("usercode", strip_leading("usercode", "["))
    comments = read_table(spark, folder, "comments").groupBy("usercode", "comment_id").agg(
        F.max(F.when(F.col("label") == "positive", 1).otherwise(0)).alias("abusive"), F.max("posted_at").alias("posted_at")
    )
    parts = [
        settings.groupBy("usercode").agg(F.count_distinct("id").alias("settings")),
        read_table(spark, folder, "user_conf").groupBy("usercode").agg(
            F.count_distinct("id").alias("confs"), F.max("updatetime").alias("last_conf")
        ),
        teams.groupBy("usercode").agg(F.count_distinct("name").alias("teams")),
        comments.groupBy("usercode").agg(
            F.count("comment_id").alias("comments"), F.sum("abusive").alias("abusive"), F.max("posted_at").alias("last_comment")
        ),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where(F.length("usercode") > 0)
    counts = ["settings", "confs", "teams", "comments", "abusive"]
    merged = rows.groupBy("usercode").agg(*[F.max(c).alias(c) for c in rows.columns if c != "usercode"])
    return merged.fillna(0, counts).select(
        "usercode", "settings", "confs", "last_conf", "teams", "comments", "abusive", "last_comment"
    )


def team_follow_recency(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Each user's most recently followed team and the seconds since then. ``as_of`` is the
    moment to look from, as text in UTC; by default the latest follow of all. Users without a
    follow up to then have nulls."""
    use_utc(spark)
    follows = read_table(spark, folder, "team_follow_times").withColumn("at", F.unix_micros("followed_at"))
    if as_of is None:
        now = F.lit(follows.agg(F.max("at")).first()[0]).cast("bigint")
    else:
        now = F.unix_micros(F.lit(as_of).cast("timestamp"))
    # Names are reduced per moment first, so that the latest moment carries its smallest name.
    moments = follows.withColumn("at", F.when(F.col("at") <= now, F.col("at"))).groupBy("usercode", "at").agg(
        F.min("name").alias("name")
    )
    latest = moments.groupBy("usercode").agg(F.max(F.when(F.col("at").isNotNull(), F.struct("at", "name"))).alias("last"))
    return latest.select(
        "usercode",
        F.col("last.name").alias("name"),
        F.timestamp_micros("last.at").alias("followed_at"),
        F.floor((now - F.col("last.at")) / 1_000_000).alias("age_s"),
    )


def _follows(spark: SparkSession, folder: str) -> DataFrame:
    """Followed teams with the spellings of one team brought together."""
    return read_table(spark, folder, "followed_teams").select(
        strip_leading("usercode", "[").alias("usercode"),
        F.lower(F.trim("name")).alias("team"),
        strip_trailing("league", "]").alias("league"),
    )


def _taste_vectors(follows: DataFrame, path: str):
    """Learns and saves the vectors of users and teams."""
    counts = materialize(follows.groupBy("usercode", "team").agg(F.count(F.lit(1)).cast("float").alias("n")))
    factors = fit_factors(counts, "usercode", "team", "n", rank=50, iters=10, reg=0.1)
    factors.users.write.parquet(f"{path}/users")
    factors.items.write.parquet(f"{path}/teams")
    return counts, factors


def team_recommendations(spark: SparkSession, folder: str, n: int = 5, out_path: str | None = None) -> DataFrame:
    """For each user the ``n`` best teams that they do not follow yet, by the product of taste
    vectors. The vectors are saved under ``out_path``, a new folder."""
    counts, factors = _taste_vectors(_follows(spark, folder), out_path or fresh_path(spark, "models", "team_recommendations"))
    new = factors.best_new_items(n, counts.select("usercode", "team"))
    best = Window.partitionBy("usercode").orderBy(F.col("score").desc(), F.col("team"))
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("usercode", "rank", "team", "score")


def team_factor_clusters(spark: SparkSession, folder: str, k: int = 5, out_path: str | None = None) -> DataFrame:
    """Teams grouped by taste vectors, each cluster's teams ranked by nearness to its centre.
    Vectors, centres and the total cost are saved under ``out_path``, a new folder."""
    path = out_path or fresh_path(spark, "models", "team_factor_clusters")
    follows = _follows(spark, folder)
    _taste_vectors(follows, path)
    teams = spark.read.parquet(f"{path}/teams").withColumn("features", F.col("features").cast("array<double>"))
    centres = clustering.centres_of(clustering.fit_kmeans(teams, "features", k, max_iter=10))
    spark.createDataFrame(list(enumerate(centres)), "cluster INT, centre ARRAY<DOUBLE>").write.parquet(f"{path}/centres")
    placed = materialize(clustering.assign(teams, "team", "features", centres))
    placed.agg(F.sum("sq_distance").alias("cost")).write.parquet(f"{path}/cost")
    leagues = follows.groupBy("team").agg(F.array_sort(F.collect_set("league")).alias("leagues"))
    nearest = Window.partitionBy("cluster").orderBy("sq_distance", "team")
    return placed.withColumn("rank", F.row_number().over(nearest)).join(leagues, "team").select(
        "team", "leagues", "cluster", "sq_distance", "rank"
    )


# Reference answers in DuckDB SQL over the same tables, used by the tests.
USER_PROFILE_SQL = """
WITH s AS (SELECT usercode, count(DISTINCT id) AS settings FROM user_settings
           WHERE NOT (id = 'id' AND name = 'name') GROUP BY 1),
f AS (SELECT usercode, count(DISTINCT id) AS confs, max(updatetime) AS last_conf FROM user_conf GROUP BY 1),
t AS (SELECT regexp_replace(usercode, '^\\[', '') AS usercode, count(DISTINCT name) AS teams FROM followed_teams GROUP BY 1),
c AS (SELECT usercode, count(DISTINCT comment_id) AS comments,
             count(DISTINCT comment_id) FILTER (WHERE label = 'positive') AS abusive, max(posted_at) AS last_comment
      FROM comments GROUP BY 1),
u AS (SELECT usercode FROM s UNION SELECT usercode FROM f UNION SELECT usercode FROM t UNION SELECT usercode FROM c)
SELECT usercode, coalesce(settings, 0) AS settings, coalesce(confs, 0) AS confs, last_conf, coalesce(teams, 0) AS teams,
       coalesce(comments, 0) AS comments, coalesce(abusive, 0) AS abusive, last_comment
FROM u LEFT JOIN s USING (usercode) LEFT JOIN f USING (usercode) LEFT JOIN t USING (usercode) LEFT JOIN c USING (usercode)
WHERE usercode <> ''
"""

TEAM_FOLLOW_RECENCY_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY usercode ORDER BY followed_at DESC NULLS LAST, name) AS place,
                  max(followed_at) OVER () AS now FROM team_follow_times)
SELECT usercode, CASE WHEN followed_at IS NOT NULL THEN name END AS name, followed_at,
       (epoch_us(now) - epoch_us(followed_at)) // 1000000 AS age_s
FROM f WHERE place = 1
"""
