"""Per-user preference shares, baskets, the user-by-item matrix and item rankings.

Shares are computed by one aggregation on the full key and a window over the user on
the already aggregated rows, so the raw rows are shuffled once with map-side combine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.text import strip_leading, strip_trailing

# Settings of interest in device-setting rows.
CHOSEN_SETTINGS = ("video_default_replay", "show_bullet_comments", "score_push")
SETTINGS_COLUMNS = ("id", "udid", "usercode", "platform", "name", "val", "createtime", "os")


def drop_header_rows(settings: DataFrame) -> DataFrame:
    """Rows that repeat the CSV header (id = 'id' and name = 'name') are not data."""
    return settings.where(~((F.col("id") == "id") & (F.col("name") == "name")))


def chosen_settings(settings: DataFrame, names=CHOSEN_SETTINGS) -> DataFrame:
    return drop_header_rows(settings).where(F.col("name").isin(list(names)))


def preference_share(df: DataFrame, user: str, dims: list[str]) -> DataFrame:
    """count per (user, *dims), the user's total ``sum`` and ``ratio`` = count / sum.

    A null user forms its own group whose sum and ratio are null."""
    counts = df.groupBy(user, *dims).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(user))
    return counts.select(
        user,
        *dims,
        "count",
        F.when(F.col(user).isNotNull(), total).alias("sum"),
    ).withColumn("ratio", F.col("count").cast("double") / F.col("sum"))


def top_ratio(share: DataFrame, n: int = 1000) -> DataFrame:
    """The n rows with the highest ratio; ties by count, then user, name, val ascending.

    The global order is a take-ordered (per-task top n, then one merge), so only n rows
    per task move; the final rank numbers at most n rows."""
    order = [
        F.col("ratio").desc(),
        F.col("count").desc(),
        F.col("usercode").asc(),
        F.col("name").asc(),
        F.col("val").asc_nulls_last(),
    ]
    top = share.where(F.col("usercode").isNotNull()).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *share.columns)


def repair_team_rows(teams: DataFrame) -> DataFrame:
    """Undoes old row dumps: one leading '[' of usercode and one trailing ']' of league."""
    return teams.select(
        strip_leading("usercode", "[").alias("usercode"),
        "name",
        "type",
        strip_trailing("league", "]").alias("league"),
    )


def baskets(df: DataFrame, user: str, item: str) -> DataFrame:
    """Distinct items per user, sorted by code point, and their number."""
    return (
        df.groupBy(user)
        .agg(F.array_sort(F.collect_set(item)).alias("teams"))
        .withColumn("n_teams", F.size("teams"))
    )


def item_list(df: DataFrame, item: str) -> list[str]:
    """Sorted distinct items: the matrix columns, which every matrix row is as long as."""
    return [r[0] for r in df.select(item).distinct().orderBy(item).collect()]


def preference_matrix(df: DataFrame, user: str, item: str, items: list[str]) -> DataFrame:
    """One row per user: counts[i] = the user's rows with items[i], 0 where none.

    Counts are aggregated per (user, item) first. Each one then follows as many zeros as lie
    between its item's place and the one before, so a row costs its length and no lookups.
    The table of places is as long as one row of the result, which bounds its broadcast."""
    places = df.sparkSession.createDataFrame([(x, i) for i, x in enumerate(items)], f"`{item}` STRING, place INT")
    per_item = df.groupBy(user, item).agg(F.count(F.lit(1)).cast("double").alias("n")).join(F.broadcast(places), item)
    by_user = per_item.groupBy(user).agg(F.array_sort(F.collect_list(F.struct("place", "n"))).alias("found"))

    def zeros(n):
        return F.array_repeat(F.lit(0.0), n.cast("int"))

    def with_gap(entry, i):
        before = F.when(i > 0, F.get("found", i - 1)["place"]).otherwise(F.lit(-1))
        return F.concat(zeros(entry["place"] - before - 1), F.array(entry["n"]))

    rest = zeros(F.lit(len(items) - 1) - F.element_at("found", -1)["place"])
    names = F.array(*[F.lit(x) for x in items]).cast("array<string>")
    return by_user.select(user, names.alias("teams"), F.concat(F.flatten(F.transform("found", with_gap)), rest).alias("counts"))


def top_items_per_group(df: DataFrame, group: str, item: str, who: str, n: int = 3) -> DataFrame:
    """Per group, items ranked by distinct ``who`` descending, ties by item; ranks 1..n.

    ``row_number() <= n`` lets Spark insert a per-task group limit before the shuffle, so
    a large group never sends more than n rows per task."""
    followers = df.groupBy(group, item).agg(F.count_distinct(who).alias("followers"))
    w = Window.partitionBy(group).orderBy(F.col("followers").desc(), F.col(item).asc())
    return (
        followers.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(group, "rank", item, "followers")
    )


def item_count_summary(df: DataFrame, user: str, item: str) -> DataFrame:
    """Per item: mean and sample variance of its per-user count over all users (zeros
    for users without it). Users are counted once; the sums come from one aggregation."""
    users = df.select(user).distinct().count()
    per = df.groupBy(user, item).agg(F.count(F.lit(1)).cast("double").alias("c"))
    s = per.groupBy(item).agg(F.sum("c").alias("s1"), F.sum(F.col("c") * F.col("c")).alias("s2"))
    u = F.lit(float(users))
    var = (F.col("s2") - F.col("s1") * F.col("s1") / u) / (u - F.lit(1.0))
    return s.select(
        item,
        (F.col("s1") / u).alias("mean"),
        (F.when(F.lit(users) > 1, F.greatest(var, F.lit(0.0)))).alias("variance"),
    )


def recover_row_dumps(lines: DataFrame, names: list[str] | None = None, col: str = "value") -> DataFrame:
    """Row dumps back as columns ``names`` (missing fields null), or without names as
    ``id`` (first field) plus ``items`` (the other fields)."""
    from courtside.functions.text import row_dump_fields

    f = row_dump_fields(col)
    if names:
        return lines.select(*[F.get(f, i).alias(n) for i, n in enumerate(names)])
    return lines.select(F.get(f, 0).alias("id"), F.slice(f, 2, F.greatest(F.size(f) - 1, F.lit(0))).alias("items"))
