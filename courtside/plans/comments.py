"""Comment jobs: cleaning, tokens, segmentation, term statistics, labels and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.text import clean_han_text, letter_digit_tokens
from courtside.operators import sampling
from courtside.operators import text as ops
from courtside.operators.bursts import peak_windows
from courtside.operators.segmentation import find_words, likely_words
from courtside.operators.trends import standout_words
from courtside.session import fresh_path, materialize, use_utc
from courtside.sources.tables import read_table


def comments_table(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "comments")


def dictionary(spark: SparkSession, folder: str) -> ops.Dictionary:
    return ops.Dictionary(read_table(spark, folder, "word_dict"))


def labelled_once(comments: DataFrame) -> DataFrame:
    """Comments with a label, one row per comment id."""
    return comments.where(F.col("label").isNotNull()).dropDuplicates(["comment_id"])


def clean_comment_text(spark: SparkSession, folder: str) -> DataFrame:
    c = ops.one_per_id(comments_table(spark, folder), "comment_id", "content")
    return c.select("comment_id", clean_han_text("content").alias("cleaned"))


def tokenize_comments(spark: SparkSession, folder: str) -> DataFrame:
    c = ops.one_per_id(comments_table(spark, folder), "comment_id", "content")
    return c.select("comment_id", letter_digit_tokens("content").alias("tokens")).withColumn("n_tokens", F.size("tokens"))


def segment_comments(spark: SparkSession, folder: str) -> DataFrame:
    d = dictionary(spark, folder)
    seg = ops.segmented(comments_table(spark, folder), d, stop=False)
    return seg.withColumn("n_words", F.size("words"))


def segment_comments_likely(spark: SparkSession, folder: str) -> DataFrame:
    """Comments cut into their most probable words by dictionary weight, where the longest match
    would take a wrong one."""
    docs = ops.one_per_id(comments_table(spark, folder), "comment_id", "content")
    return likely_words(docs, read_table(spark, folder, "word_dict"))


def discover_new_words(spark: SparkSession, folder: str) -> DataFrame:
    """Strings in the comments that behave like words, and whether the dictionary has them."""
    texts = comments_table(spark, folder).select("content").distinct()
    known = read_table(spark, folder, "word_dict").select("word").distinct().withColumn("known", F.lit(True))
    found = find_words(texts, "content").join(known, "word", "left")
    return found.select("word", "count", "cohesion", "freedom", F.coalesce("known", F.lit(False)).alias("in_dictionary"))


def daily_hot_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words per day that stand out most in its comments. Copies of a text count once a day."""
    d = dictionary(spark, folder)
    posted = comments_table(spark, folder).where("content IS NOT NULL AND posted_at IS NOT NULL")
    texts = materialize(posted.select(F.to_date("posted_at").alias("date"), "content").distinct().withColumn("text_id", F.sha2("content", 256)))
    words = ops.segment_docs(texts.select("text_id", "content").dropDuplicates(["text_id"]), d, key="text_id")
    words = words.select("text_id", ops.remove_stop_words("words", d).alias("words"))
    # Both sides grow with the comments. Compressed text makes them look small enough to broadcast, so the join is named.
    return standout_words(texts.select("date", "text_id").join(words.hint("merge"), "text_id"))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    d = dictionary(spark, folder)
    seg = ops.segmented(comments_table(spark, folder), d, stop=True)
    return seg.withColumn("n_words", F.size("words"))


def comment_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    d = dictionary(spark, folder)
    return ops.term_counts(ops.segmented(comments_table(spark, folder), d))


def comment_tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    d = dictionary(spark, folder)
    comments = comments_table(spark, folder)
    n_docs = comments.select("comment_id").distinct().count()
    return ops.tf_idf(ops.segmented(comments, d), n_docs=n_docs)


def chi_square_term_select(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    d = dictionary(spark, folder)
    labelled = comments_table(spark, folder).where(F.col("label").isNotNull())
    docs = ops.segmented(labelled, d, stop=True, extra=("label",))
    return ops.chi_square_terms(docs, "label", "comment_id", "words", k)


def index_comment_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels numbered by falling frequency (ties by label) with Spark's StringIndexer;
    the fitted label order is the decoding table."""
    from pyspark.ml.feature import StringIndexer

    labelled = labelled_once(comments_table(spark, folder)).select("comment_id", "label")
    model = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc").fit(labelled)
    order = F.array(*[F.lit(x) for x in model.labels])
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("label", "n", (F.array_position(order, F.col("label")) - 1).cast("double").alias("label_index"))


def distinct_comment_examples(spark: SparkSession, folder: str, report_path: str | None = None) -> DataFrame:
    """One row per distinct (label, content): copies and the smallest id. The distinct
    labels are written to a small report table."""
    labelled = comments_table(spark, folder).where(F.col("label").isNotNull())
    out = labelled.groupBy("label", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min("comment_id").alias("first_id")
    )
    labelled.select("label").distinct().write.mode("overwrite").parquet(
        report_path or fresh_path(spark, "reports", "comment_labels")
    )
    return out


def sample_track_log(spark: SparkSession, folder: str, fraction: float = 0.7, seed: int = 11) -> DataFrame:
    return sampling.sample_fraction(read_table(spark, folder, "track_log"), "log_id", fraction, seed)


def sample_comments_n(spark: SparkSession, folder: str, n: int = 100, seed: int = 1) -> DataFrame:
    c = ops.one_per_id(comments_table(spark, folder), "comment_id", "content", "label", "label_source")
    return sampling.sample_n(c, "comment_id", n, seed)


def comment_train_test_split(spark: SparkSession, folder: str, train_weight: float = 0.8, seed: int = 1234) -> DataFrame:
    labelled = labelled_once(comments_table(spark, folder)).select("comment_id", "label", "label_source")
    return sampling.train_test_split(labelled, "comment_id", train_weight, seed)


def comment_spam_groups(spark: SparkSession, folder: str, min_ids: int = 2) -> DataFrame:
    """Texts posted under at least ``min_ids`` different comment ids: the copies, the
    distinct users behind them and the first id. Blank and punctuation-only texts are
    not counted, as they carry no content to repeat."""
    c = comments_table(spark, folder).where(F.col("content").rlike(r"[\p{L}\p{Nd}]"))
    return (
        c.groupBy("content")
        .agg(
            F.count_distinct("comment_id").alias("ids"),
            F.count_distinct("usercode").alias("users"),
            F.min("comment_id").alias("first_id"),
        )
        .where(F.col("ids") >= min_ids)
    )


def room_comment_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per match room and day of posting: comments (distinct ids), distinct users, labelled
    comments and the share of those labelled abusive ('positive'). Comments without a room
    form the null room."""
    c = comments_table(spark, folder).dropDuplicates(["comment_id"])
    return (
        c.groupBy("room_id", F.to_date("posted_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("comments"),
            F.count_distinct("usercode").alias("users"),
            F.count("label").alias("labelled"),
            F.count_if(F.col("label") == "positive").alias("abusive"),
        )
        .withColumn("abusive_share", F.try_divide(F.col("abusive").cast("double"), F.col("labelled").cast("double")))
    )


# Per-label sampling rates and seeds that balance abusive and normal comments.
REBALANCE_PLAN = {"negative": (0.1, 110), "positive": (0.017, 118)}


def rebalance_comment_classes(spark: SparkSession, folder: str, plan: dict | None = None,
                              report_path: str | None = None) -> DataFrame:
    """Per-label samples of human-labelled comments; rows per label before and after
    sampling are written to a small report table."""
    human = labelled_once(comments_table(spark, folder).where(F.col("label_source") == "human"))
    kept = sampling.rebalance(human.select("comment_id", "label", "content"), "comment_id", "label", plan or REBALANCE_PLAN)
    before = human.groupBy("label").agg(F.count(F.lit(1)).alias("before"))
    after = kept.groupBy("label").agg(F.count(F.lit(1)).alias("after"))
    before.join(after, "label", "left").fillna(0, ["after"]).write.mode("overwrite").parquet(
        report_path or fresh_path(spark, "reports", "rebalance")
    )
    return kept


def comment_burst_rooms(spark: SparkSession, folder: str, multiple: float = 2.0) -> DataFrame:
    """Rooms with more comments in some ten minutes than ``multiple`` times their mean per day,
    for moderation. The ten minutes may start at any moment. Comments without a room are left out."""
    use_utc(spark)
    live = read_table(spark, folder, "live_comments").where(F.col("room_id").isNotNull()).dropDuplicates(["comment_id"])
    peaks = peak_windows(live, "room_id", "posted_at", minutes=10)
    rooms = peaks.withColumn("daily_mean", F.col("comments") / F.col("days"))
    return rooms.where(F.col("peak") > F.lit(multiple) * F.col("daily_mean")).select(
        "room_id", "comments", "daily_mean", "peak", "peak_start"
    )


COMMENT_DDL = (
    "comment_id BIGINT, usercode STRING, room_id BIGINT, content STRING, label STRING, label_source STRING, posted_at TIMESTAMP"
)
JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def load_comment_json(spark: SparkSession, source: str, path: str | None = None) -> DataFrame:
    """Loads comments from JSON lines files into a typed Parquet table at ``path``, replacing
    what the table held. A missing key is null; a line that is not valid JSON stops the load."""
    lines = spark.read.schema(COMMENT_DDL).options(mode="FAILFAST", timestampFormat=JSON_TIME).json(source)
    path = path or fresh_path(spark, "tables", "comments")
    lines.write.mode("overwrite").parquet(path)
    return spark.read.schema(COMMENT_DDL).parquet(path)


# Reference answers in DuckDB SQL over the same tables, used by the tests.
CLEAN_COMMENT_TEXT_SQL = """
SELECT DISTINCT comment_id, regexp_replace(content, '[^一-龥A-Za-z]', ' ', 'g') AS cleaned FROM comments
"""

TOKENIZE_COMMENTS_SQL = r"""
WITH c AS (SELECT DISTINCT comment_id, content FROM comments)
SELECT comment_id, list_transform(regexp_extract_all(content, '[\pL\p{Nd}]+'), lambda w: lower(w)) AS tokens,
       CAST(len(regexp_extract_all(content, '[\pL\p{Nd}]+')) AS INTEGER) AS n_tokens
FROM c
"""

INDEX_COMMENT_LABELS_SQL = """
WITH c AS (SELECT DISTINCT comment_id, label FROM comments WHERE label IS NOT NULL),
n AS (SELECT label, count(*) AS n FROM c GROUP BY label)
SELECT label, n, (row_number() OVER (ORDER BY n DESC, label) - 1)::DOUBLE AS label_index FROM n
"""

DISTINCT_COMMENT_EXAMPLES_SQL = """
SELECT label, content, count(*) AS copies, min(comment_id) AS first_id
FROM comments WHERE label IS NOT NULL GROUP BY label, content
"""

_HASH = "(('0x' || substr(md5({seed} || ':' || CAST({key} AS VARCHAR)), 1, 8))::UBIGINT)::DOUBLE / 4294967296.0"

SAMPLE_TRACK_LOG_SQL = f"SELECT * FROM track_log WHERE {_HASH.format(seed=repr('11'), key='log_id')} < 0.7"

SAMPLE_COMMENTS_N_SQL = f"""
WITH c AS (SELECT DISTINCT comment_id, content, label, label_source FROM comments)
SELECT comment_id, content, label, label_source FROM c
ORDER BY {_HASH.format(seed=repr('1'), key='comment_id')}, comment_id LIMIT 100
"""

COMMENT_TRAIN_TEST_SPLIT_SQL = f"""
WITH c AS (SELECT DISTINCT comment_id, label, label_source FROM comments WHERE label IS NOT NULL)
SELECT comment_id, label, label_source,
       CASE WHEN {_HASH.format(seed=repr('1234'), key='comment_id')} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM c
"""

REBALANCE_COMMENT_CLASSES_SQL = f"""
WITH c AS (SELECT DISTINCT comment_id, label, content FROM comments
           WHERE label IS NOT NULL AND label_source = 'human')
SELECT comment_id, label, content FROM c
WHERE (label = 'negative' AND {_HASH.format(seed=repr('110'), key='comment_id')} < 0.1)
   OR (label = 'positive' AND {_HASH.format(seed=repr('118'), key='comment_id')} < 0.017)
"""

COMMENT_SPAM_GROUPS_SQL = r"""
SELECT content, count(DISTINCT comment_id) AS ids, count(DISTINCT usercode) AS users, min(comment_id) AS first_id
FROM comments WHERE regexp_matches(content, '[\pL\p{Nd}]')
GROUP BY content HAVING count(DISTINCT comment_id) >= 2
"""

ROOM_COMMENT_ACTIVITY_SQL = """
WITH c AS (SELECT DISTINCT comment_id, room_id, usercode, label, posted_at FROM comments)
SELECT room_id, CAST(posted_at AS DATE) AS day, count(*) AS comments, count(DISTINCT usercode) AS users,
       count(label) AS labelled, count(*) FILTER (WHERE label = 'positive') AS abusive,
       CASE WHEN count(label) > 0 THEN (count(*) FILTER (WHERE label = 'positive'))::DOUBLE / count(label) END
         AS abusive_share
FROM c GROUP BY 1, 2
"""

COMMENT_BURST_ROOMS_SQL = """
WITH c AS (SELECT DISTINCT ON (comment_id) room_id, posted_at FROM live_comments WHERE room_id IS NOT NULL),
w AS (SELECT a.room_id, a.posted_at, count(*) AS n FROM (SELECT DISTINCT * FROM c) a JOIN c b ON b.room_id = a.room_id
        AND b.posted_at >= a.posted_at AND b.posted_at < a.posted_at + INTERVAL 10 MINUTE GROUP BY 1, 2),
p AS (SELECT DISTINCT ON (room_id) room_id, n AS peak, posted_at AS peak_start FROM w ORDER BY room_id, n DESC, posted_at),
r AS (SELECT room_id, count(*) AS comments, count(*) / count(DISTINCT CAST(posted_at AS DATE)) AS daily_mean FROM c GROUP BY 1)
SELECT room_id, comments, daily_mean, peak, peak_start FROM r JOIN p USING (room_id) WHERE peak > 2 * daily_mean
"""
