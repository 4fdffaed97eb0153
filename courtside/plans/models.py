"""Model jobs: user clustering, comment classifiers, saved-model scoring, vector features."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.hashing import hash_unit
from courtside.ml import bayes, classify, clustering, sparse_kmeans
from courtside.ml.factors import fit_factors
from courtside.operators import preferences as prefs
from courtside.operators import text as text_ops
from courtside.operators import vectors
from courtside.plans.comments import comments_table, dictionary
from courtside.session import fresh_path, materialize, path_exists, shared_path
from courtside.sources.files import export_delimited, export_lines, scan_libsvm, to_libsvm_lines
from courtside.sources.tables import read_table

TEST_SEED = "1234"


def model_path(spark: SparkSession, name: str, folder: str) -> str:
    """Stable model location for a model trained on the tables of ``folder``."""
    return shared_path(spark, "models", name, hashlib.md5(folder.encode()).hexdigest()[:12])


# ---- user clustering -------------------------------------------------------------


def follow_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each user (``who``) follows each team (``what``)."""
    teams = prefs.repair_team_rows(read_table(spark, folder, "followed_teams"))
    return teams.groupBy(F.col("usercode").alias("who"), F.col("name").alias("what")).agg(F.count("*").cast("double").alias("count"))


def user_team_kmeans(spark: SparkSession, folder: str, k: int = 10, max_iter: int = 20, seed: int = 11,
                     out_path: str | None = None) -> DataFrame:
    """Users clustered by followed-team counts. Saves the centres, which are the whole model, writes
    the assignment as one CSV file and the cost (sum of squared distances) as a report."""
    counts = materialize(follow_counts(spark, folder))
    base = out_path or fresh_path(spark, "models", "user_team_kmeans")
    sparse_kmeans.fit(counts, [k], max_iter, seed).write.mode("overwrite").parquet(f"{base}/centres")
    assigned = materialize(_assigned(counts, spark.read.parquet(f"{base}/centres")))
    export_delimited(assigned, f"{base}/assignment", single_file=True)
    assigned.agg(F.sum("sq_distance").alias("cost")).write.mode("overwrite").parquet(f"{base}/cost")
    return assigned


def _assigned(counts: DataFrame, centres: DataFrame) -> DataFrame:
    return sparse_kmeans.nearest(counts, centres).select(F.col("who").alias("usercode"), "cluster", "sq_distance")


def user_team_kmeans_sweep(spark: SparkSession, folder: str, ks=(2, 4, 6, 8, 10), holdout: float | None = None,
                           seed: int = 11) -> DataFrame:
    """k-means cost for each k over all users, to choose k. With ``holdout`` that share of the users
    is left out of the fit and gets a cost of its own."""
    held = hash_unit(seed, "who") < F.lit(float(holdout or 0.0))
    counts = materialize(follow_counts(spark, folder).withColumn("held", held))
    centres = sparse_kmeans.fit(counts.filter(~F.col("held")).drop("held"), list(ks), seed=seed)
    placed = sparse_kmeans.nearest(counts, centres).withColumn("held", held)
    return placed.groupBy("k").agg(
        F.sum(F.when(~F.col("held"), F.col("sq_distance"))).alias("cost"),
        F.sum(F.when(F.col("held"), F.col("sq_distance"))).alias("holdout_cost"),
    ).orderBy("k")


def kmeans_assign_fixed(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Users assigned to the vectors of the k smallest usercodes as centres."""
    counts = materialize(follow_counts(spark, folder))
    first = counts.select("who").distinct().orderBy("who").limit(k)
    numbered = first.select("who", (F.row_number().over(Window.orderBy("who")) - 1).alias("cluster"))  # k rows
    centres = counts.join(F.broadcast(numbered), "who").select(F.lit(k).alias("k"), "cluster", "what", F.col("count").alias("value"))
    return _assigned(counts, materialize(centres))


def cluster_exemplars(spark: SparkSession, folder: str, k: int = 5, n: int = 20) -> DataFrame:
    return clustering.exemplars(kmeans_assign_fixed(spark, folder, k), "usercode", n)


def factorize_team_follows(spark: SparkSession, folder: str, rank: int = 20, iters: int = 10,
                           reg: float = 0.1) -> DataFrame:
    """Factor vectors of users and teams from follow counts by alternating least squares
    (implicit feedback: a count is a strength of preference): ``kind`` (user or team), ``name``,
    ``features``."""
    teams = prefs.repair_team_rows(read_table(spark, folder, "followed_teams"))
    counts = materialize(teams.groupBy("usercode", "name").agg(F.count(F.lit(1)).cast("float").alias("n")))
    factors = fit_factors(counts, "usercode", "name", "n", rank, iters, reg)
    return factors.users.select(F.lit("user").alias("kind"), F.col("usercode").alias("name"), "features").union(
        factors.items.select(F.lit("team"), "name", "features")
    )


# ---- comment classifiers ------------------------------------------------------------


def labelled_comments(spark: SparkSession, folder: str, source: str = "human", dedupe_pairs: bool = True) -> DataFrame:
    """comment_id, label, words for labelled comments of one source, one per comment id;
    repeated (label, content) pairs keep their smallest id."""
    d = dictionary(spark, folder)
    rows = comments_table(spark, folder).where(
        (F.col("label_source") == source) & F.col("label").isNotNull()
    )
    if dedupe_pairs:
        rows = rows.groupBy("label", "content").agg(F.min("comment_id").alias("comment_id"))
    return text_ops.segmented(rows, d, stop=True, extra=("label",))


def _split(df: DataFrame):
    test = hash_unit(TEST_SEED, "comment_id") >= F.lit(0.8)
    return df.where(~test), df.where(test)


def _reported(spark: SparkSession, pred: DataFrame, report: str) -> DataFrame:
    """Writes predictions with their accuracy and confusion matrix, and reads the predictions back."""
    pred.write.mode("overwrite").parquet(f"{report}/predictions")
    out = spark.read.parquet(f"{report}/predictions")
    classify.accuracy(out).write.mode("overwrite").parquet(f"{report}/accuracy")
    classify.confusion(out).write.mode("overwrite").parquet(f"{report}/confusion")
    return out


def _train_and_score(spark, folder, pipeline, name, report_path):
    data = materialize(labelled_comments(spark, folder))
    train, test = _split(data)
    model = classify.fit_text_model(pipeline(partitions=classify.word_vector_tasks(train)), train)
    model.write().overwrite().save(model_path(spark, name, folder))
    return _reported(spark, classify.score_text(model, test, ["comment_id", "label"]), report_path or fresh_path(spark, "reports", name))


def comment_classifier_bayes(spark: SparkSession, folder: str, report_path: str | None = None) -> DataFrame:
    """TF-IDF naive Bayes on human-labelled comments; scores the hash-chosen test split.
    The model's tables are saved; accuracy and the confusion matrix are written."""
    train, test = _split(materialize(labelled_comments(spark, folder)))
    path = model_path(spark, "comment_bayes", folder)
    bayes.save(bayes.fit(train), path)
    pred = bayes.score(test, bayes.load(spark, path), ["comment_id", "label"]).drop("p_positive")
    return _reported(spark, pred, report_path or fresh_path(spark, "reports", "comment_bayes"))


def comment_classifier_mlp(spark: SparkSession, folder: str, report_path: str | None = None) -> DataFrame:
    return _train_and_score(spark, folder, classify.mlp_pipeline, "comment_mlp", report_path)


def comment_classifier_forest(spark: SparkSession, folder: str, report_path: str | None = None) -> DataFrame:
    return _train_and_score(spark, folder, classify.forest_pipeline, "comment_forest", report_path)


def classification_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the naive Bayes comment classifier on its test split."""
    return classify.accuracy(comment_classifier_bayes(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return classify.confusion(comment_classifier_bayes(spark, folder))


def score_comments_saved_model(spark: SparkSession, folder: str, path: str | None = None,
                               out_path: str | None = None) -> DataFrame:
    """Loads the saved naive Bayes model (training it first only if none is saved for
    these tables) and scores unlabelled comments; exports the predictions as one file."""
    path = path or model_path(spark, "comment_bayes", folder)
    if not path_exists(spark, f"{path}/classes/_SUCCESS"):
        comment_classifier_bayes(spark, folder)
    unlabelled = comments_table(spark, folder).where(F.col("label").isNull())
    docs = text_ops.segmented(unlabelled, dictionary(spark, folder), stop=True)
    pred = bayes.score(docs, bayes.load(spark, path), ["comment_id"]).drop("p_positive").orderBy("predicted", "comment_id")
    export_delimited(pred, out_path or fresh_path(spark, "exports", "comment_predictions"), single_file=True)
    return pred


def comment_label_audit(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Machine labels scored by naive Bayes trained on all human labels: counts per
    (machine_label, predicted); disagreeing ids are written, sorted, to one file."""
    model = bayes.fit(materialize(labelled_comments(spark, folder, "human")))
    machine = labelled_comments(spark, folder, "machine", dedupe_pairs=False)
    pred = materialize(bayes.score(machine, model, ["comment_id", "label"]).withColumnRenamed("label", "machine_label"))
    path = out_path or fresh_path(spark, "exports", "label_disagreements")
    pred.where(F.col("machine_label") != F.col("predicted")).select("comment_id").orderBy("comment_id").coalesce(
        1
    ).write.mode("overwrite").csv(path)
    return pred.groupBy("machine_label", "predicted").agg(F.count(F.lit(1)).alias("n"))


def doubtful_comment_labels(spark: SparkSession, folder: str, folds: int = 5, report_path: str | None = None) -> DataFrame:
    """All labelled comments with the label that a model finds likelier, and the probability of the
    given one. Comments are dealt into ``folds`` parts by their content, and each part is judged by a model
    of the others, which has not seen that content. Comments per label source, label and likely label
    are written to ``report_path``."""
    rows = comments_table(spark, folder).where(F.col("label").isNotNull()).dropDuplicates(["comment_id"])
    return label_doubts(rows, dictionary(spark, folder), folds, report_path or fresh_path(spark, "reports", "comment_labels"))


def label_doubts(rows: DataFrame, words: text_ops.Dictionary, folds: int, report_path: str) -> DataFrame:
    """See ``doubtful_comment_labels``. Takes one row per ``comment_id`` with ``content``, ``label`` and
    ``label_source``."""
    # Spam repeats a text thousands of times: each pair of text and label is read, learnt and judged once.
    texts = rows.groupBy("content", "label").agg(F.min("comment_id").alias("comment_id"))
    fold = F.floor(hash_unit(TEST_SEED, F.coalesce("content", F.lit(""))) * folds).cast("int")
    docs = text_ops.segmented(texts.select("comment_id", "content", "label", fold.alias("fold")), words, extra=("content", "label", "fold"))
    docs = materialize(docs)
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda part: part != F.col("fold"))
    models = bayes.fit(docs.withColumn("fold", F.explode(others)), by="fold")
    judged = bayes.score(docs, models, ["comment_id", "content", "label"], by="fold").select(
        "content", "label", F.col("predicted").alias("likely"),
        F.when(F.col("label") == classify.POSITIVE, F.col("p_positive")).otherwise(1 - F.col("p_positive")).alias("p_label"),
    )
    same = rows["content"].eqNullSafe(judged["content"]) & (rows["label"] == judged["label"])
    out = materialize(rows.join(judged, same).select(rows["comment_id"], rows["label"], "likely", "p_label", "label_source"))
    out.groupBy("label_source", "label", "likely").agg(F.count("*").alias("comments")).write.mode("overwrite").parquet(report_path)
    return out.drop("label_source")


def _word_vectors(spark: SparkSession, folder: str, size: int, seed: int = 1234):
    from pyspark.ml.feature import Word2Vec

    d = dictionary(spark, folder)
    docs = materialize(text_ops.segmented(comments_table(spark, folder), d, stop=True))
    model = Word2Vec(inputCol="words", outputCol="_v", vectorSize=size, minCount=1, seed=seed,
                     numPartitions=classify.word_vector_tasks(docs), maxIter=2).fit(docs)
    return model.transform(docs)


def embed_comments(spark: SparkSession, folder: str, size: int = 20) -> DataFrame:
    """Word vectors learnt from segmented comments, averaged per comment."""
    from pyspark.ml.functions import vector_to_array

    return _word_vectors(spark, folder, size).select("comment_id", vector_to_array("_v").alias("vector"))


def comment_clusters(spark: SparkSession, folder: str, k: int = 3, size: int = 20, seed: int = 11) -> DataFrame:
    """Comments clustered by min-max scaled averaged word vectors."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import MinMaxScaler

    v = _word_vectors(spark, folder, size)
    scaled = MinMaxScaler(inputCol="_v", outputCol="_s").fit(v).transform(v)
    model = KMeans(k=k, seed=seed, featuresCol="_s", maxIter=20).fit(scaled)
    return model.transform(scaled).select("comment_id", F.col("prediction").cast("int").alias("cluster"))


# ---- vectors ------------------------------------------------------------------------


def _embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "embeddings")


def classify_vectors_forest(spark: SparkSession, folder: str, trees: int = 5, report_path: str | None = None) -> DataFrame:
    """Random forest on embedding slots; test rows are hash_unit('1234', vec_id) >= 0.7. A test row
    without a vector gets the most frequent label.
    The trees' description, accuracy and test error are written to a report."""
    emb = _embeddings(spark, folder).withColumn("_label_text", F.col("label").cast("string"))
    test = hash_unit(TEST_SEED, "vec_id") >= F.lit(0.7)
    known = emb.where(F.col("embedding").isNotNull()).withColumn("_x", vectors.as_vector("embedding"))
    model = classify.forest_on_vectors(known.where(~test & F.col("label").isNotNull()), "_x", "label", trees)
    usual = model.stages[0].labels[0]
    pred = model.transform(known.where(test)).select("vec_id", "label", "_predicted_text").unionByName(
        emb.where(test & F.col("embedding").isNull()).select("vec_id", "label", F.lit(usual).alias("_predicted_text"))
    ).select("vec_id", "label", F.col("_predicted_text").cast("int").alias("predicted"))
    report = report_path or fresh_path(spark, "reports", "vector_forest")
    spark.createDataFrame([(model.stages[1].toDebugString,)], "trees STRING").write.mode("overwrite").parquet(
        f"{report}/trees"
    )
    classify.accuracy(pred.select(F.col("label").cast("string").alias("label"),
                                  F.col("predicted").cast("string").alias("predicted"))).write.mode(
        "overwrite").parquet(f"{report}/accuracy")
    return pred


def minmax_scale_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return vectors.minmax_scale(_embeddings(spark, folder), "vec_id", "embedding")


def pca_project_vectors(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    return vectors.pca_project(_embeddings(spark, folder), "vec_id", "embedding", k)


def slice_vector_slots(spark: SparkSession, folder: str, indices=(1, 2)) -> DataFrame:
    return vectors.slice_slots(_embeddings(spark, folder), "vec_id", "embedding", list(indices))


def embedding_libsvm_round_trip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Labelled vectors written as LIBSVM text and read back with the known length.

    LIBSVM has no null: a missing label is written as NaN, and a missing vector by a 1 in a slot
    after the last one. Both are turned back on reading."""
    emb = _embeddings(spark, folder)
    size = emb.select(F.max(F.size("embedding"))).first()[0] or 0
    absent = F.concat(F.array_repeat(F.lit(0.0), size), F.array(F.lit(1.0)))
    rows = emb.select(
        F.coalesce(F.col("label").cast("double"), F.lit(float("nan"))).alias("label"),
        F.coalesce(F.col("embedding").cast("array<double>"), absent).alias("embedding"),
    )
    path = path or fresh_path(spark, "exports", "embeddings_libsvm")
    export_lines(to_libsvm_lines(rows, "label", "embedding"), path)
    return scan_libsvm(spark, path, size + 1).select(
        F.when(~F.isnan("label"), F.col("label")).alias("label"),
        F.when(F.get("features", F.lit(size)) == 0, F.slice("features", 1, size)).alias("features"),
    )


# Reference answers in DuckDB SQL over the same tables, used by the tests.
MINMAX_SCALE_VECTORS_SQL = """
WITH e AS (SELECT vec_id, unnest(embedding)::DOUBLE AS x, generate_subscripts(embedding, 1) AS i FROM embeddings),
b AS (SELECT i, min(x) AS lo, max(x) AS hi FROM e GROUP BY i)
SELECT vec_id, list(CASE WHEN hi = lo THEN 0.5 ELSE (x - lo) / (hi - lo) END ORDER BY i) AS scaled
FROM e JOIN b USING (i) GROUP BY vec_id
UNION ALL
SELECT vec_id, NULL AS scaled FROM embeddings WHERE embedding IS NULL
"""

SLICE_VECTOR_SLOTS_SQL = """
SELECT vec_id, CASE WHEN embedding IS NOT NULL THEN [embedding[2]::DOUBLE, embedding[3]::DOUBLE] END AS sliced
FROM embeddings
"""

EMBEDDING_LIBSVM_ROUND_TRIP_SQL = """
SELECT label::DOUBLE AS label, CAST(embedding AS DOUBLE[]) AS features FROM embeddings
"""

_MATRIX = """
WITH rep AS (
  SELECT CASE WHEN prefix(usercode, '[') THEN substr(usercode, 2) ELSE usercode END AS usercode, name
  FROM followed_teams),
names AS (SELECT DISTINCT name FROM rep),
users AS (SELECT DISTINCT usercode FROM rep),
c AS (SELECT usercode, name, count(*)::DOUBLE AS n FROM rep GROUP BY 1, 2),
g AS (SELECT u.usercode, nm.name, coalesce(c.n, 0.0) AS n
      FROM users u CROSS JOIN names nm LEFT JOIN c ON c.usercode = u.usercode AND c.name = nm.name),
centres AS (SELECT usercode AS cu, row_number() OVER (ORDER BY usercode) - 1 AS cluster
            FROM users ORDER BY usercode LIMIT 5),
d AS (SELECT g.usercode, ce.cluster, sum((g.n - gc.n) * (g.n - gc.n)) AS sq
      FROM g CROSS JOIN centres ce JOIN g gc ON gc.usercode = ce.cu AND gc.name = g.name
      GROUP BY g.usercode, ce.cluster),
a AS (SELECT usercode, CAST(arg_min(cluster, sq * 1000 + cluster) AS INTEGER) AS cluster, min(sq) AS sq_distance
      FROM d GROUP BY usercode)
"""

KMEANS_ASSIGN_FIXED_SQL = _MATRIX + "SELECT usercode, cluster, sq_distance FROM a"

CLUSTER_EXEMPLARS_SQL = _MATRIX + """,
r AS (SELECT cluster, CAST(row_number() OVER (PARTITION BY cluster ORDER BY sq_distance, usercode) AS INTEGER) AS rank,
             usercode, sq_distance FROM a)
SELECT * FROM r WHERE rank <= 20
"""
