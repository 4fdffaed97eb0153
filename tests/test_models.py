import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.functions.hashing import hash_unit
from courtside.plans import models as plans
from courtside.plans import preferences
from tests.compare import assert_same, duckdb_rows
from tests.conftest import data_dir

CASES = [
    ("minmax_scale_vectors", plans.MINMAX_SCALE_VECTORS_SQL),
    ("slice_vector_slots", plans.SLICE_VECTOR_SLOTS_SQL),
    ("embedding_libsvm_round_trip", plans.EMBEDDING_LIBSVM_ROUND_TRIP_SQL),
    ("kmeans_assign_fixed", plans.KMEANS_ASSIGN_FIXED_SQL),
    ("cluster_exemplars", plans.CLUSTER_EXEMPLARS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same(getattr(plans, name)(spark, folder), folder, sql, digits=9)


def test_kmeans_laws(spark, scratch):
    folder = data_dir("sf0.01")
    out = plans.user_team_kmeans(spark, folder, out_path=f"{scratch}/km").collect()
    matrix = {r.usercode: np.array(r.counts) for r in preferences.team_matrix(spark, folder).collect()}
    places = {team: i for i, team in enumerate(preferences.team_matrix(spark, folder).first().teams)}
    centres = np.zeros((10, len(places)))
    for r in spark.read.parquet(f"{scratch}/km/centres").collect():
        centres[r.cluster, places[r.what]] = r.value
    assert len({r.cluster for r in out}) == 10 and len(out) == len(matrix)
    for r in out:
        d = ((centres - matrix[r.usercode]) ** 2).sum(axis=1)
        assert d[r.cluster] <= d.min() + 1e-9
        assert abs(d[r.cluster] - r.sq_distance) < 1e-6
    for cluster in range(10):
        mean = np.mean([matrix[r.usercode] for r in out if r.cluster == cluster], axis=0)
        assert np.linalg.norm(mean - centres[cluster]) <= 1e-3 * np.linalg.norm(mean)
    files = [p for p in __import__("os").listdir(f"{scratch}/km/assignment") if p.startswith("part-")]
    assert len(files) == 1
    cost = spark.read.parquet(f"{scratch}/km/cost").first().cost
    assert abs(cost - sum(r.sq_distance for r in out)) < 1e-6


def test_kmeans_is_as_good_as_on_dense_vectors(spark):
    from courtside.ml.clustering import fit_kmeans

    folder = data_dir("sf0.01")
    (row,) = plans.user_team_kmeans_sweep(spark, folder, ks=(8,)).collect()
    matrix = preferences.team_matrix(spark, folder)
    assert row.cost <= 1.1 * min(fit_kmeans(matrix, "counts", 8, seed=s).summary.trainingCost for s in (1, 2, 3))


def test_kmeans_plan_holds_neither_dense_rows_nor_centres(spark):
    plan = plans.kmeans_assign_fixed(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in plan and "transform(" not in plan


def test_kmeans_on_few_rows(spark):
    from courtside.ml import sparse_kmeans

    counts = spark.createDataFrame([("u", "a", 1.0), ("v", "b", 2.0), ("w", "b", 2.0)], "who string, what string, count double")
    centres = sparse_kmeans.fit(counts, [1, 5])
    placed = sparse_kmeans.nearest(counts, centres)
    assert placed.filter("k = 5").agg(F.sum("sq_distance")).first()[0] == 0
    assert abs(placed.filter("k = 1").agg(F.sum("sq_distance")).first()[0] - (4 / 9 + 16 / 9 + 2 * (1 / 9 + 4 / 9))) < 1e-9
    assert sparse_kmeans.fit(counts.limit(0), [3]).count() == 0


def test_kmeans_passes_join_no_users(spark):
    from courtside.ml import sparse_kmeans

    counts = spark.createDataFrame([(f"u{i}", f"t{i % 7}", 1.0 + i % 3) for i in range(60)], "who string, what string, count double")
    placed = sparse_kmeans.nearest(counts, sparse_kmeans.fit(counts, [2, 3]))
    assert placed.count() == 120
    assert "Join" not in placed._jdf.queryExecution().executedPlan().toString()


def test_kmeans_takes_few_jobs_per_pass(spark):
    from courtside.ml import sparse_kmeans

    # Made up for the test: counts on which twenty passes do not settle.
    draws = np.random.default_rng(5).integers(0, 40, (3000, 2))
    rows = [(int(i // 3), int(what), float(1 + n % 4)) for i, (what, n) in enumerate(draws)]
    counts = spark.createDataFrame(rows, "who int, what int, count double").groupBy("who", "what").agg(F.sum("count").alias("count"))
    jobs = []
    for passes in (2, 6):
        spark.sparkContext.setJobGroup(f"passes-{passes}", "")
        sparse_kmeans.fit(counts, [8], max_iter=passes)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"passes-{passes}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 4 <= jobs[1] - jobs[0] <= 4 * 2


def test_sweep_reports_each_k(spark):
    rows = plans.user_team_kmeans_sweep(spark, data_dir("sf0.01"), ks=(2, 5)).collect()
    assert [r.k for r in rows] == [2, 5]
    assert all(r.cost >= 0 and r.holdout_cost is None for r in rows)
    (row,) = plans.user_team_kmeans_sweep(spark, data_dir("sf0.01"), ks=(5,), holdout=0.3).collect()
    assert row.cost < rows[1].cost and row.holdout_cost > 0


def test_factors_of_users_and_teams(spark):
    from courtside.sources.tables import read_table

    follows = read_table(spark, data_dir("sf0.01"), "followed_teams")
    rows = plans.factorize_team_follows(spark, data_dir("sf0.01"), rank=4, iters=2).collect()
    assert {len(r.features) for r in rows} == {4}
    assert sum(r.kind == "user" for r in rows) >= 0.9 * follows.select("usercode").distinct().count()
    assert sum(r.kind == "team" for r in rows) >= 60


def test_pca_matches_numpy_up_to_sign(spark):
    folder = data_dir("sf0.01")
    got = {r.vec_id: np.array(r.projection) for r in plans.pca_project_vectors(spark, folder).collect()}
    _, rows = duckdb_rows(folder, "SELECT vec_id, embedding FROM embeddings")
    ids = [r[0] for r in rows]
    x = np.array([[float(v) for v in r[1]] for r in rows])
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    comps = vecs[:, np.argsort(vals)[::-1][:2]]
    expect = x @ comps
    g = np.array([got[i] for i in ids])
    for j in range(2):
        sign = 1.0 if np.dot(g[:, j], expect[:, j]) >= 0 else -1.0
        assert np.allclose(g[:, j] * sign, expect[:, j], atol=1e-6)


def test_classifiers_score_every_test_comment(spark, scratch):
    folder = data_dir("sf0.01")
    pred = plans.comment_classifier_bayes(spark, folder, report_path=f"{scratch}/nb").collect()
    assert pred and {r.predicted for r in pred} <= {"positive", "negative"}
    acc = spark.read.parquet(f"{scratch}/nb/accuracy").first()
    assert acc.total == len(pred) and abs(acc.accuracy + acc.error - 1.0) < 1e-12
    assert sum(r.n for r in spark.read.parquet(f"{scratch}/nb/confusion").collect()) == len(pred)
    ids = [r.comment_id for r in pred]
    assert len(ids) == len(set(ids))


def test_bayes_tables_give_what_a_pipeline_gives(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import IDF, CountVectorizer, Normalizer

    from courtside.ml import bayes

    docs = plans.labelled_comments(spark, data_dir("sf0.01")).withColumn("y", (F.col("label") == "positive").cast("double")).cache()
    train, test = docs.filter("comment_id % 3 > 0"), docs.filter("comment_id % 3 = 0")
    stages = [CountVectorizer(inputCol="words", outputCol="tf"), IDF(inputCol="tf", outputCol="w"),
              Normalizer(inputCol="w", outputCol="x"), NaiveBayes(featuresCol="x", labelCol="y")]
    want = {r.comment_id: r.probability[1] for r in Pipeline(stages=stages).fit(train).transform(test).collect()}
    got = {r.comment_id: r for r in bayes.score(test, bayes.fit(train), ["comment_id"]).collect()}
    assert got.keys() == want.keys() and len(got) > 50
    for i, p in want.items():
        assert abs(got[i].p_positive - p) < 1e-9
        assert (got[i].predicted == "positive") == (p > 0.5)


def test_bayes_reaches_its_accuracy(spark):
    assert plans.classification_accuracy(spark, data_dir("sf0.1")).first().accuracy >= 0.88


def test_swapped_labels_are_doubted(spark, scratch):
    from courtside.plans.comments import comments_table, dictionary

    folder = data_dir("sf0.1")
    rows = comments_table(spark, folder).filter("label is not null").dropDuplicates(["comment_id"])
    swapped = hash_unit("swap", "comment_id") < 0.05  # labels made wrong for the test
    other = F.when(F.col("label") == "positive", "negative").otherwise("positive")
    changed = rows.withColumn("label", F.when(swapped, other).otherwise(F.col("label")))
    out = plans.label_doubts(changed, dictionary(spark, folder), 5, f"{scratch}/report").withColumn("swapped", swapped).cache()
    assert out.count() == rows.count()
    assert out.filter("(p_label < 0.5 and likely = label) or (p_label > 0.5 and likely <> label) or p_label is null").count() == 0
    doubted = {r.swapped: r.share for r in out.groupBy("swapped").agg(F.avg((F.col("likely") != F.col("label")).cast("int")).alias("share")).collect()}
    assert doubted[True] >= 3 * doubted[False] and doubted[False] < 0.22
    report = spark.read.parquet(f"{scratch}/report")
    assert report.agg(F.sum("comments")).first()[0] == out.count()


def test_saved_model_scores_are_stable(spark, scratch):
    folder = data_dir("sf0.01")
    plans.comment_classifier_bayes(spark, folder, report_path=f"{scratch}/nb")
    a = plans.score_comments_saved_model(spark, folder, out_path=f"{scratch}/a").collect()
    b = plans.score_comments_saved_model(spark, folder, out_path=f"{scratch}/b").collect()
    assert a == b and a == sorted(a, key=lambda r: (r.predicted, r.comment_id))


def test_accuracy_counts_nulls_as_wrong(spark):
    from courtside.ml.classify import accuracy, confusion

    df = spark.createDataFrame([("a", "a"), ("a", "b"), (None, "a"), ("b", None)], "label string, predicted string")
    r = accuracy(df).first()
    assert (r.correct, r.total, r.accuracy, r.error) == (1, 4, 0.25, 0.75)
    assert {(x.label, x.predicted): x.n for x in confusion(df).collect()} == {
        ("a", "a"): 1, ("a", "b"): 1, (None, "a"): 1, ("b", None): 1}
    empty = accuracy(df.where(F.lit(False))).first()
    assert empty.total == 0 and empty.accuracy is None


def test_vector_forest_decodes_labels(spark, scratch):
    rows = plans.classify_vectors_forest(spark, data_dir("sf0.01"), report_path=f"{scratch}/rf").collect()
    labels = {r.label for r in rows}
    assert rows and {r.predicted for r in rows} <= set(range(10)) and labels <= set(range(10))
    odd = plans.classify_vectors_forest(spark, data_dir("odd"), report_path=f"{scratch}/odd").collect()
    test_rows = spark.read.parquet(f"{data_dir('odd')}/embeddings.parquet").filter(hash_unit("1234", "vec_id") >= 0.7)
    assert sorted(r.vec_id for r in odd) == sorted(r.vec_id for r in test_rows.select("vec_id").collect())
    assert None in {r.label for r in odd} and None not in {r.predicted for r in odd}
    assert "Tree" in spark.read.parquet(f"{scratch}/rf/trees").first().trees


@pytest.mark.parametrize("job", [plans.comment_classifier_mlp, plans.comment_classifier_forest])
def test_classifiers_on_word_vectors_reach_their_accuracy(spark, job):
    from courtside.ml.classify import accuracy

    assert accuracy(job(spark, data_dir("sf0.1"))).first().accuracy >= 0.8


def test_label_audit_covers_all_machine_labels(spark):
    folder = data_dir("sf0.1")
    rows = plans.comment_label_audit(spark, folder).collect()
    machine = spark.read.parquet(f"{folder}/comments.parquet").where("label_source = 'machine' AND label IS NOT NULL")
    assert sum(r.n for r in rows) == machine.select("comment_id").distinct().count()
    assert sum(r.n for r in rows if r.machine_label == r.predicted) / sum(r.n for r in rows) >= 0.8


def test_comment_vectors_and_clusters_cover_all_comments(spark):
    folder = data_dir("sf0.01")
    n = spark.read.parquet(f"{folder}/comments.parquet").select("comment_id").distinct().count()
    vectors = plans.embed_comments(spark, folder).collect()
    assert len(vectors) == n and {len(r.vector) for r in vectors} == {20}
    clusters = plans.comment_clusters(spark, folder).collect()
    assert len(clusters) == n and {r.cluster for r in clusters} == {0, 1, 2}
