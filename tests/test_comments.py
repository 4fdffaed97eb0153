import math
import unicodedata
from collections import Counter

import pytest

from courtside.plans import comments as plans
from tests.compare import assert_same, duckdb_rows
from tests.conftest import data_dir

CASES = [
    ("clean_comment_text", plans.CLEAN_COMMENT_TEXT_SQL),
    ("tokenize_comments", plans.TOKENIZE_COMMENTS_SQL),
    ("index_comment_labels", plans.INDEX_COMMENT_LABELS_SQL),
    ("distinct_comment_examples", plans.DISTINCT_COMMENT_EXAMPLES_SQL),
    ("sample_track_log", plans.SAMPLE_TRACK_LOG_SQL),
    ("sample_comments_n", plans.SAMPLE_COMMENTS_N_SQL),
    ("comment_train_test_split", plans.COMMENT_TRAIN_TEST_SPLIT_SQL),
    ("rebalance_comment_classes", plans.REBALANCE_COMMENT_CLASSES_SQL),
    ("comment_spam_groups", plans.COMMENT_SPAM_GROUPS_SQL),
    ("room_comment_activity", plans.ROOM_COMMENT_ACTIVITY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same(getattr(plans, name)(spark, folder), folder, sql)


def _is_word_char(ch):
    return unicodedata.category(ch)[0] == "L" or unicodedata.category(ch) == "Nd"


def _brute_segment(text, words, cut_chars, max_len):
    out, i = [], 0
    while i < len(text):
        ch = text[i]
        if not _is_word_char(ch) or ch in cut_chars:
            i += 1
            continue
        n = 1
        for k in range(max_len, 1, -1):
            piece = text[i:i + k]
            if len(piece) == k and piece in words:
                n = k
                break
        out.append(text[i:i + n])
        i += n
    return out


def _reference(folder):
    _, dict_rows = duckdb_rows(folder, "SELECT word, tag FROM word_dict")
    cut = {w for w, t in dict_rows if t == "w" and len(w) == 1}
    words = {w for w, t in dict_rows if len(w) > 1 and all(_is_word_char(c) and c not in cut for c in w)}
    removed = {w for w, t in dict_rows if t in ("stop", "w")}
    max_len = max(len(w) for w in words)
    _, rows = duckdb_rows(folder, "SELECT DISTINCT comment_id, content, label FROM comments")
    return {cid: (_brute_segment(c, words, cut, max_len), label) for cid, c, label in rows}, removed


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_segmentation_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    ref, removed = _reference(folder)
    got = {r.comment_id: r.words for r in plans.segment_comments(spark, folder).collect()}
    assert got == {k: v[0] for k, v in ref.items()}
    kept = {r.comment_id: r.words for r in plans.remove_stop_words(spark, folder).collect()}
    assert kept == {k: [w for w in v[0] if w not in removed and w.strip()] for k, v in ref.items()}


def test_term_statistics_match_brute_force(spark):
    folder = data_dir("sf0.01")
    ref, removed = _reference(folder)
    docs = {k: [w for w in v[0] if w not in removed and w.strip()] for k, v in ref.items()}
    dfreq = Counter(t for ws in docs.values() for t in set(ws))
    tf = {(k, t): c for k, ws in docs.items() for t, c in Counter(ws).items()}
    got = {(r.comment_id, r.term): (r.tf, r.doc_freq) for r in plans.comment_term_counts(spark, folder).collect()}
    assert got == {key: (c, dfreq[key[1]]) for key, c in tf.items()}
    n = len(docs)
    raw = {key: c * math.log((n + 1) / (dfreq[key[1]] + 1)) for key, c in tf.items()}
    norms = Counter()
    for (k, _), v in raw.items():
        norms[k] += v * v
    for r in plans.comment_tf_idf(spark, folder).collect():
        norm = math.sqrt(norms[r.comment_id])
        expect = raw[(r.comment_id, r.term)] / norm if norm > 0 else 0.0
        assert abs(r.weight - expect) < 1e-9
    assert sum(1 for _ in raw) == plans.comment_tf_idf(spark, folder).count()
    # chi-square over labelled comments
    lab = {k: (set(docs[k]), v[1]) for k, v in ref.items() if v[1] is not None}
    labels = Counter(v[1] for v in lab.values())
    total = len(lab)
    stats = {}
    for t in {t for ws, _ in lab.values() for t in ws}:
        chi = 0.0
        n_t = sum(1 for ws, _ in lab.values() if t in ws)
        for l, n_l in labels.items():
            o = sum(1 for ws, lb in lab.values() if lb == l and t in ws)
            for obs, row in ((o, n_t), (n_l - o, total - n_t)):
                e = row * n_l / total
                chi += (obs - e) ** 2 / e if e > 0 else 0.0
        stats[t] = chi
    top = sorted(stats.items(), key=lambda x: (-x[1], x[0]))[:50]
    got = plans.chi_square_term_select(spark, folder).orderBy("rank").collect()
    assert [r.term for r in got] == [t for t, _ in top]
    for r, (_, c) in zip(got, top):
        assert abs(r.chi2 - c) < 1e-6 * max(1.0, c)
        assert abs(r.p_value - math.erfc(math.sqrt(c / 2))) <= 1e-9 * max(1e-300, r.p_value) + 1e-300


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_segment_edge_cases(spark, scratch, threshold):
    from courtside.operators.text import Dictionary, segment_docs

    # A tiny dictionary and texts made up for the test.
    words = spark.createDataFrame(
        [("比赛", 1, "n"), ("比赛结果", 1, "n"), ("结果", 1, "n"), ("，", 1, "w"), ("的", 1, "stop"), ("ab", 1, "n")],
        "word string, weight bigint, tag string",
    )
    words.write.parquet(f"{scratch}/words")
    d = Dictionary(spark.read.parquet(f"{scratch}/words"))
    docs = spark.createDataFrame(
        [(1, "比赛结果的比赛，结果"), (2, ""), (3, "!!!"), (4, "abc ab"), (5, "比😀赛")], "comment_id long, content string"
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        got = {r.comment_id: r.words for r in segment_docs(docs, d).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got[1] == ["比赛结果", "的", "比赛", "结果"]
    assert got[2] == [] and got[3] == []
    assert got[4] == ["ab", "c", "ab"]
    assert got[5] == ["比", "赛"]


def test_tokens_are_found_before_lower_casing(spark):
    from courtside.functions.text import letter_digit_tokens

    # Text made up for the test: a capital dotted I lower-cases to two code points.
    df = spark.createDataFrame([("İstanbul 2-1 GOAL!!",), ("",), ("。！",)], "t string")
    got = [r.x for r in df.select(letter_digit_tokens("t").alias("x")).collect()]
    assert got == [["i̇stanbul", "2", "1", "goal"], [], []]


def test_hot_words_broadcast_no_texts(spark, monkeypatch):
    given = []
    monkeypatch.setattr(plans, "standout_words", given.append)
    plans.daily_hot_words(spark, data_dir("sf0.01"))
    plan = given[0]._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [text_id" in line]
    assert joins and not any("Broadcast" in line for line in joins)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hot_words_match_brute_force(spark, scale):
    folder = data_dir(scale)
    _, dict_rows = duckdb_rows(folder, "SELECT word, tag FROM word_dict")
    cut = {w for w, t in dict_rows if t == "w"}
    words = {w for w, t in dict_rows if len(w) > 1}
    stop = {w for w, t in dict_rows if t == "stop"}
    _, texts = duckdb_rows(folder, "SELECT DISTINCT posted_at::DATE, content FROM comments WHERE content IS NOT NULL AND posted_at IS NOT NULL")
    days = Counter(day for day, _ in texts)
    used = Counter((day, w) for day, text in texts for w in set(_brute_segment(text, words, cut, 4)) - stop)
    overall = Counter()
    for (_, w), n in used.items():
        overall[w] += n
    want = set()
    for day in days:
        rated = []
        for (d, w), n in used.items():
            expected = days[d] * overall[w] / len(texts)
            if d == day and n > expected:
                rated.append((-round(n * math.log(n / expected), 9), w, n, round(expected, 9)))
        want |= {(day, i, w, n, e, -s) for i, (s, w, n, e) in enumerate(sorted(rated)[:10], 1)}
    got = plans.daily_hot_words(spark, folder).collect()
    assert {(r.date, r.rank, r.word, r.texts, round(r.expected, 9), round(r.score, 9)) for r in got} == want
