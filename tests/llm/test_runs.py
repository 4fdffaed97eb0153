import os
import random
import re
from collections import defaultdict

from courtside.llm import queries, runs
from tests.llm.rows import ODD_TEXTS, documents, sentence


def words_at(text, start=0, length=None):
    part = text.encode()[start : None if length is None else start + length]
    return [w.lower() for w in re.findall(rb"[0-9A-Za-z\x80-\xff]+", part)]


def windows(words, n=50):
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def check_runs(texts, rows):
    """Rows cover exactly the windows that stand in two places, and kept runs hold their copies."""
    places = defaultdict(set)
    for i, text in enumerate(texts, 1):
        for at, window in enumerate(windows(words_at(text or ""))):
            places[window].add((i, at))
    covered, kept = set(), {}
    for r in rows:
        words = words_at(texts[r.doc_id - 1], r.start, r.length)
        assert len(words) == r.n_words >= 50 and r.cluster_size > 1
        before = len(words_at(texts[r.doc_id - 1], 0, r.start))
        covered |= {(r.doc_id, before + i) for i in range(len(words) - 49)}
        if r.kept:
            assert r.cluster not in kept and r.keep_id == r.doc_id
            kept[r.cluster] = set(windows(words))
    assert covered == {p for found in places.values() if len(found) > 1 for p in found}
    assert all(set(windows(words_at(texts[r.doc_id - 1], r.start, r.length))) <= kept[r.cluster] for r in rows)


def test_repeated_runs_match_all_windows(spark):
    rng = random.Random(8)
    passages = [sentence(rng, n) for n in (49, 50, 51, 60, 75, 120, 300)]
    texts = list(ODD_TEXTS[:-1])
    for _ in range(40):
        parts = [sentence(rng, rng.randint(1, 60))]
        for passage in rng.sample(passages, rng.randint(0, 3)):
            words = passage.split()
            cut = rng.choice([0, 0, 5, len(words) // 3])
            words = words[cut:]
            for place in rng.sample(range(len(words)), rng.randint(0, 6)):
                words[place] += rng.choice([".\n", ",", "\n\n"])
            parts += [" ".join(words).capitalize(), sentence(rng, rng.randint(1, 60))]
        texts.append(" ".join(parts))
    texts += [texts[20], texts[21] + " " + texts[22]]
    rows = runs.repeated_runs(documents(spark, texts)).collect()
    assert len(rows) > 40
    check_runs(texts, rows)
    assert runs.repeated_runs(documents(spark, ["a"]).limit(0)).count() == 0


def test_one_word_over_and_over_is_one_run(spark):
    rows = runs.repeated_runs(documents(spark, ["word " * 900, "x " + "word " * 700, "other " * 3000])).collect()
    assert sorted((r.doc_id, r.n_words, r.kept) for r in rows) == [(1, 700, True), (2, 700, False)]


def test_passages_in_mid_line_and_over_lines_are_found(spark, scratch):
    rng = random.Random(9)
    inside, over = sentence(rng, 55), "\n".join(sentence(rng, 20) for _ in range(3))
    around = lambda passage: f"{sentence(rng, 80)} {passage} {sentence(rng, 80)}"
    texts = [around(inside), around(over), around(inside), around(over), sentence(rng, 200)]
    documents(spark, texts).write.parquet(os.path.join(scratch, "documents.parquet"))
    rows = queries.document_repeated_passages(spark, scratch).collect()
    found = {(r.doc_id, texts[r.doc_id - 1].encode()[r.start : r.start + r.length].decode(), r.keep_id, r.kept) for r in rows}
    assert found == {(1, inside, 1, True), (3, inside, 1, False), (2, over, 2, True), (4, over, 2, False)}
