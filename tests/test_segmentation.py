import math
import random
import re
from collections import Counter, defaultdict

from courtside.operators import segmentation
from courtside.plans import comments
from tests.conftest import data_dir

DICTIONARY = "word string, weight long, tag string"


def all_cuts(run, longest):
    if not run:
        yield ()
    for size in range(1, min(longest, len(run)) + 1):
        for rest in all_cuts(run[size:], longest):
            yield (run[:size], *rest)


def test_likely_words_beat_all_other_cuts(spark):
    rng = random.Random(2)
    signs = "甲乙丙丁A"
    words = {"".join(rng.choices(signs, k=rng.randint(1, 4))): rng.choice([0, 1, 2, 5, 40]) for _ in range(30)} | {"甲乙": 10, "乙丙": 500}
    table = spark.createDataFrame([(w, n, "n") for w, n in words.items()] + [("戊", 3, "w")], DICTIONARY)
    weights = {w: max(n, 1) for w, n in words.items()} | {"戊": 3}
    total = sum(weights.values())
    texts = ["".join(rng.choices(signs + "戊, 😀", k=rng.randint(0, 14))) for _ in range(150)] + [None, "", "甲乙丙", "甲" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "comment_id long, content string")
    got = {r.comment_id: r for r in segmentation.likely_words(docs, table).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts[:-1]):
        want, log = [], 0.0
        for run in filter(None, re.split("[戊, 😀]", text or "")):
            cuts = [c for c in all_cuts(run, 4) if all(len(p) == 1 or p in weights for p in c)]
            products = {c: math.prod(weights.get(p, 1) for p in c) / total ** len(c) for c in cuts}
            most = max(products.values())
            best = max((c for c in cuts if products[c] >= most * (1 - 1e-9)), key=lambda c: [len(p) for p in c])
            want += best
            log += math.log(products[best])
        assert got[i].words == want, text
        assert abs(got[i].log_likelihood - log) < 1e-9
    assert "".join(got[len(texts) - 1].words) == texts[-1]


def plain_words(texts):
    """Every string of every run, counted in plain Python."""
    counts, sides, signs = Counter(), defaultdict(Counter), 0
    for run in (r for t in texts for r in re.findall("[一-龥]+", t or "")):
        signs += len(run)
        for i in range(len(run)):
            for word in {run[i:j] for j in range(i + 1, min(i + 4, len(run)) + 1)}:
                counts[word] += 1
                sides[word, 0][run[i - 1 : i] if i else ""] += 1
                sides[word, 1][run[i + len(word) : i + len(word) + 1]] += 1
    out = {}
    for word, n in counts.items():
        if len(word) > 1 and n >= 5:
            cohesion = min(math.log(n * signs / (counts[word[:i]] * counts[word[i:]])) for i in range(1, len(word)))
            freedom = min(-sum(c / n * math.log(c / n) for c in sides[word, side].values()) for side in (0, 1))
            if cohesion >= 3 and freedom >= 1:
                out[word] = (n, cohesion, freedom)
    return out


def test_new_words_match_a_plain_count(spark):
    folder = data_dir("sf0.01")
    table = spark.read.parquet(f"{folder}/comments.parquet")
    want = plain_words({r.content for r in table.select("content").collect()})
    got = {r.word: r for r in comments.discover_new_words(spark, folder).collect()}
    assert got.keys() == want.keys() and len(got) > 20
    for word, (n, cohesion, freedom) in want.items():
        assert got[word]["count"] == n
        assert abs(got[word].cohesion - cohesion) < 1e-9 and abs(got[word].freedom - freedom) < 1e-9
    known = {r.word for r in spark.read.parquet(f"{folder}/word_dict.parquet").collect()}
    assert {w for w, r in got.items() if r.in_dictionary} == got.keys() & known
    # The dictionary's own words are found again without it.
    assert sum(r.in_dictionary for r in got.values()) > len(got) / 3
