import os
import random
import re
import zlib

from courtside.llm import contamination, fixity, licenses, quality, sharding
from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, documents, sentence


def word_runs(text, k=5):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}


def test_contamination_matches_all_pairs(spark):
    rng = random.Random(7)
    items = [sentence(rng, n) for n in (3, 5, 8, 14, 20, 37, 59, 64, 200)] + [None, ""]
    texts = list(ODD_TEXTS)
    for item in items[:9]:
        for loss in (0, 1, 2, 4):
            words = item.split()
            for _ in range(loss):
                words[rng.randrange(len(words))] = "other"
            passage = ", ".join(words).encode().upper().decode()  # capitals in ASCII only
            texts.append(f"{sentence(rng, rng.randint(0, 3000))} {passage}. {sentence(rng, rng.randint(0, 900))}")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    benchmark = benchmark.union(benchmark.limit(4))  # repeated rows
    want = {}
    for i, text in enumerate(texts, 1):
        for k, item in enumerate(items):
            size = max(min(5, len((item or "").split())), 1)  # a shorter item is one run
            runs = word_runs(item, size)
            shared = runs & word_runs(text, size)
            if runs and len(shared) >= 0.8 * len(runs):
                want[i, k] = len(shared) / len(runs)
    docs = documents(spark, texts)
    got = {(r.doc_id, r.item_id): r.containment for r in contamination.contaminated(docs, benchmark).collect()}
    assert len(want) > 10
    assert got == want
    left = contamination.drop_contaminated(docs, benchmark)
    assert {r.doc_id for r in left.collect()} == set(range(1, len(texts) + 1)) - {i for i, _ in want}
    assert left.columns == docs.columns
    assert contamination.contaminated(docs.limit(0), benchmark).count() == 0
    assert contamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_license_phrases_match_a_plain_search(spark):
    texts = [
        *ODD_TEXTS,
        "All Rights\nreserved. cc by, cc-BY cc by",
        "general public license general public general PUBLIC license",
        "x. Released under the MIT License.",
        "Permission is granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the 'Software'), to deal in the Software without any restriction",
        "ccé by",
    ]
    got = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    for i, text in enumerate(texts, 1):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places, labels = [], set()
        for template in licenses.PHRASES:
            phrase = template.text.split()
            here = [j for j in range(len(words)) if words[j : j + len(phrase)] == phrase]
            places += here
            labels |= {template.label} if here else set()
        r = got[i]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(places), ",".join(sorted(labels)))
        assert (r.first_word, r.last_word) == ((min(places), max(places)) if places else (None, None))
        assert 0 <= r.score <= 1 and labels <= set(r.labels.split(","))
    assert [got[len(ODD_TEXTS) + k].labels for k in (3, 4, 5)] == ["mit", "mit", ""]
    assert licenses.scan_licenses(documents(spark, texts).limit(0)).count() == 0


def test_ring_balances_and_moves_little(spark):
    texts = [*ODD_TEXTS, *(sentence(random.Random(i), 5) for i in range(2000))]
    docs = documents(spark, texts)
    rows = sharding.place_on_ring(docs, shards=8).collect()
    assert len(rows) == len(texts)
    by_shard = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(8)}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    for r in rows:
        data = (texts[r.doc_id - 1] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    # Rows and input partitions in another order change nothing; one more shard moves few rows.
    again = sharding.place_on_ring(docs.orderBy("text").repartition(3), shards=8).collect()
    assert sorted(again) == sorted(rows)
    grown = {r.doc_id: r.shard for r in sharding.place_on_ring(docs, shards=9).collect()}
    assert sum(grown[r.doc_id] != r.shard for r in rows) < 0.35 * len(rows)
    assert sharding.place_on_ring(docs.limit(0), shards=8).count() == 0


def test_ring_with_slack_bounds_the_load(spark):
    docs = documents(spark, ["x"] * 3000)
    sizes = [r["count"] for r in sharding.place_on_ring(docs, shards=5, slack=0.1).groupBy("shard").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 660


def test_quality_agrees_with_labels_it_never_saw(spark):
    folder = data_dir("sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = quality.score_quality(docs).join(labels, "doc_id").select("kept", "quality").collect()
    good = [r.kept for r in rows if r.quality == 1]
    poor = [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.98
    assert sum(poor) / len(poor) < 0.05


def test_quality_takes_odd_rows(spark):
    docs = documents(spark, [*ODD_TEXTS, "Plain words make a plain sentence."])
    scores = {r.doc_id: r for r in quality.score_quality(docs).collect()}
    assert len(scores) == len(ODD_TEXTS) + 1
    assert not any(scores[i].kept for i in (1, 2, 3))
    assert quality.drop_poor_texts(docs).columns == docs.columns
    assert quality.score_quality(docs.limit(0)).count() == 0


def test_audit_finds_all_damage(spark):
    rng = random.Random(8)
    rows = [(f, o * 900, rng.randbytes(40)) for f in range(3) for o in range(500)] + [(3, 0, None), (3, 5, b"")]
    other = {r[:2]: r[2] for r in rows}
    other[0, 900 * 7] = b"damaged"  # made up for this test
    other[3, 0] = b""
    del other[2, 900 * 499]
    other[1, 5_000_000_000] = b"more"
    schema = "file long, offset long, record binary"
    left = spark.createDataFrame(rows, schema)
    right = spark.createDataFrame([(*k, v) for k, v in other.items()], schema)
    found = fixity.audit_replicas(left, right, range_bytes=4096).collect()
    assert sorted(found) == [(0, 6300, "changed"), (1, 5_000_000_000, "added"), (2, 449_100, "missing"), (3, 0, "changed")]
    assert fixity.audit_replicas(left, left).count() == 0
    assert fixity.audit_replicas(left.limit(0), left.limit(0)).count() == 0


def test_fixity_of_records_that_share_an_offset(spark):
    # Records made up for the test: offset 0 holds two different ones, offset 9 two equal ones.
    rows = [(1, 0, b"a"), (1, 0, b"b"), (1, 9, b"c"), (1, 9, b"c"), (1, 20, b"d"), (1, None, b"e"), (None, 3, b"f"), (2, 5, None)]
    schema = "file long, offset long, record binary"
    whole = spark.createDataFrame(rows, schema)

    def audit(other):
        return sorted(fixity.audit_replicas(whole, spark.createDataFrame(other, schema)).collect())

    assert audit(rows[::-1]) == []
    assert audit([*rows[:4], (1, 20, b"x"), *rows[5:]]) == [(1, 20, "changed")]
    assert audit([*rows[:3], *rows[4:]]) == [(1, 9, "changed")]
    assert audit(rows[2:]) == [(1, 0, "missing")]
    assert audit([*rows[:7], (2, 5, b"")]) == [(2, 5, "changed")]


def test_license_texts_without_their_opening(spark):
    rng = random.Random(3)
    texts, want = [], []
    for template in licenses.LICENSES:
        words = template.text.split()
        cut = words[len(words) // 3 :]
        edited = [*cut[:20], "very", *cut[20:40], *cut[42:]]
        for part in (words, cut, edited):
            texts.append(f"{sentence(rng, 300)} {' '.join(part)} {sentence(rng, 50)}")
            want.append(template.label)
        # All words are there, but out of their order over a long text.
        pairs = [" ".join(words[i : i + 2]) for i in range(len(words))]
        rng.shuffle(pairs)
        texts.append(" ".join(f"{pair} {sentence(rng, 12)}" for pair in pairs))
        want.append("")
    got = {r.doc_id: r.labels.split(",") for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    for i, label in enumerate(want, 1):
        assert label in got[i] and ("mit" not in got[i] or label == "mit"), (i, label, got[i])
