import random

import corpus_pipeline
from courtside.llm import contamination, quality
from tests.llm.rows import documents, sentence


def test_short_benchmark_items_are_found_whole(spark):
    rng = random.Random(11)
    texts = [f"{sentence(rng, 40)} {x} {sentence(rng, 900)}" for x in ("Zappo, QUIRL", "zappo", "quirl zappo", "uno zwo drei vier", "uno zwo drei", "")]
    items = spark.createDataFrame([(1, "zappo quirl"), (2, "uno zwo drei vier"), (3, sentence(rng, 30)), (4, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.contaminated(documents(spark, texts), items).collect()}
    assert got == {(1, 1), (4, 2)}


def junk(rng):
    """A made-up text of signs and numbers."""
    return " ".join("".join(rng.choices("#$%&*0123456789XY", k=6)) for _ in range(40))


def test_a_corpus_of_one_kind_is_judged_by_the_votes(spark):
    rng = random.Random(12)
    scored = quality.score_quality(documents(spark, [junk(rng) for _ in range(60)]))
    assert scored.filter("kept").count() == 0
    scored = quality.score_quality(documents(spark, [sentence(rng, 60) for _ in range(60)]))
    assert scored.filter("kept").count() == 60
    assert quality.score_quality(documents(spark, ["a"]).limit(0)).count() == 0


def test_planted_documents_go_through_all_stages(spark, scratch):
    rng = random.Random(13)
    clean = [sentence(rng, rng.randint(60, 300)) for _ in range(80)]
    item = sentence(rng, 30)
    long = sentence(rng, 2000)
    leak = f"{sentence(rng, 100)} {item} {sentence(rng, 100)}"
    texts = [*clean, clean[1], long, f"{long} end", *(junk(rng) for _ in range(10)), leak, None]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    ids = range(1, len(texts) + 1)
    kinds = dict(zip(ids, ["clean"] * 80 + ["exact", "near", "near"] + ["junk"] * 10 + ["leak", "null"]))
    left = [kinds[i] for i in got]
    assert left.count("clean") == 79 and left.count("exact") == 1 and 2 not in got  # the later one of equal texts stays
    assert left.count("near") == 1
    assert not {"junk", "leak", "null"} & set(left)
    assert all(r.n_tokens > 0 for r in got.values())
