import random
from collections import Counter

from pyspark.sql import functions as F

from courtside.plans import streams
from courtside.streaming.frequent import SUMMARY, merge_summaries
from tests.conftest import data_dir


def check(rows, counts, share, error):
    total = sum(counts.values())
    got = {r.word: r["count"] for r in rows}
    assert {w for w, n in counts.items() if n >= share * total} <= got.keys()
    for word, n in got.items():
        assert counts[word] >= (share - error) * total
        assert abs(counts[word] - n) <= error * total
    assert all(r.total == total for r in rows)


def test_frequent_words_of_the_message_table(spark):
    folder = data_dir("sf0.01")
    messages = spark.read.parquet(f"{folder}/word_messages.parquet").dropDuplicates(["msg_offset"])
    words = messages.select(F.explode(F.split("value", " ")).alias("word")).filter("word <> ''")
    counts = {r.word: r["count"] for r in words.groupBy("word").count().collect()}
    check(streams.stream_frequent_words(spark, folder).collect(), Counter(counts), 0.01, 0.001)


def test_bounds_hold_over_batches_restarts_and_replays(spark, scratch):
    rng = random.Random(8)
    # Made-up words: some frequent ones that come late, among far more rare ones than a summary holds.
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(30_000)] + ["late"] * 900
    counts = Counter(words)
    messages = [(i, " ".join(words[i * 10 : i * 10 + 10])) for i in range(len(words) // 10)]
    run = dict(source=f"{scratch}/in", checkpoint=f"{scratch}/checkpoint", sink=f"{scratch}/out", max_files=1, share=0.02, error=0.01)
    for part in (messages[:1500], messages[1000:]):  # 500 messages come twice
        rows = spark.createDataFrame(part, "msg_offset long, value string").withColumn("arrival_ts", F.timestamp_seconds("msg_offset"))
        rows.repartition(3).write.mode("append").parquet(f"{scratch}/in")
        result = streams.stream_frequent_words(spark, "", **run)
    check(result.collect(), counts, 0.02, 0.01)
    assert max(r["count"] for r in spark.read.parquet(f"{scratch}/out").groupBy("batch_id").count().collect()) <= 201


def test_merged_summaries_keep_the_bounds(spark):
    rng = random.Random(9)
    words = [f"w{int(rng.paretovariate(0.8))}" for _ in range(9000)]
    parts = [Counter(words[i::3]) for i in range(3)]
    summaries = [merge_summaries(spark.createDataFrame([*p.items(), (None, sum(p.values()))], SUMMARY), 50) for p in parts]
    merged = {r.word: r["count"] for r in merge_summaries(summaries[0].union(summaries[1]).union(summaries[2]), 50).collect()}
    assert merged.pop(None) == 9000 and len(merged) <= 50
    for word, n in Counter(words).items():
        assert n - 9000 / 50 <= merged.get(word, 0) <= n
