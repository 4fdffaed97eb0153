"""Turns raw documents into encoded training data: poor texts, exact and near copies and documents
with benchmark items are dropped, and the rest is encoded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.llm.bpe import token_digests
from courtside.llm.contamination import drop_contaminated
from courtside.llm.exact_copies import drop_exact_copies
from courtside.llm.fingerprints import drop_near_copies
from courtside.llm.quality import drop_poor_texts
from courtside.llm.queries import tokenizer_file
from courtside.llm.storage import stored
from courtside.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_poor_texts(docs)


def keep_one_of_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_copies(docs, shingle_words=3, max_bits=2)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return token_digests(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", keep_one_of_exact_copies),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", keep_clean_of_benchmark),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents table of a folder. Each stage reads what the one before
    it has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
