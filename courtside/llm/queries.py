"""The operators applied to the tables of a folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.alignment import alignment_report
from courtside.llm.bpe import token_digests
from courtside.llm.contamination import contaminated
from courtside.llm.exact_copies import exact_groups
from courtside.llm.fingerprints import simhash_groups
from courtside.llm.licenses import scan_licenses
from courtside.llm.passages import repeated_passages
from courtside.llm.personal_data import personal_data_report
from courtside.llm.quality import score_quality
from courtside.llm.runs import repeated_runs
from courtside.llm.sharding import place_on_ring
from courtside.llm.token_files import read_token_files, token_checksums, write_token_files
from courtside.llm.whitening import whiten
from courtside.session import fresh_path
from courtside.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and returns what the files hold of each."""
    path = fresh_path(spark, "llm", "token-files")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), path, end_id=2)
    return token_checksums(read_token_files(spark, path))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Places all documents on eight shards with counts at most one apart."""
    placed = place_on_ring(read_table(spark, folder, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes all documents and returns digests of the ids and of the bytes."""
    return token_digests(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold a benchmark item, with the item."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_exact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts."""
    return exact_groups(read_table(spark, folder, "documents"))


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with near SimHash fingerprints."""
    return simhash_groups(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    return scan_licenses(read_table(spark, folder, "documents"))


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs of 50 words or more that documents repeat, exactly or nearly, and runs of as many
    words that they repeat verbatim in any place."""
    docs = read_table(spark, folder, "documents")
    return repeated_passages(docs).unionByName(repeated_runs(docs))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(read_table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data_report(read_table(spark, folder, "documents"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the ids of a byte-level and of a sentencepiece vocabulary meet in all documents."""
    docs = read_table(spark, folder, "documents")
    return alignment_report(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of all embeddings. A deviation is null if it fits no long."""
    return whiten(read_table(spark, folder, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
