"""Token ids in Parquet files from which tokens and row data can be read apart.

One row per document, in ascending order of ``doc_id`` over all files: ``part`` and
``start_in_part`` (ids of the same file before it), ``n_tokens``, and the list column ``ids``.
The lists are dictionary-encoded, numbers that do not fit a dictionary are delta-encoded.
Row groups and pages are kept small enough for the page indexes to find a range of documents
without reading their neighbours."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.batches import text_slices, texts_of
from courtside.llm.bpe import PieceCache, encode_texts, lists
from courtside.llm.pretokenize import Splitter


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte: itself where
    it is printable, else the next free code point from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def piece_tokenizer(vocabulary: str):
    """Ids of one piece by the merges of a byte-level tokenizer in the JSON format."""
    from tokenizers import Tokenizer

    model, letters = Tokenizer.from_str(vocabulary).model, byte_letters()
    return lambda piece: map(attrgetter("id"), model.tokenize(piece.encode().decode("latin-1").translate(letters)))


def write_token_files(
    docs: DataFrame, tokenizer_path: str, path: str, end_id: int, row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10
) -> None:
    """Encodes the whole text of every row, appends ``end_id`` and writes the files to ``path``.

    Takes ``doc_id`` and ``text`` and ignores other columns. A null or empty text gives the end
    id alone; rows that repeat a doc_id follow each other. ``path`` must not exist."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": file.read()})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker process keeps its copy of a broadcast value, so its tasks share one tokenizer
        # and the pieces merged so far. A new process starts afresh.
        state = shared.value
        if "cache" not in state:
            state |= {"splitter": Splitter(), "cache": PieceCache(piece_tokenizer(state["vocabulary"]))}
        splitter, cache = state["splitter"], state["cache"]
        part, done = TaskContext.get().partitionId(), 0
        for batch in (cut for whole in batches for cut in text_slices(whole)):
            ids, before = encode_texts(texts_of(batch), splitter, cache)
            ids = np.insert(ids, before[1:], end_id)
            before = before + np.arange(len(before))
            sizes = np.diff(before)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(len(sizes), part, np.int32)),
                    pa.array(before[:-1] + done),
                    pa.array(sizes),
                    lists(ids, before),
                ],
                ["doc_id", "part", "start_in_part", "n_tokens", "ids"],
            )
            done += len(ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        rows.mapInArrow(encode, f"doc_id {kind}, part int, start_in_part long, n_tokens long, ids array<int>")
        .write.option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "true")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents with ``start``, the number of ids of all documents before each. Without
    ``with_ids`` only the small columns are read."""
    rows = spark.read.parquet(path)
    sums = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # Two numbers per file: a million files make 16 MB, so the lists need not be shuffled.
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    placed = rows.join(F.broadcast(sums.select("part", before.alias("before"))), "part")
    columns = ["doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens"]
    return placed.select(*columns, *["ids"] * with_ids)


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replaces ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crcs = [zlib.crc32(row.values.to_numpy(zero_copy_only=False).astype("<u4")) for row in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(crcs, pa.int64())], [*kept, "ids_crc32"]
            )

    kept = [c for c in tokens.columns if c != "ids"]
    kinds = ", ".join(f"`{c}` {tokens.schema[c].dataType.simpleString()}" for c in kept)
    return tokens.select(*kept, "ids").mapInArrow(sums, f"{kinds}, ids_crc32 long")
