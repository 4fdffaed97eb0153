"""Byte-level BPE encoding of documents, and decoding of the ids."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import text_slices, texts_of
from courtside.llm.pretokenize import Splitter

# Distinct pieces remembered by a task before it starts anew.
CACHED_PIECES = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PieceCache(dict):
    """Ids of a piece as 32-bit integers, merged once per distinct piece."""

    def __init__(self, merge: Callable[[str], Iterable[int]], limit: int = CACHED_PIECES):
        super().__init__()
        self.merge, self.limit = merge, limit

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = self[piece] = array("i", self.merge(piece)).tobytes()
        return ids


def encode_texts(texts: list[str], splitter: Splitter, cache: PieceCache) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and the position of each text's first id in it (with
    the total at the end)."""
    pieces, pieces_before = splitter.pieces(texts)
    coded = pieces.dictionary_encode()
    known = [cache[piece] for piece in coded.dictionary.to_numpy(zero_copy_only=False)]
    sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
    table = lists(np.frombuffer(b"".join(known), np.int32), np.concatenate([[0], np.cumsum(sizes)]))
    ids_before = np.concatenate([[0], np.cumsum(sizes[coded.indices.to_numpy()])])
    return table.take(coded.indices).flatten().to_numpy(), ids_before[pieces_before]


def rank_merger(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """Merges one piece by the ranks. The pattern takes the piece whole."""
    import tiktoken

    return tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def lists(values: np.ndarray, before: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), pa.array(values))


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encodes the whole text of every row.

    Takes ``doc_id`` and ``text``, ignores other columns, and returns ``doc_id``, ``ids``
    (array of int) and ``offsets`` (where each id's bytes start in the UTF-8 text). A null or
    empty text gives empty arrays; repeated rows are encoded alike; special tokens are
    ordinary text."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, cache = Splitter(), PieceCache(rank_merger(ranks.value))
        sizes = token_sizes(ranks.value)
        for batch in (part for whole in batches for part in text_slices(whole)):
            ids, before = encode_texts(texts_of(batch), splitter, cache)
            ends = np.cumsum(sizes[ids])
            starts = ends - sizes[ids]
            first = np.concatenate([starts, [0]])[before[:-1]]
            offsets = (starts - np.repeat(first, np.diff(before))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists(ids, before), lists(offsets, before)], ["doc_id", "ids", "offsets"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, offsets array<int>")


def token_sizes(ranks: dict[bytes, int]) -> np.ndarray:
    """Bytes of each token, by id."""
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return sizes


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Turns ``ids`` back into the text's bytes (``decoded``) and keeps the other columns but
    ``offsets``. Null ids give null bytes."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    kept = [c for c in encoded.columns if c not in ("offsets", "decoded")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in ranks.value.items()}
        for batch in batches:
            # As Python integers, a row at a time, so that long lists do not add up.
            texts = [
                b"".join(map(tokens.__getitem__, row.values.to_pylist())) if row.is_valid else None
                for row in batch.column("ids")
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*kept, "decoded"])

    kinds = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in kept)
    return encoded.select(*kept).mapInArrow(decode, f"{kinds}, decoded binary")


def text_between(ids: list[int], offsets: list[int], start: int, end: int, tokens: dict[int, bytes]) -> bytes:
    """The bytes from ``start`` up to ``end`` of a text, decoding only the ids that hold them."""
    first = int(np.searchsorted(offsets, start, "right")) - 1
    last = int(np.searchsorted(offsets, end, "left"))
    skip = start - offsets[first] if ids else 0
    return b"".join(tokens[i] for i in ids[max(first, 0) : last])[skip : skip + end - start]


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of ids, SHA-256 of the comma-joined ids and of the decoded bytes."""
    decoded = decode_documents(encode_documents(docs, ranks_path), ranks_path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
