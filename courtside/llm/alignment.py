"""Aligns the tokens that two tokenizers cut the same texts into, and counts which ids go together.

The tokens of both are intervals of bytes. Sorted by their starts, they fall into groups wherever
a start reaches the furthest end so far; within a group every overlap of two tokens is a link.
How many documents link two ids says how well the ids stand for each other."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import text_slices, texts_of
from courtside.llm.bpe import PieceCache, encode_texts
from courtside.llm.pretokenize import Splitter
from courtside.llm.storage import stored
from courtside.llm.token_files import byte_letters, piece_tokenizer

# Pairs of ids that hold this share of all links or more go to every task. There are at most as many
# such pairs as the number says, about 4 MB.
FREQUENT_PAIRS = 1 << 17
TOKENS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<struct<pair: long, times: long>>"


class WordSplitter:
    """Cuts texts before every run of spaces. A vocabulary without pieces that hold a space after
    another sign never merges across these places."""

    def pieces(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        data = "".join(texts).encode()
        signs = np.frombuffer(data, np.uint8)
        edges = np.cumsum([0, *(len(t.encode()) for t in texts)])
        cut = np.zeros(len(signs) + 1, bool)
        cut[1:-1] = (signs[1:] == 0x20) & (signs[:-1] != 0x20)
        cut[edges] = True
        cuts = np.flatnonzero(cut)
        words = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data))
        return words, np.searchsorted(cuts, edges)


class Tokens(NamedTuple):
    """Tokens of many texts in a row."""

    ids: np.ndarray
    sizes: np.ndarray  # bytes of each token
    before: np.ndarray  # for each text the tokens before it, with the total at the end

    def only(self, kept: np.ndarray) -> Tokens:
        """Takes the tokens of the other texts away."""
        counts = np.diff(self.before)
        mask = np.repeat(kept, counts)
        return Tokens(self.ids[mask], self.sizes[mask], np.concatenate([[0], np.cumsum(counts * kept)]))


class Encoder:
    """Encodes texts with one vocabulary and knows the bytes of each id."""

    def __init__(self, splitter, merge, vocabulary: list[bytes]):
        self.splitter, self.cache = splitter, PieceCache(merge)
        self.vocabulary = pa.array(vocabulary, pa.binary())
        self.sizes = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary))

    def encode(self, texts: list[str]) -> tuple[Tokens, np.ndarray]:
        """The tokens, and for each text whether their bytes give it back."""
        ids, before = encode_texts(texts, self.splitter, self.cache)
        sizes = self.sizes[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])[before]
        spelt = memoryview(self.vocabulary.take(pa.array(ids)).buffers()[2] or b"").cast("B")
        same = [spelt[start:end] == text.encode() for text, start, end in zip(texts, ends[:-1], ends[1:])]
        return Tokens(ids, sizes, before), np.array(same, bool)


def byte_level_encoder(vocabulary: str) -> Encoder:
    """For a byte-level tokenizer in the JSON format."""
    from tokenizers import Tokenizer

    numbers = {letter: byte for byte, letter in byte_letters().items()}
    ids = Tokenizer.from_str(vocabulary).get_vocab()
    spelling = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        spelling[i] = bytes(numbers[letter] for letter in token)
    return Encoder(Splitter(), piece_tokenizer(vocabulary), spelling)


def piece_encoder(model: bytes) -> Encoder:
    """For a sentencepiece model that keeps white space, puts a space before the text and falls back
    to bytes. Its texts must begin with that space."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError("pieces of this model reach over the space between words")
    spelling = [
        bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
    ]
    alone = [pieces.piece_to_id("▁")]
    return Encoder(WordSplitter(), lambda word: alone if word == " " else pieces.encode(word[1:]), spelling)


def coalesce(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For two ways to cut the same bytes: the group of each A token and of each B token, and the
    links as positions of A and of B tokens, in text order."""
    ends = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    starts = ends - np.concatenate([a_sizes, b_sizes])
    from_b = np.repeat([False, True], [len(a_sizes), len(b_sizes)])
    order = np.lexsort((from_b, starts))
    starts, from_b = starts[order], from_b[order]
    reached = np.maximum.accumulate(ends[order])
    breaks = np.append(True, starts[1:] >= reached[:-1])[: len(order)]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(breaks) - 1
    # Where a token of either starts, it and the latest token of the other overlap.
    latest = np.flatnonzero(np.append(starts[1:] != starts[:-1], True)[: len(order)])
    b_seen = np.cumsum(from_b)[latest]
    return groups[: len(a_sizes)], groups[len(a_sizes) :], latest - b_seen, b_seen - 1


def group_texts(a: Tokens, b: Tokens, a_groups: np.ndarray, b_groups: np.ndarray, written: pa.Array) -> tuple[memoryview, np.ndarray]:
    """All groups written as ``a1,a2|b1;`` in one buffer, and where each text's groups end in it.
    ``written`` holds every id followed by a comma, then by a bar, then by a semicolon."""
    n = len(written) // 3
    groups = int(a_groups[-1]) + 1 if len(a_groups) else 0
    a_until, b_until = (np.cumsum(np.bincount(g, minlength=groups)) for g in (a_groups, b_groups))
    out = np.empty(len(a.ids) + len(b.ids), np.int64)
    a_last, b_last = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (a_groups, b_groups))
    out[np.arange(len(a.ids)) + np.append(0, b_until)[a_groups]] = a.ids + n * a_last
    out[np.arange(len(b.ids)) + a_until[b_groups]] = b.ids + 2 * n * b_last
    text = written.take(pa.array(out))
    ends = np.frombuffer(text.buffers()[1], np.int32)[: len(out) + 1] if len(out) else np.zeros(1, np.int32)
    return memoryview(text.buffers()[2] or b""), ends[a.before + b.before]


def aligned_batch(texts: list[str], first: Encoder, second: Encoder, written: pa.Array) -> pa.StructArray:
    """One row per text with the columns of TOKENS."""
    spaced = [f" {t}" if t else "" for t in texts]
    (a, a_same), (b, b_same) = first.encode(spaced), second.encode(spaced)
    a, b = a.only(a_same & b_same), b.only(a_same & b_same)
    a_groups, b_groups, a_links, b_links = coalesce(a.sizes, b.sizes)
    data, ends = group_texts(a, b, a_groups, b_groups, written)
    digests = [hashlib.sha256(data[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(ends[:-1], ends[1:])]
    links_before = np.searchsorted(a_links, a.before)
    owners = np.repeat(np.arange(len(texts)), np.diff(links_before))
    width = len(second.sizes)
    pairs = a.ids[a_links].astype(np.int64) * width + b.ids[b_links]
    space = len(first.sizes) * width
    found, times = np.unique(owners * space + pairs, return_counts=True)
    offsets = np.searchsorted(found, np.arange(len(texts) + 1) * space).astype(np.int32)
    counted = pa.StructArray.from_arrays([pa.array(found % space), pa.array(times)], ["pair", "times"])
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(a.before)),
            pa.array(np.diff(b.before)),
            pa.array(np.diff(np.append(a_groups, a_groups[-1:] + 1)[a.before]) if len(a_groups) else np.zeros(len(texts), np.int64)),
            pa.array(np.diff(links_before)),
            pa.array(digests, pa.string()),
            pa.ListArray.from_arrays(pa.array(offsets), counted),
        ],
        ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"],
    )


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Encodes the whole text of every row with both tokenizers and aligns the tokens.

    Takes ``doc_id`` and ``text`` and ignores other columns. Returns ``row`` (a number of its own for
    every row, so that repeated ids stay apart), ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``groups_sha256`` and ``links``: for each pair of linked ids, ``pair`` = the A id times
    the size of B's vocabulary plus the B id, and how often they are linked. Null and empty texts, and texts
    whose bytes a tokenizer does not give back, have no tokens. The result is stored once."""
    with open(byte_level_path, encoding="utf-8") as one, open(piece_path, "rb") as two:
        shared = docs.sparkSession.sparkContext.broadcast({"a": one.read(), "b": two.read()})

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value  # kept by the worker process, so its tasks share the merged pieces
        if "encoders" not in state:
            encoders = byte_level_encoder(state["a"]), piece_encoder(state["b"])
            ids = range(max(len(e.sizes) for e in encoders))
            state |= {"encoders": encoders, "written": pa.array([f"{i}{mark}" for mark in ",|;" for i in ids])}
        row = TaskContext.get().partitionId() << 40
        for batch in (cut for whole in batches for cut in text_slices(whole)):
            columns = aligned_batch(texts_of(batch), *state["encoders"], state["written"])
            rows = pa.array(np.arange(row, row + len(columns)))
            yield pa.RecordBatch.from_arrays(
                [rows, batch.column("doc_id"), *columns.flatten()], ["row", "doc_id", *(f.name for f in columns.type)]
            )
            row += len(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(align, f"row long, doc_id {kind}, {TOKENS}"), "aligned-tokens")


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """For each pair of linked ids the number of documents (rows) that link them, and whether no
    other partner of its A id has more. Holds a row per pair of the vocabularies at most."""
    pairs = aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    pairs = stored(pairs.withColumn("a", F.expr(f"pair div {b_size}")), "token-pairs")
    most = pairs.groupBy("a").agg(F.max("docs").alias("most"))
    # One row for each id of A's vocabulary.
    return pairs.join(F.broadcast(most), "a").select("pair", "docs", (F.col("docs") == F.col("most")).cast("long").alias("best"))


def alignment_report(docs: DataFrame, byte_level_path: str, piece_path: str, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """How well the ids of two tokenizers stand for each other in each document.

    Returns for every row ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links
    to a B id that no other beats in the number of documents linking it to the A id), ``count_sum`` (that number,
    summed over the links) and ``groups_sha256``. A document without tokens has zeros and an empty
    digest; a repeated row counts as a document of its own."""
    import sentencepiece

    aligned = align_tokens(docs, byte_level_path, piece_path)
    b_size = sentencepiece.SentencePieceProcessor(model_file=piece_path).get_piece_size()
    counts = stored(pair_counts(aligned, b_size), "token-pair-counts")
    total = counts.agg(F.sum("docs")).first()[0] or 0
    common = F.col("docs") * frequent >= total
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    # Few pairs make up most links and need no shuffle; the others have no hot keys left.
    near = links.join(F.broadcast(counts.filter(common)), "pair", "left")
    known = near.filter("docs is not null").select("row", "times", "docs", "best")
    rare = near.filter("docs is null").select("row", "pair", "times").join(counts.filter(~common), "pair")
    sums = known.union(rare.select("row", "times", "docs", "best")).groupBy("row").agg(
        F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")
    )
    return aligned.drop("links").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
