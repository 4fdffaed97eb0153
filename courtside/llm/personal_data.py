"""Finds personal data in texts: by patterns, and by a skip-chain conditional random field beyond them.

Patterns find data in its usual form. The same number or address often stands elsewhere in the document
in another form, such as without its plus sign or with ``(at)``. Everything that may be personal data is
a node of the field. Nodes are tied to the next one of the document, and over any distance to those that are
written with the same signs. Loopy message passing then weighs each node's own look against the labels
of the nodes it is tied to."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import text_slices, texts_of
from courtside.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
LABELS = ("", *KINDS)  # the first means no personal data
FEATURES = 1 << 12
TRAINING_DOCS = 20_000
CERTAIN = 50.0
# Pairs of nodes with one key that are taken to agree before any is counted.
PRIOR_AGREEMENTS = 100_000
# Share of personal data expected among what looks like it but that no pattern takes.
MISSED = 0.01

LOCAL_SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
AT = re.compile("@")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser forms of the same data.
SPELT_AT = re.compile(r" ?(?:@|[(\[]at[)\]]) ?", re.IGNORECASE)
SPELT_DOT = re.compile(r" ?[(\[]dot[)\]] ?", re.IGNORECASE)
LOOSE_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)*+", re.IGNORECASE)
NUMBER = re.compile(r"[0-9](?:[ ().:/_-]{0,2}[0-9])++")
WORD = re.compile(r"\w+")


class Node(NamedTuple):
    start: int
    end: int
    label: int  # place in LABELS if a pattern found it, else 0
    features: list[int]
    keys: list[str]  # nodes of a document that share one are tied


def addresses(text: str, at: re.Pattern, domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap. Starts at the sign between name and domain, as only
    few places have one, and never looks at a sign twice."""
    free = 0
    for mark in at.finditer(text):
        name = text[free : mark.start()]
        start = mark.start() - len(name) + len(name.rstrip(LOCAL_SIGNS))
        found = domain.match(text, mark.end()) if start < mark.start() else None
        free = max(free, found.end() if found else mark.end())
        if found:
            yield start, found.end()


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Place in LABELS, start and end of all data in its usual form, by label and start."""
    spans = [(1, *span) for span in addresses(text, AT, DOMAIN)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((2, *m.span()))
    for m in CARD.finditer(text):
        digits = digits_of(m[0]) if m.end() - m.start() < 40 else ""
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((3, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(digits_of(m[0])) <= 15:
            spans.append((4, *m.span()))
    return spans


def keys_of(written: str) -> list[str]:
    """What the forms of one address or number have in common."""
    if re.search("[@A-Za-z]", written):
        return [SPELT_DOT.sub(".", SPELT_AT.sub("@", written)).lower()]
    groups = re.findall("[0-9]+", written)
    if len(groups) == 4 and max(map(len, groups)) <= 3:
        return [".".join(groups)]
    digits = "".join(groups)
    # Numbers come with and without a country code.
    return [digits, f"*{digits[-9:]}"] if len(digits) >= 9 else []


def features_of(text: str, start: int, end: int) -> list[int]:
    """Hashed traits of the form and of the words around it."""
    written = text[start : min(end, start + 200)]
    digits = digits_of(written)
    before = WORD.findall(text[max(start - 30, 0) : start])
    after = WORD.findall(text[end : end + 30])
    traits = [
        f"digits {min(len(digits), 20)}",
        f"signs {''.join(sorted(set(re.sub('[0-9A-Za-z+]', '', written))))}",
        f"groups {'-'.join(str(len(g)) for g in re.findall('[0-9]+', written)[:5])}",
        f"valid {13 <= len(digits) <= 19 and passes_luhn(digits)}",
        f"plus {'+' in text[max(start - 1, 0) : start + 1]}",
        f"before {before[-1].lower() if before else ''}",
        f"after {after[0].lower() if after else ''}",
    ]
    return sorted({zlib.crc32(t.encode()) % FEATURES for t in traits})


def nodes_of(text: str, base: list[tuple[int, int, int]]) -> list[Node]:
    """What the patterns found, and between that everything in a looser form, by start."""
    found = [(start, end, label) for label, start, end in base]
    free = 0
    for start, end in [*sorted((s, e) for _, s, e in base), (len(text), len(text))]:
        if start > free:
            part = text[free:start]
            loose = list(addresses(part, SPELT_AT, LOOSE_DOMAIN))
            numbers = [m.span() for m in NUMBER.finditer(part) if len(digits_of(m[0])) >= 7 or m[0].count(".") == 3]
            taken = iter(loose)
            address = next(taken, None)
            for s, e in numbers:
                while address and address[1] <= s:
                    address = next(taken, None)
                if not address or e <= address[0]:
                    loose.append((s, e))
            found += [(free + s, free + e, 0) for s, e in loose]
        free = max(free, end)
    return [Node(s, e, label, features_of(text, s, e), keys_of(text[s : min(e, s + 200)])) for s, e, label in sorted(found)]


class Field(NamedTuple):
    """Weights of the random field."""

    own: np.ndarray  # for each feature and label
    bias: np.ndarray
    next: np.ndarray  # for the labels of neighbours in the text
    same: np.ndarray  # for the labels of nodes that share a key


def propagate(own: np.ndarray, ends: np.ndarray, ties: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Log beliefs of all nodes after loopy message passing.

    ``own`` holds a row of log weights per node, ``ends`` the two nodes of each edge, ``ties`` the log
    weights of the two labels of each edge."""
    senders, receivers = np.concatenate([ends[:, 0], ends[:, 1]]), np.concatenate([ends[:, 1], ends[:, 0]])
    back = np.roll(np.arange(len(senders)), len(ends))
    weights = np.concatenate([ties, ties.transpose(0, 2, 1)])  # by label of sender, then of receiver
    messages = np.zeros((len(senders), own.shape[1]))

    def beliefs() -> np.ndarray:
        sums = [np.bincount(receivers, column, len(own)) for column in messages.T]
        total = own + np.stack(sums, axis=1)
        return total - np.logaddexp.reduce(total, axis=1, keepdims=True)

    for _ in range(rounds if len(ends) else 0):
        told = beliefs()[senders] - messages[back]
        new = np.logaddexp.reduce(told[:, :, None] + weights, axis=1)
        new -= np.logaddexp.reduce(new, axis=1, keepdims=True)
        moved = np.abs(new - messages).max()
        messages = (messages + new) / 2  # half steps keep loops from swinging
        if moved < 1e-4:
            break
    return beliefs()


def label_nodes(documents: list[list[Node]], field: Field) -> np.ndarray:
    """The likeliest label of every node, document after document. All documents of a batch make
    one graph. A key's nodes are tied through a node of their own, so their edges grow with their number only."""
    nodes = [node for doc in documents for node in doc]
    own = [field.own[n.features].sum(axis=0) + field.bias if not n.label else np.zeros(len(LABELS)) for n in nodes]
    for node, weights in zip(nodes, own):
        if node.label:  # what a pattern found is certain
            weights[:] = -CERTAIN
            weights[node.label] = 0
    ends, ties, first = [], [], 0
    for doc in documents:
        shared = defaultdict(list)
        for i, node in enumerate(doc, first):
            if i > first:
                ends.append((i - 1, i))
                ties.append(field.next)
            for key in node.keys:
                shared[key].append(i)
        for members in shared.values():
            if len(members) > 1:
                ends += [(i, len(own)) for i in members]
                ties += [field.same] * len(members)
                own.append(np.zeros(len(LABELS)))
        first += len(doc)
    if not nodes:
        return np.zeros(0, np.int64)
    shape = (-1, len(LABELS), len(LABELS))
    return propagate(np.array(own), np.array(ends, np.int64).reshape(-1, 2), np.array(ties).reshape(shape))[: len(nodes)].argmax(axis=1)


def training_nodes(docs: DataFrame, training_docs: int) -> DataFrame:
    """Nodes of about ``training_docs`` documents, chosen by a hash of their doc_id so that each
    mixture of signs that hint at personal data has an equal share of them."""
    hints = F.concat_ws(",", *[F.col("text").rlike(p).cast("int") for p in ("@", r"\+[0-9]", "[0-9]{7}", r"[0-9]\.[0-9]+\.[0-9]")])
    rows = docs.select("doc_id", "text", hints.alias("hints")).filter("hints <> '0,0,0,0'")
    counts = rows.groupBy("hints").count().collect()  # 15 at most
    chosen = F.lit(False)
    for r in counts:
        limit = int(min(1.0, training_docs / len(counts) / r["count"]) * (1 << 32))
        chosen = chosen | ((F.col("hints") == r.hints) & (F.shiftrightunsigned(F.xxhash64("doc_id"), 32) < limit))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (cut for whole in batches for cut in text_slices(whole)):
            rows = []
            for text in texts_of(batch):
                nodes, seen, before = nodes_of(text, base_spans(text)), {}, None
                known = {key for node in nodes if node.label for key in node.keys}
                for node in nodes:
                    twin = next((seen[k] for k in node.keys if k in seen), None) if node.label else None
                    if node.label:
                        seen |= dict.fromkeys(node.keys, node.label)
                    # Another form of what a pattern found is no example of either.
                    if node.label or known.isdisjoint(node.keys):
                        rows.append((node.label, before, twin, node.features))
                        before = node.label
            labels, befores, twins, features = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int32()) for c in (labels, befores, twins)), pa.array(features, pa.list_(pa.int32()))],
                ["label", "before", "twin", "features"],
            )

    return stored(rows.filter(chosen).select("text").mapInArrow(read, "label int, before int, twin int, features array<int>"), "personal-data-nodes")


def fit_field(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> Field:
    """Learns the weights piece by piece from what the patterns find: those of a node's own look by
    logistic regression, those of neighbours and of shared keys from how often labels meet."""
    nodes, n = training_nodes(docs, training_docs), len(LABELS)
    met = np.ones((n, n))
    for r in nodes.filter("before is not null").groupBy("before", "label").count().collect():
        met[r.before, r.label] += r["count"]
    after = np.log(met * met.sum() / np.outer(met.sum(axis=1), met.sum(axis=0)))
    twins = {r.alike: r["count"] for r in nodes.filter("twin is not null").groupBy((F.col("twin") == F.col("label")).alias("alike")).count().collect()}
    agreement = np.log((twins.get(True, 0) + PRIOR_AGREEMENTS) / (twins.get(False, 0) + 1))
    own, bias = np.zeros((FEATURES, n)), np.zeros(n)
    vector = F.udf(lambda places: SparseVector(FEATURES, {i: 1.0 for i in places}), VectorUDT())
    training = nodes.select(F.col("label").cast("double").alias("label"), vector("features").alias("features"))
    present = [int(r.label) for r in training.select("label").distinct().collect()]
    if len(present) > 1:
        model = LogisticRegression(family="multinomial", maxIter=50, regParam=0.01).fit(training)
        fitted = model.coefficientMatrix.toArray().T
        own[:, : fitted.shape[1]] = fitted
        seen = model.interceptVector.toArray()[present]
        bias = np.full(n, seen.min() - 5)  # for labels that never occur
        bias[present] = seen
    bias[0] += np.log(1 / MISSED - 1)
    return Field(own, bias, after, np.eye(n) * agreement)


def find_personal_data(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Finds personal data in the whole text of every row.

    Takes ``doc_id`` and ``text``, ignores other columns, and returns ``doc_id`` and ``found``: an
    array of ``kind`` (email, ip, card or phone), ``start`` and ``end`` in code points, and ``usual`` (whether
    a pattern found it), by kind and start. Null and empty texts hold nothing; repeated rows get equal results."""
    field = fit_field(docs, training_docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (cut for whole in batches for cut in text_slices(whole)):
            texts = texts_of(batch)
            base = [base_spans(text) for text in texts]
            nodes = [nodes_of(text, spans) for text, spans in zip(texts, base)]
            labels = iter(label_nodes(nodes, field).tolist())
            found = []
            for spans, doc in zip(base, nodes):
                added = [(label, n.start, n.end) for n, label in zip(doc, labels) if label and not n.label]
                usual = sorted([(*s, True) for s in spans] + [(*s, False) for s in added])
                found.append([{"kind": LABELS[k], "start": s, "end": e, "usual": u} for k, s, e, u in usual])
            kind = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "usual": pa.bool_()})
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(kind))], ["doc_id", "found"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, found array<struct<kind: string, start: long, end: long, usual: boolean>>"
    )


def written_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Per document: how much data of each kind the patterns found, a digest of where, and all
    spans as ``kind:start:end``."""
    usual = F.filter("found", lambda s: s["usual"])
    counts = [F.size(F.filter(usual, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(docs, training_docs).select(
        "doc_id", *counts, F.sha2(written_spans(usual), 256).alias("base_sha256"), written_spans(F.col("found")).alias("spans")
    )
