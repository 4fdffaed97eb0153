import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from courtside.llm import alignment
from courtside.llm.token_files import byte_letters
from tests.llm.rows import ODD_TEXTS, documents, sentence

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_tokens(text, a, b):
    """Ids and byte ranges of both tokenizers, or nothing where bytes are lost."""
    numbers = {letter: byte for byte, letter in byte_letters().items()}
    if not text:
        return [], []
    one = a.encode(" " + text, add_special_tokens=False)
    two = b.encode(text)
    spelt = [bytes(numbers[c] for c in t) for t in one.tokens], []
    for i in two:
        piece = b.id_to_piece(i)
        spelt[1].append(bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode())
    if any(b"".join(s) != (" " + text).encode() for s in spelt):
        return [], []
    out = []
    for ids, parts in zip((one.ids, two), spelt):
        end, ranges = 0, []
        for i, part in zip(ids, parts):
            ranges.append((i, end, end + len(part)))
            end += len(part)
        out.append(ranges)
    return out


def plain_report(texts):
    """Every pair of tokens compared, row by row."""
    rows, docs = [], Counter()
    first, second = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    for text in texts:
        a, b = plain_tokens(text, first, second)
        shared = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, at = [], [0, 0]
        for end in shared:
            cut = []
            for k, side in enumerate((a, b)):
                start = at[k]
                while at[k] < len(side) and side[at[k]][2] <= end:
                    at[k] += 1
                cut.append(",".join(str(i) for i, *_ in side[start : at[k]]))
            groups.append("|".join(cut))
        links, at = [], 0
        for i, s, e in a:
            while at < len(b) and b[at][2] <= s:
                at += 1
            links += [(i, j) for j, t, _ in b[at : at + e - s + 1] if t < e]
        docs.update(set(links))
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    most = defaultdict(int)
    for (i, _), n in docs.items():
        most[i] = max(most[i], n)
    return [
        (a, b, g, len(links), sum(docs[p] == most[p[0]] for p in links), sum(docs[p] for p in links), digest)
        for a, b, g, links, digest in rows
    ]


def test_alignment_matches_a_comparison_of_all_tokens(spark):
    rng = random.Random(4)
    texts = [*ODD_TEXTS, "a ▁ b", "<|endoftext|> <s> </s><0x41>", "  two  spaces ", "▁", "tab\tand\r\n", "x" * 5000]
    texts += [sentence(rng, rng.randint(1, 60)) for _ in range(60)] + ["same text"] * 5
    texts += ["".join(rng.choices("aB1 \n\t'strevmld  é½ 　!中😀", k=rng.randint(0, 40))) for _ in range(300)]
    want = plain_report(texts)
    assert want[texts.index("▁")][0] == 0
    docs = documents(spark, texts).repartition(5)
    for frequent in (1, 20, alignment.FREQUENT_PAIRS):  # no pair, some pairs and all pairs sent to every task
        got = {r.doc_id: tuple(r)[1:] for r in alignment.alignment_report(docs, BYTE_LEVEL, PIECES, frequent).collect()}
        assert [got[i] for i in range(1, len(texts) + 1)] == want


def test_repeated_rows_count_apart_and_an_empty_table_gives_nothing(spark):
    docs = documents(spark, ["one text", "one text", None])
    rows = alignment.alignment_report(docs.union(docs), BYTE_LEVEL, PIECES).collect()
    assert len(rows) == 6
    assert {r.count_sum for r in rows if r.n_links} == {4 * r.n_links for r in rows if r.n_links}
    assert alignment.alignment_report(docs.limit(0), BYTE_LEVEL, PIECES).count() == 0
