import hashlib
import itertools
import random
import re

import numpy as np

from courtside.llm import personal_data as pd
from tests.llm.rows import ODD_TEXTS, documents, sentence

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else 2 * v - 9 * (v > 4) for i, v in enumerate(values)) % 10 == 0


def plain_spans(text):
    """The patterns as they stand."""
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def valid_card(rng):
    digits = "".join(rng.choices("0123456789", k=15))
    return next(digits + d for d in "0123456789" if luhn(digits + d))


def made_up_texts(rng, n):
    """Invented numbers and addresses between invented words."""
    out = []
    for i in range(n):
        item = [
            f"{sentence(rng, 1)}.{i}@mail{i % 9}.example.com",
            ".".join(str(rng.randint(0, 255)) for _ in range(4)),
            valid_card(rng),
            f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}",
            "".join(rng.choices("0123456789", k=16)),  # mostly no card
            str(rng.randint(10**6, 10**8)),
        ][i % 6]
        out.append(f"{sentence(rng, 12)} {item} {sentence(rng, 9)}")
    return out


def report(spark, texts):
    return {r.doc_id: r for r in pd.personal_data_report(documents(spark, texts)).collect()}


def test_patterns_match_their_plain_form(spark):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, "a@b.com_x@y.org@z.de", "@a.b x@y", "1.2.3.4.5.6.7.8 0300.1.1.1 +1 2", "9" * 3000, "1." * 3000, "a" * 3000]
    texts += ["".join(rng.choices("aB@@..1234567890+ -()é😀", k=rng.randint(5, 60))) for _ in range(3000)] + made_up_texts(rng, 300)
    got = report(spark, texts)
    for i, text in enumerate(texts, 1):
        want = plain_spans(text)
        assert [got[i][f"n_{k}"] for k in PATTERNS] == [sum(w.startswith(k) for w in want) for k in PATTERNS], repr(text)
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), repr(text)
        assert set(want) <= set(filter(None, got[i].spans.split(",")))


def test_other_forms_of_known_data_are_found_and_lone_numbers_are_not(spark):
    rng = random.Random(6)
    others = made_up_texts(rng, 600)
    known = {  # made-up data, each in its usual form and in another one
        "Call +1 (459) 555-9246 now.": "459-555-9246",
        "Write to mira.tolo@example.com please.": "mira.tolo (at) example (dot) com",
        f"Card {(card := valid_card(rng))} was used.": ".".join(card[i : i + 4] for i in range(0, 16, 4)),
        "Server 10.20.30.40 is down.": "10-20-30-40",
    }
    pairs = [f"{usual} {sentence(rng, 300)} {other} {sentence(rng, 5)}" for usual, other in known.items()]
    clean = [f"{sentence(rng, 20)} {number} {sentence(rng, 8)}" for number in ("459-555-92", "10-20-30-40", "2353820953013749", "2027-12-27 10:11")]
    got = report(spark, [*pairs, *clean, *others])
    for i, (text, other) in enumerate(zip(pairs, known.values()), 1):
        kind = plain_spans(text)[0].split(":")[0]
        start = text.index(other)
        assert f"{kind}:{start}:{start + len(other)}" in got[i].spans.split(","), (text[:40], got[i].spans)
    assert [got[len(pairs) + i].spans for i in range(1, 5)] == [""] * 4
    added = sum(len(got[i].spans.split(",")) > max(len(plain_spans(t)), 1) for i, t in enumerate(others, len(pairs) + len(clean) + 1))
    assert added <= 6  # of 600


def test_messages_give_exact_beliefs_on_a_tree():
    rng = np.random.default_rng(1)
    own, ends = rng.normal(size=(6, 3)), np.array([(0, 1), (1, 2), (1, 3), (3, 4), (5, 3)])
    ties = rng.normal(size=(5, 3, 3))
    weights = np.zeros((6, 3))
    for labels in itertools.product(range(3), repeat=6):
        total = sum(own[i, k] for i, k in enumerate(labels)) + sum(t[labels[a], labels[b]] for (a, b), t in zip(ends, ties))
        for i, k in enumerate(labels):
            weights[i, k] += np.exp(total)
    assert np.allclose(np.exp(pd.propagate(own, ends, ties)), weights / weights.sum(axis=1, keepdims=True), atol=1e-3)


def test_tables_without_personal_data(spark):
    assert [r.spans for r in report(spark, ["no data", None]).values()] == ["", ""]
    assert pd.personal_data_report(documents(spark, ["a"]).limit(0)).count() == 0
    repeated = documents(spark, ["+1 (459) 555-9246", "x"])
    assert pd.personal_data_report(repeated.union(repeated)).filter("n_phone = 1").count() == 2
