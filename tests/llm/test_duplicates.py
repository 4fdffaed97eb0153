import hashlib
import random
from collections import defaultdict

import xxhash

from courtside.llm import exact_copies, fingerprints, passages
from courtside.llm.components import connected_components
from tests.llm.rows import ODD_TEXTS, documents, sentence


def groups_of(n, links):
    """Smallest reachable index of each of n items, by plain search."""
    least = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


def test_components_match_plain_search(spark):
    rng = random.Random(3)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(i, i + 1) for i in range(400, 460)]
    got = connected_components(spark.createDataFrame([*links, (None, 5), (7, 7)], "x long, y long")).collect()
    want = groups_of(461, links)
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert sorted((r.node, r.component) for r in got) == sorted((x, want[x]) for x in linked)
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def plain_fingerprint(text, k=3):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(4)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = sentence(rng, 300).split()
        for _ in range(6):
            words = list(base)
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[-1].upper().replace("Ñ", "ñ").replace("Ü", "ü"), texts[-1]]
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    want = groups_of(len(texts), links)
    rows = {r.doc_id: r for r in fingerprints.simhash_groups(documents(spark, texts)).collect()}
    assert len(links) > 30
    for i, bits in enumerate(prints):
        assert (rows[i + 1].fingerprint, rows[i + 1].component_id) == (f"{bits:016x}", want[i] + 1)
    kept = fingerprints.drop_near_copies(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({w + 1 for w in want})
    assert kept.columns == ["doc_id", "text", "score", "component"]
    assert fingerprints.simhash_groups(documents(spark, ["a"]).limit(0)).count() == 0


def test_every_pair_within_two_bits_meets_at_an_anchor(spark):
    rng = random.Random(5)
    pairs = []
    for i in range(300):
        bits = rng.getrandbits(64)
        other = bits
        for place in rng.sample(range(64), rng.choice([1, 2])):
            other ^= 1 << place
        pairs.append((bits, other))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    rows = [(signed(x), 2 * i + k) for i, pair in enumerate(pairs) for k, x in enumerate(pair)]
    found = fingerprints.near_fingerprints(spark.createDataFrame(rows, "bits long, node long"), 2).collect()
    assert {(min(r), max(r)) for r in found} == {(2 * i, 2 * i + 1) for i in range(300)}


def test_exact_groups(spark):
    texts = [*ODD_TEXTS, "Same Text É", "same text É", "same text é", "SAME text É", "same text É "]
    docs = documents(spark, texts)
    plain = lambda t: hashlib.sha256((t or "").encode().lower()).hexdigest()
    groups = defaultdict(list)
    for i, text in enumerate(texts, 1):
        groups[plain(text)].append(i)
    got = {r.doc_id: r for r in exact_copies.exact_groups(docs).collect()}
    for i, text in enumerate(texts, 1):
        ids = groups[plain(text)]
        assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == (max(ids), len(ids), i == max(ids), plain(text))
    kept = exact_copies.drop_exact_copies(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())
    assert kept.columns == docs.columns
    assert exact_copies.exact_groups(docs.limit(0)).count() == 0


def test_index_takes_withdrawals_and_later_arrivals(spark):
    digest = lambda t: hashlib.sha256(t.encode()).digest()
    arrive = lambda rows: spark.createDataFrame([(i, digest(t)) for i, t in rows], "doc_id long, digest binary")
    live = exact_copies.update_index(arrive([(1, "a"), (2, "b"), (3, "a")]))
    gone = spark.createDataFrame([(digest("a"),), (digest("unknown"),)], "digest binary")
    later = exact_copies.update_index(arrive([(7, "a"), (8, "b"), (9, "c")]), live, gone)
    assert sorted((r.digest, r.keep_id, r.group_size) for r in later.collect()) == sorted(
        [(digest("a"), 7, 1), (digest("b"), 8, 2), (digest("c"), 9, 1)]
    )


def test_cuckoo_index_grows_and_forgets():
    index = exact_copies.CuckooIndex(buckets=2)
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    rows = [index.add(k) for k in keys]
    assert [index.find(k) for k in keys] == rows
    for k in keys[::2]:
        index.withdraw(k)
    assert [index.find(k) for k in keys] == [None if i % 2 == 0 else i for i in range(5000)]


def test_repeated_passages_match_all_pairs(spark):
    rng = random.Random(6)
    texts = list(ODD_TEXTS[:-1])
    lines = []
    for _ in range(25):
        base = sentence(rng, rng.randint(60, 120)).split()
        for _ in range(rng.randint(1, 5)):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = "changed"
            lines.append(" ".join(words))
    rng.shuffle(lines)
    while lines:
        texts.append("\n".join([sentence(rng, 10), lines.pop(), sentence(rng, 49), *lines[:1]]))
        lines = lines[1:]
    found = []
    for i, text in enumerate(texts, 1):
        at = 0
        for line in (text or "").encode().split(b"\n"):
            words = line.split()
            if len(words) >= 50:
                found.append((i, at, {tuple(words[j : j + 5]) for j in range(len(words) - 4)}))
            at += len(line) + 1
    links = [
        (a, b) for a in range(len(found)) for b in range(a) if len(found[a][2] & found[b][2]) >= 0.8 * len(found[a][2] | found[b][2])
    ]
    want = groups_of(len(found), links)
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    clusters = defaultdict(set)
    for r in rows:
        clusters[r.cluster].add((r.doc_id, r.start))
        assert r.cluster_size > 1
    expected = defaultdict(set)
    for i, group in enumerate(want):
        expected[group].add(found[i][:2])
    assert len(links) > 20
    assert sorted(map(sorted, clusters.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)
    assert sum(r.kept for r in rows) == len(clusters)
    assert all(r.keep_id == min(clusters[r.cluster])[0] for r in rows)
    assert passages.repeated_passages(documents(spark, ["a"]).limit(0)).count() == 0
