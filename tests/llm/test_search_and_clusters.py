"""SimHash groups, ranked search and centroid clusters on small made-up rows, against plain-Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import xxhash

from poolcast.llm import centroids, ranked, simhash

# Made-up texts: null, empty, blank, very long, repeated and ordinary ones; two rows share an id, one has none.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "word " * 50_000), (5, "One two"), (5, "one  two"), (6, "one two"), (6, "three"),
       (None, "one two"), (7, "é É two x")]


def fingerprint(text: str | None) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints: list[tuple[int, int]]) -> dict[int, int]:
    best, changed = {i: i for i, _ in prints}, True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 4 and best[j] < best[i]:
                    best[i], changed = best[j], True
    return best


def near_copies(count: int) -> list[str]:
    rng, base = random.Random(1), [f"w{i}" for i in range(120)]
    texts = []
    for k in range(count):
        words = list(base)
        for _ in range(k % 5):
            words[rng.randrange(120)] = f"x{rng.random()}"
        texts.append(" ".join(words))
    return texts


def test_simhash_groups_match_brute_force(spark):
    rows = ODD + [(100 + i, t) for i, t in enumerate(near_copies(150))]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, print int, component long")
    got = simhash.near_duplicates(table).collect()
    prints = [(i, fingerprint(t)) for i, t in rows]
    want = smallest_reachable([p for p in prints if p[0] is not None])
    assert sorted((r.doc_id or 0, r.fingerprint) for r in got) == sorted((i or 0, f"{p:016x}") for i, p in prints)
    assert all(r.component_id == want.get(r.doc_id) for r in got)
    assert 1 < len({want[i] for i in range(100, 250)}) < 100


def test_simhash_broadcasts_no_table_that_grows(spark, capsys):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(near_copies(20))], "doc_id long, text string")
    simhash.near_duplicates(table).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_grids_hold_every_near_pair():
    rng = random.Random(2)
    masks = [m % (1 << 64) for m in simhash._grids()]
    counts = lambda f: [(f >> 2 * s & 3).bit_count() for s in range(32)]
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << i for i in rng.sample(range(64), 4))
        same = sum(3 << 2 * s for s, (x, y) in enumerate(zip(counts(a), counts(b))) if x == y)
        assert any(m & same == m for m in masks)


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_search(docs: list[tuple], queries: dict) -> dict:
    held = [(i, terms(t)) for i, t in docs]
    n_docs, words = sum(1 for _, t in held if t), sum(len(t) for _, t in held)
    holding = Counter(t for _, own in held for t in set(own))
    out = {}
    for item, text in queries.items():
        scores = []
        for i, own in held:
            score = 0
            for t in set(terms(text)):
                df, tf = holding[t], own.count(t)
                m = 10 + 90 * len(own) * n_docs // words
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m)) if tf else 0
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out[item] = [(rank, None if none else i, -s) for rank, (s, none, i) in enumerate(sorted(scores)[:10], 1)]
    return out


def test_ranked_search_matches_full_scoring(spark):
    rng = random.Random(3)
    docs = ODD + [(1000 + i, " ".join(rng.choice(["Common", f"w{int(rng.expovariate(0.05))}"]) for _ in range(rng.randrange(1, 60))))
                  for i in range(900)]
    queries = {i: " ".join(f"w{rng.randrange(60)}" for _ in range(8)) + " common" for i in range(12)} | {90: None, 91: "--", 92: "two TWO é"}
    table = spark.createDataFrame([(*r, 0) for r in docs], "doc_id long, text string, n int").repartition(3)
    items = spark.createDataFrame([*queries.items(), (92, "two")], "item_id int, text string")
    got = {i: [] for i in queries}
    for r in ranked.ranked_search(table, items).orderBy("item_id", "rank").collect():
        got[r.item_id].append((r.rank, r.doc_id, r.score))
    assert got == brute_search(docs, queries)
    assert got[90] == got[91] == [] and len(got[92]) >= 5


def test_lists_end_early_when_others_are_better(spark):
    import numpy as np

    docs = np.arange(5000)
    part = ranked.Slice(docs, 500_000 - docs * 50, np.zeros(5000, dtype=int), docs, 1)
    best = part.search(np.array([0]), np.array([7]), np.empty((0, 2), dtype=np.int64))
    assert best[:, 1].tolist() == list(range(10)) and best[0, 0] == -3_500_000


def brute_clusters(rows: list[tuple], clusters: int = 40, rounds: int = 5):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:clusters]
    middles = [v for _, v in start]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(middles))

    for _ in range(rounds):
        groups: dict[int, list] = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        for k, own in groups.items():
            middles[k] = [sum(x) // len(own) for x in zip(*own)]
    return {i: (near(v)[1], near(v)[0], hashlib.sha256(",".join(map(str, middles[near(v)[1]])).encode()).hexdigest()) for i, v in kept}


def test_clusters_match_plain_python(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 7, 1) for _ in range(64)]) for i in range(160)]
    rows += [(200, None), (201, []), (202, [1.0] * 63), (203, [None] + [1.0] * 63), (204, [math.nan] * 64), (205, [math.inf] * 64)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int")
    got = centroids.cluster_vectors(table).collect()
    want = brute_clusters(rows)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in got} == want
    assert {r.inertia for r in got} == {sum(d for _, d, _ in want.values())}
    assert all(r.cluster_inertia == sum(d for k, d, _ in want.values() if k == r.cluster) for r in got)


def test_huge_vectors_and_few_rows_have_clusters(spark):
    got = centroids.cluster_vectors(spark.createDataFrame([(1, [1e300] * 64), (None, [-1e300] * 64)], "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id, r.cluster, r.distance) for r in got} == {(1, 0, 0), (None, 1, 0)}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert ranked.ranked_search(docs, items).count() == ranked.ranked_search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
    assert centroids.cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
