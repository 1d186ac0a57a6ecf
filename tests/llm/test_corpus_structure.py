"""Whitening, SimHash components and the conversation trie against plain versions.

All texts, turns and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lodgerank.llm import prefix_trie, simhash, whitening

WORD = r"[^\x20\x09-\x0D]+"


# -- whitening ---------------------------------------------------------------
@pytest.mark.parametrize("dimensions", [1, 2, 5, 40])
def test_eigenpairs_equal_a_full_decomposition(dimensions):
    rng = np.random.default_rng(dimensions)
    for spectrum in (rng.exponential(size=dimensions), np.ones(dimensions), np.arange(dimensions) // 2 * 1e-3, np.zeros(dimensions)):
        turn, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
        matrix = (turn * spectrum) @ turn.T
        matrix = (matrix + matrix.T) / 2
        want = [v for v in np.linalg.eigvalsh(matrix)[::-1][:4] if v > 1e-12]
        values, vectors = whitening.leading_eigenpairs(matrix, 4)
        np.testing.assert_allclose(values, want, rtol=1e-10, atol=1e-13)
        np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-10)
        np.testing.assert_allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)
        for shift in (-0.1, 1e-4, 0.5):
            assert whitening.eigenvalues_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_whitened_vectors_equal_a_plain_version(spark):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(60, 6)) * [3, 1, 2, 0.5, 1, 1]).tolist()
    good += [good[0]] * 40 + [[0.0, -0.0, 1e-9, -1e-9, 5.0, 1.0]]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v, "kept out") for i, v in enumerate(good + odd)]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<double>, whitened string").repartition(5)
    got = whitening.whiten(vectors, components=3).collect()

    x = np.floor(np.array(good) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert {(r.vec_id, r.component) for r in got} == {(i, k) for i in range(len(good)) for k in (1, 2, 3)}
    for k in (1, 2, 3):
        mine = np.array([r.whitened for r in sorted(got, key=lambda r: r.vec_id) if r.component == k])
        want = (x - mean) @ axes[:, -k] / values[-k] ** 0.5
        np.testing.assert_allclose(mine * np.sign(mine[0]), want * np.sign(want[0]), atol=1e-9)
    for r in got:
        assert r.n == n and r.identity_error < 1e-9
        assert r.deviation == ((n * x[r.vec_id] - fit.sum(0)) ** 2).sum()
        assert r.explained == pytest.approx(values[-r.component] / values.sum())


def test_whitening_of_nothing_and_of_equal_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        found = whitening.whiten(spark.createDataFrame(rows, schema))
        assert found.count() == 0 and "identity_error" in found.columns
    huge = whitening.whiten(spark.createDataFrame([(1, [1e12]), (2, [-1e12])], schema))
    assert {(abs(r.whitened), r.deviation) for r in huge.collect()} == {(1.0, None)}


# -- SimHash -------------------------------------------------------------------
def plain_fingerprint(text: str | None) -> int:
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int], bits: int) -> list[int]:
    root = list(range(len(prints)))
    for i, j in combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= bits and root[i] != root[j]:
            root = [root[i] if r == root[j] else r for r in root]
    return root


def test_simhash_components_equal_all_pairs(spark):
    rng = random.Random(7)
    vocabulary = [a + b for a in "ba de fi lo mu".split() for b in "bel Dor fin ÉM kil".split()]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 300))) for _ in range(80)]
    for t in texts[:30]:
        for _ in range(3):
            words = t.split(" ")
            words[rng.randrange(len(words))] = "other"
            texts.append("\n ".join(words))
    texts += [None, "", " \t", "one", "ONE two", "word " * 20_000, texts[0], "a\x1cb c d", "x" * 50_000]
    rows = [(3 * i, t, "b") for i, t in enumerate(texts)] + [(None, texts[1], "b"), (None, "alone here and now", "b")]
    found = simhash.near_copies(spark.createDataFrame(rows, "doc_id int, text string, fingerprint string").repartition(4)).collect()

    prints = [plain_fingerprint(t) for _, t, _ in rows]
    parts = defaultdict(list)
    for (i, _, _), p in zip(rows, plain_components(prints, 3)):
        parts[p].append(i)
    least = [min((i for i in parts[p] if i is not None), default=None) for p in plain_components(prints, 3)]
    want = sorted(((r[0], f"{f:016x}", c) for r, f, c in zip(rows, prints, least)), key=str)
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in found), key=str) == want
    assert len(set(least)) < 0.8 * len(rows)
    assert simhash.near_copies(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


@pytest.mark.parametrize("bits", [0, 1, 3, 6])
def test_crowded_fingerprints_lose_no_link(spark, monkeypatch, bits):
    """Prints around a few centres, so that many meet and are divided again."""
    rng = random.Random(bits)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 9))) for c in centres for _ in range(50)})
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    frame = spark.createDataFrame(signed, "doc_id bigint, fingerprint bigint")
    monkeypatch.setattr(simhash, "MEETING", 16)
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, **_: frame)
    found = {r.doc_id: r.component_id for r in simhash.near_copies(frame, bits=bits).collect()}
    root = plain_components(prints, bits)
    assert found == {i: root.index(r) for i, r in enumerate(root)}


@pytest.mark.parametrize("total", [100, 10**6, 10**10])
def test_parts_cover_every_way_to_differ(total):
    """Thresholds plus one add up to the allowed bits plus one, over disjoint parts."""
    values = np.full((8, 256), total / 256)
    values[2:4] = 0
    values[2:4, 7] = total  # groups that tell nothing apart
    for bits in (0, 3, 5):
        parts = simhash.chosen_parts(values, bits, total)
        assert sum(t + 1 for _, t in parts) == bits + 1
        used = [g for part, _ in parts for g in part]
        assert len(used) == len(set(used))


# -- trie ----------------------------------------------------------------------
def plain_trie(turns: list[tuple], also: list[int]) -> set[tuple]:
    told = defaultdict(list, {c: [] for c in also})
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            told[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in told.items()}
    members = defaultdict(list)
    for c in sorted(told):
        for d in range(len(told[c]) + 1):
            members[told[c][:d]].append(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, of in members.items():
        words = len(re.findall(WORD, node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(of) - 1) * words
    return {
        (
            of[0], len(node), members[node[:-1]][0] if node else None, len(of), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in of if told[c] == node).encode()).hexdigest(),
        )
        for node, of in members.items()
    }


SCHEMA = "conv_id bigint, turn int, role string, text string, depth string, id string"


def rows_of(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_trie_equals_a_plain_one(spark, monkeypatch):
    rng = random.Random(11)
    turns = []
    for conv_id in range(-3, 60):
        for turn in range(rng.choice([0, 1, 2, 5, 30])):
            turns.append((conv_id, turn, rng.choice(["user", None, ""]), rng.choice(["a b", "a b", "c", None]), "x", "y"))
    turns += [(7, 1, "user", "twice", "x", "y")] * 2 + [(8, None, "user", "no number", "x", "y"), (None, 1, "user", "lost", "x", "y")]
    turns += [(200 + i, 0, "user", "same \x1c start", "x", "y") for i in range(40)]
    turns += [(c, t, "user", f"turn {t}", "x", "y") for c in (300, 301) for t in range(600 + c % 2)]
    monkeypatch.setattr(prefix_trie, "PIECE", 7)
    frame = spark.createDataFrame(turns, SCHEMA).repartition(6)
    also = [1, 400, 401]
    named = spark.createDataFrame([(c,) for c in [*also, 400, None]], "conv_id bigint")
    want = plain_trie([t[:4] for t in turns], also)
    # Without merged partitions, the long conversations lie in several tasks.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert rows_of(prefix_trie.prefix_trie(frame, named)) == want
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_trie_of_nothing(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(none).count() == 0
    only = spark.createDataFrame([(5,), (3,)], "conv_id bigint")
    assert rows_of(prefix_trie.prefix_trie(none, only)) == plain_trie([], [5, 3])
