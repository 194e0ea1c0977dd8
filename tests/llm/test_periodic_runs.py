"""Periodic runs against a brute-force version. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from caseflow.llm import periodic_runs as P

SCHEMA = "doc_id long, text string, runs string, period int"  # the last two clash with working columns


def brute_force(words):
    """All (start, period, length), from every period and stretch."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > at and end - at + q >= max(6, 4 * q):
                found.setdefault((at, end - at + q), q)  # periods ascend, so the smallest one stays
            at = end + 1
    return sorted((start, q, length) for (start, length), q in found.items())


def looping(rng, n):
    words = [rng.choice("abcdefgh") for _ in range(n)]
    for _ in range(rng.randint(0, 3)):
        a, p = rng.randrange(n), rng.choice([1, 2, 3, 5, 8, 17, 40])
        for i in range(a, min(n, a + p * rng.randint(3, 9))):
            words[i] = words[a + (i - a) % p]
    return words


def collapsed(words, runs):
    gone = {i for s, q, n in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("tile", [8, 4096])
def test_runs_equal_brute_force(spark, monkeypatch, tile):
    """With tiles of 8 words nearly every run has to be stitched together."""
    rng = random.Random(tile)
    texts = [looping(rng, rng.randint(1, 400)) for _ in range(150)] + [["x"] * 3000, list("ab") * 700, []]
    if tile == 8:  # the stitching is also what a query does, so the pieces themselves are checked here
        monkeypatch.setattr(P, "TILE", 8)
        numbers = [np.array([hash(w) & 0xFFFFFFFF for w in t], np.uint64) for t in texts]
        text, *rest = P.pieces(np.concatenate(numbers), np.cumsum([0, *map(len, texts)]))
        for at, words in enumerate(texts):
            covered = {}
            for q, start, end in zip(*(c[text == at].tolist() for c in rest), strict=True):
                covered.setdefault(q, set()).update(range(start, end))
                assert all(words[i] == words[i + q] for i in range(start, end))
            for start, q, length in brute_force(words):
                assert covered[q].issuperset(range(start, start + length - q))
        return
    rows = [(i, " \n".join(t), "x", 1) for i, t in enumerate(texts)]
    rows += [(900, None, None, None), (None, "a " * 9, "x", 1), (0, "", "x", 1), (901, "    b", "x", 1), (902, rows[5][1], "x", 1), rows[5]]
    got = P.collapse_runs(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    want = []
    for doc_id, text, *_ in rows:
        words = [w for w in (text or "").replace("\n", " ").split(" ") if w]
        runs = brute_force(words)
        want.append((doc_id, runs, collapsed(words, runs)))
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in got), key=repr) == sorted(want, key=repr)


def test_runs_across_tiles_are_stitched(spark):
    words = [f"w{i}" for i in range(3000)] + [f"v{i % 700}" for i in range(9000)] + ["end"] * 5
    got = P.collapse_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert [tuple(r) for r in got.runs] == [(3000, 700, 9000)]


def test_empty_table(spark):
    assert P.collapse_runs(spark.createDataFrame([], SCHEMA)).collect() == []
