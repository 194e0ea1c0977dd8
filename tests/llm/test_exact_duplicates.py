"""Exact duplicates against a brute-force version. All texts are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from caseflow.llm import exact_duplicates as X

SCHEMA = "doc_id long, text string, digest string, part int"  # two columns whose names clash with working ones


def expected(rows):
    groups = {}
    for at, (doc_id, text, *_) in enumerate(rows):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0, at))
    out = []
    for text, members in groups.items():
        best = min(members)
        for m in members:
            keep, own = (None if x[1] else x[2] for x in (best, m))
            out.append((own, keep, len(members), m == best, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_equals_brute_force(spark):
    rng = random.Random(5)
    words = ["a", "b", " ", "\t", "\n", " ", "é", "c"]
    rows = [(i, "".join(rng.choices(words, k=rng.randint(0, 5))), "x", 1) for i in range(600)]
    rows += [(1000 + i, " hot text" + " " * (i % 7), "x", 1) for i in range(300)]
    rows += [(7, None, None, None), (None, "", None, None), (None, None, None, None), rows[3], rows[3], (2000, "long " * 50_000, "x", 1)]
    got = X.exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(rows)


def test_empty_table(spark):
    assert X.exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_texts_can_be_withdrawn_and_added_again(spark):
    def of(*rows):
        return X.digests(spark.createDataFrame(rows, "doc_id long, text string"))

    def state(index):
        return {(r.size, r.doc_id) for r in index.collect()}

    none = of((0, "")).select("digest").limit(0)
    first = X.update_index(spark.createDataFrame([], X.INDEX), of((1, "one"), (2, "o ne"), (3, "two")), none, 3).checkpoint()
    assert state(first) == {(2, 2), (1, 3)}
    second = X.update_index(first, of((4, "two"), (5, "three")), of((0, "one"), (0, "never seen")).select("digest"), 3).checkpoint()
    assert state(second) == {(2, 3), (1, 5)}
    assert state(X.update_index(second, of((6, "one")), of((0, "one")).select("digest"), 3)) == {(2, 3), (1, 5), (1, 6)}


def test_filter_grows_and_forgets():
    live = X.LiveDigests()
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    for i, key in enumerate(keys):
        live.add(key, 1, (i,))
    assert len(live.content) > X.CuckooFilter.FEWEST and len(list(live)) == 5000
    assert all(live.find(k)[2] == (i,) for i, k in enumerate(keys))
    for key in keys[::2]:
        live.withdraw(key)
    assert [live.find(k) is None for k in keys] == [i % 2 == 0 for i in range(5000)]
    assert sum(map(len, live.filter.buckets)) == 2500
