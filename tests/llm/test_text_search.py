"""Search by spot signatures against a comparison of all pairs. All texts are made up for the test."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caseflow.llm import fingerprints, text_search

WORDS = "the of and to river stone light paper cloud winter garden letter bridge silver window market forest morning".split()


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_search_finds_what_all_pairs_give(spark, least):
    rng = random.Random(4)
    texts = []
    for _ in range(25):
        words = [rng.choice(WORDS) + rng.choice(["", "", str(rng.randint(0, 9))]) for _ in range(rng.choice([8, 60, 200]))]
        texts.append(" ".join(words))
        for _ in range(3):  # copies with ever more changed words
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words[: rng.choice([len(words), len(words) * 9 // 10])]))
    texts += [texts[0], texts[0], "", None, "   ", "word", "word"]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(0, texts[0], "x"), (None, texts[0], "x")]
    made, first = fingerprints.signatures(pa.array(texts))
    sets = [set(made[a:b].tolist()) for a, b in zip(first[:-1], first[1:], strict=True)]
    wanted = {}
    for q in range(0, len(texts), 2):
        for d in range(len(texts)):
            alike = len(sets[q] & sets[d]) / max(len(sets[q] | sets[d]), 1)
            if q != d and alike >= least:
                wanted[q, d] = alike
    docs = spark.createDataFrame(rows, "doc_id long, text string, marks string")
    found = text_search.find_similar(docs, F.col("doc_id") % 2 == 0, least).collect()
    assert len(found) == len(wanted) > 20
    assert {(r.query_id, r.doc_id): r.likeness for r in found} == pytest.approx(wanted)
    assert text_search.find_similar(docs.limit(0), F.lit(True), least).count() == 0
