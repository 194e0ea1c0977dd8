"""Each stage of the corpus pipeline on odd rows, and all of them in turn. All texts and addresses are made up for the tests."""

import random

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, code long, stats string"  # the last two clash with working names


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnoprstu", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(k) for k in range(12)]
    rows = [(k, t, "en", "web") for k, t in enumerate(texts)]
    rows += [(3, texts[3], "en", "web"), (20, texts[4], "en", None), (21, texts[5] + " ending", None, "web")]  # a repeated row, a copy and a near copy
    rows += [(22, None, None, None), (23, "", "en", "web"), (24, "too short", "en", "web"), (25, "same words again " * 40, "en", "web")]
    rows += [(26, prose(26) + " write to jo@example.org", "en", "web")]
    return spark.createDataFrame([(*r, len(r[1] or ""), 1, "x") for r in rows], SCHEMA)


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_quality_drops_only_poor_texts(spark, docs):
    kept = P.keep_good(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept) == sorted([*range(12), 3, 20, 21, 26])


def test_one_of_each_group_stays(spark, docs):
    kept = P.keep_distinct(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept) == [*range(12), 22, 23, 24, 25, 26]


def test_personal_data_goes_and_the_rest_stays(spark, docs):
    before = {r.doc_id: r.text for r in docs.collect()}
    clean = P.redact_personal_data(spark, docs, "")
    assert clean.columns == docs.columns and clean.count() == docs.count()
    for row in clean.collect():
        text = before[row.doc_id]
        assert row.text == (text and text.replace("jo@example.org", "[email]"))
        assert row.n_chars == (None if text is None else len(row.text))


def test_stages_follow_each_other(spark, docs, tmp_path):
    for name, rows, wanted in (("full", docs, {*range(12), 26}), ("empty", docs.limit(0), set())):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        pieces = P.run(spark, f"{tmp_path}/{name}").collect()
        assert {p.doc_id for p in pieces} == wanted
        assert all(p.length <= 2048 for p in pieces)
