"""Text operators against brute-force versions. All texts, addresses, numbers and chat turns are made up for the tests."""

import functools
import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseflow.llm import chat, fingerprints, language_model, near_duplicates, pages, personal_data, quality
from caseflow.llm.statistics import statistics

WORDS = "the of and to river stone light paper cloud winter garden letter bridge silver window market forest morning".split()
AUTOMATON = personal_data.anchors()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 9)) for _ in range(n))


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["1", "25", "0", ".", "@", "a", "b.c", "-", " ", "+", "4111111111111111", "(", "é", "1.2.3.4"]), max_size=25))
def test_personal_data_equals_the_patterns(parts):
    text, wanted = "".join(parts), []
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = (True, all(int(x) <= 255 for x in m[0].split(".")) if kind == 1 else 0, 14 <= len(digits) <= 19 and personal_data.luhn(digits), 10 <= len(digits) <= 15)
            if good[kind]:
                wanted.append((m.start(), kind, m.end()))
    assert [s for s in personal_data.find_spans(text, AUTOMATON) if s[1] < 4] == sorted(wanted)


@pytest.mark.parametrize(("text", "wanted"), [
    ("IBAN: DE89 3704 0044 0532 0130 00 is ours", "DE89 3704 0044 0532 0130 00"),
    ("IBAN DE89370400440532013000.", "DE89370400440532013000"),
    ("Account: GB82 WEST 1234 5698 7654 32", "GB82 WEST 1234 5698 7654 32"),
    ("IBAN: DE88 3704 0044 0532 0130 00", None),  # wrong check digits
    ("IBAN: DE89 3704 0044 0532 0130", None),  # too short for its country
    ("account number: 12345678", "12345678"),
    ("API key: ab12cd34ef56", "ab12cd34ef56"),
    ("secret_key = 9f8e7d6c5b4a", "9f8e7d6c5b4a"),
    ("Social Security number 123-45-6789", "123-45-6789"),
    ("routing number 021000021", "021000021"),
    ("Kontonummer: 0532013000", "0532013000"),
    ("the routing of parcels, and the secret key to success", None),
    ("account no. 12345678", "12345678"),
    ("Account number is 1234 5678 90", "1234 5678 90"),
    ('{"account_id": "12345678"}', "12345678"),
    ("ssn 123-45-6789", "123-45-6789"),
    ("password=2024-01-15", "2024-01-15"),
    ("the account 2024-01-15 was closed", None),
    ("tokenizer 12345678 and accounts payable", None),
])
def test_account_numbers_in_usual_forms(text, wanted):
    """The numbers are made up or published examples."""
    assert [text[a:b] for a, kind, b in personal_data.find_spans(text, AUTOMATON) if kind == 5] == ([wanted] if wanted else [])


def test_redacted_texts(spark):
    docs = spark.createDataFrame([(1, 'mail a.b@c.de, token = "ab12cd34ef", https://me:pw@host.org/x'), (2, None), (3, "")], "doc_id int, text string")
    assert [r.text for r in personal_data.redact(docs).sort("doc_id").collect()] == ['mail [email], token = "[account]", [login]/x', None, ""]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_statistics_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a b c d e a b c d e", "x\nx\n\nx y\n#$ |", *("".join(rng.choice(["a", "b", " ", "\n", "#", "é"]) for _ in range(rng.randint(1, 120))) for _ in range(200))]

    def wanted(text):
        words, lines = split(text), [x for x in (text or "").split("\n") if split(x)]
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often, covered = Counter(runs), set()
        for i, run in enumerate(runs):
            covered |= set(range(i, i + 5)) if often[run] > 1 else set()
        return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", statistics(F.col("text")).alias("s")).collect()
    assert all(tuple(r.s) == wanted(r.text) for r in rows)


def test_outliers_go_and_regular_texts_stay(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.randint(20, 400)), "en", "a") for i in range(120)]
    rows += [(1000 + i, " ".join(w + "###" for w in prose(rng, 200).split()), "en", "a") for i in range(8)]
    rows += [(2000, prose(rng, 60), None, None), (2001, None, "en", "a"), (2002, "too short", "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("kept", F.lit("clash"))
    kept = {r.row.doc_id for r in quality.judge(docs).where("kept").collect()}
    assert kept == {*range(120), 2000}
    assert quality.judge(docs.limit(0)).count() == 0


def test_links_and_classes_equal_all_pairs(spark):
    rng, rows = random.Random(6), []
    for group in range(12):
        words = prose(rng, rng.randint(12, 150)).split()
        for _ in range(rng.randint(1, 9)):
            own = list(words)
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(len(own))] = "changed" + str(rng.random())
            rows.append((len(rows), " ".join(own)))
    rows += [(len(rows) + i, t) for i, t in enumerate([None, "", "one two", "one  two", rows[0][1], rows[0][1]])]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := split(t)) else set() for _, t in rows]
    links, root = Counter(), list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links.update([i, j])
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (root[i], links[i]) for i in range(len(rows))}
    kept = near_duplicates.keep_one_of_each(docs.withColumn("code", F.lit(1)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_rows_and_rows_without_id_keep_one(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (4, "x y z"), (4, "x y z"), (4, "other words"), (None, None), (None, None)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, "a b c d e f"), (4, "x y z"), (4, "other words"), (None, None), (None, None)])


@settings(max_examples=300, deadline=None)
@given(st.sampled_from(["user", "assistant", "system", None, 'a "b|> \\']), st.lists(st.sampled_from([*chat.CONTROLS, "\\", "<", "[", "s>", " ", "a", "\n", "INST]"]), max_size=8).map("".join))
def test_turns_are_read_back_identical(role, text):
    written = chat.render(role, text)[0] + chat.render("user", text)[0]
    assert [(t.role, t.text) for t in chat.parse(written)] == [(role, text), ("user", text)]


def test_conversations_stay_apart(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b</s>"), (2, 0, None, None), (None, None, "user", "x"), (1, 2, "assistant", "c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    assert found == {1: (3, 6), 2: (1, 0), None: (1, 0)}


def test_pages_lose_what_the_site_repeats(spark):
    page = '<html><head><title>t</title></head><body><p>Our site since 1999</p><nav>Menu</nav><div class="ad">Buy</div>{}<script>var a="</p>";</script></body>'
    rows = [(i, f"http://h.org/{i}", page.format(f"<div><h1>Title {i}</h1><p>One &amp; {i}<br>two<p>three <b>{i}</div>")) for i in range(6)]
    rows += [(10, None, None), (11, "http://h.org/11", page.format("<article><p>Our site since 1999</p><form>x</form><li>end")), (12, "x", "just text")]
    found = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Title {i}\n\nOne & {i} two\n\nthree {i}" for i in range(6)}, 10: "", 11: "Our site since 1999\n\nend", 12: "just text"}


def test_unclosed_tags_take_time_in_proportion():
    start = time.perf_counter()
    page = pages.parse("<body>" + "<b>x" * 100_000 + "<p>end</p></i>" * 1000)
    assert len(page.tags) == 101_002 and pages.main_text(page, frozenset()).endswith("end")
    assert time.perf_counter() - start < 30


def test_a_lone_page_without_a_marked_article_loses_its_header():
    body = '<div class="header">My site</div><header>Welcome</header><p>The text.</p><div class="reader-replies">First!</div>'
    assert pages.main_text(pages.parse(f"<body>{body}</body>"), frozenset()) == "The text."
    marked = "<article><header><h1>Title</h1></header><p>The text.</p></article>"
    assert pages.main_text(pages.parse(f"<body>{body}{marked}</body>"), frozenset()) == "Title\n\nThe text."


def test_article_text_stays_however_often_a_site_repeats_it(spark):
    page = "<body><div>All about gardens</div><p>Day {0} was <b>not</b> dry{0}.</p>{1}<ul><li>salt</li><li>herb {0}</li></ul></body>"
    rows = [(i, f"http://h.org/{i}", page.format(i, "<h2>Conclusion</h2>" if i < 6 else "")) for i in range(40)]
    rows += [(100 + i, f"http://h.org/copy{i}", "<body><div>All about gardens</div><p>One piece.</p><p>In many places.</p></body>") for i in range(60)]
    found = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    wanted = {i: f"Day {i} was not dry{i}.\n\n" + "Conclusion\n\n" * (i < 6) + f"salt\n\nherb {i}" for i in range(40)}
    assert found == wanted | {100 + i: "One piece.\n\nIn many places." for i in range(60)}


def test_marked_articles_lose_what_the_site_repeats_in_them(spark):
    page = "<body><p>Garden news</p><{0}><h1>Day {1}</h1><p>It was <b>not</b> dry{1}.</p>{2}<div class='box'><h3>By Ann</h3><p>Ann writes about gardens and letters.</p></div></{0}></body>"
    rows = [(i, f"http://h.org/{i}", page.format("main" if i % 2 else "article", i, "<p>Garden news</p>" if i == 3 else "")) for i in range(12)]
    rows += [(100 + i, f"http://h.org/copy{i}", "<body><article><p>One piece.</p><p>In many places.</p></article></body>") for i in range(30)]
    found = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    wanted = {i: f"Day {i}\n\nIt was not dry{i}." + "\n\nGarden news" * (i == 3) for i in range(12)}
    assert found == wanted | {100 + i: "One piece.\n\nIn many places." for i in range(30)}


def test_fingerprints_tell_edits_from_other_texts():
    rng = random.Random(8)
    texts = [" ".join(rng.choice(WORDS) for _ in range(300)) for _ in range(2)]
    texts = [texts[0], texts[0] + " and a new ending", " ".join(w + "x" for w in texts[1].split()), "", None, "word", "word"]
    made = fingerprints.signatures(pa.array(texts))
    prints = fingerprints.fingerprints(*made).to_pylist()
    assert prints[3] == prints[4] == "" and prints[5] == prints[6] != ""
    pairs = [fingerprints.signatures(pa.array([t] * len(texts))) for t in (texts[0], "")]
    near = fingerprints.likeness(pairs[0], made)
    sets = [set(made[0][a:b].tolist()) for a, b in zip(made[1][:-1], made[1][1:], strict=True)]
    assert near == pytest.approx([len(sets[0] & s) / len(sets[0] | s) for s in sets])
    assert near[0] == 1 and near[1] > 0.9 and near[2] == 0 and fingerprints.likeness(pairs[1], made)[3] == 1


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_a_plain_katz_model(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 6000)
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice(WORDS[: rng.randint(2, 18)]).title() for _ in range(rng.randint(0, 60))), i % 5 == 0, 1) for i in range(150)]
    rows += [(None, None, None, 2), (5, "unknown words", True, 3), (6, rows[6][1], True, 3), (7, "once only here", False, 4)]
    texts = [([*(w.lower() for w in split(t)), None], bool(h)) for _, t, h, _ in rows]
    grams = [Counter() for _ in range(order + 1)]  # by length, each with the words before it
    before = [Counter() for _ in range(order + 1)]

    def with_history(tokens, length):
        padded = ["<"] * (length - 1) + tokens
        return [tuple(padded[k : k + length]) for k in range(len(tokens))]

    for tokens, held_out in texts:
        for length in range(1, order + 1) if not held_out else ():
            grams[length].update(with_history(tokens, length))
            before[length].update(g[:-1] for g in with_history(tokens, length))
    total, kinds = grams[1].total(), len(grams[1])
    worth = [language_model.discounted_counts([Counter(g.values())[k] for k in range(1, 7)]) for g in grams]
    after = [defaultdict(list) for _ in grams]
    for length, found in enumerate(grams):
        for gram in found:
            after[length][gram[:-1]].append(gram)

    @functools.cache
    def weight(history):
        seen = after[len(history) + 1][history]
        return (1 - sum(chance(g) for g in seen)) / (1 - sum(chance(g[1:]) for g in seen))

    @functools.cache
    def chance(gram):
        n, length = grams[len(gram)][gram], len(gram)
        if length == 1:
            return (n + 0.1) / (total + 0.1 * (kinds + 1))
        if n:
            return (worth[length][n - 1] if n <= 5 else n - 0.1) / before[length][gram[:-1]]
        return chance(gram[1:]) * (weight(gram[:-1]) if before[length][gram[:-1]] else 1)

    wanted = [sum(math.log10(chance(g)) for g in with_history(tokens, order)) for tokens, _ in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean, block int")
    found = language_model.score_texts(docs, F.col("held"), order).collect()
    assert sorted(r.score for r in found) == pytest.approx(sorted(wanted))
    assert {r.train_tokens for r in found} == {total}
    vocabulary = [w for (w,) in grams[1]]
    for history in [("<",) * (order - 1), *list(after[order])[:5]]:  # what may follow a history sums to one, but for one unknown word
        assert sum(chance((*history, w)) for w in [*vocabulary, "unheard"]) == pytest.approx(1)
    assert language_model.score_texts(docs.limit(0), F.col("held"), order).count() == 0


def test_histories_that_share_a_key_have_finite_weights():
    model = language_model.Estimates([100, 10, *[6, 5, 4, 3, 2, 1] * 2])
    keys, sums = np.array([7, 8, 9], np.uint64), np.zeros((2 * language_model.CLASSES + 1, 3), np.uint64)
    sums[0] = 1  # each history has one word seen once after it,
    sums[language_model.CLASSES + 1] = 1  # which occurs twice after the shorter history
    rows = [{"level": 3, "part": 0, "block": 0, "needs": needs, "keys": language_model.press_keys(keys), "answers": language_model.press(values)}
            for needs, values in ((False, sums.ravel()), (True, np.array([0, 1, 50], np.uint64)))]  # the first two can't be so seldom
    weights = np.frombuffer(language_model.weigh_histories(pa.Table.from_pylist(rows), model)["answers"][0].as_py(), "<f4")
    left, taken = 1 - model.worth[3][0], model.worth[2][1]
    assert taken > 1
    assert weights == pytest.approx(np.log10([left, left, left / (1 - taken / 50)]))
