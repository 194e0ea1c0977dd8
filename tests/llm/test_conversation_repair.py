"""Conversation repair against a brute-force version. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from caseflow.llm import conversation_repair as R

SCHEMA = "conv_id long, turn long, role string, text string, place int, row string"  # the last two clash with working columns


def brute_force(rows):
    """The cheapest (cost, letters, roles) over every sequence of edits of rows such as `u-` with up to two inserts in a place."""
    cells = [rows[k : k + 2] for k in range(0, len(rows), 2)]
    inserts = [(0, "", "")] + [(3 * len(r), "I" * len(r), r) for r in ("u", "a", "ua", "au")]
    options = [inserts]
    for initial, fault in cells:
        edits = [(4, "D", "")]
        if fault != "x":
            more = 3 if fault == "t" else 0
            edits += [(more, "K", initial), (more + 3, "R", "u"), (more + 3, "R", "a")]
        options += [edits, inserts]
    valid = re.compile(r"(s?(ua)+)?")
    return min((sum(o[0] for o in way), "".join(o[1] for o in way)) for way in itertools.product(*options) if valid.fullmatch("".join(o[2] for o in way)))


def test_cheapest_repair_equals_brute_force():
    rng = random.Random(3)
    cases = {"", *("".join(rng.choice("sua ") + rng.choice("--tx") for _ in range(rng.randint(1, 4))) for _ in range(60))}
    for rows in cases:
        assert R.cheapest_repair(rows) == brute_force(rows), rows


def test_blocks_give_the_same_repair_as_one_search(monkeypatch):
    rng = random.Random(4)
    cases = ["".join(rng.choice("suaua") + rng.choice("---tx") for _ in range(rng.randint(20, 60))) for _ in range(30)]
    whole = [R.cheapest_repair(rows) for rows in cases]
    monkeypatch.setattr(R, "BLOCK", 7)
    assert [R.cheapest_repair(rows) for rows in cases] == whole


def by_hand(rows):
    """Summary and digest of a conversation from its rows in order, written without the operator's own steps."""
    seen, codes, faults = set(), "", []
    for _, role, text in rows:
        role, text = role or " ", " " if text is None else text
        bare = text.strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        codes += role[0] + {"": "-", "truncated": "t"}.get(fault, "x")
    cost, audit = brute_force(codes)
    repaired, at = [], 0
    for edit in audit:
        _, role, text = rows[at] if edit != "I" else (0, "", "")
        if edit != "D":
            before = repaired[-1][0] if repaired else "s"
            repaired.append((role if edit == "K" else "assistant" if before[0] == "u" else "user", text or ("" if edit == "I" else " ")))
        at += edit != "I"
    turns = {t for t, *_ in rows} - {None}
    roles = [(r or " ")[0] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles)), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest())


def test_conversations_equal_brute_force(spark):
    rng = random.Random(6)
    conversations = {None: [(None, None, None), (3, "user", "Odd?")], 1: [(0, "user", "Hi."), (0, "user", "Hi."), (4, "assistant", "Yes.")], 2: [(None, "system", "\v ")],
                     3: [(0, "user", "word " * 100_000), (1, "assistant", "Fine.")]}
    for conv_id in range(10, 40):
        conversations[conv_id] = [(t, rng.choice(["user", "assistant", "system"]), rng.choice(["Hi.", "Cut", "", "Why?\n", "é!"])) for t in sorted(rng.sample(range(9), rng.randint(1, 4)))]
    rows = [(c, *row, 1, "x") for c, own in conversations.items() for row in own]
    rng.shuffle(rows)
    got = R.repair_digests(R.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4)))
    assert got.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {c: by_hand(own) for c, own in conversations.items()}


def test_empty_table(spark):
    repair = R.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert R.repair_digests(repair).collect() == [] and repair.turns.collect() == []
