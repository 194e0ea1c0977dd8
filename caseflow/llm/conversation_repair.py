r"""Cheapest repair of conversations whose turns are missing, doubled, cut off or out of order.

A repaired conversation is empty, or has an optional system turn followed by pairs of a user and an assistant
turn. Repairs are weighted deductions: an item says that the rows up to some place can be turned into a beginning
that ends in some state, and weighs the cheapest edits that do so, as (cost, letters of the edits). Each edit
deduces further items. Every weight is at least as great as those it is made of, so the lightest item on the
agenda is final when it is taken off, and the search ends with the first item that covers all rows. Long
conversations are solved in blocks: items for neighbouring blocks together deduce the item for both.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.tables import written

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
"""Costs of giving a turn another role, deleting one, inserting an empty one, and keeping one that is cut off."""

BLOCK = 128
"""Rows that are solved together; what a longer conversation costs grows in proportion to its length."""

START, SYSTEM, USER, ASSISTANT = range(4)
FINAL = (START, ASSISTANT)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
"""The grammar: which role may follow in which state, by initial, and the state after it."""

FOLLOWS = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}
BLANK, DUPLICATE, CUT = "blank", "duplicate", "truncated"

Weight = tuple[int, str]


@lru_cache(1 << 16)
def lightest(rows: str, start: int, whole: bool) -> dict[int, Weight]:
    """The lightest edits that lead from a state through all rows, by the state they end in.

    `rows` has two characters a row: the initial of its role, then `-` for a sound row, `t` for one that is cut off
    and `x` for one that must go. With `whole` only the lightest accepted end is found, and the search stops there.
    """
    n, done, ends = len(rows) // 2, set(), {}
    agenda = [(0, "", 0, start)]
    while agenda:
        cost, audit, at, state = heapq.heappop(agenda)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == n:
            ends[state] = (cost, audit)
            if whole and state in FINAL:
                return {state: ends[state]}
        follower = FOLLOWS[state]
        heapq.heappush(agenda, (cost + INSERT, audit + "I", at, NEXT[state, follower]))
        if at < n:
            initial, fault = rows[2 * at : 2 * at + 2]
            heapq.heappush(agenda, (cost + DELETE, audit + "D", at + 1, state))
            if fault != "x":
                kept = cost + (TRUNCATED if fault == "t" else 0)
                if (state, initial) in NEXT:
                    heapq.heappush(agenda, (kept, audit + "K", at + 1, NEXT[state, initial]))
                heapq.heappush(agenda, (kept + REROLE, audit + "R", at + 1, NEXT[state, follower]))
    return ends


def joined(left: dict[int, dict[int, Weight]], right: dict[int, dict[int, Weight]]) -> dict[int, dict[int, Weight]]:
    """Deduces the items of two neighbouring blocks together from those of each."""
    both: dict[int, dict[int, Weight]] = {}
    for start, middles in left.items():
        found = both.setdefault(start, {})
        for middle, (cost, audit) in middles.items():
            for end, (more, rest) in right[middle].items():
                if end not in found or cost + more <= found[end][0]:
                    found[end] = min(found.get(end, (cost + more + 1, "")), (cost + more, audit + rest))
    return both


def cheapest_repair(rows: str) -> Weight:
    """Cost and letters (Keep, Rerole, Delete, Insert) of the cheapest edits; of equally cheap ones the first in ASCII order."""
    if len(rows) <= 2 * BLOCK:
        return min(lightest(rows, START, True).values())
    blocks = [{s: lightest(rows[k : k + 2 * BLOCK], s, False) for s in range(4)} for k in range(0, len(rows), 2 * BLOCK)]
    while len(blocks) > 1:
        blocks = [reduce(joined, blocks[k : k + 2]) for k in range(0, len(blocks), 2)]
    return min(w for end, w in blocks[0][START].items() if end in FINAL)


def _steps(rows: str, audit: str) -> Iterator[tuple[int | None, str | None]]:
    """For each repaired turn, the row it comes from (none for an inserted one) and its new role, where it has one."""
    at, state = 0, START
    for edit in audit:
        if edit != "D":
            initial = rows[2 * at] if edit == "K" else FOLLOWS[state]
            yield (None if edit == "I" else at), (None if edit == "K" else ROLES[initial])
            state = NEXT[state, initial]
        at += edit != "I"


@dataclass
class Repair:
    """`summary` has a row per conversation, `turns` the repaired turns: conv_id, place (from 0), role, text."""

    summary: DataFrame
    turns: DataFrame


PLANS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, steps array<struct<row: long, role: string>>"
_PLANS = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", BLANK, DUPLICATE, CUT, "illegal", "cost")), ("audit", pa.string()),
                    ("steps", pa.list_(pa.struct([("row", pa.int64()), ("role", pa.string())])))])


def _plan(conv_id: int | None, rows: list[tuple]) -> dict:
    """Counts and repair of one conversation, from (turn, initial, fault, row) of its rows in order."""
    code = "".join(f"{initial}{'-' if not fault else 't' if fault == CUT else 'x'}" for _, initial, fault, _ in rows)
    cost, audit = cheapest_repair(code)
    turns = {r[0] for r in rows} - {None}
    pairs = [a[1] + b[1] in ("su", "ua", "au") for a, b in zip(rows, rows[1:])]
    faults = [r[2] for r in rows]
    return {
        "conv_id": conv_id, "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{f: faults.count(f) for f in (BLANK, DUPLICATE, CUT)}, "illegal": pairs.count(False), "cost": cost, "audit": audit,
        "steps": [{"row": None if at is None else rows[at][3], "role": role} for at, role in _steps(code, audit)]}


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[tuple]]]:
    current, rows = None, []
    for batch in batches:
        for conv_id, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if rows and conv_id != current:
                yield current, rows
                rows = []
            current = conv_id
            rows.append(tuple(row))
    if rows:
        yield current, rows


def _fault(first: Column) -> Column:
    sound = r"[^\x20\x09-\x0D]"
    return (F.when(~F.col("text").rlike(sound), BLANK).when(~first, DUPLICATE)
            .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT))


def repair_conversations(conversations: DataFrame) -> Repair:
    """Finds each conversation's faults and its cheapest repair.

    Rows follow each other by turn, nulls first, then by role and text. A row counts under its first fault: blank
    (no text but white space), duplicate (its role and text came before) or truncated (does not end in `.`, `!` or
    `?`). Blank rows and duplicates are deleted. `summary` has conv_id, gaps (turn numbers missing between the first
    and last), the number of rows with each fault, illegal (neighbours whose roles may not follow each other), cost
    and audit, the letters of the edits.

    Needs conv_id, turn, role and text; other columns are ignored. A null role or text counts as one space, null
    conv_ids are one conversation, and an empty table gives empty results. One task holds the few bytes a row that
    a conversation's audit depends on, but never its texts.
    """
    cleaned = conversations.select(
        F.monotonically_increasing_id().alias("row"), F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = written(cleaned.withColumn("digest", F.unhex(F.sha2("text", 256))), "conversation-rows")
    order = F.struct(F.col("turn").isNotNull().alias("dated"), "turn", "row")
    firsts = rows.groupBy("conv_id", "role", "digest").agg(F.min(order).alias("first")).select(F.col("first.row").alias("row"), F.lit(True).alias("first"))
    marked = rows.join(firsts, "row", "left").select(
        "conv_id", "turn", "role", "digest", "row", F.substring("role", 1, 1).alias("initial"), _fault(F.coalesce("first", F.lit(False))).alias("fault"),
        F.coalesce("first", F.lit(False)).alias("first"))
    placed = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", F.desc("first"), "row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for conv_id, own in _by_conversation(batches):
            waiting.append(_plan(conv_id, [(t, i or " ", f, r) for t, i, f, r in own]))
            size += len(own)
            if size > 10_000:
                yield pa.RecordBatch.from_pylist(waiting, _PLANS)
                waiting, size = [], 0
        yield pa.RecordBatch.from_pylist(waiting, _PLANS)

    plans = written(placed.select("conv_id", "turn", "initial", "fault", "row").mapInArrow(run, PLANS), "conversation-plans")
    steps = plans.select("conv_id", F.posexplode("steps").alias("place", "step")).select("conv_id", "place", "step.row", F.col("step.role").alias("new_role"))
    turns = steps.join(rows.select("row", "role", "text"), "row", "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(plans.drop("steps"), turns)


def repair_digests(repair: Repair) -> DataFrame:
    """The summary with repaired_sha256, the hex digest of `role:text` of all repaired turns, joined by line breaks.

    A task reads its conversations as a sorted stream, so the longest one needs no more memory than a batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], names=["id", "repaired_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], names=["id", "repaired_sha256"])

    ordered = repair.turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    hashed = ordered.select("conv_id", "place", "role", "text").mapInArrow(run, "id long, repaired_sha256 string")
    both = repair.summary.join(hashed, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    return both.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())))
