"""Packing of documents into fixed-length training sequences with as little padding as possible.

Only the number of pieces of each length matters for a good packing, and there are at most
`capacity` lengths. Spark tokenises, cuts and counts the pieces; the driver plans on the counts
alone; Spark then gives every piece its place. The plan first fixes sets of lengths that
dominate every alternative (Martello and Toth's reduction) and packs the rest best-fit.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.bpe import Bpe
from caseflow.llm.spans import slices
from caseflow.llm.tables import written

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


def cut_documents(docs: DataFrame, bpe: Bpe, capacity: int, end_id: int) -> DataFrame:
    """Token pieces of at most `capacity` ids; `place` counts a task's pieces of one length from 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in slices(batches, "text"):
            ids, offsets = bpe.encode(batch.column("text"))
            rows = []
            for i, doc in enumerate(batch.column("doc_id").to_pylist()):
                own = np.append(ids[offsets[i] : offsets[i + 1]], np.uint32(end_id)).astype("<u4")
                for start in range(0, len(own), capacity):
                    piece = own[start : start + capacity]
                    rows.append((doc, start // capacity, start, len(piece), zlib.crc32(piece), task, seen[len(piece)]))
                    seen[len(piece)] += 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def dominant_set(left: np.ndarray, longest: int) -> list[int] | None:
    """Lengths that may share a sequence with a piece of length `longest` without loss, or None if none are proven.

    A set dominates another if the other's pieces can be grouped so that each group fits in the room of
    one piece of the first. `left` counts the pieces of each length, without the given one.
    """
    room = len(left) - 1 - longest
    fitting = np.flatnonzero(left[: room + 1])
    if not len(fitting):
        return []
    best = int(fitting[-1])
    smallest = np.repeat(fitting[:3], np.minimum(left[fitting[:3]], 3))[:3]
    if best == room or smallest[:2].sum() > room or len(smallest) < 2:
        return [best]
    if len(smallest) == 3 and smallest.sum() <= room:
        return None  # three more pieces could fit: not examined
    partner = np.searchsorted(fitting, room - fitting, "right") - 1  # largest length that fits beside each
    pairs = [(int(a), int(fitting[k])) for a, k in zip(fitting, partner, strict=True) if k >= 0 and (fitting[k] != a or left[a] > 1)]
    if max((a + b for a, b in pairs), default=0) <= best:
        return [best]
    beside = fitting[(fitting <= room - best) & ((fitting != best) | (left[fitting] > 1))]
    if len(beside) and max((min(a, b) for a, b in pairs), default=0) <= beside[-1]:
        return [best, int(beside[-1])]
    return None


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """Contents of all sequences as (how many alike, [(length, copies in each)]); counts[n]: pieces of length n.

    The number of entries depends on the number of lengths, not on the number of pieces.
    """
    left, made = counts.astype(np.int64), []
    capacity, changed = len(left) - 1, True
    while changed:
        changed = False
        for size in range(capacity, 0, -1):
            while left[size]:
                left[size] -= 1
                others = dominant_set(left, size)
                left[size] += 1
                if others is None:
                    break
                needs = Counter([size, *others])
                times = int(min(left[n] // k for n, k in needs.items()))  # the proof holds while such pieces remain
                for n, k in needs.items():
                    left[n] -= times * k
                made.append((times, sorted(needs.items())))
                changed = True
    open_at: list[list[tuple[int, list[tuple[int, int]]]]] = [[] for _ in range(capacity + 1)]
    for size in range(capacity, 0, -1):
        count = int(left[size])
        while count:
            room = next((r for r in range(size, capacity + 1) if open_at[r]), capacity)
            alike, content = open_at[room].pop() if open_at[room] else (count, [])
            each = min(room // size, count)
            filled = min(alike, count // each)
            if content and filled < alike:
                open_at[room].append((alike - filled, content))
            open_at[room - each * size].append((filled, [*content, (size, each)]))
            count -= filled * each
    return made + [x for group in open_at for x in group]


def place_pieces(plan: list[tuple[int, list[tuple[int, int]]]], capacity: int) -> dict[str, np.ndarray]:
    """The plan as runs of pieces of one length, by key length << 48 | first rank, for binary search."""
    runs, sequence, taken = [], 0, np.zeros(capacity + 1, np.int64)
    for times, content in plan:
        offset = 0
        for size, copies in content:
            runs.append(((size << 48) | int(taken[size]), copies, sequence, offset))
            taken[size] += times * copies
            offset += size * copies
        sequence += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    return dict(zip(("key", "copies", "sequence", "offset"), table.T.copy(), strict=True))


def pack_documents(docs: DataFrame, bpe: Bpe, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Places every document's tokens, end id included, in sequences of at most `capacity` ids.

    Needs `doc_id` and `text`; other columns are ignored. A null or empty text still has its end id. Only
    documents longer than `capacity` are cut. Repeated rows are packed each on their own. Returns doc_id,
    piece, start (ids of the document before the piece), length, ids_crc32, sequence_id and offset.
    """
    pieces = written(cut_documents(docs, bpe, capacity, end_id), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `capacity` rows
        counts[row.length] = row.n
    runs = place_pieces(plan_sequences(counts), capacity)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("place"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            at = np.searchsorted(runs["key"], (size << 48) | rank, "right") - 1
            turn = rank - (runs["key"][at] & ((1 << 48) - 1))
            sequence = runs["sequence"][at] + turn // runs["copies"][at]
            offset = runs["offset"][at] + turn % runs["copies"][at] * size
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(sequence), pa.array(offset)], names=[*columns, "sequence_id", "offset"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.select(*columns, "rank").mapInArrow(run, schema)
