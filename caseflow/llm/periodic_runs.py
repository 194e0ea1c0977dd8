r"""Stretches of a text that repeat one passage of words over and over, such as a looping generator writes.

A run is a stretch of consecutive words with smallest period q (words q apart are identical) that is at least
max(6, 4 q) words long and that no neighbouring word extends. Periods are searched by octave, from p to 2 p - 1.
For an octave, each text is cut into overlapping tiles that are solved on their own: from boundaries p words
apart, the tile's Z-values say how far the text agrees with itself q words later, both ways. Spark then gathers
the pieces of a text and period and stitches those that overlap into runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.spans import mix, ranges, slices, word_hashes
from caseflow.llm.tables import written

LEAST, REPEATS = 6, 4
"""A run has at least so many words, and its period at least so many times."""

TILE = 4096
"""Words in a tile, as long as 32 of its octave's periods are fewer."""

RUNS = "array<struct<start: long, period: long, length: long>>"


def pieces(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pieces of runs in texts given as word hashes: text, period, and the start and end of the words that recur a period later.

    A piece that ends inside its tile is complete and long enough for a run; others are to be stitched.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")  # the texts that an octave concerns then come first
    begins, lengths = first[:-1][order], lengths[order]
    words = words[ranges(begins, lengths)]
    begins = np.cumsum(lengths) - lengths
    text = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(words)) - begins[text]
    blocks, found, octave = [words], [np.zeros((4, 0), np.int64)], 0
    while len(lengths) and lengths[0] >= max(LEAST, REPEATS << octave):
        p = 1 << octave
        concerned = np.searchsorted(-lengths, -max(LEAST, REPEATS * p), "right")
        n = begins[concerned - 1] + lengths[concerned - 1]
        if octave:
            before = blocks[-1][:n]
            blocks.append(np.zeros(n, np.uint64))  # hashes of the p words from each place on
            blocks[-1][: n - p // 2] = mix(before[: n - p // 2] * np.uint64(0x9E3779B97F4A7C15) + before[p // 2 :])
        block, at = blocks[-1][:n], place[:n]
        period = (at & (p - 1)) + p  # back to the boundary that lies one octave before
        hits = np.flatnonzero((block == block[np.arange(n) - period]) & (at >= p))
        hits = hits[place[hits] + p <= lengths[text[hits]]]
        q, t = period[hits], text[hits]
        boundary = place[hits] - q
        by_period = np.lexsort((boundary, q, t))
        q, t, boundary = q[by_period], t[by_period], boundary[by_period]
        width = max(TILE, 32 * p)
        tile = boundary // width
        new = np.ones(len(q), bool)
        new[1:] = (np.diff(t) != 0) | (np.diff(q) != 0) | (np.diff(tile) != 0) | (np.diff(boundary) != p)
        head = np.flatnonzero(new)
        last = np.append(head[1:], len(q))[: len(head)] - 1
        q, t, tile, start, end = q[head], t[head], tile[head], boundary[head], boundary[last] + p
        left, right = np.maximum(tile * width - p, 0), np.minimum((tile + 1) * width + p, lengths[t] - q)
        for k in range(octave, -1, -1):
            step, hashes = 1 << k, blocks[k]
            for forward in (True, False):
                fits = np.flatnonzero(end + step <= right if forward else start - step >= left)
                x = begins[t[fits]] + (end[fits] if forward else start[fits] - step)
                same = fits[hashes[x] == hashes[x + q[fits]]]
                if forward:
                    end[same] += step
                else:
                    start[same] -= step
        cut = ((start == left) & (left > 0)) | ((end == right) & (right < lengths[t] - q))
        kept = cut | (end - start + q >= np.maximum(LEAST, REPEATS * q))
        found.append(np.stack([order[t], q, start, end])[:, kept])
        octave += 1
    return tuple(np.concatenate(found, axis=1))


def _text_key() -> Column:
    return F.unhex(F.sha2("text", 256))


def find_runs(docs: DataFrame) -> DataFrame:
    """The runs of every different text that has any: text_key (sha256 of the text) and runs, by start, then period."""
    schema = "text_key binary, period long, start long, end long"

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, *rest = pieces(*word_hashes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("text_key").take(pa.array(text)), *map(pa.array, rest)], names=["text_key", "period", "start", "end"])

    found = docs.where(F.col("text").isNotNull()).select(_text_key().alias("text_key"), "text").mapInArrow(solve, schema).distinct()
    by_start = Window.partitionBy("text_key", "period").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    parted = found.withColumn("parted", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    stitched = parted.withColumn("stretch", F.sum("parted").over(by_start.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "text_key", "period", "stretch").agg(F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length"))
    runs = stitched.where(F.col("length") >= F.greatest(F.lit(LEAST), REPEATS * F.col("period")))
    smallest = runs.groupBy("text_key", "start", "length").agg(F.min("period").alias("period"))  # multiples of a period recur too
    return smallest.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).cast(RUNS).alias("runs"))


def collapse_runs(docs: DataFrame) -> DataFrame:
    r"""Finds the runs of every text and keeps only the first period of each.

    Columns: doc_id, runs (start as a word number, period and length in words; by start, then period) and text, the
    words that no run repeats, joined by one space. Words are `[^\x20\x09-\x0D]+`. A null text is an empty one, an
    empty table gives an empty result, and columns other than doc_id and text are ignored. A row with a repeated
    doc_id is a document of its own.
    """
    runs = written(find_runs(docs.select("text")), "periodic-runs")
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", _text_key())
    both = keyed.join(runs, "text_key", "left").select("doc_id", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"), "text")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = []
            for text, own in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("runs").to_pylist(), strict=True):
                words = text.split()  # of bytes: at the white space that parts words here, and no other
                if own:
                    repeated = np.zeros(len(words), bool)
                    for run in own:
                        repeated[run["start"] + run["period"] : run["start"] + run["length"]] = True
                    words = [w for w, drop in zip(words, repeated.tolist(), strict=True) if not drop]
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["doc_id", "runs", "text"])

    return both.mapInArrow(collapse, both.schema)
