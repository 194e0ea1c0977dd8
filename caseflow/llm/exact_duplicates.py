r"""Exact duplicates among texts, through an index of the digests of live texts.

Texts are equal when they are identical after deleting every character of `[\x20\x09-\x0D]`. The index is dealt
into parts by digest. A part keeps its entries in buckets beside a cuckoo filter: a digest that the filter does
not know is new and is stored without any search, and one that it may know is compared with the entries of its
bucket. Texts can be withdrawn again, and the filter grows from the stored digests when it overflows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.tables import written

PART_ROWS = 32_768
"""Rows that the caller's documents give each part of a new index, on average."""

SALTS = 64
"""Copies of one text reach its part as at most so many rows, however many documents hold it."""

INDEX = "part int, digest binary, size long, n_chars long, doc_id long, row long"
_INDEX = pa.schema([("part", pa.int32()), ("digest", pa.binary()), *((n, pa.int64()) for n in ("size", "n_chars", "doc_id", "row"))])


class CuckooFilter:
    """Which digests may be present: 16-bit marks, each in one of the two buckets that its digest names."""

    SLOTS, MOVES, FEWEST = 4, 200, 64

    def __init__(self, buckets: int = FEWEST):
        self.mask = buckets - 1
        self.buckets: list[list[int]] = [[] for _ in range(buckets)]

    def places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "big")
        first = int.from_bytes(digest[2:10], "big") & self.mask
        return mark, first, self.other(mark, first)

    def other(self, mark: int, place: int) -> int:
        return place ^ ((mark + 1) * 0x9E3779B1 >> 7 & self.mask)

    def __contains__(self, digest: bytes) -> bool:
        mark, first, second = self.places(digest)
        return mark in self.buckets[first] or mark in self.buckets[second]

    def insert(self, digest: bytes) -> bool:
        """Adds a digest. False if its buckets overflowed; the filter must then be built anew, larger."""
        mark, place, second = self.places(digest)
        if len(self.buckets[place]) >= self.SLOTS:
            place = second
        for move in range(self.MOVES):
            bucket = self.buckets[place]
            if len(bucket) < self.SLOTS:
                bucket.append(mark)
                return True
            mark, bucket[move % self.SLOTS] = bucket[move % self.SLOTS], mark
            place = self.other(mark, place)
        return False

    def delete(self, digest: bytes) -> None:
        """Removes a digest that is present."""
        mark, first, second = self.places(digest)
        self.buckets[first if mark in self.buckets[first] else second].remove(mark)


class LiveDigests:
    """One part of the index: entries in buckets by digest, behind a cuckoo filter."""

    def __init__(self):
        self.filter = CuckooFilter()
        self.content: list[list[list]] = [[] for _ in self.filter.buckets]

    def __iter__(self) -> Iterator[list]:
        return (entry for bucket in self.content for entry in bucket)

    def find(self, digest: bytes) -> list | None:
        """The entry of a digest: looked for only where the filter may know it, and then compared in full."""
        if digest not in self.filter:
            return None
        return next((e for e in self.content[self.filter.places(digest)[1]] if e[0] == digest), None)

    def add(self, digest: bytes, size: int, best: tuple) -> None:
        """Counts `size` more copies of a text; `best` orders its documents, and the least one stays."""
        entry = self.find(digest)
        if entry:
            entry[1] += size
            entry[2] = min(entry[2], best)
            return
        self.content[self.filter.places(digest)[1]].append([digest, size, best])
        if not self.filter.insert(digest):
            self.grow()

    def withdraw(self, digest: bytes) -> None:
        """Removes a text with all its copies; does nothing if it is not live."""
        entry = self.find(digest)
        if entry:
            self.content[self.filter.places(digest)[1]].remove(entry)
            self.filter.delete(digest)

    def grow(self) -> None:
        """Builds the filter anew from the stored digests, with twice the buckets until all of them fit."""
        stored, buckets = list(self), len(self.content)
        while True:
            buckets *= 2
            self.filter = CuckooFilter(buckets)
            if all(self.filter.insert(e[0]) for e in stored):
                break
        self.content = [[] for _ in range(buckets)]
        for entry in stored:
            self.content[self.filter.places(entry[0])[1]].append(entry)


def digests(docs: DataFrame) -> DataFrame:
    """row (any number, one for each row), doc_id, n_chars (code points as written) and digest of every text."""
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.translate(text, " \t\n\v\f\r", ""), 256))
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.length(text).cast("long").alias("n_chars"), digest.alias("digest"))


def update_index(index: DataFrame, added: DataFrame, withdrawn: DataFrame, parts: int) -> DataFrame:
    """The index after texts are withdrawn and others added, in that order.

    `index` has the columns of INDEX (no rows for a new one), `added` those of `digests`, `withdrawn` a digest.
    A withdrawn text leaves with all its copies. `parts` must stay the same for the life of an index. Copies are
    counted in the tasks that read them, so a part receives few rows even of a text that most documents hold.
    """
    part = F.pmod(F.xxhash64("digest"), F.lit(parts)).cast("int").alias("part")
    order = F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("best")
    counted = added.groupBy("digest", (F.col("row") % SALTS).alias("salt")).agg(F.count(F.lit(1)).alias("size"), order)
    new = counted.select(part, "digest", "size", (-F.col("best.shorter")).alias("n_chars"), "best.doc_id", "best.row")
    gone = withdrawn.select(part, "digest", *(F.lit(None).cast("long").alias(n) for n in ("size", "n_chars", "doc_id", "row")))

    def settle(held: pa.Table, changes: pa.Table) -> pa.Table:
        live, number = LiveDigests(), (held if len(held) else changes).column("part")[0].as_py()
        rows = [*zip(*(held.column(n).to_pylist() for n in _INDEX.names[1:]), strict=True),
                *sorted(zip(*(changes.column(n).to_pylist() for n in _INDEX.names[1:]), strict=True), key=lambda r: r[1] is not None)]
        for digest, size, n_chars, doc_id, row in rows:
            if size is None:
                live.withdraw(digest)
            else:
                live.add(digest, size, (-n_chars, doc_id is None, doc_id or 0, row))
        made = [(number, d, size, -best[0], None if best[1] else best[2], best[3]) for d, size, best in live]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*made) if made else [[]] * 6, _INDEX.types, strict=True)], schema=_INDEX)

    return index.groupBy("part").cogroup(new.unionByName(gone).groupBy("part")).applyInArrow(settle, INDEX)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with the document that stays of all those with an equal text.

    Columns: doc_id, keep_id, group_size, kept, text_sha256 (hex digest of the text without white space). The longest
    text as written stays, then the smallest doc_id; of rows that agree in both, one. A null text is an empty one, a
    null doc_id comes after all others, and columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    found = written(digests(docs), "text-digests")
    parts = -(-found.count() // PART_ROWS) or 1
    index = update_index(spark.createDataFrame([], INDEX), found, found.select("digest").limit(0), parts)
    groups = index.select("digest", "size", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"))
    return found.join(groups, "digest").select(
        "doc_id", "keep_id", F.col("size").alias("group_size"), (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
