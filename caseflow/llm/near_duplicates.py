"""Documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Candidates come from an LSH forest: every tree gives each text a path of minimum hashes, and texts whose
paths share a prefix meet. The prefix is as long as the target recall allows. Sorted by path, each text is
tied to its neighbour and to the first of its prefix, never to all others. Ties between texts whose
sketches differ clearly are cut, what hangs together is a cluster, and within clusters all pairs are
compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.llm.spans import mix, slices, word_hashes
from caseflow.llm.tables import written
from caseflow.operators.matching import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 20
DEPTH = 6
TARGET_RECALL = 0.999
CLEARLY_DIFFERENT = 0.55
"""Share of equal minimum hashes; texts of similarity 0.8 fall below it once in a hundred thousand million."""

BLOCK_TEXTS = 512
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_length(similarity: float = SIMILARITY, trees: int = TREES, recall: float = TARGET_RECALL) -> int:
    """Shortens the prefix from the full path until a pair of this similarity meets in some tree often enough."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def shingles(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words of the texts, and each text's first run; shorter texts are one run."""
    count = np.diff(first)
    runs = np.where(count >= SHINGLE_WORDS, count - SHINGLE_WORDS + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    if not begin[-1]:
        return np.zeros(0, np.uint64), begin
    at = np.repeat(first[:-1] - begin[:-1], runs) + np.arange(begin[-1])
    end = np.repeat(first[1:], runs)
    made = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        word = np.where(at + k < end, words[np.minimum(at + k, len(words) - 1)], np.uint64(0))
        made = made * np.uint64(0x9E3779B97F4A7C15) + word
    return mix(made), begin


def text_codes(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each text's sequence of words, as signed numbers; equal for copies."""
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words + mix(place.astype(np.uint64))))])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, code (equal for equal words) and minima (the paths of all trees), null for texts without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 18):
            words, first = word_hashes(batch.column("text"))
            runs, begin = shingles(words, first)
            full = np.flatnonzero(np.diff(begin))
            minima = np.zeros((len(batch), len(_SEEDS)), np.uint32)
            for k, seed in enumerate(_SEEDS if len(full) else ()):
                minima[full, k] = np.minimum.reduceat(runs * seed, begin[full]) >> np.uint64(32)
            raw = [m.tobytes() if some else None for m, some in zip(minima, np.diff(begin) > 0, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(text_codes(words, first)), pa.array(raw, pa.binary())], names=["doc_id", "code", "minima"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, code long, minima binary")


def neighbours(texts: DataFrame) -> DataFrame:
    """Ties u, v between texts that share a prefix in some tree: the next one in path order and the first one."""
    length = prefix_length()

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            minima = np.frombuffer(b"".join(batch.column("minima").to_pylist()), np.uint32).reshape(-1, TREES, DEPTH)
            key = np.tile(np.arange(TREES, dtype=np.uint64), (len(minima), 1))
            for k in range(length):
                key = mix(key + minima[:, :, k])
            rest = minima[:, :, -1].astype(np.int64)
            code = np.repeat(batch.column("code").to_numpy(), TREES)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key.view(np.int64).ravel(), rest.ravel(), code)], names=["key", "rest", "code"])

    def ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((3, 0), np.int64)  # key, code and first code of the prefix that the batch before ended in
        for batch in batches:
            key, code = (np.concatenate([kept, batch.column(c).to_numpy()]) for c, kept in (("key", last[0]), ("code", last[1])))
            if not len(key):
                continue
            same = np.append(False, key[1:] == key[:-1])
            begin = np.flatnonzero(~same)
            head = np.repeat(code[begin], np.diff(np.append(begin, len(key))))
            if last.shape[1]:
                head[: begin[1] if len(begin) > 1 else len(key)] = last[2]
            at = np.flatnonzero(same)
            u, v = np.concatenate([code[at], code[at]]), np.concatenate([code[at - 1], head[at]])
            last = np.array([key[-1:], code[-1:], head[-1:]])
            low, high = np.minimum(u, v), np.maximum(u, v)
            pairs = np.unique(np.stack([low, high])[:, low != high], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["u", "v"])

    rows = texts.select("code", "minima").mapInArrow(paths, "key long, rest long, code long")
    return rows.repartition("key").sortWithinPartitions("key", "rest", "code").mapInArrow(ties, "u long, v long").distinct()


def alike(ties: DataFrame, texts: DataFrame) -> DataFrame:
    """The ties whose texts do not differ clearly by their sketches."""
    own = texts.select("code", "minima")
    both = ties.join(own.toDF("u", "a"), "u").join(own.toDF("v", "b"), "v")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, len(_SEEDS)) for c in "ab")
            yield batch.select(["u", "v"]).filter(pa.array((a == b).mean(axis=1) >= CLEARLY_DIFFERENT))

    return both.select("u", "v", "a", "b").mapInArrow(run, "u long, v long")


def common_shingles(runs: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """How many distinct shingles each two of n texts share; the diagonal has each text's own number."""
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.append(True, (runs[1:] != runs[:-1]) | (text[1:] != text[:-1]))
    runs, text = runs[new], text[new]
    _, column, count = np.unique(runs, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    column, rows = np.unique(column[shared], return_inverse=True)[1], text[shared]
    total = np.zeros((n, n), np.float32)
    for at in range(0, int(column.max()) + 1 if len(column) else 0, 4096):
        part = (column >= at) & (column < at + 4096)
        table = np.zeros((n, 4096), np.float32)
        table[rows[part], column[part] - at] = 1
        total += table @ table.T
    np.fill_diagonal(total, np.bincount(text, minlength=n))
    return total


def compare(block: pa.Table) -> pa.Table:
    """Exact links of one block of a cluster, or between two: code, links (copies counted) and a linked root."""
    batch = block.combine_chunks().to_batches()[0]
    words, first = word_hashes(batch.column("text"))
    code = batch.column("code").to_numpy()
    _, own = np.unique(np.where(text_codes(words, first) == code, code, -1), return_index=True)
    own = own[text_codes(words, first)[own] == code[own]]  # rows of the same doc_id may hold another text
    code, part, copies = code[own], batch.column("part").to_numpy()[own], batch.column("copies").to_numpy()[own]
    runs, begin = shingles(words, first)
    place = np.full(len(batch), -1)
    place[own] = np.arange(len(own))
    text = np.repeat(place, np.diff(begin))
    total = common_shingles(runs[text >= 0], text[text >= 0], len(own))
    size = np.diag(total)
    linked = total >= SIMILARITY * (size[:, None] + size - total) - 1e-3
    np.fill_diagonal(linked, False)
    a, b = batch.column("a")[0].as_py(), batch.column("b")[0].as_py()
    if a != b:
        linked &= part[:, None] != part
    root, before = code.copy(), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
    return pa.table({"code": code, "links": (linked * copies).sum(axis=1).astype(np.int64), "root": root})


def link_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sketches of all documents, and a row per distinct text with words: code, class (a code), first_id and n_links."""
    sketches = written(sketch(docs), "sketches")
    texts = written(sketches.where("minima is not null").groupBy("code").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("minima").alias("minima")), "texts")
    spark = docs.sparkSession
    ties = written(alike(neighbours(texts), texts), "ties")
    nodes = ties.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    clusters = written(connected_components(spark, nodes, ties), "clusters")
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    placed = clusters.join(blocks, "component").withColumn("part", F.pmod(F.hash("node"), "blocks"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keyed = paired.select("component", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "part", F.col("node").alias("code"))
    wanted = keyed.join(texts.select("code", "copies", F.col("doc_id").alias("first_id")), "code")
    whole = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id")))
    found = written(whole.select("component", "a", "b", "part", "code", "copies", "text").groupBy("component", "a", "b").applyInArrow(compare, "code long, links long, root long"), "links")
    links = found.groupBy("code").agg(F.sum("links").alias("links"))
    edges = found.where("root <> code").select(F.col("root").alias("u"), F.col("code").alias("v"))
    classes = connected_components(spark, links.select(F.col("code").alias("node")), edges)
    linked = texts.select("code", "copies", F.col("doc_id").alias("first_id")).join(links, "code", "left").join(classes.withColumnRenamed("node", "code"), "code", "left")
    return sketches, written(linked.select(
        "code", F.coalesce("component", "code").alias("class"), "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id (the smallest doc_id of its class) and n_links.

    Documents are linked if their shingle sets have a similarity of 0.8 or more, and what links join is a class.
    n_links counts all linked documents, copies each. Needs doc_id and text; other columns are ignored. Texts of
    one to four words are one shingle. Null texts and texts without words have no links and are classes of their
    own. Repeated rows are copies of each other.
    """
    sketches, texts = link_texts(docs)
    joined = sketches.select("doc_id", "code", F.col("minima").isNotNull().alias("worded")).join(texts, "code", "left")
    ids = written(joined.where("worded").groupBy("class").agg(F.min("doc_id").alias("class_id")), "class-ids")
    return joined.join(ids, "class", "left").select(
        "doc_id", F.when(F.col("worded"), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.when(F.col("worded"), F.col("n_links")).otherwise(F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each class the one with the smallest doc_id stays, and so do all texts without words.

    The chosen row is found by doc_id and text together, so that the copies of one text are spread over all tasks.
    """
    _, texts = link_texts(docs)
    added = max(docs.columns, key=len) + "_code"  # a name that no column has
    row = lambda doc_id, code: F.struct(F.col(doc_id).cast("long").alias("id"), F.col(code).alias("code"))
    chosen = texts.groupBy("class").agg(F.min(row("first_id", "code")).alias(added)).select(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, first = word_hashes(batch.column("text"))
            code = pa.array(text_codes(words, first), mask=np.diff(first) == 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, code], names=[*batch.schema.names, added])

    coded = docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(added, T.LongType())]))
    worded = coded.where(F.col(added).isNotNull()).withColumn(added, row("doc_id", added))
    one = worded.join(chosen, added, "left_semi").dropDuplicates([added])
    return one.select(docs.columns).unionByName(coded.where(F.col(added).isNull()).select(docs.columns))
