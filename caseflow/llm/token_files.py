"""Token ids of a corpus as compressed planes, readable document by document.

The ids of whole documents are gathered in chunks. A chunk's ids are cut into blocks of fixed size,
each block is transposed so that bytes (or bits) of equal weight lie together, and every such plane is
compressed with zstandard. Spark writes chunks as rows of an uncompressed Parquet table, so they live in
any store that Spark reaches and a lost task leaves nothing behind; an index says where each chunk starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.llm.bpe import Bpe
from caseflow.llm.spans import slices

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
"""A chunk ends with the document that brings it to this many ids."""

CHUNKS = "shard int, chunk int, first long, n_ids long, width int, doc_ids array<long>, lengths array<long>, planes array<binary>"


def to_planes(ids: np.ndarray, width: int, bits: bool = False) -> list[bytes]:
    """A block's ids of `width` bytes each as planes of bytes, or of bits, lowest first."""
    rows = ids.astype(f"<u{width}").view(np.uint8).reshape(-1, width)
    planes = np.packbits(np.unpackbits(rows, axis=1, bitorder="little").T, axis=1) if bits else rows.T
    return [np.ascontiguousarray(p).tobytes() for p in planes]


def from_planes(planes: list[bytes], n: int, width: int) -> np.ndarray:
    """The n ids whose planes these are, as uint32; as many planes as bytes are byte planes."""
    rows = np.array([np.frombuffer(p, np.uint8) for p in planes])
    if len(planes) != width:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view(f"<u{width}").ravel().astype("<u4")


def write_tokens(docs: DataFrame, bpe: Bpe, folder: str, end_id: int = 0, bits: bool = False) -> None:
    """Writes each whole text's ids and an end id to `folder`, a new folder, in ascending doc_id order.

    Needs `doc_id` and `text`; other columns are ignored. A null text is empty. A null doc_id comes first,
    and rows of one doc_id follow in the order of their texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, chunk, first = TaskContext.get().partitionId(), 0, 0
        docs_in, lengths, parts, held = [], [], [], 0
        press = zstandard.ZstdCompressor(level=1)

        def close() -> pa.RecordBatch:
            nonlocal chunk, first, docs_in, lengths, parts, held
            ids = np.concatenate(parts)
            width = 2 if ids.max() < 1 << 16 else 4
            planes = [press.compress(p) for at in range(0, len(ids), BLOCK_IDS) for p in to_planes(ids[at : at + BLOCK_IDS], width, bits)]
            row = {"shard": shard, "chunk": chunk, "first": first, "n_ids": len(ids), "width": width, "doc_ids": docs_in, "lengths": lengths, "planes": planes}
            chunk, first, docs_in, lengths, parts, held = chunk + 1, first + len(ids), [], [], [], 0
            return pa.RecordBatch.from_pylist([row], SCHEMA)

        for batch in slices(batches, "text"):
            ids, offsets = bpe.encode(batch.column("text"))
            for i, doc in enumerate(batch.column("doc_id").to_pylist()):
                docs_in.append(doc)
                lengths.append(int(offsets[i + 1] - offsets[i]) + 1)
                parts += [ids[offsets[i] : offsets[i + 1]], np.array([end_id], np.uint32)]
                held += lengths[-1]
                if held >= CHUNK_IDS:
                    yield close()
        if docs_in:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, CHUNKS).write.option("compression", "none").parquet(f"{folder}/chunks")
    chunks = docs.sparkSession.read.parquet(f"{folder}/chunks")
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # a row for each writing task
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    index = chunks.join(starts, "shard").select(
        "shard", "chunk", (F.col("start") + F.col("first")).alias("start"), "n_ids",
        F.size("doc_ids").alias("n_docs"), F.col("doc_ids")[0].alias("first_doc"))
    index.write.parquet(f"{folder}/index")


SCHEMA = pa.schema([
    ("shard", pa.int32()), ("chunk", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder that `write_tokens` wrote: doc_id, start (ids of all documents before it) and ids.

    `ids` holds little-endian unsigned 32-bit integers, the end id last.
    """
    starts = spark.read.parquet(f"{folder}/index").where("chunk = 0").select("shard", "start")
    chunks = spark.read.parquet(f"{folder}/chunks").join(F.broadcast(starts), "shard")  # a row for each writing task

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                blocks = range(0, row["n_ids"], BLOCK_IDS)
                each = len(row["planes"]) // len(blocks)
                planes = [press.decompress(p) for p in row["planes"]]
                ids = np.concatenate([from_planes(planes[k * each : k * each + each], min(BLOCK_IDS, row["n_ids"] - at), row["width"]) for k, at in enumerate(blocks)])
                upto = np.cumsum([0, *row["lengths"]])
                start = pa.array(row["start"] + row["first"] + upto[:-1])
                raw = ids.tobytes()
                own = pa.array([raw[4 * a : 4 * b] for a, b in zip(upto[:-1].tolist(), upto[1:].tolist(), strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), start, own], names=["doc_id", "start", "ids"])

    return chunks.mapInArrow(run, "doc_id long, start long, ids binary")
