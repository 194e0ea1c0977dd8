"""How much of each document a revision keeps, by fingerprint."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from caseflow.llm.fingerprints import fingerprints, likeness, signatures
from caseflow.llm.spans import slices


def compare_revisions(texts: DataFrame) -> DataFrame:
    """Fingerprints of a text, its edited form and another text, and how alike the first is to the other two.

    Needs doc_id, text, edited and other; null texts are empty. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next. Every row is judged by itself.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            own, edited, other = (signatures(batch.column(c)) for c in ("text", "edited", "other"))
            digests = [hashlib.sha256((t or "").encode()).hexdigest() for t in batch.column("edited").to_pylist()]
            sizes = [len(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), fingerprints(*own),
                fingerprints(*edited), pa.array(likeness(own, edited)), pa.array(likeness(own, other))], names=names)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return texts.select("doc_id", "text", "edited", "other").mapInArrow(run, schema)
