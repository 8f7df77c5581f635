"""Find and remove repeated passages by content-defined chunks.

A gear hash rolls over the bytes of a text; a chunk ends where its top bits are
zero. Ends depend on the last 32 bytes alone, so an insertion moves only the
chunks around it. Chunks with the same digest are one text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

LEAST_BYTES = 32
END_BITS = 6
_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Where chunks end; each has LEAST_BYTES or more, unless the whole text is shorter."""
    h = _GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8, 16):
        rolled = h.copy()
        rolled[step:] += h[:-step] << np.uint32(step)
        h = rolled
    ends, start = [], 0
    for end in (np.flatnonzero(h >> np.uint32(32 - END_BITS) == 0) + 1).tolist():
        if end - start >= LEAST_BYTES:
            ends.append(end)
            start = end
    if ends and len(data) - start < LEAST_BYTES:
        ends.pop()  # a short tail belongs to the chunk before it
    return [*ends, len(data)]


def _chunks(text: str | None) -> Iterator[tuple[int, bytes, bytes]]:
    """(start, bytes, digest) of each chunk."""
    data, start = (text or "").encode(), 0
    for end in chunk_ends(data) if data else [0]:
        yield start, data[start:end], hashlib.blake2b(data[start:end], digest_size=16).digest()
        start = end


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for k in range(0, len(rows), 200):
            out = [(doc_id, start, len(piece), digest) for doc_id, text in zip(rows["doc_id"][k : k + 200], rows["text"][k : k + 200])
                   for start, piece, digest in _chunks(text)]
            yield pd.DataFrame(out, columns=["doc_id", "start", "n_bytes", "digest"])


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        out = []
        for text, starts, digests in zip(rows["text"].to_pylist(), rows["starts"].to_pylist(), rows["digests"].to_pylist()):
            gone = set(zip(starts or [], digests or []))
            own = [(piece, (start, digest) in gone) for start, piece, digest in _chunks(text)] if gone else []
            data = (text or "").encode()
            kept = b"".join(piece for piece, repeated in own if not repeated) if gone else data
            out.append((kept, len(data), sum(repeated for _, repeated in own), len(data) - len(kept), len(own) or len(chunk_ends(data)) if data else 0))
        kept, *counts = zip(*out) if out else [()] * 5
        yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)],
                                         ["doc_id", "kept", "n_bytes", "n_repeated", "n_removed", "n_chunks"])


def document_chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, start, n_bytes, digest, repeated): repeated chunks stand earlier by (doc_id, start).

    A null or empty text is one empty chunk, never repeated. Rows that share a doc_id count as one document.
    """
    chunks = docs.select("doc_id", "text").mapInPandas(_cut, "doc_id long, start long, n_bytes long, digest binary")
    first = chunks.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    own = F.struct("doc_id", "start")
    return chunks.join(first, "digest").select(
        "doc_id", "start", "n_bytes", "digest", ((F.col("n_bytes") > 0) & (own > F.col("first"))).alias("repeated"))


def strip_chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_bytes, n_repeated, n_removed, n_chunks) for every row; kept holds the bytes outside repeated chunks.

    A cut may leave part of a character, so kept is binary.
    """
    gone = document_chunks(docs).filter("repeated").groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_set(F.struct("start", "digest")).alias("gone"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(gone, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", "text", F.col("gone.start").alias("starts"), F.col("gone.digest").alias("digests")).mapInArrow(
        _strip, "doc_id long, kept binary, n_bytes long, n_repeated long, n_removed long, n_chunks long")


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes and chunks, how many repeat earlier text, and a digest of what is left without them.

    Rows that share a doc_id add up; their digests follow each other in order.
    """
    rows = strip_chunks(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumn("kept_sha256", F.sha2("kept", 256))
    return rows.groupBy("doc_id").agg(
        *[F.sum(n).alias(n) for n in ("n_bytes", "n_chunks", "n_repeated", "n_removed")],
        F.array_join(F.array_sort(F.collect_list("kept_sha256")), ",").alias("kept_sha256"))
