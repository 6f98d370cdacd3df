"""Shared parts of the jobs that remove passages repeated across documents.

Texts travel compressed, exact copies are reduced to their first document before
any passage is compared, and runs of units (bytes or words) are compared by
rolling hashes computed with numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import materialize, slices

FACTOR = 0x9E3779B97F4A7C15
STEP = 1 << 20


def _powers(base: int) -> np.ndarray:
    values = np.full(STEP, base % 2**64, np.uint64)
    values[0] = 1
    return np.cumprod(values)


_up: np.ndarray | None = None
_down: np.ndarray | None = None


def run_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` consecutive 64-bit units, equal for equal runs."""
    global _up, _down
    if _up is None:
        _up, _down = _powers(FACTOR), _powers(pow(FACTOR, -1, 2**64))
    count = len(units) - length + 1
    out = np.empty(max(0, count), np.uint64)
    for start in range(0, count, STEP - length):
        part = units[start:start + STEP - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _up[:len(part)], out=sums[1:])
        own = (sums[length:] - sums[:-length]) * _down[:len(part) - length + 1]
        out[start:start + len(own)] = own
    out ^= out >> np.uint64(31)
    return out


def pack(data: bytes) -> bytes:
    """Compress one text for shuffles."""
    return zstandard.ZstdCompressor(level=3).compress(data)


def unpack(data: bytes) -> bytes:
    """Undo ``pack``."""
    return zstandard.ZstdDecompressor().decompress(data)


def packed_texts(docs: DataFrame, canonical: Callable[[str], bytes]) -> DataFrame:
    """doc_id, body (the compressed canonical text) and copies, stored once.

    ``copies`` is the number of documents with exactly this text, at the
    smallest doc_id that has it, and null at the others.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bodies = [pack(canonical(t or "")) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bodies, pa.binary())], names=["doc_id", "body"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    first = docs.groupBy(F.sha1(F.coalesce("text", F.lit("")).cast("binary")).alias("digest")).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    bodies = docs.mapInArrow(work, "doc_id long, body binary")
    return materialize(bodies.join(materialize(first.drop("digest")), "doc_id", "left"))


def each_text(rows: DataFrame, work: Callable[[dict], Iterator[tuple] | list[tuple]], schema: str, limit: int = 4_000_000) -> DataFrame:
    """Apply a function to each row (its body unpacked) that yields columns of values.

    ``work`` returns tuples of equally long arrays, one per column of ``schema``.
    Output is handed on after every ``limit`` characters of text.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                body = unpack(row["body"])
                waiting.extend(work(row | {"body": body}))
                size += len(body)
                if waiting and size >= limit:
                    yield _joined(waiting, names)
                    waiting, size = [], 0
        if waiting:
            yield _joined(waiting, names)

    return rows.mapInArrow(each, schema)


def _joined(parts: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = []
    for values in zip(*parts):
        if isinstance(values[0], np.ndarray):
            joined = np.concatenate(values)
            columns.append(pa.array(joined.view(np.int64) if joined.dtype == np.uint64 else joined))
        else:
            columns.append(pa.array([v for part in values for v in part]))
    return pa.RecordBatch.from_arrays(columns, names=names)


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` units lie in a run of ``length`` that begins at a marked start (a boolean per start)."""
    change = np.zeros(size + 1, np.int64)
    at = np.flatnonzero(starts)
    change[at] += 1
    np.subtract.at(change, at + length, 1)
    return np.cumsum(change[:-1]) > 0
