"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints at most three bits apart are found by meeting in the middle: each
one emits the variants within half that distance, and two that emit the same
variant are close.  Three differing bits split into one and two, so the side
with even parity flips two bits and the other flips one; of three bits, two lie
in the same half of the word, which leaves 992 pairs of bits to flip.

A variant's members need no comparing with each other: everyone lies within
three bits of those that flipped one bit, so all are linked to the smallest of
these.  The links grow with the fingerprints, never with the square of a group.
Fingerprints with no other one near either of their halves are left out first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.components import connected_components
from quayside.llm.tables import materialize, read_table, slices

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

ONE_BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)
TWO_BITS = np.array([ONE_BIT[half + i] | ONE_BIT[half + j] for half in (0, 32) for i in range(32) for j in range(i)])
HALF_BITS = np.concatenate([[0], ONE_BIT[:32]]).astype(np.uint64)


def shingle_hashes(text: str, words: int) -> list[int]:
    """XXH64 (seed 42) of each run of ``words`` words, A-Z in lower case; of all words if there are fewer."""
    found = text.encode("utf-8").lower().split()
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) if found else np.zeros(0, np.int64)
    starts = (ends - [len(w) + 1 for w in found]).tolist() if found else []
    digest = xxhash.xxh64_intdigest
    if len(found) <= words:
        return [digest(joined, 42)] if found else []
    return [digest(joined[a:b], 42) for a, b in zip(starts, (ends[words - 1:] - 1).tolist())]


def majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For consecutive groups of 64-bit hashes, the word of the bits set in over half of each group."""
    out = np.zeros((len(counts), 64), np.uint8)
    full = np.flatnonzero(counts)
    if len(full):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        starts = (np.cumsum(counts) - counts)[full]
        sums = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        out[full] = 2 * sums > counts[full, None]
    return np.packbits(out, axis=1).view(">u8").ravel().astype(np.uint64)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Key and 64-bit SimHash (as a signed long) of each whole text; null and wordless texts get 0."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            each = [np.array(shingle_hashes(t or "", words), np.uint64) for t in batch.column(text).to_pylist()]
            prints = majority(np.concatenate(each), np.array([len(h) for h in each]))
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(prints.view(np.int64))], names=[key, "print"])

    rows = docs.select(key, text)
    return rows.mapInArrow(work, T.StructType([rows.schema[key], T.StructField("print", T.LongType())]))


def _flipped(prints: np.ndarray, masks: np.ndarray, near: bool) -> pa.RecordBatch:
    variants = np.bitwise_xor.outer(prints, masks).ravel()
    return pa.RecordBatch.from_arrays(
        [pa.array(variants.view(np.int64)), pa.array(np.repeat(prints, len(masks)).view(np.int64)),
         pa.array(np.full(len(variants), near))], names=["variant", "print", "near"])


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every variant of every fingerprint; ``near`` marks those that differ in one bit."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            prints = batch.column("print").slice(start, 500).to_numpy(zero_copy_only=False).view(np.uint64)
            odd = np.bitwise_count(prints) % 2 == 1
            yield _flipped(prints, ONE_BIT, True)
            yield _flipped(prints[~odd], np.concatenate([[np.uint64(0)], TWO_BITS]), False)


def _half_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both 32-bit halves of every fingerprint with each of their bits flipped; bit 32 tells the halves apart."""
    for batch in batches:
        prints = batch.column("print").to_numpy(zero_copy_only=False).view(np.uint64)
        for half in (prints >> np.uint64(32), (prints & np.uint64(0xFFFFFFFF)) | ONE_BIT[32]):
            for start in range(0, len(prints), 5000):
                part = slice(start, start + 5000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.bitwise_xor.outer(half[part], HALF_BITS).ravel().view(np.int64)),
                     pa.array(np.repeat(prints[part], len(HALF_BITS)).view(np.int64))], names=["half", "print"])


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links (print, anchor) that connect all distinct fingerprints at most three bits apart.

    Any two such fingerprints share an anchor that both are linked to, or are
    linked directly; no link joins fingerprints further apart.
    """
    halves = prints.mapInArrow(_half_words, "half long, print long")
    shared = materialize(halves.groupBy("half").agg(F.min("print").alias("a"), F.max("print").alias("b"))
                         .where("a <> b").select("half"))
    own = prints.select("print", F.explode(F.array(
        F.shiftrightunsigned("print", 32),
        F.col("print").bitwiseAND(0xFFFFFFFF).bitwiseOR(1 << 32))).alias("half"))
    crowded = materialize(own.join(shared, "half").select("print").distinct())
    variants = crowded.mapInArrow(_variants, "variant long, print long, near boolean")
    met = materialize(variants.groupBy("variant").agg(F.count("*").alias("n"), F.min(F.when(F.col("near"), F.col("print"))).alias("anchor"))
                      .where("n > 1 and anchor is not null").select("variant", "anchor"))
    links = variants.select("variant", "print").join(met, "variant").where("print <> anchor")
    apart = F.bit_count(F.col("print").bitwiseXOR(F.col("anchor")))
    return links.select("print", "anchor").distinct().where(apart <= MAX_DISTANCE)


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and group of every document: columns key, ``print`` and ``component_id``.

    Documents whose fingerprints differ in at most three bits are linked, and
    the group of a document is the smallest key it can reach over links.  Texts
    without words (null ones too) share fingerprint 0 and are linked like others.
    """
    each = materialize(fingerprints(docs, key, text, words))
    prints = materialize(each.groupBy("print").agg(F.min(key).alias("first")))
    groups = connected_components(close_pairs(prints.select("print")), "print", "anchor")
    member = prints.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print"))
    member = materialize(member)
    lowest = materialize(member.groupBy("component").agg(F.min("first").alias("component_id")))
    by_print = materialize(member.join(lowest, "component").select("print", "component_id"))
    return each.join(by_print, "print").select(key, "print", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
