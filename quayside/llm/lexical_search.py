"""Ranked lexical search: the best documents for each item of a query set, by their common words.

Documents are first reduced to their length and their counts of words that some
item has.  A task then takes a block of them and groups it, item by item, by
presence mask: one bit for each of the item's terms that a document holds.  A
mask's highest possible score follows from its terms' weights and their largest
count in the block.  Masks are evaluated from the highest such score down, until
none left can reach the item's worst result so far; so most documents are never
scored, and the result is still exact.

Query sets of any size are searched in blocks of a bounded number of terms; only
these terms travel to the tasks.  A task returns ``k`` rows an item at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tables import materialize, read_table, slices

QUERY_TERMS = 20_000  # terms that are searched together
CELLS = 16_000_000  # counts (documents x terms) that a task holds at once

#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _terms(column: pa.Array) -> Iterator[list[bytes]]:
    for text in column.cast(pa.binary()).to_pylist():
        yield (text or b"").translate(TERM_BYTES).split()


def _item_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """One row per item and different term."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [sorted(set(terms)) for terms in _terms(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(found, pa.list_(pa.binary()))], names=["item", "terms"])

    rows = items.select(F.col(key).alias("item"), F.col(text).cast("string").alias("text"))
    found = rows.mapInArrow(work, f"item {rows.schema['item'].dataType.simpleString()}, terms array<binary>")
    return found.select("item", F.explode("terms").alias("term")).distinct()


def _counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Length in terms of every document that has any, and how often it holds each numbered term."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lengths, rows, terms = [], [], []
            for row, words in enumerate(_terms(batch.column("text"))):
                known = [n for n in map(numbers.get, words) if n is not None]
                lengths.append(len(words))
                rows.append(len(known))
                terms += known
            pairs = np.repeat(np.arange(len(rows)), rows) * len(numbers) + np.array(terms, np.int64)
            pairs, counts = np.unique(pairs, return_counts=True)
            ends = np.searchsorted(pairs, np.arange(len(rows) + 1) * len(numbers)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array((pairs % len(numbers)).astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))],
                names=["doc_id", "length", "terms", "counts"])

    counted = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        work, "doc_id long, length long, terms array<int>, counts array<int>")
    return counted.where("length > 0")


def _worth(counts: np.ndarray, damping: np.ndarray | int) -> np.ndarray:
    """What a term adds to a score per unit of weight; grows with its count, falls with the document's length."""
    return 1_000_000_000 * counts // np.maximum(1000 * counts + 8 * damping, 1)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _by_mask(counts: np.ndarray, weights: np.ndarray, damping: np.ndarray, ids: np.ndarray,
             best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge a block of documents into an item's best ones; ``counts`` has a row for each of the item's terms."""
    bits = np.packbits(counts > 0, axis=0)
    masks, group = np.unique(np.ascontiguousarray(bits.T).view(f"V{len(bits)}").ravel(), return_inverse=True)
    held = np.unpackbits(masks.view(np.uint8).reshape(len(masks), -1), axis=1, count=len(weights))
    highest = held @ (weights * _worth(counts.max(1), damping.min())).astype(float)
    by_height = np.argsort(-highest)
    place = np.empty(len(masks), int)
    place[by_height] = np.arange(len(masks))
    order = np.argsort(place[group], kind="stable")  # documents, those with the most promising masks first
    reach = highest[group[order]]
    start, size = 0, 4 * k
    while start < len(order):
        least = best[1][-1] if len(best[1]) == k else 1
        stop = min(start + size, int(np.searchsorted(-reach, -least, side="right")))
        if stop <= start:
            break
        rows = order[start:stop]
        scores = (weights[:, None] * _worth(counts[:, rows].astype(np.int64), damping[rows])).sum(0)
        fit = scores > 0
        best = _best(np.concatenate([best[0], ids[rows][fit]]), np.concatenate([best[1], scores[fit]]), k)
        start, size = stop, 2 * size
    return best


def _search(counted: DataFrame, items: list[np.ndarray], weights: np.ndarray, documents: int, total: int, k: int) -> DataFrame:
    """Each task's best documents for each item."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        step = max(1, CELLS // len(weights))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                terms, counts = part.column("terms"), part.column("counts")
                table = np.zeros((len(weights), part.num_rows), np.int32)
                sizes = np.diff(terms.offsets.to_numpy())
                table[terms.flatten().to_numpy(), np.repeat(np.arange(part.num_rows), sizes)] = counts.flatten().to_numpy()
                damping = np.array([10 + 90 * n * documents // total for n in part.column("length").to_pylist()])
                ids = part.column("doc_id").to_numpy()
                for i, own in enumerate(items):
                    best[i] = _by_mask(table[own].astype(np.int64), weights[own], damping, ids, best[i], k)
        item = np.repeat(np.arange(len(items)), [len(b[0]) for b in best])
        yield pa.RecordBatch.from_arrays([pa.array(item), *[pa.array(np.concatenate([b[n] for b in best])) for n in (0, 1)]],
                                         names=["number", "doc_id", "score"])

    return counted.mapInArrow(work, "number long, doc_id long, score long")


def rank(docs: DataFrame, items: DataFrame, k: int, key: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: the item's key, rank, doc_id, score.

    A term weighs more the fewer documents hold it; repeats of it count less and
    less, and less in long documents.  Only scores above 0 count; ties go to the
    smaller doc_id.  Null and empty texts match nothing.  Rows of ``items`` with
    one key are one item with the terms of all; a document row that is repeated
    counts and is returned once for each row.  Empty tables give no rows.
    """
    spark = docs.sparkSession
    kind = items.schema[key].dataType.simpleString()
    wanted = materialize(_item_terms(items, key, text))
    blocks = max(1, math.ceil(wanted.count() / QUERY_TERMS))
    found = [spark.createDataFrame([], f"{key} {kind}, doc_id long, score long")]
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).groupBy("item").agg(F.collect_set("term").alias("terms")).collect()
        numbers = {term: n for n, term in enumerate(sorted({bytes(t) for r in rows for t in r.terms}))}
        if not numbers:
            continue
        counted = materialize(_counts(docs, numbers))
        documents, total = counted.agg(F.count("*"), F.sum("length")).first()
        if not documents:
            continue
        holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(n, 0) + 1))) for n in range(len(numbers))])
        own = [np.array(sorted(numbers[bytes(t)] for t in r.terms)) for r in rows]
        names = spark.createDataFrame([(n, r.item) for n, r in enumerate(rows)], f"number long, {key} {kind}")
        best = _search(counted, own, weights, documents, total, k)
        found.append(best.join(F.broadcast(names), "number").select(key, "doc_id", "score"))
    order = Window.partitionBy(key).orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(key, F.col("rank").cast("int"), "doc_id", "score")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return rank(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), 10)
