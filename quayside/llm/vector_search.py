"""Exact search for the highest inner products with a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it; equal shares
of each pivot's distances form annuli.  A query first searches the annulus that
promises the highest score.  By the triangle inequality, a vector in another
annulus cannot be closer to the query than the gap between the annulus and the
query's own distance to the pivot, which bounds its score.  Only annuli whose
bound reaches the query's lowest score so far are searched then.

Vectors and queries meet in blocks, so a search is a few matrix products; blocks
are cut by a hash, so equal vectors spread over many of them.  The driver holds
the pivots and the extent of each annulus, at most 64 and 2,048 rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tables import materialize, read_table

PIVOTS = 64
ANNULI = 32
BLOCK_ROWS = 2_000
SCALE = 64


def scaled_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Key and integer vector floor(scale * x); vectors that are null or hold nulls, NaN or infinities are left out."""
    value = F.col(vector).cast("array<double>")
    fit = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(value.isNotNull() & fit).select(
        F.col(key).cast("long").alias("vec_id"), F.transform(value, lambda x: F.floor(x * float(scale)).cast("double")).alias("vector"))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; shorter vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _keyed(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the number of the nearest pivot, the distance to it and the squared length."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), pivots.shape[1])
            far = _distances(x, pivots)
            near = far.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near), pa.array(far[np.arange(len(x)), near]), pa.array((x * x).sum(1))],
                                             names=[*batch.schema.names, "pivot", "distance", "square"])

    return vectors.mapInArrow(work, "vec_id long, vector array<double>, pivot long, distance double, square double")


def _bounds(x: np.ndarray, pivots: np.ndarray, annuli: dict[str, np.ndarray]) -> np.ndarray:
    """The highest inner product each row can have with a vector of each annulus."""
    own = _distances(x, pivots)[:, annuli["pivot"]]
    gap = np.maximum(0, np.maximum(annuli["low"] - own, own - annuli["high"]) - 1e-6 * (1 + own))
    return ((x * x).sum(1)[:, None] + annuli["square"] - gap * gap) / 2 + 1e-6


def _routes(queries: DataFrame, pivots: np.ndarray, annuli: dict[str, np.ndarray], further: bool) -> DataFrame:
    """The annuli each query has to search: its most promising one, or all others that can reach its least score."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                bound = _bounds(_matrix(part.column("vector"), pivots.shape[1]), pivots, annuli)
                best = bound.argmax(1)
                least = part.column("least").to_numpy(zero_copy_only=False)
                wanted = bound >= least[:, None] if further else np.zeros(bound.shape, bool)
                wanted[np.arange(len(best)), best] = not further
                row, annulus = np.nonzero(wanted)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(annuli["annulus"][annulus])], names=[*taken.schema.names, "annulus"])

    return queries.select("vec_id", "vector", "least").mapInArrow(work, "vec_id long, vector array<double>, least double, annulus long")


def _blocks(rows: DataFrame, fields: str, name: str) -> DataFrame:
    """Gather the rows of each annulus in blocks of about ``BLOCK_ROWS``."""
    sizes = materialize(rows.groupBy("annulus").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")))
    block = F.expr("pmod(xxhash64(vec_id), blocks)").alias("block")
    return rows.join(F.broadcast(sizes), "annulus").groupBy("annulus", block).agg(
        F.collect_list(F.expr(f"struct({fields})")).alias(name)).drop("block")


def _search(k: int, width: int):
    """The best rows of each query in each pair of a block of queries and a block of vectors."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asked, stored = (batch.column(n).slice(i, 1).flatten() for n in ("asked", "stored"))
                (asked_id, q, least), (stored_id, x) = asked.flatten(), stored.flatten()
                asked_id, stored_id = asked_id.to_numpy(), stored_id.to_numpy()
                scores = _matrix(q, width) @ _matrix(x, width).T
                scores[asked_id[:, None] == stored_id] = -np.inf
                floor = np.maximum(least.to_numpy(), np.partition(scores, -k, axis=1)[:, -k] if len(stored_id) > k else -np.inf)
                row, column = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
                order = np.lexsort((stored_id[column], -scores[row, column], row))
                row, column = row[order], column[order]
                keep = np.arange(len(row)) - np.searchsorted(row, row) < k
                row, column = row[keep], column[keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked_id[row]), pa.array(stored_id[column]), pa.array(scores[row, column].astype(np.int64))],
                    names=["query_id", "vec_id", "score"])

    return work


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but its own: query_id, rank, vec_id, score.

    Both inputs come from ``scaled_vectors``; queries are rows of the same
    table.  Ties go to the smaller vec_id; a query with fewer partners gets all.
    An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    nothing = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count or not width:
        return nothing
    parts = min(PIVOTS * ANNULI, -(-count // BLOCK_ROWS))
    pivot_count = max(1, min(PIVOTS, round(parts ** 0.5)))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivot_count).select("vector").toArrow()
    pivots = _matrix(sample.column("vector").combine_chunks(), width)
    keyed = materialize(_keyed(vectors, pivots))
    shares = max(1, min(ANNULI, parts // pivot_count))
    cuts = keyed.groupBy("pivot").agg(F.percentile_approx("distance", [i / shares for i in range(1, shares + 1)], 1000).alias("cuts"))
    place = F.expr(f"pivot * {ANNULI} + size(filter(cuts, c -> c < distance))").cast("long").alias("annulus")
    index = materialize(keyed.join(F.broadcast(cuts), "pivot").select("*", place))
    extent = index.groupBy("annulus").agg(F.min("pivot").alias("pivot"), F.min("distance").alias("low"),
                                          F.max("distance").alias("high"), F.max("square").alias("square")).toPandas()
    annuli = {name: extent[name].to_numpy() for name in extent}
    stored = materialize(_blocks(index, "vec_id, vector", "stored"))

    def searched(routes: DataFrame) -> DataFrame:
        asked = _blocks(routes, "vec_id, vector, least", "asked")
        pairs = asked.join(stored, "annulus").select("asked", "stored")
        return materialize(pairs.mapInArrow(_search(k, width), "query_id long, vec_id long, score long"))

    start = queries.withColumn("least", F.lit(float("-inf")))
    near = searched(materialize(_routes(start, pivots, annuli, further=False)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    least = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).selectExpr("query_id as vec_id", "double(score) as least")
    known = queries.join(least, "vec_id", "left").fillna(float("-inf"), ["least"])
    others = searched(materialize(_routes(known, pivots, annuli, further=True)))
    ranked = near.union(others).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding."""
    vectors = materialize(scaled_vectors(read_table(spark, folder, "embeddings")))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)
