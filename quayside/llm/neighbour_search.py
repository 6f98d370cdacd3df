"""Approximate nearest neighbours with balanced posting lists.

A bounded sample of the vectors is halved again and again into parts of equal
size, whose means are the centroids.  Every vector joins the posting list of its
nearest centroid, and near a border also those of the next ones.  Each task finds
centroids with a graph in memory that links every centroid to its neighbours.
A query searches the lists whose centroids are at most ``PROBE`` times as far as
the nearest one, and at least as many as hold the vectors it wants.

Equal vectors share one entry with their smallest ids, as many as a query can
return, and equal queries are searched once; so the work does not grow with the
number of copies.  Long lists are cut into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tables import materialize, read_table

SAMPLE = 20_000  # vectors that the centroids are fitted to
LIST_ROWS = 1_000  # vectors a list should have, as long as there are no more than LISTS lists
LISTS = 4_096
BORDER = 1.02  # a vector joins lists whose centroids are at most this much farther than the nearest one
COPIES = 4
PROBE = 1.3
LINKS = 16
BLOCK_ROWS = 2_000


def usable_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Key and vector in double precision; vectors that are null, zero, or hold nulls, NaN or infinities are left out."""
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(key).cast("long").alias("vec_id"), value.alias("vector")).where(
        value.isNotNull() & finite & F.exists(value, lambda x: x != 0))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; shorter vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """All distances by one matrix product; close to the exact ones."""
    return np.sqrt(np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T, 0))


def balanced_centroids(sample: np.ndarray, parts: int) -> np.ndarray:
    """Means of at least ``parts`` parts (if there are as many rows) whose sizes differ by one at most per halving."""
    groups = [sample]
    while len(groups) < parts and len(groups[0]) > 1:
        halves = []
        for rows in groups:
            middle, half = rows.mean(0), len(rows) // 2
            far = rows[((rows - middle) ** 2).sum(1).argmax()]
            ends = np.array([far, 2 * middle - far])
            for _ in range(8):
                order = np.argsort(((rows - ends[0]) ** 2).sum(1) - ((rows - ends[1]) ** 2).sum(1), kind="stable")
                ends = np.array([rows[order[:half]].mean(0), rows[order[half:]].mean(0)]) if half else ends
            halves += [part for part in (rows[order[half:]], rows[order[:half]]) if len(part)]
        groups = halves
    return np.array([rows.mean(0) for rows in groups])


class CentroidGraph:
    """Centroids linked to near ones; finds those near a vector without comparing it with all.

    Each is linked to its nearest centroids among all, among every eighth and
    among every 64th, so that the links also lead from one cluster to another.
    """

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        far = _distances(centroids, centroids)
        self.links = np.hstack([np.argsort(far[:, ::step], axis=1)[:, :LINKS] * step for step in (1, 8, 64)])
        self.entries = np.arange(0, len(centroids), 64)

    def distances(self, x: np.ndarray, ratio: float) -> np.ndarray:
        """Distances to the centroids up to ``ratio`` times the nearest one; infinite for those not met on the way.

        Links are followed a little beyond that range, as some lead back into it.
        """
        found = np.full((len(x), len(self.centroids)), np.inf)
        found[:, self.entries] = _distances(x, self.centroids[self.entries])
        done = np.zeros(found.shape, bool)
        while True:
            row, at = np.nonzero(~done & (found <= 1.1 * ratio * found.min(1)[:, None]))
            if not len(row):
                return found
            done[row, at] = True
            wanted = np.zeros(found.shape, bool)
            wanted[row[:, None], self.links[at]] = True
            row, at = np.nonzero(wanted & np.isinf(found))
            for start in range(0, len(row), 100_000):
                r, c = row[start:start + 100_000], at[start:start + 100_000]
                found[r, c] = np.sqrt(((x[r] - self.centroids[c]) ** 2).sum(1))


def _routed(rows: DataFrame, graph: CentroidGraph, choose, fields: str) -> DataFrame:
    """Repeat each row for every list that ``choose`` picks from its distances to the centroids."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                x = _matrix(part.column("vector"), graph.centroids.shape[1])
                order, wanted = choose(graph.distances(x, PROBE))
                row, place = np.nonzero(wanted)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(order[row, place]), pa.array(place == 0)],
                                                 names=[*taken.schema.names, "list", "nearest"])

    return rows.mapInArrow(work, f"{fields}, list long, nearest boolean")


def _home_lists(far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(far, axis=1)[:, :COPIES]
    near = np.take_along_axis(far, order, 1)
    wanted = near <= BORDER * near[:, :1]
    wanted[:, 0] = True
    return order, wanted


def _searched_lists(sizes: np.ndarray, k: int):
    def choose(far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(far, axis=1)
        near = np.take_along_axis(far, order, 1)
        held_before = np.cumsum(sizes[order], axis=1) - sizes[order]
        return order, (near <= PROBE * near[:, :1]) | (held_before <= k)

    return choose


def _blocks(rows: DataFrame, fields: str, name: str) -> DataFrame:
    """Gather the rows of each list in blocks of about ``BLOCK_ROWS``."""
    sizes = materialize(rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")))
    return rows.join(F.broadcast(sizes), "list").groupBy("list", F.expr("pmod(xxhash64(entry), blocks)").alias("block")).agg(
        F.collect_list(F.expr(f"struct({fields})")).alias(name)).drop("block")


def _search(k: int, width: int):
    """The ``k`` nearest entries of each query in each pair of a block of queries and a block of a list."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asked, stored = (batch.column(n).slice(i, 1).flatten() for n in ("asked", "stored"))
                (asked_entry, q), (entry, v, ids) = asked.flatten(), stored.flatten()
                q, x, entry = _matrix(q, width), _matrix(v, width), entry.to_numpy()
                rough = _distances(q, x)
                reach = np.partition(rough, k - 1, axis=1)[:, k - 1] if len(x) > k else np.full(len(q), np.inf)
                slack = 1e-6 * (np.abs(q).max(1) + np.abs(x).max()) + 1e-9
                row, column = np.nonzero(rough <= (reach + slack)[:, None])
                exact = np.concatenate([np.sqrt(((q[row[s:s + 50_000]] - x[column[s:s + 50_000]]) ** 2).sum(1)) for s in range(0, len(row), 50_000)])
                order = np.lexsort((entry[column], exact, row))
                row, column, exact = row[order], column[order], exact[order]
                keep = np.arange(len(row)) - np.searchsorted(row, row) < k
                yield pa.RecordBatch.from_arrays(
                    [asked_entry.take(pa.array(row[keep])), pa.array(entry[column[keep]]), pa.array(exact[keep]), ids.take(pa.array(column[keep]))],
                    names=["asked", "entry", "score", "ids"])

    return work


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """About the ``k`` nearest vectors of each query, its own row left out: query_id, rank, vec_id, score.

    Both inputs come from ``usable_vectors``; queries are rows of the same
    table.  Scores are exact Euclidean distances; ties go to the smaller vec_id.
    A query with fewer partners gets all.  Repeated rows count once; an empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    few = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    entries = materialize(vectors.withColumn("place", few).where(F.col("place") <= k + 1).groupBy("vector").agg(
        F.array_sort(F.collect_set("vec_id")).alias("ids")).select(F.col("ids")[0].alias("entry"), "vector", "ids"))

    parts = min(LISTS, -(-entries.count() // LIST_ROWS))
    sample = entries.orderBy(F.xxhash64("entry"), "entry").limit(SAMPLE).select("vector").toArrow()
    graph = CentroidGraph(balanced_centroids(_matrix(sample.column("vector").combine_chunks(), width), parts))
    lists = materialize(_routed(entries, graph, _home_lists, "entry long, vector array<double>, ids array<long>"))
    sizes = np.zeros(len(graph.centroids), np.int64)
    for r in lists.where("nearest").groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]
    stored = _blocks(lists, "entry, vector, ids", "stored")

    wanted = materialize(queries.distinct().join(entries.drop("ids"), "vector").select(F.col("vec_id").alias("query_id"), "entry"))
    asked = entries.drop("ids").join(wanted.select("entry").distinct(), "entry").select("entry", "vector")
    routes = materialize(_routed(asked, graph, _searched_lists(sizes, k), "entry long, vector array<double>"))
    pairs = _blocks(routes, "entry, vector", "asked").join(stored, "list").select("asked", "stored")
    found = materialize(pairs.mapInArrow(_search(k + 1, width), "asked long, entry long, score double, ids array<long>"))

    best = found.distinct().withColumn("place", F.row_number().over(Window.partitionBy("asked").orderBy("score", "entry"))).where(F.col("place") <= k + 1)
    near = best.select("asked", "score", F.explode("ids").alias("vec_id")).groupBy("asked").agg(
        F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
    partners = F.slice(F.filter("near", lambda x: x.vec_id != F.col("query_id")), 1, k)
    return wanted.join(near, F.col("asked") == F.col("entry")).select("query_id", F.posexplode(partners).alias("place", "partner")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "partner.vec_id", "partner.score")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """About the ten nearest embeddings of every hundredth one."""
    vectors = materialize(usable_vectors(read_table(spark, folder, "embeddings")))
    return nearest(vectors, vectors.where("vec_id % 100 = 0"), 10)
