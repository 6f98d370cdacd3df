"""Connected components of a graph of links, as rounds of joins and minima.

Each round points the neighbours of every node at the smallest of them, first
the larger neighbours and then the smaller ones, until every component is a
star around its smallest node.  The number of rounds grows with the logarithm
of the graph, not with the length of its chains, and no component is ever
gathered in one task: minima are pre-aggregated, and the joins read stored
tables on both sides, so that a hub's rows can be split.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import tables

# Seconds between two requests to free files; what the short steps here write meanwhile is little.
PAUSE = 5
materialize = partial(tables.materialize, pause=PAUSE)


def _pairs(links: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """One row (node, other) for each named pair of columns, without links of a node to itself."""
    rows = F.explode(F.array(*[F.struct(F.col(a).alias("node"), F.col(b).alias("other")) for a, b in pairs]))
    return links.select(rows.alias("pair")).select("pair.node", "pair.other").where("node <> other")


def _toward_lowest(pairs: DataFrame) -> DataFrame:
    """Pairs with the smallest of node and its others as column ``low``."""
    lowest = materialize(pairs.groupBy("node").agg(F.min("other").alias("low")))
    return pairs.join(lowest, "node").withColumn("low", F.least("node", "low"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node points at one other, which points at none."""
    ends = F.explode(F.array(F.struct(F.col("node").alias("id"), F.lit(True).alias("points")), F.struct(F.col("other").alias("id"), F.lit(False).alias("points"))))
    roles = edges.select(ends.alias("end")).groupBy("end.id").agg(F.count_if("end.points").alias("out"), F.count("*").alias("all"))
    return not roles.agg(F.count_if((F.col("out") > 0) & (F.col("all") > 1))).first()[0]


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``component``, its smallest node.

    Links may repeat, point either way or join a node to itself; nodes without a
    link to another are not returned.  Rows with a null end are ignored.
    """
    edges = materialize(_pairs(links, (left, right)).select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct())
    while not _are_stars(edges):
        both = _pairs(edges, ("node", "other"), ("other", "node"))
        large = materialize(_pairs(_toward_lowest(both).where("other > node"), ("other", "low")).distinct())
        edges = materialize(_pairs(_toward_lowest(large), ("other", "low"), ("node", "low")).distinct())
    return edges.select("node", F.col("other").alias("component")).union(
        edges.select(F.col("other"), F.col("other")).distinct())
