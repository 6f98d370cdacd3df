"""Which products are bought together.

Pairs come from joining an order's products with each other.  Most orders have
one product and take no part; an order with very many products would put the
square of its size into one task, so its products are dealt into blocks and each
pair of blocks is joined on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.batches import latest_snapshot
from quayside.operators.joins import join_lookup

BLOCK_PRODUCTS = 500


def product_pairs(bought: DataFrame) -> DataFrame:
    """Every pair product_a < product_b of one order, once; ``bought`` has each (order_id, product_id) once."""
    sizes = bought.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "order_id", F.ceil(F.col("n") / BLOCK_PRODUCTS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    dealt = join_lookup(bought, sizes, "order_id", "inner").withColumn("own", own).select(
        "order_id", "product_id", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("order_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "product_id", "own")
    a, b = (dealt.withColumnsRenamed({"product_id": f"product_{side}", "own": f"own_{side}"}) for side in "ab")
    # two products of one block meet where the block is paired with itself, and only there
    met = a.join(b, ["order_id", "low", "high"]).where("product_a < product_b AND (low = high OR own_a != own_b)")
    return met.select("order_id", "product_a", "product_b")


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of different products that share an order of the newest batch: orders with both, and lift.

    Lift compares the orders holding both with what chance would give if the
    two were bought independently.  Repeated rows change nothing; rows without
    an order or product are left out.
    """
    snapshot, _ = latest_snapshot(items)
    bought = snapshot.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    orders = bought.select("order_id").distinct().count()
    holding = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = product_pairs(bought).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_cnt"))
    for side in "ab":
        pairs = join_lookup(pairs, holding.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}", "inner")
    lift = F.col("orders_cnt").cast("double") * orders / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("product_a", "product_b", "orders_cnt", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items
           WHERE ingest_date = (SELECT max(ingest_date) FROM order_items) AND order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_cnt
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT p.*, orders_cnt::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (na.n::DOUBLE * nb.n) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""
