"""MARTS: business questions answered from CORE and the newest deliveries.

Each mart reads one batch.  Aggregations are written so that a hot key (one
product, seller or category holding a large share of the lines) is reduced
map-side by partial aggregation before any shuffle, and lookups are joined
after the fact side has been reduced to one row per lookup key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.numeric import rounded_ratio
from quayside.operators.batches import latest_snapshot
from quayside.operators.joins import join_lookup


def orders_trend(fact: DataFrame, grain: str = "month") -> DataFrame:
    """Orders per status and period (first day of the ``grain``) of purchase."""
    period = F.date_trunc(grain, F.col("order_purchase_date")).cast("date")
    return (fact.groupBy(period.alias("period"), "order_status")
            .agg(F.count(F.lit(1)).alias("orders_cnt")))


ORDERS_TREND_SQL = """
SELECT CAST(date_trunc('month', CAST(order_purchase_ts AS DATE)) AS DATE) AS period,
       order_status, count(*)::BIGINT AS orders_cnt
FROM shop_orders
WHERE ingest_date = (SELECT max(ingest_date) FROM shop_orders)
GROUP BY ALL
"""


def avg_basket(fact: DataFrame) -> DataFrame:
    """Mean items value (freight excluded) per order, over orders with items."""
    with_items = fact.where(F.col("items_cnt") > 0)
    totals = with_items.agg(F.count(F.lit(1)).alias("orders_cnt"), F.sum("items_gross").alias("_gross"))
    return totals.select(
        F.col("orders_cnt").cast("long"),
        rounded_ratio(F.col("_gross"), F.col("orders_cnt"), 2, num_scale=2).cast("decimal(12,2)")
        .alias("avg_basket_value"),
    )


AVG_BASKET_SQL = """
WITH d AS (SELECT max(ingest_date) AS d FROM shop_orders),
items AS (
  SELECT order_id, sum(price) AS gross FROM order_items
  WHERE ingest_date = (SELECT d FROM d) GROUP BY order_id
),
fact AS (
  SELECT o.order_id, i.gross FROM shop_orders o JOIN items i ON i.order_id = o.order_id
  WHERE o.ingest_date = (SELECT d FROM d)
),
t AS (SELECT count(*)::BIGINT AS n, CAST(sum(gross) * 100 AS HUGEINT) AS cents FROM fact)
SELECT n AS orders_cnt,
       CASE WHEN n = 0 THEN NULL
            ELSE CAST(sign(cents) * ((200 * abs(cents) + 100 * n) // (200 * n)) / 100 AS DECIMAL(12,2)) END
         AS avg_basket_value
FROM t
"""


def top_products(items: DataFrame, k: int = 10, day: date | None = None) -> DataFrame:
    """The ``k`` products with the most item rows in the newest batch, with revenue.

    A top-k over the aggregate: each task keeps its best ``k`` and one task
    merges them (TakeOrderedAndProject), so no full sort is needed.
    """
    snap, _ = latest_snapshot(items, day=day)
    per_product = (snap.where(F.col("product_id").isNotNull()).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("items_cnt"), F.sum("price").alias("revenue")))
    return (per_product.orderBy(F.desc("items_cnt"), F.asc("product_id")).limit(k)
            .select("product_id", F.col("items_cnt").cast("long"), F.col("revenue").cast("decimal(22,2)")))


TOP_PRODUCTS_SQL = """
SELECT product_id, count(*)::BIGINT AS items_cnt, CAST(sum(price) AS DECIMAL(22,2)) AS revenue
FROM order_items
WHERE ingest_date = (SELECT max(ingest_date) FROM order_items) AND product_id IS NOT NULL
GROUP BY product_id
ORDER BY items_cnt DESC, product_id ASC
LIMIT 10
"""


def product_categories(products: DataFrame, day: date | None = None) -> DataFrame:
    """product_id -> its smallest non-null category in the newest products batch."""
    snap, _ = latest_snapshot(products, day=day)
    return snap.groupBy("product_id").agg(F.min("product_category_name").alias("product_category_name"))


def category_names(translation: DataFrame, day: date | None = None) -> DataFrame:
    """category -> its smallest English name in the newest translation batch."""
    snap, _ = latest_snapshot(translation, day=day)
    return (snap.where(F.col("product_category_name").isNotNull()).groupBy("product_category_name")
            .agg(F.min("product_category_name_english").alias("english")))


def revenue_by_category(items: DataFrame, products: DataFrame, translation: DataFrame,
                        days: dict[str, date | None] | None = None) -> DataFrame:
    """Item rows and revenue per category, named in English where a translation exists.

    Items are first reduced to one row per product, so the category lookups
    join against distinct products, never against raw lines.  ``days`` may
    name the newest batch of ``order_items``, ``products`` and
    ``product_category_name_translation`` when already known.
    """
    days = days or {}
    snap, _ = latest_snapshot(items, day=days.get("order_items"))
    per_product = snap.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items_cnt"), F.sum("price").alias("revenue"))
    names = category_names(translation, days.get("product_category_name_translation"))
    named = per_product.join(product_categories(products, days.get("products")), "product_id", "left")
    joined = join_lookup(named, names, "product_category_name")
    category = F.coalesce(F.col("english"), F.col("product_category_name"), F.lit("unknown"))
    return joined.groupBy(category.alias("category")).agg(
        F.sum("items_cnt").cast("long").alias("items_cnt"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )


REVENUE_BY_CATEGORY_SQL = """
WITH i AS (SELECT * FROM order_items WHERE ingest_date = (SELECT max(ingest_date) FROM order_items)),
p AS (SELECT product_id, min(product_category_name) AS cat FROM products
      WHERE ingest_date = (SELECT max(ingest_date) FROM products) GROUP BY product_id),
t AS (SELECT product_category_name AS cat, min(product_category_name_english) AS en FROM category_translation
      WHERE ingest_date = (SELECT max(ingest_date) FROM category_translation)
        AND product_category_name IS NOT NULL GROUP BY product_category_name)
SELECT coalesce(t.en, p.cat, 'unknown') AS category, count(*)::BIGINT AS items_cnt,
       CAST(sum(i.price) AS DECIMAL(22,2)) AS revenue
FROM i LEFT JOIN p ON p.product_id = i.product_id LEFT JOIN t ON t.cat = p.cat
GROUP BY 1
"""
