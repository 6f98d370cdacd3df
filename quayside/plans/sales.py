"""Sales at item level: the fact that links each sold line to its dimensions, and a cube for dashboards."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside import fs
from quayside.functions.timing import LoadClock, load_clock
from quayside.operators.batches import filter_batch, latest_snapshot, max_batch_date
from quayside.operators.joins import join_lookup
from quayside.operators.quality import check_key
from quayside.plans.core import MissingBatch, rebuild_dimension
from quayside.plans.marts import category_names, product_categories
from quayside.sinks.tables import read_table, truncate_reload
from quayside.specs import DIM_PRODUCT, DIM_SELLER, MONEY

log = logging.getLogger(__name__)

ITEM_FACT_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_item_id", T.IntegerType()),
    T.StructField("product_sk", T.LongType()),
    T.StructField("seller_sk", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_purchase_date", T.DateType()),
    T.StructField("price", MONEY),
    T.StructField("freight_value", MONEY),
])


@dataclass
class ItemFact:
    """The fact as written, and the rows that could not be linked: items without an order, ids that a dimension lacks."""

    fact: DataFrame
    items_without_order: int
    unknown_products: int
    unknown_sellers: int


def rebuild_fact_order_items(spark: SparkSession, orders: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame,
                             core_root: str, clock: LoadClock | None = None) -> ItemFact:
    """Rebuild the product and seller dimensions, then ``fact_order_items`` from the newest orders batch.

    One row per item of an order of that date.  A null or repeated key, a
    missing items batch or a failed dimension stops the load, and the earlier
    fact stays whole.  The numbers of a dimension change with every rebuild, so
    the fact is only valid together with the dimensions rebuilt here.
    """
    clock = clock or load_clock()
    product_dim = rebuild_dimension(spark, products, DIM_PRODUCT, core_root, clock)
    seller_dim = rebuild_dimension(spark, sellers, DIM_SELLER, core_root, clock)
    path = fs.join(core_root, "fact_order_items")
    day = max_batch_date(orders)
    if day is None:
        truncate_reload(spark, spark.createDataFrame([], ITEM_FACT_SCHEMA), path, schema=ITEM_FACT_SCHEMA)
        return ItemFact(read_table(spark, path, ITEM_FACT_SCHEMA), 0, 0, 0)
    placed, lines = filter_batch(orders, day), filter_batch(items, day)
    total = lines.count()
    if not total:
        raise MissingBatch(f"order_items has no rows for the orders batch {day}")
    check_key(placed, ["order_id"])
    check_key(lines, ["order_id", "order_item_id"])
    known = placed.select("order_id", "customer_id", F.to_date("order_purchase_ts").alias("order_purchase_date"))
    linked = join_lookup(lines, known, "order_id", "inner")
    for dimension, key, number in ((product_dim, "product_id", "product_sk"), (seller_dim, "seller_id", "seller_sk")):
        linked = join_lookup(linked, dimension.select(key, number), key)
    written = truncate_reload(spark, linked.select(*ITEM_FACT_SCHEMA.names), path, schema=ITEM_FACT_SCHEMA)
    fact = read_table(spark, path, ITEM_FACT_SCHEMA)
    no_product, no_seller = fact.agg(F.count_if(F.col("product_sk").isNull()), F.count_if(F.col("seller_sk").isNull())).first()
    result = ItemFact(fact, total - written.rows, no_product, no_seller)
    log.info("fact_order_items of %s: %s items without an order, %s without a known product, %s without a known seller",
             day, result.items_without_order, no_product, no_seller)
    return result


def sales_cube(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Item rows, orders and revenue of the newest batches by purchase month, category and customer state, with all subtotals.

    An order can hold several categories, so orders cannot be added up over
    them.  Each order therefore marks one of its categories; subtotals over
    categories add up the marks, the others all rows.  The cube is then computed
    from one small row per month, category and state, not from the items.
    """
    (lines, _), (placed, _), (people, _) = (latest_snapshot(t) for t in (items, orders, customers))
    sold = lines.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("items_cnt"), F.sum("price").alias("revenue"))
    named = join_lookup(join_lookup(sold, product_categories(products), "product_id"), category_names(translation), "product_category_name")
    category = F.coalesce("english", "product_category_name", F.lit("unknown")).alias("category")
    by_order = named.groupBy("order_id", category).agg(F.sum("items_cnt").alias("items_cnt"), F.sum("revenue").alias("revenue"))
    states = people.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    heads = placed.where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.trunc(F.min("order_purchase_ts").cast("date"), "month").alias("purchase_month"), F.min("customer_id").alias("customer_id"))
    place = join_lookup(heads, states, "customer_id").drop("customer_id")
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    known = F.col("order_id").isNotNull()
    marked = by_order.withColumns({"_order": known.cast("long"), "_marked": (known & first).cast("long")})
    dims = ["purchase_month", "category", "customer_state"]
    small = join_lookup(marked, place, "order_id").groupBy(*dims).agg(*[F.sum(c).alias(c) for c in ("items_cnt", "revenue", "_order", "_marked")])
    shown = {"by_month": "purchase_month", "by_category": "category", "by_state": "customer_state"}
    return small.cube(*dims).agg(
        *[(F.grouping(c) == 0).alias(name) for name, c in shown.items()],
        F.sum("items_cnt").alias("items_cnt"), F.sum("_order").alias("_order"), F.sum("_marked").alias("_marked"), F.sum("revenue").alias("revenue"),
    ).where("items_cnt IS NOT NULL").select(
        *shown, *dims, "items_cnt", F.when(F.col("by_category"), F.col("_order")).otherwise(F.col("_marked")).alias("orders_cnt"),
        F.col("revenue").cast("decimal(22,2)").alias("revenue"))


SALES_CUBE_SQL = """
WITH i AS (SELECT * FROM order_items WHERE ingest_date = (SELECT max(ingest_date) FROM order_items)),
o AS (SELECT order_id, date_trunc('month', min(order_purchase_ts))::DATE AS purchase_month, min(customer_id) AS customer_id
      FROM shop_orders WHERE ingest_date = (SELECT max(ingest_date) FROM shop_orders) GROUP BY order_id),
c AS (SELECT customer_id, min(customer_state) AS customer_state FROM customers
      WHERE ingest_date = (SELECT max(ingest_date) FROM customers) GROUP BY customer_id),
p AS (SELECT product_id, min(product_category_name) AS cat FROM products
      WHERE ingest_date = (SELECT max(ingest_date) FROM products) GROUP BY product_id),
t AS (SELECT product_category_name AS cat, min(product_category_name_english) AS en FROM category_translation
      WHERE ingest_date = (SELECT max(ingest_date) FROM category_translation) GROUP BY product_category_name),
f AS (SELECT purchase_month, coalesce(en, p.cat, 'unknown') AS category, customer_state, order_id, price
      FROM i LEFT JOIN o USING (order_id) LEFT JOIN c USING (customer_id) LEFT JOIN p USING (product_id) LEFT JOIN t ON t.cat = p.cat)
SELECT grouping(purchase_month) = 0 AS by_month, grouping(category) = 0 AS by_category, grouping(customer_state) = 0 AS by_state,
       purchase_month, category, customer_state, count(*) AS items_cnt, count(DISTINCT order_id) AS orders_cnt,
       sum(price)::DECIMAL(22,2) AS revenue
FROM f GROUP BY CUBE (purchase_month, category, customer_state) HAVING count(*) > 0
"""
