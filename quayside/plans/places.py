"""Where orders flow and how places are spelled.

Both jobs read each table on its own newest delivery.  Lookups (a seller's
state, an order's customer, a customer's state) are first reduced to one row
per key, and the item lines are reduced to one row per (order, seller) before
any join, so a seller or order with a large share of the lines is combined
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.batches import latest_snapshot
from quayside.operators.joins import join_lookup


def city_variants(rows: DataFrame, state: str, city: str) -> DataFrame:
    """Per state, city names spelled in more than one way in the newest delivery of ``rows``.

    Names that differ in case, accents or surrounding spaces only are one name.
    One row per (state, name) with at least two distinct raw spellings:
    city_key, the first trimmed spelling in binary order; spellings, the number
    of distinct raw texts; rows_cnt, the rows carrying any of them.  Rows with a
    null city are left out.
    """
    snap, _ = latest_snapshot(rows)
    per_spelling = snap.where(F.col(city).isNotNull()).groupBy(state, city).agg(F.count(F.lit(1)).alias("n"))
    name = F.collate(F.trim(city), "UNICODE_CI_AI")
    per_name = per_spelling.groupBy(state, name.alias("name")).agg(
        F.min(F.trim(city)).alias("city_key"), F.count(F.lit(1)).cast("long").alias("spellings"),
        F.sum("n").cast("long").alias("rows_cnt"))
    return per_name.where(F.col("spellings") >= 2).drop("name")


def customer_city_variants(customers: DataFrame) -> DataFrame:
    """City spellings per customer state in the newest customers delivery."""
    return city_variants(customers, "customer_state", "customer_city")


def seller_city_variants(sellers: DataFrame) -> DataFrame:
    """City spellings per seller state in the newest sellers delivery."""
    return city_variants(sellers, "seller_state", "seller_city")


def _city_variants_sql(table: str, state: str, city: str) -> str:
    return f"""
SELECT {state}, min(trim({city})) AS city_key, count(DISTINCT {city})::BIGINT AS spellings, count(*)::BIGINT AS rows_cnt
FROM {table}
WHERE ingest_date = (SELECT max(ingest_date) FROM {table}) AND {city} IS NOT NULL
GROUP BY {state}, lower(strip_accents(trim({city})))
HAVING count(DISTINCT {city}) >= 2
"""


CUSTOMER_CITY_VARIANTS_SQL = _city_variants_sql("customers", "customer_state", "customer_city")
SELLER_CITY_VARIANTS_SQL = _city_variants_sql("sellers", "seller_state", "seller_city")


def seller_customer_state_flows(items: DataFrame, orders: DataFrame, customers: DataFrame,
                                sellers: DataFrame) -> DataFrame:
    """Orders, item lines and revenue per (seller state, customer state) pair.

    Item lines with a seller and an order count.  A seller's state is the
    smallest non-null state among its sellers rows, an order's customer the
    smallest customer_id among its orders rows, a customer's state the
    smallest non-null state among its customers rows; missing links give a
    null state.  orders_cnt counts distinct orders per pair.
    """
    items_d, _ = latest_snapshot(items)
    lines = (items_d.where(F.col("seller_id").isNotNull() & F.col("order_id").isNotNull())
             .groupBy("order_id", "seller_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("revenue")))
    seller_states = (latest_snapshot(sellers)[0].groupBy("seller_id")
                     .agg(F.min("seller_state").alias("seller_state")))
    order_customer = (latest_snapshot(orders)[0].where(F.col("order_id").isNotNull()).groupBy("order_id")
                      .agg(F.min("customer_id").alias("customer_id")))
    customer_states = (latest_snapshot(customers)[0].groupBy("customer_id")
                       .agg(F.min("customer_state").alias("customer_state")))
    joined = join_lookup(lines, seller_states, "seller_id").join(order_customer, "order_id", "left")
    joined = join_lookup(joined, customer_states, "customer_id")
    per_order = joined.groupBy("seller_state", "customer_state", "order_id").agg(
        F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))
    return per_order.groupBy("seller_state", "customer_state").agg(
        F.count("order_id").cast("long").alias("orders_cnt"),
        F.sum("n").cast("long").alias("items_cnt"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"))


SELLER_CUSTOMER_STATE_FLOWS_SQL = """
WITH i AS (SELECT * FROM order_items WHERE ingest_date = (SELECT max(ingest_date) FROM order_items)
           AND seller_id IS NOT NULL AND order_id IS NOT NULL),
s AS (SELECT seller_id, min(seller_state) AS st FROM sellers
      WHERE ingest_date = (SELECT max(ingest_date) FROM sellers) GROUP BY seller_id),
o AS (SELECT order_id, min(customer_id) AS customer_id FROM shop_orders
      WHERE ingest_date = (SELECT max(ingest_date) FROM shop_orders) AND order_id IS NOT NULL GROUP BY order_id),
c AS (SELECT customer_id, min(customer_state) AS st FROM customers
      WHERE ingest_date = (SELECT max(ingest_date) FROM customers) GROUP BY customer_id)
SELECT s.st AS seller_state, c.st AS customer_state, count(DISTINCT i.order_id)::BIGINT AS orders_cnt,
       count(*)::BIGINT AS items_cnt, CAST(sum(i.price) AS DECIMAL(22,2)) AS revenue
FROM i LEFT JOIN s ON s.seller_id = i.seller_id LEFT JOIN o ON o.order_id = i.order_id
LEFT JOIN c ON c.customer_id = o.customer_id
GROUP BY 1, 2
"""


def delivery_sla_by_seller_state(items: DataFrame, orders: DataFrame, customers: DataFrame,
                                 sellers: DataFrame) -> DataFrame:
    """Delivered orders, late ones and the late rate per (seller state, customer state) pair.

    An order is delivered when one of its newest-delivery rows has both a
    purchase and a customer delivery time, and late when such a row arrived
    (calendar date) after a non-null estimated date.  It counts once for each
    distinct state among the sellers of its item lines; states are resolved as
    in :func:`seller_customer_state_flows`.  late_rate is rounded half away
    from zero to four decimals.
    """
    from quayside.functions.numeric import rounded_ratio

    orders_d, _ = latest_snapshot(orders)
    estimate = F.col("order_estimated_delivery_date")
    late_row = estimate.isNotNull() & (F.to_date("order_delivered_customer_date") > estimate)
    delivered = (orders_d.where(F.col("order_id").isNotNull() & F.col("order_purchase_ts").isNotNull()
                                & F.col("order_delivered_customer_date").isNotNull())
                 .groupBy("order_id").agg(F.max(late_row).alias("late")))
    order_customer = (orders_d.where(F.col("order_id").isNotNull()).groupBy("order_id")
                      .agg(F.min("customer_id").alias("customer_id")))
    items_d, _ = latest_snapshot(items)
    seller_states = (latest_snapshot(sellers)[0].groupBy("seller_id")
                     .agg(F.min("seller_state").alias("seller_state")))
    customer_states = (latest_snapshot(customers)[0].groupBy("customer_id")
                       .agg(F.min("customer_state").alias("customer_state")))
    order_sellers = (items_d.where(F.col("seller_id").isNotNull() & F.col("order_id").isNotNull())
                     .select("order_id", "seller_id").distinct())
    order_states = join_lookup(order_sellers, seller_states, "seller_id").select("order_id", "seller_state").distinct()
    joined = order_states.join(delivered, "order_id", "inner").join(order_customer, "order_id", "left")
    joined = join_lookup(joined, customer_states, "customer_id")
    per_pair = joined.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("delivered_cnt"), F.count_if(F.col("late")).alias("late_cnt"))
    return per_pair.select(
        "seller_state", "customer_state", F.col("delivered_cnt").cast("long"), F.col("late_cnt").cast("long"),
        rounded_ratio(F.col("late_cnt"), F.col("delivered_cnt"), 4).cast("double").alias("late_rate"))


DELIVERY_SLA_BY_SELLER_STATE_SQL = """
WITH o AS (SELECT * FROM shop_orders WHERE ingest_date = (SELECT max(ingest_date) FROM shop_orders)),
dl AS (SELECT order_id,
              bool_or(order_estimated_delivery_date IS NOT NULL
                      AND CAST(order_delivered_customer_date AS DATE) > order_estimated_delivery_date) AS late
       FROM o WHERE order_id IS NOT NULL AND order_purchase_ts IS NOT NULL
         AND order_delivered_customer_date IS NOT NULL GROUP BY order_id),
oc AS (SELECT order_id, min(customer_id) AS customer_id FROM o WHERE order_id IS NOT NULL GROUP BY order_id),
s AS (SELECT seller_id, min(seller_state) AS st FROM sellers
      WHERE ingest_date = (SELECT max(ingest_date) FROM sellers) GROUP BY seller_id),
c AS (SELECT customer_id, min(customer_state) AS st FROM customers
      WHERE ingest_date = (SELECT max(ingest_date) FROM customers) GROUP BY customer_id),
os AS (SELECT DISTINCT i.order_id, s.st AS seller_state FROM order_items i LEFT JOIN s ON s.seller_id = i.seller_id
       WHERE i.ingest_date = (SELECT max(ingest_date) FROM order_items)
         AND i.seller_id IS NOT NULL AND i.order_id IS NOT NULL),
g AS (SELECT os.seller_state, c.st AS customer_state, count(*)::BIGINT AS delivered_cnt,
             count(*) FILTER (WHERE dl.late)::BIGINT AS late_cnt
      FROM os JOIN dl ON dl.order_id = os.order_id LEFT JOIN oc ON oc.order_id = os.order_id
      LEFT JOIN c ON c.customer_id = oc.customer_id
      GROUP BY 1, 2)
SELECT seller_state, customer_state, delivered_cnt, late_cnt,
       (sign(late_cnt) * ((20000 * abs(late_cnt) + delivered_cnt) // (2 * delivered_cnt)) / 10000.0)::DOUBLE
         AS late_rate
FROM g
"""
