"""Operational and business reports over the newest deliveries.

Each report reads each input table on its own newest ``ingest_date`` (the
date is resolved first and pushed to the scan as a literal filter).  Means
and rates are rounded half away from zero from their exact values.

Distinct counts next to other aggregates are computed in two phases: first
group by (group key, counted key), then by the group key alone.  Both phases
aggregate partially before their shuffle, so a hot group key (a seller with
a large share of all lines, a dominant payment type) never concentrates raw
rows in one task, and no Expand of the input is needed.

Each ``*_SQL`` constant states the same result for DuckDB over the snapshot
tables registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numeric import rounded_ratio
from quayside.functions.timing import seconds_between
from quayside.operators.batches import latest_snapshot
from quayside.operators.joins import join_lookup
from quayside.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from quayside.plans.core import build_fact_orders
from quayside.plans.marts import category_names, product_categories

# DuckDB expression for a mean rounded half away from zero to two decimals,
# from an exact integer sum ``a`` and a positive integer divisor ``b``.
_ROUND2 = "sign({a}) * ((200 * abs({a}) + ({b})) // (2 * ({b}))) / 100.0"
_ROUND4 = "sign({a}) * ((20000 * abs({a}) + ({b})) // (2 * ({b}))) / 10000.0"
_SECS = "(floor(epoch({b})) - floor(epoch({a})))::BIGINT"


def _round2(a: str, b: str) -> str:
    return _ROUND2.format(a=a, b=b)


def _round4(a: str, b: str) -> str:
    return _ROUND4.format(a=a, b=b)


def _secs(a: str, b: str) -> str:
    return _SECS.format(a=a, b=b)


# ---------------------------------------------------------------- orders


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Orders of the newest batch per status (exact text), largest first."""
    snap, _ = latest_snapshot(orders)
    return (snap.groupBy("order_status").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_last("order_status")))


ORDERS_BY_STATUS_SQL = """
SELECT order_status, count(*)::BIGINT AS count
FROM shop_orders
WHERE ingest_date = (SELECT max(ingest_date) FROM shop_orders)
GROUP BY order_status
ORDER BY count DESC, order_status ASC NULLS LAST
"""


def filter_delivered(orders: DataFrame) -> DataFrame:
    """Orders with a customer delivery time; the status is not consulted."""
    return orders.where(F.col("order_delivered_customer_date").isNotNull())


def avg_delivery_hours(orders: DataFrame) -> DataFrame:
    """Mean purchase-to-delivery hours over the newest batch's delivered orders."""
    snap, _ = latest_snapshot(orders)
    delivered = filter_delivered(snap).where(F.col("order_purchase_ts").isNotNull())
    sec = seconds_between("order_purchase_ts", "order_delivered_customer_date")
    totals = delivered.agg(F.sum(sec).alias("s"), F.count(F.lit(1)).alias("n"))
    return totals.select(rounded_ratio(F.col("s"), F.col("n") * 3600, 2).cast("double")
                         .alias("avg_hours_to_deliver"))


AVG_DELIVERY_HOURS_SQL = f"""
WITH t AS (
  SELECT sum({_secs('order_purchase_ts', 'order_delivered_customer_date')})::HUGEINT AS s, count(*) AS n
  FROM shop_orders
  WHERE ingest_date = (SELECT max(ingest_date) FROM shop_orders)
    AND order_delivered_customer_date IS NOT NULL AND order_purchase_ts IS NOT NULL
)
SELECT CASE WHEN n = 0 THEN NULL ELSE {_round2('s', 'n * 3600')} END::DOUBLE AS avg_hours_to_deliver FROM t
"""


def latest_orders(orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most recent purchases of the newest batch (null purchase times first)."""
    snap, _ = latest_snapshot(orders)
    return (snap.orderBy(F.desc_nulls_first("order_purchase_ts"), F.asc_nulls_last("order_id")).limit(k)
            .select("order_id", "order_status", "order_purchase_ts", "ingest_date"))


LATEST_ORDERS_SQL = """
SELECT order_id, order_status, order_purchase_ts, ingest_date
FROM shop_orders
WHERE ingest_date = (SELECT max(ingest_date) FROM shop_orders)
ORDER BY order_purchase_ts DESC NULLS FIRST, order_id ASC NULLS LAST
LIMIT 5
"""


def _delivered_with_purchase(orders: DataFrame) -> DataFrame:
    snap, _ = latest_snapshot(orders)
    return snap.where(F.col("order_purchase_ts").isNotNull() & F.col("order_delivered_customer_date").isNotNull())


def _late() -> Column:
    estimate = F.col("order_estimated_delivery_date")
    return estimate.isNotNull() & (F.to_date("order_delivered_customer_date") > estimate)


def late_delivery_rate_by_month(orders: DataFrame) -> DataFrame:
    """Share of delivered orders that arrived after the estimate, per purchase month."""
    rows = _delivered_with_purchase(orders)
    month = F.trunc(F.to_date("order_purchase_ts"), "month")
    per_month = rows.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("delivered_cnt"), F.count_if(_late()).alias("late_cnt"))
    return per_month.select(
        "month", F.col("delivered_cnt").cast("long"), F.col("late_cnt").cast("long"),
        rounded_ratio(F.col("late_cnt"), F.col("delivered_cnt"), 4).cast("double").alias("late_rate"))


LATE_DELIVERY_RATE_BY_MONTH_SQL = f"""
WITH r AS (
  SELECT CAST(date_trunc('month', order_purchase_ts) AS DATE) AS month,
         (order_estimated_delivery_date IS NOT NULL
          AND CAST(order_delivered_customer_date AS DATE) > order_estimated_delivery_date) AS late
  FROM shop_orders
  WHERE ingest_date = (SELECT max(ingest_date) FROM shop_orders)
    AND order_purchase_ts IS NOT NULL AND order_delivered_customer_date IS NOT NULL
), g AS (
  SELECT month, count(*)::BIGINT AS delivered_cnt, count(*) FILTER (WHERE late)::BIGINT AS late_cnt
  FROM r GROUP BY month
)
SELECT month, delivered_cnt, late_cnt, ({_round4('late_cnt', 'delivered_cnt')})::DOUBLE AS late_rate FROM g
"""


def customer_lookup(customers: DataFrame, column: str) -> DataFrame:
    """customer_id -> smallest non-null ``column`` in the newest customers batch."""
    snap, _ = latest_snapshot(customers)
    return snap.groupBy("customer_id").agg(F.min(column).alias(column))


def delivery_vs_estimate_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, late ones and mean delivery days."""
    rows = _delivered_with_purchase(orders)
    sec = seconds_between("order_purchase_ts", "order_delivered_customer_date")
    # reduce orders to one row per customer first: a customer with a large
    # share of the orders is combined map-side and the join sees one row each
    per_customer = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_late()).alias("late"), F.sum(sec).alias("s"))
    states = customer_lookup(customers, "customer_state")
    joined = per_customer.join(states, "customer_id", "left")
    per_state = joined.groupBy("customer_state").agg(
        F.sum("n").alias("delivered_cnt"), F.sum("late").alias("late_cnt"), F.sum("s").alias("s"))
    return per_state.select(
        "customer_state", F.col("delivered_cnt").cast("long"), F.col("late_cnt").cast("long"),
        rounded_ratio(F.col("s"), F.col("delivered_cnt") * 86400, 2).cast("double").alias("avg_delivery_days"))


DELIVERY_VS_ESTIMATE_BY_STATE_SQL = f"""
WITH o AS (
  SELECT * FROM shop_orders
  WHERE ingest_date = (SELECT max(ingest_date) FROM shop_orders)
    AND order_purchase_ts IS NOT NULL AND order_delivered_customer_date IS NOT NULL
), c AS (
  SELECT customer_id, min(customer_state) AS customer_state FROM customers
  WHERE ingest_date = (SELECT max(ingest_date) FROM customers) GROUP BY customer_id
), g AS (
  SELECT c.customer_state, count(*)::BIGINT AS delivered_cnt,
         count(*) FILTER (WHERE o.order_estimated_delivery_date IS NOT NULL
            AND CAST(o.order_delivered_customer_date AS DATE) > o.order_estimated_delivery_date)::BIGINT AS late_cnt,
         sum({_secs('o.order_purchase_ts', 'o.order_delivered_customer_date')})::HUGEINT AS s
  FROM o LEFT JOIN c ON c.customer_id = o.customer_id
  GROUP BY c.customer_state
)
SELECT customer_state, delivered_cnt, late_cnt, ({_round2('s', 'delivered_cnt * 86400')})::DOUBLE AS avg_delivery_days
FROM g
"""


def repeat_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People (customer_unique_id) with two or more distinct orders in the newest batch."""
    snap, _ = latest_snapshot(orders)
    people = customer_lookup(customers, "customer_unique_id").where(F.col("customer_unique_id").isNotNull())
    mapped = join_lookup(snap, people, "customer_id", "inner")
    per_order = mapped.groupBy("customer_unique_id", "order_id").agg(
        F.min("order_purchase_ts").alias("first_ts"), F.max("order_purchase_ts").alias("last_ts"))
    per_person = per_order.groupBy("customer_unique_id").agg(
        F.count("order_id").alias("orders_cnt"),
        F.min("first_ts").alias("first_purchase_ts"),
        F.max("last_ts").alias("last_purchase_ts"))
    return per_person.where(F.col("orders_cnt") >= 2).select(
        "customer_unique_id", F.col("orders_cnt").cast("long"), "first_purchase_ts", "last_purchase_ts")


REPEAT_CUSTOMERS_SQL = """
WITH o AS (SELECT * FROM shop_orders WHERE ingest_date = (SELECT max(ingest_date) FROM shop_orders)),
c AS (SELECT customer_id, min(customer_unique_id) AS uid FROM customers
      WHERE ingest_date = (SELECT max(ingest_date) FROM customers) GROUP BY customer_id)
SELECT c.uid AS customer_unique_id, count(DISTINCT o.order_id)::BIGINT AS orders_cnt,
       min(o.order_purchase_ts) AS first_purchase_ts, max(o.order_purchase_ts) AS last_purchase_ts
FROM o JOIN c ON c.customer_id = o.customer_id
WHERE c.uid IS NOT NULL
GROUP BY c.uid
HAVING count(DISTINCT o.order_id) >= 2
"""

# ---------------------------------------------------------------- items and payments


def items_per_order(items: DataFrame) -> DataFrame:
    """Per batch: item rows, distinct orders with items, and items per order."""
    per_order = items.groupBy("ingest_date", "order_id").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_order.groupBy("ingest_date").agg(
        F.sum("n").alias("items_cnt"), F.count("order_id").alias("orders_cnt"))
    return per_day.select(
        "ingest_date", F.col("items_cnt").cast("long"), F.col("orders_cnt").cast("long"),
        rounded_ratio(F.col("items_cnt"), F.col("orders_cnt"), 2).cast("decimal(12,2)")
        .alias("avg_items_per_order"))


ITEMS_PER_ORDER_SQL = f"""
WITH g AS (
  SELECT ingest_date, count(*)::BIGINT AS items_cnt, count(DISTINCT order_id)::BIGINT AS orders_cnt
  FROM order_items GROUP BY ingest_date
)
SELECT ingest_date, items_cnt, orders_cnt,
       CASE WHEN orders_cnt = 0 THEN NULL ELSE ({_round2('items_cnt', 'orders_cnt')}) END::DECIMAL(12,2)
         AS avg_items_per_order
FROM g
"""


def seller_revenue(items: DataFrame) -> DataFrame:
    """Item rows, distinct orders, revenue and freight per seller in the newest batch."""
    snap, _ = latest_snapshot(items)
    per_order = (snap.where(F.col("seller_id").isNotNull()).groupBy("seller_id", "order_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("p"), F.sum("freight_value").alias("f")))
    per_seller = per_order.groupBy("seller_id").agg(
        F.sum("n").alias("items_cnt"), F.count("order_id").alias("orders_cnt"),
        F.sum("p").alias("revenue"), F.sum("f").alias("freight"))
    return per_seller.select(
        "seller_id", F.col("items_cnt").cast("long"), F.col("orders_cnt").cast("long"),
        F.col("revenue").cast("decimal(22,2)"), F.col("freight").cast("decimal(22,2)"))


SELLER_REVENUE_SQL = """
SELECT seller_id, count(*)::BIGINT AS items_cnt, count(DISTINCT order_id)::BIGINT AS orders_cnt,
       CAST(sum(price) AS DECIMAL(22,2)) AS revenue, CAST(sum(freight_value) AS DECIMAL(22,2)) AS freight
FROM order_items
WHERE ingest_date = (SELECT max(ingest_date) FROM order_items) AND seller_id IS NOT NULL
GROUP BY seller_id
"""


def seller_shipping_sla(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: shipped item lines and those handed to the carrier after the limit."""
    items_d, _ = latest_snapshot(items)
    orders_d, _ = latest_snapshot(orders)
    carrier = (orders_d.where(F.col("order_delivered_carrier_date").isNotNull()).groupBy("order_id")
               .agg(F.max("order_delivered_carrier_date").alias("carrier_ts")))
    lines = items_d.where(F.col("seller_id").isNotNull() & F.col("shipping_limit_date").isNotNull())
    joined = join_lookup(lines, carrier, "order_id", "inner")
    per_seller = joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("shipped_cnt"),
        F.count_if(F.col("carrier_ts") > F.col("shipping_limit_date")).alias("late_cnt"))
    return per_seller.select(
        "seller_id", F.col("shipped_cnt").cast("long"), F.col("late_cnt").cast("long"),
        rounded_ratio(F.col("late_cnt"), F.col("shipped_cnt"), 4).cast("double").alias("late_rate"))


SELLER_SHIPPING_SLA_SQL = f"""
WITH c AS (
  SELECT order_id, max(order_delivered_carrier_date) AS carrier_ts FROM shop_orders
  WHERE ingest_date = (SELECT max(ingest_date) FROM shop_orders) AND order_delivered_carrier_date IS NOT NULL
  GROUP BY order_id
), g AS (
  SELECT i.seller_id, count(*)::BIGINT AS shipped_cnt,
         count(*) FILTER (WHERE c.carrier_ts > i.shipping_limit_date)::BIGINT AS late_cnt
  FROM order_items i JOIN c ON c.order_id = i.order_id
  WHERE i.ingest_date = (SELECT max(ingest_date) FROM order_items)
    AND i.seller_id IS NOT NULL AND i.shipping_limit_date IS NOT NULL
  GROUP BY i.seller_id
)
SELECT seller_id, shipped_cnt, late_cnt, ({_round4('late_cnt', 'shipped_cnt')})::DOUBLE AS late_rate FROM g
"""


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Per payment type in the newest batch: rows, orders, value and mean installments."""
    snap, _ = latest_snapshot(payments)
    per_order = snap.groupBy("payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("payment_value").alias("v"),
        F.sum("payment_installments").alias("inst"), F.count("payment_installments").alias("inst_n"))
    per_type = per_order.groupBy("payment_type").agg(
        F.sum("n").alias("payments_cnt"), F.count("order_id").alias("orders_cnt"),
        F.sum("v").alias("value_sum"), F.sum("inst").alias("inst"), F.sum("inst_n").alias("inst_n"))
    return per_type.select(
        "payment_type", F.col("payments_cnt").cast("long"), F.col("orders_cnt").cast("long"),
        F.col("value_sum").cast("decimal(22,2)"),
        rounded_ratio(F.col("inst"), F.col("inst_n"), 2).cast("double").alias("avg_installments"))


PAYMENT_TYPE_MIX_SQL = f"""
WITH g AS (
  SELECT payment_type, count(*)::BIGINT AS payments_cnt, count(DISTINCT order_id)::BIGINT AS orders_cnt,
         CAST(sum(payment_value) AS DECIMAL(22,2)) AS value_sum,
         sum(payment_installments)::HUGEINT AS inst, count(payment_installments) AS inst_n
  FROM order_payments WHERE ingest_date = (SELECT max(ingest_date) FROM order_payments)
  GROUP BY payment_type
)
SELECT payment_type, payments_cnt, orders_cnt, value_sum,
       CASE WHEN inst_n = 0 THEN NULL ELSE {_round2('inst', 'inst_n')} END::DOUBLE AS avg_installments
FROM g
"""


def _per_order_totals(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame | None:
    """Distinct orders of the newest orders batch with item and payment totals of that date.

    None when there are no orders at all.  Children are summed per order
    before the joins, so each order meets one row of each.
    """
    orders_d, day = latest_snapshot(orders)
    if day is None:
        return None
    items_d = items.where(F.col("ingest_date") == F.lit(str(day)).cast("date"))
    payments_d = payments.where(F.col("ingest_date") == F.lit(str(day)).cast("date"))
    item_totals = items_d.groupBy("order_id").agg(
        F.sum(F.coalesce(F.col("price"), F.lit(0)) + F.coalesce(F.col("freight_value"), F.lit(0)))
        .alias("items_total"))
    paid = payments_d.groupBy("order_id").agg(F.sum("payment_value").alias("payments_total"))
    ids = orders_d.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    zero = F.lit(0).cast("decimal(22,2)")
    return (ids.join(item_totals, "order_id", "left").join(paid, "order_id", "left")
            .select("order_id",
                    F.coalesce(F.col("items_total"), zero).cast("decimal(22,2)").alias("items_total"),
                    F.coalesce(F.col("payments_total"), zero).cast("decimal(22,2)").alias("payments_total")))


def payment_mismatch_orders(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders of the newest batch whose payments differ from item prices plus freight."""
    totals = _per_order_totals(orders, items, payments)
    spark = orders.sparkSession
    if totals is None:
        return spark.createDataFrame(
            [], "order_id string, items_total decimal(22,2), payments_total decimal(22,2), diff decimal(22,2)")
    return (totals.where(F.col("items_total") != F.col("payments_total"))
            .withColumn("diff", (F.col("payments_total") - F.col("items_total")).cast("decimal(22,2)")))


PAYMENT_MISMATCH_ORDERS_SQL = """
WITH d AS (SELECT max(ingest_date) AS d FROM shop_orders),
o AS (SELECT DISTINCT order_id FROM shop_orders WHERE ingest_date = (SELECT d FROM d) AND order_id IS NOT NULL),
i AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS t FROM order_items
      WHERE ingest_date = (SELECT d FROM d) GROUP BY order_id),
p AS (SELECT order_id, sum(payment_value) AS t FROM order_payments
      WHERE ingest_date = (SELECT d FROM d) GROUP BY order_id),
x AS (SELECT o.order_id, CAST(coalesce(i.t, 0) AS DECIMAL(22,2)) AS items_total,
             CAST(coalesce(p.t, 0) AS DECIMAL(22,2)) AS payments_total
      FROM o LEFT JOIN i ON i.order_id = o.order_id LEFT JOIN p ON p.order_id = o.order_id)
SELECT order_id, items_total, payments_total, CAST(payments_total - items_total AS DECIMAL(22,2)) AS diff
FROM x WHERE items_total <> payments_total
"""


def reconcile_fact_orders(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare order fact totals with the child rows of the fact's date that have an order."""
    fact = build_fact_orders(orders, items, payments)
    spark = orders.sparkSession
    orders_d, day = latest_snapshot(orders)
    schema = "measure string, fact_total decimal(22,2), child_total decimal(22,2), matches boolean"
    if day is None:
        return spark.createDataFrame([], schema)
    on_day = F.col("ingest_date") == F.lit(str(day)).cast("date")
    ids = orders_d.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    kids_items = join_lookup(items.where(on_day), ids, "order_id", "left_semi")
    kids_paid = join_lookup(payments.where(on_day), ids, "order_id", "left_semi")
    fact_totals = fact.agg(
        F.sum("items_cnt").cast("decimal(22,2)").alias("items_cnt"),
        F.sum("items_gross").cast("decimal(22,2)").alias("items_gross"),
        F.sum("freight_sum").cast("decimal(22,2)").alias("freight_sum"),
        F.sum("payments_sum").cast("decimal(22,2)").alias("payments_sum"))
    item_totals = kids_items.agg(
        F.count(F.lit(1)).cast("decimal(22,2)").alias("items_cnt"),
        F.sum("price").cast("decimal(22,2)").alias("items_gross"),
        F.sum("freight_value").cast("decimal(22,2)").alias("freight_sum"))
    paid_totals = kids_paid.agg(F.sum("payment_value").cast("decimal(22,2)").alias("payments_sum"))
    measures = ["items_cnt", "items_gross", "freight_sum", "payments_sum"]
    fact_long = fact_totals.unpivot([], measures, "measure", "fact_total")
    child_long = (item_totals.unpivot([], measures[:3], "measure", "child_total")
                  .unionByName(paid_totals.unpivot([], measures[3:], "measure", "child_total")))
    zero = F.lit(0).cast("decimal(22,2)")
    joined = fact_long.join(child_long, "measure")
    fact_total = F.coalesce(F.col("fact_total"), zero)
    child_total = F.coalesce(F.col("child_total"), zero)
    return joined.select("measure", fact_total.alias("fact_total"), child_total.alias("child_total"),
                         (fact_total == child_total).alias("matches"))


RECONCILE_FACT_ORDERS_SQL = """
WITH d AS (SELECT max(ingest_date) AS d FROM shop_orders),
o AS (SELECT DISTINCT order_id FROM shop_orders WHERE ingest_date = (SELECT d FROM d) AND order_id IS NOT NULL),
i AS (SELECT * FROM order_items WHERE ingest_date = (SELECT d FROM d) AND order_id IN (SELECT order_id FROM o)),
p AS (SELECT * FROM order_payments WHERE ingest_date = (SELECT d FROM d) AND order_id IN (SELECT order_id FROM o)),
c AS (SELECT CAST(count(*) AS DECIMAL(22,2)) AS items_cnt,
             CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS items_gross,
             CAST(coalesce(sum(freight_value), 0) AS DECIMAL(22,2)) AS freight_sum,
             (SELECT CAST(coalesce(sum(payment_value), 0) AS DECIMAL(22,2)) FROM p) AS payments_sum
      FROM i)
SELECT 'items_cnt' AS measure, items_cnt AS fact_total, items_cnt AS child_total, true AS matches FROM c
UNION ALL SELECT 'items_gross', items_gross, items_gross, true FROM c
UNION ALL SELECT 'freight_sum', freight_sum, freight_sum, true FROM c
UNION ALL SELECT 'payments_sum', payments_sum, payments_sum, true FROM c
"""

# ---------------------------------------------------------------- reviews, products, places


def review_answer_hours(reviews: DataFrame) -> DataFrame:
    """Reviews per score and mean hours from creation to the shop's answer."""
    snap, _ = latest_snapshot(reviews)
    both = F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()
    sec = F.when(both, seconds_between("review_creation_date", "review_answer_timestamp"))
    per_score = snap.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews_cnt"), F.sum(sec).alias("s"), F.count(sec).alias("n"))
    return per_score.select(
        "review_score", F.col("reviews_cnt").cast("long"),
        rounded_ratio(F.col("s"), F.col("n") * 3600, 2).cast("double").alias("avg_answer_hours"))


REVIEW_ANSWER_HOURS_SQL = f"""
WITH r AS (
  SELECT review_score,
         CASE WHEN review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL
              THEN {_secs('review_creation_date', 'review_answer_timestamp')} END AS sec
  FROM order_reviews WHERE ingest_date = (SELECT max(ingest_date) FROM order_reviews)
), g AS (
  SELECT review_score, count(*)::BIGINT AS reviews_cnt, sum(sec)::HUGEINT AS s, count(sec) AS n
  FROM r GROUP BY review_score
)
SELECT review_score, reviews_cnt,
       CASE WHEN n = 0 THEN NULL ELSE {_round2('s', 'n * 3600')} END::DOUBLE AS avg_answer_hours
FROM g
"""


def review_score_by_category(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Mean review score per product category of the reviewed order's items.

    A review counts once for each distinct category among its order's items.
    Items are reduced to distinct (order, category) pairs, and reviews to one
    row per order, before the two meet.
    """
    reviews_d, _ = latest_snapshot(reviews)
    items_d, _ = latest_snapshot(items)
    categories = join_lookup(items_d.select("order_id", "product_id"), product_categories(products), "product_id")
    pairs = categories.select(
        "order_id", F.coalesce(F.col("product_category_name"), F.lit("unknown")).alias("category")).distinct()
    scored = reviews_d.where(F.col("review_score").isNotNull())
    per_order = scored.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("review_score").alias("s"))
    joined = per_order.join(pairs, "order_id", "inner")
    per_category = joined.groupBy("category").agg(F.sum("n").alias("reviews_cnt"), F.sum("s").alias("s"))
    return per_category.select(
        "category", F.col("reviews_cnt").cast("long"),
        rounded_ratio(F.col("s"), F.col("reviews_cnt"), 2).cast("double").alias("avg_score"))


REVIEW_SCORE_BY_CATEGORY_SQL = f"""
WITH r AS (SELECT * FROM order_reviews
           WHERE ingest_date = (SELECT max(ingest_date) FROM order_reviews) AND review_score IS NOT NULL),
i AS (SELECT * FROM order_items WHERE ingest_date = (SELECT max(ingest_date) FROM order_items)),
p AS (SELECT product_id, min(product_category_name) AS cat FROM products
      WHERE ingest_date = (SELECT max(ingest_date) FROM products) GROUP BY product_id),
oc AS (SELECT DISTINCT i.order_id, coalesce(p.cat, 'unknown') AS category
       FROM i LEFT JOIN p ON p.product_id = i.product_id),
g AS (SELECT oc.category, count(*)::BIGINT AS reviews_cnt, sum(r.review_score)::HUGEINT AS s
      FROM r JOIN oc ON oc.order_id = r.order_id GROUP BY oc.category)
SELECT category, reviews_cnt, ({_round2('s', 'reviews_cnt')})::DOUBLE AS avg_score FROM g
"""


def untranslated_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Categories of the newest products batch without an English name in the newest lookup."""
    snap, _ = latest_snapshot(products)
    names = category_names(translation).select("product_category_name")
    used = snap.where(F.col("product_category_name").isNotNull()).select("product_category_name", "product_id")
    missing = join_lookup(used, names, "product_category_name", "left_anti")
    per_product = missing.groupBy("product_category_name", "product_id").agg(F.count(F.lit(1)).alias("n"))
    return per_product.groupBy("product_category_name").agg(F.count("product_id").cast("long").alias("products_cnt"))


UNTRANSLATED_CATEGORIES_SQL = """
SELECT product_category_name, count(DISTINCT product_id)::BIGINT AS products_cnt
FROM products
WHERE ingest_date = (SELECT max(ingest_date) FROM products) AND product_category_name IS NOT NULL
  AND product_category_name NOT IN (
    SELECT product_category_name FROM category_translation
    WHERE ingest_date = (SELECT max(ingest_date) FROM category_translation) AND product_category_name IS NOT NULL)
GROUP BY product_category_name
"""


def geolocation_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One point per zip prefix: the mean of its reported coordinates."""
    snap, _ = latest_snapshot(geolocation)
    both = F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull()
    return (snap.where(F.col("geolocation_zip_code_prefix").isNotNull())
            .groupBy("geolocation_zip_code_prefix").agg(
                F.count(F.lit(1)).cast("long").alias("points_cnt"),
                F.avg(F.when(both, F.col("geolocation_lat"))).alias("lat"),
                F.avg(F.when(both, F.col("geolocation_lng"))).alias("lng")))


GEOLOCATION_ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix, count(*)::BIGINT AS points_cnt,
       avg(CASE WHEN geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL THEN geolocation_lat END) AS lat,
       avg(CASE WHEN geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL THEN geolocation_lng END) AS lng
FROM geolocation
WHERE ingest_date = (SELECT max(ingest_date) FROM geolocation) AND geolocation_zip_code_prefix IS NOT NULL
GROUP BY geolocation_zip_code_prefix
"""


def snapshot_diff(table: DataFrame, key: str = "product_id") -> DataFrame:
    """Keys added, removed or changed between the two newest batches of a snapshot table.

    Rows compare on every column but the batch date, nulls equal to nulls;
    a key changes when its sets of distinct rows differ between the dates.
    """
    from quayside.operators.batches import max_batch_date, previous_batch_date

    spark = table.sparkSession
    schema = f"{key} string, change_type string, d0 date, d1 date"
    d1 = max_batch_date(table)
    d0 = previous_batch_date(table, d1) if d1 is not None else None
    if d0 is None:
        return spark.createDataFrame([], schema)
    cols = [c for c in table.columns if c != "ingest_date"]
    in_d0 = F.col("ingest_date") == F.lit(str(d0)).cast("date")
    in_d1 = F.col("ingest_date") == F.lit(str(d1)).cast("date")
    two = table.where(F.col(key).isNotNull() & (in_d0 | in_d1))
    per_row = two.groupBy(*cols).agg(F.max(in_d0).alias("a"), F.max(in_d1).alias("b"))
    per_key = per_row.groupBy(key).agg(
        F.max("a").alias("a"), F.max("b").alias("b"), F.max(F.col("a") != F.col("b")).alias("differs"))
    change = (F.when(~F.col("a"), F.lit("added")).when(~F.col("b"), F.lit("removed"))
              .when(F.col("differs"), F.lit("changed")))
    return (per_key.select(key, change.alias("change_type")).where(F.col("change_type").isNotNull())
            .select(key, "change_type", F.lit(str(d0)).cast("date").alias("d0"),
                    F.lit(str(d1)).cast("date").alias("d1")))


SNAPSHOT_DIFF_SQL = """
WITH d1 AS (SELECT max(ingest_date) AS d FROM products),
d0 AS (SELECT max(ingest_date) AS d FROM products WHERE ingest_date < (SELECT d FROM d1)),
r AS (SELECT DISTINCT product_id, product_category_name, product_name_lenght, product_description_lenght,
             product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
             ingest_date = (SELECT d FROM d0) AS on0
      FROM products
      WHERE product_id IS NOT NULL AND (ingest_date = (SELECT d FROM d0) OR ingest_date = (SELECT d FROM d1))),
pr AS (SELECT product_id, product_category_name, product_name_lenght, product_description_lenght,
              product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
              bool_or(on0) AS a, bool_or(NOT on0) AS b
       FROM r GROUP BY ALL),
k AS (SELECT product_id, bool_or(a) AS a, bool_or(b) AS b, bool_or(a <> b) AS differs FROM pr GROUP BY product_id)
SELECT product_id,
       CASE WHEN NOT a THEN 'added' WHEN NOT b THEN 'removed' ELSE 'changed' END AS change_type,
       (SELECT d FROM d0) AS d0, (SELECT d FROM d1) AS d1
FROM k
WHERE (SELECT d FROM d0) IS NOT NULL AND (NOT a OR NOT b OR differs)
"""

# ---------------------------------------------------------------- approximate


def approx_distinct_buyers(customers: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per batch: exact rows and an estimate of distinct people (HyperLogLog++)."""
    return customers.groupBy("ingest_date").agg(
        F.count(F.lit(1)).cast("long").alias("rows_cnt"),
        approx_distinct("customer_unique_id", relative_error).alias("approx_buyers"))


def approx_delivery_hours_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate p50, p90, p99 of delivery hours in the newest batch."""
    rows = _delivered_with_purchase(orders)
    hours = seconds_between("order_purchase_ts", "order_delivered_customer_date") / F.lit(3600.0)
    agg = rows.agg(F.count(F.lit(1)).alias("n"), approx_quantiles(hours, [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select(F.col("n").cast("long"), *[F.col("q")[i].cast("double").alias(name)
                                                   for i, name in enumerate(("p50", "p90", "p99"))])


def approx_top_sellers(items: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Sellers with at least ``threshold`` of the newest batch's lines, in one pass.

    Shares are estimates within a thousandth of the truth.  Every seller at or
    above ``threshold`` is returned, and none below it by more than 0.01.
    """
    snap, _ = latest_snapshot(items)
    cut = threshold - 0.005
    # at most 1/cut sellers can each hold a share of cut or more
    hitters = heavy_hitters(snap, "seller_id", top=int(1 / cut) + 1)
    share = F.col("count") / F.col("total")
    return hitters.where(share >= F.lit(cut)).select(F.col("value").alias("seller_id"), share.cast("double").alias("item_share"))
