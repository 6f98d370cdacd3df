"""Ready-to-run jobs over a folder of delivered snapshot tables.

Each function takes a session and the folder holding the parsed deliveries
(one Parquet dataset per entity: shop_orders, order_items, order_payments,
customers, products, sellers, category_translation, order_reviews,
geolocation) and returns the job's result as a DataFrame.  Jobs that rebuild
CORE tables write them under the session's warehouse folder and return the
table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import fs
from quayside.operators import batches, quality
from quayside.plans import baskets, changes, cohorts, core, distance, forecast, history, marts, places, profiles, reports, risk, sales
from quayside.session import warehouse_root
from quayside.sinks.catalog import describe_columns as describe
from quayside.sources.delivered import read_delivered
from quayside.specs import (
    DIM_CUSTOMERS,
    DIM_PRODUCT,
    DIM_PRODUCTS,
    DIM_SELLER,
    LANDED,
    REFERENCES,
    STAGED,
    BY_DELIVERED,
)

# Day whose deliveries the staging row-count report lists by default.
REPORT_DAY = "2025-12-03"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_delivered(spark, folder, name)


def _core_root(spark: SparkSession) -> str:
    return fs.join(warehouse_root(spark), "core")


# ---------------------------------------------------------------- CORE


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild core.dim_product from the newest products delivery."""
    return core.rebuild_dimension(spark, _t(spark, folder, "products"), DIM_PRODUCT, _core_root(spark))


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild core.dim_seller from the newest sellers delivery."""
    return core.rebuild_dimension(spark, _t(spark, folder, "sellers"), DIM_SELLER, _core_root(spark))


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild core.dim_customers from the newest customers delivery."""
    return core.rebuild_dimension(spark, _t(spark, folder, "customers"), DIM_CUSTOMERS, _core_root(spark))


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild core.dim_products from the newest products delivery."""
    return core.rebuild_dimension(spark, _t(spark, folder, "products"), DIM_PRODUCTS, _core_root(spark))


def _fact_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _t(spark, folder, "shop_orders"), _t(spark, folder, "order_items"), _t(spark, folder, "order_payments")


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild core.fact_orders from the newest orders delivery."""
    return core.rebuild_fact_orders(spark, *_fact_inputs(spark, folder), _core_root(spark))


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild core.fact_order_items, with the dimensions that its numbers lead to."""
    tables = [_t(spark, folder, name) for name in ("shop_orders", "order_items", "products", "sellers")]
    return sales.rebuild_fact_order_items(spark, *tables, _core_root(spark)).fact


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild core.product_history: every version of every product, with its period."""
    return history.rebuild_history(spark, _t(spark, folder, "products"), _core_root(spark), "product_history").versions


# ---------------------------------------------------------------- marts


def orders_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per status and purchase month, from the order fact."""
    return marts.orders_trend(core.build_fact_orders(*_fact_inputs(spark, folder)))


def avg_basket(spark: SparkSession, folder: str) -> DataFrame:
    """Mean items value per order with items, from the order fact."""
    return marts.avg_basket(core.build_fact_orders(*_fact_inputs(spark, folder)))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most sold products of the newest items delivery."""
    return marts.top_products(_t(spark, folder, "order_items"))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Item revenue per (English where possible) category."""
    return marts.revenue_by_category(_t(spark, folder, "order_items"), _t(spark, folder, "products"),
                                     _t(spark, folder, "category_translation"))


# ---------------------------------------------------------------- reports


def sales_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per purchase month as each delivery stated them, with the changes."""
    return history.sales_restatement(_t(spark, folder, "shop_orders"), _t(spark, folder, "order_items"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products found in one order, with their lift over chance."""
    return baskets.products_bought_together(_t(spark, folder, "order_items"))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new customers who bought again in later months."""
    return cohorts.customer_cohort_retention(_t(spark, folder, "shop_orders"), _t(spark, folder, "customers"))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Item sales by purchase month, category and customer state, with every subtotal."""
    return sales.sales_cube(*[_t(spark, folder, name) for name in ("order_items", "shop_orders", "customers", "products", "category_translation")])


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, distinct values and range of every column of every delivery."""
    return profiles.column_profile({s.delivered: _t(spark, folder, s.delivered) for s in STAGED})


def late_delivery_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Risk of arriving after the promised date for the orders of the last 180 days."""
    return risk.late_delivery_risk(*[_t(spark, folder, name) for name in ("shop_orders", "order_items", "customers", "sellers")])


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected weekly item sales per category for eight weeks, beside a trial on the last eight."""
    return forecast.sales_forecast(*[_t(spark, folder, name) for name in ("shop_orders", "order_items", "products")])


def freight_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Freight cost and delivery time per 100 km between seller and customer."""
    return distance.freight_by_distance(
        *[_t(spark, folder, name) for name in ("order_items", "shop_orders", "customers", "sellers", "geolocation")])


def staged_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows added, removed or changed between the two newest deliveries of every staged entity."""
    return changes.staged_snapshot_diff({s: _t(spark, folder, s.delivered) for s in STAGED})


def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of the newest delivery per status (exact text), largest first."""
    return reports.orders_by_status(_t(spark, folder, "shop_orders"))


def items_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery date: item rows, distinct orders with items, and items per order."""
    return reports.items_per_order(_t(spark, folder, "order_items"))


def avg_delivery_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Mean purchase-to-delivery hours of the newest delivery's delivered orders."""
    return reports.avg_delivery_hours(_t(spark, folder, "shop_orders"))


def latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The five most recent purchases of the newest orders delivery."""
    return reports.latest_orders(_t(spark, folder, "shop_orders"))


def late_delivery_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of delivered orders that arrived after their estimate, per purchase month."""
    return reports.late_delivery_rate_by_month(_t(spark, folder, "shop_orders"))


def delivery_vs_estimate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders, late ones and mean delivery days per customer state."""
    return reports.delivery_vs_estimate_by_state(_t(spark, folder, "shop_orders"), _t(spark, folder, "customers"))


def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    """People with two or more orders, resolving per-order customer ids to the person."""
    return reports.repeat_customers(_t(spark, folder, "shop_orders"), _t(spark, folder, "customers"))


def seller_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines, orders, revenue and freight per seller (one seller may hold many lines)."""
    return reports.seller_revenue(_t(spark, folder, "order_items"))


def seller_shipping_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller, shipped lines handed to the carrier after the shipping limit."""
    return reports.seller_shipping_sla(_t(spark, folder, "order_items"), _t(spark, folder, "shop_orders"))


def payment_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Payments, orders, value and mean installments per payment type."""
    return reports.payment_type_mix(_t(spark, folder, "order_payments"))


def payment_mismatch_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose payments do not add up to item prices plus freight."""
    return reports.payment_mismatch_orders(*_fact_inputs(spark, folder))


def reconcile_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact totals against the totals of the child rows that have an order."""
    return reports.reconcile_fact_orders(*_fact_inputs(spark, folder))


def review_answer_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per score and mean hours until the shop answered."""
    return reports.review_answer_hours(_t(spark, folder, "order_reviews"))


def review_score_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Mean review score per product category of the reviewed orders' items."""
    return reports.review_score_by_category(_t(spark, folder, "order_reviews"), _t(spark, folder, "order_items"),
                                            _t(spark, folder, "products"))


def untranslated_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Product categories without an English name in the newest lookup."""
    return reports.untranslated_categories(_t(spark, folder, "products"), _t(spark, folder, "category_translation"))


def geolocation_zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """One point per zip prefix: the mean of its reported coordinates."""
    return reports.geolocation_zip_centroids(_t(spark, folder, "geolocation"))


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Products added, removed or changed between the two newest deliveries."""
    return reports.snapshot_diff(_t(spark, folder, "products"))


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and an estimate of distinct people per delivery date (HyperLogLog)."""
    return reports.approx_distinct_buyers(_t(spark, folder, "customers"))


def approx_delivery_hours_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery hours."""
    return reports.approx_delivery_hours_quantiles(_t(spark, folder, "shop_orders"))


def approx_top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers holding at least five percent of the newest lines, with approximate shares."""
    return reports.approx_top_sellers(_t(spark, folder, "order_items"))


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """A handful of rows of the newest products delivery."""
    snap, _ = batches.latest_snapshot(_t(spark, folder, "products"))
    return batches.preview_rows(snap, n)


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Status moves of orders between the two newest orders deliveries."""
    return changes.order_status_transitions(_t(spark, folder, "shop_orders"))


def early_orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan item rows per date, and how many of their orders arrive in the next delivery."""
    return changes.early_orphan_items(_t(spark, folder, "order_items"), _t(spark, folder, "shop_orders"))


def seller_customer_state_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines and revenue per seller state and customer state."""
    return places.seller_customer_state_flows(_t(spark, folder, "order_items"), _t(spark, folder, "shop_orders"),
                                              _t(spark, folder, "customers"), _t(spark, folder, "sellers"))


def delivery_sla_by_seller_state(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders, late ones and the late rate per seller state and customer state."""
    return places.delivery_sla_by_seller_state(_t(spark, folder, "order_items"), _t(spark, folder, "shop_orders"),
                                               _t(spark, folder, "customers"), _t(spark, folder, "sellers"))


def customer_city_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Customer city names spelled in several ways within a state."""
    return places.customer_city_variants(_t(spark, folder, "customers"))


def seller_city_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Seller city names spelled in several ways within a state."""
    return places.seller_city_variants(_t(spark, folder, "sellers"))


# ---------------------------------------------------------------- batches and quality


def _staged_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The eight staged entities keyed by their delivered table names."""
    return {s.delivered: _t(spark, folder, s.delivered) for s in STAGED}


def rows_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per delivery date of all nine tables, flagging each table's newest date."""
    return batches.rows_per_batch_all({s.delivered: _t(spark, folder, s.delivered) for s in LANDED})


def max_ingest_date(spark: SparkSession, folder: str) -> DataFrame:
    """Newest delivery date of the orders table."""
    return batches.max_ingest_date(_t(spark, folder, "shop_orders"))


def list_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery dates of the orders table, ascending."""
    return batches.list_batches(_t(spark, folder, "shop_orders"))


def staging_row_counts(spark: SparkSession, folder: str, day: str = REPORT_DAY) -> DataFrame:
    """Rows of each of the eight staged entities on one delivery date."""
    return batches.staging_row_counts({s.label: _t(spark, folder, s.delivered) for s in STAGED}, day)


def check_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (order_id, order_item_id) keys within a delivery date of order_items."""
    return quality.check_unique_key(_t(spark, folder, "order_items"), ["order_id", "order_item_id"])


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null key parts per table, key column and delivery date."""
    from functools import reduce

    parts = [quality.check_not_null(df, name, list(BY_DELIVERED[name].key))
             for name, df in _staged_tables(spark, folder).items()]
    return reduce(DataFrame.unionByName, parts)


def orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item rows whose order is missing from the same date's orders, per date."""
    counts = quality.orphan_counts(_t(spark, folder, "order_items"), "order_id",
                                   _t(spark, folder, "shop_orders"), "order_id")
    return counts.select("ingest_date", F.col("orphan_rows").alias("orphan_items"))


def orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orphans of every parent-child reference per delivery date."""
    tables = {s.name: _t(spark, folder, s.delivered) for s in STAGED}
    names = {s.name: s.delivered for s in STAGED}
    return quality.orphan_report(tables, REFERENCES, names)


def batch_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One quality line per table and delivery date, and whether it would load."""
    from functools import reduce

    tables = _staged_tables(spark, folder)
    orders = tables["shop_orders"]
    parts = []
    for name, df in tables.items():
        spec = BY_DELIVERED[name]
        parent = orders if name in ("order_items", "order_payments", "order_reviews") else None
        parts.append(quality.batch_quality(df, spec, name, parent))
    return reduce(DataFrame.unionByName, parts)


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and types of the nine delivered tables."""
    return describe(spark, {s.delivered: _t(spark, folder, s.delivered) for s in LANDED})


# ---------------------------------------------------------------- reference SQL of the jobs above

ROWS_PER_BATCH_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s.delivered}' AS table_name, ingest_date, count(*)::BIGINT AS rows_cnt,
       ingest_date = (SELECT max(ingest_date) FROM {s.delivered}) AS is_latest
FROM {s.delivered} GROUP BY ingest_date""" for s in LANDED) + "\nORDER BY table_name, ingest_date"

STAGING_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.label}' AS tbl, count(*)::BIGINT AS rows_cnt FROM {s.delivered} "
    f"WHERE ingest_date = DATE '{REPORT_DAY}'" for s in STAGED)

CHECK_UNIQUE_KEY_SQL = """
SELECT order_id, order_item_id, ingest_date, count(*)::BIGINT AS n
FROM order_items
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
GROUP BY order_id, order_item_id, ingest_date
HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.delivered}' AS table_name, ingest_date, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_rows FROM {s.delivered} GROUP BY ingest_date"
    for s in STAGED for c in s.key)

ORPHAN_ITEMS_SQL = """
SELECT i.ingest_date, count(*) FILTER (WHERE o.order_id IS NULL)::BIGINT AS orphan_items
FROM order_items i
LEFT JOIN (SELECT DISTINCT order_id, ingest_date FROM shop_orders) o
  ON o.order_id = i.order_id AND o.ingest_date = i.ingest_date
GROUP BY i.ingest_date
"""


def _orphan_sql(ref) -> str:
    child, parent = ref.child.delivered, ref.parent.delivered
    known = "" if ref.null_is_orphan else f"AND c.{ref.child_column} IS NOT NULL"
    return (f"SELECT '{child}' AS child_table, '{ref.child_column}' AS child_column, '{parent}' AS parent_table, "
            f"c.ingest_date, count(*) FILTER (WHERE p.v IS NULL {known})::BIGINT AS orphan_rows "
            f"FROM {child} c LEFT JOIN (SELECT DISTINCT {ref.parent_column} AS v, ingest_date FROM {parent}) p "
            f"ON p.v = c.{ref.child_column} AND p.ingest_date = c.ingest_date GROUP BY c.ingest_date")


ORPHAN_REPORT_SQL = "\nUNION ALL\n".join(_orphan_sql(r) for r in REFERENCES)


def _quality_sql(spec) -> str:
    keys = list(spec.key)
    name = spec.delivered
    null_any = " OR ".join(f"t.{k} IS NULL" for k in keys)
    has_parent = name in ("order_items", "order_payments", "order_reviews")
    orphan = ("count(*) FILTER (WHERE p.order_id IS NULL)" if has_parent else "0")
    join = ("LEFT JOIN (SELECT DISTINCT order_id, ingest_date FROM shop_orders) p "
            "ON p.order_id = t.order_id AND p.ingest_date = t.ingest_date" if has_parent else "")
    key_list = ", ".join(keys)
    return f"""SELECT '{name}' AS table_name, t.ingest_date, count(*)::BIGINT AS rows_cnt,
       count(*) FILTER (WHERE {null_any})::BIGINT AS null_key_rows,
       count(*) FILTER (WHERE NOT ({null_any}) AND k.n > 1)::BIGINT AS dup_key_rows,
       ({orphan})::BIGINT AS orphan_rows,
       count(*) FILTER (WHERE {null_any}) = 0 AND count(*) FILTER (WHERE NOT ({null_any}) AND k.n > 1) = 0
         AS loadable
FROM {name} t
JOIN (SELECT ingest_date, {key_list}, count(*) AS n FROM {name} GROUP BY ALL) k
  ON k.ingest_date = t.ingest_date AND {' AND '.join(f'k.{c} IS NOT DISTINCT FROM t.{c}' for c in keys)}
{join}
GROUP BY t.ingest_date"""


BATCH_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_quality_sql(s) for s in STAGED)

MAX_INGEST_DATE_SQL = "SELECT max(ingest_date) AS max_ingest_date FROM shop_orders"

LIST_BATCHES_SQL = "SELECT DISTINCT ingest_date FROM shop_orders ORDER BY ingest_date"

DIM_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_city, customer_state FROM customers
WHERE ingest_date = (SELECT max(ingest_date) FROM customers)
"""

DIM_PRODUCTS_SQL = """
SELECT product_id, product_category_name FROM products
WHERE ingest_date = (SELECT max(ingest_date) FROM products)
"""
