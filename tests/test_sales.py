"""The item-level fact, the sales cube and column profiles."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.operators.quality import KeyViolation
from quayside.plans import core, profiles, sales
from quayside.sinks.tables import read_table
from quayside.sources.delivered import read_delivered
from quayside.specs import CATEGORY_TRANSLATION, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SELLERS

D1, D2 = date(2025, 12, 1), date(2025, 12, 2)
MAY = datetime(2025, 5, 9, 12)


def _orders(spark, rows):
    return spark.createDataFrame([(o, c, "s", ts, None, None, None, None, D2) for o, c, ts in rows], ORDERS.schema())


def _items(spark, rows):
    return spark.createDataFrame([(o, n, p, s, None, Decimal(price), Decimal("1.00"), D2) for o, n, p, s, price in rows], ORDER_ITEMS.schema())


def _products(spark, rows):
    return spark.createDataFrame([(p, c, *[None] * 7, D2) for p, c in rows], PRODUCTS.schema())


def _sellers(spark, ids):
    return spark.createDataFrame([(s, "1", "x", "SP", D2) for s in ids], SELLERS.schema())


def test_item_fact_links_lines_and_reports_the_rest(spark, scratch):
    orders = _orders(spark, [("o1", "c1", MAY), ("o2", "c2", None)])
    items = _items(spark, [("o1", 1, "p1", "s1", "2.00"), ("o1", 2, "P1", "s2", "3.00"), ("o2", 1, None, "s1", "4.00"), ("stray", 1, "p1", "s1", "5.00")])
    products, sellers = _products(spark, [("p1", "x"), ("p2", "y")]), _sellers(spark, ["s1"])
    result = sales.rebuild_fact_order_items(spark, orders, items, products, sellers, scratch)
    assert (result.items_without_order, result.unknown_products, result.unknown_sellers) == (1, 2, 1)
    numbers = {r.product_id: r.product_sk for r in read_table(spark, f"{scratch}/dim_product").collect()}
    got = sorted(map(tuple, result.fact.select("order_id", "order_item_id", "product_sk", "customer_id", "order_purchase_date", "price").collect()))
    assert got == [("o1", 1, numbers["p1"], "c1", date(2025, 5, 9), Decimal("2.00")), ("o1", 2, None, "c1", date(2025, 5, 9), Decimal("3.00")),
                   ("o2", 1, None, "c2", None, Decimal("4.00"))]
    with pytest.raises(KeyViolation):
        sales.rebuild_fact_order_items(spark, orders, items.union(items), products, sellers, scratch)
    with pytest.raises(core.MissingBatch):
        sales.rebuild_fact_order_items(spark, orders, items.withColumn("ingest_date", F.lit(D1)), products, sellers, scratch)
    assert read_table(spark, f"{scratch}/fact_order_items").count() == 3
    assert sales.rebuild_fact_order_items(spark, orders.limit(0), items, products, sellers, scratch).fact.count() == 0


def test_item_fact_adds_up_to_the_order_fact(spark, scratch, small_dir):
    orders, items, payments, products, sellers = (
        read_delivered(spark, small_dir, n) for n in ("shop_orders", "order_items", "order_payments", "products", "sellers"))
    fact = sales.rebuild_fact_order_items(spark, orders, items, products, sellers, scratch).fact
    summed = fact.groupBy("order_id").agg(F.count("*").cast("int"), F.sum("price").cast("decimal(12,2)"), F.sum("freight_value").cast("decimal(12,2)"))
    whole = core.build_fact_orders(orders, items, payments).where("items_cnt > 0").select("order_id", "items_cnt", "items_gross", "freight_sum")
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, whole.collect()))
    linked = fact.join(read_table(spark, f"{scratch}/dim_seller").select("seller_sk", F.col("seller_id").alias("own")), "seller_sk")
    assert linked.count() == fact.where("seller_sk IS NOT NULL").count() and linked.where("own != seller_id").count() == 0


def test_cube_counts_orders_of_several_categories_once(spark):
    orders = _orders(spark, [("o1", "c1", MAY), ("o2", "c2", None)])
    items = _items(spark, [("o1", 1, "p1", "s", "1.00"), ("o1", 2, "p2", "s", "2.00"), ("o1", 2, "p2", "s", "2.00"), ("o2", 1, "p1", "s", "4.00"),
                           (None, 1, "p9", "s", "8.00")])
    customers = spark.createDataFrame([("c1", "u", None, None, "SP", D2)], CUSTOMERS.schema())
    words = spark.createDataFrame([("x", "ex", D2)], CATEGORY_TRANSLATION.schema())
    cube = sales.sales_cube(items, orders, customers, _products(spark, [("p1", "x"), ("p2", "y")]), words).collect()
    rows = {(r.by_month, r.by_category, r.by_state, r.purchase_month, r.category, r.customer_state): (r.items_cnt, r.orders_cnt, r.revenue) for r in cube}
    assert len(rows) == len(cube)
    may = date(2025, 5, 1)
    assert rows[False, False, False, None, None, None] == (5, 2, Decimal("17.00"))
    assert rows[False, True, False, None, "ex", None] == (2, 2, Decimal("5.00"))
    assert rows[False, True, False, None, "unknown", None] == (1, 0, Decimal("8.00"))
    assert rows[True, False, True, may, None, "SP"] == (3, 1, Decimal("5.00"))
    assert rows[True, False, False, None, None, None] == (2, 1, Decimal("12.00"))


def test_profile_of_odd_values(spark):
    rows = [("é", 2, Decimal("10.00"), datetime(2025, 1, 1, 0, 0, 0, 5), D1), ("", 10, Decimal("9.00"), None, D1), ("e ", None, None, None, D1),
            ("e", 10, None, None, D1), ("é", 2, None, None, D2)]
    table = spark.createDataFrame(rows, "word string, n int, money decimal(12,2), at timestamp_ntz, ingest_date date")
    got = {(r.column_name, r.ingest_date): tuple(r)[3:] for r in profiles.column_profile({"t": table}).collect()}
    assert got["word", D1] == (4, 0, 4, "", "é") and got["n", D1] == (4, 1, 2, "2", "10")
    assert got["money", D1] == (4, 2, 2, "9.00", "10.00") and got["at", D1] == (4, 3, 1, "2025-01-01 00:00:00", "2025-01-01 00:00:00")
    assert got["at", D2] == (1, 1, 0, None, None) and len(got) == 8
