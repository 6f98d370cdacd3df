"""Pairs of products in orders of any size, and returning customers."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from itertools import combinations

from quayside.plans import baskets, changes, cohorts
from quayside.specs import CATEGORY_TRANSLATION, CUSTOMERS, ORDER_ITEMS, ORDERS, ORDER_PAYMENTS

D1, D2 = date(2025, 12, 1), date(2025, 12, 2)


def _items(spark, rows):
    return spark.createDataFrame([(o, n, p, "s", None, None, None, d) for n, (o, p, d) in enumerate(rows)], ORDER_ITEMS.schema())


def test_pairs_of_large_and_small_orders(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK_PRODUCTS", 7)
    orders = {"huge": [f"p{n}" for n in range(60)], "pair": ["p1", "p2", "p1"], "one": ["p1"], "same": ["P1", "p1"]}
    rows = [(o, p, D2) for o, products in orders.items() for p in products] + [("old", "p3", D1), ("old", "p4", D1), (None, "p1", D2), ("one", None, D2)]
    got = {(r.product_a, r.product_b): (r.orders_cnt, r.lift) for r in baskets.products_bought_together(_items(spark, rows)).collect()}
    pairs = Counter(pair for products in orders.values() for pair in combinations(sorted(set(products)), 2))
    holding = Counter(p for products in orders.values() for p in set(products))
    assert {pair: n for pair, (n, _) in got.items()} == pairs
    assert all(abs(lift - n * 4 / (holding[a] * holding[b])) < 1e-12 for (a, b), (n, lift) in got.items())


def test_cohorts_count_people_once_a_month(spark):
    def order(customer, when, day=D2):
        return (f"{customer}{when}", customer, "s", when and datetime(*when), None, None, None, None, day)

    orders = [order("c1", (2025, 1, 31)), order("c1", (2025, 1, 31)), order("c2", (2025, 3, 1)), order("c3", (2025, 1, 2)),
              order("c3", None), order("nobody", (2024, 1, 1)), order("c4", (2024, 1, 1)), order("c1", (2020, 1, 1), D1)]
    people = [("c1", "ann"), ("c2", "ann"), ("c2", "bob"), ("c3", "cy"), ("c4", None)]
    customers = spark.createDataFrame([(c, p, None, None, None, D2) for c, p in people], CUSTOMERS.schema())
    got = cohorts.customer_cohort_retention(spark.createDataFrame(orders, ORDERS.schema()), customers).collect()
    assert sorted(map(tuple, got)) == [(date(2025, 1, 1), 0, 2, 2, 1.0), (date(2025, 1, 1), 2, 2, 1, 0.5)]


def test_changes_of_keys_between_two_batches(spark):
    payments = spark.createDataFrame([(o, n, kind, 1, None, d) for o, n, kind, d in [
        ("same", 1, None, D1), ("same", 1, None, D2), ("same", 1, None, D2), ("gone", 2, "x", D1), ("new", 3, "x", D2),
        ("text", 1, "x", D1), ("text", 1, "X", D2), ("more", 1, "x", D1), ("more", 1, "x", D2), ("more", 1, "y", D2), (None, 1, "x", D2)]],
        ORDER_PAYMENTS.schema())
    once = spark.createDataFrame([("a", "b", D1)], CATEGORY_TRANSLATION.schema())
    got = changes.staged_snapshot_diff({ORDER_PAYMENTS: payments, CATEGORY_TRANSLATION: once}).collect()
    assert sorted((r.key_1, r.key_2, r.change_type) for r in got) == [
        ("gone", "2", "removed"), ("more", "1", "changed"), ("new", "3", "added"), ("text", "1", "changed")]
    assert {(r.table_name, r.d0, r.d1) for r in got} == {("order_payments", D1, D2)}
