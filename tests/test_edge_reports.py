"""Report edge cases on hand-built rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from quayside.operators.batches import staging_row_counts
from quayside.plans import reports
from quayside.specs import CUSTOMERS, ORDER_ITEMS, ORDERS

DAY = date(2025, 12, 3)


def _orders(spark, rows):
    return spark.createDataFrame([(o, "c", s, ts, None, None, dlv, None, DAY) for o, s, ts, dlv in rows],
                                 ORDERS.schema())


def test_no_delivered_orders_gives_a_null_average(spark):
    orders = _orders(spark, [("o1", "created", datetime(2025, 1, 1), None), ("o2", "shipped", None, None)])
    assert reports.avg_delivery_hours(orders).first()[0] is None


def test_null_purchase_times_come_first_in_latest_orders(spark):
    orders = _orders(spark, [("o1", "a", datetime(2025, 1, 3), None), ("o2", "b", None, None),
                             ("o3", "c", datetime(2025, 1, 5), None), ("o0", "d", datetime(2025, 1, 5), None)])
    got = [r["order_id"] for r in reports.latest_orders(orders).collect()]
    assert got == ["o2", "o0", "o3", "o1"]


def test_201_items_over_200_orders_is_1_01(spark):
    rows = [(f"o{i}", 1, "p", "s", None, Decimal("1.00"), Decimal("0.00"), DAY) for i in range(200)]
    rows.append(("o0", 2, "p", "s", None, Decimal("1.00"), Decimal("0.00"), DAY))
    items = spark.createDataFrame(rows, ORDER_ITEMS.schema())
    [row] = reports.items_per_order(items).collect()
    assert (row["items_cnt"], row["orders_cnt"], row["avg_items_per_order"]) == (201, 200, Decimal("1.01"))


def test_a_table_without_rows_on_the_date_reports_zero(spark):
    orders = _orders(spark, [("o1", "a", None, None)])
    customers = spark.createDataFrame([], CUSTOMERS.schema())
    got = {r["tbl"]: r["rows_cnt"] for r in staging_row_counts({"orders": orders, "customers": customers}, DAY)
           .collect()}
    assert got == {"orders": 1, "customers": 0}


def test_city_spellings_match_whatever_the_accents(spark):
    from quayside.plans.places import city_variants

    # made-up cities; the second São is written with a separate accent
    names = ["Šibenik", "Sibenik", "São Paulo", "São Paulo", " SAO PAULO ", "Santos", "Santos", None]
    rows = spark.createDataFrame([("SP", n) for n in names], "state string, city string")
    rows = rows.selectExpr("*", "date'2025-12-03' as ingest_date")
    got = {tuple(r) for r in city_variants(rows, "state", "city").collect()}
    assert got == {("SP", "Sibenik", 2, 2), ("SP", "SAO PAULO", 3, 3)}
