"""Weekly sales forecasts and their trial on the last weeks."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

import pytest

from quayside.plans import forecast
from quayside.specs import ORDER_ITEMS, ORDERS, PRODUCTS
from tests.conftest import data_root

D = date(2025, 12, 1)


def _tables(spark, sales):
    """Orders of one line each: (product, days before D or None, lines)."""
    orders, items = [], []
    for n, (product, ago, lines) in enumerate(sales):
        bought = None if ago is None else datetime(2025, 12, 1, 23) - timedelta(days=ago)
        orders.append((f"o{n}", "c", "s", bought, None, None, None, None, D))
        items += [(f"o{n}", 1, product, "s", None, None, None, D)] * lines
    products = [("p", "tools", *[None] * 7, D), ("q", None, *[None] * 7, D)]
    return (spark.createDataFrame(orders, ORDERS.schema()), spark.createDataFrame(items, ORDER_ITEMS.schema()),
            spark.createDataFrame(products, PRODUCTS.schema()))


def test_steady_sales_go_on(spark):
    sales = [("p", 7 * w + d, n) for w in range(20) for d, n in ((1, 1), (7, 2))]
    steady = forecast.sales_forecast(*_tables(spark, sales)).collect()
    assert len(steady) == 16 and all(r.forecast == pytest.approx(3) for r in steady)
    sales += [("q", 57, 1), ("missing", 56, 1), ("p", None, 5), ("p", 0, 5)]  # undated and later sales do not count
    rows = forecast.sales_forecast(*_tables(spark, sales)).collect()
    weeks = [D + timedelta(weeks=w) for w in range(-8, 8)]
    tools = sorted((r.week_start, r.items_cnt) for r in rows if r.category == "tools")
    assert tools == [(w, 3 if w < D else None) for w in weeks]
    assert sorted((r.week_start, r.items_cnt) for r in rows if r.category == "unknown") == [
        (w, None if w >= D else int(w == weeks[0])) for w in weeks]


def test_later_sales_do_not_change_the_trial(spark):
    sales = [("p", 60 + 3 * n, 1) for n in range(50)]
    def trial(more):
        return {r.week_start: r.forecast for r in forecast.sales_forecast(*_tables(spark, sales + more)).collect() if r.week_start < D}
    assert trial([]) == trial([("p", 20, 40), ("q", 3, 9)])


def test_growth():
    assert forecast.growth([]) == forecast.growth([5]) == forecast.growth([0, 0]) == 1
    assert forecast.growth([4] * 30) == pytest.approx(1)
    assert forecast.growth([30, 20, 10]) == pytest.approx(2, abs=0.1) and forecast.growth([0, 0, 0, 9, 9]) == 0.5


def test_beats_repeating_the_last_weeks(spark):
    folder = os.path.join(data_root(), "sf0.1")
    orders, items, products = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("shop_orders", "order_items", "products"))
    trial = [r for r in forecast.sales_forecast(orders, items, products).collect() if r.items_cnt is not None]
    day = max(r.week_start for r in trial) + timedelta(weeks=1)
    newest = [t.where(t.ingest_date == day) for t in (orders, items, products)]
    before = {}
    for r in forecast.weekly_sales(*newest, day - timedelta(weeks=8)).where("week < 8").collect():
        before[r.category] = before.get(r.category, 0) + r.n / 8
    error = sum((r.forecast - r.items_cnt) ** 2 for r in trial)
    assert sum(r.items_cnt for r in trial) >= 1000 and error < sum((before.get(r.category, 0) - r.items_cnt) ** 2 for r in trial)
