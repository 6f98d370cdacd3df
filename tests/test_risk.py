"""Risk of late delivery: order, calibration and what is learned from."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from quayside.plans import jobs, risk
from quayside.specs import CUSTOMERS, ORDER_ITEMS, ORDERS, SELLERS

from tests.conftest import data_root

DAY = date(2025, 12, 1)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_late_orders_rank_above_punctual_ones(spark, size):
    folder = os.path.join(data_root(), size)
    rows = jobs.late_delivery_risk(spark, folder).toPandas()
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet")
    newest = orders.toPandas().query("ingest_date == ingest_date.max()")
    start = datetime.combine(newest.ingest_date.iloc[0], datetime.min.time()) - timedelta(days=180)
    newest = newest[newest.order_purchase_ts.notna()]
    assert set(rows.order_id) == set(newest[newest.order_purchase_ts >= start].order_id)
    assert rows.late_risk.between(0, 1).all()
    past = newest[(newest.order_purchase_ts < start) & (newest.order_delivered_customer_date < start)]
    share = (past.order_delivered_customer_date.dt.date > past.order_estimated_delivery_date).mean()
    done = rows[rows.is_late.notna()]
    is_late, score = done.is_late.to_numpy(bool), done.late_risk.to_numpy()
    late, punctual = score[is_late], score[~is_late]
    assert len(late) >= 30
    assert ((late[:, None] > punctual).mean() + (late[:, None] == punctual).mean() / 2) >= 0.8
    assert ((score - is_late) ** 2).mean() < 0.9 * ((share - is_late) ** 2).mean()


def _orders(spark, rows):
    at = datetime.combine(DAY, datetime.min.time())
    return spark.createDataFrame([(o, "c", "s", None if age is None else at - timedelta(days=age), None, None,
                                   None if took is None else at - timedelta(days=age - took), DAY - timedelta(days=(age or 0) - 10) if promised else None, DAY)
                                  for o, age, took, promised in rows], ORDERS.schema())


def _score(spark, rows):
    empty = [spark.createDataFrame([], s.schema()) for s in (ORDER_ITEMS, CUSTOMERS, SELLERS)]
    return {r.order_id: (r.is_late, r.late_risk) for r in risk.late_delivery_risk(_orders(spark, rows), *empty).collect()}


def test_odd_orders_and_nothing_to_learn_from(spark):
    rows = [("late", 100, 11, True), ("punctual", 100, 10, True), ("open", 5, None, True), ("free", 180, 50, False),
            ("twice", 9, 1, True), ("twice", 9, 1, True), (None, 9, 1, True), ("timeless", None, None, True), ("old", 181, 5, True)]
    got = _score(spark, rows)
    assert {o: late for o, (late, _) in got.items()} == {"late": True, "punctual": False, "open": None, "free": False}
    assert {risk for _, risk in got.values()} == {0.5}  # the old order arrived after the scored period began
    assert _score(spark, [*rows, ("old punctual", 300, 5, True)])["open"] == (None, 1 / 3)
    assert _score(spark, []) == {}
