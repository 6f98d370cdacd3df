"""Versions of products and restated sales over several deliveries."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from quayside.plans import history
from quayside.specs import ORDER_ITEMS, ORDERS, PRODUCTS

D = [date(2025, 12, n) for n in range(1, 7)]


def _products(spark, rows):
    return spark.createDataFrame([(p, c, None, 2, 3, w, 5, 6, 7, d) for p, c, w, d in rows], PRODUCTS.schema())


def test_versions_are_runs_over_the_good_dates(spark):
    rows = [("same", "x", 1, d) for d in D]
    rows += [("gone", "x", 1, D[0]), ("gone", "x", 1, D[3])]  # vanishes and returns
    rows += [("back", c, None, d) for c, d in zip(["a", None, "a", "a"], [D[0], D[1], D[3], D[5]])]  # changes and changes back
    rows += [("late", "X", 1, D[3]), ("late", "x", 1, D[5])]
    rows += [("gone", "y", 2, D[2]), ("gone", "y", 2, D[2])]  # a repeated key: this date is skipped
    rows += [(None, "x", 1, D[4])]
    built = history.build_history(_products(spark, rows), PRODUCTS)
    assert (built.dates, built.skipped) == ([D[0], D[1], D[3], D[5]], [D[2], D[4]])
    got = sorted((r.product_id, str(r.product_category_name), r.valid_from, r.valid_to) for r in built.versions.collect())
    assert got == [
        ("back", "None", D[1], D[3]), ("back", "a", D[0], D[1]), ("back", "a", D[3], None),
        ("gone", "x", D[0], D[1]), ("gone", "x", D[3], D[5]), ("late", "X", D[3], D[5]), ("late", "x", D[5], None), ("same", "x", D[0], None)]


def test_every_good_date_can_be_read_back(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/products.parquet")
    built = history.build_history(rows, PRODUCTS)
    versions = built.versions.cache()
    assert built.dates
    for day in built.dates:
        valid = versions.where((versions.valid_from <= day) & (versions.valid_to.isNull() | (versions.valid_to > day)))
        delivered = rows.where(rows.ingest_date == day).select(PRODUCTS.column_names)
        assert valid.select(PRODUCTS.column_names).exceptAll(delivered).count() == 0 and valid.count() == delivered.count()


def test_a_failed_rebuild_keeps_the_table_and_no_good_date_empties_it(spark, scratch, monkeypatch):
    history.rebuild_history(spark, _products(spark, [("a", "x", 1, D[0])]), scratch, "product_history")
    monkeypatch.setattr(history, "history_schema", lambda spec: (_ for _ in ()).throw(OSError("disk full")))
    with pytest.raises(OSError):
        history.rebuild_history(spark, _products(spark, [("b", "x", 1, D[0])]), scratch, "product_history")
    monkeypatch.undo()
    assert [r.product_id for r in spark.read.parquet(f"{scratch}/product_history").collect()] == ["a"]
    empty = history.rebuild_history(spark, _products(spark, [(None, "x", 1, D[0])]), scratch, "product_history")
    assert empty.versions.count() == 0 and empty.skipped == [D[0]]


def test_restated_months(spark):
    orders = spark.createDataFrame(
        [(o, "c", "s", ts, None, None, None, None, d) for o, ts, d in [
            ("a", datetime(2025, 1, 31, 23), D[0]), ("a", datetime(2025, 2, 1), D[0]),  # repeated: the earliest time counts
            ("b", datetime(2025, 2, 3), D[0]), ("b", datetime(2025, 3, 3), D[1]), ("n", None, D[1]), (None, datetime(2025, 5, 1), D[1])]],
        ORDERS.schema())
    items = spark.createDataFrame(
        [(o, 1, "p", "s", None, p and Decimal(p), None, d) for o, p, d in [
            ("a", "1.50", D[0]), ("a", "1.50", D[0]), ("a", None, D[0]), ("b", "2.00", D[1]), ("stray", "9.00", D[0]), (None, "9.00", D[1])]],
        ORDER_ITEMS.schema())
    got = {(str(r[0]), r[1]): tuple(r)[2:] for r in history.sales_restatement(orders, items).collect()}
    zero, three, two = Decimal("0.00"), Decimal("3.00"), Decimal("2.00")
    assert got == {
        ("2025-01-01", D[0]): (1, three, None, None), ("2025-01-01", D[1]): (0, zero, -1, -three),
        ("2025-02-01", D[0]): (1, zero, None, None), ("2025-02-01", D[1]): (0, zero, -1, zero),
        ("2025-03-01", D[0]): (0, zero, None, None), ("2025-03-01", D[1]): (1, two, 1, two),
        ("None", D[0]): (0, zero, None, None), ("None", D[1]): (1, zero, 1, zero)}
