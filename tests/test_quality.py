"""Key, null and reference checks on hand-built odd rows."""

from __future__ import annotations

from datetime import date

from quayside.operators import quality
from quayside.specs import ORDER_ITEMS

D1, D2, D3 = date(2025, 12, 1), date(2025, 12, 2), date(2025, 12, 3)


def test_orphans_stay_inside_their_date(spark):
    items = spark.createDataFrame(
        [("o1", D1), ("o1", D1), ("o2", D1), (None, D1), ("o2", D2), ("o3", D3)], "order_id string, ingest_date date")
    orders = spark.createDataFrame(
        [("o1", D1), ("o1", D1), ("o2", D2), ("O2", D1)], "order_id string, ingest_date date")
    got = {r["ingest_date"]: r["orphan_rows"] for r in
           quality.orphan_counts(items, "order_id", orders, "order_id").collect()}
    # D1: o2 only has a parent on D2, "O2" differs by case, null counts; D3 has no parents at all
    assert got == {D1: 2, D2: 0, D3: 1}


def test_null_category_is_not_a_reference(spark):
    kids = spark.createDataFrame([(None, D1), ("x", D1)], "c string, ingest_date date")
    parents = spark.createDataFrame([("y", D1)], "c string, ingest_date date")
    got = quality.orphan_counts(kids, "c", parents, "c", null_is_orphan=False).collect()
    assert [tuple(r) for r in got] == [(D1, 1)]


def test_unique_key_counts_identical_rows_and_skips_nulls(spark):
    df = spark.createDataFrame(
        [("o1", 1, D1), ("o1", 1, D1), ("o1", 1, D2), ("o1 ", 1, D1), (None, 1, D1), (None, 1, D1)],
        "order_id string, order_item_id int, ingest_date date")
    got = [tuple(r) for r in quality.check_unique_key(df, ["order_id", "order_item_id"]).collect()]
    assert got == [("o1", 1, D1, 2)]


def test_not_null_lists_zero_counts(spark):
    df = spark.createDataFrame([("a", None, D1), ("", 1, D2)], "order_id string, order_item_id int, ingest_date date")
    got = sorted(tuple(r) for r in quality.check_not_null(df, "order_items", ["order_id", "order_item_id"]).collect())
    assert got == [("order_items", D1, "order_id", 0), ("order_items", D1, "order_item_id", 1),
                   ("order_items", D2, "order_id", 0), ("order_items", D2, "order_item_id", 0)]


def test_batch_quality_flags_unloadable_dates(spark):
    items = spark.createDataFrame(
        [("o1", 1, D1), ("o1", 1, D1), ("o2", 1, D1), ("o1", 1, D2), (None, 2, D2)],
        "order_id string, order_item_id int, ingest_date date")
    orders = spark.createDataFrame([("o1", D1), ("o1", D2)], "order_id string, ingest_date date")
    got = {r["ingest_date"]: tuple(r)[2:] for r in quality.batch_quality(items, ORDER_ITEMS, "order_items", orders)
           .collect()}
    assert got[D1] == (3, 0, 2, 1, False)
    assert got[D2] == (2, 1, 0, 1, False)


def test_sorted_report_orders_nulls_like_a_sql_report(spark):
    from quayside.operators.batches import sorted_report

    df = spark.createDataFrame([("b", 2), (None, 5), ("a", 5), ("c", None)], "s string, n int")
    got = [tuple(r) for r in sorted_report(df, [("n", True), "s"]).collect()]
    assert got == [("c", None), ("a", 5), (None, 5), ("b", 2)]


def test_rows_per_batch_counts_each_date_in_order(spark):
    from quayside.operators.batches import rows_per_batch

    df = spark.createDataFrame([("a", D2), ("a", D2), ("b", D1), ("c", D3)], "k string, ingest_date date")
    assert [tuple(r) for r in rows_per_batch(df).collect()] == [(D1, 1), (D2, 2), (D3, 1)]


def test_absent_table_reads_as_empty_with_its_schema(spark, scratch):
    from quayside.sinks.tables import read_table
    from quayside.specs import ORDERS

    df = read_table(spark, f"{scratch}/never-written", ORDERS.schema())
    assert df.count() == 0 and df.schema == ORDERS.schema()
