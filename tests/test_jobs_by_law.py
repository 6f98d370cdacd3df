"""Jobs without reference SQL, checked against brute force or by their laws."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quayside.plans import daily, jobs
from quayside.sources.delivered import read_delivered
from quayside.sources.jdbc import hex_boundaries, range_predicates
from quayside.sources.raw import as_delivery_text, write_delivery
from quayside.specs import LANDED, STAGED


def test_describe_columns_lists_declared_order_with_batch_last(spark, small_dir):
    rows = jobs.describe_columns(spark, small_dir).collect()
    by_table: dict[str, list] = {}
    for r in rows:
        by_table.setdefault(r["table_name"], []).append(r)
    assert set(by_table) == {s.delivered for s in LANDED}
    for spec in LANDED:
        listed = sorted(by_table[spec.delivered], key=lambda r: r["ordinal_position"])
        names = [r["column_name"] for r in listed]
        file_names = pq.ParquetFile(f"{small_dir}/{spec.delivered}.parquet").schema_arrow.names
        assert names[-1] == "ingest_date" and sorted(names) == sorted(file_names)
        assert [r["ordinal_position"] for r in listed] == list(range(1, len(names) + 1))
        types = {r["column_name"]: r["data_type"] for r in listed}
        for column, dtype in spec.columns:
            assert types[column] == dtype.simpleString()
    assert {r["data_type"] for r in rows} <= {"string", "int", "bigint", "double", "date", "timestamp_ntz",
                                              "decimal(12,2)"}


def test_preview_rows_come_from_the_newest_batch(spark, small_dir):
    products = read_delivered(spark, small_dir, "products")
    newest = products.agg(F.max("ingest_date")).first()[0]
    pool = [tuple(r) for r in products.where(F.col("ingest_date") == F.lit(newest)).collect()]
    got = [tuple(r) for r in jobs.preview_rows(spark, small_dir).collect()]
    assert len(got) == min(5, len(pool))
    for row in set(got):
        assert got.count(row) <= pool.count(row)


def test_approx_buyers_within_five_percent_of_exact(spark, small_dir):
    customers = read_delivered(spark, small_dir, "customers")
    exact = {r[0]: r[1] for r in customers.groupBy("ingest_date")
             .agg(F.count_distinct("customer_unique_id")).collect()}
    for r in jobs.approx_distinct_buyers(spark, small_dir).collect():
        assert abs(r["approx_buyers"] - exact[r["ingest_date"]]) <= 0.05 * exact[r["ingest_date"]]


def test_range_predicates_cover_every_value_once():
    preds = range_predicates("order_id", hex_boundaries(8))
    assert len(preds) == 9
    values = ["00", "1f", "20", "7fff", "e0", "ff", "FF", "zz", ""]
    for v in values:
        hits = 0
        for p in preds[:-1]:
            clauses = [c.strip() for c in p.split("AND")]
            ok = True
            for c in clauses:
                _, op, lit = c.split(" ", 2)
                lit = lit.strip("'")
                ok &= (v < lit) if op == "<" else (v >= lit)
            hits += ok
        assert hits == 1, v
    assert preds[-1] == "order_id IS NULL"


def _sources(spark, folder: str, root: str) -> dict:
    """One flat folder per delivery date holding that date's files under their names."""
    days: dict = {}
    for spec in LANDED:
        table = read_delivered(spark, folder, spec.delivered)
        for (day,) in table.select("ingest_date").distinct().collect():
            out = os.path.join(root, str(day))
            tmp = os.path.join(root, "_build", f"{day}-{spec.folder}")
            rows = table.where(F.col("ingest_date") == F.lit(day)).coalesce(1)
            write_delivery(spark, as_delivery_text(rows, spec), tmp, spec.file_name)
            os.makedirs(out, exist_ok=True)
            os.rename(os.path.join(tmp, spec.file_name), os.path.join(out, spec.file_name))
            days[day] = out
    return days


def test_daily_run_counts_and_rerun(spark, scratch, small_dir):
    sources = _sources(spark, small_dir, os.path.join(scratch, "src"))
    warehouse = os.path.join(scratch, "wh")
    counts = {(r["layer"], r["table_name"]): r["rows_cnt"]
              for r in daily.daily_warehouse_run(spark, sources, warehouse).collect()}
    # staging holds every date without null or repeated keys
    for spec in STAGED:
        table = read_delivered(spark, small_dir, spec.delivered)
        keys = list(spec.key)
        bad = {r[0] for r in table.groupBy("ingest_date", *keys).count()
               .where(" OR ".join(f"{k} IS NULL" for k in keys) + " OR count > 1").select("ingest_date").collect()}
        accepted = table.where(~F.col("ingest_date").isin(list(bad))) if bad else table
        assert counts[("stg", spec.name)] == accepted.count()
    orders = read_delivered(spark, small_dir, "shop_orders")
    newest = orders.agg(F.max("ingest_date")).first()[0]
    assert counts[("core", "fact_orders")] == orders.where(F.col("ingest_date") == F.lit(newest)).count()
    assert counts[("mart", "avg_basket")] == 1 and counts[("mart", "top_products")] <= 10
    assert len([k for k in counts if k[0] == "core"]) == 5 and len([k for k in counts if k[0] == "mart"]) == 4
    # running the last day again changes nothing
    last = max(sources)
    daily.run_day(spark, sources[last], warehouse, last)
    again = {(r["layer"], r["table_name"]): r["rows_cnt"] for r in daily.table_counts(spark, warehouse).collect()}
    assert again == counts


def test_approx_top_sellers_follow_the_share_rules(spark, small_dir):
    items = read_delivered(spark, small_dir, "order_items")
    newest = items.agg(F.max("ingest_date")).first()[0]
    lines = items.where((F.col("ingest_date") == F.lit(newest)) & F.col("seller_id").isNotNull())
    total = lines.count()
    exact = {r[0]: r[1] / total for r in lines.groupBy("seller_id").count().collect()}
    got = {r["seller_id"]: r["item_share"] for r in jobs.approx_top_sellers(spark, small_dir).collect()}
    assert {s for s, share in exact.items() if share >= 0.05} <= set(got)
    assert not {s for s, share in exact.items() if share < 0.04} & set(got)
    assert all(abs(share - exact[s]) <= 0.005 for s, share in got.items())


def test_approx_quantiles_follow_the_rank_rule(spark, small_dir):
    import math

    from quayside.functions.timing import seconds_between

    orders = read_delivered(spark, small_dir, "shop_orders")
    newest = orders.agg(F.max("ingest_date")).first()[0]
    rows = orders.where((F.col("ingest_date") == F.lit(newest)) & F.col("order_purchase_ts").isNotNull()
                        & F.col("order_delivered_customer_date").isNotNull())
    hours = sorted(r[0] / 3600 for r in rows.select(
        seconds_between("order_purchase_ts", "order_delivered_customer_date")).collect())
    [got] = jobs.approx_delivery_hours_quantiles(spark, small_dir).collect()
    n = len(hours)
    assert got["n"] == n
    for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        lo = hours[min(n, max(1, math.floor((q - 0.01) * n))) - 1]
        hi = hours[min(n, max(1, math.ceil((q + 0.01) * n))) - 1]
        assert lo <= got[name] <= hi
