"""Staging loads from RAW CSV deliveries."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from quayside.plans import staging
from quayside.sources.delivered import read_delivered
from quayside.sources.raw import MissingDelivery, as_delivery_text, date_dir, write_delivery
from quayside.specs import CUSTOMERS, ORDERS, STAGED
from tests.helpers import assert_same_rows


def _deliver(spark, raw_root, spec, rows, day):
    df = spark.createDataFrame(rows, spec.schema(with_batch=False))
    write_delivery(spark, as_delivery_text(df, spec), date_dir(raw_root, spec, day), spec.file_name)


def _customers(*ids):
    return [(i, f"u{i}", "01037", " City ", "SP") for i in ids]


def test_accepted_date_replaces_rejected_date_keeps_old_rows(spark, scratch):
    raw, stg = f"{scratch}/raw", f"{scratch}/stg"
    d1, d2 = date(2025, 12, 1), date(2025, 12, 2)
    _deliver(spark, raw, CUSTOMERS, _customers("a", "b"), d1)
    _deliver(spark, raw, CUSTOMERS, _customers("c"), d2)
    first = staging.stage_entity(spark, raw, stg, CUSTOMERS)
    assert [(o.ingest_date, o.status, o.rows_cnt) for o in first] == [(d1, "accepted", 2), (d2, "accepted", 1)]
    # d2 redelivered with a repeated key and d1 with a null key: both rejected, old rows kept
    _deliver(spark, raw, CUSTOMERS, _customers("x", "x"), d2)
    _deliver(spark, raw, CUSTOMERS, _customers("y") + [(None, "u", "1", "c", "s")], d1)
    second = staging.stage_entity(spark, raw, stg, CUSTOMERS)
    assert [(o.status, o.rows_cnt) for o in second] == [("rejected", 2), ("rejected", 2)]
    got = staging.read_staged(spark, stg, CUSTOMERS).select("customer_id", "ingest_date").collect()
    assert sorted(tuple(r) for r in got) == [("a", d1), ("b", d1), ("c", d2)]
    row = staging.read_staged(spark, stg, CUSTOMERS).where("customer_id = 'a'").first()
    assert row["customer_zip_code_prefix"] == "01037" and row["customer_city"] == " City "


def test_unparsable_value_rejects_the_date(spark, scratch):
    raw, stg = f"{scratch}/raw", f"{scratch}/stg"
    day = date(2025, 12, 3)
    folder = date_dir(raw, ORDERS, day)
    os.makedirs(folder)
    with open(os.path.join(folder, ORDERS.file_name), "w") as f:
        f.write("a,b,c,d,e,f,g,h\n")
        f.write("o1,c1,delivered,2024-01-01 10:00:00,,,,2024-01-20\n")
        f.write("o2,c2,delivered,not a time,,,,2024-01-20\n")
    [outcome] = staging.stage_entity(spark, raw, stg, ORDERS)
    assert outcome.status == "rejected" and outcome.rows_cnt == 2
    assert staging.read_staged(spark, stg, ORDERS).count() == 0


def test_rerun_skips_handled_deliveries_and_reloads_changed_ones(spark, scratch):
    raw, stg = f"{scratch}/raw", f"{scratch}/stg"
    d1 = date(2025, 12, 1)
    _deliver(spark, raw, CUSTOMERS, _customers("a"), d1)
    staging.stage_entity(spark, raw, stg, CUSTOMERS)
    before = os.listdir(f"{stg}/customers/ingest_date={d1}")
    staging.stage_entity(spark, raw, stg, CUSTOMERS)
    assert os.listdir(f"{stg}/customers/ingest_date={d1}") == before
    _deliver(spark, raw, CUSTOMERS, _customers("a", "b", "c"), d1)
    [outcome] = staging.stage_entity(spark, raw, stg, CUSTOMERS)
    assert outcome.rows_cnt == 3
    assert staging.read_staged(spark, stg, CUSTOMERS).count() == 3


def test_header_only_delivery_empties_its_date(spark, scratch):
    raw, stg = f"{scratch}/raw", f"{scratch}/stg"
    d1, d2 = date(2025, 12, 1), date(2025, 12, 2)
    _deliver(spark, raw, CUSTOMERS, _customers("a"), d1)
    _deliver(spark, raw, CUSTOMERS, _customers("b"), d2)
    staging.stage_entity(spark, raw, stg, CUSTOMERS)
    _deliver(spark, raw, CUSTOMERS, [], d1)
    staging.stage_entity(spark, raw, stg, CUSTOMERS)
    got = staging.read_staged(spark, stg, CUSTOMERS).select("customer_id").collect()
    assert [r[0] for r in got] == ["b"]


def test_missing_delivery_is_an_error(spark, scratch):
    with pytest.raises(MissingDelivery):
        staging.stage_batch(spark, f"{scratch}/raw", f"{scratch}/stg", CUSTOMERS, date(2025, 12, 1))


def test_all_entities_round_trip_from_delivered_tables(spark, scratch, small_dir):
    raw, stg = f"{scratch}/raw", f"{scratch}/stg"
    tables = {s.name: read_delivered(spark, small_dir, s.delivered) for s in STAGED}
    for spec in STAGED:
        table = tables[spec.name]
        for (day,) in table.select("ingest_date").distinct().collect():
            rows = table.where(F.col("ingest_date") == F.lit(day))
            write_delivery(spark, as_delivery_text(rows, spec), date_dir(raw, spec, day), spec.file_name)
    report = staging.stage_all_batches(spark, raw, stg).collect()
    assert len(report) == sum(t.select("ingest_date").distinct().count() for t in tables.values())
    for spec in STAGED:
        table = tables[spec.name]
        keys = list(spec.key)
        bad = (table.groupBy("ingest_date", *keys).count()
               .where(" OR ".join(f"{k} IS NULL" for k in keys) + " OR count > 1")
               .select("ingest_date").distinct().collect())
        rejected = {r[0] for r in bad}
        statuses = {r["ingest_date"]: r["status"] for r in report if r["table_name"] == spec.name}
        assert {d for d, s in statuses.items() if s == "rejected"} == rejected
        want = table.where(~F.col("ingest_date").isin(list(rejected))) if rejected else table
        assert_same_rows(staging.read_staged(spark, stg, spec).collect(), want.collect())
    # a second full run changes nothing
    again = staging.stage_all_batches(spark, raw, stg).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, report))


def test_idempotence_check_reports_every_accepted_date(spark, scratch):
    raw, stg = f"{scratch}/raw", f"{scratch}/stg"
    _deliver(spark, raw, CUSTOMERS, _customers("a", "b"), date(2025, 12, 1))
    _deliver(spark, raw, CUSTOMERS, _customers("c", "c"), date(2025, 12, 2))
    rows = staging.check_idempotent(spark, raw, stg, CUSTOMERS).collect()
    assert [tuple(r) for r in rows] == [(date(2025, 12, 1), 2, 2, True)]


def test_staging_tables_can_be_registered_in_a_catalog(spark, scratch):
    raw, stg = f"{scratch}/raw", f"{scratch}/stg"
    staging.ensure_tables(spark, stg, (CUSTOMERS,), database="stg_catalog_test")
    staging.ensure_tables(spark, stg, (CUSTOMERS,), database="stg_catalog_test")
    _deliver(spark, raw, CUSTOMERS, _customers("a", "b"), date(2025, 12, 1))
    _deliver(spark, raw, CUSTOMERS, _customers("c"), date(2025, 12, 2))
    staging.stage_entity(spark, raw, stg, CUSTOMERS)
    staging.refresh_catalog(spark, "stg_catalog_test", CUSTOMERS, stg)
    query = "SELECT ingest_date, count(*) AS n FROM stg_catalog_test.customers GROUP BY ingest_date ORDER BY 1"
    got = spark.sql(query).collect()
    assert [tuple(r) for r in got] == [(date(2025, 12, 1), 2), (date(2025, 12, 2), 1)]
    _deliver(spark, raw, CUSTOMERS, [], date(2025, 12, 1))
    staging.stage_entity(spark, raw, stg, CUSTOMERS)
    staging.refresh_catalog(spark, "stg_catalog_test", CUSTOMERS, stg)
    assert [tuple(r) for r in spark.sql(query).collect()] == [(date(2025, 12, 2), 1)]
    columns = [c.name for c in spark.catalog.listColumns("stg_catalog_test.customers")]
    assert columns == CUSTOMERS.column_names + ["ingest_date"]


def test_restart_after_a_stop_equals_one_uninterrupted_run(spark, scratch):
    raw = f"{scratch}/raw"
    days = [date(2025, 12, 1), date(2025, 12, 2), date(2025, 12, 3)]
    _deliver(spark, raw, CUSTOMERS, _customers("a", "b"), days[0])
    _deliver(spark, raw, CUSTOMERS, _customers("c", "c"), days[1])
    _deliver(spark, raw, CUSTOMERS, _customers("d"), days[2])
    whole = sorted(map(tuple, staging.stage_all_batches(spark, raw, f"{scratch}/once", (CUSTOMERS,)).collect()))

    stopped = f"{scratch}/stopped"
    staging.stage_all(spark, raw, stopped, (CUSTOMERS,), dates=[days[0]])
    # a write that was cut off: rows left in the hidden pending folder
    leftover = f"{stopped}/customers/_pending/cut-off"
    spark.createDataFrame([("zz", "u", "1", "x", "y")], CUSTOMERS.schema(with_batch=False)).write.parquet(leftover)
    again = sorted(map(tuple, staging.stage_all_batches(spark, raw, stopped, (CUSTOMERS,)).collect()))
    assert again == whole
    def rows(root):
        return sorted(map(tuple, staging.read_staged(spark, root, CUSTOMERS).collect()))

    assert rows(stopped) == rows(f"{scratch}/once")


def test_staged_views_answer_parameterized_sql(spark, scratch):
    raw, stg = f"{scratch}/raw", f"{scratch}/stg"
    _deliver(spark, raw, CUSTOMERS, _customers("a", "b"), date(2025, 12, 1))
    _deliver(spark, raw, CUSTOMERS, _customers("c"), date(2025, 12, 2))
    staging.stage_entity(spark, raw, stg, CUSTOMERS)
    assert staging.register_staged_views(spark, stg, (CUSTOMERS,)) == ["stg_customers"]
    df = spark.sql("SELECT count(*) AS n FROM stg_customers WHERE ingest_date = :d", args={"d": date(2025, 12, 1)})
    assert df.first()["n"] == 2
    assert "PartitionFilters: [isnotnull(ingest_date" in df._jdf.queryExecution().executedPlan().toString()


def test_malformed_line_rejects_the_date_and_the_run_goes_on(spark, scratch):
    raw, stg = f"{scratch}/raw", f"{scratch}/stg"
    d1, d2 = date(2025, 12, 1), date(2025, 12, 2)
    _deliver(spark, raw, CUSTOMERS, _customers("a"), d1)
    folder = date_dir(raw, CUSTOMERS, d2)
    os.makedirs(folder)
    with open(os.path.join(folder, CUSTOMERS.file_name), "w") as f:
        f.write("a,b,c,d,e\nc1,u1,01037,x,SP\nc2,u2,01038,y\n")
    outcomes = staging.stage_entity(spark, raw, stg, CUSTOMERS)
    assert [(o.ingest_date, o.status, o.rows_cnt) for o in outcomes] == [(d1, "accepted", 1), (d2, "rejected", 2)]
    assert "alformed" in outcomes[1].reason or "MALFORMED" in outcomes[1].reason


def test_scan_raw_batch_reads_one_date_with_its_date(spark, scratch):
    from quayside.operators.batches import stamp_batch
    from quayside.sources.raw import scan_raw_batch

    raw = f"{scratch}/raw"
    _deliver(spark, raw, CUSTOMERS, _customers("a", "b"), date(2025, 12, 1))
    _deliver(spark, raw, CUSTOMERS, _customers("c"), date(2025, 12, 2))
    rows = scan_raw_batch(spark, raw, CUSTOMERS, date(2025, 12, 2)).collect()
    assert [(r["customer_id"], r["ingest_date"]) for r in rows] == [("c", date(2025, 12, 2))]
    with pytest.raises(MissingDelivery):
        scan_raw_batch(spark, raw, CUSTOMERS, date(2025, 12, 3))
    stamped = stamp_batch(spark.createDataFrame([("x", 1)], "a string, b int"), "2025-12-05", ["a"])
    assert [tuple(r) for r in stamped.collect()] == [("x", date(2025, 12, 5))]
