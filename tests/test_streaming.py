"""Streaming counts and staging survive restarts without loss or double counting."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import functions as F

from quayside.plans.staging import read_staged
from quayside.sources.raw import as_delivery_text, date_dir, write_delivery
from quayside.specs import CUSTOMERS
from quayside.streaming.counts import orders_by_status_stream, rows_per_batch_stream

SCHEMA = "order_id string, order_status string, ingest_date date"


def _drop(spark, folder, name, rows):
    """Land one Parquet file in the watched folder, as an upstream writer would."""
    staging = os.path.join(os.path.dirname(folder), f"_build_{name}")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(staging)
    [part] = [f for f in os.listdir(staging) if f.startswith("part-")]
    os.rename(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def test_counts_resume_from_checkpoint_and_keep_late_rows(spark, scratch):
    src, ckpt, out = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out"
    os.makedirs(src)
    d1, d2 = date(2025, 12, 1), date(2025, 12, 2)
    _drop(spark, src, "f1", [("a", "delivered", d2), ("b", "DELIVERED", d2)])
    first = rows_per_batch_stream(spark, src, spark.createDataFrame([], SCHEMA).schema, ckpt, out).collect()
    assert sorted(map(tuple, first)) == [(d2, 2)]
    # rows of an earlier date arrive late, after a restart
    _drop(spark, src, "f2", [("c", "delivered", d1), ("a", "delivered", d2)])
    second = rows_per_batch_stream(spark, src, spark.createDataFrame([], SCHEMA).schema, ckpt, out).collect()
    assert sorted(map(tuple, second)) == [(d1, 1), (d2, 3)]
    third = rows_per_batch_stream(spark, src, spark.createDataFrame([], SCHEMA).schema, ckpt, out).collect()
    assert sorted(map(tuple, third)) == [(d1, 1), (d2, 3)]


def test_status_counts_keep_exact_text(spark, scratch):
    src = f"{scratch}/in"
    os.makedirs(src)
    d = date(2025, 12, 3)
    _drop(spark, src, "f1", [("a", "delivered", d), ("b", "delivered ", d), ("c", None, d), ("a", "delivered", d)])
    rows = orders_by_status_stream(spark, src, spark.createDataFrame([], SCHEMA).schema,
                                   f"{scratch}/ckpt", f"{scratch}/out").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(d, "delivered", 2), (d, "delivered ", 1), (d, None, 1)],
                                                       key=str)


def test_stream_stages_files_as_they_land(spark, scratch):
    from quayside.streaming.staging import stage_stream

    raw, stg, ckpt = f"{scratch}/raw", f"{scratch}/stg", f"{scratch}/ckpt"
    d1, d2 = date(2025, 12, 1), date(2025, 12, 2)

    def land(rows, day):
        df = spark.createDataFrame(rows, CUSTOMERS.schema(with_batch=False))
        write_delivery(spark, as_delivery_text(df, CUSTOMERS), date_dir(raw, CUSTOMERS, day), CUSTOMERS.file_name)

    land([("a", "u", "1", "x", "y")], d1)
    stage_stream(spark, raw, stg, CUSTOMERS, ckpt)
    land([("b", "u", "1", "x", "y"), ("b", "u", "1", "x", "y")], d2)
    outcomes = []
    stage_stream(spark, raw, stg, CUSTOMERS, ckpt, outcomes=outcomes)
    assert [(o.ingest_date, o.status) for o in outcomes] == [(d2, "rejected")]
    got = read_staged(spark, stg, CUSTOMERS).select("customer_id", F.col("ingest_date")).collect()
    assert [tuple(r) for r in got] == [("a", d1)]


def test_republished_results_do_not_pile_up(spark, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"
    os.makedirs(src)
    for i in range(4):
        _drop(spark, src, f"f{i}", [(f"o{i}", "delivered", date(2025, 12, 1))])
    schema = spark.createDataFrame([], SCHEMA).schema
    rows = rows_per_batch_stream(spark, src, schema, f"{scratch}/ckpt", out, max_files_per_trigger=1).collect()
    assert [tuple(r) for r in rows] == [(date(2025, 12, 1), 4)]
    retired = os.path.join(scratch, "_retired")
    assert not os.path.exists(retired) or len(os.listdir(retired)) <= 1
