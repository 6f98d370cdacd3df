"""All-or-nothing replacement of a date and of a whole table."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from quayside.operators.quality import KeyViolation
from quayside.sinks.tables import read_table, replace_by_date, truncate_reload

SCHEMA = "k string, v int, ingest_date date"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_replace_touches_only_its_date(spark, scratch):
    t = f"{scratch}/t"
    d1, d2 = date(2025, 12, 1), date(2025, 12, 2)
    replace_by_date(spark, _rows(spark, [("a", 1, d1), ("a", 1, d1)]), t, d1)
    replace_by_date(spark, _rows(spark, [("b", 2, d2)]), t, d2)
    replace_by_date(spark, _rows(spark, [("c", 3, d2)]), t, d2)
    replace_by_date(spark, _rows(spark, [("c", 3, d2)]), t, d2)
    got = sorted(tuple(r) for r in read_table(spark, t, _rows(spark, []).schema).collect())
    assert got == [("a", 1, d1), ("a", 1, d1), ("c", 3, d2)]


def test_empty_batch_removes_the_date(spark, scratch):
    t = f"{scratch}/t"
    d1, d2 = date(2025, 12, 1), date(2025, 12, 2)
    replace_by_date(spark, _rows(spark, [("a", 1, d1)]), t, d1)
    replace_by_date(spark, _rows(spark, [("b", 1, d2)]), t, d2)
    replace_by_date(spark, _rows(spark, []), t, d1)
    got = [tuple(r) for r in read_table(spark, t, _rows(spark, []).schema).collect()]
    assert got == [("b", 1, d2)]


def test_failed_replacement_keeps_previous_rows(spark, scratch):
    t = f"{scratch}/t"
    d1 = date(2025, 12, 1)
    replace_by_date(spark, _rows(spark, [("a", 1, d1)]), t, d1)
    bad = _rows(spark, [("x", 1, d1), ("y", 0, d1)]).withColumn("v", (F.lit(1) / F.col("v")).cast("int"))
    with pytest.raises(Exception):
        replace_by_date(spark, bad, t, d1)
    with pytest.raises(KeyViolation):
        replace_by_date(spark, _rows(spark, [("x", 1, d1), ("x", 2, d1)]), t, d1, keys=["k"])
    with pytest.raises(Exception):
        replace_by_date(spark, _rows(spark, [("x", 1, date(2025, 12, 9))]), t, d1)
    got = [tuple(r) for r in read_table(spark, t, _rows(spark, []).schema).collect()]
    assert got == [("a", 1, d1)]


def test_replacement_refuses_wrong_types(spark, scratch):
    rows = spark.createDataFrame([("a", "1", date(2025, 12, 1))], "k string, v string, ingest_date date")
    with pytest.raises(TypeError):
        replace_by_date(spark, rows, f"{scratch}/t", date(2025, 12, 1), schema=_rows(spark, []).schema)


def test_truncate_reload_replaces_whole_and_survives_failure(spark, scratch):
    t = f"{scratch}/p"
    truncate_reload(spark, _rows(spark, [("a", 1, date(2025, 12, 1)), ("b", 2, date(2025, 12, 2))]), t)
    truncate_reload(spark, _rows(spark, [("c", 3, date(2025, 12, 3))]), t)
    assert [r["k"] for r in spark.read.parquet(t).collect()] == ["c"]
    bad = _rows(spark, [("x", 0, date(2025, 12, 3))]).withColumn("v", (F.lit(1) / F.col("v")).cast("int"))
    with pytest.raises(Exception):
        truncate_reload(spark, bad, t)
    assert [r["k"] for r in spark.read.parquet(t).collect()] == ["c"]
    truncate_reload(spark, _rows(spark, []), t)
    empty = spark.read.parquet(t)
    assert empty.count() == 0 and empty.columns == ["k", "v", "ingest_date"]


def test_concurrent_writes_count_their_own_rows(spark, scratch):
    from quayside.plans.parallel import run_all

    sizes = {f"t{i}": 10 * (i + 1) for i in range(6)}
    tasks = {name: (lambda n=name, k=k: replace_by_date(
        spark, spark.range(k).selectExpr("cast(id as string) as k", "cast(id as int) as v"),
        f"{scratch}/{n}", date(2025, 12, 1)).rows) for name, k in sizes.items()}
    assert run_all(tasks, workers=6) == sizes
