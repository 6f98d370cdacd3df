"""Deliveries, swaps and reports under faults: split files, interrupted renames, values that do not fit."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from quayside import fs
from quayside.functions.numeric import fits_decimal
from quayside.functions.timing import load_clock
from quayside.operators.quality import orphan_counts
from quayside.sinks import tables
from quayside.sources.csv_strict import read_csv_strict
from quayside.specs import SELLERS


def test_control_character_is_text(spark, scratch):
    with open(f"{scratch}/{SELLERS.file_name}", "w") as file:
        file.write("a,b,c,d\n" + "x,\x01,,\n")
    row = read_csv_strict(spark, f"{scratch}/{SELLERS.file_name}", SELLERS).first()
    assert row[1] == "\x01" and row[2] is None


@pytest.fixture
def stopped(monkeypatch):
    """The second rename of the next swap never happens, nor does anything after it."""

    class Stop(BaseException):
        pass

    def arm():
        calls, rename = [], fs.rename

        def once(spark, src, dst):
            calls.append(src)
            if len(calls) == 2:
                raise Stop
            rename(spark, src, dst)

        monkeypatch.setattr(fs, "rename", once)
        return Stop, lambda: monkeypatch.setattr(fs, "rename", rename)

    return arm


def test_table_swap_is_finished_after_a_stop(spark, scratch, stopped):
    path = f"{scratch}/t"
    tables.truncate_reload(spark, spark.range(3), path)
    stop, release = stopped()
    with pytest.raises(stop):
        tables.truncate_reload(spark, spark.range(5), path)
    release()
    assert not fs.exists(spark, path)
    assert tables.finish_swap(spark, path) and spark.read.parquet(path).count() == 5
    assert not tables.finish_swap(spark, path)


def test_date_swap_is_finished_after_a_stop(spark, scratch, stopped):
    root, day = f"{scratch}/t", date(2025, 1, 1)
    tables.replace_by_date(spark, spark.range(3), root, day)
    stop, release = stopped()
    with pytest.raises(stop):
        tables.replace_by_date(spark, spark.range(5), root, day)
    release()
    assert tables.finish_date_swap(spark, root, day) and spark.read.parquet(root).count() == 5
    tables.replace_by_date(spark, spark.range(0), root, day)
    assert not tables.finish_date_swap(spark, root, day)


def test_dates_with_null_references_only_are_reported(spark):
    child = spark.createDataFrame([(None, "d1"), ("x", "d2"), ("y", "d2")], "v string, ingest_date string")
    parent = spark.createDataFrame([("x", "d2")], "v string, ingest_date string")
    got = {r.ingest_date: r.orphan_rows for r in orphan_counts(child, "v", parent, "v", null_is_orphan=False).collect()}
    assert got == {"d1": 0, "d2": 1}


def test_load_time_is_not_before_the_load():
    before = datetime.now(timezone.utc).replace(tzinfo=None)
    assert load_clock().load_time >= before


def test_overflow_fails_even_if_the_value_is_unused(spark):
    rows = spark.range(1).withColumn("sum", F.lit("99999999999.00").cast("decimal(22,2)"))
    with pytest.raises(Exception, match="QUAYSIDE_OVERFLOW"):
        rows.where(fits_decimal("sum")).select("id").collect()
