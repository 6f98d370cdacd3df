"""Save the sound lines of rejected deliveries.

Staging accepts a delivery whole or not at all, so one bad line costs a whole
day.  Salvage reads a rejected file again, line by line: exact repeats are
dropped, lines that cannot be staged go to quarantine with the reason, and the
rest become that date's staged rows.  RAW stays as it is, and so do dates that
staging accepted.  Every write replaces one date whole, so repeating a salvage
changes nothing.

Quarantined lines are Parquet under ``<root>/table_name=T/ingest_date=D``, with
the fields' delivered text, so that all tables can be read together.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside import fs
from quayside.functions.casts import cast_columns, invalid_text, try_cast_text
from quayside.operators.joins import join_lookup
from quayside.plans.parallel import DEFAULT_WORKERS, run_all
from quayside.plans.staging import rejected_deliveries, table_root
from quayside.session import checkpoint_root
from quayside.sinks.tables import read_table, replace_by_date
from quayside.sources.csv_strict import read_csv_text
from quayside.sources.raw import Delivery
from quayside.specs import BATCH_COLUMN, STAGED, TableSpec

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
    T.StructField("malformed_line", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField(BATCH_COLUMN, T.DateType()),
])
REPORT_SCHEMA = "table_name string, ingest_date date, lines_cnt bigint, repeats_cnt bigint, quarantined_cnt bigint, staged_cnt bigint"


def _own_fault(spec: TableSpec) -> Column:
    """Why a line cannot be staged whatever the other lines hold; null for a sound one."""
    faults = [F.when(F.col("_malformed").isNotNull(), F.lit("malformed line"))]
    faults += [F.when(F.col(c).isNull(), F.lit(f"{c} is part of the key and empty")) for c in spec.key]
    faults += [F.when(invalid_text(F.col(c), t), F.lit(f"{c} does not hold a {t.simpleString()}")) for c, t in spec.columns]
    return F.coalesce(*faults)


def judge_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per different line: its fields, how many ``_copies`` were delivered, and the ``_reason`` against staging it.

    ``lines`` has the delivered fields as text, and ``_malformed`` with the text
    of lines that do not have one value for each column.  Where several
    different lines share a key, none of them can be trusted.
    """
    types = dict(spec.columns)
    # as staging compares them: 1 and 01 are the same number
    parts = [F.coalesce(try_cast_text(F.col(c), types[c]).cast("string"), F.col(c)) for c in spec.key]
    checkpoint_root(lines.sparkSession)
    distinct = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_copies")).withColumns(
        {"_fault": _own_fault(spec), "_key": F.to_json(F.array(*parts))}).checkpoint(eager=True)
    shared = distinct.groupBy("_key").agg(F.count(F.lit(1)).alias("_lines")).where("_lines > 1") if spec.key else None
    if shared is None:
        return distinct.withColumnRenamed("_fault", "_reason").drop("_key")
    clash = F.when(F.col("_lines").isNotNull(), F.lit("different lines have this key"))
    return join_lookup(distinct, shared, "_key").withColumn("_reason", F.coalesce("_fault", clash)).drop("_key", "_fault", "_lines")


def salvage_delivery(spark: SparkSession, delivery: Delivery, stg_root: str, quarantine_root: str) -> tuple:
    """Stage the sound lines of one delivery and quarantine the others; returns its row of the report."""
    spec, day = delivery.spec, delivery.day
    lines = read_csv_text(spark, delivery.paths, spec, mode="PERMISSIVE", malformed="_malformed")
    judged = judge_lines(lines, spec).checkpoint(eager=True)
    bad = judged.where("_reason IS NOT NULL").select(
        F.col("_reason").alias("reason"), F.map_from_arrays(F.array(*map(F.lit, spec.column_names)), F.array(*spec.column_names)).alias("fields"),
        F.col("_malformed").alias("malformed_line"))
    sound = cast_columns(judged.where("_reason IS NULL"), spec.columns)
    quarantined = replace_by_date(spark, bad, fs.join(quarantine_root, f"table_name={spec.name}"), day)
    staged = replace_by_date(spark, sound, table_root(stg_root, spec), day, schema=spec.schema(), keys=spec.key)
    total, repeats = judged.agg(F.coalesce(F.sum("_copies"), F.lit(0)), F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0))).first()
    log.info("salvaged %s of %s: %s of %s lines staged", spec.name, day, staged.rows, total)
    return spec.name, day, total, repeats, quarantined.rows, staged.rows


def salvage_rejected_dates(spark: SparkSession, raw_root: str, stg_root: str, quarantine_root: str,
                           specs: tuple[TableSpec, ...] = STAGED, dates: list[date] | None = None,
                           workers: int = DEFAULT_WORKERS) -> DataFrame:
    """Salvage every delivery that staging rejected (or those of ``dates``); one row of counts for each.

    A date that was accepted before and whose corrected file was rejected gets
    the sound lines of the corrected file.
    """
    rejected = [d for d in rejected_deliveries(spark, raw_root, stg_root, specs) if dates is None or d.day in dates]
    done = run_all({f"{d.spec.name} {d.day}": partial(salvage_delivery, spark, d, stg_root, quarantine_root) for d in rejected}, workers)
    for result in done.values():
        if isinstance(result, BaseException):
            raise result
    return spark.createDataFrame(list(done.values()), REPORT_SCHEMA)


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    """All quarantined lines with their table, delivery date and reason."""
    return read_table(spark, quarantine_root, QUARANTINE_SCHEMA)
