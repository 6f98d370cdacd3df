"""Staging from deliveries that hold only what changed.

An increment names the delivery it follows, the rows whose key is new or whose
values changed, and the keys that are gone.  Staging keeps full snapshots, so each
increment is applied to the staged rows of the date it follows and written as
its own date; everything that reads staging works on as before.

An increment lies under ``<root>/<table>/ingest_date=D`` as two Parquet folders,
``changed`` and ``removed``, and a text file ``follows`` with the earlier date
(empty for a whole delivery).  That file comes last: without it the increment is
still being delivered and is left alone.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside import fs
from quayside.operators.batches import filter_batch
from quayside.plans.parallel import DEFAULT_WORKERS, run_all
from quayside.plans.staging import read_staged, table_root
from quayside.sinks.tables import finish_date_swap, partition_dir, replace_by_date
from quayside.specs import BATCH_COLUMN, STAGED, TableSpec

log = logging.getLogger(__name__)

WHOLE = "whole delivery"
REPORT_SCHEMA = "table_name string, ingest_date date, upserts_cnt bigint, deletes_cnt bigint, rows_cnt bigint"


class MissingSnapshot(ValueError):
    """An increment follows a date that is not staged."""


@dataclass(frozen=True)
class Increment:
    """One delivered increment: its folder, its date, and the date it follows (none for a whole delivery)."""

    spec: TableSpec
    path: str
    day: date
    follows: date | None


def write_increment(spark: SparkSession, root: str, spec: TableSpec, day: date, changed: DataFrame,
                    removed: DataFrame | None = None, follows: date | None = None) -> None:
    """Deliver an increment; without ``follows``, ``changed`` is the whole table."""
    path = fs.join(root, spec.name, f"{BATCH_COLUMN}={day}")
    changed.select(*spec.column_names).write.parquet(fs.join(path, "changed"))
    if follows is not None:
        (changed.limit(0) if removed is None else removed).select(*spec.key).write.parquet(fs.join(path, "removed"))
    fs.write_text(spark, fs.join(path, "follows"), str(follows or WHOLE))


def find_increments(spark: SparkSession, root: str, spec: TableSpec) -> list[Increment]:
    """Completely delivered increments of one table, oldest first."""
    found = []
    for entry in fs.list_dir(spark, fs.join(root, spec.name)):
        follows = fs.read_text(spark, fs.join(entry.path, "follows")) if entry.name.startswith(f"{BATCH_COLUMN}=") else None
        if follows:
            earlier = None if follows.strip() == WHOLE else date.fromisoformat(follows.strip())
            found.append(Increment(spec, entry.path, date.fromisoformat(entry.name.split("=", 1)[1]), earlier))
    return sorted(found, key=lambda i: i.day)


def apply_increment(before: DataFrame, changed: DataFrame, removed: DataFrame, keys: list[str]) -> DataFrame:
    """The snapshot after an increment; a key that is both removed and changed stays, with its new values."""
    touched = changed.select(*keys).union(removed.select(*keys))
    return before.join(touched, keys, "left_anti").unionByName(changed)


def stage_increment(spark: SparkSession, increment: Increment, stg_root: str) -> tuple:
    """Write the full snapshot of an increment's date; returns its row of the report.

    Only that date is replaced, in one step, so applying an increment again
    changes nothing.  Raises :class:`MissingSnapshot` if the date it follows is not
    staged, and ``KeyViolation`` if a key is null or given twice; the date then
    keeps what it held.
    """
    spec, root = increment.spec, table_root(stg_root, increment.spec)
    schema = spec.schema(with_batch=False)
    rows = changed = spark.read.schema(schema).parquet(fs.join(increment.path, "changed"))
    deletes = 0
    if increment.follows is not None:
        finish_date_swap(spark, root, increment.follows)
        if increment.follows >= increment.day or not fs.exists(spark, partition_dir(root, increment.follows)):
            raise MissingSnapshot(f"{spec.name} of {increment.day} follows {increment.follows}, which is not staged before it")
        removed = spark.read.schema(schema).parquet(fs.join(increment.path, "removed")).select(*spec.key)
        deletes = removed.count()
        before = filter_batch(read_staged(spark, stg_root, spec), increment.follows).drop(BATCH_COLUMN)
        rows = apply_increment(before, changed, removed, list(spec.key))
    staged = replace_by_date(spark, rows, root, increment.day, schema=spec.schema(), keys=spec.key)
    log.info("staged %s of %s from an increment: %s rows", spec.name, increment.day, staged.rows)
    return spec.delivered, increment.day, changed.count(), deletes, staged.rows


def _stage_table(spark: SparkSession, root: str, stg_root: str, spec: TableSpec) -> list[tuple]:
    return [stage_increment(spark, increment, stg_root) for increment in find_increments(spark, root, spec)]


def stage_from_increments(spark: SparkSession, root: str, stg_root: str, specs: tuple[TableSpec, ...] = STAGED,
                          workers: int = DEFAULT_WORKERS) -> DataFrame:
    """Stage every delivered increment, each table in date order; one row of counts for each.

    Tables load side by side.  A refused increment stops its own table, whose
    later ones would build on it; the others are finished before it is raised.
    """
    done = run_all({spec.name: partial(_stage_table, spark, root, stg_root, spec) for spec in specs}, workers)
    for result in done.values():
        if isinstance(result, BaseException):
            raise result
    return spark.createDataFrame([row for rows in done.values() for row in rows], REPORT_SCHEMA)
