"""All-or-nothing writes of Parquet tables.

Parquet folders have no transactions, so each write goes aside first and is
swapped in with renames only after it is complete and validated:

* :func:`replace_by_date` replaces one ``ingest_date=D`` partition folder;
* :func:`truncate_reload` replaces a whole table folder.

The previous content is moved, not deleted, to a ``_retired/<token>`` folder
beside it, so a failed swap can be rolled back and operators decide when to
purge old versions.  Folders whose names start with ``_`` are invisible to
Spark's readers, so readers never see a half-written date or table.  The
promise is one writer per table, or per date of a table, at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside import fs
from quayside.operators.batches import stamp_batch
from quayside.operators.quality import KeyViolation, key_violations
from quayside.specs import BATCH_COLUMN

PENDING = "_pending"
RETIRED = "_retired"


@dataclass(frozen=True)
class WriteResult:
    """Where a write landed, how many rows it wrote, and its token."""

    path: str
    rows: int
    token: str


def partition_dir(table_root: str, day: date | str, column: str = BATCH_COLUMN) -> str:
    """Folder of one date of a date-partitioned table."""
    return fs.join(table_root, f"{column}={day}")


def swap_in(spark: SparkSession, new_dir: str, target: str, retire_to: str) -> None:
    """Put ``new_dir`` at ``target``, moving any current ``target`` aside first."""
    moved = False
    if fs.exists(spark, target):
        fs.rename(spark, target, retire_to)
        moved = True
    try:
        fs.rename(spark, new_dir, target)
    except Exception:
        if moved and not fs.exists(spark, target):
            fs.rename(spark, retire_to, target)
        raise


def finish_swap(spark: SparkSession, table_path: str) -> bool:
    """Complete a whole-table swap that stopped between its two renames; True if there was one.

    Only a complete write is ever swapped, so a missing table with both its
    old and its new content of the same write aside is waiting for the new one.
    """
    parent, name = table_path.rstrip("/").rsplit("/", 1)
    return _finish(spark, table_path, fs.join(parent, PENDING), fs.join(parent, RETIRED), name + "-", "")


def finish_date_swap(spark: SparkSession, table_root: str, day: date | str, column: str = BATCH_COLUMN) -> bool:
    """The same for one date of a date-partitioned table; a date emptied on purpose stays empty."""
    return _finish(spark, partition_dir(table_root, day, column), fs.join(table_root, PENDING), fs.join(table_root, RETIRED), "",
                   f"{column}={day}")


def _finish(spark: SparkSession, target: str, pending: str, retired: str, prefix: str, inner: str) -> bool:
    if fs.exists(spark, target):
        return False
    for entry in reversed(fs.list_dir(spark, pending)):
        old = fs.join(retired, entry.name, inner) if inner else fs.join(retired, entry.name)
        if entry.name.startswith(prefix) and fs.exists(spark, old):
            fs.rename(spark, entry.path, target)
            return True
    return False


def retire(spark: SparkSession, target: str, retire_to: str) -> bool:
    """Move ``target`` out of the table; False when it did not exist."""
    if not fs.exists(spark, target):
        return False
    fs.rename(spark, target, retire_to)
    return True


def _conform(df: DataFrame, schema: T.StructType | None) -> DataFrame:
    """Select the declared columns in declared order, refusing other types."""
    if schema is None:
        return df
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"rows lack declared columns {missing}")
    wrong = [f.name for f in schema.fields if have[f.name] != f.dataType]
    if wrong:
        detail = ", ".join(f"{n}: {have[n].simpleString()}" for n in wrong)
        raise TypeError(f"columns do not have their declared types ({detail})")
    return df.select(*[f.name for f in schema.fields])


def write_aside(spark: SparkSession, df: DataFrame, pending: str, fmt: str = "parquet",
                options: dict[str, str] | None = None, partition_by: list[str] | None = None) -> int:
    """Write ``df`` to a folder nobody reads yet; returns the number of rows written."""
    # unique per write: writes of one session may run concurrently
    obs = Observation(f"rows_written_{uuid.uuid4().hex}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(pending)
    return int(obs.get.get("rows", 0) or 0)


def replace_by_date(
    spark: SparkSession,
    rows: DataFrame,
    table_root: str,
    day: date | str,
    schema: T.StructType | None = None,
    keys: list[str] | tuple[str, ...] = (),
    column: str = BATCH_COLUMN,
) -> WriteResult:
    """Replace exactly the rows of one date of a date-partitioned table.

    ``rows`` may carry the date column (every value must equal ``day``) or
    not.  The rows are validated against ``schema`` before writing, written
    aside, checked for null and repeated ``keys`` when given, and then swapped
    in.  An empty batch removes the date.  On any failure the date keeps its
    previous rows and the exception propagates.
    """
    day_str = str(day)
    if column in rows.columns:
        mismatch = F.concat(F.lit(f"QUAYSIDE_BAD_VALUE: row outside batch {day_str}: "), F.col(column).cast("string"))
        outside = F.col(column).isNull() | (F.col(column) != F.lit(day_str).cast("date"))
        # a predicate, not a column: the column is dropped before writing and
        # a projection of it would be pruned, a filter never is
        rows = rows.where(F.when(outside, F.raise_error(mismatch)).otherwise(F.lit(True)))
    else:
        rows = stamp_batch(rows, day_str, batch=column)
    rows = _conform(rows, schema)
    finish_date_swap(spark, table_root, day_str, column)
    token = fs.new_token()
    pending = fs.join(table_root, PENDING, token)
    target = partition_dir(table_root, day_str, column)
    retired = fs.join(table_root, RETIRED, token, f"{column}={day_str}")
    try:
        content = rows.drop(column)
        n = write_aside(spark, content, pending)
        if keys and n:
            written = spark.read.schema(content.schema).parquet(pending)
            nulls, dups = key_violations(written, list(keys))
            if nulls or dups:
                violation = KeyViolation(list(keys), nulls, dups)
                violation.rows = n
                raise violation
        if n == 0:
            fs.delete_own(spark, pending)
            retire(spark, target, retired)
        else:
            swap_in(spark, pending, target, retired)
    except Exception:
        fs.delete_own(spark, pending)
        raise
    fs.mkdirs(spark, table_root)
    return WriteResult(target, n, token)


def truncate_reload(
    spark: SparkSession,
    rows: DataFrame,
    table_path: str,
    schema: T.StructType | None = None,
    keys: list[str] | tuple[str, ...] = (),
    partition_by: list[str] | None = None,
    discard_previous: bool = False,
) -> WriteResult:
    """Replace a whole table with ``rows``; never leaves it empty or partial.

    The new content is written beside the table, validated (schema, and null
    or repeated ``keys`` when given), then swapped in.  If anything fails the
    earlier content stays in place, whole and readable.  The replaced content
    is retired, or deleted after the swap with ``discard_previous`` (only for
    callers that wrote that content themselves in the same run).
    """
    rows = _conform(rows, schema)
    finish_swap(spark, table_path)
    parent, name = table_path.rstrip("/").rsplit("/", 1)
    token = fs.new_token()
    pending = fs.join(parent, PENDING, f"{name}-{token}")
    retired = fs.join(parent, RETIRED, f"{name}-{token}")
    try:
        n = write_aside(spark, rows, pending, partition_by=partition_by)
        if keys and n:
            nulls, dups = key_violations(spark.read.schema(rows.schema).parquet(pending), list(keys))
            if nulls or dups:
                violation = KeyViolation(list(keys), nulls, dups)
                violation.rows = n
                raise violation
        swap_in(spark, pending, table_path, retired)
    except Exception:
        fs.delete_own(spark, pending)
        raise
    if discard_previous:
        fs.delete_own(spark, retired)
    return WriteResult(table_path, n, token)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table written by this module; an absent table reads as empty with ``schema``."""
    if schema is not None:
        if not fs.exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)
    return spark.read.parquet(path)
