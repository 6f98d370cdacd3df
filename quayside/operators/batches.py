"""Batch (delivery date) selection and bookkeeping.

Every delivery is a full snapshot, so a metric reads exactly one batch: the
newest by default, or the newest not after a cutoff for replaying history.
The chosen date is resolved once and applied as a literal filter, which the
Parquet scan receives as a pushed filter (or a pruned partition for tables
partitioned by ``ingest_date``).
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.timing import LoadClock
from quayside.specs import BATCH_COLUMN


def stamp_batch(rows: DataFrame, day: date | str, columns: list[str] | None = None,
                batch: str = BATCH_COLUMN) -> DataFrame:
    """Select the declared columns and append the constant batch date."""
    cols = columns or [c for c in rows.columns if c != batch]
    return rows.select(*cols, F.lit(str(day)).cast("date").alias(batch))


def filter_batch(table: DataFrame, day: date | str, batch: str = BATCH_COLUMN) -> DataFrame:
    """Rows of one batch date."""
    return table.where(F.col(batch) == F.lit(str(day)).cast("date"))


def filter_as_of(table: DataFrame, cutoff: date | str | None, batch: str = BATCH_COLUMN) -> DataFrame:
    """Hide batches delivered after ``cutoff`` (no cutoff hides nothing)."""
    if cutoff is None:
        return table
    return table.where(F.col(batch) <= F.lit(str(cutoff)).cast("date"))


def max_batch_date(table: DataFrame, batch: str = BATCH_COLUMN) -> date | None:
    """Newest batch date that has rows; None for an empty table."""
    value = table.select(F.max(batch).alias("d")).first()["d"]
    if isinstance(value, datetime):
        return value.date()
    return value


def latest_snapshot(table: DataFrame, batch: str = BATCH_COLUMN,
                    day: date | None = None) -> tuple[DataFrame, date | None]:
    """The rows of the newest batch and its date; an empty table gives no rows.

    ``day`` names the newest batch when the caller already knows it (for
    instance from a partition listing), which saves the aggregate.
    """
    newest = day if day is not None else max_batch_date(table, batch)
    if newest is None:
        return table.where(F.lit(False)), None
    return filter_batch(table, newest, batch), newest


def previous_batch_date(table: DataFrame, before: date, batch: str = BATCH_COLUMN) -> date | None:
    """Newest batch date strictly before ``before``."""
    return max_batch_date(table.where(F.col(batch) < F.lit(str(before)).cast("date")), batch)


def max_ingest_date(table: DataFrame, batch: str = BATCH_COLUMN) -> DataFrame:
    """One row: the newest batch date with rows (null when empty)."""
    return table.agg(F.max(batch).alias("max_ingest_date"))


def list_batches(table: DataFrame, batch: str = BATCH_COLUMN) -> DataFrame:
    """Distinct batch dates, ascending."""
    return table.select(F.col(batch).alias("ingest_date")).distinct().orderBy("ingest_date")


def rows_per_batch(table: DataFrame, batch: str = BATCH_COLUMN) -> DataFrame:
    """Rows per batch date, in date order."""
    return (table.groupBy(F.col(batch).alias("ingest_date"))
            .agg(F.count(F.lit(1)).alias("count")).orderBy("ingest_date"))


def rows_per_batch_all(tables: dict[str, DataFrame], batch: str = BATCH_COLUMN) -> DataFrame:
    """Rows per table and batch date, flagging each table's newest date.

    Each table is reduced to one row per date before the union, so the
    window that finds the newest date only sees (tables x dates) rows.
    """
    from pyspark.sql import Window

    parts = [t.groupBy(F.col(batch).alias("ingest_date")).agg(F.count(F.lit(1)).alias("rows_cnt"))
             .select(F.lit(name).alias("table_name"), "ingest_date", "rows_cnt")
             for name, t in tables.items()]
    counts = reduce(DataFrame.unionByName, parts)
    newest = F.max("ingest_date").over(Window.partitionBy("table_name"))
    return (counts.withColumn("is_latest", F.col("ingest_date") == newest)
            .select("table_name", "ingest_date", F.col("rows_cnt").cast("long"), "is_latest")
            .orderBy("table_name", "ingest_date"))


def staging_row_counts(tables: dict[str, DataFrame], day: date | str, batch: str = BATCH_COLUMN) -> DataFrame:
    """One labelled row count per table for one date; a table without rows gives 0."""
    parts = [filter_batch(t, day, batch).agg(F.count(F.lit(1)).alias("rows_cnt"))
             .select(F.lit(label).alias("tbl"), F.col("rows_cnt").cast("long"))
             for label, t in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def audit_projection(rows: DataFrame, clock: LoadClock, batch: str = BATCH_COLUMN) -> DataFrame:
    """Rename the batch date to ``src_ingest_date`` and add the run's ``load_dttm``."""
    cols = [c for c in rows.columns if c != batch]
    return rows.select(*cols, F.col(batch).alias("src_ingest_date"), clock.load_time_col().alias("load_dttm"))


def sorted_report(rows: DataFrame, keys: list[str | tuple[str, bool]]) -> DataFrame:
    """A full sort of a (small) report: nulls last ascending, first descending.

    ``keys`` are column names (ascending) or (name, descending) pairs.
    """
    order = []
    for key in keys:
        name, desc = (key, False) if isinstance(key, str) else key
        order.append(F.col(name).desc_nulls_first() if desc else F.col(name).asc_nulls_last())
    return rows.orderBy(*order)


def preview_rows(rows: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows for a quick look; which rows is left to the engine."""
    return rows.limit(n)
