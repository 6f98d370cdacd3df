"""Key, null and reference checks of delivery batches.

Parquet enforces neither primary keys nor NOT NULL, so both are explicit
aggregations here.  Every check groups by the batch date, so one pass covers
all dates of a table.  Reference checks pre-aggregate the child side to one
row per (value, date) before joining, so a hot value (one seller or order
holding a large share of the rows) is reduced map-side and never becomes one
huge join partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.specs import BATCH_COLUMN, Reference, TableSpec


class KeyViolation(ValueError):
    """A batch has null key parts or repeated keys."""

    def __init__(self, keys: list[str], null_rows: int, dup_rows: int):
        self.keys = keys
        self.null_rows = null_rows
        self.dup_rows = dup_rows
        self.rows: int | None = None
        super().__init__(f"key ({', '.join(keys)}): {null_rows} rows with a null part, {dup_rows} rows repeating a key")


def any_null(cols: list[str]) -> Column:
    """True where any of the columns is null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def key_counts(df: DataFrame, keys: list[str], by: list[str] = ()) -> DataFrame:
    """Rows per key value (nulls grouped together), optionally per extra columns."""
    return df.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("n"))


def key_violations(df: DataFrame, keys: list[str]) -> tuple[int, int]:
    """(rows with a null key part, rows whose non-null key occurs more than once).

    One job: a shuffle on the key columns only, then a global sum.
    """
    counted = key_counts(df.select(*keys), keys)
    nulls = any_null(keys)
    row = counted.agg(
        F.coalesce(F.sum(F.when(nulls, F.col("n"))), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(~nulls & (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("dup_rows"),
    ).first()
    return int(row["null_rows"]), int(row["dup_rows"])


def check_key(df: DataFrame, keys: list[str]) -> None:
    """Raise :class:`KeyViolation` when a key part is null or a key repeats."""
    nulls, dups = key_violations(df, keys)
    if nulls or dups:
        raise KeyViolation(keys, nulls, dups)


def check_unique_key(df: DataFrame, keys: list[str], batch: str = BATCH_COLUMN) -> DataFrame:
    """Key values occurring on two or more rows of the same batch, with their count ``n``.

    Identical rows count as repeats; rows with a null key part are left to
    :func:`check_not_null`.
    """
    counted = key_counts(df.where(~any_null(keys)), keys, [batch])
    return counted.where(F.col("n") > 1).select(*keys, batch, F.col("n").cast("long").alias("n"))


def check_not_null(df: DataFrame, table_name: str, cols: list[str], batch: str = BATCH_COLUMN) -> DataFrame:
    """Per batch and column: rows where the column is null (zeros included)."""
    per_batch = df.groupBy(batch).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long_form = per_batch.unpivot(batch, cols, "column_name", "null_rows")
    return long_form.select(
        F.lit(table_name).alias("table_name"),
        F.col(batch).alias("ingest_date"),
        "column_name",
        F.col("null_rows").cast("long").alias("null_rows"),
    )


def orphan_counts(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str,
                  null_is_orphan: bool = True, batch: str = BATCH_COLUMN) -> DataFrame:
    """Per batch of the child: rows whose value matches no parent row of the same batch.

    Every batch present in the child appears, with 0 when nothing is orphaned.
    """
    kids = child.select(F.col(child_column).alias("_v"), F.col(batch).alias("_d"))
    counted = F.lit(1) if null_is_orphan else F.col("_v")
    per_value = kids.groupBy("_d", "_v").agg(F.count(counted).alias("_n"))
    # same column order as the child side, so both sides share one hash partitioning
    parents = (parent.select(F.col(batch).alias("_d"), F.col(parent_column).alias("_v"))
               .where(F.col("_v").isNotNull()).distinct().withColumn("_hit", F.lit(True)))
    joined = per_value.join(parents, ["_d", "_v"], "left")
    return joined.groupBy("_d").agg(
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows")
    ).withColumnRenamed("_d", batch)


def orphan_report(tables: dict[str, DataFrame], references: tuple[Reference, ...],
                  names: dict[str, str] | None = None) -> DataFrame:
    """Orphan rows for every reference and every batch of its child table.

    ``tables`` maps a spec name to its frame; ``names`` maps a spec name to the
    table name to report (defaults to the spec name).
    """
    names = names or {}
    parts = []
    for ref in references:
        counts = orphan_counts(tables[ref.child.name], ref.child_column, tables[ref.parent.name],
                               ref.parent_column, ref.null_is_orphan)
        parts.append(counts.select(
            F.lit(names.get(ref.child.name, ref.child.name)).alias("child_table"),
            F.lit(ref.child_column).alias("child_column"),
            F.lit(names.get(ref.parent.name, ref.parent.name)).alias("parent_table"),
            F.col(BATCH_COLUMN).alias("ingest_date"),
            "orphan_rows",
        ))
    return reduce(DataFrame.unionByName, parts)


def batch_quality(df: DataFrame, spec: TableSpec, table_name: str,
                  orders: DataFrame | None = None, batch: str = BATCH_COLUMN) -> DataFrame:
    """One line per batch: rows, null keys, repeated keys, orphans and whether it would load.

    ``orders`` is the parent of the tables that carry an ``order_id``
    reference; pass None for tables without one (orphans are then 0).
    """
    keys = list(spec.key)
    nulls = any_null(keys)
    has_orders = orders is not None and "order_id" in df.columns
    group_cols = [batch, *keys] if not has_orders or "order_id" in keys else [batch, *keys, "order_id"]
    per_key = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    if has_orders:
        per_order = per_key.groupBy(batch, "order_id").agg(
            F.sum("n").alias("n"),
            F.sum(F.when(nulls, F.col("n"))).alias("null_n"),
            F.sum(F.when(~nulls & (F.col("n") > 1), F.col("n"))).alias("dup_n"),
        )
        parents = (orders.select(batch, "order_id").where(F.col("order_id").isNotNull())
                   .distinct().withColumn("_hit", F.lit(True)))
        joined = per_order.join(parents, [batch, "order_id"], "left")
        stats = joined.groupBy(batch).agg(
            F.sum("n").alias("rows_cnt"),
            F.sum("null_n").alias("null_key_rows"),
            F.sum("dup_n").alias("dup_key_rows"),
            F.sum(F.when(F.col("_hit").isNull(), F.col("n"))).alias("orphan_rows"),
        )
    else:
        stats = per_key.groupBy(batch).agg(
            F.sum("n").alias("rows_cnt"),
            F.sum(F.when(nulls, F.col("n"))).alias("null_key_rows"),
            F.sum(F.when(~nulls & (F.col("n") > 1), F.col("n"))).alias("dup_key_rows"),
            F.lit(0).alias("orphan_rows"),
        )
    out = stats.select(
        F.lit(table_name).alias("table_name"),
        F.col(batch).alias("ingest_date"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("rows_cnt", "null_key_rows", "dup_key_rows", "orphan_rows")],
    )
    return out.withColumn("loadable", (F.col("null_key_rows") == 0) & (F.col("dup_key_rows") == 0))


def multiset_differences(before: DataFrame, after: DataFrame, batch: str = BATCH_COLUMN) -> DataFrame:
    """Per batch, how many rows occur a different number of times on the two sides.

    Rows compare null-safely (nulls equal nulls) and repeats count.  Both
    sides are tagged +1 / -1 and summed per distinct row in one aggregation,
    so the comparison costs a single shuffle and never replicates rows.
    """
    cols = before.columns
    signed = (before.select(*cols, F.lit(1).alias("_side"))
              .unionByName(after.select(*cols, F.lit(-1).alias("_side"))))
    per_row = signed.groupBy(*cols).agg(F.sum("_side").alias("_delta"))
    return (per_row.where(F.col("_delta") != 0).groupBy(batch)
            .agg(F.sum(F.abs("_delta")).cast("long").alias("differing_rows")))
