"""CORE layer: dimensions and the order fact, rebuilt from one snapshot.

Every delivery is a full snapshot, so each CORE table is a function of one
batch: the newest one, or the newest one not after a cutoff when history is
replayed.  Builders return DataFrames; ``rebuild_*`` functions validate the
key, write the table aside and swap it in whole (SCD type 1 by full reload).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside import fs
from quayside.functions.numeric import checked_decimal, fits_decimal
from quayside.functions.timing import LoadClock, load_clock
from quayside.operators.batches import audit_projection, filter_as_of, filter_batch, latest_snapshot, list_batches, max_batch_date
from quayside.operators.keys import surrogate_key
from quayside.operators.quality import check_key
from quayside.plans.parallel import DEFAULT_WORKERS, run_all
from quayside.session import default_parallelism
from quayside.sinks.tables import finish_swap, read_table, truncate_reload
from quayside.specs import (
    BATCH_COLUMN,
    DIM_CUSTOMERS,
    DIM_PRODUCT,
    DIM_PRODUCTS,
    DIM_SELLER,
    CoreTable,
)

log = logging.getLogger(__name__)

FACT_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_purchase_date", T.DateType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("items_cnt", T.IntegerType()),
    T.StructField("items_gross", T.DecimalType(12, 2)),
    T.StructField("freight_sum", T.DecimalType(12, 2)),
    T.StructField("payments_sum", T.DecimalType(12, 2)),
    T.StructField("main_payment_type", T.StringType()),
    T.StructField("max_installments", T.IntegerType()),
])


class MissingBatch(ValueError):
    """A child table has no rows for the batch a fact is built from."""


def dimension_schema(table: CoreTable) -> T.StructType:
    """Columns of a dimension: its source columns, plus key and audit columns when it has a surrogate key."""
    source = table.source.schema(with_batch=False)
    by_name = {f.name: f for f in source.fields}
    fields = [by_name[c] for c in table.columns]
    if table.surrogate:
        fields = [T.StructField(table.surrogate, T.LongType())] + fields + [
            T.StructField("src_ingest_date", T.DateType()), T.StructField("load_dttm", T.TimestampType())]
    return T.StructType(fields)


def build_dimension(rows: DataFrame, table: CoreTable, clock: LoadClock | None = None,
                    cutoff: date | str | None = None, buckets: int | None = None,
                    check: bool = True, day: date | None = None) -> DataFrame:
    """One dimension row per row of the newest visible batch of ``rows``.

    The key must be non-null and unique in that batch (checked before anything
    is written).  Dimensions with a surrogate key get dense keys 1..N and the
    audit columns ``src_ingest_date`` and ``load_dttm``.  ``day`` names the
    batch when the caller already knows it (e.g. from a folder listing).
    """
    if day is not None:
        snapshot, newest = filter_batch(rows, day), day
    else:
        snapshot, newest = latest_snapshot(filter_as_of(rows, cutoff))
    spark = rows.sparkSession
    if newest is None:
        return spark.createDataFrame([], dimension_schema(table))
    if check:
        check_key(snapshot, list(table.key))
    if not table.surrogate:
        return snapshot.select(*table.columns)
    clock = clock or load_clock()
    audited = audit_projection(snapshot.select(*table.columns, BATCH_COLUMN), clock)
    return surrogate_key(audited, list(table.key), table.surrogate, buckets or default_parallelism(spark))


def rebuild_dimension(spark: SparkSession, rows: DataFrame, table: CoreTable, core_root: str,
                      clock: LoadClock | None = None, cutoff: date | str | None = None) -> DataFrame:
    """Rebuild a dimension and replace its table whole; returns the written table.

    The key is checked before numbering (an aggregation of the key column
    alone, reduced map-side), so an invalid batch whose key repeats on many
    rows fails early instead of crowding one numbering bucket; the previous
    table stays whole.
    """
    built = build_dimension(rows, table, clock, cutoff)
    path = fs.join(core_root, table.name)
    truncate_reload(spark, built, path, schema=dimension_schema(table))
    return read_table(spark, path, dimension_schema(table))


def core_schemas() -> dict[str, T.StructType]:
    """Schemas of the five CORE tables by name."""
    out = {t.name: dimension_schema(t) for t in (DIM_PRODUCT, DIM_SELLER, DIM_CUSTOMERS, DIM_PRODUCTS)}
    out["fact_orders"] = FACT_SCHEMA
    return out


def ensure_core_tables(spark: SparkSession, core_root: str, database: str | None = None) -> None:
    """Create missing CORE tables as typed empty tables; safe to repeat.

    With ``database`` each table is also registered as ``<database>.<name>``.
    """
    for name in core_schemas():
        finish_swap(spark, fs.join(core_root, name))
    missing = {name: schema for name, schema in core_schemas().items()
               if not fs.exists(spark, fs.join(core_root, name))}
    created = run_all({name: (lambda n=name, sc=schema: truncate_reload(
        spark, spark.createDataFrame([], sc), fs.join(core_root, n), schema=sc)) for name, schema in missing.items()})
    for result in created.values():
        if isinstance(result, BaseException):
            raise result
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for name in core_schemas():
            location = fs.qualify(spark, fs.join(core_root, name))
            spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} USING parquet LOCATION '{location}'")


def _payments_rollup(payments: DataFrame) -> DataFrame:
    # largest single payment wins; ties go to the lowest sequence, null values last
    rank = F.struct(
        F.col("payment_value").isNull(),
        -F.col("payment_value"),
        F.col("payment_sequential").isNull(),
        F.col("payment_sequential"),
        F.col("payment_type"),
    )
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("_paid"),
        F.max("payment_installments").alias("max_installments"),
        F.min_by("payment_type", rank).alias("main_payment_type"),
    )


def _items_rollup(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum("price").alias("_gross"),
        F.sum("freight_value").alias("_freight"),
    )


def fact_batch_date(orders: DataFrame, cutoff: date | str | None = None) -> date | None:
    """The orders batch a fact is built from: the newest one not after ``cutoff``."""
    return max_batch_date(filter_as_of(orders, cutoff))


def build_fact_orders(orders: DataFrame, items: DataFrame, payments: DataFrame,
                      cutoff: date | str | None = None, require_children: bool = True,
                      check: bool = True, day: date | None = None) -> DataFrame:
    """One row per order of the newest orders batch with item and payment roll-ups.

    Items and payments are read from the same date as the orders.  Children
    are aggregated per order before the joins, so items never multiply
    payments, and orders without children are kept (zero sums, null payment
    fields).  Orphan children are ignored.  Sums beyond decimal(12,2) fail.
    """
    spark = orders.sparkSession
    day = day or fact_batch_date(orders, cutoff)
    if day is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    orders_d = filter_batch(orders, day)
    items_d = filter_batch(items, day)
    payments_d = filter_batch(payments, day)
    if require_children:
        for name, child in (("order_items", items_d), ("order_payments", payments_d)):
            if child.limit(1).count() == 0:
                raise MissingBatch(f"{name} has no rows for the orders batch {day}")
    if check:
        check_key(orders_d, ["order_id"])
    joined = (orders_d.select("order_id", "customer_id", "order_status", "order_purchase_ts")
              .join(_items_rollup(items_d), "order_id", "left")
              .join(_payments_rollup(payments_d), "order_id", "left"))
    zero = F.lit(0).cast("decimal(22,2)")
    for column in ("_gross", "_freight", "_paid"):
        # a predicate, not only a column: a report that does not use the column must fail too
        joined = joined.where(fits_decimal(F.coalesce(F.col(column), zero), label=column[1:]))
    return joined.select(
        "order_id",
        "customer_id",
        F.to_date("order_purchase_ts").alias("order_purchase_date"),
        "order_status",
        F.coalesce(F.col("_items"), F.lit(0)).cast("int").alias("items_cnt"),
        checked_decimal(F.coalesce(F.col("_gross"), zero), label="items_gross").alias("items_gross"),
        checked_decimal(F.coalesce(F.col("_freight"), zero), label="freight_sum").alias("freight_sum"),
        checked_decimal(F.coalesce(F.col("_paid"), zero), label="payments_sum").alias("payments_sum"),
        "main_payment_type",
        F.col("max_installments").cast("int").alias("max_installments"),
    )


def rebuild_fact_orders(spark: SparkSession, orders: DataFrame, items: DataFrame, payments: DataFrame,
                        core_root: str, cutoff: date | str | None = None) -> DataFrame:
    """Rebuild ``fact_orders`` and replace its table whole; returns the written table."""
    built = build_fact_orders(orders, items, payments, cutoff, check=False)
    path = fs.join(core_root, "fact_orders")
    truncate_reload(spark, built, path, schema=FACT_SCHEMA, keys=("order_id",))
    return read_table(spark, path, FACT_SCHEMA)


@dataclass
class CoreResult:
    """Row counts of rebuilt tables, and the errors of those that kept their old content."""

    rows: dict[str, int]
    errors: dict[str, str]


def rebuild_core(spark: SparkSession, staged: dict[str, DataFrame], core_root: str,
                 clock: LoadClock | None = None, cutoff: date | str | None = None,
                 workers: int = DEFAULT_WORKERS, days: dict[str, date | None] | None = None) -> CoreResult:
    """Rebuild the four dimensions and the order fact from staged tables.

    ``staged`` maps staging names (orders, order_items, order_payments,
    customers, products, sellers) to frames.  ``days`` may name the batch of
    each source (None: no visible batch); otherwise it is found with an
    aggregate.  A table whose rebuild fails keeps its previous content; the
    others are still rebuilt.
    """
    clock = clock or load_clock()
    dims = ((DIM_PRODUCT, "products"), (DIM_SELLER, "sellers"), (DIM_CUSTOMERS, "customers"),
            (DIM_PRODUCTS, "products"))

    days = days or {}

    def dimension_task(table: CoreTable, source: str):
        if source in days and days[source] is None:
            built = spark.createDataFrame([], dimension_schema(table))
        else:
            built = build_dimension(staged[source], table, clock, cutoff, day=days.get(source))
        return truncate_reload(spark, built, fs.join(core_root, table.name), schema=dimension_schema(table)).rows

    def fact_task():
        if "orders" in days and days["orders"] is None:
            built = spark.createDataFrame([], FACT_SCHEMA)
        else:
            built = build_fact_orders(staged["orders"], staged["order_items"], staged["order_payments"], cutoff,
                                      check=False, day=days.get("orders"))
        return truncate_reload(spark, built, fs.join(core_root, "fact_orders"), schema=FACT_SCHEMA,
                               keys=("order_id",)).rows

    tasks = {table.name: (lambda t=table, s=source: dimension_task(t, s)) for table, source in dims}
    tasks["fact_orders"] = fact_task
    results = run_all(tasks, workers)
    rows = {n: r for n, r in results.items() if not isinstance(r, BaseException)}
    errors = {n: str(r) or type(r).__name__ for n, r in results.items() if isinstance(r, BaseException)}
    return CoreResult(rows, errors)


FACT_SOURCES = ("orders", "order_items", "order_payments")


@dataclass
class AsOfCore:
    """The order fact of a past day, the delivery date it was built from, and newer orders dates it could not use."""

    fact: DataFrame
    fact_date: date | None
    passed_over: list[date]


def fact_dates(dates: dict[str, list[date]], cutoff: date | str | None = None) -> tuple[date | None, list[date]]:
    """The newest date not after ``cutoff`` on which all sources of the fact are staged, and the newer orders dates.

    ``dates`` lists the staged dates of each table.  Where one source of a day
    was rejected, that day's fact load failed and the fact before it stood.
    """
    last = None if cutoff is None else date.fromisoformat(str(cutoff))
    visible = {name: {d for d in dates[name] if last is None or d <= last} for name in FACT_SOURCES}
    complete = set.intersection(*visible.values())
    found = max(complete, default=None)
    return found, sorted(d for d in visible["orders"] if found is None or d > found)


def rebuild_as_of(spark: SparkSession, staged: dict[str, DataFrame], as_of_root: str, cutoff: date | str,
                  clock: LoadClock | None = None, dates: dict[str, list[date]] | None = None) -> AsOfCore:
    """Rebuild CORE as it stood after ``cutoff`` into ``as_of_root``.

    Staged dates after the cutoff are invisible, so the result equals the
    CORE of a warehouse that ran daily on deliveries up to the cutoff only:
    each dimension comes from the newest visible date of its table, the fact
    from the newest one on which orders, items and payments are all staged.
    The tables are written apart from the current CORE.  Without such a date
    they are empty with full schemas.  ``dates`` lists the staged dates of each
    table when the caller knows them; otherwise they are read from ``staged``.
    """
    if dates is None:
        found = run_all({name: (lambda t=table: [r[0] for r in list_batches(t).collect() if r[0] is not None])
                         for name, table in staged.items()})
        for result in found.values():
            if isinstance(result, BaseException):
                raise result
        dates = found
    last = date.fromisoformat(str(cutoff))
    day, passed_over = fact_dates(dates, last)
    for skipped in passed_over:
        log.warning("orders of %s are staged without their items or payments; the as-of fact is that of %s", skipped, day)
    days = {name: max((d for d in staged_dates if d <= last), default=None) for name, staged_dates in dates.items()}
    result = rebuild_core(spark, staged, as_of_root, clock, cutoff, days=days | {"orders": day})
    if result.errors:
        raise RuntimeError("; ".join(f"as-of {name} could not be rebuilt: {error}" for name, error in sorted(result.errors.items())))
    return AsOfCore(read_table(spark, fs.join(as_of_root, "fact_orders"), FACT_SCHEMA), day, passed_over)


# ---------------------------------------------------------------- reference SQL


def fact_orders_sql(orders_date_sql: str) -> str:
    """The order fact for the orders batch selected by ``orders_date_sql`` (a scalar query)."""
    return f"""
WITH d AS ({orders_date_sql}),
o AS (SELECT * FROM shop_orders WHERE ingest_date = (SELECT * FROM d)),
i AS (SELECT order_id, count(*) AS n, sum(price) AS gross, sum(freight_value) AS freight FROM order_items
      WHERE ingest_date = (SELECT * FROM d) GROUP BY order_id),
p AS (SELECT order_id, sum(payment_value) AS paid, max(payment_installments) AS inst,
             first(payment_type ORDER BY payment_value DESC NULLS LAST, payment_sequential ASC NULLS LAST,
                   payment_type ASC NULLS FIRST) AS main_type
      FROM order_payments WHERE ingest_date = (SELECT * FROM d) GROUP BY order_id)
SELECT o.order_id, o.customer_id, CAST(o.order_purchase_ts AS DATE) AS order_purchase_date, o.order_status,
       CAST(coalesce(i.n, 0) AS INTEGER) AS items_cnt,
       CAST(coalesce(i.gross, 0) AS DECIMAL(12,2)) AS items_gross,
       CAST(coalesce(i.freight, 0) AS DECIMAL(12,2)) AS freight_sum,
       CAST(coalesce(p.paid, 0) AS DECIMAL(12,2)) AS payments_sum,
       p.main_type AS main_payment_type, CAST(p.inst AS INTEGER) AS max_installments
FROM o LEFT JOIN i ON i.order_id = o.order_id LEFT JOIN p ON p.order_id = o.order_id
"""


FACT_ORDERS_SQL = fact_orders_sql("SELECT max(ingest_date) FROM shop_orders")
