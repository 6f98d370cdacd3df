"""What the warehouse held on past days, recovered from full snapshots.

Every delivery repeats the whole entity, so its history is there, but spread
over all deliveries.  These jobs fold it: rows into versions with a period of
validity, and reported figures into their restatements.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside import fs
from quayside.operators.batches import list_batches
from quayside.operators.quality import any_null, key_counts
from quayside.sinks.tables import read_table, truncate_reload
from quayside.specs import BATCH_COLUMN, PRODUCTS, TableSpec

log = logging.getLogger(__name__)


@dataclass
class History:
    """A table of versions, the delivery dates it covers, and those skipped for a null or repeated key."""

    versions: DataFrame
    dates: list[date]
    skipped: list[date]


def history_schema(spec: TableSpec) -> T.StructType:
    """The entity's columns with the first day of a version and the day it was superseded."""
    return T.StructType([*spec.schema(with_batch=False).fields, T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())])


def build_history(rows: DataFrame, spec: TableSpec) -> History:
    """Versions of an entity's rows over all its deliveries (SCD type 2).

    A delivery with a null or repeated key is skipped whole.  A version is a
    longest run of consecutive other deliveries that hold a key with the same
    values (nulls equal, text exact).  ``valid_to`` is the first delivery after
    the run, null for a version in the newest one.  A key that vanishes and
    returns, or whose values change and change back, gets a new version; so each
    delivery can be read back as the versions valid on its date.
    """
    keys = list(spec.key)
    faulty = any_null(keys) | (F.col("n") > 1)
    found = key_counts(rows, keys, [BATCH_COLUMN]).groupBy(BATCH_COLUMN).agg(F.bool_or(faulty).alias("faulty")).collect()
    dates = sorted(r[0] for r in found if not r.faulty and r[0] is not None)
    skipped = sorted(r[0] for r in found if r.faulty and r[0] is not None)
    spark = rows.sparkSession
    if not dates:
        return History(spark.createDataFrame([], history_schema(spec)), dates, skipped)
    calendar = spark.createDataFrame([(d, n, after) for n, (d, after) in enumerate(zip(dates, [*dates[1:], None]))],
                                     f"{BATCH_COLUMN} date, _n int, _next date")
    values = F.struct(*[c for c in spec.column_names if c not in keys])
    own = Window.partitionBy(*keys).orderBy("_n")
    before = F.lag(F.struct(F.col("_n"), values.alias("values"))).over(own)
    goes_on = (before["_n"] == F.col("_n") - 1) & before["values"].eqNullSafe(values)
    marked = rows.join(F.broadcast(calendar), BATCH_COLUMN).withColumn("_starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    versions = marked.withColumn("_version", F.sum("_starts").over(own)).groupBy(*keys, "_version").agg(
        *[F.first(c).alias(c) for c in spec.column_names if c not in keys],
        F.min(BATCH_COLUMN).alias("valid_from"), F.max_by("_next", "_n").alias("valid_to"))
    return History(versions.select(*history_schema(spec).names), dates, skipped)


def rebuild_history(spark: SparkSession, rows: DataFrame, core_root: str, name: str, spec: TableSpec = PRODUCTS) -> History:
    """Build the history of an entity and replace its table ``name`` whole; a failure leaves the earlier table."""
    built = build_history(rows, spec)
    for day in built.skipped:
        log.warning("%s of %s has null or repeated keys and is left out of %s", spec.name, day, name)
    path = fs.join(core_root, name)
    truncate_reload(spark, built.versions, path, schema=history_schema(spec), keys=(*spec.key, "valid_from"))
    return History(read_table(spark, path, history_schema(spec)), built.dates, built.skipped)


PRODUCT_HISTORY_SQL = f"""
WITH keys AS (SELECT ingest_date, product_id, count(*) AS n FROM products GROUP BY ALL),
good AS (SELECT ingest_date, row_number() OVER (ORDER BY ingest_date) AS k FROM keys
         GROUP BY ingest_date HAVING count_if(product_id IS NULL OR n > 1) = 0),
runs AS (SELECT p.*, k, k - row_number() OVER (PARTITION BY {", ".join(PRODUCTS.column_names)} ORDER BY k) AS run
         FROM products p JOIN good USING (ingest_date)),
versions AS (SELECT {", ".join(PRODUCTS.column_names)}, min(ingest_date) AS valid_from, max(k) AS k FROM runs
             GROUP BY {", ".join(PRODUCTS.column_names)}, run)
SELECT v.* EXCLUDE (k), good.ingest_date AS valid_to FROM versions v LEFT JOIN good ON good.k = v.k + 1
"""


def sales_restatement(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders and revenue of each purchase month as every delivery stated them.

    An order is a distinct non-null order_id of a delivery; its month is that of
    its earliest purchase time there (null if it has none).  Its revenue is the
    sum of the prices of all its item rows in the same delivery.  Every month
    found in any delivery appears for every delivery, with zeros where absent;
    the changes compare with the delivery before (null on the first).
    """
    month = F.trunc(F.min("order_purchase_ts").cast("date"), "month")
    by_order = orders.where(F.col("order_id").isNotNull()).groupBy(BATCH_COLUMN, "order_id").agg(month.alias("purchase_month"))
    # one row per order before the join, so an order with very many items is summed where it is read
    sold = items.where(F.col("order_id").isNotNull()).groupBy(BATCH_COLUMN, "order_id").agg(F.sum("price").alias("revenue"))
    stated = by_order.join(sold, [BATCH_COLUMN, "order_id"], "left").groupBy("purchase_month", BATCH_COLUMN).agg(
        F.count(F.lit(1)).alias("orders_cnt"), F.sum("revenue").alias("revenue"))
    days = F.array(*[F.lit(r[0]) for r in list_batches(orders).collect()]).cast("array<date>")
    grid = stated.select("purchase_month").distinct().select("purchase_month", F.explode(days).alias(BATCH_COLUMN))
    same = grid["purchase_month"].eqNullSafe(stated["purchase_month"]) & (grid[BATCH_COLUMN] == stated[BATCH_COLUMN])
    full = grid.join(stated, same, "left").select(
        grid["purchase_month"], grid[BATCH_COLUMN], F.coalesce("orders_cnt", F.lit(0)).cast("long").alias("orders_cnt"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"))
    earlier = Window.partitionBy("purchase_month").orderBy(BATCH_COLUMN)
    return full.select("*", (F.col("orders_cnt") - F.lag("orders_cnt").over(earlier)).alias("orders_change"),
                       (F.col("revenue") - F.lag("revenue").over(earlier)).cast("decimal(22,2)").alias("revenue_change"))


SALES_RESTATEMENT_SQL = """
WITH o AS (SELECT ingest_date, order_id, date_trunc('month', min(order_purchase_ts))::DATE AS purchase_month
           FROM shop_orders WHERE order_id IS NOT NULL GROUP BY ALL),
r AS (SELECT o.*, (SELECT sum(price) FROM order_items i WHERE i.ingest_date = o.ingest_date AND i.order_id = o.order_id) AS revenue FROM o),
grid AS (SELECT * FROM (SELECT DISTINCT purchase_month FROM o), (SELECT DISTINCT ingest_date FROM shop_orders)),
f AS (SELECT g.purchase_month, g.ingest_date, count(r.order_id) AS orders_cnt, coalesce(sum(r.revenue), 0)::DECIMAL(22,2) AS revenue
      FROM grid g LEFT JOIN r ON r.purchase_month IS NOT DISTINCT FROM g.purchase_month AND r.ingest_date = g.ingest_date GROUP BY ALL)
SELECT *, orders_cnt - lag(orders_cnt) OVER w AS orders_change, (revenue - lag(revenue) OVER w)::DECIMAL(22,2) AS revenue_change
FROM f WINDOW w AS (PARTITION BY purchase_month ORDER BY ingest_date)
"""
