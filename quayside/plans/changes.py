"""Changes between consecutive full snapshots.

Deliveries are full snapshots, so what changed since the previous delivery
is not delivered; it is recovered by comparing the two newest batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.batches import filter_batch, max_batch_date, previous_batch_date
from quayside.operators.quality import any_null
from quayside.specs import BATCH_COLUMN, STAGED, TableSpec


def order_status_transitions(orders: DataFrame) -> DataFrame:
    """How orders moved between statuses from the previous orders delivery to the newest.

    Orders (non-null order_id) present on both dates count; an order's status
    on a date is its smallest non-null status there (null if it has none).
    One row per (status_d0, status_d1) pair, unchanged pairs included:
    orders_cnt, plus the two dates d0 and d1.  Empty with fewer than two dates.
    """
    spark = orders.sparkSession
    schema = "status_d0 string, status_d1 string, orders_cnt bigint, d0 date, d1 date"
    d1 = max_batch_date(orders)
    d0 = previous_batch_date(orders, d1) if d1 is not None else None
    if d0 is None:
        return spark.createDataFrame([], schema)

    def statuses(day, name):
        return (filter_batch(orders, day).where(F.col("order_id").isNotNull()).groupBy("order_id")
                .agg(F.min("order_status").alias(name)))

    both = statuses(d0, "status_d0").join(statuses(d1, "status_d1"), "order_id")
    return (both.groupBy("status_d0", "status_d1").agg(F.count(F.lit(1)).cast("long").alias("orders_cnt"))
            .select("status_d0", "status_d1", "orders_cnt", F.lit(str(d0)).cast("date").alias("d0"),
                    F.lit(str(d1)).cast("date").alias("d1")))


ORDER_STATUS_TRANSITIONS_SQL = """
WITH d1 AS (SELECT max(ingest_date) AS d FROM shop_orders),
d0 AS (SELECT max(ingest_date) AS d FROM shop_orders WHERE ingest_date < (SELECT d FROM d1)),
a AS (SELECT order_id, min(order_status) AS s FROM shop_orders
      WHERE ingest_date = (SELECT d FROM d0) AND order_id IS NOT NULL GROUP BY order_id),
b AS (SELECT order_id, min(order_status) AS s FROM shop_orders
      WHERE ingest_date = (SELECT d FROM d1) AND order_id IS NOT NULL GROUP BY order_id)
SELECT a.s AS status_d0, b.s AS status_d1, count(*)::BIGINT AS orders_cnt,
       (SELECT d FROM d0) AS d0, (SELECT d FROM d1) AS d1
FROM a JOIN b ON a.order_id = b.order_id
GROUP BY a.s, b.s
"""


def early_orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Orphan item rows per delivery date, split by whether their order arrives in the next delivery.

    For each date D of ``items``: orphan_items, item rows of D whose order_id
    matches no orders row of D (null ids count); next_orders_date, the first
    orders delivery after D (null if none yet); early_items, orphans whose
    order_id is present in that next delivery; still_orphan_items, the rest
    (null while there is no next delivery).  Item rows are reduced to one row
    per (date, order) before any join.
    """
    per_order = items.groupBy("ingest_date", "order_id").agg(F.count(F.lit(1)).alias("n"))
    parents = (orders.where(F.col("order_id").isNotNull()).select("ingest_date", "order_id").distinct()
               .withColumn("_hit", F.lit(True)))
    orphans = (per_order.join(parents, ["ingest_date", "order_id"], "left")
               .where(F.col("_hit").isNull()).drop("_hit"))
    # first orders delivery after each item date: one row per delivery date of
    # either table, then the smallest later orders date in date order
    dates = (items.select("ingest_date", F.lit(True).alias("has_items"), F.lit(False).alias("has_orders"))
             .unionByName(orders.select("ingest_date", F.lit(False).alias("has_items"),
                                        F.lit(True).alias("has_orders")))
             .groupBy("ingest_date").agg(F.max("has_items").alias("has_items"),
                                         F.max("has_orders").alias("has_orders")))
    after = Window.orderBy("ingest_date").rowsBetween(1, Window.unboundedFollowing)
    following = (dates.withColumn("next_orders_date",
                                  F.min(F.when(F.col("has_orders"), F.col("ingest_date"))).over(after))
                 .where(F.col("has_items")).select("ingest_date", "next_orders_date"))
    later = parents.select(F.col("ingest_date").alias("next_orders_date"), "order_id", "_hit")
    classified = (orphans.join(following, "ingest_date", "left")
                  .join(later, ["next_orders_date", "order_id"], "left"))
    totals = classified.groupBy("ingest_date", "next_orders_date").agg(
        F.sum("n").cast("long").alias("orphan_items"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("n"))), F.lit(0)).cast("long").alias("early_items"))
    report = following.join(totals.drop("next_orders_date"), "ingest_date", "left")
    orphan = F.coalesce(F.col("orphan_items"), F.lit(0)).cast("long")
    early = F.coalesce(F.col("early_items"), F.lit(0)).cast("long")
    return report.select(
        "ingest_date", orphan.alias("orphan_items"), "next_orders_date", early.alias("early_items"),
        F.when(F.col("next_orders_date").isNotNull(), orphan - early).cast("long").alias("still_orphan_items"))


EARLY_ORPHAN_ITEMS_SQL = """
WITH p AS (SELECT DISTINCT ingest_date, order_id FROM shop_orders WHERE order_id IS NOT NULL),
d AS (SELECT DISTINCT ingest_date FROM order_items),
nx AS (SELECT d.ingest_date, (SELECT min(o.ingest_date) FROM shop_orders o WHERE o.ingest_date > d.ingest_date)
              AS next_orders_date FROM d),
orph AS (SELECT i.ingest_date, i.order_id FROM order_items i
         LEFT JOIN p ON p.ingest_date = i.ingest_date AND p.order_id = i.order_id WHERE p.order_id IS NULL),
c AS (SELECT orph.ingest_date, count(*) AS orphan_items,
             count(*) FILTER (WHERE q.order_id IS NOT NULL) AS early_items
      FROM orph JOIN nx ON nx.ingest_date = orph.ingest_date
      LEFT JOIN p q ON q.ingest_date = nx.next_orders_date AND q.order_id = orph.order_id
      GROUP BY orph.ingest_date)
SELECT nx.ingest_date, coalesce(c.orphan_items, 0)::BIGINT AS orphan_items, nx.next_orders_date,
       coalesce(c.early_items, 0)::BIGINT AS early_items,
       CASE WHEN nx.next_orders_date IS NULL THEN NULL
            ELSE coalesce(c.orphan_items, 0) - coalesce(c.early_items, 0) END::BIGINT AS still_orphan_items
FROM nx LEFT JOIN c ON c.ingest_date = nx.ingest_date
"""


def staged_snapshot_diff(tables: dict[TableSpec, DataFrame]) -> DataFrame:
    """Keys added, removed or changed between the two newest batches of each table.

    Rows with a null key part are left out; a key changed when the sets of its
    different rows differ (nulls equal, text exact), so repeated rows change
    nothing.  A table with one batch gives no rows.  Keys of two parts at most
    are returned as text in ``key_1`` and ``key_2``.
    """
    schema = "table_name string, key_1 string, key_2 string, change_type string, d0 date, d1 date"
    out = [next(iter(tables.values())).sparkSession.createDataFrame([], schema)]
    for spec, table in tables.items():
        d1 = max_batch_date(table)
        d0 = previous_batch_date(table, d1) if d1 is not None else None
        if d0 is None:
            continue
        both = table.where(F.col(BATCH_COLUMN).isin(d0, d1) & ~any_null(list(spec.key)))
        # a row of each different content, and whether each date has it
        contents = both.groupBy(*spec.column_names).agg(
            F.bool_or(F.col(BATCH_COLUMN) == d0).alias("old"), F.bool_or(F.col(BATCH_COLUMN) == d1).alias("new"))
        keys = contents.groupBy(*spec.key).agg(F.bool_or("old").alias("old"), F.bool_or("new").alias("new"), F.bool_and(F.col("old") & F.col("new")).alias("same"))
        change = F.when(~F.col("old"), "added").when(~F.col("new"), "removed").otherwise("changed")
        parts = [F.col(k).cast("string") for k in spec.key] + [F.lit(None).cast("string")]
        out.append(keys.where(~F.col("same")).select(
            F.lit(spec.delivered).alias("table_name"), parts[0].alias("key_1"), parts[1].alias("key_2"), change.alias("change_type"),
            F.lit(d0).alias("d0"), F.lit(d1).alias("d1")))
    return reduce(DataFrame.unionAll, out)


STAGED_SNAPSHOT_DIFF_SQL = "\nUNION ALL\n".join(f"""
SELECT '{s.delivered}' AS table_name, {s.key[0]}::VARCHAR AS key_1, {s.key[1] if len(s.key) > 1 else "NULL"}::VARCHAR AS key_2,
       CASE WHEN NOT bool_or(day = d1) THEN 'removed' WHEN NOT bool_or(day = d0) THEN 'added' ELSE 'changed' END AS change_type, d0, d1
FROM (SELECT *, count(*) OVER (PARTITION BY {", ".join(s.column_names)}) AS days
      FROM (SELECT DISTINCT {", ".join(s.column_names)}, ingest_date AS day FROM {s.delivered}
            WHERE ingest_date IN (SELECT DISTINCT ingest_date FROM {s.delivered} ORDER BY 1 DESC LIMIT 2)
              AND {" AND ".join(f"{k} IS NOT NULL" for k in s.key)})),
     (SELECT max(ingest_date) AS d1, min(ingest_date) AS d0
      FROM (SELECT DISTINCT ingest_date FROM {s.delivered} ORDER BY 1 DESC LIMIT 2))
WHERE d0 < d1 GROUP BY {", ".join(s.key)}, d0, d1 HAVING bool_or(days = 1)""" for s in STAGED)
