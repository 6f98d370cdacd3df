"""Do customers come back: people grouped by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.batches import latest_snapshot
from quayside.operators.joins import join_lookup


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: how many of its people bought then, and their share.

    A person is the smallest non-null customer_unique_id of an order's
    customer_id in the newest batches.  Orders without a person or a purchase
    time are left out.  Repeated rows change nothing.
    """
    placed, _ = latest_snapshot(orders)
    known, _ = latest_snapshot(customers)
    people = known.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.min("customer_unique_id").alias("person")).where("person IS NOT NULL")
    months = placed.where("customer_id IS NOT NULL AND order_purchase_ts IS NOT NULL").select(
        "customer_id", F.trunc(F.col("order_purchase_ts").cast("date"), "month").alias("month"))
    bought = join_lookup(months, people, "customer_id", "inner").select("person", "month").distinct()
    # a person has one row per month at most, so their months fit in one small array
    cohorts = bought.groupBy("person").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months"))
    since = F.months_between("month", "cohort_month").cast("int")
    counted = cohorts.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("buyers_cnt"))
    sizes = counted.where("months_since = 0").select("cohort_month", F.col("buyers_cnt").alias("cohort_size"))
    return counted.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "buyers_cnt", (F.col("buyers_cnt") / F.col("cohort_size")).alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH c AS (SELECT customer_id, min(customer_unique_id) AS person FROM customers
           WHERE ingest_date = (SELECT max(ingest_date) FROM customers) GROUP BY customer_id),
b AS (SELECT person, date_trunc('month', order_purchase_ts)::DATE AS month FROM shop_orders JOIN c USING (customer_id)
      WHERE ingest_date = (SELECT max(ingest_date) FROM shop_orders) AND person IS NOT NULL AND order_purchase_ts IS NOT NULL),
f AS (SELECT person, min(month) AS cohort_month FROM b GROUP BY person),
n AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT cohort_month, datediff('month', cohort_month, month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT person) AS buyers_cnt, count(DISTINCT person) / cohort_size AS retention
FROM b JOIN f USING (person) JOIN n USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""
