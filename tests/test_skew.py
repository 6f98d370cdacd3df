"""Reports stay exact when one key holds a third of the rows.

The tables are made up for the test: one seller, one order, one product and
one customer each carry about a third of their table.  Broadcast joins are
switched off and the skew thresholds lowered, so shuffle joins and adaptive
skew splitting run as they would on large data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import duckdb
import pytest

from pyspark.sql import functions as F

from quayside.operators.joins import join_lookup
from quayside.plans import core, jobs, marts, places, reports
from quayside.specs import ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, ORDERS, CUSTOMERS, PRODUCTS, \
    CATEGORY_TRANSLATION, SELLERS
from tests.helpers import assert_same_rows

DAY = date(2025, 12, 3)
N_ORDERS = 1500
N_ITEMS = 4500


def _hot(rnd, hot, cold):
    return hot if rnd.random() < 1 / 3 else cold()


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    rnd = random.Random(11)
    folder = str(tmp_path_factory.mktemp("skewed"))
    base = datetime(2025, 6, 1)
    orders = []
    for i in range(N_ORDERS):
        ts = base + timedelta(hours=rnd.randrange(3000))
        delivered = ts + timedelta(hours=rnd.randrange(-5, 400)) if rnd.random() < 0.8 else None
        carrier = ts + timedelta(hours=rnd.randrange(1, 90)) if rnd.random() < 0.9 else None
        cust = _hot(rnd, "c-hot", lambda: f"c{rnd.randrange(400)}")
        orders.append((f"o{i}", cust, rnd.choice(["delivered", "shipped", "DELIVERED"]), ts, ts, carrier,
                       delivered, (ts + timedelta(days=15)).date(), DAY))
    items = []
    seq: dict[str, int] = {}
    for _ in range(N_ITEMS):
        order = _hot(rnd, "o7", lambda: f"o{rnd.randrange(N_ORDERS + 50)}")
        seq[order] = seq.get(order, 0) + 1
        seller = _hot(rnd, "s-hot", lambda: f"s{rnd.randrange(60)}")
        product = _hot(rnd, "p-hot", lambda: f"p{rnd.randrange(300)}")
        limit = base + timedelta(hours=rnd.randrange(3100))
        items.append((order, seq[order], product, seller, limit, Decimal(rnd.randrange(100, 50000)) / 100,
                      Decimal(rnd.randrange(0, 3000)) / 100, DAY))
    payments = []
    for i in range(N_ORDERS):
        for s in range(1, 1 + rnd.choice([1, 1, 1, 2, 3])):
            payments.append((f"o{i}", s, _hot(rnd, "credit_card", lambda: rnd.choice(["boleto", "voucher"])),
                             rnd.randrange(0, 10), Decimal(rnd.randrange(0, 90000)) / 100, DAY))
    customers = [(f"c{i}", f"u{i % 250}", f"{i:05d}", "city", _hot(rnd, "SP", lambda: rnd.choice(["RJ", "MG"])),
                  DAY) for i in range(400)] + [("c-hot", "u-hot", "01037", "city", "SP", DAY)]
    products = [(f"p{i}", None if i % 37 == 0 else f"cat{i % 12}", 1, 1, 1, 1, 1, 1, 1, DAY) for i in range(300)]
    products.append(("p-hot", "cat0", 1, 1, 1, 1, 1, 1, 1, DAY))
    translation = [(f"cat{i}", f"category {i}", DAY) for i in range(10)]
    sellers = [(f"s{i}", f"{i:05d}", "city", rnd.choice(["SP", "PR"]), DAY) for i in range(55)]
    sellers.append(("s-hot", "01037", "city", "SP", DAY))
    reviews = [(f"r{i}", _hot(rnd, "o7", lambda: f"o{rnd.randrange(N_ORDERS)}"), rnd.choice([1, 2, 3, 4, 5, None]),
                None, "text", base, base + timedelta(hours=rnd.randrange(-2, 72)), DAY) for i in range(1200)]
    tables = {"shop_orders": (orders, ORDERS), "order_items": (items, ORDER_ITEMS),
              "order_payments": (payments, ORDER_PAYMENTS), "customers": (customers, CUSTOMERS),
              "products": (products, PRODUCTS), "category_translation": (translation, CATEGORY_TRANSLATION),
              "order_reviews": (reviews, ORDER_REVIEWS), "sellers": (sellers, SELLERS)}
    for name, (rows, spec) in tables.items():
        spark.createDataFrame(rows, spec.schema()).repartition(6).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture()
def shuffle_joins(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.files.minPartitionNum": "20"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


CASES = [
    (jobs.seller_revenue, reports.SELLER_REVENUE_SQL),
    (jobs.seller_shipping_sla, reports.SELLER_SHIPPING_SLA_SQL),
    (jobs.revenue_by_category, marts.REVENUE_BY_CATEGORY_SQL),
    (jobs.review_score_by_category, reports.REVIEW_SCORE_BY_CATEGORY_SQL),
    (jobs.delivery_vs_estimate_by_state, reports.DELIVERY_VS_ESTIMATE_BY_STATE_SQL),
    (jobs.repeat_customers, reports.REPEAT_CUSTOMERS_SQL),
    (jobs.payment_type_mix, reports.PAYMENT_TYPE_MIX_SQL),
    (jobs.items_per_order, reports.ITEMS_PER_ORDER_SQL),
    (jobs.payment_mismatch_orders, reports.PAYMENT_MISMATCH_ORDERS_SQL),
    (jobs.top_products, marts.TOP_PRODUCTS_SQL),
    (jobs.orphan_items, jobs.ORPHAN_ITEMS_SQL),
    (jobs.reconcile_fact_orders, reports.RECONCILE_FACT_ORDERS_SQL),
    (jobs.seller_customer_state_flows, places.SELLER_CUSTOMER_STATE_FLOWS_SQL),
    (jobs.delivery_sla_by_seller_state, places.DELIVERY_SLA_BY_SELLER_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_skewed_keys_give_exact_results(spark, skewed_dir, shuffle_joins, job, sql):
    con = duckdb.connect()
    for name in ("shop_orders", "order_items", "order_payments", "customers", "products", "category_translation",
                 "order_reviews", "sellers"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{skewed_dir}/{name}.parquet/*.parquet')")
    assert_same_rows(job(spark, skewed_dir).collect(), con.execute(sql).fetchall())


def test_skewed_fact_matches_its_sql(spark, skewed_dir, shuffle_joins):
    con = duckdb.connect()
    for name in ("shop_orders", "order_items", "order_payments"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{skewed_dir}/{name}.parquet/*.parquet')")
    from quayside.sources.delivered import read_delivered

    fact = core.build_fact_orders(*(read_delivered(spark, skewed_dir, n)
                                    for n in ("shop_orders", "order_items", "order_payments")))
    assert_same_rows(fact.collect(), con.execute(core.FACT_ORDERS_SQL).fetchall())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_many_tasks_join_the_rows_of_a_hot_key(spark, scratch, shuffle_joins, how):
    key = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 1000))
    spark.range(0, 40_000, 1, 20).select(key.alias("key"), F.uuid().alias("filler")).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    lookup = rows.groupBy("key").agg(F.min("filler").alias("least"))
    joined = join_lookup(rows, lookup, "key", how)
    hot = F.count_if(F.col("key") == "hot").alias("hot")
    tasks = joined.groupBy(F.spark_partition_id().alias("task")).agg(hot, F.count("*").alias("rows"), F.max("filler")).collect()
    assert sum(t["rows"] for t in tasks) == 40_000 and sum(t["hot"] for t in tasks) == 20_000
    assert max(t["hot"] for t in tasks) <= 5_000
