"""Approximate aggregates against brute-force answers."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from quayside.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from quayside.plans import reports


def _skewed_items(spark, n=20_000, seed=3):
    rnd = random.Random(seed)
    sellers = []
    for _ in range(n):
        r = rnd.random()
        # one seller with a third of all lines, two near the 5% threshold, a long tail
        if r < 0.33:
            sellers.append("hot")
        elif r < 0.39:
            sellers.append("six")
        elif r < 0.425:
            sellers.append("three")
        else:
            sellers.append(f"s{rnd.randrange(3000)}")
    rows = [(f"o{i}", 1, "p", s, None, None, None) for i, s in enumerate(sellers)]
    rows.append(("o-null", 1, "p", None, None, None, None))
    df = spark.createDataFrame(rows, "order_id string, order_item_id int, product_id string, seller_id string, "
                                     "shipping_limit_date timestamp_ntz, price decimal(12,2), "
                                     "freight_value decimal(12,2)")
    return df.withColumn("ingest_date", F.lit("2025-12-03").cast("date")).repartition(7), sellers


def test_top_sellers_match_exact_shares(spark):
    df, sellers = _skewed_items(spark)
    got = {r["seller_id"]: r["item_share"] for r in reports.approx_top_sellers(df).collect()}
    n = len(sellers)
    exact = {s: sellers.count(s) / n for s in set(sellers)}
    for s, share in exact.items():
        if share >= 0.05:
            assert s in got
        if share < 0.04:
            assert s not in got
    for s, share in got.items():
        assert abs(share - exact[s]) <= 0.005


def test_heavy_hitter_counts_are_within_the_error(spark):
    df, sellers = _skewed_items(spark)
    rows = heavy_hitters(df, "seller_id", top=3, tracked=200).collect()
    n = len(sellers)
    assert {r["total"] for r in rows} == {n} and [r["value"] for r in rows] == ["hot", "six", "three"]
    for r in rows:
        assert abs(r["count"] - sellers.count(r["value"])) <= 4 * n / 200


def test_quantiles_within_one_percent_rank(spark):
    rnd = random.Random(5)
    values = [rnd.expovariate(1 / 300.0) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "h double")
    p50, p90, p99 = df.agg(approx_quantiles("h", [0.5, 0.9, 0.99])).first()[0]
    ordered = sorted(values)
    n = len(ordered)
    for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
        lo = ordered[max(0, math.floor((q - 0.01) * n) - 1)]
        hi = ordered[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
        assert lo <= v <= hi


def test_distinct_estimate_within_five_percent(spark):
    df = spark.range(0, 60_000).select((F.col("id") % 20_011).cast("string").alias("u"))
    est = df.agg(approx_distinct("u")).first()[0]
    assert abs(est - 20_011) / 20_011 < 0.05


def test_approx_reports_run_on_delivered_tables(spark, small_dir):
    from quayside.plans import jobs

    buyers = jobs.approx_distinct_buyers(spark, small_dir).collect()
    assert all(r["approx_buyers"] >= 0 for r in buyers)
    [q] = jobs.approx_delivery_hours_quantiles(spark, small_dir).collect()
    assert q["n"] > 0 and q["p50"] <= q["p90"] <= q["p99"]
