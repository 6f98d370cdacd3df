"""Physical plans: filters reach the scan, columns are pruned, no Python in the hot path."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from quayside.operators.keys import surrogate_key
from quayside.plans import jobs
from quayside.sinks.tables import read_table, replace_by_date

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_batch_filter_is_pushed_to_the_scan(spark, small_dir):
    text = plan(jobs.orders_by_status(spark, small_dir))
    assert "PushedFilters: [IsNotNull(ingest_date), EqualTo(ingest_date," in text


def test_reports_read_only_the_columns_they_need(spark, small_dir):
    text = plan(jobs.seller_revenue(spark, small_dir))
    assert "ReadSchema: struct<order_id:string,seller_id:string,price:decimal(12,2)," in text
    assert "shipping_limit_date" not in text and "product_id" not in text


def test_reports_stay_in_the_jvm(spark, small_dir):
    for job in (jobs.orders_by_status, jobs.seller_revenue, jobs.payment_type_mix, jobs.revenue_by_category,
                jobs.review_score_by_category, jobs.batch_quality_report, jobs.orphan_report,
                jobs.delivery_vs_estimate_by_state, jobs.snapshot_diff, jobs.items_per_order):
        text = plan(job(spark, small_dir))
        assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_distinct_counts_avoid_expand(spark, small_dir):
    for job in (jobs.seller_revenue, jobs.payment_type_mix, jobs.items_per_order):
        assert "Expand" not in plan(job(spark, small_dir)), job.__name__


def test_partitioned_table_prunes_dates(spark, scratch):
    t = f"{scratch}/t"
    for d in (date(2025, 12, 1), date(2025, 12, 2)):
        replace_by_date(spark, spark.createDataFrame([("a", d)], "k string, ingest_date date"), t, d)
    df = read_table(spark, t, spark.createDataFrame([], "k string, ingest_date date").schema)
    text = plan(df.where(F.col("ingest_date") == F.lit("2025-12-02").cast("date")))
    assert "PartitionFilters: [isnotnull(ingest_date" in text


def test_numbering_is_partitioned_by_bucket(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("k"))
    text = plan(surrogate_key(rows, ["k"], "sk", 8))
    assert "hashpartitioning(_bucket" in text


def test_no_full_table_goes_through_one_partition(spark, small_dir):
    """Single-partition exchanges only ever carry partial aggregates or per-bucket sizes."""
    from quayside.operators.batches import latest_snapshot
    from quayside.plans import core
    from quayside.sources.delivered import read_delivered

    products = read_delivered(spark, small_dir, "products")
    frames = [core.build_dimension(products, core.DIM_PRODUCT, check=False), jobs.avg_delivery_hours(spark, small_dir),
              jobs.rows_per_batch(spark, small_dir), jobs.seller_revenue(spark, small_dir),
              jobs.approx_top_sellers(spark, small_dir), latest_snapshot(products)[0]]
    for df in frames:
        lines = plan(df).splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                child = lines[i + 1]
                assert "HashAggregate" in child and ("partial_" in child or "_bucket" in child), child
