"""Every report over the delivered tables equals its reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from quayside.plans import baskets, changes, cohorts, core, history, jobs, marts, places, profiles, reports, sales
from tests.helpers import assert_same_rows

CASES = [
    (jobs.orders_by_status, reports.ORDERS_BY_STATUS_SQL),
    (jobs.avg_delivery_hours, reports.AVG_DELIVERY_HOURS_SQL),
    (jobs.latest_orders, reports.LATEST_ORDERS_SQL),
    (jobs.late_delivery_rate_by_month, reports.LATE_DELIVERY_RATE_BY_MONTH_SQL),
    (jobs.delivery_vs_estimate_by_state, reports.DELIVERY_VS_ESTIMATE_BY_STATE_SQL),
    (jobs.repeat_customers, reports.REPEAT_CUSTOMERS_SQL),
    (jobs.items_per_order, reports.ITEMS_PER_ORDER_SQL),
    (jobs.seller_revenue, reports.SELLER_REVENUE_SQL),
    (jobs.seller_shipping_sla, reports.SELLER_SHIPPING_SLA_SQL),
    (jobs.payment_type_mix, reports.PAYMENT_TYPE_MIX_SQL),
    (jobs.payment_mismatch_orders, reports.PAYMENT_MISMATCH_ORDERS_SQL),
    (jobs.reconcile_fact_orders, reports.RECONCILE_FACT_ORDERS_SQL),
    (jobs.review_answer_hours, reports.REVIEW_ANSWER_HOURS_SQL),
    (jobs.review_score_by_category, reports.REVIEW_SCORE_BY_CATEGORY_SQL),
    (jobs.untranslated_categories, reports.UNTRANSLATED_CATEGORIES_SQL),
    (jobs.geolocation_zip_centroids, reports.GEOLOCATION_ZIP_CENTROIDS_SQL),
    (jobs.snapshot_diff, reports.SNAPSHOT_DIFF_SQL),
    (jobs.orders_trend, marts.ORDERS_TREND_SQL),
    (jobs.avg_basket, marts.AVG_BASKET_SQL),
    (jobs.top_products, marts.TOP_PRODUCTS_SQL),
    (jobs.revenue_by_category, marts.REVENUE_BY_CATEGORY_SQL),
    (jobs.fact_orders, core.FACT_ORDERS_SQL),
    (jobs.dim_customers, jobs.DIM_CUSTOMERS_SQL),
    (jobs.dim_products, jobs.DIM_PRODUCTS_SQL),
    (jobs.check_unique_key, jobs.CHECK_UNIQUE_KEY_SQL),
    (jobs.check_not_null, jobs.CHECK_NOT_NULL_SQL),
    (jobs.orphan_items, jobs.ORPHAN_ITEMS_SQL),
    (jobs.orphan_report, jobs.ORPHAN_REPORT_SQL),
    (jobs.staging_row_counts, jobs.STAGING_ROW_COUNTS_SQL),
    (jobs.rows_per_batch, jobs.ROWS_PER_BATCH_SQL),
    (jobs.batch_quality_report, jobs.BATCH_QUALITY_REPORT_SQL),
    (jobs.max_ingest_date, jobs.MAX_INGEST_DATE_SQL),
    (jobs.list_batches, jobs.LIST_BATCHES_SQL),
    (jobs.order_status_transitions, changes.ORDER_STATUS_TRANSITIONS_SQL),
    (jobs.seller_customer_state_flows, places.SELLER_CUSTOMER_STATE_FLOWS_SQL),
    (jobs.customer_city_variants, places.CUSTOMER_CITY_VARIANTS_SQL),
    (jobs.seller_city_variants, places.SELLER_CITY_VARIANTS_SQL),
    (jobs.early_orphan_items, changes.EARLY_ORPHAN_ITEMS_SQL),
    (jobs.product_history, history.PRODUCT_HISTORY_SQL),
    (jobs.sales_cube, sales.SALES_CUBE_SQL),
    (jobs.column_profile, profiles.COLUMN_PROFILE_SQL),
    (jobs.sales_restatement, history.SALES_RESTATEMENT_SQL),
    (jobs.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (jobs.customer_cohort_retention, cohorts.CUSTOMER_COHORT_RETENTION_SQL),
    (jobs.staged_snapshot_diff, changes.STAGED_SNAPSHOT_DIFF_SQL),
    (jobs.delivery_sla_by_seller_state, places.DELIVERY_SLA_BY_SELLER_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, small_dir, duck_small, job, sql):
    got = job(spark, small_dir).collect()
    want = duck_small.execute(sql).fetchall()
    assert_same_rows(got, want)


def test_ordered_reports_keep_their_order(spark, small_dir, duck_small):
    got = [tuple(r) for r in jobs.orders_by_status(spark, small_dir).collect()]
    want = duck_small.execute(reports.ORDERS_BY_STATUS_SQL).fetchall()
    assert got == want
    got = [tuple(r)[:2] for r in jobs.latest_orders(spark, small_dir).collect()]
    want = [tuple(r)[:2] for r in duck_small.execute(reports.LATEST_ORDERS_SQL).fetchall()]
    assert got == want


# Jobs defined on the order fact or the dimensions refuse to load batches with
# null or repeated keys, which every date of the odd tables has.
FACT_BASED = {"avg_basket", "orders_trend", "reconcile_fact_orders", "fact_orders", "dim_customers", "dim_products"}


@pytest.fixture(scope="module")
def odd_dir():
    import os

    from tests.conftest import data_root

    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    import duckdb

    from tests.conftest import TABLES

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    if job.__name__ in FACT_BASED:
        from quayside.operators.quality import KeyViolation

        with pytest.raises(KeyViolation):
            job(spark, odd_dir).collect()
        return
    assert_same_rows(job(spark, odd_dir).collect(), duck_odd.execute(sql).fetchall())
