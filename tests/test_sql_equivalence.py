"""Each query against its plain SQL statement, run by DuckDB over the same files.

The SQL uses plain, unpartitioned windows and the textbook joins, so it also
checks the distributed forms (bucketed running totals, top-k before rank,
partial sums before joins).  The odd dataset adds NULL keys and amounts,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_over
from marketlens import reports
from marketlens.plans import (
    abc,
    curation,
    delivery,
    demand,
    distance,
    facts,
    insights,
    leaderboards,
    quality,
    report_jobs,
    retention,
    revenue,
)
from marketlens.sources import io

CASES = {
    "abc_classification": (reports.abc_classification, abc.ABC_CLASSIFICATION_SQL),
    "abc_classification_2017": (reports.abc_classification_2017, abc.ABC_CLASSIFICATION_2017_SQL),
    "abc_classification_custom_cutoffs": (
        reports.abc_classification_custom_cutoffs, abc.ABC_CLASSIFICATION_CUSTOM_CUTOFFS_SQL),
    "abc_classification_by_month": (
        reports.abc_classification_by_month, abc.ABC_CLASSIFICATION_BY_MONTH_SQL),
    "abc_by_category": (reports.abc_by_category, abc.ABC_BY_CATEGORY_SQL),
    "abc_tier_summary": (reports.abc_tier_summary, abc.ABC_TIER_SUMMARY_SQL),
    "abc_tier_migration": (reports.abc_tier_migration, abc.ABC_TIER_MIGRATION_SQL),
    "seller_abc_classification": (
        reports.seller_abc_classification, abc.SELLER_ABC_CLASSIFICATION_SQL),
    "customer_abc_classification": (
        reports.customer_abc_classification, abc.CUSTOMER_ABC_CLASSIFICATION_SQL),
    "product_revenue": (reports.product_revenue, abc.PRODUCT_REVENUE_SQL),
    "best_customers_by_state": (
        reports.best_customers_by_state, leaderboards.BEST_CUSTOMERS_BY_STATE_SQL),
    "customer_rank_by_orders": (
        reports.customer_rank_by_orders, leaderboards.CUSTOMER_RANK_BY_ORDERS_SQL),
    "seller_rank_by_volume": (reports.seller_rank_by_volume, leaderboards.SELLER_RANK_BY_VOLUME_SQL),
    "revenue_by_status": (reports.revenue_by_status, revenue.REVENUE_BY_STATUS_SQL),
    "review_score_by_delay": (reports.review_score_by_delay, insights.REVIEW_SCORE_BY_DELAY_SQL),
    "category_revenue": (reports.category_revenue, insights.CATEGORY_REVENUE_SQL),
    "seller_abc_by_state": (reports.seller_abc_by_state, abc.SELLER_ABC_BY_STATE_SQL),
    "review_score_by_route": (reports.review_score_by_route, insights.REVIEW_SCORE_BY_ROUTE_SQL),
    "filter_revenue_orders": (reports.filter_revenue_orders, facts.REVENUE_ORDERS_SQL),
    "filter_delivered_orders": (reports.filter_delivered_orders, facts.DELIVERED_ORDERS_SQL),
    "filter_has_delivery_date": (reports.filter_has_delivery_date, facts.COMPLETED_DELIVERIES_SQL),
    "window_running_total": (reports.window_running_total, abc.RUNNING_REVENUE_SQL),
    "window_rank_by_value": (reports.window_rank_by_value, leaderboards.SELLER_RANK_BY_VALUE_SQL),
    "daily_revenue": (reports.daily_revenue, revenue.DAILY_REVENUE_SQL),
    "filter_purchase_period": (reports.filter_purchase_period, revenue.FILTER_PURCHASE_PERIOD_SQL),
    "payment_item_reconciliation": (
        reports.payment_item_reconciliation, revenue.PAYMENT_ITEM_RECONCILIATION_SQL),
    "join_items_orders": (reports.join_items_orders, facts.JOIN_ITEMS_ORDERS_SQL),
    "join_customer_payments": (reports.join_customer_payments, facts.JOIN_CUSTOMER_PAYMENTS_SQL),
    "join_seller_items": (reports.join_seller_items, facts.JOIN_SELLER_ITEMS_SQL),
    "join_route_items": (reports.join_route_items, facts.JOIN_ROUTE_ITEMS_SQL),
    "scan_orders": (reports.scan_orders, io.SCAN_ORDERS_SQL),
    "scan_order_items": (reports.scan_order_items, io.SCAN_ORDER_ITEMS_SQL),
    "load_order_tables": (reports.load_order_tables, io.LOAD_ORDER_TABLES_SQL),
    "check_keys_populated": (reports.check_keys_populated, quality.CHECK_KEYS_POPULATED_SQL),
    "check_min_rows": (reports.check_min_rows, quality.CHECK_MIN_ROWS_SQL),
    "check_timestamp_range": (reports.check_timestamp_range, quality.CHECK_TIMESTAMP_RANGE_SQL),
    "abc_report_job": (reports.abc_report_job, report_jobs.ABC_REPORT_JOB_SQL),
    "abc_report_job_2017": (reports.abc_report_job_2017, report_jobs.ABC_REPORT_JOB_2017_SQL),
    "abc_summary_json_export": (
        reports.abc_summary_json_export, report_jobs.ABC_SUMMARY_JSON_EXPORT_SQL),
}

CASES |= {
    "curated_items_job": (reports.curated_items_job, curation.CURATED_ITEMS_SQL),
    "abc_xyz_classification": (reports.abc_xyz_classification, demand.ABC_XYZ_CLASSIFICATION_SQL),
    "lateness_by_distance": (reports.lateness_by_distance, distance.LATENESS_BY_DISTANCE_SQL),
    "delivery_stage_times": (reports.delivery_stage_times, delivery.DELIVERY_STAGE_TIMES_SQL),
    "customer_cohort_retention": (reports.customer_cohort_retention, retention.CUSTOMER_COHORT_RETENTION_SQL),
    "review_complaint_words": (reports.review_complaint_words, insights.REVIEW_COMPLAINT_WORDS_SQL),
}

# Leaderboards cut ties at the limit by key; the SQL breaks them the same way.
TOP_K = {
    "best_customers": (reports.best_customers, leaderboards.BEST_CUSTOMERS_SQL),
    "best_customers_2017": (reports.best_customers_2017, leaderboards.BEST_CUSTOMERS_2017_SQL),
    "best_sellers": (reports.best_sellers, leaderboards.BEST_SELLERS_SQL),
    "best_sellers_2017": (reports.best_sellers_2017, leaderboards.BEST_SELLERS_2017_SQL),
    "window_rank_by_volume": (reports.window_rank_by_volume, leaderboards.SELLER_RANKS_SQL),
}

DATE_COLUMNS = ("purchase_date", "cohort_month")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, duck_over(folder)


@pytest.mark.parametrize("name", sorted({**CASES, **TOP_K}))
def test_query_matches_its_sql(spark, dataset, name):
    folder, con = dataset
    run, sql = {**CASES, **TOP_K}[name]
    got = run(spark, folder).toPandas()
    expected = con.execute(sql).df()
    assert_same_rows(got, expected, DATE_COLUMNS)


def test_required_tables_all_present(spark, sf001):
    got = {r["table_name"]: r["passed"] for r in reports.check_required_tables(spark, sf001).collect()}
    assert len(got) == 9 and all(got.values())
