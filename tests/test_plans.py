"""Physical plans: filters reach the scan, no Python in batch plans, no
row-sized input funnelled through one task."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from marketlens import reports
from marketlens.functions.period import YEAR_2017
from marketlens.plans import abc
from marketlens.sources.dataset import Dataset


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", [
    "abc_classification", "best_customers", "best_sellers", "delivery_route_performance",
    "customer_rank_by_orders", "best_customers_by_state", "abc_classification_by_month",
    "seller_delivery_performance", "daily_revenue",
])
def test_batch_plans_stay_in_the_jvm(spark, sf001, name):
    plan = plan_text(getattr(reports, name)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_period_bound_is_pushed_to_the_scan(spark, sf001):
    plan = plan_text(abc.product_revenue(Dataset(spark, sf001), YEAR_2017))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("order_purchase_timestamp" in p for p in pushed)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(reports.product_revenue(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("freight_value" not in s and "order_approved_at" not in s for s in schemas)


def test_single_task_windows_only_over_bucket_totals(spark, sf001):
    """The only unpartitioned window of the classification runs over the
    per-bucket totals (a few thousand rows at most), never over products."""
    plan = plan_text(reports.abc_classification(spark, sf001))
    sections = plan.split("\n\n")
    single = [sec for sec in sections if "Arguments: SinglePartition" in sec]
    assert len(single) == 1
    assert "_bucket" in single[0].split("Input", 1)[1]


def test_leaderboard_ranks_only_the_kept_rows(spark, sf001):
    plan = plan_text(reports.best_customers(spark, sf001))
    tree = plan.split("\n\n", 1)[0]
    # The rank window sits above the top-k cut, so it sees at most k rows.
    assert tree.index("Window") < tree.index("TakeOrderedAndProject")


def test_bucketed_catalog_joins_orders_without_shuffling_them(spark, sf001):
    from marketlens.sources.io import load_order_tables_to_catalog

    folder = Dataset(spark, sf001)
    catalog, counts = load_order_tables_to_catalog(folder, "shop_bucketed", buckets=8)
    assert {r["table_name"]: r["rows_loaded"] for r in counts.collect()}["order_items"] == \
        folder.stored("order_items").count()
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        from_catalog = abc.product_revenue(catalog)
        from_folder = abc.product_revenue(folder)
        shuffles = {name: plan_text(df).split("\n\n", 1)[0].count("Exchange")
                    for name, df in (("catalog", from_catalog), ("folder", from_folder))}
        assert shuffles["catalog"] < shuffles["folder"]
        assert from_catalog.exceptAll(from_folder).count() == 0
        assert from_folder.exceptAll(from_catalog).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
