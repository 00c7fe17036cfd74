"""Report jobs, checks on incomplete datasets, sources and sinks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from marketlens.plans import quality, report_jobs
from marketlens.sources import io
from marketlens.sources.dataset import Dataset, MissingTableError
from marketlens.sources.schemas import EXPECTED_TABLES
from shop import customer, item, order, sample_shop, shop


def _out() -> str:
    return tempfile.mkdtemp(prefix="marketlens-job-")


def test_abc_report_job_writes_and_replaces(spark):
    out = _out()
    tables = sample_shop(spark)
    first = report_jobs.abc_report_job(tables, out, "2017-01-01", "2018-01-01").collect()
    assert [(r["abc_tier"], r["total_products"]) for r in first] == [("A", 2), ("B", 2), ("C", 1)]
    with open(next(f for f in _files(f"{out}/summary.csv") if f.endswith(".csv"))) as fh:
        assert fh.readline().strip() == "abc_tier,total_products,tier_revenue"
    assert spark.read.parquet(f"{out}/detail.parquet").count() == 5
    again = report_jobs.abc_report_job(tables, out, "2017-03-01", "2018-01-01").collect()
    assert sum(r["total_products"] for r in again) == 4
    assert spark.read.parquet(f"{out}/detail.parquet").count() == 4


def _files(folder: str) -> list[str]:
    return [os.path.join(folder, f) for f in sorted(os.listdir(folder))]


def test_job_rejects_bad_arguments_before_work(spark):
    tables = sample_shop(spark)
    with pytest.raises(ValueError):
        report_jobs.abc_report_job(tables, _out(), "2018-01-02", "2018-01-01")
    with pytest.raises(ValueError):
        report_jobs.abc_report_job(tables, _out(), tier_a=0.95, tier_b=0.80)
    with pytest.raises(ValueError):
        report_jobs.abc_report_job(tables, _out(), "2018-02-30", "2018-03-01")


def test_job_needs_orders_and_items(spark):
    tables = shop(spark, orders=[order("o1", "c1", "delivered", "2017-02-01")])
    del tables._frames["order_items"]
    with pytest.raises(MissingTableError):
        report_jobs.abc_report_job(tables, _out())


def test_validation_report_on_incomplete_small_dataset(spark):
    tables = shop(
        spark,
        orders=[order("o1", "c1", "delivered", "2017-02-01"),
                order("o2", "c1", "delivered", "2031-01-01")],
        items=[item("o1", None, None, 1)],
        customers=[customer("c1", "u1", "N")],
    )
    report = quality.validate_dataset(tables, as_of=dt.datetime(2020, 1, 1))
    rows = {(r["check_name"], r["table_name"], r["column_name"]): r["passed"] for r in report.collect()}
    assert len(rows) == 17
    assert rows[("required_table", "geolocation", None)] is False
    assert rows[("required_table", "shop_orders", None)] is True
    assert rows[("key_populated", "order_items", "product_id")] is False
    assert rows[("key_populated", "shop_orders", "order_id")] is True
    assert rows[("timestamp_range", "shop_orders", "order_purchase_timestamp")] is False
    assert rows[("min_rows", "customers", None)] is False
    assert quality.verdict(report) is False


def test_checks_on_missing_core_table_fail_without_raising(spark):
    tables = shop(spark, orders=[order("o1", "c1", "delivered", "2017-02-01")])
    del tables._frames["customers"]
    report = quality.validate_dataset(tables).collect()
    failed = {(r["check_name"], r["table_name"]) for r in report if not r["passed"]}
    assert ("key_populated", "customers") in failed and ("min_rows", "customers") in failed


def test_exact_threshold_and_equal_timestamp_pass(spark):
    orders = [order(f"o{i}", "c", "delivered", "2017-02-01") for i in range(1000)]
    tables = shop(spark, orders=orders)
    sizes = {r["table_name"]: r["passed"] for r in quality.check_min_rows(tables).collect()}
    assert sizes["shop_orders"] is True and sizes["customers"] is False
    stamp = quality.check_timestamp_range(tables, as_of=dt.datetime(2017, 2, 1)).first()
    assert stamp["passed"] is True


def test_list_and_load_round_trip(spark, sf001):
    ds = Dataset(spark, sf001)
    names = {r["table_name"] for r in io.list_tables(ds).collect()}
    assert set(EXPECTED_TABLES) <= names
    out = _out()
    loaded, counts = io.load_order_tables(ds, out)
    counts = {r["table_name"]: r["rows_loaded"] for r in counts.collect()}
    for name in EXPECTED_TABLES:
        assert counts[name] == ds.stored(name).count()
    assert dict(loaded.table("order_items").dtypes)["price"] == "decimal(18,2)"
    assert loaded.table("order_items").exceptAll(ds.table("order_items")).count() == 0
    loaded_again, _ = io.load_order_tables(ds, out)
    assert loaded_again.table("shop_orders").count() == ds.table("shop_orders").count()


def test_missing_dataset_folder_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        Dataset(spark, "/nonexistent/marketlens").table_names


def test_all_analyses_job_runs_a_chosen_subset(spark):
    out = _out()
    counts = report_jobs.all_analyses_report_job(
        sample_shop(spark), out, "2017-01-01", "2018-01-01",
        analyses=("best_customers", "delivery_routes"),
    )
    got = {r["output_name"]: r["rows_written"] for r in counts.collect()}
    assert got == {"best_customers": 3, "delivery_routes": 0}
    with pytest.raises(ValueError):
        report_jobs.all_analyses_report_job(sample_shop(spark), out, analyses=("charts",))


def test_written_detail_is_sorted_largest_first(spark):
    out = _out()
    report_jobs.abc_report_job(sample_shop(spark), out, "2017-01-01", "2018-01-01")
    rows = [(r["total_revenue"], r["product_id"]) for r in spark.read.parquet(f"{out}/detail.parquet").collect()]
    assert [p for _, p in rows] == ["p1", "p2", "p3", "p4", "p5"]


def test_job_with_missing_side_table_warns_and_writes(spark):
    out = _out()
    tables = sample_shop(spark)
    assert not tables.has("geolocation")
    summary = report_jobs.abc_report_job(tables, out, "2017-01-01", "2018-01-01")
    assert summary.count() == 3
    assert spark.read.parquet(f"{out}/detail.parquet").count() == 5


def test_missing_orders_fails_checks_and_stops_analysis(spark):
    from marketlens.plans import abc

    tables = sample_shop(spark)
    del tables._frames["shop_orders"]
    report = quality.validate_dataset(tables).collect()
    assert len(report) == 17
    assert not any(r["passed"] for r in report if r["table_name"] == "shop_orders")
    with pytest.raises(MissingTableError):
        abc.abc_classification(tables)


def test_catalog_dataset_gives_the_same_results(spark, sf001):
    from marketlens.plans import abc, delivery
    from marketlens.sources import CatalogDataset

    folder = Dataset(spark, sf001)
    for name in EXPECTED_TABLES:
        spark.read.parquet(folder.path(name)).createOrReplaceGlobalTempView(name)
    catalog = CatalogDataset(spark, "global_temp")
    assert set(EXPECTED_TABLES) <= set(catalog.table_names)
    for build in (abc.abc_classification, delivery.delivery_route_performance):
        assert build(catalog).exceptAll(build(folder)).count() == 0
        assert build(folder).exceptAll(build(catalog)).count() == 0
    assert quality.verdict(quality.validate_dataset(catalog)) is False  # future purchase times


def test_no_purchase_times_fails_the_timestamp_check(spark):
    tables = shop(spark, orders=[order("o1", "c1", "delivered", None)])
    row = quality.check_timestamp_range(tables, as_of=dt.datetime(2020, 1, 1)).first()
    assert row["min_purchase"] is None and row["max_purchase"] is None and row["passed"] is False
