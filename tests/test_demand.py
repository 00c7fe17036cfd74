"""Forecast and steadiness of demand on made-up sales, and the forecast against the real months."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import duck_over
from marketlens import reports
from marketlens.plans.demand import abc_xyz_classification, category_demand_forecast
from marketlens.plans.sqltext import revenue_status_sql
from shop import item, order, product, shop


def _sales(spark, per_month: dict[str, list[int]], start: str = "2017-01-01"):
    """A shop that sells one product per category, ``per_month[category][k]`` items in month k."""
    first, orders, items = dt.date.fromisoformat(start), [], []
    for category, counts in per_month.items():
        for k, count in enumerate(counts):
            month = first.month - 1 + k
            day = dt.date(first.year + month // 12, month % 12 + 1, 15)
            if count:
                orders.append(order(f"{category}{k}", "c", "delivered", str(day)))
            items += [item(f"{category}{k}", category, "s", 10, n=n + 1) for n in range(count)]
    return shop(spark, orders=orders, items=items, products=[product(c, c) for c in per_month if c != "unknown"])


def test_growing_and_steady_categories_are_told_apart(spark):
    months = 17  # January 2017 to May 2018
    sales = {"growing": [10 + 4 * k for k in range(months)], "steady": [60] * months, "gone": [9, 9] + [0] * (months - 2),
             "unknown": [30] * months}
    later = {name: [*counts, 500, 500, 500] for name, counts in sales.items()}
    got = category_demand_forecast(_sales(spark, sales)).collect()
    found = {(r.category, r.month.month): r.forecast_items for r in got}
    assert len(found) == 12 and all(v >= 0 for v in found.values())
    for month, ahead in ((6, 0), (7, 1), (8, 2)):
        assert found["growing", month] == pytest.approx(10 + 4 * (months + ahead), rel=0.1)
        assert found["steady", month] == pytest.approx(60, rel=0.1)
        assert found[None, month] == pytest.approx(30, rel=0.1)
        assert found["gone", month] < 1
    with_later = category_demand_forecast(_sales(spark, later)).collect()
    assert {(r.category, r.month.month): r.forecast_items for r in with_later} == found  # what comes later isn't read


def test_the_forecast_beats_repeating_the_last_month(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    sold = duck_over(folder).execute(f"""
        SELECT p.product_category_name AS category, month(o.order_purchase_timestamp) AS month, COUNT(*) AS n
        FROM (SELECT DISTINCT * FROM order_items) i JOIN (SELECT DISTINCT * FROM shop_orders) o ON i.order_id = o.order_id
        LEFT JOIN products p ON i.product_id = p.product_id
        WHERE {revenue_status_sql()} AND year(o.order_purchase_timestamp) = 2018
        GROUP BY 1, 2""").fetchall()
    real = {(category, month): n for category, month, n in sold}
    rows = reports.category_demand_forecast(spark, folder).collect()
    error = sum(abs(r.forecast_items - real.get((r.category, r.month.month), 0)) for r in rows)
    repeated = sum(abs(real.get((r.category, 5), 0) - real.get((r.category, r.month.month), 0)) for r in rows)
    assert error < 0.85 * repeated


def test_steadiness_counts_months_without_a_sale(spark):
    sales = {"steady": [4, 4, 4, 4], "half": [4, 0, 4, 0], "once": [0, 0, 0, 4], "unknown": [1, 3, 1, 3]}
    got = {r.product_id: (r.items_sold, round(r.demand_cv, 6), r.xyz_class) for r in
           abc_xyz_classification(_sales(spark, sales)).collect()}
    assert got == {"steady": (16, 0.0, "X"), "half": (8, 1.0, "Y"), "once": (4, round(3**0.5, 6), "Z"),
                   "unknown": (8, 0.5, "X")}


def test_nothing_sold(spark):
    empty = _sales(spark, {})
    assert category_demand_forecast(empty).count() == 0 and abc_xyz_classification(empty).count() == 0
