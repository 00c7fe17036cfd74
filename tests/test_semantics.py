"""The rules of each analysis on hand-built shops."""

from __future__ import annotations

from decimal import Decimal

import pytest

from marketlens.functions.period import Period
from marketlens.plans import abc, delivery, leaderboards, revenue
from shop import customer, item, order, payment, sample_shop, seller, shop

YEAR = Period.of("2017-01-01", "2018-01-01")


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_abc_on_sample_shop(spark):
    detail = abc.abc_classification(sample_shop(spark), YEAR)
    got = collect(detail, "product_id", "total_revenue", "pct_of_total", "abc_tier")
    assert got == [
        ("p1", Decimal("600.00"), 60.0, "A"),
        ("p2", Decimal("200.00"), 80.0, "A"),
        ("p3", Decimal("75.00"), 95.0, "B"),
        ("p4", Decimal("75.00"), 95.0, "B"),
        ("p5", Decimal("50.00"), 100.0, "C"),
    ]
    summary = collect(abc.abc_tier_summary(detail), "abc_tier", "total_products", "tier_revenue")
    assert summary == [("A", 2, Decimal("800.00")), ("B", 2, Decimal("150.00")),
                       ("C", 1, Decimal("50.00"))]


def _tiers(spark, revenues, **kw):
    rows = [order(f"o{i}", "c", "delivered", "2017-02-01") for i in range(len(revenues))]
    items = [item(f"o{i}", f"p{i}", "s", r) for i, r in enumerate(revenues)]
    detail = abc.abc_classification(shop(spark, orders=rows, items=items), **kw)
    return [t for _, t in sorted((r["product_id"], r["abc_tier"]) for r in detail.collect())]


def test_ties_share_a_tier(spark):
    # A ROWS frame would give A, A, B, C here.
    assert _tiers(spark, [70, 10, 10, 10]) == ["A", "C", "C", "C"]


def test_crossing_product_is_not_a(spark):
    assert _tiers(spark, [90, 10]) == ["B", "C"]
    assert _tiers(spark, [5]) == ["C"]


def test_share_is_divided_in_double_not_decimal(spark):
    # 8000004 / 10000000 in decimal(38,2) rounds to 0.800000 and would read as A.
    assert _tiers(spark, [8000004, 1999996]) == ["B", "C"]


def test_zero_total_gives_null_share_and_c(spark):
    rows = [order("o1", "c", "delivered", "2017-02-01")]
    items = [item("o1", "p1", "s", 0), item("o1", "p2", "s", 0)]
    detail = abc.abc_classification(shop(spark, orders=rows, items=items)).collect()
    assert {(r["pct_of_total"], r["abc_tier"]) for r in detail} == {(None, "C")}


def test_null_revenue_and_null_product(spark):
    rows = [order("o1", "c", "delivered", "2017-02-01")]
    items = [item("o1", "p1", "s", 80), item("o1", "p2", "s", 20), item("o1", "p3", "s", None),
             item("o1", None, "s", 5)]
    detail = {r["product_id"]: r for r in abc.abc_classification(shop(spark, orders=rows, items=items)).collect()}
    assert detail["p3"]["total_revenue"] is None and detail["p3"]["pct_of_total"] == 100.0
    assert detail[None]["total_revenue"] == Decimal("5.00")
    summary = {r["abc_tier"]: r for r in abc.abc_tier_summary(
        abc.abc_classification(shop(spark, orders=rows, items=items))).collect()}
    # C holds p2 (100/105 > 0.95), p3 and the NULL product, which adds revenue but no count.
    assert summary["C"]["total_products"] == 2 and summary["A"]["total_products"] == 1
    assert sum(r["tier_revenue"] for r in summary.values()) == Decimal("105.00")


def test_status_and_period_rules(spark):
    tables = shop(
        spark,
        orders=[
            order("o1", "c", "delivered", "2018-01-01"),           # on the end bound: kept
            order("o2", "c", "delivered", "2018-01-01 09:00:00"),  # after it: dropped
            order("o3", "c", "Delivered", "2017-03-01"),           # other spelling: not excluded
            order("o4", "c", "canceled", "2017-03-01"),
            order("o5", "c", None, "2017-03-01"),
            order("o6", "c", "delivered", None),
        ],
        items=[item(f"o{i}", f"p{i}", "s", 10 * i) for i in range(1, 7)],
    )
    kept = {r["product_id"] for r in abc.abc_classification(tables, YEAR).collect()}
    assert kept == {"p1", "p3"}


def test_cutoffs_and_dates_are_checked_before_work(spark):
    with pytest.raises(ValueError):
        abc.abc_classification(sample_shop(spark), tier_a=0.9, tier_b=0.9)
    with pytest.raises(ValueError):
        Period.of("2018-01-02", "2018-01-01")
    with pytest.raises(ValueError):
        Period.of("2018-13-01", "2019-01-01")
    assert Period.of("2018-01-01", "2018-01-01").start == Period.of("2018-01-01").start


def test_best_customers_on_sample_shop(spark):
    got = collect(leaderboards.best_customers(sample_shop(spark), YEAR),
                  "customer_unique_id", "total_spent", "total_orders", "customer_rank")
    assert got == [("u1", Decimal("830.00"), 2, 1), ("u2", Decimal("135.00"), 2, 2),
                   ("u3", Decimal("135.00"), 1, 2)]


def test_best_sellers_on_sample_shop(spark):
    got = collect(leaderboards.best_sellers(sample_shop(spark), YEAR),
                  "seller_id", "total_product_value", "total_orders_filled", "rank_by_value",
                  "rank_by_volume")
    assert got == [("s1", Decimal("800.00"), 2, 1, 1), ("s2", Decimal("125.00"), 2, 2, 1)]


def test_rank_by_volume_is_taken_before_the_cut(spark):
    orders, items, sellers = [], [], []
    for sid, (value, n_orders) in {"a": (100, 1), "b": (50, 2), "c": (10, 3)}.items():
        sellers.append(seller(sid, "N"))
        for k in range(n_orders):
            orders.append(order(f"{sid}{k}", "c", "delivered", "2017-02-01"))
            items.append(item(f"{sid}{k}", "p", sid, value / n_orders))
    got = collect(leaderboards.best_sellers(shop(spark, orders=orders, items=items, sellers=sellers),
                                            limit=2), "seller_id", "rank_by_value", "rank_by_volume")
    assert got == [("a", 1, 3), ("b", 2, 2)]


def test_leaderboard_limit_is_rows_not_ranks(spark):
    orders = [order(f"o{i}", f"c{i}", "delivered", "2017-02-01") for i in range(101)]
    payments = [payment(f"o{i}", 10) for i in range(101)]
    customers = [customer(f"c{i}", f"u{i:03d}", "N") for i in range(101)]
    got = leaderboards.best_customers(shop(spark, orders=orders, payments=payments,
                                           customers=customers)).collect()
    assert len(got) == 100 and {r["customer_rank"] for r in got} == {1}
    assert max(r["customer_unique_id"] for r in got) == "u099"


def test_routes_on_sample_shop(spark):
    got = collect(delivery.delivery_route_performance(sample_shop(spark), YEAR, min_rows=1),
                  "origin", "destination", "avg_days_late", "late_percent", "total_orders")
    assert got == [("N", "N", -3.3, 66.7, 3), ("W", "S", 1.0, 100.0, 1)]
    assert delivery.delivery_route_performance(sample_shop(spark), YEAR).count() == 0


def test_route_rows_are_items_and_null_estimates_are_not_late(spark):
    orders = [order("o1", "c1", "delivered", "2017-02-01", "2017-02-10", "2017-02-12"),
              order("o2", "c1", "delivered", "2017-02-01", None, "2017-02-12")]
    tables = shop(spark, orders=orders,
                  items=[item("o1", "p", "s1", 1), item("o2", "p", "s1", 1)],
                  customers=[customer("c1", "u", "S")], sellers=[seller("s1", "N")])
    (row,) = delivery.delivery_route_performance(tables, min_rows=1).collect()
    assert (row["avg_days_late"], row["late_percent"], row["total_orders"]) == (2.0, 50.0, 2)


def test_half_up_rounding_of_means(spark):
    # Delays 1, 1, 1, 2 average 1.25 -> 1.3 (half away from zero); -1.25 -> -1.3.
    def route(days):
        orders = [order(f"o{i}", "c1", "delivered", "2017-02-01", "2017-02-10",
                        f"2017-02-{10 + d:02d}" if d >= 0 else f"2017-02-0{10 + d}")
                  for i, d in enumerate(days)]
        items = [item(f"o{i}", "p", "s1", 1) for i in range(len(days))]
        t = shop(spark, orders=orders, items=items, customers=[customer("c1", "u", "S")],
                 sellers=[seller("s1", "N")])
        return delivery.delivery_route_performance(t, min_rows=1).first()["avg_days_late"]

    assert route([1, 1, 1, 2]) == 1.3
    assert route([-1, -1, -1, -2]) == -1.3


def test_reconciliation_counts_each_order_once(spark):
    tables = shop(
        spark,
        orders=[order("o1", "c", "delivered", "2017-02-01"), order("o1", "c", "delivered", "2017-02-01"),
                order("o2", "c", "delivered", "2017-02-01"), order("o3", "c", "shipped", "2017-02-01")],
        items=[item("o1", "p", "s", 10, freight=5), item("o2", "p", "s", None, freight=3)],
        payments=[payment("o1", 15), payment("o2", 1), payment("o3", 7)],
    )
    got = collect(revenue.payment_item_reconciliation(tables), "order_id", "items_total",
                  "payments_total", "difference")
    assert got == [("o2", Decimal("3.00"), Decimal("1.00"), Decimal("-2.00")),
                   ("o3", Decimal("0.00"), Decimal("7.00"), Decimal("7.00"))]


def test_start_equal_to_end_keeps_only_that_midnight(spark):
    tables = shop(
        spark,
        orders=[order("o1", "c", "delivered", "2017-05-01"),
                order("o2", "c", "delivered", "2017-05-01 00:00:01")],
        items=[item("o1", "p1", "s", 1), item("o2", "p2", "s", 1)],
    )
    day = Period.of("2017-05-01", "2017-05-01")
    assert [r["product_id"] for r in abc.abc_classification(tables, day).collect()] == ["p1"]


def test_route_support_counts_item_rows(spark):
    orders = [order("big", "c1", "delivered", "2017-02-01", "2017-02-10", "2017-02-10")]
    orders += [order(f"s{i}", "c2", "delivered", "2017-02-01", "2017-02-10", "2017-02-10")
               for i in range(20)]
    items = [item("big", "p", "s1", 1, n=k) for k in range(1, 22)]
    items += [item(f"s{i}", "p", "s1", 1) for i in range(20)]
    tables = shop(spark, orders=orders, items=items,
                  customers=[customer("c1", "u1", "A"), customer("c2", "u2", "B")],
                  sellers=[seller("s1", "N")])
    got = collect(delivery.delivery_route_performance(tables), "destination", "total_orders",
                  "avg_days_late", "late_percent")
    # 21 item rows of one order pass; 20 single-item orders do not.  Delivery at
    # the estimate's exact time is 0 days and not late.
    assert got == [("A", 21, 0.0, 0.0)]
