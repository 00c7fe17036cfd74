"""Delivery lateness on a hand-built shop, with values worked out by hand."""

from __future__ import annotations

import pytest

from marketlens.plans import delivery, leaderboards
from shop import customer, item, order, seller, shop


@pytest.fixture(scope="module")
def tables(spark):
    """One route of 21 item rows: 11 arrive two days late, 10 a day early."""
    return shop(
        spark,
        orders=[
            order("late", "c1", "delivered", "2017-03-01", "2017-03-10", "2017-03-12 08:00:00"),
            order("early", "c2", "delivered", "2017-03-02", "2017-03-10", "2017-03-09 20:00:00"),
            order("open", "c1", "shipped", "2017-03-03", "2017-03-10"),
        ],
        items=[item("late", "p", "s", 1, n=n) for n in range(11)]
        + [item("early", "p", "s", 1, n=n) for n in range(10)] + [item("open", "p", "s", 1)],
        customers=[customer("c1", "u1", "S"), customer("c2", "u2", "S")],
        sellers=[seller("s", "N")],
    )


# (11 * 2 - 10 * 1) / 21 = 0.571... days; 11 of 21 rows = 52.38... percent.
MEASURES = (0.6, 52.4, 21)


@pytest.mark.parametrize("analysis, keys", [
    (delivery.delivery_route_performance, [("N", "S")]),
    (delivery.route_performance_by_month, [("2017-03", "N", "S")]),
    (delivery.route_performance_rollup, [("all", None, None), ("origin", "N", None), ("route", "N", "S")]),
    (delivery.seller_delivery_performance, [("s",)]),
])
def test_lateness(tables, analysis, keys):
    got = sorted(tuple(r) for r in analysis(tables).collect())
    assert got == [(*key, *MEASURES) for key in keys]
    assert analysis(tables, min_rows=22).count() == 0


def test_delay_of_each_order(tables):
    got = {tuple(r) for r in delivery.order_delivery_delay(tables).collect()}
    assert got == {("late", 2, True), ("early", -1, False)}


def test_delay_quantiles(tables):
    assert [tuple(r) for r in delivery.delivery_delay_quantiles(tables).collect()] == [("N", "S", 21, 2, 2)]


def test_all_sellers_have_both_ranks(spark):
    tables = shop(
        spark,
        orders=[order(f"o{i}", "c", "delivered", "2017-01-05") for i in range(12)],
        items=[item(f"o{i}", "p", f"s{i}", 100 - i) for i in range(12)] + [item("o1", "p", "s0", 1)],
        sellers=[seller(f"s{i}", "N") for i in range(12)],
    )
    got = {r.seller_id: (r.rank_by_value, r.rank_by_volume) for r in leaderboards.seller_ranks(tables).collect()}
    assert got == {"s0": (1, 1)} | {f"s{i}": (i + 1, 2) for i in range(1, 12)}
