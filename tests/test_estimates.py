"""Approximate and learned results against brute force or stated bounds."""

from __future__ import annotations

import math

import pytest

from compare import duck_over
from marketlens import reports


def test_seller_reach_is_close_to_exact(spark, sf001):
    got = {r["seller_id"]: (r["item_rows"], r["approx_persons"])
           for r in reports.seller_reach_approx(spark, sf001).collect()}
    exact = duck_over(sf001).execute("""
        SELECT s.seller_id, COUNT(*) AS item_rows, COUNT(DISTINCT c.customer_unique_id) AS persons
        FROM sellers s JOIN order_items i ON s.seller_id = i.seller_id
        JOIN shop_orders o ON i.order_id = o.order_id
        JOIN customers c ON o.customer_id = c.customer_id
        WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp
              BETWEEN TIMESTAMP '2000-01-01' AND TIMESTAMP '2099-12-31'
        GROUP BY s.seller_id""").fetchall()
    assert len(got) == len(exact)
    errors = []
    for seller_id, rows, persons in exact:
        assert got[seller_id][0] == rows
        errors.append(abs(got[seller_id][1] - persons) / persons)
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)


def test_delay_quantiles_are_within_one_percent_of_rank(spark, sf001):
    got = {(r["origin"], r["destination"]): r for r in reports.delivery_delay_quantiles(spark, sf001).collect()}
    rows = duck_over(sf001).execute("""
        SELECT s.seller_state, c.customer_state,
               date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                         CAST(o.order_delivered_customer_date AS DATE)) AS d
        FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
        JOIN order_items i ON o.order_id = i.order_id JOIN sellers s ON i.seller_id = s.seller_id
        WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
          AND o.order_estimated_delivery_date IS NOT NULL
          AND o.order_purchase_timestamp BETWEEN TIMESTAMP '2000-01-01' AND TIMESTAMP '2099-12-31'
        """).fetchall()
    routes: dict = {}
    for origin, dest, d in rows:
        routes.setdefault((origin, dest), []).append(d)
    big = {k: sorted(v) for k, v in routes.items() if len(v) > 20}
    assert set(got) == set(big)
    for key, values in big.items():
        n = len(values)
        assert got[key]["rows"] == n
        for col, q in (("median_days_late", 0.5), ("p90_days_late", 0.9)):
            v = got[key][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert ranks and ranks[0] - 0.01 * n <= target <= ranks[-1] + 0.01 * n
