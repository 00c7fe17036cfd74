"""Review scores on a hand-built shop with repeated rows."""

from __future__ import annotations

import pytest

from marketlens.plans import insights
from shop import customer, item, order, seller, shop


@pytest.mark.parametrize("copies", [1, 3])
def test_repeated_rows_count_once(spark, copies):
    late = order("late", "c", "delivered", "2017-03-01", "2017-03-10", "2017-03-12")
    early = order("early", "c", "delivered", "2017-03-01", "2017-03-10", "2017-03-08")
    tables = shop(
        spark,
        orders=[late] * copies + [early],
        items=[item("late", "p", "s", 1)] * copies + [item("early", "p", "s", 1)],
        customers=[customer("c", "u", "S")],
        sellers=[seller("s", "N")],
        reviews=[("r1", "late", 1)] * copies + [("r2", "late", 2), ("r3", "early", 5)],
    )
    by_delay = {(r.orders, r.reviews, r.avg_review_score) for r in insights.review_score_by_delay(tables).collect()}
    assert by_delay == {(1, 2, 1.5), (1, 1, 5.0)}
    (route,) = insights.review_score_by_route(tables, min_orders=1).collect()
    assert tuple(route) == ("N", "S", 2, 3, pytest.approx(8 / 3), 0.5)
