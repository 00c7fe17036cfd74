"""The curated item table: one made-up item for each problem, copies, and a rerun."""

from __future__ import annotations

import datetime as dt

from marketlens.plans.curation import UNUSABLE, USABLE, curated_items_job
from shop import customer, item, order, product, seller, shop

AS_OF = dt.datetime(2018, 6, 1)


def _shop(spark, *more):
    orders = [
        order("o1", "c1", " Delivered ", "2017-01-01"), order("o1", "c1", " Delivered ", "2017-01-01"),
        order("o2", "c9", "shipped", "2017-01-02"), order("o3", "c1", None, None),
        order("o4", "c1", "shipped", "2018-06-02"), order("o5", "c9", "shipped", "1970-01-01"),
    ]
    items = [
        item("o1", "p1", "s1", 5, freight=1), item("o1", "p1", "s1", 5, freight=1), item("o1", "p2", "s1", 5, n=2),
        item("o9", "p9", "s9", 5), item("o3", "p1", "s1", 5), item("o4", "p1", "s1", 5), item("o5", "p9", "s9", None),
        item("o2", "p9", "s9", None), item("o1", "p9", "s9", None, n=3), item("o1", "p9", None, None, n=7),
        item("o1", "p9", "s1", None, n=4), item("o1", None, "s1", 5, n=5), item("o1", "p1", "s1", None, n=6), *more,
    ]
    return shop(spark, orders=orders, items=items, customers=[customer("c1", "u1", " sp"), customer("c1", "u1", " sp")],
                sellers=[seller("s1", "rj ")], products=[product("p1", "toys"), product("p2", "unnamed")],
                categories=[("toys", "games")])


def test_every_item_is_kept_once_with_its_first_problem(spark, tmp_path):
    rows = curated_items_job(_shop(spark), str(tmp_path), AS_OF).collect()
    assert {(r.order_id, r.order_item_id): r.problem for r in rows} == {
        ("o1", 1): None, ("o1", 2): None, ("o9", 1): "no_order", ("o3", 1): "bad_time", ("o4", 1): "bad_time",
        ("o5", 1): "bad_time", ("o2", 1): "no_customer", ("o1", 3): "no_seller", ("o1", 7): "no_seller",
        ("o1", 4): "no_product", ("o1", 5): "no_product", ("o1", 6): "no_price",
    } and len(rows) == 12
    first = next(r for r in rows if (r.order_id, r.order_item_id) == ("o1", 1))
    assert (first.order_status, first.customer_state, first.seller_state, first.category) == ("delivered", "SP", "RJ", "games")
    assert {r.category for r in rows if r.product_id == "p2"} == {"unnamed"}


def test_a_rerun_replaces_both_tables(spark, tmp_path):
    curated_items_job(_shop(spark, item("o1", "p1", "s1", 5, n=8), item("o8", "p1", "s1", 5)), str(tmp_path), AS_OF)
    curated_items_job(_shop(spark), str(tmp_path), AS_OF)
    usable, unusable = (spark.read.parquet(f"{tmp_path}/{name}") for name in (USABLE, UNUSABLE))
    assert (usable.count(), unusable.count()) == (2, 10)
    assert usable.where("problem IS NOT NULL").isEmpty() and unusable.where("problem IS NULL").isEmpty()
