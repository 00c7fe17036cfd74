"""Streams equal the batch analyses, whatever the arrival order."""

from __future__ import annotations

import datetime as dt
import tempfile

from compare import assert_same_rows
from marketlens.plans import abc, delivery, revenue
from marketlens.sources.schemas import typed_schema
from marketlens.streaming import live
from shop import customer, item, order, seller, shop, ts

# Made-up arrivals: each inner list is one micro-batch file.  Items of o2 come
# before o2; o1 arrives twice (a repeated row) in different batches; o3 is
# canceled; o4 arrives last, after later days; one price is NULL.
ORDER_BATCHES = [
    [order("o1", "c1", "delivered", "2017-02-01 10:00:00", "2017-02-10", "2017-02-12")],
    [order("o3", "c2", "canceled", "2017-02-02", "2017-02-10", "2017-02-09"),
     order("o1", "c1", "delivered", "2017-02-01 10:00:00", "2017-02-10", "2017-02-12")],
    [order("o2", "c2", "delivered", "2017-02-03", "2017-02-10", "2017-02-09")],
    [order("o4", "c1", "delivered", "2017-01-15", None, "2017-01-20")],
]
ITEM_BATCHES = [
    [item("o2", "p2", "s1", 20), item("o2", "p1", "s2", None, n=2)],
    [item("o1", "p1", "s1", 10)],
    [item("o3", "p3", "s1", 99), item("o1", "p1", "s1", 10)],
    [item("o4", "p2", "s2", 5), item("o9", "p9", "s1", 7)],
]
CUSTOMERS = [customer("c1", "u1", "N"), customer("c2", "u2", "S"), customer("c2", "u2", "S")]
SELLERS = [seller("s1", "N"), seller("s2", "W")]


def _all(batches):
    return [row for batch in batches for row in batch]


def _run(spark, build, stop_after: int):
    work = tempfile.mkdtemp(prefix="marketlens-stream-")
    for name, batches in (("shop_orders", ORDER_BATCHES), ("order_items", ITEM_BATCHES)):
        for k, rows in enumerate(batches[:stop_after]):
            spark.createDataFrame(rows, typed_schema(name)).coalesce(1).write.parquet(
                f"{work}/{name}/{k:03d}")
    result, checkpoint = f"{work}/result", f"{work}/checkpoint"

    def start():
        streams = [
            spark.readStream.schema(typed_schema(n)).option("maxFilesPerTrigger", 1)
            .parquet(f"{work}/{n}/*") for n in ("shop_orders", "order_items")
        ]
        q = build(*streams).start(result, checkpoint)
        q.processAllAvailable()
        q.stop()

    start()
    for name, batches in (("shop_orders", ORDER_BATCHES), ("order_items", ITEM_BATCHES)):
        for k, rows in enumerate(batches[stop_after:], start=stop_after):
            spark.createDataFrame(rows, typed_schema(name)).coalesce(1).write.parquet(
                f"{work}/{name}/{k:03d}")
    start()
    return live.read_result_table(spark, result)


def _tables(spark):
    return shop(spark, orders=_all(ORDER_BATCHES), items=_all(ITEM_BATCHES),
                customers=CUSTOMERS, sellers=SELLERS)


def test_product_revenue_stream(spark):
    got = live.product_revenue_view(_run(spark, live.product_revenue_live, 2))
    expected = abc.product_revenue(_tables(spark))
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_daily_revenue_stream(spark):
    got = live.daily_revenue_view(_run(spark, live.daily_revenue_live, 3))
    expected = revenue.daily_revenue(_tables(spark))
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_route_lateness_stream(spark):
    customers = spark.createDataFrame(CUSTOMERS, typed_schema("customers"))
    sellers = spark.createDataFrame(SELLERS, typed_schema("sellers"))
    totals = _run(spark, lambda o, i: live.route_lateness_live(o, i, customers, sellers), 1)
    got = live.route_lateness_view(totals, min_rows=1)
    expected = delivery.delivery_route_performance(_tables(spark), min_rows=1)
    assert_same_rows(got.toPandas(), expected.toPandas())


def _write(spark, folder: str, name: str, number: int, rows: list) -> None:
    spark.createDataFrame(rows, typed_schema(name)).coalesce(1).write.parquet(f"{folder}/{name}/{number:03d}")


def test_a_maximum_lateness_bounds_the_waiting_rows_and_loses_none_within_it(spark):
    """Made-up arrivals in four runs over one checkpoint, each a restart of the one before.

    Every run brings 20 orders without items and 20 items without orders, 50 days after
    the last.  With 60 days of lateness, o-late pairs across a restart; the item of o-old comes
    200 days after its order, when that order is gone.
    """
    work = tempfile.mkdtemp(prefix="marketlens-stream-")
    customers = spark.createDataFrame(CUSTOMERS[:2], typed_schema("customers"))
    sellers = spark.createDataFrame(SELLERS, typed_schema("sellers"))
    waiting = []
    for run in range(6):
        day = dt.date(2017, 1, 1) + dt.timedelta(days=50 * run)
        times = str(day), str(day + dt.timedelta(days=9)), str(day + dt.timedelta(days=10))
        orders = [order(f"o{run}-{i}", "c1", "delivered", *times) for i in range(20)]
        items = [item(f"i{run}-{i}", "p1", "s1", 1)[:4] + (ts(times[2]),) + item("", "", "", 1)[5:] for i in range(20)]
        if run == 0:
            orders += [order("o-late", "c2", "delivered", *times), order("o-old", "c2", "delivered", *times)]
        if run == 1:  # its deadline lies 50 days before the latest time
            items.append(item("o-late", "p1", "s1", 1)[:4] + (ts("2017-01-11"),) + item("", "", "", 1)[5:])
        if run == 5:
            items.append(item("o-old", "p1", "s1", 1)[:4] + (ts("2017-01-11"),) + item("", "", "", 1)[5:])
        _write(spark, work, "shop_orders", run, orders)
        _write(spark, work, "order_items", run, items)
        streams = [spark.readStream.schema(typed_schema(n)).parquet(f"{work}/{n}/*") for n in ("shop_orders", "order_items")]
        query = live.route_lateness_live(*streams, customers, sellers, max_lateness="60 days").start(
            f"{work}/result", f"{work}/checkpoint")
        query.processAllAvailable()
        waiting.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
        query.stop()
    totals = live.read_result_table(spark, f"{work}/result").collect()
    assert [(r.origin, r.destination, r.rows) for r in totals] == [("N", "S", 1)]
    assert waiting[1] > 80 and max(waiting) <= 4 * 40 + 3 and waiting[-1] <= waiting[-2] + 1


def test_result_table_keeps_only_recent_versions(spark):
    import os

    work = tempfile.mkdtemp(prefix="marketlens-stream-")
    for k, rows in enumerate(ORDER_BATCHES):
        spark.createDataFrame(rows, typed_schema("shop_orders")).coalesce(1).write.parquet(
            f"{work}/shop_orders/{k:03d}")
    for k, rows in enumerate(ITEM_BATCHES):
        spark.createDataFrame(rows, typed_schema("order_items")).coalesce(1).write.parquet(
            f"{work}/order_items/{k:03d}")
    streams = [spark.readStream.schema(typed_schema(n)).option("maxFilesPerTrigger", 1)
               .parquet(f"{work}/{n}/*") for n in ("shop_orders", "order_items")]
    query = live.product_revenue_live(*streams).start(f"{work}/result", f"{work}/checkpoint")
    query.processAllAvailable()
    query.stop()
    versions = sorted(v for v in os.listdir(f"{work}/result") if v.startswith("version="))
    assert len(versions) == 2
    got = live.product_revenue_view(live.read_result_table(spark, f"{work}/result"))
    assert_same_rows(got.toPandas(), abc.product_revenue(_tables(spark)).toPandas())
