"""Small hand-built shops for semantic tests; every row is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from marketlens.sources.schemas import typed_schema
from marketlens.sources.tables import Tables


def ts(text: str | None):
    if text is None:
        return None
    return dt.datetime.fromisoformat(text if len(text) > 10 else text + " 00:00:00")


def money(v):
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))


def order(oid, cid, status, purchased, estimated=None, delivered=None):
    return (oid, cid, status, ts(purchased), None, None, ts(delivered), ts(estimated))


def item(oid, pid, sid, price, n=1, freight=0):
    return (oid, n, pid, sid, None, money(price), money(freight))


def payment(oid, value, seq=1):
    return (oid, seq, "credit_card", 1, money(value))


def customer(cid, person, state, zip_prefix=10000):
    return (cid, person, zip_prefix, "city", state)


def seller(sid, state, zip_prefix=20000):
    return (sid, zip_prefix, "city", state)


def product(pid, category):
    return (pid, category, None, None, None, None, None, None, None)


def shop(spark: SparkSession, orders=(), items=(), payments=(), customers=(), sellers=(),
         products=(), reviews=(), geolocation=(), categories=()) -> Tables:
    frames = {
        "shop_orders": orders,
        "order_items": items,
        "order_payments": payments,
        "customers": customers,
        "sellers": sellers,
        "products": products,
        "geolocation": geolocation,
        "product_category_name_translation": categories,
    }
    if not geolocation:  # a side table that a dataset may lack
        del frames["geolocation"]
    scores = spark.createDataFrame(list(reviews), "review_id string, order_id string, review_score int")
    return Tables({
        name: spark.createDataFrame(list(rows), typed_schema(name)) for name, rows in frames.items()
    } | {"order_reviews": scores})


def sample_shop(spark: SparkSession) -> Tables:
    """Eight orders around the 2017 period with the cases the rules distinguish."""
    return shop(
        spark,
        orders=[
            order("o1", "c1", "delivered", "2017-01-01", "2017-01-10", "2017-01-10 15:00:00"),
            order("o2", "c2", "delivered", "2017-03-01 10:00:00", "2017-03-20", "2017-03-10 09:00:00"),
            order("o3", "c3", "delivered", "2017-06-01 12:00:00", "2017-06-10 23:00:00",
                  "2017-06-11 01:00:00"),
            order("o4", "c4", "shipped", "2018-01-01", "2018-01-20"),
            order("o5", "c4", "canceled", "2017-05-01", "2017-05-20"),
            order("o6", "c3", "delivered", "2018-01-01 09:00:00", "2018-01-20", "2018-01-15"),
            order("o7", "c4", None, "2017-08-01", "2017-08-20"),
            order("o8", "c3", "delivered", "2017-07-01", "2017-07-20"),
        ],
        items=[
            item("o1", "p1", "s1", 300), item("o1", "p1", "s1", 300, n=2), item("o2", "p2", "s1", 200),
            item("o3", "p3", "s2", 75), item("o4", "p4", "s3", 75), item("o8", "p5", "s2", 50),
            item("o5", "p6", "s3", 999), item("o6", "p6", "s3", 999), item("o7", "p6", "s3", 999),
        ],
        payments=[
            payment("o1", 400), payment("o1", 220, 2), payment("o2", 210), payment("o3", 80),
            payment("o8", 55), payment("o4", 135), payment("o5", 999), payment("o6", 999),
            payment("o7", 999),
        ],
        customers=[
            customer("c1", "u1", "N"), customer("c2", "u1", "N"), customer("c3", "u2", "S"),
            customer("c4", "u3", "E"),
        ],
        sellers=[seller("s1", "N"), seller("s2", "W"), seller("s3", "N")],
    )
