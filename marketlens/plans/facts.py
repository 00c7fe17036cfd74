"""Filtered orders and the joined item, payment and route relations.

All joins are inner equi-joins on exact key text.  A repeated row is a copy of
a real row and joins once per copy, so it multiplies its matches; nothing is
deduplicated.  Filters are applied to ``shop_orders`` before it is joined, and
Catalyst pushes the period bound into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.orders import (
    DELIVERED_AT,
    ESTIMATED,
    PURCHASED,
    STATUS,
    is_delivered,
    is_revenue_order,
)
from marketlens.functions.period import Period, as_period
from marketlens.plans.sqltext import delivered_sql, period_sql, revenue_status_sql

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    STATUS,
    PURCHASED,
    ESTIMATED,
    DELIVERED_AT,
)


def orders_in_period(tables, period: Period | None = None) -> DataFrame:
    """Orders purchased within the period (bounds inclusive); any status."""
    return tables.orders().where(as_period(period).contains(PURCHASED))


def revenue_orders(tables, period: Period | None = None) -> DataFrame:
    """Orders in the period whose status counts as revenue."""
    return orders_in_period(tables, period).where(is_revenue_order())


def delivered_orders(tables, period: Period | None = None) -> DataFrame:
    """Orders in the period with status exactly ``delivered``."""
    return orders_in_period(tables, period).where(is_delivered())


def completed_deliveries(tables, period: Period | None = None) -> DataFrame:
    """Delivered orders in the period that have a delivery time."""
    return delivered_orders(tables, period).where(F.col(DELIVERED_AT).isNotNull())


def items_with_orders(tables, orders: DataFrame | None = None) -> DataFrame:
    """Each item with its order's status and purchase time, one row per match."""
    orders = tables.orders() if orders is None else orders
    return tables.items().select("order_id", "product_id", "seller_id", "price").join(
        orders.select("order_id", STATUS, PURCHASED), on="order_id"
    )


def payments_with_people(tables, orders: DataFrame | None = None) -> DataFrame:
    """Each payment linked through its order and customer entry to the person."""
    orders = tables.orders() if orders is None else orders
    people = tables.customers().select("customer_id", "customer_unique_id")
    return (
        orders.select("order_id", "customer_id", STATUS, PURCHASED)
        .join(people, on="customer_id")
        .join(tables.payments().select("order_id", "payment_value"), on="order_id")
        .select("customer_unique_id", "order_id", STATUS, PURCHASED, "payment_value")
    )


def seller_items(tables, orders: DataFrame | None = None) -> DataFrame:
    """Sellers linked to the orders of the items they shipped."""
    orders = tables.orders() if orders is None else orders
    return (
        tables.items().select("order_id", "seller_id", "price")
        .join(orders.select("order_id", STATUS, PURCHASED), on="order_id")
        .join(tables.sellers().select("seller_id"), on="seller_id")
        .select("seller_id", "order_id", "price", STATUS, PURCHASED)
    )


def route_items(tables, orders: DataFrame | None = None) -> DataFrame:
    """Each ordered item with its route: seller state to customer state."""
    orders = tables.orders() if orders is None else orders
    return (
        orders.select(*ORDER_COLUMNS)
        .join(tables.customers().select("customer_id", "customer_state"), on="customer_id")
        .join(tables.items().select("order_id", "seller_id"), on="order_id")
        .join(tables.sellers().select("seller_id", "seller_state"), on="seller_id")
        .select(
            F.col("seller_state").alias("origin"),
            F.col("customer_state").alias("destination"),
            "order_id",
            STATUS,
            PURCHASED,
            ESTIMATED,
            DELIVERED_AT,
        )
    )


# ---------------------------------------------------------------- the same results in plain SQL

JOIN_ITEMS_ORDERS_SQL = """
SELECT i.order_id, i.product_id, i.seller_id, CAST(i.price AS DECIMAL(18,2)) AS price,
       o.order_status, o.order_purchase_timestamp
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
"""

JOIN_CUSTOMER_PAYMENTS_SQL = """
SELECT c.customer_unique_id, o.order_id, o.order_status, o.order_purchase_timestamp,
       CAST(p.payment_value AS DECIMAL(18,2)) AS payment_value
FROM customers c
JOIN shop_orders o ON c.customer_id = o.customer_id
JOIN order_payments p ON o.order_id = p.order_id
"""

JOIN_SELLER_ITEMS_SQL = """
SELECT s.seller_id, i.order_id, CAST(i.price AS DECIMAL(18,2)) AS price,
       o.order_status, o.order_purchase_timestamp
FROM sellers s
JOIN order_items i ON s.seller_id = i.seller_id
JOIN shop_orders o ON i.order_id = o.order_id
"""

JOIN_ROUTE_ITEMS_SQL = """
SELECT s.seller_state AS origin, c.customer_state AS destination, o.order_id, o.order_status,
       o.order_purchase_timestamp, o.order_estimated_delivery_date, o.order_delivered_customer_date
FROM shop_orders o
JOIN customers c ON o.customer_id = c.customer_id
JOIN order_items i ON o.order_id = i.order_id
JOIN sellers s ON i.seller_id = s.seller_id
"""

REVENUE_ORDERS_SQL = f"""
SELECT * FROM shop_orders o WHERE {revenue_status_sql()} AND {period_sql()}
"""

DELIVERED_ORDERS_SQL = f"""
SELECT * FROM shop_orders o WHERE {delivered_sql()} AND {period_sql()}
"""

COMPLETED_DELIVERIES_SQL = f"""
SELECT * FROM shop_orders o
WHERE {delivered_sql()} AND o.order_delivered_customer_date IS NOT NULL AND {period_sql()}
"""
