"""Revenue breakdowns and the payment reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.orders import PURCHASED, STATUS
from marketlens.functions.period import Period, as_period
from marketlens.plans import facts
from marketlens.plans.abc import REVENUE_TYPE
from marketlens.plans.sqltext import period_sql, revenue_status_sql


def _orders_items_revenue(items: DataFrame, key) -> DataFrame:
    """Distinct orders, joined rows and exact revenue per ``key``.

    Rows are first summed per (key, order) where the join has already
    clustered them by order, so the distinct count needs no extra shuffle of
    item rows; the second step shuffles one row per order.
    """
    per_order = items.groupBy(key.alias("_key"), "order_id").agg(
        F.count(F.lit(1)).alias("item_rows"), F.sum("price").alias("revenue")
    )
    return per_order.groupBy("_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("item_rows").alias("item_rows"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
    )


def revenue_by_status(tables, period: Period | None = None) -> DataFrame:
    """Orders, item rows and revenue per order status exactly as stored."""
    rows = facts.items_with_orders(tables, facts.orders_in_period(tables, period))
    return _orders_items_revenue(rows, F.col(STATUS)).select(
        F.col("_key").alias(STATUS), "orders", "item_rows", "revenue"
    )


def daily_revenue(tables, period: Period | None = None) -> DataFrame:
    """Orders, item rows and revenue per calendar day of purchase."""
    rows = facts.items_with_orders(tables, facts.revenue_orders(tables, period))
    return _orders_items_revenue(rows, F.to_date(PURCHASED)).select(
        F.col("_key").alias("purchase_date"), "orders", "item_rows", "revenue"
    )


def filter_purchase_period(tables, period: Period | None = None) -> DataFrame:
    """All orders placed within the period, any status, repeats kept."""
    return facts.orders_in_period(tables, as_period(period))


def payment_item_reconciliation(tables) -> DataFrame:
    """Orders whose payments differ from their items' price plus freight.

    Whole tables, any status.  The three per-order aggregates come out
    hash-partitioned on ``order_id``, so joining them shuffles nothing more.
    """
    orders = tables.orders().select("order_id").distinct()
    items = tables.items().groupBy("order_id").agg(
        F.sum(F.coalesce(F.col("price"), F.lit(0)) + F.col("freight_value")).alias("items_total")
    )
    payments = tables.payments().groupBy("order_id").agg(
        F.sum("payment_value").alias("payments_total")
    )
    money = "decimal(38,2)"
    joined = orders.join(items, on="order_id", how="left").join(payments, on="order_id", how="left")
    items_total = F.coalesce(F.col("items_total"), F.lit(0)).cast(money)
    payments_total = F.coalesce(F.col("payments_total"), F.lit(0)).cast(money)
    return (
        joined.select("order_id", items_total.alias("items_total"), payments_total.alias("payments_total"))
        .withColumn("difference", (F.col("payments_total") - F.col("items_total")).cast(money))
        .where(F.col("difference") != 0)
    )


# ---------------------------------------------------------------- the same results in plain SQL

REVENUE_BY_STATUS_SQL = f"""
SELECT o.order_status, COUNT(DISTINCT o.order_id) AS orders, COUNT(*) AS item_rows,
       CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE {period_sql()}
GROUP BY o.order_status
"""

DAILY_REVENUE_SQL = f"""
SELECT CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, COUNT(DISTINCT o.order_id) AS orders,
       COUNT(*) AS item_rows, CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE {revenue_status_sql()} AND {period_sql()}
GROUP BY 1
"""

FILTER_PURCHASE_PERIOD_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date
FROM shop_orders o
WHERE {period_sql("2017-01-01", "2018-01-01")}
"""

PAYMENT_ITEM_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM shop_orders),
     i AS (SELECT order_id,
                  SUM(COALESCE(CAST(price AS DECIMAL(18,2)), 0) + CAST(freight_value AS DECIMAL(18,2)))
                      AS items_total
           FROM order_items GROUP BY order_id),
     p AS (SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS payments_total
           FROM order_payments GROUP BY order_id)
SELECT o.order_id,
       CAST(COALESCE(i.items_total, 0) AS DECIMAL(38,2)) AS items_total,
       CAST(COALESCE(p.payments_total, 0) AS DECIMAL(38,2)) AS payments_total,
       CAST(COALESCE(p.payments_total, 0) - COALESCE(i.items_total, 0) AS DECIMAL(38,2)) AS difference
FROM o LEFT JOIN i ON o.order_id = i.order_id LEFT JOIN p ON o.order_id = p.order_id
WHERE COALESCE(p.payments_total, 0) - COALESCE(i.items_total, 0) <> 0
"""
