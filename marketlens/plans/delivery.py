"""Delivery lateness of delivered orders, per route, seller, month or order.

A route runs from the seller's state (origin) to the customer's state
(destination).  Every measure weighs *item rows*: a three-item order counts three
times.  ``avg_days_late`` counts calendar-day boundaries from the estimate to the
delivery (early is negative) over rows with an estimate; ``late_percent`` compares
full timestamps, so a delivery at 15:00 on the estimated day is late by 0 days.
Groups need more than ``min_rows - 1`` rows (default: over 20).

All measures are sums of counts, so rows are reduced to partial sums per
(seller, destination) before sellers are joined, and a seller that ships a large
share of all items never skews a join or a task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.orders import (
    DELIVERED_AT,
    PURCHASED,
    days_late,
    is_late,
    month_of,
    round_ratio_half_up,
)
from marketlens.functions.period import Period, until_now
from marketlens.plans import facts
from marketlens.plans.sqltext import delivered_sql

DEFAULT_MIN_ROWS = 21

_SUMS = ("rows", "dated_rows", "days_sum", "late_rows")


def _order_measures(orders: DataFrame) -> DataFrame:
    """Per order copy: its delay in days (NULL without estimate) and lateness."""
    return orders.select(
        "order_id",
        "customer_id",
        PURCHASED,
        days_late().alias("_days"),
        is_late().alias("_late"),
    )


def _partial_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_days").alias("dated_rows"),
        F.sum("_days").alias("days_sum"),
        F.count_if("_late").alias("late_rows"),
    )


def _merge_sums(df: DataFrame, keys: Sequence[str], weight: str | None = None) -> DataFrame:
    w = F.col(weight) if weight else F.lit(1)
    return df.groupBy(*keys).agg(*[F.sum(F.col(c) * w).alias(c) for c in _SUMS])


def route_sums(tables, period: Period | None = None, by_month: bool = False) -> DataFrame:
    """Per route (and purchase month): item rows, rows with an estimate, the
    sum of days late over those, and rows delivered late."""
    orders = _order_measures(facts.completed_deliveries(tables, period))
    month = ["purchase_month"] if by_month else []
    if by_month:
        orders = orders.withColumn("purchase_month", month_of(PURCHASED))
    destinations = tables.customers().select("customer_id", F.col("customer_state").alias("destination"))
    item_rows = (
        orders.join(destinations, on="customer_id")
        .join(tables.items().select("order_id", "seller_id"), on="order_id")
    )
    per_seller = _partial_sums(item_rows, [*month, "seller_id", "destination"])
    # One row per seller (the key is unique), grouped on the join key so the
    # join with the partial sums shuffles only those.
    origins = tables.sellers().groupBy("seller_id").agg(
        F.min("seller_state").alias("origin"), F.count(F.lit(1)).alias("_copies")
    )
    return _merge_sums(per_seller.join(origins, on="seller_id"), [*month, "origin", "destination"],
                       "_copies")


def lateness_measures(sums: DataFrame, keys: Sequence[str], min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Final measures from sums, keeping groups with at least ``min_rows`` rows."""
    return sums.where(F.col("rows") >= min_rows).select(
        *keys,
        round_ratio_half_up(F.col("days_sum"), F.col("dated_rows")).alias("avg_days_late"),
        round_ratio_half_up(F.col("late_rows") * 100, F.col("rows")).alias("late_percent"),
        F.col("rows").cast("long").alias("total_orders"),
    )


def delivery_route_performance(tables, period: Period | None = None,
                               min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Lateness per origin and destination state."""
    return lateness_measures(route_sums(tables, period), ["origin", "destination"], min_rows)


def route_performance_by_month(tables, period: Period | None = None,
                               min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Lateness per purchase month and route."""
    return lateness_measures(
        route_sums(tables, period, by_month=True), ["purchase_month", "origin", "destination"], min_rows
    )


def route_performance_rollup(tables, period: Period | None = None,
                             min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Lateness per route, per origin (destination NULL) and overall (both NULL).

    The rollup runs over the per-route sums, a table of at most states squared
    rows, instead of tripling every item row.
    """
    sums = route_sums(tables, period)
    rolled = sums.rollup("origin", "destination").agg(
        *[F.sum(c).alias(c) for c in _SUMS], F.grouping_id().alias("_level")
    )
    level = (
        F.when(F.col("_level") == 0, "route").when(F.col("_level") == 1, "origin").otherwise("all")
    )
    return lateness_measures(
        rolled.withColumn("level", level), ["level", "origin", "destination"], min_rows
    )


def seller_delivery_performance(tables, period: Period | None = None,
                                min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Lateness per seller over delivered item rows; customers are not used."""
    orders = _order_measures(facts.completed_deliveries(tables, period))
    item_rows = orders.join(tables.items().select("order_id", "seller_id"), on="order_id")
    per_seller = _partial_sums(item_rows, ["seller_id"])
    known = tables.sellers().groupBy("seller_id").agg(F.count(F.lit(1)).alias("_copies"))
    sums = _merge_sums(per_seller.join(known, on="seller_id"), ["seller_id"], "_copies")
    return lateness_measures(sums, ["seller_id"], min_rows)


def order_delivery_delay(tables, period: Period | None = None) -> DataFrame:
    """Per delivered order row with a delivery time: days late and whether late.

    A map-only projection over ``shop_orders``: no shuffle.
    """
    return facts.completed_deliveries(tables, period).select(
        "order_id",
        days_late().cast("int").alias("days_late"),
        is_late().alias("is_late"),
    )


def delivery_delay_quantiles(tables, period: Period | None = None,
                             min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Median and 90th percentile of days late per route, from exact histograms.

    Days late are whole numbers in a narrow range, so each route's distribution
    is a histogram of at most a few hundred (days, rows) pairs.  Item rows are
    counted per (seller, destination, days) before sellers are joined, the
    histograms are merged per route, and a running count inside each route
    finds the values at ranks ceil(0.5 n) and ceil(0.9 n).  The quantiles are
    exact, and no route, however large, is ever more than its histogram.
    """
    orders = _order_measures(facts.completed_deliveries(tables, period)).where(
        F.col("_days").isNotNull()
    )
    destinations = tables.customers().select("customer_id", F.col("customer_state").alias("destination"))
    per_seller = (
        orders.join(destinations, on="customer_id")
        .join(tables.items().select("order_id", "seller_id"), on="order_id")
        .groupBy("seller_id", "destination", "_days")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    origins = tables.sellers().groupBy("seller_id").agg(
        F.min("seller_state").alias("origin"), F.count(F.lit(1)).alias("_copies")
    )
    route = ["origin", "destination"]
    histogram = (
        per_seller.join(origins, on="seller_id")
        .groupBy(*route, "_days")
        .agg(F.sum(F.col("_n") * F.col("_copies")).alias("_n"))
    )
    running = Window.partitionBy(*route).orderBy("_days").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = histogram.select(
        *route, "_days",
        F.sum("_n").over(running).alias("_upto"),
        F.sum("_n").over(Window.partitionBy(*route)).alias("_rows"),
    )

    def value_at(tenths: int):
        # The value at rank ceil(tenths / 10 * rows), the rank in exact integers.
        a = F.col("_rows") * tenths + 9
        rank = (a - a % 10) / 10
        return F.min(F.when(F.col("_upto") >= rank, F.col("_days")))

    return (
        ranked.groupBy(*route)
        .agg(
            F.max("_rows").cast("long").alias("rows"),
            value_at(5).cast("int").alias("median_days_late"),
            value_at(9).cast("int").alias("p90_days_late"),
        )
        .where(F.col("rows") >= min_rows)
    )


STAGES = {  # where delivery time goes: from one recorded time to the next
    "approval_days": (PURCHASED, "order_approved_at"),
    "handling_days": ("order_approved_at", "order_delivered_carrier_date"),
    "transport_days": ("order_delivered_carrier_date", DELIVERED_AT),
}


def delivery_stage_times(tables, as_of: dt.datetime | None = None, min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Mean days of approval, handling and transport per route, and late items handed over late.

    Copies count once.  A stage without its start or end is left out of that stage's mean;
    negative times count.  Items are summed per seller and destination before sellers are joined.
    """
    orders = facts.completed_deliveries(tables).where(until_now(F.col(PURCHASED), as_of)).dropDuplicates(["order_id"])
    seconds = [F.timestamp_diff("SECOND", F.col(a), F.col(b)).alias(stage) for stage, (a, b) in STAGES.items()]
    orders = orders.select("order_id", "customer_id", "order_delivered_carrier_date", is_late().alias("late"), *seconds)
    customers = tables.customers().dropDuplicates(["customer_id"]).select(
        "customer_id", F.col("customer_state").alias("destination"))
    items = tables.items().select("order_id", "order_item_id", "seller_id", "shipping_limit_date").repartition(
        "order_id").dropDuplicates(["order_id", "order_item_id"])
    sums = {"rows": F.count(F.lit(1)), "late_items": F.count_if("late"), "late_handovers": F.count_if(
        F.col("late") & (F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")))}
    for stage in STAGES:
        sums |= {stage: F.sum(stage), f"{stage}_n": F.count(stage)}
    per_seller = orders.join(customers, "customer_id").join(items, "order_id").groupBy("seller_id", "destination").agg(
        *[value.alias(name) for name, value in sums.items()])
    sellers = tables.sellers().dropDuplicates(["seller_id"]).select("seller_id", F.col("seller_state").alias("origin"))
    routes = per_seller.join(sellers, "seller_id").groupBy("origin", "destination").agg(
        *[F.sum(name).alias(name) for name in sums])
    means = [F.try_divide(F.col(s) / F.lit(86400.0), F.col(f"{s}_n")).alias(s) for s in STAGES]
    return routes.where(F.col("rows") >= min_rows).select(
        "origin", "destination", F.col("rows").alias("total_orders"), *means, "late_items", "late_handovers")


# ---------------------------------------------------------------- the same result in plain SQL

DELIVERY_STAGE_TIMES_SQL = f"""
SELECT s.seller_state AS origin, c.customer_state AS destination, COUNT(*) AS total_orders,
       AVG(date_diff('second', o.order_purchase_timestamp, o.order_approved_at)) / 86400 AS approval_days,
       AVG(date_diff('second', o.order_approved_at, o.order_delivered_carrier_date)) / 86400 AS handling_days,
       AVG(date_diff('second', o.order_delivered_carrier_date, o.order_delivered_customer_date)) / 86400
           AS transport_days,
       COUNT(*) FILTER (o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_items,
       COUNT(*) FILTER (o.order_delivered_customer_date > o.order_estimated_delivery_date
                        AND o.order_delivered_carrier_date > i.shipping_limit_date) AS late_handovers
FROM (SELECT DISTINCT * FROM order_items) i
JOIN (SELECT DISTINCT * FROM shop_orders) o ON i.order_id = o.order_id
JOIN (SELECT DISTINCT customer_id, customer_state FROM customers) c ON o.customer_id = c.customer_id
JOIN sellers s ON i.seller_id = s.seller_id
WHERE {delivered_sql()} AND o.order_delivered_customer_date IS NOT NULL
  AND o.order_purchase_timestamp BETWEEN TIMESTAMP '2000-01-01' AND CAST(now() AS TIMESTAMP)
GROUP BY 1, 2 HAVING COUNT(*) > 20
"""
