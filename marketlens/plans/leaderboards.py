"""Leaderboards of people and sellers.

Customers are *people* (``customer_unique_id``); a person may hold many
customer entries.  Spend is what was paid (``payment_value``), so an order
without a payment does not count.  Sellers are valued by the price of their
items in delivered orders and ranked a second time by distinct orders filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.period import Period
from marketlens.operators.prefix import dense_rank_desc
from marketlens.operators.ranking import top_k_dense_rank
from marketlens.plans import facts
from marketlens.plans.abc import REVENUE_TYPE, seller_value
from marketlens.plans.sqltext import delivered_sql, period_sql, revenue_status_sql

DEFAULT_LIMIT = 100


def _paid_orders(tables, period: Period | None) -> DataFrame:
    """One row per revenue-counting order in the period that has a payment.

    Rows of an order are copies of one row, so the order is collapsed to one
    row that remembers how many copies were stored (``_order_copies``).  Both
    this and the payment sums are grouped on ``order_id``, so their join needs
    no further shuffle.
    """
    payments = tables.payments().groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    orders = facts.revenue_orders(tables, period).groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.count(F.lit(1)).alias("_order_copies")
    )
    return orders.join(payments, on="order_id")


def _entries(tables, *extra: str) -> DataFrame:
    """Customer entries, one row per ``customer_id`` with how often it is stored.

    Rows with one ``customer_id`` are copies, so grouping on the key alone keeps
    every attribute and leaves the result partitioned for the join on it.
    """
    return tables.customers().groupBy("customer_id").agg(
        F.min("customer_unique_id").alias("customer_unique_id"),
        *[F.min(c).alias(c) for c in extra],
        F.count(F.lit(1)).alias("_copies"),
    )


def people_spend(tables, period: Period | None = None, *by: str) -> DataFrame:
    """Per person (and optional entry columns such as ``customer_state``):
    exact total paid and distinct orders, over revenue-counting orders.

    After the joins there is one row per order, weighted by its stored copies
    and its entry's copies, so the distinct orders of a person are its rows and
    the final aggregation is a plain sum with map-side partial sums: a person
    with very many orders never lands whole in one task before reduction.
    """
    rows = _paid_orders(tables, period).join(_entries(tables, *by), on="customer_id")
    weight = F.col("_order_copies") * F.col("_copies")
    return rows.groupBy(*by, "customer_unique_id").agg(
        F.sum(F.col("paid") * weight).cast(REVENUE_TYPE).alias("total_spent"),
        F.count(F.lit(1)).alias("total_orders"),
    )


def best_customers(tables, period: Period | None = None, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` people who paid the most, with a dense rank on spend."""
    spend = people_spend(tables, period)
    top = top_k_dense_rank(spend, "total_spent", "customer_unique_id", limit, "customer_rank")
    return top.select("customer_unique_id", "total_spent", "total_orders", "customer_rank")


def customer_rank_by_orders(tables, period: Period | None = None) -> DataFrame:
    """Every person ranked by distinct orders placed (dense, most first)."""
    spend = people_spend(tables, period)
    ranked = dense_rank_desc(spend, "total_orders", out="order_rank", materialize=True)
    return ranked.select("customer_unique_id", "total_orders", "total_spent", "order_rank")


def best_customers_by_state(tables, period: Period | None = None, ranks: int = 10) -> DataFrame:
    """Per customer state, people ranked by spend within the state; ranks 1..``ranks``.

    The state is that of the order's customer entry, so a person who ordered
    from several states appears in each.  The rank is computed per state with
    the bucketed dense rank, so one dominant state is not one task.
    """
    spend = people_spend(tables, period, "customer_state")
    ranked = dense_rank_desc(spend, "total_spent", ("customer_state",), out="state_rank",
                             materialize=True)
    return ranked.where(F.col("state_rank") <= ranks).select(
        "customer_state", "customer_unique_id", "total_spent", "total_orders", "state_rank"
    )


def best_sellers(tables, period: Period | None = None, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` sellers with the most delivered item value.

    ``rank_by_volume`` ranks distinct orders filled among *all* sellers before
    the cut, so it can have gaps and exceed ``limit`` in the output.
    """
    value = seller_value(tables, period)
    by_volume = dense_rank_desc(value, "total_orders_filled", out="rank_by_volume",
                                materialize=True)
    top = top_k_dense_rank(by_volume, "total_product_value", "seller_id", limit, "rank_by_value")
    return top.select(
        "seller_id", "total_product_value", "total_orders_filled", "rank_by_value", "rank_by_volume"
    )


def seller_rank_by_volume(tables, period: Period | None = None) -> DataFrame:
    """Every seller with a delivered item, ranked by distinct orders filled."""
    value = seller_value(tables, period)
    ranked = dense_rank_desc(value, "total_orders_filled", out="rank_by_volume",
                             materialize=True)
    return ranked.select("seller_id", "total_orders_filled", "rank_by_volume")


def seller_ranks(tables, period: Period | None = None) -> DataFrame:
    """Every seller with a delivered item, ranked by item value and by distinct orders."""
    by_volume = dense_rank_desc(seller_value(tables, period), "total_orders_filled",
                                out="rank_by_volume", materialize=True)
    ranked = dense_rank_desc(by_volume, "total_product_value", out="rank_by_value", materialize=True)
    return ranked.select(
        "seller_id", "total_product_value", "total_orders_filled", "rank_by_value", "rank_by_volume"
    )


def seller_rank_by_value(tables, period: Period | None = None) -> DataFrame:
    """Every seller with a delivered item, densely ranked by delivered item value."""
    value = seller_value(tables, period)
    ranked = dense_rank_desc(value, "total_product_value", out="rank_by_value", materialize=True)
    return ranked.select("seller_id", "total_product_value", "rank_by_value")


def seller_reach_approx(tables, period: Period | None = None,
                        relative_error: float = 0.02) -> DataFrame:
    """Per seller: joined item rows and an estimate of distinct people reached.

    The estimate is a HyperLogLog++ sketch, merged across tasks, so reach is
    counted without shuffling every (seller, person) pair.  Rows are reduced
    per seller before ``sellers`` is joined, so a seller that ships a third of
    all items is one row at that join.
    """
    orders = facts.delivered_orders(tables, period).select("order_id", "customer_id")
    per_seller = (
        tables.items().select("order_id", "seller_id")
        .join(orders, on="order_id")
        .join(tables.customers().select("customer_id", "customer_unique_id"), on="customer_id")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.approx_count_distinct("customer_unique_id", relative_error).alias("approx_persons"),
        )
    )
    known = tables.sellers().groupBy("seller_id").agg(F.count(F.lit(1)).alias("_copies"))
    return per_seller.join(known, on="seller_id").select(
        "seller_id", (F.col("item_rows") * F.col("_copies")).alias("item_rows"), "approx_persons"
    )


# ---------------------------------------------------------------- the same results in plain SQL

def _people_sql(start: str, end: str, extra: str = "") -> str:
    cols = f"c.{extra}, " if extra else ""
    return f"""
    SELECT {cols}c.customer_unique_id,
           CAST(SUM(CAST(p.payment_value AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_spent,
           COUNT(DISTINCT o.order_id) AS total_orders
    FROM customers c
    JOIN shop_orders o ON c.customer_id = o.customer_id
    JOIN order_payments p ON o.order_id = p.order_id
    WHERE {revenue_status_sql()} AND {period_sql(start, end)}
    GROUP BY {cols}c.customer_unique_id"""


def _best_customers_sql(start: str, end: str) -> str:
    return f"""
SELECT customer_unique_id, total_spent, total_orders,
       DENSE_RANK() OVER (ORDER BY total_spent DESC NULLS LAST) AS customer_rank
FROM ({_people_sql(start, end)}) people
ORDER BY customer_rank, customer_unique_id
LIMIT 100
"""


BEST_CUSTOMERS_SQL = _best_customers_sql("2000-01-01", "2099-12-31")
BEST_CUSTOMERS_2017_SQL = _best_customers_sql("2017-01-01", "2018-01-01")

CUSTOMER_RANK_BY_ORDERS_SQL = f"""
SELECT customer_unique_id, total_orders, total_spent,
       DENSE_RANK() OVER (ORDER BY total_orders DESC) AS order_rank
FROM ({_people_sql("2000-01-01", "2099-12-31")}) people
"""

BEST_CUSTOMERS_BY_STATE_SQL = f"""
SELECT * FROM (
    SELECT customer_state, customer_unique_id, total_spent, total_orders,
           DENSE_RANK() OVER (PARTITION BY customer_state ORDER BY total_spent DESC NULLS LAST)
               AS state_rank
    FROM ({_people_sql("2000-01-01", "2099-12-31", "customer_state")}) people
) ranked
WHERE state_rank <= 10
"""


def _sellers_sql(start: str, end: str) -> str:
    return f"""
    SELECT s.seller_id,
           CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_product_value,
           COUNT(DISTINCT i.order_id) AS total_orders_filled
    FROM sellers s
    JOIN order_items i ON s.seller_id = i.seller_id
    JOIN shop_orders o ON i.order_id = o.order_id
    WHERE {delivered_sql()} AND {period_sql(start, end)}
    GROUP BY s.seller_id"""


def _best_sellers_sql(start: str, end: str, limit: str = "LIMIT 100") -> str:
    return f"""
SELECT * FROM (
    SELECT seller_id, total_product_value, total_orders_filled,
           DENSE_RANK() OVER (ORDER BY total_product_value DESC NULLS LAST) AS rank_by_value,
           DENSE_RANK() OVER (ORDER BY total_orders_filled DESC) AS rank_by_volume
    FROM ({_sellers_sql(start, end)}) sellers_value
) ranked
ORDER BY rank_by_value, seller_id
{limit}
"""


BEST_SELLERS_SQL = _best_sellers_sql("2000-01-01", "2099-12-31")
BEST_SELLERS_2017_SQL = _best_sellers_sql("2017-01-01", "2018-01-01")

SELLER_RANKS_SQL = _best_sellers_sql("2000-01-01", "2099-12-31", limit="")

SELLER_RANK_BY_VALUE_SQL = f"""
SELECT seller_id, total_product_value,
       DENSE_RANK() OVER (ORDER BY total_product_value DESC NULLS LAST) AS rank_by_value
FROM ({_sellers_sql("2000-01-01", "2099-12-31")}) sellers_value
"""

SELLER_RANK_BY_VOLUME_SQL = f"""
SELECT seller_id, total_orders_filled,
       DENSE_RANK() OVER (ORDER BY total_orders_filled DESC) AS rank_by_volume
FROM ({_sellers_sql("2000-01-01", "2099-12-31")}) sellers_value
"""
