"""ABC (Pareto) classification: which few products, sellers or people carry most revenue.

Rows are ordered by their measure, largest first, and accumulated.  A row's tier
follows from the running share *including itself*: A while the share is at most
``tier_a``, B while at most ``tier_b``, else C.  Equal measures share one running
total and therefore one tier.  A NULL measure sorts last and reads 100%.  A zero
total leaves the share undefined: ``pct_of_total`` is NULL and the tier is C.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.orders import PURCHASED, month_of
from marketlens.functions.period import Period, as_period
from marketlens.operators.joins import null_safe_join
from marketlens.operators.prefix import cumulative_total
from marketlens.plans import facts
from marketlens.plans.sqltext import delivered_sql, period_sql, revenue_status_sql, tiers_sql

DEFAULT_TIER_A = 0.80
DEFAULT_TIER_B = 0.95
REVENUE_TYPE = "decimal(28,2)"


def check_cutoffs(tier_a: float, tier_b: float) -> None:
    """Cut-off A must lie strictly below cut-off B."""
    if tier_a >= tier_b:
        raise ValueError(f"cut-off A ({tier_a}) must be below cut-off B ({tier_b})")


def pareto_tiers(df: DataFrame, measure: str, partition_by: Sequence[str] = (),
                 tier_a: float = DEFAULT_TIER_A, tier_b: float = DEFAULT_TIER_B) -> DataFrame:
    """Add ``pct_of_total`` and ``abc_tier`` to rows that each carry ``measure``.

    The running total is computed by ``cumulative_total``, which never funnels
    all rows through one task.  The rows usually come out of joins and are read
    by two branches, so they are checkpointed once first.
    """
    check_cutoffs(tier_a, tier_b)
    running = cumulative_total(df, measure, partition_by, out="_cum", total="_grand",
                               materialize=True)
    share = F.try_divide(F.col("_cum").cast("double"), F.col("_grand").cast("double"))
    share = F.when(F.col("_grand") != 0, share)
    return running.select(
        *df.columns,
        (share * 100).alias("pct_of_total"),
        F.when(share <= tier_a, "A").when(share <= tier_b, "B").otherwise("C").alias("abc_tier"),
    )


def product_revenue(tables, period: Period | None = None) -> DataFrame:
    """Item revenue and item rows per product over revenue-counting orders.

    ``total_revenue`` is the exact sum of price (NULL prices skipped, all NULL
    gives NULL); ``items_sold`` counts joined rows.  A NULL product is a row.
    """
    orders = facts.revenue_orders(tables, period)
    return (
        facts.items_with_orders(tables, orders)
        .groupBy("product_id")
        .agg(
            F.sum("price").cast(REVENUE_TYPE).alias("total_revenue"),
            F.count(F.lit(1)).alias("items_sold"),
        )
    )


def abc_classification(tables, period: Period | None = None,
                       tier_a: float = DEFAULT_TIER_A, tier_b: float = DEFAULT_TIER_B) -> DataFrame:
    """Products of revenue-counting orders in the period, tiered by item revenue."""
    check_cutoffs(tier_a, tier_b)
    revenue = product_revenue(tables, as_period(period)).select("product_id", "total_revenue")
    return pareto_tiers(revenue, "total_revenue", (), tier_a, tier_b)


def abc_classification_by_month(tables, period: Period | None = None,
                                tier_a: float = DEFAULT_TIER_A,
                                tier_b: float = DEFAULT_TIER_B) -> DataFrame:
    """The classification run separately within each calendar month of purchase."""
    check_cutoffs(tier_a, tier_b)
    orders = facts.revenue_orders(tables, period)
    revenue = (
        facts.items_with_orders(tables, orders)
        .groupBy(month_of(PURCHASED).alias("purchase_month"), "product_id")
        .agg(F.sum("price").cast(REVENUE_TYPE).alias("total_revenue"))
    )
    return pareto_tiers(revenue, "total_revenue", ("purchase_month",), tier_a, tier_b)


def abc_by_category(tables, period: Period | None = None,
                    tier_a: float = DEFAULT_TIER_A, tier_b: float = DEFAULT_TIER_B) -> DataFrame:
    """The classification within each product category (NULL is a category).

    Items whose product is NULL or missing from ``products`` drop.
    """
    check_cutoffs(tier_a, tier_b)
    # Revenue is summed per product before the category join, so a product sold
    # everywhere is one row at that join, not a skewed partition.
    per_product = product_revenue(tables, period).where(F.col("product_id").isNotNull())
    categories = tables.products().groupBy("product_id").agg(
        F.min("product_category_name").alias("product_category_name"),
        F.count(F.lit(1)).alias("_copies"),
    )
    revenue = per_product.join(categories, on="product_id").select(
        "product_category_name",
        "product_id",
        (F.col("total_revenue") * F.col("_copies")).cast(REVENUE_TYPE).alias("total_revenue"),
    )
    return pareto_tiers(revenue, "total_revenue", ("product_category_name",), tier_a, tier_b)


def seller_value(tables, period: Period | None = None) -> DataFrame:
    """Per seller in ``sellers``: delivered item value and distinct orders filled.

    Items are summed per order and seller right after the join with orders (the
    join already clusters rows by order, so this needs no shuffle), then per
    seller with map-side partial sums, so a seller shipping a large share of all
    items never lands whole in one task.  The join with ``sellers`` comes last,
    on one row per seller; it only keeps known sellers (and multiplies by
    repeated seller rows, should there be any).
    """
    orders = facts.delivered_orders(tables, period)
    per_order = (
        tables.items().select("order_id", "seller_id", "price")
        .join(orders.select("order_id"), on="order_id")
        .groupBy("order_id", "seller_id")
        .agg(F.sum("price").alias("value"))
    )
    per_seller = per_order.groupBy("seller_id").agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("total_orders_filled")
    )
    known = tables.sellers().groupBy("seller_id").agg(F.count(F.lit(1)).alias("_copies"))
    return per_seller.join(known, on="seller_id").select(
        "seller_id",
        (F.col("value") * F.col("_copies")).cast(REVENUE_TYPE).alias("total_product_value"),
        "total_orders_filled",
    )


def seller_abc_classification(tables, period: Period | None = None,
                              tier_a: float = DEFAULT_TIER_A,
                              tier_b: float = DEFAULT_TIER_B) -> DataFrame:
    """Sellers tiered by delivered item value."""
    check_cutoffs(tier_a, tier_b)
    value = seller_value(tables, period).select("seller_id", "total_product_value")
    return pareto_tiers(value, "total_product_value", (), tier_a, tier_b)


def seller_abc_by_state(tables, period: Period | None = None,
                        tier_a: float = DEFAULT_TIER_A, tier_b: float = DEFAULT_TIER_B) -> DataFrame:
    """Sellers tiered by delivered item value within their own state.

    Shows which few sellers carry each region.  The state is the seller's as
    stored (NULL is a state of its own); the running total is partitioned by
    state and bucketed, so one dominant state is not one task.
    """
    check_cutoffs(tier_a, tier_b)
    value = seller_value(tables, period).select("seller_id", "total_product_value")
    states = tables.sellers().groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    return pareto_tiers(value.join(states, on="seller_id"), "total_product_value",
                        ("seller_state",), tier_a, tier_b).select(
        "seller_state", "seller_id", "total_product_value", "pct_of_total", "abc_tier"
    )


def customer_abc_classification(tables, period: Period | None = None,
                                tier_a: float = DEFAULT_TIER_A,
                                tier_b: float = DEFAULT_TIER_B) -> DataFrame:
    """People tiered by the payments of their revenue-counting orders."""
    from marketlens.plans.leaderboards import people_spend

    check_cutoffs(tier_a, tier_b)
    spend = people_spend(tables, period).select("customer_unique_id", "total_spent")
    return pareto_tiers(spend, "total_spent", (), tier_a, tier_b)


def running_revenue(tables, period: Period | None = None) -> DataFrame:
    """Per product: item revenue, the running total largest first (ties share
    it, NULL last) and the grand total, the numbers the tiers are cut from."""
    revenue = product_revenue(tables, period).select("product_id", "total_revenue")
    running = cumulative_total(revenue, "total_revenue", out="cumulative_revenue",
                               total="grand_total", materialize=True)
    return running.select(
        "product_id",
        "total_revenue",
        F.col("cumulative_revenue").cast("decimal(38,2)").alias("cumulative_revenue"),
        F.col("grand_total").cast("decimal(38,2)").alias("grand_total"),
    )


def abc_tier_summary(detail: DataFrame, key: str = "product_id",
                     measure: str = "total_revenue") -> DataFrame:
    """Per tier that occurs: non-NULL keys and the exact sum of the measure."""
    return (
        detail.groupBy("abc_tier")
        .agg(
            F.count(key).alias("total_products"),
            F.sum(measure).cast("decimal(38,2)").alias("tier_revenue"),
        )
        .orderBy("abc_tier")
    )


def abc_tier_migration(tables, before: Period, after: Period,
                       tier_a: float = DEFAULT_TIER_A, tier_b: float = DEFAULT_TIER_B) -> DataFrame:
    """Each product's tier in two periods; NULL where it sold nothing."""
    first = abc_classification(tables, before, tier_a, tier_b).select(
        "product_id", F.col("abc_tier").alias("tier_2017")
    )
    second = abc_classification(tables, after, tier_a, tier_b).select(
        "product_id", F.col("abc_tier").alias("tier_2018")
    )
    return null_safe_join(first, second, ["product_id"], how="full").select(
        "product_id", "tier_2017", "tier_2018"
    )


# ---------------------------------------------------------------- the same results in plain SQL

def _product_revenue_source(start: str, end: str) -> str:
    return f"""(
    SELECT i.product_id, SUM(CAST(i.price AS DECIMAL(18,2))) AS total_revenue
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
    WHERE {revenue_status_sql()} AND {period_sql(start, end)}
    GROUP BY i.product_id
) revenue"""


ABC_CLASSIFICATION_SQL = tiers_sql(
    _product_revenue_source("2000-01-01", "2099-12-31"), "product_id", "total_revenue"
)

ABC_CLASSIFICATION_2017_SQL = tiers_sql(
    _product_revenue_source("2017-01-01", "2018-01-01"), "product_id", "total_revenue"
)

ABC_CLASSIFICATION_CUSTOM_CUTOFFS_SQL = tiers_sql(
    _product_revenue_source("2000-01-01", "2099-12-31"), "product_id", "total_revenue",
    tier_a=0.70, tier_b=0.90,
)

ABC_CLASSIFICATION_BY_MONTH_SQL = tiers_sql(
    f"""(
    SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, i.product_id,
           SUM(CAST(i.price AS DECIMAL(18,2))) AS total_revenue
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
    WHERE {revenue_status_sql()} AND {period_sql()}
    GROUP BY 1, 2
) revenue""",
    "product_id", "total_revenue", partition="purchase_month",
)

ABC_BY_CATEGORY_SQL = tiers_sql(
    f"""(
    SELECT p.product_category_name, i.product_id,
           SUM(CAST(i.price AS DECIMAL(18,2))) AS total_revenue
    FROM order_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN products p ON i.product_id = p.product_id
    WHERE {revenue_status_sql()} AND {period_sql()}
    GROUP BY 1, 2
) revenue""",
    "product_id", "total_revenue", partition="product_category_name",
)

SELLER_ABC_CLASSIFICATION_SQL = tiers_sql(
    f"""(
    SELECT s.seller_id, SUM(CAST(i.price AS DECIMAL(18,2))) AS total_product_value
    FROM sellers s
    JOIN order_items i ON s.seller_id = i.seller_id
    JOIN shop_orders o ON i.order_id = o.order_id
    WHERE {delivered_sql()} AND {period_sql()}
    GROUP BY s.seller_id
) value""",
    "seller_id", "total_product_value",
)

SELLER_ABC_BY_STATE_SQL = tiers_sql(
    f"""(
    SELECT s.seller_state, s.seller_id, SUM(CAST(i.price AS DECIMAL(18,2))) AS total_product_value
    FROM sellers s
    JOIN order_items i ON s.seller_id = i.seller_id
    JOIN shop_orders o ON i.order_id = o.order_id
    WHERE {delivered_sql()} AND {period_sql()}
    GROUP BY s.seller_state, s.seller_id
) value""",
    "seller_id", "total_product_value", partition="seller_state",
)

CUSTOMER_ABC_CLASSIFICATION_SQL = tiers_sql(
    f"""(
    SELECT c.customer_unique_id, SUM(CAST(p.payment_value AS DECIMAL(18,2))) AS total_spent
    FROM customers c
    JOIN shop_orders o ON c.customer_id = o.customer_id
    JOIN order_payments p ON o.order_id = p.order_id
    WHERE {revenue_status_sql()} AND {period_sql()}
    GROUP BY c.customer_unique_id
) spend""",
    "customer_unique_id", "total_spent",
)

ABC_TIER_SUMMARY_SQL = f"""
SELECT abc_tier, COUNT(product_id) AS total_products,
       CAST(SUM(total_revenue) AS DECIMAL(38,2)) AS tier_revenue
FROM ({ABC_CLASSIFICATION_SQL}) detail
GROUP BY abc_tier
"""

ABC_TIER_MIGRATION_SQL = f"""
SELECT COALESCE(a.product_id, b.product_id) AS product_id,
       a.abc_tier AS tier_2017, b.abc_tier AS tier_2018
FROM ({ABC_CLASSIFICATION_2017_SQL}) a
FULL OUTER JOIN ({tiers_sql(_product_revenue_source("2018-01-01", "2019-01-01"),
                            "product_id", "total_revenue")}) b
  ON a.product_id IS NOT DISTINCT FROM b.product_id
"""

RUNNING_REVENUE_SQL = f"""
SELECT product_id, total_revenue,
       CAST(SUM(total_revenue) OVER (ORDER BY total_revenue DESC NULLS LAST
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS cumulative_revenue,
       CAST(SUM(total_revenue) OVER () AS DECIMAL(38,2)) AS grand_total
FROM (
    SELECT i.product_id, CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_revenue
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
    WHERE {revenue_status_sql()} AND {period_sql()}
    GROUP BY i.product_id
) revenue
"""

PRODUCT_REVENUE_SQL = f"""
SELECT i.product_id, CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_revenue,
       COUNT(*) AS items_sold
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE {revenue_status_sql()} AND {period_sql()}
GROUP BY i.product_id
"""
