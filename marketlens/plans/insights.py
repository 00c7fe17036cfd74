"""Analyses that bring in the reviews and the product catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.orders import DELIVERED_AT, ESTIMATED, days_late, is_late
from marketlens.functions.period import Period
from marketlens.plans import facts
from marketlens.plans.abc import REVENUE_TYPE, product_revenue
from marketlens.plans.sqltext import delivered_sql, period_sql, revenue_status_sql

# Lateness bands in calendar days from the estimate's date to the delivery's date.
LATENESS_BANDS = (
    ("early 8+ days", None, -8),
    ("early 1-7 days", -7, -1),
    ("on the day", 0, 0),
    ("late 1-3 days", 1, 3),
    ("late 4-7 days", 4, 7),
    ("late 8+ days", 8, None),
)


def lateness_band(days: Column) -> Column:
    band = None
    for label, low, high in LATENESS_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (days >= low)
        if high is not None:
            cond = cond & (days <= high)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    return band


def _reviews_per_order(tables) -> DataFrame:
    """Reviews and their summed score per order.

    Rows equal in order and review id are copies of one review; should their scores differ,
    the least counts.
    """
    each = tables.table("order_reviews").groupBy("order_id", "review_id").agg(
        F.min("review_score").alias("_score")
    )
    return each.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_reviews"), F.sum("_score").alias("_score")
    )


def review_score_by_delay(tables, period: Period | None = None) -> DataFrame:
    """Review scores of delivered orders per lateness band.

    Shows how much a late parcel costs in customer satisfaction.  Orders need a
    delivery time and an estimate; each review of such an order counts (an
    order can have two), and repeated rows count once.  Reviews are summed per
    order first, so the join with orders carries one row per order.
    """
    orders = facts.completed_deliveries(tables, period).where(F.col(ESTIMATED).isNotNull()).select(
        "order_id", lateness_band(days_late(DELIVERED_AT, ESTIMATED)).alias("lateness")
    )
    per_order = orders.distinct().join(_reviews_per_order(tables), on="order_id")
    return per_order.groupBy("lateness").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_reviews").alias("reviews"),
        (F.sum("_score") / F.sum("_reviews")).alias("avg_review_score"),
    )


def review_score_by_route(tables, period: Period | None = None,
                          min_orders: int = 21) -> DataFrame:
    """Per seller-state to customer-state route: delivered orders, their
    reviews, the mean review score and the share of orders delivered late.

    Counts orders, not items: an order is on a route when one of its items is
    shipped from that state.  Reviews are summed per order before any join.
    Only reviewed orders' items, one row per order and seller, meet the sellers;
    adaptive execution splits a seller with a large share of them.  Routes need
    at least ``min_orders`` reviewed orders.
    """
    reviewed = (
        facts.completed_deliveries(tables, period).where(F.col(ESTIMATED).isNotNull())
        .dropDuplicates(["order_id"])
        .select("order_id", "customer_id", is_late().alias("_late"))
        .join(_reviews_per_order(tables), on="order_id")
    )
    sellers = tables.sellers().select("seller_id", F.col("seller_state").alias("origin"))
    destinations = tables.customers().groupBy("customer_id").agg(
        F.min("customer_state").alias("destination")
    )
    per_order = (
        tables.items().select("order_id", "seller_id").distinct()
        .join(reviewed, on="order_id")
        .join(sellers, on="seller_id")
        .dropDuplicates(["order_id", "origin"])
        .join(destinations, on="customer_id")
    )
    return (
        per_order.groupBy("origin", "destination")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("_reviews").alias("reviews"),
            (F.sum("_score") / F.sum("_reviews")).alias("avg_review_score"),
            (F.count_if("_late") / F.count(F.lit(1))).alias("late_share"),
        )
        .where(F.col("orders") >= min_orders)
    )


def category_revenue(tables, period: Period | None = None) -> DataFrame:
    """Revenue per product category, with its English name where one exists.

    Revenue is summed per product before the category join, so the hot
    products are single rows there.  Items of unknown products drop.
    """
    per_product = product_revenue(tables, period).where(F.col("product_id").isNotNull())
    products = tables.products().select("product_id", "product_category_name")
    names = tables.table("product_category_name_translation").select(
        "product_category_name", "product_category_name_english"
    )
    per_category = (
        per_product.join(products, on="product_id")
        .groupBy("product_category_name")
        .agg(
            F.count(F.lit(1)).alias("products_sold"),
            F.sum("items_sold").alias("item_rows"),
            F.sum("total_revenue").cast(REVENUE_TYPE).alias("revenue"),
        )
    )
    return per_category.join(names, on="product_category_name", how="left").select(
        "product_category_name", "product_category_name_english", "products_sold", "item_rows",
        "revenue",
    )


LOW_SCORE = 2


def review_complaint_words(tables, low_score: int = LOW_SCORE) -> DataFrame:
    """How much more often each word stands in bad reviews than reviews are bad.

    A review counts once for a word, whichever case it is written in and however often it
    occurs in title and message; copies of a review count once.  Words are runs of Unicode
    letters.  ``lift`` is the share of scores up to ``low_score`` among the word's reviews over that
    share among all reviews with a word.
    """
    reviews = tables.table("order_reviews").dropDuplicates(["review_id", "order_id"])
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0)), F.lower))
    low = F.count_if(F.col("review_score") <= low_score)
    worded = reviews.select("review_score", words.alias("words")).where(F.size("words") > 0)
    overall = worded.agg(low / F.count(F.lit(1))).first()[0]
    return (
        worded.select("review_score", F.explode("words").alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), low.alias("low_reviews"))
        .withColumn("lift", F.try_divide(F.col("low_reviews") / F.col("reviews"), F.lit(overall).cast("double")))
    )


# ---------------------------------------------------------------- the same results in plain SQL

def _band_sql(days: str) -> str:
    parts = []
    for label, low, high in LATENESS_BANDS:
        conds = [f"{days} >= {low}"] if low is not None else []
        conds += [f"{days} <= {high}"] if high is not None else []
        parts.append(f"WHEN {' AND '.join(conds)} THEN '{label}'")
    return "CASE " + " ".join(parts) + " END"


REVIEW_SCORE_BY_DELAY_SQL = f"""
SELECT lateness, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS reviews,
       AVG(review_score) AS avg_review_score
FROM (
    SELECT DISTINCT o.order_id, r.review_id, r.review_score,
           {_band_sql("date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE))")}
               AS lateness
    FROM shop_orders o
    JOIN (SELECT order_id, review_id, MIN(review_score) AS review_score FROM order_reviews GROUP BY order_id, review_id) r
        ON o.order_id = r.order_id
    WHERE {delivered_sql()} AND o.order_delivered_customer_date IS NOT NULL
      AND o.order_estimated_delivery_date IS NOT NULL AND {period_sql()}
) banded
GROUP BY lateness
"""

CATEGORY_REVENUE_SQL = f"""
SELECT p.product_category_name, t.product_category_name_english,
       COUNT(DISTINCT i.product_id) AS products_sold, COUNT(*) AS item_rows,
       CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
LEFT JOIN product_category_name_translation t ON p.product_category_name = t.product_category_name
WHERE {revenue_status_sql()} AND {period_sql()}
GROUP BY p.product_category_name, t.product_category_name_english
"""

REVIEW_SCORE_BY_ROUTE_SQL = f"""
WITH o AS (
    SELECT DISTINCT o.order_id, o.customer_id,
           o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
    FROM shop_orders o
    WHERE {delivered_sql()} AND o.order_delivered_customer_date IS NOT NULL
      AND o.order_estimated_delivery_date IS NOT NULL AND {period_sql()}
), r AS (
    SELECT order_id, COUNT(*) AS reviews, SUM(review_score) AS score
    FROM (SELECT order_id, review_id, MIN(review_score) AS review_score FROM order_reviews GROUP BY order_id, review_id) each
    GROUP BY order_id
), origins AS (
    SELECT DISTINCT i.order_id, s.seller_state AS origin
    FROM order_items i JOIN sellers s ON i.seller_id = s.seller_id
), destinations AS (
    SELECT customer_id, MIN(customer_state) AS destination FROM customers GROUP BY customer_id
)
SELECT origin, destination, COUNT(*) AS orders, SUM(reviews) AS reviews,
       SUM(score) / SUM(reviews) AS avg_review_score,
       COUNT(CASE WHEN late THEN 1 END) / COUNT(*) AS late_share
FROM o JOIN r USING (order_id) JOIN origins USING (order_id) JOIN destinations USING (customer_id)
GROUP BY origin, destination
HAVING COUNT(*) >= 21
"""

REVIEW_COMPLAINT_WORDS_SQL = r"""
WITH review AS (
    SELECT DISTINCT review_id, order_id, review_score,
           list_distinct(list_transform(regexp_extract_all(
               COALESCE(review_comment_title, '') || chr(10) || COALESCE(review_comment_message, ''), '\p{L}+'),
               lambda w: lower(w))) AS words
    FROM order_reviews
), worded AS (
    SELECT * FROM review WHERE len(words) > 0
), overall AS (
    SELECT AVG(CASE WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END) AS share FROM worded
), word AS (
    SELECT unnest(words) AS word, review_score FROM worded
)
SELECT word, COUNT(*) AS reviews, COUNT(*) FILTER (review_score <= 2) AS low_reviews,
       COUNT(*) FILTER (review_score <= 2) / CAST(COUNT(*) AS DOUBLE) / NULLIF((SELECT share FROM overall), 0) AS lift
FROM word GROUP BY word
"""
