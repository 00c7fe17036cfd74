"""How products and categories sell over time: steadiness, and a forecast for the next months.

Both work on item counts per calendar month.  Months without a sale are never written as rows:
every measure needs only sums over the months that have one, and the number of months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.orders import PURCHASED, is_revenue_order
from marketlens.functions.period import parse_bound, until_now
from marketlens.operators.joins import null_safe_join
from marketlens.plans.abc import DEFAULT_TIER_A, DEFAULT_TIER_B, REVENUE_TYPE, pareto_tiers
from marketlens.plans.sqltext import revenue_status_sql, tiers_sql
from marketlens.session import reliable_checkpoint

TOLERANCE = 1e-9  # values this close to a limit count as equal to it
SHARE_MONTHS = 12  # recent months that a category's share and trend are taken from
# How many items a category must have sold for its own trend to weigh as much as the common one.
TRUST = (0.0, 100.0, 1_000.0, 10_000.0, 100_000.0, float("inf"))


def sold_items(tables, as_of: dt.datetime | None = None) -> DataFrame:
    """``order_id, product_id, price, month``: items of revenue-counting orders, copies once.

    ``month`` counts calendar months from the year 0.
    """
    orders = tables.orders().where(is_revenue_order() & until_now(F.col(PURCHASED), as_of))
    orders = orders.select("order_id", PURCHASED).dropDuplicates(["order_id"])
    items = tables.items().select("order_id", "order_item_id", "product_id", "price")
    items = items.repartition("order_id").dropDuplicates(["order_id", "order_item_id"])
    month = F.year(PURCHASED) * 12 + F.month(PURCHASED) - 1
    return items.join(orders, "order_id").select("order_id", "product_id", "price", month.alias("month"))


def abc_xyz_classification(tables, tier_a: float = DEFAULT_TIER_A, tier_b: float = DEFAULT_TIER_B,
                           steady: float = 0.5, varying: float = 1.0, as_of: dt.datetime | None = None) -> DataFrame:
    """Revenue tier and steadiness of every product sold.

    ``demand_cv`` is the standard deviation of a product's items per month over their mean; up
    to ``steady`` it is class X, up to ``varying`` Y, else Z.  The months run from the first to the
    last in which anything was sold.
    """
    monthly = sold_items(tables, as_of).groupBy("product_id", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("price", F.lit(0))).alias("revenue"))
    products = reliable_checkpoint(monthly.groupBy("product_id").agg(
        F.sum("n").alias("items_sold"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"), F.min("month").alias("first"), F.max("month").alias("last")))
    months = F.lit(products.agg(F.max("last") - F.min("first") + 1).first()[0])
    n = F.col("items_sold").cast("double")
    cv = F.sqrt(F.greatest(months * F.col("squares") - n * n, F.lit(0.0))) / n
    measured = products.select("product_id", "items_sold", "revenue", cv.alias("demand_cv"))
    tiered = pareto_tiers(measured, "revenue", (), tier_a, tier_b)
    xyz = F.when(F.col("demand_cv") <= steady + TOLERANCE, "X").when(F.col("demand_cv") <= varying + TOLERANCE, "Y")
    return tiered.select("product_id", "items_sold", "demand_cv", xyz.otherwise("Z").alias("xyz_class"), "abc_tier")


def _trend(at: Column) -> Column:
    """The value at month ``at`` on the straight line through the last ``SHARE_MONTHS`` counts.

    Months are numbered from -1 backwards; those without a row count as zero.
    """
    middle = -(SHARE_MONTHS + 1) / 2
    spread = SHARE_MONTHS * (SHARE_MONTHS**2 - 1) / 12
    slope = F.sum((F.col("back") - middle) * F.col("n")) / spread
    return F.sum("n") / SHARE_MONTHS + slope * (at - middle)


def _forecast(counts: DataFrame, before: int, months: int) -> DataFrame:
    """Per category and month from ``before`` on: its own and the common trend, from earlier counts.

    The common trend is that of all categories together, shared out as they sold lately.
    """
    past = counts.where(F.col("month") < before)
    recent = past.withColumn("back", F.col("month") - before).where(F.col("back") >= -SHARE_MONTHS)
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")
    total = recent.select("back", "n", ahead).groupBy("ahead").agg(
        _trend(F.first("ahead")).alias("total"), F.sum("n").alias("all_items"))
    own = recent.select("category", "back", "n", ahead).groupBy("category", "ahead").agg(
        _trend(F.first("ahead")).alias("own"), F.sum("n").alias("items"))
    every = past.select("category").distinct().select("category", ahead)  # also those not sold lately
    found = null_safe_join(every, own, ["category", "ahead"], "left").join(F.broadcast(total), "ahead", "left")
    items = F.coalesce("items", F.lit(0))
    return found.select(
        "category", (F.lit(before) + F.col("ahead")).alias("month"), items.alias("items"),
        F.coalesce("own", F.lit(0.0)).alias("own"),
        F.coalesce(F.col("total") * items / F.col("all_items"), F.lit(0.0)).alias("common"))


def _blend(trust: Column) -> Column:
    """Between both trends, nearer to a category's own the more it sold; never below zero."""
    weight = F.when(F.col("items") + trust > 0, F.col("items") / (F.col("items") + trust)).otherwise(0.0)
    return F.greatest(weight * F.col("own") + (1 - weight) * F.col("common"), F.lit(0.0))


def category_demand_forecast(tables, cutoff: str = "2018-06-01", months: int = 3, trials: int = 4,
                             as_of: dt.datetime | None = None) -> DataFrame:
    """Items that each category is expected to sell in each of the ``months`` from ``cutoff`` on.

    Only purchases before ``cutoff``, the first day of a month, are read.  How far a category's own
    trend is trusted is learned from them: each weight in ``TRUST`` forecasts the months after
    ``trials`` earlier cut-offs, and the one with the least total error is used.  All categories
    are fitted at once, in one aggregation.
    """
    day = parse_bound(cutoff)
    before = day.year * 12 + day.month - 1
    end = min(day - dt.timedelta(microseconds=1), as_of or day)
    categories = tables.products().dropDuplicates(["product_id"]).select(
        "product_id", F.col("product_category_name").alias("category"))
    per_product = sold_items(tables, end).groupBy("product_id", "month").agg(F.count(F.lit(1)).alias("n"))
    counts = reliable_checkpoint(per_product.join(categories, "product_id", "left").groupBy("category", "month").agg(
        F.sum("n").alias("n")))

    errors = None
    for k in range(trials):
        cut = before - months - k
        known = null_safe_join(_forecast(counts, cut, months), counts, ["category", "month"], "left")
        missed = [F.sum(F.abs(_blend(F.lit(t)) - F.coalesce("n", F.lit(0)))).alias(str(i)) for i, t in enumerate(TRUST)]
        errors = known.agg(*missed) if errors is None else errors.union(known.agg(*missed))
    total = errors.agg(*[F.coalesce(F.sum(str(i)), F.lit(0.0)) for i in range(len(TRUST))]).first()
    trust = TRUST[min(range(len(TRUST)), key=lambda i: total[i])]
    return _forecast(counts, before, months).select(
        "category", F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
        _blend(F.lit(trust)).alias("forecast_items"))


# ---------------------------------------------------------------- the same result in plain SQL

_TIERED = tiers_sql("product_totals", "product_id", "revenue")

ABC_XYZ_CLASSIFICATION_SQL = f"""
WITH sold AS (
    SELECT i.product_id, COALESCE(CAST(i.price AS DECIMAL(18,2)), 0) AS price,
           date_trunc('month', o.order_purchase_timestamp) AS month
    FROM (SELECT DISTINCT * FROM order_items) i JOIN (SELECT DISTINCT * FROM shop_orders) o ON i.order_id = o.order_id
    WHERE {revenue_status_sql()}
      AND o.order_purchase_timestamp BETWEEN TIMESTAMP '2000-01-01' AND CAST(now() AS TIMESTAMP)
), months AS (
    SELECT unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS month FROM sold
), product_totals AS (
    SELECT product_id, COUNT(*) AS items_sold, SUM(price) AS revenue FROM sold GROUP BY product_id
), every_month AS (
    SELECT p.product_id, m.month, COUNT(s.month) AS n
    FROM product_totals p CROSS JOIN months m
    LEFT JOIN sold s ON s.product_id IS NOT DISTINCT FROM p.product_id AND s.month = m.month
    GROUP BY p.product_id, m.month
), variation AS (
    SELECT product_id, stddev_pop(n) / AVG(n) AS demand_cv FROM every_month GROUP BY product_id
), tiered AS ({_TIERED})
SELECT p.product_id, p.items_sold, v.demand_cv,
       CASE WHEN v.demand_cv <= 0.5 + 1e-9 THEN 'X' WHEN v.demand_cv <= 1.0 + 1e-9 THEN 'Y' ELSE 'Z' END AS xyz_class,
       t.abc_tier
FROM product_totals p
JOIN variation v ON p.product_id IS NOT DISTINCT FROM v.product_id
JOIN tiered t ON p.product_id IS NOT DISTINCT FROM t.product_id
"""
