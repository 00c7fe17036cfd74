"""Whether people come back: purchases of each month's new customers in later months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.orders import PURCHASED, is_revenue_order
from marketlens.functions.period import until_now
from marketlens.plans.sqltext import revenue_status_sql


def customer_cohort_retention(tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Share of each cohort that bought again, by calendar months since its first purchase.

    A person is one row with the set of months they bought in, which copies, repeated orders and
    resellers with many entries don't lengthen.  Everyone buys in month 0, so its
    count is the size of the cohort.
    """
    orders = tables.orders().where(is_revenue_order() & until_now(F.col(PURCHASED), as_of))
    people = tables.customers().select("customer_id", "customer_unique_id")
    bought = orders.select("customer_id", F.trunc(PURCHASED, "month").alias("month")).join(people, "customer_id")
    months = bought.groupBy("customer_unique_id").agg(F.collect_set("month").alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size"))


# ---------------------------------------------------------------- the same result in plain SQL

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH bought AS (
    SELECT c.customer_unique_id AS person, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
    FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
    WHERE {revenue_status_sql()}
      AND o.order_purchase_timestamp BETWEEN TIMESTAMP '2000-01-01' AND CAST(now() AS TIMESTAMP)
), first AS (
    SELECT person, MIN(month) AS cohort_month FROM bought GROUP BY person
), size AS (
    SELECT cohort_month, COUNT(*) AS cohort_size FROM first GROUP BY cohort_month
)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, b.month) AS INTEGER) AS months_since,
       COUNT(DISTINCT b.person) AS active_customers, ANY_VALUE(s.cohort_size) AS cohort_size,
       COUNT(DISTINCT b.person) / CAST(ANY_VALUE(s.cohort_size) AS DOUBLE) AS retention
FROM bought b JOIN first f ON b.person = f.person JOIN size s ON f.cohort_month = s.cohort_month
GROUP BY f.cohort_month, date_diff('month', f.cohort_month, b.month)
"""
