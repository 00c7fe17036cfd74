"""One clean item table out of the raw extract, and the items that cannot be used.

Copies of a row, in any table, count once.  Every item keeps its place: what its order, customer,
seller or product would add is NULL where there is none, and ``problem`` names the first thing
that makes the item unusable for the analyses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.orders import PURCHASED, STATUS
from marketlens.functions.period import until_now
from marketlens.session import reliable_checkpoint
from marketlens.sources.io import write_parquet

USABLE, UNUSABLE = "items.parquet", "unusable_items.parquet"
COLUMNS = (
    "order_id", "order_item_id", "order_status", "purchase_time", "customer_unique_id", "customer_state",
    "seller_id", "seller_state", "product_id", "category", "price", "freight_value", "problem",
)


def _first_problem(checks: dict[str, Column]) -> Column:
    return F.coalesce(*[F.when(fails, F.lit(name)) for name, fails in checks.items()])


def curated_items(tables, as_of: dt.datetime | None = None) -> DataFrame:
    """One row per order item with its order, customer, seller and product, and its ``problem``.

    Items are dealt by order once, which serves both to drop copies and to find the order.
    Sellers and products come last, as small tables; a seller with a large share of the
    items is then broadcast or split by adaptive execution.
    """
    customers = tables.customers().dropDuplicates(["customer_id"]).select(
        "customer_id", "customer_unique_id", F.upper(F.trim("customer_state")).alias("customer_state"),
        F.lit(True).alias("has_customer"))
    orders = tables.orders().dropDuplicates(["order_id"]).select(
        "order_id", "customer_id", F.lower(F.trim(STATUS)).alias("order_status"),
        F.col(PURCHASED).alias("purchase_time"), F.lit(True).alias("has_order"))
    sellers = tables.sellers().dropDuplicates(["seller_id"]).select(
        "seller_id", F.upper(F.trim("seller_state")).alias("seller_state"), F.lit(True).alias("has_seller"))
    names = tables.table("product_category_name_translation").dropDuplicates(["product_category_name"])
    products = tables.products().dropDuplicates(["product_id"]).select(
        "product_id", "product_category_name", F.lit(True).alias("has_product")
    ).join(names, "product_category_name", "left").select(
        "product_id", "has_product", F.coalesce("product_category_name_english", "product_category_name").alias("category"))
    items = tables.items().repartition("order_id").dropDuplicates(["order_id", "order_item_id"])
    joined = (
        items.join(orders.join(customers, "customer_id", "left"), "order_id", "left")
        .join(sellers, "seller_id", "left")
        .join(products, "product_id", "left")
    )
    problem = _first_problem({
        "no_order": F.col("has_order").isNull(),
        "bad_time": ~F.coalesce(until_now(F.col("purchase_time"), as_of), F.lit(False)),
        "no_customer": F.col("has_customer").isNull(),
        "no_seller": F.col("has_seller").isNull(),
        "no_product": F.col("has_product").isNull(),
        "no_price": F.col("price").isNull(),
    })
    return joined.withColumn("problem", problem).select(*COLUMNS)


def curated_items_job(tables, out_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Write usable and unusable items as two tables and return both together as read back.

    A rerun into the same folder replaces both.  The joins run once, into a checkpoint that both
    tables are cut from, so no item can be in both or in neither.
    """
    curated = reliable_checkpoint(curated_items(tables, as_of))
    paths = f"{out_dir}/{USABLE}", f"{out_dir}/{UNUSABLE}"
    for path, kept in zip(paths, ("problem IS NULL", "problem IS NOT NULL"), strict=True):
        write_parquet(curated.where(kept), path)
    return tables.spark.read.schema(curated.schema).parquet(*paths)


# ---------------------------------------------------------------- the same result in plain SQL

CURATED_ITEMS_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items),
     o AS (SELECT DISTINCT * FROM shop_orders),
     c AS (SELECT DISTINCT customer_id, customer_unique_id, customer_state FROM customers)
SELECT i.order_id, i.order_item_id, lower(trim(o.order_status)) AS order_status,
       o.order_purchase_timestamp AS purchase_time, c.customer_unique_id,
       upper(trim(c.customer_state)) AS customer_state, i.seller_id,
       upper(trim(s.seller_state)) AS seller_state, i.product_id,
       COALESCE(t.product_category_name_english, p.product_category_name) AS category,
       CAST(i.price AS DECIMAL(18,2)) AS price, CAST(i.freight_value AS DECIMAL(18,2)) AS freight_value,
       CASE WHEN o.order_id IS NULL THEN 'no_order'
            WHEN o.order_purchase_timestamp IS NULL OR o.order_purchase_timestamp < TIMESTAMP '2000-01-01'
                 OR o.order_purchase_timestamp > CAST(now() AS TIMESTAMP) THEN 'bad_time'
            WHEN c.customer_id IS NULL THEN 'no_customer'
            WHEN s.seller_id IS NULL THEN 'no_seller'
            WHEN p.product_id IS NULL THEN 'no_product'
            WHEN i.price IS NULL THEN 'no_price' END AS problem
FROM i LEFT JOIN o ON i.order_id = o.order_id
LEFT JOIN c ON o.customer_id = c.customer_id
LEFT JOIN sellers s ON i.seller_id = s.seller_id
LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN product_category_name_translation t ON p.product_category_name = t.product_category_name
"""
