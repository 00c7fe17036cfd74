"""Sets of products that the same people buy, in one order or over time."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.period import Period
from marketlens.plans import facts
from marketlens.session import reliable_checkpoint


def baskets(tables, period: Period | None = None) -> DataFrame:
    """``customer_unique_id, products``: what each person has bought, each product once."""
    people = tables.customers().select("customer_id", "customer_unique_id")
    orders = facts.revenue_orders(tables, period).select("order_id", "customer_id").join(people, "customer_id")
    items = tables.items().where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    return orders.join(items, "order_id").groupBy("customer_unique_id").agg(F.collect_set("product_id").alias("products"))


def products_bought_together(tables, period: Period | None = None, min_people: int = 2,
                             min_share: float = 0.0001) -> DataFrame:
    """Every set of two or more products that enough people have bought in full.

    Enough is ``min_people`` and ``min_share`` of all people with a purchase.  ``lift`` is how much
    more often the products are bought together than if people chose each by itself.

    Sets grow by one product at a time.  A person's frequent sets that differ in their last product
    only are joined in pairs, and what enough people have is kept with its people.  So the work
    is dealt by person and set, and a person with thousands of products is just more rows.
    """
    number = F.monotonically_increasing_id()
    bought = reliable_checkpoint(baskets(tables, period).select(number.alias("person"), "products"))
    total = bought.count()
    least = max(min_people, math.ceil(total * min_share - 1e-9))
    bought = bought.select("person", F.explode("products").alias("product"))
    single = bought.groupBy("product").agg(F.count("*").alias("people")).where(F.col("people") >= least)
    sets = reliable_checkpoint(single.select(
        number.alias("set"), F.array("product").alias("products"), "people", (F.col("people") / F.lit(max(total, 1))).alias("chance")))
    single = sets.select(F.col("set").alias("last"), F.col("products")[0].alias("product"), F.col("chance").alias("alone"))
    # ``start`` is the set without its last product.
    held = reliable_checkpoint(bought.join(single, "product").select(
        "person", F.lit(-1).cast("long").alias("start"), "last", F.col("last").alias("set")))
    found = [sets.where("false")]
    while not sets.isEmpty():
        other = held.select("person", "start", F.col("last").alias("next"))
        larger = held.join(other, ["person", "start"]).where("last < next").select(
            "person", F.col("set").alias("start"), F.col("next").alias("last"))
        frequent = larger.groupBy("start", "last").agg(F.count("*").alias("people")).where(F.col("people") >= least)
        start = sets.select(F.col("set").alias("start"), "products", "chance")
        sets = reliable_checkpoint(frequent.join(start, "start").join(single, "last").select(
            number.alias("set"), "start", "last", F.array_append("products", F.col("product")).alias("products"),
            "people", (F.col("chance") * F.col("alone")).alias("chance")))
        found.append(sets.select(found[0].columns))
        held = reliable_checkpoint(larger.join(sets.select("start", "last", "set"), ["start", "last"]))
    support = F.col("people") / F.lit(max(total, 1))
    return reduce(DataFrame.union, found).select(
        F.array_sort("products").alias("products"), "people", support.alias("support"),
        (support / F.col("chance")).alias("lift"))
