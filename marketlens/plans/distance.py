"""Delivery lateness by the distance a parcel travels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.orders import days_late, is_late, round_ratio_half_up
from marketlens.functions.period import Period
from marketlens.plans import facts
from marketlens.plans.sqltext import delivered_sql, period_sql
from marketlens.sources.io import write_parquet

EARTH_RADIUS_KM = 6371.0
COORDINATES = "zip_coordinates.parquet"
ZIP = "geolocation_zip_code_prefix"


def zip_coordinates(tables) -> DataFrame:
    """One coordinate for each zip prefix: the mean of its distinct latitude-longitude pairs."""
    places = tables.table("geolocation").select(
        F.col(ZIP).alias("zip_prefix"), F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))
    return places.distinct().groupBy("zip_prefix").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance along the surface of the Earth between two points in degrees."""
    def squared_sine(a: Column, b: Column) -> Column:
        half = F.sin(F.radians(b - a) / 2)
        return half * half

    h = squared_sine(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * squared_sine(lng_a, lng_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))  # NULL without a point


def lateness_by_distance(tables, out_dir: str, period: Period | None = None, step_km: int = 500) -> DataFrame:
    """Lateness of delivered items per ``step_km`` between seller and customer; copies count once.

    Writes the agreed coordinates to ``<out_dir>/zip_coordinates.parquet`` and uses them as
    written.  Items are summed per seller and customer prefix before they meet a seller or a
    coordinate, so neither a large seller nor a large city weighs on a join, and a distance is
    worked out once for each pair of prefixes.
    """
    path = f"{out_dir}/{COORDINATES}"
    write_parquet(zip_coordinates(tables), path)
    coordinates = tables.spark.read.parquet(path)

    orders = facts.completed_deliveries(tables, period).dropDuplicates(["order_id"]).select(
        "order_id", "customer_id", days_late().alias("days"), is_late().alias("late"))
    customers = tables.customers().dropDuplicates(["customer_id"]).select(
        "customer_id", F.col("customer_zip_code_prefix").alias("to_zip"))
    sellers = tables.sellers().dropDuplicates(["seller_id"]).select(
        "seller_id", F.col("seller_zip_code_prefix").alias("from_zip"))
    items = tables.items().select("order_id", "order_item_id", "seller_id").repartition("order_id").dropDuplicates(
        ["order_id", "order_item_id"])
    sums = {"rows": F.count(F.lit(1)), "dated": F.count("days"), "days": F.sum("days"), "late": F.count_if("late")}

    def added(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])

    per_seller = orders.join(customers, "customer_id").join(items, "order_id").groupBy("seller_id", "to_zip").agg(
        *[value.alias(name) for name, value in sums.items()])
    pairs = added(per_seller.join(sellers, "seller_id"), "from_zip", "to_zip")
    for end in ("from", "to"):
        point = coordinates.select(F.col("zip_prefix").alias(f"{end}_zip"), F.col("lat").alias(f"{end}_lat"),
                                   F.col("lng").alias(f"{end}_lng"))
        pairs = pairs.join(point, f"{end}_zip", "left")
    km = great_circle_km(*[F.col(c) for c in ("from_lat", "from_lng", "to_lat", "to_lng")])
    steps = added(pairs.withColumn("distance_from_km", (F.floor(km / step_km) * step_km).cast("int")), "distance_from_km")
    return steps.select(
        "distance_from_km", round_ratio_half_up(F.col("days"), F.col("dated")).alias("avg_days_late"),
        round_ratio_half_up(F.col("late") * 100, F.col("rows")).alias("late_percent"), F.col("rows").alias("total_orders"))


# ---------------------------------------------------------------- the same result in plain SQL

_HAVERSINE_SQL = """2 * 6371 * asin(sqrt(least(1.0,
    pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))))"""

LATENESS_BY_DISTANCE_SQL = f"""
WITH place AS (
    SELECT zip, AVG(lat) AS lat, AVG(lng) AS lng
    FROM (SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng
          FROM geolocation)
    GROUP BY zip
), item AS (
    SELECT CASE WHEN a.lat IS NOT NULL AND b.lat IS NOT NULL
                THEN CAST(floor({_HAVERSINE_SQL} / 500) * 500 AS INTEGER) END AS distance_from_km,
           date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                     CAST(o.order_delivered_customer_date AS DATE)) AS days,
           COALESCE(o.order_delivered_customer_date > o.order_estimated_delivery_date, FALSE) AS late
    FROM (SELECT DISTINCT * FROM order_items) i
    JOIN (SELECT DISTINCT * FROM shop_orders) o ON i.order_id = o.order_id
    JOIN (SELECT DISTINCT customer_id, customer_zip_code_prefix AS zip FROM customers) c
        ON o.customer_id = c.customer_id
    JOIN sellers s ON i.seller_id = s.seller_id
    LEFT JOIN place a ON s.seller_zip_code_prefix = a.zip
    LEFT JOIN place b ON c.zip = b.zip
    WHERE {delivered_sql()} AND o.order_delivered_customer_date IS NOT NULL AND {period_sql()}
)
SELECT distance_from_km, round(CAST(SUM(days) AS DECIMAL(28,8)) / COUNT(days), 1) + 0.0 AS avg_days_late,
       round(CAST(100 * COUNT(*) FILTER (late) AS DECIMAL(28,8)) / COUNT(*), 1) AS late_percent,
       COUNT(*) AS total_orders
FROM item GROUP BY distance_from_km
"""
