"""Reading, writing and loading tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.sources.catalog import CatalogDataset
from marketlens.sources.dataset import Dataset
from marketlens.sources.schemas import EXPECTED_TABLES

ORDER_SCAN_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_estimated_delivery_date",
    "order_delivered_customer_date",
)
ITEM_SCAN_COLUMNS = ("order_id", "product_id", "seller_id", "price")


def list_tables(dataset: Dataset) -> DataFrame:
    """The tables stored in the dataset folder, by name."""
    names = [(name,) for name in dataset.table_names]
    return dataset.spark.createDataFrame(names, "table_name string")


def scan_orders(dataset: Dataset) -> DataFrame:
    """``shop_orders`` with the six columns the analyses use, values as stored."""
    return dataset.table("shop_orders").select(*ORDER_SCAN_COLUMNS)


def scan_order_items(dataset: Dataset) -> DataFrame:
    """``order_items`` keys and price, the price as an exact cent amount."""
    return dataset.table("order_items").select(*ITEM_SCAN_COLUMNS)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write (or replace) a Parquet table."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write (or replace) a CSV table with a header row.

    ``single_file`` gathers the rows into one part file; use it only for
    results of bounded size such as a tier summary.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def write_json_lines(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write (or replace) JSON lines, one object per row."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").json(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV table with a header row and a declared schema."""
    return spark.read.schema(schema).option("header", True).csv(path)


def load_order_tables(dataset: Dataset, out_root: str,
                      names: tuple[str, ...] = EXPECTED_TABLES) -> tuple[Dataset, DataFrame]:
    """Read each table with its declared schema and write it under ``out_root``.

    Every row is kept as stored (repeats, NULLs, dirty text); money becomes
    decimal(18,2).  A rerun replaces the written tables; a missing table is an
    error.  Returns the loaded dataset and, per table, the rows written, counted
    from the written files.
    """
    for name in names:
        if not dataset.has(name):
            raise FileNotFoundError(f"table {name!r} is missing from {dataset.root}")
    loaded = Dataset(dataset.spark, out_root, money_as_decimal=True)
    for name in names:
        write_parquet(dataset.table(name), loaded.path(name))
    counts = None
    for name in names:
        part = dataset.spark.read.parquet(loaded.path(name)).groupBy().count().selectExpr(
            f"'{name}' AS table_name", "count AS rows_loaded"
        )
        counts = part if counts is None else counts.unionByName(part)
    return loaded, counts


# Join key each table is bucketed on when loaded into a catalog database.
BUCKET_KEYS = {
    "shop_orders": "order_id",
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_reviews": "order_id",
    "customers": "customer_id",
}


def load_order_tables_to_catalog(dataset, database: str, buckets: int = 512,
                                 names: tuple[str, ...] = EXPECTED_TABLES
                                 ) -> tuple[CatalogDataset, DataFrame]:
    """Load the tables into a catalog database, bucketed on their join keys.

    Orders, items, payments and reviews are bucketed and sorted on
    ``order_id`` with the same bucket count, customers on ``customer_id``.
    Analyses over the returned ``CatalogDataset`` then join orders with items
    or payments bucket by bucket, without shuffling either side, which is what
    repeated runs over very large tables most need.  Pick ``buckets`` so one
    bucket of the largest table fits a task comfortably.  A rerun replaces the
    tables; a missing table is an error.
    """
    for name in names:
        if not dataset.has(name):
            raise FileNotFoundError(f"table {name!r} is missing from {dataset.root}")
    spark = dataset.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in names:
        writer = dataset.table(name).write.mode("overwrite").format("parquet")
        key = BUCKET_KEYS.get(name)
        if key:
            writer = writer.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(f"{database}.{name}")
    loaded = CatalogDataset(spark, database)
    counts = None
    for name in names:
        part = spark.table(f"{database}.{name}").groupBy().count().selectExpr(
            f"'{name}' AS table_name", "count AS rows_loaded"
        )
        counts = part if counts is None else counts.unionByName(part)
    return loaded, counts


# ---------------------------------------------------------------- the same results in plain SQL

SCAN_ORDERS_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp,
       order_estimated_delivery_date, order_delivered_customer_date
FROM shop_orders
"""

SCAN_ORDER_ITEMS_SQL = """
SELECT order_id, product_id, seller_id, CAST(price AS DECIMAL(18,2)) AS price
FROM order_items
"""

LOAD_ORDER_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows_loaded FROM {name}" for name in EXPECTED_TABLES
)
