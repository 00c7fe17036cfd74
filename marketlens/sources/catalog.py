"""A dataset held as tables of a Spark catalog database.

Same interface as a Parquet folder ``Dataset``: the analyses run unchanged on
tables registered in a metastore (or as views).  Columns are taken by their
declared names and types; extra columns are ignored.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.dataset import MissingTableError, with_money
from marketlens.sources.schemas import MONEY, STORED


class CatalogDataset:
    """The marketplace tables of one catalog database."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database
        self.root = database

    @cached_property
    def table_names(self) -> tuple[str, ...]:
        return tuple(sorted(t.name.lower() for t in self.spark.catalog.listTables(self.database)))

    def has(self, name: str) -> bool:
        return name in self.table_names

    def stored(self, name: str) -> DataFrame:
        """The declared columns; money keeps its stored type until ``table``."""
        if not self.has(name):
            raise MissingTableError(f"table {name!r} is missing from database {self.database}")
        money = set(MONEY.get(name, ()))
        source = self.spark.table(f"{self.database}.{name}")
        return source.select(*[
            F.col(f.name) if f.name in money else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in STORED[name].fields
        ])

    def table(self, name: str) -> DataFrame:
        return with_money(self.stored(name), name)

    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    def items(self) -> DataFrame:
        return self.table("order_items")

    def payments(self) -> DataFrame:
        return self.table("order_payments")

    def customers(self) -> DataFrame:
        return self.table("customers")

    def sellers(self) -> DataFrame:
        return self.table("sellers")

    def products(self) -> DataFrame:
        return self.table("products")
