"""A dataset: one folder holding one Parquet table per name.

A table ``name`` is stored as ``<root>/<name>.parquet``, either a single file
or a folder of part files as Spark writes it.  Reads use the declared schema,
so only the columns a plan needs are read and filters reach the scan.
"""

from __future__ import annotations

import os
import shutil
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.schemas import MONEY, MONEY_TYPE, STORED, typed_schema

SUFFIX = ".parquet"


class MissingTableError(FileNotFoundError):
    """A table the computation needs is not in the dataset."""


def list_entries(spark: SparkSession, root: str) -> list[str]:
    """Entry names directly under ``root`` through Hadoop's file system API.

    Works for any file system Spark can read (HDFS, object stores, local).
    Falls back to ``os.listdir`` when the JVM is not reachable from Python.
    """
    jvm = getattr(spark, "_jvm", None) or getattr(spark.sparkContext, "_jvm", None)
    if jvm is not None:
        hpath = jvm.org.apache.hadoop.fs.Path(root)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            raise FileNotFoundError(f"dataset folder not found: {root}")
        return [status.getPath().getName() for status in fs.listStatus(hpath)]
    local = root[len("file:"):] if root.startswith("file:") else root
    if not os.path.isdir(local):
        raise FileNotFoundError(f"dataset folder not found: {root}")
    return os.listdir(local)


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run.

    Only for such folders (superseded versions of a live result table); never
    for paths that come from arguments, settings or the data.
    """
    jvm = getattr(spark, "_jvm", None) or getattr(spark.sparkContext, "_jvm", None)
    if jvm is not None:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
        return
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isdir(local):
        shutil.rmtree(local)


class Dataset:
    """The marketplace tables stored under one folder."""

    def __init__(self, spark: SparkSession, root: str, money_as_decimal: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        # True for tables written by this library, whose money is already decimal.
        self.money_as_decimal = money_as_decimal
        # One read per table: a plan that uses a table several times lists its
        # files once, which matters on object stores with many part files.
        self._reads: dict[str, DataFrame] = {}

    @cached_property
    def table_names(self) -> tuple[str, ...]:
        names = []
        for entry in list_entries(self.spark, self.root):
            if entry.endswith(SUFFIX) and not entry.startswith((".", "_")):
                names.append(entry[: -len(SUFFIX)])
        return tuple(sorted(names))

    def has(self, name: str) -> bool:
        return name in self.table_names

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{SUFFIX}"

    def stored(self, name: str) -> DataFrame:
        """The table with its declared stored types; extra columns ignored."""
        if not self.has(name):
            raise MissingTableError(f"table {name!r} is missing from {self.root}")
        if name not in self._reads:
            schema = typed_schema(name) if self.money_as_decimal else STORED[name]
            self._reads[name] = self.spark.read.schema(schema).parquet(self.path(name))
        return self._reads[name]

    def table(self, name: str) -> DataFrame:
        """The table as the analyses use it: declared types, money as decimal."""
        return with_money(self.stored(name), name)

    # Shorthands for the tables the analyses join.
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


def to_money(col: Column | str) -> Column:
    """An amount as an exact two-decimal value, rounded to whole cents."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 2).cast(MONEY_TYPE)


def with_money(df: DataFrame, name: str) -> DataFrame:
    money = set(MONEY.get(name, ()))
    if not money:
        return df
    return df.select(*[to_money(c).alias(c) if c in money else F.col(c) for c in df.columns])
