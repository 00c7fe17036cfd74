"""Data-quality checks over whole tables (no period).

Seventeen checks in four kinds: the nine expected tables exist; four key
columns hold at least one value; purchase times exist and none lies in the
future; the three core tables hold at least ``min_rows`` rows.  A failed check
is reported, never raised: a missing table fails its checks.

The data checks of one table are one aggregate, so each table is scanned once,
and each aggregate returns a single row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.period import ntz_literal
from marketlens.sources.schemas import EXPECTED_TABLES

DEFAULT_MIN_ROWS = 1000

# (table, column) pairs that must hold at least one non-NULL value.
KEY_COLUMNS = (
    ("shop_orders", "order_id"),
    ("customers", "customer_id"),
    ("order_items", "product_id"),
    ("order_items", "seller_id"),
)
# Tables that must hold at least DEFAULT_MIN_ROWS rows.
SIZED_TABLES = ("shop_orders", "order_items", "customers")
TIMESTAMP_TABLE, TIMESTAMP_COLUMN = "shop_orders", "order_purchase_timestamp"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("observed", T.StringType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def _spark(tables) -> SparkSession:
    spark = getattr(tables, "spark", None)
    return spark or SparkSession.getActiveSession()


def check_required_tables(tables) -> DataFrame:
    """One row per expected table: whether a table of exactly that name exists."""
    rows = [(name, tables.has(name)) for name in EXPECTED_TABLES]
    return _spark(tables).createDataFrame(rows, "table_name string, passed boolean")


def _table_rows(tables, table: str, as_of: dt.datetime | None, min_rows: int) -> DataFrame:
    """All report rows of one table's data checks, from a single aggregate.

    The table is scanned once; its one-row result is turned into one report
    row per check.  A missing table yields failed rows without a scan.
    """
    keys = [c for t, c in KEY_COLUMNS if t == table]
    stamped = table == TIMESTAMP_TABLE
    sized = table in SIZED_TABLES
    present = tables.has(table)
    if present:
        aggs = [F.count(c).alias(f"_nn_{c}") for c in keys]
        aggs.append(F.count(F.lit(1)).alias("_rows"))
        if stamped:
            aggs += [F.min(TIMESTAMP_COLUMN).alias("_min"), F.max(TIMESTAMP_COLUMN).alias("_max")]
        stats = tables.stored(table).agg(*aggs)
    else:
        cols = [F.lit(None).cast("long").alias(f"_nn_{c}") for c in keys]
        cols.append(F.lit(None).cast("long").alias("_rows"))
        if stamped:
            cols += [F.lit(None).cast("timestamp_ntz").alias("_min"),
                     F.lit(None).cast("timestamp_ntz").alias("_max")]
        stats = _spark(tables).range(1).select(*cols)

    missing = F.lit("table missing")
    checks = []
    for c in keys:
        n = F.col(f"_nn_{c}")
        checks.append(F.struct(
            F.lit("key_populated").alias("check_name"), F.lit(c).alias("column_name"),
            n.alias("count"),
            F.coalesce(F.concat(n.cast("string"), F.lit(" non-null values")), missing).alias("observed"),
            F.coalesce(n > 0, F.lit(False)).alias("passed"),
        ))
    if stamped:
        checks.append(F.struct(
            F.lit("timestamp_range").alias("check_name"), F.lit(TIMESTAMP_COLUMN).alias("column_name"),
            F.lit(None).cast("long").alias("count"),
            F.when(F.col("_max").isNull(),
                   F.lit("no purchase times" if present else "table missing"))
            .otherwise(F.concat(F.lit("from "), F.col("_min").cast("string"),
                                F.lit(" to "), F.col("_max").cast("string"))).alias("observed"),
            F.coalesce(F.col("_max") <= _now(as_of), F.lit(False)).alias("passed"),
        ))
    if sized:
        n = F.col("_rows")
        checks.append(F.struct(
            F.lit("min_rows").alias("check_name"), F.lit(None).cast("string").alias("column_name"),
            n.alias("count"),
            F.coalesce(F.concat(n.cast("string"), F.lit(" rows")), missing).alias("observed"),
            F.coalesce(n >= min_rows, F.lit(False)).alias("passed"),
        ))
    return stats.select(F.explode(F.array(*checks)).alias("c")).select(
        "c.check_name", F.lit(table).alias("table_name"), "c.column_name", "c.count", "c.observed",
        "c.passed",
    )


def _data_rows(tables, as_of: dt.datetime | None = None,
               min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    parts = [_table_rows(tables, t, as_of, min_rows) for t in ("shop_orders", "customers", "order_items")]
    return _union(parts)


def check_keys_populated(tables) -> DataFrame:
    """Non-NULL values of each key column; one value is enough to pass."""
    rows = _data_rows(tables).where(F.col("check_name") == "key_populated")
    return rows.select("table_name", "column_name", F.col("count").alias("non_null_count"), "passed")


def _now(as_of: dt.datetime | None):
    return F.localtimestamp() if as_of is None else ntz_literal(as_of)


def check_timestamp_range(tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Earliest and latest purchase time; fails if none exists or the latest
    is after ``as_of`` (default: the current local time).  No lower bound."""
    if tables.has(TIMESTAMP_TABLE):
        stats = tables.stored(TIMESTAMP_TABLE).agg(
            F.min(TIMESTAMP_COLUMN).alias("min_purchase"),
            F.max(TIMESTAMP_COLUMN).alias("max_purchase"),
        )
    else:
        stats = _spark(tables).range(1).select(
            F.lit(None).cast("timestamp_ntz").alias("min_purchase"),
            F.lit(None).cast("timestamp_ntz").alias("max_purchase"),
        )
    passed = F.coalesce(F.col("max_purchase") <= _now(as_of), F.lit(False))
    return stats.select("min_purchase", "max_purchase", passed.alias("passed"))


def check_min_rows(tables, min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Stored rows of each core table, repeats included; passes at ``min_rows``."""
    rows = _data_rows(tables, min_rows=min_rows).where(F.col("check_name") == "min_rows")
    return rows.select("table_name", F.col("count").alias("row_count"), "passed")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def validate_dataset(tables, as_of: dt.datetime | None = None,
                     min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """All seventeen checks as one report, one row per check.

    Each of the three data tables is scanned once, whatever number of checks
    it feeds.
    """
    required = check_required_tables(tables).select(
        F.lit("required_table").alias("check_name"),
        "table_name",
        F.lit(None).cast("string").alias("column_name"),
        F.when(F.col("passed"), "present").otherwise("missing").alias("observed"),
        "passed",
    )
    return required.unionByName(_data_rows(tables, as_of, min_rows).drop("count"))


def verdict(report: DataFrame) -> bool:
    """True only if every check in the report passed."""
    row = report.agg(F.bool_and("passed").alias("ok"), F.count(F.lit(1)).alias("n")).first()
    return bool(row["ok"]) and row["n"] > 0


def failed_checks(report: DataFrame) -> list[str]:
    """Readable lines for the failed checks of a (17-row) report."""
    lines = []
    for r in report.where(~F.col("passed")).collect():
        where = r["table_name"] + (f".{r['column_name']}" if r["column_name"] else "")
        lines.append(f"{r['check_name']} failed on {where}: {r['observed']}")
    return lines


# ---------------------------------------------------------------- the same results in plain SQL

CHECK_REQUIRED_TABLES_SQL = """
SELECT t.table_name,
       EXISTS (SELECT 1 FROM information_schema.tables i WHERE i.table_name = t.table_name) AS passed
FROM (VALUES ('customers'), ('geolocation'), ('order_items'), ('order_payments'), ('order_reviews'),
             ('shop_orders'), ('products'), ('sellers'), ('product_category_name_translation'))
     AS t(table_name)
"""

CHECK_KEYS_POPULATED_SQL = """
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, COUNT(order_id) AS non_null_count,
       COUNT(order_id) > 0 AS passed FROM shop_orders
UNION ALL
SELECT 'customers', 'customer_id', COUNT(customer_id), COUNT(customer_id) > 0 FROM customers
UNION ALL
SELECT 'order_items', 'product_id', COUNT(product_id), COUNT(product_id) > 0 FROM order_items
UNION ALL
SELECT 'order_items', 'seller_id', COUNT(seller_id), COUNT(seller_id) > 0 FROM order_items
"""

CHECK_MIN_ROWS_SQL = """
SELECT 'shop_orders' AS table_name, COUNT(*) AS row_count, COUNT(*) >= 1000 AS passed FROM shop_orders
UNION ALL
SELECT 'order_items', COUNT(*), COUNT(*) >= 1000 FROM order_items
UNION ALL
SELECT 'customers', COUNT(*), COUNT(*) >= 1000 FROM customers
"""

CHECK_TIMESTAMP_RANGE_SQL = """
SELECT MIN(order_purchase_timestamp) AS min_purchase, MAX(order_purchase_timestamp) AS max_purchase,
       COALESCE(MAX(order_purchase_timestamp) <= localtimestamp, FALSE) AS passed
FROM shop_orders
"""
