"""Report jobs: validate, analyse, write, and hand back what was written.

Arguments are checked before any Spark work starts.  Validation warnings are
logged and do not stop a job; a missing table an analysis needs does.  Every
output is written with mode ``overwrite``, so a rerun into the same folder
replaces the previous run.  The detail is read back from its written files
before it is summarised: the summary then depends on durable files, not on a
lineage that a lost executor would force Spark to recompute.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.period import Period
from marketlens.plans import abc as abc_sql
from marketlens.plans import delivery, leaderboards, quality
from marketlens.plans.abc import (
    DEFAULT_TIER_A,
    DEFAULT_TIER_B,
    abc_classification,
    abc_tier_summary,
    check_cutoffs,
)
from marketlens.sources.dataset import MissingTableError
from marketlens.sources.io import read_csv, write_csv, write_json_lines, write_parquet

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("abc_tier", T.StringType()),
        T.StructField("total_products", T.LongType()),
        T.StructField("tier_revenue", T.DecimalType(38, 2)),
    ]
)


def sorted_by_measure(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    """Largest ``measure`` first (NULL last), ties by key, for written reports.

    Spark sorts with a sampled range partitioning, so the sort is spread over
    all tasks; the written files come out in order.
    """
    return df.orderBy(F.desc_nulls_last(measure), *[F.asc_nulls_last(k) for k in keys])


def _validate_and_warn(tables, as_of: dt.datetime | None) -> bool:
    report = quality.validate_dataset(tables, as_of)
    failed = quality.failed_checks(report)
    for line in failed:
        log.warning("validation: %s", line)
    if failed:
        log.warning("validation found %d problem(s); continuing", len(failed))
    return not failed


def _require(tables, *names: str) -> None:
    for name in names:
        if not tables.has(name):
            raise MissingTableError(f"table {name!r} is required")


def abc_report_job(tables, out_dir: str, start: str | dt.date = "2000-01-01",
                   end: str | dt.date = "2099-12-31", tier_a: float = DEFAULT_TIER_A,
                   tier_b: float = DEFAULT_TIER_B, as_of: dt.datetime | None = None) -> DataFrame:
    """Validate, classify products, summarise per tier, write both.

    Writes ``<out_dir>/detail.parquet`` (one row per product) and
    ``<out_dir>/summary.csv`` (one row per tier, with a header, sorted by tier)
    and returns the summary as read back from the CSV.
    """
    period = Period.of(start, end)
    check_cutoffs(tier_a, tier_b)
    _require(tables, "shop_orders", "order_items")
    spark = tables.spark
    _validate_and_warn(tables, as_of)

    detail_path = f"{out_dir}/detail.parquet"
    detail = abc_classification(tables, period, tier_a, tier_b)
    write_parquet(sorted_by_measure(detail, "total_revenue", "product_id"), detail_path)
    detail = spark.read.parquet(detail_path)

    summary_path = f"{out_dir}/summary.csv"
    write_csv(abc_tier_summary(detail), summary_path, single_file=True)
    return read_csv(spark, summary_path, SUMMARY_SCHEMA)


def abc_summary_json_export(tables, out_dir: str, period: Period | None = None,
                            tier_a: float = DEFAULT_TIER_A, tier_b: float = DEFAULT_TIER_B) -> DataFrame:
    """Write the tier summary as JSON lines (one object per tier) and read it back."""
    path = f"{out_dir}/summary.json"
    summary = abc_tier_summary(abc_classification(tables, period, tier_a, tier_b))
    write_json_lines(summary, path, single_file=True)
    return tables.spark.read.schema(SUMMARY_SCHEMA).json(path)


ANALYSES = ("abc", "best_customers", "best_sellers", "delivery_routes")
# Tables each analysis reads.
_NEEDS = {
    "abc": ("shop_orders", "order_items"),
    "best_customers": ("shop_orders", "order_payments", "customers"),
    "best_sellers": ("shop_orders", "order_items", "sellers"),
    "delivery_routes": ("shop_orders", "order_items", "customers", "sellers"),
}


def all_analyses_report_job(tables, out_dir: str, start: str | dt.date = "2000-01-01",
                            end: str | dt.date = "2099-12-31", tier_a: float = DEFAULT_TIER_A,
                            tier_b: float = DEFAULT_TIER_B, as_of: dt.datetime | None = None,
                            analyses: tuple[str, ...] = ANALYSES) -> DataFrame:
    """Validate, then run and write the chosen analyses (default: all four).

    Outputs under ``out_dir``: ``abc_detail`` and the other results as Parquet,
    ``abc_summary`` as CSV.  Returns the rows written per output, counted from
    the written files.
    """
    period = Period.of(start, end)
    check_cutoffs(tier_a, tier_b)
    unknown = set(analyses) - set(ANALYSES)
    if unknown:
        raise ValueError(f"unknown analyses {sorted(unknown)}; choose from {ANALYSES}")
    _require(tables, *sorted({t for a in analyses for t in _NEEDS[a]}))
    spark = tables.spark
    _validate_and_warn(tables, as_of)

    paths = {}
    if "abc" in analyses:
        detail_path = paths["abc_detail"] = f"{out_dir}/abc_detail.parquet"
        detail = abc_classification(tables, period, tier_a, tier_b)
        write_parquet(sorted_by_measure(detail, "total_revenue", "product_id"), detail_path)
        summary_path = paths["abc_summary"] = f"{out_dir}/abc_summary.csv"
        write_csv(abc_tier_summary(spark.read.parquet(detail_path)), summary_path, single_file=True)
    builders = {
        "best_customers": lambda: leaderboards.best_customers(tables, period),
        "best_sellers": lambda: leaderboards.best_sellers(tables, period),
        "delivery_routes": lambda: sorted_by_measure(
            delivery.delivery_route_performance(tables, period), "avg_days_late", "origin",
            "destination"),
    }
    for name in ANALYSES[1:]:
        if name in analyses:
            paths[name] = f"{out_dir}/{name}.parquet"
            write_parquet(builders[name](), paths[name])

    counts = None
    for name, path in paths.items():
        written = (
            read_csv(spark, path, SUMMARY_SCHEMA) if path.endswith(".csv") else spark.read.parquet(path)
        )
        part = written.groupBy().count().selectExpr(f"'{name}' AS output_name", "count AS rows_written")
        counts = part if counts is None else counts.unionByName(part)
    return counts


# ---------------------------------------------------------------- the same results in plain SQL

ABC_REPORT_JOB_SQL = ABC_SUMMARY_JSON_EXPORT_SQL = abc_sql.ABC_TIER_SUMMARY_SQL

ABC_REPORT_JOB_2017_SQL = f"""
SELECT abc_tier, COUNT(product_id) AS total_products,
       CAST(SUM(total_revenue) AS DECIMAL(38,2)) AS tier_revenue
FROM ({abc_sql.ABC_CLASSIFICATION_2017_SQL}) detail
GROUP BY abc_tier
"""
