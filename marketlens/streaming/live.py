"""Results kept current while orders and items arrive as streams.

Orders and items are paired by Spark's stream-stream inner join on
``order_id``.  Its state (every kept order row and every item row) lives in the
checkpointed state store, so each micro-batch emits exactly the pairs that
became possible in it, whichever side arrived first and however late.  Without a
watermark no row is ever dropped for lateness, and the state grows for ever; route
lateness can declare a maximum lateness, which bounds the state.  A repeated row is a
row of its own in the join state and pairs once per copy, as in the batch join.

Spark allows no aggregation after such a join in a streaming plan, so each
micro-batch's pairs are summed per result key in ``foreachBatch`` and merged
into a *result table*: a folder of versions, version ``n`` being version
``n - 1`` plus the sums of micro-batch ``n``.  A replayed micro-batch rewrites
its own version from the previous one, so a restart after a failure neither
loses nor double-counts rows.  Readers take the newest finished version.

Everything runs in the JVM: the join, the dedup state and the merges are
DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.orders import (
    DELIVERED_AT,
    PURCHASED,
    days_late,
    is_delivered,
    is_late,
    is_revenue_order,
)
from marketlens.functions.period import Period, as_period
from marketlens.plans.delivery import DEFAULT_MIN_ROWS, lateness_measures
from marketlens.sources.dataset import list_entries, remove_path
from marketlens.sources.io import write_parquet

VERSION_PREFIX = "version="
MONEY_SUM = "decimal(38,2)"


@dataclass(frozen=True)
class LiveTable:
    """A stream of pair rows and how to sum them into a result table."""

    pairs: DataFrame
    keys: tuple[str, ...]
    sums: tuple[str, ...]
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def start(self, result_dir: str, checkpoint_dir: str, query_name: str | None = None,
              trigger: dict | None = None) -> StreamingQuery:
        """Run the stream, keeping the summed result current under ``result_dir``."""

        written: list[int] = []

        def publish(batch: DataFrame, batch_id: int) -> None:
            rows = self.prepare(batch) if self.prepare else batch
            merge_batch(rows, batch_id, result_dir, self.keys, self.sums)
            written.append(batch_id)
            # A replay of this batch would start from the version before it, so
            # keep that one; older versions written by this run are dropped.
            for old in [n for n in written if n < batch_id - 1]:
                remove_path(batch.sparkSession, version_path(result_dir, old))
                written.remove(old)

        writer = (
            self.pairs.writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(publish)
        )
        if query_name:
            writer = writer.queryName(query_name)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()


def version_path(result_dir: str, batch_id: int) -> str:
    return f"{result_dir}/{VERSION_PREFIX}{batch_id:012d}"


def _versions(spark: SparkSession, result_dir: str) -> list[tuple[int, str]]:
    try:
        names = list_entries(spark, result_dir)
    except FileNotFoundError:
        return []
    found = []
    for name in names:
        if name.startswith(VERSION_PREFIX):
            path = f"{result_dir}/{name}"
            if "_SUCCESS" in list_entries(spark, path):
                found.append((int(name[len(VERSION_PREFIX):]), path))
    return sorted(found)


def merge_batch(rows: DataFrame, batch_id: int, result_dir: str, keys: Sequence[str],
                sums: Sequence[str]) -> None:
    """Write version ``batch_id``: the newest earlier version plus ``rows`` summed."""
    spark = rows.sparkSession
    summed = [F.sum(c).alias(c) for c in sums]
    merged = rows.groupBy(*keys).agg(*summed)
    earlier = [path for n, path in _versions(spark, result_dir) if n < batch_id]
    if earlier:
        previous = spark.read.parquet(earlier[-1])
        merged = previous.unionByName(merged).groupBy(*keys).agg(*summed)
    write_parquet(merged, version_path(result_dir, batch_id))


def read_result_table(spark: SparkSession, result_dir: str) -> DataFrame:
    """The newest finished version of a result table."""
    versions = _versions(spark, result_dir)
    if not versions:
        raise FileNotFoundError(f"no finished version under {result_dir}")
    return spark.read.parquet(versions[-1][1])


def _money(col) -> F.Column:
    return F.coalesce(col, F.lit(0)).cast(MONEY_SUM)


def _priced(col) -> F.Column:
    return F.when(col.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")


def _revenue() -> F.Column:
    """Exact revenue; NULL when no joined row had a price."""
    return F.when(F.col("priced") > 0, F.col("revenue").cast("decimal(28,2)"))


# -- per-product revenue

def product_revenue_live(orders: DataFrame, items: DataFrame,
                         period: Period | None = None) -> LiveTable:
    """Item revenue and item rows per product over revenue-counting orders."""
    kept = orders.where(is_revenue_order() & as_period(period).contains(PURCHASED))
    pairs = items.select("order_id", "product_id", "price").join(
        kept.select("order_id"), on="order_id"
    ).select(
        "product_id",
        F.lit(1).cast("long").alias("pairs"),
        _priced(F.col("price")).alias("priced"),
        _money(F.col("price")).alias("revenue"),
    )
    return LiveTable(pairs, ("product_id",), ("pairs", "priced", "revenue"))


def product_revenue_view(totals: DataFrame) -> DataFrame:
    return totals.select("product_id", _revenue().alias("total_revenue"),
                         F.col("pairs").alias("items_sold"))


# -- daily revenue in one-day event-time windows

def daily_revenue_live(orders: DataFrame, items: DataFrame,
                       period: Period | None = None) -> LiveTable:
    """Orders, item rows and revenue per one-day window of purchase time.

    Two branches share one query: the pairs give item rows and revenue; the
    same join over orders and items each deduplicated on ``order_id`` gives one
    row per order that has an item, which counts distinct orders exactly.
    """
    kept = orders.where(is_revenue_order() & as_period(period).contains(PURCHASED))
    pairs = items.select("order_id", "price").join(
        kept.select("order_id", PURCHASED), on="order_id"
    ).select(
        PURCHASED,
        F.lit(0).cast("long").alias("orders"),
        F.lit(1).cast("long").alias("pairs"),
        _priced(F.col("price")).alias("priced"),
        _money(F.col("price")).alias("revenue"),
    )
    firsts = items.select("order_id").dropDuplicates(["order_id"]).join(
        kept.select("order_id", PURCHASED).dropDuplicates(["order_id"]), on="order_id"
    ).select(
        PURCHASED,
        F.lit(1).cast("long").alias("orders"),
        F.lit(0).cast("long").alias("pairs"),
        F.lit(0).cast("long").alias("priced"),
        F.lit(0).cast(MONEY_SUM).alias("revenue"),
    )

    def by_day(rows: DataFrame) -> DataFrame:
        return rows.withColumn("day", F.window(PURCHASED, "1 day"))

    return LiveTable(pairs.unionByName(firsts), ("day",), ("orders", "pairs", "priced", "revenue"),
                     by_day)


def daily_revenue_view(totals: DataFrame) -> DataFrame:
    return totals.select(
        F.to_date(F.col("day.start")).alias("purchase_date"),
        "orders",
        F.col("pairs").alias("item_rows"),
        _revenue().alias("revenue"),
    )


# -- route lateness

def _event_time(time: str) -> F.Column:
    """A row's time for the watermark.

    A time after the clock is a typing error that would push the watermark past every real
    row, so it counts as the clock's time; so does a missing one.
    """
    return F.least(F.coalesce(F.col(time).cast("timestamp"), F.current_timestamp()), F.current_timestamp())


def route_lateness_live(orders: DataFrame, items: DataFrame, customers: DataFrame,
                        sellers: DataFrame, period: Period | None = None,
                        max_lateness: str | None = None) -> LiveTable:
    """Sums behind the lateness measures per seller-state to customer-state route.

    ``customers`` and ``sellers`` are tables joined to the streams as they pass.

    ``max_lateness``, an interval such as ``"90 days"``, is how far a row's time (an order's
    delivery, an item's shipping deadline) may lie behind the latest time seen in either
    stream.  Rows within it always count, in any order of arrival; older ones may not.  Two
    such rows are never further apart than that, so pairs further apart are not looked for,
    and Spark drops a waiting row once no row that may still arrive can pair with it.
    """
    kept = orders.where(is_delivered() & F.col(DELIVERED_AT).isNotNull()
                        & as_period(period).contains(PURCHASED))
    shipped = items.select("order_id", "seller_id", "shipping_limit_date")
    together = F.col("ordered.order_id") == F.col("shipped.order_id")
    if max_lateness:
        kept = kept.withColumn("order_time", _event_time(DELIVERED_AT)).withWatermark("order_time", max_lateness)
        shipped = shipped.withColumn("item_time", _event_time("shipping_limit_date")).withWatermark(
            "item_time", max_lateness)
        apart = F.expr(f"INTERVAL {max_lateness}")
        together &= F.col("item_time").between(F.col("order_time") - apart, F.col("order_time") + apart)
    kept = kept.join(customers.select("customer_id", F.col("customer_state").alias("destination")),
                     on="customer_id").select(
        "order_id", "destination", days_late().alias("days"), is_late().alias("late"),
        *(["order_time"] if max_lateness else []))
    shipped = shipped.drop("shipping_limit_date").join(
        sellers.select("seller_id", F.col("seller_state").alias("origin")), on="seller_id"
    )
    pairs = shipped.alias("shipped").join(kept.alias("ordered"), together).select(
        "origin",
        "destination",
        F.lit(1).cast("long").alias("rows"),
        _priced(F.col("days")).alias("dated_rows"),
        F.col("days").cast("long").alias("days_sum"),
        F.when(F.col("late"), 1).otherwise(0).cast("long").alias("late_rows"),
    )
    return LiveTable(pairs, ("origin", "destination"),
                     ("rows", "dated_rows", "days_sum", "late_rows"))


def route_lateness_view(totals: DataFrame, min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    return lateness_measures(totals, ["origin", "destination"], min_rows)
