"""When a seller's deliveries became lastingly later or earlier.

A seller's deliveries, in the order of purchase, are cut where the mean delay before and after
differs most for its spread, and both parts again, until no cut is clear enough.  Only sums
per purchase day are needed for that, so a seller is never more than one row per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.orders import ESTIMATED, PURCHASED, days_late
from marketlens.functions.period import until_now
from marketlens.plans import facts

TOLERANCE = 1e-9


def _cut(n: np.ndarray, total: np.ndarray, squares: np.ndarray, least: int, clear: float) -> int | None:
    """The day before which a stretch is cut, from its counts, sums and sums of squares per day."""
    count, whole = n.sum(), total.sum()
    spread = np.sqrt(max(count * squares.sum() - whole**2, 0)) / count
    a, left = np.cumsum(n)[:-1], np.cumsum(total)[:-1]
    b = count - a
    fits = (a >= least) & (b >= least)
    if not spread or not fits.any():
        return None
    a, left, b, at = a[fits], left[fits], b[fits], np.flatnonzero(fits) + 1
    score = np.abs(left / a - (whole - left) / b) * np.sqrt(a * b / count) / spread
    best = score.max()
    return int(at[score >= best - TOLERANCE][0]) if best > clear + TOLERANCE else None


def _stretches(n: np.ndarray, total: np.ndarray, squares: np.ndarray, least: int, clear: float) -> Iterator[slice]:
    """The final stretches of days, in order."""
    open_ = [(0, len(n))]
    while open_:
        start, end = open_.pop()
        part = slice(start, end)
        at = _cut(n[part], total[part], squares[part], least, clear)
        if at is None:
            yield part
        else:
            open_ += [(start + at, end), (start, start + at)]


def seller_lateness_shifts(tables, min_deliveries: int = 21, clear: float = 3.0,
                           as_of: dt.datetime | None = None) -> DataFrame:
    """One row per seller and stretch of steady delay, with the shift from the stretch before.

    A delivery is one order of one seller.  Sellers and parts of a stretch need ``min_deliveries``.
    ``clear`` is how many standard errors apart the means on both sides of a cut must be.
    """
    orders = facts.completed_deliveries(tables).where(F.col(ESTIMATED).isNotNull() & until_now(F.col(PURCHASED), as_of))
    orders = orders.dropDuplicates(["order_id"]).select(
        "order_id", F.to_date(PURCHASED).alias("day"), days_late().cast("long").alias("days"))
    known = tables.sellers().select("seller_id").distinct()
    sold = tables.items().select("order_id", "seller_id").repartition("order_id").distinct()
    daily = sold.join(orders, "order_id").groupBy("seller_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("days").alias("total"), F.sum(F.col("days") * F.col("days")).alias("squares"))

    def cut(seller: pa.Table) -> pa.Table:
        seller = seller.sort_by("day")
        n, total, squares = (seller.column(c).to_numpy().astype(np.int64) for c in ("n", "total", "squares"))
        rows, before = [], None
        if n.sum() >= min_deliveries:
            for part in _stretches(n, total, squares, min_deliveries, clear):
                mean = total[part].sum() / n[part].sum()
                days = seller.column("day")
                rows.append((seller.column("seller_id")[0].as_py(), days[part.start].as_py(), days[part.stop - 1].as_py(),
                             int(n[part].sum()), mean, None if before is None else mean - before))
                before = mean
        return pa.Table.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    schema = pa.schema([("seller_id", pa.string()), ("from_date", pa.date32()), ("to_date", pa.date32()),
                        ("deliveries", pa.int64()), ("avg_days_late", pa.float64()), ("shift_days", pa.float64())])
    return daily.join(known, "seller_id").groupBy("seller_id").applyInArrow(
        cut, "seller_id string, from_date date, to_date date, deliveries long, avg_days_late double, shift_days double")
