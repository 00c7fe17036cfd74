"""Order-level predicates and measures shared by the analyses.

Status text is compared exactly as stored: ``Delivered`` or ``delivered `` is
not ``delivered``.  A NULL status fails both rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses whose orders do not count as revenue.
NON_REVENUE_STATUSES = ("canceled", "unavailable", "invoiced")
DELIVERED = "delivered"

STATUS = "order_status"
PURCHASED = "order_purchase_timestamp"
ESTIMATED = "order_estimated_delivery_date"
DELIVERED_AT = "order_delivered_customer_date"


def is_revenue_order(status: str = STATUS) -> Column:
    """Orders that count as revenue: any status but the three excluded, not NULL."""
    c = F.col(status)
    return c.isNotNull() & ~c.isin(*NON_REVENUE_STATUSES)


def is_delivered(status: str = STATUS) -> Column:
    return F.col(status) == F.lit(DELIVERED)


def days_late(delivered: str = DELIVERED_AT, estimated: str = ESTIMATED) -> Column:
    """Signed calendar days from the estimate's date to the delivery's date.

    Counts day boundaries, not elapsed time: a delivery at 01:00 against an
    estimate at 23:00 the day before is one day late.  NULL if either is NULL.
    """
    return F.datediff(F.to_date(F.col(delivered)), F.to_date(F.col(estimated)))


def is_late(delivered: str = DELIVERED_AT, estimated: str = ESTIMATED) -> Column:
    """Delivered strictly after the estimate, comparing full timestamps.

    A NULL estimate (or delivery) is not late.
    """
    return F.coalesce(F.col(delivered) > F.col(estimated), F.lit(False))


def month_of(ts: str = PURCHASED) -> Column:
    """``YYYY-MM`` of a timestamp."""
    return F.date_format(F.col(ts), "yyyy-MM")


def round_ratio_half_up(num: Column, den: Column, scale: int = 1) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, exactly.

    Both arguments are integral counts or sums; the rounding is done in integer
    arithmetic, so a mean of exactly x.x5 always rounds away from zero, which
    rounding the nearest double cannot promise.  NULL when ``den`` is 0 or NULL.
    """
    factor = 10 ** scale
    n = num.cast("long")
    d = den.cast("long")
    # floor((2*factor*|n| + d) / (2*d)) in exact long arithmetic.
    a = F.abs(n) * (2 * factor) + d
    b = d * 2
    magnitude = ((a - a % b) / b).cast("long")
    rounded = F.signum(n) * magnitude / F.lit(float(factor))
    return F.when(d > 0, rounded.cast("double") + F.lit(0.0))
