"""The purchase period every analysis is filtered to.

Both bounds are inclusive.  A bound given as a date means midnight at the start
of that day, so an end of ``2018-01-01`` keeps an order placed at 00:00:00 on
that day and drops one placed at 09:00.  Without arguments the period runs from
2000-01-01 to 2099-12-31, which keeps every plausible purchase; a NULL purchase
time never passes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_START = "2000-01-01"
DEFAULT_END = "2099-12-31"


def parse_bound(value: str | dt.date | dt.datetime) -> dt.datetime:
    """An ISO date or timestamp as a naive datetime; a date is midnight."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if not isinstance(value, str):
        raise ValueError(f"not a date: {value!r}")
    text = value.strip()
    try:
        if len(text) == 10:
            return dt.datetime.combine(dt.date.fromisoformat(text), dt.time())
        return dt.datetime.fromisoformat(text).replace(tzinfo=None)
    except ValueError as exc:
        raise ValueError(f"not an ISO date or timestamp: {value!r}") from exc


def ntz_literal(value: dt.datetime) -> Column:
    """A constant ``timestamp_ntz`` column; folded to a literal by the optimizer."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    """Inclusive purchase-time bounds, checked when created."""

    start: dt.datetime
    end: dt.datetime

    @classmethod
    def of(cls, start: str | dt.date | None = DEFAULT_START,
           end: str | dt.date | None = DEFAULT_END) -> "Period":
        lo = parse_bound(DEFAULT_START if start is None else start)
        hi = parse_bound(DEFAULT_END if end is None else end)
        if lo > hi:
            raise ValueError(f"start {lo} is after end {hi}")
        return cls(lo, hi)

    def contains(self, ts: Column | str = "order_purchase_timestamp") -> Column:
        """True when the timestamp lies within the period; NULL never does."""
        c = F.col(ts) if isinstance(ts, str) else ts
        return c.between(ntz_literal(self.start), ntz_literal(self.end))


DEFAULT_PERIOD = Period.of()
YEAR_2017 = Period.of("2017-01-01", "2018-01-01")
YEAR_2018 = Period.of("2018-01-01", "2019-01-01")


def as_period(period: Period | tuple | None) -> Period:
    """Accept a Period, a (start, end) pair or None for the default period."""
    if period is None:
        return DEFAULT_PERIOD
    if isinstance(period, Period):
        return period
    start, end = period
    return Period.of(start, end)


def until_now(ts: Column, as_of: dt.datetime | None = None) -> Column:
    """True from 2000-01-01 to ``as_of`` (default: the current local time); NULL for NULL.

    Later purchase times are typing errors.
    """
    latest = F.localtimestamp() if as_of is None else ntz_literal(as_of)
    return ts.between(ntz_literal(DEFAULT_PERIOD.start), latest)

