"""Column expressions: the purchase period, status rules and delivery measures."""

from marketlens.functions.orders import (
    days_late,
    is_delivered,
    is_late,
    is_revenue_order,
    month_of,
    round_ratio_half_up,
)
from marketlens.functions.period import DEFAULT_PERIOD, YEAR_2017, YEAR_2018, Period, as_period

__all__ = [
    "DEFAULT_PERIOD",
    "YEAR_2017",
    "YEAR_2018",
    "Period",
    "as_period",
    "days_late",
    "is_delivered",
    "is_late",
    "is_revenue_order",
    "month_of",
    "round_ratio_half_up",
]
