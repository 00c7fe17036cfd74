"""Streaming versions of the revenue and lateness analyses."""

from marketlens.streaming.live import (
    LiveTable,
    daily_revenue_live,
    daily_revenue_view,
    merge_batch,
    product_revenue_live,
    product_revenue_view,
    read_result_table,
    route_lateness_live,
    route_lateness_view,
)

__all__ = [
    "LiveTable",
    "daily_revenue_live",
    "daily_revenue_view",
    "merge_batch",
    "product_revenue_live",
    "product_revenue_view",
    "read_result_table",
    "route_lateness_live",
    "route_lateness_view",
]
