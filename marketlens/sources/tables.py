"""Tables held as DataFrames, for data that is already loaded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from marketlens.sources.dataset import MissingTableError


class Tables:
    """Named DataFrames with the same interface as a stored ``Dataset``.

    The frames must already have the typed schema (money as decimal).
    """

    def __init__(self, frames: Mapping[str, DataFrame]):
        self._frames = dict(frames)

    @property
    def spark(self):
        return next(iter(self._frames.values())).sparkSession

    @property
    def table_names(self) -> tuple[str, ...]:
        return tuple(sorted(self._frames))

    def has(self, name: str) -> bool:
        return name in self._frames

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            raise MissingTableError(f"table {name!r} is missing")
        return self._frames[name]

    stored = table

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
