"""Declared schemas of the nine marketplace tables.

Each table is read with the types it is stored with (``STORED``); money
columns are then cast to exact two-decimal amounts (``MONEY``).  Summing
doubles gives results that depend on how rows are split over tasks, which would
move ties, ranks and tier boundaries; decimals do not.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY_TYPE = T.DecimalType(18, 2)

_S = T.StringType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Table name -> the schema it is stored with.
STORED: dict[str, T.StructType] = {
    "shop_orders": _struct(
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("order_purchase_timestamp", _TS),
        ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS),
        ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS),
    ),
    "order_items": _struct(
        ("order_id", _S),
        ("order_item_id", _I),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _TS),
        ("price", _D),
        ("freight_value", _D),
    ),
    "order_payments": _struct(
        ("order_id", _S),
        ("payment_sequential", _I),
        ("payment_type", _S),
        ("payment_installments", _I),
        ("payment_value", _D),
    ),
    "customers": _struct(
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _I),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    "sellers": _struct(
        ("seller_id", _S),
        ("seller_zip_code_prefix", _I),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
    "products": _struct(
        ("product_id", _S),
        ("product_category_name", _S),
        ("product_name_length", _I),
        ("product_description_length", _I),
        ("product_photos_qty", _I),
        ("product_weight_g", _I),
        ("product_length_cm", _I),
        ("product_height_cm", _I),
        ("product_width_cm", _I),
    ),
    "order_reviews": _struct(
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _I),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _TS),
        ("review_answer_timestamp", _TS),
    ),
    "geolocation": _struct(
        ("geolocation_zip_code_prefix", _I),
        ("geolocation_lat", _D),
        ("geolocation_lng", _D),
        ("geolocation_city", _S),
        ("geolocation_state", _S),
    ),
    "product_category_name_translation": _struct(
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ),
}

# Money columns per table, cast to MONEY_TYPE on load.
MONEY: dict[str, tuple[str, ...]] = {
    "order_items": ("price", "freight_value"),
    "order_payments": ("payment_value",),
}

# The nine tables a complete dataset holds, in the order checks report them.
EXPECTED_TABLES: tuple[str, ...] = (
    "customers",
    "geolocation",
    "order_items",
    "order_payments",
    "order_reviews",
    "shop_orders",
    "products",
    "sellers",
    "product_category_name_translation",
)

# Tables without which no analysis can run.
CORE_TABLES: tuple[str, ...] = ("shop_orders", "order_items", "customers")


def typed_schema(name: str) -> T.StructType:
    """The schema a loaded table has: stored types, money as decimal."""
    money = set(MONEY.get(name, ()))
    return T.StructType(
        [
            T.StructField(f.name, MONEY_TYPE if f.name in money else f.dataType, True)
            for f in STORED[name].fields
        ]
    )
