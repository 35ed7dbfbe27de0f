"""Typed schemas of the shop's source tables and of its landed change log.

Every read applies one of these schemas explicitly, so a file whose physical
types drift fails loudly instead of silently changing the marts.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()
_DATE = T.DateType()
_MONEY = T.DecimalType(18, 2)
_NTZ = T.TimestampNTZType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOP_USERS = _struct(
    ("id", _LONG), ("name", _STR), ("surname", _STR), ("email", _STR), ("birthdate", _DATE)
)
SHOP_PRODUCTS = _struct(
    ("id", _LONG), ("name", _STR), ("category", _STR), ("price", _MONEY), ("description", _STR)
)
SHOP_ORDERS = _struct(
    ("id", _LONG), ("user_id", _LONG), ("order_timestamp", _NTZ), ("delivery_city", _STR)
)
ORDER_LINES = _struct(("order_id", _LONG), ("product_id", _LONG), ("quantity", _INT))
LINE_ARRIVALS = _struct(
    ("arrival_seq", _LONG), ("batch_id", _LONG), ("order_id", _LONG), ("product_id", _LONG),
    ("quantity", _INT),
)
USER_SIGNUPS = _struct(
    ("arrival_seq", _LONG), ("batch_id", _LONG), ("name", _STR), ("surname", _STR),
    ("email", _STR), ("birthdate", _DATE),
)
ORDER_CHANGES = _struct(
    ("topic", _STR), ("kafka_partition", _INT), ("kafka_offset", _LONG), ("msg_key", _STR),
    ("msg_value", _STR), ("msg_timestamp", _TS),
)

# The four operational tables the marts are built from.
SOURCE_TABLES = ("shop_users", "shop_products", "shop_orders", "order_lines")

SCHEMAS: dict[str, T.StructType] = {
    "shop_users": SHOP_USERS,
    "shop_products": SHOP_PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "line_arrivals": LINE_ARRIVALS,
    "user_signups": USER_SIGNUPS,
    "order_changes": ORDER_CHANGES,
}


def ddl(schema: T.StructType) -> str:
    """Column list in Spark SQL DDL, e.g. ``id bigint, name string``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
