"""Declared schemas of every warehouse table.

Feeds are read with these schemas and bound by position; nothing is inferred.
Money is ``decimal(10,2)``, line amounts ``decimal(12,2)``, ratings
``decimal(3,1)`` and quantities ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import types as T

OPEN_END = "9999-12-31"  # effective_end_date of a current history version

_SIMPLE = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "integer": T.IntegerType(), "double": T.DoubleType(), "boolean": T.BooleanType(),
    "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
}


def data_type(text: str) -> T.DataType:
    """A flat Spark type from its SQL name, e.g. ``decimal(10,2)``; no session needed."""
    text = text.strip().lower()
    if text.startswith("decimal("):
        p, s = text[len("decimal("):-1].split(",")
        return T.DecimalType(int(p), int(s))
    return _SIMPLE[text]


def ddl(text: str) -> T.StructType:
    """A flat schema from ``"name type, name type, ..."`` (commas inside types allowed)."""
    fields, depth, cur = [], 0, ""
    for ch in text + ",":
        if ch == "," and depth == 0:
            name, type_ = cur.strip().split(None, 1)
            fields.append(T.StructField(name, data_type(type_), True))
            cur = ""
            continue
        depth += ch == "("
        depth -= ch == ")"
        cur += ch
    return T.StructType(fields)

CUSTOMERS = ddl(
    "customer_id string, customer_name string, city string")
RESTAURANTS = ddl(
    "restaurant_id string, restaurant_name string, cuisine string, city string, "
    "rating decimal(3,1)")
MENU_ITEMS = ddl(
    "menu_item_id string, menu_item_name string, restaurant_id string, cuisine string, "
    "price decimal(10,2)")
ORDERS = ddl(
    "order_id string, customer_id string, restaurant_id string, order_date date, "
    "total_amount decimal(10,2), status string, last_updated_timestamp timestamp_ntz")
ORDER_ITEMS = ddl(
    "order_item_id string, order_id string, menu_item_id string, quantity bigint, "
    "unit_price decimal(10,2), discount_amount decimal(10,2)")
CUSTOMER_SNAPSHOTS = ddl(
    "snapshot_date date, customer_id string, customer_name string, city string")
LANDED_LINES = ddl(
    "file_name string, landed_at timestamp_ntz, line_no bigint, line string")

# The five feeds by the name used in landing paths and reports.
FEEDS: dict[str, T.StructType] = {
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "customers": CUSTOMERS,
    "restaurants": RESTAURANTS,
    "menu_items": MENU_ITEMS,
}

DIM_CUSTOMER = ddl(
    "customer_sk bigint, customer_id string, customer_name string, city string, "
    "effective_start_date date, effective_end_date date, is_current boolean")
DIM_RESTAURANT = ddl(
    "restaurant_sk bigint, restaurant_id string, restaurant_name string, cuisine string, "
    "city string, rating decimal(3,1)")
DIM_MENU_ITEM = ddl(
    "menu_item_sk bigint, menu_item_id string, menu_item_name string, restaurant_sk bigint, "
    "cuisine string, price decimal(10,2)")
FACT_ORDER_ITEM = ddl(
    "order_item_sk bigint, order_item_id string, order_id string, customer_sk bigint, "
    "restaurant_sk bigint, menu_item_sk bigint, order_date date, order_status string, "
    "quantity bigint, unit_price decimal(10,2), discount_amount decimal(10,2), "
    "gross_amount decimal(12,2), net_amount decimal(12,2)")
PREPUB_ORDER_ITEM = T.StructType(FACT_ORDER_ITEM.fields[1:])
PUB_ORDER_ITEM = ddl(
    "order_item_id string, order_id string, order_date date, order_status string, "
    "customer_id string, customer_name string, restaurant_id string, restaurant_name string, "
    "menu_item_id string, menu_item_name string, cuisine string, quantity bigint, "
    "unit_price decimal(10,2), discount_amount decimal(10,2), gross_amount decimal(12,2), "
    "net_amount decimal(12,2)")


def with_field(schema: T.StructType, name: str, type_: str) -> T.StructType:
    """A copy of ``schema`` with one more nullable column (``StructType.add`` mutates)."""
    return T.StructType(list(schema.fields) + [T.StructField(name, data_type(type_), True)])


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
