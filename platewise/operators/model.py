"""Star schema: dimensions, the order-line fact and the published wide table.

Joins are inner equi-joins, so rejects cascade (a rejected restaurant removes
its menu items and every line that ordered them) and repeated dimension ids
multiply fact rows. The restaurant comes from the order and the cuisine from
the menu item; an item need not belong to the order's restaurant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise import schemas as S
from platewise.operators.keys import assign_keys
from platewise.operators.scd2 import scd2_initialize


def dim_customer(stage_customers: DataFrame, as_of: dt.date | str, start: int = 1) -> DataFrame:
    """First load: every staged row is a current version from ``as_of`` with a new key."""
    return assign_keys(scd2_initialize(stage_customers, as_of), "customer_sk", start) \
        .select(*S.names(S.DIM_CUSTOMER))


def dim_restaurant(stage_restaurants: DataFrame, start: int = 1) -> DataFrame:
    return assign_keys(stage_restaurants, "restaurant_sk", start) \
        .select(*S.names(S.DIM_RESTAURANT))


def dim_menu_item(stage_menu_items: DataFrame, dim_restaurant: DataFrame,
                  start: int = 1) -> DataFrame:
    """Swap the restaurant id for its surrogate key; items of unknown restaurants drop out.

    An item whose restaurant id is listed twice appears twice.
    """
    r = dim_restaurant.select("restaurant_id", "restaurant_sk")
    joined = stage_menu_items.join(r, "restaurant_id", "inner")
    return assign_keys(joined, "menu_item_sk", start).select(*S.names(S.DIM_MENU_ITEM))


def line_amounts(df: DataFrame) -> DataFrame:
    """gross = quantity * unit_price; net = gross - discount (may be negative).

    Decimal arithmetic throughout; a value that overflows decimal(12,2) raises.
    """
    gross = (F.col("quantity") * F.col("unit_price")).cast("decimal(12,2)")
    return df.withColumn("gross_amount", gross) \
             .withColumn("net_amount",
                         (F.col("gross_amount") - F.col("discount_amount")).cast("decimal(12,2)"))


def order_lines(stage_order_items: DataFrame, stage_orders: DataFrame, dim_customer: DataFrame,
                dim_restaurant: DataFrame, dim_menu_item: DataFrame) -> DataFrame:
    """Every staged line joined to its order, the current customer version, the
    order's restaurant and the item, with surrogate keys *and* business
    attributes side by side.

    The fact, the pre-publication copy and the published table are projections
    of this one result, so the joins run once. Customers and restaurants are joined
    to the orders, and items to the bare lines, before lines and orders meet. So
    once the dimensions are too large to broadcast, each line is shuffled only
    twice, and never with the names that its order brings.
    """
    lines = stage_order_items.alias("l")
    orders = stage_orders.select(
        "order_id", "customer_id", "restaurant_id", "order_date",
        F.col("status").alias("order_status")).alias("o")
    cust = dim_customer.where(F.col("is_current")).select(
        "customer_sk", "customer_id", "customer_name").alias("c")
    rest = dim_restaurant.select("restaurant_sk", "restaurant_id", "restaurant_name").alias("r")
    menu = dim_menu_item.select("menu_item_sk", "menu_item_id", "menu_item_name",
                                "cuisine").alias("m")
    placed = (orders.join(rest, F.col("o.restaurant_id") == F.col("r.restaurant_id"))
              .join(cust, F.col("o.customer_id") == F.col("c.customer_id")))
    wide = (lines.join(menu, F.col("l.menu_item_id") == F.col("m.menu_item_id"))
            .join(placed, F.col("l.order_id") == F.col("o.order_id")))
    wide = wide.select(
        "l.order_item_id", "l.order_id", "c.customer_sk", "r.restaurant_sk", "m.menu_item_sk",
        "o.order_date", "o.order_status", "c.customer_id", "c.customer_name",
        "r.restaurant_id", "r.restaurant_name", "m.menu_item_id", "m.menu_item_name",
        "m.cuisine", "l.quantity", "l.unit_price", "l.discount_amount")
    return line_amounts(wide)


def fact_order_item(lines: DataFrame, start: int = 1) -> DataFrame:
    """The fact: surrogate keys and measures, plus a new ``order_item_sk``."""
    return assign_keys(lines.select(*S.names(S.PREPUB_ORDER_ITEM)), "order_item_sk", start)


def prepub_order_item(fact: DataFrame) -> DataFrame:
    """The fact without its own key; no filter (the joined lines give the same rows)."""
    return fact.select(*S.names(S.PREPUB_ORDER_ITEM))


def pub_order_item(lines: DataFrame) -> DataFrame:
    """The published wide table: business ids and names instead of surrogate keys."""
    return lines.select(*S.names(S.PUB_ORDER_ITEM))


def publish(prepub: DataFrame, dim_customer: DataFrame, dim_restaurant: DataFrame,
            dim_menu_item: DataFrame) -> DataFrame:
    """Denormalize a stored pre-publication table by surrogate key.

    Used when facts were appended in earlier runs: the customer version is
    looked up by key with no ``is_current`` filter, so old facts keep the
    name that was current when they were loaded.
    """
    p = prepub.alias("p")
    c = dim_customer.select("customer_sk", "customer_id", "customer_name").alias("c")
    r = dim_restaurant.select("restaurant_sk", "restaurant_id", "restaurant_name").alias("r")
    m = dim_menu_item.select("menu_item_sk", "menu_item_id", "menu_item_name", "cuisine").alias("m")
    out = (p.join(c, "customer_sk").join(r, "restaurant_sk").join(m, "menu_item_sk"))
    return out.select(*S.names(S.PUB_ORDER_ITEM))
