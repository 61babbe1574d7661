"""Staging: validation, version ranking and bulk corrections.

Only orders are deduplicated; the other feeds are filtered and keep repeated
rows and ids, which multiply downstream fact rows exactly as the data says.
Strings are compared exactly: nothing is trimmed or case-folded.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.rules import apply_rules, feed_rules
from platewise.operators.keys import dense_index

ORDER_KEY = ["order_id"]
ORDER_VERSION = "last_updated_timestamp"
# Columns that break ties between versions with one timestamp, ascending.
ORDER_TIES = ["customer_id", "restaurant_id", "order_date", "total_amount", "status"]


def version_order(version: str, ties: list[str], newest_null_first: bool = True) -> list[Column]:
    """Newest version first (a null version counts as newest), then ties ascending, nulls last."""
    head = F.col(version).desc_nulls_first() if newest_null_first else F.col(version).desc_nulls_last()
    return [head] + [F.col(c).asc_nulls_last() for c in ties]


def rank_versions(df: DataFrame, keys: list[str] = ORDER_KEY, version: str = ORDER_VERSION,
                  ties: list[str] = ORDER_TIES, name: str = "rn") -> DataFrame:
    """Every row plus its recency rank within its key (1 = newest).

    All null keys form one group. Identical rows take consecutive ranks.
    The window shuffles once on the key.
    """
    w = Window.partitionBy(*keys).orderBy(*version_order(version, ties))
    return df.withColumn(name, F.row_number().over(w))


def rank_versions_by_sort(df: DataFrame, keys: list[str] = ORDER_KEY,
                          version: str = ORDER_VERSION, ties: list[str] = ORDER_TIES,
                          name: str = "rn") -> DataFrame:
    """``rank_versions`` without a per-key window, for keys that may be hot.

    A window sends every row of a key to one task; if one key (all null ids,
    say) holds a large share of the rows, that task holds them all. Here the
    rows are range-partitioned by (key, version order), so a hot key spreads
    over many tasks; each row's global position comes from ``dense_index``,
    and its rank is that position minus the first position of its key (a
    partial aggregate, joined back null-safely).
    """
    order = [F.col(k).asc_nulls_first() for k in keys] + version_order(version, ties)
    indexed = dense_index(df.orderBy(*order), "_g")
    first = indexed.groupBy(*keys).agg(F.min("_g").alias("_g0"))
    first = first.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_g0")
    cond = [indexed[k].eqNullSafe(first[f"_k_{k}"]) for k in keys]
    out = indexed.join(first, cond)
    return out.select(*df.columns, (F.col("_g") - F.col("_g0") + 1).cast("int").alias(name))


def consecutive_pairs(df: DataFrame, keys: list[str], order: list[Column], value: str,
                      before: str, after: str) -> DataFrame:
    """``value`` of each row and of the row just before it within its key.

    Rows are range-sorted by (key, order) and numbered globally with
    ``dense_index``; a row's predecessor is the row with the same key and the
    previous number. The join is on (key, number), which is unique, so a key
    holding most of the rows is still spread over many tasks.
    """
    sort = [F.col(k).asc_nulls_first() for k in keys] + order
    indexed = dense_index(df.orderBy(*sort), "_g").select(*keys, value, "_g")
    prev = indexed.select(*[F.col(k).alias(f"_p_{k}") for k in keys],
                          F.col(value).alias(before), (F.col("_g") + 1).alias("_pg"))
    cond = [indexed[k].eqNullSafe(prev[f"_p_{k}"]) for k in keys] + \
        [indexed["_g"] == prev["_pg"]]
    return indexed.join(prev, cond).select(*keys, before, F.col(value).alias(after))


def keep_latest(df: DataFrame, keys: list[str] = ORDER_KEY, version: str = ORDER_VERSION,
                ties: list[str] = ORDER_TIES) -> DataFrame:
    """The newest row per key, without validation.

    ``row_number() = 1`` lets Spark insert a partial top-1 (WindowGroupLimit)
    before the shuffle, so only one row per key and map task crosses the network.
    """
    return rank_versions(df, keys, version, ties, "_rn").where("_rn = 1").drop("_rn")


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Validate, then keep the newest valid version of each order.

    Validation comes first: if the newest version is invalid, the newest valid
    one wins, and an order with no valid version vanishes.
    """
    return keep_latest(apply_rules(raw_orders, feed_rules("orders")))


def stage_customers(raw: DataFrame) -> DataFrame:
    return apply_rules(raw, feed_rules("customers"))


def stage_restaurants(raw: DataFrame) -> DataFrame:
    return apply_rules(raw, feed_rules("restaurants"))


def stage_menu_items(raw: DataFrame) -> DataFrame:
    return apply_rules(raw, feed_rules("menu_items"))


def stage_order_items(raw: DataFrame) -> DataFrame:
    return apply_rules(raw, feed_rules("order_items"))


STAGERS = {
    "orders": stage_orders,
    "customers": stage_customers,
    "restaurants": stage_restaurants,
    "menu_items": stage_menu_items,
    "order_items": stage_order_items,
}


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Overwrite columns on rows matching ``cond``; other rows are untouched.

    All assignments are evaluated on the row before the change, in one
    projection. A null condition does not match.
    """
    return df.withColumns({
        c: F.when(F.coalesce(cond, F.lit(False)), v).otherwise(F.col(c))
        for c, v in assignments.items()})


def normalized_match(column: str, match: str) -> Column:
    """``column`` with surrounding spaces removed and lower-cased equals ``match``."""
    return F.lower(F.trim(F.col(column))) == F.lit(match)
