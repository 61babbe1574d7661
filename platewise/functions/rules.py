"""Validation rules shared by staging and the rejection report.

A rule is a name and a Column that is true when a row *breaks* it. Null
handling follows SQL: ``total_amount < 0`` is null for a null total, so a null
value breaks only its ``null_<column>`` rule. A row is staged when it breaks no
rule.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    broken: Column


def not_null_rules(columns: list[str]) -> list[Rule]:
    return [Rule(f"null_{c}", F.col(c).isNull()) for c in columns]


def passes(rules: list[Rule]) -> Column:
    """True when no rule is broken; a rule whose test is null is not broken."""
    return reduce(lambda a, b: a & b, [~F.coalesce(r.broken, F.lit(False)) for r in rules])


def apply_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Keep the rows that break no rule. The filter is pushed into the scan."""
    return df.where(passes(rules))


def broken_rules(df: DataFrame, rules: list[Rule], name: str = "rule") -> DataFrame:
    """One row per (input row, rule it breaks), with the rule name in ``name``."""
    tagged = F.filter(
        F.array(*[F.when(F.coalesce(r.broken, F.lit(False)), F.lit(r.name)) for r in rules]),
        lambda x: x.isNotNull())
    return df.withColumn(name, F.explode(tagged))


# Required (non-null) columns of each feed, in feed column order.
REQUIRED: dict[str, list[str]] = {
    "orders": ["order_id", "customer_id", "restaurant_id", "order_date", "total_amount",
               "status", "last_updated_timestamp"],
    "customers": ["customer_id", "customer_name", "city"],
    "restaurants": ["restaurant_id", "restaurant_name", "cuisine", "city", "rating"],
    "menu_items": ["menu_item_id", "menu_item_name", "restaurant_id", "cuisine", "price"],
    "order_items": ["order_item_id", "order_id", "menu_item_id", "quantity", "unit_price",
                    "discount_amount"],
}


def _value_rules(feed: str) -> list[Rule]:
    c = F.col
    return {
        "orders": [Rule("negative_total", c("total_amount") < 0)],
        "customers": [],
        "restaurants": [Rule("rating_out_of_range", ~c("rating").between(0, 5))],
        "menu_items": [Rule("price_not_positive", c("price") <= 0)],
        "order_items": [Rule("quantity_not_positive", c("quantity") <= 0),
                        Rule("unit_price_not_positive", c("unit_price") <= 0),
                        Rule("negative_discount", c("discount_amount") < 0)],
    }[feed]


def feed_rules(feed: str) -> list[Rule]:
    """Staging rules of one feed: its required columns, then its value rules."""
    return not_null_rules(REQUIRED[feed]) + _value_rules(feed)
