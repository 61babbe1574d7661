"""Data-quality checks and feed profiling.

Violation checks return the offending rows, so an empty result passes. They
are independent read-only queries over stored tables and never block
publication.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.rules import feed_rules, broken_rules


def duplicates(df: DataFrame, key: str, name: str = "row_count") -> DataFrame:
    """Key values held by more than one row, with their row count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """The key of every fact row matching no dimension row, nulls included."""
    return fact.select(key).join(dim.select(key), key, "left_anti")


CRITICAL = ["order_item_id", "order_id", "customer_sk", "restaurant_sk", "menu_item_sk",
            "order_date"]


def critical_nulls(fact: DataFrame, columns: list[str] = CRITICAL) -> DataFrame:
    return fact.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))


def amount_mismatches(fact: DataFrame) -> DataFrame:
    """Rows whose gross differs from quantity * price, or net from stored gross - discount.

    Plain ``!=``: a comparison with a null is unknown and does not flag the row.
    """
    gross_bad = F.col("gross_amount") != F.col("quantity") * F.col("unit_price")
    net_bad = F.col("net_amount") != F.col("gross_amount") - F.col("discount_amount")
    return fact.where(gross_bad | net_bad)


def inverted_ranges(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("effective_end_date") < F.col("effective_start_date"))


def multiple_current(dim: DataFrame, key: str = "customer_id") -> DataFrame:
    return duplicates(dim.where(F.col("is_current")), key, "current_record_count")


def layer_counts(fact: DataFrame, prepub: DataFrame, pub: DataFrame) -> DataFrame:
    """One row with the three row counts side by side, as scalar subqueries."""
    counts = {"fact_count": fact, "prepub_count": prepub, "pub_count": pub}
    return fact.sparkSession.range(1).select(
        *[df.agg(F.count(F.lit(1))).scalar().alias(name) for name, df in counts.items()])


def scorecard(checks: dict[str, DataFrame]) -> DataFrame:
    """Rows returned by each check, and whether it passed, as one table.

    Every check is reduced to a one-row count before the union, so the job
    runs them side by side and nothing but the counts is kept.
    """
    counts = [df.agg(F.count(F.lit(1)).alias("violations"))
              .select(F.lit(name).alias("check_name"), "violations")
              for name, df in checks.items()]
    out = reduce(DataFrame.unionByName, counts)
    return out.withColumn("passed", F.col("violations") == 0)


def rejected_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Every (raw row, broken staging rule) pair, tagged with its feed.

    Rows keep their values as a JSON text so all feeds fit one table.
    """
    parts = []
    for feed, df in raw.items():
        tagged = broken_rules(df, feed_rules(feed))
        parts.append(tagged.select(F.lit(feed).alias("feed"), "rule",
                                   F.to_json(F.struct(*df.columns)).alias("row_json")))
    return reduce(DataFrame.unionByName, parts)


def rejected_rows_by_rule(rejected: DataFrame) -> DataFrame:
    return (rejected.groupBy("feed", "rule").agg(F.count(F.lit(1)).alias("rejected_rows"))
            .orderBy("feed", "rule"))


def repeated_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Total, distinct and repeated rows per table (nulls in a column compare equal).

    Rows are grouped on all columns with a map-side partial count, so only one
    row per distinct value and task is shuffled.
    """
    parts = []
    for name, df in tables.items():
        per = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per.agg(F.sum("_n").cast("long").alias("total_rows"),
                             F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), "total_rows", "distinct_rows"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("total_rows", F.coalesce("total_rows", F.lit(0)).cast("long")) \
        .withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))


def duplicate_business_keys(staged: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Business ids held by more than one staged row, and how many distinct rows they hold."""
    parts = []
    for feed, (df, key) in staged.items():
        per = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        agg = (per.groupBy(key).agg(F.sum("_n").cast("long").alias("row_count"),
                                    F.count(F.lit(1)).alias("distinct_versions"))
               .where(F.col("row_count") > 1))
        parts.append(agg.select(F.lit(feed).alias("feed"), F.col(key).alias("business_id"),
                                "row_count", "distinct_versions"))
    return reduce(DataFrame.unionByName, parts)


def layer_loss(raw_items: DataFrame, stage_items: DataFrame, stage_orders: DataFrame,
               dim_customer: DataFrame, dim_restaurant: DataFrame,
               dim_menu_item: DataFrame) -> DataFrame:
    """Line counts after each step from raw lines to the published table.

    Lines are counted per order and item, then pass one chain of left joins with the
    number of matches at each step; a single aggregate sums them up.
    """
    one = F.lit(1)
    lines = stage_items.groupBy("order_id", "menu_item_id").agg(F.count(one).alias("staged"))
    # Staged orders are unique per order_id, the other ids can be listed repeatedly.
    orders = stage_orders.select("order_id", "customer_id", "restaurant_id", one.alias("_orders"))
    found = lines.join(orders, "order_id", "left")
    steps = [("with_order", "_orders")]
    for step, dim, key in (("with_customer", dim_customer.where(F.col("is_current")), "customer_id"),
                           ("with_restaurant", dim_restaurant, "restaurant_id"), ("published", dim_menu_item, "menu_item_id")):
        found = found.join(dim.groupBy(key).agg(F.count(one).alias(f"_{step}")), key, "left")
        steps.append((step, f"_{step}"))
    sums, left = [F.sum("staged").alias("staged")], F.col("staged")
    for step, matches in steps:
        left = left * F.coalesce(matches, F.lit(0))
        sums.append(F.sum(left).alias(step))
    totals = found.agg(*sums).select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("step"), F.coalesce(name, F.lit(0)).cast("long").alias("line_rows"))
        for name in ("staged", *[step for step, _ in steps])])).alias("s")).select("s.*")
    return raw_items.agg(F.count(one).alias("line_rows")).select(F.lit("raw").alias("step"), "line_rows").unionByName(totals)
