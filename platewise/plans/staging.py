"""Staging, dimension and profiling jobs over the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise import schemas as S
from platewise.operators import cleanse, model, quality
from platewise.operators.keys import assign_keys
from platewise.plans.warehouse import (DEFAULT_AS_OF, PUBLISHED_ROWS_SQL, STAGED_SQL, built,
                                        warehouse_for)
from platewise.sources.tables import conform, read_raw, read_table


def stage_orders(spark: SparkSession, inputs: str) -> DataFrame:
    """Validated orders, newest valid version per order (stored by the build)."""
    return built(spark, inputs)["stage_orders"]


def stage_customers(spark: SparkSession, inputs: str) -> DataFrame:
    return built(spark, inputs)["stage_customers"]


def stage_restaurants(spark: SparkSession, inputs: str) -> DataFrame:
    return built(spark, inputs)["stage_restaurants"]


def stage_menu_items(spark: SparkSession, inputs: str) -> DataFrame:
    return built(spark, inputs)["stage_menu_items"]


def stage_order_items(spark: SparkSession, inputs: str) -> DataFrame:
    return built(spark, inputs)["stage_order_items"]


def dim_customer_initial(spark: SparkSession, inputs: str) -> DataFrame:
    return built(spark, inputs, DEFAULT_AS_OF)["dim_customer"]


def dim_restaurant(spark: SparkSession, inputs: str) -> DataFrame:
    return built(spark, inputs)["dim_restaurant"]


def dim_menu_item(spark: SparkSession, inputs: str) -> DataFrame:
    return built(spark, inputs)["dim_menu_item"]


def fact_order_item(spark: SparkSession, inputs: str) -> DataFrame:
    return built(spark, inputs)["fact_order_item"]


def _raw_loader(feed: str):
    def job(spark: SparkSession, inputs: str) -> DataFrame:
        """Bulk-load one raw feed: conform it to its declared schema and store it."""
        wh = warehouse_for(spark, inputs, "raw", feed, tables=(f"raw_{feed}",))
        if not wh.has("raw", feed):
            append_typed(wh, read_table(spark, inputs, f"raw_{feed}"), "raw", feed,
                         S.FEEDS[feed], "initial")
        return wh.read("raw", feed).select(*S.names(S.FEEDS[feed]))
    job.__name__ = f"raw_{feed}"
    return job


raw_orders = _raw_loader("orders")
raw_customers = _raw_loader("customers")
raw_restaurants = _raw_loader("restaurants")
raw_menu_items = _raw_loader("menu_items")
raw_order_items = _raw_loader("order_items")


def append_typed(wh, df: DataFrame, layer: str, table: str, schema, batch: str) -> None:
    """Append ``df`` to a declared table, cast to its column types, as one batch.

    The batch lands in its own ``load=<batch>`` folder, so appending the same
    batch again replaces it instead of doubling it.
    """
    (conform(df, schema).withColumn("load", F.lit(batch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load")
     .parquet(wh.path(layer, table)))
    wh.complete(layer, table)


def line_amounts(spark: SparkSession, inputs: str) -> DataFrame:
    """Staged order lines with gross and net amounts."""
    return model.line_amounts(built(spark, inputs)["stage_order_items"])


def prepub_order_item(spark: SparkSession, inputs: str) -> DataFrame:
    return built(spark, inputs)["prepub_order_item"]


def pub_order_item(spark: SparkSession, inputs: str) -> DataFrame:
    """Republish the stored pre-publication table by surrogate key.

    Each line's customer, restaurant and item attributes are looked up by key,
    with no current-version filter, so lines appended in earlier loads keep
    the names that were current when they were loaded.
    """
    b = built(spark, inputs)
    return model.publish(b["prepub_order_item"], b["dim_customer"], b["dim_restaurant"],
                         b["dim_menu_item"])


def rank_order_versions(spark: SparkSession, inputs: str) -> DataFrame:
    """Every raw order version with its recency rank, sorted by order and rank.

    Ranked by a distributed sort rather than a per-order window, so a hot
    order id (or the group of all null ids) never lands in a single task.
    """
    raw = read_table(spark, inputs, "raw_orders", S.ORDERS)
    ranked = cleanse.rank_versions_by_sort(raw)
    return ranked.withColumn("rn", F.col("rn").cast("int")).orderBy(
        F.col("order_id").asc_nulls_first(), "rn")


def latest_orders(spark: SparkSession, inputs: str) -> DataFrame:
    return cleanse.keep_latest(read_table(spark, inputs, "raw_orders", S.ORDERS))


def rejected_rows_by_rule(spark: SparkSession, inputs: str) -> DataFrame:
    """Store every (rejected row, broken rule) in a quarantine table, then count them."""
    wh = warehouse_for(spark, inputs, "rejects")
    stored = wh.write(quality.rejected_rows(read_raw(spark, inputs)), "quarantine",
                      "rejected_rows")
    return quality.rejected_rows_by_rule(stored)


PROFILED = ["raw_customers", "raw_restaurants", "raw_menu_items", "raw_orders",
            "raw_order_items", "customer_snapshots"]


def duplicate_raw_rows(spark: SparkSession, inputs: str) -> DataFrame:
    return quality.repeated_rows({t: read_table(spark, inputs, t) for t in PROFILED})


def duplicate_business_keys(spark: SparkSession, inputs: str) -> DataFrame:
    b = built(spark, inputs)
    return quality.duplicate_business_keys({
        "customers": (b["stage_customers"], "customer_id"),
        "restaurants": (b["stage_restaurants"], "restaurant_id"),
        "menu_items": (b["stage_menu_items"], "menu_item_id"),
    })


def _distinct_versions(spark: SparkSession, inputs: str) -> DataFrame:
    raw = read_table(spark, inputs, "raw_orders", S.ORDERS)
    return raw.where(F.col("order_id").isNotNull() &
                     F.col("last_updated_timestamp").isNotNull()).distinct()


def order_status_transitions(spark: SparkSession, inputs: str) -> DataFrame:
    """Status pairs of consecutive distinct versions of each order, counted.

    Consecutive versions are paired by a global sort and a join on (order,
    position), not a per-order window, so one hot order never fills a task.
    """
    v = _distinct_versions(spark, inputs)
    order = [F.col("last_updated_timestamp").asc()] + \
        [F.col(c).asc_nulls_last() for c in cleanse.ORDER_TIES]
    pairs = cleanse.consecutive_pairs(v, ["order_id"], order, "status", "from_status",
                                      "to_status")
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"))


def order_version_latency(spark: SparkSession, inputs: str) -> DataFrame:
    """Versions per order and the time from the first to the last version."""
    v = _distinct_versions(spark, inputs)
    agg = v.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("last_updated_timestamp").alias("first_updated"),
        F.max("last_updated_timestamp").alias("last_updated"),
        F.max("order_date").alias("_d"))
    span = F.timestamp_diff("SECOND", F.col("first_updated"), F.col("last_updated"))
    late = F.when(F.col("_d").isNotNull(), F.to_date("last_updated") > F.col("_d"))
    return agg.select("order_id", "versions", "first_updated", "last_updated",
                      span.cast("long").alias("span_seconds"), late.alias("late"))


def update_where_city(spark: SparkSession, inputs: str, match: str = "varnpur",
                      value: str = "Varnpur") -> DataFrame:
    """Correct staged customer cities in place in a stored copy of the staged table."""
    wh = warehouse_for(spark, inputs, "corrections", match, value)
    if not wh.has("stage", "customers"):
        wh.write(built(spark, inputs)["stage_customers"], "stage", "customers")
    current = wh.read("stage", "customers")
    fixed = cleanse.update_where(current, cleanse.normalized_match("city", match),
                                 {"city": F.lit(value)})
    return wh.replace(fixed, "stage", "customers")


NEW_ORDER_COLUMNS = {"coupon_code": "string", "delivery_fee": "decimal(10,2)"}


def add_columns_backfill(spark: SparkSession, inputs: str) -> DataFrame:
    """Add nullable columns to a stored raw orders table without rewriting its files."""
    wh = warehouse_for(spark, inputs, "evolve", tables=("raw_orders",))
    table = wh.catalog_table("raw", "orders", read_table(spark, inputs, "raw_orders", S.ORDERS))
    existing = {f.name for f in spark.table(table).schema.fields}
    missing = {k: v for k, v in NEW_ORDER_COLUMNS.items() if k not in existing}
    if missing:
        cols = ", ".join(f"{k} {v}" for k, v in missing.items())
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    return spark.table(table)


def surrogate_keys(spark: SparkSession, inputs: str, start: int = 1) -> DataFrame:
    """Staged order lines with a stored, distinct ``order_item_sk`` at or above ``start``."""
    wh = warehouse_for(spark, inputs, "keys", start)
    keyed = assign_keys(built(spark, inputs)["stage_order_items"], "order_item_sk", start)
    return wh.write(keyed, "dm", "order_item_keys")


ADD_COLUMNS_BACKFILL_SQL = """
SELECT *, CAST(NULL AS VARCHAR) AS coupon_code, CAST(NULL AS DECIMAL(10,2)) AS delivery_fee
FROM raw_orders"""

STAGE_ORDERS_SQL = "WITH " + STAGED_SQL + "SELECT * FROM stage_orders"
STAGE_CUSTOMERS_SQL = "WITH " + STAGED_SQL + "SELECT * FROM stage_customers"
STAGE_RESTAURANTS_SQL = "WITH " + STAGED_SQL + "SELECT * FROM stage_restaurants"
STAGE_MENU_ITEMS_SQL = "WITH " + STAGED_SQL + "SELECT * FROM stage_menu_items"
STAGE_ORDER_ITEMS_SQL = "WITH " + STAGED_SQL + "SELECT * FROM stage_order_items"

_VERSION_ORDER = """last_updated_timestamp DESC NULLS FIRST, customer_id ASC NULLS LAST,
  restaurant_id ASC NULLS LAST, order_date ASC NULLS LAST, total_amount ASC NULLS LAST,
  status ASC NULLS LAST"""

LATEST_ORDERS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_VERSION_ORDER}) AS rn
  FROM raw_orders) WHERE rn = 1"""

REJECTED_ROWS_BY_RULE_SQL = """
WITH r AS (
  SELECT 'orders' AS feed, unnest(list_filter([
    CASE WHEN order_id IS NULL THEN 'null_order_id' END,
    CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
    CASE WHEN restaurant_id IS NULL THEN 'null_restaurant_id' END,
    CASE WHEN order_date IS NULL THEN 'null_order_date' END,
    CASE WHEN total_amount IS NULL THEN 'null_total_amount' END,
    CASE WHEN status IS NULL THEN 'null_status' END,
    CASE WHEN last_updated_timestamp IS NULL THEN 'null_last_updated_timestamp' END,
    CASE WHEN total_amount < 0 THEN 'negative_total' END], lambda x: x IS NOT NULL)) AS rule
  FROM raw_orders
  UNION ALL
  SELECT 'customers', unnest(list_filter([
    CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
    CASE WHEN customer_name IS NULL THEN 'null_customer_name' END,
    CASE WHEN city IS NULL THEN 'null_city' END], lambda x: x IS NOT NULL))
  FROM raw_customers
  UNION ALL
  SELECT 'restaurants', unnest(list_filter([
    CASE WHEN restaurant_id IS NULL THEN 'null_restaurant_id' END,
    CASE WHEN restaurant_name IS NULL THEN 'null_restaurant_name' END,
    CASE WHEN cuisine IS NULL THEN 'null_cuisine' END,
    CASE WHEN city IS NULL THEN 'null_city' END,
    CASE WHEN rating IS NULL THEN 'null_rating' END,
    CASE WHEN rating < 0 OR rating > 5 THEN 'rating_out_of_range' END], lambda x: x IS NOT NULL))
  FROM raw_restaurants
  UNION ALL
  SELECT 'menu_items', unnest(list_filter([
    CASE WHEN menu_item_id IS NULL THEN 'null_menu_item_id' END,
    CASE WHEN menu_item_name IS NULL THEN 'null_menu_item_name' END,
    CASE WHEN restaurant_id IS NULL THEN 'null_restaurant_id' END,
    CASE WHEN cuisine IS NULL THEN 'null_cuisine' END,
    CASE WHEN price IS NULL THEN 'null_price' END,
    CASE WHEN price <= 0 THEN 'price_not_positive' END], lambda x: x IS NOT NULL))
  FROM raw_menu_items
  UNION ALL
  SELECT 'order_items', unnest(list_filter([
    CASE WHEN order_item_id IS NULL THEN 'null_order_item_id' END,
    CASE WHEN order_id IS NULL THEN 'null_order_id' END,
    CASE WHEN menu_item_id IS NULL THEN 'null_menu_item_id' END,
    CASE WHEN quantity IS NULL THEN 'null_quantity' END,
    CASE WHEN unit_price IS NULL THEN 'null_unit_price' END,
    CASE WHEN discount_amount IS NULL THEN 'null_discount_amount' END,
    CASE WHEN quantity <= 0 THEN 'quantity_not_positive' END,
    CASE WHEN unit_price <= 0 THEN 'unit_price_not_positive' END,
    CASE WHEN discount_amount < 0 THEN 'negative_discount' END], lambda x: x IS NOT NULL))
  FROM raw_order_items)
SELECT feed, rule, COUNT(*) AS rejected_rows FROM r GROUP BY 1, 2"""

DUPLICATE_RAW_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS total_rows, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS repeated_rows" for t in PROFILED)

DUPLICATE_BUSINESS_KEYS_SQL = "WITH " + STAGED_SQL + """
SELECT 'customers' AS feed, customer_id AS business_id, COUNT(*) AS row_count,
       COUNT(DISTINCT (customer_id, customer_name, city)) AS distinct_versions
FROM stage_customers GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL
SELECT 'restaurants', restaurant_id, COUNT(*),
       COUNT(DISTINCT (restaurant_id, restaurant_name, cuisine, city, rating))
FROM stage_restaurants GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL
SELECT 'menu_items', menu_item_id, COUNT(*),
       COUNT(DISTINCT (menu_item_id, menu_item_name, restaurant_id, cuisine, price))
FROM stage_menu_items GROUP BY 2 HAVING COUNT(*) > 1"""

_DISTINCT_VERSIONS = """(SELECT DISTINCT * FROM raw_orders
  WHERE order_id IS NOT NULL AND last_updated_timestamp IS NOT NULL)"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH v AS (SELECT *, lag(status) OVER w AS from_status, row_number() OVER w AS i
           FROM {_DISTINCT_VERSIONS}
           WINDOW w AS (PARTITION BY order_id ORDER BY last_updated_timestamp,
             customer_id NULLS LAST, restaurant_id NULLS LAST, order_date NULLS LAST,
             total_amount NULLS LAST, status NULLS LAST))
SELECT from_status, status AS to_status, COUNT(*) AS transitions FROM v WHERE i > 1
GROUP BY 1, 2"""

ORDER_VERSION_LATENCY_SQL = f"""
SELECT order_id, COUNT(*) AS versions, MIN(last_updated_timestamp) AS first_updated,
       MAX(last_updated_timestamp) AS last_updated,
       date_diff('second', MIN(last_updated_timestamp), MAX(last_updated_timestamp))
         AS span_seconds,
       CASE WHEN MAX(order_date) IS NULL THEN NULL
            ELSE CAST(MAX(last_updated_timestamp) AS DATE) > MAX(order_date) END AS late
FROM {_DISTINCT_VERSIONS} GROUP BY 1"""

UPDATE_WHERE_CITY_SQL = "WITH " + STAGED_SQL + """
SELECT customer_id, customer_name,
       CASE WHEN lower(trim(city)) = 'varnpur' THEN 'Varnpur' ELSE city END AS city
FROM stage_customers"""


RANK_ORDER_VERSIONS_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY order_id ORDER BY {_VERSION_ORDER}) AS INTEGER)
  AS rn
FROM raw_orders"""

LINE_AMOUNTS_SQL = "WITH " + STAGED_SQL + """
SELECT *, CAST(quantity * unit_price AS DECIMAL(12,2)) AS gross_amount,
       CAST(quantity * unit_price - discount_amount AS DECIMAL(12,2)) AS net_amount
FROM stage_order_items"""

# Keyless statements of the keyed outputs: the same rows without surrogate keys.
DIM_CUSTOMER_INITIAL_WITHOUT_KEYS_SQL = "WITH " + STAGED_SQL + """
SELECT customer_id, customer_name, city, DATE '2026-01-01' AS effective_start_date,
       DATE '9999-12-31' AS effective_end_date, TRUE AS is_current FROM stage_customers"""
DIM_RESTAURANT_WITHOUT_KEYS_SQL = "WITH " + STAGED_SQL + "SELECT * FROM stage_restaurants"
DIM_MENU_ITEM_WITHOUT_KEYS_SQL = "WITH " + STAGED_SQL + """
SELECT m.menu_item_id, m.menu_item_name, m.cuisine, m.price
FROM stage_menu_items m JOIN stage_restaurants r USING (restaurant_id)"""
SURROGATE_KEYS_WITHOUT_KEYS_SQL = "WITH " + STAGED_SQL + "SELECT * FROM stage_order_items"
FACT_ORDER_ITEM_WITHOUT_KEYS_SQL = PUBLISHED_ROWS_SQL + """
SELECT order_item_id, order_id, order_date, order_status, quantity, unit_price,
       discount_amount, gross_amount, net_amount FROM pub"""
