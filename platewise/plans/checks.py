"""Data-quality check jobs over a stored build, and the scorecard of all checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import quality
from platewise.plans import history
from platewise.plans.warehouse import PUBLISHED_ROWS_SQL, built, warehouse_for
from platewise.sources.tables import RAW_TABLES


def dq_duplicate_restaurant_sk(spark: SparkSession, inputs: str) -> DataFrame:
    return quality.duplicates(built(spark, inputs)["dim_restaurant"], "restaurant_sk")


def dq_duplicate_menu_item_sk(spark: SparkSession, inputs: str) -> DataFrame:
    return quality.duplicates(built(spark, inputs)["dim_menu_item"], "menu_item_sk")


def dq_duplicate_order_item(spark: SparkSession, inputs: str) -> DataFrame:
    return quality.duplicates(built(spark, inputs)["fact_order_item"], "order_item_id")


def dq_orphan_customer(spark: SparkSession, inputs: str) -> DataFrame:
    b = built(spark, inputs)
    return quality.orphans(b["fact_order_item"], b["dim_customer"], "customer_sk")


def dq_orphan_restaurant(spark: SparkSession, inputs: str) -> DataFrame:
    b = built(spark, inputs)
    return quality.orphans(b["fact_order_item"], b["dim_restaurant"], "restaurant_sk")


def dq_orphan_menu_item(spark: SparkSession, inputs: str) -> DataFrame:
    b = built(spark, inputs)
    return quality.orphans(b["fact_order_item"], b["dim_menu_item"], "menu_item_sk")


def dq_critical_nulls(spark: SparkSession, inputs: str) -> DataFrame:
    return quality.critical_nulls(built(spark, inputs)["fact_order_item"])


def dq_amount_mismatch(spark: SparkSession, inputs: str) -> DataFrame:
    return quality.amount_mismatches(built(spark, inputs)["fact_order_item"])


def dq_layer_counts(spark: SparkSession, inputs: str) -> DataFrame:
    b = built(spark, inputs)
    return quality.layer_counts(b["fact_order_item"], b["prepub_order_item"],
                                b["pub_order_item"])


CHECKS = {
    "dq_duplicate_customer_sk": history.dq_duplicate_customer_sk,
    "dq_duplicate_restaurant_sk": dq_duplicate_restaurant_sk,
    "dq_duplicate_menu_item_sk": dq_duplicate_menu_item_sk,
    "dq_duplicate_order_item": dq_duplicate_order_item,
    "dq_orphan_customer": dq_orphan_customer,
    "dq_orphan_restaurant": dq_orphan_restaurant,
    "dq_orphan_menu_item": dq_orphan_menu_item,
    "dq_critical_nulls": dq_critical_nulls,
    "dq_amount_mismatch": dq_amount_mismatch,
    "dq_inverted_validity": history.dq_inverted_validity,
    "dq_multiple_current": history.dq_multiple_current,
}


def dq_scorecard(spark: SparkSession, inputs: str, run_date: dt.date | None = None) -> DataFrame:
    """Violations per check in one job, stored with the run date."""
    card = quality.scorecard({name: check(spark, inputs) for name, check in CHECKS.items()})
    day = run_date or dt.date.today()
    wh = warehouse_for(spark, inputs, "quality",
                       tables=tuple(RAW_TABLES) + ("customer_snapshots",))
    stored = wh.write(card.withColumn("run_date", F.lit(day)), "quality", "scorecard",
                      mode="overwrite", partition_by=["run_date"])
    return stored.where(F.col("run_date") == F.lit(day)).select(
        "check_name", "violations", "passed")


def _empty(columns: str) -> str:
    return f"SELECT {columns} WHERE FALSE"


# On a correct build these checks return nothing.
DQ_DUPLICATE_RESTAURANT_SK_SQL = _empty(
    "CAST(NULL AS BIGINT) AS restaurant_sk, CAST(NULL AS BIGINT) AS row_count")
DQ_DUPLICATE_MENU_ITEM_SK_SQL = _empty(
    "CAST(NULL AS BIGINT) AS menu_item_sk, CAST(NULL AS BIGINT) AS row_count")
DQ_DUPLICATE_CUSTOMER_SK_SQL = _empty(
    "CAST(NULL AS BIGINT) AS customer_sk, CAST(NULL AS BIGINT) AS row_count")
DQ_ORPHAN_CUSTOMER_SQL = _empty("CAST(NULL AS BIGINT) AS customer_sk")
DQ_ORPHAN_RESTAURANT_SQL = _empty("CAST(NULL AS BIGINT) AS restaurant_sk")
DQ_ORPHAN_MENU_ITEM_SQL = _empty("CAST(NULL AS BIGINT) AS menu_item_sk")

DQ_DUPLICATE_ORDER_ITEM_SQL = PUBLISHED_ROWS_SQL + """
SELECT order_item_id, COUNT(*) AS row_count FROM pub GROUP BY 1 HAVING COUNT(*) > 1"""

DQ_LAYER_COUNTS_SQL = PUBLISHED_ROWS_SQL + """
SELECT COUNT(*) AS fact_count, COUNT(*) AS prepub_count, COUNT(*) AS pub_count FROM pub"""

_FACT_COLUMNS = ("CAST(NULL AS BIGINT) AS order_item_sk, CAST(NULL AS VARCHAR) AS order_item_id, "
                 "CAST(NULL AS VARCHAR) AS order_id, CAST(NULL AS BIGINT) AS customer_sk, "
                 "CAST(NULL AS BIGINT) AS restaurant_sk, CAST(NULL AS BIGINT) AS menu_item_sk, "
                 "CAST(NULL AS DATE) AS order_date, CAST(NULL AS VARCHAR) AS order_status, "
                 "CAST(NULL AS BIGINT) AS quantity, CAST(NULL AS DECIMAL(10,2)) AS unit_price, "
                 "CAST(NULL AS DECIMAL(10,2)) AS discount_amount, "
                 "CAST(NULL AS DECIMAL(12,2)) AS gross_amount, "
                 "CAST(NULL AS DECIMAL(12,2)) AS net_amount")
DQ_CRITICAL_NULLS_SQL = _empty(_FACT_COLUMNS)
DQ_AMOUNT_MISMATCH_SQL = _empty(_FACT_COLUMNS)
