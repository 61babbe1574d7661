"""Customer history jobs: snapshot merges, targeted changes, point-in-time lookups.

``customer_history`` merges each staged snapshot, in date order, into the
customer dimension. A merge reads only the current rows and stores one step
under ``dm/dim_customer_steps/snapshot_date=<D>``: the rows it closed and the
current rows after it. Closed history is never rewritten. The dimension is
every closed row of completed steps plus the current rows of the last one.
A step counts once its ``_merged_<D>`` marker exists, so closing and inserting
for a snapshot land together; a restart resumes at the first unmarked date.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise import schemas as S
from platewise.operators import cleanse, quality, scd2
from platewise.operators.keys import next_key_start
from platewise.plans.warehouse import (DEFAULT_AS_OF, PUBLISHED_ROWS_SQL, STAGED_SQL, Warehouse,
                                        built, warehouse_for)
from platewise.sources import fs
from platewise.sources.tables import RAW_TABLES, read_table

KEY, TRACKED, SK = "customer_id", ["customer_name", "city"], "customer_sk"
HISTORY_TABLES = ("raw_customers", "customer_snapshots")


def snapshot_dates(snapshots: DataFrame) -> list[dt.date]:
    """Distinct snapshot dates: one small value per snapshot reaches the driver."""
    return sorted(r[0] for r in snapshots.select("snapshot_date").distinct().collect())


def staged_snapshot(snapshots: DataFrame, day: dt.date) -> DataFrame:
    rows = snapshots.where(F.col("snapshot_date") == F.lit(day)).select(*S.names(S.CUSTOMERS))
    return cleanse.stage_customers(rows)


def _history_store(spark: SparkSession, inputs: str) -> Warehouse:
    return warehouse_for(spark, inputs, "history", DEFAULT_AS_OF,
                         tables=tuple(RAW_TABLES) + ("customer_snapshots",))


def _steps(wh: Warehouse) -> str:
    return wh.path("dm", "dim_customer_steps")


def _merged(spark: SparkSession, wh: Warehouse, day: dt.date) -> bool:
    return fs.exists(spark, f"{_steps(wh)}/_merged_{day}")


STEP_SCHEMA = S.with_field(S.DIM_CUSTOMER, "snapshot_date", "date")


def _step_rows(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return spark.read.schema(STEP_SCHEMA).parquet(_steps(wh))


def current_after(spark: SparkSession, wh: Warehouse, initial: DataFrame,
                  day: dt.date | None) -> DataFrame:
    """Current rows after the merge of ``day`` (the initial ones when ``day`` is None)."""
    if day is None:
        return initial.where(F.col("is_current")).select(*S.names(S.DIM_CUSTOMER))
    steps = _step_rows(spark, wh)
    return steps.where((F.col("snapshot_date") == F.lit(day)) & F.col("is_current")) \
        .select(*S.names(S.DIM_CUSTOMER))


def merge_snapshots(spark: SparkSession, wh: Warehouse, initial: DataFrame,
                    snapshots: DataFrame) -> DataFrame:
    """Merge every snapshot once, in date order, resuming after completed steps."""
    last = None
    for day in snapshot_dates(snapshots):
        if _merged(spark, wh, day):
            last = day
            continue
        cur = current_after(spark, wh, initial, last)
        # The largest key may have been closed by any earlier step.
        top = initial.select(SK)
        if last is not None:
            top = top.unionByName(_step_rows(spark, wh)
                                  .where(F.col("snapshot_date") <= F.lit(last)).select(SK))
        step = scd2.scd2_merge(cur, staged_snapshot(snapshots, day), KEY, TRACKED, day, SK,
                               next_key_start(top, SK))
        (step.withColumn("snapshot_date", F.lit(day)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date")
         .parquet(_steps(wh)))
        fs.touch(spark, f"{_steps(wh)}/_merged_{day}")
        last = day
    if last is None:
        return initial.select(*S.names(S.DIM_CUSTOMER))
    closed_before = initial.where(~F.coalesce(F.col("is_current"), F.lit(False)))
    closed = _step_rows(spark, wh).where((F.col("snapshot_date") <= F.lit(last))
                                         & ~F.col("is_current"))
    return (closed_before.select(*S.names(S.DIM_CUSTOMER))
            .unionByName(closed.select(*S.names(S.DIM_CUSTOMER)))
            .unionByName(current_after(spark, wh, initial, last)))


def customer_history(spark: SparkSession, inputs: str) -> DataFrame:
    """The customer dimension after merging all snapshots into the initial load."""
    wh = _history_store(spark, inputs)
    initial = built(spark, inputs, DEFAULT_AS_OF)["dim_customer"]
    snaps = read_table(spark, inputs, "customer_snapshots", S.CUSTOMER_SNAPSHOTS)
    return merge_snapshots(spark, wh, initial, snaps)


def apply_customer_snapshots(spark: SparkSession, inputs: str) -> DataFrame:
    return customer_history(spark, inputs)


def snapshot_change_summary(spark: SparkSession, inputs: str) -> DataFrame:
    """New, changed and unchanged staged rows per snapshot, against the history before it."""
    wh = _history_store(spark, inputs)
    customer_history(spark, inputs)
    snaps = read_table(spark, inputs, "customer_snapshots", S.CUSTOMER_SNAPSHOTS)
    before = built(spark, inputs, DEFAULT_AS_OF)["dim_customer"]
    parts, last = [], None
    for day in snapshot_dates(snaps):
        cur = current_after(spark, wh, before, last)
        kinds = scd2.classify_snapshot(cur, staged_snapshot(snaps, day), KEY, TRACKED)
        parts.append(kinds.groupBy("change_kind").agg(F.count(F.lit(1)).alias("staged_rows"))
                     .select(F.lit(day).alias("snapshot_date"), "change_kind", "staged_rows"))
        last = day
    return reduce(DataFrame.unionByName, parts)


def scd2_targeted_change(spark: SparkSession, inputs: str, ids: Column | None = None,
                         new_city: str = "Harborview", as_of: str = "2026-02-01",
                         runs: int = 1) -> DataFrame:
    """Move the chosen customers to ``new_city`` from ``as_of`` as new history versions.

    ``ids`` is a condition on ``customer_id``; by default every id ending in '00'.
    """
    cond = ids if ids is not None else F.col("customer_id").endswith("00")
    wh = warehouse_for(spark, inputs, "targeted", cond, new_city, as_of, runs,
                       tables=("raw_customers",))
    dim = built(spark, inputs, DEFAULT_AS_OF)["dim_customer"]
    for i in range(runs):
        nxt = scd2.scd2_change(dim, cond, {"city": F.lit(new_city)}, as_of, SK,
                               next_key_start(dim, SK))
        dim = wh.write(nxt, "dm", f"dim_customer_run{i}")
    return dim.select(*S.names(S.DIM_CUSTOMER))


def scd2_expire_first_snapshot(spark: SparkSession, inputs: str, day: dt.date | None = None) -> DataFrame:
    """The initial dimension with the changes of a snapshot closed (the first, or that of ``day``), before inserts."""
    initial = built(spark, inputs, DEFAULT_AS_OF)["dim_customer"]
    snaps = read_table(spark, inputs, "customer_snapshots", S.CUSTOMER_SNAPSHOTS)
    day = day or snapshot_dates(snaps)[0]
    return scd2.scd2_expire(initial, staged_snapshot(snaps, day), KEY, TRACKED, day) \
        .select(*S.names(S.DIM_CUSTOMER))


def customer_version_at_order_date(spark: SparkSession, inputs: str) -> DataFrame:
    """For each staged order, the customer version valid on its order date.

    An equi-join on ``customer_id`` with the validity range as a residual
    condition; a customer has few versions, so the join stays linear.
    """
    orders = built(spark, inputs)["stage_orders"].select("order_id", "customer_id",
                                                         "order_date").alias("o")
    hist = customer_history(spark, inputs).select(
        KEY, *TRACKED, "effective_start_date", "effective_end_date").alias("h")
    cond = ((F.col("o.customer_id") == F.col("h.customer_id"))
            & (F.col("h.effective_start_date") <= F.col("o.order_date"))
            & (F.col("o.order_date") <= F.col("h.effective_end_date")))
    return orders.join(hist, cond, "left").select(
        "o.order_id", "o.customer_id", "o.order_date", "h.customer_name", "h.city")


def inverted_validity_dimension(spark: SparkSession, inputs: str,
                                day: str = "2026-03-01") -> DataFrame:
    """The initial dimension dated ``day`` with the ``day`` snapshot merged the same day."""
    wh = warehouse_for(spark, inputs, "sameday", day,
                       tables=tuple(RAW_TABLES) + ("customer_snapshots",))
    if wh.has("dm", "dim_customer"):
        return wh.read("dm", "dim_customer")
    initial = built(spark, inputs, DEFAULT_AS_OF)["dim_customer"] \
        .withColumn("effective_start_date", F.lit(day).cast("date"))
    snaps = read_table(spark, inputs, "customer_snapshots", S.CUSTOMER_SNAPSHOTS)
    staged = staged_snapshot(snaps, dt.date.fromisoformat(day))
    merged = scd2.scd2_merge(initial, staged, KEY, TRACKED, day, SK,
                             next_key_start(initial, SK))
    return wh.write(merged.select(*S.names(S.DIM_CUSTOMER)), "dm", "dim_customer")


def dq_inverted_validity(spark: SparkSession, inputs: str) -> DataFrame:
    return quality.inverted_ranges(inverted_validity_dimension(spark, inputs))


def dq_duplicate_customer_sk(spark: SparkSession, inputs: str) -> DataFrame:
    return quality.duplicates(customer_history(spark, inputs), SK)


def dq_multiple_current(spark: SparkSession, inputs: str) -> DataFrame:
    return quality.multiple_current(customer_history(spark, inputs), KEY)


# Reference SQL (DuckDB) for the history, without surrogate keys: each snapshot
# merge is a step of set operations on the current rows, for the snapshot
# dates the customer_snapshots table holds.
SNAPSHOT_DATES = ("2026-03-01", "2026-06-01", "2026-09-01", "2026-12-01")


def history_sql(dates: tuple[str, ...] = SNAPSHOT_DATES, first: str = DEFAULT_AS_OF) -> str:
    ctes = ["""c0 AS (SELECT customer_id, customer_name, city, DATE '%s' AS s FROM raw_customers
  WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND city IS NOT NULL)""" % first]
    for k, day in enumerate(dates, 1):
        ctes.append(f"""s{k} AS (SELECT customer_id, customer_name, city FROM customer_snapshots
  WHERE snapshot_date = DATE '{day}' AND customer_id IS NOT NULL AND customer_name IS NOT NULL
    AND city IS NOT NULL)""")
        ctes.append(f"""x{k} AS (SELECT c.*, EXISTS (SELECT 1 FROM s{k} s WHERE s.customer_id = c.customer_id
    AND (s.customer_name <> c.customer_name OR s.city <> c.city)) AS closing FROM c{k - 1} c)""")
        ctes.append(f"""k{k} AS (SELECT customer_id, customer_name, city, s,
    DATE '{day}' - INTERVAL 1 DAY AS e FROM x{k} WHERE closing)""")
        ctes.append(f"""c{k} AS (SELECT customer_id, customer_name, city, s FROM x{k} WHERE NOT closing
  UNION ALL
  SELECT customer_id, customer_name, city, DATE '{day}' FROM s{k} s
  WHERE NOT EXISTS (SELECT 1 FROM x{k} c WHERE NOT c.closing AND c.customer_id = s.customer_id))""")
        ctes.append(f"""q{k} AS (SELECT DATE '{day}' AS snapshot_date,
    CASE WHEN NOT EXISTS (SELECT 1 FROM c{k - 1} c WHERE c.customer_id = s.customer_id) THEN 'new'
         WHEN EXISTS (SELECT 1 FROM c{k - 1} c WHERE c.customer_id = s.customer_id
           AND (c.customer_name <> s.customer_name OR c.city <> s.city)) THEN 'changed'
         ELSE 'unchanged' END AS change_kind FROM s{k} s)""")
    n = len(dates)
    closed = " UNION ALL ".join(
        f"SELECT customer_id, customer_name, city, s, CAST(e AS DATE), FALSE FROM k{k}"
        for k in range(1, n + 1))
    ctes.append(f"""history AS (
  SELECT customer_id, customer_name, city, s AS effective_start_date,
         DATE '9999-12-31' AS effective_end_date, TRUE AS is_current FROM c{n}
  UNION ALL {closed})""")
    ctes.append("changes AS (" + " UNION ALL ".join(f"SELECT * FROM q{k}"
                                                     for k in range(1, n + 1)) + ")")
    return "WITH " + ",\n".join(ctes) + "\n"


HISTORY_SQL = history_sql()
HISTORY_WITHOUT_KEYS_SQL = HISTORY_SQL + "SELECT * FROM history"

DQ_MULTIPLE_CURRENT_SQL = HISTORY_SQL + """
SELECT customer_id, COUNT(*) AS current_record_count FROM history WHERE is_current
GROUP BY 1 HAVING COUNT(*) > 1"""

SNAPSHOT_CHANGE_SUMMARY_SQL = HISTORY_SQL + """
SELECT snapshot_date, change_kind, COUNT(*) AS staged_rows FROM changes GROUP BY 1, 2"""

CUSTOMER_VERSION_AT_ORDER_DATE_SQL = HISTORY_SQL.replace("WITH ", "WITH " + STAGED_SQL + ",", 1) \
    + """
SELECT o.order_id, o.customer_id, o.order_date, h.customer_name, h.city
FROM stage_orders o LEFT JOIN history h ON h.customer_id = o.customer_id
 AND h.effective_start_date <= o.order_date AND o.order_date <= h.effective_end_date"""

_SAME_DAY_SQL = history_sql(("2026-03-01",), "2026-03-01")

DQ_SCORECARD_SQL = PUBLISHED_ROWS_SQL + """,
dup AS (SELECT COUNT(*) AS n FROM (SELECT order_item_id FROM pub GROUP BY 1 HAVING COUNT(*) > 1)),
multi AS (SELECT COUNT(*) AS n FROM (""" + DQ_MULTIPLE_CURRENT_SQL + """)),
inv AS (SELECT COUNT(*) AS n FROM (""" + _SAME_DAY_SQL + """
  SELECT * FROM history WHERE effective_end_date < effective_start_date))
SELECT check_name, violations, violations = 0 AS passed FROM (
  SELECT 'dq_duplicate_customer_sk' AS check_name, 0::BIGINT AS violations
  UNION ALL SELECT 'dq_duplicate_restaurant_sk', 0
  UNION ALL SELECT 'dq_duplicate_menu_item_sk', 0
  UNION ALL SELECT 'dq_duplicate_order_item', (SELECT n FROM dup)
  UNION ALL SELECT 'dq_orphan_customer', 0
  UNION ALL SELECT 'dq_orphan_restaurant', 0
  UNION ALL SELECT 'dq_orphan_menu_item', 0
  UNION ALL SELECT 'dq_critical_nulls', 0
  UNION ALL SELECT 'dq_amount_mismatch', 0
  UNION ALL SELECT 'dq_inverted_validity', (SELECT n FROM inv)
  UNION ALL SELECT 'dq_multiple_current', (SELECT n FROM multi))"""

SCD2_TARGETED_CHANGE_WITHOUT_KEYS_SQL = "WITH " + STAGED_SQL + """
SELECT customer_id, customer_name, city, DATE '2026-01-01' AS effective_start_date,
       DATE '9999-12-31' AS effective_end_date, TRUE AS is_current
FROM stage_customers WHERE NOT customer_id LIKE '%00'
UNION ALL
SELECT customer_id, customer_name, city, DATE '2026-01-01', DATE '2026-01-31', FALSE
FROM stage_customers WHERE customer_id LIKE '%00'
UNION ALL
SELECT customer_id, customer_name, 'Harborview', DATE '2026-02-01', DATE '9999-12-31', TRUE
FROM stage_customers WHERE customer_id LIKE '%00'"""

SCD2_EXPIRE_FIRST_SNAPSHOT_WITHOUT_KEYS_SQL = history_sql(SNAPSHOT_DATES[:1]) + """
SELECT customer_id, customer_name, city, s AS effective_start_date,
       CAST(CASE WHEN closing THEN DATE '2026-02-28' ELSE DATE '9999-12-31' END AS DATE)
         AS effective_end_date, NOT closing AS is_current
FROM x1"""
