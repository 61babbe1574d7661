"""A customer history with exactly one version a day, from one where versions overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise import schemas as S
from platewise.operators.scd2 import CURRENT, END, START
from platewise.plans.history import HISTORY_SQL, HISTORY_TABLES, KEY, SK, TRACKED, customer_history
from platewise.plans.warehouse import warehouse_for


def one_version_a_day(history: DataFrame, key: str = KEY, tracked: list[str] = TRACKED, sk: str = SK) -> DataFrame:
    """Periods without overlaps; the same history again gives the same periods.

    Where versions overlap, the one that started last counts, then the one that ends last,
    then the least by its tracked columns. Days in a row with the same values are one period,
    which keeps the surrogate key of its first version. Versions that end before they start
    are valid on no day.

    A customer's versions are cut where any of them starts or ends, so the work for a
    customer grows with the square of its versions, which are few.
    """
    last = F.lit(S.OPEN_END).cast("date")
    valid = history.where(F.col(START) <= F.col(END))
    cuts = valid.select(key, F.explode(F.array(F.col(START), F.when(F.col(END) < last, F.date_add(END, 1)))).alias("_cut"))
    cuts = cuts.where("_cut is not null").groupBy(key).agg(F.array_sort(F.collect_set("_cut")).alias("_cuts"))
    pieces = valid.join(cuts, key).select(*valid.columns, F.posexplode("_cuts").alias("_at", "_from"), "_cuts").where(
        F.col("_from").between(F.col(START), F.col(END)))
    best = Window.partitionBy(key, "_from").orderBy(F.desc(START), F.desc(END), *tracked, sk)
    pieces = (pieces.withColumn("_rank", F.row_number().over(best)).where("_rank = 1")
              .withColumn("_to", F.coalesce(F.date_sub(F.get("_cuts", F.col("_at") + 1), 1), last)))
    in_time = Window.partitionBy(key).orderBy("_from")
    goes_on = F.lag("_to").over(in_time) == F.date_sub("_from", 1)
    for c in tracked:
        goes_on &= F.lag(c).over(in_time).eqNullSafe(F.col(c))
    periods = pieces.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_period", F.sum("_new").over(in_time))
    return (periods.groupBy(key, "_period", *tracked).agg(F.min_by(sk, "_from").alias(sk), F.min("_from").alias(START), F.max("_to").alias(END))
            .withColumn(CURRENT, F.col(END) == last).select(*history.columns))


def replaced_keys(history: DataFrame, repaired: DataFrame, key: str = KEY, sk: str = SK) -> DataFrame:
    """For each surrogate key that is gone, the one of the period in which its version began."""
    new = repaired.select(key, F.col(sk).alias("replaced_by"), F.col(START).alias("_first"), F.col(END).alias("_last"))
    gone = history.join(repaired.select(sk), sk, "left_anti")
    return (gone.join(new, key).where(F.col(START).between(F.col("_first"), F.col("_last"))).select(sk, "replaced_by"))


def repair_customer_history(spark: SparkSession, inputs: str) -> DataFrame:
    """The customer dimension with one version a day, stored with the keys that facts have to change."""
    wh = warehouse_for(spark, inputs, "repair", tables=HISTORY_TABLES)
    if not wh.has("dm", "dim_customer_replaced"):
        history = customer_history(spark, inputs)
        repaired = wh.write(one_version_a_day(history), "dm", "dim_customer")
        wh.write(replaced_keys(history, repaired), "dm", "dim_customer_replaced")
    return wh.read("dm", "dim_customer").select(*S.names(S.DIM_CUSTOMER))


# Reference SQL (DuckDB): the version of each customer on each day of the year that has changes.
REPAIR_CUSTOMER_HISTORY_WITHOUT_KEYS_SQL = HISTORY_SQL.rstrip() + """,
days AS (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS day),
daily AS (
  SELECT * FROM days JOIN history ON day BETWEEN effective_start_date AND effective_end_date
  QUALIFY row_number() OVER (PARTITION BY customer_id, day
                             ORDER BY effective_start_date DESC, effective_end_date DESC, customer_name, city) = 1),
marked AS (
  SELECT *, coalesce(lag(customer_name) OVER w = customer_name AND lag(city) OVER w = city AND lag(day) OVER w = day - 1, false) AS goes_on
  FROM daily WINDOW w AS (PARTITION BY customer_id ORDER BY day)),
numbered AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY customer_id ORDER BY day) AS period FROM marked)
SELECT customer_id, customer_name, city, min(day) AS effective_start_date,
       CASE WHEN max(day) = DATE '2026-12-31' THEN DATE '9999-12-31' ELSE max(day) END AS effective_end_date,
       max(day) = DATE '2026-12-31' AS is_current
FROM numbered GROUP BY customer_id, period, customer_name, city"""
