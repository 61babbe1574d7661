"""Facts loaded in step with the customer history.

Order lines are loaded by order date, and each customer snapshot is merged before the
first order from its day on. So a line is bound to the customer versions that were current
when it was loaded, and keeps their names when later snapshots close them. Each step, a
merge with the lines up to the next snapshot, is one commit: a restart goes on after
the last one, and a rerun adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise import schemas as S
from platewise.operators import model, scd2
from platewise.plans.history import KEY, SK, SNAPSHOT_DATES, TRACKED, history_sql, snapshot_dates, staged_snapshot
from platewise.plans.lasting import FACT, PREPUB, PUB, join_lines, stage_rows, store_raw
from platewise.plans.warehouse import DEFAULT_AS_OF, STAGED_SQL, warehouse_for
from platewise.sources.ledger import Change, Ledger
from platewise.sources.tables import RAW_TABLES, read_raw, read_table

CUSTOMERS = "dm.dim_customer"
WAITING, LATE = "stage.waiting_orders", "pub.late_order_item"


def merge_snapshot(change: Change, snapshots: DataFrame, day: dt.date) -> None:
    """Merge the customer snapshot of ``day`` into the history.

    Only the current versions are read and written; those closed now are appended to the
    versions closed before.
    """
    merged = change.keep(scd2.scd2_merge(change.table(CUSTOMERS, ["current"]), staged_snapshot(snapshots, day), KEY, TRACKED,
                                         day, SK, change.state["keys"][SK] + 1), "merged")
    change.used(merged, SK)
    change.add(CUSTOMERS, merged.where("not is_current"), "closed")
    change.replace(CUSTOMERS, merged.where("is_current"), "current")


def _append(change: Change, orders: DataFrame) -> DataFrame:
    """Bind the staged lines of some orders to the current customers and append them to the facts."""
    staged = change.table("stage.stg_order_items").join(orders.select("order_id"), "order_id", "left_semi")
    lines = join_lines(change, staged, orders)
    change.add(FACT, lines.select(*S.names(S.FACT_ORDER_ITEM)))
    change.add(PREPUB, lines.select(*S.names(S.PREPUB_ORDER_ITEM)))
    return lines


def _hold(change: Change, orders: DataFrame, day: dt.date | None) -> None:
    """Load the waiting orders whose customer the snapshot of ``day`` brought, and keep those of
    ``orders`` that have none yet."""
    known = change.table(CUSTOMERS, ["current"]).select("customer_id")
    without = orders.join(known, "customer_id", "left_anti")
    if change.has(WAITING):
        waiting = change.table(WAITING)
        late = _append(change, waiting.join(known, "customer_id", "left_semi"))
        change.add(LATE, late.select(*S.names(S.PUB_ORDER_ITEM), F.lit(day).alias("loaded_on")))
        without = without.unionByName(waiting.join(known, "customer_id", "left_anti"))
    change.replace(WAITING, without)


def load_by_date(ledger: Ledger, snapshots: DataFrame, hold: bool = False) -> None:
    """Append the staged lines to the fact, oldest orders first, each bound to the customers of its time.

    Lines of a customer without a current version drop out. With ``hold`` they wait until a
    later snapshot brings the customer, and then are in the late lines, too.
    """
    days = [None, *snapshot_dates(snapshots)]
    for first, following in zip(days, [*days[1:], None], strict=True):
        done = ledger.state["notes"].get("loaded", [])
        if str(first) in done:
            continue
        change = ledger.change()
        orders = change.table("stage.stg_orders")
        if first:
            merge_snapshot(change, snapshots, first)
            orders = orders.where(F.col("order_date") >= F.lit(first))
        if following:
            orders = orders.where(F.col("order_date") < F.lit(following))
        if hold:
            _hold(change, orders, first)
        _append(change, orders)
        change.commit(loaded=[*done, str(first)])


def republish(ledger: Ledger) -> None:
    """Write the published table anew from the facts, by surrogate key, closed customer versions included."""
    change = ledger.change()
    change.replace(PUB, model.publish(*map(change.table, (PREPUB, CUSTOMERS, "dm.dim_restaurant", "dm.dim_menu_item"))))
    change.commit(published=len(ledger.state["notes"]["loaded"]))


def _loaded(spark: SparkSession, inputs: str, as_of: dt.date | str, hold: bool) -> Ledger:
    wh = warehouse_for(spark, inputs, "held" if hold else "dated", as_of, tables=(*RAW_TABLES, "customer_snapshots"))
    ledger = Ledger(spark, wh.base)
    if not ledger.has(CUSTOMERS):
        change = ledger.change()
        stage_rows(change, store_raw(change, read_raw(spark, inputs)), as_of)
        change.commit()
    load_by_date(ledger, read_table(spark, inputs, "customer_snapshots", S.CUSTOMER_SNAPSHOTS), hold)
    if ledger.state["notes"].get("published") != len(ledger.state["notes"]["loaded"]):
        republish(ledger)
    return ledger


def load_facts_with_history(spark: SparkSession, inputs: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Published order lines with the customer names that were valid when each line was loaded."""
    return _loaded(spark, inputs, as_of, hold=False).table(PUB)


def load_waiting_lines(spark: SparkSession, inputs: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Order lines that waited for their customer, with the date of the snapshot that brought it."""
    return _loaded(spark, inputs, as_of, hold=True).table(LATE)


# Reference SQL (DuckDB): the current customers of each period, for the documented snapshot dates.
_STARTS = ("0001-01-01", *SNAPSHOT_DATES, "9999-12-31")
_PERIODS = history_sql().rstrip() + "," + STAGED_SQL + """,
valid AS (""" + " UNION ALL ".join(
    f"SELECT customer_id, customer_name, DATE '{_STARTS[k]}' AS first, DATE '{_STARTS[k + 1]}' AS following FROM c{k}"
    for k in range(len(SNAPSHOT_DATES) + 1)) + """),
items AS (SELECT m.* FROM stage_menu_items m JOIN stage_restaurants r USING (restaurant_id))
"""
_LINES = """SELECT l.order_item_id, l.order_id, o.order_date, o.status AS order_status, c.customer_id, c.customer_name,
       r.restaurant_id, r.restaurant_name, m.menu_item_id, m.menu_item_name, m.cuisine, l.quantity, l.unit_price,
       l.discount_amount, CAST(l.quantity * l.unit_price AS DECIMAL(12,2)) AS gross_amount,
       CAST(l.quantity * l.unit_price - l.discount_amount AS DECIMAL(12,2)) AS net_amount"""
_JOINS = """
FROM stage_order_items l
JOIN stage_orders o ON l.order_id = o.order_id
JOIN stage_restaurants r ON o.restaurant_id = r.restaurant_id
JOIN items m ON l.menu_item_id = m.menu_item_id
JOIN valid c ON o.customer_id = c.customer_id"""
LOAD_FACTS_WITH_HISTORY_SQL = _PERIODS + _LINES + _JOINS + " AND o.order_date >= c.first AND o.order_date < c.following"
LOAD_WAITING_LINES_SQL = _PERIODS + _LINES + ", c.first AS loaded_on" + _JOINS + """ AND o.order_date < c.first
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.customer_id = o.customer_id AND v.following > o.order_date AND v.first < c.first)"""
