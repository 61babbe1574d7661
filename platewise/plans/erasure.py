"""Erasing what a warehouse knows about chosen customers, while their orders still count.

Only files that hold such a customer are written anew. Then the replaced files go, with all
folders that earlier commits left behind, so no stored copy keeps an erased text.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise import schemas as S
from platewise.operators.cleanse import update_where
from platewise.plans.dated import CUSTOMERS, merge_snapshot
from platewise.plans.history import snapshot_dates
from platewise.plans.lasting import add_rows, store_raw
from platewise.plans.warehouse import DEFAULT_AS_OF
from platewise.session import storage_root
from platewise.sources.ledger import Ledger
from platewise.sources.tables import read_raw, read_table

PERSONAL, ERASED = ("customer_name", "city"), "ERASED"


def erase(ledger: Ledger, who: Column) -> list[str]:
    """Put 'ERASED' for the name and city of the customers that ``who``, a condition on
    ``customer_id``, names, in every table; erasing them again changes nothing.

    Returns the files and folders with old copies that an earlier run wrote. This one only
    removes its own; whoever runs the warehouse has to delete those. Quarantined lines are
    text without a customer id and stay as they are.
    """
    change, touched = ledger.change(), False
    for name, table in change.state["tables"].items():
        columns = [f["name"] for f in table["schema"]["fields"]]
        known = [c for c in PERSONAL if c in columns]
        if "customer_id" not in columns or not known:
            continue
        open_text = reduce(or_, [~F.col(c).eqNullSafe(F.lit(ERASED)) for c in known])
        for folder in list(table["folders"]):
            rows = ledger.read([folder], table["schema"])
            # One name for each file that holds such a customer.
            files = [r[0] for r in rows.where(who & open_text).select("_metadata.file_name").distinct().collect()]
            if files:
                held = rows.where(F.col("_metadata.file_name").isin(files))
                change.add(name, update_where(held, who, {c: F.lit(ERASED) for c in known}), folder["part"])
                folder["without"], touched = sorted({*folder.get("without", []), *files}), True
    if touched:
        change.commit()
    return ledger.purge()


def erase_customers(spark: SparkSession, inputs: str, who: Column | None = None) -> DataFrame:
    """The customer history after chosen customers (by default ids that end in 00) were erased
    from a warehouse of its own, with all snapshots merged."""
    ledger = Ledger(spark, f"{storage_root(spark)}/platewise/erasure-{uuid.uuid4().hex}")
    change = ledger.change()
    add_rows(change, store_raw(change, read_raw(spark, inputs)), DEFAULT_AS_OF)
    change.commit()
    snapshots = read_table(spark, inputs, "customer_snapshots", S.CUSTOMER_SNAPSHOTS)
    for day in snapshot_dates(snapshots):
        change = ledger.change()
        merge_snapshot(change, snapshots, day)
        change.commit()
    erase(ledger, who if who is not None else F.col("customer_id").endswith("00"))
    return ledger.table(CUSTOMERS)
