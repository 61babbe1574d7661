"""The warehouse that outlives its runs: what must hold after reruns, failures and rebuilds."""

import uuid

import pyarrow.dataset as ds
import pytest
from helpers import D, bag, d, duck, rows, ts

from platewise import schemas as S
from platewise.plans import bulk, erasure, names, repair
from platewise.session import storage_root
from platewise.sources.ledger import Ledger

RAW = {
    "customers": [("C1", "Ann", "X"), ("C2", "Bo", "Y"), ("C2", "Bo", "Y")],
    "restaurants": [("R1", "Grill", "Thai", "X", D("4.5"))],
    "menu_items": [("M1", "Soup", "R1", "Thai", D("5.00")), ("M2", "Rice", "R2", "Thai", D("2.00"))],
    "orders": [("1", "C1", "R1", d("2026-01-05"), D("9.00"), "PLACED", ts("2026-01-05 10:00:00")),
               ("2", "C2", "R1", d("2026-02-05"), D("9.00"), "PLACED", ts("2026-02-05 10:00:00")),
               ("3", "C3", "R1", d("2026-02-06"), D("9.00"), "PLACED", ts("2026-02-06 10:00:00"))],
    "order_items": [("a", "1", "M1", 2, D("5.00"), D("1.00")), ("b", "2", "M1", 1, D("5.00"), D("0.00")),
                    ("c", "3", "M1", 1, D("5.00"), D("0.00")), ("d", "1", "M2", 1, D("2.00"), D("0.00"))],
}
T1, T2 = ts("2027-01-01 02:00:00"), ts("2027-01-02 02:00:00")


def feeds(spark, raw=None):
    return {feed: spark.createDataFrame((raw or RAW)[feed], schema) for feed, schema in S.FEEDS.items()}


@pytest.fixture()
def ledger(spark):
    return Ledger(spark, f"{storage_root(spark)}/platewise/test-{uuid.uuid4().hex}")


def landed(spark, *files):
    return spark.createDataFrame([(f"landing/{name}", at, n, line) for name, at, lines in files
                                  for n, line in enumerate(["header", *lines], 1)], S.LANDED_LINES)


def test_changes_count_only_once_committed(spark, ledger):
    change = ledger.change()
    change.add("raw.t", spark.range(3))
    assert not ledger.has("raw.t") and not Ledger(spark, ledger.base).has("raw.t")
    other = ledger.change()
    other.add("raw.t", spark.range(5))
    other.commit()
    assert Ledger(spark, ledger.base).table("raw.t").count() == 5
    with pytest.raises(FileExistsError):  # somebody else committed meanwhile
        change.commit()


def test_erased_history(spark, data_dir):
    from platewise.plans import history

    small = f"{data_dir}/sf0.001"
    got = erasure.erase_customers(spark, small)
    want = [(r[0], "ERASED", "ERASED", *r[3:]) if r[0].endswith("00") else r for r in
            duck(small, ["raw_customers", "customer_snapshots"]).sql(history.HISTORY_WITHOUT_KEYS_SQL).fetchall()]
    assert bag(rows(got.drop("customer_sk"))) == bag(want)


def test_one_version_a_day(spark, data_dir):
    small = f"{data_dir}/sf0.001"
    got = repair.repair_customer_history(spark, small)
    want = duck(small, ["raw_customers", "customer_snapshots"]).sql(repair.REPAIR_CUSTOMER_HISTORY_WITHOUT_KEYS_SQL).fetchall()
    assert bag(rows(got.drop("customer_sk"))) == bag(want)
    assert bag(rows(repair.one_version_a_day(got))) == bag(rows(got))


TRICKY = [("C1", 'q"u"o, te', "\\N"), ("", None, " lead "), ("line\nbreak", "cr\rx", "crlf\r\nx"), ("back\\slash", "\\", '\\"'),
          (None, None, None), ("", "", ""), ("null", " ", "\t"), ("", "", "")]


def test_bulk_loads_keep_every_value(spark, ledger, scratch):
    folder = f"{scratch}/customers"
    df = spark.createDataFrame(TRICKY, S.CUSTOMERS).repartition(3)
    df.write.options(header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(folder)
    assert bulk.bulk_load(ledger, "customers", folder) > 0
    assert bulk.bulk_load(ledger, "customers", folder) == 0  # no file twice
    assert bag(rows(ledger.table("raw.raw_customers"))) == bag(TRICKY)


@pytest.mark.parametrize("line", ["M1,Soup,R1,Thai", "M1,Soup,R1,Thai,5.00,more", "M1,Soup,R1,Thai,5.001", "M1,Soup,R1,Thai,n/a"])
def test_a_bad_row_fails_the_bulk_load(spark, ledger, scratch, line):
    with open(f"{scratch}/m.csv", "w") as file:
        file.write(f"a,b,c,d,e\nM0,Soup,R1,Thai,5.00\n{line}\n")
    with pytest.raises(Exception):
        bulk.bulk_load(ledger, "menu_items", scratch)
    assert not ledger.has("raw.raw_menu_items")
