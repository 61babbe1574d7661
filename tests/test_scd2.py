import os
import uuid

from pyspark.sql import functions as F

from helpers import d, rows
from platewise import schemas as S
from platewise.operators import scd2
from platewise.operators.keys import assign_keys, next_key_start
from platewise.operators.model import dim_customer
from platewise.operators import quality
from platewise.plans import history

KEY, TRACKED = "customer_id", ["customer_name", "city"]


def initial(spark, rows, as_of="2024-01-01"):
    # Collected and rebuilt so the keys are fixed, as a stored table would be.
    return spark.createDataFrame(
        dim_customer(spark.createDataFrame(rows, S.CUSTOMERS), as_of).collect(), S.DIM_CUSTOMER)


def merge(spark, dim, staged_rows, day):
    staged = spark.createDataFrame(staged_rows, S.CUSTOMERS)
    out = scd2.scd2_merge(dim, staged, KEY, TRACKED, day, "customer_sk",
                          next_key_start(dim, "customer_sk"))
    return spark.createDataFrame(out.collect(), S.DIM_CUSTOMER)


def current(dim):
    return sorted((r.customer_id, r.customer_name, r.city)
                  for r in dim.where(F.col("is_current")).collect())


def test_merge_cases(spark):
    dim = initial(spark, [("C1", "A", "X"), ("C2", "B", "Y"), ("C3", "C", "Z"),
                          ("C5", "E", "V")])
    staged = [("C1", "A", "X"),        # unchanged
              ("C2", "B", "Moved"),    # changed
              ("C4", "D", "W"),        # new
              ("C5", "E", None),       # differs only by a null: no change
              ("C5", "E2", "V")]       # second staged row that differs
    out = merge(spark, dim, staged, "2024-02-01")
    cur = current(out)
    assert ("C1", "A", "X") in cur and ("C3", "C", "Z") in cur  # unchanged and absent stay
    assert ("C2", "B", "Moved") in cur and ("C2", "B", "Y") not in cur
    assert ("C4", "D", "W") in cur
    # C5: the current row differs from one staged row, so it closes and both staged rows open
    assert [c for c in cur if c[0] == "C5"] == [("C5", "E", None), ("C5", "E2", "V")]
    closed = out.where(~F.col("is_current")).collect()
    assert {r.customer_id for r in closed} == {"C2", "C5"}
    assert all(r.effective_end_date == d("2024-01-31") for r in closed)
    assert out.select("customer_sk").distinct().count() == out.count()
    assert quality.multiple_current(out).collect()[0].customer_id == "C5"


def test_merge_is_idempotent_with_unique_keys(spark):
    dim = initial(spark, [("C1", "A", "X"), ("C2", "B", "Y")])
    staged = [("C1", "A", "Moved"), ("C3", "N", "Z")]
    once = merge(spark, dim, staged, "2024-02-01")
    twice = merge(spark, once, staged, "2024-02-01")
    assert once.count() == twice.count() and current(once) == current(twice)


def test_same_day_change_inverts_range_and_targeted_change_copies_only_closed(spark):
    dim = initial(spark, [("C1", "A", "X"), ("C2", "B", "Y")], "2024-01-01")
    one = scd2.scd2_change(dim, F.col("customer_id") == "C1", {"city": F.lit("Harborview")},
                           "2024-01-01", "customer_sk", next_key_start(dim, "customer_sk"))
    one = spark.createDataFrame(one.collect(), S.DIM_CUSTOMER)
    two = scd2.scd2_change(one, F.col("customer_id") == "C1", {"city": F.lit("Harborview")},
                           "2024-01-01", "customer_sk", next_key_start(one, "customer_sk"))
    two = spark.createDataFrame(two.collect(), S.DIM_CUSTOMER)
    assert current(two) == [("C1", "A", "Harborview"), ("C2", "B", "Y")]
    assert two.count() == 4
    assert quality.inverted_ranges(two).count() == 2


def test_classify_snapshot(spark):
    dim = initial(spark, [("C1", "A", "X"), ("C2", "B", "Y")])
    staged = spark.createDataFrame([("C1", "A", "X"), ("C2", "B", "Z"), ("C3", "C", "W"),
                                    ("C3", "C", "W")], S.CUSTOMERS)
    kinds = sorted((r.customer_id, r.change_kind)
                   for r in scd2.classify_snapshot(dim, staged, KEY, TRACKED).collect())
    assert kinds == [("C1", "unchanged"), ("C2", "changed"), ("C3", "new"), ("C3", "new")]


def test_keys_are_distinct_and_above_start(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumnRenamed("id", "v")
    keyed = assign_keys(df, "k", 1000)
    got = [r.k for r in keyed.collect()]
    assert len(set(got)) == 5000 and min(got) >= 1000
    nxt = next_key_start(keyed, "k")
    more = assign_keys(df, "k", nxt).collect()
    assert not set(got) & {r.k for r in more}


def test_targeted_changes_of_other_customers_do_not_share_storage(spark, data_dir):
    inputs, ids = f"{data_dir}/sf0.001", F.col("customer_id")
    one = history.scd2_targeted_change(spark, inputs, ids.endswith("01"))
    two = history.scd2_targeted_change(spark, inputs, ids.endswith("02"))
    moved = [{r.customer_id[-2:] for r in x.where("city = 'Harborview'").collect()} for x in (one, two)]
    assert moved == [{"01"}, {"02"}]
