"""Properties: staging ignores input partitioning and row order; reports agree."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import D, bag, d, rows, ts
from platewise import schemas as S
from platewise.operators import cleanse

version = st.tuples(
    st.sampled_from(["1", "2", "3", None]), st.sampled_from(["C1", "C2", None]),
    st.sampled_from(["R1", "R2"]), st.sampled_from([d("2026-01-01"), None]),
    st.sampled_from([D("1.00"), D("0.00"), D("-1.00")]),
    st.sampled_from(["PLACED", "CANCELLED", " cancelled"]),
    st.sampled_from([ts("2026-01-01 10:00:00"), ts("2026-01-01 11:00:00"), None]))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(version, min_size=1, max_size=25), st.integers(1, 5))
def test_staging_ignores_partitioning(spark, data, parts):
    df = spark.createDataFrame(data, S.ORDERS)
    shuffled = df.repartition(parts).orderBy(F.rand(parts))
    assert bag(rows(cleanse.stage_orders(df))) == bag(rows(cleanse.stage_orders(shuffled)))
    assert bag(rows(cleanse.keep_latest(df))) == bag(rows(cleanse.keep_latest(shuffled)))
    staged = cleanse.stage_orders(df)
    assert staged.count() == staged.select("order_id").distinct().count()


def test_reports_agree_on_live_units(spark, data_dir):
    from platewise.plans import reporting
    sf = f"{data_dir}/sf0.001"
    a = sum(r.total_quantity_ordered for r in reporting.popular_cuisines(spark, sf).collect())
    b = sum(r.total_quantity_ordered
            for r in reporting.most_ordered_restaurants(spark, sf).collect())
    c = sum(r.total_items_sold for r in reporting.restaurant_revenue(spark, sf).collect())
    assert a == b == c


line = st.tuples(st.sampled_from(["o1", "o2", "o3"]), st.sampled_from(["M1", "M10", "M2", "M3"]),
                 st.sampled_from(["CANCELLED", "DELIVERED", "cancelled"]))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=0, max_size=14))
def test_item_pairs_equal_naive_enumeration(spark, lines):
    import collections

    from platewise.operators import reports as R

    # Made-up lines; M1 and M10 share a name so that names merge.
    names = {"M1": "one", "M10": "one", "M2": "two", "M3": "three"}
    status = {}
    rows_ = []
    for i, (o, m, s) in enumerate(lines):
        s = status.setdefault(o, s)  # one status per order
        rows_.append((f"l{i}", o, d("2026-01-01"), s, "C", "c", "R", "r", m, names[m], "X", 1,
                      D("1.00"), D("0.00"), D("1.00"), D("1.00")))
    df = spark.createDataFrame(rows_, S.PUB_ORDER_ITEM)
    exp = collections.Counter()
    for a in rows_:
        for b in rows_:
            if a[1] == b[1] and a[3] != "CANCELLED" and a[8] < b[8]:
                exp[(a[9], b[9])] += 1
    got = {(r.item_1, r.item_2): r.times_ordered_together for r in R.item_pairs(df).collect()}
    assert got == dict(exp)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["1", "2", None]), st.integers(0, 50),
                          st.sampled_from(["A", "B", None])), min_size=0, max_size=30),
       st.integers(1, 4))
def test_consecutive_pairs_equal_a_lag_window(spark, data, parts):
    from pyspark.sql import Window

    # Made-up versions; the row index makes the order total.
    rows_ = [(o, t, s, i) for i, (o, t, s) in enumerate(data)]
    df = spark.createDataFrame(rows_, "order_id string, t int, status string, i int") \
        .repartition(parts)
    order = [F.col("t"), F.col("i")]
    got = cleanse.consecutive_pairs(df, ["order_id"], order, "status", "a", "b")
    w = Window.partitionBy("order_id").orderBy(*order)
    exp = df.select("order_id", F.lag("status").over(w).alias("a"), F.col("status").alias("b"),
                    F.row_number().over(w).alias("n")).where("n > 1").drop("n")
    assert bag(rows(got)) == bag(rows(exp))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.dictionaries(st.sampled_from(["C1", "C2", "C3", "C4", "C5"]),
                       st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(["X", "Y"])),
                       min_size=0, max_size=5),
       st.dictionaries(st.sampled_from(["C1", "C2", "C3", "C4", "C6"]),
                       st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(["X", "Y"])),
                       min_size=1, max_size=5))
def test_merge_with_unique_keys_is_idempotent(spark, start, snapshot):
    from platewise.operators import scd2
    from platewise.operators.keys import next_key_start
    from platewise.operators.model import dim_customer

    def fixed(df):
        return spark.createDataFrame(df.collect(), S.DIM_CUSTOMER)

    initial = fixed(dim_customer(spark.createDataFrame(
        [(k, n, c) for k, (n, c) in start.items()], S.CUSTOMERS), "2026-01-01"))
    staged = spark.createDataFrame([(k, n, c) for k, (n, c) in snapshot.items()], S.CUSTOMERS)

    def merge(dim):
        return fixed(scd2.scd2_merge(dim, staged, "customer_id", ["customer_name", "city"],
                                     "2026-02-01", "customer_sk",
                                     next_key_start(dim, "customer_sk")))

    once = merge(initial)
    twice = merge(once)
    assert bag(rows(once.drop("customer_sk"))) == bag(rows(twice.drop("customer_sk")))
    current = [r.customer_id for r in once.where("is_current").collect()]
    assert sorted(current) == sorted(set(start) | set(snapshot))
