from pyspark.sql import functions as F

from helpers import D, d, rows, ts
from platewise import schemas as S
from platewise.operators import cleanse


def orders(spark, data):
    return spark.createDataFrame(data, S.ORDERS)


def test_stage_validates_before_choosing_newest(spark):
    df = orders(spark, [
        ("1", "C1", "R1", d("2026-01-01"), D("10.00"), "DELIVERED", ts("2026-01-01 10:00:00")),
        ("1", "C1", "R1", d("2026-01-01"), D("-1.00"), "CANCELLED", ts("2026-01-02 10:00:00")),
        ("2", "C2", "R1", d("2026-01-01"), D("0.00"), "PLACED", ts("2026-01-01 09:00:00")),
        ("3", "C3", "R1", d("2026-01-01"), D("5.00"), "PLACED", None),
    ])
    latest = {r.order_id: r for r in cleanse.keep_latest(df).collect()}
    staged = {r.order_id: r for r in cleanse.stage_orders(df).collect()}
    assert latest["1"].total_amount == D("-1.00")
    assert staged["1"].total_amount == D("10.00")
    assert staged["2"].total_amount == D("0.00")  # a zero total passes
    assert "3" in latest and "3" not in staged  # null timestamp: newest unvalidated, rejected staged


def test_ties_are_broken_the_same_under_any_partitioning(spark):
    t = ts("2026-01-01 10:00:00")
    data = [("9", c, "R1", d("2026-01-01"), D("1.00"), "PLACED", t) for c in ["C3", "C1", "C2"]]
    df = orders(spark, data)
    for parts in (1, 3):
        out = cleanse.stage_orders(df.repartition(parts)).collect()
        assert [r.customer_id for r in out] == ["C1"]


def test_rank_versions_null_first_then_ties(spark):
    t = ts("2026-01-01 10:00:00")
    df = orders(spark, [
        ("1", "C2", "R1", d("2026-01-01"), D("1.00"), "A", t),
        ("1", "C1", "R1", d("2026-01-01"), D("1.00"), "A", t),
        ("1", None, "R1", d("2026-01-01"), D("1.00"), "A", t),
        ("1", "C9", "R1", d("2026-01-01"), D("1.00"), "A", None),
        (None, "C5", "R1", d("2026-01-01"), D("1.00"), "A", t),
        (None, "C4", "R1", d("2026-01-01"), D("1.00"), "A", t),
    ])
    ranked = cleanse.rank_versions(df).where(F.col("order_id") == "1").orderBy("rn").collect()
    assert [r.customer_id for r in ranked] == ["C9", "C1", "C2", None]
    nulls = cleanse.keep_latest(df).where(F.col("order_id").isNull()).collect()
    assert [r.customer_id for r in nulls] == ["C4"]  # all null ids form one group


def test_restaurant_and_menu_rules(spark):
    r = spark.createDataFrame(
        [(f"R{i}", "n", "c", "x", D(v) if v is not None else None)
         for i, v in enumerate(["-0.1", "0", "5", "5.1", None])], S.RESTAURANTS)
    kept = sorted(x.rating for x in cleanse.stage_restaurants(r).collect())
    assert kept == [D("0.0"), D("5.0")]
    m = spark.createDataFrame([("M1", "a", "R1", "c", D("0")), ("M2", "a", "R1", "c", D("1")),
                               ("M3", "a", "R1", "c", None)], S.MENU_ITEMS)
    assert [x.menu_item_id for x in cleanse.stage_menu_items(m).collect()] == ["M2"]


def test_order_item_rules(spark):
    li = spark.createDataFrame([
        ("L1", "1", "M1", 1, D("1.00"), D("0.00")),    # zero discount passes
        ("L2", "1", "M1", 0, D("1.00"), D("0.00")),    # zero quantity fails
        ("L3", "1", "M1", 1, D("0.00"), D("0.00")),    # zero price fails
        ("L4", "1", "M1", 1, D("1.00"), None),         # null discount fails
        ("L5", "1", "M1", 2, D("10.00"), D("25.00")),  # discount above gross passes
        ("L6", "1", "M1", 1, D("1.00"), D("-0.01")),
    ], S.ORDER_ITEMS)
    assert sorted(x.order_item_id for x in cleanse.stage_order_items(li).collect()) == ["L1", "L5"]


def test_customers_keep_repeats_and_empty_strings(spark):
    c = spark.createDataFrame([("C1", "A", "X"), ("C1", "A", "X"), ("C2", "", "Y"),
                               ("C3", "B", None)], S.CUSTOMERS)
    assert len(rows(cleanse.stage_customers(c))) == 3


def test_update_where_sees_old_row(spark):
    c = spark.createDataFrame([("C1", "A", " varnpur"), ("C2", "B", "VARNPUR "),
                               ("C3", "C", "Other"), ("C4", "D", None)], S.CUSTOMERS)
    out = cleanse.update_where(c, cleanse.normalized_match("city", "varnpur"),
                               {"city": F.lit("Varnpur"), "customer_name": F.col("city")})
    got = {r.customer_id: (r.customer_name, r.city) for r in out.collect()}
    assert got["C1"] == (" varnpur", "Varnpur")
    assert got["C2"] == ("VARNPUR ", "Varnpur")
    assert got["C3"] == ("C", "Other")
    assert got["C4"] == ("D", None)


def test_sort_ranking_equals_window_ranking(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/raw_orders.parquet").select(*S.names(S.ORDERS))
    a = cleanse.rank_versions(raw).collect()
    b = cleanse.rank_versions_by_sort(raw).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_sort_ranking_splits_a_hot_key(spark):
    # Made-up rows: one null order id holds most of them.
    t0 = ts("2026-01-01 00:00:00")
    import datetime as dt
    data = [(None, f"C{i}", "R1", d("2026-01-01"), D("1.00"), "A", t0 + dt.timedelta(seconds=i))
            for i in range(3000)] + [("7", "C1", "R1", d("2026-01-01"), D("1.00"), "A", t0)]
    df = spark.createDataFrame(data, S.ORDERS).repartition(6)
    out = cleanse.rank_versions_by_sort(df)
    nulls = out.where(F.col("order_id").isNull()).orderBy("rn").collect()
    assert [r.rn for r in nulls] == list(range(1, 3001))
    assert nulls[0].customer_id == "C2999"  # newest first
    assert out.where(F.col("order_id") == "7").first().rn == 1


def test_command_line_runs_a_report(spark, data_dir, scratch):
    from platewise.__main__ import main
    out = f"{scratch}/revenue"
    main(["report", "restaurant_revenue", f"{data_dir}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_consecutive_pairs_within_a_hot_key(spark):
    import datetime as dt
    t0 = ts("2026-01-01 00:00:00")
    # Made-up versions: one order holds almost all rows, statuses alternate.
    data = [("7", "C1", "R1", d("2026-01-01"), D("1.00"), "AB"[i % 2],
             t0 + dt.timedelta(seconds=i)) for i in range(2001)]
    data += [("8", "C1", "R1", d("2026-01-01"), D("1.00"), "A", t0)]
    df = spark.createDataFrame(data, S.ORDERS).repartition(5)
    pairs = cleanse.consecutive_pairs(df, ["order_id"], [F.col("last_updated_timestamp")],
                                      "status", "from_status", "to_status")
    got = sorted((r.from_status, r.to_status) for r in pairs.collect())
    assert got == sorted([("A", "B")] * 1000 + [("B", "A")] * 1000)
