"""Streaming jobs: results equal the batch operators, across stops and restarts."""

import os
import uuid

from pyspark.sql import functions as F

from helpers import D, bag, d, rows, ts
from platewise import schemas as S
from platewise.operators import cleanse, model
from platewise.session import storage_root
from platewise.streaming import jobs as J
from platewise.streaming import orders as O


def _drop(spark, df, folder, i):
    """Land one more file in the stream's input folder, newer than the ones before."""
    path = f"{folder}/part{i:03d}"
    df.coalesce(1).write.parquet(path)
    for root, _, files in os.walk(path):
        for f in files:
            os.utime(os.path.join(root, f), (1_700_000_000 + i, 1_700_000_000 + i))


def _stream(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
            .parquet(folder))


def _base(spark):
    return f"{storage_root(spark)}/platewise/test-stream-{uuid.uuid4().hex[:8]}"


ORDERS = [
    ("1", "C1", "R1", d("2026-01-01"), D("5.00"), "PLACED", ts("2026-01-01 10:00:00")),
    ("1", "C1", "R1", d("2026-01-01"), D("5.00"), "DELIVERED", ts("2026-01-01 12:00:00")),
    ("1", "C1", "R1", d("2026-01-01"), D("-1.00"), "CANCELLED", ts("2026-01-03 12:00:00")),
    ("2", "C2", "R1", d("2026-01-01"), D("7.00"), "CANCELLED", ts("2026-01-21 09:00:00")),
    ("2", "C2", "R1", d("2026-01-01"), D("7.00"), "PLACED", ts("2026-01-01 09:00:00")),
    ("3", "C3", "R1", None, D("1.00"), "PLACED", ts("2026-01-01 09:00:00")),
]


def test_latest_orders_stream_survives_restart(spark, scratch):
    folder, base = f"{scratch}/orders", _base(spark)
    ck = f"{base}/checkpoint"
    df = spark.createDataFrame(ORDERS, S.ORDERS)
    job = J.StagedOrdersUpsert(spark, base)
    # The late cancellation of order 2 arrives first; the older version must not win.
    _drop(spark, spark.createDataFrame(ORDERS[3:4], S.ORDERS), folder, 0)
    _drop(spark, spark.createDataFrame(ORDERS[:2], S.ORDERS), folder, 1)
    job.run(_stream(spark, folder, S.ORDERS), ck)
    _drop(spark, spark.createDataFrame(ORDERS[4:] + ORDERS[2:3], S.ORDERS), folder, 2)
    job.compact()
    job.run(_stream(spark, folder, S.ORDERS), ck)  # restart from saved progress
    job.run(_stream(spark, folder, S.ORDERS), ck)  # nothing new: no change
    assert bag(rows(job.result().select(*S.names(S.ORDERS)))) == \
        bag(rows(cleanse.stage_orders(df)))


def test_dedup_stream_keeps_each_distinct_row_once(spark, scratch):
    folder, base = f"{scratch}/lines", _base(spark)
    line = ("L1", "1", "M1", 1, D("1.00"), None)
    fix = ("L1", "1", "M1", 2, D("1.00"), None)  # re-sent with another quantity
    _drop(spark, spark.createDataFrame([line, line], S.ORDER_ITEMS), folder, 0)
    J.dedup_lines(_stream(spark, folder, S.ORDER_ITEMS), f"{base}/out", f"{base}/ck")
    _drop(spark, spark.createDataFrame([line, fix], S.ORDER_ITEMS), folder, 1)
    J.dedup_lines(_stream(spark, folder, S.ORDER_ITEMS), f"{base}/out", f"{base}/ck")
    got = rows(spark.read.parquet(f"{base}/out"))
    assert sorted(got, key=str) == sorted([line, fix], key=str)


def test_landed_orders_stream_loads_each_file_once(spark, scratch):
    folder, base = f"{scratch}/landed", _base(spark)
    f = "landing/orders/20270101/orders_00_001.csv"
    head = "order_id,customer_id,restaurant_id,order_date,total_amount,status,ts"
    good = "9,C1,R1,2027-01-01,1.00,PLACED,2027-01-01 10:00:00"
    first = [(f, ts("2027-01-01 03:00:00"), 1, head), (f, ts("2027-01-01 03:00:00"), 2, good),
             (f, ts("2027-01-01 03:00:00"), 3, "bad,line")]
    again = [(f, ts("2027-01-01 07:00:00"), n, x) for _, _, n, x in first]
    job = J.LandedOrdersIngest(spark, base)
    _drop(spark, spark.createDataFrame(first, S.LANDED_LINES), folder, 0)
    job.run(_stream(spark, folder, S.LANDED_LINES), f"{base}/ck")
    _drop(spark, spark.createDataFrame(again, S.LANDED_LINES), folder, 1)  # a second copy
    job.run(_stream(spark, folder, S.LANDED_LINES), f"{base}/ck")
    out = job.result().collect()
    assert [(r.file_name, r.line_no, r.order_id) for r in out] == [(f, 2, "9")]
    bad = spark.read.parquet(job.bad).collect()
    assert [(r.line_no, r.reason) for r in bad] == [(3, "expected 7 fields, got 2")]


def test_hourly_counts_include_late_rows(spark, scratch):
    folder, base = f"{scratch}/hourly", _base(spark)
    job = J.HourlyCounts(spark, base)
    _drop(spark, spark.createDataFrame(ORDERS[3:4], S.ORDERS), folder, 0)
    _drop(spark, spark.createDataFrame(ORDERS[:3] + ORDERS[:1], S.ORDERS), folder, 1)
    job.run(_stream(spark, folder, S.ORDERS), f"{base}/ck")
    got = {(r.window_start, r.status): r.versions for r in job.result().collect()}
    assert got[(ts("2026-01-01 10:00:00"), "PLACED")] == 1  # the repeat counts once
    assert got[(ts("2026-01-21 09:00:00"), "CANCELLED")] == 1
    assert len(got) == 4


def test_live_units_retract_cancelled_orders(spark, scratch):
    base = _base(spark)
    o_dir, l_dir = f"{scratch}/o", f"{scratch}/l"
    cust = spark.createDataFrame([("C1", "A", "X"), ("C2", "B", "Y")], S.CUSTOMERS)
    rest = spark.createDataFrame([("R1", "Rn", "Thai", "X", D("4.0"))], S.RESTAURANTS)
    menu = spark.createDataFrame([("M1", "m", "R1", "Thai", D("2.00"))], S.MENU_ITEMS)
    lines = [("L1", "1", "M1", 3, D("2.00"), D("0.00")), ("L2", "2", "M1", 4, D("2.00"),
                                                           D("0.00"))]
    job = O.LiveRestaurantUnits(spark, base, cust, rest, menu)
    _drop(spark, spark.createDataFrame(lines, S.ORDER_ITEMS), l_dir, 0)
    _drop(spark, spark.createDataFrame(ORDERS[:2] + ORDERS[4:5], S.ORDERS), o_dir, 0)
    events = O.as_events(_stream(spark, o_dir, S.ORDERS), _stream(spark, l_dir, S.ORDER_ITEMS))
    job.run(events, f"{base}/ck")
    assert [tuple(r) for r in job.result().collect()] == [("R1", "Rn", 7)]
    # The late cancellation of order 2 retracts its units.
    _drop(spark, spark.createDataFrame(ORDERS[3:4], S.ORDERS), o_dir, 1)
    events = O.as_events(_stream(spark, o_dir, S.ORDERS), _stream(spark, l_dir, S.ORDER_ITEMS))
    job.run(events, f"{base}/ck")
    assert [tuple(r) for r in job.result().collect()] == [("R1", "Rn", 3)]
    assert job.result().where(F.col("total_quantity_ordered") <= 0).count() == 0


def test_published_lines_follow_their_orders_in_any_order(spark, scratch):
    """However the two feeds are cut and mixed, the end equals a build from all rows."""
    cust = spark.createDataFrame([("C1", "A", "X"), ("C2", "B", "Y"), ("C2", "B", "Y")], S.CUSTOMERS)
    rest = spark.createDataFrame([("R1", "Rn", "Thai", "X", D("4.0"))], S.RESTAURANTS)
    menu = spark.createDataFrame([("M1", "m", "R1", "Thai", D("2.00")), ("M2", "n", "R9", "Thai", D("2.00"))], S.MENU_ITEMS)
    lines = [("L1", "1", "M1", 3, D("2.00"), D("0.00")), ("L1", "1", "M1", 3, D("2.00"), D("0.00")),
             ("L2", "2", "M1", 4, D("2.00"), D("9.00")), ("L3", "1", "M2", 1, D("2.00"), D("0.00")),
             ("L4", "9", "M1", 1, D("2.00"), D("0.00")), ("L5", "4", "M1", 1, D("2.00"), D("0.00")),
             (None, "2", "M1", 1, D("2.00"), D("0.00"))]
    orders = [*ORDERS, ("4", "C1", "R1", d("2026-01-01"), D("5.00"), "PLACED", ts("2026-01-01 10:00:00")),
              ("4", "C7", "R1", d("2026-01-01"), D("5.00"), "PLACED", ts("2026-01-02 10:00:00"))]
    dims = model.dim_restaurant(cleanse.stage_restaurants(rest))
    wanted = bag(rows(model.pub_order_item(model.order_lines(
        spark.createDataFrame(lines[:-1], S.ORDER_ITEMS), cleanse.stage_orders(spark.createDataFrame(orders, S.ORDERS)),
        model.dim_customer(cust, "2026-01-01"), dims, model.dim_menu_item(menu, dims)))))
    assert len(wanted) == 2 and sum(wanted.values()) == 4
    for n, (line_cuts, order_cuts) in enumerate([((7,), (0, 3, 7, 8)), ((0, 2, 7), (8,)), ((1, 7), (1, 8))]):
        base, folder = _base(spark), f"{scratch}/{n}"
        job = O.PublishedLines(spark, base, cust, rest, menu)
        for i in range(max(len(line_cuts), len(order_cuts))):
            for name, data, cuts, schema in (("l", lines, line_cuts, S.ORDER_ITEMS), ("o", orders, order_cuts, S.ORDERS)):
                if i < len(cuts):
                    _drop(spark, spark.createDataFrame(data[cuts[i - 1] if i else 0:cuts[i]], schema), f"{folder}/{name}", i)
            events = O.as_events(_stream(spark, f"{folder}/o", S.ORDERS), _stream(spark, f"{folder}/l", S.ORDER_ITEMS))
            job.run(events, f"{base}/ck")  # each run restarts from the saved progress
        assert bag(rows(job.result())) == wanted


def test_hourly_counts_with_a_watermark_keep_rows_within_it(spark, scratch):
    folder, base = f"{scratch}/hourly-wm", _base(spark)
    job = J.HourlyCounts(spark, base, lateness="1 day")
    _drop(spark, spark.createDataFrame(ORDERS[3:4], S.ORDERS), folder, 0)  # 2026-01-21
    _drop(spark, spark.createDataFrame(ORDERS[:1], S.ORDERS), folder, 1)   # 20 days older
    job.run(_stream(spark, folder, S.ORDERS), f"{base}/ck")
    got = {(r.window_start, r.status): r.versions for r in job.result().collect()}
    assert got[(ts("2026-01-21 09:00:00"), "CANCELLED")] == 1
    # The row 20 days behind the newest event may or may not be counted, never twice.
    assert set(got) <= {(ts("2026-01-21 09:00:00"), "CANCELLED"),
                        (ts("2026-01-01 10:00:00"), "PLACED")}
    assert all(v == 1 for v in got.values())
