import uuid

from helpers import D, d, ts
from platewise import schemas as S
from platewise.sources import landed


def lines(spark, rows):
    return spark.createDataFrame(rows, S.LANDED_LINES)


def test_quoting_nulls_and_carriage_returns(spark):
    t = ts("2027-01-01 02:00:00")
    f = "landing/customers/20270101/customers_00_001.csv"
    df = lines(spark, [
        (f, t, 1, "﻿customer_id,customer_name,city"),
        (f, t, 2, 'C1,"Lee, Ann",X'),              # quoted comma
        (f, t, 3, 'C2,"Bo ""Express""",Y\r'),       # doubled quote, carriage return
        (f, t, 4, 'C3,Cy,""'),                      # quoted empty: empty string
        (f, t, 5, "C4,,\\N"),                       # empty and \N: null
        (f, t, 6, "C5,Dee"),                        # missing field
        (f, t, 7, "C6,E,F,G"),                      # extra field
        (f, t, 8, 'C7,"open,Z'),                    # unterminated quote
    ])
    good = {r.customer_id: r for r in landed.load_feed(df, "customers").collect()}
    assert good["C1"].customer_name == "Lee, Ann"
    assert good["C2"].customer_name == 'Bo "Express"' and good["C2"].city == "Y"
    assert good["C3"].city == ""
    assert good["C4"].customer_name is None and good["C4"].city is None
    bad = {r.line_no: r.reason for r in landed.quarantine(df, ["customers"]).collect()}
    assert set(bad) == {6, 7, 8}
    assert set(good) == {"C1", "C2", "C3", "C4"}


def test_typed_fields(spark):
    t = ts("2027-01-01 03:00:00")
    f = "landing/orders/20270101/orders_00_001.csv"
    head = "order_id,customer_id,restaurant_id,order_date,total_amount,status,ts"
    body = [
        "1,C1,R1,2027-01-02,250.00,PLACED,2027-01-02 10:00:00",   # good
        "2,C1,R1,2027-01-02,250,PLACED,2027-01-02 10:00:00",      # no decimals: good
        "3,C1,R1,2027-02-30,250.00,PLACED,2027-01-02 10:00:00",   # no such day
        "4,C1,R1,01/03/2027,250.00,PLACED,2027-01-02 10:00:00",   # wrong date format
        '5,C1,R1,2027-01-02,"12,50",PLACED,2027-01-02 10:00:00',  # decimal comma
        "6,C1,R1,2027-01-02, 250.00,PLACED,2027-01-02 10:00:00",  # leading space
        "7,C1,R1,2027-01-02,n/a,PLACED,2027-01-02 10:00:00",
        "8,C1,R1,2027-01-02,-1.00,PLACED,2027-01-02 10:00:00",    # negative parses
        "9,C1,R1,2027-01-02,123456789.00,PLACED,2027-01-02 10:00:00",  # overflow
        "10,C1,R1,2027-01-02,1.234,PLACED,2027-01-02 10:00:00",   # three decimals
        "11,C1,R1,,\\N,PLACED,2027-01-02 25:00:00",               # bad hour
        "12,C1,R1,,\\N,,",                                        # nulls are fine
    ]
    df = lines(spark, [(f, t, 1, head)] + [(f, t, i + 2, b) for i, b in enumerate(body)])
    good = {r.order_id: r for r in landed.load_feed(df, "orders").collect()}
    assert set(good) == {"1", "2", "8", "12"}
    assert good["2"].total_amount == D("250.00")
    assert good["1"].order_date == d("2027-01-02")
    assert good["1"].last_updated_timestamp == ts("2027-01-02 10:00:00")
    assert good["12"].order_date is None and good["12"].status is None
    bad = landed.quarantine(df, ["orders"]).collect()
    assert len(bad) == 8 and all(r.feed == "orders" for r in bad)


def test_only_earliest_copy_counts_and_header_is_skipped(spark):
    f = "landing/restaurants/20270101/restaurants_00_001.csv"
    early, late = ts("2027-01-01 02:00:00"), ts("2027-01-01 05:00:00")
    head = "restaurant_id,restaurant_name,cuisine,city,rating"
    df = lines(spark, [
        (f, late, 1, head), (f, late, 2, "R1,A,Thai,X,4.5"),
        (f, early, 1, head), (f, early, 2, "R1,A,Thai,X,6.5"), (f, early, 3, "R2,B,Thai,X,4.55"),
    ])
    good = landed.load_feed(df, "restaurants").collect()
    assert [(r.restaurant_id, r.rating, r.line_no) for r in good] == [("R1", D("6.5"), 2)]
    bad = landed.quarantine(df).collect()
    assert [(r.feed, r.line_no) for r in bad] == [("restaurants", 3)]


def test_feed_csv_reader_keeps_text_exactly(spark, scratch):
    from platewise.sources.tables import read_feed_csv
    with open(f"{scratch}/customers.csv", "w") as fh:
        fh.write('customer_id,customer_name,city\n'
                 'C1," Lee, Ann ",X\n'
                 'C2,"Bo ""Express""", Y \n'
                 'C3,Cy,""\n'
                 'C4,,\\N\n')
    got = {r.customer_id: (r.customer_name, r.city)
           for r in read_feed_csv(spark, f"{scratch}/customers.csv", S.CUSTOMERS).collect()}
    assert got == {"C1": (" Lee, Ann ", "X"), "C2": ('Bo "Express"', " Y "),
                   "C3": ("Cy", ""), "C4": (None, None)}


def test_line_separators_inside_quotes_and_doubled_carriage_returns(spark):
    t, f = ts("2027-01-01 02:00:00"), "landing/customers/20270101/customers_00_002.csv"
    df = lines(spark, [(f, t, 1, "customer_id,customer_name,city"), (f, t, 2, 'C1,"a\rb\u2028c",X'), (f, t, 3, "C2,Bo,Y\r\r")])
    good = {r.customer_id: r for r in landed.load_feed(df, "customers").collect()}
    assert good["C1"].customer_name == "a\rb\u2028c"
    assert good.get("C2") is None or good["C2"].city == "Y\r"
