"""Edge cases on the sample feeds: repeats, cascades, history across appends, failures."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import D
from platewise import schemas as S
from platewise.operators import cleanse, model, quality
from platewise.operators import reports as R
from platewise.operators.keys import assign_keys
from platewise.operators.scd2 import scd2_change
from platewise.sources.tables import read_feed_csv

# Made-up feeds: every pair of dishes is ordered together once, one order is sent again
# with a later status, and one order has a dish of another restaurant.
SAMPLE = {
    "customers": ["customer_id,customer_name,city", "U1,Mira Lund,Varnpur", "U2,Teo Brandt,Osterby", "U3,Ines Falk,Varnpur"],
    "restaurants": ["restaurant_id,restaurant_name,cuisine,city,rating", "H1,Copper Pan,Stew,Varnpur,4.9",
                    "H2,Night Oven,Pizza,Osterby,3.1", "H3,Salt Pier,Fish,Varnpur,2.7"],
    "menu_items": ["menu_item_id,menu_item_name,restaurant_id,cuisine,price", "D1,Bean Pot,H1,Stew,9", "D2,Rye Bread,H1,Stew,3",
                   "D3,White Pie,H2,Pizza,11", "D4,Garlic Knots,H2,Pizza,5", "D5,Smoked Eel,H3,Fish,14", "D6,Pickled Roe,H3,Fish,7"],
    "orders": ["order_id,customer_id,restaurant_id,order_date,total_amount,status,last_updated_timestamp",
               "71,U1,H1,2026-03-02,21,DELIVERED,2026-03-02 12:00:00", "72,U2,H2,2026-03-04,25,PLACED,2026-03-04 09:00:00",
               "72,U2,H2,2026-03-04,25,CANCELLED,2026-03-04 09:30:00", "73,U1,H3,2026-03-09,12,DELIVERED,2026-03-09 20:00:00"],
    "order_items": ["order_item_id,order_id,menu_item_id,quantity,unit_price,discount_amount", "L1,71,D1,2,9,0", "L2,71,D2,1,3,1",
                    "L3,72,D3,1,11,0", "L4,72,D5,1,14,2", "L5,73,D6,1,7,0", "L6,73,D4,3,5,3"],
}


@pytest.fixture(scope="module")
def feeds(spark):
    folder = f"/tmp/platewise-edge-{uuid.uuid4().hex[:8]}"
    out = {}
    for feed, text in SAMPLE.items():
        os.makedirs(f"{folder}/{feed}")
        with open(f"{folder}/{feed}/part.csv", "w") as fh:
            fh.write("\n".join(text) + "\n")
        out[feed] = read_feed_csv(spark, f"{folder}/{feed}", S.FEEDS[feed]).cache()
    return out


def _star(spark, feeds, orders_stage=None):
    st = {f: fn(feeds[f]) for f, fn in cleanse.STAGERS.items()}
    if orders_stage is not None:
        st["orders"] = orders_stage
    def fix(df, schema):
        """Collected and rebuilt so surrogate keys are fixed, as stored tables are."""
        return spark.createDataFrame(df.collect(), schema)

    dc = fix(model.dim_customer(st["customers"], "2026-01-01"), S.DIM_CUSTOMER)
    dr = fix(model.dim_restaurant(st["restaurants"]), S.DIM_RESTAURANT)
    dm = fix(model.dim_menu_item(st["menu_items"], dr), S.DIM_MENU_ITEM)
    lines = model.order_lines(st["order_items"], st["orders"], dc, dr, dm)
    fact = fix(model.fact_order_item(lines), S.FACT_ORDER_ITEM)
    return dc, dr, dm, fact, model.pub_order_item(lines)


def test_reports_of_a_build(spark, feeds):
    *_, pub = _star(spark, feeds)
    revenue = {r.restaurant_id: (r.total_items_sold, r.net_revenue) for r in R.restaurant_revenue(pub.where("order_id <> '72'")).collect()}
    assert revenue == {"H1": (3, D("20.00")), "H3": (4, D("19.00"))}
    rates = {r.customer_id: r.cancellation_rate_pct for r in R.cancellation_rate(pub).collect()}
    assert rates == {"U1": D("0.00"), "U2": D("100.00")}


def test_both_order_loads_appended_double_everything(spark, feeds):
    both = cleanse.keep_latest(feeds["orders"]).unionByName(cleanse.stage_orders(feeds["orders"]))
    _, _, _, fact, pub = _star(spark, feeds, both)
    assert fact.count() == 12
    assert quality.duplicates(fact, "order_item_id").count() == 6
    assert {r.times_ordered_together for r in R.item_pairs(pub).collect()} == {4}


def test_repeated_customer_doubles_lines(spark, feeds):
    twice = dict(feeds, customers=feeds["customers"].unionByName(
        feeds["customers"].where("customer_id = 'U1'")))
    dc, _, _, fact, pub = _star(spark, twice)
    assert fact.count() == 10  # U1 has four lines
    assert quality.duplicates(dc, "customer_sk").count() == 0
    assert [r.order_item_id for r in quality.duplicates(fact, "order_item_id").collect()] != []
    assert quality.multiple_current(dc).first().customer_id == "U1"


def test_rejected_restaurant_cascades(spark, feeds):
    bad = feeds["restaurants"].withColumn(
        "rating", F.when(F.col("restaurant_id") == "H3", F.lit(6).cast("decimal(3,1)"))
        .otherwise(F.col("rating")))
    dc, dr, dm, fact, pub = _star(spark, dict(feeds, restaurants=bad))
    assert dm.count() == 4  # its two menu items drop out
    # Lines of its orders (73) and lines that ordered its items (D5, D6) vanish.
    assert fact.count() == 3
    for dim, key in ((dc, "customer_sk"), (dr, "restaurant_sk"), (dm, "menu_item_sk")):
        assert quality.orphans(fact, dim, key).count() == 0


def test_appended_facts_keep_the_old_name_after_a_rename(spark, feeds):
    dc, dr, dm, fact, _ = _star(spark, feeds)
    prepub1 = model.prepub_order_item(fact.where("order_id = '71'"))
    renamed = scd2_change(dc, F.col("customer_id") == "U1",
                          {"customer_name": F.lit("Mira Holm")}, "2026-09-01", "customer_sk", 100)
    renamed = spark.createDataFrame(renamed.collect(), S.DIM_CUSTOMER)
    st = {f: fn(feeds[f]) for f, fn in cleanse.STAGERS.items()}
    later = model.order_lines(st["order_items"].where("order_id = '73'"), st["orders"],
                              renamed, dr, dm)
    prepub2 = model.prepub_order_item(assign_keys(later.select(
        *S.names(S.PREPUB_ORDER_ITEM)), "order_item_sk", 1000))
    pub = model.publish(prepub1.unionByName(prepub2), renamed, dr, dm)
    rows = {(r.customer_id, r.customer_name) for r in R.top_customers(pub).collect()}
    assert rows == {("U1", "Mira Lund"), ("U1", "Mira Holm")}


def test_extra_field_fails_the_load(spark, tmp_path):
    path = tmp_path / "items.csv"
    # Made-up line with a seventh field for a six-column feed.
    path.write_text("a,b,c,d,e,f\nOI1,1,M1,1,2.00,0.00,extra\n")
    with pytest.raises(Exception):
        read_feed_csv(spark, str(path), S.ORDER_ITEMS).collect()


def test_amount_overflow_raises(spark):
    li = spark.createDataFrame([("L", "o", "M", 200, D("99999999.99"), D("0.00"))],
                               S.ORDER_ITEMS)
    with pytest.raises(Exception):
        model.line_amounts(li).collect()
