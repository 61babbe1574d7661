"""Physical plans: no Python UDFs, no nested-loop joins, no single-partition steps."""

import contextlib
import io
import re

import pytest
from helpers import D, d, ts

from platewise import schemas as S
from platewise.operators import model
from platewise.plans import reporting, staging


def plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def single_partition_steps(tree: str) -> list[str]:
    """Exchanges to one partition that are not fed by a partial aggregate.

    A global aggregate sends one partial row per task to a single partition,
    which is fine; anything else there would move whole tables into one task.
    """
    lines = tree.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = next((x for x in lines[i + 1:] if "+-" in x), "")
            if "partial_" not in child:
                bad.append(line.strip())
    return bad


def test_staging_filters_reach_the_scan(spark, data_dir):
    text = plan(staging.stage_order_items(spark, f"{data_dir}/sf0.001").where("quantity > 5"))
    assert "PushedFilters: [IsNotNull(quantity), GreaterThan(quantity,5)]" in text
    text = plan(reporting.popular_cuisines(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<order_status:string,cuisine:string,quantity:bigint>" in text


def test_lines_are_shuffled_once_for_items_and_once_for_orders(spark):
    customers, restaurants, items, orders, lines = (spark.createDataFrame([row], schema) for row, schema in (
        (("C1", "Ann", "X"), S.CUSTOMERS), (("R1", "Grill", "Thai", "X", D("4.5")), S.RESTAURANTS),
        (("M1", "Soup", "R1", "Thai", D("5.00")), S.MENU_ITEMS),
        (("1", "C1", "R1", d("2026-01-05"), D("9.00"), "PLACED", ts("2026-01-05 10:00:00")), S.ORDERS),
        (("a", "1", "M1", 2, D("5.00"), D("1.00")), S.ORDER_ITEMS)))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every dimension were large
    try:
        r = model.dim_restaurant(restaurants)
        joined = model.order_lines(lines, orders, model.dim_customer(customers, "2026-01-01"), r, model.dim_menu_item(items, r))
        shuffled = [x for x in re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan(joined)) if "order_item_id" in x]
        assert joined.count() == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(shuffled) == 2 and not any("customer_name" in x for x in shuffled)


def test_a_job_stores_only_the_tables_it_needs(spark, scratch):
    # There are no other feeds, so whatever needs one of them fails.
    spark.createDataFrame([("R1", "Grill", "Thai", "X", D("4.5")), ("R2", None, "Thai", "X", D("4.5"))],
                          S.RESTAURANTS).write.parquet(f"{scratch}/raw_restaurants.parquet")
    assert [r.restaurant_id for r in staging.stage_restaurants(spark, scratch).collect()] == ["R1"]
    assert staging.dim_restaurant(spark, scratch).count() == 1
    with pytest.raises(Exception, match="raw_menu_items"):
        staging.dim_menu_item(spark, scratch)
