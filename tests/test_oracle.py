"""Jobs over the small given tables against their reference SQL in DuckDB."""

import pytest

from helpers import bag, duck, rows
from platewise.plans import ( history, landing, repair,
                             staging)

RAW = ["raw_customers", "raw_restaurants", "raw_menu_items", "raw_orders", "raw_order_items",
       "customer_snapshots", "landed_lines", "late_landed_lines"]


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_history_without_keys(spark, small):
    dim = history.apply_customer_snapshots(spark, small).drop("customer_sk")
    exp = duck(small, RAW).sql(history.HISTORY_WITHOUT_KEYS_SQL).fetchall()
    assert bag(rows(dim)) == bag(exp)
    got = history.apply_customer_snapshots(spark, small)
    assert got.select("customer_sk").distinct().count() == got.count()


def test_same_day_merge_inverts_closed_versions(spark, small):
    got = history.dq_inverted_validity(spark, small).drop("customer_sk")
    sql = history.history_sql(("2026-03-01",), "2026-03-01") + \
        "SELECT * FROM history WHERE effective_end_date < effective_start_date"
    assert bag(rows(got)) == bag(duck(small, RAW).sql(sql).fetchall())
    assert got.count() > 0


KEYED = [
    (staging.dim_customer_initial, staging.DIM_CUSTOMER_INITIAL_WITHOUT_KEYS_SQL,
     ["customer_sk"]),
    (staging.dim_restaurant, staging.DIM_RESTAURANT_WITHOUT_KEYS_SQL, ["restaurant_sk"]),
    (staging.dim_menu_item, staging.DIM_MENU_ITEM_WITHOUT_KEYS_SQL,
     ["menu_item_sk", "restaurant_sk"]),
    (staging.surrogate_keys, staging.SURROGATE_KEYS_WITHOUT_KEYS_SQL, ["order_item_sk"]),
    (staging.fact_order_item, staging.FACT_ORDER_ITEM_WITHOUT_KEYS_SQL,
     ["order_item_sk", "customer_sk", "restaurant_sk", "menu_item_sk"]),
    (history.scd2_targeted_change, history.SCD2_TARGETED_CHANGE_WITHOUT_KEYS_SQL,
     ["customer_sk"]),
    (history.scd2_expire_first_snapshot, history.SCD2_EXPIRE_FIRST_SNAPSHOT_WITHOUT_KEYS_SQL,
     ["customer_sk"]),
]


@pytest.mark.parametrize("job,sql,keys", KEYED, ids=[k[0].__name__ for k in KEYED])
def test_keyed_outputs(spark, small, job, sql, keys):
    df = job(spark, small)
    own = keys[0]
    assert df.select(own).distinct().count() == df.count()
    assert df.where(df[own].isNull()).count() == 0
    assert bag(rows(df.drop(*keys))) == bag(duck(small, RAW).sql(sql).fetchall())


def test_typed_append_is_idempotent(spark, small):
    first = bag(rows(landing.typed_append(spark, small)))
    again = bag(rows(landing.typed_append(spark, small)))
    assert first == again == bag(duck(small, RAW).sql(landing.TYPED_APPEND_SQL).fetchall())
