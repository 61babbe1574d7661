"""Report semantics on made-up published rows."""

from helpers import D, d
from platewise import schemas as S
from platewise.operators import model
from platewise.operators import reports as R


def pub(spark, rows):
    """rows: (line, order, status, customer, restaurant, item, name, qty, price, disc)."""
    data = [(li, o, d("2026-03-01"), st, c, c + "n", r, r + "n", m, nm, "X", q, D(p), D(ds),
             D(q) * D(p), D(q) * D(p) - D(ds)) for li, o, st, c, r, m, nm, q, p, ds in rows]
    return spark.createDataFrame(data, S.PUB_ORDER_ITEM)


def test_cancellation_spellings(spark):
    df = pub(spark, [("1", "o1", "CANCELLED", "C1", "R1", "M1", "a", 1, "1", "0"),
                     ("2", "o2", "cancelled", "C1", "R1", "M1", "a", 2, "1", "0"),
                     ("3", "o3", "PENDING", "C1", "R1", "M1", "a", 4, "1", "0")])
    assert R.most_ordered_items(df).first().total_quantity_ordered == 7
    assert R.popular_cuisines(df).first().total_quantity_ordered == 6
    assert R.most_ordered_restaurants(df).first().total_quantity_ordered == 6


def test_pairs_by_string_id_with_repeats(spark):
    df = pub(spark, [("1", "o", "DELIVERED", "C", "R", "M2", "two", 1, "1", "0"),
                     ("2", "o", "DELIVERED", "C", "R", "M2", "two", 5, "1", "0"),
                     ("3", "o", "DELIVERED", "C", "R", "M10", "ten", 1, "1", "0")])
    got = [(r.item_1, r.item_2, r.times_ordered_together) for r in R.item_pairs(df).collect()]
    assert got == [("ten", "two", 2)]


def test_rate_rounds_half_up_exactly(spark):
    rows = [(f"l{i}", f"o{i}", "CANCELLED" if i == 0 else "DELIVERED", "C", "R", "M", "a", 1,
             "1", "0") for i in range(32)]
    rows += [("x", "o0", "CANCELLED", "C", "R", "M", "a", 1, "1", "0")]  # second line
    got = R.cancellation_rate(pub(spark, rows)).first()
    assert (got.total_orders, got.cancelled_orders, got.cancellation_rate_pct) == \
        (32, 1, D("3.13"))


def test_negative_net(spark):
    li = spark.createDataFrame([("L", "o", "M", 2, D("10.00"), D("25.00"))], S.ORDER_ITEMS)
    r = model.line_amounts(li).first()
    assert (r.gross_amount, r.net_amount) == (D("20.00"), D("-5.00"))


def test_scorecard_and_rollup_laws(spark):
    df = pub(spark, [("1", "o1", "DELIVERED", "C1", "R1", "M1", "a", 1, "3.33", "0"),
                     ("2", "o2", "DELIVERED", "C2", "R1", "M1", "a", 1, "3.34", "0"),
                     ("3", "o3", "DELIVERED", "C2", "R1", "M1", "a", 1, "3.34", "0"),
                     ("4", "o4", "CANCELLED", "C3", "R2", "M1", "a", 1, "1", "0")])
    card = {r.restaurant_id: r for r in R.restaurant_scorecard(df).collect()}
    assert card["R1"].avg_live_order_value == D("3.34")  # 10.01 / 3, half up
    assert card["R2"].avg_live_order_value is None and card["R2"].live_quantity == 0
    roll = R.revenue_rollup_cuisine_restaurant(df).collect()
    total = [r.net for r in roll if r.level == 2]
    assert sorted(r.level for r in roll) == [0, 1, 2]
    assert total == [D("10.01")]
