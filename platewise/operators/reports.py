"""Reports over the published order-line table.

Each report takes the published table and returns the whole ranking (no row
limit unless the report is a top-k by definition). *Live* rows are those whose
``order_status`` is not exactly ``'CANCELLED'``; other spellings count as
sales. Aggregates are partial on the map side, so only one row per group and
task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.decimals import avg_half_up, pct_half_up

CANCELLED = "CANCELLED"


def is_live() -> Column:
    """Not exactly 'CANCELLED'. A null status is unknown, so not live (SQL ``<>``)."""
    return F.col("order_status") != F.lit(CANCELLED)


def is_cancelled() -> Column:
    return F.col("order_status") == F.lit(CANCELLED)


def live(pub: DataFrame) -> DataFrame:
    return pub.where(is_live())


def most_ordered_items(pub: DataFrame) -> DataFrame:
    """Units per item over all lines, cancelled orders included."""
    return (pub.groupBy("menu_item_id", "menu_item_name")
            .agg(F.sum("quantity").alias("total_quantity_ordered"))
            .orderBy(F.desc("total_quantity_ordered"), "menu_item_id", "menu_item_name"))


def popular_cuisines(pub: DataFrame) -> DataFrame:
    """Units per item cuisine on live orders."""
    return (live(pub).groupBy("cuisine")
            .agg(F.sum("quantity").alias("total_quantity_ordered"))
            .orderBy(F.desc("total_quantity_ordered"), "cuisine"))


def most_ordered_restaurants(pub: DataFrame) -> DataFrame:
    """Units (not orders) per order restaurant on live orders."""
    return (live(pub).groupBy("restaurant_id", "restaurant_name")
            .agg(F.sum("quantity").alias("total_quantity_ordered"))
            .orderBy(F.desc("total_quantity_ordered"), "restaurant_id", "restaurant_name"))


def item_pairs(pub: DataFrame) -> DataFrame:
    """How often two items share an order, by name, on live orders.

    Pairs are ordered by item id (string order), counted per pair of lines and
    grouped by name; quantity is ignored. Lines are first reduced to one row
    per (order, item id, item name) with a line count, so an item repeated on
    many lines of one order adds one join row, and each pair weighs the
    product of the two counts. The self-join is an equi-join on ``order_id``
    with the id inequality as a residual filter. Lines are hash-partitioned by
    ``order_id`` once; the per-item count and both sides of the join reuse that
    partitioning, so a large sort-merge join adds no further exchange.
    """
    per_item = (live(pub).select("order_id", "menu_item_id", "menu_item_name")
                .repartition("order_id")
                .groupBy("order_id", "menu_item_id", "menu_item_name")
                .agg(F.count(F.lit(1)).alias("n")))
    a, b = per_item.alias("a"), per_item.alias("b")
    pairs = a.join(b, (F.col("a.order_id") == F.col("b.order_id"))
                   & (F.col("a.menu_item_id") < F.col("b.menu_item_id")))
    return (pairs.groupBy(F.col("a.menu_item_name").alias("item_1"),
                          F.col("b.menu_item_name").alias("item_2"))
            .agg(F.sum(F.col("a.n") * F.col("b.n")).alias("times_ordered_together"))
            .orderBy(F.desc("times_ordered_together"), "item_1", "item_2"))


def top_customers(pub: DataFrame) -> DataFrame:
    """Distinct live orders and net spend per (customer id, name).

    Lines are first reduced to one row per order, so the distinct count is a
    plain count and no Expand step is needed.
    """
    per_order = (live(pub).groupBy("customer_id", "customer_name", "order_id")
                 .agg(F.sum("net_amount").alias("spend")))
    return (per_order.groupBy("customer_id", "customer_name")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("spend").cast("decimal(22,2)").alias("total_spend"))
            .orderBy(F.desc("total_orders"), F.desc("total_spend"), "customer_id",
                     "customer_name"))


def restaurant_revenue(pub: DataFrame) -> DataFrame:
    """Units, gross, discount and net per order restaurant on live orders."""
    return (live(pub).groupBy("restaurant_id", "restaurant_name")
            .agg(F.sum("quantity").alias("total_items_sold"),
                 F.sum("gross_amount").alias("gross_revenue"),
                 F.sum("discount_amount").alias("total_discount"),
                 F.sum("net_amount").alias("net_revenue"))
            .orderBy(F.desc("net_revenue"), "restaurant_id", "restaurant_name"))


def cancellation_rate(pub: DataFrame) -> DataFrame:
    """Share of each customer's distinct orders that were cancelled, half up to 0.01 %."""
    per_order = (pub.groupBy("customer_id", "customer_name", "order_id")
                 .agg(F.max(is_cancelled().cast("int")).alias("c")))
    agg = (per_order.groupBy("customer_id", "customer_name")
           .agg(F.count(F.lit(1)).alias("total_orders"),
                F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("cancelled_orders")))
    return (agg.where(F.col("total_orders") > 0)
            .withColumn("cancellation_rate_pct",
                        pct_half_up(F.col("cancelled_orders"), F.col("total_orders")))
            .orderBy(F.desc("cancellation_rate_pct"), "customer_id", "customer_name"))


def restaurant_scorecard(pub: DataFrame) -> DataFrame:
    """Orders, cancellations, live customers, units, net and average live order value.

    Lines are reduced to one row per order first, for all but the customers.
    """
    keys = ["restaurant_id", "restaurant_name"]
    per_order = pub.groupBy(*keys, "order_id").agg(
        F.max(is_cancelled().cast("int")).alias("c"), F.sum(F.when(is_live(), F.col("quantity"))).alias("q"),
        F.sum(F.when(is_live(), F.col("net_amount"))).alias("n"))
    orders = per_order.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_orders"), F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("cancelled_orders"),
        F.sum("q").alias("live_quantity"), F.sum("n").cast("decimal(22,2)").alias("live_net_revenue"))
    customers = (live(pub).select(*keys, "customer_id").distinct()
                 .groupBy(*keys).agg(F.count("customer_id").alias("live_customers")))
    out = orders.join(customers, keys, "left").fillna(0, ["live_customers", "live_quantity"])
    live_orders = F.col("total_orders") - F.col("cancelled_orders")
    return out.select(
        *keys, "total_orders", "cancelled_orders", "live_customers", "live_quantity",
        F.coalesce(F.col("live_net_revenue"), F.lit(0).cast("decimal(22,2)"))
        .cast("decimal(22,2)").alias("live_net_revenue"),
        avg_half_up(F.col("live_net_revenue"), live_orders).alias("avg_live_order_value"))


def daily_revenue(pub: DataFrame) -> DataFrame:
    """Live orders, lines, units, gross, discount and net per order date."""
    per_order = (live(pub).groupBy("order_date", "order_id")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("q"),
                      F.sum("gross_amount").alias("g"), F.sum("discount_amount").alias("d"),
                      F.sum("net_amount").alias("n")))
    return (per_order.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("order_lines"),
                 F.sum("q").alias("quantity"),
                 F.sum("g").cast("decimal(22,2)").alias("gross"),
                 F.sum("d").cast("decimal(20,2)").alias("discount"),
                 F.sum("n").cast("decimal(22,2)").alias("net"))
            .orderBy("order_date"))


def order_total_reconciliation(stage_orders: DataFrame, pub: DataFrame) -> DataFrame:
    """Each staged order's stated total against the net sum of its published lines."""
    lines = (pub.groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("line_count"),
                  F.sum("net_amount").alias("lines_net")))
    o = stage_orders.select("order_id", "total_amount")
    out = o.join(lines, "order_id", "left")
    return out.select(
        "order_id", "total_amount",
        F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count"),
        F.col("lines_net").cast("decimal(22,2)").alias("lines_net"),
        (F.col("total_amount") - F.col("lines_net")).cast("decimal(23,2)").alias("difference"))


def month_of(c: str = "order_date") -> Column:
    return F.trunc(F.col(c), "month")


def cuisine_monthly_share(pub: DataFrame) -> DataFrame:
    """Live units per month and item cuisine, and the cuisine's share of the month."""
    per = (live(pub).groupBy(month_of().alias("month"), "cuisine")
           .agg(F.sum("quantity").alias("quantity")))
    month_total = F.sum("quantity").over(Window.partitionBy("month"))
    return (per.withColumn("share", F.col("quantity") / month_total)
            .orderBy("month", F.desc("quantity"), "cuisine"))


def revenue_rollup_cuisine_restaurant(pub: DataFrame) -> DataFrame:
    """Net revenue and lines by (cuisine, restaurant), by cuisine, and in total.

    Lines are summed per cuisine and restaurant before ``rollup`` repeats them for
    each level; the level counts the rolled-up columns, which tells a null cuisine
    group from a subtotal.
    """
    level = F.grouping("cuisine").cast("int") + F.grouping("restaurant_id").cast("int")
    sums = live(pub).groupBy("cuisine", "restaurant_id").agg(F.count(F.lit(1)).alias("n"), F.sum("net_amount").alias("v"))
    r = sums.rollup("cuisine", "restaurant_id").agg(
        level.alias("level"), F.coalesce(F.sum("n"), F.lit(0)).alias("lines"), F.sum("v").alias("net"))
    return r.select(F.col("level").cast("int").alias("level"), "cuisine", "restaurant_id",
                    "lines", F.col("net").cast("decimal(22,2)").alias("net")) \
        .orderBy("level", "cuisine", "restaurant_id")


def top_items_per_restaurant(pub: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` items with most live units per order restaurant (ties by item id)."""
    per = (live(pub).groupBy("restaurant_id", "menu_item_id")
           .agg(F.sum("quantity").alias("quantity")))
    w = Window.partitionBy("restaurant_id").orderBy(F.desc("quantity"), "menu_item_id")
    return (per.withColumn("item_rank", F.row_number().over(w)).where(F.col("item_rank") <= k)
            .select("restaurant_id", "item_rank", "menu_item_id", "quantity"))


def top_customers_per_month(pub: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest live net spend in each calendar month."""
    per = (live(pub).groupBy(month_of().alias("month"), "customer_id")
           .agg(F.sum("net_amount").cast("decimal(22,2)").alias("spend")))
    w = Window.partitionBy("month").orderBy(F.desc("spend"), "customer_id")
    return (per.withColumn("customer_rank", F.row_number().over(w))
            .where(F.col("customer_rank") <= k)
            .select("month", "customer_rank", "customer_id", "spend"))


def rolling_7day_restaurant_revenue(pub: DataFrame) -> DataFrame:
    """Daily live net per order restaurant, and its sum over the trailing 7 calendar days.

    A range frame over the day number counts missing days as zero without
    generating a calendar.
    """
    per = (live(pub).groupBy("restaurant_id", "order_date")
           .agg(F.sum("net_amount").cast("decimal(22,2)").alias("day_net")))
    day = F.datediff(F.col("order_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("restaurant_id").orderBy(day).rangeBetween(-6, 0)
    return per.withColumn("rolling_7day_net", F.sum("day_net").over(w).cast("decimal(22,2)"))


def menu_price_drift(stage_order_items: DataFrame, stage_menu_items: DataFrame) -> DataFrame:
    """Per item with staged lines: lines charged other than the item's unique list price."""
    prices = (stage_menu_items.groupBy("menu_item_id")
              .agg(F.count_distinct("price").alias("_np"), F.min("price").alias("_p")))
    list_price = F.when(F.col("_np") == 1, F.col("_p")).cast("decimal(10,2)")
    # An item has few prices, so little is left to join, however often it sells.
    charged = stage_order_items.groupBy("menu_item_id", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    charged = charged.join(prices, "menu_item_id", "left").withColumn("list_price", list_price)
    return (charged.groupBy("menu_item_id")
            .agg(F.first("list_price", ignorenulls=True).alias("list_price"), F.sum("n").alias("lines"),
                 F.coalesce(F.sum(F.when(F.col("unit_price") != F.col("list_price"), F.col("n"))), F.lit(0)).alias("drift_lines"),
                 F.min("unit_price").alias("min_unit_price"),
                 F.max("unit_price").alias("max_unit_price")))


def cross_restaurant_lines(pub: DataFrame, stage_menu_items: DataFrame) -> DataFrame:
    """Per order restaurant: lines whose item the restaurant does not list on its menu."""
    listed = (stage_menu_items.select("menu_item_id", "restaurant_id").distinct()
              .withColumn("_listed", F.lit(1)))
    # Counted before the join, so a hot item is one row for each restaurant.
    sold = pub.groupBy("restaurant_id", "menu_item_id").agg(F.count(F.lit(1)).alias("n"))
    return (sold.join(listed, ["menu_item_id", "restaurant_id"], "left").groupBy("restaurant_id")
            .agg(F.sum("n").alias("lines"),
                 F.coalesce(F.sum(F.when(F.col("_listed").isNull(), F.col("n"))), F.lit(0)).alias("cross_lines"))
            .withColumn("cross_share", F.col("cross_lines") / F.col("lines")))


def customer_first_last_order(pub: DataFrame) -> DataFrame:
    """Per customer id: first and last order date, orders, live orders, active days."""
    per_order = (pub.groupBy("customer_id", "order_id")
                 .agg(F.min("order_date").alias("d0"), F.max("order_date").alias("d1"),
                      F.max(is_live().cast("int")).alias("lv")))
    days = (pub.select("customer_id", "order_date").distinct()
            .groupBy("customer_id").agg(F.count("order_date").alias("active_days")))
    orders = (per_order.groupBy("customer_id")
              .agg(F.min("d0").alias("first_order_date"), F.max("d1").alias("last_order_date"),
                   F.count(F.lit(1)).alias("orders"),
                   F.count(F.when(F.col("lv") == 1, 1)).alias("live_orders")))
    return orders.join(days, "customer_id", "left").fillna(0, ["active_days"]) \
        .select("customer_id", "first_order_date", "last_order_date", "orders",
                "live_orders", "active_days")
