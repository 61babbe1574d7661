"""Report jobs over the published order-line table of a build.

Each job takes the folder of raw tables, reuses (or first builds) the stored
warehouse for it, and returns the report. The ``*_SQL`` constants state the
same reports in DuckDB SQL over the raw tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import reports as R
from platewise.operators.quality import layer_loss
from platewise.plans.warehouse import DEFAULT_AS_OF, PUBLISHED_ROWS_SQL, built, published
from platewise.sources.tables import read_table


def most_ordered_items(spark: SparkSession, inputs: str) -> DataFrame:
    return R.most_ordered_items(published(spark, inputs))


def popular_cuisines(spark: SparkSession, inputs: str) -> DataFrame:
    return R.popular_cuisines(published(spark, inputs))


def most_ordered_restaurants(spark: SparkSession, inputs: str) -> DataFrame:
    return R.most_ordered_restaurants(published(spark, inputs))


def item_pairs(spark: SparkSession, inputs: str) -> DataFrame:
    return R.item_pairs(published(spark, inputs))


def top_customers(spark: SparkSession, inputs: str) -> DataFrame:
    return R.top_customers(published(spark, inputs))


def restaurant_revenue(spark: SparkSession, inputs: str) -> DataFrame:
    return R.restaurant_revenue(published(spark, inputs))


def cancellation_rate(spark: SparkSession, inputs: str) -> DataFrame:
    return R.cancellation_rate(built(spark, inputs).lines())


def restaurant_scorecard(spark: SparkSession, inputs: str) -> DataFrame:
    return R.restaurant_scorecard(published(spark, inputs))


def daily_revenue(spark: SparkSession, inputs: str) -> DataFrame:
    return R.daily_revenue(published(spark, inputs))


def order_total_reconciliation(spark: SparkSession, inputs: str) -> DataFrame:
    b = built(spark, inputs)
    return R.order_total_reconciliation(b["stage_orders"], b.lines())


def cuisine_monthly_share(spark: SparkSession, inputs: str) -> DataFrame:
    return R.cuisine_monthly_share(published(spark, inputs))


def revenue_rollup_cuisine_restaurant(spark: SparkSession, inputs: str) -> DataFrame:
    return R.revenue_rollup_cuisine_restaurant(published(spark, inputs))


def top_items_per_restaurant(spark: SparkSession, inputs: str) -> DataFrame:
    return R.top_items_per_restaurant(published(spark, inputs))


def top_customers_per_month(spark: SparkSession, inputs: str) -> DataFrame:
    return R.top_customers_per_month(published(spark, inputs))


def rolling_7day_restaurant_revenue(spark: SparkSession, inputs: str) -> DataFrame:
    return R.rolling_7day_restaurant_revenue(published(spark, inputs))


def menu_price_drift(spark: SparkSession, inputs: str) -> DataFrame:
    b = built(spark, inputs)
    return R.menu_price_drift(b["stage_order_items"], b["stage_menu_items"])


def cross_restaurant_lines(spark: SparkSession, inputs: str) -> DataFrame:
    b = built(spark, inputs)
    return R.cross_restaurant_lines(b["pub_order_item"], b["stage_menu_items"])


def customer_first_last_order(spark: SparkSession, inputs: str) -> DataFrame:
    return R.customer_first_last_order(published(spark, inputs))


def layer_loss_report(spark: SparkSession, inputs: str,
                      as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    b = built(spark, inputs, as_of)
    raw_items = read_table(spark, inputs, "raw_order_items")
    return layer_loss(raw_items, b["stage_order_items"], b["stage_orders"], b["dim_customer"],
                      b["dim_restaurant"], b["dim_menu_item"])


LIVE = "order_status <> 'CANCELLED'"

MOST_ORDERED_ITEMS_SQL = PUBLISHED_ROWS_SQL + """
SELECT menu_item_id, menu_item_name, SUM(quantity) AS total_quantity_ordered
FROM pub GROUP BY menu_item_id, menu_item_name ORDER BY 3 DESC, 1, 2"""

POPULAR_CUISINES_SQL = PUBLISHED_ROWS_SQL + f"""
SELECT cuisine, SUM(quantity) AS total_quantity_ordered
FROM pub WHERE {LIVE} GROUP BY cuisine ORDER BY 2 DESC, 1"""

MOST_ORDERED_RESTAURANTS_SQL = PUBLISHED_ROWS_SQL + f"""
SELECT restaurant_id, restaurant_name, SUM(quantity) AS total_quantity_ordered
FROM pub WHERE {LIVE} GROUP BY restaurant_id, restaurant_name ORDER BY 3 DESC, 1, 2"""

ITEM_PAIRS_SQL = PUBLISHED_ROWS_SQL + f"""
SELECT a.menu_item_name AS item_1, b.menu_item_name AS item_2,
       COUNT(*) AS times_ordered_together
FROM pub a JOIN pub b ON a.order_id = b.order_id AND a.menu_item_id < b.menu_item_id
WHERE a.{LIVE} AND b.{LIVE}
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2"""

TOP_CUSTOMERS_SQL = PUBLISHED_ROWS_SQL + f"""
SELECT customer_id, customer_name, COUNT(DISTINCT order_id) AS total_orders,
       SUM(net_amount) AS total_spend
FROM pub WHERE {LIVE} GROUP BY 1, 2 ORDER BY 3 DESC, 4 DESC, 1, 2"""

RESTAURANT_REVENUE_SQL = PUBLISHED_ROWS_SQL + f"""
SELECT restaurant_id, restaurant_name, SUM(quantity) AS total_items_sold,
       SUM(gross_amount) AS gross_revenue, SUM(discount_amount) AS total_discount,
       SUM(net_amount) AS net_revenue
FROM pub WHERE {LIVE} GROUP BY 1, 2 ORDER BY 6 DESC, 1, 2"""

CANCELLATION_RATE_SQL = PUBLISHED_ROWS_SQL + """
, c AS (
  SELECT customer_id, customer_name, COUNT(DISTINCT order_id) AS n,
         COUNT(DISTINCT CASE WHEN order_status = 'CANCELLED' THEN order_id END) AS k
  FROM pub GROUP BY 1, 2)
SELECT customer_id, customer_name, n AS total_orders, k AS cancelled_orders,
       CAST(((20000 * k + n) // (2 * n)) * 0.01 AS DECIMAL(5,2)) AS cancellation_rate_pct
FROM c WHERE n > 0 ORDER BY 5 DESC, 1, 2"""

# avg rounded half up (away from zero) in exact integer cents
_HALF_UP_AVG = """CASE WHEN {n} = 0 THEN NULL
  WHEN {v} >= 0 THEN CAST((CAST({v} * 100 AS HUGEINT) * 2 + {n}) // (2 * {n}) AS DECIMAL(38,0)) / 100
  ELSE -CAST((CAST(-{v} * 100 AS HUGEINT) * 2 + {n}) // (2 * {n}) AS DECIMAL(38,0)) / 100 END"""

RESTAURANT_SCORECARD_SQL = PUBLISHED_ROWS_SQL + f"""
, s AS (
  SELECT restaurant_id, restaurant_name, COUNT(DISTINCT order_id) AS total_orders,
         COUNT(DISTINCT CASE WHEN order_status = 'CANCELLED' THEN order_id END)
           AS cancelled_orders,
         COUNT(DISTINCT CASE WHEN {LIVE} THEN customer_id END) AS live_customers,
         COALESCE(SUM(CASE WHEN {LIVE} THEN quantity END), 0) AS live_quantity,
         COALESCE(SUM(CASE WHEN {LIVE} THEN net_amount END), 0) AS live_net_revenue
  FROM pub GROUP BY 1, 2)
SELECT *, CAST({_HALF_UP_AVG.format(v='live_net_revenue', n='(total_orders - cancelled_orders)')}
          AS DECIMAL(22,2)) AS avg_live_order_value
FROM s"""

DAILY_REVENUE_SQL = PUBLISHED_ROWS_SQL + f"""
SELECT order_date, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS order_lines,
       SUM(quantity) AS quantity, SUM(gross_amount) AS gross,
       SUM(discount_amount) AS discount, SUM(net_amount) AS net
FROM pub WHERE {LIVE} GROUP BY 1 ORDER BY 1"""

ORDER_TOTAL_RECONCILIATION_SQL = PUBLISHED_ROWS_SQL + """
, l AS (SELECT order_id, COUNT(*) AS line_count, SUM(net_amount) AS lines_net
        FROM pub GROUP BY 1)
SELECT o.order_id, o.total_amount, COALESCE(l.line_count, 0) AS line_count, l.lines_net,
       o.total_amount - l.lines_net AS difference
FROM stage_orders o LEFT JOIN l USING (order_id)"""

CUISINE_MONTHLY_SHARE_SQL = PUBLISHED_ROWS_SQL + f"""
, m AS (SELECT date_trunc('month', order_date)::DATE AS month, cuisine,
               SUM(quantity) AS quantity
        FROM pub WHERE {LIVE} GROUP BY 1, 2)
SELECT month, cuisine, quantity,
       quantity / SUM(quantity) OVER (PARTITION BY month) AS share
FROM m"""

REVENUE_ROLLUP_CUISINE_RESTAURANT_SQL = PUBLISHED_ROWS_SQL + f"""
SELECT CAST(GROUPING(cuisine) + GROUPING(restaurant_id) AS INTEGER) AS level, cuisine, restaurant_id,
       COUNT(*) AS lines, SUM(net_amount) AS net
FROM pub WHERE {LIVE} GROUP BY ROLLUP (cuisine, restaurant_id)"""

TOP_ITEMS_PER_RESTAURANT_SQL = PUBLISHED_ROWS_SQL + f"""
, q AS (SELECT restaurant_id, menu_item_id, SUM(quantity) AS quantity
        FROM pub WHERE {LIVE} GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY restaurant_id
                                   ORDER BY quantity DESC, menu_item_id) AS item_rank FROM q)
SELECT restaurant_id, CAST(item_rank AS INTEGER) AS item_rank, menu_item_id, quantity
FROM r WHERE item_rank <= 3"""

TOP_CUSTOMERS_PER_MONTH_SQL = PUBLISHED_ROWS_SQL + f"""
, s AS (SELECT date_trunc('month', order_date)::DATE AS month, customer_id,
               SUM(net_amount) AS spend
        FROM pub WHERE {LIVE} GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month
                                   ORDER BY spend DESC, customer_id) AS customer_rank FROM s)
SELECT month, CAST(customer_rank AS INTEGER) AS customer_rank, customer_id, spend
FROM r WHERE customer_rank <= 10"""

ROLLING_7DAY_RESTAURANT_REVENUE_SQL = PUBLISHED_ROWS_SQL + f"""
, d AS (SELECT restaurant_id, order_date, SUM(net_amount) AS day_net
        FROM pub WHERE {LIVE} GROUP BY 1, 2)
SELECT a.restaurant_id, a.order_date, a.day_net, SUM(b.day_net) AS rolling_7day_net
FROM d a JOIN d b ON a.restaurant_id = b.restaurant_id
 AND b.order_date BETWEEN a.order_date - INTERVAL 6 DAY AND a.order_date
GROUP BY 1, 2, 3"""

MENU_PRICE_DRIFT_SQL = PUBLISHED_ROWS_SQL + """
, p AS (SELECT menu_item_id, CASE WHEN COUNT(DISTINCT price) = 1 THEN MIN(price) END
               AS list_price
        FROM stage_menu_items GROUP BY 1)
SELECT l.menu_item_id, p.list_price, COUNT(*) AS lines,
       COUNT(CASE WHEN l.unit_price <> p.list_price THEN 1 END) AS drift_lines,
       MIN(l.unit_price) AS min_unit_price, MAX(l.unit_price) AS max_unit_price
FROM stage_order_items l LEFT JOIN p USING (menu_item_id)
GROUP BY l.menu_item_id, p.list_price"""

CROSS_RESTAURANT_LINES_SQL = PUBLISHED_ROWS_SQL + """
, t AS (SELECT restaurant_id, EXISTS (SELECT 1 FROM stage_menu_items m
                                      WHERE m.menu_item_id = pub.menu_item_id
                                        AND m.restaurant_id = pub.restaurant_id) AS listed
        FROM pub)
SELECT restaurant_id, COUNT(*) AS lines, COUNT(CASE WHEN NOT listed THEN 1 END) AS cross_lines,
       COUNT(CASE WHEN NOT listed THEN 1 END) / COUNT(*) AS cross_share
FROM t GROUP BY 1"""

CUSTOMER_FIRST_LAST_ORDER_SQL = PUBLISHED_ROWS_SQL + f"""
SELECT customer_id, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
       COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT CASE WHEN {LIVE} THEN order_id END) AS live_orders,
       COUNT(DISTINCT order_date) AS active_days
FROM pub GROUP BY 1"""

LAYER_LOSS_REPORT_SQL = PUBLISHED_ROWS_SQL + """
, w1 AS (SELECT l.*, o.customer_id, o.restaurant_id FROM stage_order_items l
         JOIN stage_orders o USING (order_id)),
w2 AS (SELECT w1.* FROM w1 JOIN stage_customers c USING (customer_id)),
w3 AS (SELECT w2.* FROM w2 JOIN stage_restaurants r USING (restaurant_id))
SELECT 'raw' AS step, (SELECT COUNT(*) FROM raw_order_items) AS line_rows
UNION ALL SELECT 'staged', (SELECT COUNT(*) FROM stage_order_items)
UNION ALL SELECT 'with_order', (SELECT COUNT(*) FROM w1)
UNION ALL SELECT 'with_customer', (SELECT COUNT(*) FROM w2)
UNION ALL SELECT 'with_restaurant', (SELECT COUNT(*) FROM w3)
UNION ALL SELECT 'published', (SELECT COUNT(*) FROM pub)"""
