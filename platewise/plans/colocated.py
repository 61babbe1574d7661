"""Orders and their lines stored side by side, so that joining them moves nothing.

Both tables are bucketed by order: rows of one order lie in buckets of the same number.
A new batch is shuffled once, when it is stored. After that, finding the newest version of
each order, adding up its lines and joining both read the buckets where they are, however
many batches came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise import schemas as S
from platewise.functions.rules import apply_rules, feed_rules
from platewise.operators import cleanse, model
from platewise.plans.lasting import after_landing_sql
from platewise.plans.warehouse import STAGED_SQL, Warehouse, warehouse_for
from platewise.sources import fs, landed
from platewise.sources.tables import RAW_TABLES, conform, read_raw, read_table

FEEDS = ("orders", "order_items")


def bucketed_table(wh: Warehouse, feed: str, buckets: int) -> str:
    """The catalog name of a feed's table, bucketed by order and partitioned by batch.

    It is made if the catalog lacks it; batches that are already stored are found again.
    """
    name, path = f"{wh.database()}.bucketed_{feed}", wh.path("stage", f"bucketed_{feed}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in S.FEEDS[feed].fields)
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, batch STRING) USING parquet PARTITIONED BY (batch) "
                 f"CLUSTERED BY (order_id) SORTED BY (order_id) INTO {buckets} BUCKETS LOCATION '{path}'")
    if fs.exists(wh.spark, path):
        wh.spark.sql(f"MSCK REPAIR TABLE {name}")
    return name


def add_batch(wh: Warehouse, batch: str, rows: dict[str, DataFrame], buckets: int) -> None:
    """Store the valid order versions and lines of a batch; a batch that is complete stays as it is.

    One that was broken off is written anew. Rows are dealt by order first, which gives one
    file a bucket.
    """
    if wh.marked(f"batch-{batch}"):
        return
    for feed in FEEDS:
        valid = conform(apply_rules(rows[feed], feed_rules(feed)), S.FEEDS[feed])
        wh.spark.sql(f"INSERT OVERWRITE TABLE {bucketed_table(wh, feed, buckets)} PARTITION (batch = '{batch}') SELECT * FROM {{rows}}",
                     rows=valid.repartition(buckets, "order_id"))
    wh.mark(f"batch-{batch}")


def order_totals(wh: Warehouse, buckets: int) -> DataFrame:
    """Each order's newest valid version with the number, units and net amount of its lines.

    Orders without lines have 0 of each; lines without an order are left out.
    """
    orders, lines = (wh.spark.table(bucketed_table(wh, feed, buckets)).drop("batch") for feed in FEEDS)
    sums = model.line_amounts(lines).groupBy("order_id").agg(
        F.count("*").alias("line_count"), F.sum("quantity").alias("units"), F.sum("net_amount").alias("net_amount"))
    return (cleanse.keep_latest(orders).join(sums, "order_id", "left")
            .select("order_id", "order_date", "status", "total_amount",
                    *[F.coalesce(c, F.lit(0).cast(sums.schema[c].dataType)).alias(c) for c in ("line_count", "units", "net_amount")]))


def order_totals_in_place(spark: SparkSession, inputs: str, buckets: int | None = None) -> DataFrame:
    """Totals of every order after a delivery was added to the stored orders and lines.

    ``buckets`` is fixed when the tables are made: by default the session's number of shuffle
    partitions. Choose it so that one bucket of all batches to come fits a task.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    wh = warehouse_for(spark, inputs, "colocated", buckets, tables=(*RAW_TABLES, "landed_lines"))
    add_batch(wh, "raw", read_raw(spark, inputs), buckets)
    lines = read_table(spark, inputs, "landed_lines", S.LANDED_LINES)
    add_batch(wh, "landed", {feed: landed.load_feed(lines, feed) for feed in FEEDS}, buckets)
    return order_totals(wh, buckets)


# Reference SQL (DuckDB) over the given tables.
ORDER_TOTALS_IN_PLACE_SQL = "WITH " + after_landing_sql("WITH " + STAGED_SQL + """
SELECT order_id, any_value(o.order_date) AS order_date, any_value(o.status) AS status, any_value(o.total_amount) AS total_amount,
       count(i.order_id) AS line_count, coalesce(sum(i.quantity), 0)::BIGINT AS units,
       coalesce(sum(CAST(i.quantity * i.unit_price - i.discount_amount AS DECIMAL(12,2))), 0) AS net_amount
FROM stage_orders o LEFT JOIN stage_order_items i USING (order_id) GROUP BY order_id""", "landed_lines")
