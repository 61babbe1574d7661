"""Streaming jobs over the stored tables, read in place.

Each job takes in the files of its tables that it hasn't seen yet, then ends. Its progress
and state lie beside its results in the shared folder, so the next run goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewise import schemas as S
from platewise.plans.warehouse import Warehouse, warehouse_for
from platewise.sources.tables import RAW_TABLES, conform, read_table, table_path
from platewise.streaming import jobs as J
from platewise.streaming.orders import LiveRestaurantUnits, PublishedLines, as_events


def table_stream(spark: SparkSession, inputs: str, name: str, schema: StructType,
                 files_per_batch: int = 1000) -> DataFrame:
    """The files of a table as a stream, oldest first."""
    stored = read_table(spark, inputs, name).schema
    # A stream takes a single file only by a pattern, which a name in braces is.
    return conform(spark.readStream.schema(stored).option("maxFilesPerTrigger", files_per_batch)
                   .parquet(table_path(inputs, f"{{{name}}}")), schema)


def _store(spark: SparkSession, inputs: str, name: str, *tables: str) -> Warehouse:
    return warehouse_for(spark, inputs, f"stream-{name}", tables=tables)


def stream_landed_orders(spark: SparkSession, inputs: str) -> DataFrame:
    """Typed rows of landed order files, each file loaded once however often it lands."""
    wh = _store(spark, inputs, "landed", "landed_lines")
    job = J.LandedOrdersIngest(spark, wh.base)
    job.run(table_stream(spark, inputs, "landed_lines", S.LANDED_LINES), wh.path("checkpoint", "landed"))
    return job.result()


def stream_latest_orders(spark: SparkSession, inputs: str) -> DataFrame:
    """The newest valid version of each order that has arrived."""
    wh = _store(spark, inputs, "latest", "raw_orders")
    job = J.StagedOrdersUpsert(spark, wh.base)
    job.run(table_stream(spark, inputs, "raw_orders", S.ORDERS), wh.path("checkpoint", "latest"))
    return job.result()


def stream_dedup_order_lines(spark: SparkSession, inputs: str) -> DataFrame:
    """Each distinct order line once."""
    wh = _store(spark, inputs, "dedup", "raw_order_items")
    out = wh.path("stage", "order_items_distinct")
    J.dedup_lines(table_stream(spark, inputs, "raw_order_items", S.ORDER_ITEMS), out, wh.path("checkpoint", "dedup"))
    return spark.read.schema(S.ORDER_ITEMS).parquet(out)


def stream_hourly_status_counts(spark: SparkSession, inputs: str) -> DataFrame:
    """Order versions per hour and status, late ones included."""
    wh = _store(spark, inputs, "hourly", "raw_orders")
    job = J.HourlyCounts(spark, wh.base)
    job.run(table_stream(spark, inputs, "raw_orders", S.ORDERS), wh.path("checkpoint", "hourly"))
    return job.result()


def _order_job(spark: SparkSession, inputs: str, name: str, kind: type[PublishedLines]) -> DataFrame:
    wh = _store(spark, inputs, name, *RAW_TABLES)
    job = kind(spark, wh.base, *[read_table(spark, inputs, f"raw_{feed}", S.FEEDS[feed])
                                 for feed in ("customers", "restaurants", "menu_items")])
    job.run(as_events(table_stream(spark, inputs, "raw_orders", S.ORDERS),
                      table_stream(spark, inputs, "raw_order_items", S.ORDER_ITEMS)), wh.path("checkpoint", name))
    return job.result()


def stream_published_lines(spark: SparkSession, inputs: str) -> DataFrame:
    """Published order lines, kept current while orders and lines arrive in any order."""
    return _order_job(spark, inputs, "published", PublishedLines)


def stream_live_restaurant_quantity(spark: SparkSession, inputs: str) -> DataFrame:
    """Units sold per restaurant, without orders that were cancelled since."""
    return _order_job(spark, inputs, "live", LiveRestaurantUnits)
