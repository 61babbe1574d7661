"""Published order lines, kept current while orders and order lines arrive.

The two feeds are one stream of events, aggregated per order: its newest valid version
and all its valid lines are state. So a line can wait for its order, a later version can
move or cancel lines that are published already, and no batch reads what earlier batches
stored. Each batch gets the whole state of the orders it concerns, and nothing of others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise import schemas as S
from platewise.operators import cleanse, model
from platewise.operators.reports import live
from platewise.streaming.jobs import best_version_key, read_batches, write_batch

LINE = [name for name in S.names(S.ORDER_ITEMS) if name != "order_id"]
UNITS = S.ddl("order_id string, restaurant_id string, restaurant_name string, quantity bigint")


def as_events(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Valid order versions and valid order lines as one stream."""
    versions = (cleanse.apply_rules(orders, cleanse.feed_rules("orders"))
                .select("order_id", best_version_key().alias("version")))
    items = cleanse.stage_order_items(lines).select("order_id", F.struct(*LINE).alias("line"))
    return versions.unionByName(items, allowMissingColumns=True)


def order_states(events: DataFrame) -> DataFrame:
    """Streaming aggregate: the newest ``version`` of each order (null: none yet) and its ``lines``."""
    return events.groupBy("order_id").agg(F.min("version").alias("version"),
                                          F.collect_list("line").alias("lines"))


class PublishedLines:
    """The published order lines, equal to those of a build from all that has arrived.

    A batch stores the lines of the orders it concerns, and a row with nothing but the id
    for each of these orders, so that lines can disappear. For every order the rows of its
    newest batch count. A batch that is repeated after a failure replaces its own rows.
    """

    table, schema = "pub/order_item_changes", S.PUB_ORDER_ITEM

    def __init__(self, spark: SparkSession, base: str, customers: DataFrame,
                 restaurants: DataFrame, menu_items: DataFrame):
        self.spark, self.path, self.states = spark, f"{base}/{self.table}", f"{base}/stage/order_states"
        self.customers = cleanse.stage_customers(customers).select("customer_id", "customer_name")
        staged = cleanse.stage_restaurants(restaurants)
        self.restaurants = staged.select("restaurant_id", "restaurant_name")
        self.menu = (cleanse.stage_menu_items(menu_items).join(staged.select("restaurant_id"), "restaurant_id")
                     .select("menu_item_id", "menu_item_name", "cuisine"))

    def lines(self, states: DataFrame) -> DataFrame:
        """Published lines of some orders."""
        versions = states.select(
            "order_id", "version.customer_id", "version.restaurant_id", "version.order_date",
            F.col("version.status").alias("order_status"), F.explode("lines").alias("line"))
        rows = (versions.select("*", "line.*").join(self.customers, "customer_id")
                .join(self.restaurants, "restaurant_id").join(self.menu, "menu_item_id"))
        return model.line_amounts(rows).select(*S.names(S.PUB_ORDER_ITEM))

    def rows(self, states: DataFrame) -> DataFrame:
        """What is stored for some orders."""
        return self.lines(states)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Stored first, so the state is brought up to date once and not for each use.
        write_batch(batch, self.states, batch_id)
        states = read_batches(self.spark, self.states, batch.schema).where(F.col("batch") == batch_id).drop("batch")
        concerned = states.select("order_id")
        write_batch(self.rows(states).unionByName(concerned, allowMissingColumns=True), self.path, batch_id)

    def run(self, events: DataFrame, checkpoint: str) -> None:
        """Take in all that has arrived since the last run."""
        query = (order_states(events).writeStream.outputMode("update").foreachBatch(self.process)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    def current(self) -> DataFrame:
        """The rows that count, without those that only name an order."""
        stored = read_batches(self.spark, self.path, self.schema)
        newest = stored.groupBy("order_id").agg(F.max("batch").alias("batch"))
        return (stored.where(F.col("restaurant_id").isNotNull())
                .join(newest, ["order_id", "batch"], "left_semi").select(*S.names(self.schema)))

    def result(self) -> DataFrame:
        return self.current()


class LiveRestaurantUnits(PublishedLines):
    """Units sold per restaurant. Those of an order go once its newest version is CANCELLED.

    Stored are units per order, not lines.
    """

    table, schema = "pub/live_order_units", UNITS

    def rows(self, states: DataFrame) -> DataFrame:
        return (live(self.lines(states)).groupBy("order_id", "restaurant_id", "restaurant_name")
                .agg(F.sum("quantity").alias("quantity")))

    def result(self) -> DataFrame:
        return (self.current().groupBy("restaurant_id", "restaurant_name")
                .agg(F.sum("quantity").alias("total_quantity_ordered")))
