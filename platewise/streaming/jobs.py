"""Streaming operators and their sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise import schemas as S
from platewise.operators import cleanse
from platewise.sources import fs, landed


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files in ``folder`` as a stream, oldest first."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the ``batch=<id>`` folder of ``path`` with ``df`` (replay-safe)."""
    (df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    if not fs.exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the newest batch for each key of a change log."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch")


def compact_log(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> None:
    """Rewrite a change log as its newest row per key, tagged with the newest batch id.

    Run between stream runs. Batches written later carry higher ids and still
    win over the compacted rows. The new log is written next to the old one
    and swapped in once complete.
    """
    log = read_batches(spark, path, schema)
    top = log.agg(F.max("batch")).first()[0]
    if top is None:
        return
    staged = f"{path}.compact"
    latest_per_key(log, keys).withColumn("batch", F.lit(top).cast("long")).write \
        .mode("overwrite").partitionBy("batch").parquet(staged)
    fs.delete(spark, path)
    fs.rename(spark, staged, path)


# Landed order files ---------------------------------------------------------

class LandedOrdersIngest:
    """Load landed order files exactly once from a stream of landed-line files.

    Each micro-batch keeps the earliest copy of each file name in the batch,
    skips names registered by earlier batches, writes good rows and
    quarantined lines, then registers the names, all under ``batch=<id>``.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.rows = f"{base}/raw/orders_stream"
        self.bad = f"{base}/quarantine/orders_stream"
        self.files = f"{base}/raw/_stream_loaded_files"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = landed.first_copies(
            batch.where(F.col("file_name").startswith("landing/orders/")))
        done = read_batches(self.spark, self.files, S.ddl("file_name string"))
        done = done.where(F.col("batch") < batch_id).select("file_name")
        lines = lines.join(done, "file_name", "left_anti")
        parsed = landed.parse_lines(lines.where(F.col("line_no") > 1), S.ORDERS)
        # Kept for the two writes below, so the lines are parsed once per batch.
        parsed = parsed.persist()
        write_batch(parsed.where(F.col("reason").isNull())
                    .select("file_name", "line_no", *S.names(S.ORDERS)), self.rows, batch_id)
        write_batch(parsed.where(F.col("reason").isNotNull())
                    .select(F.lit("orders").alias("feed"), "file_name", "line_no", "line",
                            "reason"), self.bad, batch_id)
        parsed.unpersist()
        write_batch(lines.select("file_name").distinct(), self.files, batch_id)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        q = (stream.writeStream.foreachBatch(self.process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()

    def result(self) -> DataFrame:
        schema = T.StructType([T.StructField("file_name", T.StringType()),
                               T.StructField("line_no", T.LongType())] + S.ORDERS.fields)
        return read_batches(self.spark, self.rows, schema).drop("batch")


# Newest valid version per order -------------------------------------------

def best_version_key() -> F.Column:
    """A struct whose minimum is the newest version, ties by the tie columns ascending."""
    ts = F.col("last_updated_timestamp")
    return F.struct(
        (-F.unix_micros(ts.cast("timestamp"))).alias("k0"),
        *[F.col(c).alias(c) for c in cleanse.ORDER_TIES],
        ts.alias("last_updated_timestamp"))


def latest_valid_orders(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per order, the newest valid version seen so far.

    The state store holds one small struct per order; a late, older version
    cannot win because the minimum never moves back.
    """
    valid = cleanse.apply_rules(stream, cleanse.feed_rules("orders"))
    best = valid.groupBy("order_id").agg(F.min(best_version_key()).alias("b"))
    return best.select("order_id", "b.customer_id", "b.restaurant_id", "b.order_date",
                       "b.total_amount", "b.status", "b.last_updated_timestamp")


class StagedOrdersUpsert:
    """Upsert per-order winners into a stored change log of the staged orders."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.path = f"{base}/stage/orders_changes"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.path, batch_id)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        q = (latest_valid_orders(stream).writeStream.outputMode("update")
             .foreachBatch(self.process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()

    def result(self) -> DataFrame:
        return latest_per_key(read_batches(self.spark, self.path, S.ORDERS), ["order_id"])

    def compact(self) -> None:
        compact_log(self.spark, self.path, ["order_id"], S.ORDERS)


# Exact repeated lines -----------------------------------------------------

def dedup_lines(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Append each distinct order line once to a Parquet folder.

    ``dropDuplicates`` over all columns keeps seen rows in the state store;
    the file sink's metadata log makes each batch's files visible once.
    """
    q = (stream.dropDuplicates().writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))
    q.awaitTermination()


# Hourly version counts ----------------------------------------------------

def hourly_status_counts(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Versions per hour window and status; repeats count once; late rows are kept.

    Without ``lateness`` every row counts however late it arrives: the state
    store keeps each distinct version seen, which exact counts need when
    arrival order is unrelated to event time. With ``lateness`` (for feeds
    that arrive roughly in time order) a watermark lets the state store
    forget windows and rows older than that behind the newest event; rows
    within it are always counted, later rows may be dropped.
    """
    ts = F.col("last_updated_timestamp").cast("timestamp").alias("ts")
    events = stream.where(F.col("last_updated_timestamp").isNotNull()) \
        .select(*stream.columns, ts)
    if lateness:
        events = events.withWatermark("ts", lateness)
    distinct = events.dropDuplicates([*stream.columns, "ts"])
    counts = distinct.groupBy(F.window("ts", "1 hour"), "status").agg(
        F.count(F.lit(1)).alias("versions"))
    return counts.select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("window.end").cast("timestamp_ntz").alias("window_end"), "status", "versions")


HOURLY = S.ddl("window_start timestamp_ntz, window_end timestamp_ntz, status string, "
               "versions bigint")


class HourlyCounts:
    def __init__(self, spark: SparkSession, base: str, lateness: str | None = None):
        self.spark = spark
        self.lateness = lateness
        self.path = f"{base}/quality/hourly_status_changes"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.path, batch_id)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        q = (hourly_status_counts(stream, self.lateness).writeStream.outputMode("update")
             .foreachBatch(self.process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()

    def result(self) -> DataFrame:
        return latest_per_key(read_batches(self.spark, self.path, HOURLY),
                              ["window_start", "status"])

    def compact(self) -> None:
        compact_log(self.spark, self.path, ["window_start", "status"], HOURLY)


# Reference SQL (DuckDB) for what the streams hold once the whole feed is read.
DISTINCT_ORDER_LINES_SQL = "SELECT DISTINCT * FROM raw_order_items"

HOURLY_STATUS_COUNTS_SQL = """
SELECT date_trunc('hour', last_updated_timestamp) AS window_start,
       date_trunc('hour', last_updated_timestamp) + INTERVAL 1 HOUR AS window_end,
       status, COUNT(*) AS versions
FROM (SELECT DISTINCT * FROM raw_orders WHERE last_updated_timestamp IS NOT NULL)
GROUP BY 1, 2, 3"""
