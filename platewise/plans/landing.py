"""Landing jobs: load landed CSV files once, quarantine bad lines, refresh the warehouse.

``load_landed`` is the daily loader. It keeps a registry of loaded file names
under ``raw/_loaded_files``; files already registered are skipped, and of the
rest only the earliest landed copy of each name counts. Good rows go to
``raw/landed_<feed>``, bad lines to ``quarantine/landed_lines``, each written
under ``batch=<id>`` with the registry entry last. The batch id is derived
from the new files themselves, so a rerun after a failure rewrites the same
batch folders and no line is stored twice.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from platewise import schemas as S
from platewise.operators import cleanse
from platewise.plans.warehouse import (BUILD_WAREHOUSE_SQL, STAGED_SQL, Warehouse, build,
                                        open_built, warehouse_for)
from platewise.sources import fs, landed
from platewise.sources.tables import RAW_TABLES, read_raw, read_table

LANDING_TABLES = tuple(RAW_TABLES) + ("landed_lines",)
REFRESH_AS_OF = "2027-01-08"


def _store(spark: SparkSession, inputs: str) -> Warehouse:
    return warehouse_for(spark, inputs, "landing", tables=("landed_lines",))


def _registered(wh: Warehouse) -> DataFrame | None:
    return wh.read("raw", "_loaded_files") if wh.has("raw", "_loaded_files") else None


def _write_batch(wh: Warehouse, df: DataFrame, batch: str, layer: str, table: str) -> None:
    """Replace only the ``batch=<id>`` folder of a table; other batches stay."""
    (df.withColumn("batch", F.lit(batch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch")
     .parquet(wh.path(layer, table)))
    wh.complete(layer, table)


def load_landed(spark: SparkSession, wh: Warehouse, lines: DataFrame) -> str | None:
    """Load every landed file not loaded before; returns the batch id, or None."""
    new = landed.first_copies(lines)
    done = _registered(wh)
    if done is not None:
        new = new.join(done.select("file_name"), "file_name", "left_anti")
    new = wh.materialize(new, "new_lines")
    stamp = new.agg(F.max("landed_at").alias("m"), F.count(F.lit(1)).alias("n")).first()
    if stamp is None or not stamp["n"]:
        wh.drop_work()
        return None
    # Named after its files: another load in the same second is another batch.
    names = new.select(F.xxhash64("file_name").alias("h")).distinct().agg(F.bit_xor("h").alias("h"))
    batch = f'{stamp["m"]:%Y%m%d%H%M%S}-{names.first()["h"] & (2**64 - 1):016x}'
    bad = []
    for feed, schema in S.FEEDS.items():
        # Parsed once and stored: good and bad lines are then plain scans.
        parsed = wh.materialize(landed.parse_lines(landed.data_lines(new, feed), schema),
                                f"parsed_{feed}")
        good = parsed.where(F.col("reason").isNull())
        _write_batch(wh, good.select("file_name", "line_no", *S.names(schema)), batch,
                     "raw", f"landed_{feed}")
        bad.append(parsed.where(F.col("reason").isNotNull()).select(
            F.lit(feed).alias("feed"), "file_name", "line_no", "line", "reason"))
    _write_batch(wh, reduce(DataFrame.unionByName, bad), batch, "quarantine", "landed_lines")
    files = (new.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
             .withColumn("feed", landed.feed_of(F.col("file_name"))))
    _write_batch(wh, files, batch, "raw", "_loaded_files")
    wh.drop_work()
    return batch


def landed_store(spark: SparkSession, inputs: str) -> Warehouse:
    """The landing store for these inputs, after loading every landed file once."""
    wh = _store(spark, inputs)
    load_landed(spark, wh, read_table(spark, inputs, "landed_lines", S.LANDED_LINES))
    return wh


def landed_rows(spark: SparkSession, wh: Warehouse, feed: str) -> DataFrame:
    schema = S.FEEDS[feed]
    if not wh.has("raw", f"landed_{feed}"):
        return spark.createDataFrame([], "file_name string, line_no bigint").select(
            "file_name", "line_no", *[F.lit(None).cast(f.dataType).alias(f.name)
                                      for f in schema.fields])
    # A schema of its own, as no file exists if no line of the feed is good.
    stored = StructType([StructField("file_name", StringType()), StructField("line_no", LongType()),
                         *schema.fields])
    return spark.read.schema(stored).parquet(wh.path("raw", f"landed_{feed}")).select(*S.names(stored))


def _loader(feed: str):
    def job(spark: SparkSession, inputs: str) -> DataFrame:
        return landed_rows(spark, landed_store(spark, inputs), feed)
    job.__name__ = f"load_landed_{feed}"
    job.__doc__ = f"Typed rows of every good line of the landed {feed} files, each file once."
    return job


load_landed_orders = _loader("orders")
load_landed_order_items = _loader("order_items")
load_landed_customers = _loader("customers")
load_landed_restaurants = _loader("restaurants")
load_landed_menu_items = _loader("menu_items")


def quarantine_landed_lines(spark: SparkSession, inputs: str) -> DataFrame:
    wh = landed_store(spark, inputs)
    # A schema of its own, as no file exists if no line is bad.
    return spark.read.schema("feed string, file_name string, line_no bigint, line string, reason string").parquet(
        wh.path("quarantine", "landed_lines")).select(
        "feed", "file_name", "line_no", "line", "reason")


def combined_raw(spark: SparkSession, inputs: str) -> dict[str, DataFrame]:
    """Each raw feed plus the good rows of its landed files."""
    wh = landed_store(spark, inputs)
    raw = read_raw(spark, inputs)
    return {feed: df.unionByName(landed_rows(spark, wh, feed).select(*S.names(S.FEEDS[feed])))
            for feed, df in raw.items()}


STAGED_BY_MONTH = S.with_field(S.ORDERS, "order_month", "date")


def upsert_orders(spark: SparkSession, wh: Warehouse, candidates: DataFrame) -> DataFrame:
    """Merge candidate order versions into ``stage/orders``, partitioned by order month.

    Only months that hold a touched order (its stored row, or a new valid
    version) are read and rewritten: the merged rows of those months are
    stored once under ``_work`` and then replace exactly those partitions.
    Each touched order keeps its newest valid version, so rerunning the same
    candidates rewrites the same rows.
    """
    path = wh.path("stage", "orders")
    month = F.trunc(F.col("order_date"), "month")
    new = cleanse.apply_rules(candidates.select(*S.names(S.ORDERS)),
                              cleanse.feed_rules("orders"))
    stored = spark.read.schema(STAGED_BY_MONTH).parquet(path)
    touched = new.select("order_id").distinct()
    months_df = (stored.join(touched, "order_id", "left_semi").select("order_month")
                 .union(new.select(month.alias("order_month"))).distinct())
    # One value per calendar month: a small, bounded list.
    months = [r[0] for r in months_df.collect()]
    if not months:
        return stored.select(*S.names(S.ORDERS))
    affected = stored.where(F.col("order_month").isin(months)).select(*S.names(S.ORDERS))
    merged = cleanse.keep_latest(affected.unionByName(new)).withColumn("order_month", month)
    merged = wh.materialize(merged, "merged_orders")
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("order_month").parquet(path))
    kept = {r[0] for r in merged.select("order_month").distinct().collect()}
    for m in set(months) - kept:
        fs.delete(spark, f"{path}/order_month={m}")
    wh.drop_work()
    return spark.read.schema(STAGED_BY_MONTH).parquet(path).select(*S.names(S.ORDERS))


def upsert_stage_orders(spark: SparkSession, inputs: str) -> DataFrame:
    """Merge landed order versions into the stored staged orders.

    The staged table already holds the newest valid version of each order, so
    the merge keeps, per order, the newest valid row among the stored one and
    the new candidates. Reruns read the same landed rows and change nothing.
    """
    wh = warehouse_for(spark, inputs, "upsert", tables=LANDING_TABLES)
    if not wh.has("stage", "orders"):
        initial = cleanse.stage_orders(read_table(spark, inputs, "raw_orders", S.ORDERS))
        (initial.withColumn("order_month", F.trunc(F.col("order_date"), "month"))
         .write.mode("overwrite").partitionBy("order_month").parquet(wh.path("stage", "orders")))
        wh.complete("stage", "orders")
    landed_orders = landed_rows(spark, landed_store(spark, inputs), "orders") \
        .select(*S.names(S.ORDERS))
    return upsert_orders(spark, wh, landed_orders)


def typed_append(spark: SparkSession, inputs: str) -> DataFrame:
    """Append the good landed order rows to a stored raw orders table.

    The raw feed is the table's first batch; each landing batch is appended
    cast to the declared column types, and appending a batch again replaces it.
    """
    from platewise.plans.staging import append_typed

    store = landed_store(spark, inputs)
    wh = warehouse_for(spark, inputs, "append", tables=LANDING_TABLES)
    if not wh.has("raw", "orders"):
        append_typed(wh, read_table(spark, inputs, "raw_orders"), "raw", "orders", S.ORDERS,
                     "initial")
    for batch in fs.list_dirs(spark, store.path("raw", "landed_orders")):
        rows = spark.read.parquet(f"{store.path('raw', 'landed_orders')}/{batch}")
        append_typed(wh, rows, "raw", "orders", S.ORDERS, batch.split("=", 1)[1])
    return wh.read("raw", "orders").select(*S.names(S.ORDERS))


def daily_refresh(spark: SparkSession, inputs: str,
                  as_of: dt.date | str = REFRESH_AS_OF) -> DataFrame:
    """Load landed files, upsert staged orders, rebuild and republish.

    Landed files are loaded once; their order versions are merged into the
    stored staged orders (only touched months are rewritten); the other feeds
    are staged from the raw tables plus their landed rows; dimensions, fact
    and published table are rebuilt. A rerun on the same day adds nothing.
    """
    wh = warehouse_for(spark, inputs, "daily", as_of, tables=LANDING_TABLES)
    if not wh.marked("BUILT"):
        staged = upsert_stage_orders(spark, inputs)
        build(wh, combined_raw(spark, inputs), as_of, staged_orders=staged)
    return open_built(wh)["pub_order_item"].select(*S.names(S.PUB_ORDER_ITEM))


def _with_landed(sql_body: str) -> str:
    """Rewrite reference SQL over raw feeds to read each feed plus its landed good rows."""
    ctes = []
    for feed in S.FEEDS:
        cols = ", ".join(S.names(S.FEEDS[feed]))
        load = getattr(landed, f"LOAD_LANDED_{feed.upper()}_SQL")
        ctes.append(f"all_{feed} AS (SELECT {cols} FROM raw_{feed} UNION ALL "
                    f"SELECT {cols} FROM ({load}))")
        sql_body = sql_body.replace(f"FROM raw_{feed}\n", f"FROM all_{feed}\n")
    return "WITH " + ",\n".join(ctes) + ",\n" + sql_body[len("WITH "):]


UPSERT_STAGE_ORDERS_SQL = _with_landed("WITH " + STAGED_SQL + "SELECT * FROM stage_orders")
DAILY_REFRESH_SQL = _with_landed(BUILD_WAREHOUSE_SQL)

TYPED_APPEND_SQL = ("SELECT * FROM raw_orders UNION ALL SELECT " + ", ".join(S.names(S.ORDERS))
                    + " FROM (" + landed.LOAD_LANDED_ORDERS_SQL + ")")
