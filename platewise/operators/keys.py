"""Surrogate keys and dense indexes.

``assign_keys`` gives every row a distinct bigint at or above ``start`` with
no shuffle and no single-partition step: the key is ``start`` plus
``monotonically_increasing_id()`` (partition index in the upper bits, row
position in the lower). Keys are therefore not consecutive, and they are only
stable once the result is written: store the table before joining on the key.

``dense_index`` numbers rows 0..n-1 without a global sort: it materializes the
rows once, counts rows per partition, turns the counts into offsets (one
number per partition, a proven small size) and adds each row's position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assign_keys(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Prepend ``name``: a bigint distinct across rows and at least ``start``."""
    key = (F.lit(int(start)) + F.monotonically_increasing_id()).alias(name)
    return df.select(key, *df.columns)


def next_key_start(df: DataFrame, name: str, floor: int = 1) -> int:
    """One above the largest key so far (a single scalar reaches the driver)."""
    row = df.agg(F.max(name).alias("m")).first()
    top = row["m"] if row is not None else None
    return max(floor, (top or 0) + 1)


def dense_index(df: DataFrame, name: str, checkpoint: bool = True) -> DataFrame:
    """Add ``name``: consecutive integers 0..n-1 in partition order.

    The input is checkpointed to the shared checkpoint folder so both passes see
    the same rows in the same partitions, even after an executor is lost. Row
    counts per partition (one number per partition) reach the driver, which
    turns them into offsets; the offsets table is broadcast back.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()) \
               .withColumn("_mid", F.monotonically_increasing_id())
    if checkpoint:
        tagged = tagged.checkpoint(eager=True)
    counts = sorted((r["_pid"], r["_n"]) for r in
                    tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, total = [], 0
    for pid, n in counts:
        offsets.append((pid, total))
        total += n
    spark = df.sparkSession
    table = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off long")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(table), "_pid")
            .withColumn(name, F.col("_off") + local)
            .drop("_pid", "_mid", "_off"))
