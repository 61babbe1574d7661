"""Sharding by extendible hashing.

A directory is indexed by the leading bits of a document's hash. It starts as one
shard; only a shard over the byte limit is split, on the next bit. Splits are
decided on sums of small leaves, and only leaves that are too large themselves are
looked at again with more bits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.store import store

_BITS = 64


def _prefix(hash: Column | str, depth: int) -> Column:
    """The first ``depth`` bits as text of 0 and 1."""
    return F.substring(F.lpad(F.bin(hash), _BITS, "0"), 1, depth)


def _numbered(equal: DataFrame) -> DataFrame:
    """Add ``_number`` from 0 to rows of the same hash, and ``_copies``, how many there are.

    Rows are numbered where they were stored, after those of all tasks before, so no task
    gets all copies of a text.
    """
    task = F.shiftright("_at", 33)
    rows = store(equal.withColumn("_at", F.monotonically_increasing_id()), "copies").withColumn("_task", task)
    every = Window.partitionBy("_hash")
    counts = (rows.groupBy("_hash", "_task").agg(F.count("*").alias("_own"))
              .withColumns({"_copies": F.sum("_own").over(every), "_before": F.sum("_own").over(every.orderBy("_task")) - F.col("_own")}))
    own = F.row_number().over(Window.partitionBy("_hash", "_task").orderBy("_at"))
    return rows.withColumn("_own", own).join(counts.drop("_own"), ["_hash", "_task"]).withColumn("_number", F.col("_before") + F.col("_own") - 1)


def shard(documents: DataFrame, id: str = "doc_id", text: str = "text", max_bytes: int = 64 << 20) -> DataFrame:
    """Add ``shard`` (leading hash bits) and ``shard_bytes`` (UTF-8 bytes of its texts).

    No shard is over ``max_bytes``, unless it is one document that is. Equal rows have
    equal hashes: if a shard of them is too large, they are numbered, and the shard's
    name gets ``+1``, ``+2``, ... Null and empty texts have no bytes. Without documents
    there are no shards. Existing columns of these names are replaced.
    """
    rest = documents.drop("shard", "shard_bytes").withColumns({
        "_hash": F.xxhash64(F.col(id), F.col(text)), "_bytes": F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long")})
    columns = [*documents.drop("shard", "shard_bytes").columns, "shard", "shard_bytes"]
    total = rest.agg(F.sum("_bytes")).first()[0] or 0
    # Leaves of about an eighth of a shard.
    shallow, depth, done = 0, min(_BITS, max(0, math.ceil(math.log2(max(1, total / max_bytes)))) + 3), []
    while True:
        leaf = _prefix("_hash", depth)
        leaves = store(rest.groupBy(leaf.alias("_leaf")).agg(
            F.sum("_bytes").alias("bytes"), F.min("_hash").alias("least"), F.max("_hash").alias("most")), "leaves")
        buckets = (leaves.withColumn("depth", F.explode(F.sequence(F.lit(shallow), F.lit(depth))))
                   .withColumn("shard", F.expr("substring(_leaf, 1, depth)")))
        sums = buckets.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes")).where(F.col("shard_bytes") <= max_bytes)
        fitting = (buckets.join(sums, "shard").groupBy("_leaf")
                   .agg(F.min(F.struct("depth", "shard", "shard_bytes")).alias("in")).select("_leaf", "in.shard", "in.shard_bytes"))
        directory = store(leaves.join(fitting, "_leaf", "left").withColumn(
            "equal", F.col("shard").isNull() & (F.col("least") == F.col("most"))).drop("bytes", "least", "most"), "directory")
        placed = rest.withColumn("_leaf", leaf).join(directory, "_leaf")
        done.append(placed.where("shard is not null").select(columns))
        open_leaves = directory.where("shard is null").groupBy("equal").count().collect()
        if any(r.equal for r in open_leaves):
            each = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.col("_bytes")))
            numbered = _numbered(placed.where("equal")).withColumn("_part", F.floor(F.col("_number") / each))
            done.append(numbered.withColumns({
                "shard": F.when(F.col("_part") > 0, F.concat("_leaf", F.lit("+"), "_part")).otherwise(F.col("_leaf")),
                "shard_bytes": F.least(each, F.col("_copies") - F.col("_part") * each) * F.col("_bytes")}).select(columns))
        if not any(not r.equal for r in open_leaves):
            break
        rest = placed.where("shard is null and not equal").drop("_leaf", "shard", "shard_bytes", "equal")
        shallow, depth = depth + 1, min(_BITS, depth + 4)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out
