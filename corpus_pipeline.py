"""From raw documents to shards for training.

Each stage takes the session, the documents so far and the folder of tables, and
returns the documents for the next one. All but the last keep the columns as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.llm.decontamination import remove_benchmark
from platewise.llm.mixing import mixed_documents
from platewise.llm.near_copies import drop_near_copies
from platewise.llm.quality import keep_good
from platewise.llm.sharding import shard
from platewise.llm.store import store


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return remove_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard."""
    return shard(docs)


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("benchmark decontamination", benchmark),
    ("source mix", mix),
    ("sharding", shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is stored before the next stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
