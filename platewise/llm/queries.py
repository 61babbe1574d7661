"""The corpus operators over the tables of a folder.

Each function takes a session and a folder of Parquet tables, applies one operator to
all rows of ``documents``, and returns a row for each with counts and checksums, so
that runs can be compared without moving texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import (
    archives,
    byte_repeats,
    decontamination,
    divergence,
    fill_in_middle,
    lines,
    mixing,
    near_copies,
    passages,
    quality,
    sharding,
    surrogates,
    toxicity,
)
from platewise.session import storage_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _removed(spans: str):
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each text, and whether the quality rules keep it."""
    judged = quality.judge(_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed_rules")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.mix(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Texts with personal data replaced by surrogates."""
    return surrogates.replace_entities(_table(spark, folder, "documents")).select("doc_id", "text", "n_replaced")


def recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that three documents or more share, kept in the one with the largest id."""
    out = lines.drop_lines(_table(spark, folder, "documents"), keep="last")
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_copies.find_near_copies(_table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes inside strings of 200 bytes that occur more than once."""
    out = byte_repeats.cut_repeats(_table(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", _removed("removed").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document and the bytes of that shard."""
    return sharding.shard(_table(spark, folder, "documents")).select("doc_id", "shard", "shard_bytes")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each text, learnt from labels outside a held-out fifth."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(documents, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words in passages of 50 that a document with a smaller id has, too."""
    out = passages.drop_passages(_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", _removed("removed").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word windows of benchmark items."""
    found = decontamination.find_benchmark(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "contamination.n_words", F.size("contamination.hit").cast("long").alias("n_hit"),
                        F.size("contamination.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
                        (F.size("contamination.hit") > 0).alias("contaminated"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word frequencies of sources are apart, and the words that mark each source."""
    return divergence.audit(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages as read back from web archives, with the page whose content repeated ones refer to."""
    path = f"{storage_root(spark)}/llm/archives-{uuid.uuid4().hex}"
    archives.write_pages(_table(spark, folder, "pages"), path)
    return archives.read_pages(spark, path, payload=False).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.col("refers_to_id").cast("long").alias("refers_to"), F.col("uri").alias("url"))


def middle_last_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Texts rearranged for filling in the middle, with checksums of the new and the restored text."""
    made = fill_in_middle.rearrange(_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", fill_in_middle.digest_of().alias("output_sha256"),
                       fill_in_middle.digest_of(form="form").alias("restored_sha256"))
