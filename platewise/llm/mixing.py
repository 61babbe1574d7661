"""Mixing sources to target weights.

Every source gets a target number of words. Targets are cut into blocks of equal
size, and whole blocks are apportioned by highest quotients (Sainte-Laguë), first to
sources, then to the shards of each source. In a shard, documents lie one after the
other in seeded order, and its blocks are taken in a circle from a seeded start. So
a document is taken not at all, once or more often, and at most two documents of a
shard are cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.store import store

WEIGHTS = (5, 2, 1)
_WORDS = r"[^\x20\x09-\x0D]+"
#: Parts of a source that are joined to its numbers apart from each other.
_PARTS = 64


def apportion(parties: DataFrame, group: str | None, weight: str, seats: str, order: list[str]) -> DataFrame:
    """Add ``quota``: whole ``seats`` of each ``group`` to its parties by ``weight``.

    Seats go to the highest quotients of weight and 1, 3, 5, ...; ties go by
    ``order``. A party's quota is at least its weight's share rounded as if half a
    seat a party were missing, so only the last few seats are compared.
    """
    over = Window.partitionBy(group) if group else Window.partitionBy()
    rounded = lambda n: F.greatest(F.lit(0), F.floor(n * F.col(weight) / F.col("_sum") + 0.5))
    half = F.count("*").over(over) / 2
    based = (parties.withColumns({"_sum": F.sum(weight).over(over), "_half": half})
             .withColumn("_base", F.coalesce(rounded(F.col(seats) - F.col("_half")), F.lit(0)))
             .withColumn("_top", F.coalesce(rounded(F.col(seats) + F.col("_half")) + 1, F.lit(0)))
             .withColumn("_left", F.col(seats) - F.sum("_base").over(over)))
    quotients = based.withColumn("_seat", F.explode(F.sequence("_base", "_top")))
    ranked = quotients.withColumn("_rank", F.row_number().over(over.orderBy(
        (F.col("_seat") == F.col("_base")).cast("int"), F.desc(F.col(weight) / (2 * F.col("_seat") - 1)), *order)))
    # The row of the base itself keeps parties without a further seat.
    won = (F.col("_seat") == F.col("_base")) | (F.col("_rank") <= F.col("_left"))
    names = parties.columns
    return (ranked.where(won & ((F.col(weight) > 0) | (F.col("_seat") == F.col("_base"))))
            .groupBy(*names).agg(F.max("_seat").alias("quota")))


def targets(sources: DataFrame, share: float = 1.5, most: float = 2.0,
            weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size)``.

    Sources in code-point order, null last, weigh ``weights`` in turn and divide
    ``share`` times all words. None gets more than ``most`` times its own; what is
    over goes to the others by weight.
    """
    every, order = Window.partitionBy(), Window.orderBy(F.asc_nulls_last("source"))
    cap = F.col("source_size") * most
    by_room = Window.orderBy(F.col("_cap") / F.col("_weight"), F.asc_nulls_last("source"))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    return (sources
            .withColumn("_weight", F.get(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))))
            .withColumns({"_cap": cap, "_all": F.sum("source_size").over(every) * share})
            # With the sources of least room full, the rest shares this much a weight; the highest is right.
            .withColumn("_level", (F.col("_all") - F.coalesce(F.sum("_cap").over(before), F.lit(0)))
                        / F.sum("_weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("target", F.least("_cap", F.max("_level").over(every) * F.col("_weight")))
            .select("source", "source_size", "target"))


def mix(documents: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
        share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS,
        block_words: int = 64, shard_words: int = 1 << 20, seed: int = 0) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` (of its source) and ``taken``
    (words the mix takes of the document, repeats counted) to each document.

    A null or empty text has no words and gives none; documents without a source are
    a source. Repeated rows are documents of their own. The same rows and ``seed``
    give the same mix. Existing columns of these names are replaced.

    Sizes by source and shard are counted on stored rows without texts. The texts are
    shuffled once, by shard.
    """
    docs = (documents.drop("size", "source_size", "target", "taken")
            .withColumns({"size": F.coalesce(F.regexp_count(F.col(text), F.lit(_WORDS)), F.lit(0)).cast("long"),
                          "_source": F.struct(F.col(source).alias("source")),
                          "_order": F.xxhash64(F.lit(seed), F.col(id), F.col(text))}))
    sizes = store(docs.select("_source", "_order", "size"), "sizes")
    sources = (sizes.groupBy("_source").agg(F.sum("size").alias("source_size"))
               .select("_source.source", "source_size"))
    # Stored, so that Spark knows its size when it decides how to join it.
    sources = store(apportion(targets(sources, share, most, weights)
                              .withColumn("_blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words)),
                              None, "target", "_blocks", ["source"])
                    .select(F.struct("source").alias("_source"), "source_size", "target", F.col("quota").alias("_blocks"),
                            F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words).alias("_shards"))
                    .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1)))), "sources")

    def in_shards(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("_part", F.pmod(F.shiftright("_order", 32), F.lit(_PARTS)).cast("int"))
        return rows.join(sources, ["_source", "_part"]).drop("_part").withColumn("_shard", F.pmod("_order", "_shards"))

    shards = in_shards(sizes).groupBy("_source", "_blocks", "_shard").agg(F.sum("size").alias("_length"))
    shards = (apportion(shards, "_source", "_length", "_blocks", ["_shard"])
              .select("_source", "_shard", F.col("_length"), F.col("quota").alias("_quota")))
    in_shard = Window.partitionBy("_source", "_shard").orderBy("_order", id, "size").rowsBetween(Window.unboundedPreceding, 0)
    # By shard, even where rows already lie together by source.
    docs = in_shards(docs).repartition("_source", "_shard").withColumn("_end", F.sum("size").over(in_shard)).join(shards, ["_source", "_shard"])

    words = F.least(F.col("_quota") * block_words, F.floor(F.col("_length") * most))
    start = F.pmod(F.xxhash64(F.lit(seed), "_source", "_shard"), F.greatest(F.floor(F.col("_length") / block_words), F.lit(1))) * block_words

    def within(first: Column, last: Column) -> Column:
        return F.greatest(F.lit(0), F.least("_end", last) - F.greatest(F.col("_end") - F.col("size"), first))

    return (docs.withColumns({"_words": words, "_start": start})
            .withColumn("_rest", F.when(F.col("_length") > 0, F.col("_words") % F.col("_length")).otherwise(0))
            .withColumn("taken", F.when(F.col("_length") > 0,
                F.floor(F.col("_words") / F.col("_length")) * F.col("size")
                + within(F.col("_start"), F.least("_length", F.col("_start") + F.col("_rest")))
                + within(F.lit(0), F.col("_start") + F.col("_rest") - F.col("_length"))).otherwise(0).cast("long"))
            .select(*[c for c in documents.columns if c not in ("size", "source_size", "target", "taken")],
                    "size", "source_size", "target", "taken"))


def mixed_documents(documents: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken; a cut document counts
    as whole if half of it or more is taken. Columns stay as they are."""
    packed = documents.select(F.struct("*").alias("_document"), *[
        F.col(options.get(k, v)).alias(options.get(k, v)) for k, v in (("id", "doc_id"), ("source", "source"))], F.col(text).alias(text))
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return mix(packed, text=text, **options).select(
        "_document", F.explode(F.array_repeat(F.lit(0), copies))).select("_document.*")
