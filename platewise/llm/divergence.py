"""How the word frequencies of sources differ, language by language.

Each source's counts of a language's words are the leaves of a segment tree. Trees are
hash-consed: equal ranges of counts are one node, whichever sources and places they are
in, so the many words that a source never or hardly uses take little room. Two sources
are compared by walking both trees at once, level by level; a pair of nodes that comes up
again has its price already.

A word's share of its source is ``1 + floor(SCALE * (count + SMOOTHING) / (all + SMOOTHING * words))``,
in whole numbers throughout, so sums don't depend on their order.

The words of a language are dealt to blocks, each a tree of its own, which tasks compare
independently; the levels above are a sum. Many sources are compared in groups, pair by
pair, so neither many words nor many sources have to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm import text as T
from platewise.llm.store import store

SCALE, SMOOTHING = 1000 ** 3, 5
#: Words of a block, and sources compared at once.
BLOCK_WORDS, GROUP_SOURCES = 1024, 64

#: All ASCII characters but letters; A-Z count as a-z.
_CODES = T.byte_codes(bytes([*range(0x00, 0x61), *range(0x7B, 0x80)]), lower=True)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word by language and source; a row without a
    word for each language and source."""
    for batch in batches:
        for block in T.blocks(batch.column("text"), 1 << 22):
            words, n = T.words(block, _CODES), len(block)
            sizes = words.ends - words.starts
            found = T.strings(_LOWER[block.data[T.ranges(words.starts, sizes)]], sizes).dictionary_encode()
            several = max(len(found.dictionary), 1)
            word, row = found.indices.to_numpy().astype(np.int64), np.repeat(np.arange(n), words.counts)
            kinds = pa.StructArray.from_arrays([batch.column(c).slice(block.first, n) for c in ("lang", "source")], ["lang", "source"])
            names = {}
            kind = np.array([names.setdefault(tuple(k.values()), len(names)) for k in kinds.to_pylist()])
            # A row for each document and word, then for each source and word.
            own, times = np.unique(row * several + word, return_counts=True)
            place = kind[own // several] * several + own % several
            pairs, at = np.unique(place, return_inverse=True)
            langs, sources = (pa.array([k[i] for k in names], pa.string()) for i in range(2))
            of = pa.array(np.concatenate([pairs // several, np.arange(len(names))]))
            none = np.zeros(len(names), np.int64)
            yield pa.RecordBatch.from_pydict({
                "lang": langs.take(of), "source": sources.take(of),
                "word": pa.chunked_array([found.dictionary.take(pa.array(pairs % several)).cast(pa.string()),
                                          pa.nulls(len(names), pa.string())]).combine_chunks(),
                "count": np.concatenate([np.bincount(at, times, len(pairs)).astype(np.int64), none]),
                "docs": np.concatenate([np.bincount(at, minlength=len(pairs)), none])})


def count_words(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang, source, word, count, docs``: occurrences of each word and documents with it.

    Words are runs of ASCII letters, in lower case, and non-ASCII characters. Null text,
    language and source are read as empty. Each source has a row with a null word, too.
    """
    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                              for c, name in ((text, "text"), (lang, "lang"), (source, "source"))])
    return (rows.mapInArrow(_counts, "lang string, source string, word string, count bigint, docs bigint")
            .groupBy("lang", "source", "word").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))


def _price(count: np.ndarray, total: int, words: int) -> np.ndarray:
    """The share of a word by its count, by long division so that nothing overflows."""
    rest, share, whole = count + SMOOTHING, np.zeros(len(count), np.int64), max(total + SMOOTHING * words, 1)
    for _ in range(3):
        share = share * 1000 + rest * 1000 // whole
        rest = rest * 1000 % whole
    return share + 1


def _share(count: Column, total: Column, words: Column) -> Column:
    """``_price`` in Spark: whole numbers of up to 38 digits."""
    part = (count + SMOOTHING).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", part, (total + SMOOTHING * words).cast("decimal(19,0)")) + 1


class Forest:
    """Segment trees of several rows of counts, with equal subtrees as one node."""

    def __init__(self, counts: np.ndarray):
        width = 1 << max(int(counts.shape[1] - 1).bit_length(), 0)
        padded = np.full((len(counts), width), -1, np.int64)
        padded[:, :counts.shape[1]] = counts
        self.leaves, nodes = np.unique(padded, return_inverse=True)
        nodes, self.levels = nodes.reshape(padded.shape), []
        while nodes.shape[1] > 1:
            # A node is its two children.
            pairs, nodes = np.unique(nodes[:, ::2] << 32 | nodes[:, 1::2], return_inverse=True)
            self.levels.append((pairs >> 32, pairs & 0xFFFFFFFF))
            nodes = nodes.reshape(len(counts), -1)
        self.roots = nodes[:, 0]

    def distance(self, a: int, b: int, price_a: np.ndarray, price_b: np.ndarray) -> int:
        """The sum over all places of the difference of prices of rows ``a`` and ``b``; prices
        are given by leaf."""
        x, y, again = self.roots[a:a + 1], self.roots[b:b + 1], []
        for left, right in reversed(self.levels):
            pairs, at = np.unique(np.concatenate([left[x] << 32 | left[y], right[x] << 32 | right[y]]), return_inverse=True)
            again.append(at)
            x, y = pairs >> 32, pairs & 0xFFFFFFFF
        prices = np.where(self.leaves[x] < 0, 0, np.abs(price_a[x] - price_b[y]))
        for at in reversed(again):
            prices = prices[at[:len(at) // 2]] + prices[at[len(at) // 2:]]
        return int(prices[0])


def _compare(rows: pa.Table) -> pa.Table:
    """Distances of all pairs of sources within a block of words: of one group of sources,
    or of two."""
    words = rows["word"].combine_chunks().dictionary_encode()
    sources = rows["source"].combine_chunks().dictionary_encode()
    place, known = sources.indices.to_numpy(), words.indices.is_valid().to_numpy(zero_copy_only=False)
    # Words that only other sources have are part of the tree as well.
    n, counts = len(sources.dictionary), np.zeros((len(sources.dictionary), pc.max(rows["width"]).as_py()), np.int64)
    counts[place[known], words.indices.drop_null().to_numpy()] = rows["count"].to_numpy()[known]
    total, group = np.zeros(n, np.int64), np.zeros(n, np.int64)
    total[place], group[place] = rows["total"].to_numpy(), rows["group"].to_numpy()
    forest, out, names = Forest(counts), [], sources.dictionary.to_pylist()
    size, lang = rows["words"][0].as_py(), rows["lang"][0].as_py()
    prices = [np.where(forest.leaves < 0, 0, _price(forest.leaves, int(t), size)) for t in total]
    two = rows["group_a"][0].as_py() != rows["group_b"][0].as_py()
    for a in range(n):
        for b in range(a + 1, n):
            if not two or group[a] != group[b]:
                out.append((lang, names[a], names[b], forest.distance(a, b, prices[a], prices[b])))
    return pa.table({name: pa.array([row[i] for row in out], kind) for i, (name, kind) in enumerate(
        (("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())))})


def audit(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
          least_docs: int = 30, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source of each language.

    Only words in ``least_docs`` documents of the language count. ``pair`` rows give the
    distance to each other source: the differences of all words' shares, in billionths.
    ``term`` rows give the ``top`` words whose share is higher than in the language as a whole,
    by how much. Ranks start at 1 with the largest value, ties by item. Null text, language
    and source are read as empty; a source without words is compared, too, and repeated rows
    are documents of their own. Other columns are left out.
    """
    counts = store(count_words(documents, text, lang, source), "words")
    kept = store(counts.where("word is not null").groupBy("lang", "word").agg(F.sum("docs").alias("docs"), F.sum("count").alias("lang_count"))
                 .where(F.col("docs") >= least_docs).drop("docs"), "kept-words")
    counted = store(counts.drop("docs").join(kept, ["lang", "word"]), "kept-counts")
    langs = kept.groupBy("lang").agg(F.count("*").alias("words"), F.sum("lang_count").alias("lang_total"))
    totals = counted.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    numbered = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = store(counts.where("word is null").select("lang", "source").join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
                    .na.fill(0, ["words", "lang_total", "total"]).withColumn("group", F.floor(numbered / GROUP_SOURCES))
                    .withColumn("groups", F.max("group").over(Window.partitionBy("lang")) + 1), "sources")

    blocks = F.greatest(F.ceil(F.col("words") / BLOCK_WORDS), F.lit(1))
    block = F.pmod(F.xxhash64("word"), blocks).alias("block")
    named = (counted.select("lang", "source", "word", "count").join(sources, ["lang", "source"])
             .select("*", block, F.lit(0).cast("long").alias("width")))
    # Each source is in each block, even without words there.
    widths = kept.join(langs, "lang").groupBy("lang", block).agg(F.count("*").alias("width"))
    everywhere = (sources.select("*", F.lit(None).cast("string").alias("word"), F.lit(0).cast("long").alias("count"),
                                 F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
                  .join(widths, ["lang", "block"], "left").na.fill(0, ["width"]))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1))
    dealt = named.unionByName(everywhere).withColumn("_other", other).select(
        "*", F.least("group", "_other").alias("group_a"), F.greatest("group", "_other").alias("group_b"))
    halves = (dealt.groupBy("lang", "block", "group_a", "group_b")
              .applyInArrow(_compare, "lang string, source string, item string, value bigint")
              .groupBy("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item")).agg(F.sum("value").alias("value")))
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    pairs = halves.select("lang", "value", F.explode(both).alias("pair")).select("lang", "pair.*", "value")

    more = (_share(F.col("count"), F.col("total"), F.col("words")) - _share(F.col("lang_count"), F.col("lang_total"), F.col("words"))).cast("long")
    terms = (counted.where("count > 0").join(sources, ["lang", "source"])
             .select("lang", "source", F.col("word").alias("item"), more.alias("value")).where("value > 0"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(columns)
            .unionByName(terms.withColumns({"part": F.lit("term"), "rank": rank}).where(F.col("rank") <= top).select(columns)))
