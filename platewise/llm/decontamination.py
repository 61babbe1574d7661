"""Benchmark passages in training documents.

The word n-grams of all benchmark items form a hash set that every task gets by
broadcast; documents are scanned where they are read, without a shuffle. A hit
of the set counts only once its words have been compared. The broadcast holds
at most ``max_broadcast_bytes`` of benchmark text: a larger benchmark is cut
into slices of that size, and the documents are scanned once for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from platewise.llm import text as T
from platewise.llm.store import store

_CODES = T.byte_codes(T.NOT_ALPHANUMERIC[:], lower=True)
FOUND = "n_words bigint, hit array<int>, items array<string>"
#: Buckets of the table that rejects most windows with one look.
_BITS = 22


def _gram(block: T.Block, words: T.Words, start: int, length: int) -> tuple[bytes, ...]:
    return tuple(block.data[words.starts[i]:words.ends[i]].tobytes().lower()
                 for i in range(start, start + length))


class Grams:
    """The distinct n-grams of some items, to look up windows of words."""

    def __init__(self, items: list[str], texts: pa.Array, n: int):
        self.items, owners = items, {}
        for block in T.blocks(texts):
            words = T.words(block, _CODES)
            rolling = T.Rolling(words.hashes)
            for row, (first, count) in enumerate(zip(words.offsets, words.counts, strict=False)):
                length = min(n, int(count))
                for start in range(first, first + count - length + 1 if length else first):
                    key = (length, int(rolling.at(np.array([start]), length)[0]))
                    owners.setdefault(key, {}).setdefault(
                        _gram(block, words, start, length), set()).add(block.first + row)
        self.owners = owners
        self.hashes = {length: np.unique(np.array([h for k, h in owners if k == length], np.uint64))
                       for length in sorted({k for k, _ in owners})}
        self.seen = {}
        for length, hashes in self.hashes.items():
            self.seen[length] = np.zeros(1 << _BITS, bool)
            self.seen[length][(hashes >> np.uint64(64 - _BITS)).astype(np.int64)] = True

    def find(self, block: T.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[set[int]]]:
        """Words of the block: counts by text, hit word indices in their text,
        hits by text, and the items found in each text."""
        words = T.words(block, _CODES)
        rolling, hit = T.Rolling(words.hashes), np.zeros(len(words.hashes), bool)
        items: list[set[int]] = [set() for _ in range(len(block))]
        for length, known in self.hashes.items():
            hashes = rolling.all(length)
            maybe = np.flatnonzero(self.seen[length][(hashes >> np.uint64(64 - _BITS)).astype(np.int64)])
            at = np.searchsorted(known, hashes[maybe])
            maybe = maybe[known[np.minimum(at, len(known) - 1)] == hashes[maybe]]
            rows = np.searchsorted(words.offsets, maybe, "right") - 1
            whole = maybe + length <= words.offsets[rows + 1]
            for start, row in zip(maybe[whole].tolist(), rows[whole].tolist(), strict=True):
                owners = self.owners[length, int(hashes[start])].get(_gram(block, words, start, length))
                if owners:
                    items[row] |= owners
                    hit[start:start + length] = True
        at = np.flatnonzero(hit)
        rows = np.searchsorted(words.offsets, at, "right") - 1
        return words.counts, at - words.offsets[rows], np.bincount(rows, minlength=len(block)), items


def _scan(grams) -> Column:
    """A function of a text column; ``grams`` is a broadcast :class:`Grams`."""

    @F.arrow_udf(FOUND)
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = grams.value
        for batch in texts:
            found = [table.find(block) for block in T.blocks(batch)]
            counts, hits, n_hits, items = zip(*found, strict=True) if found else ([], [], [], [])
            names = [sorted({table.items[i] for i in own} - {None}) for part in items for own in part]
            join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
            yield pa.StructArray.from_arrays(
                [pa.array(join(counts), pa.int64()), T.lists(join(hits), join(n_hits), pa.int32()),
                 pa.array(names, pa.list_(pa.string()))], ["n_words", "hit", "items"])

    return scan


def find_benchmark(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                   item: str = "item_id", item_text: str = "text", n: int = 10,
                   max_broadcast_bytes: int = 32 << 20) -> DataFrame:
    """Add ``contamination``: ``n_words``, ``hit`` (indices of words inside a
    benchmark n-gram) and ``items`` (distinct ids of the items found, sorted).
    Texts of items without an id are searched, too, but not listed.

    Words are runs of digits, letters and non-ASCII characters, compared
    without case of A-Z. An item with fewer than ``n`` words is one n-gram; an
    item without words finds nothing. A null or empty text has no words. An
    existing column ``contamination`` is replaced; other columns stay.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("item"),
                             F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    slices = -(-size // max_broadcast_bytes) or 1
    found = documents
    for k in range(slices):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == k).toArrow()
        grams = Grams(own["item"].to_pylist(), own["text"], n)
        more = _scan(spark.sparkContext.broadcast(grams))(F.coalesce(F.col(text), F.lit("")))
        if k:
            found = store(found, "benchmark-hits").withColumn("_more", more).withColumn(
                "contamination", F.struct(
                    F.col("_more.n_words").alias("n_words"),
                    F.array_sort(F.array_union("contamination.hit", "_more.hit")).alias("hit"),
                    F.array_sort(F.array_union("contamination.items", "_more.items")).alias("items"))
            ).drop("_more")
        else:
            found = found.withColumn("contamination", more)
    return found


@F.arrow_udf(StringType())
def _without_words(texts: pa.Array, hits: pa.Array) -> pa.Array:
    kept, lengths = [], []
    firsts = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(hits).fill_null(0).to_numpy())])
    at = hits.flatten().to_numpy(zero_copy_only=False)
    for block in T.blocks(texts):
        words = T.words(block, _CODES)
        own = firsts[block.first:block.first + len(block) + 1]
        gone = at[own[0]:own[-1]] + np.repeat(words.offsets[:-1], np.diff(own))
        keep = np.ones(len(block.data), bool)
        keep[T.ranges(words.starts[gone], words.ends[gone] - words.starts[gone])] = False
        kept.append(block.data[keep])
        lengths.append(np.diff(np.concatenate([[0], np.cumsum(keep)])[block.offsets]))
    if not kept:
        return pa.array([], pa.large_string())
    return T.strings(np.concatenate(kept), np.concatenate(lengths))


def remove_benchmark(documents: DataFrame, benchmark: DataFrame, spans: bool = False,
                     text: str = "text", **options) -> DataFrame:
    """Documents without the contaminated ones or, with ``spans``, all documents
    without the words found. Columns stay as they are; null texts stay null."""
    found = find_benchmark(documents, benchmark, text=text, **options)
    hit = F.size("contamination.hit") > 0
    if spans:
        found = found.withColumn(text, F.when(hit, _without_words(text, "contamination.hit"))
                                 .otherwise(F.col(text)))
    else:
        found = found.where(~hit)
    return found.select(documents.columns)
