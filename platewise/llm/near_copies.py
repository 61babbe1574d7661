"""Near copies: texts whose sets of word shingles overlap by a given share.

A text's signature keeps 16 bits of each of 24 minima of hashed shingles. Texts are
compared if their signatures differ in at most 15 places. By pigeonhole, such a pair
differs in at most one place of some chunk of three, so each text is filed under
every chunk with each place left out, and every pair within the distance meets.

Meeting isn't linking: links are confirmed on the whole sets. Exact copies are one
text from the start. Where many texts meet, all are first compared with the one that
has the fewest shingles of its own, which links most of them; after that, only pairs
of different components are left. A text with too many shingles that no other
candidate has can't reach the share and is left out early, and so are pairs whose
longer sketches agree far less than those of linked texts do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm import text as T
from platewise.llm.components import components
from platewise.llm.store import store

_CODES = T.byte_codes(T.SPACE, lower=True)
PLACES, CHUNK, MAX_DISTANCE = 24, 3, 15
#: More minima, of which 8 bits are kept, to tell which pairs that meet are worth comparing.
SKETCH = 384
#: The two places that each of a text's keys is made of.
_LEFT, _RIGHT = np.array([(a, b) for c in range(0, PLACES, CHUNK) for a in range(c, c + CHUNK)
                          for b in range(a + 1, c + CHUNK)]).T
_FACTORS = T.mix(np.arange(1, PLACES + SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(block: T.Block, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes by text, their number, and a hash of all words."""
    words = T.words(block, _CODES)
    rolling, counts = T.Rolling(words.hashes), words.counts
    at, row = T.windows(words.offsets, n)
    short = np.flatnonzero((counts > 0) & (counts < n))
    hashes = np.concatenate([rolling.at(at, n), rolling.at(words.offsets[short], counts[short])])
    row = np.concatenate([row, short])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.bincount(row[new], minlength=len(block)), rolling.at(words.offsets[:-1], counts)


def _minima(hashes: np.ndarray, sizes: np.ndarray, factors: np.ndarray, kind: type) -> pa.Array:
    """The low bits of one minimum of each text's hashes for each factor; null without hashes."""
    has = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[has]
    places = np.zeros((len(has), len(factors)), kind)
    for k, factor in enumerate(factors if len(has) else ()):
        places[:, k] = np.minimum.reduceat(T.mix(hashes ^ factor), starts).astype(kind)
    out = np.full(len(sizes), None, object)
    out[has] = [x.tobytes() for x in places]
    return pa.array(out, pa.binary())


def _signatures(n: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in T.blocks(batch.column("text")):
                hashes, sizes, content = _shingles(block, n)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").slice(block.first, len(block)), "size": pa.array(sizes),
                    "content": pa.array(content.view(np.int64)),
                    "signature": _minima(hashes, sizes, _FACTORS[:PLACES], np.uint16)})
    return sign


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text under every chunk of its signature with each place left out."""
    for batch in batches:
        places = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, PLACES).astype(np.uint64)
        keys = [T.mix(T.mix(places[:, a] << np.uint64(16) | places[:, b]) + np.uint64(a * PLACES + b))
                for a, b in zip(_LEFT, _RIGHT, strict=True)]
        slot = pa.array(np.repeat(np.arange(len(keys), dtype=np.int8), len(batch)))
        row = pa.array(np.tile(np.arange(len(batch)), len(keys)))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), slot, batch.column("id").take(row)],
                                         ["key", "slot", "id"])


def _sets(n: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in T.blocks(batch.column("text")):
                hashes, sizes, _ = _shingles(block, n)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").slice(block.first, len(block)),
                    "shingles": T.lists((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32), sizes, pa.int32()),
                    "sketch": _minima(hashes, sizes, _FACTORS[PLACES:], np.uint8)})
    return build


def _cross_pairs(share: float):
    """Pairs that share a key, are in different components, and may reach the share."""
    # 4.5 standard deviations below what a pair with just that share has in common.
    least = SKETCH * share - 4.5 * (SKETCH * share * (1 - share)) ** 0.5

    def pairs(group: np.ndarray, slots, places, sketches, sizes, own, labels) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for i, a in enumerate(group[:-1]):
            b = group[i + 1:]
            b = b[labels[b] != labels[a]]
            common = np.minimum(sizes[a] - own[a], sizes[b] - own[b])
            b = b[common >= share * (sizes[a] + sizes[b] - common)]
            same = places[b] == places[a]
            # A pair that meets under several keys is compared under the first.
            first = (same[:, _LEFT] & same[:, _RIGHT]).argmax(axis=1) == slots[a]
            b = b[first & (PLACES - same.sum(axis=1) <= MAX_DISTANCE)]
            b = b[(sketches[b] == sketches[a]).sum(axis=1) >= least]
            yield np.full(len(b), a), b

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def compare(rows: pa.Table) -> pa.RecordBatch:
            columns = {name: rows[name].to_numpy() for name in ("key", "slot", "size", "own")}
            get = columns.__getitem__
            keys, labels = get("key"), rows["component"].combine_chunks().dictionary_encode().indices.to_numpy()
            places = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint16).reshape(-1, PLACES)
            sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
            edges = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
            found = [p for lo, hi in zip(edges[:-1], edges[1:], strict=True) if hi - lo > 1
                     for p in pairs(np.arange(lo, hi), get("slot"), places, sketches, get("size"), get("own"), labels)]
            a, b = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
            ids = rows["id"].combine_chunks()
            return pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], ["a", "b"])

        for batch in batches:
            if not len(batch):
                continue
            keys = batch.column("key").to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if last or (held and held[-1].column("key")[0].as_py() != keys[0]):
                yield compare(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield compare(pa.Table.from_batches(held))
    return find


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        common = [len(np.intersect1d(a.values.to_numpy(), b.values.to_numpy(), assume_unique=True))
                  for a, b in zip(batch.column("x"), batch.column("y"), strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.select(["a", "b", "sizes"]).columns, pa.array(common, pa.int64())],
                                         ["a", "b", "sizes", "common"])


def _confirmed(pairs: DataFrame, sets: DataFrame, share: float, kind: str) -> DataFrame:
    """The pairs ``a, b`` whose whole sets overlap by ``share``."""
    side = lambda id, shingles, size: sets.select(F.col("id").alias(id), F.col("shingles").alias(shingles), F.col("size").alias(size))
    return (pairs.join(side("a", "x", "m"), "a").join(side("b", "y", "n"), "b")
            .select("a", "b", (F.col("m") + F.col("n")).alias("sizes"), "x", "y")
            .mapInArrow(_overlap, f"a {kind}, b {kind}, sizes bigint, common bigint")
            .where(F.col("common") >= F.lit(share) * (F.col("sizes") - F.col("common"))).select("a", "b"))


def find_near_copies(documents: DataFrame, id: str = "doc_id", text: str = "text", n: int = 5,
                     share: float = 0.75) -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` and ``kept`` of each document.

    Words are runs without white space, A-Z in lower case; shingles are ``n`` words,
    or all words of a shorter text. Texts are linked if their common shingles are
    ``share`` of all shingles of both. ``component_id`` is the smallest id that links
    lead to, and that document is ``kept``. A null, empty or blank text is alone.
    Rows with a null id are alone, too, and kept, with a null ``component_id``.
    """
    kind = documents.schema[id].dataType.simpleString()
    texts = documents.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    signed = store(texts.mapInArrow(_signatures(n), f"id {kind}, size bigint, content bigint, signature binary"), "signatures")
    known = signed.where("id is not null and size > 0")
    first = known.groupBy("content", "size").agg(F.min("id").alias("first"), F.first("signature").alias("signature"))
    unique = first.select(F.col("first").alias("id"), "size", "signature")

    filed = unique.select("id", "signature").mapInArrow(_file, f"key bigint, slot tinyint, id {kind}")
    met = filed.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a <> b").select("key")
    meeting = store(filed.join(met, "key"), "meeting")
    ids = meeting.select("id").distinct()
    sets = texts.join(ids, "id").mapInArrow(_sets(n), f"id {kind}, shingles array<int>, sketch binary")
    sets = store(sets.join(unique, "id"), "shingles")
    alone = (sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
             .agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1")
             .groupBy("id").agg(F.count("*").alias("own")))
    able = store(sets.select("id", "size", "signature", "sketch").join(alone, "id", "left").fillna(0, ["own"])
                 .where(F.col("size") - F.col("own") >= share * F.col("size")), "able")

    entries = meeting.join(able, "id")
    hub = entries.groupBy("key").agg(F.min(F.struct((F.col("own") / F.col("size")).alias("part"), "id")).alias("hub"))
    pairs = (entries.select("key", "id").join(hub, "key").select(F.col("id").alias("a"), F.col("hub.id").alias("b"))
             .where("a <> b").distinct())
    links = store(_confirmed(pairs, sets, share, kind), "links")
    groups = components(links)

    entries = (entries.join(groups.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    split = entries.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b").select("key")
    pairs = (entries.select("key", "slot", "id", "component").join(split, "key").join(able, "id")
             .select("key", "slot", "id", "signature", "sketch", "size", "own", "component")
             .repartition("key").sortWithinPartitions("key")
             .mapInArrow(_cross_pairs(share), f"a {kind}, b {kind}").distinct())
    pairs = store(pairs, "pairs")
    more = store(_confirmed(pairs, sets, share, kind), "links")
    groups = components(links.unionByName(more))

    named = (first.join(groups, F.col("first") == F.col("node"), "left")
             .select("content", "size", F.coalesce("component", "first").alias("component")))
    return (signed.join(named, ["content", "size"], "left")
            .select(F.col("id").alias(id), F.col("size").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id) == F.col("component_id"), F.lit(True))))


def drop_near_copies(documents: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that stay when each group keeps the one with the smallest id.

    Of repeated rows with the same id and text, one stays. Columns stay as they are.
    """
    dropped = find_near_copies(documents, id, text, **options).where("not kept").select(id).distinct()
    return documents.join(dropped, id, "left_anti").dropDuplicates([id, text]).select(documents.columns)
