"""Exact substring deduplication: long byte strings that occur more than once.

This is a suffix sort by refined buckets, cut off at the depth of interest.
Suffixes start in the bucket of their first bytes and are refined by the
bucket identifiers of later offsets. An identifier is a hash of the bytes it
stands for, so a refined one is computed where the text is, and only sorting
the identifiers needs a shuffle. Suffixes alone in their bucket drop out.

1. Of every ``length``-byte window, the least q-gram among its first ones is
   its anchor. Windows with the same anchor form a segment. Segments are sorted
   by the bucket of the bytes that all windows with that anchor share, then by
   the bucket of all their bytes. Alone in the first: no window recurs. Together
   in the second: all do.
2. Only segments in between are refined to single windows, which are sorted by
   the buckets of their two halves.

Rows that recur within one batch are settled there and sent on once, so a
string that fills the corpus costs one row a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm import text as T
from platewise.llm.store import store

_CODES = T.byte_codes()
_Q = 16
ALL, ASKS, INFORMS = 0, 1, 2
_PIECE = "id {id}, version smallint, start int, n smallint"


def _span(length: int) -> int:
    """How many q-grams an anchor is chosen from."""
    return max(1, min(96, length // 2, length - _Q + 1))


def _segments(block: T.Block, length: int):
    """Shared and whole buckets, first window and number of windows of each segment."""
    span = _span(length)
    rolling = T.Rolling(_CODES[block.data])
    n = len(block.data) - length + 1
    whole = np.zeros(max(n, 0) + 1, bool)
    whole[T.windows(block.offsets, length)[0]] = True
    if n <= 0 or not whole.any():
        return None
    grams = rolling.all(_Q)
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    anchor = (T.sliding_min(ranked, span)[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.ones(n + 1, bool)
    change[1:-1] = (anchor[1:] != anchor[:-1]) | ~whole[1:-1] | ~whole[:-2]
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    starts, ends = starts[whole[starts]], ends[whole[starts]]
    at = anchor[starts]
    shared = rolling.at(at, length - span + 1)
    own = T.mix(rolling.at(starts, ends - starts + length - 1)
                ^ ((at - starts) * 4096 + ends - starts).astype(np.uint64))
    return shared, own, starts, ends - starts


def settled(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows share their keys with another, and which are the first of theirs."""
    order = np.lexsort(keys[::-1])
    same = np.logical_and.reduce([k[order][1:] == k[order][:-1] for k in keys])
    many, first = np.zeros(len(order), bool), np.ones(len(order), bool)
    many[order[1:]] = same
    first[order[1:]] = ~same
    many[order[:-1]] |= same
    return many, first


def _rows(columns: dict[str, pa.Array | np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})


def rows_to_compare(keys: list[np.ndarray], many, first, columns: dict) -> pa.RecordBatch:
    """Rows to sort by ``keys``. Of rows that recur in the batch, the first informs
    the others elsewhere; all of them go on as settled, under keys of their own."""
    inform, settled = np.flatnonzero(first), np.flatnonzero(many)
    take = np.concatenate([inform, settled])
    state = np.concatenate([np.where(many[inform], INFORMS, ASKS), np.full(len(settled), ALL)]).astype(np.int8)
    apart = T.mix(keys[-1][settled] + np.arange(1, len(settled) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    out = {f"k{i}": np.concatenate([k[inform], apart]).view(np.int64) for i, k in enumerate(keys)}
    return _rows(out | {name: v.take(pa.array(take)) if isinstance(v, pa.Array) else v[take] for name, v in columns.items()} | {"state": state})


def _find_segments(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for block in T.blocks(batch.column("text")):
                if (found := _segments(block, length)) is not None:
                    row = np.searchsorted(block.offsets, found[2], "right") - 1
                    parts.append((found[0], found[1], block.first + row, found[2] - block.offsets[row], found[3]))
            if parts:
                shared, own, row, start, n = map(np.concatenate, zip(*parts, strict=True))
                row = pa.array(row)
                yield rows_to_compare([shared, own], *settled(shared, own), {
                    "id": batch.column("id").take(row), "version": batch.column("version").take(row),
                    "start": start.astype(np.int32), "n": n.astype(np.int16)})
    return find


def _compare_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, ((near, near_after), (same, same_after)) in T.sorted_batches(batches, "k0", "k1"):
        state = batch.column("state").to_numpy()
        twice = same | same_after
        # One row at each side of a group speaks for it to the others of its bucket.
        inform = (near & ~same) | (near_after & ~same_after)
        for keep, as_state in (((state == ALL) | ((state == ASKS) & twice), ALL),
                               ((state == ASKS) & ~twice & inform, ASKS),
                               (((state == INFORMS) | twice) & (state != ALL) & inform, INFORMS)):
            part = batch.filter(pa.array(keep)).select(["id", "version", "start", "n"])
            yield part.append_column("state", pa.array(np.full(len(part), as_state, np.int8)))


def _find_windows(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, parts = batch.column("pieces"), []
            firsts = np.concatenate([[0], np.cumsum(pieces.value_lengths().to_numpy())])
            start, n, state = (x.to_numpy(zero_copy_only=False) for x in pieces.flatten().flatten())
            for block in T.blocks(batch.column("text")):
                own = slice(firsts[block.first], firsts[block.first + len(block)])
                rolling = T.Rolling(_CODES[block.data])
                row = np.repeat(np.arange(len(block)), np.diff(firsts[block.first:block.first + len(block) + 1]))
                counts = n[own].astype(np.int64)
                at = T.ranges(start[own] + block.offsets[row], counts)
                row, half = np.repeat(row, counts), length // 2
                keys = T.mix(rolling.at(at, half) ^ (rolling.at(at + half, length - half) * np.uint64(3)))
                parts.append((keys, row + block.first, at - block.offsets[row], np.repeat(state[own], counts)))
            if parts:
                keys, row, at, state = map(np.concatenate, zip(*parts, strict=True))
                row = pa.array(row)
                yield _rows({"k0": keys.view(np.int64), "id": batch.column("id").take(row),
                             "version": batch.column("version").take(row), "start": at.astype(np.int32),
                             "n": np.ones(len(at), np.int16), "state": state})
    return find


def _compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, ((before, after),) in T.sorted_batches(batches, "k0"):
        keep = (batch.column("state").to_numpy() == ASKS) & (before | after)
        yield batch.filter(pa.array(keep)).select(["id", "version", "start", "n"])


def find_repeats(documents: DataFrame, id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """All byte strings of ``length`` that start at two places or more, as
    ``id, version, start, n``: they start at ``n`` bytes from ``start`` on.

    ``version`` tells texts with the same id apart. Null texts count as empty.
    """
    kind = documents.schema[id].dataType.simpleString()
    piece = _PIECE.format(id=kind)
    texts = keyed_texts(documents, id, text)
    segments = texts.mapInArrow(_find_segments(length), f"k0 bigint, k1 bigint, {piece}, state tinyint")
    pieces = store(segments.repartition("k0").sortWithinPartitions("k0", "k1")
                   .mapInArrow(_compare_segments, f"{piece}, state tinyint"), "repeats")
    open_pieces = (pieces.where(F.col("state") != ALL).groupBy("id", "version")
                   .agg(F.collect_list(F.struct("start", "n", "state")).alias("pieces")))
    windows = (with_text(open_pieces, texts, "inner")
               .mapInArrow(_find_windows(length), f"k0 bigint, {piece}, state tinyint")
               .repartition("k0").sortWithinPartitions("k0").mapInArrow(_compare_windows, piece))
    return pieces.where(F.col("state") == ALL).drop("state").unionByName(windows)


def keyed_texts(documents: DataFrame, id: str, text: str) -> DataFrame:
    return documents.select(F.col(id).alias("id"), F.pmod(F.hash(text), F.lit(1 << 15)).cast("smallint").alias("version"),
                            F.coalesce(F.col(text), F.lit("")).alias("text"))


def with_text(found: DataFrame, texts: DataFrame, how: str) -> DataFrame:
    """``texts`` with the columns of ``found``, by id and version.

    Null-safe conditions infer no filter, so that all such joins of one query shuffle the
    texts in the same way and Spark does it once."""
    found = found.withColumnsRenamed({"id": "_id", "version": "_version"})
    return texts.join(found, texts.id.eqNullSafe(found._id) & texts.version.eqNullSafe(found._version),
                      how if how == "inner" else "left").drop("_id", "_version")


def cut_repeats(documents: DataFrame, id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """``id``, ``n_bytes``, ``removed`` and ``kept`` of each document.

    Every byte inside a ``length``-byte string that also starts anywhere else is
    removed, in all places; matches stay within a text. ``removed`` lists the
    longest removed runs as ``start`` and ``end`` in UTF-8 bytes, ``kept`` joins
    the other bytes (binary, as a cut may split a character). Null and empty texts
    have no bytes. Repeated rows repeat each other, so their long strings go.
    """
    texts = keyed_texts(documents, id, text)
    found = (find_repeats(documents, id, text, length).groupBy("id", "version")
             .agg(F.collect_list(F.struct("start", "n")).alias("pieces")))
    both = with_text(found, texts, "left")
    return both.select(F.col("id").alias(id), _cut(length)("text", "pieces").alias("cut")).select(id, "cut.*")


def _cut(length: int):
    @F.arrow_udf("n_bytes bigint, removed array<struct<start:int,end:int>>, kept binary")
    def cut(texts: pa.Array, pieces: pa.Array) -> pa.Array:
        out = []
        firsts = np.concatenate([[0], np.cumsum(pieces.value_lengths().fill_null(0).to_numpy())])
        start, n = (x.to_numpy(zero_copy_only=False) for x in pieces.flatten().flatten())
        for block in T.blocks(texts):
            own = slice(firsts[block.first], firsts[block.first + len(block)])
            row = np.repeat(np.arange(len(block)), np.diff(firsts[block.first:block.first + len(block) + 1]))
            gone = T.covered(start[own] + block.offsets[row], n[own].astype(np.int64) + length - 1, len(block.data))
            first, last = T.runs(gone, block.offsets)
            row = np.searchsorted(block.offsets, first, "right") - 1
            kept = np.concatenate([[0], np.cumsum(~gone)])[block.offsets]
            removed = pa.StructArray.from_arrays(
                [pa.array((x - block.offsets[row]).astype(np.int32)) for x in (first, last)], ["start", "end"])
            counts = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(block)))]).astype(np.int32)
            out.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(block.offsets)), pa.ListArray.from_arrays(pa.array(counts), removed),
                 T.strings(block.data[~gone], np.diff(kept)).view(pa.large_binary()).cast(pa.binary())],
                ["n_bytes", "removed", "kept"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct(
            [("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
             ("kept", pa.binary())]))
    return cut
