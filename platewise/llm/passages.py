"""Passages that documents share, kept only in the document with the least id.

Every text is cut into non-overlapping blocks of half a window. Whole blocks are
the index: a window of words always holds one, so a window that two documents
share shows up as a block of one that recurs somewhere in the other. All runs of
a block's length in all texts probe that index. Around each hit, the windows that
hold it are compared, and those found in a document with a smaller id are joined
to maximal passages.

A Bloom filter of the indexed blocks keeps probes that can't hit out of the
shuffle. Its size is fixed by ``filter_bits``; where the corpus outgrows it, more
probes are shuffled and the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm import text as T
from platewise.llm.byte_repeats import keyed_texts, rows_to_compare, settled, with_text

_CODES = T.byte_codes(T.SPACE)
_KEYS = "id {id}, version smallint, start int"


def _bits(hashes: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Two places in the filter for each hash."""
    for shift in (0, 32):
        yield ((hashes >> np.uint64(shift)) & np.uint64((1 << bits) - 1)).astype(np.int64)


def _places(length: int, bits: int):
    """The filter's 64-bit words that the blocks of each batch set."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.zeros(1 << bits, bool)
            for block in T.blocks(batch.column("text")):
                words = T.words(block, _CODES)
                counts = words.counts // length
                row = np.repeat(np.arange(len(block)), counts)
                at = words.offsets[row] + length * (np.arange(len(row)) - (np.cumsum(counts) - counts)[row])
                for place in _bits(T.Rolling(words.hashes).at(at, length), bits):
                    table[place] = True
            packed = np.packbits(table).view(np.int64)
            at = np.flatnonzero(packed)
            yield pa.RecordBatch.from_pydict({"place": at.astype(np.int32), "bits": packed[at]})
    return places


def block_filter(texts: DataFrame, length: int, bits: int) -> np.ndarray:
    """Which places of the filter the corpus's blocks set: ``2**bits`` booleans."""
    found = (texts.select("text").mapInArrow(_places(length, bits), "place int, bits bigint")
             .groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow())
    packed = np.zeros(1 << (bits - 6), np.int64)
    packed[found["place"].to_numpy()] = found["bits"].to_numpy()
    return packed.view(np.uint8)


def _probe(length: int, bits: int, known):
    """Blocks, and runs of a block's length that the filter lets pass."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(known.value).view(bool)
        for batch in batches:
            parts = []
            for block in T.blocks(batch.column("text")):
                words = T.words(block, _CODES)
                at, row = T.windows(words.offsets, length)
                hashes = T.Rolling(words.hashes).at(at, length)
                keep = np.logical_and.reduce([table[place] for place in _bits(hashes, bits)])
                parts.append((hashes[keep], row[keep] + block.first, (at - words.offsets[row])[keep]))
            if parts:
                hashes, row, start = map(np.concatenate, zip(*parts, strict=True))
                row = pa.array(row)
                yield rows_to_compare([hashes], *settled(hashes), {
                    "id": batch.column("id").take(row), "version": batch.column("version").take(row),
                    "start": start.astype(np.int32)})
    return probe


def _hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, ((before, after),) in T.sorted_batches(batches, "k0"):
        state = batch.column("state").to_numpy()
        keep = (state == 0) | ((state == 1) & (before | after))
        yield batch.filter(pa.array(keep)).select(["id", "version", "start"])


def _ranks(ids: pa.Array) -> np.ndarray:
    """The order of ids, null first, equal for equal ids."""
    order = pc.sort_indices(ids, null_placement="at_start").to_numpy()
    ranks = np.zeros(len(ids), np.int64)
    ranks[order[1:]] = np.cumsum(~_same(ids.take(pa.array(order))))
    return ranks


def _same(ids: pa.Array) -> np.ndarray:
    """Whether each id but the first equals the one before; null equals null."""
    a, b = ids.slice(1), ids.slice(0, max(0, len(ids) - 1))
    equal = pc.or_(pc.fill_null(pc.equal(a, b), False), pc.and_(pc.is_null(a), pc.is_null(b)))
    return equal.to_numpy(zero_copy_only=False)


def _windows(window: int, length: int):
    """Hashes of the windows that hold a hit. Windows that a smaller id of the same
    batch has are settled (``later``); the least id's go on to be compared."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, parts, ranks = batch.column("starts"), [], _ranks(batch.column("id"))
            firsts = np.concatenate([[0], np.cumsum(hits.value_lengths().to_numpy())])
            start = hits.flatten().to_numpy()
            for block in T.blocks(batch.column("text")):
                words = T.words(block, _CODES)
                own = firsts[block.first:block.first + len(block) + 1]
                row = np.repeat(np.arange(len(block)), np.diff(own))
                hit = start[own[0]:own[-1]] + words.offsets[row]
                first = np.maximum(hit - (window - length), words.offsets[row])
                last = np.minimum(hit, words.offsets[row + 1] - window)
                ok = last >= first
                at = np.flatnonzero(T.covered(first[ok], (last - first + 1)[ok], len(words.hashes)))
                row = np.searchsorted(words.offsets, at, "right") - 1
                parts.append((T.Rolling(words.hashes).at(at, window), row + block.first, at - words.offsets[row]))
            if not parts:
                continue
            hashes, row, at = map(np.concatenate, zip(*parts, strict=True))
            order = np.lexsort((ranks[row], hashes))
            hashes, row, at = hashes[order], row[order], at[order]
            new = np.ones(len(hashes), bool)
            new[1:] = hashes[1:] != hashes[:-1]
            least = ranks[row][np.flatnonzero(new)][np.cumsum(new) - 1] if len(new) else ranks[:0]
            later = ranks[row] > least
            hashes[later] = T.mix(hashes[later] + np.arange(1, later.sum() + 1, dtype=np.uint64))
            row = pa.array(row)
            yield pa.RecordBatch.from_pydict({
                "k0": pa.array(hashes.view(np.int64)), "id": batch.column("id").take(row),
                "version": batch.column("version").take(row), "start": pa.array(at.astype(np.int32)),
                "later": pa.array(later)})
    return find


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by hash and id, those after the least id of their hash."""
    last = None  # hash and id of the row before, and whether it came after the least id
    for batch in batches:
        if not len(batch):
            continue
        hashes, ids = batch.column("k0").to_numpy(), batch.column("id")
        new, change = np.ones(len(batch), bool), np.zeros(len(batch), np.int64)
        new[1:], change[1:] = hashes[1:] != hashes[:-1], ~_same(ids)
        carried = last is not None and last[0] == hashes[0]
        changes = np.cumsum(change)
        if carried:
            changes += int(last[2] or last[1] != ids[0].as_py())
        starts = np.flatnonzero(new)
        base = changes[starts]
        if carried:
            base[0] = 0
        later = changes > base[np.cumsum(new) - 1]
        last = hashes[-1], ids[-1].as_py(), bool(later[-1])
        keep = later | batch.column("later").to_numpy(zero_copy_only=False)
        yield batch.filter(pa.array(keep)).select(["id", "version", "start"])


def find_passages(documents: DataFrame, id: str = "doc_id", text: str = "text", window: int = 50,
                  filter_bits: int = 26) -> DataFrame:
    """Windows of ``window`` words that also start in a document with a smaller
    id, as ``id, version, start`` (a word index).

    Words are runs without white space, compared as they are. A null id is the
    smallest. ``version`` tells texts with the same id apart.
    """
    length = (window + 1) // 2
    texts = keyed_texts(documents, id, text)
    keys = _KEYS.format(id=documents.schema[id].dataType.simpleString())
    known = documents.sparkSession.sparkContext.broadcast(np.asarray(block_filter(texts, length, filter_bits)))
    hits = (texts.mapInArrow(_probe(length, filter_bits, known), f"k0 bigint, {keys}, state tinyint")
            .repartition("k0").sortWithinPartitions("k0").mapInArrow(_hits, keys)
            .groupBy("id", "version").agg(F.collect_list("start").alias("starts")))
    return (with_text(hits, texts, "inner")
            .mapInArrow(_windows(window, length), f"k0 bigint, {keys}, later boolean")
            .repartition("k0").sortWithinPartitions("k0", "id").mapInArrow(_later, keys))


def drop_passages(documents: DataFrame, id: str = "doc_id", text: str = "text", window: int = 50,
                  **options) -> DataFrame:
    """``id``, ``n_words``, ``removed`` and ``kept`` of each document.

    Each word in a window that a document with a smaller id also has is removed.
    ``removed`` lists the longest removed runs (``start``, ``end``: word indices);
    ``kept`` is the other words joined by single spaces. Null and empty texts have
    no words; repeated rows have the same id, so they leave each other alone.
    """
    texts = keyed_texts(documents, id, text)
    found = (find_passages(documents, id, text, window, **options)
             .groupBy("id", "version").agg(F.collect_list("start").alias("starts")))
    return (with_text(found, texts, "left")
            .select(F.col("id").alias(id), _drop(window)("text", "starts").alias("out")).select(id, "out.*"))


def _drop(window: int):
    @F.arrow_udf("n_words bigint, removed array<struct<start:int,end:int>>, kept string")
    def drop(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out, firsts = [], np.concatenate([[0], np.cumsum(starts.value_lengths().fill_null(0).to_numpy())])
        start = starts.flatten().to_numpy(zero_copy_only=False)
        for block in T.blocks(texts):
            words = T.words(block, _CODES)
            own = firsts[block.first:block.first + len(block) + 1]
            at = start[own[0]:own[-1]] + np.repeat(words.offsets[:-1], np.diff(own))
            gone = T.covered(at.astype(np.int64), window, len(words.hashes))
            first, last = T.runs(gone, words.offsets)
            row = np.searchsorted(words.offsets, first, "right") - 1
            counts = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(block)))]).astype(np.int32)
            removed = pa.StructArray.from_arrays(
                [pa.array((x - words.offsets[row]).astype(np.int32)) for x in (first, last)], ["start", "end"])
            at = np.flatnonzero(~gone)
            data, lengths = T.joined(block, words.starts[at], words.ends[at],
                                     np.searchsorted(words.offsets, at, "right") - 1)
            out.append(pa.StructArray.from_arrays(
                [pa.array(words.counts), pa.ListArray.from_arrays(pa.array(counts), removed),
                 T.strings(data, lengths).cast(pa.string())], ["n_words", "removed", "kept"]))
        return pa.concat_arrays(out)
    return drop
