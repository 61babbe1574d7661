"""Lines that recur across documents, such as menus, notices and footers.

Two Bloom filters of equal size are filled where the lines are: one with lines
seen once, one with lines seen again. Filters of two tasks merge to the union of
both, and what both have seen once counts as seen again. Only lines in the second
filter are shuffled, by their text, to be counted exactly and to choose the
document that keeps them. The filters' size is fixed by ``filter_bits``; where the
corpus outgrows it, more lines are shuffled and the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm import text as T
from platewise.llm.byte_repeats import keyed_texts, with_text
from platewise.llm.store import store

_SPACE = T.byte_codes(T.SPACE)
_LOWER = T.byte_codes(lower=True)
_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[65:91] += 32
#: Parts of a filter that are merged apart from each other.
_PARTS = 64


@dataclass
class Lines:
    """Lines of a block: byte ranges, text numbers, and the ranges and hashes of
    their keys (stripped, A-Z in lower case)."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    hashes: np.ndarray
    long: np.ndarray


def _lines(block: T.Block, min_chars: int) -> Lines:
    breaks = np.flatnonzero(block.data == 0x0A)
    counts = np.bincount(np.searchsorted(block.offsets, breaks, "right") - 1, minlength=len(block)) + 1
    row = np.repeat(np.arange(len(block)), counts)
    # A line ends at a break or at the end of its text.
    ends = np.sort(np.concatenate([breaks, block.offsets[1:]]), kind="stable")
    starts = np.empty_like(ends)
    new = np.ones(len(row), bool)
    new[1:] = row[1:] != row[:-1]
    starts[1:] = ends[:-1] + 1
    starts[new] = block.offsets[:-1]
    words = T.words(block, _SPACE)
    a, b = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    has = b > a
    first, last = starts.copy(), starts.copy()
    first[has], last[has] = words.starts[a[has]], words.ends[b[has] - 1]
    chars = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    hashes = T.Rolling(_LOWER[block.data]).at(first, last - first)
    return Lines(starts, ends, row, first, last, hashes, chars[last] - chars[first] >= min_chars)


def _distinct(lines: Lines, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of each text among the lines ``at``: hashes and lines."""
    at = at[np.lexsort((lines.hashes[at], lines.row[at]))]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(lines.row[at]) != 0) | (lines.hashes[at][1:] != lines.hashes[at][:-1])
    return lines.hashes[at[new]], at[new]


def _bits(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << bits) - 1)
    return (hashes & mask).astype(np.int64), ((hashes >> np.uint64(32)) & mask).astype(np.int64)


def _merge(once, twice, more_once, more_twice) -> None:
    twice |= more_twice | (once & more_once)
    once |= more_once


def _seen(table: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """Whether a packed filter has all places of each hash."""
    return np.logical_and.reduce([
        (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1 for place in _bits(hashes, bits)])


def _add(table: np.ndarray, hashes: np.ndarray, bits: int) -> None:
    for place in _bits(hashes, bits):
        np.bitwise_or.at(table, place >> 3, np.uint8(1) << (place & 7).astype(np.uint8))


def _filters(min_chars: int, bits: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, 1 << (bits - 3)), np.uint8)
        for batch in batches:
            for block in T.blocks(batch.column("text")):
                lines = _lines(block, min_chars)
                # Each text counts once.
                own, _ = _distinct(lines, np.flatnonzero(lines.long))
                hashes, counts = np.unique(own, return_counts=True)
                _add(twice, hashes[(counts > 1) | _seen(once, hashes, bits)], bits)
                _add(once, hashes, bits)
        size = len(once) // _PARTS
        for part in range(_PARTS):
            own = slice(part * size, (part + 1) * size)
            if once[own].any():
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "once": [once[own].tobytes()], "twice": [twice[own].tobytes()]})
    return fill


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for part, *more in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            once, twice = (np.frombuffer(x, np.uint8) for x in more)
            if part in parts:
                _merge(*parts[part], once, twice)
            else:
                parts[part] = once.copy(), twice.copy()
    for part, (_, twice) in parts.items():
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "twice": [twice.tobytes()]})


def recurring_filter(texts: DataFrame, min_chars: int, bits: int) -> np.ndarray:
    """The packed filter of lines that more than one text may have."""
    found = (texts.select("text").mapInArrow(_filters(min_chars, bits), "part int, once binary, twice binary")
             .repartition("part").mapInArrow(_merged, "part int, twice binary").toArrow())
    out = np.zeros((_PARTS, (1 << (bits - 3)) // _PARTS), np.uint8)
    for part, twice in zip(found["part"].to_pylist(), found["twice"].to_pylist(), strict=True):
        out[part] = np.frombuffer(twice, np.uint8)
    return out.reshape(-1)


def _suspects(min_chars: int, bits: int, known):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = known.value
        for batch in batches:
            for block in T.blocks(batch.column("text")):
                lines = _lines(block, min_chars)
                _, at = _distinct(lines, np.flatnonzero(lines.long & _seen(table, lines.hashes, bits)))
                sizes = lines.last[at] - lines.first[at]
                text = T.strings(_TO_LOWER[block.data[T.ranges(lines.first[at], sizes)]], sizes)
                row = pa.array(lines.row[at] + block.first)
                yield pa.RecordBatch.from_pydict({
                    "line": text.cast(pa.string()), "hash": pa.array(lines.hashes[at].view(np.int64)),
                    "id": batch.column("id").take(row), "version": batch.column("version").take(row)})
    return find


def drop_lines(documents: DataFrame, id: str = "doc_id", text: str = "text", min_chars: int = 20,
               min_documents: int = 3, keep: str = "first", filter_bits: int = 26) -> DataFrame:
    """``id``, ``n_lines``, ``n_dropped`` and ``kept`` of each document.

    A line's key is the line without white space at its ends and with A-Z in lower
    case. Lines whose key has ``min_chars`` characters or more and occurs in
    ``min_documents`` documents (distinct ids) or more stay only in the one with the
    smallest (``keep="first"``) or largest (``"last"``) id. A null id isn't chosen.
    Null and empty texts are one empty line.
    """
    texts = keyed_texts(documents, id, text)
    known = documents.sparkSession.sparkContext.broadcast(recurring_filter(texts, min_chars, filter_bits))
    kind = documents.schema[id].dataType.simpleString()
    suspects = texts.mapInArrow(_suspects(min_chars, filter_bits, known),
                                f"line string, hash bigint, id {kind}, version smallint")
    choose = {"first": F.min, "last": F.max}[keep]
    # Stored, so that the join reads both sides as they are and Spark can split a very common line.
    recurring = store(suspects.groupBy("line").agg(F.count_distinct("id").alias("n"), choose("id").alias("keeper"))
                      .where(F.col("n") >= min_documents).drop("n"), "recurring")
    dropped = (suspects.join(recurring, "line").where(~F.col("id").eqNullSafe(F.col("keeper")))
               .groupBy("id", "version").agg(F.collect_set("hash").alias("hashes")))
    return (with_text(dropped, texts, "left")
            .select(F.col("id").alias(id), _drop(min_chars)("text", "hashes").alias("out")).select(id, "out.*"))


def _drop(min_chars: int):
    @F.arrow_udf("n_lines bigint, n_dropped bigint, kept string")
    def drop(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        out, firsts = [], np.concatenate([[0], np.cumsum(hashes.value_lengths().fill_null(0).to_numpy())])
        listed = hashes.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        for block in T.blocks(texts):
            lines = _lines(block, min_chars)
            own = firsts[block.first:block.first + len(block) + 1]
            in_row = lambda h, row: T.mix(h + T.mix(row.astype(np.uint64)))
            gone = lines.long & np.isin(in_row(lines.hashes, lines.row), in_row(
                listed[own[0]:own[-1]], np.repeat(np.arange(len(block)), np.diff(own))))
            data, lengths = T.joined(block, lines.starts[~gone], lines.ends[~gone], lines.row[~gone], 0x0A)
            out.append(pa.StructArray.from_arrays(
                [pa.array(np.bincount(lines.row, minlength=len(block))),
                 pa.array(np.bincount(lines.row, gone, len(block)).astype(np.int64)),
                 T.strings(data, lengths).cast(pa.string())], ["n_lines", "n_dropped", "kept"]))
        return pa.concat_arrays(out)
    return drop
