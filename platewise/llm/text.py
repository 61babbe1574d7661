"""Vectorised words and rolling hashes over Arrow string columns.

Texts are read as the UTF-8 bytes that Arrow already holds. A hash of any run
of units (bytes or words) is a difference of prefix sums of a polynomial, so
every window of every text costs a few array operations, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once, so that the arrays stay in the CPU's cache.
#: A longer text is still handled whole.
BLOCK_BYTES = 1 << 19

SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: All but digits, lower-case ASCII letters and bytes of non-ASCII characters.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of an odd number modulo 2**64, as many as were asked for so far."""

    def __init__(self, base: int):
        self.base, self.values = np.uint64(base), np.ones(1, np.uint64)

    def __call__(self, n: int) -> np.ndarray:
        if n > len(self.values):
            steps = np.full(max(n, 2 * len(self.values)), self.base)
            steps[0] = 1
            self.values = np.cumprod(steps, dtype=np.uint64)
        return self.values[:n]


_powers, _inverses = _Powers(_BASE), _Powers(_INVERSE)


def byte_codes(separators: bytes = b"", lower: bool = False) -> np.ndarray:
    """A random non-zero 64-bit code for each byte, 0 for separators.

    With ``lower``, A-Z have the codes of a-z, and only lower-case letters
    need to be left out of ``separators``.
    """
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)
    codes[list(separators)] = 0
    if lower:
        codes[65:91] = codes[97:123]
    return codes


class Rolling:
    """Hashes of any run of ``units``: ``at(starts, length)``."""

    def __init__(self, units: np.ndarray):
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * _powers(len(units)), out=self.sums[1:])

    def at(self, starts: np.ndarray, lengths) -> np.ndarray:
        return mix((self.sums[starts + lengths] - self.sums[starts])
                   * _inverses(len(self.sums))[starts])

    def all(self, length: int) -> np.ndarray:
        """The hash of the run at each start, as far as whole runs go."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * _inverses(len(self.sums))[:n])


@dataclass
class Block:
    """Some consecutive texts: ``data`` holds their bytes, text i those from
    ``offsets[i]`` to ``offsets[i + 1]``; ``first`` is the row of text 0."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a block: byte ranges, hashes, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow column in order; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()) if texts.type != pa.large_string() else texts
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        own = offsets[row:end + 1]
        yield Block(row, own - own[0], data[own[0]:own[-1]])
        row = end


def words(block: Block, codes: np.ndarray) -> Words:
    """The longest runs of bytes whose code isn't 0, within each text."""
    if not len(block.data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(block) + 1, np.int64))
    values = codes[block.data]
    inside = values != 0
    breaks = np.zeros(len(inside) + 1, bool)
    breaks[block.offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | breaks[1:-1]
    ends[:-1] &= ~inside[1:] | breaks[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    if len(starts):
        values *= _powers(len(values))
        hashes = mix(np.add.reduceat(values, starts) * _inverses(len(values))[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(starts, ends, hashes, np.searchsorted(starts, block.offsets))


def windows(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all runs of ``length`` units that lie within one text, and the
    number of the text of each."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    return ranges(offsets[:-1], counts), owner


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``, one after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def covered(starts: np.ndarray, length, size: int) -> np.ndarray:
    """Which of ``size`` units lie in a run of ``length`` units at any of ``starts``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.subtract.at(steps, starts + length, 1)
    return np.cumsum(steps[:-1]) > 0


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of true values, cut between texts."""
    breaks = np.zeros(len(mask) + 1, bool)
    breaks[offsets] = True
    first, last = mask.copy(), mask.copy()
    first[1:] &= ~mask[:-1] | breaks[1:-1]
    last[:-1] &= ~mask[1:] | breaks[1:-1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def strings(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Texts from their joined bytes."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return pa.LargeStringArray.from_buffers(
        len(lengths), pa.py_buffer(offsets.tobytes()), pa.py_buffer(np.ascontiguousarray(data)))


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Lists of ``counts[i]`` consecutive values each."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    size, least = 1, values
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    n = len(values) - width + 1
    return np.minimum(least[:n], least[width - size:width - size + n])


def sorted_batches(batches, *keys: str):
    """Batches of sorted rows, each with whether a row has the same keys as the
    row before and after it, across the borders of batches: for each number of
    leading ``keys``, a pair of masks."""
    held, before = None, None

    def flags(batch, before, after):
        out, same = [], np.ones(len(batch) + 1, bool)
        for i, key in enumerate(keys):
            own = batch.column(key).to_numpy(zero_copy_only=False)
            same[1:-1] &= own[1:] == own[:-1]
            same[0] &= before is not None and before[i] == own[0]
            same[-1] &= after is not None and after[i] == own[-1]
            out.append((same[:-1].copy(), same[1:].copy()))
        return out

    for batch in batches:
        if not len(batch):
            continue
        if held is not None:
            yield held, flags(held, before, [batch.column(k)[0].as_py() for k in keys])
            before = [held.column(k)[len(held) - 1].as_py() for k in keys]
        held = batch
    if held is not None:
        yield held, flags(held, before, None)


def joined(block: Block, starts: np.ndarray, ends: np.ndarray, row: np.ndarray,
           separator: int = 0x20) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges joined by a separator within each text: bytes and lengths.

    ``row`` is the text of each range, in order."""
    last = np.ones(len(row), bool)
    last[:-1] = row[1:] != row[:-1]
    # Each range and the byte after it, if another follows.
    sizes = ends - starts + ~last
    source = np.append(block.data, np.uint8(separator))[ranges(starts, sizes)]
    source[(np.cumsum(sizes) - 1)[~last]] = separator
    return source, np.bincount(row, sizes, len(block)).astype(np.int64)
