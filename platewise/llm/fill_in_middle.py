"""Fill-in-the-middle training texts from seekable compressed frames.

A text is cut at two random places into prefix, middle and suffix, and rearranged so
that a model sees prefix and suffix before it has to write the middle. Cuts lie between
units: a run of ASCII letters, or any one other character.

Texts are stored as independent zstandard frames, each with the number of units and
characters before it. A cut is found by these counts, so only the frame that it falls
into is unpacked; all others are passed on as they are, in their new order. Frames laid
end to end unpack to the whole text, and are read one at a time, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructType

from platewise.llm import text as T
from platewise.llm.store import store

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Order of the parts in each form.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
FRAME_BYTES = 1 << 16
FRAMES = "array<struct<units: bigint, chars: bigint, data: binary>>"
_PARTS = (StructType().add("prefix_chars", LongType()).add("middle_chars", LongType())
          .add("frames", ArrayType(BinaryType())))

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def _starts(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes begin a unit, and which a character; ``texts`` are the first bytes of texts."""
    letter, char = _LETTER[data], (data & 0xC0) != 0x80
    after = np.zeros(len(data), bool)
    after[1:] = letter[:-1]
    after[texts[texts < len(data)]] = False
    return char & ~(letter & after), char


def _before(mask: np.ndarray) -> np.ndarray:
    """How many are true before each place, the end included."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(mask)])


def _packed(batches: Iterator[pa.RecordBatch], frame_bytes: int) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor().compress
    for batch in batches:
        for block in T.blocks(batch.column("text"), 1 << 22):
            units, chars = map(_before, _starts(block.data, block.offsets[:-1]))
            first, n = block.offsets[:-1], -(-np.diff(block.offsets) // frame_bytes)
            row = np.repeat(np.arange(len(block)), n)
            starts = first[row] + T.ranges(np.zeros(len(block), np.int64), n) * frame_bytes
            for _ in range(3):  # back to the first byte of a character
                starts -= (block.data[starts] & 0xC0) == 0x80
            ends = np.append(starts[1:], len(block.data))
            data = memoryview(np.ascontiguousarray(block.data))
            frames = pa.StructArray.from_arrays(
                [pa.array(units[starts] - units[first[row]]), pa.array(chars[starts] - chars[first[row]]),
                 pa.array([pack(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary())],
                ["units", "chars", "data"])
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").slice(block.first, len(block)),
                "n": units[block.offsets[1:]] - units[first], "n_chars": chars[block.offsets[1:]] - chars[first],
                "marked": batch.column("marked").slice(block.first, len(block)),
                "frames": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), frames)})


def pack(documents: DataFrame, id: str = "doc_id", text: str = "text", frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """``id, n, n_chars, marked, frames`` of each document: its units, characters, whether it
    has a marker of a part itself, and its frames of about ``frame_bytes`` (4 at least). A null
    or empty text has no frames."""
    content = F.coalesce(F.col(text), F.lit(""))
    marked = content.contains(PREFIX) | content.contains(SUFFIX) | content.contains(MIDDLE)
    rows = documents.select(F.col(id).alias("id"), content.alias("text"), marked.alias("marked"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _packed(batches, frame_bytes), f"id {kind}, n bigint, n_chars bigint, marked boolean, frames {FRAMES}")


class _Frames:
    """The frames of one text, cut at units."""

    def __init__(self, frames: list[dict], n: int, n_chars: int):
        self.frames, self.open = frames, {}
        self.units = np.array([*(f["units"] for f in frames), n])
        self.n_chars = n_chars

    def place(self, unit: int) -> tuple[int, int, int]:
        """The frame and byte where a unit begins, and the characters before it."""
        if unit >= self.units[-1]:
            return len(self.frames), 0, self.n_chars
        at = int(np.searchsorted(self.units, unit, "right")) - 1
        if at not in self.open:
            self.open[at] = zstandard.ZstdDecompressor().decompress(self.frames[at]["data"])
        data = np.frombuffer(self.open[at], np.uint8)
        starts, chars = _starts(data, np.zeros(1, np.int64))
        found = np.flatnonzero(starts)
        # A frame can begin within a run of letters, which is no unit of its own.
        inside = len(found) - int(self.units[at + 1] - self.units[at])
        byte = int(found[inside + unit - int(self.units[at])])
        return at, byte, self.frames[at]["chars"] + int(np.count_nonzero(chars[:byte]))

    def between(self, first: tuple, last: tuple, pack) -> list[bytes]:
        """Frames of the text from one place to another."""
        (a, i, _), (b, j, _) = first, last
        if a == b:
            return [pack(self.open[a][i:j])] if i < j else []
        head = [pack(self.open[a][i:])] if i else [self.frames[a]["data"]]
        return head + [f["data"] for f in self.frames[a + 1:b]] + ([pack(self.open[b][:j])] if j else [])


@F.arrow_udf(_PARTS)
def _arranged(frames: pa.Array, n: pa.Array, n_chars: pa.Array, form: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor().compress
    marks, out = {m: pack(m.encode()) for m in (PREFIX, SUFFIX, MIDDLE)}, []
    for own, units, chars, kind, a, b in zip(frames, *(c.to_pylist() for c in (n, n_chars, form, first, second)), strict=True):
        own = own.as_py()
        if kind not in ORDERS:
            out.append((None, None, [f["data"] for f in own]))
            continue
        text = _Frames(own, units, chars)
        start, a, b, end = text.place(0), text.place(a), text.place(b), (len(own), 0, chars)
        parts = {PREFIX: (start, a), MIDDLE: (a, b), SUFFIX: (b, end)}
        out.append((a[2], b[2] - a[2], [f for m in ORDERS[kind] for f in [marks[m], *text.between(*parts[m], pack)]]))
    return pa.array([dict(zip(("prefix_chars", "middle_chars", "frames"), row, strict=True)) for row in out],
                    pa.struct([("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("frames", pa.list_(pa.binary()))]))


def rearrange(documents: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 90,
              percent_spm: int = 20, seed: int = 1, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """``id, n, form, prefix_chars, middle_chars, frames`` of each document.

    ``form`` is ``psm`` or ``spm`` by the order of the parts, each after its marker, and
    ``plain`` for texts that stay as they are: those outside ``percent``, empty ones, and those
    that hold a marker themselves. ``frames`` unpack to the new text. Cuts and forms depend on
    ``seed`` and id only, so repeated ids are cut alike; a null id counts as empty text. Other
    columns are left out.
    """
    packed = store(pack(documents, id, text, frame_bytes), "frames")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    cuts = [draw[0] % (F.col("n") + 1), draw[1] % (F.col("n") + 1)]
    form = (F.when((F.col("n") == 0) | F.col("marked") | (draw[2] % 100 >= percent), "plain")
            .when(draw[3] % 100 < percent_spm, "spm").otherwise("psm"))
    made = packed.withColumns({"form": form, "first": F.least(*cuts), "second": F.greatest(*cuts)})
    return (made.withColumn("made", _arranged("frames", "n", "n_chars", "form", "first", "second"))
            .select(F.col("id").alias(id), "n", "form", "made.*"))


def _unpacked(frames: list[bytes]) -> Iterator[bytes]:
    unpack = zstandard.ZstdDecompressor().decompress
    return (unpack(f) for f in frames)


def _restored(frames: list[bytes], form: str) -> list[bytes]:
    """The frames of a rearranged text in their first order, without markers."""
    if form not in ORDERS:
        return frames
    parts, now = {}, None
    for frame in frames:
        # Only a frame of this size can be a marker, and no text with a part has one.
        if zstandard.frame_content_size(frame) == len(PREFIX) and (mark := next(_unpacked([frame])).decode(errors="replace")) in ORDERS[form]:
            now = parts.setdefault(mark, [])
        else:
            now.append(frame)
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def _each(frames: pa.Array, form: pa.Array | None) -> Iterator[list[bytes]]:
    forms = form.to_pylist() if form is not None else [None] * len(frames)
    return (_restored(own.as_py() or [], kind) for own, kind in zip(frames, forms, strict=True))


def _sha256(frames: list[bytes]) -> str:
    digest = hashlib.sha256()
    for piece in _unpacked(frames):
        digest.update(piece)
    return digest.hexdigest()


@F.arrow_udf(StringType())
def _output_text(frames: pa.Array) -> pa.Array:
    return pa.array([b"".join(_unpacked(own)).decode() for own in _each(frames, None)], pa.string())


@F.arrow_udf(StringType())
def _first_text(frames: pa.Array, form: pa.Array) -> pa.Array:
    return pa.array([b"".join(_unpacked(own)).decode() for own in _each(frames, form)], pa.string())


@F.arrow_udf(StringType())
def _output_digest(frames: pa.Array) -> pa.Array:
    return pa.array(map(_sha256, _each(frames, None)), pa.string())


@F.arrow_udf(StringType())
def _first_digest(frames: pa.Array, form: pa.Array) -> pa.Array:
    return pa.array(map(_sha256, _each(frames, form)), pa.string())


def text_of(frames: str = "frames", form: str | None = None) -> Column:
    """The text in ``frames``; with the column ``form``, the text before it was rearranged."""
    return _first_text(frames, form) if form else _output_text(frames)


def digest_of(frames: str = "frames", form: str | None = None) -> Column:
    """The SHA-256 of ``text_of`` in hexadecimal, from one frame at a time."""
    return _first_digest(frames, form) if form else _output_digest(frames)
