"""Toxicity as the odds of two Kneser-Ney language models.

One model is of texts labelled toxic, one of those labelled ordinary. Each lowers its
word counts by a discount. What that frees is spread by counts that both models share:
the number of different words that a word follows. So a word that is rare in either
class says little by itself. A text's evidence is the
difference of its log-likelihoods a word, turned into a probability by a logistic curve
that is fitted to labelled texts the models haven't counted. It covers all words, or only
those that the toxic model favours by a margin where small differences of the others would
drown them: whichever tells those texts better.

Every word of the labelled texts is in the models, however rare, and so are its first
letters. Where the discount takes all counts of a word, or the word is new, its longest
beginning that has some left speaks for it, so an insult's rarer forms count as what
they begin with. A word without any is no evidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm import text as T
from platewise.llm.store import store

_CODES = T.byte_codes(T.NOT_ALPHANUMERIC, lower=True)
#: Bytes at the start of a word that stand for it where longer ones say nothing.
BEGINNINGS = (6, 5, 4)
#: Rows up to which labels are sent to all executors instead of shuffling texts.
BROADCAST_LABELS = 8_000_000


def _distinct(block: T.Block) -> tuple[T.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block, the place of each among the distinct ones, their counts, and
    for each distinct one the hashes of the word and its beginnings."""
    words = T.words(block, _CODES)
    whole, first, place, counts = np.unique(words.hashes, return_index=True, return_inverse=True, return_counts=True)
    rolling, start = T.Rolling(_CODES[block.data]), words.starts[first]
    length = words.ends[first] - start
    units = [whole] + [np.where(length > n, T.mix(rolling.at(start, np.minimum(length, n)) + np.uint64(n)), whole)
                       for n in BEGINNINGS]
    return words, place, counts, np.stack(units)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their beginnings, counted by label: in all texts, and in those that aren't for tuning."""
    for batch in batches:
        toxic, tune = batch.column("toxic").to_numpy(), batch.column("tune").to_numpy(zero_copy_only=False)
        kinds = {"toxic": toxic == 1, "ordinary": toxic == 0, "toxic_fit": (toxic == 1) & ~tune, "ordinary_fit": (toxic == 0) & ~tune}
        for block in T.blocks(batch.column("text")):
            words, place, _, units = _distinct(block)
            row = np.repeat(np.arange(block.first, block.first + len(block)), words.counts)
            whole, *beginnings = units.view(np.int64)
            yield pa.RecordBatch.from_pydict(
                {"unit": whole} | {kind: np.bincount(place, own[row], len(whole)).astype(np.int64) for kind, own in kinds.items()}
                | {f"first{n}": x for n, x in zip(BEGINNINGS, beginnings, strict=True)})


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of a word and 32 bits of the word before."""
    for batch in batches:
        for block in T.blocks(batch.column("text")):
            words, place, _, units = _distinct(block)
            before = np.concatenate([np.zeros(1, np.uint64), words.hashes[:-1]])[:len(place)]
            before[words.offsets[:-1][words.counts > 0]] = 0
            pair = np.unique(place.astype(np.uint64) << np.uint64(32) | before >> np.uint64(32))
            yield pa.RecordBatch.from_pydict({"unit": units[0][(pair >> np.uint64(32)).astype(np.int64)].view(np.int64),
                                              "before": pair.astype(np.uint32).view(np.int32)})


def _odds(counts: DataFrame, discounts: tuple[float, ...]) -> DataFrame:
    """``unit`` and its log-odds ``odds0``, ``odds1``... for each discount, null where that takes all counts."""
    labels = ("toxic", "ordinary")
    kept = {(c, i): F.greatest(F.col(c) - F.lit(float(d)), F.lit(0.0)) for c in labels for i, d in enumerate(discounts)}
    total = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*labels, "both")],
                       *[F.coalesce(F.sum(k), F.lit(0.0)).alias(f"{c}{i}") for (c, i), k in kept.items()]).first()

    def model(c: str, i: int):
        free = total[c] - total[f"{c}{i}"] or 1.0
        return (kept[c, i] + F.col("both") * (free / max(total["both"], 1))) / F.lit(float(max(total[c], 1)))

    return counts.select("unit", *[
        F.when(F.greatest(*labels) > d, F.log(model("toxic", i) / model("ordinary", i))).cast("float").alias(f"odds{i}")
        for i, d in enumerate(discounts)])


class _Local:
    """A table of log-odds that every task holds."""

    def __init__(self, table: DataFrame, variants: list[tuple[str, float]]):
        rows = table.toArrow()
        units = rows["unit"].to_numpy().view(np.uint64)
        order = np.argsort(units)
        self.units, self.variants = units[order], variants
        self.odds = {c: rows[c].to_numpy()[order].astype(np.float32) for c in dict(variants)}

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """A row for each text with its evidence by each variant."""
        out = [np.zeros((0, len(self.variants)))]
        for block in T.blocks(texts):
            words, place, _, units = _distinct(block)
            row, own = np.repeat(np.arange(len(block)), words.counts), {}
            at = np.minimum(np.searchsorted(self.units, units), max(len(self.units) - 1, 0))
            found = self.units[at] == units if len(self.units) else np.zeros(units.shape, bool)
            for c, odds in self.odds.items():
                own[c] = np.full(units.shape[1], np.nan)
                for here, known in zip(at, found, strict=True):
                    use = known & np.isnan(own[c])
                    own[c][use] = odds[here[use]]
            total = [np.bincount(row, np.where(own[c] > margin, own[c], 0)[place], len(block)) for c, margin in self.variants]
            out.append(np.stack(total, axis=1) / np.maximum(words.counts, 1)[:, None])
        return np.concatenate(out)


def _text_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each text and their beginnings, the longest first."""
    for batch in batches:
        for block in T.blocks(batch.column("text")):
            words, place, _, units = _distinct(block)
            own, n = np.unique(np.repeat(np.arange(len(block)), words.counts) << 32 | place, return_counts=True)
            row, word = own >> 32, own & 0xFFFFFFFF
            for level, unit in enumerate(units):
                new = (unit != units[0])[word] | (level == 0)
                yield pa.RecordBatch.from_pydict({
                    "key": batch.column("key").take(pa.array(block.first + row[new])), "word": units[0][word[new]].view(np.int64),
                    "level": np.full(int(new.sum()), level, np.int32), "unit": unit[word[new]].view(np.int64),
                    "n": n[new], "size": words.counts[row[new]]})


def _with_evidence(documents: DataFrame, text: str, table: DataFrame, variants: list[tuple[str, float]],
                   max_broadcast: int) -> DataFrame:
    """Add ``_evidence``, the mean log-odds of a text's words by each variant: a column of
    ``table`` and the margin that log-odds must exceed. A table of more than ``max_broadcast``
    rows is joined to the distinct words of each text instead of being sent to all tasks."""
    content = F.coalesce(F.col(text), F.lit(""))
    if table.count() <= max_broadcast:
        local = documents.sparkSession.sparkContext.broadcast(_Local(table, variants))

        @F.arrow_udf("array<double>")
        def evidence(texts: pa.Array) -> pa.Array:
            rows = local.value.evidence(texts)
            return T.lists(rows.ravel(), np.full(*rows.shape), pa.float64())
        return documents.withColumn("_evidence", evidence(content))

    # Two hashes tell texts apart; equal texts have equal evidence.
    key = F.concat_ws(" ", F.xxhash64(content), F.crc32(content))
    units = (documents.select(key.alias("key"), content.alias("text"))
             .mapInArrow(_text_units, "key string, word bigint, level int, unit bigint, n bigint, size bigint"))
    longest = [F.min(F.when(F.col(c).isNotNull(), F.struct("level", c)))[c].alias(c) for c in dict(variants)]
    words = units.join(table, "unit").groupBy("key", "word").agg(F.max("n").alias("n"), F.max("size").alias("size"), *longest)
    sums = [F.sum(F.when(F.col(c) > margin, F.col(c).cast("double") * F.col("n")).otherwise(0.0)) / F.max("size") for c, margin in variants]
    found = words.groupBy(F.col("key").alias("_key")).agg(F.array(*sums).alias("_evidence"))
    none = F.array(*[F.lit(0.0)] * len(variants))
    return (documents.withColumn("_key", key).join(found, "_key", "left").drop("_key")
            .withColumn("_evidence", F.coalesce("_evidence", none)))


@dataclass
class Model:
    """Log-odds of words and beginnings, the margin that they must exceed, and the curve
    from a text's mean to a probability."""

    table: DataFrame
    margin: float
    max_broadcast: int
    slope: float = 1.0
    offset: float = 0.0


def _curve(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float, float]:
    """The loss, slope and offset of the logistic curve through ``n`` rows at each ``x, y``."""
    scale = max(float(np.sqrt(np.average(x ** 2, weights=n))), 1e-9)
    points, fit = np.stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-fit @ points))
        slope = points @ (n * (y - p)) - 1e-3 * fit
        step = np.linalg.solve((points * (n * p * (1 - p))) @ points.T + 1e-3 * np.eye(2), slope)
        fit = fit + np.clip(step, -2, 2)
    p = np.clip(1 / (1 + np.exp(-fit @ points)), 1e-9, 1 - 1e-9)
    return -float(n @ (y * np.log(p) + (1 - y) * np.log(1 - p))), fit[0] / scale, fit[1]


def fit(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
        discounts: tuple[float, ...] = (0.75, 3, 10, 30), margins: tuple[float, ...] = (-math.inf, 0, 1, 2),
        max_broadcast: int = 4_000_000) -> Model:
    """A model from those of ``documents`` that ``labels`` (id, 0 or 1) has.

    Counts of four fifths of the labelled texts are tried on the last fifth, which chooses among
    ``discounts`` and ``margins`` and fits the curve. The model then counts all of them. Up to ``max_broadcast`` words and beginnings are sent to all tasks;
    more are joined to the texts. Labels of null or for unknown ids are ignored; without any, all texts
    get 0.5.
    """
    texts = documents.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marks = labels.where(F.col(label).isin(0, 1) & F.col(id).isNotNull()).groupBy(F.col(id).alias("id")).agg(F.max(label).cast("byte").alias("toxic"))
    marks = F.broadcast(marks) if labels.count() <= BROADCAST_LABELS else marks
    marked = texts.join(marks, "id").select("text", "toxic", (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("tune"))
    kinds, firsts = ("toxic", "ordinary", "toxic_fit", "ordinary_fit"), [f"first{n}" for n in BEGINNINGS]
    sums, longest = [F.sum(kind).alias(kind) for kind in kinds], [F.max(first).alias(first) for first in firsts]
    words = (marked.mapInArrow(_count, "unit bigint, " + ", ".join(f"{c} bigint" for c in (*kinds, *firsts)))
             .groupBy("unit").agg(*sums, *longest))
    both = (marked.select("text").mapInArrow(_pairs, "unit bigint, before int").distinct()
            .groupBy("unit").agg(F.count("*").alias("both")))
    # A beginning has the counts of all its words; a short word is its own beginning and counts once.
    counts = store(words.join(both, "unit").withColumn("unit", F.explode(F.array_distinct(F.array("unit", *firsts))))
                   .groupBy("unit").agg(*sums, F.sum("both").alias("both")), "words")
    fitted = counts.select("unit", F.col("toxic_fit").alias("toxic"), F.col("ordinary_fit").alias("ordinary"), "both")
    table = store(_odds(fitted, discounts), "odds")

    variants = [(i, margin) for i in range(len(discounts)) for margin in margins]
    tried = _with_evidence(marked.where("tune").select("text", "toxic"), "text", table,
                           [(f"odds{i}", margin) for i, margin in variants], max_broadcast)
    seen = (tried.select("toxic", F.posexplode("_evidence").alias("model", "x"))
            .groupBy("model", F.round("x", 4).alias("x"), "toxic").count().toArrow())
    best, curve = 0, (0.0, 1.0, 0.0)
    if len(seen):
        model, *points = (seen[c].to_numpy().astype(float) for c in ("model", "x", "toxic", "count"))
        curves = [_curve(*(p[model == i] for p in points)) for i in range(len(variants))]
        best, curve = min(enumerate(curves), key=lambda x: x[1][0])
    chosen, margin = variants[best]
    table = _odds(counts.select("unit", "toxic", "ordinary", "both"), discounts[chosen:chosen + 1])
    return Model(store(table.where("odds0 is not null"), "odds"), margin, max_broadcast, *curve[1:])


def score(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is toxic.

    Null, empty and unknown texts have no evidence and get the curve's value at 0. An
    existing column ``score`` is replaced.
    """
    found = _with_evidence(documents, text, model.table, [("odds0", model.margin)], model.max_broadcast)
    x = F.col("_evidence")[0]
    return found.withColumn("score", 1 / (1 + F.exp(-(x * float(model.slope) + float(model.offset))))).drop("_evidence")
