"""Rule-based document quality, as one projection of built-in functions.

``RULES`` is a table of thresholds on measures of a text. It is compiled into
the select list that computes the measures and compares them, so documents are
judged as they are read, without a shuffle or user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on are with as be at this have from or an by not a "
    "le la les de des du et en un une que qui dans est pour par sur pas il elle au ce "
    "der die das und den von zu mit sich auf ist im dem nicht ein eine als auch es "
    "el los las y del se lo su con para una como pero al más o").split()


@dataclass(frozen=True)
class Rule:
    """A document fails if ``measure`` is below ``low`` or above ``high``."""

    measure: str
    low: float | None = None
    high: float | None = None

    def failed(self) -> Column:
        value = F.col(self.measure)
        below = value < self.low if self.low is not None else F.lit(False)
        return below | (value > self.high) if self.high is not None else below


#: What every corpus needs: enough words, and not mostly repeated phrases.
BASE_RULES = (
    Rule("n_words", low=50),
    Rule("repeat_word_share", high=0.5),
)
RULES = (
    Rule("mean_word_length", low=2, high=12),
    Rule("symbol_share", high=0.1),
    Rule("stop_word_share", low=0.05),
    Rule("duplicate_line_share", high=0.4),
)


def measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each text, all 0 for a null or empty text.

    Counts: ``n_words`` (runs without white space), ``word_chars`` (their
    characters), ``n_symbols`` (any of ``#*$%&|<>``), ``n_lines`` (with a word),
    ``n_dup_lines`` (of those, equal to an earlier line), ``n_repeat_words``
    (inside a run of three words that the text has twice or more) and
    ``n_stop_words``. Ratios: ``mean_word_length``, ``symbol_share`` (of word
    characters), ``duplicate_line_share``, ``repeat_word_share`` and
    ``stop_word_share``. Existing columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    # Each step is its own projection: an array used by a later one is built once.
    return (
        documents
        .withColumn("_words", F.array_remove(F.split(body, SPACE), ""))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, "[#*$%&|<>]", ""))).cast("long"),
            "_lines": F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
            "n_stop_words": F.size(F.filter("_words", lambda x: F.lower(x).isin(STOP_WORDS))).cast("long"),
            # The hash of each run of three words above its position, in one number.
            "_bits": F.length(F.bin(F.size("_words"))),
        })
        .withColumn("_runs", F.when(F.col("n_words") >= 3, F.transform(
            F.sequence(F.lit(0), F.size("_words") - 3),
            lambda i: F.call_function("shiftleft", F.xxhash64(
                F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)), F.col("_bits"))
            .bitwiseOR(i.cast("long")))).otherwise(F.array().cast("array<long>")))
        .withColumn("_sorted", F.sort_array("_runs"))
        .withColumn("_repeats", F.sort_array(F.transform(
            F.filter("_sorted", lambda x, i: _same(x, F.get("_sorted", i - 1)) | _same(x, F.get("_sorted", i + 1))),
            lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1))))
        .withColumns({
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.aggregate(
                "_repeats", F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n")),
                lambda a, x: F.struct(x.alias("last"), (a["n"] + F.least(F.lit(3).cast("long"), x - a["last"])).alias("n")),
                lambda a: a["n"]),
        })
        .drop("_words", "_lines", "_bits", "_runs", "_sorted", "_repeats")
        .withColumns({
            "mean_word_length": share("word_chars", "n_words"),
            "symbol_share": share("n_symbols", "word_chars"),
            "duplicate_line_share": share("n_dup_lines", "n_lines"),
            "repeat_word_share": share("n_repeat_words", "n_words"),
            "stop_word_share": share("n_stop_words", "n_words"),
        }))


def _same(x: Column, y: Column) -> Column:
    shift = lambda v: F.call_function("shiftrightunsigned", v, F.col("_bits"))
    return F.coalesce(shift(x) == shift(y), F.lit(False))


def judge(documents: DataFrame, text: str = "text", base: tuple[Rule, ...] = BASE_RULES,
          rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the measures, ``base_failed`` (any base rule), ``failed_rules`` (the
    measures of all failed rules) and ``kept`` (no rule failed)."""
    names = F.filter(F.array(*[F.when(r.failed(), r.measure) for r in (*base, *rules)]), F.isnotnull)
    any_of = lambda table: F.exists(F.array(F.lit(False), *[r.failed() for r in table]), lambda x: x)
    return (measures(documents, text)
            .withColumns({"base_failed": any_of(base), "failed_rules": names})
            .withColumn("kept", F.size("failed_rules") == 0))


def keep_good(documents: DataFrame, text: str = "text", **tables: tuple[Rule, ...]) -> DataFrame:
    """The documents that no rule rejects, with their own columns only."""
    mark = documents.select(F.struct("*").alias("_document"), F.col(text).alias("_text"))
    # A filter would be pushed below the measures and compute them once more for each
    # use; no rows of an empty array is the same and stays above.
    own = F.when(F.col("kept"), F.array("_document"))
    return judge(mark, "_text", **tables).select(F.explode(own).alias("_document")).select("_document.*")
