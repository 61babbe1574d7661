"""Type 2 history for a dimension keyed by a business id.

A history row carries ``effective_start_date``, ``effective_end_date`` (both
inclusive; ``9999-12-31`` while open) and ``is_current``. Changes close the
current row on the day before ``as_of`` and open a new version with a new
surrogate key from ``as_of``, so a change on the day a row was opened leaves
an inverted range behind, which the quality checks report.

Every function returns the whole next version of the dimension as one
DataFrame: written once, closing and inserting form a single atomic change.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.operators.keys import assign_keys
from platewise.schemas import OPEN_END

START, END, CURRENT = "effective_start_date", "effective_end_date", "is_current"


def _date(d: dt.date | str) -> Column:
    return F.lit(str(d)).cast("date")


def scd2_initialize(df: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Every row becomes a current version valid from ``as_of``."""
    return df.withColumns({START: _date(as_of), END: _date(OPEN_END), CURRENT: F.lit(True)})


def _close(df: DataFrame, as_of: dt.date | str) -> DataFrame:
    return df.withColumns({END: F.date_sub(_date(as_of), 1), CURRENT: F.lit(False)})


def _is_current() -> Column:
    return F.coalesce(F.col(CURRENT), F.lit(False))


def scd2_change(dim: DataFrame, cond: Column, assignments: Mapping[str, Column],
                as_of: dt.date | str, sk: str, key_start: int) -> DataFrame:
    """Targeted change: close current rows matching ``cond`` and open edited copies.

    Only the rows closed by this change are copied, so running it twice on one
    day leaves one current row per closed row. New keys start at ``key_start``.
    """
    hit = _is_current() & F.coalesce(cond, F.lit(False))
    chosen = dim.where(hit)
    rest = dim.where(~hit)
    copies = (chosen.drop(sk).withColumns(dict(assignments))
              .withColumns({START: _date(as_of), END: _date(OPEN_END), CURRENT: F.lit(True)}))
    copies = assign_keys(copies, sk, key_start).select(*dim.columns)
    return rest.unionByName(_close(chosen, as_of)).unionByName(copies)


def _differs(cur: DataFrame, staged: DataFrame, key: str, tracked: list[str]) -> Column:
    """Join condition: same key and some tracked column differs (``<>``, not null-safe)."""
    changed = reduce(lambda a, b: a | b, [cur[c] != staged[c] for c in tracked])
    return (cur[key] == staged[key]) & changed


def scd2_expire(dim: DataFrame, staged: DataFrame, key: str, tracked: list[str],
                as_of: dt.date | str) -> DataFrame:
    """Close every current row whose key has a staged row differing in a tracked column.

    ``<>`` is not null-safe, so a difference involving a null is no change.
    The rows to close are found with a semi-join on ``key`` plus the
    difference as a residual condition; its complement is the anti-join on
    the same condition, and both reuse one exchange per side.
    """
    cur = dim.where(_is_current())
    hist = dim.where(~_is_current())
    s = staged.select(key, *tracked).alias("s")
    c = cur.alias("c")
    to_close = c.join(s, _differs(c, s, key, tracked), "left_semi")
    keep = c.join(s, _differs(c, s, key, tracked), "left_anti")
    return hist.unionByName(_close(to_close, as_of)).unionByName(keep)


def scd2_merge(dim: DataFrame, staged: DataFrame, key: str, tracked: list[str],
               as_of: dt.date | str, sk: str, key_start: int) -> DataFrame:
    """Merge a staged snapshot into the history: expire, then insert.

    1. ``scd2_expire`` closes changed current rows.
    2. Every staged row whose key then has no current row is inserted as a
       new current version with a new key: changed and new keys alike. Keys
       missing from the snapshot stay current; nothing is deleted.

    A key with two staged rows, one changed, gets two current rows.
    """
    expired = scd2_expire(dim, staged, key, tracked, as_of)
    current_keys = expired.where(_is_current()).select(key)
    inserts = staged.select(key, *tracked).join(current_keys, key, "left_anti")
    inserts = assign_keys(scd2_initialize(inserts, as_of), sk, key_start).select(*dim.columns)
    return expired.unionByName(inserts)


def classify_snapshot(dim: DataFrame, staged: DataFrame, key: str,
                      tracked: list[str], name: str = "change_kind") -> DataFrame:
    """Tag each staged row 'new', 'changed' or 'unchanged' against the current history.

    'new': the key has no current row; 'changed': some current row of the key
    differs in a tracked column; otherwise 'unchanged'. Current rows are first
    reduced to one flag row per key and staged row values, so the join output
    never exceeds the staged rows.
    """
    cur = dim.where(_is_current()).select(key, *tracked).alias("c")
    s = staged.alias("s")
    has_cur = cur.select(key).distinct().withColumn("_has", F.lit(True)).alias("h")
    # Distinct staged value combinations that some current row differs from.
    combos = staged.select(key, *tracked).distinct().alias("v")
    diff = (combos.join(cur, _differs(cur, combos, key, tracked), "left_semi")
            .withColumn("_chg", F.lit(True)).alias("d"))
    tagged = (s.join(has_cur, key, "left")
              .join(diff, [s[key].eqNullSafe(diff[key])] +
                    [s[c].eqNullSafe(diff[c]) for c in tracked], "left"))
    kind = (F.when(F.col("_has").isNull(), "new")
            .when(F.col("_chg"), "changed").otherwise("unchanged"))
    return tagged.select(*[s[c] for c in staged.columns], kind.alias(name))
