"""Parse landed CSV lines into typed feed rows, with a quarantine for bad lines.

Landed files arrive as rows ``(file_name, landed_at, line_no, line)``. A file
name is loaded once: only its earliest landed copy counts, and line 1 (the
header) is skipped. Parsing runs entirely in JVM expressions:

* a line is well formed when it matches ``field(,field)*``, where a field is
  either ``"..."`` (with ``""`` for a quote inside) or text without commas or
  quotes; one trailing carriage return is dropped first;
* fields are cut with ``regexp_extract_all`` on the line with a comma in
  front, so every field, empty ones included, starts at a comma;
* an unquoted empty field or ``\\N`` is null, a quoted field is unquoted and
  kept exactly (a quoted empty field is an empty string);
* a typed field is valid when it matches its literal pattern without
  surrounding spaces and ``try_cast`` succeeds (real calendar days, values
  that fit the declared precision).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise import schemas as S

_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
WELL_FORMED = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_TOKEN = rf",({_FIELD})"

# Literal patterns of the typed columns; strings accept any text.
LITERALS = {
    "decimal(10,2)": r"^-?[0-9]+(\.[0-9]{1,2})?\z",
    "decimal(3,1)": r"^-?[0-9]+(\.[0-9])?\z",
    "bigint": r"^-?[0-9]+\z",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def feed_of(file_name: Column) -> Column:
    """The path segment after 'landing/' names the feed."""
    return F.regexp_extract(file_name, r"^landing/([^/]+)/", 1)


def first_copies(lines: DataFrame) -> DataFrame:
    """Lines of the earliest landed copy of each file name.

    The earliest copy per file is a partial aggregate (one row per file),
    joined back on (file_name, landed_at); no window over all lines.
    """
    first = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    return lines.join(first, ["file_name", "landed_at"], "left_semi")


def strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def raw_fields(line: Column) -> Column:
    """The fields of a well-formed line, still quoted as written."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_TOKEN), 1)


def field_value(tok: Column) -> Column:
    """Unquote a field; an unquoted empty field or \\N is null."""
    quoted = tok.startswith('"')
    inner = F.regexp_replace(F.substring(tok, F.lit(2), F.length(tok) - 2), '""', '"')
    return (F.when(quoted, inner)
            .when((tok == "") | (tok == "\\N"), F.lit(None).cast("string"))
            .otherwise(tok))


def _type_name(dt: T.DataType) -> str:
    return "timestamp_ntz" if isinstance(dt, T.TimestampNTZType) else dt.simpleString()


def parse_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse data lines against ``schema``.

    Returns file_name, line_no, line, the typed columns and ``reason``: null
    for a good line, else why it is bad (field count, quoting, or the first
    column whose text is not a valid literal). Each stage is its own
    projection over the previous one's columns, so every regex and cast runs
    once per row and the generated code stays small.
    """
    n = len(schema.fields)
    keep = ["file_name", "line_no", "line"]
    df = lines.select(*keep, strip_cr(F.col("line")).alias("_text"))
    df = df.select(*keep, "_text", F.col("_text").rlike(WELL_FORMED).alias("_ok"))
    df = df.select(*keep, "_ok", F.when(F.col("_ok"), raw_fields(F.col("_text"))).alias("_tok"))
    df = df.select(*keep, "_ok", F.size("_tok").alias("_n"),
                   *[field_value(F.get(F.col("_tok"), i)).alias(f"_f{i}") for i in range(n)])
    typed, problems = [], []
    for i, f in enumerate(schema.fields):
        v = F.col(f"_f{i}")
        tname = _type_name(f.dataType)
        if tname in LITERALS:
            typed.append(F.when(v.rlike(LITERALS[tname]), v.try_cast(f.dataType)).alias(f"_t{i}"))
            problems.append(F.when(v.isNotNull() & F.col(f"_t{i}").isNull(),
                                   F.concat(F.lit(f"bad {f.name}: "), v)))
        else:
            typed.append(v.alias(f"_t{i}"))
    df = df.select(*keep, "_ok", "_n", *[f"_f{i}" for i in range(n)], *typed)
    count = F.col("_n")
    reason = (F.when(~F.col("_ok"), F.lit("malformed quoting"))
              .when(count != n, F.format_string(f"expected {n} fields, got %d", count))
              .otherwise(F.coalesce(*problems) if problems else F.lit(None).cast("string")))
    return df.select(*keep, *[F.col(f"_t{i}").cast(f.dataType).alias(f.name)
                              for i, f in enumerate(schema.fields)], reason.alias("reason"))


def data_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Counted data lines of one feed: earliest copies, header skipped."""
    mine = lines.where(F.col("file_name").startswith(f"landing/{feed}/"))
    return first_copies(mine).where(F.col("line_no") > 1)


def load_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Good rows of one feed: file_name, line_no and the typed feed columns."""
    schema = S.FEEDS[feed]
    parsed = parse_lines(data_lines(lines, feed), schema)
    return parsed.where(F.col("reason").isNull()) \
        .select("file_name", "line_no", *S.names(schema))


def quarantine(lines: DataFrame, feeds: list[str] | None = None) -> DataFrame:
    """Every counted data line of the given feeds that cannot be loaded, with a reason."""
    parts = []
    for feed in feeds or list(S.FEEDS):
        parsed = parse_lines(data_lines(lines, feed), S.FEEDS[feed])
        parts.append(parsed.where(F.col("reason").isNotNull())
                     .select(F.lit(feed).alias("feed"), "file_name", "line_no", "line",
                             "reason"))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect) for the loaders and the quarantine, over a view
# named landed_lines. RE2 has no possessive quantifiers, and needs none.
_SQL_FIELD = '"(?:[^"]|"")*"|[^,"]*'
_SQL_LITERALS = {
    "decimal(10,2)": r"-?[0-9]+(\.[0-9]{1,2})?",
    "decimal(3,1)": r"-?[0-9]+(\.[0-9])?",
    "bigint": r"-?[0-9]+",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}
_SQL_TYPES = {"decimal(10,2)": "DECIMAL(10,2)", "decimal(3,1)": "DECIMAL(3,1)",
              "bigint": "BIGINT", "date": "DATE", "timestamp_ntz": "TIMESTAMP"}


def _parsed_sql(feed: str, schema: T.StructType) -> str:
    n = len(schema.fields)
    cols, problems = [], []
    for i, f in enumerate(schema.fields):
        v = f"vals[{i + 1}]"
        tname = _type_name(f.dataType)
        if tname in _SQL_LITERALS:
            typed = (f"CASE WHEN regexp_full_match({v}, '{_SQL_LITERALS[tname]}') "
                     f"THEN TRY_CAST({v} AS {_SQL_TYPES[tname]}) END")
            cols.append(f"{typed} AS {f.name}")
            problems.append(f"WHEN {v} IS NOT NULL AND ({typed}) IS NULL "
                            f"THEN 'bad {f.name}: ' || {v}")
        else:
            cols.append(f"{v} AS {f.name}")
    reason = ("CASE WHEN NOT ok THEN 'malformed quoting' "
              f"WHEN n <> {n} THEN 'expected {n} fields, got ' || n "
              + " ".join(problems) + " END")
    return f"""
  SELECT file_name, line_no, line, {", ".join(cols)}, {reason} AS reason
  FROM (
    SELECT *, len(tok) AS n,
           list_transform(tok, lambda x: CASE WHEN starts_with(x, '"')
                                              THEN replace(x[2:-2], '""', '"')
                                              WHEN x = '' OR x = '\\N' THEN NULL
                                              ELSE x END) AS vals
    FROM (
      SELECT file_name, line_no, line,
             regexp_full_match(t, '(?:{_SQL_FIELD})(?:,(?:{_SQL_FIELD}))*') AS ok,
             regexp_extract_all(',' || t, ',({_SQL_FIELD})', 1) AS tok
      FROM (
        SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS t
        FROM landed_lines
        WHERE starts_with(file_name, 'landing/{feed}/')
        QUALIFY landed_at = min(landed_at) OVER (PARTITION BY file_name))
      WHERE line_no > 1))"""


def _load_sql(feed: str) -> str:
    schema = S.FEEDS[feed]
    return (f"SELECT file_name, line_no, {', '.join(S.names(schema))} "
            f"FROM ({_parsed_sql(feed, schema)}) WHERE reason IS NULL")


LOAD_LANDED_ORDERS_SQL = _load_sql("orders")
LOAD_LANDED_ORDER_ITEMS_SQL = _load_sql("order_items")
LOAD_LANDED_CUSTOMERS_SQL = _load_sql("customers")
LOAD_LANDED_RESTAURANTS_SQL = _load_sql("restaurants")
LOAD_LANDED_MENU_ITEMS_SQL = _load_sql("menu_items")
QUARANTINE_LANDED_LINES_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, file_name, line_no, line, reason "
    f"FROM ({_parsed_sql(feed, schema)}) WHERE reason IS NOT NULL"
    for feed, schema in S.FEEDS.items())
