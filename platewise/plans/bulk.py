"""Bulk loads of CSV files from a landing area into typed raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise import schemas as S
from platewise.sources import fs
from platewise.sources.landed import LITERALS
from platewise.sources.ledger import Ledger
from platewise.sources.tables import CSV_OPTIONS

LOADED = "raw.bulk_files"
#: Only an unquoted empty field is null. Quoted fields keep line breaks, backslashes and spaces,
#: so no text can stand for null; this one, of private characters, doesn't occur.
BULK_OPTIONS = CSV_OPTIONS | {"nullValue": "\ue000null\ue000", "multiLine": "true", "lineSep": "\n"}


def typed(field: T.StructField) -> Column:
    """A text column as the declared type; text that is no value of it fails the job."""
    value, kind = F.col(field.name), field.dataType
    name = "timestamp_ntz" if isinstance(kind, T.TimestampNTZType) else kind.simpleString()
    if name not in LITERALS:
        return value.alias(field.name)
    cast = F.when(value.rlike(LITERALS[name]), value.try_cast(kind))
    wrong = F.raise_error(F.concat(F.lit(f"{field.name} is no {name}: "), value)).cast(kind)
    return F.when(value.isNull() | cast.isNotNull(), cast).otherwise(wrong).alias(field.name)


def bulk_load(ledger: Ledger, feed: str, folder: str) -> int:
    """Append the CSV files of ``folder`` that weren't loaded before to the raw table of ``feed``.

    Files have one header line, fields are bound by position. A row with a field too many or
    too few, or with text that isn't of its column's type, fails the load, and nothing of it is
    kept. Returns the number of files loaded. A file is read by one task, since its fields may
    hold line breaks.
    """
    schema, spark = S.FEEDS[feed], ledger.spark
    names = [n for n in fs.list_files(spark, folder) if not n.startswith(("_", "."))]
    known = {r[0] for r in ledger.table(LOADED).where(F.col("feed") == feed).select("file_name").collect()} if ledger.has(LOADED) else set()
    new = [n for n in names if n not in known]
    if not new:
        return 0
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    change = ledger.change()
    rows = spark.read.schema(text).options(**BULK_OPTIONS).csv([f"{folder}/{n}" for n in new])
    change.add(f"raw.raw_{feed}", rows.select(*map(typed, schema.fields)))
    change.add(LOADED, spark.createDataFrame([(feed, n) for n in new], "feed string, file_name string"))
    change.commit()
    return len(new)


def loaded_rows(ledger: Ledger, feeds: list[str]) -> DataFrame:
    """The raw rows of several feeds in one table: ``feed`` and the columns of all, null where a feed has none."""
    fields = {f.name: f.dataType for feed in feeds for f in S.FEEDS[feed].fields}
    return reduce(DataFrame.unionByName, [
        ledger.table(f"raw.raw_{feed}").select(F.lit(feed).alias("feed"), *[
            F.col(c) if c in S.names(S.FEEDS[feed]) else F.lit(None).cast(kind).alias(c) for c, kind in fields.items()])
        for feed in feeds])
