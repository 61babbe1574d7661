"""Typed tables: raw feeds, CSV feeds, appends and schema evolution."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise import schemas as S

# CSV dialect of the landing area: one header line, optional double quotes with
# a doubled quote as escape, an unquoted empty field or \N as null, a quoted
# empty field as an empty string, text kept exactly (no trimming), and a load
# that fails on a malformed row.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": "",
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "enforceSchema": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

RAW_TABLES = {f"raw_{feed}": schema for feed, schema in S.FEEDS.items()}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(base: str, name: str) -> str:
    """A table stored as ``<base>/<name>.parquet`` (file or folder)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base, name))
    return conform(df, schema) if schema is not None else df


def read_raw(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The five raw feeds, keyed by feed name, with their declared schemas."""
    return {feed: read_table(spark, base, f"raw_{feed}", schema)
            for feed, schema in S.FEEDS.items()}


def read_feed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files of one feed with a declared schema, fields bound by position.

    Column pruning can hide a row with an extra field from FAILFAST, so the
    result is meant to be written whole before it is queried.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def add_columns(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Append nullable columns; existing rows read null."""
    return df.withColumns({name: F.lit(None).cast(type_) for name, type_ in fields.items()})


def evolved_schema(schema: T.StructType, fields: Mapping[str, str]) -> T.StructType:
    out = T.StructType(list(schema.fields))
    for name, type_ in fields.items():
        out = out.add(name, S.data_type(type_), True)
    return out


def read_evolved(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored Parquet table with its current declared schema.

    Files written before columns were added lack them and read null, so adding
    a column never rewrites existing files.
    """
    return spark.read.schema(schema).parquet(path)
