"""Stored tables as ``layer.table`` in Spark's catalog, for users of SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.plans.lasting import open_warehouse
from platewise.sources.ledger import Ledger

LAYERS = ("raw", "stage", "dm", "prepub", "pub")


def name_tables(ledger: Ledger) -> list[tuple[str, str]]:
    """Make every table of a warehouse available by name, as it is now.

    Each layer is a namespace and each table a view over its folders. Names made for an
    earlier state, or another warehouse, show this one from now on.
    """
    spark, named = ledger.spark, []
    for full, table in ledger.state["tables"].items():
        layer, name = full.split(".")
        if layer not in LAYERS:
            continue
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer} LOCATION '{ledger.base}/_names/{layer}'")
        fields = table["schema"]["fields"]
        folders = [f for f in table["folders"] if not f.get("without")]
        parts = [(folders, "")] if folders else []
        parts += [([f], " WHERE _metadata.file_name NOT IN (" + ", ".join(f"'{x}'" for x in f["without"]) + ")")
                  for f in table["folders"] if f.get("without")]
        columns = ", ".join(f"`{f['name']}`" for f in fields)
        rows = [f"SELECT {columns} FROM parquet.`{ledger.base}/{_any_of([f['path'] for f in of])}`{where}" for of, where in parts]
        rows = rows or ["SELECT " + ", ".join(f"CAST(NULL AS {f['type']}) AS `{f['name']}`" for f in fields) + " WHERE false"]
        spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS " + " UNION ALL ".join(rows))
        named.append((layer, name))
    return named


def _any_of(paths: list[str]) -> str:
    return paths[0] if len(paths) == 1 else "{" + ",".join(paths) + "}"


def query_layers_by_name(spark: SparkSession, inputs: str) -> DataFrame:
    """Rows and columns of every warehouse table, read by layer and name."""
    def describe(layer: str, name: str) -> DataFrame:
        table = spark.table(f"{layer}.{name}")
        return table.agg(F.count("*").alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count",
            F.array(*map(F.lit, table.columns)).alias("column_names"))

    return reduce(DataFrame.unionByName, [describe(*name) for name in name_tables(open_warehouse(spark, inputs, "named"))])
