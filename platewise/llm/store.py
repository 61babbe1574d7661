"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from platewise.session import storage_root


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later jobs start from the stored rows, so a lost executor never sends them
    further back. Each call has a folder of its own below ``llm`` in the folder
    that ``spark.checkpoint.dir`` names; results read it lazily, so it stays
    until whoever runs the job clears the shared folder.
    """
    path = f"{storage_root(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
