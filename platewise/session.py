"""Session settings and the shared storage folder.

Warehouse tables, stream progress and materialized intermediates live under
the folder the cluster names in ``spark.checkpoint.dir``. That folder must be
shared by all executors (HDFS, object store, NFS); the library never falls
back to a machine-local temporary folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed ones (a chain
# restaurant or add-on item can own a large share of all lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: ``spark.checkpoint.dir``.

    The cluster's setting wins. A session whose checkpoint folder was only set
    through ``SparkContext.setCheckpointDir`` is accepted too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")
