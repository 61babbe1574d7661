"""Small file-system helpers over Hadoop's FileSystem API.

They work for any store the cluster can reach (HDFS, object stores, local
disk) and are only used for markers and listing folders; data always moves
through Spark readers and writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path``, in order (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, complete from the moment it exists; fails if it is there already."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    stream = fs.create(_fs(spark, f"{path}.new")[1], True)
    stream.write(bytearray(text.encode()))
    stream.close()
    rename(spark, f"{path}.new", path)


def signature(spark: SparkSession, path: str) -> str:
    """A cheap fingerprint of a table: bytes, file count and modification time.

    One content-summary call (a single metadata request on HDFS) instead of
    listing every file; adding, removing or replacing files changes the
    folder's modification time, the file count or the size.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return "missing"
    summary = fs.getContentSummary(p)
    status = fs.getFileStatus(p)
    return f"{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}"


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting one that exists)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, p = _fs(spark, src)
    _, q = _fs(spark, dst)
    if not fs.rename(p, q):
        raise OSError(f"could not rename {src} to {dst}")
