"""Small file-system queries through Hadoop's FileSystem API.

Going through the JVM keeps them valid for every store Spark can write to
(local disk, HDFS, object stores), not just the driver's local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` committed (``_SUCCESS`` exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in the folder ``path``; none if it doesn't exist."""
    fs, hpath = _fs_and_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small text file that readers see whole or not at all.

    Fails if ``path`` exists: of two writers only one succeeds.
    """
    fs, hpath = _fs_and_path(spark, path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.exists(hpath) or not fs.rename(draft, hpath):
        raise FileExistsError(path)
