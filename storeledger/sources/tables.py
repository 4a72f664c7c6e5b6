"""Reading the shop's tables from a folder of Parquet files.

A folder holds one ``<table>.parquet`` file (or directory) per table. Batch
reads pass the declared schema; stream reads watch the folder for files of
that table's name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storeledger.sources.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch-read table ``name`` from ``folder`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream table ``name``: all that arrives at ``<folder>/<name>*.parquet``,
    be it single files or directories of part files.

    Files are taken in arrival (modification) order; the file source records
    which files each micro-batch read in the query's checkpoint, so a
    restarted query neither skips nor repeats a file.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(os.path.join(folder, f"{name}*.parquet"))


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its own Parquet files.

    Used to check inputs: a declared schema would silently fill a missing
    column with NULLs.
    """
    return spark.read.parquet(table_path(folder, name))
