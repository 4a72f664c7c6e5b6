"""Reading input tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from storeledger.sources.storage import shared_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, with the columns its own files declare."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path below the cluster's shared folder, never used before."""
    return os.path.join(shared_dir(spark), "storeledger", "scratch", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet to shared storage and read back.

    Cuts the lineage: a lost executor costs only the tasks it was running, and
    readers know the size of what they join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
