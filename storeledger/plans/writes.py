"""Writing report tables and upserting keyed tables.

Report tables are small, fully recomputed results: a run overwrites them.
Keyed tables (current order lines, per-customer streams) are partitioned by a
hash bucket of their key. An upsert writes the buckets its rows touch as new
files beside the old ones, then publishes a small manifest that names the folder
of each bucket. Until that one step the table is as before, whatever fails, and
its cost is in proportion to the buckets touched, not to the whole table.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.sources import files

BUCKET = "_bucket"
VERSION = "_version"
# Fits tables up to some tens of GB; choose more for larger ones, so that one
# bucket stays near a GB. A table keeps the number it was created with.
DEFAULT_BUCKETS = 64


@dataclass(frozen=True)
class Manifest:
    """The state of a keyed table: which folder holds each bucket."""

    number: int
    buckets: int
    schema: str
    folders: dict[str, str]


def write_report(df: DataFrame, path: str) -> int:
    """Overwrites the table at ``path`` with ``df``; returns rows written."""
    df.write.mode("overwrite").parquet(path)
    return read_back(df.sparkSession, path).count()


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def with_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def _manifest(spark: SparkSession, path: str) -> Manifest | None:
    """The newest manifest of the table at ``path``."""
    folder = os.path.join(path, "manifests")
    published = [name for name in files.names(spark, folder) if name.endswith(".json")]
    if not published:
        return None
    return Manifest(**json.loads(files.read_text(spark, os.path.join(folder, max(published)))))


def _read(spark: SparkSession, path: str, manifest: Manifest) -> DataFrame:
    """The rows a manifest names, with their bucket."""
    schema = T.StructType.fromJson(json.loads(manifest.schema)).add(BUCKET, T.IntegerType())
    if not manifest.folders:
        return spark.createDataFrame([], schema)
    data = os.path.join(path, "data")
    found = [f"{data}/{VERSION}={v}/{BUCKET}={bucket}" for bucket, v in manifest.folders.items()]
    reader = spark.read.schema(T.StructType([*schema.fields]).add(VERSION, T.StringType()))
    return reader.option("basePath", data).parquet(*found).select(*schema.names)


def upsert(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key: str,
    resolve: Callable[[DataFrame], DataFrame],
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Merges ``updates`` into the bucketed table at ``path`` by ``key``.

    ``resolve`` reduces the union of the stored rows and the updates of the touched
    buckets to the rows to keep, one or several per key. Without updates nothing is
    written. A table keeps the number of ``buckets`` it was created with. Replaying the
    same updates gives the same table whenever ``resolve`` is idempotent. Files that a
    newer manifest no longer names stay, for readers that still use them. Of two
    upserts at the same time one fails and changes nothing.
    """
    old = _manifest(spark, path)
    buckets = old.buckets if old else buckets
    incoming = with_bucket(updates, key, buckets)
    # At most one number per bucket; as literals they prune the scan.
    touched = [row[0] for row in incoming.select(BUCKET).distinct().collect()]
    if old and not touched:
        return
    combined = incoming.drop(BUCKET)
    if old:
        current = _read(spark, path, old).where(F.col(BUCKET).isin(touched))
        combined = current.select(*combined.columns).unionByName(combined)
    merged = resolve(combined)
    version = f"v{uuid.uuid4().hex}"
    (
        with_bucket(merged, key, buckets)
        .hint("rebalance", BUCKET)
        .write.partitionBy(BUCKET)
        .parquet(os.path.join(path, "data", f"{VERSION}={version}"))
    )
    written = files.names(spark, os.path.join(path, "data", f"{VERSION}={version}"))
    folders = {b: v for b, v in (old.folders if old else {}).items() if int(b) not in touched}
    folders |= {n.partition("=")[2]: version for n in written if n.startswith(BUCKET + "=")}
    number = old.number + 1 if old else 1
    state = Manifest(number, buckets, merged.schema.json(), folders)
    files.publish_text(spark, os.path.join(path, "manifests", f"{number:012d}.json"), json.dumps(vars(state)))


def keyed_table_ready(spark: SparkSession, path: str) -> bool:
    """True once the first upsert into the keyed table at ``path`` committed."""
    return _manifest(spark, path) is not None


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a keyed table, without their bucket."""
    manifest = _manifest(spark, path)
    if manifest is None:
        raise FileNotFoundError(f"no keyed table at {path}")
    return _read(spark, path, manifest).drop(BUCKET)
