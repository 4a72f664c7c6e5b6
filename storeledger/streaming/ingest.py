"""Streaming ingest of order lines and the streaming change-feed merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.plans import writes
from storeledger.plans.loaders import order_line_rejection
from storeledger.plans.runs import apply_changes_to_table
from storeledger.sources import read_table, stream_table
from storeledger.sources.schema import ORDER_ITEMS, ORDER_LINE_COLUMNS
from storeledger.streaming.runner import StreamPaths, run_available


def clean_order_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid lines deduplicated by id, and rejected lines with a reason.

    The deduplication keeps every id seen in the stream's state store, so a
    copy arriving days later is still recognised; no watermark is set
    because no row may be dropped for lateness.
    """
    tagged = lines.withColumn("_reason", order_line_rejection())
    clean = tagged.where(F.col("_reason").isNull()).drop("_reason").dropDuplicates(["id"])
    rejected = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return clean, rejected


def ingest_order_items(spark: SparkSession, landing: str, paths: StreamPaths) -> DataFrame:
    """Appends each new valid line id once to the clean table; quarantines the rest.

    Both outputs are file sinks, whose commit log makes each micro-batch's
    files visible exactly once, including after a restart.
    """
    clean, rejected = clean_order_lines(stream_table(spark, landing, "order_items"))
    run_available(
        clean.writeStream.format("parquet").outputMode("append"),
        paths.checkpoint("clean"),
        paths.table("order_items"),
    )
    run_available(
        rejected.writeStream.format("parquet").outputMode("append"),
        paths.checkpoint("quarantine"),
        paths.table("quarantine"),
    )
    return spark.read.schema(ORDER_ITEMS).parquet(paths.table("order_items"))


def stream_order_items_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingests the order lines arriving in ``folder``; returns the clean table."""
    return ingest_order_items(spark, folder, StreamPaths(spark, "stream_order_items_ingest", folder))


def merge_feed(
    spark: SparkSession, lines: DataFrame, landing: str, paths: StreamPaths
) -> DataFrame:
    """Merges each micro-batch of the change feed into the order-line table.

    First ``lines`` go in as the oldest version of each line, so that new ones
    appear and none replaces a change. Each batch upserts the buckets in which it
    has news, keeping per id the change of greatest ``(updated_at, change_id)``,
    so a late change never overwrites a newer one and a replayed batch
    changes nothing.
    """
    target, quarantine = paths.table("order_lines"), paths.table("quarantine")
    feed = stream_table(spark, landing, "order_item_updates")
    apply_changes_to_table(spark, target, lines, spark.createDataFrame([], feed.schema), quarantine)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.persist()
        apply_changes_to_table(spark, target, None, batch, quarantine)
        batch.unpersist()

    run_available(feed.writeStream.foreachBatch(merge), paths.checkpoint("merge"))
    return writes.read_keyed(spark, target).select(*ORDER_LINE_COLUMNS)


def stream_order_item_updates_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merges the change feed arriving in ``folder`` into the order lines."""
    paths = StreamPaths(spark, "stream_order_item_updates_merge", folder)
    lines = read_table(spark, folder, "order_items")
    return merge_feed(spark, lines, folder, paths)
