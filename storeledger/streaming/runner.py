"""Starting a stream to the end of its available input."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from storeledger.sources.storage import job_dir


class StreamPaths:
    """Checkpoint and output folders of one streaming job over one source."""

    def __init__(self, spark: SparkSession, job: str, source: str):
        self.base = job_dir(spark, job, source)

    def checkpoint(self, name: str = "main") -> str:
        return os.path.join(self.base, "checkpoints", name)

    def table(self, name: str) -> str:
        return os.path.join(self.base, "tables", name)


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Runs ``writer`` over all available input, then stops."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = w.start(path) if path is not None else w.start()
    query.awaitTermination()


def complete_to_table(
    aggregated: DataFrame,
    finish: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    table: str,
) -> None:
    """Keeps ``table`` equal to ``finish`` of the full aggregate.

    In complete mode each micro-batch carries every group, so the batch
    replaces the table; a replayed batch writes the same rows. Suited to
    results bounded by calendar and category, not by data volume.
    """

    def write(batch: DataFrame, _batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(table)

    run_available(aggregated.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
