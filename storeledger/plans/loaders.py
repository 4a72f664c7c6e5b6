"""Cleaning loaders: raw order-line and stock files to clean tables.

Files are read with the declared schema, never an inferred one. Rows that
cannot be placed in a report are written to a quarantine table with the
reason; every other row is kept exactly as it arrived. Copies (rows sharing
an id) collapse to one row per id. Both outputs are overwritten by a rerun,
and a stopped run leaves either the previous committed table or none, so
running again always yields the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.plans import writes
from storeledger.sources import read_table
from storeledger.sources.schema import TABLE_SCHEMAS
from storeledger.sources.storage import job_dir


def order_line_rejection() -> Column:
    """Why an order line cannot be placed (NULL when it is valid)."""
    status, created = F.col("status").isNull(), F.col("created_at").isNull()
    return (
        F.when(status & created, "no_status_and_no_created_at")
        .when(status, "no_status")
        .when(created, "no_created_at")
    )


def stock_unit_rejection() -> Column:
    return F.when(F.col("created_at").isNull(), "no_created_at")


def split_valid(raw: DataFrame, rejection: Column) -> tuple[DataFrame, DataFrame]:
    """(valid rows, one row per copy, with all columns; rejected rows with ``reason``)."""
    tagged = raw.withColumn("_reason", rejection)
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason").dropDuplicates(["id"])
    rejected = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, rejected


def load_table(
    spark: SparkSession, folder: str, name: str, rejection: Column, out: str
) -> DataFrame:
    raw = read_table(spark, folder, name)
    valid, rejected = split_valid(raw, rejection)
    writes.write_report(rejected, os.path.join(out, "quarantine"))
    clean_path = os.path.join(out, name)
    writes.write_report(valid, clean_path)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(clean_path)


def load_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Clean order-line table: valid rows, one per id."""
    out = job_dir(spark, "load_order_items", folder)
    return load_table(spark, folder, "order_items", order_line_rejection(), out)


def load_inventory_items(spark: SparkSession, folder: str) -> DataFrame:
    """Clean stock table: units with a receipt time, one per id."""
    out = job_dir(spark, "load_inventory_items", folder)
    return load_table(spark, folder, "inventory_items", stock_unit_rejection(), out)


# SQL statements (DuckDB) of the clean tables.

LOAD_ORDER_ITEMS_SQL = """
SELECT DISTINCT ON (id) * FROM order_items WHERE status IS NOT NULL AND created_at IS NOT NULL
"""

LOAD_INVENTORY_ITEMS_SQL = """
SELECT DISTINCT ON (id) * FROM inventory_items WHERE created_at IS NOT NULL
"""
