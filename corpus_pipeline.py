"""From raw documents to token files: the corpus pipeline.

Each stage takes the documents that the one before kept. ``run`` writes every
stage's result to shared storage before the next begins, so a failed run can be
looked into and no stage computes another's work again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm import decontamination, mixing, near_duplicates, quality, token_files
from storeledger.llm.jobs import tokenizer_file
from storeledger.llm.tables import read, scratch_path, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates, the one with the smallest id.

    Rows are told apart by numbers of their own, so that rows that repeat an id or
    have none are compared like all others.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    numbered = stored(numbered, "numbered")
    groups = near_duplicates.near_duplicates(numbered.select(F.col("row").alias("doc_id"), "doc.text"))
    members = numbered.select("row", "doc.doc_id").join(
        groups.select(F.col("doc_id").alias("row"), "component_id"), "row"
    )
    members = stored(members, "members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    firsts = members.groupBy("component_id").agg(first.alias("first"), F.count("*").alias("size"))
    firsts = stored(firsts.filter("size > 1").select("component_id", "first.row"), "firsts")
    copies = members.join(firsts.withColumnRenamed("row", "kept_row"), "component_id")
    copies = stored(copies.filter("row <> kept_row").select("row"), "copies")
    return numbered.join(copies, "row", "left_anti").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    leaks = decontamination.contaminated(docs, read(spark, sf_dir, "benchmark"))
    leaks = stored(leaks.select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their weights."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix; returns where each document lies in them."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(docs, tokenizer_file(), path)
    return token_files.token_index(spark, path)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_by_weight),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
