"""Ready-made jobs: each reads its tables from a folder and returns a result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm import (
    alignment,
    decontamination,
    lines,
    mixing,
    near_duplicates,
    quality,
    substrings,
    token_files,
    toxicity,
    urls,
    warc,
)
from storeledger.llm.tables import read, scratch_path

URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)
TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer's file, by default that of the token files, in the folder
    ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain passages of the benchmark, with the items."""
    return decontamination.contaminated(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near-duplicates, from 85 % of shared shingles."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), similar_percent=85)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the held-out quarter."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train_toxicity(docs, read(spark, folder, "labels").filter(~held_out))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    docs = read(spark, folder, "documents")
    return lines.without_lines(docs, lines.dropped_line_bitmaps(docs)).drop("text")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without 20-word passages that occur earlier in the corpus."""
    return substrings.remove_repeats(read(spark, folder, "documents")).drop("text")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by the rules above and the links between hosts."""
    return urls.judge_urls(read(spark, folder, "pages"), URL_RULES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes."""
    return mixing.mix_sources(read(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return quality.score_quality(read(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids and say where each lies in the files."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read(spark, folder, "documents"), tokenizer_file(), path)
    return token_files.token_index(spark, path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and say what the archives hold."""
    path = scratch_path(spark, "warc")
    warc.write_archives(read(spark, folder, "pages"), path)
    return warc.archive_index(spark, path)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens of every document line up and go together."""
    files = map(tokenizer_file, ALIGNED_TOKENIZERS)
    return alignment.align_tokenizers(read(spark, folder, "documents"), *files)
