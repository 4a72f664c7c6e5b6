"""Finding benchmark passages in training documents, even with words replaced.

A seed is the hash of some words of an eight-word span; the mask says which.
Replacing a word outside the mask leaves the seed alone, so two masks find
passages that have no unbroken run of equal words. Seeds of documents and
benchmark are joined, and at every hit document and item are laid over each other
and compared word by word.
Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm.tables import stored

SPAN = 8
MASKS = ((0, 1, 3, 6, 7), (0, 2, 4, 5, 7))
# Any so many consecutive words of a benchmark item are a passage, so that a long
# item is found when only a part of it was copied.
PASSAGE_WORDS = 20
MIN_PERCENT = 80
# Shorter copies count from this many words in a row; seeds find all of them.
MIN_RUN = SPAN
# Seeds of the benchmark up to which every executor gets a copy (about 100 MB);
# a larger benchmark is joined by shuffling.
MAX_BROADCAST_SEEDS = 2_000_000


def hashed_words(text: str) -> Column:
    """Hashes of a text's words: runs of letters, marks and digits, lower-cased."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    words = F.coalesce(words, F.array().cast("array<string>"))
    return F.transform(words, lambda word: F.xxhash64(word))


def seeds(words: str) -> Column:
    """Per position of an array of hashed words, one seed for each mask."""

    def at(position: Column) -> Column:
        return F.array(
            *[
                F.xxhash64(F.lit(i), *[F.get(words, position + offset) for offset in mask])
                for i, mask in enumerate(MASKS)
            ]
        )

    last = F.size(words) - SPAN
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), at))


def items(benchmark: DataFrame) -> DataFrame:
    """``(content, item_id, words)``; items with equal words have equal ``content``."""
    return (
        benchmark.select("item_id", hashed_words("text").alias("words"))
        .filter(F.size("words") >= SPAN)
        .select(F.xxhash64("words").alias("content"), "item_id", "words")
    )


def _seed_rows(rows: DataFrame, key: str, place: str) -> DataFrame:
    by_position = rows.select(key, F.posexplode(seeds("words")).alias(place, "both"))
    return by_position.select(key, place, F.explode("both").alias("seed"))


def best_passage(own: Column, item: Column, shift: Column) -> Column:
    """Struct ``(equal, matched_percent, passage_words)`` of the passage of ``item``
    that ``own`` repeats best from position ``shift`` on, or null without any."""
    size = F.size(item)
    differing = F.filter(
        F.sequence(F.lit(0), size - 1),
        lambda i: ~F.get(own, shift + i).eqNullSafe(F.get(item, i)),
    )
    breaks = F.concat(F.array(F.lit(-1)), differing, F.array(size))
    # The one-element array has the breaks computed once for all their uses.
    return F.get(F.transform(F.array(breaks), lambda at: _between(at, size)), F.lit(0))


def _between(breaks: Column, size: Column) -> Column:
    """The best passage, given the positions of differing words and both ends."""

    def longest(replaced: int) -> Column:
        """Most consecutive words of which no more than ``replaced`` differ."""
        last = F.greatest(F.size(breaks) - replaced - 2, F.lit(0))
        return F.array_max(
            F.transform(
                F.sequence(F.lit(0), last),
                lambda i: F.get(breaks, i + replaced + 1) - F.get(breaks, i) - 1,
            )
        )

    def passage(equal: Column, words: Column) -> Column:
        return F.struct(
            equal.alias("equal"),
            (100 * equal / words).alias("matched_percent"),
            words.alias("passage_words"),
        )

    words = F.least(size, F.lit(PASSAGE_WORDS))
    most_replaced = PASSAGE_WORDS * (100 - MIN_PERCENT) // 100
    whole = [
        F.when(
            (100 * (words - replaced) >= MIN_PERCENT * words) & (longest(replaced) >= words),
            passage(words - replaced, words),
        )
        for replaced in range(most_replaced + 1)
    ]
    run = longest(0)
    return F.coalesce(*whole, F.when(run >= MIN_RUN, passage(run, run)))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark passage: ``doc_id``, ``item_id``,
    ``matched_percent`` and ``passage_words`` of the passage with most equal words.

    A passage is any 20 consecutive words of an item (or all of a shorter one); it
    counts if at least 80 % of its words stand in the document in the same
    order and distance. Of shorter copies those count that have eight or more
    words in a row; ``passage_words`` is then the length of the run. Items of
    fewer than eight words are too short to be told from chance and are not
    searched, nor are null and empty texts. Repeated documents or items give one
    row per pair of ids.
    """
    parts = stored(items(benchmark), "items")
    wanted = stored(
        _seed_rows(parts.dropDuplicates(["content"]), "content", "at").distinct(), "seeds"
    )
    if wanted.count() <= MAX_BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)
    found = _seed_rows(docs.select("doc_id", hashed_words("text").alias("words")), "doc_id", "here")
    hits = stored(
        found.join(wanted, "seed")
        .select("doc_id", "content", (F.col("here") - F.col("at")).alias("shift"))
        .distinct(),
        "hits",
    )
    texts = docs.select("doc_id", "text").join(hits.select("doc_id").distinct(), "doc_id")
    texts = texts.select("doc_id", hashed_words("text").alias("own"))
    best = best_passage(F.col("own"), F.col("words"), F.col("shift"))
    return (
        hits.join(parts, "content")
        .join(texts, "doc_id")
        .select("doc_id", "item_id", best.alias("best"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("best").alias("best"))
        .filter("best is not null")
        .select("doc_id", "item_id", "best.matched_percent", "best.passage_words")
    )
