"""Mixing sources to target weights by hash thresholds.

Every document has a fixed place between 0 and 2**64, the hash of its id. A
source gives all documents below its threshold, so a larger budget only ever
adds documents. Thresholds come from histograms of words per hash bucket; only
the bucket that holds the border is split further, and nothing is sorted.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.tables import stored

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
# Each histogram splits a bucket into 2**16; four of them tell all ids apart.
_BITS = 16
_log = logging.getLogger(__name__)


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; null: 0.

    Each word becomes one letter, whose string is then measured: ``regexp_count``
    would hold all words of a text as strings of their own.
    """
    letters = F.regexp_replace(text, r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x")
    return F.coalesce(F.length(F.ltrim(letters, F.lit(" \t\n\v\f\r"))), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words each source should give: ``source``, ``source_size``, ``target``.

    Sources in code point order (null last) weigh 1, 2, 3 and so on in turn and
    share the total. No target exceeds ``MAX_REPEATS`` times its source; what
    is cut off goes to the others by weight. The windows run over one row per
    source, not over documents.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, WEIGHTS))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("turn", (F.row_number().over(in_order) - 1) % len(WEIGHTS))
        .withColumn("weight", F.get(cycle, F.col("turn")))
        .withColumn("most", F.col("source_size") * MAX_REPEATS)
    )
    # Sources fill up in order of cap over weight. The share per unit of weight
    # that is left before each of them peaks at the first that doesn't fill up.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("most").over(before), F.lit(0))
    heft = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sources.withColumn("share", left / heft)
        .withColumn("share", F.max("share").over(all_rows))
        .select(
            "source",
            "source_size",
            F.least(F.col("weight") * F.col("share"), F.col("most").cast("double")).alias("target"),
        )
    )


def _bucket(level: int) -> Column:
    return F.shiftrightunsigned("place", 64 - _BITS * (level + 1))


def _thresholds(places: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the place of its border document and the words still due there."""
    same = F.col("source").eqNullSafe(F.col("of"))
    borders = targets.select(
        F.col("source").alias("of"), "source_size", "target", "copies", "due"
    ).withColumn("border", F.lit(0).cast("long"))
    for level in range(64 // _BITS):
        inside = F.lit(True) if level == 0 else _bucket(level - 1) == F.col("border")
        histogram = (
            places.join(borders.filter("due > 0"), same & inside)
            .groupBy("of", _bucket(level).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.first("due").alias("due"))
        )
        running = Window.partitionBy("of").orderBy("bucket")
        found = (
            histogram.withColumn("upto", F.sum("words").over(running))
            .filter("upto >= due and upto - words < due")
            .select(
                F.col("of").alias("source"),
                F.col("bucket").alias("found"),
                (F.col("due") - F.col("upto") + F.col("words")).alias("rest"),
            )
        )
        borders = stored(
            borders.join(found, same, "left").select(
                "of",
                "source_size",
                "target",
                "copies",
                F.coalesce("rest", "due").alias("due"),
                F.coalesce("found", "border").alias("border"),
            ),
            "borders",
        )
    return borders


def _place(doc_id: str) -> Column:
    return F.xxhash64(F.coalesce(doc_id, F.lit(-1)).cast("long"))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``place``, kept on storage."""
    size = word_count("text").alias("size")
    return stored(docs.select("doc_id", "source", size, _place("doc_id").alias("place")), "places")


def source_borders(places: DataFrame) -> DataFrame:
    """One row per source: its target, whole copies, border and words due there."""
    targets = source_targets(places)
    whole = F.floor(F.round("target") / F.greatest("source_size", F.lit(1)))
    targets = targets.withColumn("copies", whole).withColumn(
        "due", F.round("target").cast("long") - F.col("copies") * F.col("source_size")
    )
    return _thresholds(places, stored(targets, "targets"))


def with_share(docs: DataFrame, borders: DataFrame) -> DataFrame:
    """``docs`` with a struct ``share``: how much of each document the mix takes.

    ``docs`` needs ``doc_id``, ``source`` and ``size``. The fields of ``share``
    are ``source_size`` and ``target`` (of the source), ``copies`` (whole copies
    taken) and ``cut_words`` (words from the start of one more copy). At most
    one document per source is cut, the one at its border, so that the source
    meets its target to the word. A target above a source's size takes every
    document once or twice before the threshold decides on another copy. Empty
    texts have size 0; rows that repeat an id are treated alike. Reruns choose
    the same documents.
    """
    # Places are unsigned: flipping the top bit makes signed comparison agree.
    lowest = F.lit(-(2**63))
    place = _place("doc_id")
    due, border = F.col("due"), F.col("border")
    ahead = (due > 0) & (place.bitwiseXOR(lowest) < border.bitwiseXOR(lowest))
    at_border = (due > 0) & (place == border)
    cut = F.when(at_border, F.least(due, "size")).otherwise(F.lit(0)).cast("long")
    share = F.struct(
        "source_size",
        "target",
        (F.col("copies") + F.when(ahead, 1).otherwise(0)).alias("copies"),
        cut.alias("cut_words"),
    )
    joined = docs.join(borders, F.col("source").eqNullSafe(F.col("of")))
    return joined.select(*docs.columns, share.alias("share"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document, in words.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``,
    ``cut_words`` and ``taken`` (all words taken, repeats counted).
    """
    places = measured(docs)
    shared = with_share(places, source_borders(places))
    taken = F.col("copies") * F.col("size") + F.col("cut_words")
    return shared.select("doc_id", "size", "share.*").withColumn("taken", taken)


def _taken_whole(words_due: Column, size: Column) -> Column:
    """Whether all of a border document is nearer to the words due than none of it."""
    return 2 * words_due > size


def target_gaps(places: DataFrame, borders: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``gap``: words that whole documents leave missing
    from a source's target, below zero if they exceed it."""
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("place") == F.col("border"))
    taken = F.when(_taken_whole(F.col("due"), F.col("size")), F.col("size")).otherwise(0)
    return (
        borders.filter("due > 0")
        .join(places, same)
        .groupBy(F.col("of").alias("source"))
        .agg(F.first("target").alias("target"), (F.first("due") - F.sum(taken)).alias("gap"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated or left out as it asks.

    Documents stay whole. The one at a source's border is taken if that brings the
    source nearer to its target; the log says how many words then remain.
    """
    places = measured(docs)
    borders = source_borders(places)
    gaps = target_gaps(places, borders).agg(
        F.count("*").alias("sources"),
        F.sum(F.greatest("gap", F.lit(0))).alias("missing"),
        F.sum(F.greatest(-F.col("gap"), F.lit(0))).alias("over"),
    )
    left = gaps.first()
    _log.info(
        "Whole documents leave %d sources off their targets: %d words missing, %d too many",
        left.sources,
        left.missing or 0,
        left.over or 0,
    )
    rows = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct("*").alias("row"))
    shared = with_share(rows, borders)
    whole = _taken_whole(F.col("share.cut_words"), F.col("size"))
    copies = (F.col("share.copies") + F.when(whole, 1).otherwise(0)).cast("int")
    return shared.select(F.explode(F.array_repeat("row", copies)).alias("row")).select("row.*")
