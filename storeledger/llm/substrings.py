"""Removing long word sequences that occur earlier in the corpus.

Texts are recompressed: runs of one word and then, in a few passes, pairs of
neighbours are replaced by new symbols. A new symbol's name is a hash of its
parts, so all tasks give the same name to the same words without exchanging a
dictionary, and equal passages get equal symbols inside, whatever surrounds
them. Each text is cut into stretches by the longest symbol at hand. One shuffle
of the stretches settles the inside of repeated passages; only where passages
begin and end are single windows compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.tables import stored
from storeledger.llm.words import (
    in_chunks,
    joined,
    map_rows,
    map_to_arrays,
    mixed,
    utf8,
    window_hashes,
    word_hashes,
    words_in_a_row,
)

WINDOW_WORDS = 20
PASSES = 3
_SIDE = np.uint64(0xA24BAED4963EE407)
_STRETCH = "name long, stretch long, doc_id long, start int, length int"


def symbols(words: np.ndarray, passes: int = PASSES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranks of the symbols after some passes, and the word ranges
    ``[low, high)`` that determine them.

    Longer symbols have smaller ranks, since they are rarer. A symbol that a
    neighbour could have changed is determined by that neighbour as well. The
    first and last word must be separators.
    """
    first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
    after = np.append(first[1:], len(words))
    size = after - first
    names = np.where(size > 1, joined(words[first], size.astype(np.uint64)), words[first])
    low, high = np.maximum(first - 1, 0), np.minimum(after + 1, len(words))
    for step in range(passes):
        # Half of all names open a pair and the others close one, anew in each
        # pass; pairs can't overlap, so no order of replacement matters.
        opens = (mixed(names ^ (_SIDE + np.uint64(step))) & np.uint64(1)).astype(bool)
        pair = np.append(opens[:-1] & ~opens[1:], False)
        first = np.flatnonzero(~np.append(False, pair[:-1]))
        after = np.minimum(first + 1, len(names) - 1)
        before = np.maximum(first - 1, 0)
        paired, opening = pair[first], opens[first]
        low = np.where(paired | opening, low[first], low[before])
        high = np.where(opening, high[after], high[first])
        names = np.where(paired, joined(names[first], names[after]), names[first])
        size = size[first] + np.where(paired, size[after], 0)
    shortness = (31 - np.minimum(size, 31)).astype(np.uint64)
    return (shortness << np.uint64(59)) | (mixed(names) >> np.uint64(5)), low, high


def anchors(words: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """The first-ranked symbol that each window alone determines, so that equal
    windows have equal anchors; a window without any is its own anchor."""
    ranks, low, high = symbols(words)
    start = np.arange(len(windows))
    begin = np.searchsorted(low, start)
    end = np.searchsorted(high, start + length, side="right")
    best = np.where(end > begin, ranks[np.minimum(begin, len(ranks) - 1)], windows)
    for step in range(1, int((end - begin).max(initial=0))):
        at = np.minimum(begin + step, len(ranks) - 1)
        best = np.where(begin + step < end, np.minimum(best, ranks[at]), best)
    return best


def stretches(texts: list[bytes | None], length: int) -> tuple[np.ndarray, ...]:
    """Consecutive windows with one anchor: anchor, hash of all their words,
    number of the text, first window and how many windows (``length`` at most)."""
    words, edges = words_in_a_row(texts)
    windows = window_hashes(words, length)
    if not len(windows):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    anchor = anchors(words, windows, length)
    passed = np.zeros(len(words), np.int64)
    passed[edges] = 1
    passed = np.cumsum(passed)
    start = np.arange(len(windows))
    whole = passed[start + length - 1] == np.append(0, passed)[start]
    change = np.append(True, (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]))
    run = np.maximum.accumulate(np.where(change, start, 0))
    first = np.flatnonzero((start - run) % length == 0)
    count = np.diff(np.append(first, len(windows)))
    first, count = first[whole[first]], count[whole[first]]
    # First and last window together cover all words in between.
    content = joined(joined(windows[first], windows[first + count - 1]), count.astype(np.uint64))
    text = np.searchsorted(edges, first, side="right") - 1
    return anchor[first].view(np.int64), content.view(np.int64), text, first - edges[text] - 1, count


def _stretch_rows(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, 1):
            name, content, text, start, count = stretches(batch.column(1).to_pylist(), length)
            ids = batch.column(0).take(pa.array(text))
            numbers = [pa.array(values.astype(np.int32)) for values in (start, count)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(name), pa.array(content), ids, *numbers],
                names=["name", "stretch", "doc_id", "start", "length"],
            )

    return texts.mapInArrow(run, _STRETCH)


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """``(doc_id, repeats)``: ranges ``(start, length)`` of windows whose words
    also stand in a document of smaller id.

    Groups are only reduced to smallest and largest values before they are
    joined, so a passage found in a third of all documents never has to pass
    through one task.
    """
    rows = stored(_stretch_rows(texts.filter("doc_id is not null"), length), "stretches")
    shared = (
        rows.groupBy("name")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            (F.min("stretch") == F.max("stretch")).alias("same"),
        )
        .filter("first_id < last_id")
        .select("name", "first_id", "same")
    )
    # One stretch wherever its name occurs: repeated as a whole. Otherwise
    # passages differ somewhere around the name, and windows are compared.
    place = F.struct("start", "length")
    places = stored(
        rows.join(shared, "name")
        .filter("not same or first_id < doc_id")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(F.col("same"), place)).alias("settled"),
            F.collect_list(F.when(~F.col("same"), place)).alias("open"),
        ),
        "places",
    )

    def windows_of(doc_id: int, text: bytes | None, open_places: list[dict] | None):
        if not open_places:
            return None
        windows = window_hashes(word_hashes((text or b"").split()), length)
        starts = np.concatenate([np.arange(p["length"]) + p["start"] for p in open_places])
        ids = np.full(len(starts), doc_id)
        return windows[starts].view(np.int64), ids, starts.astype(np.int32)

    # A left join like the one that applies the result: both then read the same
    # shuffled texts.
    windows = map_to_arrays(
        texts.join(places.select("doc_id", "open"), "doc_id", "left").select("doc_id", "text", "open"),
        "window long, doc_id long, start int",
        windows_of,
    )
    firsts = windows.groupBy("window").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    later = (
        windows.join(firsts.filter("first_id < last_id").drop("last_id"), "window")
        .filter("first_id < doc_id")
        .select("doc_id", "start", F.lit(1).alias("length"))
    )
    settled = places.select("doc_id", F.inline("settled"))
    return settled.union(later).groupBy("doc_id").agg(F.collect_list(place).alias("repeats"))


def _seen_before(windows: np.ndarray) -> np.ndarray:
    """Positions of windows that also start earlier in the same text."""
    again = np.ones(len(windows), bool)
    again[np.unique(windows, return_index=True)[1]] = False
    return np.flatnonzero(again)


def remove_repeats(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word inside a window of ``length`` words that also starts
    earlier in the corpus; the first occurrence of a passage stays.

    Earlier means a smaller id, or a smaller position in the same document.
    Returns ``doc_id``, ``n_words``, ``n_removed``, the kept ``text`` (words
    joined by single spaces, UTF-8 bytes) and its ``kept_sha256``. Windows are
    judged on the texts as given. Null, empty and short texts lose nothing.
    ``doc_id`` should be unique: rows that repeat an id don't count as earlier
    than each other, and rows without one only lose what they repeat themselves.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text"))
    repeats = repeated_windows(texts, length)

    def rows_of(doc_id: int | None, text: bytes | None, repeats: list[dict] | None) -> Iterator[tuple]:
        words = (text or b"").split()
        kept = words
        own = _seen_before(window_hashes(word_hashes(words), length))
        if len(own) or repeats:
            steps = np.zeros(len(words) + 1, np.int64)
            steps[own] += 1
            steps[own + length] -= 1
            for place in repeats or []:
                steps[place["start"]] += 1
                steps[place["start"] + place["length"] - 1 + length] -= 1
            kept = [words[i] for i in np.flatnonzero(np.cumsum(steps)[:-1] == 0)]
        left = b" ".join(kept)
        yield doc_id, len(words), len(words) - len(kept), left, hashlib.sha256(left).hexdigest()

    schema = "doc_id long, n_words long, n_removed long, text binary, kept_sha256 string"
    both = texts.join(repeats, "doc_id", "left").select("doc_id", "text", "repeats")
    return map_rows(both, schema, rows_of)
