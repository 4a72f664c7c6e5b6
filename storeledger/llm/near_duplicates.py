"""Near-duplicate documents by SuperMinHash signatures and verified links.

A document is the set of its five-word shingles. Every shingle visits the
slots of the signature in its own random order and leaves rank plus a random
fraction, so one pass fills all slots with correlated ranks. That varies less
than independent hashes do, and the pass ends as soon as no later rank can win.
Documents that agree on a band of slots are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.components import component_roots
from storeledger.llm.tables import stored
from storeledger.llm.words import map_rows, map_to_arrays, mixed, utf8, window_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
SLOTS = 252
# Part of the pairs at the wanted similarity that may agree on no band at all.
# At 80 % that gives 42 bands of 6 slots, which miss three pairs in a million,
# at 85 % 36 bands of 7, which miss one.
MAX_MISSED = 5e-6
_RANKS = np.arange(1, SLOTS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_SLOT = np.uint64(0xD1B54A32D192ED03)


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles of a lower-cased text.

    A text of one to four words is one shingle; one without words has none.
    """
    words = word_hashes((text or b"").lower().split())
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def signature(elements: np.ndarray) -> np.ndarray:
    """SuperMinHash signature of a non-empty set of hashed elements."""
    least = np.full(SLOTS, np.inf)
    row = np.arange(len(elements))
    order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(elements), 1))
    for rank in range(SLOTS):
        if least.max() < rank:
            break
        draw = mixed(elements + _RANKS[rank])
        swap = rank + (mixed(draw ^ _SLOT) % np.uint64(SLOTS - rank)).astype(np.int64)
        slot = order[row, swap]
        order[row, swap] = order[:, rank]
        np.minimum.at(least, slot, rank + (draw >> np.uint64(11)) * 2.0**-53)
    return least


def band_rows(similar_percent: int) -> int:
    """Slots per band: as many as still find pairs of this similarity."""
    for rows in range(SLOTS, 0, -1):
        if (1 - (similar_percent / 100) ** rows) ** (SLOTS // rows) <= MAX_MISSED:
            return rows
    raise ValueError(f"{SLOTS} slots can't find pairs that share only {similar_percent} %")


def set_profiles(docs: DataFrame, similar_percent: int) -> DataFrame:
    """Per document the size and 128-bit name of its set, and its band hashes."""
    rows = band_rows(similar_percent)
    bands_end = SLOTS // rows * rows

    def rows_of(text: bytes | None, doc_id: int | None) -> Iterator[tuple]:
        own = shingles(text)
        if not len(own):
            yield doc_id, 0, None, None
            return
        slots = signature(own)[:bands_end].reshape(-1, rows)
        bands = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) for i, band in enumerate(slots)]
        bands = np.array(bands, np.uint64).view(np.int64)
        yield doc_id, len(own), xxhash.xxh3_128_digest(own.tobytes()), bands

    schema = "doc_id long, n_shingles long, set_name binary, bands array<long>"
    return map_rows(docs.select(utf8("text"), "doc_id"), schema, rows_of)


def verified_links(pairs: DataFrame, texts: DataFrame, similar_percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""

    def rows_of(a: int, b: int, text_a: bytes, text_b: bytes) -> Iterator[tuple]:
        one, two = shingles(text_a), shingles(text_b)
        common = len(np.intersect1d(one, two, assume_unique=True))
        if 100 * common >= similar_percent * (len(one) + len(two) - common):
            yield a, b

    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return map_rows(both.select("a", "b", "text_a", "text_b"), "a long, b long", rows_of)


def _apart(banded: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows of ``banded`` in bands whose members aren't all in one group yet,
    with the ``root`` of each member's group."""
    rooted = banded.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        *banded.columns, F.coalesce("root", "doc_id").alias("root")
    )
    bands = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    return rooted.join(bands.filter("low < high").select("band"), "band")


def _elements(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``(element, doc_id)`` for the shingles of ``docs``, which holds ids once or more."""

    def elements(doc_id: int, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        own = shingles(text)
        return own.view(np.int64), np.full(len(own), doc_id)

    members = texts.join(docs.select("doc_id").distinct(), "doc_id").select("doc_id", "text")
    return map_to_arrays(members, "element long, doc_id long", elements)


def _with_common(banded: DataFrame, texts: DataFrame) -> DataFrame:
    """``banded`` with ``common``: how many shingles of a document occur in any
    other document of ``banded``. It can't share more with any of them."""
    found = _elements(banded, texts)
    lonely = found.groupBy("element").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")
    )
    lonely = lonely.filter("doc_id = last_id").groupBy("doc_id").agg(F.count("*").alias("alone"))
    rows = banded.join(lonely, "doc_id", "left")
    return rows.select(*banded.columns, (F.col("size") - F.coalesce("alone", F.lit(0))).alias("common"))


def _can_match(similar_percent: int, common: str, size: str, other_size: str) -> str:
    """SQL: whether sets of these sizes with ``common`` shared elements are similar."""
    return f"100 * {common} >= {similar_percent} * ({size} + {other_size} - {common})"


def _rarest_shared(docs: DataFrame, texts: DataFrame, can_match: Callable[..., str]) -> DataFrame:
    """The shingles by which a document of ``docs`` must meet any other that is similar.

    All documents order the shingles that others have too from the rarest on, and
    ``rest`` counts those from one to the end. Two documents share no more than the
    ``rest`` of the first shingle they have in common, so late ones needn't be looked at:
    what the many copies of one text share brings none of them together.
    """
    found = stored(_elements(docs, texts), "elements")
    often = found.groupBy("element").agg(F.count("*").alias("often")).filter("often > 1")
    from_last = Window.partitionBy("doc_id").orderBy(F.desc("often"), "element")
    rest = found.join(often, "element").withColumn("rest", F.row_number().over(from_last))
    return (
        rest.join(docs, "doc_id")
        .filter(can_match("rest", "size", "rest"))
        .select("element", "doc_id", "size", "root", "rest")
    )


def near_duplicates(docs: DataFrame, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents whose shingle sets overlap by ``similar_percent`` or more,
    directly or through others.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id of the
    group) and ``kept`` (whether the document is that one). Null and empty
    texts stand alone. Equal sets count once from the start, so a group of
    exact copies costs no comparisons. Repeated rows of one id get the same
    result; rows without an id join groups but never link others.

    Within a band, members are first compared with its smallest member, then
    those still apart with its most typical one (fewest shingles that nobody
    shares). Pairs are formed only of what is left after that, shares enough shingles
    with others to be similar to anything at all, and meets in one of its rarest.
    """
    can_match = partial(_can_match, similar_percent)
    profiles = stored(set_profiles(docs, similar_percent), "profiles")
    firsts = profiles.groupBy("set_name").agg(F.min("doc_id").alias("first_id"))
    named = profiles.join(firsts.filter("set_name is not null"), "set_name", "left")
    distinct_sets = named.filter("doc_id = first_id").dropDuplicates(["doc_id"])
    banded = distinct_sets.select(
        "doc_id", F.col("n_shingles").alias("size"), F.explode("bands").alias("band")
    )
    leads = banded.groupBy("band").agg(
        F.min(F.struct("doc_id", "size")).alias("lead"), F.count("*").alias("members")
    )
    shared = stored(banded.join(leads.filter("members > 1").drop("members"), "band"), "bands")
    tried = (
        shared.filter("doc_id <> lead.doc_id")
        .filter(can_match("least(size, lead.size)", "size", "lead.size"))
        .select(F.col("lead.doc_id").alias("a"), F.col("doc_id").alias("b"))
        .distinct()
    )
    members = shared.select("doc_id").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text"))
    texts = stored(texts.join(members, "doc_id"), "texts").dropDuplicates(["doc_id"])
    roots = component_roots(stored(verified_links(tried, texts, similar_percent), "links"))

    left = stored(_apart(shared.drop("lead"), roots), "apart")
    left = stored(_with_common(left.drop("root"), texts), "apart")
    typical = left.groupBy("band").agg(
        F.min("size").alias("smallest"),
        F.min(F.struct((F.col("size") - F.col("common")).alias("alone"), "doc_id", "size")).alias("typical"),
    )
    left = left.join(typical, "band")
    left = left.filter(can_match("common", "size", "greatest(smallest, common)"))
    pairs = (
        left.filter("doc_id <> typical.doc_id")
        .filter(can_match("least(common, typical.size)", "size", "typical.size"))
        .select(F.least("doc_id", "typical.doc_id").alias("a"), F.greatest("doc_id", "typical.doc_id").alias("b"))
        .distinct()
        .join(tried, ["a", "b"], "left_anti")
    )
    roots = _linked(roots, stored(verified_links(pairs, texts, similar_percent), "links"))

    left = _apart(left.select("band", "doc_id", "size"), roots)
    own_bands = stored(left.groupBy("doc_id", "size", "root").agg(F.collect_set("band").alias("bands")), "apart")
    rare = stored(_rarest_shared(own_bands.select("doc_id", "size", "root"), texts, can_match), "rare")
    others = rare.toDF("element", "b", "other_size", "other_root", "other_rest")
    pairs = (
        rare.join(others, "element")
        .filter("root < other_root")
        .filter(can_match("least(rest, other_rest)", "size", "other_size"))
        .select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b"))
        .distinct()
        .join(own_bands.select(F.col("doc_id").alias("a"), F.col("bands").alias("bands_a")), "a")
        .join(own_bands.select(F.col("doc_id").alias("b"), F.col("bands").alias("bands_b")), "b")
        .filter(F.arrays_overlap("bands_a", "bands_b"))
        .select("a", "b")
    )
    roots = _linked(roots, stored(verified_links(pairs, texts, similar_percent), "links"))

    component = F.coalesce("root", "first_id", "doc_id")
    return named.join(roots, F.col("first_id") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def _linked(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after groups that ``links`` connect have become one."""
    if links.isEmpty():
        return roots
    return component_roots(roots.toDF("a", "b").union(links))
