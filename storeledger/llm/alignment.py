"""How two tokenizers cut the same texts, and which of their tokens belong together.

Tokens of the two that share bytes of a text are linked. How often each pair of
ids is linked in the whole corpus is counted outside memory: pairs are dealt out
by their second id into parts, and every part of a batch of documents is a sorted,
zstd-compressed run of pairs with the documents that hold them. Merging the runs
of a part gives each pair's count, and, since one second id's pairs follow each
other, its highest. A second pass over the runs takes the counts back to the
documents. Runs are of bounded size, so no id is ever too common for one task.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from storeledger.llm.streams import map_cells, map_stream
from storeledger.llm.tables import stored
from storeledger.llm.words import byte_letters, in_chunks, utf8

PARTS = 16
# Runs that one merge takes at most, about, and batches of documents that share a
# task when their counts come back.
WAYS = 128
RUNS_PER_TASK = 16
_WORDS_AT_ONCE = 500
# How the byte-level tokenizer cuts a text before it merges bytes.
_WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A pair's code: its part, second id and first id, so that codes sort in that order.
_PART, _ID = 48, 24
# A single space between other characters: both tokenizers begin a token there.
_BORDER = re.compile(r"(?<=\S) (?=\S)")
_ROWS = (
    "batch long, doc int, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
    "groups_sha256 string, part int, counts binary, run binary"
)


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers as one zstd frame, stored byte plane by byte plane."""
    sizes = np.array([len(arrays), *map(len, arrays)], "<i8").tobytes()
    planes = (a.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes() for a in arrays)
    return zstandard.compress(b"".join([sizes, *planes]), 1)


def unpack(data: bytes) -> list[np.ndarray]:
    """The arrays of ``pack``."""
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    count = int(raw[:8].view("<i8")[0])
    ends = 8 * (1 + count + np.cumsum([0, *raw[8 : 8 * (1 + count)].view("<i8")]))
    pieces = (raw[a:b].reshape(8, -1).T for a, b in zip(ends, ends[1:], strict=False))
    return [np.ascontiguousarray(piece).view("<i8").ravel() for piece in pieces]


class Aligner:
    """Tokenizes texts with a byte-level BPE (A), whose ids follow the order of its
    merges, and a piece model (B).

    Both cut a text at single spaces, so each distinct word of a batch, with the
    space before it, is encoded and aligned once.
    """

    def __init__(self, byte_bpe: str, piece_model: bytes) -> None:
        letters = {letter: byte for byte, letter in byte_letters().items()}
        vocabulary = Tokenizer.from_str(byte_bpe).get_vocab(with_added_tokens=False)
        self._a_bytes = [b""] * (1 + max(vocabulary.values()))
        for token, number in vocabulary.items():
            self._a_bytes[number] = bytes(letters[letter] for letter in token)
        ranks = {token: number for number, token in enumerate(self._a_bytes) if token}
        self._a = Encoding("bytes", pat_str=_WORD, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [(i, self._b.id_to_piece(i)) for i in range(self._b.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for _, piece in pieces):
            raise ValueError("the piece model has pieces that go on after a space")
        self._b_bytes = [
            bytes([int(piece[1:-1], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in pieces
        ]
        self._a_sizes = np.array(list(map(len, self._a_bytes)))
        self._b_sizes = np.array(list(map(len, self._b_bytes)))
        self._names = np.array(list(map(str, range(max(len(self._a_bytes), len(pieces))))), object)

    def _encode(self, words: list[str], n_plain: int) -> tuple[np.ndarray, ...]:
        """Ids of both tokenizers for all words in a row, and the bytes of each word.

        Words that have other bytes in one of them get no ids and no bytes. The first
        ``n_plain`` neither begin nor end with white space, so that they can be encoded
        many at a time.
        """
        found = [(np.empty(0, np.int64),) * 3]
        for low in range(0, n_plain, _WORDS_AT_ONCE):
            found += self._encode_some(words[low : min(n_plain, low + _WORDS_AT_ONCE)])
        for word in words[n_plain:]:
            found += self._encode_some([word])
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def _encode_some(self, words: list[str]) -> list[tuple]:
        text = " ".join(words)
        a, b = self._a.encode_to_numpy(" " + text), self._b.encode(text)
        own = b" " + text.encode()
        bytes_a = b"".join(map(self._a_bytes.__getitem__, a.tolist()))
        if own == bytes_a == b"".join(map(self._b_bytes.__getitem__, b)):
            sizes = np.fromiter(map(len, map(str.encode, words)), np.int64, len(words)) + 1
            return [(a.astype(np.int64), np.array(b, np.int64), sizes)]
        if len(words) == 1:
            return [(np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(1, np.int64))]
        half = len(words) // 2
        return self._encode_some(words[:half]) + self._encode_some(words[half:])

    def align(self, texts: Sequence[bytes | None]) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and digest of each text, and the pairs linked in them.

        The arrays hold the codes of all pairs in order, and for each pair and text
        that has it, in order, ``pair * len(texts) + text`` and the number of links.
        """
        words: list[str] = []
        ends = [0]
        for text in texts:
            try:
                words.extend(_BORDER.split(text.decode()) if text else ())
            except UnicodeDecodeError:
                pass
            ends.append(len(words))
        distinct = list(set(words))
        odd = [word for word in distinct if word[0].isspace() or word[-1].isspace()]
        n_plain = len(distinct) - len(odd)
        distinct = [*set(distinct).difference(odd), *odd] if odd else distinct
        number = dict(zip(distinct, range(len(distinct)), strict=True))
        used = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        a, b, sizes = self._encode(distinct, n_plain)

        # Groups end where a token of A and one of B end at the same byte.
        end_a, end_b = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        last_a, last_b = np.isin(end_a, end_b), np.isin(end_b, end_a)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        n_words, word_ends = len(distinct), np.append(0, np.cumsum(sizes))
        upto_a = np.searchsorted(end_a, word_ends, side="right")
        upto_b = np.searchsorted(end_b, word_ends, side="right")
        n_groups = np.diff(np.append(0, np.cumsum(last_a))[upto_a])

        # In a group the ids of A stand before those of B.
        at_a = np.arange(len(a)) + np.append(0, np.flatnonzero(last_b) + 1)[group_a]
        at_b = np.arange(len(b)) + (np.flatnonzero(last_a) + 1)[group_b]
        text = np.empty((len(a) + len(b), 2), object)
        text[at_a, 0], text[at_b, 0] = self._names[a], self._names[b]
        text[at_a, 1], text[at_b, 1] = np.where(last_a, "|", ","), np.where(last_b, ";", ",")
        text, upto = text.ravel().tolist(), (2 * (upto_a + upto_b)).tolist()
        groups = ["".join(text[upto[i] : upto[i + 1]]) for i in range(n_words)]

        # Each token of A is linked with those of B from its first to its last byte.
        first = np.searchsorted(end_b, end_a - self._a_sizes[a], side="right")
        links = np.searchsorted(end_b, end_a) - first + 1
        upto_link = np.append(0, np.cumsum(links))
        own = np.repeat(first - upto_link[:-1], links) + np.arange(upto_link[-1])
        linked_b = b[own]
        codes = ((linked_b % PARTS) << _PART) | (linked_b << _ID) | np.repeat(a, links)
        codes, pair = np.unique(codes, return_inverse=True)
        upto_link = upto_link[upto_a]
        n_links = np.diff(upto_link)

        ends = np.array(ends)
        bad = np.append(0, np.cumsum(sizes[used] == 0))[ends]
        whole = bad[1:] == bad[:-1]
        per_word = np.diff(upto_a), np.diff(upto_b), n_groups, n_links
        sums = [np.diff(np.append(0, np.cumsum(n[used]))[ends]) for n in per_word]
        counts = []
        for i, own_counts in enumerate((np.stack(sums, axis=1) * whole[:, None]).tolist()):
            joined = "".join(map(groups.__getitem__, used[ends[i] : ends[i + 1]].tolist()))[:-1]
            has_ids = whole[i] and joined
            counts.append((*own_counts, hashlib.sha256(joined.encode()).hexdigest() if has_ids else ""))

        doc = np.repeat(np.arange(len(texts)), np.diff(ends))
        used, doc = used[whole[doc]], doc[whole[doc]]
        size = n_links[used]
        upto_use = np.append(0, np.cumsum(size))
        linked = pair[np.repeat(upto_link[used] - upto_use[:-1], size) + np.arange(upto_use[-1])]
        holders, times = np.unique(linked * len(texts) + np.repeat(doc, size), return_counts=True)
        return counts, codes, holders, times


@lru_cache(maxsize=1)
def _aligner(byte_bpe: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_bpe, piece_model)


def _runs(codes: np.ndarray, holders: np.ndarray, times: np.ndarray, n_docs: int) -> Iterator[tuple]:
    """``(part, counts, run)`` for every part that has pairs."""
    pair, doc = np.divmod(holders, max(1, n_docs))
    present, start = np.unique(pair, return_index=True)
    codes, start = codes[present], np.append(start, len(pair))
    borders = np.searchsorted(codes >> _PART, np.arange(PARTS + 1)).tolist()
    for part, (low, high) in enumerate(zip(borders, borders[1:], strict=False)):
        if low < high:
            of, at = slice(low, high), slice(start[low], start[high])
            totals = np.add.reduceat(times[at], start[of] - start[low])
            run = pack(codes[of], np.diff(start[low : high + 1]), doc[at], times[at])
            yield part, pack(codes[of], totals), run


def _elements(run: bytes) -> Iterator[tuple[int, int]]:
    codes, totals = unpack(run)
    for i in range(0, len(codes), 1000):
        yield from zip(codes[i : i + 1000].tolist(), totals[i : i + 1000].tolist(), strict=True)


def merge_runs(runs: Sequence[bytes]) -> bytes:
    """Sorted runs of codes and counts as one, the counts of equal codes added up."""
    if len(runs) == 1:
        return runs[0]
    merged = groupby(heapq.merge(*map(_elements, runs)), key=itemgetter(0))
    flat = chain.from_iterable((code, sum(n for _, n in same)) for code, same in merged)
    both = np.fromiter(flat, np.int64)
    return pack(both[::2], both[1::2])


def pair_counts(runs: DataFrame, n_batches: int) -> DataFrame:
    """``(part, counts)``: one run for each part, of all pairs in the corpus.

    Each round merges groups of about ``WAYS`` runs, so that neither their number
    nor a common id decides how much a task has to do.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for (part, group), members in groupby(rows, key=lambda row: (row[0].as_py(), row[1].as_py())):
            yield part, group, merge_runs([counts.as_py() for _, _, counts in members])

    runs = runs.select("part", "batch", "counts")
    left = n_batches
    while True:
        left = -(-left // WAYS)
        group = F.pmod(F.xxhash64("batch"), F.lit(left)).alias("batch")
        dealt = runs.select("part", group, "counts").repartition("part", "batch")
        dealt = dealt.sortWithinPartitions("part", "batch")
        runs = stored(map_stream(dealt, "part int, batch long, counts binary", merge), "pair-counts")
        if left <= 1:
            return runs.select("part", "counts")


def _back_to_documents(head: bytes, runs: Iterator[tuple[int, bytes]]) -> Iterator[tuple]:
    """``(batch, doc, n_best, count_sum)`` of one part's pairs, from its final counts."""
    all_codes, totals = unpack(head)
    second = all_codes >> _ID
    start = np.flatnonzero(np.append(True, second[1:] != second[:-1]))
    highest = np.repeat(np.maximum.reduceat(totals, start), np.diff(np.append(start, len(totals))))
    best = totals == highest
    for batch, run in runs:
        codes, n_docs, doc, times = unpack(run)
        at = np.repeat(np.searchsorted(all_codes, codes), n_docs)
        sums = np.zeros((2, doc.max() + 1), np.int64)
        np.add.at(sums[0], doc, times * best[at])
        np.add.at(sums[1], doc, times * totals[at])
        held = np.unique(doc)
        for row in zip(held.tolist(), *sums[:, held].tolist(), strict=True):
            yield batch, *row


def align_tokenizers(docs: DataFrame, byte_bpe_file: str, piece_model_file: str) -> DataFrame:
    """Align the tokens of both tokenizers in every ``text`` and count linked pairs.

    A encodes the text with a space before it, B adds that space itself. Texts that
    are null, empty or not the same bytes in both have no tokens: all counts are 0
    and ``groups_sha256`` is ''. Returns per row ``doc_id``, ``n_a`` and ``n_b``
    (tokens), ``n_groups`` (stretches between bytes where tokens of both end),
    ``n_links``, ``n_best`` (links whose pair is linked most often of all pairs with
    that id of B), ``count_sum`` (over links, how often their pair is linked in the
    corpus) and ``groups_sha256``. Rows that repeat a ``doc_id`` stay apart.
    """
    with open(byte_bpe_file, encoding="utf-8") as file:
        byte_bpe = file.read()
    with open(piece_model_file, "rb") as file:
        piece_model = file.read()

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        aligner = _aligner(byte_bpe, piece_model)
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(in_chunks(batches, 1), first):
            counts, *pairs = aligner.align(batch.column(1).to_pylist())
            for doc, (doc_id, own) in enumerate(zip(batch.column(0).to_pylist(), counts, strict=True)):
                yield number, doc, doc_id, *own, None, None, None
            for run in _runs(*pairs, len(counts)):
                yield number, None, None, None, None, None, None, None, *run

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text"))
    rows = stored(map_stream(texts, _ROWS, rows_of), "alignments")
    runs = rows.filter("part is not null")
    n_batches = runs.select("batch").distinct().count()
    counts = pair_counts(runs, n_batches)
    shares = n_batches // RUNS_PER_TASK + 1
    heads = counts.select("part", "counts", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
    heads = heads.select(
        (F.col("part") * F.lit(shares) + F.col("share")).cast("long").alias("cell"),
        F.lit(0).cast("long").alias("number"),
        F.col("counts").alias("data"),
    )
    share = F.pmod(F.xxhash64("batch"), F.lit(shares))
    members = runs.select(
        (F.col("part") * F.lit(shares) + share).cast("long").alias("cell"),
        F.col("batch").alias("number"),
        F.col("run").alias("data"),
    )
    back = map_cells(heads, members, "batch long, doc int, n_best long, count_sum long", _back_to_documents)
    sums = back.groupBy("batch", "doc").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    own = rows.filter("part is null").drop("part", "counts", "run")
    return own.join(sums, ["batch", "doc"], "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
