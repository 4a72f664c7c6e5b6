"""Token ids of documents in ORC files, sorted by document.

ORC stores the ids as run-length encoded integers in stripes that can be read
in parallel; its row indexes and a Bloom filter on the document id let a reader
skip the stripes and row groups that don't hold the documents it wants.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from storeledger.llm.tables import stored
from storeledger.llm.words import byte_letters, in_chunks, utf8

END_ID = 2
_SCHEMA = "doc_id long, ids array<int>"
# Pieces whose ids a worker remembers, some 200 bytes each, before it begins to forget
# those that it hasn't met for as long.
_REMEMBERED = 150_000
_PIECES_AT_ONCE = 400
# Text whose different pieces are looked up together.
_BYTES_AT_ONCE = 4_000_000
# Characters that the cut below or Python's lower case may treat in another way than the
# tokenizer: letters beyond Latin ones, combining marks, raised digits, fractions, some
# separators. Words with them, and those that may hold special tokens, are encoded whole.
_UNUSUAL = re.compile(r"[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u012f\u0131-\u024f]|<\|")
# Stands for such a word while its text is cut; never part of a usual one.
_ODD_WORD = "\uffff"
_SPACE, _LETTER, _DIGIT, _SIGN = range(4)


def _kind(letter: str) -> int:
    if letter.isspace():
        return _SPACE
    return _LETTER if letter.isalpha() else _DIGIT if letter.isdigit() else _SIGN


def _piece_starts(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Marks where the tokenizer cuts lower-case text: letters and signs in a row stay
    together, digits stand alone, and so do endings such as ``'s`` and ``'re``."""
    before = np.append(np.uint8(_SPACE), kinds[:-1])
    starts = (kinds != _SPACE) & ((kinds != before) | (kinds == _DIGIT))
    marks = np.flatnonzero(starts & (codes == ord("'")))
    one, two = (np.append(codes, [0, 0])[marks + i] for i in (1, 2))
    short = np.isin(one, [ord(letter) for letter in "stmd"])
    long = np.zeros(len(marks), bool)
    for first, second in ("re", "ve", "ll"):
        long |= (one == ord(first)) & (two == ord(second))
    starts[marks[short | long] + 1] = False
    after = np.append(marks[short] + 2, marks[long] + 3)
    after = after[after < len(codes)]
    starts[after[kinds[after] == _LETTER]] = True
    return starts


class PieceEncoder:
    """Encodes texts piece by piece, remembering the ids of pieces seen before.

    Meant for a tokenizer that puts text into lower case, cuts it as ``_piece_starts``
    does, and merges the bytes of each piece, marking its last token with ``</w>``: a
    text's ids are those of its pieces in a row. Every text ends with ``end_id``. Many
    texts are cut at once, as arrays of characters, and each different piece is looked
    up once for all of them.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._whole = Tokenizer.from_str(tokenizer_json)
        self._merger = Tokenizer.from_str(tokenizer_json)
        self._merger.normalizer = None
        self._merger.pre_tokenizer = WhitespaceSplit()
        vocabulary = self._merger.get_vocab()
        self._is_last = np.zeros(1 + max(vocabulary.values()), bool)
        self._is_last[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self._letters = byte_letters() | {ord(" "): " "}
        self._kinds = np.array([_kind(chr(code)) for code in range(1 << 16)], np.uint8)
        self._end = array("i", [end_id]).tobytes()
        # Ids as 32-bit integers, by a piece's UTF-16 bytes or by a whole word.
        self._known: dict[bytes | str, bytes] = {}
        self._older: dict[bytes | str, bytes] = {}

    def _learn(self, pieces: list[bytes]) -> None:
        for low in range(0, len(pieces), _PIECES_AT_ONCE):
            some = pieces[low : low + _PIECES_AT_ONCE]
            text = b" \0".join(some).decode("utf-16-le").encode().decode("latin-1").translate(self._letters)
            ids = np.array(self._merger.encode(text, add_special_tokens=False).ids, np.int32)
            ends = (4 * (np.flatnonzero(self._is_last[ids]) + 1)).tolist()
            packed = ids.tobytes()
            parts = (packed[a:b] for a, b in zip([0, *ends], ends, strict=False))
            self._known.update(zip(some, parts, strict=True))

    def _ids_of(self, pieces: list[bytes], words: list[str]) -> list[bytes]:
        if len(self._known) > _REMEMBERED:
            self._older, self._known = self._known, {}
        known, older = self._known, self._older
        new = [piece for piece in chain(pieces, words) if piece not in known]
        known.update((piece, older[piece]) for piece in new if piece in older)
        self._learn([piece for piece in new if piece not in known and isinstance(piece, bytes)])
        for word in new:
            if word not in known:
                known[word] = array("i", self._whole.encode(word, add_special_tokens=False).ids).tobytes()
        return [known[piece] for piece in chain(pieces, words)]

    def encode(self, texts: Sequence[bytes | None]) -> list[bytes]:
        """The ids of each text as 32-bit integers; invalid bytes count as U+FFFD."""
        odd_words: list[str] = []
        usual = [self._usual(text or b"", odd_words).lower() for text in texts]
        codes = np.frombuffer("\n".join([*usual, ""]).encode("utf-16-le"), np.uint16)
        kinds = self._kinds[codes]
        starts = _piece_starts(codes, kinds)
        upto = np.cumsum([len(text) + 1 for text in usual])
        ends = np.searchsorted(np.flatnonzero(starts), upto)

        inside = kinds != _SPACE
        codes, starts = codes[inside], np.flatnonzero(starts[inside])
        offsets = pa.py_buffer(2 * np.append(starts, len(codes)))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(codes)])
        pieces = pieces.dictionary_encode()
        numbers = pieces.indices.to_numpy().copy()
        numbers[codes[starts] == ord(_ODD_WORD)] = len(pieces.dictionary) + np.arange(len(odd_words))

        ids = self._ids_of(pieces.dictionary.to_pylist(), odd_words)
        lists = pa.LargeListArray.from_arrays(
            np.cumsum([0, *map(len, ids)]) // 4, np.frombuffer(b"".join(ids), np.int32)
        ).take(pa.array(numbers))
        packed = lists.values.to_numpy().tobytes()
        ends = (4 * lists.offsets.to_numpy()[ends]).tolist()
        return [packed[a:b] + self._end for a, b in zip([0, *ends], ends, strict=False)]

    @staticmethod
    def _usual(text: bytes, odd_words: list[str]) -> str:
        """The text with ``_ODD_WORD`` for each unusual word, which joins ``odd_words``."""
        whole = text.decode("utf-8", "replace")
        if not _UNUSUAL.search(whole):
            return whole
        words = [word.decode("utf-8", "replace") for word in text.split()]
        odd = [_UNUSUAL.search(word) is not None for word in words]
        odd_words += compress(words, odd)
        return " ".join(_ODD_WORD if is_odd else word for word, is_odd in zip(words, odd, strict=True))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, end_id: int) -> PieceEncoder:
    """The worker's encoder; later tasks find the pieces of earlier ones in it."""
    return PieceEncoder(tokenizer_json, end_id)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``text`` of all documents and write ORC files to ``path``.

    Files and rows ascend by ``doc_id``. Every document ends with ``end_id``;
    a null or empty text is that id alone. Rows that repeat an id stay, next to
    each other.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition, end_id)
        for batch in in_chunks(batches, 1, _BYTES_AT_ONCE):
            ids = encoder.encode(batch.column(1).to_pylist())
            offsets = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32))
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["doc_id", "ids"])

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, _SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, ids)`` of the files at ``path``; filters on ``doc_id`` reach
    the files' indexes."""
    return spark.read.schema(_SCHEMA).orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the stream of all ids, from the files alone.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers). Positions are summed per file first, so that only one row per
    file passes through a single task.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "file", "n_tokens", "ids_crc32"]
        for batch in batches:
            ids = batch.column(2)
            values, at = ids.values.to_numpy(), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].astype("<u4")) for a, b in zip(at, at[1:], strict=False)]
            columns = [batch.column(0), batch.column(1), pa.array(np.diff(at).astype(np.int64))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], names=names)

    rows = (
        read_token_files(spark, path)
        .select("doc_id", F.col("_metadata.file_name").alias("file"), "ids")
        .mapInArrow(measure, "doc_id long, file string, n_tokens long, ids_crc32 long")
    )
    rows = stored(rows, "token-counts")
    files = rows.groupBy("file").agg(
        F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("in_file")
    )
    in_order = Window.orderBy(F.col("first_id").asc_nulls_first())
    files = files.select(
        "file", (F.sum("in_file").over(in_order) - F.col("in_file")).alias("before_file")
    )
    in_file = Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32")
    upto = F.sum("n_tokens").over(in_file.rowsBetween(Window.unboundedPreceding, 0))
    return (
        rows.withColumn("upto", upto)
        .join(files, "file")
        .select(
            "doc_id",
            (F.col("before_file") + F.col("upto") - F.col("n_tokens")).alias("start"),
            "n_tokens",
            "ids_crc32",
        )
    )
