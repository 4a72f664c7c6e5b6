"""Quality rules: counts per text, and bands for how well it compresses.

Repetitive text (boilerplate, generated lists, the same phrase over and over)
compresses far better than prose, and encoded or random text hardly at all.
The ratio also grows with length, so every length has its own band.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm.words import utf8, window_hashes, word_hashes

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# Bytes of text from which a band holds: (bytes, least ratio, largest ratio).
# Short texts carry the compressor's fixed cost, so they have no lower limit.
BANDS = ((0, 0.0, 3.0), (300, 1.1, 3.2), (1_000, 1.25, 3.6), (10_000, 1.4, 4.5))
CHUNK_BYTES = 4096
# A text goes if more than this share of its chunks lies outside the band.
MAX_BAD_CHUNKS = 0.3

VERDICT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, ratio double, n_chunks long, n_bad_chunks long, kept boolean"
)


def repeated_words(words: list[bytes], length: int = REPEAT_WINDOW) -> int:
    """Words covered by windows of ``length`` words that occur more than once."""
    windows = window_hashes(word_hashes(words), length)
    if not len(windows):
        return 0
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    steps = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(again)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return int(np.count_nonzero(np.cumsum(steps)))


def duplicate_lines(text: bytes) -> int:
    """Lines with a word in them that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACE)]
    return len(lines) - len(set(lines))


def in_band(size: int, packed: int) -> bool:
    """Whether a text of ``size`` bytes may compress to ``packed`` bytes."""
    _, least, most = BANDS[bisect_right(BANDS, (size, float("inf"))) - 1]
    return least <= size / packed <= most


def judge(text: bytes) -> tuple:
    """Counts, compression ratio and verdict of one text, as in ``VERDICT``."""
    words = text.split()
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
    packer = zstandard.ZstdCompressor(level=3)
    packed = len(packer.compress(text))
    chunks = [text[i : i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
    bad = sum(not in_band(len(chunk), len(packer.compress(chunk))) for chunk in chunks)
    fits = in_band(len(text), packed) and bad <= MAX_BAD_CHUNKS * len(chunks)
    return (
        len(words),
        len(text.translate(None, SPACE).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        duplicate_lines(text),
        repeats,
        failed,
        len(text) / packed,
        len(chunks),
        bad,
        fits and not failed,
    )


def quality(text: str) -> Column:
    """Struct of ``VERDICT`` for a text column.

    A null, empty or blank text has no words and fails the base rules.
    """

    @F.pandas_udf(VERDICT)
    def verdicts(texts: pd.Series) -> pd.DataFrame:
        names = [field.split()[0] for field in VERDICT.split(", ")]
        return pd.DataFrame([judge(text or b"") for text in texts], columns=names)

    return verdicts(utf8(text))


def score_quality(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the verdict's columns for every row of ``docs``."""
    return docs.select("doc_id", quality("text").alias("verdict")).select("doc_id", "verdict.*")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    return docs.filter(quality("text")["kept"])
