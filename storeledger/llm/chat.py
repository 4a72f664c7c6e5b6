"""Chat formatting that can be read back exactly.

A turn is ``<|im_start|>role``, a line break, its text and ``<|im_end|>``. Every
rendered turn is parsed again and compared with its source; where a text holds
the format's own control strings, it is escaped, so that the parser always
recovers what was said and a text can't open or close a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
# Characters after which a conversation continues in a further row.
ROW_CHARS = 1_000_000
_OPEN = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
FORMATTED = "conv_id long, turn long, part int, text string, loss array<int>"


def escape(text: str) -> str:
    """One more backslash between every ``<`` and ``|``; ``unescape`` takes it off."""
    return _OPEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Turns of a formatted text: role, text and the text's place in it.

    Raises ``ValueError`` where the text doesn't follow the grammar.
    """
    turns, at = [], 0
    while at < len(formatted):
        if not formatted.startswith(START, at):
            raise ValueError(f"no turn starts at character {at}")
        line = formatted.index("\n", at)
        end = formatted.index(END, line)
        role = unquote(formatted[at + len(START) : line])
        turns.append((role, unescape(formatted[line + 1 : end]), line + 1, end))
        at = end + len(END)
        if formatted[at : at + 1] != "\n":
            raise ValueError(f"no line ends at character {at}")
        at += 1
    return turns


def render(role: str, text: str) -> str:
    """One turn, escaped if it holds the start of a control string or would not read
    back as it is.

    A text that only opens a turn does read back, but a tokenizer would see a turn in
    it that nobody wrote.
    """

    def reads_back(formatted: str) -> bool:
        try:
            return [turn[:2] for turn in parse(formatted)] == [(role, text)]
        except ValueError:
            return False

    plain = f"{START}{role}\n{text}{END}\n"
    if "<|" not in role + text and reads_back(plain):
        return plain
    safe = f"{START}{quote(role, safe='')}\n{escape(text)}{END}\n"
    if not reads_back(safe):
        raise ValueError("a turn can't be formatted reversibly")
    return safe


def _in_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, chars: int) -> Iterator[pa.RecordBatch]:
    """Batches of rows with about ``chars`` characters of text in each."""

    def batch() -> pa.RecordBatch:
        columns = zip(zip(*ready, strict=True), schema, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in columns], schema=schema)

    ready: list[tuple] = []
    held = 0
    for row in rows:
        ready.append(row)
        held += 100 + sum(len(value) for value in row if isinstance(value, str))
        if held >= chars:
            yield batch()
            ready, held = [], 0
    if ready:
        yield batch()


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formatted conversations with the places of the text to train on.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; nulls in the
    last two are empty, a null turn comes first, and turns that share a number
    follow by role and text. A conversation is one row; only beyond
    ``ROW_CHARS`` characters, or where a range of rows ends, does it go on in
    another, ordered by ``turn`` and ``part``. So one huge conversation neither
    fills a task's memory nor has to lie in a single task. ``loss`` holds start
    and end of every assistant text, in characters of the row's ``text``.
    """
    schema = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("turn", pa.int64()),
            ("part", pa.int32()),
            ("text", pa.string()),
            ("loss", pa.list_(pa.int32())),
        ]
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, members in groupby(_in_rows(batches), key=lambda row: row[0]):
            part, first, pieces, size, loss = 0, None, [], 0, []
            for _, turn, role, text in members:
                if not pieces:
                    first = turn
                piece = render(role, text)
                if role == TRAINED_ROLE:
                    _, _, start, end = parse(piece)[0]
                    loss += [size + start, size + end]
                pieces.append(piece)
                size += len(piece)
                if size >= ROW_CHARS:
                    yield conv_id, first, part, "".join(pieces), loss
                    part, pieces, size, loss = part + 1, [], 0, []
            if pieces:
                yield conv_id, first, part, "".join(pieces), loss

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(rows(batches), schema, 4 * ROW_CHARS)

    filled = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    return (
        turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled)
        .repartitionByRange("conv_id", "turn")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(run, FORMATTED)
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader recovers from formatted conversations, as counts and hashes.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text,
    line break of every turn), ``loss_chars`` and ``loss_sha256`` (the
    unescaped text under the loss mask) and ``formatted_chars``.
    """
    schema = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("n_turns", pa.int64()),
            ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()),
            ("formatted_chars", pa.int64()),
        ]
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, members in groupby(_in_rows(batches), key=lambda row: row[0]):
            said, trained = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for _, text, loss in members:
                chars += len(text)
                for role, own, _, _ in parse(text):
                    n_turns += 1
                    said.update(f"{role}\n{own}\n".encode())
                for start, end in zip(loss[::2], loss[1::2], strict=True):
                    own = unescape(text[start:end])
                    loss_chars += len(own)
                    trained.update(own.encode())
            yield conv_id, n_turns, said.hexdigest(), loss_chars, trained.hexdigest(), chars

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(rows(batches), schema, 4 * ROW_CHARS)

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "part")
        .select("conv_id", "text", "loss")
        .mapInArrow(
            run,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
            "loss_sha256 string, formatted_chars long",
        )
    )
