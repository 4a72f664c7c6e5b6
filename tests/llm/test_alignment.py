"""Tokenizer alignment against plain loops over whole texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from storeledger.llm import alignment
from storeledger.llm.jobs import ALIGNED_TOKENIZERS, tokenizer_file
from storeledger.llm.words import byte_letters

FILES = tuple(map(tokenizer_file, ALIGNED_TOKENIZERS))


def made_up_texts() -> list[str | None]:
    """Invented texts with odd white space, signs, bytes outside both vocabularies and
    the control strings of both tokenizers."""
    rnd = random.Random(3)
    parts = ["the", "don't", "naïve", " ", "\n", "\t ", "ﬁ①", "日本語", "😀", "<|endoftext|>", "</s>", "<0x41>", "123456",
             "\x85x", "　", "Wörter-mit-Strichen", "aaaa", "''", "\x1c"]
    texts = [" ".join(rnd.choices(parts, k=rnd.randint(1, 40))) for _ in range(60)]
    return [None, "", " ", "  two  spaces ", "a ▁ b", "\x00", *texts, "the end " * 20_000, "x" * 3000]


def plain_rows(texts: list[str | None]) -> list[tuple]:
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=FILES[1])
    letters = {letter: byte for byte, letter in byte_letters().items()}
    found, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        pieces = [(i, second.id_to_piece(i)) for i in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append(([], [], "", []))
            continue
        owner_a = [i for i, token in enumerate(bytes_a) for _ in token]
        owner_b = [i for i, token in enumerate(bytes_b) for _ in token]
        links = [(a[i], b[j]) for i, j in sorted(set(zip(owner_a, owner_b)))]
        groups, start = [], 0
        for end in range(1, len(owner_a) + 1):
            if end == len(owner_a) or owner_a[end] > owner_a[end - 1] and owner_b[end] > owner_b[end - 1]:
                own = [sorted(set(owner[start:end])) for owner in (owner_a, owner_b)]
                groups.append("|".join(",".join(str(ids[i]) for i in o) for o, ids in zip(own, (a, b))))
                start = end
        counts.update(links)
        found.append((a, b, ";".join(groups), links))
    best = Counter()
    for (_, b), count in counts.items():
        best[b] = max(best[b], count)
    return [
        (len(a), len(b), groups.count("|"), len(links), sum(counts[p] == best[p[1]] for p in links),
         sum(counts[p] for p in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for a, b, groups, links in found
    ]


@pytest.mark.parametrize("small", [False, True])
def test_counts_equal_plain_loops(spark, monkeypatch, small):
    texts = made_up_texts()
    if small:  # many batches, merged in several rounds
        monkeypatch.setattr(alignment, "WAYS", 3)
        monkeypatch.setattr(alignment, "RUNS_PER_TASK", 2)
    rows = [(i // 2, text, 1, "x", b"y") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_a int, part string, counts binary")
    got = alignment.align_tokenizers(docs.repartition(12 if small else 2), *FILES).collect()
    want = [(i // 2, *row) for i, row in enumerate(plain_rows(texts))]
    assert sorted(map(tuple, got)) == sorted(want)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(docs, *FILES).collect() == []


def test_runs_merge_like_counters():
    rnd = np.random.default_rng(2)
    total, runs = Counter(), []
    for size in (0, 1, 5000, 3000):
        codes = np.unique(rnd.integers(0, 2**50, size) >> rnd.integers(0, 45))
        counts = rnd.integers(1, 2**40, len(codes))
        total.update(dict(zip(codes.tolist(), counts.tolist())))
        runs.append(alignment.pack(codes, counts))
    codes, counts = alignment.unpack(alignment.merge_runs(runs))
    assert codes.tolist() == sorted(total)
    assert dict(zip(codes.tolist(), counts.tolist())) == dict(total)
