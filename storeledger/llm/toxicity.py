"""Toxicity scores from a sparse linear model over hashed word features.

Follow-the-regularised-leader (proximal) training keeps a learning rate per
feature and an L1 penalty that leaves most weights at exactly zero, so the
model that travels to the executors stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.words import joined, map_rows, mixed, utf8, word_hashes

# Size of the weight table; also the bound of what is sent to every executor.
FEATURE_BITS = 20
# Labelled rows the model is fitted on at most, chosen by a hash of their id.
MAX_TRAINING_ROWS = 10_000
EPOCHS = 10
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 0.1
THRESHOLD = 0.3
_STRIP = b".,;:!?\"'()[]{}*#$%&"
# Besides whole words, their first bytes: inflected and compound forms of an
# insult share a stem.
STEM_BYTES = (5, 7)
_SKIP = np.uint64(0x632BE59BD9B4E019)


def features(text: bytes | None) -> np.ndarray:
    """Distinct hashed words, stems, word pairs and pairs with one word between.

    Words are lower-cased and lose punctuation at their ends. Slot 0 is the
    constant term, which is all that an empty text has.
    """
    plain = [word.strip(_STRIP) for word in (text or b"").lower().split()]
    words = word_hashes(plain)
    stems = [mixed(word_hashes([w[:n] for w in plain]) + np.uint64(n)) for n in STEM_BYTES]
    pairs = [joined(words[:-1], words[1:]), joined(words[:-2] ^ _SKIP, words[2:])]
    found = np.concatenate([words, *stems, *pairs])
    slots = (found >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    return np.unique(np.append(slots, 0))


def _sigmoid(x: float) -> float:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def fit_weights(examples: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Weights after ``EPOCHS`` passes over ``(features, label)`` pairs."""
    z = np.zeros(1 << FEATURE_BITS)
    n = np.zeros(1 << FEATURE_BITS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0.0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    for _ in range(EPOCHS):
        for slots, label in examples:
            w = weights(z[slots], n[slots])
            gradient = _sigmoid(w.sum()) - label
            seen = n[slots]
            rate = (np.sqrt(seen + gradient**2) - np.sqrt(seen)) / ALPHA
            z[slots] += gradient - rate * w
            n[slots] = seen + gradient**2
    return weights(z, n)


def train_toxicity(docs: DataFrame, labels: DataFrame) -> dict[int, float]:
    """Learn non-zero weights from the labelled documents.

    ``labels`` holds ``doc_id`` and ``toxic``; rows with a null in either are
    left out, as are labels without a document. At most ``MAX_TRAINING_ROWS``
    labels are used, so the one task that fits the model has a fixed bound.
    Without any label the model is empty and every score is one half.
    """
    chosen = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .dropna()
        .dropDuplicates()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(MAX_TRAINING_ROWS)
    )
    # The bound above is what makes this broadcast safe at any input size.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def fit(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = [
            (features(bytes(text) if text is not None else None), toxic)
            for part in groups
            for text, toxic in zip(part["text"], part["toxic"], strict=True)
        ]
        weights = fit_weights(examples)
        slots = np.flatnonzero(weights)
        yield pd.DataFrame({"slot": slots, "weight": weights[slots]})

    model = (
        texts.select(utf8("text"), "toxic", "doc_id")
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "toxic", "text")
        .select("text", "toxic")
        .mapInPandas(fit, "slot long, weight double")
    )
    return {row.slot: row.weight for row in model.collect()}


def score_toxicity(docs: DataFrame, model: dict[int, float]) -> DataFrame:
    """Probability that each document is toxic, from its text alone.

    Returns ``doc_id``, ``score`` and ``predicted`` (1 from ``THRESHOLD`` up).
    Null and empty texts are scored by the constant term.
    """
    slots = np.fromiter(model.keys(), np.int64, len(model))
    values = np.fromiter(model.values(), np.float64, len(model))
    shared = docs.sparkSession.sparkContext.broadcast((slots, values))
    table: list[np.ndarray] = []

    def rows_of(text: bytes | None, doc_id: int | None) -> Iterator[tuple]:
        if not table:
            table.append(np.zeros(1 << FEATURE_BITS))
            table[0][shared.value[0]] = shared.value[1]
        score = float(_sigmoid(table[0][features(text)].sum()))
        yield doc_id, score, int(score >= THRESHOLD)

    return map_rows(
        docs.select(utf8("text"), "doc_id"), "doc_id long, score double, predicted int", rows_of
    )
