"""Toxicity scores from a sparse linear model over hashed word n-grams.

A text is the set of its words, word stems, neighbouring word pairs and pairs with
one word between them, each hashed to one of 2^20 numbers. Logistic regression
learns their weights by FTRL-proximal: every weight has its own learning rate, and
the L1 penalty leaves most weights at zero, so the model is small to broadcast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 1 << 20
STEM = 4
PUNCTUATION = b".,;:!?\"'()[]{}|*#$%&<>"


class _WordHashes(dict):
    """Hash of each word in the upper half of a number and of its stem in the lower half."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh32_intdigest(word) << 32 | xxhash.xxh32_intdigest(word[:STEM], 1)
        return value


def text_features(text: bytes | None, hashes: _WordHashes) -> np.ndarray:
    """Numbers of the features that a text has, repeated ones included."""
    words = (text or b"").lower().translate(None, PUNCTUATION).split()
    if len(hashes) > 1_000_000:
        hashes.clear()
    both = np.array([hashes[w] for w in words], np.uint64)
    word, stem = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    near = word[:-1] * np.uint64(0x9E3779B1) + word[1:] * np.uint64(0x85EBCA77)
    skip = word[:-2] * np.uint64(0xC2B2AE3D) + word[2:] * np.uint64(0x27D4EB2F)
    mixed = np.concatenate((word, stem, near, skip)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(44)).astype(np.int32)


def fit_ftrl(
    features: list[np.ndarray], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0,
    l1: float = 4.0, l2: float = 0.0, passes: int = 3, least_texts: int = 3,
) -> tuple[np.ndarray, np.ndarray]:
    """(numbers, weights) of the features with a weight; the last number is the constant's.

    Features of fewer than `least_texts` texts say nothing about others and are left out.
    """
    z, n = np.zeros(SIZE + 1), np.zeros(SIZE + 1)
    texts = np.zeros(SIZE, np.int32)
    for row in features:
        texts[row] += 1
    features = [row[texts[row] >= least_texts] for row in features]

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.maximum(np.abs(z[at]) - l1, 0)
        return -np.sign(z[at]) * pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for row, label in zip(features, labels, strict=True):
            at = np.append(row, SIZE)
            w = weights(at)
            gap = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += gap - (np.sqrt(n[at] + gap * gap) - np.sqrt(n[at])) / alpha * w
            n[at] += gap * gap
    every = weights(np.arange(SIZE + 1))
    used = np.flatnonzero(every)
    return used.astype(np.int32), every[used].astype(np.float32)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, label_col: str = "toxic", most_rows: int = 12_000,
    id_col: str = "doc_id", text_col: str = "text",
) -> tuple[np.ndarray, np.ndarray]:
    """Weights learnt from the labelled documents, from at most `most_rows` of them, chosen by a hash of the id."""
    chosen = (
        labels.where(F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most_rows)
    )

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        hashes = _WordHashes()
        return pd.Series([np.unique(text_features(t, hashes)).tobytes() for t in texts])

    rows = (
        documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
        .join(F.broadcast(chosen), "id")  # two numbers for each of most_rows rows
        .select("id", "label", features("text").alias("features"))
        .toPandas()
    )
    rows = rows.assign(order=[xxhash.xxh32_intdigest(str(i)) for i in rows["id"]]).sort_values(["order", "id"])
    return fit_ftrl([np.frombuffer(f, np.int32) for f in rows["features"]], rows["label"].to_numpy())


def toxicity(text: Column, model: tuple[np.ndarray, np.ndarray]) -> Column:
    """Probability that a text is toxic; NULL and empty texts get the constant's."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        weights = np.zeros(SIZE + 1)
        weights[model[0]] = model[1]
        known, hashes = weights[:SIZE] != 0, _WordHashes()

        def total(text: bytes | None) -> float:
            features = text_features(text, hashes)
            return weights[np.unique(features[known[features]])].sum() + weights[SIZE]

        sums = np.array([total(t) for t in texts])
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return score(text.cast("binary"))
