"""Quality scores learnt from preferences between documents.

In the Bradley-Terry model the better of two documents is preferred with a
probability that follows from the difference of their scores. With a score that is
linear in text features this is a logistic loss on feature differences. Where good
ends and bad begins is set afterwards, at a quantile of the scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Score of a document at the border between good and bad.
BORDER = 0.7
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,;:", b"\n", b" ", bytes(range(128, 256))]
OF_CLASS = np.array([[byte in group for group in CLASSES] for byte in range(256)], float)


def text_features(text: bytes | None) -> np.ndarray:
    """Shares of character classes, repetition and lengths of a text."""
    text = text or b""
    words, lines = text.split(), text.split(b"\n")
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n = max(1, len(words))
    again = sum(map(bytes.__eq__, words, words[1:]))
    ends = sum(len(w) > 40 for w in words)
    return np.concatenate((
        np.sqrt(counts @ OF_CLASS / max(1, len(text))),
        [
            np.sqrt(again / n), len(set(words)) / n, len(set(lines)) / len(lines),
            np.log1p(len(words)) / 10, min(20, (len(text) - n) / n) / 10, np.sqrt(ends / n),
        ],
    ))


def fit_preferences(features: np.ndarray, labels: np.ndarray, rounds: int = 400, rate: float = 0.5, ridge: float = 1e-3):
    """(centre, weights, border) of the score `(features - centre) @ weights`.

    Every document is preferred to a few with the lower label, in a fixed shuffled order.
    """
    centre, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    scaled = (features - centre) / spread
    good, bad = scaled[labels == 1], scaled[labels == 0]
    if not len(good) or not len(bad):
        return centre, np.zeros(features.shape[1]), -1.0 if len(good) else 1.0
    rng = np.random.default_rng(0)
    size = 2 * max(len(good), len(bad))
    better, worse = (part[rng.permutation(size) % len(part)] for part in (good, bad))
    gaps = better - worse
    weights = np.zeros(gaps.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(np.clip(gaps @ weights, -30, 30)))
        weights += rate * (gaps.T @ chance / size - ridge * weights)
    scores = np.sort(scaled @ weights)
    at = len(bad)
    return centre, weights / spread, (scores[at - 1] + scores[at]) / 2


def fit_quality(
    documents: DataFrame, labels: DataFrame, label_col: str = "quality", most_rows: int = 20_000,
    id_col: str = "doc_id", text_col: str = "text",
):
    """Model from the labelled documents, from at most `most_rows` of them, chosen by a hash of the id.

    The border lies at the score quantile that equals the share of bad documents among them.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most_rows)
    )

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])

    rows = (
        documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
        .join(F.broadcast(chosen), "id")  # two numbers for each of most_rows rows
        .select("id", "label", features("text").alias("features"))
        .toPandas()
    )
    if not len(rows):
        return np.zeros(len(CLASSES) + 6), np.zeros(len(CLASSES) + 6), 0.0
    rows = rows.assign(order=[xxhash.xxh32_intdigest(str(i)) for i in rows["id"]]).sort_values(["order", "id"])
    return fit_preferences(np.stack(rows["features"]), rows["label"].to_numpy())


def quality(text: Column, model) -> Column:
    """Score from 0 to 1, at BORDER or above for good texts; NULL counts as empty."""
    centre, weights, border = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        raw = np.array([(text_features(t) - centre) @ weights - border for t in texts])
        return pd.Series(1 / (1 + np.exp(-np.clip(raw, -30, 30)) * (1 - BORDER) / BORDER))

    return score(text.cast("binary"))
