"""Quality classifier: documents ranked by a Bradley-Terry model of preference pairs.

A document's strength is a weighted sum of text features.  The weights come from
all pairs of labelled documents, one good and one bad, by logistic loss on the
difference of their features: the probability that the good one wins.  Documents of
like strength are summed up first, so the work grows with documents, not with pairs.
The threshold is a quantile of all training strengths: the share of bad documents.

NULL texts count as empty; an empty text is scored from its (all zero) features.
Rows without a document id are scored but never trained on.  Repeated rows are
scored alike.  Without labels of both kinds every document gets score 0.5.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.llm.staging import stored
from flowscope.llm.words import distinct, shingles, utf8, word_hashes
from flowscope.operators.ordering import running_before

#: Strengths are told apart so finely when pairs are weighed.
BINS = 256
FEATURES = ("length", "word_length", "symbols", "exclamations", "upper_case", "digits", "stops",
            "repeated_neighbours", "repeated_trigrams", "symbol_words")
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)


def text_features(texts: list[bytes]) -> np.ndarray:
    """One row of ``FEATURES`` for each text, each between 0 and 1."""
    out = np.zeros((len(texts), len(FEATURES)), np.float64)
    for row, text in zip(out, texts):
        words = word_hashes(text)
        n = len(words)
        if n == 0:
            continue
        seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        upper, lower = seen[65:91].sum(), seen[97:123].sum()
        symbols = seen[_SYMBOLS].sum() / n
        runs = shingles(words, 3)
        row[:] = (
            min(1.0, np.log1p(n) / 10), min(1.0, len(text) / n / 20), min(1.0, symbols), min(1.0, seen[33] / n),
            upper / max(1, upper + lower), min(1.0, seen[48:58].sum() / n), min(1.0, 5 * seen[46] / n),
            np.count_nonzero(words[1:] == words[:-1]) / n, 1 - len(distinct(runs)) / len(runs),
            min(1.0, 5 * symbols),
        )
    return out


@dataclass(frozen=True)
class Ranking:
    """Feature weights, the threshold strength and the spread that maps strengths to scores."""

    weights: np.ndarray
    threshold: float
    spread: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; 0.5 is the threshold."""
        z = (features @ self.weights - self.threshold) / self.spread
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _bins(strength: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The bin of each strength; features lie between 0 and 1, which bounds strengths."""
    low, high = np.minimum(weights, 0).sum(), np.maximum(weights, 0).sum()
    return np.clip((strength - low) * (BINS / max(high - low, 1e-300)), 0, BINS - 1).astype(np.int64)


def summed(features: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents of like strength and equal mark together: their cells, and for each the sums of 1, features and products of features."""
    cells, place = np.unique(2 * _bins(features @ weights, weights) + good, return_inverse=True)
    one, two = np.triu_indices(features.shape[1])
    terms = np.hstack([np.ones((len(features), 1)), features, features[:, one] * features[:, two]])
    return cells, np.stack([np.bincount(place, t, len(cells)) for t in terms.T], 1)


def _fit(sums: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], width: int, steps: int = 50, ridge: float = 1e-3) -> np.ndarray | None:
    """Weights by Newton's method on all pairs of a good and a bad document; None without such pairs.

    Documents of one cell enter with the mean strength of the cell, so all pairs of two cells are weighed at once.
    """
    weights, (one, two) = np.zeros(width), np.triu_indices(width)
    for _ in range(steps):
        cells, total = sums(weights)
        better, worse = total[cells % 2 == 1], total[cells % 2 == 0]
        if not len(better) or not len(worse):
            return None
        n, m = better[:, 0], worse[:, 0]
        x, y = better[:, 1:width + 1], worse[:, 1:width + 1]
        gap = (x @ weights / n)[:, None] - (y @ weights / m)[None, :]
        lost = 1 / (1 + np.exp(np.clip(gap, -30, 30)))
        doubt, pairs = lost * (1 - lost), n.sum() * m.sum()
        slope = ((lost @ m) @ x - (n @ lost) @ y) / pairs - ridge * weights
        own, curve = (doubt @ m) @ better[:, width + 1:] + (n @ doubt) @ worse[:, width + 1:], np.zeros((width, width))
        curve[one, two] = curve[two, one] = own
        mixed = x.T @ doubt @ y
        step = np.linalg.solve((curve - mixed - mixed.T) / pairs + ridge * np.eye(width), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-4 * max(1.0, np.abs(weights).max()):
            break
    return weights


def fit_ranking(features: np.ndarray, good: np.ndarray) -> Ranking:
    """The model of a few documents at hand."""
    weights = _fit(lambda w: summed(features, good, w), features.shape[1])
    if weights is None:
        return Ranking(np.zeros(features.shape[1]), 0.0, 1.0)
    strength = np.sort(features @ weights)
    bad = int(np.count_nonzero(~good))
    return Ranking(weights, float((strength[bad - 1] + strength[bad]) / 2), float(max(1e-6, strength.std() / 4)))


def training_features(documents: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """``good`` and ``features`` of every labelled document for which ``training`` holds."""
    marks = labels.filter(training & F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", (F.col("quality") == 1).alias("good"))

    def features(batches):
        for batch in batches:
            found = text_features(utf8(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(found), pa.list_(pa.float64()))], ["doc_id", "features"])

    # Features are far smaller than texts, so they are what meets the labels.
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.filter("doc_id IS NOT NULL").mapInArrow(features, "doc_id long, features array<double>").join(marks, "doc_id").select("good", "features")


def learn_ranking(rows: DataFrame) -> Ranking:
    """The model of all rows of :func:`training_features`; tasks add them up, and only sums reach the driver."""
    rows, width = stored(rows, "quality-features"), len(FEATURES)
    size = 1 + width + width * (width + 1) // 2

    def arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return batch.column("features").flatten().to_numpy().reshape(-1, width), batch.column("good").to_numpy(zero_copy_only=False).astype(bool)

    def sums(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def add(batches):
            for batch in batches:
                cells, total = summed(*arrays(batch), weights)
                yield pa.RecordBatch.from_arrays([pa.array(cells), *map(pa.array, total.T)], ["cell", *(f"t{i}" for i in range(size))])

        parts = rows.mapInArrow(add, "cell long, " + ", ".join(f"t{i} double" for i in range(size)))
        # At most two rows for each bin.
        found = np.array(parts.groupBy("cell").agg(*(F.sum(f"t{i}") for i in range(size))).collect(), float).reshape(-1, size + 1)
        return found[:, 0].astype(np.int64), found[:, 1:]

    weights = _fit(sums, width)
    if weights is None:
        return Ranking(np.zeros(width), 0.0, 1.0)

    def strengths(batches):
        for batch in batches:
            strength = arrays(batch)[0] @ weights
            yield pa.RecordBatch.from_arrays([pa.array(strength), pa.array(_bins(strength, weights)), batch.column("good")], ["strength", "bin", "good"])

    ranked = rows.mapInArrow(strengths, "strength double, bin long, good boolean")
    bad, deviation = ranked.agg(F.count_if(~F.col("good")), F.stddev_pop("strength")).first()
    counts = ranked.groupBy("strength", "bin").agg(F.count("*").alias("n"))
    places = running_before(counts, [], "bin", "strength", "n", "below", how="sum")
    # The last strength below the threshold and the first one above it, which may be equal.
    border = places.filter((F.col("below") <= bad) & (F.col("below") + F.col("n") >= bad)).agg(
        F.min(F.when(F.col("below") < bad, F.col("strength"))), F.max(F.when(F.col("below") + F.col("n") > bad, F.col("strength")))).first()
    return Ranking(weights, float(sum(border) / 2), float(max(1e-6, deviation / 4)))


def score_quality(documents: DataFrame, model: Ranking) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""

    def score(batches):
        for batch in batches:
            found = model.scores(text_features(utf8(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(score, "doc_id long, score double")


def keep_good_documents(documents: DataFrame, model: Ranking) -> DataFrame:
    """The documents that reach the threshold, with all their columns."""
    names = documents.columns

    def keep(batches):
        for batch in batches:
            found = model.scores(text_features(utf8(batch.column(names.index("text")))))
            yield batch.filter(pa.array(found >= 0.5))

    return documents.mapInArrow(keep, documents.schema)
