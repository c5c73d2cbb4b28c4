"""Toxicity: a bidirectional gated recurrent network over windows of words.

Each word enters with two numbers: how much more often the word itself, and on
average its runs of four characters, occur in toxic training documents than in others.
Both are learned from labelled rows only; character runs carry over to forms of a
word that were never seen.  Two recurrent layers read each window from both sides,
attention weighs their states, and a logistic unit scores the window.  A document's
score is that of its worst window.  Windows overlap by half and cover the whole text.

Labels mark documents, not windows, so a toxic document trains with its most telling
window, and others with a random and with their most misleading one.  To keep the
evidence honest, it is learned on one half of the training rows for the other.

NULL and empty texts are scored as a window without evidence.  Repeated rows score
alike.  Without toxic training rows all scores are near 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.llm.words import _CODES, distinct, mix, utf8, word_hashes

#: Labelled documents that the model is trained on at most, chosen by a hash of their id.
TRAINING_ROWS = 5_000
WINDOW, STRIDE, HIDDEN, INPUTS = 32, 16, 6, 3
#: Documents that must hold a word or a run of characters before it counts as evidence.
SUPPORT = 5
CAUTION = 1.5
GRAM_CELLS = 1 << 18
#: Characters that end a word besides spaces.
_PLAIN = bytes(32 if chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else b for b in range(256))


def word_grams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A cell for each run of four bytes (a word's border counts as one), and where each word's runs begin."""
    data = _CODES[np.frombuffer(b" " + text + b"  ", np.uint8)]
    cells = mix(data[:-3] * np.uint64(3) + data[1:-2] * np.uint64(5) + data[2:-1] * np.uint64(7) + data[3:] * np.uint64(11)) % np.uint64(GRAM_CELLS)
    starts = np.flatnonzero((data[:-1] == 0) & (data[1:] != 0))
    return cells.astype(np.int64), starts


@dataclass(frozen=True)
class Evidence:
    """Log odds of words (sorted hashes) and of character runs (by cell)."""

    words: np.ndarray
    word_odds: np.ndarray
    gram_odds: np.ndarray

    def inputs(self, text: bytes) -> np.ndarray:
        """``INPUTS`` numbers for each word."""
        text = text.translate(_PLAIN)
        words = word_hashes(text)
        out = np.ones((max(1, len(words)), INPUTS), np.float32)
        out[:, :2] = 0
        if len(words):
            if len(self.words):
                at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
                out[:, 0] = np.where(self.words[at] == words, self.word_odds[at], 0)
            cells, starts = word_grams(text)
            out[:, 1] = np.add.reduceat(self.gram_odds[cells], starts) / np.diff(np.append(starts, len(cells)))
        return out


def _log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Smoothed log odds, moved towards 0 by ``CAUTION`` standard errors; 0 below ``SUPPORT`` documents."""
    odds = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    doubt = CAUTION * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    return np.where(toxic + clean >= SUPPORT, np.sign(odds) * np.maximum(np.abs(odds) - doubt, 0), 0).astype(np.float32)


def learn_evidence(texts: list[bytes], toxic: np.ndarray) -> Evidence:
    """Counts the documents of each side that hold each word and each character run."""
    texts = [t.translate(_PLAIN) for t in texts]
    words = [distinct(word_hashes(t)) for t in texts]
    names, where = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]), return_inverse=True)
    side = np.repeat(toxic, [len(w) for w in words]).astype(float)
    bad, good = np.bincount(where, side, len(names)), np.bincount(where, 1 - side, len(names))
    grams = np.zeros((2, GRAM_CELLS))
    for text, mark in zip(texts, toxic):
        grams[int(mark), np.unique(word_grams(text)[0])] += 1
    n = int(toxic.sum())
    odds = _log_odds(bad, good, n, len(texts) - n)
    telling = odds != 0
    return Evidence(names[telling], odds[telling], _log_odds(grams[1], grams[0], n, len(texts) - n))


def windows_of(inputs: np.ndarray) -> np.ndarray:
    """All windows of a text; a row of zeros marks a place after its end."""
    n = 1 + max(0, -(-(len(inputs) - WINDOW) // STRIDE))
    padded = np.zeros(((n - 1) * STRIDE + WINDOW, INPUTS), np.float32)
    padded[:len(inputs)] = inputs
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW, axis=0)[::STRIDE].transpose(0, 2, 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Forward and backward passes in numpy; ``weights`` maps names to arrays."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None, seed: int = 5):
        rng = np.random.default_rng(seed)
        sizes = {f"{kind}{side}": (rows, 3 * HIDDEN) for side in "fb" for kind, rows in (("w", INPUTS), ("u", HIDDEN))}
        sizes |= {"attention": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
        self.weights = weights or {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in sizes.items()}

    def _read(self, x: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        """States of one recurrent layer, by place; ``x`` is (place, window, input).  A place after the end keeps the state."""
        w, u = self.weights["w" + side], self.weights["u" + side]
        entered, there = x @ w, x[:, :, 2:] > 0
        states = np.empty((*x.shape[:2], HIDDEN), np.float32)
        h = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            back = h @ u
            gates = _sigmoid(entered[t, :, :2 * HIDDEN] + back[:, :2 * HIDDEN])
            new = np.tanh(entered[t, :, 2 * HIDDEN:] + gates[:, HIDDEN:] * back[:, 2 * HIDDEN:])
            after = np.where(there[t], h + gates[:, :HIDDEN] * (new - h), h)
            if keep is not None:
                keep.append((t, h, back, gates, new))
            states[t] = h = after
        return states

    def _pool(self, x: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        heed = np.where(x[:, :, 2] > 0, states @ self.weights["attention"], -1e9)
        heed = np.exp(heed - heed.max(axis=0))
        heed /= heed.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", heed, states)
        return heed, pooled, _sigmoid(pooled @ self.weights["out"] + self.weights["bias"])

    def score(self, windows: np.ndarray) -> np.ndarray:
        """Probability that each window is toxic."""
        x = np.ascontiguousarray(windows.transpose(1, 0, 2))
        return self._pool(x, np.concatenate([self._read(x, side, None) for side in "fb"], axis=2))[2]

    def gradients(self, windows: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted logistic loss."""
        x = np.ascontiguousarray(windows.transpose(1, 0, 2))
        kept: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._read(x, side, kept[side]) for side in "fb"], axis=2)
        heed, pooled, p = self._pool(x, states)
        error = (p - labels) * weight / weight.sum()
        out = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.weights["out"]
        d_heed = np.einsum("bh,tbh->tb", d_pooled, states)
        d_heed = heed * (d_heed - (heed * d_heed).sum(axis=0))
        out["attention"] = np.einsum("tb,tbh->h", d_heed, states)
        d_states = heed[:, :, None] * d_pooled + d_heed[:, :, None] * self.weights["attention"]
        for side, columns in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            u = self.weights["u" + side]
            d_w, d_u = np.zeros_like(self.weights["w" + side]), np.zeros_like(u)
            carried = np.zeros((x.shape[1], HIDDEN))
            for t, h, back, gates, new in reversed(kept[side]):
                d = d_states[t, :, columns] + carried
                there = x[t, :, 2:] > 0
                d_new = there * d * gates[:, :HIDDEN] * (1 - new**2)
                d_gates = np.concatenate([there * d * (new - h), d_new * back[:, 2 * HIDDEN:]], axis=1) * gates * (1 - gates)
                d_w += x[t].T @ np.concatenate([d_gates, d_new], axis=1)
                d_back = np.concatenate([d_gates, d_new * gates[:, HIDDEN:]], axis=1)
                d_u += h.T @ d_back
                carried = d * np.where(there, 1 - gates[:, :HIDDEN], 1) + d_back @ u.T
            out |= {"w" + side: d_w, "u" + side: d_u}
        return out


@dataclass(frozen=True)
class ToxicityModel:
    evidence: Evidence
    weights: dict[str, np.ndarray]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Score of each text: that of its worst window."""
        if not texts:
            return np.zeros(0)
        windows = [windows_of(self.evidence.inputs(t)) for t in texts]
        starts = np.cumsum([0, *map(len, windows)])[:-1]
        network, whole = Network(self.weights), np.concatenate(windows)
        found = np.concatenate([network.score(whole[k:k + 4096]) for k in range(0, len(whole), 4096)])
        return np.maximum.reduceat(found, starts).astype(float)


def best_cut(scores: np.ndarray, labels: np.ndarray) -> float:
    """The log odds that part toxic from other windows with the fewest errors, midway between their neighbours."""
    order = np.argsort(scores)
    odds = np.log(np.clip(scores[order], 1e-12, 1 - 1e-7) / (1 - np.clip(scores[order], 1e-12, 1 - 1e-7)))
    missed = np.cumsum(labels[order])
    errors = missed[:-1] + np.cumsum((1 - labels[order])[::-1])[::-1][1:]
    at = np.flatnonzero(errors == errors.min())
    return float((odds[at[0]] + odds[at[-1] + 1]) / 2)


def train_model(texts: list[bytes], toxic: np.ndarray, steps: int = 400, rate: float = 0.02) -> ToxicityModel:
    """Trains evidence and network with Adam on the given labelled texts."""
    rng = np.random.default_rng(11)
    half = rng.permutation(len(texts)) % 2
    windows, labels = [np.zeros((1, WINDOW, INPUTS), np.float32)], [0.0]
    for side in (0, 1):
        others = np.flatnonzero(half != side)
        evidence = learn_evidence([texts[k] for k in others], toxic[others])
        for k in np.flatnonzero(half == side):
            own = windows_of(evidence.inputs(texts[k]))
            worst = int(own[:, :, :2].max(axis=2).max(axis=1).argmax())
            for at in {worst} if toxic[k] else {worst, int(rng.integers(len(own)))}:
                windows.append(own[at:at + 1])
                labels.append(float(toxic[k]))
    x, y = np.concatenate(windows), np.array(labels)
    network = Network()
    first = {k: np.zeros(v.shape) for k, v in network.weights.items()}
    second = {k: np.zeros(v.shape) for k, v in network.weights.items()}
    bad, good = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    for step in range(1, steps + 1 if len(bad) else 100):
        batch = np.concatenate([rng.choice(bad, 64) if len(bad) else bad, rng.choice(good, 192)])
        for k, g in network.gradients(x[batch], y[batch], np.ones(len(batch))).items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            network.weights[k] = (network.weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    if len(bad):
        network.weights["bias"] = (network.weights["bias"] - best_cut(network.score(x), y)).astype(np.float32)
    return ToxicityModel(learn_evidence(texts, toxic), network.weights)


def labelled_texts(documents: DataFrame, labels: DataFrame, training: Column, rows: int = TRAINING_ROWS) -> tuple[list[bytes], np.ndarray]:
    """At most ``rows`` labelled documents for which ``training`` holds."""
    chosen = (labels.filter(training & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    # The chosen labels are bounded by ``rows``, so they are sent to the documents.
    found = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic").orderBy(F.xxhash64("text"), "toxic").collect()
    return [(r.text or "").encode() for r in found], np.array([r.toxic == 1 for r in found], bool)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""

    def score(batches):
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(utf8(part.column("text"))), pa.float64())], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(score, "doc_id long, score double")
