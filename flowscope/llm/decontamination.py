"""Benchmark decontamination: which documents contain test items.

The test items form a BM25 inverted index.  Every passage of every document is a
query against it.  Scores are shares of an item's score for its own text, so one
threshold suits short and long items.  The search skips by upper bounds, as block-max
WAND does: first passages whose words cannot reach the threshold in any of a few
large groups of items, then blocks of items whose largest scores cannot.  Whatever reaches the threshold is
verified: the item's question and answer must both occur in the passage.

Passages are windows of twice the longest item, half overlapping, so each
occurrence lies whole in one of them.  The index is sent to the tasks in shares of
at most ``SHARE`` items; each share is one pass over the documents.

Empty and NULL texts, on either side, match nothing.  Repeated items and documents
are reported each.  Without items the result is empty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.words import distinct, shingles, utf8, word_hashes

#: Test items of one index.
SHARE = 20_000
BLOCK = 16
#: Groups of items with a bound for each of them and each word.
GROUPS = 64
SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


@dataclass
class ItemIndex:
    """Postings of a share of the test items, with each word's largest score overall and in each block of items."""

    ids: list[int]
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    #: Words in a run of each item's question: five, or all of a shorter one.
    widths: list[int]
    terms: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    shares: np.ndarray
    group_most: np.ndarray
    block_starts: np.ndarray
    blocks: np.ndarray
    block_most: np.ndarray
    window: int


def _question_and_answer(text: str) -> tuple[str, str]:
    """An item's last line, or else its last sentence, is the answer; an item of one sentence is all question."""
    text = text.strip()
    cut = text.rfind("\n")
    if cut < 0:
        cut = text.rstrip(".!? ").rfind(". ") + 1
    return (text[:cut], text[cut:]) if cut > 0 else (text, "")


def build_index(items: list[tuple[int, str]], k: float = 1.2, b: float = 0.75) -> ItemIndex:
    """Indexes (id, text) items; those without words are left out."""
    items = [x for x in items if x[1].split()]
    words = [word_hashes(t.encode()) for _, t in items]
    parts = [_question_and_answer(t) for _, t in items]
    lengths = np.array([len(w) for w in words] or [1], float)
    found = [np.unique(w, return_counts=True) for w in words]
    terms, where = np.unique(np.concatenate([u for u, _ in found] or [np.zeros(0, np.uint64)]), return_inverse=True)
    owner = np.repeat(np.arange(len(items)), [len(u) for u, _ in found])
    count = np.concatenate([c for _, c in found] or [np.zeros(0)])
    holders = np.bincount(where, minlength=len(terms))
    weight = np.log1p((len(items) - holders + 0.5) / (holders + 0.5))[where]
    score = weight * count * (k + 1) / (count + k * (1 - b + b * lengths[owner] / lengths.mean())) if len(owner) else count
    score = score / np.maximum(np.bincount(owner, score, minlength=len(items)), 1e-9)[owner]
    order = np.lexsort((owner, where))
    where, owner, score = where[order], owner[order], score[order]
    starts = np.searchsorted(where, np.arange(len(terms) + 1))
    group = np.flatnonzero(np.diff(where * (len(items) // BLOCK + 1) + owner // BLOCK, prepend=-1))
    group_most = np.zeros((len(terms), GROUPS), np.float32)
    np.maximum.at(group_most, (where, owner * GROUPS // max(1, len(items))), score.astype(np.float32))
    return ItemIndex(
        [i for i, _ in items], [distinct(shingles(word_hashes(q.encode()), 5)) for q, _ in parts], [distinct(word_hashes(a.encode())) for _, a in parts],
        [min(5, len(word_hashes(q.encode())) or 5) for q, _ in parts], terms, starts, owner, score,
        group_most,
        np.searchsorted(where[group], np.arange(len(terms) + 1)), owner[group] // BLOCK, np.maximum.reduceat(score, group) if len(group) else score,
        int(lengths.max() * 1.25) + 1)


def _gather(starts: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Positions of all postings of ``terms``."""
    size = starts[terms + 1] - starts[terms]
    return np.repeat(starts[terms] - np.cumsum(size) + size, size) + np.arange(size.sum())


def search(index: ItemIndex, known: np.ndarray, threshold: float) -> list[tuple[int, float]]:
    """Items that a passage with the index terms ``known`` scores at ``threshold`` or more."""
    at = _gather(index.block_starts, known)
    bounds = np.bincount(index.blocks[at], index.block_most[at])
    if not (bounds >= threshold).any():
        return []
    at = _gather(index.starts, known)
    at = at[bounds[index.items[at] // BLOCK] >= threshold]
    scores = np.bincount(index.items[at], index.shares[at])
    return [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= threshold)]


def _contained(part: np.ndarray, whole: np.ndarray) -> float:
    return float(np.isin(part, whole).mean()) if len(part) else 1.0


def matches(index: ItemIndex, words: np.ndarray, places: np.ndarray, threshold: float, overlap: float) -> dict[int, tuple[float, float, float]]:
    """Verified items of one document: score, question overlap and answer overlap of the best passage.

    ``places``: for each word its number among the index terms, or -1.
    """
    at = np.flatnonzero(places >= 0)
    if not len(at):
        return {}
    # Each word counts once for each half of a passage.
    size = len(index.terms)
    cells = distinct(at // index.window * size + places[at])
    half, term = np.divmod(cells, size)
    first = np.flatnonzero(np.diff(half, prepend=-1))
    reach = np.zeros((len(words) // index.window + 2, GROUPS), np.float32)
    reach[half[first]] = np.add.reduceat(index.group_most[term], first, axis=0)
    out: dict[int, tuple[float, float, float]] = {}
    for k in np.flatnonzero(((reach[:-1] + reach[1:]) >= threshold - 1e-4).any(axis=1)):
        a, b = np.searchsorted(half, (k, k + 2))
        for item, score in search(index, distinct(term[a:b]), threshold):
            passage = words[k * index.window:(k + 2) * index.window]
            question, answer = _contained(index.questions[item], shingles(passage, index.widths[item])), _contained(index.answers[item], passage)
            if question >= overlap and answer >= overlap:
                out[item] = max(out.get(item, (0.0, 0.0, 0.0)), (score, question, answer))
    return out


def find_contamination(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """One row for each document and test item that it contains.

    ``threshold``: share of an item's own BM25 score from which a passage is verified.
    ``overlap``: share of the question's five-word runs (a shorter question is one run), and of the answer's words,
    that the passage must hold.
    """
    items = benchmark.filter("text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    shares = max(1, -(-items.count() // SHARE))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for share in range(shares):
        index = build_index([(r.item_id, r.text) for r in items.filter(F.pmod(F.xxhash64("text", "item_id"), F.lit(shares)) == share).orderBy("item_id", "text").collect()])
        part = rows.mapInArrow(_matcher(index, threshold, overlap), SCHEMA)
        found = part if found is None else found.union(part)
    return found


def _matcher(index: ItemIndex, threshold: float, overlap: float):
    def match(batches):
        for batch in batches:
            out = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                if len(index.terms) and text:
                    words = word_hashes(text)
                    places = np.searchsorted(index.terms, words)
                    places[places == len(index.terms)] = 0
                    places[index.terms[places] != words] = -1
                    out.extend((doc, index.ids[i], *x) for i, x in matches(index, words, places, threshold, overlap).items())
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(list(zip(*out)) or [()] * 5, [pa.int64()] * 2 + [pa.float64()] * 3)],
                                             ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return match
