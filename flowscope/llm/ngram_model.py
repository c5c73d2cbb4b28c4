"""Interpolated modified Kneser-Ney bigram model, counted in Spark and scored from memory-mapped tables.

Tokens are words and one end for each text; the start of a text is a context only.

1. Tasks count the word pairs of their documents and deal them to shards.  A context's
   pairs spread over ``SPREAD`` shards, so a very frequent word fills none.
2. Each shard adds up its pairs.  It writes them as a sorted hash array, and passes on
   each word's part of the unigram statistics.
3. Word shards add these up and write sorted hash arrays of their own.
4. Workers map the arrays from the shared folder and look hashes up by binary search.

The discount that pairs lose goes to the continuation probability, which gives a share
to unknown words; probabilities of all words after a context sum to 1.

NULL counts as empty text: its one token is the end.  Repeated rows count each time.
Without training rows all tokens are unknown.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.llm.staging import stored
from flowscope.llm.words import mix, utf8, word_hashes
from flowscope.sources.tables import fresh_path

START, END = np.uint64(1), np.uint64(2)
SPREAD = 8
#: Statistics of a word: occurrences, distinct words before it, distinct words after it that it had once, twice and more often.
STATS = ("count", "before", "once", "twice", "more")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PART = "kind int, shard int, numbers binary"


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(context * _STEP + word)


def text_pairs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts and tokens of all texts in order, and where each text begins."""
    words = [np.append(word_hashes(t), END) for t in texts]
    starts = np.cumsum([0, *map(len, words)])[:-1]
    tokens = np.concatenate([np.zeros(0, np.uint64), *words])
    contexts = np.roll(tokens, 1)
    contexts[starts] = START
    return contexts, tokens, starts


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length, compressed."""
    table = pa.table({str(k): pa.array(c) for k, c in enumerate(columns)})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpack(blocks) -> list[np.ndarray]:
    table = pa.concat_tables([pa.ipc.open_stream(b).read_all() for b in blocks])
    return [c.to_numpy() for c in table.columns]


def _summed(keys: list[np.ndarray], values: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Adds up the rows of ``values`` with equal keys; sorted by the keys, the first one above all."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
    keys = [k[order] for k in keys]
    first = np.ones(len(order), bool)
    first[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    at = np.flatnonzero(first)
    return [k[at] for k in keys], np.add.reduceat(values[order], at, axis=0) if len(at) else values


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards in the order of the hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _count(shards: int):
    def count(batches):
        for batch in batches:
            contexts, tokens, _ = text_pairs(utf8(batch.column("text")))
            (contexts, tokens), n = _summed([contexts, tokens], np.ones(len(tokens), np.int32))
            shard = _shard(mix(contexts), shards // SPREAD) * SPREAD + (tokens >> np.uint64(20)).astype(np.int64) % SPREAD
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            rows = [(k, _pack(contexts[order[a:b]], tokens[order[a:b]], n[order[a:b]])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int32()), pa.array([x for _, x in rows], pa.binary())], ["shard", "numbers"])

    return count


def _write(path: str, *arrays: np.ndarray) -> None:
    """Writes arrays one after another below a new name, then renames: a repeated task leaves the same file."""
    store, place = fs.FileSystem.from_uri(path)
    store.create_dir(place.rsplit("/", 1)[0], recursive=True)
    own = f"{place}.{np.random.default_rng().integers(1 << 62):x}"
    with store.open_output_stream(own) as out:
        for x in arrays:
            out.write(np.ascontiguousarray(x).tobytes())
    store.move(own, place)


def _merge_pairs(path: str, word_shards: int):
    def merge(group: pd.DataFrame) -> pd.DataFrame:
        shard = int(group["shard"].iloc[0])
        contexts, tokens, n = _unpack(group["numbers"])
        (contexts, tokens), n = _summed([contexts, tokens], n.astype(np.int64))
        keys = pair_keys(contexts, tokens)
        order = np.argsort(keys)
        _write(f"{path}/pairs-{shard:05d}", keys[order], n[order].astype(np.uint32))
        stats = np.zeros((2 * len(n), len(STATS)), np.int64)
        stats[:len(n), 0], stats[:len(n), 1] = n, 1
        stats[np.arange(len(n), 2 * len(n)), 1 + np.minimum(n, 3)] = 1
        (words,), stats = _summed([np.concatenate([tokens, contexts])], stats)
        cuts = np.searchsorted(_shard(words, word_shards), np.arange(word_shards + 1))
        rows = [(0, k, _pack(words[a:b], *stats[a:b].T.astype(np.int32))) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        rows.append((1, shard, np.bincount(np.minimum(n, 5), minlength=6)[1:5].astype(np.int64).tobytes()))
        return pd.DataFrame(rows, columns=["kind", "shard", "numbers"])

    return merge


def _merge_words(path: str):
    def merge(group: pd.DataFrame) -> pd.DataFrame:
        shard = int(group["shard"].iloc[0])
        words, *stats = _unpack(group["numbers"])
        (words,), stats = _summed([words], np.column_stack(stats).astype(np.int64))
        _write(f"{path}/words-{shard:05d}", words, stats)
        before = stats[:, 1]
        told = [stats[:, 0].sum(), (stats[:, 0] > 0).sum(), before.sum(), *np.bincount(np.minimum(before, 5), minlength=6)[1:5]]
        return pd.DataFrame({"numbers": [np.array(told, np.int64).tobytes()]})

    return merge


def discounts(n: np.ndarray) -> np.ndarray:
    """What a count of 0, 1, 2, and 3 or more loses, from how many counts are 1, 2, 3 and 4 (Chen and Goodman, 1998)."""
    n = np.maximum(n.astype(float), 1)
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))])


@dataclass(frozen=True)
class NgramModel:
    """Where the tables lie, and the few numbers that hold for all words."""

    path: str
    shards: int
    word_shards: int
    tokens: int
    types: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_types: np.ndarray


def train(documents: DataFrame) -> NgramModel:
    """Counts the ``text`` of all given documents."""
    rows = documents.select(F.col("text").cast("string").alias("text"))
    parts = max(1, rows.rdd.getNumPartitions())
    shards, word_shards = SPREAD * (1 + parts // 4), 1 + parts
    path = fresh_path(documents.sparkSession, "ngrams")
    path = path if ":" in path else f"file://{path}"
    merged = stored(rows.mapInArrow(_count(shards), "shard int, numbers binary").groupBy("shard").applyInPandas(_merge_pairs(path, word_shards), _PART), "statistics")
    pair_types = sum((np.frombuffer(r.numbers, np.int64) for r in merged.filter("kind = 1").collect()), np.zeros(4, np.int64))
    words = merged.filter("kind = 0").groupBy("shard").applyInPandas(_merge_words(path), "numbers binary").collect()
    tokens, types, pairs, *word_types = sum((np.frombuffer(r.numbers, np.int64) for r in words), np.zeros(7, np.int64)).tolist()
    return NgramModel(path, shards, word_shards, tokens, types, pairs, discounts(pair_types), discounts(np.array(word_types)), np.array(word_types))


class Tables:
    """The model's sorted hash arrays, mapped into memory."""

    def __init__(self, model: NgramModel):
        self.model = model
        self.store, self.place = fs.FileSystem.from_uri(model.path)
        self.open: dict[str, np.ndarray | None] = {}

    def _bytes(self, name: str) -> np.ndarray:
        if name not in self.open:
            path = f"{self.place}/{name}"
            found = self.store.get_file_info(path)
            if found.type != fs.FileType.File or not found.size:
                self.open[name] = np.zeros(0, np.uint8)
            elif isinstance(self.store, fs.LocalFileSystem):
                self.open[name] = np.memmap(path, np.uint8, "r")
            else:  # storage that cannot be mapped
                self.open[name] = np.frombuffer(self.store.open_input_stream(path).read(), np.uint8)
        return self.open[name]

    def _find(self, kind: str, shard: np.ndarray, keys: np.ndarray, width: int, kind_of: type, columns: int) -> np.ndarray:
        """Rows of numbers for ``keys``, which are sorted within each shard; zeros for absent ones."""
        out = np.zeros((len(keys), columns), np.int64)
        order = np.argsort(shard, kind="stable")
        for k in np.unique(shard).tolist():
            a, b = np.searchsorted(shard[order], (k, k + 1))
            data = self._bytes(f"{kind}-{k:05d}")
            rows = len(data) // (8 + width)
            if rows:
                known, numbers = data[:8 * rows].view(np.uint64), data[8 * rows:].view(kind_of).reshape(rows, columns)
                mine = order[a:b]
                at = np.minimum(np.searchsorted(known, keys[mine]), rows - 1)
                hit = known[at] == keys[mine]
                out[mine[hit]] = numbers[at[hit]]
        return out

    def words(self, words: np.ndarray) -> np.ndarray:
        """``STATS`` of each word."""
        return self._find("words", _shard(words, self.model.word_shards), words, 8 * len(STATS), np.int64, len(STATS))

    def pairs(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Count of each pair."""
        shard = _shard(mix(contexts), self.model.shards // SPREAD) * SPREAD + (tokens >> np.uint64(20)).astype(np.int64) % SPREAD
        return self._find("pairs", shard, pair_keys(contexts, tokens), 4, np.uint32, 1)[:, 0]

    def score(self, contexts: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each token after its context, and its count in training."""
        model = self.model
        words, where = np.unique(np.concatenate([tokens, contexts]), return_inverse=True)
        stats = self.words(words)
        token, context = stats[where[:len(tokens)]], stats[where[len(tokens):]]
        before = token[:, 1]
        lost = model.word_discounts[np.minimum(before, 3)]
        n1, n2, n3, _ = model.word_types
        spare = (model.word_discounts[1:] * (n1, n2, model.types - n1 - n2)).sum()
        unigram = (before - lost + spare / (model.types + 1)) / model.pairs if model.pairs else np.ones(len(tokens))
        n = self.pairs(contexts, tokens)
        seen = np.where(contexts == START, self.starts(), context[:, 0])
        gap = model.pair_discounts
        freed = context[:, 2] * gap[1] + context[:, 3] * gap[2] + context[:, 4] * gap[3]
        share = np.divide(n - gap[np.minimum(n, 3)], seen, out=np.zeros(len(n)), where=seen > 0)
        rest = np.divide(freed, seen, out=np.ones(len(n)), where=seen > 0)
        return np.log10(share + rest * unigram), token[:, 0]

    def starts(self) -> int:
        """Training texts: each has one end."""
        return int(self.words(np.array([END]))[0, 0])


def score_documents(documents: DataFrame, model: NgramModel, held_out: Column) -> DataFrame:
    """Model and add-one unigram log10 probabilities of every document, with its token counts."""

    def score(batches):
        tables = Tables(model)
        for batch in batches:
            for part in (batch.slice(at, 2000) for at in range(0, batch.num_rows, 2000)):
                contexts, tokens, starts = text_pairs(utf8(part.column("text")))
                logs, count = tables.score(contexts, tokens)
                base = np.log10((count + 1) / (model.tokens + model.types + 1))
                sums = [np.add.reduceat(x, starts) for x in (np.ones(len(tokens), np.int64), (count > 0).astype(np.int64), base, logs)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(sums[0]), pa.array(sums[1]), pa.array(np.full(len(starts), model.tokens)), pa.array(sums[2]), pa.array(sums[3])],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
