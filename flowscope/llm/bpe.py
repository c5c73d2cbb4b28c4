"""Byte-level BPE with a lexicon of frequent words, compiled into a minimal acyclic transducer.

1. The pieces of all documents (words with their leading space, numbers, runs of
   punctuation or space) are counted, and the most frequent ones are encoded once.
2. They are compiled into the smallest automaton that accepts them: words share
   prefixes and suffixes.  Numbers on its transitions add up to a word's place in a
   list of id sequences.
3. The automaton goes to every executor as one file, which its workers map into memory.
4. A piece outside the lexicon is merged exactly, pair by pair, by the tokenizer's ranks.

The ids are those of the ``tokenizers`` library for the same file without special
tokens added; strings of special tokens in a text get their id.  NULL counts as empty
text, which has no ids.  Repeated rows are encoded each.
"""

from __future__ import annotations

import heapq
import json
from collections import Counter
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowscope.llm.staging import local_copy, publish, stored
from flowscope.llm.words import texts

#: Words of the lexicon.
LEXICON_WORDS = 50_000
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NONE = 1 << 62


@cache
def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next one from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Merges:
    """Vocabulary and merge ranks of a byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        told = json.loads(definition)
        letters = _byte_letters()
        vocabulary = told["model"]["vocab"]
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items() if all(c in letters for c in token)}
        self.special = {x["content"]: x["id"] for x in told.get("added_tokens", [])}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.first = np.array([vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in told["model"]["merges"])
        #: For two neighbouring ids: the rank of their merge, then the merged id.
        self.merged = {vocabulary[a] << 32 | vocabulary[b]: rank << 32 | vocabulary[a + b] for rank, (a, b) in enumerate(pairs)}
        self.pairs = np.array(sorted(self.merged), np.int64)
        self.ranks = np.array([self.merged[k] for k in self.pairs.tolist()], np.int64)
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, as 32-bit numbers: its pair of lowest rank is merged until none is left, in all pieces at once."""
        out = [self._merge_long(p) if len(p) > 100 else b"" for p in pieces]
        short = [k for k, p in enumerate(pieces) if 0 < len(p) <= 100]
        ids = self.first[np.frombuffer(b"".join(pieces[k] for k in short), np.uint8)]
        owner = np.repeat(short, [len(pieces[k]) for k in short])
        while len(ids) > 1:
            pair = ids[:-1] << 32 | ids[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            rank = np.where((self.pairs[at] == pair) & (owner[:-1] == owner[1:]), self.ranks[at], _NONE)
            begins = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(np.append(rank, _NONE), begins)
            ended = best == _NONE
            size = np.diff(np.append(begins, len(ids)))
            if ended.any():
                whole = ids.astype(np.int32).tobytes()
                for k, start, n in zip(owner[begins[ended]].tolist(), begins[ended].tolist(), size[ended].tolist()):
                    out[k] = whole[4 * start:4 * (start + n)]
            chosen = (rank == np.repeat(best, size)[:-1]) & (rank != _NONE)
            # Of overlapping equal pairs, as in "aaa", every second one is merged.
            places = np.flatnonzero(chosen)
            if len(places) > 1 and (np.diff(places) == 1).any():
                run = np.flatnonzero(np.diff(places, prepend=-2) != 1)
                inside = np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))
                places = places[inside % 2 == 0]
            ids[places] = rank[places] & 0xFFFFFFFF
            stay = ~np.repeat(ended, size)
            stay[places + 1] = False
            ids, owner = ids[stay], owner[stay]
        if len(ids):
            out[int(owner[0])] = ids.astype(np.int32).tobytes()
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """The same for a long piece, with a heap of pairs and links between neighbours."""
        ids = self.first[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(k: int) -> None:
            n = after[k] if k >= 0 else len(ids)
            if n < len(ids) and (found := self.merged.get(ids[k] << 32 | ids[n])) is not None:
                heapq.heappush(heap, (found >> 32, k, ids[k], ids[n]))

        for k in range(len(ids)):
            offer(k)
        while heap:
            _, k, a, b = heapq.heappop(heap)
            n = after[k]
            if ids[k] != a or n >= len(ids) or ids[n] != b:
                continue
            ids[k], ids[n] = self.merged[a << 32 | b] & 0xFFFFFFFF, -1
            after[k] = after[n]
            if after[k] < len(ids):
                before[after[k]] = k
            offer(k)
            offer(before[k])
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


def compile_lexicon(words: dict[bytes, bytes]) -> bytes:
    """The minimal acyclic transducer of ``words`` with their ids, as one block of 32-bit numbers.

    Words are added in order.  As soon as a state can no longer change it is replaced by
    an equal one, if there is one (Daciuk et al., 2000).  A transition carries the number
    of words that sort before it from its state on, so their sum is the word's place.
    """
    known: dict[tuple, int] = {}
    states: list[tuple[int, tuple]] = []  # words below, (ends here, transitions)

    def settle(ends: bool, arcs: list[tuple[int, int]]) -> int:
        key = (ends, tuple(arcs))
        if key not in known:
            known[key] = len(states)
            states.append((ends + sum(states[t][0] for _, t in arcs), key))
        return known[key]

    path: list[list] = [[False, []]]  # the states of the latest word: ends here, transitions
    last = b""
    for word in [*sorted(words), None]:
        shared = 0
        while word is not None and shared < min(len(last), len(word)) and last[shared] == word[shared]:
            shared += 1
        while len(path) > shared + 1:
            done = path.pop()
            path[-1][1].append((last[len(path) - 1], settle(*done)))
        if word is not None:
            path += [[False, []] for _ in word[shared:]]
            path[-1][0] = True
            last = word
    root = settle(*path[0])

    arcs = []
    for state, (_, (ends, after)) in enumerate(states):
        before = int(ends)
        for label, target in after:
            arcs.append((state << 8 | label, target, before))
            before += states[target][0]
    keys, targets, added = zip(*arcs) if arcs else ((), (), ())
    final = [int(ends) for _, (ends, _) in states]
    ordered = [words[w] for w in sorted(words)]
    places = [0, *accumulate(len(x) // 4 for x in ordered)]
    parts = (final, keys, targets, added, places, np.frombuffer(b"".join(ordered), np.int32))
    return np.array([root, *map(len, parts), *chain.from_iterable(parts)], np.int32).tobytes()


class Lexicon:
    """Looks words up in a compiled transducer."""

    def __init__(self, numbers: np.ndarray):
        self.root = int(numbers[0])
        cuts = np.cumsum(numbers[1:7])
        self.final, self.keys, self.targets, self.added, self.places, self.ids = np.split(numbers[7:], cuts[:-1])

    @classmethod
    def mapped(cls, path: str) -> Lexicon:
        return cls(np.memmap(path, np.int32, "r"))

    def get(self, words: list[bytes]) -> list[bytes | None]:
        """The ids of each word, or None if the lexicon lacks it.  All words take their next step together."""
        if not len(self.keys):
            return [None] * len(words)
        text, lengths = np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words], np.int64)
        starts = np.cumsum(lengths) - lengths
        state, place = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        going = np.flatnonzero(lengths > 0)
        step = 0
        while len(going):
            key = state[going] << 8 | text[starts[going] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[at] == key
            state[going] = np.where(found, self.targets[at], -1)
            place[going] += self.added[at]
            step += 1
            going = going[found & (lengths[going] > step)]
        known = (state >= 0) & (self.final[state] == 1) & (lengths > 0)
        place[~known] = 0
        return [self.ids[a:b].tobytes() if k else None for k, a, b in zip(known.tolist(), self.places[place].tolist(), self.places[place + 1].tolist())]


class UnitEncoder:
    """Encodes texts by their stretches between single spaces, which repeat far more than texts do.

    A cut before a space that stands between two other characters is always a border
    of pieces.  Texts with other white space next to a space are encoded whole.
    ``encode_whole`` encodes a list of any texts, to 32-bit numbers as bytes.
    """

    def __init__(self, encode_whole, limit: int = 500_000):
        self.encode_whole, self.limit = encode_whole, limit
        self.known: dict[str, bytes | None] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        units = [t.split(" ") for t in texts]
        new = set(chain.from_iterable(units))
        if len(self.known) > self.limit:
            self.known = {}
        new.difference_update(self.known)
        regular = [u for u in new if u and not u[0].isspace() and not u[-1].isspace()]
        self.known.update(dict.fromkeys(new))
        self.known.update(zip(regular, self.encode_whole([" " + u for u in regular])))
        heads = self.encode_whole([u[0] for u in units])
        out = []
        for text, (first, *rest), head in zip(texts, units, heads):
            found = list(map(self.known.__getitem__, rest))
            if None in found or rest and first[-1:].isspace():
                found, head = (), self.encode_whole([text])[0]
            out.append(np.frombuffer(b"".join([head, *found]), np.int32))
        return out


class LexiconEncoder(UnitEncoder):
    """Encodes with a lexicon and exact merges."""

    def __init__(self, merges: Merges, lexicon: Lexicon):
        super().__init__(self._whole)
        self.merges, self.lexicon = merges, lexicon
        self.pieces: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        """Looks unknown pieces up in the lexicon and merges those that it lacks."""
        if len(self.pieces) > self.limit:
            self.pieces = {}
        new = [p for p in pieces if p not in self.pieces]
        words = [p.encode() for p in new]
        found = self.lexicon.get(words)
        absent = [k for k, ids in enumerate(found) if ids is None]
        for k, ids in zip(absent, self.merges.merge([words[k] for k in absent])):
            found[k] = ids
        self.pieces.update(zip(new, found))

    def _whole(self, texts: list[str]) -> list[bytes]:
        special = self.merges.special
        if special and self.merges.split.search("\n".join(texts)):
            cut = [[x for part in self.merges.split.split(t) for x in ([part] if part in special else _PIECES.findall(part))] for t in texts]
            self._learn(set(chain.from_iterable(cut)).difference(special))
            known = self.pieces | {s: np.int32(i).tobytes() for s, i in special.items()}
        else:
            cut = list(map(_PIECES.findall, texts))
            self._learn(set(chain.from_iterable(cut)))
            known = self.pieces
        return [b"".join(map(known.__getitem__, x)) for x in cut]


def _count_pieces(batches):
    """Pieces of each batch with their counts, by way of the counts of its units."""
    for batch in batches:
        units: Counter[str] = Counter()
        for text in texts(batch.column("text")):
            units.update(text.split(" "))
        pieces: Counter[str] = Counter()
        for unit, n in units.items():
            for piece in _PIECES.findall(" " + unit):
                pieces[piece] += n
        yield pa.RecordBatch.from_arrays([pa.array(list(pieces), pa.string()), pa.array(list(pieces.values()), pa.int64())], ["piece", "n"])


def frequent_pieces(documents: DataFrame, size: int = LEXICON_WORDS) -> list[str]:
    """The most frequent pieces of all documents, at most ``size``.

    A histogram of the counts tells from which count on ``size`` pieces suffice, so only
    those leave the executors.  Units are cut at every space, so pieces of several
    spaces are counted as single ones; such pieces are merged when they occur.
    """
    counted = documents.select(F.col("text").cast("string").alias("text")).mapInArrow(_count_pieces, "piece string, n long")
    # Steps of a quarter of a doubling: a few hundred at any input size.
    counted = stored(counted.groupBy("piece").agg(F.sum("n").alias("n")).withColumn("step", F.floor(4 * F.log2("n")).cast("int")), "pieces")
    total, cut = 0, None
    for step, n in sorted(counted.groupBy("step").count().collect(), reverse=True):
        total += n
        if total > size:
            break
        cut = step
    return [] if cut is None else [r.piece for r in counted.filter(F.col("step") >= cut).select("piece").collect()]


def make_encoder(documents: DataFrame, tokenizer: str):
    """Builds the lexicon of ``documents`` and returns a function that makes the encoder inside a task.

    ``tokenizer``: path of a byte-level BPE file of the ``tokenizers`` library.
    """
    spark = documents.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    merges = Merges(definition)
    frequent = [p.encode() for p in frequent_pieces(documents)]
    words = dict(zip(frequent, merges.merge(frequent)))
    lexicon = publish(spark, "lexicon", compile_lexicon(words))
    rules = publish(spark, "merges", definition.encode())

    def encoder() -> LexiconEncoder:
        with open(local_copy(rules), encoding="utf-8") as file:
            return LexiconEncoder(Merges(file.read()), Lexicon.mapped(local_copy(lexicon)))

    return encoder


def id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    """An Arrow column of the id arrays."""
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """The documents with their token ids in a further column ``token_ids``, which replaces one of that name."""
    encoder = make_encoder(documents, tokenizer)
    rows = documents.drop("token_ids")
    place = rows.columns.index("text")

    def encode(batches):
        own = encoder()
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                ids = id_lists(own.encode(texts(part.column(place))))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "token_ids"])

    return rows.mapInArrow(encode, T.StructType([*rows.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))
