"""License notices in documents: exact phrases, and text blocks that contain most words of a known notice.

Words are runs of ASCII letters and digits and of all other non-ASCII characters; A-Z are
lower-cased.  A notice of n words is sought in blocks of 2n words that start every n words,
so each stretch of n words lies within a block.  A block matches if it contains at least a
given share of the notice's distinct words.

All matching blocks are found without comparing each block with each notice.  The words of
all notices are ordered from rare to frequent by their counts over all documents.  A notice
of m distinct words of which r must be present leaves no block out if only those are tried
that hold one of its m - r + 1 rarest words (prefix filter); those with fewer than r words
of any notice (length filter), or fewer than r from the first common word on (positional
filter), are then dropped before words are compared.

A NULL text counts as empty: no words, no labels, score 0.  Repeated rows and NULL ids are
kept.  Other columns are left out, whatever their names.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.words import utf8

PHRASES = {"cc-by": ("cc by",), "gpl": ("general public license",), "reserved": ("all rights reserved",)}

#: Usual wordings of common license notices, by label.
NOTICES = {
    "agpl": (
        "licensed under the gnu affero general public license",
        "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation",
    ),
    "apache": (
        "licensed under the apache license version 2 0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis",
    ),
    "bsd": (
        "released under the bsd license",
        "use of this source code is governed by a bsd style license that can be found in the license file",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation",
    ),
    "cc-by": ("licensed under a creative commons attribution 4 0 international license", "licensed under cc by 4 0"),
    "cc-by-nc": ("licensed under a creative commons attribution noncommercial 4 0 international license", "licensed under cc by nc 4 0"),
    "cc-by-sa": ("licensed under a creative commons attribution sharealike 4 0 international license", "licensed under cc by sa 4 0"),
    "cc0": ("to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",),
    "gpl": (
        "this work is licensed under the gnu general public license version 3",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    ),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",),
    "lgpl": (
        "licensed under the gnu lesser general public license",
        "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
    ),
    "mit": (
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    ),
    "mpl": ("this source code form is subject to the terms of the mozilla public license",),
    "unlicense": ("this is free and unencumbered software released into the public domain",),
}
SHARE = 0.9

#: Each byte's lower-case form, or a space for bytes that belong to no word.
_LETTERS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))

SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, "
          "score double, blocks array<struct<label: string, notice: int, first_word: long, share: double>>")

_BLOCK = pa.struct([("label", pa.string()), ("notice", pa.int32()), ("first_word", pa.int64()), ("share", pa.float64())])
_ROW = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                  ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64()), ("blocks", pa.list_(_BLOCK))])


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text in order."""
    return text.translate(_LETTERS).split()


def phrase_places(words: list[bytes], phrases: Sequence[tuple[str, re.Pattern]]) -> list[tuple[int, str]]:
    """First word and label of each place where a phrase stands."""
    line = b" " + b" ".join(words) + b" "
    found = []
    for label, pattern in phrases:
        word = at = 0
        for match in pattern.finditer(line):
            word += line.count(b" ", at, match.start())
            at = match.start()
            found.append((word, label))
    return found


class Notices:
    """The notices, prepared for the search: words by rank from rare to frequent, and for each rare word its notices."""

    def __init__(self, notices: Mapping[str, Sequence[str]], counts: Mapping[str, int], share: float):
        texts = [(label, number, words_of(text.encode())) for label, own in notices.items() for number, text in enumerate(own)]
        order = sorted({w for *_, words in texts for w in words}, key=lambda w: (counts.get(w.decode(), 0), w))
        self.rank = {w: k for k, w in enumerate(order)}
        self.known, self.by_word = [], {}
        for label, number, words in texts:
            ranks = sorted({self.rank[w] for w in words})
            # The least whole number of words that makes up the share; 1e-9 takes rounding errors off.
            needed = max(1, -int(-(share * len(ranks) - 1e-9) // 1))
            for r in ranks[:len(ranks) - needed + 1]:
                self.by_word.setdefault(r, []).append(len(self.known))
            self.known.append((label, number, len(words), frozenset(ranks), needed))
        self.rare = frozenset(order[r] for r in self.by_word)

    def blocks(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """Label, number of the notice, first word and share of each matching block."""
        if self.rare.isdisjoint(words):
            return []
        hits = [(place, r) for place, r in enumerate(map(self.rank.get, words)) if r is not None]
        places = [place for place, _ in hits]
        tried = {(notice, block) for place, r in hits for notice in self.by_word.get(r, ())
                 for block in (place // self.known[notice][2] - 1, place // self.known[notice][2]) if block >= 0}
        found = []
        for notice, block in sorted(tried):
            label, number, size, ranks, needed = self.known[notice]
            own = sorted({r for _, r in hits[bisect_left(places, block * size):bisect_left(places, (block + 2) * size)]})
            if len(own) < needed:
                continue
            first = next(k for k, r in enumerate(own) if r in ranks)
            if len(own) - first < needed:
                continue
            common = len(ranks.intersection(own))
            if common >= needed:
                found.append((label, number, block * size, common / len(ranks)))
        return found


def word_counts(documents: DataFrame, words: frozenset[bytes]) -> dict[str, int]:
    """How often each of the given words stands in all documents."""

    def count(batches):
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in utf8(batch.column(0)):
                found.update(filter(words.__contains__, words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in found], pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    return dict(documents.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n")).collect())


def scan_licenses(documents: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, share: float = SHARE,
                  phrases: Mapping[str, Sequence[str]] = PHRASES) -> DataFrame:
    """One row for each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the exact phrases: places,
    first and last start (words count from 0, NULL without a place) and labels.  ``blocks``
    lists the blocks that contain ``share`` of a notice's words, ``labels`` all labels, and
    ``score`` is the largest share found; a phrase counts as 1.
    """
    every = frozenset(w for own in notices.values() for text in own for w in words_of(text.encode()))
    counts = word_counts(documents, every)
    exact = [(label, re.compile(b"(?= " + b" ".join(words_of(p.encode())) + b" )")) for label, own in phrases.items() for p in own]

    def scan(batches):
        known = Notices(notices, counts, share)
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                out = []
                for doc_id, text in zip(part.column(0).to_pylist(), utf8(part.column(1))):
                    words = words_of(text)
                    places, blocks = phrase_places(words, exact), known.blocks(words)
                    starts, base = [p for p, _ in places], {label for _, label in places}
                    out.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), sorted(base),
                                sorted(base.union(b[0] for b in blocks)), 1.0 if places else max((b[3] for b in blocks), default=0.0),
                                [dict(zip(("label", "notice", "first_word", "share"), b)) for b in blocks]))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _ROW)], schema=_ROW)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, SCHEMA)
