"""Fill-in-the-middle ordering: a document's middle part moves to its end, behind marks.

A text is cut at two ends of lines into prefix, middle and suffix, and written as
``<P>`` prefix ``<S>`` suffix ``<M>`` middle (form ``psm``) or ``<S>`` suffix ``<P>`` prefix
``<M>`` middle (form ``spm``).  The cuts follow from a hash of the document's id, so a
rerun gives the same rows.

A NULL text counts as empty.  An empty text, or one that holds a mark already, stays as it
is (form ``plain``).  A NULL id is hashed as an empty one.  Repeated rows are written each.
Other columns are left out, whatever their names.
"""

from __future__ import annotations

import hashlib
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.llm.words import utf8

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
BLOCK = 4096
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class LineEnds:
    """Finds the end of any line of a UTF-8 text.

    The text is split into blocks of fixed size.  A Fenwick tree holds each block's
    number of line breaks and code points, so one descent by halving steps finds the
    block of a line's end and what stands before that block; only this block is searched.
    """

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        self.text, self.size = text, -(-len(text) // BLOCK)
        starts = np.arange(0, len(text), BLOCK)
        breaks = np.add.reduceat(data == 10, starts, dtype=np.int64).tolist() if self.size else []
        points = np.add.reduceat(data & 0xC0 != 0x80, starts, dtype=np.int64).tolist() if self.size else []
        self.breaks, self.points = [0, *breaks], [0, *points]
        for k in range(1, self.size + 1):
            above = k + (k & -k)
            if above <= self.size:
                self.breaks[above] += self.breaks[k]
                self.points[above] += self.points[k]
        #: Lines, a last one without a line break included.
        self.lines = sum(breaks) + (not text.endswith(b"\n") and bool(text))

    def end(self, line: int) -> tuple[int, int]:
        """Where the first ``line`` lines end, in bytes and in code points."""
        if line == 0:
            return 0, 0
        block, left, points = 0, line, 0
        step = 1 << self.size.bit_length()
        while step:
            after = block + step
            if after <= self.size and self.breaks[after] < left:
                block, left, points = after, left - self.breaks[after], points + self.points[after]
            step >>= 1
        if block == self.size:  # the last line, which has no line break
            return len(self.text), points
        part = np.frombuffer(self.text, np.uint8, min(BLOCK, len(self.text) - block * BLOCK), block * BLOCK)
        size = int(np.flatnonzero(part == 10)[left - 1]) + 1
        return block * BLOCK + size, points + int(np.count_nonzero(part[:size] & 0xC0 != 0x80))


def rearrange(doc_id: int | None, text: bytes, seed: int, percent: int, suffix_first: int) -> tuple:
    """Lines, form, code points of prefix and middle, and the new text of one document."""
    ends = LineEnds(text)
    one, two, chosen, order = struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])
    if not text or chosen % 100 >= percent or any(mark in text for mark in MARKS):
        return ends.lines, "plain", None, None, text
    first, second = sorted((one % (ends.lines + 1), two % (ends.lines + 1)))
    (a, before), (b, until) = ends.end(first), ends.end(second)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        return ends.lines, "spm", before, until - before, b"".join([SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle])
    return ends.lines, "psm", before, until - before, b"".join([PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle])


def fill_in_middle(documents: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Each document with its text rearranged in ``output``.

    ``percent`` of the documents are rearranged, ``suffix_first`` percent of these with
    the suffix in front.  ``n`` counts lines; ``prefix_chars`` and ``middle_chars`` count
    code points and are NULL where the text stays as it is.
    """

    def work(batches):
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                done = [rearrange(i, t, seed, percent, suffix_first) for i, t in zip(part.column(0).to_pylist(), utf8(part.column(1)))]
                lines, forms, prefixes, middles, outputs = zip(*done)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lines, pa.int64()), pa.array(forms), pa.array(prefixes, pa.int64()),
                     pa.array(middles, pa.int64()), pa.array(outputs, pa.binary()).view(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(work, SCHEMA)


def restored(form: Column, output: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged."""
    part = F.split(output, "|".join(m.decode() for m in MARKS), -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
