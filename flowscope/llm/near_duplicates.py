"""Near-duplicate documents, found by fast similarity sketching and confirmed on full shingle sets.

1. A document becomes its set of word shingles.  Equal sets form one class.
2. Each class gets a sketch.  In every round each shingle hash falls into one bin
   with a value; a bin keeps its least value, and earlier rounds win.  After
   ``SKETCH`` rounds each round serves a single bin, so every coordinate fills, and
   agreement of coordinates is concentrated around the Jaccard similarity
   (Dahlgaard, Knudsen and Thorup, 2017).
3. Bands of the sketch put classes into buckets; buckets that share a class form a
   neighbourhood.  Similar classes lie in one neighbourhood.
4. Inside a neighbourhood the full sets are compared.  Large neighbourhoods are cut
   into blocks, and each pair of blocks is a group of its own with a bounded number
   of shingles.  A group returns no pairs but the components it found.
5. Components across groups name each document's group by its smallest id.

Tables that a skewed join reads are stored first: both of its sides are then
shuffled for that join alone, and adaptive execution can split a hot key.

At the lowest linked similarity a pair misses all 30 bands with a probability of
(1 - 0.8^6)^30 = 1e-4 for a threshold of 0.8, and 7e-7 for 0.85; more similar pairs
are missed far more rarely, and members of larger groups have several links.

A document without words is linked with nothing.  Rows without an id are
linked with equal sets only and never name a group.  Repeated rows are copies of each other.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.components import connected_components
from flowscope.llm.staging import stored
from flowscope.llm.words import distinct, mix, shingles, utf8, word_hashes

BANDS, BAND_ROWS = 30, 6
SKETCH = BANDS * BAND_ROWS
#: Shingles, and members, of a block of a neighbourhood on average.
BLOCK_SHINGLES, BLOCK_MEMBERS = 400_000, 400
_LOW = np.uint64(0xFFFFFFFF)


def sketch(sets: list[np.ndarray], size: int = SKETCH) -> np.ndarray:
    """A row of ``size`` coordinates for each non-empty set of 64-bit hashes."""
    out = np.full((len(sets), size), np.iinfo(np.uint64).max, np.uint64)
    flat = out.reshape(-1)
    lengths = np.array([len(s) for s in sets], np.int64)
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owners = np.repeat(np.arange(len(sets)), lengths)
    for turn in range(2 * size):
        if len(values) == 0:
            break
        drawn = mix(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        bins = (drawn >> np.uint64(32)) % np.uint64(size) if turn < size else np.uint64(turn - size)
        np.minimum.at(flat, owners * size + np.asarray(bins, np.int64), (np.uint64(turn) << np.uint64(32)) | (drawn & _LOW))
        open_rows = (out == np.iinfo(np.uint64).max).any(axis=1)
        if not open_rows.all():
            still = open_rows[owners]
            values, owners = values[still], owners[still]
    return out


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of each sketch."""
    parts = sketches.reshape(len(sketches), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def _sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    return [distinct(shingles(word_hashes(text), width)) for text in texts]


def _set_key(shingle_set: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(shingle_set.tobytes()) if len(shingle_set) else None


def _describe(batches, width: int):
    """Shingle count, set key and band keys of each document."""
    for batch in batches:
        for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
            sets = _sets(utf8(part.column("text")), width)
            full = [s for s in sets if len(s)]
            bands = iter(band_keys(sketch(full)).tolist())
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_key(s) for s in sets], pa.binary()),
                pa.array([next(bands) if len(s) else [] for s in sets], pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])


def _full_sets(batches, width: int):
    """The shingle sets themselves, as bytes."""
    for batch in batches:
        for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
            sets = _sets(utf8(part.column("text")), width)
            found = pa.RecordBatch.from_arrays([
                part.column("set_key"), part.column("hood"), part.column("blocks"), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["set_key", "hood", "blocks", "shingles"])
            # An id that occurs with several texts meets the classes of all of them; each text serves its own.
            yield found.filter(pa.array([_set_key(s) == key for s, key in zip(sets, part.column("set_key").to_pylist())], pa.bool_()))


def link_sets(sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None) -> np.ndarray:
    """Component number of each set, where sets of at least ``percent`` per cent Jaccard similarity are linked.

    Grows one component at a time and compares each member it takes with the sets
    that no component has yet.  ``sides``: compare only sets of different sides
    (the two blocks of a pair; inside a block another group compares).
    """
    lengths = np.array([len(s) for s in sets], np.int64)
    names, columns = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    rows = [columns[a:b] for a, b in zip(starts[:-1], starts[1:])]
    component = np.full(len(sets), -1)
    marked = np.zeros(len(names), np.int32)
    left = np.arange(len(sets))
    for first in range(len(sets)):
        if component[first] >= 0:
            continue
        component[first] = first
        left = left[component[left] < 0]
        frontier, cells = [first], None
        while frontier and len(left):
            now = frontier.pop()
            if cells is None:
                cells, offsets = np.concatenate([rows[k] for k in left]), np.concatenate([[0], np.cumsum(lengths[left])[:-1]])
            marked[rows[now]] = 1
            shared = np.add.reduceat(marked[cells], offsets)
            marked[rows[now]] = 0
            linked = 100 * shared >= percent * (lengths[now] + lengths[left] - shared)
            if sides is not None:
                linked &= sides[left] != sides[now]
            if linked.any():
                component[left[linked]] = first
                frontier.extend(left[linked].tolist())
                left, cells = left[~linked], None
    return component


def _link_group(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links from each set of one group to the first of its component."""
    group = group.drop_duplicates("set_key").sort_values("set_key")
    keys = group["set_key"].to_list()
    sides = group["block"].to_numpy() if group["one"].iloc[0] != group["two"].iloc[0] else None
    found = link_sets([np.frombuffer(x, np.uint64) for x in group["shingles"]], percent, sides)
    return pd.DataFrame({"a": keys, "b": [keys[k] for k in found]})[found != np.arange(len(found))]


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest linked id) and ``kept`` of every document.

    ``width``: words of a shingle.  ``percent``: least Jaccard similarity of a link.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stored(rows.mapInArrow(partial(_describe, width=width), "doc_id long, n_shingles long, set_key binary, bands array<long>"), "sketches")
    classes = stored(described.filter("set_key is not null").groupBy("set_key")
                     .agg(F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "classes")

    buckets = classes.select("set_key", F.explode("bands").alias("band"))
    hubs = stored(buckets.groupBy("band").agg(F.min("set_key").alias("hub"), F.count(F.lit(1)).alias("members")).filter("members > 1"), "buckets")
    near = buckets.join(hubs, "band").select(F.col("set_key").alias("a"), F.col("hub").alias("b"))
    hoods = connected_components(near).withColumnsRenamed({"node": "set_key", "component": "hood"})
    members = stored(classes.join(hoods, "set_key").select("set_key", "least_id", "n_shingles", "hood"), "members")
    sizes = stored(members.groupBy("hood").agg(F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS)).cast("int").alias("blocks")), "sizes")
    members = members.join(sizes, "hood").select("set_key", F.col("least_id").alias("doc_id"), "hood", "blocks")

    full = rows.join(members, "doc_id").mapInArrow(partial(_full_sets, width=width), "set_key binary, hood binary, blocks int, shingles binary")
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    paired = (full.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("set_key", "shingles", "hood", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        return _link_group(group, percent)

    links = paired.groupBy("hood", "one", "two").applyInPandas(link, "a binary, b binary")
    groups = connected_components(links).withColumnsRenamed({"node": "set_key", "component": "group"})

    named = stored(classes.select("set_key", "least_id").join(groups, "set_key"), "groups")
    least = stored(named.groupBy("group").agg(F.min("least_id").alias("group_id")), "names")
    named = named.join(least, "group").select("set_key", "group_id")
    label = stored(classes.select("set_key", "least_id").join(named, "set_key", "left").select("set_key", F.coalesce("group_id", "least_id").alias("class_id")), "labels")
    out = described.select("doc_id", "n_shingles", "set_key").join(label, "set_key", "left")
    component = F.coalesce("class_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
