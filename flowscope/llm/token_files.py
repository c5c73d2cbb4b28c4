"""Token files: the ids of all documents in document order, as Parquet lists.

Files are range-partitioned and sorted by document id.  Token ids are dictionary
encoded, ids and positions by deltas; row groups and pages are small, and the page
indexes that Spark's writer adds let a reader fetch single documents, or only their
metadata, without the other pages.

Each document ends with ``end_id``.  NULL texts count as empty, so they hold the end
only.  Rows without an id come first.  Repeated rows are written each.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.llm.staging import local_copy, publish

LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0", "parquet.block.size": str(32 << 20), "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary": "true", "parquet.enable.dictionary#doc_id": "false", "parquet.enable.dictionary#start_in_part": "false",
}
SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, token_ids array<int>"


#: Stretches of text that the library encodes in one call, so that what it returns stays small.
STRETCHES = 1024
#: Bytes that a worker process may use for stretches it has encoded, with some 200 for the objects of each.
MOST_BYTES, OBJECTS = 250 << 20, 200


class WorkerEncoder:
    """Encodes texts by their stretches between single spaces, which repeat far more than texts do.

    Arrow cuts a batch and numbers its different stretches; only these are looked up among
    those already encoded, and their ids are then copied to every place where they stand.
    A cut before a space between two other characters is always a border of tokens.
    Texts with other white space next to a space are encoded whole.

    ``encode_whole`` encodes a list of any texts, to 32-bit numbers as bytes.  What has been
    learned is forgotten when it takes too much memory, however long the stretches are.
    """

    def __init__(self, encode_whole: Callable[[list[str]], list[bytes]]):
        self.encode_whole = encode_whole
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _look_up(self, stretches: list[str]) -> list[bytes | None]:
        """Ids of each stretch with the space before it; None where white space stands next to that space."""
        if self.held > MOST_BYTES:
            self.known, self.held = {}, 0
        found = list(map(self.known.get, stretches))
        new = [k for k, ids in enumerate(found) if ids is None and (s := stretches[k]) and not s[0].isspace() and not s[-1].isspace()]
        for k, ids in zip(new, self.encode_whole([" " + stretches[k] for k in new])):
            found[k] = self.known[stretches[k]] = ids
            self.held += len(stretches[k]) + len(ids) + OBJECTS
        return found

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has.  NULL counts as empty text."""
        column = pc.fill_null(column, "")
        cut = pc.split_pattern(column, " ")
        sizes, stretches = pc.list_value_length(cut).to_numpy(), cut.flatten()
        owner, first = np.repeat(np.arange(len(column)), sizes), np.cumsum(sizes) - sizes
        later = np.ones(len(stretches), bool)
        later[first] = False
        numbered = stretches.filter(pa.array(later)).dictionary_encode()
        found = self._look_up(numbered.dictionary.to_numpy(zero_copy_only=False).tolist())

        # Each text begins with an entry of its own: its first stretch, or all of it.
        entry = np.empty(len(stretches), np.int64)
        entry[later] = numbered.indices.to_numpy()
        entry[first] = len(found) + np.arange(len(column))
        heads = stretches.take(pa.array(first)).to_pylist()
        whole = np.array([n > 1 and h[-1:].isspace() for h, n in zip(heads, sizes.tolist())], bool)
        whole[owner[later][np.array([ids is None for ids in found], bool)[entry[later]]]] = True
        for k in np.flatnonzero(whole).tolist():
            heads[k] = column[k].as_py()
        known = [ids or b"" for ids in found] + self.encode_whole(heads)

        lengths = np.array([len(ids) for ids in known], np.int64) // 4
        begins, copied = (np.cumsum(lengths) - lengths)[entry], lengths[entry]
        copied[later & whole[owner]] = 0
        places = np.repeat(begins - np.cumsum(copied) + copied, copied) + np.arange(copied.sum())
        return np.frombuffer(b"".join(known), np.int32)[places], np.bincount(owner, copied, len(column)).astype(np.int64)


@lru_cache(maxsize=1)
def _worker_encoder(path: str) -> WorkerEncoder:
    """The encoder of this worker process: it keeps what it has learned from one task to the next."""
    from tokenizers import Tokenizer

    # Spark keeps the cores busy with tasks; threads of the library would only add to that.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tool = Tokenizer.from_file(path)
    vocabulary = tool.get_vocab(with_added_tokens=True)
    starts_with_space = np.zeros(max(vocabulary.values()) + 1, bool)
    starts_with_space[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def ids_of(parts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in tool.encode_batch_fast(parts, add_special_tokens=False)]

    def alone(parts: list[str]) -> list[bytes]:
        return [ids.tobytes() for at in range(0, len(parts), STRETCHES) for ids in ids_of(parts[at:at + STRETCHES])]

    def whole(parts: list[str]) -> list[bytes]:
        if not all(p[:1] == " " for p in parts) or "".join(parts).count(" ") != len(parts):
            return alone(parts)
        # Stretches that each begin with their only space: encoded in a row, they are told apart by the tokens that begin with a space.
        out = []
        for own in (parts[at:at + STRETCHES] for at in range(0, len(parts), STRETCHES)):
            ids = ids_of(["".join(own)])[0]
            cuts = (4 * np.flatnonzero(starts_with_space[ids])).tolist()
            row = ids.tobytes()
            out += [row[a:b] for a, b in zip(cuts, [*cuts[1:], len(row)])] if len(cuts) == len(own) and cuts[0] == 0 else alone(own)
        return out

    return WorkerEncoder(whole)


def library_encoder(spark: SparkSession, tokenizer: str) -> Callable[[], WorkerEncoder]:
    """A function, for use inside tasks, that gives an encoder which runs the ``tokenizers`` library on each new stretch of text."""
    with open(tokenizer, "rb") as file:
        name = publish(spark, "tokenizer", file.read())
    return lambda: _worker_encoder(local_copy(name))


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encodes ``text`` and writes one row for each document to ``path``."""
    make = library_encoder(documents.sparkSession, tokenizer)

    def encode(batches):
        own, part, at = make(), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
                ids, sizes = own.encode(rows.column("text"))
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
                ends = np.cumsum(sizes)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(sizes), part, np.int32)), pa.array(at + ends - sizes), pa.array(sizes), lists],
                    ["doc_id", "part", "start_in_part", "n_tokens", "token_ids"])
                at += int(sizes.sum())

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, SCHEMA).write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows with ``start``: the ids of all documents before, over all files."""
    files = spark.read.schema(SCHEMA).parquet(path)
    # One row for each written partition, numbered in document order.
    sizes = sorted(files.groupBy("part").agg(F.sum("n_tokens")).collect())
    before = np.cumsum([0, *(n for _, n in sizes)])
    offsets = spark.createDataFrame([(part, int(n)) for (part, _), n in zip(sizes, before)], "part int, before long")
    return files.join(F.broadcast(offsets), "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "token_ids")


def token_checksums(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids as little-endian 32-bit numbers."""

    def check(batches):
        for batch in batches:
            ids = batch.column("token_ids")
            ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            found = [zlib.crc32(flat[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.select("doc_id", "start", "n_tokens", "token_ids").mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
