"""The corpus operators applied to the landed ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings`` tables.

Each function takes (spark, folder of tables) and returns one row for each document, page
or vector, or for each match.  Tokenizer files come from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.llm import (
    bpe,
    decontamination,
    fill_in_middle,
    licenses,
    line_frequency,
    near_duplicates,
    ngram_model,
    personal_data,
    quality,
    token_files,
    toxicity,
    url_filter,
    vector_clusters,
)
from flowscope.llm.words import texts
from flowscope.sources.tables import fresh_path, read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(parts: int, fold: int, column: str = "doc_id") -> Column:
    """Whether the CRC-32 of the id's decimal text leaves ``fold``; false without an id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts == fold, F.lit(False))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in each document."""
    return personal_data.span_digest(personal_data.find_personal_data(read_table(spark, folder, "documents")))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and hash of each document's token ids, and hash of the text decoded from them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    encoder = bpe.make_encoder(documents, tokenizer_file())

    def digest(batches):
        own = encoder()
        decimal = {i: str(i) for i in own.merges.bytes_of}
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                ids = own.encode(texts(part.column("text")))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(",".join(map(decimal.__getitem__, x.tolist())).encode()).hexdigest() for x in ids], pa.string()),
                    pa.array([hashlib.sha256(own.merges.decode(x).encode()).hexdigest() for x in ids], pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 85 % or more."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), width=3, percent=85)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold test items, with the items."""
    return decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in the corpus's token files, with a checksum of its ids as read back."""
    path = fresh_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer_file(), path)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a model of six sevenths of the corpus."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(7, 2)
    return ngram_model.score_documents(documents, ngram_model.train(documents.filter(~held_out)), held_out)


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from four fifths of the labels."""
    documents, held_out = read_table(spark, folder, "documents"), in_fold(5, 0)
    model = toxicity.train_model(*toxicity.labelled_texts(documents, read_table(spark, folder, "labels"), ~held_out))
    return _judged(toxicity.score_toxicity(documents, model), held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, learned from two thirds of the labels."""
    documents, held_out = read_table(spark, folder, "documents"), in_fold(3, 1)
    model = quality.learn_ranking(quality.training_features(documents, read_table(spark, folder, "labels"), ~held_out))
    return _judged(quality.score_quality(documents, model), held_out)


def line_frequency_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Line and word statistics of each document, and whether it is kept."""
    return line_frequency.keep_original_documents(read_table(spark, folder, "documents"))


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with hashes of the new text and of the one restored from it."""
    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    form, output = F.col("form"), F.col("output")
    return fill_in_middle.fill_in_middle(read_table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(output).alias("output_sha256"),
        digest(fill_in_middle.restored(form, output)).alias("restored_sha256"))


def vector_cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding, with squared distances."""
    return vector_clusters.cluster_vectors(read_table(spark, folder, "embeddings"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document names or quotes."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")
