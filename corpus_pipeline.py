"""Pipeline from raw documents to token ids: five stages, each stored before the next one starts.

``STAGES`` lists (name, function).  A function takes (spark, documents, folder of
tables) and returns the documents that stay, with the same columns; the last stage
adds their token ids.  :func:`run` applies all stages to the landed documents.

Documents are given as stored tables.  Each row stands for itself: rows may lack an id or
share one, and of equal rows one stays.  A NULL text counts as empty.  Without documents,
labels or test items the stages run all the same and drop nothing for want of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.llm import bpe, decontamination, near_duplicates, personal_data, quality
from flowscope.llm.queries import tokenizer_file
from flowscope.llm.staging import stored
from flowscope.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects; it learns from all labels of the given documents."""
    model = quality.learn_ranking(quality.training_features(docs, read_table(spark, folder, "labels"), F.lit(True)))
    return quality.keep_good_documents(docs, model)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, in a column of the returned name.

    A stored table is read in the same order each time, so the numbers stay the same.
    """
    name = "row"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()), name


def without(docs: DataFrame, found) -> DataFrame:
    """The documents but those that ``found`` names, given rows of ``doc_id`` (the row's number) and ``text``."""
    rows, name = numbered(docs)
    dropped = found(rows.select(F.col(name).alias("doc_id"), "text")).select(F.col("doc_id").alias(name))
    return rows.join(dropped, name, "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates (five-word shingles, similarity 0.8 or more)."""
    return without(docs, lambda rows: near_duplicates.near_duplicate_groups(rows).filter("not kept"))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a test item."""
    return without(docs, lambda rows: decontamination.find_contamination(rows, read_table(spark, folder, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in ``text`` by its kind and brings ``n_chars`` up to date."""
    clean = personal_data.redact_documents(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds each document's ids as ``token_ids``."""
    return bpe.encode_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_items),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The landed documents after all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
