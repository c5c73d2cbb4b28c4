"""Quality rules: line frequency across documents, with DataFrame functions only.

Lines are normalised (lower case, no white space) and hashed.  A line that more than
``limit`` documents of one source hold is boilerplate and removed; a document that
loses more than ``max_loss`` of its word characters is rejected.  A document counts
once as a holder however often it repeats a line, but loses every occurrence.

Base rules reject documents with fewer than 20 words or with more than 30 % of their
words in repeated eight-word windows (compared by 64-bit hashes).

NULL texts have no words and stay NULL.  A NULL source is a source of its own.  Repeated
rows count as documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.llm.staging import stored

WINDOW = 8
_SPACES = r"[\x20\x09-\x0D]+"
#: White space inside a line.
_BLANKS = " \t\x0b\x0c\r"


def words_of(text: Column) -> Column:
    """The words of a text, in order."""
    return F.filter(F.split(text, _SPACES), lambda w: w != "")


def without(text: Column, characters: str) -> Column:
    """``text`` without any of ``characters``."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def window_hashes(words: Column) -> Column:
    """A hash of each ``WINDOW``-word window, in order."""
    last = F.size(words) - (WINDOW - 1)
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))).otherwise(F.array().cast("array<long>"))


def repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur at least twice.

    Windows are sorted by hash, so equal ones are neighbours; the places of the repeated
    ones, in order, then cover as many words as they are apart, at most a window each.
    ``windows`` should be a column of its own, as it is read more than once.
    """
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(ordered: Column) -> Column:
        twice = F.transform(ordered, lambda w, k: F.when(
            (w["h"] == F.get(ordered, k - 1)["h"]) | (w["h"] == F.get(ordered, k + 1)["h"]), w["i"]))
        places = F.array_sort(F.filter(twice, lambda i: i.isNotNull()))
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(places, start, lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])

    # The lambda binds the sorted array to a name, so that it is computed once.
    once = F.element_at(F.transform(F.array(placed), covered), 1)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(once).cast("long")


def text_measures(documents: DataFrame) -> DataFrame:
    """``doc_id``, word and character counts, and the base verdict of each document, with its ``row_key`` and text."""
    given = F.col("text").cast("string")
    text = F.coalesce(given, F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: F.ltrim(x, F.lit(_BLANKS)) != "")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row"), given.alias("given"), text.alias("text"), words_of(text).alias("words"))
    rows = rows.select("doc_id", "row", "given", "text", "words", lines.alias("lines"), window_hashes(F.col("words")).alias("windows"))
    return rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(without(F.col("text"), "#*$%&|<>"))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), repeated_words(F.col("windows")).alias("n_repeat_words"),
        "row", F.col("given").alias("text"),
    ).withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))


def row_key() -> Column:
    """A hash that only rows of equal id, source and text share; such rows hold the same boilerplate."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64(F.col("source").cast("string")), F.col("text").cast("string"))


def frequent_lines(documents: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """The lines of each document with their places, and those that more than ``limit`` documents of a source hold."""
    squeezed = F.lower(without(F.col("text").cast("string"), _BLANKS))
    lines = F.transform(F.split(squeezed, "\n"), lambda x, i: F.struct(F.xxhash64(x).alias("line"), i.alias("place"), F.length(x).alias("chars")))

    def marked(ordered: Column) -> Column:
        return F.transform(ordered, lambda x, k: x.withField("first", F.coalesce(F.get(ordered, k - 1)["line"] != x["line"], F.lit(True))))

    # Equal lines are neighbours once sorted.  The outer lambda binds the sorted array to a name, so that it is computed once.
    once = F.element_at(F.transform(F.array(F.sort_array(F.filter(lines, lambda x: x["chars"] > 0))), marked), 1)
    rows = documents.select(row_key().alias("row"), F.xxhash64(F.col("source").cast("string")).alias("host"), F.explode(once).alias("x")).select("row", "host", "x.*")
    counted = rows.filter("first").groupBy("host", "line").agg(F.count(F.lit(1)).alias("holders")).filter(F.col("holders") > limit)
    return rows, counted


def without_lines(text: Column, places: Column) -> Column:
    """``text`` without the lines at ``places``, which count from 0 and are in order."""

    def rest(lines: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(places, lambda i: i + 1))
        ends = F.concat(places, F.array(F.size(lines)))
        return F.array_join(F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a))), "\n")

    # The lambda binds the lines to a name, so that the text is split once.
    return F.element_at(F.transform(F.array(F.split(text, "\n")), rest), 1)


def keep_original_documents(documents: DataFrame, limit: int = 50, max_loss: float = 0.5) -> DataFrame:
    """All measures of each document with ``boilerplate_chars``, ``kept``, and ``clean_text``, its text without boilerplate lines.

    ``limit``: documents of a source that may share a line.  ``max_loss``: share of a
    document's word characters that may be boilerplate.
    """
    rows, frequent = frequent_lines(documents, limit)
    # Stored, so that the join below shuffles both sides and can split a line that very many documents hold.
    lost = (rows.join(stored(frequent, "lines"), ["host", "line"]).groupBy("row")
            .agg(F.sort_array(F.collect_set(F.struct("place", "chars"))).alias("lost")))
    chars = F.aggregate("lost", F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    clean = F.when(F.col("lost").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.transform("lost", lambda x: x["place"])))
    out = text_measures(documents).join(lost, "row", "left").withColumn("boilerplate_chars", F.coalesce(chars, F.lit(0))).withColumn("clean_text", clean)
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("boilerplate_chars") <= max_loss * F.col("word_chars"))).drop("row", "text", "lost")
