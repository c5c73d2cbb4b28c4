"""Fill-in-the-middle ordering against a plain version over characters.  All texts are made up."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from flowscope.llm import fill_in_middle, queries

TEXTS = [None, "", "\n", "one", "one\n", "\n\n\n", "é ñ\n漢字 😀\n\nlast", "has <M> inside\nand more", "ends with <\n<S\nP>\n", "x" * 9000,
         *("".join(random.Random(k).choice(["word ", "ü", "\n", "😀", "<", "a line of text\n", "-" * 700]) for _ in range(40 * k)) for k in range(1, 30))]


def plain(doc_id, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    told = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(told[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 100:
        return len(lines), "plain", None, None, text or ""
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_version_and_is_restored(spark):
    documents = spark.createDataFrame([(k % 35, t, "x", 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, form string, output int")
    done = fill_in_middle.fill_in_middle(documents)
    found = sorted(tuple(r) for r in done.withColumn("back", fill_in_middle.restored(F.col("form"), F.col("output"))).collect())
    want = sorted((k % 35, *plain(k % 35, t), t or "") for k, t in enumerate(TEXTS))
    assert repr(found) == repr(want)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_shares_and_missing_ids(spark):
    documents = spark.createDataFrame([(None, "a\nb\n"), (None, "a\nb\n"), *((k, "a\nb\nc") for k in range(400))], "doc_id long, text string")
    kept = {r.form: r.n for r in fill_in_middle.fill_in_middle(documents, percent=25, suffix_first=100).groupBy("form").agg(F.count("*").alias("n")).collect()}
    assert set(kept) == {"plain", "spm"} and 60 < kept["spm"] < 140
    assert fill_in_middle.fill_in_middle(documents.limit(0)).count() == 0


def test_digests_of_landed_documents(spark, tmp_path):
    spark.createDataFrame([(k, t) for k, t in enumerate(TEXTS)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for row in queries.fill_in_middle_digests(spark, str(tmp_path)).collect():
        want = plain(row.doc_id, TEXTS[row.doc_id])
        assert tuple(row)[1:5] == want[:4]
        assert row.output_sha256 == hashlib.sha256(want[4].encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((TEXTS[row.doc_id] or "").encode()).hexdigest()
