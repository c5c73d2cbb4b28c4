"""The whole pipeline over small tables.  All texts and personal data are made up."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline

WORDS = "river stone light quiet garden morning letter window silver mountain harbour winter candle paper forest".split()


def prose(seed, n=150):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ly"]) + ("." if k % 9 == 8 else "") for k in range(n))


def junk(seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS)[:3] + rng.choice(["###", "$$$", "%%%", "&&&"]) for _ in range(150))


def tables(spark, folder, texts, labels, items):
    documents = [(i, t, "en", None, len(t or ""), 0) for i, t in texts]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long, row int").coalesce(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_every_stage_takes_effect(spark, tmp_path):
    good, bad = [(k, prose(k)) for k in range(60)], [(100 + k, junk(k)) for k in range(60)]
    item = f"Which {prose(900, 25)} was it? It was the {prose(901, 6)}"
    leak = f"{prose(902)} {item} {prose(903)}"
    # One group of copies, with and without ids; test items in rows that lack or share an id; an address to mask.
    more = [(None, good[3][1]), (3, good[3][1]), (None, leak), (5, leak.replace("It", "it")), (200, f"{prose(904)} write to someone@example.org {prose(905)}")]
    folder = tables(spark, tmp_path, [*good, *bad, *more], [(i, 1, 0) for i, _ in good] + [(i, 0, 0) for i, _ in bad], [(1, item)])
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "token_ids"]
    rows = out.collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert all(r.token_ids == library.encode(r.text, add_special_tokens=False).ids and r.n_chars == len(r.text) for r in rows)
    texts = [r.text for r in rows]
    assert sorted(t for t in texts if "example" not in t and "someone" not in t and "write to" not in t) == sorted(t for _, t in good)
    assert sum("write to" in t for t in texts) == 1 and not any("someone@example.org" in t for t in texts)


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, [], [], [])).count() == 0
