"""Corpus operators against brute force, exact round trips and odd rows.

All texts are made up for the tests, personal data and credentials included.
"""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from flowscope.llm import bpe, decontamination, line_frequency, near_duplicates, ngram_model, personal_data, quality, token_files, toxicity, url_filter
from flowscope.llm.words import shingles, word_hashes
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = "river stone light quiet garden morning letter window silver mountain harbour winter candle paper forest".split()


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n)) + "."


def rows(*texts):
    return [(k, t, None if k % 2 else "en", None if k == 1 else "s", None if t is None else len(t)) for k, t in enumerate(texts)]


ODD = (None, "", " \n\t ", "one", "é ñ 漢字 😀", "word " * 3000, "x" * 5000)


def test_word_hashes_follow_ascii_splitting():
    seen = {}
    for text in ("Aa aA\tb\x0bB \x1c É é", "", " a", "abc " * 50):
        words = text.encode().lower().split()
        found = word_hashes(text.encode()).tolist()
        assert len(found) == len(words)
        assert all(seen.setdefault(w, h) == h for w, h in zip(words, found))
    assert len(set(seen.values())) == len(seen)


def test_near_duplicates_match_brute_force(spark):
    base = prose(1).split()
    texts = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(2, 40, 4)]
    texts += [" ".join(base), " ".join(base), prose(2), prose(3), prose(3).upper(), "a b", "a b", *ODD]
    documents = spark.createDataFrame(rows(*texts), SCHEMA)
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[k:k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(documents, 3, 85).collect()}
    assert {k: (r.component_id, r.n_shingles, r.kept) for k, r in found.items()} == {k: (g, len(sets[k]), g == k) for k, g in enumerate(group)}


def test_similar_sets_link_across_blocks():
    rng = np.random.default_rng(3)
    base = np.sort(rng.integers(1 << 60, size=100).astype(np.uint64))
    sets = [np.sort(np.append(base[3:], rng.integers(1 << 60, size=3).astype(np.uint64))) for _ in range(6)] + [base + np.uint64(1)]
    assert near_duplicates.link_sets(sets, 80).tolist() == [0] * 6 + [6]
    assert near_duplicates.link_sets(sets, 80, np.array([0, 0, 0, 1, 1, 1, 1])).tolist() == [0] * 6 + [6]


def test_sketches_fill_and_estimate_similarity():
    rng = np.random.default_rng(4)
    a = rng.integers(1 << 62, size=1000).astype(np.uint64)
    found = near_duplicates.sketch([a, np.append(a[:800], a[:200] + np.uint64(1)), a[:1]])
    assert (found < np.iinfo(np.uint64).max).all()
    assert abs((found[0] == found[1]).mean() - 800 / 1200) < 0.15


def test_strict_personal_data_matches_plain_patterns():
    def plain(t):
        out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
        out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t) if all(int(p) <= 255 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", t):
            d = [int(c) for c in m[0] if c.isdigit()][::-1]
            if 12 <= len(d) <= 19 and (sum(d[::2]) + sum(x * 2 - 9 * (x > 4) for x in d[1::2])) % 10 == 0:
                out.append((m.start(), 2, m.end()))
        out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", t) if 9 <= len(re.findall("[0-9]", m[0])) <= 15]
        return sorted(out)

    rng = random.Random(5)
    parts = ["a", ".", "@", "1", "25", "300", "+", "-", " ", "(", ")", "é", "4111111111111111", "1.2.3.4", "b@c.d", "0001"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(24)))
        assert personal_data.strict_spans(text) == plain(text), text


def test_personal_data_is_found_and_masked(spark):
    texts = [f"{prose(k, 8)} mail ann.{k}@mail.example.com password=ab12cd34ef56 end" for k in range(20)] + [*ODD]
    documents = spark.createDataFrame(rows(*texts), SCHEMA)
    found = {r.doc_id: r for r in personal_data.span_digest(personal_data.find_personal_data(documents)).collect()}
    assert all(found[k].n_email == 1 and "credential:" in found[k].spans for k in range(20))
    assert found[20].spans == "" and found[20].base_sha256 == hashlib.sha256(b"").hexdigest()
    clean = {r.doc_id: r for r in personal_data.redact_documents(documents).collect()}
    assert clean[3].text.endswith("mail <email> password=<credential> end")
    assert [clean[20 + k].text for k in range(len(ODD))] == list(ODD)


def test_reliability_favours_labelers_that_agree():
    patterns = np.array([[2, 2, 2], [1, 1, 1], [2, 2, 1], [1, 1, 2]])
    belief = personal_data.estimate_reliability(patterns, np.array([50.0, 50, 20, 20]))
    assert belief[0] > 0.9 and belief[1] < 0.1 and belief[2] > 0.5 > belief[3]


def test_bpe_equals_the_library(spark):
    library = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(6)
    parts = ["the", " ", "  ", "\n", ".", "!!", "'s", "é", "1", "½", "漢", "<|endoftext|>", "<|end", "\u3000", "😀", "aaaa", "ab" * 90]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(400)] + [*ODD]
    documents = spark.createDataFrame(rows(*texts), SCHEMA).withColumn("token_ids", F.lit("clash"))
    merges = bpe.Merges(open(TOKENIZER, encoding="utf-8").read())
    for r in bpe.encode_documents(documents, TOKENIZER).collect():
        assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert merges.decode(np.array(r.token_ids, np.int32)) == (r.text or "")


def test_lexicon_holds_exactly_its_words():
    words = {w.encode(): np.array([k, k + 1], np.int32).tobytes() for k, w in enumerate(["a", "ab", "abc", "bc", "xbc", "é", "tops", "taps"])}
    lexicon = bpe.Lexicon(np.frombuffer(bpe.compile_lexicon(words), np.int32))
    assert lexicon.get(list(words)) == list(words.values())
    assert lexicon.get([b"", b"abcd", b"t", b"tup", b"zz"]) == [None] * 5
    assert bpe.Lexicon(np.frombuffer(bpe.compile_lexicon({}), np.int32)).get([b"a"]) == [None]


def test_token_files_round_trip(spark, scratch_dir):
    library = Tokenizer.from_file(TOKENIZER)
    texts = [prose(k, 30) for k in range(50)] + [*ODD]
    path = os.path.join(scratch_dir, "tokens")
    token_files.write_token_files(spark.createDataFrame(rows(*texts), SCHEMA).repartition(5), TOKENIZER, path)
    at = 0
    for r in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        want = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (r.start, r.token_ids, r.n_tokens) == (at, want, len(want))
        at += len(want)


def test_token_files_can_be_read_in_part(spark, tmp_path):
    path = str(tmp_path / "tokens")
    texts = [prose(k, 400) for k in range(400)]
    token_files.write_token_files(spark.createDataFrame(rows(*texts), SCHEMA), TOKENIZER, path)
    seen = 0
    for file in tmp_path.glob("tokens/*.parquet"):
        for k in range(pq.ParquetFile(file).metadata.num_row_groups):
            group = pq.ParquetFile(file).metadata.row_group(k)
            columns = {group.column(c).path_in_schema.split(".")[0]: group.column(c) for c in range(group.num_columns)}
            assert group.total_byte_size <= 64 << 20 and all(c.has_offset_index and c.has_column_index for c in columns.values())
            assert "RLE_DICTIONARY" in columns["token_ids"].encodings
            assert {"DELTA_BINARY_PACKED"} <= set(columns["doc_id"].encodings) and "DELTA_BINARY_PACKED" in columns["start_in_part"].encodings
            seen += group.num_rows
    assert seen == len(texts)
    library = Tokenizer.from_file(TOKENIZER)
    one = token_files.read_token_files(spark, path).filter("doc_id = 123").first()
    assert one.token_ids == [*library.encode(texts[123], add_special_tokens=False).ids, 0]


def test_stretches_encoded_in_a_row_equal_the_library(spark):
    library = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(8)
    parts = [" ", "  ", "\n", " a", "b", "é", "<|endoftext|>", " 12", "\u00a0", "\t x", "'s", "😀", "word", "..."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(3000)]
    own = token_files._worker_encoder(TOKENIZER)
    for some in (texts, texts[:1], [], ["", None], ["x" * 9000 + " a", None, "a  b"]):
        ids, sizes = own.encode(pa.array(some, pa.string()))
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes))[:-1]] == [library.encode(t or "", add_special_tokens=False).ids for t in some]


def test_contamination_needs_question_and_answer(spark):
    items = [(k, f"{prose(100 + k, 25)} {prose(200 + k, 6)}") for k in range(30)] + [(77, None), (78, "")]
    half = items[4][1].split()
    texts = [f"{prose(1, 300)} {items[2][1].upper()} {prose(2, 300)}", prose(3, 500), items[5][1], " ".join(half[:12]), *ODD, prose(104, 25), prose(204, 6)]
    found = decontamination.find_contamination(spark.createDataFrame(rows(*texts), SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 2), (2, 5)}
    nothing = decontamination.find_contamination(spark.createDataFrame(rows(*texts), SCHEMA), spark.createDataFrame([], "item_id long, text string"))
    assert nothing.count() == 0


def test_contamination_equals_comparing_every_passage(spark):
    rng = random.Random(12)
    items = [(k, f"{prose(300 + k, rng.choice([3, 8, 30, 90]))} {prose(400 + k, rng.choice([1, 4, 12]))}") for k in range(40)]
    items += [(50, items[3][1]), (51, items[3][1]), (52, items[4][1].upper())]
    texts = []
    for k in range(120):
        question, answer = items[rng.randrange(40)][1].split(". ")
        shown = question.split()
        for _ in range(rng.choice([0, 0, 1, 20])):
            shown[rng.randrange(len(shown))] = "other"
        kept = rng.choice([answer, answer, "", prose(900 + k, 3)])
        texts.append(f"{prose(500 + k, rng.randrange(1, 400))} {' '.join(shown)}. {kept} {prose(700 + k, rng.randrange(1, 400))}")
    size = int(max(len(t.split()) for _, t in items) * 1.25) + 1

    def runs(words, width):
        return {tuple(words[k:k + width]) for k in range(len(words) - width + 1)}

    want = set()
    for doc, text in enumerate(texts):
        words = text.lower().split()
        for item, t in items:
            question, answer = ([*x.split()] for x in t.lower().split(". "))
            question[-1] += "."
            width = min(5, len(question))
            for at in range(0, len(words), size):
                passage = words[at:at + 2 * size]
                own, said = runs(question, width), set(answer)
                if len(own & runs(passage, width)) >= 0.8 * len(own) and len(said & set(passage)) >= 0.8 * len(said):
                    want.add((doc, item))
    found = decontamination.find_contamination(spark.createDataFrame(rows(*texts), SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and 20 < len(want)


def test_short_items_are_found_in_longer_documents(spark):
    items = [(1, "quartz violin harbour"), (2, "Who sang? Nobody knew. Orpheus"), (3, prose(7, 20))]
    texts = [f"{prose(1, 40)} quartz violin harbour {prose(2, 40)}", f"{prose(3, 40)} harbour quartz {prose(4, 40)} violin", f"{prose(5, 40)} who sang? nobody knew. orpheus {prose(6, 9)}"]
    found = decontamination.find_contamination(spark.createDataFrame(rows(*texts), SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 1), (2, 2)}


def test_language_model_sums_to_one_and_counts_exactly(spark):
    texts = ["a b a b c", "a b d", "c a b", "a b a c", "d d a b", "b c", *ODD[:4]]
    documents = spark.createDataFrame(rows(*texts), SCHEMA)
    model = ngram_model.train(documents)
    tokens = Counter(w for t in texts for w in [*(t or "").split(), "</s>"])
    assert (model.tokens, model.types) == (sum(tokens.values()), len(tokens))
    tables = ngram_model.Tables(model)
    words = np.concatenate([word_hashes(" ".join(w for w in tokens if w != "</s>").encode()), [ngram_model.END, np.uint64(12345)]])
    for context in (words[0], words[2], ngram_model.START, np.uint64(999)):
        logs, _ = tables.score(np.full(len(words), context), words)
        assert (10**logs).sum() == pytest.approx(1, abs=1e-6)
    scored = {r.doc_id: r for r in ngram_model.score_documents(documents, model, F.lit(False)).collect()}
    want = sum(np.log10((tokens[w] + 1) / (model.tokens + model.types + 1)) for w in [*"a b d".split(), "</s>"])
    assert scored[1].base_score == pytest.approx(want) and scored[1].n_tokens == 4
    assert scored[6].n_tokens == 1


def test_language_model_matches_plain_formulas(spark):
    texts = ["a b a b c", "a b d", "c a b", "a b a c", "d d a b", "b c", "e a f b g"]
    documents = spark.createDataFrame(rows(*texts), SCHEMA)
    pairs = Counter(p for t in texts for w in [["<s>", *t.split(), "</s>"]] for p in zip(w, w[1:]))
    before, seen = Counter(w for _, w in pairs), Counter()
    for (context, _), n in pairs.items():
        seen[context] += n
    gaps, word_gaps = (ngram_model.discounts(np.array([list(c.values()).count(k) for k in (1, 2, 3, 4)])) for c in (pairs, before))

    def probability(context, word):
        spare = sum(word_gaps[min(n, 3)] for n in before.values())
        unigram = (before[word] - word_gaps[min(before[word], 3)] + spare / (len(before) + 1)) / len(pairs)
        freed = sum(gaps[min(n, 3)] for (c, _), n in pairs.items() if c == context)
        n = pairs[context, word]
        return (n - gaps[min(n, 3)] + freed * unigram) / seen[context]

    found = {r.doc_id: r.score for r in ngram_model.score_documents(documents, ngram_model.train(documents), F.lit(False)).collect()}
    for k, t in enumerate(texts):
        words = ["<s>", *t.split(), "</s>"]
        assert found[k] == pytest.approx(sum(np.log10(probability(*p)) for p in zip(words, words[1:])))


def test_gradients_of_the_network():
    rng = np.random.default_rng(0)
    network = toxicity.Network()
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    x, y = rng.normal(size=(5, 8, 3)), np.array([1, 0, 1, 0, 1.0])
    x[:, :, 2] = 1
    x[2, 5:] = 0
    found = network.gradients(x, y, np.ones(5))
    for name, weight in network.weights.items():
        at, losses = (0,) * weight.ndim, []
        for step in (1e-3, -2e-3):
            weight[at] += step
            p = network.score(x)
            losses.append(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())
        weight[at] += 1e-3
        assert found[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, abs=1e-5)


def test_toxic_words_are_learned_and_found_in_long_texts():
    texts = [prose(k) for k in range(400)]
    toxic = np.arange(400) % 4 == 0
    texts = [t + " you idiot, total scum" if bad else t for t, bad in zip(texts, toxic)]
    model = toxicity.train_model([t.encode() for t in texts], toxic, steps=200)
    scores = model.scores([prose(900, 2000).encode() + b" you idiot, total scum " + prose(901, 2000).encode(), prose(902, 4000).encode(), b""])
    assert scores[0] >= 0.5 > scores[1] and scores[2] < 0.5
    assert len(toxicity.windows_of(np.ones((100, 3)))) * toxicity.STRIDE + toxicity.WINDOW - toxicity.STRIDE >= 100


def test_quality_ranks_junk_below_prose():
    good, junk = [prose(k).encode() for k in range(60)], [(WORDS[k % 15] + "!! ").upper().encode() * 60 for k in range(20)]
    marks = np.array([True] * 60 + [False] * 20)
    model = quality.fit_ranking(quality.text_features(good + junk), marks)
    assert ((model.scores(quality.text_features([prose(99).encode(), b"STONE!! " * 50])) >= 0.5) == [True, False]).all()
    assert np.isfinite(model.scores(quality.text_features([b"", b" "]))).all()
    assert (quality.fit_ranking(quality.text_features(good), np.ones(60, bool)).scores(quality.text_features(good)) == 0.5).all()


def test_quality_learns_from_every_labelled_document(spark):
    # made-up features, of which the first tells good from bad
    rng = np.random.default_rng(8)
    features, good = rng.random((9000, len(quality.FEATURES))), rng.random(9000) < 0.6
    features[:, 0] = np.clip(0.4 + 0.2 * good + rng.normal(0, 0.15, 9000), 0, 1)
    table = spark.createDataFrame([(bool(g), x) for g, x in zip(good, features.tolist())], "good boolean, features array<double>")
    found, want = quality.learn_ranking(table.repartition(5)), quality.fit_ranking(features, good)
    assert np.allclose(found.weights, want.weights, rtol=1e-6, atol=1e-8)
    assert np.allclose([found.threshold, found.spread], [want.threshold, want.spread], rtol=1e-6)
    # The slope of the loss over all pairs, each by itself, vanishes at these weights.
    x, y = features[good], features[~good]
    lost = 1 / (1 + np.exp((x @ found.weights)[:, None] - y @ found.weights))
    slope = (lost.sum(1) @ x - lost.sum(0) @ y) / lost.size - 1e-3 * found.weights
    assert np.abs(slope).max() < 1e-4


def test_line_frequency_measures_and_boilerplate(spark):
    shared = "this notice stands in very many documents of the same site and is long enough to matter here"
    texts = [f"{shared}\n{prose(k, 4)}" for k in range(60)] + [prose(500 + k, 40) for k in range(5)] + ["a b c d e f g h " * 5, *ODD]
    found = {r.doc_id: r for r in line_frequency.keep_original_documents(spark.createDataFrame(rows(*texts), SCHEMA)).collect()}
    assert not found[5].kept and found[5].boilerplate_chars == len(shared.replace(" ", ""))
    assert found[61].kept and not found[61].base_failed
    assert (found[65].n_words, found[65].n_repeat_words, found[65].base_failed) == (40, 40, True)
    assert len(found) == len(texts)


def test_boilerplate_lines_leave_the_text(spark):
    shared = "All rights reserved"
    texts = [f"{shared}\n\n{prose(k, 30)}\n  all rights RESERVED\n{prose(k + 100, 5)}\n" for k in range(4)] + [f"{shared}\n{shared}", prose(9, 30), None]
    documents = spark.createDataFrame([(None if k == 3 else min(k, 5), t, "s") for k, t in enumerate(texts)] + [(0, prose(8, 30) + "\nend", "s")], "doc_id long, text string, source string")
    found = line_frequency.keep_original_documents(documents, limit=4)
    want = [f"\n{prose(k, 30)}\n{prose(k + 100, 5)}\n" for k in range(4)] + ["", prose(9, 30), None, prose(8, 30) + "\nend"]
    assert Counter(r.clean_text for r in found.collect()) == Counter(want)


def test_every_occurrence_of_boilerplate_is_lost(spark):
    texts = [f"share this page\n{prose(k, 30)}" for k in range(3)] + ["\n".join(f"share this page\n{prose(k, 1)}" for k in range(40))]
    found = {r.doc_id: r for r in line_frequency.keep_original_documents(spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)], "doc_id long, text string, source string"), limit=3).collect()}
    assert [found[k].boilerplate_chars for k in range(4)] == [13, 13, 13, 40 * 13]
    assert [found[k].kept for k in range(4)] == [True, True, True, False]


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://A.example.net/en/1", "http://example.net/de/1", "http://net", "https://x.example.com/de/?q", "x://y.org/fr/a#b", "http://myexample.com/de/", None, "no scheme", "http://h?a/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [found[k].rule for k in range(9)] == ["example.net/en/", "net/", None, "example.com/de/", "org/fr/", None, None, None, None]
    assert (found[0].host, found[0].path, found[0].verdict) == ("a.example.net", "/en/1", "allow")
    assert (found[8].host, found[8].path, found[6].host) == ("h", "", "")
    assert all(r.verdict in ("allow", "block") for r in found.values())


def test_url_model_matches_plain_counts(spark):
    urls = [("abab/a", True), ("AB_é", True), ("ba/ba", False), ("", False), ("bbb", False)]
    classes = {c: k for k, c in enumerate(url_filter.ALPHABET, 1)}
    counts = {True: Counter(), False: Counter()}
    for url, allowed in urls:
        seen = [url_filter.START] * 2 + [classes.get(c, 0) for c in url.lower()]
        counts[allowed].update(tuple(seen[k - 2:k + 1]) for k in range(2, len(seen)))

    def probability(side, gram):
        p = 1 / url_filter.CLASSES
        for length in range(3):
            follow = Counter()
            for g, n in counts[side].items():
                if g[2 - length:2] == gram[2 - length:2]:
                    follow[g[2]] += n
            p = (follow[gram[2]] + (len(follow) + 1) * p) / (sum(follow.values()) + len(follow) + 1)
        return p

    ruled = spark.createDataFrame(urls, "url string, allowed boolean").select(url_filter.grams(F.col("url")).alias("grams"), "allowed")
    ratios = {r.gram: r.ratio for r in url_filter.log_ratios(ruled).collect()}
    assert len(ratios) == url_filter.CLASSES**3
    for gram in [*counts[True], *counts[False], (5, 6, 7), (1, 2, 9), (39, 39, 0)]:
        number = (gram[0] * url_filter.CLASSES + gram[1]) * url_filter.CLASSES + gram[2]
        assert ratios[number] == pytest.approx(np.log(probability(True, gram) / probability(False, gram)))


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES[1:4]])
def test_stages_keep_columns_and_clean_documents(spark, root, stage):
    documents = spark.createDataFrame(rows(*[prose(k, 60) for k in range(12)], None, ""), SCHEMA).withColumn("spans", F.lit(1))
    found = stage(spark, documents, root)
    assert found.columns == documents.columns and found.count() == 14
    assert stage(spark, documents.limit(0), root).count() == 0


def test_shingles_of_short_texts():
    assert len(shingles(word_hashes(b"a b"), 3)) == 1 and len(shingles(word_hashes(b""), 3)) == 0
