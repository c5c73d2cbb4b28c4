"""License notices against a comparison of every block with every notice.  All texts are made up around usual notices."""

import random
import re

from flowscope.llm import licenses

FILL = "river stone light the of under license public software free this is version by 4 0 mit".split()


def documents():
    rng = random.Random(5)
    notices = [t for own in licenses.NOTICES.values() for t in own]
    texts = [None, "", " ?! ", "CC-BY", "cc by cc by, CC. By", "ccby cc  BY-NC 4.0", "All rights\nreserved. GENERAL Public License", "all rights reservedé",
             "Released under the MIT License.", "Licensed under CC BY-NC 4.0.", "mit " * 3000]
    for k in range(160):
        words = rng.choice(notices).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(FILL)
        texts.append(" ".join(rng.choices(FILL, k=rng.randrange(90)) + words + rng.choices(FILL, k=rng.randrange(90))).title())
    return texts


def plain(text, share):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(k, label) for label, own in licenses.PHRASES.items() for p in own for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
    blocks = set()
    for label, own in licenses.NOTICES.items():
        for number, notice in enumerate(own):
            wanted, size = set(notice.split()), len(notice.split())
            for at in range(0, max(len(words), 1), size):
                common = len(wanted.intersection(words[at:at + 2 * size]))
                if common >= share * len(wanted) - 1e-9:
                    blocks.add((label, number, at, common / len(wanted)))
    base = sorted({label for _, label in places})
    starts = [k for k, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), base, sorted({*base, *(b[0] for b in blocks)}),
            1.0 if places else max((b[3] for b in blocks), default=0.0), sorted(blocks))


def test_equals_comparing_every_block(spark):
    texts = documents()
    table = spark.createDataFrame([(k, t, "x", 0) for k, t in enumerate(texts)], "doc_id long, text string, labels string, score int").repartition(4)
    for share in (0.9, 0.7):
        found = {r.doc_id: (*tuple(r)[1:8], sorted(tuple(b) for b in r.blocks)) for r in licenses.scan_licenses(table, share=share).collect()}
        assert found == {k: plain(t, share) for k, t in enumerate(texts)}


def test_labels_of_short_notices(spark):
    table = spark.createDataFrame([(1, "Released under the MIT License."), (2, "Licensed under CC BY-NC 4.0."), (3, "A quiet morning."), (3, "A quiet morning."),
                                   (None, "Licensed under the Apache License, Version 2.0.")], "doc_id long, text string")
    found = [(r.doc_id, r.base_labels, r.labels, r.score) for r in licenses.scan_licenses(table).collect()]
    assert sorted(found, key=str) == sorted([(1, [], ["mit"], 1.0), (2, ["cc-by"], ["cc-by", "cc-by-nc"], 1.0), (3, [], [], 0.0), (3, [], [], 0.0), (None, [], ["apache"], 1.0)], key=str)
    assert licenses.scan_licenses(table.limit(0)).count() == 0
