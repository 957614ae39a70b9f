from __future__ import annotations

import random
import re

from flightlegs.llm import license_scan as L


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(key, text):
    words = words_of(text)
    places = [(i, t.label) for t in L.PHRASES for i in range(len(words)) if words[i:i + len(t.words)] == t.words]
    labels, score = {label for _, label in places}, 1.0 if places else 0.0
    for t in L.LICENCES:
        needed, size = set(t.words), len(t.words)
        # A block may also reach over the end of the text.
        shares = [len(needed & set(words[i:i + size])) / len(needed) for i in range(len(words))]
        if 100 * max(shares, default=0) >= t.percent:
            labels.add(t.label)
            score = max(score, *shares)
    starts = [i for i, _ in places]
    return (key, len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})), ",".join(sorted(labels)), round(score, 9))


def test_scan_matches_brute_force(spark):
    rng = random.Random(6)
    pool = ("cc by general public license all rights reserved licensed under the apache license version 2 0 nc 4 gnu 3 "
            "permission is hereby granted free of charge to any person é word CC By").split()
    texts = [None, "", " .,", "cc", "CC\nBY", "cc by cc by", "(All) rights-reserved!", "General Public Licenses",
             "x " * 30_000 + "Licensed under the Apache License, Version 2.0", *(t.text for t in L.LICENCES)]
    for _ in range(300):
        words = rng.choices(pool, k=rng.randrange(1, 40))
        at = rng.randrange(len(words))
        words[at:at] = [w for w in rng.choice(L.PHRASES + L.LICENCES).words if rng.random() < 0.93]
        texts.append(rng.choice([" ", "\n", ", "]).join(words))
    rows = [(i, t, "clash", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, size int").repartition(3)
    got = sorted((*r[:7], round(r.score, 9)) for r in L.scan_licences(docs).collect())
    assert got == [expected(i, t) for i, t in enumerate(texts)]


def test_no_rows(spark):
    assert L.scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
