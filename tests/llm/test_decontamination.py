from __future__ import annotations

import random
import re

import pytest

from flightlegs.llm.decontamination import find_contamination


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items, size):
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        item = words_of(item)
        length = min(size, len(item))
        windows = {tuple(item[i:i + length]) for i in range(len(item) - length + 1)} if item else set()
        for at in range(len(words) - length + 1):
            if tuple(words[at:at + length]) in windows:
                hit |= set(range(at, at + length))
                names |= {str(name)} - {"None"}
    return len(words), len(hit), sorted(names), sorted(hit)


@pytest.mark.parametrize("seed, vocabulary", [(1, 300), (2, 4), (3, 12)])
def test_every_shared_window_is_found(spark, seed, vocabulary):
    rng = random.Random(seed)
    pool = [f"w{i}" for i in range(vocabulary)] + ["É", "é", "the", "ΑΣ"]

    def some(least, most):
        return rng.choice([" ", ", ", "."]).join(rng.choices(pool, k=rng.randrange(least, most)))
    items = [(i, some(10, 40)) for i in range(20)] + [(30, some(3, 4)), (31, some(9, 10)), (32, "One!"), (33, ""), (34, None),
                                                      (None, some(12, 15)), (1, some(11, 14))]
    texts = [None, "", " .,", "one", "x " * 20_000, "ONE, two"]
    for _ in range(150):
        words = words_of(some(1, 60))
        for _ in range(rng.randrange(3)):
            item = words_of(rng.choice(items)[1])
            a = rng.randrange(len(item) + 1)
            words[(at := rng.randrange(len(words) + 1)):at] = item[a:a + rng.randrange(5, 30)]
        texts.append(rng.choice(["", "("]) + rng.choice([" ", "\n", "-"]).join(words).upper().replace("É", "é"))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts * 2)],
                                 "doc_id long, text string, at int, key string").repartition(3)
    benchmark = spark.createDataFrame([(*row, 0) for row in items], "item_id long, text string, size int")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], [i for s in r.spans for i in range(s.start, s.end)])
           for r in find_contamination(docs, benchmark).collect()}
    assert got == {i: expected(t, items, 10) for i, t in enumerate(texts * 2)}
    assert any(hit for _, hit, *_ in got.values())


def test_rows_without_an_id_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "b")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "B c")], "item_id string, text string")
    rows = find_contamination(docs, items).collect()
    assert sorted((str(r.doc_id), r.n_hit, *r["items"]) for r in rows) == [("1", 0), ("None", 2, "q"), ("None", 2, "q")]
    assert [r.n_hit for r in find_contamination(docs, items.limit(0)).collect()] == [0, 0, 0]
    assert find_contamination(docs.limit(0), items).count() == 0
