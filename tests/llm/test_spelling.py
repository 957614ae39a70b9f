from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from flightlegs.llm import spelling


def neighbours(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def expected(texts):
    counts = Counter()
    for text in texts:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        counts.update(w for w in re.findall("[a-zÀ-ÿ]+", lowered) if len(w) >= 6)
    n = {w: k for w, k in counts.items() if k >= 5}
    letters, form, near = {c for w in n for c in w}, {}, {}
    for word in n:
        near[word] = [w for w in neighbours(word, letters) if w in n]
        best = min(near[word], key=lambda w: (-n[w], w), default=None)
        form[word] = best if best and n[best] >= 5 * n[word] else None

    def root(word):
        return root(form[word]) if form[word] else word
    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("shard_words", [4096, 40])
def test_variants_match_brute_force(spark, monkeypatch, shard_words):
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard_words)  # small shards split most groups
    rng = random.Random(7)
    words = ["".join(rng.choices("abcÉé", k=rng.randrange(5, 10))) for _ in range(300)] + ["y" * 3000, "y" * 3001]
    weights = [rng.choice([1, 3, 10, 60]) for _ in words]
    texts = [None, "", " 12 ", "z" * 40_000, "station " * 300 + "statian " * 40 + "stetian " * 6]
    for _ in range(60):
        chosen = rng.choices(words, weights, k=200)
        for i in range(0, 200, 7):
            at = rng.randrange(len(chosen[i]))
            chosen[i] = chosen[i][:at] + rng.choice(["", "a", "bc"]) + chosen[i][at + 1:]
        texts.append(rng.choice([" ", "1", "×1", "\n"]).join(w.upper().replace("É", "é") if rng.random() < 0.1 else w
                                                            for w in chosen))
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}
    want = expected(texts)
    assert got == want
    assert any(root != form for form, root, *_ in want.values() if form)


def test_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
