from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from flightlegs.llm.collocations import find_collocations


def runs(words, length):
    return [tuple(words[i:i + length]) for i in range(len(words) - length + 1)]


def expected(rows, least, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for length in range(1, 5):
                counts.setdefault(lang or "und", Counter()).update(runs(words, length))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            if any(100 * b >= 80 * a and p in runs(q, len(p)) for q, b in candidates.items() if len(q) > len(p)):
                continue
            score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("bits", [64, 9])
def test_phrases_match_brute_force(spark, bits):
    """With fingerprints of 9 bits, different runs share most of them."""
    rng = random.Random(3)
    pool = [f"w{i}" for i in range(40)] + ["the", "É", "é", "new york", "as well as", "the united states of", "A\tb"] * 4
    texts = [(rng.choice([" ", "  ", " ", "\t"]).join(w + rng.choice([""] * 12 + [".", ",", "\n", " ! "])
                                                     for w in rng.choices(pool, k=rng.randrange(1, 90))),
              rng.choice(["aa", "bb", None])) for _ in range(300)]
    texts += [(None, "aa"), ("", None), (" .,", "cc"), ("x" * 30_000, "aa"), ("y " * 20_000, "bb"), ("one two", "dd")]
    docs = spark.createDataFrame([(rng.choice([i, i, i // 2, None]), t, lang, 1, "x") for i, (t, lang) in enumerate(texts)],
                                 "doc_id long, text string, lang string, id int, print string").repartition(4)
    got = sorted(map(tuple, find_collocations(docs, least=10, top=60, bits=bits).collect()))
    assert got == expected(texts, 10, 60)
    assert any(" of" in row[2] for row in got) and len(got) > 100


def test_no_rows(spark):
    assert find_collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
