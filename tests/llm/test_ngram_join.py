from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from flightlegs.llm import ngram_join as J
from flightlegs.llm.shingles import SHINGLE_BITS, WORD_BITS, Rarity


def word_sets(texts, size):
    """Sets of word runs, by a plain loop."""
    out = []
    for text in texts:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        runs = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
        out.append(set(runs or ([tuple(words)] if words else [])))
    return out


def brute_force(rows, size, percent):
    sets = word_sets([text for _, text in rows], size)
    label = {key: key for key, _ in rows}
    links = [(a[0], b[0]) for i, (a, x) in enumerate(zip(rows, sets)) for b, y in zip(rows[:i], sets)
             if x and y and 100 * len(x & y) >= percent * len(x | y)]
    for _ in rows:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return sorted((key, len(s), label[key]) for (key, _), s in zip(rows, sets))


def made_up_texts(seed):
    """Families of edited copies around a shared passage, besides odd texts (all made up for the test)."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["the", "of", "Und", "é", "É"] * 20
    passage = rng.choices(vocabulary, k=60)
    texts = [None, "", " \t\n", "one", "One", "one two", "a b c d", "A B C D", "a b c d e", "x" * 50_000]
    for family in range(12):
        base = rng.choices(vocabulary, k=rng.choice([5, 12, 40, 150, 400]))
        if family % 3 == 0:
            base += passage
        for _ in range(rng.choice([1, 4, 15])):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(words) // 25)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n"]).join(words))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_match_brute_force(spark):
    for seed, size, percent in [(1, 4, 85), (2, 5, 80)]:
        rows = made_up_texts(seed)
        docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows],
                                     "doc_id long, text string, token string, component long").repartition(4)
        got = sorted(map(tuple, J.near_duplicate_groups(docs, size=size, percent=percent).collect()))
        want = brute_force(rows, size, percent)
        assert got == want
        assert len({c for _, _, c in want}) < len(want) - 10


def test_null_and_repeated_ids(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(100)) for x in "abc")
    rows = [(None, a), (None, a + " end"), (None, b), (7, b + " end"), (9, b), (9, c), (9, c), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(map(tuple, J.near_duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(None, 96, None), (None, 97, None), (None, 96, 7), (7, 97, 7), (9, 96, 7), (9, 96, 9),
                          (9, 96, 9), (None, 0, None)], key=str)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text), (1, text + " end"), (2, "other"), (4, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = J.drop_near_duplicates(docs)
    assert left.columns == ["doc_id", "text"] and sorted(r.doc_id for r in left.collect()) == [1, 2, 4, 5]


def test_repeated_rows_and_rows_without_an_id_stay_once(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(100)) for x in "abc")
    rows = [(3, a), (1, a + " end"), (None, a), (None, b), (None, b + " end"), (1, c), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = J.drop_near_duplicates(docs.union(docs).repartition(3)).collect()
    assert sorted((str(r.doc_id), (r.text or "-")[0]) for r in left) == [("1", "a"), ("1", "c"), ("4", "-"), ("None", "b")]


def test_a_shared_passage_does_not_pair_its_texts(spark, monkeypatch):
    """Sixty different texts have a passage in common, which the count tables don't show; ten also have an edited copy."""
    flat = Rarity(np.ones(1 << WORD_BITS), np.ones(1 << SHINGLE_BITS))
    monkeypatch.setattr(J, "measure_rarity", lambda texts, size: flat)
    rng = random.Random(2)
    passage = " ".join(f"p{i}" for i in range(80))
    texts = [f"{' '.join(f'w{rng.randrange(10**6)}' for _ in range(100))} {passage}" for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts + [t + " end" for t in texts[:10]])), "doc_id long, text string")
    join = J.NgramJoin(docs, "doc_id", "text", 5, 80)
    join.group(join.describe())
    postings = join.postings()
    alone = postings.select("id").distinct().withColumn("component", F.col("id"))
    before = join.undecided(postings, alone)
    after = join.undecided(join.postings(*join.without_common(before)), alone)
    most = [rows.groupBy("token").count().agg(F.max("count")).first()[0] for rows in (before, after)]
    assert most[0] > 50 and most[1] <= J.COMMON
    groups = {r.doc_id: r.component_id for r in J.near_duplicate_groups(docs).collect()}
    assert groups == {i: i % 60 for i in range(70)}


def test_no_rows(spark):
    assert J.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_prefixes_share_as_many_tokens_as_asked():
    rng = np.random.default_rng(1)
    for _ in range(500):
        n = int(rng.integers(5, 80))
        x = rng.choice(200, n, replace=False)
        y = np.concatenate([x[int(rng.integers(0, 4)):], 200 + rng.choice(50, int(rng.integers(0, 4)), replace=False)])
        if 100 * len(np.intersect1d(x, y)) < 85 * len(np.union1d(x, y)):
            continue
        asked, prefixes = [], []
        for s in (np.sort(x), np.sort(y)):
            needed = (85 * len(s) + 99) // 100
            asked.append(J.matches_needed(rng.random(len(s)) * 3, needed))
            prefixes.append(s[:len(s) - needed + asked[-1]])
        assert len(np.intersect1d(*prefixes)) >= min(asked)
