"""Classifiers learn made-up languages, insults and junk, and are right on texts they haven't seen."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlegs.llm import language_id, quality, toxicity
from flightlegs.llm.examples import fold, labelled_sample

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

SYLLABLES = {"aa": "the an ing ly of re tion en st".split(), "bb": "der ein ung keit ö sch ß ge zu".split()}
ODD = [None, "", "  \n", "123 !?", "…", "²", "x" * 60_000, "é", "!" * 5000]


def text(rng, language="aa", words=60):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(words))


def score_all(spark, frame, score):
    """Scores by id; the columns that clash with the operator's own are harmless."""
    rows = score(frame.withColumn("id", F.lit("x")).withColumn("score", F.lit(1))).collect()
    assert len(rows) == frame.count()
    return {r.doc_id: r for r in rows}


def test_language(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, language), language) for i, language in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows + [(1000 + i, t, None) for i, t in enumerate(ODD)],
                                 "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("lang IS NOT NULL AND doc_id < 40").selectExpr("text", "lang AS label"),
                                      MODEL)
    got = score_all(spark, docs, lambda d: language_id.identify_language(d, model))
    assert all(got[i].lang_pred == language and got[i].score > 0.9 for i, _, language in rows)
    assert [got[1000 + i].lang_pred == "und" for i in range(len(ODD))] == [
        not any(c.isalpha() for c in t or "") for t in ODD]
    assert all(0 <= r.score <= 1 for r in got.values())
    empty = language_id.fit_languages(spark.createDataFrame([], "text string, label string"), MODEL)
    assert {r.lang_pred for r in language_id.identify_language(docs, empty).collect()} == {"und"}


def test_foreign_texts_go_and_texts_in_several_languages_stay(spark):
    rng = random.Random(6)
    rows = [(i, text(rng), f"a{i % 3}") for i in range(60)]  # three languages that are the same
    short = [(100, "Ing"), (101, "OK"), (102, "the station")]
    foreign = [(200, "Россия является крупнейшей страной мира по площади"), (201, "これは日本語の文章です"),
               (202, "Hallitus päätti eilen että uusi laki tulee voimaan ensi vuonna"), (203, "12 !?"), (204, None)]
    docs = spark.createDataFrame(rows + [(*row, None) for row in short + foreign], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("lang IS NOT NULL").selectExpr("text", "lang AS label"), MODEL)
    left = {r.doc_id for r in language_id.drop_unknown_languages(docs, model).collect()}
    assert left == {*range(60), 100, 101, 102}


def test_forward_pass_sums_all_segmentations():
    pieces = [b" ", b" a", b"a", b"b", b"ab", b"ba", b" ab"]
    table = language_id.Pieces(pieces)
    chances = np.random.default_rng(2).random((len(pieces), 2))
    word = b" abba"
    letters = np.frombuffer(word, np.uint8)[None]
    edges = table.edges(letters, np.array([len(word)]))
    by_piece = {word[s:e]: int(found[0]) for s, e, rows, found in edges if len(rows)}
    total = np.zeros(2)
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        places = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(word)]
        parts = [word[a:b] for a, b in zip(places, places[1:])]
        if all(p in pieces for p in parts):
            total += np.prod([chances[by_piece[p]] for p in parts], axis=0)
    assert np.allclose(language_id.forward(edges, chances, 1, len(word))[len(word), 0], total)
    # Pieces times their length make up the whole word.
    expected = language_id.expected_pieces(edges, chances, np.array([len(word)]), np.array([[1.0, 3.0]]))
    lengths = np.array([len(next(p for p, i in by_piece.items() if i == j)) if j in by_piece.values() else 0
                        for j in range(len(pieces))])
    assert np.allclose(lengths @ expected, [5, 15])


def test_toxicity(spark):
    rng = random.Random(3)

    def document(toxic):
        words = text(rng).split()
        for _ in range(rng.randrange(2, 5) if toxic else 0):  # made-up slurs with a common stem
            words.insert(rng.randrange(len(words)), "zlorp" + rng.choice(["", "ish", "er"]))
        return " ".join(words)
    rows = [(i, document(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(1000 + i, t, None) for i, t in enumerate(ODD)],
                                 "doc_id long, text string, toxic int")
    sample = labelled_sample(docs.where(fold("doc_id", 5) != 0), docs, "doc_id", "text", "toxic")
    model = toxicity.fit_toxicity(sample)
    assert "zlorp" in model.stems
    got = score_all(spark, docs, lambda d: toxicity.score_toxicity(d, model))
    assert all((got[i].score >= 0.5) == bool(label) for i, _, label in rows)
    assert all(got[1000 + i].score < 0.5 for i in range(len(ODD)))


@pytest.mark.parametrize("clause, labels", [
    ("what a nice day", set()),
    ("you are a stupid man", {"insult", "aimed"}),
    ("stupid", {"insult"}),
    ("it is not stupid", {"insult", "denied"}),
    ("she said he was a moron", {"insult", "aimed", "reported"}),
    ("i will kill you", {"threat"}),
    ("kill the lights", set()),
    ("i would never kill you", {"threat", "denied"}),
])
def test_grammar(clause, labels):
    model = toxicity.ToxicityModel(tuple(toxicity.INSULTS), toxicity.PRIOR)
    found = model.machine.read(model.symbol(word) for word in clause.split())
    assert (found if found & {"insult", "threat"} else set()) - ({"denied"} if "threat" in labels else set()) == (
        labels - ({"denied"} if "threat" in labels else set()))
    assert any(model.features(clause)[:2]) == bool(labels)


def test_quality(spark):
    rng = random.Random(4)

    def document(kind):
        words = text(rng).split()
        return " ".join([words, [w.upper() + "!!" for w in words], [w for w in words[:9] for _ in range(9)],
                         [f"{w} |" for w in words]][kind])
    rows = [(i, document(max(0, i % 8 - 4)), int(i % 8 <= 4)) for i in range(600)]
    docs = spark.createDataFrame(rows + [(1000 + i, t, None) for i, t in enumerate(ODD)],
                                 "doc_id long, text string, quality int")
    sample = labelled_sample(docs.where(fold("doc_id", 5) != 0), docs, "doc_id", "text", "quality")
    model = quality.fit_quality(docs, sample)
    got = score_all(spark, docs, lambda d: quality.score_quality(d, model))
    unseen = {r.doc_id for r in docs.where((fold("doc_id", 5) == 0) & F.col("quality").isNotNull()).collect()}
    right = [(got[i].score >= 0.5) == bool(label) for i, _, label in rows if i in unseen]
    assert len(right) > 80 and np.mean(right) > 0.95
    assert all(0 <= got[1000 + i].score <= 1 for i in range(len(ODD)))
    nothing = quality.fit_quality(docs.limit(0), sample.limit(0))
    assert {r.score for r in quality.score_quality(docs, nothing).collect()} == {0.5}
