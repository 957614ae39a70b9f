"""Licence statements in texts, by an exact set-similarity join.

Templates are licence sentences. A block of text as long as a template matches
if it contains a given share of the template's words. The join finds every
such block without looking at most blocks:

* Template words are ordered by how often the corpus uses them, rarest first.
* Prefix filter: a block with enough of the words has at least one of the
  template's rarest ``size - needed + 1``. Only the places of those are
  candidates.
* Position filter: a candidate found by the r-th rarest word can share at most
  ``size - r`` words.
* Length filter: texts with fewer words than needed are out.

Short phrases are templates too: all words are needed, and an exact check
follows that they stand next to each other in the right order.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words after lower-casing: all of ASCII but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    label: str
    text: str
    percent: int = 80
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()


PHRASES = [
    Template("cc-by", "cc by", 100, True),
    Template("gpl", "general public license", 100, True),
    Template("reserved", "all rights reserved", 100, True),
]

LICENCES = [
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", 100),
    Template("gpl-3.0", "licensed under the gnu general public license version 3"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
]


def _parts(text_col: str) -> Column:
    """The text cut at separators; only the first and the last part can be empty.

    Lower-casing other scripts too changes nothing here: no template word has
    a k, the one letter that a non-ASCII capital (the Kelvin sign) turns into.
    """
    return F.split(F.lower(F.coalesce(F.col(text_col).cast("string"), F.lit(""))), SEPARATORS)


def word_frequencies(docs: DataFrame, text_col: str, words: set[str]) -> dict[str, int]:
    """How often the corpus uses each of a few ``words``."""
    rows = (docs.select(F.explode(_parts(text_col)).alias("word")).where(F.col("word").isin(sorted(words)))
            .groupBy("word").count().collect())
    return {word: 0 for word in words} | {r.word: r["count"] for r in rows}


def _prefix_index(templates: list[Template], frequency: dict[str, int]) -> list[tuple]:
    """A row for each prefix word of each template."""
    rows = []
    for template in templates:
        ordered = sorted(set(template.words), key=lambda w: (frequency[w], w))
        needed = -(-template.percent * len(ordered) // 100)
        rows += [(word, rank, template.label, template.words, len(ordered), needed, template.phrase,
                  template.words.index(word)) for rank, word in enumerate(ordered[:len(ordered) - needed + 1])]
    return rows


INDEX = ("word string, rank int, label string, words array<string>, size int, needed int, phrase boolean, "
         "place int")


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: list[Template] | None = None) -> DataFrame:
    """All matches: ``id_col, n_words, label, phrase, start, share``, and one row of nulls where there are none.

    ``start`` is the first word of the best block around a candidate place,
    counted from 0, and ``share`` the part of the template's words in it. A
    sentence can be found by several of its words, so ``start`` may repeat. A
    null text is empty. Words are lower-cased runs of letters and digits.
    """
    templates = PHRASES + LICENCES if templates is None else templates
    frequency = word_frequencies(docs, text_col, {w for t in templates for w in t.words})
    index = _prefix_index(templates, frequency)
    reach = max(len(t.words) for t in templates) - 1
    wanted = ", ".join(f"'{w}'" for w in sorted({row[0] for row in index}))

    rows = (docs.select(F.col(id_col).alias("id"), _parts(text_col).alias("parts"))
            .withColumn("skipped", F.expr("int(parts[0] = '')"))
            .withColumn("n_words", F.expr("size(parts) - skipped - int(size(parts) > 1 AND element_at(parts, -1) = '')"))
            .withColumn("hits", F.expr(f"""
                transform(filter(sequence(0, size(parts) - 1), i -> parts[i] IN ({wanted})),
                          i -> struct(i - skipped AS at, parts[i] AS word, least(i - skipped, {reach}) AS before,
                                      slice(parts, greatest(i - {reach}, skipped) + 1,
                                            least(i - skipped, {reach}) + {reach} + 1) AS around))"""))
            .select("id", F.col("n_words").cast("long").alias("n_words"), F.explode_outer("hits").alias("hit"))
            .select("id", "n_words", "hit.*"))

    # The index has a few rows for each template, whatever the size of the corpus.
    met = rows.join(F.broadcast(docs.sparkSession.createDataFrame(index, INDEX)), "word", "left")
    blocks = F.expr("""
        transform(sequence(greatest(before - size(words) + 1, 0), before),
                  s -> struct(size(array_intersect(slice(around, s + 1, size(words)), words)) AS shared,
                              at - before + s AS start))""")
    exact = F.expr("before >= place AND slice(around, before - place + 1, size(words)) = words")
    found = (met.withColumn("best", F.when(F.col("phrase") & exact,
                                           F.struct(F.col("size").alias("shared"), (F.col("at") - F.col("place")).alias("start")))
                            .when(~F.col("phrase") & (F.col("n_words") >= F.col("needed"))
                                  & (F.col("size") - F.col("rank") >= F.col("needed")), F.array_max(blocks))))
    match = F.col("best.shared") >= F.col("needed")
    return found.select(F.col("id").alias(id_col), "n_words", F.when(match, F.col("label")).alias("label"),
                        F.when(match, F.col("phrase")).alias("phrase"),
                        F.when(match, F.col("best.start").cast("long")).alias("start"),
                        F.when(match, F.col("best.shared") / F.col("size")).alias("share"))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: list[Template] | None = None) -> DataFrame:
    """One row per document with what ``find_licences`` finds in it.

    Returns ``id_col, n_words, n_base, first_word, last_word, base_labels,
    labels, score``: the number of places of phrases, the smallest and largest
    word they start at (else null), their labels, those of phrases and
    licences together, and the largest share of a template found (0: none).
    Rows that repeat an id are taken as one document: places add up, and
    ``n_words`` is that of the longest text.
    """
    base = F.when(F.col("phrase"), F.col("start"))
    names = F.when(F.col("phrase"), F.col("label"))

    def joined(column: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(column)), ",")

    return find_licences(docs, id_col, text_col, templates).groupBy(id_col).agg(
        F.max("n_words").alias("n_words"), F.count(base).alias("n_base"), F.min(base).alias("first_word"),
        F.max(base).alias("last_word"), joined(names).alias("base_labels"), joined(F.col("label")).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"))
