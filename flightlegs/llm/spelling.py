"""Spelling variants: rare words that differ by one letter from a much more frequent one.

Words that differ by one inserted, deleted or replaced letter agree in their
first or in their last half. So each word is sent to the groups of words with
the same half, and groups are bundled into shards of a few thousand words.
A shard holds its words as bit sets: for every position and letter, which
words have that letter there. All words of the shard are looked up at once,
letter by letter, 64 words to a machine word. Four sets are carried along:
words without an error so far, and words with one, where a letter was
replaced, is extra or is missing. The last two compare with the position to
the right and to the left.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlegs.llm.words import text_chunks
from flightlegs.operators.staging import StagedTables

LETTERS = r"A-Za-zÀ-ÿ"

#: Words per shard. A larger group is split, and its parts are compared in pairs.
SHARD_WORDS = 4096
#: Distinct words that a task counts before it passes them on.
WORDS_HELD = 500_000


def count_words(texts: DataFrame, letters: str = LETTERS, shortest: int = 6) -> DataFrame:
    """``word, n``: how often column ``text`` has each run of at least ``shortest`` letters, A-Z taken as a-z."""
    runs = re.compile(f"[{letters}]{{{shortest},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          ["word", "n"])

    def count(batches):
        counts: Counter = Counter()
        for batch in text_chunks(batches, "text"):
            for text in batch["text"].to_pylist():
                counts.update(runs.findall((text or "").encode().lower().decode()))  # bytes.lower() changes A-Z only
                if len(counts) > WORDS_HELD:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _bits(members: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit sets."""
    missing = -members.shape[1] % 64
    return np.packbits(np.pad(members, ((0, 0), (0, missing))), axis=1, bitorder="little").view(np.uint64)


def _sets_of(values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """For every query, the set of places at which ``values`` equals it."""
    known, which = np.unique(queries, return_inverse=True)
    return _bits(values == known[:, None])[which]


class PositionIndex:
    """Letters of a list of words by position."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(word) for word in words])
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def letters(self, position: int) -> np.ndarray:
        """The letter that each word has at ``position``, or 0."""
        if position < 0:
            return np.zeros(len(self.lengths), np.uint32)
        inside = position < self.lengths
        return np.where(inside, self.codes[np.where(inside, self.starts + position, 0)], 0)

    def near(self, queries: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        """Sets of words that differ by exactly one letter from each of the words ``queries``.

        ``allowed`` holds the set of words that each may be compared with.
        Queries without any candidate left drop out on the way.
        """
        found = np.zeros_like(allowed)
        rows, exact = np.arange(len(queries)), allowed
        replaced, extra, missing = (np.zeros_like(allowed) for _ in range(3))
        before, here = self.letters(-1), self.letters(0)
        own = np.zeros_like(allowed)
        own[rows, queries // 64] = np.uint64(1) << (queries % 64).astype(np.uint64)
        position = 0
        while len(rows):
            done = self.lengths[queries[rows]] == position
            if done.any():
                at, length = rows[done], self.lengths[queries[rows[done]]]
                found[at] = (replaced[done] & _sets_of(self.lengths, length)
                             | (extra[done] | exact[done]) & _sets_of(self.lengths, length + 1)
                             | missing[done] & _sets_of(self.lengths, length - 1))
            left = ~done & ((exact & ~own[rows]) | replaced | extra | missing).any(axis=1)
            rows, exact, replaced, extra, missing = (x[left] for x in (rows, exact, replaced, extra, missing))
            after, letter = self.letters(position + 1), here[queries[rows]]
            same = _sets_of(here, letter)
            replaced = replaced & same | exact & ~same
            extra = (extra | exact) & _sets_of(after, letter)
            missing = missing & _sets_of(before, letter) | exact
            exact = exact & same
            before, here, position = here, after, position + 1
        return found


def near_in_shard(shard: pa.Table) -> pa.Table:
    """``word, n_near, form, form_n``: how many near words each word has in a shard, and the most frequent of them.

    ``half`` names a word's group, and ``other`` its first half in groups of
    the last half: a pair that agrees in both is left to the group of the
    first. ``base`` is the length of a pair's shorter word, so that pairs of
    longer words are left to groups of their own.
    """
    shard = shard.sort_by([("n", "descending"), ("word", "ascending")])
    words, n, base = shard["word"].to_pylist(), shard["n"].to_numpy(), shard["base"].to_numpy()
    half, other = (shard[c].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() for c in ("half", "other"))
    index = PositionIndex(words)
    indexed = _bits(shard["indexed"].to_numpy()[None])
    shorter = _bits((index.lengths == base)[None])
    found = []
    asked = np.flatnonzero(shard["asks"].to_numpy())
    for queries in np.array_split(asked, 1 + len(asked) // SHARD_WORDS):
        allowed = _sets_of(half, half[queries]) & indexed
        allowed &= ~np.where(other[queries] < 0, np.uint64(0), _sets_of(other, other[queries]).T).T
        allowed &= np.where(index.lengths[queries] > base[queries], shorter.T, ~np.uint64(0)).T
        near = index.near(queries, allowed)
        some = near.any(axis=1)
        # Words are sorted by frequency, so the first of a set is its most frequent.
        best = np.unpackbits(near[some].view(np.uint8), axis=1, bitorder="little").argmax(axis=1)
        found.append((queries[some], np.bitwise_count(near[some]).sum(axis=1), best))
    query, count, best = (np.concatenate(column).astype(np.int64) for column in zip(*found))
    return pa.table({"word": shard["word"].take(pa.array(query)), "n_near": pa.array(count),
                     "form": shard["word"].take(pa.array(best)), "form_n": pa.array(n[best])})


def near_words(words: DataFrame, shortest: int = 6) -> DataFrame:
    """``word, n_near, form, form_n`` for the ``words`` (``word, n``) that have near words among themselves."""
    half = "int(base / 2)"
    posts = (words.select("word", "n", F.explode(F.expr(f"filter(array(length(word), length(word) - 1), b -> b >= {shortest})"))
                          .alias("base"))
             .selectExpr("word", "n", "base", f"left(word, {half}) AS first", f"right(word, {half}) AS last")
             .selectExpr("word", "n", "base", """inline(array(
                 struct(concat(base, '<', first) AS half, cast(null AS string) AS other),
                 struct(concat(base, '>', last) AS half, first AS other)))"""))
    # Part i of a large group is the index in as many shards as there are parts, and asks in as many.
    large = posts.groupBy("half").count().where(F.col("count") > SHARD_WORDS).select(
        "half", F.ceil(F.col("count") / SHARD_WORDS).cast("int").alias("parts"))
    shards = 1 + 4 * words.count() // SHARD_WORDS
    dealt = (posts.join(large, "half", "left").withColumn("part", F.expr("pmod(xxhash64(word), coalesce(parts, 1))"))
             .withColumn("meets", F.explode(F.expr("""array_distinct(flatten(transform(
                 sequence(0, coalesce(parts, 1) - 1), i -> array(struct(part AS index, bigint(i) AS ask),
                                                                 struct(bigint(i) AS index, part AS ask)))))""")))
             .withColumn("shard", F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("half"), F.lit(shards)))
                         .otherwise(F.xxhash64("half", "meets")))
             .select("shard", "word", "n", "base", "half", "other", (F.col("part") == F.col("meets.index")).alias("indexed"),
                     (F.col("part") == F.col("meets.ask")).alias("asks")))
    found = dealt.groupBy("shard").applyInArrow(near_in_shard, "word string, n_near long, form string, form_n long")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                      F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n")))


def follow(links: DataFrame, stage: StagedTables) -> DataFrame:
    """``word, root``: the end of the way from each ``word`` over ``form``. Ways have no circles."""
    links = stage.write(links.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = stage.write(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(docs: DataFrame, text_col: str = "text", letters: str = LETTERS, shortest: int = 6, least: int = 5,
                      times: int = 5) -> DataFrame:
    """The likely right spelling of every word: ``word, form, root, n, n_near, form_n``.

    Words are runs of ``letters`` (a character class), with A-Z taken as a-z,
    of at least ``shortest`` letters and ``least`` occurrences ``n``; null
    texts have none, and a repeated row counts as often. ``n_near`` counts the
    words that differ by exactly one inserted, deleted or replaced letter.
    ``form`` is the most frequent of them, the first in code point order if
    several are, but null unless it is ``times`` as frequent as the word.
    ``root`` is where the way from form to form ends: the word itself if it
    has no form.
    """
    stage = StagedTables(docs.sparkSession, "spelling")
    words = stage.write(count_words(docs.select(F.col(text_col).cast("string").alias("text")), letters, shortest)
                        .where(F.col("n") >= least))
    frequent = F.col("form_n") >= times * F.col("n")
    variants = stage.write(words.join(near_words(words, shortest), "word", "left").select(
        "word", F.when(frequent, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("form_n")).alias("form_n")))
    roots = follow(variants.where("form IS NOT NULL"), stage)
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                       "n_near", "form_n")
