"""Phrases whose words keep together, found by Rabin-Karp fingerprints.

A running sum of word hashes times powers of a base gives the fingerprint of
any run of words by one subtraction, so a task takes those of all runs of a
batch at once. Only fingerprints travel: each task adds up its own, and Spark
adds up those of all tasks, along with a document in which the run occurs.

* Runs of three or more words are only counted where all pairs of neighbours
  in them are frequent, since a run is never more frequent than its parts.
* A second fingerprint with another base goes along. Where it differs among
  runs that share the first one, their texts are counted instead.
* The texts of frequent runs are then read from the documents pointed to.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlegs.llm.cell_table import CellTable
from flightlegs.llm.ngram_join import possible_members
from flightlegs.llm.words import mixed, text_bytes, text_chunks, words_of
from flightlegs.operators.staging import StagedTables

#: Characters that end a piece of text, and those between the words of a piece.
PIECE_ENDS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"

BASES = 0xD6E8FEB86659FD93, 0xA24BAED4963EE407
#: Runs that a task collects before it adds them up and passes them on.
RUNS_HELD = 2_000_000

COUNTED = "print long, other int, doc long, n long"
TEXTS = "print long, lang string, phrase string, n long"


class Runs:
    """The words of a batch of texts, and fingerprints of all runs of words within pieces."""

    def __init__(self, batch: pa.RecordBatch, bits: int):
        words = words_of(batch["text"], BLANKS + PIECE_ENDS)
        self.data, _ = text_bytes(batch["text"])
        self.starts, self.ends, self.bits = words.starts, words.ends, np.uint64((1 << bits) - 1)
        self.n_words = np.diff(words.first)
        self.row = np.repeat(np.arange(len(self.n_words)), self.n_words)
        ends = np.concatenate([[0], np.cumsum(np.isin(self.data, list(PIECE_ENDS)))])
        self.piece = ends[self.starts] + self.row
        self.langs = batch["lang"].to_pylist()
        hashes = {lang: int.from_bytes(hashlib.sha256(lang.encode()).digest()[:8]) for lang in set(self.langs)}
        self.seeds = np.array([hashes[lang] for lang in self.langs], np.uint64)
        self.powers = []
        for base in BASES:
            power, inverse = (np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(self.row), b, np.uint64)]))
                              for b in (base, pow(base, -1, 1 << 64)))
            sums = np.concatenate([[np.uint64(0)], np.cumsum(words.hashes * power[:-1], dtype=np.uint64)])
            self.powers.append((sums, inverse))

    def totals(self) -> np.ndarray:
        """For each text the fingerprint of its language, which counts all words."""
        return mixed(self.seeds) & self.bits

    def starting(self, length: int) -> np.ndarray:
        first = np.arange(max(0, len(self.row) - length + 1))
        return first[self.piece[first] == self.piece[first + length - 1]]

    def prints(self, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Both fingerprints of the runs that start with the words ``first``."""
        seeds = self.seeds[self.row[first]] + np.uint64(length)
        one, two = (mixed((sums[first + length] - sums[first]) * inverse[first] + seeds) for sums, inverse in self.powers)
        return one & self.bits, (two >> np.uint64(32)).astype(np.uint32).view(np.int32)

    def text(self, first: int, length: int) -> str:
        return b" ".join(self.data[self.starts[first]:self.ends[first + length - 1]].tobytes().lower().split()).decode()


def _added(held: list[tuple], rows: int = 200_000):
    """Rows of fingerprints, documents and numbers, one for all runs that are alike."""
    if not held:
        return
    prints, other, docs, n = (np.concatenate(column) for column in zip(*held))
    order = np.argsort(prints, kind="stable")
    prints, other, docs, n = prints[order], other[order], docs[order], n[order]
    new = np.ones(len(prints), bool)
    new[1:] = (prints[1:] != prints[:-1]) | (other[1:] != other[:-1])
    first = np.flatnonzero(new)
    columns = [prints[first].view(np.int64), other[first], np.minimum.reduceat(docs, first), np.add.reduceat(n, first)]
    for start in range(0, len(first), rows):
        yield pa.RecordBatch.from_arrays([pa.array(c[start:start + rows]) for c in columns], ["print", "other", "doc", "n"])


class PhraseCounts:
    """Texts and numbers of all runs of up to ``longest`` words that occur ``least`` times in a language."""

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, lang_col: str, longest: int, least: int, bits: int = 64):
        self.longest, self.least, self.bits = longest, least, bits
        # Rows without an id share one; a document pointed to is recognised by its text.
        self.texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("id"),
                                 F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                                 F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))
        self.stage = StagedTables(docs.sparkSession, "collocations")

    def count(self, lengths: list[int], pairs: CellTable | None = None) -> DataFrame:
        """``print, n, doc, mixed`` of frequent runs: a document that has one, and whether different runs are mixed up.

        Without ``pairs``, the number of all words comes along, under the fingerprint of the language.
        """
        bits = self.bits
        shared = self.texts.sparkSession.sparkContext.broadcast(pairs)

        def count(batches):
            held, size = [], 0
            for batch in text_chunks(batches, "text"):
                runs, docs = Runs(batch, bits), batch["id"].to_numpy()
                if pairs_known := shared.value:
                    common = np.zeros(len(runs.row) + 1, bool)
                    first = runs.starting(2)
                    common[first] = pairs_known.may_have(runs.prints(first, 2)[0])
                else:
                    held.append((runs.totals(), np.zeros(len(docs), np.int32), docs, runs.n_words))
                for length in lengths:
                    first = runs.starting(length)
                    if pairs_known:
                        first = first[np.all([common[first + i] for i in range(length - 1)], axis=0)]
                    held.append((*runs.prints(first, length), docs[runs.row[first]], np.ones(len(first), np.int64)))
                    size += len(first)
                if size > RUNS_HELD:
                    yield from _added(held)
                    held, size = [], 0
            yield from _added(held)

        return self.stage.write(
            self.texts.mapInArrow(count, COUNTED).repartition("print").groupBy("print")
            .agg(F.sum("n").alias("n"), F.min("doc").alias("doc"), (F.min("other") < F.max("other")).alias("mixed"))
            .where(F.col("n") >= self.least))

    def read(self, counts: DataFrame) -> DataFrame:
        """The texts of runs, from the documents pointed to."""
        bits, lengths = self.bits, range(1, self.longest + 1)
        wanted = counts.groupBy("doc").agg(F.collect_list("print").alias("prints"))
        rows = (possible_members(self.texts, wanted.select(F.col("doc").alias("id")))
                .join(wanted.withColumnRenamed("doc", "id"), "id").select("text", "lang", "prints"))

        def read(batches):
            for batch in text_chunks(batches, "text"):
                runs = Runs(batch, bits)
                asked = np.unique(batch["prints"].flatten().to_numpy().view(np.uint64))
                found = {p: (lang, "") for p, lang in zip(runs.totals().tolist(), runs.langs)}
                found = {p: found[p] for p in found.keys() & set(asked.tolist())}
                for length in lengths:
                    first = runs.starting(length)
                    prints, at = np.unique(runs.prints(first, length)[0], return_index=True)
                    known = np.isin(prints, asked, assume_unique=True)
                    for p, i in zip(prints[known].tolist(), first[at[known]].tolist()):
                        found[p] = runs.langs[runs.row[i]], runs.text(i, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(list(found), np.uint64).view(np.int64)), *(
                        pa.array([v[i] for v in found.values()], pa.string()) for i in (0, 1))], ["print", "lang", "phrase"])

        texts = rows.mapInArrow(read, "print long, lang string, phrase string").dropDuplicates(["print"])
        return counts.join(texts, "print").select("lang", "phrase", "n")

    def recount(self, prints: DataFrame) -> DataFrame:
        """Runs counted by their text, where different ones share a fingerprint."""
        bits, lengths = self.bits, range(1, self.longest + 1)
        cells = self.texts.sparkSession.sparkContext.broadcast(CellTable(prints.select("print")))

        def recount(batches):
            for batch in text_chunks(batches, "text"):
                runs, found = Runs(batch, bits), Counter()
                for p, lang, n in zip(runs.totals().tolist(), runs.langs, runs.n_words.tolist()):
                    found[p, lang, ""] += n
                for length in lengths:
                    first = runs.starting(length)
                    values = runs.prints(first, length)[0]
                    may = cells.value.may_have(values)
                    found.update((p, runs.langs[runs.row[i]], runs.text(i, length))
                                 for p, i in zip(values[may].tolist(), first[may].tolist()))
                columns = [*zip(*found)] or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(columns[0], np.uint64).view(np.int64)), pa.array(columns[1], pa.string()),
                     pa.array(columns[2], pa.string()), pa.array(list(found.values()), pa.int64())],
                    ["print", "lang", "phrase", "n"])

        return (self.texts.mapInArrow(recount, TEXTS).join(prints.select("print"), "print", "left_semi")
                .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= self.least))

    def phrases(self) -> DataFrame:
        """``lang, phrase, n, size``, with the number of all words of a language as that of the empty phrase."""
        counts = self.count([1, 2])
        if self.longest > 2:
            counts = counts.unionByName(self.count(list(range(3, self.longest + 1)), CellTable(counts.select("print"))))
        found = self.read(counts.where("NOT mixed"))
        alike = counts.where("mixed").select("print").distinct()
        if not alike.isEmpty():
            found = found.unionByName(self.recount(alike))
        return self.stage.write(found.withColumn("size", F.expr("if(phrase = '', 0, size(split(phrase, ' ')))")))


def find_collocations(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                      longest: int = 4, least: int = 30, percent: int = 80, top: int = 2000, bits: int = 64) -> DataFrame:
    """The phrases of each language whose words keep together most: ``lang, rank, phrase, a, l, r, n, score``.

    Texts end a piece at ``. , ; : ! ?`` and at line ends; the words of a piece
    stand between blanks and tabs, with A-Z taken as a-z. A candidate has 2 to
    ``longest`` words and occurs ``a >= least`` times within pieces. Cut in
    two, its parts occur ``l`` and ``r`` times, and ``score = 2000000 * a div
    (l + r)``; the cut with the lowest score counts, the first if several do.
    Candidates that lie in a longer one with at least ``percent`` % of their
    occurrences are left out. Each language's first ``top`` by score, ``a``
    and phrase are returned; ``n`` is the number of all its words.

    A null text is empty and a null language ``und``. Repeated rows count as
    often. Ids are whole numbers or null; they only point to documents.
    ``bits`` is the length of fingerprints, which never changes the result.
    """
    counts = PhraseCounts(docs, id_col, text_col, lang_col, longest, least, bits)
    phrases = counts.phrases()
    candidates = phrases.where("size >= 2").selectExpr("lang", "phrase", "n AS a", "size", "split(phrase, ' ') AS words")

    def part(start: str, length: str) -> str:
        return f"array_join(slice(words, {start}, {length}), ' ')"

    cuts = (candidates.select("*", F.expr("explode(sequence(1, size - 1))").alias("k"))
            .selectExpr("lang", "phrase", "a", "k", f"{part('1', 'k')} AS first", f"{part('k + 1', 'size - k')} AS rest"))
    scored = (cuts.join(phrases.selectExpr("lang", "phrase AS first", "n AS l"), ["lang", "first"])
              .join(phrases.selectExpr("lang", "phrase AS rest", "n AS r"), ["lang", "rest"])
              .withColumn("score", F.expr("(cast(a AS decimal(28, 0)) * 2000000) div (l + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inside = (candidates.where("size > 2")
              .select("lang", "a", "words", "size", F.expr("explode(sequence(2, size - 1))").alias("length"))
              .select("lang", "a", "words", "length", F.expr("explode(sequence(1, size - length + 1))").alias("start"))
              .selectExpr("lang", "a", f"{part('start', 'length')} AS phrase")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    row = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(inside, ["lang", "phrase"], "left")
            .where(F.expr(f"longer IS NULL OR 100 * cast(longer AS decimal(28, 0)) < {percent} * cast(a AS decimal(28, 0))"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(row)).where(F.col("rank") <= top)
            .join(phrases.where("size = 0").select("lang", "n"), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
