"""Benchmark passages in training documents, found by winnowing.

A passage counts if a document repeats ``size`` words in a row of a benchmark
item. Comparing all runs of words would shuffle every word of the corpus, so
both sides keep few fingerprints:

1. Every run of ``GRAM`` words has a hash, which compares by the first word's
   hash and then by place. Of each window of ``size`` words, only the smallest
   stays. Equal windows choose the same run, so a document that repeats a
   whole window shares that window's fingerprint, wherever the passage starts.
2. The fingerprints are joined. Neighbouring windows mostly have the same one,
   so a document sends about one row for four words.
3. Hits are extended to the windows around them, and these are compared word
   for word.

Items shorter than a window must occur as a whole; their fingerprint is the
hash of all their words. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlegs.llm.ngram_join import possible_members
from flightlegs.operators.staging import StagedTables

#: Words of a fingerprint.
GRAM = 5

#: What separates words: all of ASCII but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _hashed_words(texts: DataFrame) -> DataFrame:
    """``key, h, at``: a row per word, with the hashes of all words of the text.

    ``parts`` may begin and end with an empty string. Lower-casing here covers
    all scripts, which can only make more words look alike.
    """
    hashes = texts.select("key", F.transform("parts", lambda word: F.xxhash64(F.lower(word))).alias("h"))
    return hashes.select("key", "h", F.posexplode("h").alias("at", "h0"))


def _run(start: Column, length: int) -> Column:
    return F.slice("h", start.cast("int"), length)


def fingerprints(texts: DataFrame, size: int) -> DataFrame:
    """``key, at, size, print`` of ``key, parts``: the smallest run of each window, once for all windows that share it.

    ``at`` is where the last of these windows starts: in the next one, the
    run has left or a smaller one has come in, or the text is over.
    """
    runs, at = size - GRAM + 1, F.col("at")

    def word(i: int) -> Column:
        return F.get("h", at + i)
    changes = F.least("h0", word(runs)) <= F.least(*(word(i) for i in range(1, runs)))
    window = _run(at + 1, runs)
    smallest = _run(at + F.array_position(window, F.array_min(window)), GRAM)
    return (_hashed_words(texts).where(at <= F.size("h") - size).where(changes | (at == F.size("h") - size))
            .select("key", "at", F.lit(size).alias("size"), F.xxhash64(smallest).alias("print")))


def whole_prints(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """As ``fingerprints``, with a row for every run of each of the ``sizes``."""
    at = F.col("at")
    runs = F.array(*(F.struct(F.lit(n).alias("size"), F.when(at <= F.size("h") - n, F.xxhash64(_run(at + 1, n))).alias("print"))
                     for n in sizes))
    return _hashed_words(texts).select("key", "at", F.inline(runs)).where("print IS NOT NULL")


def item_windows(items: DataFrame, item_id_col: str, item_text_col: str, size: int) -> DataFrame:
    """``words, size, items``: every window of the benchmark as one string, with the items that have it."""
    words = F.filter(F.split(F.translate(_text(item_text_col), UPPER, LOWER), SEPARATORS), lambda word: word != "")
    rows = items.select(F.col(item_id_col).cast("string").alias("item"), words.alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(size))
    return (rows.select("item", "words", length.alias("size"),
                        F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("start"))
            .select("item", "size", F.array_join(F.slice("words", F.col("start"), F.col("size")), " ").alias("words"))
            .groupBy("words", "size").agg(F.collect_set("item").alias("items")))


class Decontamination:
    def __init__(self, docs: DataFrame, id_col: str, text_col: str, size: int):
        self.size = size
        # Equal texts have equal results, so a digest of the text names it; ids may be null or repeated.
        self.texts = docs.select(F.col(id_col).alias("doc"), F.md5(_text(text_col).cast("binary")).alias("key"),
                                 _text(text_col).alias("text"))
        self.stage = StagedTables(docs.sparkSession, "decontamination")

    def prints(self, texts: DataFrame, shorter: list[int]) -> DataFrame:
        found = fingerprints(texts, self.size)
        return found.unionByName(whole_prints(texts, shorter)) if shorter else found

    def hits(self, windows: DataFrame) -> DataFrame:
        """``key, places``: where texts share a fingerprint with the benchmark.

        The benchmark's fingerprints are a table of their own, so Spark knows
        their size and only broadcasts them if they are few.
        """
        shorter = [r.size for r in windows.where(F.col("size") < self.size).select("size").distinct().collect()]
        wanted = self.stage.write(self.prints(windows.select(F.lit("").alias("key"), F.split("words", " ").alias("parts")),
                                              shorter).select("print", "size").distinct())
        texts = self.texts.select("key", F.split("text", SEPARATORS).alias("parts"))
        return self.stage.write(self.prints(texts, shorter).join(wanted, ["print", "size"], "left_semi")
                                .groupBy("key").agg(F.collect_set(F.struct("at", "size")).alias("places")))

    def matches(self, hits: DataFrame, windows: DataFrame) -> DataFrame:
        """``key, start, size, items``: the windows around the hits that equal one of the benchmark."""
        texts = possible_members(self.texts.select(F.col("key").alias("id"), "text"), hits.select(F.col("key").alias("id")))
        candidates = self.stage.write(
            texts.dropDuplicates(["id"]).withColumnRenamed("id", "key").join(hits, "key")
            .select("key", "places", F.split("text", SEPARATORS).alias("parts")))
        # A fingerprint is that of up to size - GRAM + 1 windows; an item shorter than a window has just one.
        back = f"if(p.size < {self.size}, 0, {self.size - GRAM})"
        starts = F.expr(f"""array_distinct(flatten(transform(places, p -> transform(
            sequence(greatest(p.at - {back}, 0), p.at), s -> struct(s AS start, p.size AS size)))))""")
        return (candidates.select("key", "parts", F.explode(starts).alias("w"))
                .select("key", (F.col("w.start") - (F.col("parts")[0] == "").cast("int")).alias("start"), "w.size",
                        F.translate(F.array_join(F.slice("parts", F.col("w.start") + 1, F.col("w.size")), " "),
                                    UPPER, LOWER).alias("words"))
                .join(windows, ["words", "size"]).select("key", "start", "size", "items"))


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", size: int = 10) -> DataFrame:
    """What every document repeats of a benchmark: ``id_col, n_words, n_hit, items, spans``.

    Words are runs of letters and digits, and of anything outside ASCII, with
    A-Z taken as a-z. An item's windows are its runs of ``size`` words; an item
    with fewer is one window, and one without words has none. ``spans`` lists
    ``start, end`` of all document words that lie in an occurring window, in
    order and joined where they touch, ``n_hit`` counts these words, and
    ``items`` names the items with such windows, sorted as strings.

    A null text has no words. Every row of ``docs`` is returned, repeated ones
    too. Items without an id are found, but not named. ``size`` is at least 6.
    """
    join = Decontamination(docs, id_col, text_col, size)
    windows = join.stage.write(item_windows(items, item_id_col, item_text_col, size))
    spans = F.expr("""aggregate(array_sort(places), cast(array() AS array<struct<start: int, end: int>>), (done, p) ->
        CASE WHEN size(done) > 0 AND p.start <= element_at(done, -1).end
             THEN concat(slice(done, 1, size(done) - 1), array(struct(
                 element_at(done, -1).start AS start, greatest(element_at(done, -1).end, p.end) AS end)))
             ELSE concat(done, array(p)) END)""")
    found = join.stage.write(
        join.matches(join.hits(windows), windows)
        .groupBy("key").agg(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end"))).alias("places"),
                            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .select("key", "items", spans.alias("spans")))
    words = (join.texts.select("doc", "key", F.split("text", SEPARATORS).alias("parts"))
             .select("doc", "key", F.expr("""size(parts) - int(parts[0] = '')
                 - int(size(parts) > 1 AND element_at(parts, -1) = '')""").cast("long").alias("n_words")))
    # A text with very many copies makes one key hot here; adaptive execution splits that side of the join.
    return words.join(found, "key", "left").select(
        F.col("doc").alias(id_col), "n_words",
        F.expr("aggregate(coalesce(spans, array()), 0L, (n, s) -> n + s.end - s.start)").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"))
