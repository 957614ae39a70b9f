"""Near duplicates: an exact Jaccard self-join on word n-grams.

Two documents link when their sets of n-grams overlap enough. The join finds
all links without comparing all pairs:

1. Documents with the same set become one class, so copies cost nothing more.
2. All n-grams are put in one global order, rare ones first. A class posts
   only a prefix of its set. If two sets link, prefixes that leave out all but
   ``needed - m`` n-grams share at least m of them. Every class picks its own
   m: one more shared n-gram costs one more posted row and saves the
   verification of candidates that meet by chance. The pair needs the smaller
   m of the two.
3. In each list of classes that posted the same n-gram, all are compared with
   one hub first. What that links is one component already. Only pairs that
   are still apart are compared after that, so a large family of near copies
   takes a row per member instead of a row per pair.
4. Some n-grams turn out to be in many classes that are still apart: those of
   passages that different texts share. The n-grams in front of these texts'
   order are counted exactly, the common ones move to the end of the global
   order, and the prefixes that had one are chosen anew, so that a shared
   passage doesn't pair its texts.
5. Whole sets are compared before two classes link.

Intermediate tables are written to the cluster's shared folder.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlegs.llm.cell_table import CellTable
from flightlegs.llm.exact_dedup import digests, one_row_each
from flightlegs.llm.shingles import EIGHTHS, Rarity, measure_rarity, run_hashes, shingles_of
from flightlegs.llm.words import mixed, text_chunks, words_of
from flightlegs.operators.graph import connected_components
from flightlegs.operators.staging import StagedTables

#: Most shared n-grams that a class may ask for.
MOST_MATCHES = 16
#: Cells of the bit table that thins out texts before they are shuffled (2 MB of bits).
MEMBER_BITS = 24

#: Classes that may share an n-gram before it counts as common.
COMMON = 8

#: Posted n-grams just before one that are looked through for an earlier meeting of a pair.
LOOK_BACK = 8

#: What tells the sets of two classes apart.
SAME = ["n", "sum_a", "sum_b"]
SETS = "id long, n int, sum_a long, sum_b long, matches int, rare int, prefix binary, digest binary"


def matches_needed(expected: np.ndarray, needed: int) -> int:
    """How many shared prefix n-grams to ask for.

    ``expected`` holds, in global order, how many other places each n-gram of
    the set is likely to have. A prefix for m matches posts ``n - needed + m``
    rows. A partner that shares m of them uses up m of the expected places, so
    there are at most ``places / m`` candidates, each of which costs reading a
    set. The m with the lowest sum wins.
    """
    m = np.arange(1, min(MOST_MATCHES, needed) + 1)
    posted = len(expected) - needed + m
    places = np.cumsum(expected)[posted - 1]
    return int(m[np.argmin(posted + len(expected) * places / m)])


def _sums(items: np.ndarray) -> list[int]:
    """Two sums over a set that, with its size, stand for the set."""
    return np.array([items.sum(), mixed(items ^ np.uint64(len(items))).sum()], np.uint64).view(np.int64).tolist()


def _describe(rarity, size: int, percent: int, common=None):
    """Sizes, sums and prefixes of sets. N-grams of the table ``common`` come last in the global order."""
    def describe(batches):
        for batch in text_chunks(batches, "text"):
            words = words_of(batch["text"])
            runs, first = shingles_of(words, size)
            hashes = run_hashes(words, size, runs) if len(runs) else runs.astype(np.uint64)
            ranks = rarity.value.of(words, size, runs, hashes) if len(runs) else runs
            rows = []
            for a, b in zip(first, first[1:]):
                items, at = np.unique(hashes[a:b], return_index=True)
                n = len(items)
                if not n:
                    rows.append((0, 0, 0, 0, 0, b""))
                    continue
                rank = ranks[a:b][at]
                if common:
                    rank = np.where(common.value.may_have(items), np.maximum(rank, 0) + 400, rank)
                order = np.argsort(rank, kind="stable")
                needed = (percent * n + 99) // 100
                matches = matches_needed(np.exp2(np.minimum(rank[order], 400) / EIGHTHS), needed)
                rows.append((n, *_sums(items), matches, int((rank < 0).sum()),
                             items[order[:n - needed + matches]].tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int32(),
                                                                   pa.int32(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns, digests(batch["text"])],
                                             ["id", "n", "sum_a", "sum_b", "matches", "rare", "prefix", "digest"])
    return describe


def _front_counts(rarity, size: int, percent: int):
    """``token, n`` over the first n-grams of sets, in global order: as many again as a prefix has."""
    def added(held):
        tokens, n = np.unique(np.concatenate(held), return_counts=True)
        for start in range(0, len(tokens), 200_000):
            yield pa.RecordBatch.from_arrays([pa.array(tokens[start:start + 200_000].view(np.int64)),
                                              pa.array(n[start:start + 200_000])], ["token", "n"])

    def front_counts(batches):
        held, held_size = [], 0
        for batch in text_chunks(batches, "text"):
            words = words_of(batch["text"])
            runs, first = shingles_of(words, size)
            if not len(runs):
                continue
            hashes = run_hashes(words, size, runs)
            ranks = rarity.value.of(words, size, runs, hashes)
            for a, b in zip(first, first[1:]):
                items, at = np.unique(hashes[a:b], return_index=True)
                front = 2 * (len(items) - (percent * len(items) + 99) // 100 + MOST_MATCHES)
                held.append(items[np.argsort(ranks[a:b][at], kind="stable")[:front]])
                held_size += len(held[-1])
            if held_size > 400_000:
                yield from added(held)
                held, held_size = [], 0
        if held:
            yield from added(held)
    return front_counts


def _has_common(batch: pa.RecordBatch, common) -> np.ndarray:
    """Which prefixes have a common n-gram."""
    return np.array([common.value.may_have(np.frombuffer(prefix, np.uint64)).any()
                     for prefix in batch["prefix"].to_pylist()], bool)


def _with_common(common):
    """The classes whose prefix has a common n-gram."""
    def with_common(batches):
        for batch in batches:
            yield batch.filter(pa.array(_has_common(batch, common)))
    return with_common


def _post(common=None):
    """A row for every n-gram of every prefix without ``common`` ones, with its place in the global order."""
    def post(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                if common:
                    batch = batch.filter(pa.array(~_has_common(batch, common)))
                prefixes = batch["prefix"].to_pylist()
                lengths = np.array([len(p) // 8 for p in prefixes], np.int64)
                places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(b"".join(prefixes), np.int64)),
                     batch["id"].take(pa.array(np.repeat(np.arange(len(lengths)), lengths))),
                     pa.array(places.astype(np.int32))], ["token", "id", "place"])
    return post


def _shared_only(batches):
    """Of rows sorted by token, those whose token the row before or after has too.

    Only one row is held back, however long the list of a token is.
    """
    held, wanted = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        tokens = batch["token"].to_numpy()
        same = tokens[1:] == tokens[:-1]
        shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        if held is not None:
            again = held["token"][0].as_py() == tokens[0]
            shared[0] |= again
            if wanted or again:
                yield held
        held, wanted = batch.slice(len(tokens) - 1), bool(shared[-1])
        yield batch.slice(0, len(tokens) - 1).filter(pa.array(shared[:-1]))
    if wanted:
        yield held


def _whole_sets(size: int):
    def whole_sets(batches):
        for batch in text_chunks(batches, "text"):
            words = words_of(batch["text"])
            runs, first = shingles_of(words, size)
            hashes = run_hashes(words, size, runs) if len(runs) else runs.astype(np.uint64)
            sets = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            items = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
            sums = [(len(s), *_sums(s)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(zip(*sums), (pa.int32(), pa.int64(), pa.int64()))), items], [*SAME, "items"])
    return whole_sets


def possible_members(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` is in ``ids``, and a few others.

    ``ids`` shrinks to a table of bits of fixed size, which is safe to
    broadcast, so most rows drop out before anything is shuffled.
    """
    def cell(column: str) -> Column:
        return F.xxhash64(column).bitwiseAND(F.lit((1 << MEMBER_BITS) - 1))

    def bit(column: str) -> Column:
        return F.expr(f"shiftleft(1L, cast(xxhash64({column}) & 63 AS int))")

    table = (ids.select(F.shiftright(cell("id"), 6).alias("_word"), bit("id").alias("_bit"))
             .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    return (rows.withColumn("_word", F.shiftright(cell("id"), 6)).join(F.broadcast(table), "_word")
            .where(F.col("_bits").bitwiseAND(bit("id")) != 0).drop("_word", "_bits"))


class NgramJoin:
    def __init__(self, docs: DataFrame, id_col: str, text_col: str, size: int, percent: int):
        self.size, self.percent = size, percent
        self.texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        self.stage = StagedTables(docs.sparkSession, "ngram-join")

    def describe(self) -> DataFrame:
        rarity: Rarity = measure_rarity(self.texts, self.size)
        self.rarity = self.texts.sparkSession.sparkContext.broadcast(rarity)
        return self.stage.write(self.texts.mapInArrow(_describe(self.rarity, self.size, self.percent), SETS))

    def group(self, sets: DataFrame) -> DataFrame:
        """A row per class, numbered anew: ids of documents may be null or repeated. ``first`` is its first document."""
        first = F.struct(F.col("id").isNull().alias("nameless"), "id", "digest")
        self.classes = self.stage.write(
            sets.where("n > 0").groupBy(*SAME).agg(
                F.min(first).alias("first"), F.min_by(F.struct("matches", "rare", "prefix"), first).alias("_rest"))
            .select(F.monotonically_increasing_id().alias("id"), *SAME, "first", "_rest.*"))
        return self.classes

    def postings(self, common=None, renewed: DataFrame | None = None) -> DataFrame:
        """The posted tokens that several classes have, with their place in the class's set and its size.

        ``renewed`` holds classes with other prefixes, in place of those that have ``common`` n-grams.
        """
        form, known = "token long, id long, place int", ["id", "n", "matches", "rare"]
        rows = self.classes.select("id", "prefix").mapInArrow(_post(common), form)
        about = self.classes.select(*known)
        if renewed is not None:
            rows = rows.unionByName(renewed.select("id", "prefix").mapInArrow(_post(), form))
            about = about.join(renewed, "id", "left_anti").unionByName(renewed.select(*known))
        shared = rows.repartition("token").sortWithinPartitions("token").mapInArrow(_shared_only, form)
        return self.stage.write(shared.join(about, "id"))

    def enough(self, overlap: str) -> Column:
        """Whether an overlap links two sets ``a`` and ``b``."""
        return F.expr(f"{100 + self.percent} * ({overlap}) >= {self.percent} * (a.n + b.n)")

    def enough_with(self, met: str) -> Column:
        """Whether ``met`` common prefix n-grams can link two sets, if all n-grams behind the prefixes are common."""
        behind = ", ".join(f"({self.percent} * {x}.n + 99) div 100 - {x}.matches" for x in "ab")
        return self.enough(f"{met} + greatest({behind})")

    def may_meet_first(self) -> Column:
        """Whether two classes can link if this token is the first they share.

        Nothing before its place is common then. Every pair that links has
        such a token, so it is found by that one, whatever the others say.
        """
        return (F.expr(f"100 * least(a.n, b.n) >= {self.percent} * greatest(a.n, b.n)")
                & self.enough("least(a.n - a.place, b.n - b.place)"))

    def candidates(self, pairs: DataFrame, prefixes: DataFrame) -> DataFrame:
        """The pairs whose prefixes share enough n-grams.

        That is the smaller number of matches the two ask for, and enough to
        link them if all n-grams behind the prefixes are common as well.
        """
        met = "size(array_intersect(a.tokens, b.tokens))"
        return (pairs.join(prefixes.alias("a"), F.col("a.id") == F.col("src"))
                .join(prefixes.alias("b"), F.col("b.id") == F.col("dst"))
                .where(F.expr(f"{met} >= least(a.matches, b.matches)") & self.enough_with(met))
                .select("src", "dst"))

    def read(self, ids: DataFrame, make, form: str, *columns: str) -> DataFrame:
        """``id`` and ``columns`` of some classes, which ``make`` finds in the text of their first document.

        Several rows can have that document's id, so the set decides which are meant.
        """
        wanted = self.stage.write(self.classes.join(ids, "id", "left_semi").select("id", "first", *SAME))
        rows = possible_members(self.texts, wanted.select("first.id")).mapInArrow(make, form).select(
            *dict.fromkeys([*SAME, *columns]))
        return self.stage.write(rows.dropDuplicates(SAME).join(wanted, SAME).select("id", *columns))

    def whole_sets(self, ids: DataFrame) -> DataFrame:
        return self.read(ids, _whole_sets(self.size), "n int, sum_a long, sum_b long, items array<long>", "items")

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs whose whole sets overlap enough."""
        pairs = self.stage.write(pairs)
        if pairs.isEmpty():
            return pairs
        sets = self.whole_sets(pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct())
        overlap = F.size(F.array_intersect("a", "b"))
        return self.stage.write(
            pairs.join(sets.select(F.col("id").alias("src"), F.col("items").alias("a")), "src")
            .join(sets.select(F.col("id").alias("dst"), F.col("items").alias("b")), "dst")
            .where((100 + self.percent) * overlap >= self.percent * (F.size("a") + F.size("b")))
            .select("src", "dst"))

    def near_hub(self, postings: DataFrame) -> DataFrame:
        """For each class the hub it meets most often.

        The hub of a token is the class with fewest rare n-grams, which in a
        family of edited copies is the one closest to the original.
        """
        hubs = (postings.groupBy("token").agg(F.min(F.struct("rare", "id", "place", "n")).alias("hub"))
                .select("token", "hub.*"))
        met = (postings.alias("a").join(hubs.alias("b"), (F.col("a.token") == F.col("b.token"))
                                        & (F.col("a.id") != F.col("b.id")) & self.may_meet_first())
               .groupBy(F.col("a.id").alias("src"), F.col("b.id").alias("dst")).count())
        return met.groupBy("src").agg(F.max_by("dst", F.struct("count", "dst")).alias("dst"))

    def without_common(self, undecided: DataFrame) -> tuple | None:
        """A table of n-grams of passages that many texts share, and the classes that had them with new prefixes.

        None if there are no such passages.

        ``undecided`` holds postings of n-grams whose classes are still apart.
        Their texts are where such passages are, so it is their n-grams that
        are counted. Any order that is the same for all sets keeps every link.
        """
        common = undecided.groupBy("token").count().where(F.col("count") > COMMON)
        texts = self.stage.write(undecided.join(common, "token", "left_semi").select("id").distinct())
        if texts.isEmpty():
            return None
        first = self.classes.join(texts, "id", "left_semi").select("first.id")
        counts = (possible_members(self.texts, first).select("text")
                  .mapInArrow(_front_counts(self.rarity, self.size, self.percent), "token long, n long")
                  .groupBy("token").agg(F.sum("n").alias("n")))
        table = self.texts.sparkSession.sparkContext.broadcast(CellTable(counts.where(F.col("n") > COMMON).select("token")))
        changed = self.classes.select("id", "prefix").mapInArrow(_with_common(table), "id long, prefix binary")
        return table, self.read(changed.select("id"), _describe(self.rarity, self.size, self.percent, table), SETS,
                                "n", "matches", "rare", "prefix")

    def undecided(self, postings: DataFrame, found: DataFrame) -> DataFrame:
        """The postings of n-grams whose classes are in several components, with ``component``."""
        placed = postings.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
        several = (placed.groupBy("token").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
                   .where("_low < _high").select("token"))
        return self.stage.write(placed.join(several, "token", "left_semi"))

    def components(self, postings: DataFrame) -> DataFrame:
        """``id, component`` for classes that share a token with another; any other class is a component of its own."""
        ids = postings.select(F.col("id").alias("vertex")).distinct()
        prefixes = self.prefixes(postings)
        near = self.links(self.candidates(self.near_hub(postings), prefixes))
        found = self.stage.write(connected_components(ids, near).withColumnRenamed("vertex", "id"))

        rest = self.undecided(postings, found)
        if (anew := self.without_common(rest)) is not None:
            postings = self.postings(*anew)
            prefixes = self.prefixes(postings)
            rest = self.undecided(postings, found)
        # A passage gives a pair many common n-grams in a row. Its first one is enough to find the pair.
        before = F.collect_list("token").over(Window.partitionBy("id").orderBy("place").rowsBetween(-LOOK_BACK, -1))
        rest = (rest.withColumn("before", before)
                .join(prefixes.select("id", F.size("tokens").alias("posted")), "id"))
        apart = (rest.alias("a").join(rest.alias("b"), (F.col("a.token") == F.col("b.token"))
                                      & (F.col("a.component") < F.col("b.component")) & self.may_meet_first()
                                      & self.enough_with("least(a.posted, b.posted)")
                                      & ~F.arrays_overlap("a.before", "b.before"))
                 .select(F.col("a.id").alias("src"), F.col("b.id").alias("dst")).distinct())
        more = self.links(self.candidates(apart, prefixes))
        if more.isEmpty():
            return found
        known = found.select(F.col("id").alias("src"), F.col("component").alias("dst"))
        ids = ids.union(more.select(F.explode(F.array("src", "dst")))).distinct()
        return self.stage.write(connected_components(ids, known.unionByName(more)).withColumnRenamed("vertex", "id"))

    def prefixes(self, postings: DataFrame) -> DataFrame:
        return self.stage.write(postings.groupBy("id", "n", "matches").agg(F.collect_list("token").alias("tokens")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                          percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar text: ``id_col, n_shingles, component_id``.

    Words are runs of anything but white space, with A-Z taken as a-z. A
    document's set holds its distinct runs of ``size`` words; a shorter text is
    one run; null texts and texts without words have an empty set and link
    with nothing. Two documents link when ``100 * intersection >= percent *
    union``. ``component_id`` is the smallest id reachable over links, and null
    if no document there has an id.

    Ids are whole numbers or null. A row that is repeated is returned as often.
    """
    join = NgramJoin(docs, id_col, text_col, size, percent)
    sets = join.describe()
    classes = join.group(sets)
    found = join.components(join.postings())
    named = classes.select("id", *SAME, F.col("first.id").alias("doc"))
    smallest = found.join(named, "id").groupBy("component").agg(F.min("doc").alias("smallest"))
    placed = (named.join(found.join(smallest, "component").select("id", "smallest"), "id", "left")
              .select(*SAME, F.coalesce("smallest", "doc").alias("component_id")))
    # Copies make a set's sums hot on the left; adaptive execution splits that side of the join.
    return (sets.select("id", *SAME).join(placed, SAME, "left")
            .select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                         percent: int = 80) -> DataFrame:
    """One row of ``docs``, with all its columns, for each group: one with the smallest id.

    A row without an id only stays if no row of its group has one. Texts
    without words are groups of their own, but a repeated row stays once.
    """
    join = NgramJoin(docs, id_col, text_col, size, percent)
    sets = join.describe()
    classes = join.group(sets)
    found = join.components(join.postings())
    first = (classes.select("id", "first").join(found, "id", "left").groupBy(F.coalesce("component", "id"))
             .agg(F.min("first").alias("first")).select("first.id", "first.digest"))
    return one_row_each(docs, first.unionByName(sets.where("n = 0").select("id", "digest")), id_col, text_col)
