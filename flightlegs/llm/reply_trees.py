"""Reply trees as training conversations.

Messages form trees by their parents. Every path from a root to a leaf is a
possible conversation; the best of them by score are formatted. Paths are
followed by joining a table of links with itself: after i joins a message
knows its ancestor 2^i steps up, so a thread of a million replies takes 20
joins. Keys are message ids, so a large tree spreads over all tasks until its
chosen path becomes one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlegs.operators.staging import StagedTables

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"

#: Strings that chat templates and tokenizers treat as marks, cut after their first character.
_MARKS = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|INST\]|/INST\])"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, and one more where there are some already."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_MARKS}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_MARKS}", "$1$2$3")


class ReplyTrees:
    """``messages`` has columns ``id, parent, role, text, score``."""

    def __init__(self, messages: DataFrame):
        self.stage = StagedTables(messages.sparkSession, "reply-trees")
        self.messages = self.stage.write(messages.groupBy("id").agg(
            F.min(F.struct("parent", "role", "text", "score")).alias("row")).select("id", "row.*"))

    def climb(self) -> tuple[list[DataFrame], DataFrame]:
        """Links 1, 2, 4, ... steps up, and for each message its root, depth and the score of its path."""
        known = self.messages.select(F.col("id").alias("parent"))
        step = self.stage.write(
            self.messages.select("id", "parent", "score").join(known.withColumn("up", F.col("parent")), "parent", "left")
            .select("id", "up", F.col("id").alias("root"), F.lit(1).cast("long").alias("depth"), "score"))
        links, rounds = [], step.count().bit_length()
        finished, climbing = step.where("up IS NULL"), step.where("up IS NOT NULL")
        while len(links) <= rounds and not climbing.isEmpty():
            links.append(climbing.select("id", "up"))
            above = finished.unionByName(climbing).select(
                F.col("id").alias("up"), F.col("up").alias("next"), F.col("root").alias("top"),
                F.col("depth").alias("more"), F.col("score").alias("extra"))
            step = self.stage.write(climbing.join(above, "up").select(
                "id", F.col("next").alias("up"), F.col("top").alias("root"),
                (F.col("depth") + F.col("more")).alias("depth"), (F.col("score") + F.col("extra")).alias("score")))
            finished, climbing = finished.unionByName(step.where("up IS NULL")), step.where("up IS NOT NULL")
        return links, finished  # what still climbs is in a circle, or below one

    def paths(self, branches: int) -> DataFrame:
        """``leaf, rank, id`` and the message's ``depth`` for the best ``branches`` paths of each tree."""
        links, placed = self.climb()
        parents = self.messages.select(F.col("parent").alias("id")).where("id IS NOT NULL").distinct()
        by_score = Window.partitionBy("root").orderBy(F.desc(F.col("score") / F.col("depth")), "id")
        chosen = (placed.join(parents, "id", "left_anti").withColumn("rank", F.row_number().over(by_score))
                  .where(F.col("rank") <= branches).select(F.col("id").alias("leaf"), "root", "rank", "id"))
        members = self.stage.write(chosen)
        # With all ancestors less than 2^i steps up, links of 2^i steps supply as many again.
        for link in links:
            higher = members.join(link, "id").select("leaf", "root", "rank", F.col("up").alias("id"))
            members = self.stage.write(members.unionByName(higher))
        return members.join(placed.select("id", "depth"), "id")


def format_reply_trees(messages: DataFrame, id_col: str = "message_id", parent_col: str = "parent_id",
                       role_col: str = "role", text_col: str = "text", score_col: str | None = None,
                       branches: int = 1, learn: str = "assistant") -> DataFrame:
    """The best ``branches`` conversations of every reply tree, each formatted as one text.

    A branch's score is the mean over its messages (null: 0); ties go to the
    smaller leaf id. Returns ``root, leaf, rank, n_turns, formatted,
    loss_spans``. A turn is ``<|im_start|>role``, a new line, the text and
    ``<|im_end|>`` with a new line; control strings inside texts and roles are
    escaped so that ``unescape`` restores them. ``loss_spans`` are the starts
    (from 0) and lengths, in characters, of the texts of role ``learn``.

    Null roles and texts are empty. Messages whose parent doesn't exist are
    roots; those in a circle of parents have no root and are left out. Of rows
    with the same id one counts, the first by parent, role and text.
    """
    score = F.coalesce(F.col(score_col).cast("double"), F.lit(0.0)) if score_col else F.lit(0.0)
    trees = ReplyTrees(messages.select(
        F.col(id_col).alias("id"), F.col(parent_col).alias("parent"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        score.alias("score")))
    turns = (trees.paths(branches).join(trees.messages.select("id", "role", "text"), "id")
             .select("root", "leaf", "rank", "depth", F.col("role").eqNullSafe(learn).alias("learnt"),
                     F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit("\n")).alias("head"),
                     escape(F.col("text")).alias("body"))
             .withColumn("turn", F.concat("head", "body", F.lit(f"{TURN_END}\n"))))
    earlier = Window.partitionBy("leaf").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("span", F.struct(
        (F.coalesce(F.sum(F.length("turn")).over(earlier), F.lit(0)) + F.length("head")).alias("start"),
        F.length("body").cast("long").alias("length")))
    # A conversation becomes one text, so its turns meet in one task here and nowhere before.
    return placed.groupBy("leaf").agg(
        F.first("root").alias("root"), F.first("rank").alias("rank"), F.count(F.lit(1)).alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("depth", "turn"))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("learnt"), F.col("span")))).alias("loss_spans")
    ).select("root", "leaf", "rank", "n_turns", F.array_join("turns.turn", "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role, text``, unescaped."""
    pieces = F.split(formatted, rf"{TURN_END}\n".replace("|", r"\|"))
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.struct(
        unescape(F.substring_index(F.substr(piece, F.lit(len(TURN_START) + 1)), "\n", 1)).alias("role"),
        unescape(F.regexp_replace(piece, r"\A[^\n]*\n", "")).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda span: unescape(
        F.substr(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")
