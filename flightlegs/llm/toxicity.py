"""Toxicity by a weighted finite-state grammar over clauses.

Words are read as classes: insult, threat, target, denial, report or plain
word. Five small transducers read the classes of a clause side by side and
label what they find: an insult, a threat that reaches a target, something
aimed at a person, denied ("not stupid") or reported ("he said ..."). Their
composition is one transducer whose path through a clause carries all labels,
and a clause without insult or threat carries none.

Labelled documents supply two things: which word stems insult, in whatever
languages the documents have, and the weight of every label.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlegs.llm.examples import fit_logistic, logistic
from flightlegs.llm.words import keep_rows, text_chunks

# Starting lexicon (English, German, French, Spanish); labelled documents add insults to it.
INSULTS = "clown disgusting fool idiot imbecil loser moron pathetic scum stupid trash worthless".split()
THREATS = "kill hurt destroy stab shoot strangle töte verletze tuer frapper matar".split()
TARGETS = "you your he him she her they them this these dich dir euch du te toi vous ti usted él ella".split()
DENIALS = "not never no nobody isn't aren't nicht kein keine nie pas jamais nunca".split()
REPORTS = "said says wrote called claimed quoted reported sagte schrieb nannte dit écrit dijo escribió".split()

SYMBOLS = ("word", "insult", "threat", "target", "denial", "report")
LABELS = ("insult", "threat", "aimed", "denied", "reported")
#: Weights before any example is seen: those of LABELS, then the one every document starts with.
PRIOR = np.array([3.0, 3.0, 0.5, -2.0, -1.5, -2.5])

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_ENDS = str.maketrans(dict.fromkeys(".!?;:,\r|", "\n"))

STEM_LENGTHS = range(4, 9)
#: Marks a stem that is a whole word.
END = "$"


def _pattern(stems) -> str:
    """An expression for words with any of the stems, from where they start."""
    return "|".join(re.escape(s.removesuffix(END)) + r"\b" * s.endswith(END) for s in sorted(stems))


@dataclass(frozen=True)
class Transducer:
    """``arcs[state][symbol]`` is the next state and the labels that the arc writes; state 0 is the start."""

    arcs: tuple[dict[str, tuple[int, frozenset[str]]], ...]

    def read(self, symbols) -> frozenset[str]:
        state, labels = 0, frozenset()
        for symbol in symbols:
            state, written = self.arcs[state][symbol]
            labels |= written
        return labels


def labels_after(opener: str | None, marked: set[str], label: str, reach: int | None) -> Transducer:
    """Write ``label`` at ``marked`` symbols up to ``reach`` words after ``opener``.

    Without ``reach`` the effect lasts to the end of the clause; without
    ``opener`` it is always on.
    """
    states = 1 if opener is None else 2 if reach is None else reach + 1
    arcs = []
    for state in range(states):
        on = opener is None or state > 0
        rest = state if reach is None else max(0, state - 1)
        arcs.append({s: (states - 1 if s == opener else rest, frozenset({label} if on and s in marked else ()))
                     for s in SYMBOLS})
    return Transducer(tuple(arcs))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what both do; only pairs of states that can occur are kept."""
    numbers, arcs = {(0, 0): 0}, []
    for a, b in (todo := [(0, 0)]):
        row = {}
        for symbol in SYMBOLS:
            (next_a, labels_a), (next_b, labels_b) = first.arcs[a][symbol], second.arcs[b][symbol]
            if (next_a, next_b) not in numbers:
                numbers[next_a, next_b] = len(numbers)
                todo.append((next_a, next_b))
            row[symbol] = (numbers[next_a, next_b], labels_a | labels_b)
        arcs.append(row)
    return Transducer(tuple(arcs))


def grammar() -> Transducer:
    whole = labels_after(None, {"insult"}, "insult", None)
    for part in (labels_after("threat", {"target"}, "threat", 3),
                 labels_after("target", {"insult"}, "aimed", 3),
                 labels_after("denial", {"insult", "threat"}, "denied", 3),
                 labels_after("report", {"insult", "threat"}, "reported", None)):
        whole = compose(whole, part)
    return whole


@dataclass
class ToxicityModel:
    stems: tuple[str, ...]
    weights: np.ndarray

    @cached_property
    def machine(self) -> Transducer:
        return grammar()

    @cached_property
    def insults(self) -> re.Pattern:
        return re.compile(_pattern(self.stems))

    @cached_property
    def harmful(self) -> re.Pattern:
        """Where a clause worth reading may be."""
        return re.compile(rf"\b(?:{_pattern({*self.stems, *THREATS})})")

    @cached_property
    def classes(self) -> dict[str, str]:
        return {word: symbol for symbol, words in (("report", REPORTS), ("denial", DENIALS), ("target", TARGETS),
                                                   ("threat", THREATS)) for word in words}

    def symbol(self, word: str) -> str:
        return "insult" if self.insults.match(word) else self.classes.get(word, "word")

    def features(self, text: str | None) -> list[float]:
        """How many clauses carry each label, damped, and 1 for the start weight."""
        counts: Counter = Counter()
        text = (text or "").lower()
        if self.harmful.search(text):
            text, end = text.translate(CLAUSE_ENDS), -1
            for match in self.harmful.finditer(text):
                if match.start() > end:
                    begin, end = text.rfind("\n", 0, match.start()) + 1, text.find("\n", match.start())
                    end = len(text) if end < 0 else end
                    labels = self.machine.read(self.symbol(w) for w in WORD.findall(text, begin, end))
                    if labels & {"insult", "threat"}:
                        counts.update(labels)
        return [*(math.log1p(counts[label]) for label in LABELS), 1.0]


def _stems(text: str | None) -> set[str]:
    words = set(WORD.findall((text or "").lower()))
    return {word[:n] for word in words for n in STEM_LENGTHS if len(word) >= n} | {word + END for word in words}


def _count_stems(examples: DataFrame, known: set[str] | None = None) -> DataFrame:
    """``stem, docs``: in how many documents a word begins with each stem (or each ``known`` one)."""
    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                seen.update(_stems(text) if known is None else _stems(text) & known)
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                         ["stem", "docs"])
    return examples.select("text").mapInArrow(count, "stem string, docs long").groupBy("stem").agg(
        F.sum("docs").alias("docs"))


def insulting_stems(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> list[str]:
    """Stems and words that mark toxic documents, each as long as it can be without losing any.

    One counts if it is at least twenty times as common in toxic documents as in
    all clean ones together, and if chance would hardly put that many of its
    documents among the toxic ones.
    """
    rate = n_toxic / max(1, n_toxic + n_clean)
    enough = (math.log(1 + len(toxic)) + 5) / max(1e-9, -math.log(rate)) if 0 < rate < 1 else math.inf
    sure = {s: n for s, n in toxic.items() if n >= enough and clean.get(s, 0) <= 0.05 * n}
    general = {s for s in sure if not any(sure.get(s[:k], 0) > sure[s] / 0.95 for k in STEM_LENGTHS if k < len(s))}
    return sorted(s for s in general if not any(o != s and o.startswith(s) and sure[o] >= 0.95 * sure[s]
                                                for o in general))


def _features(examples: DataFrame, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    def rows(batches):
        for batch in batches:
            values = [model.features(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.list_(pa.float64())),
                                              batch["label"].cast(pa.float64())], ["x", "y"])
    found = examples.mapInArrow(rows, "x array<double>, y double").toArrow()
    return np.array(found["x"].to_pylist()).reshape(-1, len(PRIOR)), found["y"].to_numpy()


def fit_toxicity(examples: DataFrame) -> ToxicityModel:
    """Learn from a bounded table of ``text, label`` (1: toxic). Without examples the starting lexicon is all there is."""
    sizes = dict(examples.groupBy((F.col("label") > 0).alias("toxic")).count().collect())
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
    toxic = {r.stem: r.docs for r in _count_stems(examples.where("label > 0")).where("docs >= 5").collect()}
    clean = {r.stem: r.docs for r in _count_stems(examples.where("label <= 0"), set(toxic)).collect()} if toxic else {}
    stems = insulting_stems(toxic, clean, n_toxic, n_clean)
    model = ToxicityModel(tuple(sorted({*INSULTS, *stems})), PRIOR)
    if n_toxic and n_clean:
        model = ToxicityModel(model.stems, fit_logistic(*_features(examples, model), PRIOR))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` for every row of ``docs``, repeated ones too; 1 is surely toxic, empty and null texts are not."""
    def score(batches):
        for batch in text_chunks(batches, "text"):
            values = np.array([model.features(text) for text in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(logistic(values @ model.weights))], ["id", "score"])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``threshold``."""
    return keep_rows(docs, text_col, lambda texts: logistic(
        np.array([model.features(text) for text in texts.to_pylist()]) @ model.weights) < threshold)
