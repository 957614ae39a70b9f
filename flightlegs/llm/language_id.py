"""Language identification with unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; its probability in a language is
the sum over all of them, which a forward pass over its bytes adds up. A
document's languages are compared by the product over its words. The piece
probabilities come from labelled documents by expectation maximisation, with
the same forward pass and its mirror image.

A task reads a word once however often it occurs, and reads all its new words
side by side in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlegs.llm.words import byte_codes, keep_rows, powers, text_bytes, text_chunks, words_of

#: Bytes between words: all of ASCII but letters. Other bytes belong to letters of many scripts.
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
#: Longer words are read in parts, and longer pieces aren't used.
WORD_BYTES, PIECE_BYTES = 24, 10
#: Words read side by side, and words whose result a task remembers.
WORDS_AT_ONCE, WORDS_KNOWN = 16_384, 300_000

#: A text is foreign to all languages if a letter is this many times as surprising as in labelled documents. Known
#: languages on new subjects stay below that. The allowance, in nats, is for short texts, where a rare word says little.
FOREIGN, ALLOWANCE = 3.0, 20.0

UNKNOWN = "und"
ROUNDS = 4


def vocabulary(model_file: str) -> list[bytes]:
    """Pieces of a SentencePiece model in lower case, with a space for the start of a word, and all single bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = (model.id_to_piece(i) for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    pieces = {text.replace("▁", " ").encode().lower() for text in texts}
    return sorted({p for p in pieces if len(p) <= PIECE_BYTES} | {bytes([b]) for b in range(256)})


class Pieces:
    """Finds the pieces of a vocabulary in many words at once, by hash."""

    def __init__(self, pieces: list[bytes]):
        factors, _ = powers(32)
        codes = byte_codes()
        self.hashes = np.unique(np.array(
            [(codes[np.frombuffer(p, np.uint8)] * factors[:len(p)]).sum(dtype=np.uint64) for p in pieces]))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def edges(self, letters: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """``(start, end, rows, pieces)`` for all places, by end; ``letters`` has a word a row, longest first."""
        factors, inverses = powers(32)
        sums = np.zeros((letters.shape[1] + 1, len(letters)), np.uint64)
        np.cumsum((byte_codes()[letters] * factors[:letters.shape[1]]).T, axis=0, out=sums[1:])
        found = []
        for end in range(1, letters.shape[1] + 1):
            active = int(np.searchsorted(-lengths, -end, "right"))
            for start in range(max(0, end - PIECE_BYTES), end):
                hashes = (sums[end, :active] - sums[start, :active]) * inverses[start]
                rows = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.hashes, hashes[rows]), len(self.hashes) - 1)
                same = self.hashes[at] == hashes[rows]
                found.append((start, end, rows[same], at[same]))
        return found


def forward(edges, chances: np.ndarray, n_words: int, longest: int) -> np.ndarray:
    """``[place, word, language]``: probability of a word's bytes up to a place, over all segmentations."""
    total = np.zeros((longest + 1, n_words, chances.shape[1]))
    total[0] = 1
    for start, end, rows, pieces in edges:
        total[end, rows] += total[start, rows] * chances[pieces]
    return total


def expected_pieces(edges, chances: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``[piece, language]``: how often each piece is expected, given how often each word occurs in each language."""
    before = forward(edges, chances, len(lengths), int(lengths.max()))
    after = np.zeros_like(before)
    everyone = np.arange(len(lengths))
    after[lengths, everyone] = counts / before[lengths, everyone]
    expected = np.zeros_like(chances)
    for start, end, rows, pieces in reversed(edges):
        share = chances[pieces] * after[end, rows]
        after[start, rows] += share
        np.add.at(expected, pieces, share * before[start, rows])
    return expected


def _letters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as rows of bytes after a space, longest first; their lengths; and the order they were put in."""
    order = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[order], (ends - starts)[order]
    columns = np.arange(int(lengths[0]))
    places = np.minimum(starts[:, None] + columns, len(data) - 1)
    rows = np.where(columns < lengths[:, None], data[places], 0).astype(np.uint8)
    return np.hstack([np.full((len(rows), 1), 0x20, np.uint8), rows]), lengths + 1, order


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: Pieces
    chances: np.ndarray
    #: The most surprise a letter, in nats, that a text in one of the languages has on average.
    most_surprise: float = np.inf
    known: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    scores: np.ndarray | None = None

    def word_scores(self, words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``[distinct word, language]`` log probabilities, and each word's row in them."""
        distinct, first, row = np.unique(words.hashes, return_index=True, return_inverse=True)
        if self.scores is None or len(self.known) > WORDS_KNOWN:
            self.known, self.scores = np.zeros(0, np.uint64), np.zeros((0, len(self.languages)))
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        fresh = np.zeros((len(new), len(self.languages)))
        for a in range(0, len(new), WORDS_AT_ONCE):
            at = first[new[a:a + WORDS_AT_ONCE]]
            letters, lengths, order = _letters(data, words.starts[at], words.ends[at])
            sums = forward(self.pieces.edges(letters, lengths), self.chances, len(at), letters.shape[1])
            fresh[a + order] = np.log(sums[lengths, np.arange(len(at))])
        known = np.concatenate([self.known, distinct[new]])
        order = np.argsort(known)
        self.known, self.scores = known[order], np.concatenate([self.scores, fresh])[order]
        return self.scores[np.searchsorted(self.known, distinct)], row

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``[text, language]`` log probabilities, and the letters of each text's words with a space before each."""
        words = words_of(texts, NOT_LETTERS, WORD_BYTES)
        totals, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        if len(words.hashes) and self.languages:
            data = text_bytes(texts)[0]
            scores, row = self.word_scores(words, data)
            text = np.repeat(np.arange(len(texts)), np.diff(words.first))
            for i in range(len(self.languages)):
                totals[:, i] = np.bincount(text, scores[row, i], minlength=len(texts))
            letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # the other bytes continue a letter
            sizes = np.bincount(text, letters[words.ends] - letters[words.starts] + 1, minlength=len(texts))
        return totals, sizes

    def known_language(self, texts: pa.Array) -> np.ndarray:
        """Which texts have letters and are in one of the languages, whichever it is."""
        if not self.languages:
            return np.zeros(len(texts), bool)
        totals, sizes = self.read(texts)
        lettered = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], bool)
        return lettered & (-totals.max(axis=1) <= self.most_surprise * sizes + ALLOWANCE)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        totals, _ = self.read(texts)
        lettered = [bool(self.languages) and any(map(str.isalpha, t or "")) for t in texts.to_pylist()]
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        odds = np.exp(totals - totals.max(axis=1, keepdims=True))
        best = totals.argmax(axis=1)
        return ([self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)],
                np.where(lettered, 1 / odds.sum(axis=1), 0.0))


def _normalised(expected: np.ndarray) -> np.ndarray:
    """Piece probabilities; every piece also gets a little of what it has over all languages."""
    overall = expected.sum(axis=1, keepdims=True) + 0.1
    mixed_in = expected + 20 * overall / overall.sum()
    return mixed_in / mixed_in.sum(axis=0)


def fit_languages(examples: DataFrame, model_file: str, rounds: int = ROUNDS) -> LanguageModel:
    """Learn piece probabilities from a bounded table of ``text, label``; the labels are the languages.

    Tasks add up expected piece counts, a table of the vocabulary's size for
    each language, and only these reach the driver.
    """
    languages = sorted(r.label for r in examples.select("label").distinct().collect())
    pieces = Pieces(vocabulary(model_file))
    number = {language: i for i, language in enumerate(languages)}
    chances = np.full((len(pieces.hashes), len(languages)), 1 / len(pieces.hashes))
    for _ in range(rounds if languages else 0):
        def expect(batches, chances=chances):
            total = np.zeros_like(chances)
            for batch in text_chunks(batches, "text"):
                words = words_of(batch["text"], NOT_LETTERS, WORD_BYTES)
                if not len(words.hashes):
                    continue
                data = text_bytes(batch["text"])[0]
                spoken = np.repeat([number[x] for x in batch["label"].to_pylist()], np.diff(words.first))
                _, first, row = np.unique(words.hashes, return_index=True, return_inverse=True)
                counts = np.zeros((len(first), len(languages)))
                np.add.at(counts, (row, spoken), 1)
                for a in range(0, len(first), WORDS_AT_ONCE):
                    at = first[a:a + WORDS_AT_ONCE]
                    letters, lengths, order = _letters(data, words.starts[at], words.ends[at])
                    total += expected_pieces(pieces.edges(letters, lengths), chances, lengths, counts[a + order])
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()])], ["counts"])
        tables = examples.coalesce(16).mapInArrow(expect, "counts binary").collect()
        chances = _normalised(sum(np.frombuffer(t.counts, np.float32).astype(float).reshape(chances.shape)
                                  for t in tables))
    model = LanguageModel(languages, pieces, chances)

    def surprise(batches):
        for batch in text_chunks(batches, "text"):
            totals, sizes = model.read(batch["text"])
            spent = -totals.max(axis=1)
            most = (spent / np.maximum(sizes, 1)).max()
            yield pa.RecordBatch.from_arrays([pa.array([float(x)]) for x in (spent.sum(), sizes.sum(), most)],
                                             ["spent", "size", "most"])
    if languages:
        seen = examples.coalesce(16).mapInArrow(surprise, "spent double, size double, most double").agg(
            F.sum("spent").alias("spent"), F.sum("size").alias("size"), F.max("most").alias("most")).first()
        model.most_surprise = max(FOREIGN * seen.spent / max(seen.size, 1), seen.most)
    return model


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score`` for every row of ``docs``, repeated ones too.

    ``score`` is the language's share of the probability. A text that is null
    or has no letter gets ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches):
        for batch in text_chunks(batches, "text"):
            languages, scores = shared.value.predict(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(languages, pa.string()), pa.array(scores)],
                                             ["id", "lang_pred", "score"])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(identify, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def drop_unknown_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, in a language the model knows.

    It needn't be clear which one: a short text may well be in several.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_rows(docs, text_col, lambda texts: shared.value.known_language(texts))
