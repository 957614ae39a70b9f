"""Word n-grams (shingles) of many texts at once, and how common they are."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from flightlegs.llm.corpus_counts import sum_over_tasks
from flightlegs.llm.words import Words, mixed, text_chunks, words_of

_STEP = np.uint64(0xD6E8FEB86659FD93)

#: Size of the count tables, as powers of two. They don't grow with the corpus.
WORD_BITS, SHINGLE_BITS = 20, 22
#: Rarities are whole eighths of a power of two, so that every task orders shingles alike.
EIGHTHS = 8


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every run of ``size`` words, and where each text's runs begin (n + 1 places).

    A text with fewer words has one run, of all its words.
    """
    length = np.diff(words.first)
    end = np.repeat(words.first[1:], length)
    whole = np.arange(len(words.hashes)) + size <= end
    whole[words.first[:-1][(length > 0) & (length < size)]] = True
    runs = np.flatnonzero(whole)
    return runs, np.searchsorted(runs, words.first)


def run_values(values: np.ndarray, words: Words, size: int, runs: np.ndarray, step) -> np.ndarray:
    """``v0 * step^(k-1) + ... + vk-1`` over the words of every run."""
    total = values[runs]
    end = np.repeat(words.first[1:], np.diff(words.first))[runs]
    for j in range(1, size):
        inside = runs + j < end
        following = values[np.minimum(runs + j, len(values) - 1)]
        total = np.where(inside, total * step + following, total)
    return total


def run_hashes(words: Words, size: int, runs: np.ndarray) -> np.ndarray:
    return mixed(run_values(words.hashes, words, size, runs, _STEP))


class Rarity:
    """How often shingles are expected elsewhere, from two count tables of fixed size.

    By chance, a shingle turns up as often as the product of its words'
    frequencies says. Beyond that, passages are copied: their shingles stand
    out in a table of shingle counts, even though cells are shared. The larger
    estimate counts. It only has to be the same everywhere, never right.
    """

    def __init__(self, word_counts: np.ndarray, shingle_counts: np.ndarray):
        total = max(1, int(shingle_counts.sum()))
        share = np.maximum(word_counts, 1) / max(1, int(word_counts.sum()))
        self.words = np.round(EIGHTHS * np.log2(share)).astype(np.int32)
        self.total = round(EIGHTHS * np.log2(total))
        usual = total / len(shingle_counts)
        beyond = shingle_counts - usual - 6 * np.sqrt(usual) - 1
        self.copied = np.where(beyond > 0, np.round(EIGHTHS * np.log2(np.maximum(beyond, 1))), -128).astype(np.int16)

    def of(self, words: Words, size: int, runs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Eighths of the binary logarithm of the expected number of other places."""
        shares = self.words[words.hashes >> np.uint64(64 - WORD_BITS)]
        chance = self.total + run_values(shares, words, size, runs, 1)
        return np.maximum(chance, self.copied[hashes >> np.uint64(64 - SHINGLE_BITS)])


def measure_rarity(texts: DataFrame, size: int) -> Rarity:
    """Count all words and shingles of column ``text``."""
    cells = (1 << WORD_BITS) + (1 << SHINGLE_BITS)

    def count(batches):
        seen = np.zeros(cells, np.uint32)
        for batch in text_chunks(batches, "text"):
            words = words_of(batch["text"])
            if len(words.hashes):
                hashes = run_hashes(words, size, shingles_of(words, size)[0])
                np.add.at(seen[:1 << WORD_BITS], words.hashes >> np.uint64(64 - WORD_BITS), 1)
                np.add.at(seen[1 << WORD_BITS:], hashes >> np.uint64(64 - SHINGLE_BITS), 1)
        return seen

    return Rarity(*np.split(sum_over_tasks(texts.select("text"), cells, count), [1 << WORD_BITS]))
