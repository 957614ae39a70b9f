"""Words of many texts at once, as numpy arrays.

A text column arrives from Spark as Arrow batches whose texts lie one behind
the other in a single buffer. Splitting and hashing that buffer with array
operations costs a few nanoseconds a byte, where a loop over words costs
hundreds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Text bytes handled at once; work arrays take about 30 times as much.
CHUNK_BYTES = 2_000_000

#: Bytes between words: the space and the control characters from tab to carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_BASE = 0x9E3779B97F4A7C15 | 1


def text_chunks(batches, column: str, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``max_bytes`` of text each.

    A longer text gets a slice of its own, so memory follows the longest text.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        slices = np.concatenate([[0], np.cumsum(sizes)[:-1]]) // max_bytes if len(sizes) else []
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def keep_rows(rows: DataFrame, text_col: str, keep: Callable[[pa.Array], np.ndarray],
              max_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The ``rows``, with all columns, for whose texts ``keep`` says so. Nothing is shuffled."""
    def run(batches):
        for batch in text_chunks(batches, text_col, max_bytes):
            yield batch.filter(pa.array(keep(batch[text_col]), pa.bool_()))
    return rows.mapInArrow(run, rows.schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the n + 1 places where texts begin and end. Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the hash base and of its inverse.

    Bytes a to b hash to ``(sums[b] - sums[a]) * inverses[a]``, with sums of byte codes times powers.
    """
    return _powers(max(CHUNK_BYTES, size).bit_length())


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    size, inverse = 1 << bits, pow(_BASE, -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]))
                 for b in (_BASE, inverse))


@lru_cache(maxsize=1)
def byte_codes() -> np.ndarray:
    """A random code for each byte, the same for A-Z as for a-z."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64))
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


@lru_cache(maxsize=4)
def _kinds(separators: bytes, marks: bytes) -> np.ndarray:
    """0 for bytes between words, 2 for marks, 1 for all others."""
    kinds = np.ones(256, np.uint8)
    kinds[list(separators)] = 0
    kinds[list(marks)] = 2
    return kinds


@dataclass
class Words:
    """Words of several texts in order; those of text i are ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words_of(texts: pa.Array, separators: bytes = WHITE_SPACE, longest: int | None = None, marks: bytes = b"") -> Words:
    """Split texts at ``separators`` and hash each word, with A-Z taken as a-z.

    Words of more than ``longest`` bytes are cut into several. Runs of
    ``marks`` are words of their own.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    codes, kinds = byte_codes(), _kinds(separators, marks)[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kinds[1:] != kinds[:-1]
    change[offsets] = True
    begins, stops = change[:-1] & (kinds > 0), change[1:] & (kinds > 0)
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    if longest:
        parts = (ends - starts - 1) // longest + 1
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + longest * number
        ends = np.minimum(starts + longest, np.repeat(ends, parts))
    factors, inverses = powers(len(data))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes[data] * factors[:len(data)], dtype=np.uint64)])
    hashes = mixed((sums[ends] - sums[starts]) * inverses[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))
