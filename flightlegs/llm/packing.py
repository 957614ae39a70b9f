"""Packing tokenised documents into training sequences of a fixed length.

Best-fit decreasing: documents longer than a window are first cut into full
windows, then the pieces left over are placed from long to short, each into
the open window it leaves least room in. Pieces are dealt out to bins of some
thousands, which are packed independently; Spark sorts each bin, so a task only
keeps the list of its open windows.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlegs.llm.words import text_chunks

#: How byte-level BPE vocabularies of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Tokens of such vocabularies that are no merges. Where a text spells one, it is read as that token.
ADDED_TOKENS = {"<|endoftext|>": 50256}

#: White space that is too long for the pattern's search. The last blank belongs to the word behind it.
_BLANK, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
LONG_BLANKS = re.compile(rf"(?<!{_BLANK})({_BLANK}{{10000,}}(?:(?={_BLANK}{_OTHER})|\Z))")

#: Documents per bin. Each bin leaves a window or two partly empty.
BIN_DOCUMENTS = 8192

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


@lru_cache(maxsize=4)
def byte_bpe(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file: lines of a base64 token and its id."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("byte-bpe", pat_str=pattern, special_tokens=ADDED_TOKENS,
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def token_ids(text: str, ranks: bytes) -> np.ndarray:
    """The ids of a text. Long white space is merged as one piece, as the pattern would have it."""
    parts = LONG_BLANKS.split(text)
    return np.concatenate([byte_bpe(ranks, r"[\s\S]+" if i % 2 else PATTERN).encode_to_numpy(part, allowed_special="all")
                           for i, part in enumerate(parts)])


class OpenWindows:
    """Windows by the room they have left, with the tightest fit found in a segment tree."""

    def __init__(self, window: int):
        self.window = window
        self.leaves = 1 << window.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(window + 1)]
        self.count = 0

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.tree[node] += by
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open window has."""
        node = self.leaves + length
        if self.tree[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.tree[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.tree[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None

    def place(self, length: int) -> tuple[int, int]:
        """The window for a piece, and the piece's offset in it."""
        room = self._tightest(length)
        if room is None:
            room, number = self.window, self.count
            self.count += 1
        else:
            number = self.by_room[room].pop()
            self._change(room, -1)
        if room > length:
            self.by_room[room - length].append(number)
            self._change(room - length, 1)
        return number, self.window - room


def _cut(ranks, window: int, end_id: int):
    def cut(batches):
        for batch in text_chunks(batches, "text"):
            rows = []
            for key, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(token_ids(text or "", ranks.value), end_id).astype("<u4")
                rows += [(key, start, len(piece), len(ids), piece.tobytes())
                         for start in range(0, len(ids), window) for piece in [ids[start:start + window]]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])],
                ["doc_id", "start", "length", "doc_tokens", "ids"])
    return cut


def _place(window: int):
    def place(batches):
        current, windows = None, None
        for batch in batches:
            sequences, offsets = [], []
            for number, length in zip(batch["bin"].to_pylist(), batch["length"].to_pylist()):
                if number != current:
                    current, windows = number, OpenWindows(window)
                sequence, offset = windows.place(length)
                sequences.append((number << 32) + sequence)
                offsets.append(offset)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "start", "length", "doc_tokens", "ids")),
                 pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"])
    return place


def pack_documents(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise documents and place them in sequences of at most ``window`` tokens.

    Every document ends with ``end_id``; a null text is that id alone. Returns
    a row per piece: ``doc_id, start, length, doc_tokens, ids, sequence_id,
    offset``. ``ids`` holds little-endian unsigned 32-bit numbers, ``start``
    is the piece's place in its document and ``offset`` that in its sequence,
    where pieces follow each other without gaps. ``ranks_file`` is a rank file
    of a byte-level BPE vocabulary, readable where the job is started. A text
    that spells one of ``ADDED_TOKENS`` gets that token's id. Ids of documents
    are whole numbers; a repeated row is packed as often.
    """
    spark = docs.sparkSession
    with open(ranks_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    bins = 1 + docs.count() // BIN_DOCUMENTS
    pieces = (texts.mapInArrow(_cut(ranks, window, end_id), PIECES)
              .withColumn("bin", F.pmod(F.xxhash64("doc_id", "start"), F.lit(bins))))
    return (pieces.repartition("bin").sortWithinPartitions("bin", F.desc("length"), "doc_id", "start", "ids")
            .mapInArrow(_place(window), PIECES + ", sequence_id long, offset long")
            .withColumnRenamed("doc_id", id_col))
