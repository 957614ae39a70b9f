"""SentencePiece encoding and decoding of whole batches by suffix-array matching.

The new words of a batch are joined to one text, whose suffixes are sorted.
Two binary searches then give every place of a vocabulary piece, for all
pieces at once. These places are edges from where a piece starts to where it
ends. Sorted by position and relaxed from left to right, they give the
encoding of every prefix: of all pieces that end somewhere, just one can
follow the encoding before it, because byte-pair merging of the two pieces'
text would have to give the same two pieces. All words of the batch are
relaxed side by side. Words end where no piece of the vocabulary goes on, so
that most of them are known from earlier texts.
"""

from __future__ import annotations

import re
import zlib
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlegs.llm.words import text_chunks

#: Words whose encoding a task remembers.
WORDS_KNOWN = 500_000
#: Bytes of a word that are relaxed side by side with other words; few words go on after that.
SIDE_BY_SIDE = 128


class PieceCodec:
    """The vocabulary of a byte-pair SentencePiece model with byte fallback, in which spaces start words."""

    def __init__(self, model: bytes):
        self.model = model
        self.known: dict[str, bytes] = {}  # ids as little-endian 32-bit numbers

    def __getstate__(self):
        return self.model

    def __setstate__(self, model):
        self.__init__(model)

    @cached_property
    def texts(self) -> list[bytes]:
        """The text of every id, with spaces for word starts; control ids have none."""
        model = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        return [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
                else p.replace("▁", " ").encode()
                for i in range(model.get_piece_size()) for p in [model.id_to_piece(i)]]

    @cached_property
    def ids(self) -> dict[str, int]:
        """Ids by text, without those of bytes."""
        model = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        return {self.texts[i].decode(): i for i in range(len(self.texts)) if self.texts[i] and not model.is_byte(i)}

    @cached_property
    def costs(self) -> dict[str, float]:
        """Merging makes the piece of least cost first."""
        model = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        return {text: -model.get_score(i) for text, i in self.ids.items()}

    @cached_property
    def bytes_from(self) -> int:
        """The id of byte 0; those of the other bytes follow."""
        return sentencepiece.SentencePieceProcessor(model_proto=self.model).piece_to_id("<0x00>")

    @cached_property
    def words(self) -> re.Pattern:
        """A word with the spaces before it, or a character without a piece, which is spelt in bytes.

        A word ends where no piece goes on: its characters are of one group,
        and pieces hold characters of one group only, such as letters or signs.
        """
        group = {t: {t} for t in self.ids if len(t) == 1 and t != " "}
        for text in self.ids:
            for a, b in zip(text, text[1:]):
                if a in group and b in group and group[a] is not group[b]:
                    small, large = sorted((group[a], group[b]), key=len)
                    large |= small
                    group.update(dict.fromkeys(small, large))
        groups = sorted({id(g): g for g in group.values()}.values(), key=len, reverse=True)
        repeated = {t[-1] for t in self.ids if len(t) > 1 and t[-2] != " "}
        alone = "".join(re.escape(c) for g in groups if len(g) == 1 for c in g - repeated)
        sets = [f"[{''.join(map(re.escape, sorted(g)))}]+" for g in groups if len(g) > 1 or g & repeated]
        sets += [f"[{alone}]"] if alone else []
        return re.compile(f" *(?:{'|'.join(sets)})| +|[^ ]")

    def merge(self, text: str) -> tuple[list[int], list[int]]:
        """Byte-pair merging by the book, for short texts: the cheapest piece first, from the left.

        Returns the ids, and those before the last merge.
        """
        parts = before = list(text)
        while len(parts) > 1:
            cost, at = min((self.costs.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if cost == np.inf:
                break
            before, parts = parts, parts[:at] + [parts[at] + parts[at + 1]] + parts[at + 2:]
        return [self.ids[p] for p in parts], [self.ids[p] for p in before]

    @cached_property
    def merges(self) -> dict[int, list[int]]:
        """For every piece that merging gives, what it is merged from at last."""
        return {i: before for text, i in self.ids.items() for found, before in [self.merge(text)] if found == [i]}

    @cached_property
    def history(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """When each piece is merged (0: a character), its last left and right part, and all pairs of pieces that
        make a piece, in order, with the time of that."""
        size = len(self.texts)
        time, left, right = np.zeros(size, np.int64), np.arange(size), np.arange(size)
        order = {i: place for place, (text, i) in enumerate(sorted(self.ids.items(), key=lambda p: self.costs[p[0]]), 1)}
        for i, before in self.merges.items():
            if len(before) == 2:
                time[i], left[i], right[i] = order[i], *before
        pairs = sorted((self.ids[text[:k]] * size + self.ids[text[k:]], order[i]) for text, i in self.ids.items()
                       for k in range(1, len(text)) if text[:k] in self.ids and text[k:] in self.ids)
        return time, left, right, *np.array([(-1, 0), *pairs]).T

    def may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging the text of two pieces gives these pieces again.

        The merges of both are taken back, the latest first. At each step, the
        two parts that touch stood side by side until the merge just taken
        back; had they made a piece earlier than that, it would have come about.
        """
        time, left, right, pairs, made = self.history
        allowed = np.ones(len(first), bool)
        rows, until = np.arange(len(first)), np.full(len(first), np.iinfo(np.int64).max)
        while len(rows):
            pair = first * len(self.texts) + second
            at = np.searchsorted(pairs, pair, "right") - 1
            meets = (pairs[at] == pair) & (made[at] < until)
            allowed[rows[meets]] = False
            one, two = time[first], time[second]
            more = ~meets & ((one > 0) | (two > 0))
            rows, first, second, one, two = (x[more] for x in (rows, first, second, one, two))
            # Of equal merges the left one comes first, so one that reaches over the border beats the second piece's.
            until = np.where(one > two, one, two + 1)
            first, second = np.where(one > two, right[first], first), np.where(one > two, second, left[second])
        return allowed

    @cached_property
    def pieces(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, lengths, and the least and the greatest 16 bytes that texts starting with each piece can have.

        Pieces that merging never gives are left out.
        """
        found = [(i, t.encode()) for t, i in self.ids.items() if i in self.merges]
        low, high = (np.frombuffer(b"".join(t[:16].ljust(16, fill) for _, t in found), ">u8").reshape(-1, 2).astype(np.uint64)
                     for fill in (b"\0", b"\xff"))
        return np.array([i for i, _ in found]), np.array([len(t) for _, t in found]), low, high

    def edges(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and ids of all places of all pieces in ``text``, in no order."""
        data = np.frombuffer(text + bytes(16), np.uint8)
        windows = np.lib.stride_tricks.sliding_window_view(data, 16)[:len(text)]
        keys = np.ascontiguousarray(windows).view(">u8").astype(np.uint64)
        suffixes = np.lexsort((keys[:, 1], keys[:, 0]))
        head, tail = keys[suffixes].T
        ids, lengths, low, high = self.pieces
        first, last = np.searchsorted(head, low[:, 0], "left"), np.searchsorted(head, high[:, 0], "right")
        for i in np.flatnonzero((lengths > 8) & (last > first)):  # equal in 8 bytes: search the next 8
            a, b = first[i], last[i]
            first[i], last[i] = a + np.searchsorted(tail[a:b], [low[i, 1]])[0], a + np.searchsorted(
                tail[a:b], [high[i, 1]], "right")[0]
        count = np.maximum(last - first, 0)
        piece = np.repeat(np.arange(len(ids)), count)
        starts = suffixes[np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count) + first[piece]]
        whole = np.ones(len(piece), bool)
        for i in np.flatnonzero(lengths[piece] > 16):  # suffixes are sorted by 16 bytes: compare the rest
            whole[i] = text.startswith(self.texts[ids[piece[i]]], starts[i])
        starts, piece = starts[whole], piece[whole]
        return starts, starts + lengths[piece], ids[piece]

    def learn(self, words: list[str]) -> None:
        """Encode words that have a piece for every character."""
        encoded = [word.encode() for word in words]
        text = b"\0".join(encoded)
        sizes = np.array([len(word) + 1 for word in encoded])
        begins = np.cumsum(sizes) - sizes
        starts, ends, pieces = self.edges(text)
        offsets = starts - np.repeat(begins, sizes)[starts]
        order = np.argsort(np.minimum(offsets, SIDE_BY_SIDE).astype(np.uint8), kind="stable")  # small numbers sort fast
        far = np.count_nonzero(offsets >= SIDE_BY_SIDE)
        near, rest = order[:len(order) - far], order[len(order) - far:]
        order = np.concatenate([near, rest[np.argsort(offsets[rest], kind="stable")]])
        starts, ends, pieces, offsets = starts[order], ends[order], pieces[order], offsets[order]
        last, origin = np.full((2, len(text) + 1), -1)
        cuts = np.searchsorted(offsets, np.arange(SIDE_BY_SIDE + 1)).tolist()
        single = [slice(i, i + 1) for i in range(cuts[-1], len(starts))]
        for part in [slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a] + single:
            start, end, piece = starts[part], ends[part], pieces[part]
            if offsets[part.start]:
                reached = last[start] >= 0
                start, end, piece = start[reached], end[reached], piece[reached]
                fits = self.may_follow(last[start], piece)
                start, end, piece = start[fits], end[fits], piece[fits]
            last[end], origin[end] = piece, start
        used = np.zeros(len(text) + 1, bool)
        begin, at = begins, begins + sizes - 1
        while len(at):  # back from the ends of all words, a piece at a time
            used[at] = True
            at = origin[at]
            begin, at = begin[at != begin], at[at != begin]
        places = np.flatnonzero(used)
        ids = last[places].astype("<i4").tobytes()
        cuts = (4 * np.searchsorted(places, [*begins, len(text) + 1])).tolist()
        self.known.update((word, ids[a:b]) for word, a, b in zip(words, cuts, cuts[1:]))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [self.words.findall(" " + text) if text else [] for text in texts]
        if len(self.known) > WORDS_KNOWN:
            self.known.clear()
        new = set().union(*split).difference(self.known)
        spelt = {c for c in new if len(c) == 1 and c not in self.ids}
        for character in spelt:
            self.known[character] = np.array([self.bytes_from + b for b in character.encode()], "<i4").tobytes()
        if rest := list(new - spelt):
            self.learn(rest)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4") for words in split]

    def decode(self, rows: list[list[int]]) -> list[str]:
        return [b"".join(map(self.texts.__getitem__, ids)).decode(errors="replace").removeprefix(" ") for ids in rows]


def _codec(docs: DataFrame, model_file: str):
    with open(model_file, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(PieceCodec(file.read()))


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids``: the piece ids of every text, as the SentencePiece library gives them.

    Null and empty texts have none. Every row of ``docs`` is returned,
    repeated ones too. ``model_file`` is read where the job is started.
    """
    codec = _codec(docs, model_file)

    def encode(batches):
        for batch in text_chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(codec.value.encode(batch["text"].to_pylist()),
                                                                    pa.list_(pa.int32()))], ["id", "ids"])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col, text`` for rows of piece ids; null is taken as no ids."""
    codec = _codec(encoded, model_file)

    def decode(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = codec.value.decode([ids or [] for ids in batch["ids"].to_pylist()])
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(texts, pa.string())], ["id", "text"])
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, text string").withColumnRenamed("id", id_col)


def round_trip(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_ids, ids_crc32, restored``: every text encoded and decoded again within one task.

    The checksum is that of the ids as little-endian 32-bit numbers;
    ``restored`` says whether the text came back (null counts as empty).
    """
    codec = _codec(docs, model_file)

    def check(batches):
        for batch in text_chunks(batches, "text"):
            texts = [text or "" for text in batch["text"].to_pylist()]
            encoded = codec.value.encode(texts)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([len(ids) for ids in encoded], pa.int64()),
                 pa.array([zlib.crc32(ids) for ids in encoded], pa.int64()),
                 pa.array([a == b for a, b in zip(codec.value.decode([ids.tolist() for ids in encoded]), texts)])],
                ["id", "n_ids", "ids_crc32", "restored"])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(check, f"id {kind}, n_ids long, ids_crc32 long, restored boolean")
            .withColumnRenamed("id", id_col))
