from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from flightlegs.llm.packing import OpenWindows, pack_documents

FOLDER = os.environ["TOKENIZER_DIR"]


def test_pieces_rebuild_every_document_and_fill_sequences(spark):
    rng = random.Random(2)
    words = ["the", "Über", "naïve", "don't", "12.5", "<|endoftext|>", "\n\n", "   ", "漢字", "thnt", "\0"]
    texts = [None, "", " ", "x" * 30_000, *(" ".join(rng.choices(words, k=rng.randrange(1, 900))) for _ in range(150))]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, bin int")
    rows = pack_documents(docs.repartition(3), f"{FOLDER}/byte_bpe_50k.tiktoken", window=256).collect()

    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    for key, text in enumerate(texts):
        pieces = sorted((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.length, r.doc_tokens)
                        for r in rows if r.doc_id == key)
        ids = [i for _, piece, _, _ in pieces for i in piece]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(length == len(piece) and total == len(ids) for _, piece, length, total in pieces)
        assert [start for start, *_ in pieces] == list(range(0, len(ids), 256))

    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 256 + 1


def test_long_white_space(spark):
    texts = ["a" + blank * 300_000 + end for blank in (" ", "\n", " \n", "\u3000") for end in ("", "b", "\x1c", "\nb", "  ", "!", " b")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    rows = pack_documents(docs, f"{FOLDER}/byte_bpe_50k.tiktoken", window=1 << 22).collect()
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == [*tokenizer.encode(texts[row.doc_id]).ids, 1], texts[row.doc_id][-3:]
    assert len(rows) == len(texts)


def test_added_tokens_get_their_own_id(spark):
    docs = spark.createDataFrame([(1, " <|endoftext|>")], "doc_id long, text string")  # made up for the test
    row = pack_documents(docs, f"{FOLDER}/byte_bpe_50k.tiktoken").first()
    assert np.frombuffer(row.ids, "<u4").tolist() == [220, 50256, 1]


def test_the_tightest_window_is_chosen():
    rng = random.Random(4)
    windows, rooms = OpenWindows(50), []
    for length in sorted((rng.randrange(1, 51) for _ in range(500)), reverse=True):
        number, offset = windows.place(length)
        fitting = [room for room in rooms if room >= length]
        if number == len(rooms):
            assert not fitting and offset == 0
            rooms.append(50)
        else:
            assert rooms[number] == min(fitting) and offset == 50 - rooms[number]
        rooms[number] -= length


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, f"{FOLDER}/byte_bpe_50k.tiktoken").count() == 0
