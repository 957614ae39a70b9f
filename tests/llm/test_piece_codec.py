from __future__ import annotations

import os
import random

import sentencepiece

from flightlegs.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library_and_texts_come_back(spark):
    rng = random.Random(9)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    common = [library.id_to_piece(i).replace("▁", " ") for i in range(300, 32000, 7)]
    texts = [None, "", " ", "   a  b ", "\n\t", "aaaaaaaaaaaa", "thhethea", "漢字かな", "😀 x", "\0", "x" * 20_000]
    texts += ["".join(rng.choices(common, k=rng.randrange(1, 60))) for _ in range(300)]
    texts += ["".join(rng.choices("abentrs ,.\n", k=200)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    encoded = encode_pieces(docs.repartition(3), MODEL)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    decoded = {r.doc_id: r.text for r in decode_pieces(encoded, MODEL).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(texts)}


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode_pieces(encode_pieces(none, MODEL), MODEL).count() == 0


def test_a_word_is_learnt_once_whatever_signs_follow_it():
    with open(MODEL, "rb") as file:
        codec = PieceCodec(file.read())
    texts = [f"a word{sign} (word{sign}) 2word{sign}{sign}" for sign in ("", ".", ",", "!", "?", ";", "...", "7", "²", "é.")]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert [ids.tolist() for ids in codec.encode(texts)] == [library.encode(text) for text in texts]
    assert {word for word in codec.known if "word" in word} == {" word", "word", " wordé", "wordé"}
