"""Jobs over whole tables: each takes ``(spark, folder)`` and applies one operator with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlegs.llm import (
    collocations,
    decontamination,
    exact_dedup,
    language_id,
    license_scan,
    ngram_join,
    packing,
    piece_codec,
    quality,
    reply_trees,
    small_world,
    toxicity,
)
from flightlegs.llm.examples import fold, labelled_sample

#: Documents that language models are fitted on, at most about this many.
LANGUAGE_EXAMPLES = 6_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of the input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment names for tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: the copy that stays, the size of its group and its digest."""
    return exact_dedup.duplicate_groups(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 85 % or more."""
    return ngram_join.near_duplicate_groups(table(spark, folder, "documents"), size=4, percent=85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and sentences in every document."""
    return license_scan.scan_licences(table(spark, folder, "documents"))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """Fitted on the labelled ``docs`` outside the held-out fifth."""
    known = docs.where(fold("doc_id", 5) != 0)
    return toxicity.fit_toxicity(labelled_sample(known, table(spark, folder, "labels"), "doc_id", "text", "toxic"))


def language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Fitted on the ``docs`` with a language, outside the held-out quarter."""
    known = docs.where(fold("doc_id", 4) != 2)
    return language_id.fit_languages(labelled_sample(known, known, "doc_id", "text", "lang", LANGUAGE_EXAMPLES),
                                     tokenizer_file("piece_bpe_32k.model"))


def _decided(scores: DataFrame, folds: int, held_out: int, threshold: float) -> DataFrame:
    return scores.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = table(spark, folder, "documents")
    sample = labelled_sample(docs.where(fold("doc_id", 5) != 0), table(spark, folder, "labels"), "doc_id", "text", "quality")
    return _decided(quality.score_quality(docs, quality.fit_quality(docs, sample)), 5, 0, 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = table(spark, folder, "documents")
    return _decided(toxicity.score_toxicity(docs, toxicity_model(spark, docs, folder)), 5, 0, 0.5)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    docs = table(spark, folder, "documents")
    return language_id.identify_language(docs, language_model(docs)).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again: counts, checksums and whether it came back."""
    docs, model = table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model")
    return piece_codec.round_trip(docs, model)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return small_world.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document repeats of the benchmark, in windows of ten words."""
    found = decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together most."""
    return collocations.find_collocations(table(spark, folder, "documents"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of conversations (``conv_id, turn, role, text``), read back from their formatted texts.

    A conversation is a reply tree in which every turn answers the one before.
    """
    row = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = conversations.select("conv_id", "role", "text", F.row_number().over(row).alias("row"))
    trees = reply_trees.format_reply_trees(turns.select(
        F.struct("conv_id", "row").alias("message_id"), "role", "text",
        F.when(F.col("row") > 1, F.struct("conv_id", (F.col("row") - 1).alias("row"))).alias("parent_id")))
    turn_texts = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (trees.withColumn("turns", reply_trees.read_turns("formatted"))
            .withColumn("learnt", reply_trees.read_loss_text("formatted", "loss_spans"))
            .select("root.conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(turn_texts, ""), 256).alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
