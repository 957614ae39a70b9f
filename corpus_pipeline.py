"""From raw documents to training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the one
before kept and returns a DataFrame, which is written to the shared folder and
read back, so a lost executor never repeats earlier stages. All stages but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlegs.llm import queries
from flightlegs.llm.exact_dedup import drop_duplicates
from flightlegs.llm.language_id import drop_unknown_languages
from flightlegs.llm.ngram_join import drop_near_duplicates
from flightlegs.llm.packing import pack_documents
from flightlegs.llm.toxicity import drop_toxic
from flightlegs.operators.staging import StagedTables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar, fitted on labelled ones, scores below one half."""
    return drop_toxic(docs, queries.toxicity_model(spark, docs, sf_dir))


def remove_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that labelled ones are in."""
    return drop_unknown_languages(docs, queries.language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal text."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by 80 % or more common runs of five words."""
    return drop_near_duplicates(docs, size=5, percent=80)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, a row per piece of a document."""
    return pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", remove_toxic),
    ("language identification", remove_unknown_languages),
    ("exact deduplication", remove_copies),
    ("near deduplication", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over table ``documents`` in ``sf_dir``; returns the packed sequences."""
    stage = StagedTables(spark, "corpus-pipeline")
    docs = queries.table(spark, sf_dir, "documents")
    for _, step in STAGES:
        docs = stage.write(step(spark, docs, sf_dir))
    return docs
