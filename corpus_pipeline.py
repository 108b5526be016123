"""From raw documents to tokens: drop toxic texts, duplicates and benchmark leaks, then encode what is left.

Each stage gets the documents that its predecessor kept, as read back from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glucose_engine.llm.contamination import drop_contaminated
from glucose_engine.llm.encoding import encode_documents
from glucose_engine.llm.exact_duplicates import drop_duplicates
from glucose_engine.llm.near_duplicates import drop_near_duplicates
from glucose_engine.llm.staging import stage, table
from glucose_engine.llm.toxicity import drop_toxic
from glucose_engine.llm.vocabulary import Vocabulary


def clean_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    return drop_toxic(docs, table(spark, folder, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_duplicates(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their tokens and the text that these give back."""
    return encode_documents(docs, Vocabulary.read(), decoded=True)


STAGES = [
    ("toxicity", clean_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", dissimilar_texts),
    ("benchmark contamination", unseen_benchmarks),
    ("encoding", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
