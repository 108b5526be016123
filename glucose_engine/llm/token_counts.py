"""Token counts of whole texts, without encoding most of them.

Which vocabulary strings encode alone as one token is proved from the vocabulary before
any text is read.  A piece of text that is such a string counts one; only other
pieces are merged, each distinct one once while it is remembered.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from glucose_engine.llm.staging import table
from glucose_engine.llm.vocabulary import Vocabulary
from glucose_engine.llm.words import byte_slices

#: Merged pieces that a task remembers; it starts anew beyond them.
REMEMBERED = 500_000


class PieceCounts(dict):
    """Tokens by piece: 1 for whole tokens, else found by merging when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.single: dict[str, int] = dict.fromkeys(vocabulary.special, 1)
        for token in vocabulary.whole:
            try:
                self.single[token.decode()] = 1
            except UnicodeDecodeError:  # part of a character, so never a whole piece
                continue
        super().__init__(self.single)

    def __missing__(self, piece: str) -> int:
        if len(self) > len(self.single) + REMEMBERED:
            self.clear()
            self.update(self.single)
        self[piece] = n = len(self.vocabulary.merge(piece.encode()))
        return n


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``documents`` with the number of tokens of each whole text as ``n_tokens``; null has none.

    A column already called n_tokens is replaced.
    """
    documents = documents.drop("n_tokens")
    schema = StructType([*documents.schema, StructField("n_tokens", LongType())])
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(vocabulary)
        for batch in batches:
            for first, last, *_ in byte_slices(batch.column(at)):
                rows = batch.slice(first, last - first)
                found = [sum(map(counts.__getitem__, vocabulary.split(text or ""))) for text in rows.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, pa.int64())], names=schema.names)

    return documents.mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, folder: str, vocabulary_file: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every text of the table ``documents``, and whether it is over ``limit`` tokens."""
    documents = table(spark, folder, "documents").select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    return count_tokens(documents, Vocabulary.read(vocabulary_file)).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
