"""Byte-level BPE of whole texts, and back.

Each batch's distinct pieces, in byte order, are the leaves of a trie met depth
first.  A trie node stands for a prefix, and its state is the last token of that
prefix's encoding: the one token that ends there and may stand beside the state of the
node where it begins.  So a prefix that many pieces share is worked out once, and
a piece's tokens are read off by following the states back from its leaf.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from glucose_engine.llm.staging import table
from glucose_engine.llm.vocabulary import Vocabulary
from glucose_engine.llm.words import byte_slices

#: Entries that a task remembers between batches; it starts anew beyond them.
REMEMBERED = 300_000


class Lengths(dict):
    """For the last three bytes of a prefix, the lengths of tokens that may end there, longest first."""

    def __init__(self, tokens: Iterable[bytes]):
        self.ends: dict[bytes, set[int]] = {}
        for token in tokens:
            self.ends.setdefault(token[-3:], set()).add(len(token))

    def __missing__(self, end: bytes) -> list[int]:
        found = set().union(*(self.ends.get(end[i:], ()) for i in range(len(end))))
        self[end] = sorted(found, reverse=True)
        return self[end]


class TrieEncoder:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.whole = vocabulary.whole
        self.lengths = Lengths(self.whole)
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}
        self.strings = {i: t for t, i in vocabulary.ids.items()} | {i: s.encode() for s, i in vocabulary.special.items()}

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each distinct word with its tokens, by depth-first traversal of the words' trie."""
        whole, lengths, neighbours, side_by_side = self.whole, self.lengths, self.neighbours, self.vocabulary.side_by_side
        if len(neighbours) > REMEMBERED:
            neighbours.clear()
        path, state = b"", [b""]  # state[i]: the last token of path[:i]
        for word in sorted(words):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del state[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for n in lengths[word[max(0, end - 3) : end]]:
                    token = word[end - n : end] if n <= end else b""
                    if token not in whole:
                        continue
                    pair = (state[end - n], token)
                    fits = n == end or neighbours.get(pair)
                    if fits is None:
                        fits = neighbours[pair] = side_by_side(*pair)
                    if fits:
                        break
                state.append(token)
            path, end, tokens = word, len(word), []
            while end:
                tokens.append(whole[state[end]])
                end -= len(state[end])
            yield word, tokens[::-1]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of any tokens; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, ids)).decode(errors="replace")


def encode_documents(documents: DataFrame, vocabulary: Vocabulary, decoded: bool = False) -> DataFrame:
    """``documents`` with the tokens of each whole text as ``tokens``.

    With ``decoded``, the text that these tokens give back follows as ``decoded``.
    A null text has no tokens.  Special strings within texts are their special
    tokens.  Columns already called tokens or decoded are replaced.
    """
    added = [StructField("tokens", ArrayType(IntegerType())), StructField("decoded", StringType())][: 1 + decoded]
    documents = documents.drop("tokens", "decoded")
    schema = StructType([*documents.schema, *added])
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TrieEncoder(vocabulary)
        special = {s: np.int32(i).tobytes() for s, i in vocabulary.special.items()}
        known = dict(special)  # tokens as they lie in memory, by piece
        for batch in batches:
            for first, last, *_ in byte_slices(batch.column(at)):
                rows = batch.slice(first, last - first)
                pieces = [vocabulary.split(text or "") for text in rows.column(at).to_pylist()]
                if len(known) > REMEMBERED:
                    known = dict(special)
                new = set().union(*pieces).difference(known)
                for word, tokens in encoder.encode_words(p.encode() for p in new):
                    known[word.decode()] = np.array(tokens, dtype=np.int32).tobytes()
                encoded = [b"".join(map(known.__getitem__, p)) for p in pieces]
                ends = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype(np.int32)
                tokens = np.frombuffer(b"".join(encoded), dtype=np.int32)
                columns = [*rows.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens))]
                if decoded:
                    columns.append(pa.array([encoder.decode(tokens[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.mapInArrow(run, schema)


def document_encodings(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Every text of the table ``documents`` encoded and decoded: token counts, and digests of tokens and text."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return encode_documents(documents, Vocabulary.read(vocabulary_file), decoded=True).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
