"""Languages of a text and their shares.

Every word gets its likelihood in each language from the letter trigrams around
its letters.  Expectation-maximisation finds the shares of the languages that make a
text's words likeliest.  A language stays in the set only if it raises the
likelihood by more than a penalty that grows with the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucose_engine.llm.staging import table
from glucose_engine.llm.words import Slice, word_slices

#: Trigrams are counted by slot of a hash; the model has this many numbers per language.
SLOTS = 1 << 16
STEPS = 10
#: Log-likelihood that a further language must gain, per logarithm of the number of words.
PENALTY = 2.0
UNKNOWN = "und"


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that no model of the corpus jobs learns from."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2


def trigrams(part: Slice) -> np.ndarray:
    """The slot of the trigram around each byte; whatever is no part of a word counts as a space."""
    text = np.full(len(part.data) + 2, 32, dtype=np.uint32)
    text[1:-1][part.inside] = part.data[part.inside]
    return ((text[:-2] * 40503 + text[1:-1] * 251 + text[2:] * 10007) & (SLOTS - 1)).astype(np.int64)


def language_counts(labelled: DataFrame) -> pd.DataFrame:
    """How often each trigram slot occurs in each language's texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column(1).to_pylist(), dtype=object)
            for part in word_slices(batch.column(0)):
                slots, own = trigrams(part), languages[part.first : part.last]
                letters = np.repeat(own, np.diff(part.offsets))
                for language in set(own):
                    used = slots[(letters == language) & part.inside]
                    total[language] = total.get(language, 0) + np.bincount(used, minlength=SLOTS)
        for language, n in total.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used)), pa.array(used), pa.array(n[used])], names=["lang", "slot", "n"])

    rows = labelled.select("text", "lang").mapInArrow(count, "lang string, slot long, n long")
    return rows.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()


def log_probabilities(counts: pd.DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in order, and the smoothed log-probability of each slot in each of them."""
    languages = sorted(counts["lang"].unique())
    seen = np.full((SLOTS, len(languages)), 0.5)
    np.add.at(seen, (counts["slot"].to_numpy(dtype=np.int64), counts["lang"].map(languages.index).to_numpy(dtype=np.int64)), counts["n"].to_numpy())
    return languages, np.log(seen / seen.sum(axis=0)).astype(np.float32)


def shares(likelihood: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """Each text's language shares, zero for languages outside its set.

    ``likelihood`` has a row per word and a column per language, scaled so that a
    word's best language has 1; text i has the words bound[i] to bound[i + 1].
    """
    n = np.diff(bound)
    full = np.flatnonzero(n)
    out = np.zeros((len(n), likelihood.shape[1]), dtype=np.float32)
    if not len(full):
        return out
    begin, n = bound[full], n[full, None]
    text = np.repeat(np.arange(len(full)), n[:, 0])
    sums = lambda x: np.add.reduceat(x, begin, axis=0)

    def fit(share: np.ndarray, steps: int) -> np.ndarray:
        for _ in range(steps):
            part = share[text] * likelihood
            share = sums(part / part.sum(axis=1, keepdims=True)) / n
        return share

    share = fit(np.full((len(full), likelihood.shape[1]), 1 / likelihood.shape[1], dtype=np.float32), STEPS)
    # The best set of each size is taken to be that of the largest shares.
    order = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    best, chosen = np.full(len(full), -np.inf), share
    for size in range(1, likelihood.shape[1] + 1):
        tried = np.where(order < size, np.maximum(share, 1e-6), 0)
        tried /= tried.sum(axis=1, keepdims=True)
        fitness = sums(np.log((tried[text] * likelihood).sum(axis=1))) - PENALTY * (size - 1) * np.log(n[:, 0] + 1)
        better = fitness > best
        best = np.where(better, fitness, best)
        chosen = np.where(better[:, None], tried, chosen)
    out[full] = fit(chosen.astype(np.float32), 3)
    return out


def predict_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row per document: its main language, that language's share, and all shares.

    ``labelled`` needs text and lang, ``documents`` doc_id and text; other
    columns are ignored, and rows without a language are not learned from.  A null text, or one
    without a letter, is ``und`` with score 0, as is every text if nothing is labelled.
    """
    languages, table_ = log_probabilities(language_counts(labelled.where("lang is not null")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column(1)):
                rows = batch.slice(part.first, part.last - part.first)
                found = np.zeros((len(rows), 1))
                if languages:
                    sums = np.zeros((len(part.data) + 1, len(languages)))
                    np.cumsum(table_[trigrams(part)], axis=0, out=sums[1:])
                    words = sums[part.end] - sums[part.start]
                    found = shares(np.maximum(np.exp(words - words.max(axis=1, keepdims=True)), 1e-30), part.bound)
                known = np.array(rows.column(2).to_pylist(), dtype=bool) & (found.sum(axis=1) > 0)
                main = found.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array([languages[i] if k else UNKNOWN for i, k in zip(main, known)], pa.string()),
                        pa.array(np.where(known, np.clip(found.max(axis=1), 0, 1), 0.0), pa.float64()),
                        pa.array([{a: float(x) for a, x in zip(languages, s) if x > 0} if k else {} for s, k in zip(found, known)], pa.map_(pa.string(), pa.float64())),
                    ],
                    names=["doc_id", "lang_pred", "score", "shares"],
                )

    rows = documents.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return rows.mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, shares map<string, double>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the table ``documents``, learned from the labelled rows that are not held out."""
    documents = table(spark, folder, "documents")
    found = predict_languages(documents, documents.where(~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "shares")
