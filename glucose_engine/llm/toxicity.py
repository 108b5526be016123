"""Toxic passages, and how likely a text is to be labelled toxic.

Each word scores its log-odds between toxic and clean texts, with a Dirichlet
prior from the words of all documents.  Its first letters are scored in the same way
and count instead if they tell more, which covers the forms of a stem.  One pass over a text finds every
maximal scoring segment (Ruzzo and Tompa).  A segment's score means less in
a longer text: by extreme-value theory, chance alone gives scores around
log(length) / decay, where ``decay`` follows from the scores of clean words.  What
segments have beyond that is turned into a probability on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from glucose_engine.llm.language_mixture import held_out
from glucose_engine.llm.staging import fresh_name, table
from glucose_engine.llm.words import Slice, mix, word_slices

#: Scores are kept by slot of a hash: WORDS slots for whole words, then HEADS for first letters.
WORDS, HEADS = 1 << 18, 1 << 16
HEAD_BYTES = 4
#: Most labelled texts to learn from: those whose ids have the smallest hashes.
LABELLED = 20_000
#: A word counts as evidence if its log-odds are this many standard deviations from 0.
SIGNIFICANT = 3.0
#: Taken off every word's score, so that segments end where evidence does.
DRIFT = 0.1
#: From this probability on, a text is predicted to be toxic.
THRESHOLD = 0.3


def slots_of(part: Slice) -> np.ndarray:
    """Each word's slot and the slot of its first letters, as two rows."""
    head = np.zeros(len(part.start), dtype=np.uint64)
    for j in range(HEAD_BYTES):
        at = part.start + j
        inside = at < part.end
        head[inside] = head[inside] * np.uint64(256) + part.data[at[inside]]
    return np.stack([part.code & np.uint64(WORDS - 1), np.uint64(WORDS) + (mix(head) & np.uint64(HEADS - 1))]).astype(np.int64)


def word_counts(texts: DataFrame) -> np.ndarray:
    """Per slot the texts that have it: all texts, toxic ones and clean ones to learn from.

    ``texts`` has text and ``known``: 1 toxic, 0 clean, null not to learn from.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, WORDS + HEADS), dtype=np.int64)
        for batch in batches:
            known = batch.column(1).fill_null(-1).to_numpy()
            for part in word_slices(batch.column(0)):
                once = np.unique(part.row() * (WORDS + HEADS) + slots_of(part))
                row, slot = np.divmod(once, WORDS + HEADS)
                own = known[part.first : part.last][row]
                for kind, chosen in enumerate((own >= -1, own == 1, own == 0)):
                    total[kind] += np.bincount(slot[chosen], minlength=WORDS + HEADS)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[:, used])], names=["slot", "n", "toxic", "clean"])

    found = texts.select("text", "known").mapInArrow(count, "slot long, n long, toxic long, clean long")
    found = found.groupBy("slot").agg(F.sum("n"), F.sum("toxic"), F.sum("clean")).toPandas().to_numpy(dtype=np.int64)
    out = np.zeros((3, WORDS + HEADS))
    out[:, found[:, 0]] = found[:, 1:].T
    return out


def slot_odds(counts: np.ndarray) -> np.ndarray:
    """Log-odds per slot between toxic and clean texts; 0 without clear evidence."""
    every, toxic, clean = counts
    # As strong a prior as the smaller class: what it would have if it used words like everyone.
    prior = every / max(every.sum(), 1) * min(toxic.sum(), clean.sum()) + 1e-9
    share = lambda n: (n + prior) / (n + prior).sum()
    odds = np.log(share(toxic)) - np.log(share(clean))
    certain = np.abs(odds) / np.sqrt(1 / (toxic + prior) + 1 / (clean + prior)) > SIGNIFICANT
    return np.where(certain, odds, 0.0)


def word_scores(odds: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The score of each word: the clearer of its two log-odds, less the drift."""
    word, head = odds[slots]
    return np.where(np.abs(head) > np.abs(word), head, word) - DRIFT


def decay(scores: np.ndarray, weight: np.ndarray) -> float:
    """The rate at which high segment scores get rarer in clean text: where the mean of exp(rate * score) is 1."""
    weight = weight / max(weight.sum(), 1)
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if (weight * np.exp(np.minimum(middle * scores, 700))).sum() > 1 else (middle, high)
    return max(low, 1e-3)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Every maximal scoring segment (begin, end, score) of a sequence, in order, in linear time.

    A candidate keeps the running sums before and after it and the last earlier candidate
    that began lower.  A new one that ends higher than that one is joined with it.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)]).tolist()
    found: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        begin, left, right = i, sums[i], sums[i + 1]
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= left:
                k = found[k][4]
            if k < 0 or found[k][3] >= right:
                break
            begin, left = found[k][0], found[k][2]
            del found[k:]
        found.append((begin, i + 1, left, right, k))
    return [(a, b, right - left) for a, b, left, right, _ in found]


@dataclass
class ToxicityModel:
    """Log-odds by slot, their decay in clean text, and the weights that turn excess scores into a probability."""

    odds: np.ndarray
    rate: float
    weights: np.ndarray

    def passages(self, slots: np.ndarray) -> list[tuple[int, int, float]]:
        """Segments of a text's words that score higher than chance would, with the excess."""
        chance = np.log(slots.shape[1] + 1)
        return [(a, b, self.rate * s - chance) for a, b, s in segments(word_scores(self.odds, slots)) if self.rate * s > chance]

    def features(self, slots: np.ndarray) -> tuple[float, float, float]:
        excess = [x for *_, x in self.passages(slots)]
        return 1.0, float(np.log1p(sum(excess))), float(np.log1p(len(excess)))

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def fit_weights(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a slight pull to 0."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (toxic - p) - 0.1 * weights
        weights = weights + np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(weights)), slope)
    return weights


def fit_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the labelled documents that are not held out.

    Two thirds of them give the word scores, the others the weights.  If those others
    lack toxic or clean texts, or none has a toxic passage, nothing tells toxic texts
    from clean ones: every text then scores about 0, so that none is predicted to be toxic.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").where(~held_out(F.col("doc_id")))
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    chosen = F.broadcast(chosen.withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(3))))
    texts = documents.select("doc_id", "text").join(chosen, "doc_id", "left")
    counts = word_counts(texts.select("text", F.expr("if(fold > 0, toxic, null)").cast("long").alias("known")))
    odds = slot_odds(counts[:, :WORDS]), slot_odds(counts[:, WORDS:])
    model = ToxicityModel(np.concatenate(odds), decay(odds[0] - DRIFT, counts[2, :WORDS]), np.zeros(3))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column(0)):
                slots = slots_of(part)
                found = np.array([model.features(slots[:, a:b]) for a, b in zip(part.bound, part.bound[1:])]).reshape(-1, 3)
                label = batch.column(1).slice(part.first, part.last - part.first)
                yield pa.RecordBatch.from_arrays([*map(pa.array, found.T), label], names=["a", "b", "c", "toxic"])

    other = texts.where("fold = 0").select("text", F.col("toxic").cast("double"))
    seen = other.mapInArrow(measure, "a double, b double, c double, toxic double").toPandas().to_numpy(dtype=float)
    telling = len(np.unique(seen[:, 3])) == 2 and seen[:, 1].any()
    model.weights = fit_weights(seen[:, :3], seen[:, 3]) if telling else np.array([-30.0, 0.0, 0.0])
    return model


def score_documents(documents: DataFrame, model: ToxicityModel, score: str = "score") -> DataFrame:
    """``documents`` with each whole text's probability of being toxic; a null text scores as an empty one.

    A column already called as ``score`` is replaced.
    """
    documents = documents.drop(score)
    schema = StructType([*documents.schema, StructField(score, DoubleType())])
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column(at)):
                slots = slots_of(part)
                found = np.array([model.features(slots[:, a:b]) for a, b in zip(part.bound, part.bound[1:])]).reshape(-1, 3)
                rows = batch.slice(part.first, part.last - part.first)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(model.probability(found))], names=schema.names)

    return documents.mapInArrow(run, schema)


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those predicted to be toxic, all columns kept.

    Without labels to learn from, all documents stay.
    """
    score = fresh_name(documents, "toxicity")
    return score_documents(documents, fit_model(documents, labels), score).where(F.col(score) < THRESHOLD).drop(score)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text of the table ``documents``, learned from the table ``labels``."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return score_documents(documents, fit_model(documents, table(spark, folder, "labels"))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
