"""Language and toxicity models: accuracy on documents that they did not learn from."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from glucose_engine.llm import toxicity
from glucose_engine.llm.language_mixture import held_out, predict_languages

LETTERS = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}


def text_in(rng, language, n):
    return " ".join("".join(rng.choices(LETTERS[language], k=rng.randint(2, 7))) for _ in range(n))


def test_languages_and_their_shares(spark):
    rng = random.Random(3)
    rows = [(i, text_in(rng, lang, rng.randint(3, 80)), lang) for i, lang in zip(range(300), itertools.cycle(LETTERS))]
    rows += [(900, text_in(rng, "aa", 60) + " " + text_in(rng, "bb", 30), None), (901, None, "aa"), (902, "12 34 !", None), (903, "", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in predict_languages(documents, documents.where(~held_out(F.col("doc_id")))).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:300])
    assert set(found[900].shares) == {"aa", "bb"} and abs(found[900].shares["aa"] - 2 / 3) < 0.05
    assert [(found[i].lang_pred, found[i].score) for i in (901, 902, 903)] == [("und", 0.0)] * 3
    assert {r.lang_pred for r in predict_languages(documents, documents.limit(0)).collect()} == {"und"}


def test_toxic_texts_are_found_and_clean_ones_stay(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(1200):
        words = text_in(rng, "aa", rng.randint(5, 150)).split(" ")
        if i % 6 == 0:  # invented insults
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["grubnik", "grubnak", "zolfit"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 6 == 0)))
    documents = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    known = spark.createDataFrame([*labels, (None, 1), (3, None), (5, 0)], "doc_id long, toxic int")
    model = toxicity.fit_model(documents, known)
    kept = toxicity.score_documents(documents, model).where(held_out(F.col("doc_id")) | (F.col("doc_id") >= 5000)).collect()
    right = [(r.score >= toxicity.THRESHOLD) == (r.doc_id % 6 == 0) for r in kept if r.doc_id < 5000]
    assert sum(right) / len(right) > 0.97
    assert all(r.score < toxicity.THRESHOLD for r in kept if r.doc_id >= 5000)
    assert toxicity.drop_toxic(documents, known.limit(0)).columns == ["doc_id", "text"]


def test_all_documents_stay_without_labels_to_learn_from(spark):
    rng = random.Random(7)
    documents = spark.createDataFrame([(i, text_in(rng, "aa", 20)) for i in range(60)], "doc_id long, text string")
    elsewhere, one_kind, no_evidence = ([(i + shift, kind(i)) for i in range(60)] for shift, kind in ((1000, lambda i: i % 2), (0, lambda i: 1), (0, lambda i: i % 2)))
    for labels in ([], elsewhere, one_kind, no_evidence):
        known = spark.createDataFrame(labels, "doc_id long, toxic int")
        assert toxicity.drop_toxic(documents, known).count() == 60


def test_segments_equal_their_definition():
    """The best segment is maximal, and so are the best ones on both sides of it."""

    def by_definition(scores, shift=0):
        spans = [(sum(scores[a:b]), -(b - a), -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        best = max(spans, default=(0,))
        if best[0] <= 0:
            return []
        a, b = -best[2], best[3]
        return [*by_definition(scores[:a], shift), (a + shift, b + shift, best[0]), *by_definition(scores[b:], shift + b)]

    import numpy as np

    rng = random.Random(5)
    for _ in range(300):
        scores = [rng.choice([-5, -3, -2, -1, 1, 2, 4]) + rng.random() / 64 for _ in range(rng.randint(0, 14))]
        got = toxicity.segments(np.array(scores))
        assert [x[:2] for x in got] == [x[:2] for x in by_definition(scores)]
