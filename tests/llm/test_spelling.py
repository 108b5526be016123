from __future__ import annotations

import collections
import random
import re

from glucose_engine.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = collections.Counter(w for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 7)
    n = {w: k for w, k in found.items() if k >= 2}
    close = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(own, key=lambda v: (-n[v], v)) for w, own in close.items() if own}
    form = {w: v for w, v in best.items() if n[v] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(close[w]), n.get(form.get(w))) for w in n}


def texts():
    rng, out = random.Random(5), []
    for _ in range(25):
        word = "".join(rng.choices("abcéÀt", k=rng.randint(6, 9)))
        for count in (300, 20, 2):  # each form is an edit of the one before
            out += [f"{word}-{word.upper() if word.isascii() else word}"] * (count // 2)
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "t" + word[at + 1 :]])
    return [*out, None, "", "short words only", "aaaaaaa aaaaaaaa aaaaaaa aaaaaaaa", "x" * 70_000 + " " + "x" * 70_000]


def test_variants_equal_brute_force(spark, monkeypatch):
    rows = texts()
    documents = spark.createDataFrame([(t, 1, "clash") for t in rows], "text string, n int, word string")
    for bucket in (spelling.BUCKET, 5):
        monkeypatch.setattr(spelling, "BUCKET", bucket)
        got = [tuple(r) for r in spelling.spelling_variants(documents).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(rows)
    assert spelling.spelling_variants(documents.limit(0)).count() == 0


def test_words_two_letters_apart_are_not_near(spark):
    rows = ["menteux mentceux mentcheux ingtion ingwhtion"] * 2 + ["menteux ingtion"] * 30
    got = {tuple(r) for r in spelling.spelling_variants(spark.createDataFrame([(t,) for t in rows], "text string")).collect()}
    assert got == expected(rows)
    assert ("ingwhtion", None, "ingwhtion", 2, 0, None) in got
