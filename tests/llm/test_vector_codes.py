from __future__ import annotations

import math
import random

import numpy as np

from glucose_engine.llm.vector_codes import compress


def brute_force(vectors, parts, entries, rounds):
    kept = sorted((k, [math.floor(256 * x) for x in v]) for k, v in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v))
    cut = lambda v: [v[i : i + len(v) // parts] for i in range(0, len(v), len(v) // parts)]
    kept = [(k, cut(v)) for k, v in kept]
    books = [[v[p] for _, v in kept[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: {k: [min((distance(v[p], e), i) for i, e in enumerate(books[p])) for p in range(parts)] for k, v in kept}
    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for i in range(len(books[p])):
                own = [v[p] for k, v in kept if found[k][p][1] == i]
                if own:
                    books[p][i] = [sum(x) // len(own) for x in zip(*own)]
    return assign(), books


def test_codes_equal_brute_force(spark):
    rng = random.Random(2)
    vectors = [(i, [round(rng.gauss(0, 0.02), 3) for _ in range(8)]) for i in range(300)]  # so close together that many distances are equal
    vectors += [(400 + i, vectors[7][1]) for i in range(50)]
    vectors += [(500, None), (501, [None] * 8), (502, [math.nan] * 8), (503, [math.inf] * 8), (504, [-0.001] * 8)]
    rows = [(k, v, None if k % 5 == 0 else k % 3, "clash") for k, v in vectors]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")
    exact = [(k, v if v is None else [None if x is None else float(np.float32(x)) for x in v]) for k, v in vectors]
    for rounds in (0, 3):
        codes, books = compress(frame.repartition(7), "vec_id", "embedding", "label", 4, 16, rounds)
        wanted, wanted_books = brute_force(exact, 4, 16, rounds)
        assert books.tolist() == wanted_books
        assert {r.vec_id: list(zip(r.distance, r.code)) for r in codes.collect()} == wanted
    assert compress(frame.limit(0), "vec_id", "embedding", "label")[0].count() == 0
    few, _ = compress(frame.where("vec_id < 3"), "vec_id", "embedding", "label", 4)
    assert {tuple(r.distance) for r in few.collect()} == {(0, 0, 0, 0)}
