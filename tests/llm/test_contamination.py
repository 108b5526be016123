from __future__ import annotations

import hashlib

from glucose_engine.llm.contamination import benchmark_hits, drop_contaminated

from .corpus import frame, texts, words


def test_hits_equal_brute_force(spark):
    rows = texts()
    long = rows[63][1] or ""
    items = [(1, " ".join(words(rows[3][1])[:14])), (2, "TARI"), (10, " ".join(words(long)[2:9])), (3, None), (4, "?!"), (1, rows[8][1]), (11, rows[8][1])]
    windows: dict[tuple, set] = {}
    for i, text in items:
        w = words(text)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(i)
    expected = []
    for i, text in rows:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[k : k + n])):
                    hit |= set(range(k, k + n))
                    found |= ids
        code = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        expected.append((str(i), len(w), len(hit), len(found), code, bool(hit)))
    table = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, slot string")
    got = benchmark_hits(frame(spark, rows), table).drop("text_sha256").collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(expected)
    assert drop_contaminated(frame(spark, rows), table).count() == sum(not e[-1] for e in expected)
    assert benchmark_hits(frame(spark, rows), table.limit(0)).where("contaminated").count() == 0
    assert benchmark_hits(frame(spark, rows).limit(0), table).count() == 0
