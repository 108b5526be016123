from __future__ import annotations

import collections
import hashlib

import pytest

from glucose_engine.llm import exact_duplicates, near_duplicates, repeated_passages
from glucose_engine.llm.components import components

from .corpus import frame, texts, words


def shingles(text):
    w = words(text)
    return frozenset(tuple(w[i : i + 5]) for i in range(len(w) - 4)) if len(w) > 4 else frozenset([tuple(w)] if w else [])


def test_exact_duplicates_keep_the_largest_id(spark):
    rows = texts() + [(1000 + i, "Same text") for i in range(200)]
    got = exact_duplicates.duplicate_groups(frame(spark, rows)).collect()
    groups = collections.defaultdict(list)
    for i, text in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        groups[hashlib.sha256(lower.encode()).hexdigest()].append(i)
    assert len(got) == len(rows)
    for row in got:
        own = groups[row.text_sha256]
        assert row.group_size == len(own)
        assert row.keep_id == max((i for i in own if i is not None), default=None)
    assert sum(r.kept for r in got) == len(groups)
    left = exact_duplicates.drop_duplicates(frame(spark, rows))
    assert left.count() == len(groups) and left.columns == frame(spark, rows).columns


def test_near_duplicates_equal_brute_force(spark):
    rows = texts()
    sets = [shingles(t) for _, t in rows]
    links, group = [0] * len(rows), list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    got = near_duplicates.near_duplicate_groups(frame(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.n_links) for r in got) == sorted((str(i), n) for (i, _), n in zip(rows, links))
    # Whoever has no words stays; so does one row of every other group.
    silent = {row for row, own in zip(rows, sets) if not own}
    assert near_duplicates.drop_near_duplicates(frame(spark, rows)).count() == len(silent) + len({g for g, own in zip(group, sets) if own})


def test_different_short_texts_and_repeated_ids_stay(spark):
    # These words' shingles agree in 32 of 64 bits.
    rows = [(1, "word56916"), (2, "word138791"), (3, "one two three"), (3, "four five six"), (3, "seven")]
    assert {r.n_links for r in near_duplicates.near_duplicate_groups(frame(spark, rows)).collect()} == {0}
    assert near_duplicates.drop_near_duplicates(frame(spark, rows)).count() == len(rows)


def test_large_buckets_are_split_and_compared_in_blocks(spark, monkeypatch):
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*base[:i], "new", *base[i + 1 :]])) for i in range(60)]
    monkeypatch.setattr(near_duplicates, "SMALL", 8)
    monkeypatch.setattr(near_duplicates, "DEPTH", 2)
    monkeypatch.setattr(near_duplicates, "COMPARED", 7)
    got = near_duplicates.near_duplicate_groups(frame(spark, rows)).collect()
    sets = [shingles(t) for _, t in rows]
    expected = {i: sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for i, a in enumerate(sets)}
    assert {r.doc_id: r.n_links for r in got} == expected
    assert {r.class_id for r in got} == {0}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_components_that_meet_in_their_largest_node(spark):
    links = spark.createDataFrame([(9, 1), (9, 2), (8, 2), (8, 3), (5, 4)], "a long, b long")
    found = components(links).collect()
    assert len(found) == 7 and {r.node: r.component for r in found} == dict.fromkeys([1, 2, 3, 8, 9], 1) | {4: 4, 5: 4}


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_equal_brute_force(spark, seed):
    rows = texts(seed)
    data = [(t or "").encode() for _, t in rows]
    seen = collections.Counter(b[i : i + 400] for b in data for i in range(len(b) - 399))
    expected = []
    for (doc, _), b in zip(rows, data):
        gone = bytearray(len(b))
        for i in range(len(b) - 399):
            if seen[b[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        expected.append((str(doc), len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)))
    got = [(str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages.without_repeats(frame(spark, rows)).collect()]
    assert sorted(got) == sorted(expected)


def test_empty_tables(spark):
    none = frame(spark, texts()).limit(0)
    assert exact_duplicates.duplicate_groups(none).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeated_passages.without_repeats(none).count() == 0
