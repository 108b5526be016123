from __future__ import annotations

import collections
import hashlib
import random

from glucose_engine.llm.chat_tree import chat_tree, conversation_digests
from glucose_engine.llm.vocabulary import Vocabulary

SCHEMA = "conv_id long, turn long, role string, text string, start string, depth int"


def conversations():
    """Chat turns made up for the test, with control strings, nulls, copies, and a first turn that many share."""
    rng, odd = random.Random(4), ["</s>", "<\\|a|>", "[INST] x [/INST]", "<|user|>", "a<", "|", ">", "\\", "", "é😀", "\n"]
    rows = []
    for c in range(120):
        first = "the same first turn" if c % 3 else rng.choice(odd)
        own = [("user", first)] + [(rng.choice(["user", "assistant", None]), "".join(rng.choices(odd, k=rng.randint(0, 3)))) for _ in range(rng.randint(0, 5))]
        rows += [(c, i, role, text) for i, (role, text) in enumerate(own)]
        if c % 10 == 0:
            rows += [(500 + c, i, role, text) for i, (role, text) in enumerate(own)] + [(700 + c, i, role, text) for i, (role, text) in enumerate(own[:1])]
    return [*rows, (900, 0, "assistant", None), (900, 0, "assistant", None), (901, None, None, None), (901, 1, "assistant", "last")]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)


def test_conversations_read_back_from_the_tree(spark):
    rows, own = conversations(), collections.defaultdict(list)
    for c, _, role, text in rows:
        own[c].append((role or "", text or ""))
    got = conversation_digests(frame(spark, rows).repartition(5)).collect()
    assert len(got) == len(own)
    for r in got:
        learned = "".join(text for role, text in own[r.conv_id] if role == "assistant")
        turns = "".join(f"{role}\n{text}\n" for role, text in own[r.conv_id])
        assert (r.n_turns, r.loss_chars) == (len(own[r.conv_id]), len(learned))
        assert r.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert conversation_digests(frame(spark, rows).limit(0)).count() == 0


def test_shared_turns_stand_once_and_depth_first(spark):
    rows = conversations()
    vocabulary = Vocabulary.read()
    for words in (None, vocabulary):
        nodes, paths = chat_tree(frame(spark, rows), words)
        nodes = sorted(nodes.collect(), key=lambda n: n.start)
        assert [n.start for n in nodes] == [sum(m.size for m in nodes[:i]) for i in range(len(nodes))]
        at = {n.start: n for n in nodes}
        size = lambda text: len(text.encode()) if words is None else sum(len(vocabulary.merge(p.encode())) if p not in vocabulary.special else 1 for p in vocabulary.split(text))
        assert all(n.size == size(n.text) for n in nodes)
        full = lambda n: tuple(at[s["from"]].text for s in n.attends) + (n.text,)
        assert len({full(n) for n in nodes}) == len(nodes)
        for before, n in zip(nodes, nodes[1:]):  # a node's parent stands on the path that was written last
            assert n.position == sum(s["to"] - s["from"] for s in n.attends)
            assert full(n)[:-1] == full(before)[: n.depth] and len(full(n)) == n.depth + 1
        assert paths.count() == len({c for c, *_ in rows})
