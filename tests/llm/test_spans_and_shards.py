from __future__ import annotations

import random
import re

from glucose_engine.llm import personal_data
from glucose_engine.llm.personal_data import personal_spans
from glucose_engine.llm.sharding import assign_shards

from .corpus import frame, texts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text):
    out = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                out.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [s for *_, s in sorted(out)]


def test_personal_data_in_random_texts(spark):
    rng = random.Random(6)  # numbers and addresses are made up
    bits = ["1", "22", "255", "300", " ", ".", "-", "+", "(", ")", "@", "a", "_", "x.y", "%", "4111111111111111", "é", "😀", " 1.2.3.4", "+1 (555) 010-9999"]
    rows = [(i, "".join(rng.choices(bits, k=30))) for i in range(800)] + [(900, None), (901, ""), (902, "a" * 50_000), (903, "7 " * 20_000)]
    got = {r.doc_id: r for r in personal_spans(frame(spark, rows)).collect()}
    for i, text in rows:
        base, every = base_spans(text or ""), got[i].spans.split(",")
        assert set(base) <= set(every)
        assert [got[i][f"n_{k}"] for k in PATTERNS] == [sum(s.startswith(k) for s in base) for k in PATTERNS]
    assert personal_spans(frame(spark, rows).limit(0)).count() == 0


def test_every_loose_form_is_proposed(spark):
    forms = {  # numbers and addresses are made up
        "phone": [
            "(555) 010-4567", "(555)010-4567", "555-010-4567", "555.010.4567", "01 23 45 67 89", "01.23.45.67.89", "030 12345678", "(030) 1234567",
            "0171 123 45 67", "020 7946 0958", "07700 900123", "612 345 678", "612 34 56 78", "91 234 56 78",
        ],
        "card": ["4111.1111.1111.1112"],
        "email": ["someone@localhost"],
    }
    rows = [(i, kind, form) for i, (kind, form) in enumerate((k, f) for k, own in forms.items() for f in own)]
    for before, after in (("", ""), ("call ", " now"), ("(", ")"), ("é: ", ", or")):
        written = spark.createDataFrame([(i, before + form + after) for i, _, form in rows], "row long, text string")
        stretches = personal_data.text_stretches(personal_data.with_cuts(written, "text", personal_data.STRETCHES))
        found = {(r.row, r.kind, r.value, r.start) for r in personal_data.matches(stretches, personal_data.LOOSE).collect()}
        assert {(i, kind, form, len(before)) for i, kind, form in rows} <= found


def test_all_spans_kept_back_set_the_probability(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "LEARNED", 40)
    # Made-up numbers: short ones fail; of the others, so many in a hundred fail although they look the same.
    for failing, precise in ((0, True), (4, False)):
        rows = [("phone", f"+1 555 {i:07d}" if i % 3 else f"+1 {i:04d}", "", "", i % 3 > 0 and i % 100 >= failing) for i in range(3000)]
        judge = personal_data.fit_judge(spark.createDataFrame(rows, "kind string, value string, left string, right string, valid boolean"))
        assert (judge is not None) == precise
    # Addresses, which never fail, don't make up for imprecise phone numbers.
    rows += [("email", f"someone{i}@example.org", "", "", True) for i in range(9000)]
    _, thresholds = personal_data.fit_judge(spark.createDataFrame(rows, "kind string, value string, left string, right string, valid boolean"))
    assert set(thresholds) == {"email"}


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = frame(spark, texts()).select("doc_id", "text")
    for data, shards in ((rows, 7), (rows.limit(0), 3), (rows.limit(1), 3), (spark.range(5000).toDF("doc_id"), 40)):
        got = assign_shards(data, shards).collect()
        own = {s: sorted(r.slot for r in got if r.shard == s) for s in range(shards)}
        assert all(slots == list(range(len(slots))) for slots in own.values())
        assert max(map(len, own.values())) - min(map(len, own.values())) <= 1
        assert len(got) == data.count()
        again = assign_shards(data.repartition(5), shards).collect()
        assert sorted(map(str, got)) == sorted(map(str, again))
