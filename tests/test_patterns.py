from __future__ import annotations

import datetime as dt
import math
import random

from glucose_engine.plans import grid, patterns
from glucose_engine.sources.device import parse_device_events

from .device_rows import dev, frame
from .oracle import assert_same

DAY = dt.datetime(2025, 1, 6)


def at(minutes: float) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minutes)


def readings(spark, rows):
    return spark.createDataFrame(rows, "patient_id long, ts timestamp_ntz, value double")


def test_episodes_of_a_worked_case(spark):
    rows = [(1, at(480), 69.0), (1, at(485), 65.0), (1, at(490), 70.0), (1, at(495), 190.0), (1, at(511), 200.0)]
    got = {tuple(r) for r in patterns.build_glucose_episodes(readings(spark, rows)).collect()}
    assert got == {
        (1, "low", at(480), at(485), 5.0, 2, 65.0), (1, "high", at(495), at(495), 0.0, 1, 190.0), (1, "high", at(511), at(511), 0.0, 1, 200.0),
    }


def test_episodes_equal_a_single_pass(spark):
    rng, rows = random.Random(1), []
    for patient in range(3):
        t, value = 0.0, 100.0
        for _ in range(1500):  # some days long, with gaps and episodes across midnight
            t += rng.choice([5, 5, 5, 5, 15, 16, 0.5, 2000 if rng.random() < 0.02 else 5])
            value += rng.gauss(0, 15) + (120 - value) * 0.02
            rows.append((patient, at(t), round(value, 1)))
    want, before = [], None
    for patient, ts, value in rows:
        kind = "low" if value < 70 else "high" if value > 180 else None
        if kind and before and before[:2] == (patient, kind) and ts - before[2] <= dt.timedelta(minutes=15):
            want[-1].append((ts, value))
        elif kind:
            want.append([(ts, value)])
            want[-1].insert(0, (patient, kind))
        before = (patient, kind, ts)
    want = {(*w[0], w[1][0], w[-1][0], len(w) - 1, (min if w[0][1] == "low" else max)(v for _, v in w[1:])) for w in want}
    found = patterns.build_glucose_episodes(readings(spark, rows).repartition(6)).drop("minutes").collect()
    assert len(found) == len(want) > 50 and {tuple(r) for r in found} == want


def test_day_profile(spark, sf001, odd):
    rows = [(1, at(m), v) for m, v in [(0, 100.0), (1, 130.0), (1442, 110.0), (3, 200.0), (60, 90.0)]]
    got = {r.hour: r for r in patterns.build_glucose_day_profile(readings(spark, rows)).collect()}
    assert (got[0].days, got[0].readings, got[0].p50, got[0].p25) == (2, 4, 120.0, 107.5)
    assert [got[1][p] for p in patterns.PROFILE_SHARES] == [90.0] * 5
    for folder in (sf001, odd):
        assert assert_same(patterns.glucose_day_profile(spark, folder), folder, patterns.GLUCOSE_DAY_PROFILE_SQL)


def test_gaps_of_a_worked_case(spark, sf001):
    measured = {1: 100.0, 4: 130.0}
    rows = [(1, at(480 + 5 * i), measured.get(i, 1.0), i not in measured) for i in range(8)]
    slots = spark.createDataFrame(rows, "patient_id long, ts timestamp_ntz, glucose double, is_interpolated boolean")
    got = {tuple(r) for r in patterns.build_grid_gap_report(slots).collect()}
    assert got == {
        (1, at(480), at(480), 1, None, 100.0, 0), (1, at(490), at(495), 2, 100.0, 130.0, 0), (1, at(505), at(515), 3, 130.0, None, 2),
    }
    gaps = patterns.grid_gap_report(spark, sf001).groupBy("patient_id").agg({"slots": "sum"}).collect()
    coverage = {r.patient_id: r.slots - r.measured for r in grid.grid_coverage(spark, sf001).collect()}
    assert dict(gaps) == {p: n for p, n in coverage.items() if n}


def test_drift_between_equal_and_separate_sides(spark):
    names = patterns.CANONICAL_FEATURES
    side = lambda values: spark.createDataFrame([[float(v)] * len(names) for v in values], [*names]) if values else spark.createDataFrame([], ", ".join(f"{c} double" for c in names))
    rng = random.Random(2)
    a, b = [rng.gauss(0, 2) for _ in range(200)], [rng.gauss(1, 2) for _ in range(150)]
    share = lambda values, x: sum(round(v, 6) <= x for v in values) / len(values)
    between = max(abs(share(a, round(x, 6)) - share(b, round(x, 6))) for x in a + b)
    for train, serve, ks in ((a, a * 2, 0.0), ([1, 2], [3, 3.5], 1.0), (a, b, between)):
        found = patterns.build_feature_drift(side(train), side(serve)).orderBy("position").collect()
        assert [r.feature for r in found] == names
        assert all(math.isclose(r.ks, ks, abs_tol=1e-12) and (r.n_train, r.n_serve) == (len(train), len(serve)) for r in found)
    one = patterns.build_feature_drift(side([1, 3]), side([])).first()
    assert (one.mean_train, one.sd_train, one.n_serve, one.mean_serve, one.ks) == (2.0, 1.0, 0, None, None)


def test_meal_responses_of_a_worked_case(spark):
    row = dev()
    rows = [row(i, 1, "glucose_level", ts=t, value=v) for i, (t, v) in enumerate([("11:50", 110), ("12:40", 180), ("12:55", 180), ("13:05", 200), ("16:01", 400)])]
    rows += [row(10, 1, "meal", ts="12:00", carbs=1), row(11, 1, "meal", ts="12:00", carbs=30), row(12, 1, "meal", ts="13:00", carbs=20)]
    rows += [row(13, 1, "meal", ts="12:30", carbs=0), row(14, 2, "meal", ts="12:00", carbs=5)]
    # a late meal whose response lies in the next day
    rows += [row(15, 1, "meal", ts="23:50", carbs=40), dev("07-01-2025")(16, 1, "glucose_level", ts="00:10", value=150)]
    found = {(r.patient_id, r.ts.strftime("%H:%M")): tuple(r)[2:] for r in patterns.build_meal_responses(parse_device_events(frame(spark, rows))).collect()}
    assert found == {
        (1, "12:00"): (30.0, 110.0, 180.0, 40.0, 70.0), (1, "13:00"): (20.0, 180.0, 200.0, 5.0, 20.0),
        (2, "12:00"): (5.0, None, None, None, None), (1, "23:50"): (40.0, None, 150.0, 20.0, None),
    }
