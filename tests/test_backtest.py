from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from glucose_engine.models import training

NOON = dt.datetime(2025, 3, 1, 12)
LOGS = ("readings", "meals", "exercise_log", "sleep_log")


def sequences(spark, low: float):
    """Windows of a made-up day with its lowest glucose, ``low``, at four in the morning."""
    rng, rows = random.Random(8), []
    level = lambda i: low + 60 - 60 * math.cos((i - 48) / 288 * 2 * math.pi)
    for patient in range(2):
        values = [level(i) + rng.gauss(0, 3) for i in range(1500)]
        for i in range(12, 1490):
            clock = [(math.sin(2 * math.pi * j / 288), math.cos(2 * math.pi * j / 288)) for j in range(i - 12, i)]
            seq = [[values[j], *[0.0] * 10, *clock[j - i + 12]] for j in range(i - 12, i)]
            rows.append((patient, NOON + dt.timedelta(minutes=5 * i), seq, float(values[i + 6] < 70)))
    return spark.createDataFrame(rows, "patient_id long, ts timestamp_ntz, seq array<array<double>>, target_hypo double")


def test_the_alarm_beats_a_fixed_limit_and_reloads(spark, scratch):
    rows = sequences(spark, 55)
    got = training.train_hypo_alarm(rows, f"{scratch}/model", f"{scratch}/work").first()
    f1 = lambda p, r: 2 * p * r / (p + r)
    assert (got.n_train, got.n_test) == (2 * (1478 - 296), 2 * 296)
    assert f1(got.precision, got.recall) > f1(got.base_precision, got.base_recall) > 0
    alarms = [training.alarm_chance(model, rows, manifest).where("alarm").count() for model, manifest in (training.load_hypo_alarm(spark, f"{scratch}/model") for _ in range(2))]
    assert alarms[0] == alarms[1] > 0


def test_no_alarm_without_low_glucose(spark, scratch):
    got = training.train_hypo_alarm(sequences(spark, 120).limit(200), f"{scratch}/model", f"{scratch}/work").first()
    assert (got.threshold, got.recall, got.precision, got.base_recall, got.n_hypo) == (None, 0.0, 0.0, 0.0, 0)
    with pytest.raises(ValueError, match="no sequences"):
        training.train_hypo_alarm(sequences(spark, 120).limit(0), f"{scratch}/none", f"{scratch}/none_work")
