"""The research export hides users, and cross-validation keeps patients apart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from glucose_engine.models import validation
from glucose_engine.plans import research
from glucose_engine.plans.datasets import CANONICAL_FEATURES, RISK_LABEL
from glucose_engine.sources.tables import read_table


def test_the_export_of_a_worked_case(spark):
    at = dt.datetime(2025, 1, 5, 23, 30)
    later = at + dt.timedelta(hours=1)
    logs = {
        "readings": spark.createDataFrame([(1, later, 99.0), (1, later, 99.0), (2, at, 80.0), (3, at, 70.0), (4, at, 60.0)], "user_id long, ts timestamp_ntz, glucose double"),
        "meals": spark.createDataFrame([(1, at, 20.0)], "user_id long, ts timestamp_ntz, carbs double"),
        "exercise_log": spark.createDataFrame([], "user_id long, ts timestamp_ntz, minutes int, intensity int, steps int"),
        "sleep_log": spark.createDataFrame([(2, None, 400)], "user_id long, start_ts timestamp_ntz, total_minutes int"),
    }
    # user 5 has no log rows and doesn't make the pair of user 3 any commoner
    people = [(1, 41, None), (2, 49, None), (3, 41, "Type 1"), (5, 42, "Type 1")]
    profiles = spark.createDataFrame(people, "user_id long, age int, condition string")
    export = research.build_research_export(logs, profiles, "made up for this test", k=2)
    rows = export.collect()
    assert sorted(((r.log, r.day, r.minute_of_day, r.glucose, r.carbs, r.age_band) for r in rows if r.log != "sleep_log"), key=str) == sorted([
        ("readings", 1, 30, 99.0, None, 40), ("readings", 1, 30, 99.0, None, 40), ("readings", 0, 1410, 80.0, None, 40),
        ("readings", 0, 1410, 70.0, None, None), ("readings", 0, 1410, 60.0, None, None), ("meals", 0, 1410, None, 20.0, 40),
    ], key=str)
    by_log = {(r.log, r.glucose): r for r in rows}
    assert by_log["readings", 99.0].day == 1 and by_log["readings", 99.0].minute_of_day == 30
    assert by_log["meals", None].participant == by_log["readings", 99.0].participant
    assert [by_log["readings", g].age_band for g in (99.0, 80.0, 70.0, 60.0)] == [40, 40, None, None]
    assert (by_log["sleep_log", None].day, by_log["sleep_log", None].total_minutes) == (None, 400)
    assert len(rows) == 7 and len({r.participant for r in rows}) == 4


def test_every_run_has_its_own_participants(spark, sf001):
    one, two = (research.research_export(spark, sf001) for _ in range(2))
    assert one.count() == sum(read_table(spark, sf001, log).count() for log in research.LOGS)
    assert one.join(two, "participant", "left_semi").isEmpty()
    assert one.drop("participant").exceptAll(two.drop("participant")).isEmpty()


def patients(spark, n):
    """Made-up rows whose class follows from glucose, which every feature tells, as each tree sees only some of them."""
    rows = spark.range(n * 60).select((F.col("id") % n).alias("patient_id"), (F.col("id") / n).cast("int").alias("step"))
    rows = rows.withColumn("glucose", F.lit(50.0) + F.col("step") * 3)
    features = [F.col("glucose").alias(c) for c in CANONICAL_FEATURES]
    return rows.select("patient_id", *features, F.when(F.col("glucose") < 80, 0).when(F.col("glucose") > 170, 2).otherwise(1).alias(RISK_LABEL))


def test_patients_are_predicted_by_models_that_never_saw_them(spark):
    rows = patients(spark, 5)
    folds = validation.patient_folds(rows, 3)
    assert sorted(r["count"] for r in folds.groupBy("fold").count().collect()) == [1, 2, 2]
    assert folds.exceptAll(validation.patient_folds(rows.repartition(7), 3)).isEmpty()
    found = validation.accuracy_by(validation.predict_unseen(rows, 2), "patient_id", "fold").collect()
    # the present glucose's class is wrong for the six rows between the limits of range and those of the labels
    assert [(r.n, r.base_accuracy) for r in found] == [(60, 0.9)] * 5
    assert min(r.accuracy for r in found) > 0.95
    with pytest.raises(ValueError, match="two patients"):
        validation.predict_unseen(patients(spark, 1))
