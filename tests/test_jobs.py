"""Jobs write what they return, later applications find it, and splits and models hold what they promise."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from glucose_engine.models import training
from glucose_engine.operators.splits import ordered_split, stratified_split
from glucose_engine.plans import datasets
from glucose_engine.settings import workspace_dir
from glucose_engine.sources import snapshot
from glucose_engine.sources.tables import read_table


def test_the_job_folder_outlives_the_application(spark):
    before = workspace_dir(spark)
    spark.sparkContext.setCheckpointDir(before)  # Spark adds a new folder each time, as for a new application
    assert workspace_dir(spark) == before


def test_the_snapshot_is_a_data_folder(spark, sf001, scratch):
    snapshot.snapshot_tables({name: read_table(spark, sf001, name) for name in ("readings", "app_users")}, scratch)
    for name in ("readings", "app_users"):
        back, own = read_table(spark, scratch, name), read_table(spark, sf001, name)
        assert back.exceptAll(own).count() == own.exceptAll(back).count() == 0


def test_splits_of_small_groups(spark):
    rows = spark.range(23).select(F.lit("a").alias("dataset"), (F.col("id") % 4).alias("p"), "id", (F.col("id") % 3).alias("label"))
    ordered = [r.split for r in ordered_split(rows, ["p", "id"], F.col("p")).orderBy("p", "id").collect()]
    assert ordered == ["train"] * 18 + ["test"] * 5
    in_levels = ordered_split(rows, ["p", "id"], F.struct("p", F.floor(F.col("id") / 8)), coarse=lambda b: F.shiftright(b["p"], 1))
    assert [r.split for r in in_levels.orderBy("p", "id").collect()] == ordered
    drawn = stratified_split(rows, "label", ["id"])
    assert drawn.exceptAll(stratified_split(rows.repartition(5), "label", ["id"])).count() == 0
    tested = dict(drawn.where("split = 'test'").groupBy("label").count().collect())
    assert sum(tested.values()) == 5 and set(tested.values()) == {1, 2}


def test_sequences_hold_the_slots_before_each_row(spark):
    start = dt.datetime(2025, 1, 1)
    values = [(1, start + dt.timedelta(minutes=5 * i), float(100 + i), float(106 + i), 0) for i in range(15)]
    grid = spark.createDataFrame(values, "patient_id long, ts timestamp_ntz, glucose double, glucose_future double, hypo_risk_30m int")
    for name in datasets.SEQ_FEATURES[1:]:
        grid = grid.withColumn(name, F.lit(None).cast("double"))
    found = datasets.tagged_sequences(grid).orderBy("ts").collect()
    assert [[step[0] for step in r.seq] for r in found] == [[100.0 + i + j for j in range(12)] for i in range(3)]
    assert [(r.target, r.split) for r in found] == [(118.0, "train"), (119.0, "train"), (120.0, "test")]
    numbered = datasets.sequences_from_end(grid)
    assert [(r.target, r.from_end, r.n) for r in numbered.orderBy("ts").collect()] == [(118.0, 3, 3), (119.0, 2, 3), (120.0, 1, 3)]
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan[: plan.index("collect_list")]


def test_the_risk_model_finds_every_class(spark, sf01):
    report = {r.label: r for r in training.risk_canonical_training(spark, sf01).collect()}
    assert all(report[c].recall > 0 for c in "012" if report[c].support)
    assert report["accuracy"].precision > 0.8
