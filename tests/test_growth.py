"""Results follow the input: grown exports, repeated ingests, counts by sketch, and other time zones."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from glucose_engine.functions.timecols import ntz
from glucose_engine.models import training
from glucose_engine.operators.numbering import number_rows
from glucose_engine.plans import datasets, grid, reports
from glucose_engine.sources.device import parse_device_events, read_device_events


def test_a_grown_export_changes_the_datasets(spark, sf001, scratch):
    events = spark.read.parquet(f"{sf001}/device_events.parquet").where("patient_id is not null")
    first, second = (r.patient_id for r in events.where("category = 'glucose_level'").groupBy("patient_id").count().orderBy(F.desc("count")).limit(2).collect())
    path = f"file:{scratch}/device_events.parquet"
    events.where(F.col("patient_id") == first).write.parquet(path)
    before = datasets.sample_counts(spark, f"file:{scratch}").count()
    events.where(F.col("patient_id") == second).write.mode("append").parquet(path)
    assert (before, datasets.sample_counts(spark, f"file:{scratch}").count()) == (1, 2)


def test_small_days_are_counted_exactly(spark):
    ids = spark.range(31_000).select((F.col("id") % 999).alias("user_id"), F.lit("2025-01-01").cast("timestamp_ntz").alias("ts"))
    more = spark.range(200_000).select(F.col("id").alias("user_id"), F.lit("2025-01-02").cast("timestamp_ntz").alias("ts"))
    found = dict(reports.build_approx_active_users(ids.unionByName(more)).collect())
    assert found[dt.date(2025, 1, 1)] == 999
    assert abs(found[dt.date(2025, 1, 2)] / 200_000 - 1) < 0.05


def test_time_literals_do_not_shift(spark):
    zone = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "Europe/Istanbul"
        time.tzset()
        literal = spark.range(1).select(ntz(dt.datetime(2025, 3, 25)).cast("string")).first()[0]
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()
    assert literal == "2025-03-25 00:00:00"


def test_numbering_never_broadcasts_the_rows(spark):
    rows = spark.range(40).select((F.col("id") % 3).alias("user"), "id", F.array_repeat(F.lit(1.0), 100).alias("values"))
    numbered = number_rows(rows, ["user"], [F.col("id")], F.shiftright("id", 3), False, "number", total_col="n")
    assert "Broadcast" not in numbered._jdf.queryExecution().executedPlan().toString()
    assert {(r.id, r.number, r.n) for r in numbered.collect()} == {(i, i // 3 + 1, 14 if i % 3 == 0 else 13) for i in range(40)}


def test_many_rows_are_learned_from_as_counts_of_alike_ones(spark):
    level = 40 + F.pmod(F.xxhash64("id"), F.lit(260_000)) / 1000
    features = {name: F.lit(0.0) for name in datasets.CANONICAL_FEATURES} | {"glucose": level, "steps": F.when(F.col("id") % 100 == 0, 500.0).otherwise(0.0)}
    rows = spark.range(20_000).select(*[c.alias(name) for name, c in features.items()], F.when(level < 70, 0).when(level <= 180, 1).otherwise(2).alias("risk_label"))
    alike = training.alike_rows(rows, datasets.CANONICAL_FEATURES, "risk_label", 20_000).collect()
    assert sum(r.n for r in alike) == 20_000 and len(alike) <= 2 * (training.QUANTILES + training.QUANTILES_BESIDE_0 + 2)
    assert {(r.steps, r.bolus) for r in alike} == {(0.0, 0.0), (500.0, 0.0)} and sum(r.n for r in alike if r.steps) == 200
    right = []
    for most in (10_000, 20_000):
        scored = training.probabilities(training.fit_risk_canonical(rows, single_rows=most), rows, datasets.CANONICAL_FEATURES)
        right.append(scored.where("predicted = risk_label").count() / 20_000)
    assert right[0] > right[1] - 0.03, right


def test_no_task_reads_a_large_part_of_the_export(spark, sf001, scratch, monkeypatch):
    path = f"{scratch}/device_events.parquet"
    spark.read.parquet(f"{sf001}/device_events.parquet").coalesce(1).write.parquet(path)
    parsed, setting = parse_device_events(read_device_events(spark, scratch)), "spark.sql.files.maxPartitionBytes"
    monkeypatch.setattr(grid, "EXPORT_PIECE", 10_000)
    pieces, before = [], spark.conf.get(setting)
    monkeypatch.setattr(grid, "written_once", lambda rows, name: pieces.append(parsed.select("event_id").rdd.getNumPartitions()) or rows)
    slots = grid.build_device_grid(parsed, parts=set()).count()
    assert slots > 0 and pieces[0] > 1 and spark.conf.get(setting) == before


def test_grid_tasks_share_slots_by_their_number(spark, sf001, monkeypatch):
    parsed = parse_device_events(read_device_events(spark, sf001))
    expected = grid.build_device_grid(parsed)
    monkeypatch.setattr(grid, "TASK_SLOTS", 1_000)
    found = grid.build_device_grid(parsed)
    assert found.rdd.getNumPartitions() >= found.count() / 1_000 > spark.sparkContext.defaultParallelism
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0
