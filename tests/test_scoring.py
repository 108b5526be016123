"""Scoring with models whose answers can be worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from glucose_engine.models import training
from glucose_engine.plans.datasets import CANONICAL_FEATURES, SEQ_FEATURES, TAB_FEATURES, build_risk_tabular_rows

PLAIN = {"means": [0.0] * 13, "scales": [1.0] * 13, "features": SEQ_FEATURES}


def windows(spark, last: dict[int, dict[str, float]]):
    rows = [(u, i, *[float(own.get(c, 0.0)) if i == 11 else 0.0 for c in CANONICAL_FEATURES]) for u, own in last.items() for i in range(12)]
    return spark.createDataFrame(rows, f"user_id long, step int, {', '.join(f'{c} double' for c in CANONICAL_FEATURES)}")


def test_tabular_rows_and_training(spark, sf001):
    grid = spark.range(15).select(
        F.lit(1).alias("patient_id"), F.timestamp_add("MINUTE", F.col("id") * 5, F.lit("2025-01-01").cast("timestamp_ntz")).alias("ts"),
        (F.col("id") * F.col("id")).cast("double").alias("glucose"), F.when(F.col("id") < 14, 1).alias("risk_class_30m"),
        *[F.lit(None).cast("double").alias(c) for c in TAB_FEATURES[8:]],
    )
    got = {r.ts.hour * 12 + r.ts.minute // 5: r for r in build_risk_tabular_rows(grid).collect()}
    assert len(got) == 14 and (got[0].glucose_lag1, got[0].glucose_mean_1h) == (0.0, 0.0)
    r = got[13]
    assert (r.glucose_lag1, r.glucose_lag2, r.glucose_lag6, r.glucose_diff_30m) == (144.0, 121.0, 49.0, 120.0)
    assert (r.glucose_min_1h, r.glucose_max_1h, r.glucose_mean_1h) == (4.0, 169.0, sum(i * i for i in range(2, 14)) / 12)
    trained = training.risk_tabular_training(spark, sf001).first()
    assert trained.n_train > trained.n_test > 0 and trained.accuracy > 0.7
