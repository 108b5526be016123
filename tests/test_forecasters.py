from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from glucose_engine.models import  training
from glucose_engine.plans.datasets import SEQ_FEATURES

START = dt.datetime(2025, 3, 1)


def windows(spark, patients: dict[int, tuple[int, float]]):
    """Made-up windows every ten minutes of patients with so many samples and their highest glucose at such an hour."""
    rng, rows = random.Random(5), []
    for patient, (samples, peak) in patients.items():
        angle = lambda i: 2 * math.pi * i / 144
        values = [140 + 50 * math.cos(angle(i - 6 * peak)) + rng.gauss(0, 8) for i in range(samples + 15)]
        for i in range(12, samples + 12):
            seq = [[values[j], *[0.0] * 10, math.sin(angle(j)), math.cos(angle(j))] for j in range(i - 12, i)]
            at = START + dt.timedelta(minutes=10 * i)
            rows.append((patient, at, seq, values[i + 2], at + dt.timedelta(minutes=30)))
    return spark.createDataFrame(rows, "patient_id long, ts timestamp_ntz, seq array<array<double>>, target double, actual_ts timestamp_ntz")


def test_summed_windows_teach_what_all_rows_teach(spark):
    made = np.random.default_rng(3).normal(120, 30, (300, 12, 13))
    made[:, :, 4] = 0.0  # a feature that never changes
    rows = [(w.tolist(), float(w[11, 0] + w[3, 7] / 9 + w[5, 2] % 7)) for w in made]
    train = spark.createDataFrame(rows, "seq array<array<double>>, target double").repartition(5)
    model, manifest = training.fit_forecaster(train, SEQ_FEATURES)
    features = array_to_vector(training.scaled_window(F.col("seq"), manifest["means"], manifest["scales"])).alias("features")
    whole = LinearRegression(labelCol="target", solver="normal", regParam=1e-4).fit(train.select("target", features))
    assert np.allclose(model.coefficients.toArray(), whole.coefficients.toArray(), atol=1e-6)
    assert abs(model.intercept - whole.intercept) < 1e-6
    mean, covariance = training.window_moments(train, manifest["means"], manifest["scales"])
    few = training.rows_with_moments(mean, covariance)
    assert np.allclose(few.mean(axis=0), mean) and np.allclose(np.cov(few.T, bias=True), covariance)
