"""How well the risk classifier works for patients it never saw."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucose_engine.functions.labels import risk_class
from glucose_engine.models.training import fit_risk_canonical, probabilities
from glucose_engine.operators.numbering import number_rows
from glucose_engine.plans.datasets import CANONICAL_FEATURES, RISK_LABEL, build_risk_training_export
from glucose_engine.plans.grid import stored_device_grid
from glucose_engine.settings import job_dir
from glucose_engine.sources.tables import written_once


def patient_folds(rows: DataFrame, folds: int) -> DataFrame:
    """Each patient's fold, from 0.  Sizes differ by one at most; only the set of patients decides."""
    patients = rows.select("patient_id").distinct().withColumn("place", F.xxhash64("patient_id"))
    order = [F.col("place"), F.col("patient_id")]
    numbered = number_rows(patients, [], order, F.shiftright("place", 48), False, "number")
    return numbered.select("patient_id", ((F.col("number") - 1) % folds).cast("int").alias("fold"))


def predict_unseen(rows: DataFrame, folds: int = 5) -> DataFrame:
    """``rows`` with their ``fold`` and the class ``predicted`` by a model that learned from the other folds.

    Fails with fewer than two patients or folds.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    tagged = written_once(rows.join(patient_folds(rows, folds), "patient_id"), "risk_folds")
    used = sorted(r.fold for r in tagged.select("fold").distinct().collect())
    if len(used) < 2:
        raise ValueError("cross-validation needs at least two patients")
    parts = []
    for fold in used:
        model = fit_risk_canonical(tagged.where(F.col("fold") != fold))
        parts.append(probabilities(model, tagged.where(F.col("fold") == fold), CANONICAL_FEATURES))
    return reduce(DataFrame.unionByName, parts)


def accuracy_by(predicted: DataFrame, *keys: str) -> DataFrame:
    """Counts and shares of right predictions per key, beside those of the present glucose's class."""
    label = F.col(RISK_LABEL)
    right = label == F.col("predicted")

    def share(of, among):
        return F.try_divide(F.count_if(of & among), F.count_if(among))

    every = F.lit(True)
    return predicted.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(label == 0).alias("n_hypo"),
        F.count_if(label == 2).alias("n_hyper"),
        share(right, every).alias("accuracy"),
        share(risk_class("glucose") == label, every).alias("base_accuracy"),
        share(right, label == 0).alias("hypo_recall"),
        share(right, label == 2).alias("hyper_recall"),
    )


def risk_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """One row per patient.  The same figures per fold and over all rows (fold null) are written to the job folder.

    The saved risk model is neither read nor changed.
    """
    rows = build_risk_training_export(stored_device_grid(spark, data_dir))
    predicted = written_once(predict_unseen(rows, folds).select("patient_id", "fold", "glucose", RISK_LABEL, "predicted"), "risk_unseen")
    summary = accuracy_by(predicted, "fold").unionByName(accuracy_by(predicted), allowMissingColumns=True)
    summary.write.mode("overwrite").parquet(job_dir(spark, data_dir, "risk_cross_validation"))
    return accuracy_by(predicted, "patient_id", "fold")
