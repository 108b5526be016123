"""Training jobs: the 30-minute forecaster and the two three-class risk classifiers.

Learners are MLlib's: a linear regression on the standardised, flattened
window for the forecaster (normal equations, which tasks sum up batch by
batch), and random forests for risk (they give class probabilities directly;
MLlib's gradient-boosted trees are binary only).  Training inputs are written
to the workspace first, so the iterative learners re-read stored rows rather
than recomputing the grid.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucose_engine.models import store
from glucose_engine.operators.numbering import number_rows
from glucose_engine.operators.splits import stratified_split
from glucose_engine.plans.datasets import (
    CANONICAL_FEATURES,
    RISK_LABEL,
    SEQ_FEATURES,
    TAB_FEATURES,
    build_forecast_sequences,
    build_ordered_split_tags,
    build_risk_tabular_rows,
    build_sequence_feature_stats,
    export_path,
    risk_training_export,
    tagged_sequences,
)
from glucose_engine.plans.grid import stored_device_grid
from glucose_engine.settings import LOW_MG_DL, SEQ_LEN, job_dir
from glucose_engine.sources.tables import written_once

CLASSES = [0, 1, 2]
# Rows weigh by the inverse share of their class to this power: 0 ignores rare classes, 1 makes all classes equal.
CLASS_BALANCE = 0.5
#: Up to so many rows the scoring classifier learns from each of them; of more, alike rows are counted first.
SINGLE_ROWS = 500_000
#: Quantiles that stand for a feature's values in counted rows: of all values, and of those other than 0.
QUANTILES, QUANTILES_BESIDE_0 = 32, 5


def scaled_window(seq: Column, means: list[float], scales: list[float]) -> Column:
    """The flattened window, each value standardised by its feature position."""
    return F.flatten(F.transform(seq, lambda step: F.array(*[(step[i] - float(m)) / float(s) for i, (m, s) in enumerate(zip(means, scales))])))


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write to the workspace and read back, cutting the lineage before an iterative step."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- forecaster


def window_moments(train: DataFrame, means: list[float], scales: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of all values of the standardised windows, and of the target after them.

    Each task adds up the products of its rows; only these sums move, however many rows there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0.0
        for batch in batches:
            steps = batch.column(0).flatten().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(means))
            windows = ((steps - means) / scales).reshape(batch.num_rows, -1)
            target = (batch.column(1).to_numpy(zero_copy_only=False) - means[0]) / scales[0]
            rows = np.column_stack([np.ones(batch.num_rows), windows, target])
            sums = sums + rows.T @ rows
        if np.ndim(sums):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["cell", "value"])

    cells = train.select("seq", F.col("target").cast("double")).mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    sums = cells.toPandas().sort_values("cell")["value"].to_numpy()
    sums = sums.reshape(int(len(sums) ** 0.5), -1)
    mean = sums[0, 1:] / sums[0, 0]
    covariance = sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)
    constant = np.diag(covariance) <= 1e-12 * np.diag(sums)[1:] / sums[0, 0]
    covariance[constant], covariance[:, constant] = 0.0, 0.0
    return mean, covariance


def rows_with_moments(mean: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    """A few rows with this mean and covariance.  A linear regression learns the same from them as from the rows they stand for."""
    size, turned = np.linalg.eigh(covariance)
    away = (turned * np.sqrt(np.maximum(size, 0.0) * len(mean))).T
    away[:, np.diag(covariance) == 0] = 0.0
    return np.concatenate([mean + away, mean - away])


def fit_forecaster(train: DataFrame, features: list[str], reg_param: float = 1e-4) -> tuple[LinearRegressionModel, dict]:
    """A linear model of ``target`` over the windows ``seq``, and the manifest with its scaling.  Fails without rows."""
    stats = build_sequence_feature_stats(train).orderBy("position").collect()
    if not stats or stats[0]["n"] == 0:
        raise ValueError("no training sequences")
    manifest = {"features": features, "seq_len": SEQ_LEN, "means": [r["mean"] for r in stats], "scales": [r["scale"] for r in stats]}
    learner = LinearRegression(featuresCol="features", labelCol="target", solver="normal", regParam=reg_param, elasticNetParam=0.0)
    rows = rows_with_moments(*window_moments(train, manifest["means"], manifest["scales"]))
    targets = rows[:, -1] * manifest["scales"][0] + manifest["means"][0]
    summed = [(float(target), Vectors.dense(row)) for target, row in zip(targets, rows[:, :-1])]
    return learner.fit(train.sparkSession.createDataFrame(summed, ["target", "features"]).coalesce(1)), manifest


def predict_windows(model: LinearRegressionModel, manifest: dict, windows: DataFrame, seq_col: str = "seq") -> DataFrame:
    """Adds ``prediction`` for the windows in ``seq_col``."""
    scaled = scaled_window(F.col(seq_col), manifest["means"], manifest["scales"])
    return model.transform(windows.withColumn("features", array_to_vector(scaled))).drop("features")


def save_forecaster(spark: SparkSession, folder: str, model: LinearRegressionModel, manifest: dict) -> None:
    model.write().overwrite().save(f"{folder}/model")
    store.write_manifest(spark, folder, manifest)


def train_forecaster(spark: SparkSession, data_dir: str, reg_param: float = 1e-4) -> DataFrame:
    """Fit on the ordered-split training sequences, report hold-out MAE, save model and scaler.

    The scaler is fitted on training rows only.  Fails when there are no sequences.
    """
    grid = stored_device_grid(spark, data_dir)
    seqs = _materialize(tagged_sequences(grid), job_dir(spark, data_dir, "work", "tagged_sequences"))
    if seqs.limit(1).count() == 0:
        raise ValueError("no forecaster sequences")
    train = seqs.where(F.col("split") == "train")
    model, manifest = fit_forecaster(train, SEQ_FEATURES, reg_param)
    test = predict_windows(model, manifest, seqs.where(F.col("split") == "test"))
    row = test.agg(F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(F.col("prediction") - F.col("target"))).alias("mae")).first()
    n_train = train.count()
    folder = store.model_dir(store.models_root(spark, data_dir), store.FORECASTER)
    save_forecaster(spark, folder, model, manifest | {"mae": row["mae"], "n_train": n_train, "n_test": row["n_test"]})
    return spark.createDataFrame(
        [(int(n_train), int(row["n_test"]), float(row["mae"]) if row["mae"] is not None else None)],
        "n_train bigint, n_test bigint, mae double",
    )


# ---------------------------------------------------------------- hypoglycaemia alarm


def best_threshold(scored: DataFrame) -> float | None:
    """The probability (in hundredths) from which on alarms have the highest F1 score; None without a positive row."""
    bins = scored.groupBy(F.floor(F.col("chance") * 100).alias("at")).agg(F.sum("target_hypo"), F.count(F.lit(1))).orderBy(F.desc("at")).collect()
    positives, found, alarms, best = sum(hits for _, hits, _ in bins), 0.0, 0, (0.0, None)
    for at, hits, n in bins:
        found, alarms = found + hits, alarms + n
        best = max(best, (2 * found / (alarms + positives), at / 100), key=lambda x: x[0])
    return best[1]


def alarm_chance(model, rows: DataFrame, manifest: dict) -> DataFrame:
    """Adds ``chance`` of a low glucose and ``alarm`` to rows with a window ``seq``."""
    scaled = rows.withColumn("features", array_to_vector(scaled_window(F.col("seq"), manifest["means"], manifest["scales"])))
    scored = model.transform(scaled).withColumn("chance", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")
    return scored.withColumn("alarm", F.coalesce(F.floor(F.col("chance") * 100) / 100 >= F.lit(manifest["threshold"]).cast("double"), F.lit(False)))


def load_hypo_alarm(spark: SparkSession, folder: str) -> tuple[GBTClassificationModel, dict]:
    manifest = store.read_manifest(spark, folder)
    store.check_features(manifest, SEQ_FEATURES)
    return GBTClassificationModel.load(f"{folder}/model"), manifest


def train_hypo_alarm(sequences: DataFrame, folder: str, work: str) -> DataFrame:
    """Train an alarm for low glucose half an hour ahead, save it in ``folder`` and report what it finds in later rows.

    Of each patient's sequences the latest fifth are test rows.  Trees learn from the first four fifths of the others;
    the last fifth of these sets the threshold, or all of them if it has no low glucose.  Fails without sequences.
    """
    spark = sequences.sparkSession
    numbered = number_rows(sequences, ["patient_id"], [F.desc("ts")], F.to_date("ts"), True, "from_end", total_col="n")
    tests = F.ceil(F.col("n") / 5)
    part = F.when(F.col("from_end") <= tests, "test").when(F.col("from_end") <= tests + F.ceil((F.col("n") - tests) / 5), "choice").otherwise("train")
    rows = _materialize(numbered.select("patient_id", "ts", "seq", "target_hypo", part.alias("part")), work)
    if rows.isEmpty():
        raise ValueError("no sequences to learn an alarm from")
    known = rows.where("part <> 'test'")
    stats = {r.position: r for r in build_sequence_feature_stats(known).collect()}
    manifest = {"features": SEQ_FEATURES, "means": [stats[i].mean or 0.0 for i in range(len(SEQ_FEATURES))], "scales": [stats[i].scale or 1.0 for i in range(len(SEQ_FEATURES))], "threshold": None}
    learned = known.where("part = 'train'")
    if learned.where("target_hypo = 1").isEmpty():
        learned = known
    if not known.where("target_hypo = 1").isEmpty():
        scaled = learned.select("target_hypo", array_to_vector(scaled_window(F.col("seq"), manifest["means"], manifest["scales"])).alias("features"))
        model = GBTClassifier(labelCol="target_hypo", maxIter=15, maxDepth=4, seed=42).fit(scaled)
        choice = alarm_chance(model, known.where("part = 'choice'"), manifest)
        manifest["threshold"] = best_threshold(choice) or best_threshold(alarm_chance(model, known, manifest))
        model.write().overwrite().save(f"{folder}/model")
    store.write_manifest(spark, folder, manifest)
    test = rows.where("part = 'test'")
    if manifest["threshold"] is None:
        test = test.withColumn("alarm", F.lit(False))
    else:
        saved, manifest = load_hypo_alarm(spark, folder)
        test = alarm_chance(saved, test, manifest)
    hypo, low = F.col("target_hypo") == 1, F.col("seq")[11][0] < LOW_MG_DL
    share = lambda of, among: F.coalesce(F.try_divide(F.count_if(of & among), F.count_if(among)), F.lit(0.0))
    return test.agg(
        F.lit(known.count()).cast("long").alias("n_train"), F.count(F.lit(1)).alias("n_test"), F.count_if(hypo).alias("n_hypo"),
        F.lit(manifest["threshold"]).cast("double").alias("threshold"),
        share(F.col("alarm"), hypo).alias("recall"), share(hypo, F.col("alarm")).alias("precision"), share(low, hypo).alias("base_recall"), share(hypo, low).alias("base_precision"),
    )


def hypo_alarm_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alarm's training job: one row of counts, threshold, and recall and precision beside those of a fixed limit."""
    folder = store.model_dir(store.models_root(spark, data_dir), store.HYPO_ALARM)
    return train_hypo_alarm(build_forecast_sequences(stored_device_grid(spark, data_dir)), folder, job_dir(spark, data_dir, "work", "hypo_sequences"))


def load_forecaster(spark: SparkSession, folder: str) -> tuple[LinearRegressionModel, dict]:
    manifest = store.read_manifest(spark, folder)
    return LinearRegressionModel.load(f"{folder}/model"), manifest


# ---------------------------------------------------------------- risk classifiers


def risk_learner(features_col: str, label: str, depth: int, subsample: float, trees: int = 40) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=features_col,
        labelCol=label,
        numTrees=trees,
        maxDepth=depth,
        subsamplingRate=subsample,
        featureSubsetStrategy="onethird",
        seed=42,
    )


def alike_rows(rows: DataFrame, features: list[str], label: str, most: float) -> DataFrame:
    """Rows that differ in no quantile of a feature as one, with their number ``n``; as several if they are more than ``most``.

    Each tree draws its own rows, and a heavy one would be in or out as a whole.
    A value becomes the nearest quantile.  Trees split halfway between two values that they see, so each value falls
    on the same side of a split as its quantile.  0, where nothing happened, stays apart however common it is.
    """
    beside_0 = [F.nullif(F.col(c), F.lit(0.0)).alias(f"{c} beside 0") for c in features]
    every, others = ([(i + 0.5) / n for i in range(n)] for n in (QUANTILES, QUANTILES_BESIDE_0))
    columns = rows.select(*features, *beside_0)
    found = zip(columns.approxQuantile(features, every, 0.003), columns.approxQuantile([f"{c} beside 0" for c in features], others, 0.003))
    values = [sorted({float(f"{value:.9g}") for value in (*common, *rare)}) for common, rare in found]
    values = [v if len(v) > 1 else 2 * v for v in values]  # a bucketizer needs a split even in a constant feature
    halfway = [[-math.inf, *[(a + b) / 2 for a, b in zip(v, v[1:])], math.inf] for v in values]
    places = [f"place {c}" for c in features]
    placed = Bucketizer(splitsArray=halfway, inputCols=features, outputCols=places).transform(rows)
    counted = placed.groupBy(label, *places).agg(F.count(F.lit(1)).alias("n"))
    nearest = [F.get(F.array(*map(F.lit, v)), F.col(place).cast("int")).alias(c) for v, place, c in zip(values, places, features)]
    shares = F.ceil(F.col("n") / most)
    return counted.select(label, *nearest, F.explode(F.array_repeat(F.col("n") / shares, shares.cast("int"))).alias("n"))


def _fit_classifier(train: DataFrame, features: list[str], label: str, depth: int, subsample: float, single_rows: float = math.inf):
    """A random forest.  It keeps in memory what it learns from; of more than ``single_rows`` these are :func:`alike_rows`."""
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    counts = dict(train.groupBy(label).count().collect())
    weight = F.lit(1.0)
    for value, n in counts.items():
        weight = F.when(F.col(label) == value, (sum(counts.values()) / n) ** CLASS_BALANCE).otherwise(weight)
    if sum(counts.values()) > single_rows:
        train = written_once(alike_rows(train, features, label, sum(counts.values()) / single_rows), "alike_rows")
        weight = weight * F.col("n")
    data = assembler.transform(train.withColumn("__label", F.col(label).cast("double")).withColumn("__weight", weight))
    return risk_learner("features", "__label", depth, subsample).setWeightCol("__weight").fit(data)


def probabilities(model, df: DataFrame, features: list[str]) -> DataFrame:
    """Three class probabilities, the argmax (lowest index on ties) and the risk score."""
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    scored = model.transform(assembler.transform(df))
    p = vector_probs(F.col("probability"))
    out = scored.withColumn("__p", p)
    return out.select(
        *df.columns,
        F.col("__p")[0].alias("p_hypo"),
        F.col("__p")[1].alias("p_normal"),
        F.col("__p")[2].alias("p_hyper"),
        (F.array_position(F.col("__p"), F.array_max(F.col("__p"))) - 1).cast("int").alias("predicted"),
        (F.col("__p")[2] + F.lit(0.35) * F.col("__p")[0]).alias("risk_score"),
    )


def vector_probs(prob: Column) -> Column:
    """Class probabilities as an array of three, padded with 0 when a class never appeared in training."""
    arr = vector_to_array(prob)
    return F.slice(F.concat(arr, F.array_repeat(F.lit(0.0), 3)), 1, 3)


def classification_report(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages.

    Works from the confusion counts (at most nine rows); undefined ratios are 0.
    """
    cm = {(int(r["l"]), int(r["p"])): r["n"] for r in pred.groupBy(
        F.col(label).alias("l"), F.col(prediction).alias("p")).count().withColumnRenamed("count", "n").collect()}
    total = sum(cm.values())
    rows = []
    per = []
    for c in CLASSES:
        tp = cm.get((c, c), 0)
        support = sum(v for (lab, _), v in cm.items() if lab == c)
        predicted = sum(v for (_, p), v in cm.items() if p == c)
        precision = tp / predicted if predicted else 0.0
        recall = tp / support if support else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        per.append((precision, recall, f1, support))
        rows.append((str(c), precision, recall, f1, support))
    acc = sum(cm.get((c, c), 0) for c in CLASSES) / total if total else 0.0
    rows.append(("accuracy", acc, acc, acc, total))
    rows.append(("macro avg", *[sum(x[i] for x in per) / len(per) for i in range(3)], total))
    rows.append(("weighted avg", *[(sum(x[i] * x[3] for x in per) / total) if total else 0.0 for i in range(3)], total))
    return pred.sparkSession.createDataFrame(
        rows, "label string, precision double, recall double, f1 double, support bigint"
    )


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """The exported CSV, columns chosen by name: 13 features as double, risk_label as int."""
    try:
        raw = spark.read.option("header", True).csv(path)
    except Exception as exc:
        raise FileNotFoundError(f"training CSV not found at {path}") from exc
    missing = [c for c in [*CANONICAL_FEATURES, RISK_LABEL] if c not in raw.columns]
    if missing:
        raise ValueError(f"training CSV lacks columns {missing}")
    return raw.select(*[F.col(c).cast("double").alias(c) for c in CANONICAL_FEATURES], F.col(RISK_LABEL).cast("int"))


def fit_risk_canonical(rows: DataFrame, single_rows: float = SINGLE_ROWS):
    """The scoring classifier, learned from rows of the 13-feature set."""
    return _fit_classifier(rows, CANONICAL_FEATURES, RISK_LABEL, 4, 0.9, single_rows)


def train_risk_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the scoring classifier on the exported 13-feature set; return the per-class report.

    Training uses the rows of the CSV, split by their features as the keyed export rows are.
    """
    risk_training_export(spark, data_dir)
    csv = read_training_csv(spark, export_path(spark, data_dir))
    if csv.limit(1).count() == 0:
        raise ValueError("empty risk training CSV")
    tagged = _materialize(
        stratified_split(csv, RISK_LABEL, CANONICAL_FEATURES), job_dir(spark, data_dir, "work", "risk_canonical_tagged")
    )
    model = fit_risk_canonical(tagged.where(F.col("split") == "train"))
    folder = store.model_dir(store.models_root(spark, data_dir), store.RISK_CANONICAL)
    model.write().overwrite().save(f"{folder}/model")
    store.write_manifest(spark, folder, {"features": CANONICAL_FEATURES, "label": RISK_LABEL, "classes": CLASSES})
    test = probabilities(model, tagged.where(F.col("split") == "test"), CANONICAL_FEATURES)
    return classification_report(test, RISK_LABEL, "predicted")


def train_risk_tabular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the 20-feature classifier on the ordered split; report hold-out accuracy."""
    grid = stored_device_grid(spark, data_dir)
    rows = build_risk_tabular_rows(grid)
    tags = build_ordered_split_tags(grid).where(F.col("dataset") == "tabular").drop("dataset")
    tagged = _materialize(rows.join(tags, ["patient_id", "ts"]), job_dir(spark, data_dir, "work", "risk_tabular_tagged"))
    if tagged.limit(1).count() == 0:
        raise ValueError("no tabular risk rows")
    model = _fit_classifier(tagged.where(F.col("split") == "train"), TAB_FEATURES, "risk_class", 5, 0.8)
    folder = store.model_dir(store.models_root(spark, data_dir), store.RISK_TABULAR)
    model.write().overwrite().save(f"{folder}/model")
    store.write_manifest(spark, folder, {"features": TAB_FEATURES, "label": "risk_class", "classes": CLASSES})
    test = probabilities(model, tagged.where(F.col("split") == "test"), TAB_FEATURES)
    r = test.agg(
        F.count(F.lit(1)).alias("n_test"), F.avg((F.col("predicted") == F.col("risk_class")).cast("double")).alias("acc")
    ).first()
    n_train = tagged.where(F.col("split") == "train").count()
    return spark.createDataFrame(
        [(int(n_train), int(r["n_test"]), r["acc"])], "n_train bigint, n_test bigint, accuracy double"
    )


def ensure_models(spark: SparkSession, data_dir: str) -> str:
    """The model folder for ``data_dir``, training the forecaster and scoring classifier if absent."""
    root = store.models_root(spark, data_dir)
    if not store.has_model(spark, store.model_dir(root, store.FORECASTER)):
        train_forecaster(spark, data_dir)
    if not store.has_model(spark, store.model_dir(root, store.RISK_CANONICAL)):
        train_risk_canonical(spark, data_dir)
    return root


def forecaster_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecaster training job: one row of n_train, n_test and hold-out MAE."""
    return train_forecaster(spark, data_dir)


def risk_canonical_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring classifier's training job: the per-class report on hold-out rows."""
    return train_risk_canonical(spark, data_dir)


def risk_tabular_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_risk_tabular(spark, data_dir)
