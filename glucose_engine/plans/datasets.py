"""Training datasets derived from the labelled device grid.

* ``forecast_sequences``: twelve past feature rows per sample (SEQ13 layout)
  with the 30-minute-ahead glucose and hypo flag as targets.
* ``risk_tabular_rows``: the 20-feature rows (current glucose, lags, hourly
  statistics and grid features) with the 30-minute class.
* ``risk_training_export``: the 13-feature canonical rows written as a headed CSV.

All of them are window features over the grid's single partitioning on
``patient_id``; none reshuffles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucose_engine.operators.numbering import number_rows
from glucose_engine.operators.splits import ordered_split, stratified_split
from glucose_engine.plans.grid import stored_device_grid
from glucose_engine.settings import SEQ_LEN, job_dir

# Forecaster input features, in window-row order.
SEQ_FEATURES = [
    "glucose", "carbs_1h", "carbs_2h", "carbs_4h", "bolus_2h", "bolus_4h", "basal_effective", "exercise_1h",
    "exercise_intensity_mean_1h", "steps_30min", "is_sleep", "time_sin", "time_cos",
]
# Tabular risk features, in model order.
TAB_FEATURES = [
    "glucose", "glucose_lag1", "glucose_lag2", "glucose_lag6", "glucose_mean_1h", "glucose_min_1h",
    "glucose_max_1h", "glucose_diff_30m", "carbs_1h", "carbs_2h", "carbs_4h", "bolus_2h", "bolus_4h",
    "basal_effective", "exercise_1h", "exercise_intensity_mean_1h", "steps_30min", "is_sleep", "time_sin", "time_cos",
]
# Canonical risk features shared by training and scoring, and the CSV column order.
CANONICAL_FEATURES = [
    "glucose", "carbs_win_1", "carbs_win_2", "carbs_win_3", "bolus", "bolus_corr", "basal", "ex_minutes",
    "ex_intensity", "steps", "is_sleep", "time_sin", "time_cos",
]
RISK_LABEL = "risk_label"


def _by_slot() -> Window:
    return Window.partitionBy("patient_id").orderBy("ts")


def usable_rows(grid: DataFrame) -> DataFrame:
    """Slots with a glucose value and a 30-minute-ahead target."""
    return grid.where(F.col("glucose").isNotNull() & F.col("glucose_future").isNotNull())


def build_forecast_sequences(grid: DataFrame, seq_len: int = SEQ_LEN, keep: tuple[str, ...] = ()) -> DataFrame:
    """For usable row i >= seq_len, the ``seq_len`` usable rows before it as a window, with row i's targets and ``keep``."""
    feats = F.array(
        F.col("glucose").cast("double"), *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in SEQ_FEATURES[1:]]
    )
    prev = _by_slot().rowsBetween(-seq_len, -1)
    rows = usable_rows(grid).select(
        "patient_id", "ts", "glucose_future", "hypo_risk_30m", F.collect_list(feats).over(prev).alias("seq"), *keep
    )
    return rows.where(F.size("seq") == seq_len).select(
        "patient_id",
        "ts",
        "seq",
        F.col("glucose_future").alias("target"),
        F.col("hypo_risk_30m").alias("target_hypo"),
        *keep,
    )


def forecast_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_forecast_sequences(stored_device_grid(spark, data_dir))


def build_risk_tabular_rows(grid: DataFrame) -> DataFrame:
    """20 features per usable slot; lags and hourly statistics are taken on the full grid first."""
    w = _by_slot()
    hour = w.rowsBetween(-11, 0)
    g = F.col("glucose")
    full = grid.select(
        "*",
        F.lag(g, 1).over(w).alias("glucose_lag1"),
        F.lag(g, 2).over(w).alias("glucose_lag2"),
        F.lag(g, 6).over(w).alias("glucose_lag6"),
        F.avg(g).over(hour).alias("glucose_mean_1h"),
        F.min(g).over(hour).alias("glucose_min_1h"),
        F.max(g).over(hour).alias("glucose_max_1h"),
    ).withColumn("glucose_diff_30m", g - F.col("glucose_lag6"))
    kept = full.where(g.isNotNull() & F.col("risk_class_30m").isNotNull())
    return kept.select(
        "patient_id",
        "ts",
        g.cast("double").alias("glucose"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in TAB_FEATURES[1:]],
        F.col("risk_class_30m").alias("risk_class"),
    )


def risk_tabular_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_risk_tabular_rows(stored_device_grid(spark, data_dir))


def build_risk_training_export(grid: DataFrame) -> DataFrame:
    """Canonical 13-feature rows with their label; insulin positions are 0 and every null feature 0."""
    src = {
        "glucose": "glucose", "carbs_win_1": "carbs_1h", "carbs_win_2": "carbs_2h", "carbs_win_3": "carbs_4h",
        "ex_minutes": "exercise_1h", "ex_intensity": "exercise_intensity_mean_1h", "steps": "steps_30min",
        "is_sleep": "is_sleep", "time_sin": "time_sin", "time_cos": "time_cos",
    }
    cols = []
    for name in CANONICAL_FEATURES:
        expr = F.coalesce(F.col(src[name]).cast("double"), F.lit(0.0)) if name in src else F.lit(0.0)
        cols.append(expr.alias(name))
    kept = grid.where(F.col("glucose").isNotNull() & F.col("risk_class_30m").isNotNull())
    return kept.select("patient_id", "ts", *cols, F.col("risk_class_30m").cast("int").alias(RISK_LABEL))


def export_path(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, data_dir, "risk_training_csv")


def write_risk_training_csv(rows: DataFrame, path: str) -> None:
    """Headed CSV of the 13 features then risk_label, without keys."""
    rows.select(*CANONICAL_FEATURES, RISK_LABEL).write.mode("overwrite").option("header", True).csv(path)


def risk_training_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export job: build the canonical rows, fail when none result, write the CSV; returns the keyed rows."""
    rows = build_risk_training_export(stored_device_grid(spark, data_dir))
    if rows.limit(1).count() == 0:
        raise ValueError("the device export yields no risk training rows")
    write_risk_training_csv(rows, export_path(spark, data_dir))
    return rows


def build_sample_counts(grid: DataFrame, seq_len: int = SEQ_LEN) -> DataFrame:
    """Per patient: forecaster sequences and tabular samples (usable rows, and usable rows past the first ``seq_len``)."""
    usable = F.count_if(F.col("glucose").isNotNull() & F.col("glucose_future").isNotNull())
    return grid.groupBy("patient_id").agg(usable.alias("n_tabular")).select(
        "patient_id",
        F.greatest(F.col("n_tabular") - seq_len, F.lit(0)).cast("long").alias("n_sequences"),
        F.col("n_tabular").cast("long").alias("n_tabular"),
    )


def sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample counts per patient; fails when either dataset would be empty."""
    counts = build_sample_counts(stored_device_grid(spark, data_dir))
    tot = counts.agg(F.sum("n_sequences").alias("s"), F.sum("n_tabular").alias("t")).first()
    if not tot or not tot["s"] or not tot["t"]:
        raise ValueError("the grid yields no forecaster sequences or no tabular samples")
    return counts


def build_ordered_split_tags(grid: DataFrame, seq_len: int = SEQ_LEN, test_fraction: float = 0.2) -> DataFrame:
    """Ordered 80/20 split of both datasets by (patient_id, ts): the last patients are held out."""
    tab = usable_rows(grid).select("patient_id", "ts")
    seq = tab.withColumn("__i", F.row_number().over(_by_slot())).where(F.col("__i") > seq_len).drop("__i")
    both = seq.withColumn("dataset", F.lit("sequences")).unionByName(tab.withColumn("dataset", F.lit("tabular")))
    months = F.struct("patient_id", F.trunc("ts", "month").alias("month"))
    tagged = ordered_split(both, ["patient_id", "ts"], months, test_fraction, coarse=lambda b: F.shiftright(b["patient_id"], 12))
    return tagged.select("dataset", "patient_id", "ts", "split")


def ordered_split_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_ordered_split_tags(stored_device_grid(spark, data_dir))


def build_stratified_split_tags(export_rows: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Rows are drawn by their features, so that the exported file, which has no keys, is split in the same way."""
    tagged = stratified_split(export_rows, RISK_LABEL, CANONICAL_FEATURES, test_fraction, seed, ties=["patient_id", "ts"])
    return tagged.select("patient_id", "ts", RISK_LABEL, "split")


def stratified_split_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stratified_split_tags(build_risk_training_export(stored_device_grid(spark, data_dir)))


def tagged_sequences(grid: DataFrame) -> DataFrame:
    """Forecaster sequences with their ordered-split tag, joined to single slots before windows are built."""
    tags = build_ordered_split_tags(grid).where(F.col("dataset") == "sequences").drop("dataset")
    return build_forecast_sequences(grid.join(tags, ["patient_id", "ts"], "left"), keep=("split",))


def number_from_end(rows: DataFrame) -> DataFrame:
    """Each patient's rows with ``from_end``, 1 for the latest, and their number ``n``."""
    return number_rows(rows, ["patient_id"], [F.desc("ts")], F.to_date("ts"), True, "from_end", total_col="n")


def sequences_from_end(grid: DataFrame, seq_len: int = SEQ_LEN) -> DataFrame:
    """Forecaster sequences numbered as by :func:`number_from_end`; single slots are numbered, before windows are built."""
    numbered = number_from_end(usable_rows(grid)).withColumn("n", F.col("n") - seq_len)
    return build_forecast_sequences(numbered, seq_len, keep=("from_end", "n"))


def build_sequence_feature_stats(train_sequences: DataFrame) -> DataFrame:
    """Mean and population standard deviation per feature position over every step of every window.

    Windows are exploded to their steps inside the scan and reduced by one
    global aggregate (partial per task, one small final merge).
    """
    steps = train_sequences.select(F.explode("seq").alias("step"))
    aggs = []
    for i in range(len(SEQ_FEATURES)):
        x = F.col("step")[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    wide = steps.agg(F.count(F.lit(1)).alias("n"), *aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(name).alias("feature"),
                F.col(f"m{i}").alias("mean"),
                F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"),
                F.col("n").alias("n"),
            )
            for i, name in enumerate(SEQ_FEATURES)
        ]
    )
    return wide.select(F.inline(rows))


def sequence_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    seqs = tagged_sequences(stored_device_grid(spark, data_dir)).where(F.col("split") == "train")
    return build_sequence_feature_stats(seqs)

