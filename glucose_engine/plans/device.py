"""Device-export profiling: patients, weights, sleep intervals, quality and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucose_engine import schemas
from glucose_engine.functions.parsing import finite_number, parse_dayfirst, strip
from glucose_engine.plans.reports import SKETCH_LG_ENTRIES
from glucose_engine.sources.device import parse_device_events, read_device_events


def build_distinct_patients(raw: DataFrame) -> DataFrame:
    """Distinct non-null patients and their row counts, repeats included."""
    return raw.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(F.count(F.lit(1)).alias("events"))


DISTINCT_PATIENTS_SQL = """
SELECT patient_id, count(*) AS events FROM device_events WHERE patient_id IS NOT NULL GROUP BY patient_id
"""


def distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_distinct_patients(read_device_events(spark, data_dir))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients: a theta sketch, which is exact until it is full and within 5% beyond."""
    raw = read_device_events(spark, data_dir)
    return raw.agg(F.theta_sketch_estimate(F.theta_sketch_agg("patient_id", SKETCH_LG_ENTRIES)).alias("n_patients"))


APPROX_DISTINCT_PATIENTS_SQL = """
SELECT count(DISTINCT patient_id) AS n_patients FROM device_events
"""


def build_patient_weight(parsed: DataFrame) -> DataFrame:
    """Weight stated on each patient's first export row (lowest event_id), null included."""
    return parsed.groupBy("patient_id").agg(F.min_by("weight", "event_id").alias("weight"))


PATIENT_WEIGHT_SQL = """
SELECT patient_id,
       arg_min_null(CASE WHEN regexp_matches(trim(weight), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                    THEN TRY_CAST(trim(weight) AS DOUBLE) END, event_id) AS weight
FROM device_events WHERE patient_id IS NOT NULL GROUP BY patient_id
"""


def patient_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_patient_weight(parse_device_events(read_device_events(spark, data_dir)))


def build_sleep_intervals(parsed: DataFrame) -> DataFrame:
    """Both sleep sources as one interval set: ``sleep`` from ts_begin/ts_end, ``basis_sleep`` from tbegin/tend."""
    sleep = parsed.where((F.col("category") == "sleep") & F.col("ts_begin").isNotNull() & F.col("ts_end").isNotNull())
    basis = parsed.where((F.col("category") == "basis_sleep") & F.col("tbegin").isNotNull() & F.col("tend").isNotNull())
    return sleep.select(
        "event_id", "patient_id", F.col("category").alias("source"), F.col("ts_begin").alias("start_ts"),
        F.col("ts_end").alias("end_ts"),
    ).unionByName(
        basis.select(
            "event_id", "patient_id", F.col("category").alias("source"), F.col("tbegin").alias("start_ts"),
            F.col("tend").alias("end_ts"),
        )
    )


def sleep_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_sleep_intervals(parse_device_events(read_device_events(spark, data_dir)))


def build_device_parse_report(raw: DataFrame) -> DataFrame:
    """Quality counts per category: rows, no patient, no usable time, non-numeric value, repeats.

    A repeat equals an earlier row (lower event_id) in every column but the id;
    each group of identical rows holds one original and ``copies - 1`` repeats,
    so one aggregate over the row content counts them without a self-join.
    """
    has_patient = F.col("patient_id").isNotNull()
    value_text = strip("value")
    event_time = F.coalesce(parse_dayfirst("ts"), parse_dayfirst("ts_begin"), parse_dayfirst("tbegin"))
    base = raw.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~has_patient).alias("no_patient"),
        F.count_if(has_patient & event_time.isNull()).alias("no_time"),
        F.count_if(
            has_patient & value_text.isNotNull() & (value_text != "") & finite_number("value").isNull()
        ).alias("bad_value"),
    )
    content = ["patient_id", *schemas.DEVICE_TEXT_COLUMNS]
    copies = (
        raw.where(has_patient)
        .groupBy(*content)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("category")
        .agg(F.sum(F.col("copies") - 1).alias("repeated"))
    )
    return base.join(copies, "category", "left").select(
        "category",
        "rows",
        "no_patient",
        "no_time",
        "bad_value",
        F.coalesce(F.col("repeated"), F.lit(0)).cast("long").alias("repeated"),
    )


def device_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_device_parse_report(read_device_events(spark, data_dir))


def build_device_event_duplicates(parsed: DataFrame) -> DataFrame:
    """Per patient and category, rows colliding on one event time and how many the highest id drops."""
    per_time = (
        parsed.where(F.col("event_time").isNotNull())
        .groupBy("patient_id", "category", "event_time")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    return (
        per_time.groupBy("patient_id", "category")
        .agg(
            F.sum("k").cast("long").alias("events"),
            F.count(F.lit(1)).alias("times"),
            F.max("k").cast("long").alias("max_per_time"),
        )
        .where(F.col("max_per_time") >= 2)
        .select(
            "patient_id", "category", "events", "times", (F.col("events") - F.col("times")).alias("dropped"),
            "max_per_time",
        )
    )


def device_event_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_device_event_duplicates(parse_device_events(read_device_events(spark, data_dir)))
