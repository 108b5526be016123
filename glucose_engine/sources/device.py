"""The device event export: read it as text, then type it.

The export is one sparse table tagged by ``category``; every payload arrives as
text.  :func:`parse_device_events` is the one typing every device job uses:
day-first times, one event time per row, finite numeric payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucose_engine import schemas
from glucose_engine.functions.parsing import strip, stripped_dayfirst, stripped_number
from glucose_engine.sources.tables import path_exists, read_table

TIME_COLUMNS = ["ts", "ts_begin", "ts_end", "tbegin", "tend"]
NUMBER_COLUMNS = ["value", "carbs", "bwz_carb_input", "intensity", "weight"]


def read_device_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV export with every column as text; ids become bigint."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"device export not found at {path}")
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return raw.select(
        strip("event_id").try_cast("long").alias("event_id"),
        strip("patient_id").try_cast("long").alias("patient_id"),
        *[F.col(c).cast("string").alias(c) for c in schemas.DEVICE_TEXT_COLUMNS],
    )


def read_device_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export of a data folder: ``device_events.csv`` when present, else the Parquet table."""
    csv_path = f"{data_dir.rstrip('/')}/device_events.csv"
    if path_exists(spark, csv_path):
        return read_device_export_csv(spark, csv_path)
    return read_table(spark, data_dir, "device_events")


def parse_device_events(raw: DataFrame) -> DataFrame:
    """Typed events: rows without a patient dropped, times parsed day first, payloads as doubles.

    ``event_time`` is the first non-null of the parsed ``ts``, ``ts_begin`` and
    ``tbegin``.  Repeated rows are kept.  Texts are stripped in a step of their own, since parsing looks at each many times.
    """
    parsed = {c: stripped_dayfirst(c) for c in TIME_COLUMNS}
    texts = raw.where(F.col("patient_id").isNotNull()).select(
        "event_id", "patient_id", "category", *[strip(c).alias(c) for c in TIME_COLUMNS + NUMBER_COLUMNS]
    )
    return texts.select(
        "event_id",
        "patient_id",
        "category",
        F.coalesce(parsed["ts"], parsed["ts_begin"], parsed["tbegin"]).alias("event_time"),
        *[parsed[c].alias(c) for c in TIME_COLUMNS],
        *[stripped_number(c).alias(c) for c in NUMBER_COLUMNS],
    )


def parsed_device_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed device export of ``data_dir``."""
    return parse_device_events(read_device_events(spark, data_dir))
