"""Defaults shared by the jobs, and where jobs keep their working files."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import SparkSession

# The setting that names the folder for job outputs.
FOLDER_SETTING = "spark.glucose_engine.dir"

# Reporting clock used when a caller gives no explicit as_of.
DEFAULT_AS_OF = dt.datetime(2025, 3, 25, 0, 0, 0)

# Glucose range limits in mg/dL: below LOW is hypoglycaemia, above HIGH hyper.
LOW_MG_DL = 70.0
HIGH_MG_DL = 180.0

# Slot width of the device grid and the forecast horizon in slots.
GRID_STEP_MINUTES = 5
HORIZON_STEPS = 6
SEQ_LEN = 12

# The forecaster's published error band in mg/dL (a fixed figure, not an interval).
FORECAST_BAND_MG_DL = 4.97


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder for tables, models and stream progress that later applications read too.

    It is named by FOLDER_SETTING, else by ``spark.checkpoint.dir``.  Where only the context has a
    checkpoint folder, it is that folder without the part that Spark adds for each application.
    """
    path = spark.conf.get(FOLDER_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = current.get().rstrip("/").rpartition("/")[0] if current.isDefined() else None
    if not path:
        raise RuntimeError("no shared folder is set; name one in spark.checkpoint.dir")
    return path.rstrip("/")


def data_key(data_dir: str) -> str:
    """A short stable key for a data folder, used to keep outputs of different inputs apart."""
    norm = data_dir.rstrip("/") if ":" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder under the workspace for outputs derived from ``data_dir``."""
    return "/".join([workspace_dir(spark), "glucose_engine", data_key(data_dir), *parts])
