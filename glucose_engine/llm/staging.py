"""Intermediate tables on shared storage.

An operator that needs the same derived rows twice writes them once and reads
them back.  That cuts the lineage, survives the loss of an executor, and keeps
generated row ids the same for every later use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where the setting is missing, a session on one machine gets a temporary
    folder; a session on a cluster is an error, since its machines share none.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        folder = current.get() if current.isDefined() else None
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all machines share")
        folder = tempfile.mkdtemp(prefix="corpus-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def stage(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` as Parquet below the shared folder and return it as read back."""
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/staged/{label}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def fresh_name(frame: DataFrame, base: str) -> str:
    """A column name that ``frame`` does not use yet (names differ by more than case)."""
    taken = {name.lower() for name in frame.columns}
    while base.lower() in taken:
        base += "_"
    return base


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
