"""Typed access to the tables of a data folder.

A data folder holds one Parquet dataset per table (``<name>.parquet``).  Tables
are read lazily and cast to the declared schema by name, so Catalyst still
prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucose_engine import schemas
from glucose_engine.settings import workspace_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _located(spark: SparkSession, path: str) -> tuple:
    """The path and the file system that Spark finds for it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def path_exists(spark: SparkSession, path: str) -> bool:
    target, files = _located(spark, path)
    return files.exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, on any storage that Spark reads."""
    target, files = _located(spark, path)
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet files at ``path``; None if nothing was written there yet.  Other failures are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


@contextmanager
def read_in_pieces(spark: SparkSession, size: int) -> Iterator[None]:
    """Files that are read in this block go to tasks in pieces of at most ``size`` bytes, or smaller ones if the session says so."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(size, spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes())))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def written_once(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` as stored on shared storage, for plans that read it several times."""
    spark = frame.sparkSession
    path = f"{workspace_dir(spark)}/glucose_engine/stored/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared column types."""
    path = table_path(data_dir, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"table {name!r} not found at {path}")
    df = spark.read.parquet(path)
    schema = schemas.TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
