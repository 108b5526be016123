"""Stream sources, batch-id sinks and latest-version reads shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucose_engine import schemas
from glucose_engine.sources.tables import is_folder, read_if_present


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over table ``name`` of ``source_dir``, files taken in name order.

    ``<name>.parquet`` may be one file (streamed from its folder with a name
    filter) or a folder of part files.  ``max_files`` bounds the files of one
    micro-batch; by default Spark decides.
    """
    schema = schemas.TABLES[name]
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def batch_writer(path: str):
    """A foreachBatch function writing batch ``id`` to ``path/batch_id=<id>`` (overwrite: replays are idempotent)."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """All batches written below ``path``; None before the first one."""
    return read_if_present(spark, path)


def latest_version(df: DataFrame, keys: list[str], version: str = "batch_id") -> DataFrame:
    """Rows of the highest version per key."""
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("__v", F.row_number().over(w)).where(F.col("__v") == 1).drop("__v")


def run_available(query_builder, checkpoint: str, name: str):
    """Start a stream with an availableNow trigger and wait until all present input is processed."""
    q = query_builder.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start()
    q.awaitTermination()
    exc = q.exception()
    if exc is not None:
        raise RuntimeError(f"stream {name} failed: {exc}")
    return q
