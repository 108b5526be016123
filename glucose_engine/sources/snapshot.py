"""Snapshot of the app's six diary tables into typed, partitioned tables.

The app keeps its diary in a relational database.  ``read_database_table``
reads one table over JDBC in parallel slices of the user id; the snapshot
writes each table with the declared schema, the logs partitioned by the day of
their time column so range reports prune whole days, and rows clustered by
user within a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucose_engine import schemas
from glucose_engine.settings import job_dir
from glucose_engine.sources.tables import read_table, table_path

DIARY_TABLES = ["app_users", "profiles", "readings", "meals", "exercise_log", "sleep_log"]
# The log tables and the time column their day partition comes from.
DAY_COLUMN = {"readings": "ts", "meals": "ts", "exercise_log": "ts", "sleep_log": "start_ts"}


def read_database_table(
    spark: SparkSession, url: str, table: str, properties: dict, key: str = "user_id", partitions: int = 64
) -> DataFrame:
    """One database table read in ``partitions`` parallel slices of ``key``, typed by name."""
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=properties)
        .first()
    )
    lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
    df = spark.read.jdbc(
        url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1, numPartitions=partitions,
        properties=properties,
    )
    schema = schemas.TABLES[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_snapshot(df: DataFrame, name: str, path: str) -> None:
    """Write one table: logs partitioned by day and clustered by user, accounts and profiles by user."""
    if name in DAY_COLUMN:
        day = F.to_date(F.col(DAY_COLUMN[name]))
        out = df.withColumn("day", day).repartitionByRange("day", "user_id").sortWithinPartitions("day", "user_id")
        out.write.mode("overwrite").partitionBy("day").parquet(path)
    else:
        df.repartitionByRange("user_id").write.mode("overwrite").parquet(path)


def snapshot_tables(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every table and return (table, rows) of what was written."""
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, df in tables.items():
        path = table_path(out_dir, name)
        write_snapshot(df, name, path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table string, rows bigint")


def diary_tables_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the six diary tables of ``data_dir`` (a folder export of the app's database)."""
    tables = {name: read_table(spark, data_dir, name) for name in DIARY_TABLES}
    return snapshot_tables(tables, job_dir(spark, data_dir, "diary_snapshot"))
