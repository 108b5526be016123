"""The diary as a data set for research, without what tells who its users are."""

from __future__ import annotations

import secrets
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucose_engine.settings import job_dir
from glucose_engine.sources.tables import read_table

#: The time and the measures that leave each log.
LOGS = {
    "readings": ("ts", ["glucose"]),
    "meals": ("ts", ["carbs"]),
    "exercise_log": ("ts", ["minutes", "intensity", "steps"]),
    "sleep_log": ("start_ts", ["total_minutes"]),
}
MEASURES = [name for _, names in LOGS.values() for name in names]


def build_research_export(logs: dict[str, DataFrame], profiles: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """One row per log row, under a ``participant`` that only the holder of ``secret`` can link to a user.

    Days count from the user's first entry in any log.  Age band and condition are left out for users who
    share both with fewer than ``k`` users (themselves included) that have log rows.
    """
    rows = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [logs[log].select("user_id", F.lit(log).alias("log"), F.col(time).alias("at"), *names) for log, (time, names) in LOGS.items()],
    )
    users = rows.groupBy("user_id").agg(F.min(F.to_date("at")).alias("first_day"))
    traits = profiles.select("user_id", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"), "condition")
    known = users.join(traits, "user_id")
    common = known.groupBy("age_band", "condition").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k).select(
        F.col("age_band").alias("band"), F.col("condition").alias("cond")
    )
    shown = known.join(common, F.col("age_band").eqNullSafe(F.col("band")) & F.col("condition").eqNullSafe(F.col("cond")), "left_semi")
    people = users.join(shown.select("user_id", "age_band", "condition"), "user_id", "left")
    return rows.join(people, "user_id").select(
        F.sha2(F.concat(F.lit(secret), F.col("user_id").cast("string")), 256).alias("participant"),
        "log",
        F.date_diff(F.to_date("at"), "first_day").alias("day"),
        (F.hour("at") * 60 + F.minute("at")).alias("minute_of_day"),
        *MEASURES,
        "age_band",
        "condition",
    )


def research_export(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Write the export as a table of its own and return it.

    Its secret is drawn for this run and kept nowhere.  Rows are ordered by their content, since the order
    of the logs would tell users apart.
    """
    logs = {name: read_table(spark, data_dir, name) for name in LOGS}
    export = build_research_export(logs, read_table(spark, data_dir, "profiles"), secrets.token_hex(32), k)
    path = f"{job_dir(spark, data_dir, 'research_export')}-{uuid.uuid4().hex}"
    # months of a participant, so that a very long diary is written by several tasks
    pieces = export.repartition("participant", F.floor(F.col("day") / 30))
    pieces.sortWithinPartitions("participant", "day", "minute_of_day", "log", *MEASURES).write.parquet(path)
    return spark.read.schema(export.schema).parquet(path)
