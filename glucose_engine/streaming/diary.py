"""Diary posts as a stream: exactly-once ingest into the four logs, and rescoring on arrival.

Each micro-batch is decided with the batch ingest rules against the static
account table; accepted rows are appended to ``<out>/<log>/batch_id=<id>``
with the same fresh ids the batch ingest gives (largest existing id plus the
entry id), so the appended logs equal the batch ingest whatever the batching.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucose_engine.models.training import ensure_models
from glucose_engine.operators.numbering import latest_n
from glucose_engine.plans import ingest
from glucose_engine.plans.reports import newest_first
from glucose_engine.plans.scoring import build_cohort_predictions
from glucose_engine.plans.serving import build_serving_windows
from glucose_engine.settings import SEQ_LEN, job_dir
from glucose_engine.sources.tables import read_if_present, read_table
from glucose_engine.streaming.common import latest_version, read_batches, run_available, stream_table

DECIDERS = {
    "readings": ("reading", ingest.build_ingest_readings),
    "meals": ("meal", ingest.build_ingest_meals),
    "exercise_log": ("exercise", ingest.build_ingest_exercise),
    "sleep_log": ("sleep", ingest.build_ingest_sleep),
}

# What scoring windows are made of, and how far back of a reading they look at most.
WINDOW_COLUMNS = {
    "readings": ["user_id", "reading_id", "ts", "glucose"],
    "meals": ["user_id", "ts", "carbs"],
    "exercise_log": ["user_id", "ts", "minutes", "intensity", "steps"],
    "sleep_log": ["user_id", "start_ts", "end_ts"],
}
LOOKBACK_HOURS = 6


def _log_tops(spark: SparkSession, data_dir: str) -> dict[str, int]:
    """Largest id of each base log: fixed for the life of the stream, so ids never depend on batching."""
    tops = {}
    for log, id_col in ingest.LOG_IDS.items():
        tops[log] = read_table(spark, data_dir, log).agg(F.coalesce(F.max(id_col), F.lit(0)).alias("m")).first()["m"]
    return tops


def decide_batch(batch: DataFrame, users: DataFrame, tops: dict[str, int]) -> dict[str, DataFrame]:
    """Per log: the decided rows of this batch with the new log id on accepted rows."""
    out = {}
    for log, (_, decide) in DECIDERS.items():
        decided = decide(batch, users)
        id_col = ingest.LOG_IDS[log]
        out[log] = decided.withColumn(
            id_col, F.when(~F.col("rejected"), F.lit(int(tops[log])) + F.col("entry_id"))
        )
    return out


def _ingest_sink(out_dir: str, users: DataFrame, tops: dict[str, int], score=None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Kept for the writes below, which would decide the batch again each time.
        decided = {log: df.persist() for log, df in decide_batch(batch, users, tops).items()}
        results = None
        for log, df in decided.items():
            id_col = ingest.LOG_IDS[log]
            df.where(~F.col("rejected")).select(id_col, *ingest.LOG_COLUMNS[log], "entry_id").write.mode(
                "overwrite"
            ).parquet(f"{out_dir}/{log}/batch_id={batch_id}")
            df.where(F.col("rejected")).write.mode("overwrite").parquet(f"{out_dir}/{log}_rejected/batch_id={batch_id}")
            form = F.lit(DECIDERS[log][0]).alias("form")
            part = df.select("entry_id", form, "user_id", "rejected", "reason")
            results = part if results is None else results.unionByName(part)
        results.write.mode("overwrite").parquet(f"{out_dir}/entries/batch_id={batch_id}")
        if score is not None:
            score(decided, batch_id)
        for df in decided.values():
            df.unpersist()

    return handle


def run_diary_ingest_stream(spark: SparkSession, data_dir: str, source_dir: str, out_dir: str, checkpoint: str) -> None:
    """Run the ingest stream over every entry present in ``source_dir``; resumable from ``checkpoint``."""
    users = read_table(spark, data_dir, "app_users")
    tops = _log_tops(spark, data_dir)
    entries = stream_table(spark, source_dir, "diary_entries")
    run_available(entries.writeStream.foreachBatch(_ingest_sink(out_dir, users, tops)), checkpoint, "diary_ingest")


def final_ingest_results(spark: SparkSession, out_dir: str) -> DataFrame:
    res = read_batches(spark, f"{out_dir}/entries")
    if res is None:
        return spark.createDataFrame([], "entry_id bigint, form string, user_id bigint, rejected boolean, reason string")
    return latest_version(res, ["entry_id"]).select("entry_id", "form", "user_id", "rejected", "reason")


def appended_log(spark: SparkSession, out_dir: str, log: str) -> DataFrame | None:
    df = read_batches(spark, f"{out_dir}/{log}")
    if df is None:
        return None
    return latest_version(df, ["entry_id"]).drop("batch_id", "entry_id")


def stream_diary_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every diary post of ``data_dir`` into the logs; the decision per entry after the last batch."""
    base = job_dir(spark, data_dir, "streams", "diary_ingest")
    run_diary_ingest_stream(spark, data_dir, data_dir, f"{base}/out", f"{base}/checkpoint")
    return final_ingest_results(spark, f"{base}/out")


# ---------------------------------------------------------------- rescoring on arrival


def logs_with_appends(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """The base logs plus everything the stream has appended so far."""
    logs = {}
    for log in ingest.LOG_IDS:
        base = read_table(spark, data_dir, log)
        extra = appended_log(spark, out_dir, log)
        logs[log] = base if extra is None else base.unionByName(extra.select(*base.columns))
    return logs


def recent_rows(rows: DataFrame) -> DataFrame:
    """The rows that scoring windows can still need, of rows of all logs with their ``log``.

    These are each user's newest readings, as many as a window has, and what lasted until the lookback of the oldest
    of them.  Later entries only move a window forward, so a row that is left out here is never missed.
    """
    newest = latest_n(rows.where("log = 'readings'"), ["user_id"], newest_first(), SEQ_LEN).drop("rank")
    since = newest.groupBy("user_id").agg(F.when(F.count(F.lit(1)) == SEQ_LEN, F.min("ts")).alias("since"))
    until = F.coalesce("end_ts", F.timestamp_add("HOUR", F.lit(LOOKBACK_HOURS), F.col("ts")))
    others = rows.where("log <> 'readings'").join(since, "user_id", "left").where(F.col("since").isNull() | (until >= F.col("since")))
    return newest.unionByName(others.select(*newest.columns))


def _in_one_table(logs: dict[str, DataFrame]) -> DataFrame:
    parts = [df.select(F.lit(log).alias("log"), *WINDOW_COLUMNS[log]) for log, df in logs.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def update_recent(spark: SparkSession, data_dir: str, out_dir: str, decided: dict[str, DataFrame], batch_id: int) -> dict[str, DataFrame]:
    """The recent rows of every log after this batch, made from those after the one before and the batch's own entries.

    Two folders take turns, so a batch that is repeated finds what it started from.  Only a first batch reads the logs.
    """
    before = read_if_present(spark, f"{out_dir}/recent_{(batch_id - 1) % 2}") if batch_id else None
    if before is None:
        rows = _in_one_table(logs_with_appends(spark, data_dir, out_dir))
    else:
        rows = before.unionByName(_in_one_table({log: df.where(~F.col("rejected")) for log, df in decided.items()}))
    path = f"{out_dir}/recent_{batch_id % 2}"
    recent_rows(rows).write.mode("overwrite").parquet(path)
    recent = spark.read.schema(rows.schema).parquet(path)
    return {log: recent.where(F.col("log") == log).select(*columns) for log, columns in WINDOW_COLUMNS.items()}


def stream_score_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each user with an accepted entry after every batch; the latest score per user at the end."""
    base = job_dir(spark, data_dir, "streams", "score_on_arrival")
    out_dir, checkpoint = f"{base}/out", f"{base}/checkpoint"
    root = ensure_models(spark, data_dir)
    users = read_table(spark, data_dir, "app_users")
    tops = _log_tops(spark, data_dir)

    def score(decided: dict[str, DataFrame], batch_id: int) -> None:
        touched = None
        for df in decided.values():
            part = df.where(~F.col("rejected")).select("user_id", "entry_id")
            touched = part if touched is None else touched.unionByName(part)
        touched = touched.groupBy("user_id").agg(F.max("entry_id").alias("batch_last_entry"))
        logs = update_recent(spark, data_dir, out_dir, decided, batch_id)
        readings = logs["readings"].join(touched.select("user_id"), "user_id", "left_semi")
        windows = build_serving_windows(readings, logs["meals"], logs["exercise_log"], logs["sleep_log"])
        preds = build_cohort_predictions(spark, root, windows)
        preds.join(touched, "user_id").write.mode("overwrite").parquet(f"{out_dir}/scores/batch_id={batch_id}")

    entries = stream_table(spark, data_dir, "diary_entries")
    run_available(
        entries.writeStream.foreachBatch(_ingest_sink(out_dir, users, tops, score)), checkpoint, "score_on_arrival"
    )
    scores = read_batches(spark, f"{out_dir}/scores")
    cols = [
        "prediction", "lower", "upper", "current", "delta", "trend", "risk_class", "p_hypo", "p_normal", "p_hyper",
        "risk_score",
    ]
    if scores is None:
        return spark.createDataFrame(
            [], "user_id bigint, last_entry_id bigint, prediction double, lower double, upper double, current double, "
            "delta double, trend string, risk_class int, p_hypo double, p_normal double, p_hyper double, "
            "risk_score double",
        )
    last_entry = scores.groupBy("user_id").agg(F.max("batch_last_entry").alias("last_entry_id"))
    return latest_version(scores, ["user_id"]).join(last_entry, "user_id").select("user_id", "last_entry_id", *cols)
