"""Streams that keep the chart series and the 24-hour activity totals current."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from glucose_engine.functions.timecols import ntz
from glucose_engine.plans.reports import build_recent_series
from glucose_engine.settings import DEFAULT_AS_OF, job_dir
from glucose_engine.streaming.common import batch_writer, latest_version, read_batches, run_available, stream_table

SERIES_POINTS = 10

_STATE_SCHEMA = "ts array<timestamp_ntz>, reading_id array<bigint>, glucose array<double>, version bigint"
_OUT_SCHEMA = "user_id bigint, version bigint, reading_id bigint, ts timestamp_ntz, glucose double"


def _keep_newest(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Per user: merge new readings into the stored ten newest (by ts, then id) and emit them."""
    if state.exists:
        ts, ids, g, version = state.get
        held = pd.DataFrame({"ts": list(ts), "reading_id": list(ids), "glucose": list(g)})
    else:
        held, version = pd.DataFrame({"ts": [], "reading_id": [], "glucose": []}), 0
    top = held
    for batch in batches:
        new = batch[["ts", "reading_id", "glucose"]]
        top = pd.concat([top, new], ignore_index=True) if len(top) else new
        top = top.assign(ts=pd.to_datetime(top["ts"])).sort_values(["ts", "reading_id"], ascending=False).head(SERIES_POINTS)
    version = int(version) + 1
    glucose = [None if pd.isna(x) else float(x) for x in top["glucose"]]
    state.update(([t.to_pydatetime() for t in top["ts"]], [int(i) for i in top["reading_id"]], glucose, version))
    yield pd.DataFrame(
        {
            "user_id": [int(key[0])] * len(top),
            "version": [version] * len(top),
            "reading_id": top["reading_id"].astype("int64").tolist(),
            "ts": top["ts"].tolist(),
            "glucose": glucose,
        }
    )


def run_recent_series_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str) -> None:
    readings = stream_table(spark, source_dir, "readings").select("user_id", "reading_id", "ts", "glucose")
    held = readings.groupBy("user_id").applyInPandasWithState(
        _keep_newest, _OUT_SCHEMA, _STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    run_available(held.writeStream.outputMode("update").foreachBatch(batch_writer(out_dir)), checkpoint, "recent_series")


def final_recent_series(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, out_dir)
    if rows is None:
        return build_recent_series(spark.createDataFrame([], "user_id bigint, reading_id bigint, ts timestamp_ntz, glucose double"))
    newest = rows.join(
        rows.groupBy("user_id").agg(F.max("version").alias("version")), ["user_id", "version"]
    ).select("user_id", "reading_id", "ts", "glucose")
    return build_recent_series(newest)


def stream_recent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each user's ten newest readings in streaming state; the chart series after the last batch."""
    base = job_dir(spark, data_dir, "streams", "recent_series")
    run_recent_series_stream(spark, data_dir, f"{base}/out", f"{base}/checkpoint")
    return final_recent_series(spark, f"{base}/out")


# ---------------------------------------------------------------- 24-hour activity

BUCKET = "5 minutes"


def _activity_events(spark: SparkSession, source_dir: str, as_of: dt.datetime, lateness: str) -> DataFrame:
    """The three logs as one event stream, each watermarked on its own event time before the union."""
    before = ntz(as_of)
    nd, nl = F.lit(None).cast("double"), F.lit(None).cast("long")

    def shape(name: str, ts: str, **cols) -> DataFrame:
        base = {"carbs": nd, "minutes": nl, "intensity": nl, "steps": nl, "sleep": nl}
        base.update(cols)
        s = stream_table(spark, source_dir, name)
        s = s.where(F.col(ts).isNotNull() & (F.col(ts) < before))
        s = s.select("user_id", F.col(ts).cast("timestamp").alias("et"), *[c.alias(k) for k, c in base.items()])
        return s.withWatermark("et", lateness)

    meals = shape("meals", "ts", carbs=F.col("carbs"))
    ex = shape(
        "exercise_log", "ts", minutes=F.col("minutes").cast("long"), intensity=F.col("intensity").cast("long"),
        steps=F.col("steps").cast("long"),
    )
    sl = shape("sleep_log", "start_ts", sleep=F.col("total_minutes").cast("long"))
    return meals.unionByName(ex).unionByName(sl)


def run_activity_stream(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, as_of: dt.datetime, lateness: str
) -> None:
    ev = _activity_events(spark, source_dir, as_of, lateness)
    buckets = ev.groupBy("user_id", F.window("et", BUCKET)).agg(
        F.sum("carbs").alias("carbs"),
        F.sum("minutes").alias("minutes"),
        F.sum("intensity").alias("intensity_sum"),
        F.count("intensity").alias("intensity_n"),
        F.sum("steps").alias("steps"),
        F.sum("sleep").alias("sleep"),
        F.count(F.lit(1)).alias("rows"),
    ).select(
        "user_id", F.col("window.start").cast("timestamp_ntz").alias("bucket"), "carbs", "minutes", "intensity_sum",
        "intensity_n", "steps", "sleep", "rows",
    )
    run_available(buckets.writeStream.outputMode("update").foreachBatch(batch_writer(out_dir)), checkpoint, "activity")


def final_activity(spark: SparkSession, out_dir: str, as_of: dt.datetime) -> DataFrame:
    """Totals per user over the buckets in [as_of - 1 day, as_of), from each bucket's latest version."""
    rows = read_batches(spark, out_dir)
    if rows is None:
        return spark.createDataFrame(
            [], "user_id bigint, total_carb double, total_ex_minutes double, avg_intensity double, "
            "total_steps bigint, total_sleep double"
        )
    cur = latest_version(rows, ["user_id", "bucket"]).where(
        (F.col("bucket") >= ntz(as_of - dt.timedelta(days=1))) & (F.col("bucket") < ntz(as_of))
    )
    agg = cur.groupBy("user_id").agg(
        F.sum("carbs").alias("c"), F.sum("minutes").alias("m"), F.sum("intensity_sum").alias("isum"),
        F.sum("intensity_n").alias("in"), F.sum("steps").alias("s"), F.sum("sleep").alias("sl"),
        F.sum("rows").alias("rows"),
    ).where(F.col("rows") > 0)
    return agg.select(
        "user_id",
        F.coalesce(F.col("c"), F.lit(0.0)).cast("double").alias("total_carb"),
        F.coalesce(F.col("m"), F.lit(0)).cast("double").alias("total_ex_minutes"),
        F.coalesce(F.try_divide(F.col("isum"), F.col("in")).cast("long"), F.lit(0)).cast("double").alias("avg_intensity"),
        F.coalesce(F.col("s"), F.lit(0)).cast("long").alias("total_steps"),
        F.coalesce(F.col("sl"), F.lit(0)).cast("double").alias("total_sleep"),
    )


def stream_activity_summary(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, lateness: str = "24 hours"
) -> DataFrame:
    """Keep 5-minute activity buckets in streaming state; the 24-hour totals before ``as_of`` at the end."""
    base = job_dir(spark, data_dir, "streams", "activity_" + as_of.strftime("%Y%m%d%H%M"))
    run_activity_stream(spark, data_dir, f"{base}/out", f"{base}/checkpoint", as_of, lateness)
    return final_activity(spark, f"{base}/out", as_of)
