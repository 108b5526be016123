import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from glucose_engine.plans import reports
from glucose_engine.sources.tables import read_table
from glucose_engine.streaming import diary
from glucose_engine.streaming import reports as streams


def _split_table(spark, src_dir, name, order, parts):
    """Write ``name`` as ``parts`` files in ``order`` (one micro-batch each); returns the folder and files."""
    out = tempfile.mkdtemp(prefix="ge-stream-src-")
    df = read_table(spark, src_dir, name).orderBy(order)
    staged = tempfile.mkdtemp(prefix="ge-stream-stage-")
    df.repartitionByRange(parts, order).write.mode("overwrite").parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return out, staged, files


def test_recent_series_stream_equals_batch_across_restart(spark, sf001):
    src, staged, files = _split_table(spark, sf001, "readings", "reading_id", 3)
    table = os.path.join(src, "readings.parquet")
    os.makedirs(table)
    work = tempfile.mkdtemp(prefix="ge-stream-work-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    os.link(os.path.join(staged, files[0]), os.path.join(table, files[0]))
    streams.run_recent_series_stream(spark, src, out, ckpt)
    for f in files[1:]:
        os.link(os.path.join(staged, f), os.path.join(table, f))
    streams.run_recent_series_stream(spark, src, out, ckpt)
    got = streams.final_recent_series(spark, out)
    want = reports.recent_series(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("run", [diary.stream_diary_ingest, diary.stream_score_on_arrival, streams.stream_recent_series, streams.stream_activity_summary])
def test_streams_read_part_files_from_any_path(spark, sf001, scratch, run):
    for name in ("app_users", "readings", "meals", "exercise_log", "sleep_log", "diary_entries", "device_events"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(2).write.parquet(f"{scratch}/{name}.parquet")
    from_file, from_url = run(spark, sf001), run(spark, f"file:{scratch}")
    key = from_file.columns[0]
    assert from_file.count() and same_keys(from_file, from_url, key)
    assert same_keys(from_url, run(spark, f"file:{scratch}"), key)  # goes on from its checkpoint


def same_keys(a, b, key):
    return sorted(r[0] for r in a.select(key).collect()) == sorted(r[0] for r in b.select(key).collect())


def test_recent_rows_are_all_that_windows_need(spark):
    noon = dt.datetime(2025, 3, 1, 12)
    at = lambda hours: noon + dt.timedelta(hours=hours)
    rows = [("readings", user, i, at(i), None, None) for user, n in ((1, 15), (2, 11)) for i in range(n)]
    # user 1's window begins at hour 3; user 2 has no full window yet, so everything stays
    for user in (1, 2):
        rows += [("meals", user, None, at(h), None, None) for h in (-4, -3, 2, 9000)]
        rows += [("sleep_log", user, None, None, at(-9), at(end)) for end in (2, 3)]
    frame = spark.createDataFrame(rows, "log string, user_id long, reading_id long, ts timestamp_ntz, start_ts timestamp_ntz, end_ts timestamp_ntz")
    kept = diary.recent_rows(frame)
    assert sorted(r.reading_id for r in kept.where("user_id = 1 and log = 'readings'").collect()) == list(range(3, 15))
    assert {(r.log, r.ts or r.end_ts) for r in kept.where("user_id = 1 and log <> 'readings'").collect()} == {
        ("meals", at(-3)), ("meals", at(2)), ("meals", at(9000)), ("sleep_log", at(3)),
    }
    assert kept.where("user_id = 2").count() == 11 + 6


def test_activity_stream_equals_batch_without_late_rows(spark, sf001):
    as_of = dt.datetime(2025, 3, 25)
    work = tempfile.mkdtemp(prefix="ge-stream-act-")
    streams.run_activity_stream(spark, sf001, f"{work}/out", f"{work}/ckpt", as_of, "3650 days")
    got = streams.final_activity(spark, f"{work}/out", as_of)
    lo, hi = F.lit(as_of - dt.timedelta(days=1)).cast("timestamp_ntz"), F.lit(as_of).cast("timestamp_ntz")
    m = read_table(spark, sf001, "meals").where((F.col("ts") >= lo) & (F.col("ts") < hi))
    e = read_table(spark, sf001, "exercise_log").where((F.col("ts") >= lo) & (F.col("ts") < hi))
    s = read_table(spark, sf001, "sleep_log").where((F.col("start_ts") >= lo) & (F.col("start_ts") < hi))
    active = m.select("user_id").union(e.select("user_id")).union(s.select("user_id")).distinct()
    want = reports.build_activity_summary(active, m, e, s, as_of)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
