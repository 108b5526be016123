"""Diary reports for every user at once.

Each report has a DataFrame-level builder (``build_*``) that takes the input
tables and explicit parameters, and a job function that reads a data folder.
Reports take an explicit ``as_of`` instead of reading the clock.  Where a report
has a fixed answer, a DuckDB statement with the same meaning sits beside it as
``*_SQL`` so tests can compare the two engines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucose_engine.functions import formatting, labels
from glucose_engine.functions.timecols import ntz
from glucose_engine.operators.numbering import latest_n, number_rows
from glucose_engine.operators.ranges import range_aggs
from glucose_engine.settings import DEFAULT_AS_OF
from glucose_engine.sources.tables import read_table

PERIOD_CHOICES = (7, 15, 30, 90)
LIST_PERIOD_CHOICES = (15, 30, 90)


def effective_days(days: int | None, choices: tuple[int, ...], default: int) -> int:
    """``days`` when it is one of ``choices``, else ``default``."""
    try:
        d = int(days) if days is not None else default
    except (TypeError, ValueError):
        return default
    return d if d in choices else default


def newest_first(ts: str = "ts", row_id: str = "reading_id") -> list[Column]:
    return [F.col(ts).desc(), F.col(row_id).desc()]


# ---------------------------------------------------------------- period report


def build_period_report(readings: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Time in range for ``[as_of - d, as_of)`` against the ``d`` days before, per user.

    One range scan of both periods and one aggregate per user; users with no
    current value get no row.
    """
    d = effective_days(days, PERIOD_CHOICES, 7)
    cur_start = as_of - dt.timedelta(days=d)
    prev_start = as_of - dt.timedelta(days=2 * d)
    g = F.col("glucose")
    is_cur = F.col("ts") >= ntz(cur_start)
    cur_g = F.when(is_cur, g)
    prev_g = F.when(~is_cur, g)
    agg = (
        readings.where((F.col("ts") >= ntz(prev_start)) & (F.col("ts") < ntz(as_of)) & g.isNotNull())
        .groupBy("user_id")
        .agg(*range_aggs(cur_g, prefix="cur_"), F.avg(prev_g).alias("prev_avg_glucose"))
        .where(F.col("cur_n") > 0)
    )
    delta = F.col("cur_mean_glucose") - F.col("prev_avg_glucose")
    return agg.select(
        "user_id",
        F.lit(d).cast("int").alias("period_days"),
        F.col("cur_n").alias("count"),
        F.col("cur_mean_glucose").alias("avg_glucose"),
        F.col("cur_below_pct").alias("hypo_pct"),
        F.col("cur_in_pct").alias("inrange_pct"),
        F.col("cur_above_pct").alias("hyper_pct"),
        "prev_avg_glucose",
        delta.alias("delta_avg"),
        F.coalesce(labels.change_direction(delta), F.lit("none")).alias("delta_direction"),
    )


PERIOD_REPORT_SQL = """
WITH p AS (
  SELECT user_id, glucose,
         ts >= TIMESTAMP '2025-03-18 00:00:00' AS cur
  FROM readings
  WHERE ts >= TIMESTAMP '2025-03-11 00:00:00' AND ts < TIMESTAMP '2025-03-25 00:00:00'
    AND glucose IS NOT NULL
), a AS (
  SELECT user_id,
         count(*) FILTER (WHERE cur) AS n,
         avg(glucose) FILTER (WHERE cur) AS avg_glucose,
         count(*) FILTER (WHERE cur AND glucose < 70) * 100.0 / count(*) FILTER (WHERE cur) AS hypo_pct,
         count(*) FILTER (WHERE cur AND glucose >= 70 AND glucose <= 180) * 100.0
           / count(*) FILTER (WHERE cur) AS inrange_pct,
         count(*) FILTER (WHERE cur AND glucose > 180) * 100.0 / count(*) FILTER (WHERE cur) AS hyper_pct,
         avg(glucose) FILTER (WHERE NOT cur) AS prev_avg_glucose
  FROM p GROUP BY user_id HAVING count(*) FILTER (WHERE cur) > 0
)
SELECT user_id, 7 AS period_days, n AS count, avg_glucose, hypo_pct, inrange_pct, hyper_pct,
       prev_avg_glucose, avg_glucose - prev_avg_glucose AS delta_avg,
       CASE WHEN prev_avg_glucose IS NULL THEN 'none'
            WHEN avg_glucose - prev_avg_glucose > 5 THEN 'up'
            WHEN avg_glucose - prev_avg_glucose < -5 THEN 'down' ELSE 'same' END AS delta_direction
FROM a
"""


def period_report(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """The period report over the readings of ``data_dir``."""
    return build_period_report(read_table(spark, data_dir, "readings"), as_of, days)


def write_json_documents(df: DataFrame, path: str) -> None:
    """Write one JSON document per row (JSON Lines), replacing ``path``."""
    df.write.mode("overwrite").json(path)


# ---------------------------------------------------------------- time in range


def build_time_in_range(readings: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Count, mean and range shares per user over ``[start, end)``."""
    return (
        readings.where((F.col("ts") >= ntz(start)) & (F.col("ts") < ntz(end)) & F.col("glucose").isNotNull())
        .groupBy("user_id")
        .agg(*range_aggs("glucose"))
    )


TIME_IN_RANGE_SQL = """
SELECT user_id, count(*) AS n, avg(glucose) AS mean_glucose,
       count(*) FILTER (WHERE glucose < 70) * 100.0 / count(*) AS below_pct,
       count(*) FILTER (WHERE glucose >= 70 AND glucose <= 180) * 100.0 / count(*) AS in_pct,
       count(*) FILTER (WHERE glucose > 180) * 100.0 / count(*) AS above_pct
FROM readings
WHERE ts >= TIMESTAMP '2025-02-23 00:00:00' AND ts < TIMESTAMP '2025-03-25 00:00:00' AND glucose IS NOT NULL
GROUP BY user_id
"""


def time_in_range(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = dt.datetime(2025, 2, 23),
    end: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    return build_time_in_range(read_table(spark, data_dir, "readings"), start, end)


def build_daily_time_in_range(readings: DataFrame) -> DataFrame:
    """Range statistics per user and wall-clock day over the whole history."""
    return (
        readings.where(F.col("glucose").isNotNull())
        .groupBy("user_id", F.to_date("ts").alias("day"))
        .agg(*range_aggs("glucose"))
    )


DAILY_TIME_IN_RANGE_SQL = """
SELECT user_id, CAST(ts AS DATE) AS day, count(*) AS n, avg(glucose) AS mean_glucose,
       count(*) FILTER (WHERE glucose < 70) * 100.0 / count(*) AS below_pct,
       count(*) FILTER (WHERE glucose >= 70 AND glucose <= 180) * 100.0 / count(*) AS in_pct,
       count(*) FILTER (WHERE glucose > 180) * 100.0 / count(*) AS above_pct
FROM readings WHERE glucose IS NOT NULL
GROUP BY user_id, CAST(ts AS DATE)
"""


def daily_time_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_daily_time_in_range(read_table(spark, data_dir, "readings"))


def build_condition_time_in_range(
    readings: DataFrame, profiles: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Range statistics per diagnosed condition, weighted by reading.

    Readings are reduced to one partial row per user before meeting the
    profiles, so the join sees users, not readings.
    """
    g = F.col("glucose")
    per_user = (
        readings.where(
            (F.col("ts") >= ntz(as_of - dt.timedelta(days=days))) & (F.col("ts") < ntz(as_of)) & g.isNotNull()
        )
        .groupBy("user_id")
        .agg(
            F.count(g).alias("n"),
            F.sum(g).alias("sum_g"),
            F.count_if(g < 70).alias("below"),
            F.count_if((g >= 70) & (g <= 180)).alias("inside"),
            F.count_if(g > 180).alias("above"),
        )
    )
    cond = profiles.select("user_id", "condition")
    out = (
        per_user.join(cond, "user_id", "left")
        .groupBy("condition")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("n").alias("n"),
            F.sum("sum_g").alias("sum_g"),
            F.sum("below").alias("below"),
            F.sum("inside").alias("inside"),
            F.sum("above").alias("above"),
        )
    )
    return out.select(
        "condition",
        "users",
        "n",
        (F.col("sum_g") / F.col("n")).alias("mean_glucose"),
        (F.col("below") * F.lit(100.0) / F.col("n")).alias("below_pct"),
        (F.col("inside") * F.lit(100.0) / F.col("n")).alias("in_pct"),
        (F.col("above") * F.lit(100.0) / F.col("n")).alias("above_pct"),
    )


CONDITION_TIME_IN_RANGE_SQL = """
SELECT p.condition, count(DISTINCT r.user_id) AS users, count(*) AS n, avg(r.glucose) AS mean_glucose,
       count(*) FILTER (WHERE r.glucose < 70) * 100.0 / count(*) AS below_pct,
       count(*) FILTER (WHERE r.glucose >= 70 AND r.glucose <= 180) * 100.0 / count(*) AS in_pct,
       count(*) FILTER (WHERE r.glucose > 180) * 100.0 / count(*) AS above_pct
FROM readings r LEFT JOIN profiles p ON p.user_id = r.user_id
WHERE r.ts >= TIMESTAMP '2025-02-23 00:00:00' AND r.ts < TIMESTAMP '2025-03-25 00:00:00'
  AND r.glucose IS NOT NULL
GROUP BY p.condition
"""


def condition_time_in_range(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    return build_condition_time_in_range(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "profiles"), as_of, days
    )


# ---------------------------------------------------------------- activity


def build_activity_summary(
    users: DataFrame, meals: DataFrame, exercise: DataFrame, sleep: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The five 24-hour activity figures for every account, zeros included.

    Rows at or after ``as_of - 1 day`` count with no upper bound.  Each log is
    aggregated per user first; the account table then meets three small
    per-user results on the same key.
    """
    cutoff = ntz(as_of - dt.timedelta(days=1))
    carbs = meals.where(F.col("ts") >= cutoff).groupBy("user_id").agg(F.sum("carbs").alias("total_carb"))
    ex = (
        exercise.where(F.col("ts") >= cutoff)
        .groupBy("user_id")
        .agg(
            F.sum("minutes").alias("total_ex_minutes"),
            F.avg("intensity").alias("mean_intensity"),
            F.sum("steps").alias("total_steps"),
        )
    )
    sl = sleep.where(F.col("start_ts") >= cutoff).groupBy("user_id").agg(F.sum("total_minutes").alias("total_sleep"))
    joined = users.select("user_id").join(carbs, "user_id", "left").join(ex, "user_id", "left").join(sl, "user_id", "left")
    return joined.select(
        "user_id",
        F.coalesce(F.col("total_carb"), F.lit(0.0)).cast("double").alias("total_carb"),
        F.coalesce(F.col("total_ex_minutes"), F.lit(0)).cast("double").alias("total_ex_minutes"),
        # integer mean truncated toward zero, as the diary's integer column averages
        F.coalesce(F.col("mean_intensity").cast("long"), F.lit(0)).cast("double").alias("avg_intensity"),
        F.coalesce(F.col("total_steps"), F.lit(0)).cast("long").alias("total_steps"),
        F.coalesce(F.col("total_sleep"), F.lit(0)).cast("double").alias("total_sleep"),
    )


ACTIVITY_SUMMARY_SQL = """
WITH m AS (SELECT user_id, sum(carbs) AS c FROM meals WHERE ts >= TIMESTAMP '2025-03-24 00:00:00' GROUP BY user_id),
e AS (SELECT user_id, sum(minutes) AS mi, trunc(avg(intensity)) AS it, sum(steps) AS st
      FROM exercise_log WHERE ts >= TIMESTAMP '2025-03-24 00:00:00' GROUP BY user_id),
s AS (SELECT user_id, sum(total_minutes) AS sm FROM sleep_log
      WHERE start_ts >= TIMESTAMP '2025-03-24 00:00:00' GROUP BY user_id)
SELECT u.user_id, coalesce(m.c, 0)::DOUBLE AS total_carb, coalesce(e.mi, 0)::DOUBLE AS total_ex_minutes,
       coalesce(e.it, 0)::DOUBLE AS avg_intensity, coalesce(e.st, 0)::BIGINT AS total_steps,
       coalesce(s.sm, 0)::DOUBLE AS total_sleep
FROM app_users u LEFT JOIN m USING (user_id) LEFT JOIN e USING (user_id) LEFT JOIN s USING (user_id)
"""


def activity_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return build_activity_summary(
        read_table(spark, data_dir, "app_users"),
        read_table(spark, data_dir, "meals"),
        read_table(spark, data_dir, "exercise_log"),
        read_table(spark, data_dir, "sleep_log"),
        as_of,
    )


def build_daily_diary_totals(
    readings: DataFrame, meals: DataFrame, exercise: DataFrame, sleep: DataFrame
) -> DataFrame:
    """The diary per user and wall-clock day: the four logs in one row.

    The logs are projected to one shape and unioned, so a single aggregate (one
    shuffle, with map-side partial sums) builds every day.
    """
    nul_d = F.lit(None).cast("double")
    nul_l = F.lit(None).cast("long")

    def shape(df: DataFrame, ts: str, **cols: Column) -> DataFrame:
        base = {
            "is_reading": F.lit(0),
            "glucose": nul_d,
            "is_meal": F.lit(0),
            "carbs": nul_d,
            "minutes": nul_l,
            "steps": nul_l,
            "sleep_minutes": nul_l,
        }
        base.update(cols)
        return df.where(F.col(ts).isNotNull()).select(
            "user_id", F.to_date(ts).alias("day"), *[c.alias(k) for k, c in base.items()]
        )

    rows = (
        shape(readings, "ts", is_reading=F.lit(1), glucose=F.col("glucose"))
        .unionByName(shape(meals, "ts", is_meal=F.lit(1), carbs=F.col("carbs")))
        .unionByName(
            shape(exercise, "ts", minutes=F.col("minutes").cast("long"), steps=F.col("steps").cast("long"))
        )
        .unionByName(shape(sleep, "start_ts", sleep_minutes=F.col("total_minutes").cast("long")))
    )
    return rows.groupBy("user_id", "day").agg(
        F.sum("is_reading").cast("long").alias("readings"),
        F.avg("glucose").alias("mean_glucose"),
        F.sum("is_meal").cast("long").alias("meals"),
        F.coalesce(F.sum("carbs"), F.lit(0.0)).alias("carbs"),
        F.coalesce(F.sum("minutes"), F.lit(0)).cast("long").alias("exercise_minutes"),
        F.coalesce(F.sum("steps"), F.lit(0)).cast("long").alias("steps"),
        F.coalesce(F.sum("sleep_minutes"), F.lit(0)).cast("long").alias("sleep_minutes"),
    )


DAILY_DIARY_TOTALS_SQL = """
WITH u AS (
  SELECT user_id, CAST(ts AS DATE) AS day, 1 AS r, glucose, 0 AS m, NULL::DOUBLE AS carbs,
         NULL::BIGINT AS mi, NULL::BIGINT AS st, NULL::BIGINT AS sl FROM readings
  UNION ALL SELECT user_id, CAST(ts AS DATE), 0, NULL, 1, carbs, NULL, NULL, NULL FROM meals
  UNION ALL SELECT user_id, CAST(ts AS DATE), 0, NULL, 0, NULL, minutes, steps, NULL FROM exercise_log
  UNION ALL SELECT user_id, CAST(start_ts AS DATE), 0, NULL, 0, NULL, NULL, NULL, total_minutes
            FROM sleep_log WHERE start_ts IS NOT NULL
)
SELECT user_id, day, sum(r)::BIGINT AS readings, avg(glucose) AS mean_glucose, sum(m)::BIGINT AS meals,
       coalesce(sum(carbs), 0)::DOUBLE AS carbs, coalesce(sum(mi), 0)::BIGINT AS exercise_minutes,
       coalesce(sum(st), 0)::BIGINT AS steps, coalesce(sum(sl), 0)::BIGINT AS sleep_minutes
FROM u GROUP BY user_id, day
"""


def daily_diary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_daily_diary_totals(
        read_table(spark, data_dir, "readings"),
        read_table(spark, data_dir, "meals"),
        read_table(spark, data_dir, "exercise_log"),
        read_table(spark, data_dir, "sleep_log"),
    )


# ---------------------------------------------------------------- newest readings


def build_latest_readings(readings: DataFrame, n: int = 12) -> DataFrame:
    """Each user's ``n`` newest readings (ts, then id, descending); rank 1 is the newest."""
    top = latest_n(readings.select("user_id", "reading_id", "ts", "glucose"), ["user_id"], newest_first(), n)
    return top.select("user_id", F.col("rank").cast("int").alias("rank"), "reading_id", "ts", "glucose")


LATEST_READINGS_SQL = """
SELECT user_id, rank::INTEGER AS rank, reading_id, ts, glucose FROM (
  SELECT user_id, reading_id, ts, glucose,
         row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, reading_id DESC) AS rank
  FROM readings) WHERE rank <= 12
"""


def latest_readings(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    return build_latest_readings(read_table(spark, data_dir, "readings"), n)


def build_recent_glucose_hba1c(readings: DataFrame, n: int = 30) -> DataFrame:
    """Newest value and mean of the ``n`` newest readings (nulls dropped after the cut), and HbA1c."""
    top = build_latest_readings(readings, n)
    g = F.col("glucose")
    agg = top.groupBy("user_id").agg(
        F.count(g).alias("n_values"),
        F.min_by(g, F.when(g.isNotNull(), F.col("rank"))).alias("current_glucose"),
        F.avg(g).alias("average_glucose"),
    )
    return agg.withColumn("hba1c", labels.hba1c_estimate("average_glucose"))


RECENT_GLUCOSE_HBA1C_SQL = """
WITH t AS (
  SELECT user_id, glucose, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, reading_id DESC) AS rk
  FROM readings)
SELECT user_id, count(glucose) AS n_values,
       arg_min(glucose, rk) FILTER (WHERE glucose IS NOT NULL) AS current_glucose,
       avg(glucose) AS average_glucose, (avg(glucose) + 46.7) / 28.7 AS hba1c
FROM t WHERE rk <= 30 GROUP BY user_id
"""


def recent_glucose_hba1c(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_recent_glucose_hba1c(read_table(spark, data_dir, "readings"))


def build_recent_series(readings: DataFrame, n: int = 10) -> DataFrame:
    """The chart series: the ``n`` newest readings oldest first, with summary values and axis range."""
    top = build_latest_readings(readings, n)
    pts = top.groupBy("user_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    (-F.col("rank")).alias("pos"),
                    formatting.format_chart_label("ts").alias("label"),
                    F.col("glucose").alias("value"),
                )
            )
        ).alias("pts"),
        F.min_by("glucose", F.when(F.col("glucose").isNotNull(), F.col("rank"))).alias("last_value"),
        F.avg("glucose").alias("mean_value"),
        F.min("glucose").alias("min_value"),
        F.max("glucose").alias("max_value"),
    )
    return series_columns(pts)


def series_columns(pts: DataFrame) -> DataFrame:
    """Final chart columns from ordered points and the summary values."""
    lo = F.greatest(F.lit(0.0), (F.floor((F.col("min_value") - 20.0) / 10.0) * 10).cast("double"))
    hi = (F.ceil((F.col("max_value") + 20.0) / 10.0) * 10).cast("double")
    has = F.col("min_value").isNotNull()
    return pts.select(
        "user_id",
        F.transform("pts", lambda p: p["label"]).alias("labels"),
        F.transform("pts", lambda p: p["value"]).alias("values"),
        "last_value",
        "mean_value",
        "min_value",
        "max_value",
        F.when(has, lo).otherwise(F.lit(50.0)).alias("y_low"),
        F.when(has, hi).otherwise(F.lit(300.0)).alias("y_high"),
    )


def recent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_recent_series(read_table(spark, data_dir, "readings"))


def build_last_positive_carbs(users: DataFrame, meals: DataFrame) -> DataFrame:
    """Carbs of each account's latest meal with carbs above 0 (ts, then id); 0.0 without one."""
    last = latest_n(
        meals.where(F.col("carbs") > 0).select("user_id", "ts", "meal_id", "carbs"),
        ["user_id"],
        newest_first(row_id="meal_id"),
        1,
    ).select("user_id", "carbs")
    return users.select("user_id").join(last, "user_id", "left").select(
        "user_id", F.coalesce(F.col("carbs"), F.lit(0.0)).alias("current_carbs")
    )


LAST_POSITIVE_CARBS_SQL = """
SELECT u.user_id, coalesce(m.c, 0.0) AS current_carbs
FROM app_users u LEFT JOIN (
  SELECT user_id, arg_max(carbs, (ts, meal_id)) AS c FROM meals WHERE carbs > 0 GROUP BY user_id
) m USING (user_id)
"""


def last_positive_carbs(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_last_positive_carbs(read_table(spark, data_dir, "app_users"), read_table(spark, data_dir, "meals"))


# ---------------------------------------------------------------- measurement list and exports


def build_measurement_list(readings: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Readings since ``as_of - d`` (no upper bound), numbered newest first per user.

    Numbering splits each user's rows by day, so a very active user is spread
    over many tasks (see :func:`number_rows`).
    """
    d = effective_days(days, LIST_PERIOD_CHOICES, 30)
    recent = readings.where(F.col("ts") >= ntz(as_of - dt.timedelta(days=d)))
    numbered = number_rows(
        recent, ["user_id"], newest_first(), bucket=F.to_date("ts"), bucket_descending=True
    )
    return numbered.select(
        "user_id",
        F.col("row_no").cast("int").alias("row_no"),
        "reading_id",
        formatting.format_datetime("ts").alias("datetime"),
        "glucose",
        formatting.text_or_default("drug", "").alias("drug"),
        formatting.text_or_default("note", "").alias("note"),
    )


MEASUREMENT_LIST_SQL = """
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, reading_id DESC))::INTEGER AS row_no,
       reading_id, strftime(ts, '%d.%m.%Y %H:%M') AS datetime, glucose,
       coalesce(drug, '') AS drug, coalesce(note, '') AS note
FROM readings WHERE ts >= TIMESTAMP '2025-02-23 00:00:00'
"""


def measurement_list(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return build_measurement_list(read_table(spark, data_dir, "readings"), as_of, days)


def write_rows_per_user(df: DataFrame, path: str, fmt: str = "json", header: bool = True) -> None:
    """Write each user's rows to that user's own folder, in ``row_no`` order.

    Rows are range-partitioned on (user_id, row_no), so one user's rows may span
    several ordered part files but no task ever holds more than its range.
    """
    ordered = df.repartitionByRange("user_id", "row_no").sortWithinPartitions("user_id", "row_no")
    writer = ordered.write.mode("overwrite").partitionBy("user_id")
    if fmt == "csv":
        writer.option("header", header).csv(path)
    else:
        writer.json(path)


def build_measurement_pdf_rows(listing: DataFrame) -> DataFrame:
    """Print-ready rows: page and line numbers, one-decimal glucose and shortened text.

    Page 1 holds 52 rows and every later page 55.
    """
    page = (F.floor((F.col("row_no") + 2) / 55) + 1).cast("int")
    line = F.when(page == 1, F.col("row_no")).otherwise(F.col("row_no") - 52 - 55 * (page - 2)).cast("int")
    return listing.select(
        "user_id",
        "row_no",
        page.alias("page"),
        line.alias("line"),
        "datetime",
        F.when(F.col("glucose").isNull(), F.lit("-")).otherwise(formatting.one_decimal("glucose")).alias("glucose_text"),
        formatting.ellipsize(formatting.text_or_default("drug", "-"), 30).alias("drug_text"),
        formatting.ellipsize(formatting.text_or_default("note", "-"), 40).alias("note_text"),
    )


def measurement_pdf_rows(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return build_measurement_pdf_rows(measurement_list(spark, data_dir, as_of, days))


def build_measurement_workbook(listing: DataFrame) -> DataFrame:
    return listing.select("user_id", "row_no", "datetime", "glucose", "drug", "note")


def measurement_workbook_export(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """The workbook rows; :func:`write_measurement_workbooks` writes one headed file per user."""
    return build_measurement_workbook(measurement_list(spark, data_dir, as_of, days))


def write_measurement_workbooks(rows: DataFrame, path: str) -> None:
    """One CSV file per user with a header row and four columns, rows newest first."""
    (
        rows.repartition("user_id")
        .sortWithinPartitions("user_id", "row_no")
        .drop("row_no")
        .write.mode("overwrite")
        .partitionBy("user_id")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_measurement_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-user workbook files back, rows numbered as they stand there (quoted text may span lines)."""
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    place = Window.partitionBy("user_id").orderBy("place")
    return raw.withColumn("place", F.monotonically_increasing_id()).select(
        F.col("user_id").cast("long"),
        F.row_number().over(place).alias("row_no"),
        "datetime",
        F.col("glucose").cast("double"),
        F.coalesce("drug", F.lit("")).alias("drug"),
        F.coalesce("note", F.lit("")).alias("note"),
    )


# ---------------------------------------------------------------- accounts


def build_user_profile_view(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every account with its profile fields, null without a profile."""
    return users.join(profiles, "user_id", "left").select(
        "user_id", "full_name", "email", "height_cm", "diagnosis_date", "age", "weight_kg", "condition", "medications"
    )


USER_PROFILE_VIEW_SQL = """
SELECT u.user_id, u.full_name, u.email, p.height_cm, p.diagnosis_date, p.age, p.weight_kg, p.condition, p.medications
FROM app_users u LEFT JOIN profiles p USING (user_id)
"""


def user_profile_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_user_profile_view(read_table(spark, data_dir, "app_users"), read_table(spark, data_dir, "profiles"))


# ---------------------------------------------------------------- approximate counts

# Logarithm of a sketch's entries: it counts exactly while it holds fewer values.
SKETCH_LG_ENTRIES = 14


def build_approx_active_users(readings: DataFrame) -> DataFrame:
    """Distinct users with a reading per day: a theta sketch, exact on small days and within 5% on large ones."""
    sketch = F.theta_sketch_agg("user_id", SKETCH_LG_ENTRIES)
    return readings.groupBy(F.to_date("ts").alias("day")).agg(F.theta_sketch_estimate(sketch).alias("users"))


APPROX_ACTIVE_USERS_SQL = """
SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS users FROM readings GROUP BY 1
"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_approx_active_users(read_table(spark, data_dir, "readings"))
