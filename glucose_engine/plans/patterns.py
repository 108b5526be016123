"""What a sensor record shows: episodes of low and high glucose, the typical day, gaps in the grid, responses to meals, and drift between data sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucose_engine.functions.timecols import epoch_micros, from_epoch_micros
from glucose_engine.operators.runs import runs, with_neighbours
from glucose_engine.plans.datasets import CANONICAL_FEATURES, build_risk_training_export
from glucose_engine.plans.grid import glucose_grid, stored_device_grid
from glucose_engine.plans.serving import serving_windows
from glucose_engine.settings import GRID_STEP_MINUTES, HIGH_MG_DL, HORIZON_STEPS, LOW_MG_DL
from glucose_engine.sources.device import parse_device_events, read_device_events

#: Readings farther apart than this, in minutes, belong to different episodes.
MAX_GAP_MINUTES = 15
#: Shares of a day profile's percentiles.
PROFILE_SHARES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def sensor_readings(parsed: DataFrame) -> DataFrame:
    """Each patient's sensor readings (patient_id, ts, value); at a repeated time the latest upload counts, also if it has no value."""
    readings = parsed.where((F.col("category") == "glucose_level") & F.col("ts").isNotNull())
    return readings.groupBy("patient_id", "ts").agg(F.max_by("value", "event_id").alias("value")).where("value is not null")


def _sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_readings(parse_device_events(read_device_events(spark, data_dir)))


# ---------------------------------------------------------------- episodes


def build_glucose_episodes(readings: DataFrame, max_gap_minutes: float = MAX_GAP_MINUTES) -> DataFrame:
    """One row per longest run of low or of high readings that follow each other within ``max_gap_minutes``."""
    kind = F.when(F.col("value") < LOW_MG_DL, "low").when(F.col("value") > HIGH_MG_DL, "high").otherwise("in range")
    near = with_neighbours(readings.withColumn("kind", kind), "patient_id", "ts", ["kind"])
    apart = epoch_micros("ts") - epoch_micros("before.ts") > int(max_gap_minutes * 60_000_000)
    begins = F.col("before").isNull() | (F.col("before.kind") != F.col("kind")) | apart
    found = runs(
        near, "patient_id", "ts", begins,
        {"kind": (F.min, F.col("kind")), "readings": (F.sum, F.lit(1)), "least": (F.min, F.col("value")), "most": (F.max, F.col("value"))},
    )
    return found.where("kind <> 'in range'").select(
        "patient_id",
        "kind",
        "start_ts",
        "end_ts",
        ((epoch_micros("end_ts") - epoch_micros("start_ts")) / 60_000_000).alias("minutes"),
        "readings",
        F.when(F.col("kind") == "low", F.col("least")).otherwise(F.col("most")).alias("extreme"),
    )


def glucose_episodes(spark: SparkSession, data_dir: str, max_gap_minutes: float = MAX_GAP_MINUTES) -> DataFrame:
    return build_glucose_episodes(_sensor_readings(spark, data_dir), max_gap_minutes)


# ---------------------------------------------------------------- the typical day


def build_glucose_day_profile(readings: DataFrame) -> DataFrame:
    """Exact percentiles of glucose per patient and hour of day, all dates together.

    Equal values are counted first, so a window holds a patient's distinct values, not the readings.
    """
    hourly = readings.select("patient_id", F.hour("ts").alias("hour"), F.to_date("ts").alias("day"), "value")
    days = hourly.select("patient_id", "hour", "day").distinct().groupBy("patient_id", "hour").agg(F.count(F.lit(1)).alias("days"))
    counts = hourly.groupBy("patient_id", "hour", "value").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("patient_id", "hour")
    ranked = counts.select("*", F.sum("n").over(whole.orderBy("value")).alias("upto"), F.sum("n").over(whole).alias("readings"))

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("upto") > rank, F.col("value")))

    places = {name: share * (F.col("readings") - 1) for name, share in PROFILE_SHARES.items()}
    picked = [x for name, h in places.items() for x in (at(F.floor(h)).alias(f"{name}_low"), at(F.ceil(h)).alias(f"{name}_high"))]
    found = ranked.groupBy("patient_id", "hour", "readings").agg(*picked)
    between = lambda name, h: F.col(f"{name}_low") + (F.col(f"{name}_high") - F.col(f"{name}_low")) * (h - F.floor(h))
    return found.join(days, ["patient_id", "hour"]).select("patient_id", "hour", "days", "readings", *[between(n, h).alias(n) for n, h in places.items()])


def glucose_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_glucose_day_profile(_sensor_readings(spark, data_dir))


GLUCOSE_DAY_PROFILE_SQL = """
WITH d AS (
  SELECT patient_id, event_id, try_strptime(trim(ts), ['%d-%m-%Y %H:%M:%S', '%d-%m-%Y %H:%M']) AS ts,
         CASE WHEN regexp_matches(trim(value), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(value) AS DOUBLE) END AS v
  FROM device_events WHERE category = 'glucose_level' AND patient_id IS NOT NULL
), r AS (
  SELECT patient_id, ts, arg_max_null(v, event_id) AS v FROM d WHERE ts IS NOT NULL GROUP BY patient_id, ts
)
SELECT patient_id, hour(ts)::INT AS hour, count(DISTINCT ts::DATE) AS days, count(*) AS readings,
       quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.95) AS p95
FROM r WHERE v IS NOT NULL GROUP BY ALL
"""


# ---------------------------------------------------------------- gaps of the grid


def build_grid_gap_report(grid: DataFrame) -> DataFrame:
    """One row per unbroken run of interpolated slots, with the measured values that it bridges.

    ``synthetic_labels`` counts its slots that are the 30-minute target of an earlier slot.
    """
    near = with_neighbours(grid.select("patient_id", "ts", "glucose", "is_interpolated"), "patient_id", "ts", ["glucose", "is_interpolated"])
    begins = F.col("before").isNull() | (F.col("before.is_interpolated") != F.col("is_interpolated"))
    measured = lambda side: F.when(~F.col(f"{side}.is_interpolated"), F.col(f"{side}.glucose"))
    found = runs(
        near, "patient_id", "ts", begins,
        {
            "gap": (F.max, F.col("is_interpolated")),
            "slots": (F.sum, F.lit(1)),
            "value_before": (F.max, measured("before")),
            "value_after": (F.max, measured("after")),
        },
    )
    first = grid.groupBy("patient_id").agg(F.min("ts").alias("first_ts"))
    at = ((epoch_micros("start_ts") - epoch_micros("first_ts")) / (GRID_STEP_MINUTES * 60_000_000)).cast("long")
    unlabelled = F.greatest(F.lit(HORIZON_STEPS) - at, F.lit(0))
    return found.where("gap").join(first, "patient_id").select(
        "patient_id", "start_ts", "end_ts", "slots", "value_before", "value_after", F.greatest(F.col("slots") - unlabelled, F.lit(0)).cast("long").alias("synthetic_labels")
    )


def grid_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_grid_gap_report(glucose_grid(spark, data_dir))


# ---------------------------------------------------------------- drift


def build_feature_drift(train: DataFrame, serve: DataFrame) -> DataFrame:
    """How far each canonical feature's values differ between two tables: means, deviations and the largest distance of their distributions.

    Values count to six decimals.  They are added up in order within whole numbers and
    shifted by the counts below, so no task sorts a feature's whole column.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("position"), F.round(c, 6).alias("value")) for i, c in enumerate(CANONICAL_FEATURES)])
    both = train.select(F.lit(1).alias("t"), F.inline(pairs)).unionByName(serve.select(F.lit(0).alias("t"), F.inline(pairs)))
    sides = {"train": F.col("t") == 1, "serve": F.col("t") == 0}
    told = both.groupBy("position").agg(
        *[F.count_if(own).alias(f"n_{s}") for s, own in sides.items()],
        *[F.avg(F.when(own, F.col("value"))).alias(f"mean_{s}") for s, own in sides.items()],
        *[F.stddev_pop(F.when(own, F.col("value"))).alias(f"sd_{s}") for s, own in sides.items()],
    )
    counts = both.groupBy("position", "value").agg(*[F.count_if(own).alias(s) for s, own in sides.items()]).withColumn("whole", F.floor("value"))
    below = Window.partitionBy("position").orderBy("whole").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.groupBy("position", "whole").agg(*[F.sum(s).alias(s) for s in sides])
    offsets = offsets.select("position", "whole", *[F.coalesce(F.sum(s).over(below), F.lit(0)).alias(f"{s}_below") for s in sides])
    within = Window.partitionBy("position", "whole").orderBy("value")
    summed = counts.select("position", "whole", *[F.sum(s).over(within).alias(s) for s in sides]).join(offsets, ["position", "whole"]).join(told.select("position", "n_train", "n_serve"), "position")
    share = lambda s: F.try_divide(F.col(s) + F.col(f"{s}_below"), F.col(f"n_{s}"))
    ks = summed.groupBy("position").agg(F.max(F.abs(share("train") - share("serve"))).alias("ks"))
    names = told.sparkSession.createDataFrame(list(enumerate(CANONICAL_FEATURES)), "position int, feature string")
    columns = [f"{figure}_{s}" for figure in ("n", "mean", "sd") for s in sides]
    return names.join(told, "position", "left").join(ks, "position", "left").select(
        "position", "feature", *[F.coalesce(c, F.lit(0)).alias(c) if c.startswith("n_") else F.col(c) for c in columns], "ks"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk model's features as trained on device data against the rows that it scores from the diary."""
    return build_feature_drift(build_risk_training_export(stored_device_grid(spark, data_dir)), serving_windows(spark, data_dir).where("step = 11"))


# ---------------------------------------------------------------- responses to meals


def build_meal_responses(parsed: DataFrame, before_minutes: int = 15, response_minutes: int = 180) -> DataFrame:
    """One row per meal with carbohydrate: glucose before it, its peak afterwards, and how long that took.

    A reading answers to the latest meal before it, up to ``response_minutes`` later.  Meals and readings are
    matched by patient and day; those late in the day are also seen from the next one, so no task holds a whole
    record.  At a repeated time the latest upload counts.  What lacks a reading is null.
    """
    minute, day = 60_000_000, 1440 * 60_000_000
    reach = max(before_minutes, response_minutes) * minute
    if reach > day:
        raise ValueError("a response may last a day at most")
    meal = F.col("category") == "meal"
    time = F.when(meal, F.col("event_time")).when(F.col("category") == "glucose_level", F.col("ts"))
    rows = parsed.withColumn("at", epoch_micros(time)).where("at is not null").groupBy("patient_id", "category", "at").agg(
        F.max_by("carbs", "event_id").alias("carbs"), F.max_by("value", "event_id").alias("value")
    )
    rows = rows.select(
        "patient_id", "at", F.when(meal & (F.col("carbs") > 0), F.col("carbs")).alias("carbs"), F.when(~meal, F.col("value")).alias("value")
    ).where("carbs is not null or value is not null")
    own = F.floor(F.col("at") / day)
    days = F.array_compact(F.array(own, F.when(F.pmod("at", F.lit(day)) >= day - reach, own + 1)))
    seen = rows.select("*", own.alias("own"), F.explode(days).alias("day"))
    order = Window.partitionBy("patient_id", "day").orderBy("at")
    eaten, read = F.when(F.col("carbs").isNotNull(), F.col("at")), F.when(F.col("value").isNotNull(), F.col("at"))
    matched = seen.select(
        "*",
        F.max(eaten).over(order.rangeBetween(-response_minutes * minute, -1)).alias("cause"),
        F.max_by("value", read).over(order.rangeBetween(-before_minutes * minute, 0)).alias("level"),
    ).where("day = own and (carbs is not null or cause is not null)")
    is_meal = F.col("carbs").isNotNull()
    responses = matched.groupBy("patient_id", F.when(is_meal, F.col("at")).otherwise(F.col("cause")).alias("meal")).agg(
        F.max("carbs").alias("carbs"),
        F.max(F.when(is_meal, F.col("level"))).alias("before"),
        F.max(F.when(~is_meal, F.struct("value", (-F.col("at")).alias("sooner")))).alias("peak"),
    )
    return responses.select(
        "patient_id", from_epoch_micros(F.col("meal")).alias("ts"), "carbs", "before", F.col("peak.value").alias("peak"),
        ((-F.col("peak.sooner") - F.col("meal")) / minute).alias("minutes_to_peak"), (F.col("peak.value") - F.col("before")).alias("rise"),
    )


def meal_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_meal_responses(parse_device_events(read_device_events(spark, data_dir)))
