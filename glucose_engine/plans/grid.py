"""The labelled 5-minute device grid for all patients.

``build_device_grid`` turns the typed device export into one row per patient
and slot: interpolated glucose, trailing event sums, basal state, sleep flag,
time-of-day encoding, weight and the 30-minute-ahead target with its class.

Plan shape: the export is scanned once, and its distinct rows are stored.  Measured
slots find their neighbours by day and fill the gaps up to them.  Window features run on
segments of a patient's record; each segment takes over the basal rate and the open
intervals of earlier ones, so no task holds a whole record.  Patients are independent:
no value ever crosses a patient boundary.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucose_engine.functions import labels, timecols
from glucose_engine.operators import grid as G
from glucose_engine.operators.runs import with_neighbours
from glucose_engine.settings import GRID_STEP_MINUTES, HORIZON_STEPS, job_dir
from glucose_engine.sources.device import parse_device_events, read_device_events
from glucose_engine.sources.tables import read_if_present, read_in_pieces, written_once

ALL_PARTS = frozenset({"events", "basal", "sleep", "labels"})

# Trailing window lengths in minutes of the grid event features.
CARB_WINDOWS = {"carbs_1h": 60, "carbs_2h": 120, "carbs_4h": 240}
BOLUS_WINDOWS = {"bolus_2h": 120, "bolus_4h": 240}
EXERCISE_MINUTES = 60
STEPS_MINUTES = 30

GRID_COLUMNS = [
    "patient_id", "ts", "glucose", "is_interpolated", "weight", "carbs_1h", "carbs_2h", "carbs_4h",
    "bolus_2h", "bolus_4h", "basal_rate", "temp_basal_active", "basal_effective", "exercise_1h",
    "exercise_intensity_mean_1h", "steps_30min", "is_sleep", "minute_of_day", "time_sin", "time_cos",
    "glucose_future", "hypo_risk_30m", "hyper_risk_30m", "risk_class_30m",
]


# What an export row means for the grid.
_GLUCOSE, _EVENT, _BASAL, _SLEEP, _TEMP, _OTHER = "g", "e", "b", "s", "t", "x"
_EVENT_CATEGORIES = ["meal", "bolus", "exercise", "basis_steps"]
#: Least number of slots that one task handles together: a week of 5-minute slots.
SEGMENT_SLOTS = 2016
#: About so many slots go to one task.  Spark deals rows by their packed bytes, and slots pack to a fiftieth of what they take in memory.
TASK_SLOTS = 400_000
#: Most bytes of the export that one task reads.
EXPORT_PIECE = 8 << 20


def _distinct_rows(parsed: DataFrame, step: int, parts) -> DataFrame:
    """The export rows that matter for ``parts``, one for each kind, category and time of a patient.

    The highest ``event_id`` wins; ids are unique, so every ``max_by`` reads the same row, and scalar
    buffers let repeats collapse before the shuffle.  Intervals count by their bounds, however often
    they were uploaded.  Rows without a part in the grid only tell the weight of a patient's first row.
    """
    category, time = F.col("category"), F.col("event_time")
    nap = category == "basis_sleep"
    begin, end = F.when(nap, F.col("tbegin")).otherwise(F.col("ts_begin")), F.when(nap, F.col("tend")).otherwise(F.col("ts_end"))
    bounded, on = begin.isNotNull() & end.isNotNull(), time.isNotNull() & G.on_slot(time, step)
    kind = F.when((category == "glucose_level") & F.col("ts").isNotNull(), _GLUCOSE)
    if "events" in parts:
        kind = kind.when(category.isin(_EVENT_CATEGORIES) & on, _EVENT)
    if "basal" in parts:
        kind = kind.when((category == "basal") & F.col("value").isNotNull() & on, _BASAL).when((category == "temp_basal") & bounded, _TEMP)
    if "sleep" in parts:
        kind = kind.when(category.isin("sleep", "basis_sleep") & bounded, _SLEEP)
    rows = parsed.withColumn("kind", kind.otherwise(_OTHER))
    if "labels" not in parts:
        rows = rows.where(F.col("kind") != _OTHER)
    interval = F.col("kind").isin(_SLEEP, _TEMP)
    keyed = rows.select(
        "patient_id", "kind", "event_id", "value", "carbs", "bwz_carb_input", "intensity", "weight",
        F.when(F.col("kind") == _EVENT, category).alias("category"),
        F.when(F.col("kind") == _GLUCOSE, F.col("ts")).when(interval, begin).when(F.col("kind") != _OTHER, time).alias("t"),
        F.when(interval, end).alias("t_end"),
    )
    return keyed.groupBy("patient_id", "kind", "category", "t", "t_end").agg(
        *[F.max_by(c, "event_id").alias(c) for c in ["value", "carbs", "bwz_carb_input", "intensity"]],
        F.min_by("weight", "event_id").alias("weight"),
        F.min("event_id").alias("first_id"),
    )


def _stored_rows(parsed: DataFrame, step: int, parts) -> DataFrame:
    """:func:`_distinct_rows` on shared storage.  A task keeps its distinct rows in memory, and an export packs many into few bytes."""
    with read_in_pieces(parsed.sparkSession, EXPORT_PIECE):
        return written_once(_distinct_rows(parsed, step, parts), "device_rows")


def _spans(rows: DataFrame, step: int) -> DataFrame:
    """Per patient with glucose: first and last slot, weight, and whether its times are all one step apart.

    They are stored, so that Spark knows how few they are: else it may send the readings to all tasks instead of these.
    """
    width = F.lit(G.slot_micros(step))
    at = F.when(F.col("kind") == _GLUCOSE, timecols.epoch_micros("t"))
    found = rows.groupBy("patient_id").agg(
        F.count(at).alias("n"), F.min(at).alias("first"), F.max(at).alias("last"),
        F.min(F.pmod(at, width)).alias("least"), F.max(F.pmod(at, width)).alias("most"),
        F.min_by("weight", "first_id").alias("weight"),
    )
    even = (F.col("n") >= 3) & (F.col("least") == F.col("most")) & (F.col("last") - F.col("first") == (F.col("n") - 1) * width)
    found = found.where("n > 0").select(
        "patient_id", "weight", even.alias("even"),
        F.floor(F.col("first") / width).alias("lo"), F.floor(F.col("last") / width).alias("hi"),
    )
    return written_once(found, "device_spans")


def _tasks(spans: DataFrame) -> int:
    """How many tasks share the slots of ``spans``."""
    slots = spans.agg(F.sum(F.col("hi") - F.col("lo") + 1)).first()[0] or 0
    return max(spans.sparkSession.sparkContext.defaultParallelism, math.ceil(slots / TASK_SLOTS))


def _measured(rows: DataFrame, spans: DataFrame, step: int, tasks: int) -> DataFrame:
    """The slots with a measured value, each with the stretch ``since``..``until`` of slots that it fills.

    A value fills the slots up to the next one; a patient's first value also those before it.
    """
    known = rows.where((F.col("kind") == _GLUCOSE) & F.col("value").isNotNull()).drop("weight").join(spans, "patient_id")
    slot = G.slot_floor("t", step)
    known = known.where(F.col("even") | G.on_slot("t", step)).select(
        "patient_id", "weight", "lo", "hi", "value", slot.alias("slot"), G.slot_time(slot, step).alias("ts")
    )
    return with_neighbours(known, "patient_id", "ts", ["slot", "value"], tasks).withColumns({
        "since": F.when(F.col("before").isNull(), F.col("lo")).otherwise(F.col("slot")),
        "until": F.when(F.col("after").isNull(), F.col("hi")).otherwise(F.col("after.slot") - 1),
    })


def _filled(measured: DataFrame) -> DataFrame:
    """Every slot with its glucose: linear between measured slots, level before the first and after the last."""
    slots = measured.select("*", F.explode(F.sequence("since", "until")).alias("at"))
    passed, gap = F.col("at") - F.col("slot"), F.col("after.slot") - F.col("slot")
    between = F.col("value") + (F.col("after.value") - F.col("value")) * passed.cast("double") / gap.cast("double")
    level = (passed <= 0) | F.col("after").isNull()
    return slots.select(
        "patient_id", "weight", F.when(level, F.col("value")).otherwise(between).alias("glucose"),
        (passed != 0).alias("is_interpolated"), F.col("at").alias("slot"),
    )


def _changes(rows: DataFrame, spans: DataFrame, step: int) -> DataFrame:
    """What happens at single slots of the grid: events, basal rates, and +1 or -1 where an interval begins or has ended."""
    kind, category = F.col("kind"), F.col("category")
    rows = rows.where(~kind.isin(_GLUCOSE, _OTHER)).drop("weight").join(spans, "patient_id")
    interval = kind.isin(_SLEEP, _TEMP)
    first = F.when(interval, F.greatest(G.slot_ceil("t", step), F.col("lo"))).otherwise(G.slot_floor("t", step))
    last = F.when(interval, F.least(G.slot_floor("t_end", step), F.col("hi"))).otherwise(first)
    rows = rows.withColumns({"first": first, "last": last}).where("first between lo and hi and first <= last")
    begun = F.struct(F.col("first").alias("slot"), F.lit(1).alias("change"))
    ended = F.struct((F.col("last") + 1).alias("slot"), F.lit(-1).alias("change"))
    rows = rows.select("*", F.explode(F.when(interval, F.array(begun, ended)).otherwise(F.array(begun))).alias("e"))
    return rows.select(
        "patient_id", "e.slot",
        F.when(category == "meal", F.col("carbs")).alias("carbs"),
        F.when(category == "bolus", F.col("bwz_carb_input")).alias("bolus"),
        F.when(category == "exercise", F.col("value")).alias("exercise"),
        F.when(category == "exercise", F.col("intensity")).alias("intensity"),
        F.when(category == "basis_steps", F.col("value")).alias("steps"),
        F.when(kind == _BASAL, F.col("value")).alias("basal"),
        F.when(kind == _SLEEP, F.col("e.change")).alias("sleeps"),
        F.when(kind == _TEMP, F.col("e.change")).alias("temps"),
    )


def _handed_on(changes: DataFrame, spans: DataFrame, size: int) -> DataFrame:
    """What each segment takes over from earlier ones, as a row at its first slot: the basal rate and open intervals."""
    segments = spans.select("patient_id", F.explode(F.sequence(F.floor(F.col("lo") / size), F.floor(F.col("hi") / size))).alias("segment"))
    changes = changes.select("patient_id", "slot", "basal", "sleeps", "temps", F.floor(F.col("slot") / size).alias("segment"))
    ends = changes.unionByName(segments, allowMissingColumns=True).groupBy("patient_id", "segment").agg(
        F.max_by("basal", F.when(F.col("basal").isNotNull(), F.col("slot"))).alias("basal"), F.sum("sleeps").alias("sleeps"), F.sum("temps").alias("temps")
    )
    earlier = Window.partitionBy("patient_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    return ends.select(
        "patient_id", "segment", (F.col("segment") * size).alias("slot"), F.last("basal", ignorenulls=True).over(earlier).alias("held_basal"),
        F.sum("sleeps").over(earlier).alias("sleeps"), F.sum("temps").over(earlier).alias("temps"),
    )


def _in_segments(frame: DataFrame, size: int, back: int = 0, ahead: int = 0) -> DataFrame:
    """Rows by segment, with copies for the segment before or after that looks ``back`` or ``ahead`` at them."""
    own, offset = F.floor(F.col("slot") / size), F.pmod("slot", F.lit(size))
    readers = F.array(own, F.when(offset < back, own - 1), F.when(offset >= size - ahead, own + 1))
    return frame.select("*", F.explode(F.array_compact(readers)).alias("segment"))


def build_device_grid(
    parsed: DataFrame,
    step_minutes: int = GRID_STEP_MINUTES,
    horizon_steps: int = HORIZON_STEPS,
    parts: frozenset[str] | set[str] = ALL_PARTS,
    segment_slots: int = SEGMENT_SLOTS,
) -> DataFrame:
    """The labelled grid; ``parts`` limits which feature groups are built.

    Always present: patient_id, slot, ts, glucose, is_interpolated.  The export is scanned once; its
    distinct rows are written to shared storage.  ``segment_slots`` sets how much of a record one task
    handles; it is raised to the longest window and never changes the result.
    """
    step = step_minutes
    rows = _stored_rows(parsed, step, parts)
    spans = _spans(rows, step)
    tasks = _tasks(spans)
    grid = _filled(_measured(rows, spans, step, tasks))
    if not parts:
        return grid.withColumn("ts", G.slot_time("slot", step))

    reach = max([*CARB_WINDOWS.values(), *BOLUS_WINDOWS.values(), EXERCISE_MINUTES, STEPS_MINUTES]) // step
    size = max(segment_slots, reach, horizon_steps)
    changes = _changes(rows, spans, step)
    happened = ["carbs", "bolus", "exercise", "intensity", "steps"]
    pieces = _in_segments(grid, size, back=horizon_steps if "labels" in parts else 0)
    if "events" in parts:
        pieces = pieces.unionByName(_in_segments(changes.select("patient_id", "slot", *happened), size, ahead=reach), allowMissingColumns=True)
    if parts & {"basal", "sleep"}:
        states = _in_segments(changes.select("patient_id", "slot", "basal", "sleeps", "temps"), size)
        states = states.unionByName(_handed_on(changes, spans, size), allowMissingColumns=True)
        pieces = pieces.unionByName(states, allowMissingColumns=True)
    counted = [c for c in pieces.columns if c in ("sleeps", "temps")]
    single = [c for c in pieces.columns if c not in ("patient_id", "segment", "slot", *counted)]
    slots = pieces.repartition(tasks, "patient_id", "segment").groupBy("patient_id", "segment", "slot").agg(
        *[F.max(c).alias(c) for c in single], *[F.sum(c).alias(c) for c in counted]
    )

    order = Window.partitionBy("patient_id", "segment").orderBy("slot")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)

    def trailing(column: str | Column, minutes: int, fn=F.sum) -> Column:
        return fn(column).over(order.rangeBetween(1 - minutes // step, 0))

    features = {"ts": G.slot_time("slot", step)}
    if "events" in parts:
        features |= {name: trailing("carbs", minutes) for name, minutes in CARB_WINDOWS.items()}
        features |= {name: trailing("bolus", minutes) for name, minutes in BOLUS_WINDOWS.items()}
        features |= {
            "exercise_1h": trailing("exercise", EXERCISE_MINUTES),
            "exercise_intensity_mean_1h": trailing("intensity", EXERCISE_MINUTES, F.avg),
            "steps_30min": trailing(F.coalesce("steps", F.lit(0.0)), STEPS_MINUTES),
        }
    if "basal" in parts:
        rate = F.last(F.coalesce("basal", "held_basal"), ignorenulls=True).over(so_far)
        replaced = F.coalesce(F.sum("temps").over(so_far), F.lit(0)) > 0
        features |= {
            "basal_rate": rate,
            "temp_basal_active": replaced.cast("double"),
            "basal_effective": F.when(replaced, 0.0).otherwise(rate),
        }
    if "sleep" in parts:
        features["is_sleep"] = (F.coalesce(F.sum("sleeps").over(so_far), F.lit(0)) > 0).cast("int")
    if "labels" in parts:
        features["glucose_future"] = F.lead("glucose", horizon_steps).over(order)
    own = (F.floor(F.col("slot") / size) == F.col("segment")) & F.col("glucose").isNotNull()
    kept = ["patient_id", "slot", "weight", "glucose", "is_interpolated"]
    result = slots.select(*kept, own.alias("own"), *[c.alias(name) for name, c in features.items()]).where("own").drop("own")
    if "labels" not in parts:
        return result
    return result.select(
        "*",
        timecols.minute_of_day("ts").alias("minute_of_day"),
        timecols.time_sin("ts").alias("time_sin"),
        timecols.time_cos("ts").alias("time_cos"),
        labels.hypo_flag("glucose_future").alias("hypo_risk_30m"),
        labels.hyper_flag("glucose_future").alias("hyper_risk_30m"),
        labels.risk_class("glucose_future").alias("risk_class_30m"),
    )


def _grid(spark: SparkSession, data_dir: str, parts) -> DataFrame:
    return build_device_grid(parse_device_events(read_device_events(spark, data_dir)), parts=parts)


def glucose_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's interpolated glucose on the 5-minute grid."""
    return _grid(spark, data_dir, set()).select("patient_id", "ts", "glucose", "is_interpolated")


def grid_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing carb, bolus, exercise and step features on the grid."""
    return _grid(spark, data_dir, {"events"}).select(
        "patient_id", "ts", "carbs_1h", "carbs_2h", "carbs_4h", "bolus_2h", "bolus_4h", "exercise_1h",
        "exercise_intensity_mean_1h", "steps_30min",
    )


def grid_basal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carried-forward basal rate, temporary-basal flag and effective basal on the grid."""
    return _grid(spark, data_dir, {"basal"}).select(
        "patient_id", "ts", "basal_rate", "temp_basal_active", "basal_effective"
    )


def grid_sleep_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots inside any device sleep interval of the patient."""
    return _grid(spark, data_dir, {"sleep"}).select("patient_id", "ts", "is_sleep")


def grid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-of-day encoding, weight and the 30-minute-ahead target and class on the grid."""
    return _grid(spark, data_dir, {"labels"}).select(
        "patient_id", "ts", "weight", "minute_of_day", "time_sin", "time_cos", "glucose_future",
        "hypo_risk_30m", "hyper_risk_30m", "risk_class_30m",
    )


def device_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full labelled grid, computed from the raw export (see :func:`device_grid_build`)."""
    return _grid(spark, data_dir, ALL_PARTS).select(*GRID_COLUMNS)


def write_device_grid(grid: DataFrame, path: str) -> None:
    """Write the grid so that each file holds whole months of a patient's record, in order."""
    by_month = grid.repartition("patient_id", F.trunc("ts", "month"))
    by_month.sortWithinPartitions("patient_id", "ts").write.mode("overwrite").parquet(path)


def grid_path(spark: SparkSession, data_dir: str) -> str:
    """Where the grid of the present export lies: new, grown or changed files give another folder."""
    files = read_device_events(spark, data_dir).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.sum(F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)"))).first()[0]
    return job_dir(spark, data_dir, f"device_grid_{state or 0}")


def device_grid_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offline job: build the grid from the raw export, write it once, return the written table.

    Reading the written table back cuts the lineage, so the dataset builders
    and training jobs start from stored slots rather than recomputing them.
    """
    path = grid_path(spark, data_dir)
    write_device_grid(device_grid(spark, data_dir), path)
    return spark.read.parquet(path).select(*GRID_COLUMNS)


def stored_device_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid written by :func:`device_grid_build`, built first when the present export has none yet."""
    stored = read_if_present(spark, grid_path(spark, data_dir))
    return device_grid_build(spark, data_dir) if stored is None else stored.select(*GRID_COLUMNS)


def build_grid_coverage(parsed: DataFrame, step_minutes: int = GRID_STEP_MINUTES) -> DataFrame:
    """Per patient: first and last slot, slots, measured slots, interpolated share and longest gap.

    The measured slots tell all of it, so the gaps between them are never filled.
    """
    rows = _stored_rows(parsed, step_minutes, set())
    spans = _spans(rows, step_minutes)
    measured = _measured(rows, spans, step_minutes, _tasks(spans))
    gap = F.greatest(F.col("until") - F.col("slot"), F.col("slot") - F.col("since"))
    found = measured.groupBy("patient_id", "lo", "hi").agg(F.count(F.lit(1)).alias("measured"), F.max(gap).alias("longest_gap"))
    slots = F.col("hi") - F.col("lo") + 1
    return found.select(
        "patient_id",
        G.slot_time("lo", step_minutes).alias("first_ts"),
        G.slot_time("hi", step_minutes).alias("last_ts"),
        slots.alias("slots"),
        "measured",
        ((slots - F.col("measured")) / slots).alias("interpolated_share"),
        "longest_gap",
    )


def grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_grid_coverage(parse_device_events(read_device_events(spark, data_dir)))
