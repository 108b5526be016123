"""Declared schemas of the diary tables, the device export and the raw form batches."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


APP_USERS = _schema(("user_id", LongType()), ("full_name", StringType()), ("email", StringType()))

PROFILES = _schema(
    ("user_id", LongType()),
    ("height_cm", IntegerType()),
    ("diagnosis_date", DateType()),
    ("age", IntegerType()),
    ("weight_kg", DoubleType()),
    ("condition", StringType()),
    ("medications", StringType()),
)

READINGS = _schema(
    ("reading_id", LongType()),
    ("user_id", LongType()),
    ("ts", TimestampNTZType()),
    ("glucose", DoubleType()),
    ("drug", StringType()),
    ("note", StringType()),
)

MEALS = _schema(
    ("meal_id", LongType()),
    ("user_id", LongType()),
    ("ts", TimestampNTZType()),
    ("meal_type", StringType()),
    ("carbs", DoubleType()),
    ("note", StringType()),
)

EXERCISE_LOG = _schema(
    ("exercise_id", LongType()),
    ("user_id", LongType()),
    ("ts", TimestampNTZType()),
    ("minutes", IntegerType()),
    ("intensity", IntegerType()),
    ("steps", IntegerType()),
    ("note", StringType()),
)

SLEEP_LOG = _schema(
    ("sleep_id", LongType()),
    ("user_id", LongType()),
    ("start_ts", TimestampNTZType()),
    ("end_ts", TimestampNTZType()),
    ("total_minutes", IntegerType()),
    ("note", StringType()),
)

# The device export: an id and a patient, then every column as text.
DEVICE_TEXT_COLUMNS = [
    "category",
    "weight",
    "ts",
    "ts_begin",
    "ts_end",
    "tbegin",
    "tend",
    "value",
    "carbs",
    "bwz_carb_input",
    "intensity",
]
DEVICE_EVENTS = _schema(
    ("event_id", LongType()),
    ("patient_id", LongType()),
    *[(c, StringType()) for c in DEVICE_TEXT_COLUMNS],
)

SIGNUP_REQUESTS = _schema(
    ("request_id", LongType()),
    ("received_at", TimestampNTZType()),
    ("full_name", StringType()),
    ("email", StringType()),
    ("age", StringType()),
    ("weight_kg", StringType()),
    ("height_cm", StringType()),
    ("diagnosis_date", StringType()),
    ("condition", StringType()),
)

PROFILE_CHANGES = _schema(
    ("change_id", LongType()),
    ("received_at", TimestampNTZType()),
    ("email", StringType()),
    ("full_name", StringType()),
    ("height_cm", StringType()),
    ("diagnosis_date", StringType()),
    ("age", StringType()),
    ("weight_kg", StringType()),
    ("condition", StringType()),
    ("medications", StringType()),
)

DIARY_ENTRIES = _schema(
    ("entry_id", LongType()),
    ("received_at", TimestampNTZType()),
    ("email", StringType()),
    ("form", StringType()),
    ("glucose", StringType()),
    ("drug", StringType()),
    ("note", StringType()),
    ("time", StringType()),
    ("meal_type", StringType()),
    ("carbs", StringType()),
    ("minutes", StringType()),
    ("level", StringType()),
    ("steps", StringType()),
    ("sleep_start", StringType()),
    ("sleep_end", StringType()),
)

TABLES = {
    "app_users": APP_USERS,
    "profiles": PROFILES,
    "readings": READINGS,
    "meals": MEALS,
    "exercise_log": EXERCISE_LOG,
    "sleep_log": SLEEP_LOG,
    "device_events": DEVICE_EVENTS,
    "signup_requests": SIGNUP_REQUESTS,
    "profile_changes": PROFILE_CHANGES,
    "diary_entries": DIARY_ENTRIES,
}
