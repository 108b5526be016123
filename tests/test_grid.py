from pyspark.sql import functions as F

from glucose_engine.plans.grid import build_device_grid, build_grid_coverage
from glucose_engine.sources.device import parse_device_events
from tests.device_rows import FIELDS, dev, frame

row = dev()


def grid_of(spark, rows, **kw):
    g = build_device_grid(parse_device_events(frame(spark, rows)), **kw)
    return [r.asDict() for r in g.orderBy("patient_id", "ts").collect()]


def base_glucose(p=1):
    return [
        row(1, p, "glucose_level", ts="08:02", value=999),
        row(2, p, "glucose_level", ts="08:05", value=100),
        row(3, p, "glucose_level", ts="08:20", value=160),
        row(4, p, "glucose_level", ts="08:30", value=60),
        row(5, p, "glucose_level", ts="08:37", value=999),
    ]


def test_interpolation_edges_and_labels(spark):
    g = grid_of(spark, base_glucose())
    assert [r["ts"].strftime("%H:%M") for r in g] == ["08:00", "08:05", "08:10", "08:15", "08:20", "08:25", "08:30", "08:35"]
    assert [round(r["glucose"], 9) for r in g] == [100, 100, 120, 140, 160, 110, 60, 60]
    assert [r["is_interpolated"] for r in g] == [True, False, True, True, False, True, False, True]
    assert [r["glucose_future"] for r in g] == [60, 60, None, None, None, None, None, None]
    assert [r["risk_class_30m"] for r in g[:3]] == [0, 0, None]
    assert [r["hypo_risk_30m"] for r in g[:3]] == [1.0, 1.0, 0.0]
    assert g[0]["minute_of_day"] == 480


def test_basal_carry_forward_and_temp_override(spark):
    rows = base_glucose() + [
        row(10, 1, "basal", ts="07:00", value=0.8),
        row(11, 1, "basal", ts="08:10", value=1.0),
        row(12, 1, "temp_basal", ts_begin="08:20", ts_end="08:30", value=0.5),
    ]
    g = grid_of(spark, rows)
    assert [r["basal_effective"] for r in g] == [None, None, 1.0, 1.0, 0.0, 0.0, 0.0, 1.0]
    assert [r["temp_basal_active"] for r in g] == [0, 0, 0, 0, 1, 1, 1, 0]


def test_sleep_flags_overlaps_and_reversed(spark):
    rows = base_glucose() + [
        row(20, 1, "sleep", ts_begin="08:05", ts_end="08:15"),
        row(21, 1, "basis_sleep", tbegin="08:12", tend="08:21"),
        row(22, 1, "sleep", ts_begin="08:35", ts_end="08:25"),
        row(23, 1, "sleep", ts_begin="08:05", ts_end="08:15"),
    ]
    g = grid_of(spark, rows)
    assert [r["is_sleep"] for r in g] == [0, 1, 1, 1, 1, 0, 0, 0]


def test_regular_offphase_series_is_floored(spark):
    rows = [
        row(1, 7, "glucose_level", ts="08:02", value=100),
        row(2, 7, "glucose_level", ts="08:07", value=110),
        row(3, 7, "glucose_level", ts="08:12", value=120),
    ]
    g = grid_of(spark, rows)
    assert [(r["ts"].strftime("%H:%M"), r["glucose"], r["is_interpolated"]) for r in g] == [
        ("08:00", 100, False), ("08:05", 110, False), ("08:10", 120, False)
    ]


def test_meal_window_exact_slots_only(spark):
    rows = [row(1, 3, "glucose_level", ts="08:00", value=100), row(2, 3, "glucose_level", ts="10:00", value=100)]
    rows += [row(3, 3, "meal", ts="08:05", carbs=30), row(4, 3, "meal", ts="08:07", carbs=50)]
    g = grid_of(spark, rows)
    got = {r["ts"].strftime("%H:%M"): r["carbs_1h"] for r in g}
    for hhmm, v in got.items():
        inside = "08:05" <= hhmm <= "09:00"
        assert v == (30.0 if inside else None), (hhmm, v)
    assert all(r["steps_30min"] == 0.0 for r in g)


def test_repeated_time_highest_id_wins_even_null(spark):
    rows = [
        row(1, 4, "glucose_level", ts="08:00", value=100),
        row(2, 4, "glucose_level", ts="08:10", value=150),
        row(9, 4, "glucose_level", ts="08:10", value="Low"),
        row(3, 4, "glucose_level", ts="08:20", value=200),
    ]
    g = grid_of(spark, rows)
    assert [round(r["glucose"], 9) for r in g] == [100, 125, 150, 175, 200]


def test_patients_are_independent(spark):
    a = grid_of(spark, base_glucose(1))
    both = grid_of(spark, base_glucose(1) + [r for r in base_glucose(2)] + [row(50, 2, "meal", ts="08:05", carbs=10)])
    assert [r for r in both if r["patient_id"] == 1] == a


def test_patient_without_set_slot_yields_nothing(spark):
    rows = [row(1, 5, "glucose_level", ts="08:02", value=100), row(2, 5, "glucose_level", ts="08:13", value=110)]
    assert grid_of(spark, rows) == []


def test_a_record_gives_the_same_rows_in_one_segment_and_in_many(spark):
    at = lambda hours: f"{6 + hours // 24:02d}-01-2025 {hours % 24:02d}"
    rows, day = [], dev("")
    def add(category, **fields):
        times = {k: fields.pop(k) for k in list(fields) if k.startswith("ts")}
        made = dict(zip(FIELDS, day(len(rows) + 1, 1, category, **fields)))
        rows.append(tuple((made | times)[f] for f in FIELDS))
    for hours in [0, 1, 2, 3, 4, 5, 7, 8, 30, 31, 32, 33, 36, 40, 41]:
        add("glucose_level", ts=at(hours) + ":00:00", value=60 + hours * 5)
        add("meal", ts=at(hours) + ":55:00", carbs=10 + hours)
        add("basis_steps", ts=at(hours) + ":50:00", value=100 + hours)
    add("basal", ts=at(1) + ":00:00", value=0.9)
    add("basal", ts=at(32) + ":00:00", value=1.1)
    add("temp_basal", ts_begin=at(3) + ":10:00", ts_end=at(29) + ":00:00", value=0)
    add("sleep", ts_begin="05-01-2025 20:00:00", ts_end=at(13) + ":00:00")
    add("sleep", ts_begin=at(39) + ":00:00", ts_end=at(90) + ":00:00")
    whole = grid_of(spark, rows, segment_slots=100_000)
    assert len(whole) == 41 * 12 + 1
    assert grid_of(spark, rows, segment_slots=48) == whole
    by_hour = {r["ts"].strftime("%d %H"): r for r in whole if r["ts"].minute == 0}
    assert [by_hour[h]["is_sleep"] for h in ("06 00", "06 13", "06 14", "07 14", "07 15", "07 17")] == [1, 1, 0, 0, 1, 1]
    assert [by_hour[h]["basal_effective"] for h in ("06 00", "06 03", "06 20", "07 05", "07 06", "07 08")] == [None, 0.9, 0.0, 0.0, 0.9, 1.1]


def test_coverage_counts_the_filled_slots(spark):
    coverage = build_grid_coverage(parse_device_events(frame(spark, base_glucose()))).collect()
    assert [(r.slots, r.measured, r.longest_gap, r.interpolated_share) for r in coverage] == [(8, 3, 2, 5 / 8)]


def test_sample_grid_counts(spark, sf001):
    from glucose_engine.plans import grid

    g = grid.device_grid(spark, sf001)
    assert g.count() == g.select("patient_id", "ts").distinct().count()
    assert g.where(F.col("glucose").isNull()).count() == 0
