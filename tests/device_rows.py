"""Small device exports built by the tests (made-up values, not real patient data)."""

from __future__ import annotations

from glucose_engine import schemas

FIELDS = [f.name for f in schemas.DEVICE_EVENTS.fields]


def dev(day: str = "06-01-2025"):
    """A row builder: ``row(event_id, patient, category, **text_fields)`` with ``hh:mm`` times on ``day``."""

    def at(hhmm: str | None) -> str | None:
        return None if hhmm is None else f"{day} {hhmm}:00"

    def row(event_id: int, patient: int | None, category: str, **kw):
        rec = dict.fromkeys(FIELDS)
        rec.update(event_id=event_id, patient_id=patient, category=category)
        for k in ("ts", "ts_begin", "ts_end", "tbegin", "tend"):
            if k in kw:
                rec[k] = at(kw.pop(k))
        rec.update({k: (None if v is None else str(v)) for k, v in kw.items()})
        return tuple(rec[f] for f in FIELDS)

    return row


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.DEVICE_EVENTS)
