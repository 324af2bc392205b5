"""Builders of small hand-made input tables with the library's schemas."""

from __future__ import annotations

import datetime as dt

from caseflow import schemas


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def requests(spark, rows):
    """rows: (request_id, request_type, created_at, status, details[, updated_at, loaded_at])."""
    full = []
    for r in rows:
        rid, rtype, created, status, details = r[:5]
        updated = r[5] if len(r) > 5 else "2024-01-01 00:00:00"
        loaded = r[6] if len(r) > 6 else "2024-01-02 00:00:00"
        full.append((rid, rtype, ts(created), status, "Web Form", details, ts(updated), ts(loaded)))
    return spark.createDataFrame(full, schemas.SERVICE_REQUESTS)


def activities(spark, rows):
    """rows: (request_id, activity_id, completed_at[, activity_created_at, activity_type])."""
    full = []
    for r in rows:
        rid, aid, completed = r[:3]
        created = r[3] if len(r) > 3 else "2022-05-01 00:00:00"
        atype = r[4] if len(r) > 4 else "Investigate"
        full.append((rid, aid, atype, "Completed", None, ts(created), ts(completed), ts("2024-01-03 00:00:00")))
    return spark.createDataFrame(full, schemas.ACTIVITIES)


def answers(spark, rows):
    return spark.createDataFrame(rows, schemas.REQUEST_ANSWERS)
