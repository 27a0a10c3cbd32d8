"""Health classification edge cases and run detection against a sequential model."""

from __future__ import annotations

import datetime as dt
from deskpulse.operators import health as H
from tests.helpers import frame, ts

BASE = ts("2025-03-01 00:00:00")


def sample(id, minute, check_type, reading, target="host-1", error=None, free_bytes=None, seconds=0):
    at = BASE + dt.timedelta(minutes=minute, seconds=seconds)
    return {
        "id": id, "checked_at": at, "received_at": at, "check_type": check_type, "target": target,
        "reading": reading, "error": error, "free_bytes": free_bytes,
    }


def classified(spark, rows):
    out = H.classify_samples(frame(spark, "health_samples", rows)).orderBy("id").collect()
    return [(r["status"], r["priority"], r["value"]) for r in out]


def test_http_boundaries(spark):
    rows = [sample(1, 0, "http", 399.0), sample(2, 1, "http", 400.0), sample(3, 2, "http", None, error="timed out")]
    assert classified(spark, rows) == [("ok", None, 399.0), ("critical", "high", None), ("critical", "high", None)]


def test_disk_cpu_ram_thresholds(spark):
    rows = [
        sample(1, 0, "disk", 84.9), sample(2, 1, "disk", 85.0), sample(3, 2, "disk", 94.9), sample(4, 3, "disk", 95.0),
        sample(5, 4, "cpu", 89.9), sample(6, 5, "cpu", 90.0), sample(7, 6, "cpu", 95.0), sample(8, 7, " RAM ", 99.0),
        sample(9, 8, "cpu", None), sample(10, 9, "gpu", 99.0),
    ]
    assert classified(spark, rows) == [
        ("ok", None, 84.9), ("warning", "high", 85.0), ("warning", "high", 94.9), ("critical", "critical", 95.0),
        ("ok", None, 89.9), ("critical", "high", 90.0), ("critical", "critical", 95.0), ("critical", "high", 99.0),
    ]


def test_incident_keeps_opening_priority_and_reopens(spark):
    rows = [sample(1, 0, "disk", 86.0), sample(2, 1, "disk", 97.0), sample(3, 2, "disk", 50.0), sample(4, 3, "disk", 96.0)]
    got = H.detect_incidents(frame(spark, "health_samples", rows)).orderBy("incident_id").collect()
    assert [(r["incident_id"], r["priority"], r["failing_samples"]) for r in got] == [(1, "high", 2), (4, "critical", 1)]
    assert got[0]["recovered_at"] == (BASE + dt.timedelta(minutes=2)).replace(tzinfo=None)
    assert got[1]["recovered_at"] is None


def test_copies_are_counted_once(spark):
    rows = [sample(1, 0, "cpu", 95.0), sample(1, 0, "cpu", 95.0), sample(2, 1, "cpu", 96.0)]
    got = H.detect_incidents(frame(spark, "health_samples", rows)).collect()
    assert [(r["incident_id"], r["failing_samples"]) for r in got] == [(1, 2)]


def test_sustained_load_is_strictly_longer(spark):
    rows = [
        sample(1, 0, "cpu", 91.0, target="a"), sample(2, 2, "cpu", 92.0, target="a"), sample(3, 3, "cpu", 10.0, target="a"),
        sample(4, 0, "cpu", 91.0, target="b"), sample(5, 2, "cpu", 92.0, target="b", seconds=1),
    ]
    got = H.sustained_load(frame(spark, "health_samples", rows)).collect()
    assert [(r["target"], r["first_id"], r["duration_seconds"]) for r in got] == [("b", 4, 121.0)]


def sequential_runs(rows):
    """Run labels by walking each key in (time, id) order: the reference model."""
    out = {}
    by_key = {}
    for key, t, i, flag in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(key, []).append((t, i, flag))
    for key, seq in by_key.items():
        current, prev_flag, prev_id = None, False, None
        for t, i, flag in seq:
            if i == prev_id:
                continue
            ends = current if (not flag and prev_flag) else None
            if flag and not prev_flag:
                current = i
            out[i] = (current if flag else None, flag and not prev_flag, ends)
            if not flag:
                current = None
            prev_flag, prev_id = flag, i
    return out
