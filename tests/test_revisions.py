"""Incidents that change when samples arrive late, against a walk over all samples known on each day."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from deskpulse.operators import health, revisions
from deskpulse.plans import desk
from deskpulse.sources.tables import read_table
from tests.helpers import frame, rows_of

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def late_samples(seed: int, n: int = 260) -> list[dict]:
    """Made-up readings of three disks over six days, some delivered days late or twice, many at equal times."""
    random.seed(seed)
    rows = []
    for i in random.sample(range(1, 10 * n), n):
        checked = START + dt.timedelta(hours=random.randrange(6 * 24))
        delay = random.choice([0, 0, 0, 0, 1, 30, 75])
        reading = random.choice([50.0, 88.0, 99.0, None])
        rows.append({
            "id": i, "checked_at": checked, "received_at": checked + dt.timedelta(hours=delay), "check_type": random.choice(["disk", "DISK"]),
            "target": random.choice("aab") if i % 9 else "c", "reading": 99.0 if i % 9 == 0 else reading,
        })
    return rows + random.sample(rows, 20)


def walked(samples: list[dict]) -> dict[int, tuple]:
    """The incidents among the samples, key by key in order of time."""
    found: dict[int, list] = {}
    keys = defaultdict(dict)
    for s in samples:
        if s["reading"] is not None:
            keys[s["target"]][s["checked_at"], s["id"]] = s["reading"]
    for target, own in keys.items():
        current = None
        for (at, i), reading in sorted(own.items()):
            if reading >= 85:
                if current is None:
                    current = i
                    found[i] = ["disk", target, at, "critical" if reading >= 95 else "high", 0, at, None]
                found[current][4] += 1
                found[current][5] = at
            elif current is not None:
                found[current][6] = at
                current = None
    return {i: tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in row) for i, row in found.items()}


def test_latest_revisions_are_the_incidents_of_all_samples(spark, sf0001):
    current = revisions.current_incidents(desk.revise_incidents(spark, sf0001))
    everything = health.detect_incidents(read_table(spark, sf0001, "health_samples")).select(*health.INCIDENT_COLUMNS)
    assert rows_of(current) == rows_of(everything) and current.count() > 0
