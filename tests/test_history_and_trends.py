"""Status history, similar tickets, forecasts, uptime and ownership against sequential or exact models."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from fractions import Fraction

import duckdb
import pytest
from pyspark.sql import functions as F

from deskpulse import schemas
from deskpulse.functions.sequences import with_neighbours
from deskpulse.operators import health, similar
from deskpulse.plans import reports
from deskpulse.sources.tables import read_dims, read_table

UTC = dt.timezone.utc
START = dt.datetime(2025, 4, 1, tzinfo=UTC)


def table(folder: str, name: str) -> list[dict]:
    found = duckdb.sql(f"SELECT * FROM '{folder}/{name}.parquet'")
    return [dict(zip(found.columns, row, strict=True)) for row in found.fetchall()]


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_neighbours_across_slices(spark, size):
    draw = random.Random(size)
    rows = [(draw.choice(["a", "b", None]), at, draw.choice([1, 2, None])) for at in draw.sample(range(-50, 400), 120)]
    found = with_neighbours(spark.createDataFrame(rows, "k string, at long, x int"), ["k"], "at", F.col("x"), size).collect()
    for key in ("a", "b", None):
        own = sorted((r["at"], r) for r in found if r["k"] == key)
        values = [r["x"] for _, r in own]
        assert [r["position"] for _, r in own] == list(range(1, len(own) + 1))
        assert [r["previous"] and r["previous"]["v"] for _, r in own] == [None, *values[:-1]]
        assert [r["following"] and r["following"]["v"] for _, r in own] == [*values[1:], None]
        assert own[0][1]["previous"] is None and own[-1][1]["following"] is None
    assert len(found) == len(rows)


def brute_similar(tickets: list[dict], k: int, least: Fraction) -> set[tuple]:
    words = {t["id"]: {w.lower() for w in re.findall(r"[^\W\d_]+", t["title"])} for t in tickets}
    found = set()
    for t in tickets:
        if t["status_id"] not in (1, 2, 3) or not words[t["id"]]:
            continue
        able = []
        for o in tickets:
            if o["status_id"] == 4 and o["category_id"] == t["category_id"] and len((o["description"] or "").rstrip(" ")) >= 20:
                both, either = words[t["id"]] & words[o["id"]], words[t["id"]] | words[o["id"]]
                if both and Fraction(len(both), len(either)) >= least:
                    at = o["resolved_at"].timestamp() if o["resolved_at"] else float("-inf")
                    able.append((-Fraction(len(both), len(either)), -at, -o["id"]))
        found |= {(t["id"], n, -i, float(-score)) for n, (score, _, i) in enumerate(sorted(able)[:k], 1)}
    return found


def test_similar_tickets_equal_comparing_all(spark, sf0001):
    tickets, dims = read_table(spark, sf0001, "tickets"), read_dims(spark, sf0001)
    rows = table(sf0001, "tickets")
    for k, least in ((3, Fraction(1, 2)), (2, Fraction(1, 5))):
        found = set(map(tuple, similar.similar_resolved_tickets(tickets, dims, k, float(least)).collect()))
        assert found == brute_similar(rows, k, least) and found
    draw = random.Random(3)
    # Made-up titles of common words, with digits, case and order that must not matter.
    made = []
    for i in range(300):
        title = " ".join(draw.choice(["VPN", "vpn2", "not", "Not", "working", "é", "a-b", "printer", "7"]) for _ in range(draw.randrange(1, 6)))
        resolved = START - dt.timedelta(hours=draw.randrange(4)) if draw.random() < 0.8 else None
        made.append(dict(id=i, title=title, description=draw.choice([None, "x" * 20, "x" * 19 + " "]), status_id=draw.randrange(1, 6), category_id=draw.choice([1, 2]), resolved_at=resolved))
    names = [f.name for f in schemas.TICKETS.fields]
    frame = spark.createDataFrame([tuple(m.get(n) for n in names) for m in made], schemas.TICKETS)
    assert set(map(tuple, similar.similar_resolved_tickets(frame, dims).collect())) == brute_similar(made, 3, Fraction(1, 2))


def test_disk_forecasts_equal_exact_arithmetic(spark):
    draw = random.Random(5)
    rows, n = [], 0
    for disk in range(12):
        for _ in range(draw.choice([1, 2, 60])):
            at = dt.datetime(2041, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=draw.randrange(10**11))
            n += 1
            rows.append((n, at, at, draw.choice(["disk", " DISK"]), f"d{disk}", draw.choice([draw.uniform(-5, 105), 80.0, None]), None, None))
    rows += rows[:5]
    as_of = dt.datetime(2041, 1, 3, tzinfo=UTC)
    found = {r["target"]: r for r in health.disk_full_forecast(spark.createDataFrame(rows, schemas.TABLES["health_samples"]), as_of).collect()}
    points: dict = {}
    for _, at, _, _, target, reading, *_ in set(rows):
        if reading is not None and 0 <= reading <= 100:
            points.setdefault(target, []).append((Fraction((at - as_of) // dt.timedelta(microseconds=1), 86_400_000_000), Fraction(reading)))
    assert found.keys() == points.keys()
    for target, own in points.items():
        r, x, y = found[target], sum(p[0] for p in own) / len(own), sum(p[1] for p in own) / len(own)
        spread = sum((p[0] - x) ** 2 for p in own)
        assert r["readings"] == len(own)
        if not spread:
            assert r["growth_per_day"] is r["usage"] is r["days_left"] is None
            continue
        slope = sum((p[0] - x) * (p[1] - y) for p in own) / spread
        usage = y - slope * x
        left = 0 if usage >= 85 else (85 - usage) / slope if slope >= 0.001 else None
        assert r["growth_per_day"] == pytest.approx(float(slope), rel=1e-9) and r["usage"] == pytest.approx(float(usage), rel=1e-9)
        assert r["days_left"] == (None if left is None else pytest.approx(float(left), rel=1e-9))


def test_availability_and_ownership(spark, sf0001):
    samples = read_table(spark, sf0001, "health_samples")
    checks, incidents = health.classify_samples(samples), health.detect_incidents(samples)
    outages: dict = {}
    for i in incidents.collect():
        outages.setdefault((i["check_type"], i["target"]), []).append((i["opened_at"], i["recovered_at"]))
    times: dict = {}
    for c in checks.collect():
        times.setdefault((c["check_type"], c["target"]), []).append(c["checked_at"])
    for r in health.target_availability(checks, incidents).collect():
        key = r["check_type"], r["target"]
        own, last = times.pop(key), max(times.get(key, []), default=None)
        last = max(own)
        down = [((end or last) - begin).total_seconds() / 3600 for begin, end in outages.get(key, [])]
        hours = (last - min(own)).total_seconds() / 3600
        assert (r["samples"], r["incidents"]) == (len(own), len(down))
        assert r["down_hours"] == pytest.approx(sum(down)) and r["longest_outage_hours"] == pytest.approx(max(down, default=0))
        assert r["availability"] == (pytest.approx(1 - sum(down) / hours) if hours else None)
    assert not times

    users, teams = table(sf0001, "users"), table(sf0001, "teams")
    names = {p["id"]: p["name"] for p in table(sf0001, "ticket_priorities")}
    expected = set()
    for t in table(sf0001, "tickets"):
        name = (t["assignee"] or "").rstrip(" ").lower()
        people = [u["is_active"] for u in users if u["username"].rstrip(" ").lower() == name]
        groups = [any(u["is_active"] and u["team_id"] == g["id"] for u in users) for g in teams if g["name"].rstrip(" ").lower() == name]
        if t["status_id"] <= 3 and not any(people) and not any(groups):
            reason = "unassigned" if not name else "inactive_user" if people else "empty_team" if groups else "unknown_name"
            expected.add((t["id"], names[t["priority_id"]], t["assignee"], reason))
    found = {tuple(r)[:4] for r in reports.unowned_tickets(spark, sf0001).collect()}
    assert found == expected and found
