"""Jobs checked against exact or pandas-computed answers, and hand-made cases."""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import functions as F

from deskpulse.operators import alerts as A
from deskpulse.operators import commands as C
from deskpulse.operators import health as H
from deskpulse.plans import desk
from deskpulse.plans import health as health_jobs
from deskpulse.plans import reports as report_jobs
from tests.helpers import frame, standard_dims, ticket, ts


def within_rank(values, q, got):
    """The value's rank lies within q*n +- 0.01*n (plus one rank) of the sorted group."""
    s = sorted(values)
    n = len(s)
    lo, hi = q * n - 0.01 * n - 1, q * n + 0.01 * n + 1
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return any(lo <= r <= hi for r in ranks)


def test_resolution_percentiles_are_ranked_values(spark, sf001):
    got = report_jobs.approx_resolution_percentiles(spark, sf001).collect()
    t = pd.read_parquet(f"{sf001}/tickets.parquet")
    pr = pd.read_parquet(f"{sf001}/ticket_priorities.parquet").set_index("id")["name"]
    t = t[t.resolved_at.notna()]
    minutes = (t.resolved_at.dt.floor("min") - t.created_at.dt.floor("min")).dt.total_seconds() // 60
    hours = (minutes / 60).groupby(t.priority_id.map(pr)).apply(list)
    for r in got:
        assert r["n"] == len(hours[r["priority"]])
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            assert within_rank(hours[r["priority"]], q, r[col])


def test_failing_targets_close_to_exact(spark, sf001):
    got = {(r["day"], r["check_type"]): (r["targets"], r["failing_samples"]) for r in health_jobs.approx_failing_targets_daily(spark, sf001).collect()}
    c = H.classify_samples(spark.read.parquet(f"{sf001}/health_samples.parquet")).where("failing")
    exact = {
        (r["day"], r["check_type"]): (r["t"], r["n"])
        for r in c.groupBy(F.to_date("checked_at").alias("day"), "check_type")
        .agg(F.countDistinct("target").alias("t"), F.count("*").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for k, (t, n) in exact.items():
        assert got[k][1] == n
        assert abs(got[k][0] - t) <= (1 if t < 20 else math.ceil(0.05 * t))


def test_recent_checks_are_the_latest(spark, sf001):
    got = health_jobs.recent_checks(spark, sf001).orderBy("position").collect()
    log = desk.monitor_samples(spark, sf001).toPandas().sort_values(["checked_at", "id"], ascending=False).head(50)
    assert [r["checked_at"] for r in got] == list(log.checked_at)
    assert [r["position"] for r in got] == list(range(1, 51))


def test_nested_events_and_rosters(spark, sf001):
    ev = pd.read_parquet(f"{sf001}/ticket_events.parquet").sort_values(["created_at", "id"])
    want = ev.groupby("ticket_id")["id"].apply(list).to_dict()
    got = {r["ticket_id"]: [e["id"] for e in r["events"]] for r in report_jobs.attach_events(spark, sf001).collect()}
    assert all(got[k] == v for k, v in want.items() if k in got)
    assert all(v == [] for k, v in got.items() if k not in want)
    roster = {r["team_id"]: [m["id"] for m in r["members"]] for r in report_jobs.team_roster(spark, sf001).collect()}
    users = pd.read_parquet(f"{sf001}/users.parquet")
    active = users[users.is_active & users.team_id.notna()].sort_values("id")
    for team_id, members in roster.items():
        assert members == list(active[active.team_id == team_id].id)


def test_notes_codes_and_defaults(spark):
    dims = standard_dims(spark)
    tickets = frame(spark, "tickets", [ticket(1, "2025-04-01 09:00:00")])
    rows = [
        {"seq": 1, "at": ts("2025-04-02 10:00:00"), "actor": "Agent ", "kind": "add_note", "ticket_id": 1, "payload": '{"message": "Called"}'},
        {"seq": 2, "at": ts("2025-04-02 10:00:01"), "actor": "agent", "kind": "add_note", "ticket_id": 1, "payload": '{"event_type": "call", "message": null}'},
        {"seq": 3, "at": ts("2025-04-02 10:00:02"), "actor": "agent", "kind": "add_note", "ticket_id": 9, "payload": "{}"},
        {"seq": 4, "at": ts("2025-04-02 10:00:03"), "actor": "ghost", "kind": "add_note", "ticket_id": 1, "payload": "{}"},
        {"seq": 5, "at": ts("2025-04-02 10:00:04"), "actor": "agent", "kind": "add_note", "ticket_id": 1, "payload": '{"messa'},  # made-up truncated payload
    ]
    out = C.add_ticket_notes(frame(spark, "desk_commands", rows), C.Lifetimes.of_snapshot(tickets), dims.users, F.lit(100))
    got = {r["seq"]: (r["accepted"], r["code"], r["event_type"], r["message"], r["author"], r["event_id"]) for r in out.collect()}
    assert got == {
        1: (True, None, "note", "Called", "Agent ", 101),
        2: (True, None, "call", "", "agent", 102),
        3: (False, 404, None, None, None, None),
        4: (False, 401, None, None, None, None),
        5: (False, 422, None, None, None, None),
    }


def test_import_resolves_names_and_flags(spark):
    dims = standard_dims(spark)

    def imp(seq, **payload):
        return {"seq": seq, "at": ts("2025-04-02 10:00:00"), "actor": "agent", "kind": "import_ticket", "payload": json.dumps(payload)}

    base = {"title": "Old ticket", "priority": "High", "category": "network", "source": "manual"}
    rows = [
        imp(1, **base, status="escalated", created_at="2025-04-07T00:00:00+00:00"),
        imp(2, **base, status="open", created_at="2025-04-07T23:30:00+00:00"),
        imp(3, **base, status="resolved", created_at="2025-03-01T00:00:00+00:00", resolved_at="2025-03-02T00:00:00+00:00"),
        imp(4, **{**base, "priority": "urgent"}, status="open", created_at="2025-04-07T00:00:00+00:00"),
        imp(5, **base, status="open", created_at="yesterday"),
    ]
    out = {r["seq"]: r for r in C.import_tickets(frame(spark, "desk_commands", rows), dims, ts("2025-04-08 00:00:00"), F.lit(10)).collect()}
    assert (out[1]["escalated"], out[1]["escalation_count"], out[1]["sla_breached"], out[1]["ticket_id"]) == (True, 1, True, 11)
    assert (out[2]["sla_breached"], out[2]["priority_id"]) == (False, 2)
    assert out[3]["sla_breached"] is False and out[3]["resolved_at"] is not None
    assert (out[4]["code"], out[5]["code"]) == (400, 422)


def test_incident_ticket_text_and_alerts(spark):
    base = ts("2025-03-01 00:00:00")
    rows = [
        {"id": 1, "checked_at": base, "received_at": base, "check_type": "disk", "target": "h1:/var", "reading": 96.25, "free_bytes": 5 * (1 << 30) + 7},
        {"id": 2, "checked_at": base, "received_at": base, "check_type": "http", "target": "https://x", "reading": None, "error": "timed out"},
        {"id": 3, "checked_at": base, "received_at": base, "check_type": "ram", "target": "h2", "reading": 91.0, "free_bytes": None},
        {"id": 4, "checked_at": base, "received_at": base, "check_type": "cpu", "target": "h3", "reading": 92.0},
    ]
    tickets = {r["incident_id"]: r for r in H.incident_tickets(H.detect_incidents(frame(spark, "health_samples", rows))).collect()}
    assert tickets[1]["title"] == "Disk usage alert: h1:/var at 96.2%"
    assert tickets[1]["description"] == "Disk h1:/var at 96.2% — threshold 85.0%\nFree: 5 GB"
    assert tickets[2]["description"] == "HTTP check failed for https://x: timed out\nTime: 2025-03-01T00:00:00+00:00"
    assert tickets[3]["description"] == "RAM at 91.0% — threshold 90.0%"
    assert (tickets[1]["priority"], tickets[2]["category"], tickets[4]["reporter"]) == ("critical", "network", "health_monitor")
    alerts = A.new_ticket_alerts(
        spark.createDataFrame(
            [(1, "t1", "critical", "performance"), (2, "t2", "medium", "network")],
            "ticket_id long, title string, priority string, category string",
        )
    ).collect()
    assert [(a["ticket_id"], a["heading"]) for a in alerts] == [(1, "🔴 *New CRITICAL ticket auto-created*")]
    assert alerts[0]["fields"]["Source"] == "🤖 Health Monitor"


def test_first_response_counts_match_sql_and_percentiles_are_ranked(spark, sf001):
    from deskpulse.operators.reports import FIRST_RESPONSE_TIMES_SQL
    from tests.helpers import sql_rows

    got = report_jobs.first_response_times(spark, sf001)
    columns, expected = sql_rows(sf001, FIRST_RESPONSE_TIMES_SQL)
    counts = sorted(tuple(r[c] for c in columns) for r in got.collect())
    assert counts == sorted(expected)
    t = pd.read_parquet(f"{sf001}/tickets.parquet")[["id", "created_at", "priority_id"]]
    ev = pd.read_parquet(f"{sf001}/ticket_events.parquet")
    ev = ev[~ev.event_type.isin(["created", "escalated"])].merge(t, left_on="ticket_id", right_on="id", suffixes=("", "_t"))
    ev = ev[ev.created_at >= ev.created_at_t]
    first = ev.groupby("ticket_id").agg(first=("created_at", "min"), created=("created_at_t", "first"), p=("priority_id", "first"))
    first["hours"] = (first["first"] - first["created"]).dt.total_seconds() / 3600
    names = pd.read_parquet(f"{sf001}/ticket_priorities.parquet").set_index("id")["name"]
    groups = first.groupby(first.p.map(names))["hours"].apply(list)
    for r in got.collect():
        assert within_rank(groups[r["priority"]], 0.5, r["p50_hours"])
        assert within_rank(groups[r["priority"]], 0.9, r["p90_hours"])


def test_every_incident_gets_one_ticket(spark, sf001):
    rows = health_jobs.incident_ticket_load(spark, sf001).collect()
    incidents = health_jobs.detect_incidents(spark, sf001).collect()
    assert sorted(r["incident_id"] for r in rows) == sorted(r["incident_id"] for r in incidents)
    assert all(r["accepted"] and r["reporter"] == "health_monitor" and r["source_id"] == 2 for r in rows)
    assert len({r["ticket_id"] for r in rows}) == len(rows)
    top = pd.read_parquet(f"{sf001}/tickets.parquet").id.max()
    assert min(r["ticket_id"] for r in rows) > top
    want = {r["incident_id"]: {"critical": 1, "high": 2}[r["priority"]] for r in incidents}
    assert all(r["priority_id"] == want[r["incident_id"]] for r in rows)
