"""SLA breach and escalation rules, alerts and the replay of recurring runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from deskpulse import schemas
from deskpulse.operators import alerts as A
from deskpulse.operators import sla as E
from tests.helpers import frame, standard_dims, ticket, ts

AS_OF = ts("2025-04-01 00:00:00")


def run_rows(spark, tickets):
    dims = standard_dims(spark)
    return {r["id"]: r for r in E.escalation_run(frame(spark, "tickets", tickets), dims, AS_OF).collect()}


def test_breach_is_strict(spark):
    rows = run_rows(
        spark,
        [ticket(1, "2025-03-31 23:45:00", priority=1), ticket(2, "2025-03-31 23:44:59", priority=1)],
    )
    assert (rows[1]["overdue"], rows[1]["newly_breached"]) == (False, False)
    assert (rows[2]["overdue"], rows[2]["newly_breached"], rows[2]["newly_escalated"]) == (True, True, True)
    assert rows[2]["status"] == "escalated" and rows[2]["escalation_count"] == 1


def test_flag_or_cap_blocks_escalation_but_not_breach(spark):
    rows = run_rows(
        spark,
        [
            ticket(1, "2025-03-30 00:00:00", escalated=True, escalation_count=1),
            ticket(2, "2025-03-30 00:00:00", escalation_count=3),
        ],
    )
    for r in rows.values():
        assert (r["newly_breached"], r["newly_escalated"], r["sla_breached"]) == (True, False, True)
        assert r["updated_at"] == AS_OF.replace(tzinfo=None)


def test_second_run_at_same_instant_changes_nothing(spark):
    dims = standard_dims(spark)
    tickets = frame(spark, "tickets", [ticket(1, "2025-03-30 00:00:00"), ticket(2, "2025-03-31 23:00:00", priority=4)])
    cols = [f.name for f in schemas.TICKETS.fields]
    once = E.escalation_pass(tickets, dims, AS_OF).select(*cols)
    again = E.escalation_run(spark.createDataFrame(once.collect(), schemas.TICKETS), dims, AS_OF)
    assert again.where(F.col("newly_breached") | F.col("newly_escalated")).count() == 0
    assert E.escalation_events(again, AS_OF).count() == 0
    assert A.escalation_alerts(again).count() == 0


def test_event_and_alert_text(spark):
    dims = standard_dims(spark)
    t = frame(spark, "tickets", [ticket(7, "2025-03-31 23:30:00", priority=1, assignee="")])
    run = E.escalation_run(t, dims, AS_OF)
    event = E.escalation_events(run, AS_OF).first()
    assert event["message"] == "Auto-escalated by SLA engine. Priority: critical, Age: 0.5h, SLA: 0.25h. Escalation #1."
    breach = A.breach_alerts(run).first()
    assert breach["fields"] == {
        "Priority": "🔴 Critical", "SLA limit": "0.25h", "Ticket age": "0.5h (0.2h over SLA)", "Assignee": "_Unassigned_",
    }
    assert breach["ticket_line"] == "*#7 — Ticket number 7*"
    esc = A.escalation_alerts(run).first()
    assert (esc["color"], esc["heading"]) == ("#f87171", "⏫ *Ticket escalated* (#1)")
    import json

    payload = json.loads(esc["payload"])
    assert payload["attachments"][0]["color"] == "#f87171"
    assert [b["type"] for b in payload["attachments"][0]["blocks"]] == ["section", "divider", "section", "section", "context"]


def test_replay_equals_repeated_runs(spark):
    dims = standard_dims(spark)
    start, end = AS_OF, AS_OF + dt.timedelta(minutes=30)
    rows = [
        ticket(1, "2025-03-31 23:50:00", priority=1),
        ticket(2, "2025-03-31 23:00:00", priority=2),
        ticket(3, "2025-03-31 23:45:00", priority=1),
        ticket(4, "2025-03-30 00:00:00", escalated=True, escalation_count=1, sla_breached=True),
        ticket(5, "2025-03-31 23:50:00", priority=1, escalation_count=3),
    ]
    replay = {r["id"]: r for r in E.escalation_replay(frame(spark, "tickets", rows), dims, start, end, 120).collect()}
    cols = [f.name for f in schemas.TICKETS.fields]
    state = frame(spark, "tickets", rows)
    first = {}
    at = start
    while at <= end:
        run = E.escalation_run(state, dims, at).collect()
        for r in run:
            if r["newly_breached"]:
                first.setdefault((r["id"], "b"), at)
            if r["newly_escalated"]:
                first.setdefault((r["id"], "e"), at)
        state = spark.createDataFrame(E.escalation_pass(state, dims, at).select(*cols).collect(), schemas.TICKETS)
        at += dt.timedelta(seconds=120)
    def naive(x):
        return None if x is None else x.replace(tzinfo=None)

    for i, r in replay.items():
        assert r["breached_at"] == naive(first.get((i, "b")))
        assert r["escalated_at"] == naive(first.get((i, "e")))


def test_escalation_job_writes_a_complete_run(spark, sf0001, workdir):
    from deskpulse.plans import sla as jobs

    summary = jobs.run_escalation(spark, sf0001, workdir, AS_OF).first()
    again = jobs.run_escalation(spark, sf0001, workdir, AS_OF).first()
    assert summary == again
    runs = spark.read.parquet(f"{workdir}/run=*/summary.parquet").count()
    assert runs == 2
    tickets = spark.read.parquet(f"{workdir}/run=*/tickets.parquet")
    assert tickets.count() == 2 * spark.read.parquet(f"{sf0001}/tickets.parquet").count()
