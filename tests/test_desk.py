"""Jobs that continue from each other's loads: what they write, and that unfinished loads are never read."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from deskpulse.plans import desk
from deskpulse.sources.tables import read_table
from tests.helpers import frame, ts

END = dt.datetime(2025, 4, 8, tzinfo=dt.timezone.utc)


def command(seq: int, day: int, kind: str, payload: str = "{}", ticket_id: int | None = None) -> dict:
    return {"seq": seq, "at": ts(f"2025-04-0{day} 10:00:00"), "actor": "agent", "kind": kind, "ticket_id": ticket_id, "payload": payload}


def test_daily_report_keeps_tickets_and_events_out_of_the_driver(spark, sf0001):
    tickets = read_table(spark, sf0001, "tickets")
    ids, events = tickets.select("id"), read_table(spark, sf0001, "ticket_events")
    new = {"born": tickets, "gone": ids.limit(3), "patched": ids, "events": events}
    report = desk._daily_report(new, dt.date(2025, 4, 1), tickets)
    report.collect()
    assert "Broadcast" not in report._jdf.queryExecution().executedPlan().toString()
