"""Log parsing and formatting, runbook rules, and store loads."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from deskpulse.operators import rules as RU
from deskpulse.operators import store as ST
from deskpulse.plans import store as store_jobs
from tests.helpers import frame, lookup, ticket, ts


def brute_bursts(times, n, width):
    """Groups by the definition: anchors with n matches ahead, merged windows, members inside."""
    anchors = sorted(t for t, _ in times if sum(1 for u, _ in times if t <= u <= t + width) >= n)
    groups = []
    for a in anchors:
        if groups and a <= groups[-1][1]:
            groups[-1][1] = a + width
        else:
            groups.append([a, a + width])
    out = set()
    for s, e in groups:
        inside = sorted((t, i) for t, i in times if s <= t <= e)
        out.add((inside[0][1], inside[0][0], inside[-1][0], len(inside)))
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 400), min_size=1, max_size=40), st.sampled_from([1800, 7200]))
def test_report_bursts_equal_definition(spark, minutes, slice_seconds):
    base = ts("2025-03-01 00:00:00")
    rows = [ticket(i + 1, "2025-03-01 00:00:00", title="VPN drops", created_at=base + dt.timedelta(minutes=m))
            for i, m in enumerate(minutes)]
    rows.append(ticket(999, "2025-03-01 00:00:00", title="Printer"))
    got = {
        (r["first_ticket_id"], r["started_at"], r["ended_at"], r["tickets"])
        for r in RU.report_bursts(frame(spark, "tickets", rows), "vpn", 3, 30, slice_seconds).collect()
    }
    times = [(base + dt.timedelta(minutes=m), i + 1) for i, m in enumerate(minutes)]
    want = {
        (i, s.replace(tzinfo=None), e.replace(tzinfo=None), c)
        for i, s, e, c in brute_bursts(times, 3, dt.timedelta(minutes=30))
    }
    assert got == want


def test_expiring_certificates_latest_observation(spark):
    as_of = ts("2025-04-08 00:00:00")
    certs = frame(spark, "certificates", [
        {"domain": "A.example.com ", "expires_at": ts("2025-04-01 00:00:00"), "observed_at": ts("2025-03-01 00:00:00"), "issuer": "x"},
        {"domain": "a.example.com", "expires_at": ts("2025-06-01 00:00:00"), "observed_at": ts("2025-03-02 00:00:00"), "issuer": None},
        {"domain": "b.example.com", "expires_at": ts("2025-04-20 00:00:00"), "observed_at": ts("2025-03-02 00:00:00"), "issuer": None},
        {"domain": "b.example.com", "expires_at": ts("2025-04-20 00:00:00"), "observed_at": ts("2025-03-02 00:00:00"), "issuer": "z"},
        {"domain": "c.example.com", "expires_at": ts("2025-04-08 00:00:00"), "observed_at": ts("2025-03-02 00:00:00"), "issuer": "q"},
    ])
    got = {r["domain"]: (r["severity"], r["issuer"], r["days_left"]) for r in RU.expiring_certificates(certs, as_of).collect()}
    assert got == {"b.example.com": ("high", "z", 12.0), "c.example.com": ("critical", "q", 0.0)}


def test_load_dimension_is_idempotent(spark):
    existing = lookup(spark, ["hardware", "software"])
    names = ["hardware ", "Facilities", "facilities", "", None, "Network"]
    once = ST.load_dimension(spark, existing, names)
    assert sorted(tuple(r) for r in once.collect()) == [(1, "hardware"), (2, "software"), (3, "Facilities"), (4, "Network")]
    twice = ST.load_dimension(spark, spark.createDataFrame(once.collect(), once.schema), names)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_load_users_adds_unseen_only(spark):
    existing = frame(spark, "users", [{"id": 5, "username": "ann"}])
    teams = lookup(spark, ["Service Desk", "Network Ops"])
    incoming = spark.createDataFrame(
        [(1, "ANN ", None, None, None, None), (2, "bob", "Bob", None, None, "network ops"),
         (3, "Bob", None, None, "admin", None), (4, "cy", None, None, None, "Nowhere")],
        "pos long, username string, full_name string, email string, role string, team_name string",
    )
    got = {r["username"]: (r["id"], r["team_id"], r["role"]) for r in ST.load_users(existing, teams, incoming).collect()}
    assert got == {"bob": (7, 2, "agent"), "cy": (9, None, "agent")}


def test_write_store_skips_then_forces(spark, sf0001, workdir):
    tickets = spark.read.parquet(f"{sf0001}/tickets.parquet")
    events = spark.read.parquet(f"{sf0001}/ticket_events.parquet")
    first = {r["table_name"]: r["row_count"] for r in store_jobs.write_ticket_store(spark, tickets, events, workdir).collect()}
    assert first == {"tickets": tickets.count(), "ticket_events": events.count(), "health_checks": 0}
    fewer = tickets.limit(3)
    skipped = {r["table_name"]: r["row_count"] for r in store_jobs.write_ticket_store(spark, fewer, events, workdir).collect()}
    assert skipped == first
    forced = {r["table_name"]: r["row_count"] for r in store_jobs.write_ticket_store(spark, fewer, events.limit(2), workdir, force=True).collect()}
    assert forced == {"tickets": 3, "ticket_events": 2, "health_checks": 0}


def test_validation_reports_broken_rows(spark):
    lookups = {n: lookup(spark, v) for n, v in {
        "ticket_priorities": ["critical", "high"], "ticket_statuses": ["open"], "ticket_categories": ["other", "Other "],
        "ticket_sources": ["manual"], "teams": ["Desk"],
    }.items()}
    tables = dict(lookups)
    tables["users"] = frame(spark, "users", [{"id": 1, "username": "ann"}, {"id": 2, "username": "Ann "}, {"id": 3, "username": "b", "team_id": 9}])
    tables["tickets"] = frame(spark, "tickets", [
        ticket(1, "2025-01-01 00:00:00", priority=1, status=1, category_id=1, source_id=1),
        ticket(2, "2025-01-01 00:00:00", priority=7, status=1, category_id=1, source_id=1, assignee_id=42, title="x" * 256),
    ])
    tables["ticket_events"] = frame(spark, "ticket_events", [{"id": 1, "ticket_id": 5, "event_type": None}])
    got = {(r["table_name"], r["row_key"], r["rule"]) for r in ST.validate_ticket_store(tables).collect()}
    assert got == {
        ("tickets", 2, "priority_id_exists"), ("tickets", 2, "assignee_id_exists"), ("tickets", 2, "title_max_length"),
        ("ticket_events", 1, "ticket_id_exists"), ("ticket_events", 1, "event_type_not_null"),
        ("users", 1, "username_unique"), ("users", 2, "username_unique"), ("users", 3, "team_id_exists"),
        ("ticket_categories", 1, "name_unique"), ("ticket_categories", 2, "name_unique"),
    }


def test_lookup_and_actor_resolution(spark):
    from deskpulse.operators import commands as C
    from tests.helpers import standard_dims

    dims = standard_dims(spark)
    feed = spark.createDataFrame([(1, "agent", "High "), (2, "admin", "urgent"), (3, "ghost", "low")], "seq long, actor string, priority string")
    ok, bad = C.resolve_lookup(feed, dims.priorities, "priority", "priority_id")
    assert sorted((r["seq"], r["priority_id"]) for r in ok.collect()) == [(1, 2), (3, 4)]
    assert [(r["seq"], r["code"]) for r in bad.collect()] == [(2, 400)]
    allowed, rejected = C.resolve_actors(feed, dims.users, admin_only=True)
    assert [r["seq"] for r in allowed.collect()] == [2]
    assert sorted((r["seq"], r["code"]) for r in rejected.collect()) == [(1, 403), (3, 401)]


def _python_records(sf_dir):
    import pandas as pd

    out = []
    for line in pd.read_parquet(f"{sf_dir}/service_logs.parquet").line:
        try:
            doc = json.loads(line)
        except ValueError:
            doc = None
        out.append((line, doc if isinstance(doc, dict) else None))
    return out
