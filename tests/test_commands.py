"""Ticket and user changes from command feeds, following the API's documented behaviour."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from deskpulse.operators import commands as C
from tests.helpers import frame, standard_dims, ticket, ts


def cmd(seq, kind, payload, actor="agent", ticket_id=None, user_id=None, at=None):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return {
        "seq": seq, "at": ts(at or f"2025-04-02 10:00:{seq:02d}"), "actor": actor, "kind": kind,
        "ticket_id": ticket_id, "user_id": user_id, "payload": text,
    }


def created(spark, commands, tickets=()):
    dims = standard_dims(spark)
    out = C.create_tickets(frame(spark, "desk_commands", commands), frame(spark, "tickets", list(tickets)), dims)
    return {r["seq"]: r for r in out.rows.collect()}


def test_create_defaults_and_rejections(spark):
    rows = created(
        spark,
        [
            cmd(1, "create_ticket", {"title": "Printer jammed", "priority": "high", "category": "hardware"}),
            cmd(2, "create_ticket", {"title": "Mail down", "assignee": "Service Desk", "source": "auto"}),
            cmd(3, "create_ticket", {"title": "ab"}),
            cmd(4, "create_ticket", {"title": "Valid title", "priority": "urgent"}),
            cmd(5, "create_ticket", {"title": "Valid title", "category": "flying"}),
            cmd(6, "create_ticket", {"title": "Valid title"}, actor="nobody"),
            cmd(7, "create_ticket", '{"title": "trunc'),  # made-up truncated payload
            cmd(8, "create_ticket", {"title": "Valid title", "assignee_id": 1, "assignee": "someone"}),
            cmd(9, "create_ticket", {"title": "Monitor made", "source": "auto"}, actor="health_monitor"),
            cmd(10, "create_ticket", {"title": "Valid title", "team_id": 99}),
            cmd(11, "create_ticket", {"title": "High priority", "priority": " HIGH "[1:]}),
        ],
    )
    assert rows[1]["accepted"] and (rows[1]["priority_id"], rows[1]["category_id"], rows[1]["source_id"]) == (2, 1, 1)
    assert rows[1]["reporter"] == "agent" and rows[1]["ticket_id"] == 1
    assert (rows[2]["assignee"], rows[2]["source_id"], rows[2]["category_id"], rows[2]["priority_id"]) == ("Service Desk", 2, 7, 3)
    assert [rows[i]["code"] for i in (3, 4, 5, 6, 7, 10)] == [422, 400, 400, 401, 422, 400]
    assert rows[4]["ticket_id"] is None and "; known are" in rows[4]["reason"]
    assert rows[8]["assignee"] == "agent"
    assert rows[9]["accepted"] and rows[11]["accepted"] and rows[11]["priority_id"] == 2


def patched(spark, tickets, commands):
    dims = standard_dims(spark)
    out = C.patch_tickets(frame(spark, "desk_commands", commands), frame(spark, "tickets", tickets), dims)
    rejects = {r["seq"]: r["code"] for r in out.rejects.collect()}
    return {r["ticket_id"]: r for r in out.rows.collect()}, rejects, out


def test_patch_status_resolution_and_assignee(spark):
    base = [ticket(1, "2025-04-01 09:00:00"), ticket(2, "2025-04-01 09:00:00"), ticket(3, "2025-04-01 09:00:00")]
    rows, rejects, _ = patched(
        spark,
        base,
        [
            cmd(1, "patch_ticket", {"status": "in_progress"}, ticket_id=1),
            cmd(2, "patch_ticket", {"status": "resolved"}, ticket_id=1, at="2025-04-02 11:00:00"),
            cmd(3, "patch_ticket", {"status": "open"}, ticket_id=1),
            cmd(4, "patch_ticket", {"status": "resolved"}, ticket_id=1, at="2025-04-02 12:00:00"),
            cmd(5, "patch_ticket", {"assignee_id": 1, "assignee": "x"}, ticket_id=2),
            cmd(6, "patch_ticket", {"assignee": "not a user"}, ticket_id=3),
            cmd(7, "patch_ticket", {"status": "flying"}, ticket_id=3),
            cmd(8, "patch_ticket", {"status": "open"}, ticket_id=99999),
            cmd(9, "patch_ticket", {"status": "closed"}, ticket_id=3),
        ],
    )
    assert rows[1]["status_id"] == 4 and rows[1]["resolved_at"] == ts("2025-04-02 11:00:00").replace(tzinfo=None)
    assert rows[1]["applied"] == 4
    assert (rows[2]["assignee_id"], rows[2]["assignee"]) == (1, "x")
    assert rows[3]["assignee"] == "not a user" and rows[3]["resolved_at"] is None and rows[3]["status_id"] == 5
    assert rejects == {7: 400, 8: 404}


def test_patch_null_and_empty(spark):
    base = [ticket(1, "2025-04-01 09:00:00", description="old text"), ticket(2, "2025-04-01 09:00:00", description="keep")]
    rows, _, out = patched(
        spark, base, [cmd(1, "patch_ticket", {"description": None}, ticket_id=1), cmd(2, "patch_ticket", {}, ticket_id=2)]
    )
    assert rows[1]["description"] is None
    assert rows[2]["description"] == "keep" and rows[2]["updated_at"] == ts("2025-04-02 10:00:02").replace(tzinfo=None)
    messages = sorted(r["message"] for r in C.updated_events(out.accepted, F.lit(0)).collect())
    assert messages == ["Updated by agent: ", "Updated by agent: description"]


def test_profile_and_admin_edits(spark):
    dims = standard_dims(spark)
    commands = frame(
        spark,
        "desk_commands",
        [
            cmd(1, "patch_profile", {"phone": "+1 555 0100", "timezone": "Europe/Berlin"}),
            cmd(2, "patch_profile", {"full_name": "Renamed"}),
            cmd(3, "patch_user", {"email": "new@example.com"}, actor="admin", user_id=1),
            cmd(4, "patch_user", {"email": "x@example.com"}, actor="agent", user_id=2),
            cmd(5, "patch_user", {"email": "x@example.com"}, actor="admin", user_id=99),
            cmd(6, "patch_profile", {"phone": "0" * 60}),
            cmd(7, "patch_profile", {"phone": None}, user_id=2),
        ],
    )
    own = C.validate_profile_patches(commands, dims.users)
    assert {r["seq"]: r["code"] for r in own.collect()} == {1: None, 2: None, 6: 422, 7: 403}
    users = {r["user_id"]: r for r in C.fold_user_patches(own.where(F.col("code").isNull()), dims.users).collect()}
    assert (users[1]["phone"], users[1]["timezone"], users[1]["full_name"]) == ("+1 555 0100", "Europe/Berlin", "Agent One")
    admin = C.validate_admin_patches(commands, dims.users)
    assert {r["seq"]: r["code"] for r in admin.collect()} == {3: None, 4: 403, 5: 404}


def test_commands_of_a_busy_actor_meet_the_actor_in_parts(spark):
    commands = [cmd(n, "add_note", {}, actor="Agent " if n % 2 else "nobody") for n in range(40)]
    joined = C.with_actor(frame(spark, "desk_commands", commands), standard_dims(spark).users)
    rows = joined.collect()
    assert sorted(r["seq"] for r in rows) == list(range(40))
    assert all((r["actor_id"] is not None) == (r["seq"] % 2 == 1) for r in rows)


def test_copies_of_the_actors_are_never_broadcast(spark):
    commands = frame(spark, "desk_commands", [cmd(1, "add_note", {})])
    joined = C.with_actor(commands, standard_dims(spark).users)
    joined.collect()
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert C.with_actor(joined, standard_dims(spark).users) is joined
