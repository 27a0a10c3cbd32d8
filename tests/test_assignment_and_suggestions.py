"""Sharing out tickets without an owner, and categories suggested from past wording."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from deskpulse.operators import assignment, suggestions
from deskpulse.plans import desk
from deskpulse.sources.tables import read_table
from tests.helpers import frame, lookup

AS_OF = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def evened(loads: dict[int, int], tickets: int) -> Counter:
    """How many members end with each load when every ticket goes to whoever has the fewest."""
    loads = dict(loads)
    for _ in range(tickets):
        loads[min(loads, key=lambda u: (loads[u], u))] += 1
    return Counter(loads.values())


@pytest.mark.parametrize("block", [3, assignment.BLOCK])
def test_tickets_go_to_the_least_busy(spark, monkeypatch, block):
    monkeypatch.setattr(assignment, "BLOCK", block)
    loads = {1: {1: 9, 2: 0, 3: 4, 200_001: 4}, 2: {5: 2}, 3: {6: 7, 7: 7}, 4: {8: 0, 9: 50}}
    counts = {1: 14, 2: 11, 3: 1, 4: 3, 5: 2, None: 2}
    members = [(user, f"user{user}", team, load) for team, own in loads.items() for user, load in own.items()]
    work, ticket_id = [], 0
    for team, n in counts.items():
        for _ in range(n):
            ticket_id += 60_000
            work.append((ticket_id, team))
    rows = assignment.share_out(
        spark.createDataFrame(work, "ticket_id long, team_id long"),
        spark.createDataFrame(members, "user_id long, username string, team_id long, load long"),
    ).collect()
    assert sorted(r["ticket_id"] for r in rows) == [t for t, _ in work]
    given = defaultdict(Counter)
    for r in rows:
        assert (r["user_id"] is None) == (r["team_id"] not in loads) == (r["load_after"] is None)
        if r["user_id"]:
            given[r["team_id"]][r["user_id"]] += 1
    for team, own in loads.items():
        after = {user: load + given[team][user] for user, load in own.items()}
        assert Counter(after.values()) == evened(own, counts[team])
        assert all(r["load_after"] == after[r["user_id"]] for r in rows if r["team_id"] == team)


def request(seq: int, **payload) -> dict:
    """A create command; the requests here are made up for these tests."""
    return {"seq": seq, "at": AS_OF, "actor": "agent", "kind": "create_ticket", "payload": json.dumps(payload)}


def test_categories_follow_titles_and_words(spark):
    categories = lookup(spark, ["hardware", "network", "other"]).collect()
    past = [("Printer is offline", "paper tray", 1)] * 4 + [("VPN is down", None, 2)] * 5 + [("Hello", "vpn", 3)] * 30
    tickets = frame(spark, "tickets", [{"id": i, "title": t, "description": d, "category_id": c} for i, (t, d, c) in enumerate(past)])
    learned = suggestions.learn_wording(tickets, categories)
    rows = [
        request(1, title="  hello", category="network"),
        request(2, title="HELLO ", description=None),
        request(3, title="The new printer", description="Tray\n stuck"),
        request(4, title="the  NEW printer ", description="tray stuck", category=None),
        request(5, title="Vpn tunnel down"),
        request(5, title="Vpn tunnel down"),
        request(6, title=" \t"),
        request(7, title=None),
        request(8, title="Неизвестно"),
        {**request(9), "payload": '{"title": "cut o'},
    ]
    found = suggestions.category_requests(frame(spark, "desk_commands", rows))
    result = {r["seq"]: tuple(r)[1:] for r in suggestions.suggest_categories(found, learned, categories).collect()}
    assert {seq: r[:2] for seq, r in result.items()} == {
        1: ("network", "other"), 2: (None, "other"), 3: (None, "hardware"), 4: (None, "hardware"), 5: (None, "network"), 8: (None, "other"),
    }
    assert result[1][2] == result[2][2] > result[8][2] > 0 and result[3] == result[4] and all(r[2] <= 1 for r in result.values())
    # Without past tickets every category is equally likely.
    nothing = suggestions.learn_wording(tickets.limit(0), categories)
    equal = suggestions.suggest_categories(found, nothing, categories).collect()
    assert len(equal) == len(result) and all(r["confidence"] == pytest.approx(1 / 3) for r in equal)


def test_known_titles_get_their_category(spark, sf001):
    names = {c["id"]: c["name"] for c in read_table(spark, sf001, "ticket_categories").collect()}
    titles = defaultdict(Counter)
    for t in read_table(spark, sf001, "tickets").select("title", "category_id").collect():
        titles[t["title"].strip().lower()][names[t["category_id"]]] += 1
    asked = suggestions.category_requests(read_table(spark, sf001, "desk_commands")).collect()
    found = {r["seq"]: r["suggested"] for r in desk.suggest_categories(spark, sf001).collect()}
    assert found.keys() == {r["seq"] for r in asked} and set(found.values()) <= set(names.values())
    clear = [(found[r["seq"]], *past) for r in asked if len(past := titles[r["title"].strip().lower()]) == 1 and past.total() >= 20]
    assert clear and sum(a == b for a, b in clear) >= 0.95 * len(clear)
