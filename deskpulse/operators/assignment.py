"""Even distribution of tickets without an owner over the members of their teams."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import schemas
from deskpulse.functions.columns import norm
from deskpulse.functions.sequences import running_total
from deskpulse.operators.search import unowned_tickets
from deskpulse.operators.views import with_names
from deskpulse.sources.tables import Dims

#: A member's places are listed in blocks of this many, so that no row holds a list of all of them.
BLOCK = 10_000


def member_loads(tickets: DataFrame, dims: Dims) -> DataFrame:
    """Active users with a team, and how many active tickets name them: user_id, username, team_id and load."""
    active = with_names(tickets.select("assignee", "status_id"), dims, ("status",)).where(F.col("status").isin("open", "in_progress", "escalated"))
    named = active.where("assignee is not null").groupBy(norm("assignee").alias("__name")).agg(F.count(F.lit(1)).alias("__n"))
    users = dims.users.where("is_active and team_id is not null").select(F.col("id").alias("user_id"), "username", "team_id")
    loads = users.join(named, norm("username") == F.col("__name"), "left")
    return loads.select("user_id", "username", "team_id", F.coalesce("__n", F.lit(0)).alias("load"))


def _levels(members: DataFrame, work: DataFrame) -> DataFrame:
    """Per team with work: the highest load (``top``) that still gets tickets, the common load afterwards (``level``), and how many members get one more (``extra``).

    Tickets fill the members with the smallest loads first. Members are counted
    by load, and a team has far fewer different loads than tickets or members.
    """
    by_load = members.groupBy("team_id", "load").agg(F.count(F.lit(1)).alias("n"))
    upward = Window.partitionBy("team_id").orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = by_load.select("team_id", "load", F.sum("n").over(upward).alias("people"), F.sum(F.col("n") * F.col("load")).over(upward).alias("held"))
    tickets = work.groupBy("team_id").agg(F.count(F.lit(1)).alias("tickets"))
    reached = sums.join(tickets, "team_id").where(F.col("people") * F.col("load") - F.col("held") <= F.col("tickets"))
    last = reached.groupBy("team_id").agg(F.max(F.struct("load", "people", (F.col("held") + F.col("tickets")).alias("total"))).alias("last"))
    extra = F.col("last.total") % F.col("last.people")
    level = F.expr("last.total div last.people")
    return last.select("team_id", F.col("last.load").alias("top"), level.alias("level"), extra.alias("extra"))


def share_out(work: DataFrame, members: DataFrame) -> DataFrame:
    """Give every ticket (ticket_id, team_id) to a member of its team (see :func:`member_loads`).

    Returns ticket_id, team_id, user_id, username and load_after, the
    member's load with all tickets given out. Nobody who gets a ticket ends more than one above
    another member. Tickets without a team, or of one without members, have no user.
    """
    filled = members.join(_levels(members, work), "team_id").where(F.col("load") <= F.col("top"))
    filled = running_total(filled, ["team_id"], "user_id", F.lit(1), "number")
    filled = filled.withColumn("load_after", F.col("level") + (F.col("number") <= F.col("extra")).cast("long"))
    filled = running_total(filled, ["team_id"], "user_id", F.col("load_after") - F.col("load"), "end")
    start = F.col("end") - (F.col("load_after") - F.col("load")) + 1
    places = filled.withColumn("start", start).where("start <= end")
    places = places.withColumn("first", F.explode(F.sequence("start", "end", F.lit(BLOCK).cast("long"))))
    place = F.explode(F.sequence("first", F.least(F.col("first") + BLOCK - 1, F.col("end"))))
    places = places.select("team_id", "user_id", "username", "load_after", place.alias("place"))
    numbered = running_total(work.where("team_id is not null"), ["team_id"], "ticket_id", F.lit(1), "place")
    owners = numbered.join(places, ["team_id", "place"]).select("ticket_id", "user_id", "username", "load_after")
    return work.join(owners, "ticket_id", "left").select("ticket_id", "team_id", "user_id", "username", "load_after")


def assign_unowned(tickets: DataFrame, dims: Dims) -> DataFrame:
    """An owner for each active ticket that nobody works on, as :func:`share_out` returns them."""
    unowned = unowned_tickets(tickets, dims).select("id")
    work = tickets.join(unowned, "id", "left_semi").select(F.col("id").alias("ticket_id"), "team_id")
    return share_out(work, member_loads(tickets, dims))


def assigned_tickets(tickets: DataFrame, owners: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """The tickets that got an owner, as they are afterwards."""
    given = owners.where("user_id is not null").select(F.col("ticket_id").alias("id"), "user_id", "username")
    changed = {"assignee": F.col("username"), "assignee_id": F.col("user_id"), "updated_at": F.lit(as_of)}
    return tickets.join(given, "id").withColumns(changed).select(*schemas.TICKETS.names)


def assignment_events(owners: DataFrame, as_of: _dt.datetime, id_base: Column) -> DataFrame:
    """An 'updated' event for each ticket that got an owner; its id is the ticket's above ``id_base``."""
    return owners.where("user_id is not null").select(
        (id_base + F.col("ticket_id")).alias("id"),
        F.lit(None).cast("string").alias("author"),
        "ticket_id",
        F.lit("updated").alias("event_type"),
        F.concat(F.lit("Assigned to "), F.col("username")).alias("message"),
        F.lit(as_of).alias("created_at"),
    )
