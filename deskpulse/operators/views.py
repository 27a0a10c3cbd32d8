"""Joined views of the ticket store: names resolved, events nested, rosters.

Lookups and teams have a fixed, small number of rows, so they are broadcast:
joining them never shuffles the ticket table. Users grow with the data, so
their joins are left to the planner, which broadcasts them only while their
measured size stays under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.sources.tables import Dims

_LOOKUP_FIELDS = {
    "priority": ("priority_id", "priorities"),
    "status": ("status_id", "statuses"),
    "category": ("category_id", "categories"),
    "source": ("source_id", "sources"),
}


def join_name(df: DataFrame, dim: DataFrame, id_col: str, name_col: str, how: str = "left") -> DataFrame:
    """Add ``name_col`` from a fixed-size (id, name) dimension, matched on ``id_col``."""
    key = f"__{name_col}_id"
    small = F.broadcast(dim.select(F.col("id").alias(key), F.col("name").alias(name_col)))
    return df.join(small, df[id_col] == small[key], how).drop(key)


def with_names(t: DataFrame, dims: Dims, names=("priority", "status", "category", "source"), how="left") -> DataFrame:
    """Tickets with the requested lookup names added; only those asked are joined."""
    for name in names:
        id_col, attr = _LOOKUP_FIELDS[name]
        t = join_name(t, getattr(dims, attr), id_col, name, how)
    return t


def ticket_view(t: DataFrame, dims: Dims) -> DataFrame:
    """Every ticket with priority, status, category, source, team and assignee names.

    ``assignee_name`` is the full name of the user in ``assignee_id``, or the
    username when the full name is null or empty.
    """
    v = with_names(t, dims)
    v = join_name(v, dims.teams, "team_id", "team_name")
    people = dims.users.select(
        F.col("id").alias("__uid"),
        F.coalesce(F.nullif(F.col("full_name"), F.lit("")), F.col("username")).alias("assignee_name"),
    )
    v = v.join(people, v["assignee_id"] == people["__uid"], "left").drop("__uid")
    return v.select(
        "id", "title", "assignee", "assignee_id", "team_id", "priority", "status", "category", "source",
        "team_name", "assignee_name", "escalated", "sla_breached", "created_at", "resolved_at",
    )


def attach_events(t: DataFrame, events: DataFrame) -> DataFrame:
    """Each ticket with its events nested, ordered by (created_at, id); ``[]`` when none."""
    per_ticket = events.groupBy("ticket_id").agg(
        F.array_sort(
            F.collect_list(F.struct("created_at", "id", "event_type", "message", "author"))
        ).alias("__ev")
    )
    nested = per_ticket.select(
        "ticket_id",
        F.transform(
            "__ev",
            lambda e: F.struct(
                e["id"].alias("id"),
                e["event_type"].alias("event_type"),
                e["message"].alias("message"),
                e["author"].alias("author"),
                e["created_at"].alias("created_at"),
            ),
        ).alias("events"),
    )
    ids = t.select(F.col("id").alias("ticket_id"))
    empty = F.array().cast(nested.schema["events"].dataType)
    return ids.join(nested, "ticket_id", "left").select(
        "ticket_id", F.coalesce("events", empty).alias("events")
    )


def team_roster(teams: DataFrame, users: DataFrame) -> DataFrame:
    """Each team with its active members ordered by id; empty teams get ``[]``."""
    members = (
        users.where(F.col("is_active") & F.col("team_id").isNotNull())
        .groupBy("team_id")
        .agg(F.array_sort(F.collect_list(F.struct("id", "username", "full_name"))).alias("members"))
    )
    empty = F.array().cast(members.schema["members"].dataType)
    return (
        teams.select(F.col("id").alias("team_id"), "name")
        .join(members, "team_id", "left")
        .select("team_id", "name", F.coalesce("members", empty).alias("members"))
    )


def user_profiles(users: DataFrame, teams: DataFrame) -> DataFrame:
    """Stored profile columns of every user with the team name (null when none)."""
    u = join_name(users, teams, "team_id", "team_name")
    return u.select(
        "id", "username", "full_name", "email", "phone", "timezone", "role", "team_id", "team_name", "is_active"
    )


def lookup_values(dims: Dims) -> DataFrame:
    """The valid names of the four ticket lookups as (dimension, id, name)."""
    parts = [
        dims.priorities.select(F.lit("priority").alias("dimension"), "id", "name"),
        dims.statuses.select(F.lit("status").alias("dimension"), "id", "name"),
        dims.categories.select(F.lit("category").alias("dimension"), "id", "name"),
        dims.sources.select(F.lit("source").alias("dimension"), "id", "name"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def username_of(users: DataFrame, user_id: int) -> str | None:
    """Username of one user id: a single-row lookup used to resolve parameter defaults."""
    row = users.where(F.col("id") == F.lit(user_id)).select("username").limit(1).collect()
    return row[0]["username"] if row else None


# Reference SQL (DuckDB dialect) of the views above, over tables registered as views.
TICKET_VIEW_SQL = """
SELECT t.id, t.title, t.assignee, t.assignee_id, t.team_id, p.name AS priority, s.name AS status,
       c.name AS category, so.name AS source, tm.name AS team_name,
       CASE WHEN u.id IS NULL THEN NULL WHEN u.full_name IS NULL OR u.full_name = '' THEN u.username ELSE u.full_name END
         AS assignee_name,
       t.escalated, t.sla_breached, t.created_at, t.resolved_at
FROM tickets t
LEFT JOIN ticket_priorities p ON p.id = t.priority_id
LEFT JOIN ticket_statuses s ON s.id = t.status_id
LEFT JOIN ticket_categories c ON c.id = t.category_id
LEFT JOIN ticket_sources so ON so.id = t.source_id
LEFT JOIN teams tm ON tm.id = t.team_id
LEFT JOIN users u ON u.id = t.assignee_id
"""

USER_PROFILES_SQL = """
SELECT u.id, u.username, u.full_name, u.email, u.phone, u.timezone, u.role, u.team_id, t.name AS team_name, u.is_active
FROM users u LEFT JOIN teams t ON t.id = u.team_id
"""

LOOKUP_VALUES_SQL = """
SELECT 'priority' AS dimension, id, name FROM ticket_priorities
UNION ALL SELECT 'status', id, name FROM ticket_statuses
UNION ALL SELECT 'category', id, name FROM ticket_categories
UNION ALL SELECT 'source', id, name FROM ticket_sources
"""
