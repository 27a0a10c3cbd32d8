"""Ticket lists: filters, text search, team lists, lookups by id and ranked lists.

Filter names are resolved against the small lookup tables while the plan is
built, so the ticket scan receives plain id predicates that Parquet can use
to skip row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.functions.columns import like_contains, norm
from deskpulse.functions.ranking import ordered_positions, top_positions
from deskpulse.operators.views import with_names
from deskpulse.sources.tables import Dims


def resolve_ids(dim: DataFrame, name: str) -> list[int]:
    """Ids of a fixed-size lookup whose name equals ``name`` by lower(rtrim)."""
    rows = dim.where(norm("name") == norm(F.lit(name))).select("id").collect()
    return [r["id"] for r in rows]


def _given(value) -> bool:
    return value is not None and value != ""


def filter_tickets(
    t: DataFrame,
    dims: Dims,
    status: str | None = None,
    priority: str | None = None,
    category: str | None = None,
    assignee: str | None = None,
    escalated: bool | None = None,
) -> DataFrame:
    """Tickets matching every given filter; null or empty means no filter.

    Names compare by lower(rtrim); ``assignee`` matches the assignee text.
    An unknown name matches nothing; ``escalated=False`` does filter.
    """
    for value, dim, column in (
        (status, dims.statuses, "status_id"),
        (priority, dims.priorities, "priority_id"),
        (category, dims.categories, "category_id"),
    ):
        if _given(value):
            ids = resolve_ids(dim, value)
            t = t.where(F.col(column).isin(ids)) if ids else t.where(F.lit(False))
    if _given(assignee):
        t = t.where(norm("assignee") == norm(F.lit(assignee)))
    if escalated is not None:
        t = t.where(F.col("escalated") == F.lit(bool(escalated)))
    v = with_names(t, dims, ("status", "priority", "category"))
    return v.select("id", "title", "status", "priority", "category", "assignee", "escalated")


def search_tickets(t: DataFrame, text: str) -> DataFrame:
    """Tickets whose title or description contains ``text``, ignoring case.

    ``%`` and ``_`` in the text are wildcards; every other character is literal.
    """
    matched = like_contains("title", text) | F.coalesce(like_contains("description", text), F.lit(False))
    return t.where(matched)


def team_tickets(t: DataFrame, users: DataFrame, teams: DataFrame, username: str) -> DataFrame:
    """Tickets whose assignee text equals the user's team name; all tickets for a user without team.

    An unknown user sees nothing. The user and team are single-row lookups
    resolved while the plan is built.
    """
    found = (
        users.where(norm("username") == norm(F.lit(username))).orderBy("id").select("team_id").limit(1).collect()
    )
    if not found:
        return t.where(F.lit(False))
    team_id = found[0]["team_id"]
    if team_id is None:
        return t
    names = teams.where(F.col("id") == F.lit(team_id)).select("name").collect()
    if not names or names[0]["name"] is None:
        return t.where(F.lit(False))
    return t.where(norm("assignee") == norm(F.lit(names[0]["name"])))


def unowned_tickets(t: DataFrame, dims: Dims) -> DataFrame:
    """Active tickets whose assignee text names neither an active user nor a team with active members.

    Returns id, priority, assignee, created_at and the reason: unassigned,
    inactive_user, empty_team or unknown_name. Names compare by lower(rtrim).
    """
    people = dims.users.groupBy(norm("username").alias("__user")).agg(F.coalesce(F.max("is_active"), F.lit(False)).alias("__works"))
    staffed = dims.users.where("is_active").select(F.col("team_id").alias("id")).distinct().withColumn("__staffed", F.lit(True))
    teams = dims.teams.join(staffed, "id", "left").groupBy(norm("name").alias("__team"))
    teams = teams.agg(F.coalesce(F.max("__staffed"), F.lit(False)).alias("__staffed"))
    v = with_names(t, dims).where(F.col("status").isin("open", "in_progress", "escalated"))
    v = v.withColumn("__name", norm("assignee"))
    v = v.join(people, F.col("__name") == F.col("__user"), "left").join(F.broadcast(teams), F.col("__name") == F.col("__team"), "left")
    unassigned = F.coalesce(F.col("__name"), F.lit("")) == ""
    reason = (
        F.when(unassigned, "unassigned")
        .when(F.col("__works") | F.col("__staffed"), None)
        .when(F.col("__user").isNotNull(), "inactive_user")
        .when(F.col("__team").isNotNull(), "empty_team")
        .otherwise("unknown_name")
    )
    return v.withColumn("reason", reason).where("reason is not null").select("id", "priority", "assignee", "reason", "created_at")


def get_tickets(spark: SparkSession, t: DataFrame, ids: list[int]) -> DataFrame:
    """One row per distinct requested id, with ``found`` and the ticket's title and status id.

    The request list is a parameter of bounded size, so it filters the scan before the join.
    """
    wanted = spark.createDataFrame([(int(i),) for i in dict.fromkeys(ids)], T.StructType([T.StructField("id", T.LongType())]))
    hits = t.where(F.col("id").isin([int(i) for i in ids])).select("id", "title", "status_id", F.lit(True).alias("__hit"))
    out = wanted.join(hits, "id", "left")
    return out.select("id", F.coalesce("__hit", F.lit(False)).alias("found"), "title", "status_id")


def active_in_category(t: DataFrame, dims: Dims, category: str = "performance", bucket: str = "hour") -> DataFrame:
    """Open or escalated tickets of one category, with their rank newest first."""
    ids = resolve_ids(dims.categories, category)
    rows = t.where(F.col("category_id").isin(ids)) if ids else t.where(F.lit(False))
    rows = with_names(rows, dims, ("status",), how="inner").where(F.col("status").isin("open", "escalated"))
    ranked = ordered_positions(
        rows.select("id", "title", "created_at", "assignee"),
        bucket=F.date_trunc(bucket, "created_at"),
        bucket_order=F.col("__bucket").desc(),
        order=[F.col("created_at").desc(), F.col("id").desc()],
    )
    return ranked.select("position", "id", "title", "created_at", "assignee")


def missing_root_cause(t: DataFrame, dims: Dims, min_len: int = 20, bucket: str = "hour") -> DataFrame:
    """Resolved tickets whose description is null or shorter than ``min_len`` without trailing spaces.

    Ranked by resolved_at descending (nulls last), ties by id descending.
    """
    ids = resolve_ids(dims.statuses, "resolved")
    rows = t.where(F.col("status_id").isin(ids)) if ids else t.where(F.lit(False))
    rows = rows.where(F.col("description").isNull() | (F.length(F.rtrim("description")) < F.lit(min_len)))
    ranked = ordered_positions(
        rows.select("id", "title", "resolved_at"),
        bucket=F.date_trunc(bucket, "resolved_at"),
        bucket_order=F.col("__bucket").desc_nulls_last(),
        order=[F.col("resolved_at").desc_nulls_last(), F.col("id").desc()],
    )
    return ranked.select("position", "id", "title", "resolved_at")


MAX_PAGE = 200


def page_tickets(t: DataFrame, limit: int = 50, offset: int = 0, bucket: str = "hour") -> DataFrame:
    """One page of the ticket list, newest first (ties by id descending).

    ``limit`` must be 1 to 200 and ``offset`` at least 0; other values give no
    rows. Shallow pages use a top-k; deep pages rank the whole list in
    parallel buckets instead of gathering ``offset + limit`` rows in one task.
    """
    if not (1 <= limit <= MAX_PAGE) or offset < 0:
        return t.select(F.lit(0).cast("long").alias("position"), "id", "title", "created_at").where(F.lit(False))
    order = [F.col("created_at").desc(), F.col("id").desc()]
    rows = t.select("id", "title", "created_at")
    if offset + limit <= 10_000:
        ranked = top_positions(rows, order, limit, offset)
    else:
        ranked = ordered_positions(
            rows, F.date_trunc(bucket, "created_at"), F.col("__bucket").desc(), order
        ).where(F.col("position").between(offset + 1, offset + limit))
    return ranked.select("position", "id", "title", "created_at")


SEARCH_TICKETS_SQL = """
SELECT id, title FROM tickets
WHERE lower(title) LIKE '%vpn%' OR lower(description) LIKE '%vpn%'
"""

ACTIVE_IN_CATEGORY_SQL = """
SELECT row_number() OVER (ORDER BY t.created_at DESC, t.id DESC)::BIGINT AS position,
       t.id, t.title, t.created_at, t.assignee
FROM tickets t
JOIN ticket_statuses s ON s.id = t.status_id
JOIN ticket_categories c ON c.id = t.category_id
WHERE lower(rtrim(c.name)) = 'performance' AND s.name IN ('open', 'escalated')
"""

MISSING_ROOT_CAUSE_SQL = """
SELECT row_number() OVER (ORDER BY t.resolved_at DESC NULLS LAST, t.id DESC)::BIGINT AS position,
       t.id, t.title, t.resolved_at
FROM tickets t JOIN ticket_statuses s ON s.id = t.status_id
WHERE s.name = 'resolved' AND (t.description IS NULL OR length(rtrim(t.description)) < 20)
"""

PAGE_TICKETS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY created_at DESC, id DESC)::BIGINT AS position, id, title, created_at FROM tickets
) WHERE position <= 50
"""

FILTER_TICKETS_SQL = """
SELECT t.id, t.title, s.name AS status, p.name AS priority, c.name AS category, t.assignee, t.escalated
FROM tickets t
LEFT JOIN ticket_statuses s ON s.id = t.status_id
LEFT JOIN ticket_priorities p ON p.id = t.priority_id
LEFT JOIN ticket_categories c ON c.id = t.category_id
WHERE lower(rtrim(s.name)) = 'open' AND lower(rtrim(p.name)) = 'high'
  AND lower(rtrim(t.assignee)) = (SELECT lower(rtrim(username)) FROM users WHERE id = 2)
"""

TEAM_TICKETS_SQL = """
WITH me AS (
  SELECT team_id FROM users
  WHERE lower(rtrim(username)) = (SELECT lower(rtrim(username)) FROM users WHERE id = 2)
  ORDER BY id LIMIT 1
)
SELECT t.id, t.assignee FROM tickets t
WHERE (SELECT team_id FROM me) IS NULL
   OR lower(rtrim(t.assignee)) = (SELECT lower(rtrim(name)) FROM teams WHERE id = (SELECT team_id FROM me))
"""

GET_TICKETS_SQL = """
WITH wanted(id) AS (VALUES (1), (2), (3), (99999999))
SELECT w.id::BIGINT AS id, t.id IS NOT NULL AS found, t.title, t.status_id
FROM wanted w LEFT JOIN tickets t ON t.id = w.id
"""
