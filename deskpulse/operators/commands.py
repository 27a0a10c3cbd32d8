"""Bulk ticket and user changes from a journal of API commands.

Commands apply in ``seq`` order and a rejected command changes nothing. Each
operator validates a whole feed at once with joins against the store (codes
401 unknown actor, 403 forbidden, 404 unknown target, 400 unknown name or id,
422 invalid input), then folds the accepted changes per target: for every
field the accepted command with the largest ``seq`` that carries the key
wins. The fold is a grouped ``max_by`` over a struct, which keeps explicit
nulls and aggregates partially on the map side, so a target with very many
commands never gathers its rows in one task.

New ids come from the command's unique ``seq`` (``base + seq``, base being
the largest existing id), so they are stable when a job is re-run and never
need a global row number.
"""

from __future__ import annotations

import datetime as _dt
import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.config import (
    DEFAULT_SLA,
    EMAIL_MAX,
    FULL_NAME_MAX,
    PHONE_MAX,
    TIMEZONE_MAX,
    TITLE_MAX,
    TITLE_MIN,
    SlaPolicy,
)
from deskpulse.functions.columns import add_hours, map_lookup, norm
from deskpulse.functions.joins import growing
from deskpulse.session import checkpoint_root
from deskpulse.sources.tables import Dims, distinct_commands

TICKET_PATCH_FIELDS = [
    "title", "description", "priority", "status", "category", "assignee", "assignee_id", "team_id", "resolved_at",
]
CREATE_FIELDS = [
    "title", "description", "priority", "category", "assignee", "assignee_id", "team_id", "reporter", "source",
]
IMPORT_FIELDS = [
    "title", "description", "priority", "category", "source", "reporter", "assignee", "status", "created_at", "resolved_at",
]
NOTE_FIELDS = ["event_type", "message"]
PROFILE_FIELDS = ["phone", "timezone"]
ADMIN_FIELDS = ["phone", "timezone", "full_name", "email"]
FIELD_LIMITS = {"phone": PHONE_MAX, "timezone": TIMEZONE_MAX, "full_name": FULL_NAME_MAX, "email": EMAIL_MAX}

REJECT_COLUMNS = ["seq", "kind", "code", "reason"]


# ---------------------------------------------------------------- parsing


def parse_payload(cmds: DataFrame, fields: list[str]) -> DataFrame:
    """Add ``__ok`` (payload is a JSON object), ``__keys`` and one ``p_<field>`` text column per field.

    Values are read as text (numbers keep their JSON spelling) and typed
    later with ``try_cast``, so one bad value never nulls the whole record.
    """
    schema = ", ".join(f"`{f}` string" for f in fields)
    keys = F.json_object_keys("payload")
    parsed = F.from_json("payload", schema)
    return cmds.withColumns({"__keys": keys, "__ok": keys.isNotNull(), "__p": parsed}).withColumns(
        {f"p_{f}": F.col("__p").getField(f) for f in fields}
    ).drop("__p")


def has(key: str) -> Column:
    return F.coalesce(F.array_contains(F.col("__keys"), key), F.lit(False))


def first_failure(*checks: tuple[Column, int, Column]) -> tuple[Column, Column]:
    """The code and reason of the first failing check, or nulls."""
    code, reason = None, None
    for cond, c, text in checks:
        cond = F.coalesce(cond, F.lit(False))
        code = F.when(cond, F.lit(c)) if code is None else code.when(cond, F.lit(c))
        reason = F.when(cond, text) if reason is None else reason.when(cond, text)
    return code.cast("int"), reason


def active_actors(users: DataFrame) -> DataFrame:
    """Active users keyed by normalised username: (``__actor_key``, actor_id, actor_role)."""
    return (
        users.where(F.col("is_active"))
        .groupBy(norm("username").alias("__actor_key"))
        .agg(F.min_by(F.struct(F.col("id").alias("actor_id"), F.col("role").alias("actor_role")), F.col("id")).alias("__a"))
        .select("__actor_key", "__a.actor_id", "__a.actor_role")
    )


#: One actor's commands are joined in so many parts.
ACTOR_PARTS = 16


def with_actor(cmds: DataFrame, users: DataFrame) -> DataFrame:
    """Commands with actor_id and actor_role, null for unknown or inactive actors.

    Commands that have these columns already stay as they are.

    Each actor is there once for each part, so a shared account with a large
    share of all commands does not meet them in one task. The planner does not
    count these copies when it estimates the table's size, and would broadcast
    them all through the driver; hence the merge join.
    """
    if {"actor_id", "actor_role"} <= set(cmds.columns):
        return cmds
    parts = F.explode(F.sequence(F.lit(0), F.lit(ACTOR_PARTS - 1))).alias("__part")
    actors = active_actors(users).select("*", parts).hint("merge")
    part = F.pmod(F.xxhash64(cmds["seq"]), F.lit(ACTOR_PARTS))
    same = (norm(cmds["actor"]) == actors["__actor_key"]) & (part == actors["__part"])
    return cmds.join(actors, same, "left").drop("__actor_key", "__part")


def _name_ids(cmds: DataFrame, dim: DataFrame, value: str, out: str) -> DataFrame:
    """Resolve a name column to the id of a fixed-size lookup by lower(rtrim)."""
    key = f"__{out}_key"
    small = F.broadcast(
        dim.groupBy(norm("name").alias(key)).agg(F.min("id").alias(out))
    )
    return cmds.join(small, norm(cmds[value]) == small[key], "left").drop(key)


@functools.lru_cache(maxsize=64)
def _valid_names(dim: DataFrame) -> str:
    """The names of a fixed-size lookup as listed in error messages (read once per table)."""
    return str([r["name"] for r in dim.orderBy("id").select("name").collect()])


def _invalid_name(label: str, value: Column, valid: str) -> Column:
    return F.concat(F.lit(f"No {label} is called '"), F.coalesce(value, F.lit("")), F.lit(f"'; known are {valid}"))


def _max_id(df: DataFrame) -> Column:
    """The largest id of a table as a scalar subquery-free literal."""
    value = df.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    return F.lit(int(value)).cast("long")


@dataclass(frozen=True)
class Lifetimes:
    """When each ticket exists: from after ``born_seq`` until ``death_seq``.

    Tickets of the stored snapshot are born at seq -1 (before every command);
    ``death_seq`` is null while the ticket is not deleted.
    """

    frame: DataFrame

    @staticmethod
    def of_snapshot(tickets: DataFrame) -> "Lifetimes":
        return Lifetimes(
            tickets.select(
                F.col("id").alias("__tid"), F.lit(-1).cast("long").alias("__born"), F.lit(None).cast("long").alias("__death")
            )
        )


def with_existence(cmds: DataFrame, lifetimes: Lifetimes) -> DataFrame:
    """Add ``__exists``: the command's ticket exists at the command's seq."""
    lt = lifetimes.frame
    j = cmds.join(growing(lt), cmds["ticket_id"] == lt["__tid"], "left")
    exists = lt["__tid"].isNotNull() & (F.col("seq") > F.col("__born")) & (
        F.col("__death").isNull() | (F.col("seq") < F.col("__death"))
    )
    return j.withColumn("__exists", exists).drop("__tid", "__born", "__death")


# ---------------------------------------------------------------- create


@dataclass(frozen=True)
class Outcome:
    """Per-command result of a feed: the output rows, the accepted rows, the rejects and changed ticket rows."""

    rows: DataFrame
    accepted: DataFrame
    rejects: DataFrame
    tickets: DataFrame | None = None


def _rejects(validated: DataFrame, kind: str) -> DataFrame:
    return validated.where(F.col("code").isNotNull()).select("seq", F.lit(kind).alias("kind"), "code", "reason")


def create_tickets(
    commands: DataFrame, tickets: DataFrame, dims: Dims, ticket_id_base: Column | None = None
) -> Outcome:
    """Validate create commands and build the accepted tickets.

    Rejected with 401 when the actor is not an active user (the health
    monitor may create ``auto`` tickets), 422 for an invalid payload or a
    title outside 5 to 255 characters or a priority, category or source given
    as null, 400 for an unknown one, or an unknown assignee_id or team_id.
    """
    base = ticket_id_base if ticket_id_base is not None else _max_id(tickets)
    c = parse_payload(distinct_commands(commands, "create_ticket"), CREATE_FIELDS)
    c = c.withColumns(
        {
            "__priority": F.when(has("priority"), F.col("p_priority")).otherwise(F.lit("medium")),
            "__category": F.when(has("category"), F.col("p_category")).otherwise(F.lit("other")),
            "__source": F.when(has("source"), F.col("p_source")).otherwise(F.lit("manual")),
            "__assignee_id": F.col("p_assignee_id").try_cast("long"),
            "__team_id": F.col("p_team_id").try_cast("long"),
        }
    )
    c = with_actor(c, dims.users)
    c = _name_ids(c, dims.priorities, "__priority", "priority_id")
    c = _name_ids(c, dims.categories, "__category", "category_id")
    c = _name_ids(c, dims.sources, "__source", "source_id")
    people = dims.users.select(F.col("id").alias("__uid"), F.col("username").alias("__uname"))
    c = c.join(growing(people), c["__assignee_id"] == people["__uid"], "left")
    teams = F.broadcast(dims.teams.select(F.col("id").alias("__team_ok")))
    c = c.join(teams, c["__team_id"] == teams["__team_ok"], "left")

    monitor = (F.col("actor") == "health_monitor") & (norm("__source") == "auto")
    title_len = F.length("p_title")
    code, reason = first_failure(
        (F.col("actor_id").isNull() & ~monitor, 401, F.concat(F.lit("Unknown or inactive user '"), F.col("actor"), F.lit("'"))),
        (~F.col("__ok"), 422, F.lit("Payload is not a JSON object")),
        (F.col("p_title").isNull() | (title_len < TITLE_MIN) | (title_len > TITLE_MAX), 422,
         F.lit(f"title must be {TITLE_MIN} to {TITLE_MAX} characters")),
        (F.col("__priority").isNull() | F.col("__category").isNull() | F.col("__source").isNull(), 422,
         F.lit("priority, category and source must not be null")),
        (F.col("__assignee_id").isNotNull() & F.col("__uid").isNull(), 400,
         F.concat(F.lit("User "), F.col("__assignee_id").cast("string"), F.lit(" not found"))),
        (F.col("priority_id").isNull(), 400, _invalid_name("priority", F.col("__priority"), _valid_names(dims.priorities))),
        (F.col("category_id").isNull(), 400, _invalid_name("category", F.col("__category"), _valid_names(dims.categories))),
        (F.col("source_id").isNull(), 400, _invalid_name("source", F.col("__source"), _valid_names(dims.sources))),
        (F.col("__team_id").isNotNull() & F.col("__team_ok").isNull(), 400,
         F.concat(F.lit("Team "), F.col("__team_id").cast("string"), F.lit(" not found"))),
        (F.col("p_assignee_id").isNotNull() & F.col("__assignee_id").isNull(), 422, F.lit("assignee_id must be an integer")),
        (F.col("p_team_id").isNotNull() & F.col("__team_id").isNull(), 422, F.lit("team_id must be an integer")),
    )
    v = c.withColumns({"code": code, "reason": reason}).withColumn("accepted", F.col("code").isNull())
    ok = F.col("accepted")

    def keep(value: Column) -> Column:
        return F.when(ok, value)

    rows = v.select(
        "seq",
        keep(base + F.col("seq")).alias("ticket_id"),
        "accepted",
        "code",
        keep(F.col("p_title")).alias("title"),
        keep(F.when(F.col("__uid").isNotNull(), F.col("__uname")).otherwise(F.col("p_assignee"))).alias("assignee"),
        keep(F.when(F.coalesce(F.col("p_reporter"), F.lit("")) == "", F.col("actor")).otherwise(F.col("p_reporter"))).alias(
            "reporter"
        ),
        keep(F.col("priority_id")).alias("priority_id"),
        keep(F.col("category_id")).alias("category_id"),
        keep(F.col("source_id")).alias("source_id"),
        keep(F.col("at")).alias("created_at"),
        "reason",
        F.col("p_description").alias("__description"),
        F.col("__assignee_id").alias("__assignee_id"),
        F.col("__team_id").alias("__team_id"),
        F.col("actor").alias("__actor"),
        F.col("__source").alias("__source_text"),
    )
    accepted = rows.where(F.col("accepted"))
    return Outcome(rows, accepted, _rejects(rows, "create_ticket"))


def created_ticket_rows(accepted: DataFrame, open_status_id: Column) -> DataFrame:
    """Stored ticket rows of accepted create commands: open, unflagged, count 0."""
    return accepted.select(
        F.col("ticket_id").alias("id"),
        "title",
        F.col("__description").alias("description"),
        "assignee",
        F.col("__assignee_id").alias("assignee_id"),
        F.col("__team_id").alias("team_id"),
        "reporter",
        F.lit(False).alias("escalated"),
        F.lit(0).cast("int").alias("escalation_count"),
        F.lit(False).alias("sla_breached"),
        "created_at",
        F.col("created_at").alias("updated_at"),
        F.lit(None).cast("timestamp").alias("resolved_at"),
        "priority_id",
        open_status_id.alias("status_id"),
        "category_id",
        "source_id",
    )


def created_events(accepted: DataFrame, event_id_base: Column) -> DataFrame:
    """One ``created`` audit event per accepted create: 'Created by {actor} via {source}'."""
    return accepted.select(
        (event_id_base + F.col("seq")).alias("id"),
        F.lit(None).cast("string").alias("author"),
        "ticket_id",
        F.lit("created").alias("event_type"),
        F.concat(F.lit("Created by "), F.col("__actor"), F.lit(" via "), F.coalesce(F.col("__source_text"), F.lit("None"))).alias(
            "message"
        ),
        "created_at",
    )


# ---------------------------------------------------------------- patch


def validate_ticket_patches(
    commands: DataFrame, lifetimes: Lifetimes, dims: Dims
) -> DataFrame:
    """Parsed patch commands with ``code``/``reason`` (null when accepted) and resolved values."""
    c = parse_payload(distinct_commands(commands, "patch_ticket"), TICKET_PATCH_FIELDS)
    c = c.withColumns(
        {
            "__resolved_at": F.col("p_resolved_at").try_cast("timestamp"),
            "__assignee_id": F.col("p_assignee_id").try_cast("long"),
            "__team_id": F.col("p_team_id").try_cast("long"),
        }
    )
    c = with_actor(c, dims.users)
    c = with_existence(c, lifetimes)
    c = _name_ids(c, dims.priorities, "p_priority", "__priority_id")
    c = _name_ids(c, dims.statuses, "p_status", "__status_id")
    c = _name_ids(c, dims.categories, "p_category", "__category_id")
    people = dims.users.select(F.col("id").alias("__uid"), F.col("username").alias("__uname"))
    c = c.join(growing(people), c["__assignee_id"] == people["__uid"], "left")
    teams = F.broadcast(dims.teams.select(F.col("id").alias("__team_ok")))
    c = c.join(teams, c["__team_id"] == teams["__team_ok"], "left")

    def bad_name(key: str, id_col: str) -> Column:
        return has(key) & F.col(id_col).isNull()

    title_len = F.length("p_title")
    code, reason = first_failure(
        (F.col("actor_id").isNull(), 401, F.concat(F.lit("Unknown or inactive user '"), F.col("actor"), F.lit("'"))),
        (~F.col("__ok"), 422, F.lit("Payload is not a JSON object")),
        (has("resolved_at") & F.col("p_resolved_at").isNotNull() & F.col("__resolved_at").isNull(), 422,
         F.lit("resolved_at is not a valid datetime")),
        (~F.col("__exists"), 404, F.concat(F.lit("Ticket "), F.col("ticket_id").cast("string"), F.lit(" not found"))),
        (bad_name("priority", "__priority_id"), 400, _invalid_name("priority", F.col("p_priority"), _valid_names(dims.priorities))),
        (bad_name("status", "__status_id"), 400, _invalid_name("status", F.col("p_status"), _valid_names(dims.statuses))),
        (bad_name("category", "__category_id"), 400, _invalid_name("category", F.col("p_category"), _valid_names(dims.categories))),
        (has("title") & (F.col("p_title").isNull() | (title_len < TITLE_MIN) | (title_len > TITLE_MAX)), 422,
         F.lit(f"title must be {TITLE_MIN} to {TITLE_MAX} characters")),
        (has("assignee_id") & F.col("p_assignee_id").isNotNull() & F.col("__assignee_id").isNull(), 422,
         F.lit("assignee_id must be an integer")),
        (has("team_id") & F.col("p_team_id").isNotNull() & F.col("__team_id").isNull(), 422, F.lit("team_id must be an integer")),
        (F.col("__assignee_id").isNotNull() & F.col("__uid").isNull(), 400,
         F.concat(F.lit("User "), F.col("__assignee_id").cast("string"), F.lit(" not found"))),
        (F.col("__team_id").isNotNull() & F.col("__team_ok").isNull(), 400,
         F.concat(F.lit("Team "), F.col("__team_id").cast("string"), F.lit(" not found"))),
    )
    return c.withColumns({"code": code, "reason": reason})


def _last(value: Column, present: Column) -> Column:
    """The value of the latest (largest seq) row where ``present``, wrapped so a null survives."""
    return F.max_by(F.struct(value.alias("v")), F.when(present, F.col("seq")))


def latest_values(accepted: DataFrame, by: tuple[str, ...] = ("ticket_id",)) -> DataFrame:
    """Per group of accepted patches, one ``n_<field>`` struct per field: its last value, or null when no patch set it."""
    eff_assignee = F.when(has("assignee"), F.col("p_assignee")).otherwise(
        F.when(F.col("__assignee_id").isNotNull(), F.col("__uname"))
    )
    p = accepted.withColumns(
        {
            "__eff_assignee": eff_assignee,
            "__sets_assignee": has("assignee") | has("assignee_id"),
        }
    )
    return p.groupBy(*by).agg(
        _last(F.col("p_title"), has("title")).alias("n_title"),
        _last(F.col("p_description"), has("description")).alias("n_description"),
        _last(F.col("__priority_id"), has("priority")).alias("n_priority_id"),
        _last(F.col("__status_id"), has("status")).alias("n_status_id"),
        _last(F.col("__category_id"), has("category")).alias("n_category_id"),
        _last(F.col("__eff_assignee"), F.col("__sets_assignee")).alias("n_assignee"),
        _last(F.col("__assignee_id"), has("assignee_id")).alias("n_assignee_id"),
        _last(F.col("__team_id"), has("team_id")).alias("n_team_id"),
        _last(F.col("__resolved_at"), has("resolved_at")).alias("n_resolved_at"),
        F.max(F.when(has("resolved_at"), F.col("seq"))).alias("__last_resolved_key"),
        F.max_by(F.col("at"), F.col("seq")).alias("__updated_at"),
        F.count(F.lit(1)).alias("applied"),
    )


def fold_ticket_patches(accepted: DataFrame, resolved_status_id: Column) -> DataFrame:
    """Per ticket, the fields set by accepted patches, applied in seq order.

    Returns ticket_id, one ``n_<field>`` struct per field (null when no patch
    set it), the first resolution stamp candidate, ``updated_at`` and
    ``applied``.
    """
    agg = latest_values(accepted)
    # The first patch to status resolved after the last explicit resolved_at.
    stamps = (
        accepted.where(has("status") & (F.col("__status_id") == resolved_status_id))
        .select("ticket_id", "seq", "at")
        .join(growing(agg.select("ticket_id", "__last_resolved_key")), "ticket_id")
        .where(F.col("__last_resolved_key").isNull() | (F.col("seq") > F.col("__last_resolved_key")))
        .groupBy("ticket_id")
        .agg(F.min_by("at", "seq").alias("__stamp"))
    )
    return agg.join(growing(stamps), "ticket_id", "left")


def apply_ticket_folds(tickets: DataFrame, folds: DataFrame) -> DataFrame:
    """Tickets with their folded patches applied; only patched tickets are returned."""
    f = folds
    t = tickets.join(growing(f), tickets["id"] == f["ticket_id"], "inner")

    def pick(field: str) -> Column:
        n = F.col(f"n_{field}")
        return F.when(n.isNotNull(), n.getField("v")).otherwise(F.col(field))

    start = pick("resolved_at")
    resolved_at = F.when(start.isNotNull(), start).otherwise(F.col("__stamp"))
    return t.withColumns(
        {
            "title": pick("title"),
            "description": pick("description"),
            "priority_id": pick("priority_id"),
            "status_id": pick("status_id"),
            "category_id": pick("category_id"),
            "assignee": pick("assignee"),
            "assignee_id": pick("assignee_id"),
            "team_id": pick("team_id"),
            "resolved_at": resolved_at,
            "updated_at": F.col("__updated_at"),
        }
    ).drop("__updated_at", "__stamp", "__last_resolved_key", *[c for c in f.columns if c.startswith("n_")])


def updated_events(accepted: DataFrame, event_id_base: Column) -> DataFrame:
    """One ``updated`` event per accepted patch naming the fields sent, in field order."""
    fields = F.filter(F.array(*[F.lit(k) for k in TICKET_PATCH_FIELDS]), lambda k: F.array_contains(F.col("__keys"), k))
    return accepted.select(
        (event_id_base + F.col("seq")).alias("id"),
        F.lit(None).cast("string").alias("author"),
        "ticket_id",
        F.lit("updated").alias("event_type"),
        F.concat(F.lit("Updated by "), F.col("actor"), F.lit(": "), F.array_join(fields, ", ")).alias("message"),
        F.col("at").alias("created_at"),
    )


def status_id_of(dims: Dims, name: str) -> Column:
    return F.lit(_status_ids(dims.statuses).get(name)).cast("long")


@functools.lru_cache(maxsize=64)
def _status_ids(statuses: DataFrame) -> dict:
    """Status name to id, read once per statuses table (a fixed, tiny lookup)."""
    return {r["name"]: r["id"] for r in statuses.select("name", "id").collect()}


PATCH_OUTPUT = [
    "ticket_id", "title", "description", "priority_id", "status_id", "category_id", "assignee", "assignee_id",
    "team_id", "resolved_at", "updated_at", "applied",
]


def patch_tickets(commands: DataFrame, tickets: DataFrame, dims: Dims, lifetimes: Lifetimes | None = None) -> Outcome:
    """Apply partial ticket updates; ``rows`` holds one final row per patched ticket."""
    lifetimes = lifetimes or Lifetimes.of_snapshot(tickets)
    # The validated feed is used by the fold, the resolution stamps and the
    # rejects; checkpointing it keeps each of those plans small.
    checkpoint_root(commands.sparkSession)
    v = validate_ticket_patches(commands, lifetimes, dims).checkpoint()
    accepted = v.where(F.col("code").isNull())
    folds = fold_ticket_patches(accepted, status_id_of(dims, "resolved"))
    patched = apply_ticket_folds(tickets, folds)
    rows = patched.select(*PATCH_OUTPUT)
    return Outcome(rows, accepted, _rejects(v, "patch_ticket"), patched)


# ---------------------------------------------------------------- notes


def add_ticket_notes(commands: DataFrame, lifetimes: Lifetimes, users: DataFrame, event_id_base: Column) -> DataFrame:
    """One row per note command: the new event when accepted, the code when rejected."""
    c = parse_payload(distinct_commands(commands, "add_note"), NOTE_FIELDS)
    c = with_actor(c, users)
    c = with_existence(c, lifetimes)
    code, reason = first_failure(
        (F.col("actor_id").isNull(), 401, F.concat(F.lit("Unknown or inactive user '"), F.col("actor"), F.lit("'"))),
        (~F.col("__exists"), 404, F.lit("Ticket not found")),
        (~F.col("__ok"), 422, F.lit("Payload is not a JSON object")),
    )
    c = c.withColumns({"code": code, "reason": reason}).withColumn("accepted", F.col("code").isNull())
    ok = F.col("accepted")
    return c.select(
        "seq",
        F.when(ok, event_id_base + F.col("seq")).alias("event_id"),
        "ticket_id",
        "accepted",
        "code",
        F.when(ok, F.coalesce(F.col("p_event_type"), F.lit("note"))).alias("event_type"),
        F.when(ok, F.coalesce(F.col("p_message"), F.lit(""))).alias("message"),
        F.when(ok, F.col("actor")).alias("author"),
        F.when(ok, F.col("at")).alias("created_at"),
        "reason",
    )


# ---------------------------------------------------------------- delete


def delete_tickets(commands: DataFrame, lifetimes: Lifetimes, users: DataFrame, events: DataFrame) -> DataFrame:
    """One row per delete command; the first valid delete of a ticket wins, later ones get 404.

    ``events_removed`` counts the ticket's events, aggregated per ticket
    before the join so busy tickets never concentrate event rows.
    """
    c = with_actor(distinct_commands(commands, "delete_ticket"), users)
    c = with_existence(c, lifetimes)
    valid = F.col("actor_id").isNotNull() & F.col("__exists")
    firsts = c.where(valid).groupBy("ticket_id").agg(F.min("seq").alias("__first"))
    c = c.join(growing(firsts), "ticket_id", "left")
    code, reason = first_failure(
        (F.col("actor_id").isNull(), 401, F.concat(F.lit("Unknown or inactive user '"), F.col("actor"), F.lit("'"))),
        (~F.col("__exists") | (F.col("seq") != F.col("__first")), 404,
         F.concat(F.lit("Ticket "), F.col("ticket_id").cast("string"), F.lit(" not found"))),
    )
    c = c.withColumns({"code": code, "reason": reason}).withColumn("accepted", F.col("code").isNull())
    counts = events.groupBy(F.col("ticket_id").alias("__etid")).agg(F.count(F.lit(1)).alias("__n"))
    c = c.join(growing(counts), c["ticket_id"] == counts["__etid"], "left")
    return c.select(
        "seq", "ticket_id", "accepted", "code",
        F.when(F.col("accepted"), F.coalesce(F.col("__n"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("events_removed"),
        "reason",
    )


# ---------------------------------------------------------------- users


def _over_limit(fields: list[str]) -> Column:
    cond = F.lit(False)
    for f in fields:
        cond = cond | (has(f) & (F.length(F.col(f"p_{f}")) > F.lit(FIELD_LIMITS[f])))
    return cond


def validate_profile_patches(commands: DataFrame, users: DataFrame) -> DataFrame:
    """Own-profile commands with their target user and ``code``/``reason``."""
    c = parse_payload(distinct_commands(commands, "patch_profile"), ADMIN_FIELDS)
    c = with_actor(c, users)
    code, reason = first_failure(
        (F.col("actor_id").isNull(), 401, F.concat(F.lit("Unknown or inactive user '"), F.col("actor"), F.lit("'"))),
        (F.col("user_id").isNotNull() & (F.col("user_id") != F.col("actor_id")), 403, F.lit("Users may only edit themselves")),
        (~F.col("__ok") | _over_limit(PROFILE_FIELDS), 422, F.lit("Invalid profile payload")),
    )
    return c.withColumns(
        {"code": code, "reason": reason, "target_id": F.coalesce(F.col("user_id"), F.col("actor_id")), "__fields": F.lit("profile")}
    )


def validate_admin_patches(commands: DataFrame, users: DataFrame) -> DataFrame:
    """Admin user-edit commands with ``code``/``reason``: role before existence before payload."""
    c = parse_payload(distinct_commands(commands, "patch_user"), ADMIN_FIELDS)
    c = with_actor(c, users)
    known = users.select(F.col("id").alias("__known"))
    c = c.join(growing(known), c["user_id"] == known["__known"], "left")
    code, reason = first_failure(
        (F.col("actor_id").isNull(), 401, F.concat(F.lit("Unknown or inactive user '"), F.col("actor"), F.lit("'"))),
        (F.col("actor_role") != "admin", 403, F.lit("Admin only")),
        (F.col("__known").isNull(), 404, F.lit("User not found")),
        (~F.col("__ok") | _over_limit(ADMIN_FIELDS), 422, F.lit("Invalid user payload")),
    )
    return c.withColumns({"code": code, "reason": reason, "target_id": F.col("user_id"), "__fields": F.lit("admin")})


def fold_user_patches(accepted: DataFrame, users: DataFrame) -> DataFrame:
    """Users changed by accepted patches with the resulting phone, timezone, full name and email.

    Own-profile commands carry only phone and timezone; admin commands all
    four fields. For each user and field the latest accepted command with the
    key wins. Users whose commands carried no applicable key are not changed.
    """
    admin = F.col("__fields") == "admin"
    applies = {
        "phone": has("phone"),
        "timezone": has("timezone"),
        "full_name": admin & has("full_name"),
        "email": admin & has("email"),
    }
    any_key = F.lit(False)
    for cond in applies.values():
        any_key = any_key | cond
    agg = (
        accepted.where(any_key)
        .groupBy(F.col("target_id").alias("user_id"))
        .agg(*[_last(F.col(f"p_{f}"), cond).alias(f"n_{f}") for f, cond in applies.items()])
    )
    u = users.join(growing(agg), users["id"] == agg["user_id"], "inner")
    picks = {
        f: F.when(F.col(f"n_{f}").isNotNull(), F.col(f"n_{f}").getField("v")).otherwise(F.col(f)) for f in applies
    }
    return u.withColumns(picks).drop(*[f"n_{f}" for f in applies], "user_id").withColumnRenamed("id", "user_id")


def user_rejects(validated: DataFrame, kind: str) -> DataFrame:
    return _rejects(validated, kind)


# ---------------------------------------------------------------- import


def import_tickets(
    commands: DataFrame, dims: Dims, as_of: _dt.datetime | Column, ticket_id_base: Column, policy: SlaPolicy = DEFAULT_SLA
) -> DataFrame:
    """Past tickets from import commands, by names, with their own status and times.

    ``escalated`` follows the status; ``sla_breached`` is an active status
    whose age at ``as_of`` exceeds the priority's response hours. Rejected
    rows carry ``code`` and ``reason``.
    """
    c = parse_payload(distinct_commands(commands, "import_ticket"), IMPORT_FIELDS)
    c = c.withColumns(
        {"__created": F.col("p_created_at").try_cast("timestamp"), "__resolved": F.col("p_resolved_at").try_cast("timestamp")}
    )
    c = _name_ids(c, dims.priorities, "p_priority", "priority_id")
    c = _name_ids(c, dims.statuses, "p_status", "status_id")
    c = _name_ids(c, dims.categories, "p_category", "category_id")
    c = _name_ids(c, dims.sources, "p_source", "source_id")
    code, reason = first_failure(
        (~F.col("__ok"), 422, F.lit("Payload is not a JSON object")),
        (F.col("p_title").isNull(), 422, F.lit("title is required")),
        (F.col("priority_id").isNull(), 400, _invalid_name("priority", F.col("p_priority"), _valid_names(dims.priorities))),
        (F.col("status_id").isNull(), 400, _invalid_name("status", F.col("p_status"), _valid_names(dims.statuses))),
        (F.col("category_id").isNull(), 400, _invalid_name("category", F.col("p_category"), _valid_names(dims.categories))),
        (F.col("source_id").isNull(), 400, _invalid_name("source", F.col("p_source"), _valid_names(dims.sources))),
        (F.col("__created").isNull(), 422, F.lit("created_at is missing or not a valid datetime")),
    )
    c = c.withColumns({"code": code, "reason": reason})
    status = norm("p_status")
    priority = norm("p_priority")
    hours = map_lookup(priority, dict(policy.response_hours), policy.default_hours)
    escalated = status == "escalated"
    breached = status.isin("open", "in_progress", "escalated") & (F.lit(as_of) > add_hours("__created", hours))
    return c.select(
        "seq",
        (ticket_id_base + F.col("seq")).alias("ticket_id"),
        "priority_id", "status_id", "category_id", "source_id",
        escalated.alias("escalated"),
        F.when(escalated, 1).otherwise(0).cast("int").alias("escalation_count"),
        breached.alias("sla_breached"),
        F.col("__created").alias("created_at"),
        F.col("__created").alias("updated_at"),
        F.col("__resolved").alias("resolved_at"),
        "code", "reason",
        F.col("p_title").alias("title"),
        F.col("p_description").alias("description"),
        F.col("p_assignee").alias("assignee"),
        F.col("p_reporter").alias("reporter"),
    )


def imported_ticket_rows(imported: DataFrame) -> DataFrame:
    """Stored ticket rows of accepted imports."""
    return imported.where(F.col("code").isNull()).select(
        F.col("ticket_id").alias("id"), "title", "description", "assignee",
        F.lit(None).cast("long").alias("assignee_id"), F.lit(None).cast("long").alias("team_id"), "reporter",
        "escalated", "escalation_count", "sla_breached", "created_at", "updated_at", "resolved_at",
        "priority_id", "status_id", "category_id", "source_id",
    )


def backfill_events(t: DataFrame, dims: Dims, policy: SlaPolicy = DEFAULT_SLA) -> DataFrame:
    """Audit trail rebuilt from ticket state: created, escalated (when flagged) and resolved events."""
    from deskpulse.operators.views import join_name

    v = join_name(join_name(t, dims.sources, "source_id", "__source"), dims.priorities, "priority_id", "__priority")
    hours = map_lookup("__priority", dict(policy.response_hours), policy.default_hours)

    def ev(kind: str, msg: Column, at: Column) -> Column:
        return F.struct(F.lit(kind).alias("event_type"), msg.alias("message"), at.alias("created_at"))

    trail = F.array_compact(
        F.array(
            ev("created", F.concat(F.lit("Ticket created via "), F.coalesce("__source", F.lit("None"))), F.col("created_at")),
            F.when(
                F.coalesce(F.col("escalated"), F.lit(False)),
                ev(
                    "escalated",
                    F.concat(F.lit("Auto-escalated: SLA breached. Priority: "), F.coalesce("__priority", F.lit("None")), F.lit(".")),
                    add_hours("created_at", hours),
                ),
            ),
            F.when(
                F.col("resolved_at").isNotNull(),
                ev("resolved", F.lit("Ticket resolved and verified with reporter."), F.col("resolved_at")),
            ),
        )
    )
    return v.select(F.col("id").alias("ticket_id"), F.inline(trail)).select(
        "ticket_id", "event_type", "message", F.lit(None).cast("string").alias("author"), "created_at"
    )


# Reference SQL (DuckDB dialect) of the rebuilt audit trail.
BACKFILL_EVENTS_SQL = """
WITH v AS (
  SELECT t.*, so.name AS source, p.name AS priority FROM tickets t
  LEFT JOIN ticket_sources so ON so.id = t.source_id LEFT JOIN ticket_priorities p ON p.id = t.priority_id
)
SELECT id AS ticket_id, 'created' AS event_type, 'Ticket created via ' || coalesce(source, 'None') AS message,
       NULL::VARCHAR AS author, created_at FROM v
UNION ALL
SELECT id, 'escalated', 'Auto-escalated: SLA breached. Priority: ' || coalesce(priority, 'None') || '.', NULL,
       make_timestamptz(epoch_us(created_at) + CAST(round(CASE priority WHEN 'critical' THEN 0.25 WHEN 'high' THEN 1
         WHEN 'medium' THEN 4 WHEN 'low' THEN 24 ELSE 4 END * 3600000000) AS BIGINT))
FROM v WHERE escalated
UNION ALL
SELECT id, 'resolved', 'Ticket resolved and verified with reporter.', NULL, resolved_at FROM v WHERE resolved_at IS NOT NULL
"""


def resolve_lookup(df: DataFrame, dim: DataFrame, column: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Turn the names in ``column`` into ids of a lookup; split into (resolved, rejected).

    Names compare by lower(rtrim). Rejected rows carry code 400 and a reason
    listing the valid names.
    """
    joined = _name_ids(df, dim, column, out)
    missing = F.col(out).isNull()
    rejected = joined.where(missing).withColumns(
        {"code": F.lit(400), "reason": _invalid_name(column, F.col(column), _valid_names(dim))}
    )
    return joined.where(~missing), rejected


def resolve_actors(feed: DataFrame, users: DataFrame, admin_only: bool = False) -> tuple[DataFrame, DataFrame]:
    """Commands from known, active users with their id and role; split into (allowed, rejected).

    An unknown or inactive actor is rejected with 401; with ``admin_only`` a
    non-admin actor is rejected with 403.
    """
    c = with_actor(feed, users)
    code, reason = first_failure(
        (F.col("actor_id").isNull(), 401, F.concat(F.lit("Unknown or inactive user '"), F.col("actor"), F.lit("'"))),
        (F.lit(admin_only) & (F.col("actor_role") != "admin"), 403, F.lit("Admin only")),
    )
    c = c.withColumns({"code": code, "reason": reason})
    return c.where(F.col("code").isNull()).drop("code", "reason"), c.where(F.col("code").isNotNull())
