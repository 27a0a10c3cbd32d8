"""Declared schemas of the help-desk tables.

Every stored table is read with its schema stated up front: no inference, no
evolution. Ids are 64-bit, timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_STR = T.StringType()
_BOOL = T.BooleanType()
_TS = T.TimestampType()
_DBL = T.DoubleType()
_INT = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LOOKUP = _struct(("id", _LONG), ("name", _STR))

USERS = _struct(
    ("id", _LONG),
    ("username", _STR),
    ("full_name", _STR),
    ("email", _STR),
    ("phone", _STR),
    ("timezone", _STR),
    ("role", _STR),
    ("team_id", _LONG),
    ("is_active", _BOOL),
    ("created_at", _TS),
)

TICKETS = _struct(
    ("id", _LONG),
    ("title", _STR),
    ("description", _STR),
    ("assignee", _STR),
    ("assignee_id", _LONG),
    ("team_id", _LONG),
    ("reporter", _STR),
    ("escalated", _BOOL),
    ("escalation_count", _INT),
    ("sla_breached", _BOOL),
    ("created_at", _TS),
    ("updated_at", _TS),
    ("resolved_at", _TS),
    ("priority_id", _LONG),
    ("status_id", _LONG),
    ("category_id", _LONG),
    ("source_id", _LONG),
)

TICKET_EVENTS = _struct(
    ("id", _LONG),
    ("author", _STR),
    ("ticket_id", _LONG),
    ("event_type", _STR),
    ("message", _STR),
    ("created_at", _TS),
)

HEALTH_SAMPLES = _struct(
    ("id", _LONG),
    ("checked_at", _TS),
    ("received_at", _TS),
    ("check_type", _STR),
    ("target", _STR),
    ("reading", _DBL),
    ("error", _STR),
    ("free_bytes", _LONG),
)

HEALTH_CHECKS = _struct(
    ("id", _LONG),
    ("target", _STR),
    ("check_type", _STR),
    ("status", _STR),
    ("value", _DBL),
    ("message", _STR),
    ("ticket_id", _LONG),
    ("checked_at", _TS),
)

DESK_COMMANDS = _struct(
    ("seq", _LONG),
    ("at", _TS),
    ("actor", _STR),
    ("kind", _STR),
    ("ticket_id", _LONG),
    ("user_id", _LONG),
    ("payload", _STR),
)

CERTIFICATES = _struct(
    ("domain", _STR),
    ("expires_at", _TS),
    ("observed_at", _TS),
    ("issuer", _STR),
)

SERVICE_LOGS = _struct(("line", _STR))

GAUGES = _struct(
    ("metric", _STR),
    ("label", _STR),
    ("value", _LONG),
    ("observed_at", _TS),
)

REJECTS = _struct(
    ("seq", _LONG),
    ("kind", _STR),
    ("code", _INT),
    ("reason", _STR),
)

TABLES: dict[str, T.StructType] = {
    "ticket_priorities": LOOKUP,
    "ticket_statuses": LOOKUP,
    "ticket_categories": LOOKUP,
    "ticket_sources": LOOKUP,
    "teams": LOOKUP,
    "users": USERS,
    "tickets": TICKETS,
    "ticket_events": TICKET_EVENTS,
    "health_samples": HEALTH_SAMPLES,
    "health_checks": HEALTH_CHECKS,
    "desk_commands": DESK_COMMANDS,
    "certificates": CERTIFICATES,
    "service_logs": SERVICE_LOGS,
    "gauges": GAUGES,
    "rejects": REJECTS,
}

LOOKUP_TABLES = ("ticket_priorities", "ticket_statuses", "ticket_categories", "ticket_sources")

