"""Small builders for hand-made test tables and a result comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame, SparkSession

from deskpulse import schemas
from deskpulse.sources.tables import Dims

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """An instant from ``YYYY-MM-DD HH:MM:SS[.ffffff]`` in UTC."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A table with its declared schema; missing columns are null."""
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def lookup(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], schemas.LOOKUP)


def standard_dims(spark: SparkSession, users: list[dict] | None = None) -> Dims:
    """The four lookups, one team and (by default) an agent of that team and an admin without team."""
    users = users or [
        {"id": 1, "username": "agent", "full_name": "Agent One", "role": "agent", "team_id": 1, "is_active": True},
        {"id": 2, "username": "admin", "full_name": "Admin", "role": "admin", "team_id": None, "is_active": True},
    ]
    return Dims(
        priorities=lookup(spark, ["critical", "high", "medium", "low"]),
        statuses=lookup(spark, ["open", "in_progress", "escalated", "resolved", "closed"]),
        categories=lookup(spark, ["hardware", "software", "network", "access", "performance", "security", "other"]),
        sources=lookup(spark, ["manual", "auto", "escalation"]),
        teams=lookup(spark, ["Service Desk"]),
        users=frame(spark, "users", users),
    )


def ticket(id: int, created: str, priority: int = 3, status: int = 1, **kw) -> dict:
    row = {
        "id": id, "title": f"Ticket number {id}", "priority_id": priority, "status_id": status, "category_id": 2,
        "source_id": 1, "created_at": ts(created), "updated_at": ts(created), "escalated": False,
        "escalation_count": 0, "sla_breached": False,
    }
    row.update(kw)
    return row


TABLES = [
    "ticket_priorities", "ticket_statuses", "ticket_categories", "ticket_sources", "teams", "users", "tickets",
    "ticket_events", "health_samples", "desk_commands", "certificates", "service_logs",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(UTC).replace(tzinfo=None) if v.tzinfo else v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=_key)


def sql_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    res = duck(sf_dir).execute(sql)
    return [d[0] for d in res.description], sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
