"""Loading and checking the stored tables: idempotent dimension and user loads, rule checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.functions.columns import norm


def _max_id(df: DataFrame):
    """The largest id of a table as a literal (one scalar aggregate)."""
    return F.lit(int(df.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])).cast("long")


def load_dimension(spark: SparkSession, existing: DataFrame, names: list[str]) -> DataFrame:
    """The (id, name) table with the missing names added; existing rows never change.

    A listed name is missing when no existing or earlier listed name equals
    it by lower(rtrim). Missing names get ids after the largest existing id,
    in list order. Null and empty names are skipped, so a rerun with the
    output as ``existing`` returns it unchanged. ``names`` is a parameter
    list, so numbering it is a small, bounded step.
    """
    listed = spark.createDataFrame(
        [(i, n) for i, n in enumerate(names) if n is not None and n != ""],
        T.StructType([T.StructField("pos", T.LongType()), T.StructField("name", T.StringType())]),
    )
    first = listed.groupBy(norm("name").alias("__k")).agg(F.min_by("name", "pos").alias("name"), F.min("pos").alias("pos"))
    have = existing.select(norm("name").alias("__k"))
    missing = first.join(have, "__k", "left_anti")
    top = _max_id(existing)
    added = missing.withColumn("id", top + F.row_number().over(Window.orderBy("pos"))).select(
        F.col("id").cast("long"), "name"
    )
    return existing.select("id", "name").unionByName(added)


def load_users(existing: DataFrame, teams: DataFrame, incoming: DataFrame) -> DataFrame:
    """Users to add: incoming usernames not yet present, with their team resolved.

    ``incoming`` has ``pos`` (its order), username, full_name, email, role
    and team_name. A username is unseen when no existing or earlier incoming
    username equals it by lower(rtrim). The team is the one whose name equals
    team_name by lower(rtrim), else null. New ids are the largest existing id
    plus ``pos``, so they are unique and stable on rerun.
    """
    first = incoming.groupBy(norm("username").alias("__k")).agg(
        F.min_by(F.struct("pos", "username", "full_name", "email", "role", "team_name"), "pos").alias("__u")
    )
    have = existing.select(norm("username").alias("__k"))
    fresh = first.join(have, "__k", "left_anti").select("__u.*")
    team_keys = F.broadcast(teams.groupBy(norm("name").alias("__tk")).agg(F.min("id").alias("team_id")))
    fresh = fresh.join(team_keys, norm(fresh["team_name"]) == team_keys["__tk"], "left")
    return fresh.select(
        (_max_id(existing) + F.col("pos")).cast("long").alias("id"),
        "username",
        "full_name",
        "email",
        F.coalesce("role", F.lit("agent")).alias("role"),
        F.col("team_id").cast("long").alias("team_id"),
        F.lit("UTC").alias("timezone"),
        F.lit(True).alias("is_active"),
    )


def _violation(df: DataFrame, table: str, rule: str, key: str = "id") -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_key"), F.lit(rule).alias("rule"))


def _broken_rules(df: DataFrame, table: str, checks: list[tuple[str, Column]]) -> DataFrame:
    """One row per (row, rule) whose check fails, from a single pass over ``df``."""
    hits = F.array_compact(F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(rule)) for rule, bad in checks]))
    return df.select(
        F.lit(table).alias("table_name"), F.col("id").cast("long").alias("row_key"), F.explode(hits).alias("rule")
    )


def _present(df: DataFrame, key: str, ids: DataFrame, flag: str, broadcast: bool) -> DataFrame:
    """``df`` with ``flag`` true where ``key`` matches an id of ``ids``."""
    known = ids.select(F.col("id").alias(f"__{flag}"), F.lit(True).alias(flag)).dropDuplicates([f"__{flag}"])
    known = F.broadcast(known) if broadcast else known
    return df.join(known, df[key] == known[f"__{flag}"], "left").drop(f"__{flag}")


def _duplicate_names(df: DataFrame, table: str, column: str) -> DataFrame:
    """Every row whose ``column`` equals another row's by lower(rtrim)."""
    keyed = df.select("id", norm(column).alias("__k"))
    dupes = keyed.groupBy("__k").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    return _violation(keyed.join(dupes, "__k", "left_semi"), table, f"{column}_unique")


def validate_ticket_store(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, row id, rule) broken; clean tables give no rows.

    Each large table is read once: its reference checks become flags from
    left joins (fixed-size lookups and teams broadcast, users and tickets
    joined by key), and the broken rules of a row are exploded from them.
    """
    t, ev, users, teams = tables["tickets"], tables["ticket_events"], tables["users"], tables["teams"]
    lookups = {
        "priority_id": "ticket_priorities",
        "status_id": "ticket_statuses",
        "category_id": "ticket_categories",
        "source_id": "ticket_sources",
    }
    tv = t.select("id", "title", "assignee_id", "team_id", *lookups)
    for col, dim in lookups.items():
        tv = _present(tv, col, tables[dim], f"__has_{col}", broadcast=True)
    tv = _present(tv, "team_id", teams, "__has_team", broadcast=True)
    tv = _present(tv, "assignee_id", users, "__has_user", broadcast=False)
    checks = [(f"{c}_not_null", F.col(c).isNull()) for c in ("title", *lookups)]
    checks += [(f"{c}_exists", F.col(c).isNotNull() & F.col(f"__has_{c}").isNull()) for c in lookups]
    checks += [
        ("assignee_id_exists", F.col("assignee_id").isNotNull() & F.col("__has_user").isNull()),
        ("team_id_exists", F.col("team_id").isNotNull() & F.col("__has_team").isNull()),
        ("title_max_length", F.length("title") > 255),
    ]
    out = [_broken_rules(tv, "tickets", checks)]

    evv = _present(ev.select("id", "ticket_id", "event_type"), "ticket_id", t, "__has_ticket", broadcast=False)
    out.append(
        _broken_rules(
            evv,
            "ticket_events",
            [("ticket_id_exists", F.col("__has_ticket").isNull()), ("event_type_not_null", F.col("event_type").isNull())],
        )
    )

    uv = _present(users.select("id", "team_id"), "team_id", teams, "__has_team", broadcast=True)
    out.append(_broken_rules(uv, "users", [("team_id_exists", F.col("team_id").isNotNull() & F.col("__has_team").isNull())]))
    out.append(_duplicate_names(users, "users", "username"))
    for name in ("ticket_priorities", "ticket_statuses", "ticket_categories", "ticket_sources", "teams"):
        out.append(_duplicate_names(tables[name], name, "name"))

    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result



# Reference SQL (DuckDB dialect) of the rule checks over the stored tables.
VALIDATE_TICKET_STORE_SQL = """
SELECT 'tickets' AS table_name, id AS row_key, rule FROM (
  SELECT t.id, unnest(list_filter([
    CASE WHEN t.title IS NULL THEN 'title_not_null' END,
    CASE WHEN t.priority_id IS NULL THEN 'priority_id_not_null' END,
    CASE WHEN t.status_id IS NULL THEN 'status_id_not_null' END,
    CASE WHEN t.category_id IS NULL THEN 'category_id_not_null' END,
    CASE WHEN t.source_id IS NULL THEN 'source_id_not_null' END,
    CASE WHEN t.priority_id IS NOT NULL AND t.priority_id NOT IN (SELECT id FROM ticket_priorities) THEN 'priority_id_exists' END,
    CASE WHEN t.status_id IS NOT NULL AND t.status_id NOT IN (SELECT id FROM ticket_statuses) THEN 'status_id_exists' END,
    CASE WHEN t.category_id IS NOT NULL AND t.category_id NOT IN (SELECT id FROM ticket_categories) THEN 'category_id_exists' END,
    CASE WHEN t.source_id IS NOT NULL AND t.source_id NOT IN (SELECT id FROM ticket_sources) THEN 'source_id_exists' END,
    CASE WHEN t.assignee_id IS NOT NULL AND t.assignee_id NOT IN (SELECT id FROM users) THEN 'assignee_id_exists' END,
    CASE WHEN t.team_id IS NOT NULL AND t.team_id NOT IN (SELECT id FROM teams) THEN 'team_id_exists' END,
    CASE WHEN length(t.title) > 255 THEN 'title_max_length' END
  ], lambda x: x IS NOT NULL)) AS rule
  FROM tickets t
)
UNION ALL
SELECT 'ticket_events', e.id, 'ticket_id_exists' FROM ticket_events e
WHERE e.ticket_id IS NULL OR e.ticket_id NOT IN (SELECT id FROM tickets)
UNION ALL
SELECT 'ticket_events', id, 'event_type_not_null' FROM ticket_events WHERE event_type IS NULL
UNION ALL
SELECT 'users', id, 'team_id_exists' FROM users WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT id FROM teams)
UNION ALL
SELECT 'users', id, 'username_unique' FROM users
WHERE lower(rtrim(username)) IN (SELECT lower(rtrim(username)) FROM users GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'ticket_priorities', id, 'name_unique' FROM ticket_priorities
WHERE lower(rtrim(name)) IN (SELECT lower(rtrim(name)) FROM ticket_priorities GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'ticket_statuses', id, 'name_unique' FROM ticket_statuses
WHERE lower(rtrim(name)) IN (SELECT lower(rtrim(name)) FROM ticket_statuses GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'ticket_categories', id, 'name_unique' FROM ticket_categories
WHERE lower(rtrim(name)) IN (SELECT lower(rtrim(name)) FROM ticket_categories GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'ticket_sources', id, 'name_unique' FROM ticket_sources
WHERE lower(rtrim(name)) IN (SELECT lower(rtrim(name)) FROM ticket_sources GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'teams', id, 'name_unique' FROM teams
WHERE lower(rtrim(name)) IN (SELECT lower(rtrim(name)) FROM teams GROUP BY 1 HAVING count(*) > 1)
"""
