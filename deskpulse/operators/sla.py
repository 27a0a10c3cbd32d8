"""Response-SLA clock, breach flagging and escalation.

A run at ``as_of`` is one projection over the ticket table: every condition
is evaluated against the row as it was before the run, and the new snapshot,
the audit events, the alerts and the run summary are all selections of that
one projection. Nothing shuffles except the final summary count.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.config import DEFAULT_SLA, SlaPolicy
from deskpulse.functions.columns import add_hours, float_text, fmt1, hours_between, map_lookup
from deskpulse.functions.joins import growing
from deskpulse.operators.commands import latest_values
from deskpulse.operators.views import join_name
from deskpulse.sources.tables import Dims


def sla_hours(priority: str | Column, policy: SlaPolicy = DEFAULT_SLA) -> Column:
    """Response hours for a priority name; missing or unknown names get the default."""
    return map_lookup(priority, dict(policy.response_hours), policy.default_hours).cast("double")


def _status_id(dims: Dims, name: str) -> Column:
    """Id of a status name as a scalar: the statuses table has a fixed, tiny size."""
    ids = [r["id"] for r in dims.statuses.where(F.col("name") == name).select("id").collect()]
    return F.lit(ids[0]).cast("long") if ids else F.lit(None).cast("long")


def sla_clock(
    t: DataFrame, dims: Dims, as_of: _dt.datetime, policy: SlaPolicy = DEFAULT_SLA, keep: tuple[str, ...] = ()
) -> DataFrame:
    """For every active ticket: SLA hours, deadline, age in hours and whether it is overdue, then the columns of ``keep``."""
    v = join_name(t, dims.statuses, "status_id", "status", how="inner").where(
        F.col("status").isin(*policy.active_statuses)
    )
    v = join_name(v, dims.priorities, "priority_id", "priority")
    hours = sla_hours("priority", policy)
    deadline = add_hours("created_at", hours)
    return v.select(
        "id",
        "priority",
        hours.alias("sla_hours"),
        deadline.alias("sla_deadline"),
        hours_between("created_at", F.lit(as_of)).alias("age_hours"),
        (F.lit(as_of) > deadline).alias("overdue"),
        *keep,
    )


def escalation_pass(t: DataFrame, dims: Dims, as_of: _dt.datetime, policy: SlaPolicy = DEFAULT_SLA) -> DataFrame:
    """Every ticket with the run's decisions and its state after the run.

    Columns added: ``active``, ``priority``, ``sla_hours``, ``age_hours``,
    ``overdue``, ``newly_breached``, ``newly_escalated``, ``status`` (new
    name) and ``old_*`` copies of the changed fields. Inactive tickets pass
    through unchanged, so selecting the ticket columns gives the new snapshot.
    """
    v = join_name(t, dims.statuses, "status_id", "old_status")
    v = join_name(v, dims.priorities, "priority_id", "priority")
    hours = sla_hours("priority", policy)
    deadline = add_hours("created_at", hours)
    active = F.coalesce(F.col("old_status").isin(*policy.active_statuses), F.lit(False))
    overdue = active & (F.lit(as_of) > deadline)
    was_breached = F.coalesce(F.col("sla_breached"), F.lit(False))
    was_escalated = F.coalesce(F.col("escalated"), F.lit(False))
    count = F.coalesce(F.col("escalation_count"), F.lit(0))
    newly_breached = overdue & ~was_breached
    newly_escalated = overdue & ~was_escalated & (count < F.lit(policy.max_escalations))
    escalated_id = _status_id(dims, "escalated")
    decided = v.select(
        "*",
        active.alias("active"),
        hours.alias("sla_hours"),
        hours_between("created_at", F.lit(as_of)).alias("age_hours"),
        overdue.alias("overdue"),
        newly_breached.alias("newly_breached"),
        newly_escalated.alias("newly_escalated"),
    )
    ne, nb = F.col("newly_escalated"), F.col("newly_breached")
    return decided.withColumns(
        {
            "old_sla_breached": F.col("sla_breached"),
            "old_escalated": F.col("escalated"),
            "old_escalation_count": F.col("escalation_count"),
            "old_updated_at": F.col("updated_at"),
            "sla_breached": F.when(F.col("overdue"), F.lit(True)).otherwise(F.col("sla_breached")),
            "escalated": F.when(ne, F.lit(True)).otherwise(F.col("escalated")),
            "escalation_count": F.when(ne, count + 1).otherwise(F.col("escalation_count")).cast("int"),
            "status_id": F.when(ne, F.coalesce(escalated_id, F.col("status_id"))).otherwise(F.col("status_id")),
            "status": F.when(ne, F.lit("escalated")).otherwise(F.col("old_status")),
            "updated_at": F.when(nb | ne, F.lit(as_of)).otherwise(F.col("updated_at")),
        }
    )


def escalation_run(t: DataFrame, dims: Dims, as_of: _dt.datetime, policy: SlaPolicy = DEFAULT_SLA) -> DataFrame:
    """The run's rows: one per active ticket with its decisions and new state."""
    return escalation_pass(t, dims, as_of, policy).where(F.col("active"))


def escalation_events(run: DataFrame, as_of: _dt.datetime | Column) -> DataFrame:
    """One ``escalated`` audit event per ticket escalated by the run."""
    message = F.concat(
        F.lit("Auto-escalated by SLA engine. Priority: "),
        F.coalesce(F.col("priority"), F.lit("medium")),
        F.lit(", Age: "),
        fmt1("age_hours"),
        F.lit("h, SLA: "),
        float_text("sla_hours"),
        F.lit("h. Escalation #"),
        F.col("escalation_count").cast("string"),
        F.lit("."),
    )
    return run.where(F.col("newly_escalated")).select(
        F.col("id").alias("ticket_id"),
        F.lit("escalated").alias("event_type"),
        F.lit(None).cast("string").alias("author"),
        message.alias("message"),
        F.lit(as_of).alias("created_at"),
    )


def escalation_summary(run: DataFrame) -> DataFrame:
    """One row: active tickets, newly breached and newly escalated (zeros on empty input)."""
    return run.agg(
        F.count(F.lit(1)).cast("long").alias("active_tickets"),
        F.count_if(F.col("newly_breached")).cast("long").alias("newly_breached"),
        F.count_if(F.col("newly_escalated")).cast("long").alias("escalated"),
    )


def escalation_replay(
    t: DataFrame,
    dims: Dims,
    start: _dt.datetime,
    end: _dt.datetime,
    interval_seconds: int = 120,
    policy: SlaPolicy = DEFAULT_SLA,
) -> DataFrame:
    """When each ticket active at ``start`` is first breached and escalated by runs every interval.

    Runs happen at ``start + k * interval`` up to ``end``. With no other
    changes, a ticket's first overdue run is found arithmetically: the
    smallest k with ``start + k * interval > deadline``. That run flags the
    breach (unless already flagged) and escalates (unless already escalated
    or at the cap); an escalated ticket is no longer active, and an
    unescalated one never changes again. So the replay is one projection.
    """
    v = join_name(t, dims.statuses, "status_id", "old_status", how="inner").where(
        F.col("old_status").isin(*policy.active_statuses)
    )
    v = join_name(v, dims.priorities, "priority_id", "priority")
    deadline_us = F.unix_micros(add_hours("created_at", sla_hours("priority", policy)))
    start_us = F.unix_micros(F.lit(start))
    step = F.lit(int(interval_seconds) * 1_000_000)
    last_k = int((end - start).total_seconds() // interval_seconds)
    k = F.when(start_us > deadline_us, F.lit(0)).otherwise(
        F.floor((deadline_us - start_us) / step).cast("long") + 1
    )
    fires = k <= F.lit(last_k)
    run_at = F.timestamp_micros(start_us + k * step)
    breach_now = fires & ~F.coalesce(F.col("sla_breached"), F.lit(False))
    count = F.coalesce(F.col("escalation_count"), F.lit(0))
    escalate_now = fires & ~F.coalesce(F.col("escalated"), F.lit(False)) & (count < F.lit(policy.max_escalations))
    breached_at = F.when(breach_now, run_at)
    escalated_at = F.when(escalate_now, run_at)
    return v.select(
        "id",
        breached_at.alias("breached_at"),
        escalated_at.alias("escalated_at"),
        (F.coalesce(F.col("sla_breached"), F.lit(False)) | fires).alias("sla_breached"),
        (F.coalesce(F.col("escalated"), F.lit(False)) | escalate_now).alias("escalated"),
        F.when(escalate_now, count + 1).otherwise(F.col("escalation_count")).cast("int").alias("escalation_count"),
        F.when(escalate_now, F.lit("escalated")).otherwise(F.col("old_status")).alias("status"),
        F.coalesce(F.greatest(breached_at, escalated_at), F.col("updated_at")).alias("updated_at"),
    )


#: Bits of a command's seq in its place, below the number of the run that it comes before.
SEQ_BITS = 36


def placed_commands(commands: DataFrame, start: _dt.datetime, last_run: int, interval_seconds: int) -> DataFrame:
    """The commands that apply before some run, with their place in that order as ``seq``.

    A command applies before the first run at or after its time; those before the same run apply by seq.
    """
    since = F.unix_micros("at") - F.unix_micros(F.lit(start))
    run = F.greatest(F.ceil(since / F.lit(interval_seconds * 1_000_000)).cast("long"), F.lit(0).cast("long"))
    return commands.where(run <= F.lit(last_run)).withColumn("seq", F.shiftleft(run, SEQ_BITS) + F.col("seq"))


def active_periods(
    tickets: DataFrame,
    new: dict[str, DataFrame],
    ticket_base: Column,
    dims: Dims,
    start: _dt.datetime,
    last_run: int,
    interval_seconds: int = 120,
    policy: SlaPolicy = DEFAULT_SLA,
) -> DataFrame:
    """When each ticket is active while commands change it and SLA runs take place every interval.

    ``new`` is what the placed commands change (see :func:`deskpulse.plans.commands.journal_changes`).
    A row is a period from ``run`` to ``until`` (numbers of runs) in which no command changes the ticket.

    The first run that sees an active ticket past its deadline (``hit``)
    flags the breach and escalates, and no later run changes the ticket again.
    So the runs need not follow one another: a ticket's own periods decide.
    At most one row per ticket and run is ordered, however many commands there are.
    """

    def begun(rows: DataFrame, run: Column) -> DataFrame:
        values = {f"n_{c}": F.struct(F.col(c).alias("v")) for c in ("title", "assignee", "priority_id", "status_id")}
        stored = F.struct("created_at", "sla_breached", "escalated", F.coalesce("escalation_count", F.lit(0)).alias("count"))
        return rows.select(
            F.col("id").alias("ticket_id"), run.cast("long").alias("run"), F.lit(0).alias("turn"), stored.alias("stored"),
            *[v.alias(k) for k, v in values.items()],
        )

    changed = latest_values(new["patches"].withColumn("run", F.shiftright("seq", SEQ_BITS)), ("ticket_id", "run"))
    changed = changed.select("ticket_id", "run", F.lit(1).alias("turn"), "n_title", "n_assignee", "n_priority_id", "n_status_id")
    no_status = F.struct(F.lit(None).cast("long").alias("v")).alias("n_status_id")
    deleted = new["deletes"].select("ticket_id", F.shiftright("seq", SEQ_BITS).alias("run"), F.lit(2).alias("turn"), no_status)
    rows = begun(tickets, F.lit(0)).unionByName(begun(new["born"], F.shiftright(F.col("id") - ticket_base, SEQ_BITS)))
    rows = rows.unionByName(changed, allowMissingColumns=True).unionByName(deleted, allowMissingColumns=True)

    of_ticket = Window.partitionBy("ticket_id")
    in_order = of_ticket.orderBy("run", "turn")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def latest(value: str | Column) -> Column:
        return F.last(value, ignorenulls=True).over(so_far)

    given = F.when(F.col("n_status_id").isNotNull(), F.struct(F.col("n_status_id.v").alias("v"), "run"))
    rows = rows.select(
        "ticket_id", "run", (F.coalesce(F.lead("run").over(in_order), F.lit(last_run + 1)) - 1).alias("last"),
        latest("stored").alias("stored"), latest(given).alias("given"),
        *[latest(f"n_{c}")["v"].alias(c) for c in ("title", "assignee", "priority_id")],
    )
    rows = join_name(rows.withColumn("status_id", F.col("given.v")), dims.statuses, "status_id", "status")
    rows = join_name(rows.select("*", "stored.*"), dims.priorities, "priority_id", "priority")
    late = F.unix_micros(add_hours("created_at", sla_hours("priority", policy))) - F.unix_micros(F.lit(start))
    overdue_from = F.greatest(F.col("run"), F.floor(late / F.lit(interval_seconds * 1_000_000)) + 1)
    active = F.coalesce(F.col("status").isin(*policy.active_statuses), F.lit(False))
    own = F.when(active & (overdue_from <= F.col("last")), overdue_from)
    rows = rows.select(
        "*", active.alias("active"), own.alias("own"), F.min(own).over(of_ticket).alias("hit"),
        F.max("given.run").over(of_ticket).alias("last_given"),
    )
    hit = F.col("hit").isNotNull()
    escalates = hit & ~F.coalesce("escalated", F.lit(False)) & (F.col("count") < F.lit(policy.max_escalations))
    rows = rows.withColumns({"newly_breached": hit & ~F.coalesce("sla_breached", F.lit(False)), "newly_escalated": escalates})
    # An escalated ticket is no longer active, until a command gives it another status.
    ended = F.col("newly_escalated") & _status_id(dims, "escalated").isNotNull() & (F.col("given.run") <= F.col("hit"))
    until = F.when(ended, F.least("last", "hit")).otherwise(F.col("last"))
    return rows.withColumn("until", until).where(F.col("active") & (F.col("run") <= F.col("until"))).drop("stored", "given")


def flagged_tickets(periods: DataFrame, start: _dt.datetime, interval_seconds: int = 120, policy: SlaPolicy = DEFAULT_SLA) -> DataFrame:
    """The tickets that runs found past their deadline, as their run (``run_at``) saw them, with its decisions."""
    run_at = _time_of(F.col("hit"), start, interval_seconds)
    return periods.where("own = hit").select(
        F.col("ticket_id").alias("id"), "title", "assignee", "created_at", "priority", run_at.alias("run_at"),
        sla_hours("priority", policy).alias("sla_hours"), hours_between("created_at", run_at).alias("age_hours"),
        "newly_breached", "newly_escalated",
        F.when(F.col("newly_escalated"), F.col("count") + 1).otherwise(F.col("count")).cast("int").alias("escalation_count"),
        (F.col("last_given") <= F.col("hit")).alias("keeps_status"),
    )


def _time_of(run: Column, start: _dt.datetime, interval_seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(F.lit(start)) + run * F.lit(interval_seconds * 1_000_000))


def run_summaries(
    periods: DataFrame, flagged: DataFrame, start: _dt.datetime, last_run: int, interval_seconds: int = 120
) -> DataFrame:
    """One row per run: run_at and what :func:`escalation_summary` counts."""
    step = F.struct(F.col("run").alias("run"), F.lit(1).alias("n")), F.struct((F.col("until") + 1).alias("run"), F.lit(-1).alias("n"))
    moves = periods.select(F.explode(F.array(*step)).alias("move")).groupBy("move.run").agg(F.sum("move.n").alias("n"))
    found = flagged.groupBy("run_at").agg(*[F.count_if(c).alias(c) for c in ("newly_breached", "newly_escalated")])
    runs = periods.sparkSession.range(last_run + 1).select(F.col("id").alias("run")).join(moves, "run", "left")
    # One row per run, so a single ordered window is small.
    so_far = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = runs.select(
        _time_of(F.col("run"), start, interval_seconds).alias("run_at"),
        F.sum(F.coalesce("n", F.lit(0))).over(so_far).cast("long").alias("active_tickets"),
    )
    return runs.join(found, "run_at", "left").select(
        "run_at", "active_tickets",
        F.coalesce("newly_breached", F.lit(0)).cast("long").alias("newly_breached"),
        F.coalesce("newly_escalated", F.lit(0)).cast("long").alias("escalated"),
    )


def tickets_after_runs(tickets: DataFrame, flagged: DataFrame, dims: Dims) -> DataFrame:
    """Tickets as the commands left them, with the changes that the runs made in between."""
    marks = flagged.select("id", "run_at", "newly_breached", "newly_escalated", "keeps_status", F.col("escalation_count").alias("__count"))
    found, escalates = F.col("run_at").isNotNull(), F.coalesce("newly_escalated", F.lit(False))
    stays = escalates & F.col("keeps_status")
    changes = {
        "sla_breached": F.when(found, F.lit(True)).otherwise(F.col("sla_breached")),
        "escalated": F.when(escalates, F.lit(True)).otherwise(F.col("escalated")),
        "escalation_count": F.when(escalates, F.col("__count")).otherwise(F.col("escalation_count")),
        "status_id": F.when(stays, F.coalesce(_status_id(dims, "escalated"), "status_id")).otherwise(F.col("status_id")),
        "updated_at": F.when(F.col("newly_breached") | escalates, F.greatest("updated_at", "run_at")).otherwise(F.col("updated_at")),
    }
    return tickets.join(growing(marks), "id", "left").withColumns(changes).select(*tickets.columns)


def replayed_alert_rows(t: DataFrame, replay: DataFrame, dims: Dims, policy: SlaPolicy = DEFAULT_SLA) -> DataFrame:
    """The tickets that a replay breached or escalated, as their run saw them, with the run's time (``run_at``)."""
    found = replay.where("breached_at is not null or escalated_at is not null").select(
        "id", "breached_at", "escalated_at", F.coalesce("escalation_count", F.lit(0)).alias("escalation_count")
    )
    rows = join_name(t.select("id", "title", "assignee", "created_at", "priority_id").join(found, "id"), dims.priorities, "priority_id", "priority")
    run_at = F.coalesce("breached_at", "escalated_at")
    return rows.select(
        "*",
        run_at.alias("run_at"),
        sla_hours("priority", policy).alias("sla_hours"),
        hours_between("created_at", run_at).alias("age_hours"),
        F.col("breached_at").isNotNull().alias("newly_breached"),
        F.col("escalated_at").isNotNull().alias("newly_escalated"),
    )


# Reference SQL (DuckDB dialect) of the run at the default instant 2025-04-01 00:00:00 UTC.
ESCALATION_RUN_SQL = """
WITH a AS (
  SELECT t.*, p.name AS priority,
         CASE p.name WHEN 'critical' THEN 0.25 WHEN 'high' THEN 1.0 WHEN 'medium' THEN 4.0 WHEN 'low' THEN 24.0
              ELSE 4.0 END::DOUBLE AS sla_hours,
         epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') AS now_us
  FROM tickets t JOIN ticket_statuses s ON s.id = t.status_id
  LEFT JOIN ticket_priorities p ON p.id = t.priority_id
  WHERE s.name IN ('open', 'in_progress')
), b AS (
  SELECT *, now_us > epoch_us(created_at) + CAST(round(sla_hours * 3600000000) AS BIGINT) AS overdue,
         (now_us - epoch_us(created_at))::DOUBLE / 3600000000 AS age_hours
  FROM a
), c AS (
  SELECT *, overdue AND NOT coalesce(sla_breached, false) AS newly_breached,
         overdue AND NOT coalesce(escalated, false) AND coalesce(escalation_count, 0) < 3 AS newly_escalated
  FROM b
)
SELECT id, sla_hours, age_hours, overdue, newly_breached, newly_escalated,
       CASE WHEN newly_escalated THEN 'escalated' ELSE (SELECT name FROM ticket_statuses WHERE id = c.status_id) END AS status,
       CASE WHEN overdue THEN true ELSE sla_breached END AS sla_breached,
       CASE WHEN newly_escalated THEN true ELSE escalated END AS escalated,
       CASE WHEN newly_escalated THEN coalesce(escalation_count, 0) + 1 ELSE escalation_count END::INTEGER AS escalation_count,
       CASE WHEN newly_breached OR newly_escalated THEN TIMESTAMPTZ '2025-04-01 00:00:00+00' ELSE updated_at END AS updated_at
FROM c
"""

ESCALATION_SUMMARY_SQL = """
WITH run AS (""" + ESCALATION_RUN_SQL + """)
SELECT count(*)::BIGINT AS active_tickets, count(*) FILTER (WHERE newly_breached)::BIGINT AS newly_breached,
       count(*) FILTER (WHERE newly_escalated)::BIGINT AS escalated
FROM run
"""

SLA_CLOCK_SQL = """
SELECT t.id, p.name AS priority,
       CASE p.name WHEN 'critical' THEN 0.25 WHEN 'high' THEN 1.0 WHEN 'medium' THEN 4.0 WHEN 'low' THEN 24.0
            ELSE 4.0 END::DOUBLE AS sla_hours,
       make_timestamptz(epoch_us(t.created_at) + CAST(round(
         CASE p.name WHEN 'critical' THEN 0.25 WHEN 'high' THEN 1.0 WHEN 'medium' THEN 4.0 WHEN 'low' THEN 24.0
              ELSE 4.0 END * 3600000000) AS BIGINT)) AS sla_deadline,
       (epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(t.created_at))::DOUBLE / 3600000000 AS age_hours,
       epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') > epoch_us(t.created_at) + CAST(round(
         CASE p.name WHEN 'critical' THEN 0.25 WHEN 'high' THEN 1.0 WHEN 'medium' THEN 4.0 WHEN 'low' THEN 24.0
              ELSE 4.0 END * 3600000000) AS BIGINT) AS overdue
FROM tickets t JOIN ticket_statuses s ON s.id = t.status_id
LEFT JOIN ticket_priorities p ON p.id = t.priority_id
WHERE s.name IN ('open', 'in_progress')
"""

ESCALATION_EVENTS_SQL = """
WITH run AS (""" + ESCALATION_RUN_SQL.replace(
    "SELECT id, sla_hours, age_hours,", "SELECT id, priority, sla_hours, age_hours,", 1
) + """)
SELECT id AS ticket_id, 'escalated' AS event_type, NULL::VARCHAR AS author,
       'Auto-escalated by SLA engine. Priority: ' || coalesce(priority, 'medium') || ', Age: ' || printf('%.1f', age_hours)
         || 'h, SLA: ' || CASE WHEN sla_hours = floor(sla_hours) THEN printf('%.1f', sla_hours) ELSE sla_hours::VARCHAR END
         || 'h. Escalation #' || escalation_count::VARCHAR || '.' AS message,
       TIMESTAMPTZ '2025-04-01 00:00:00+00' AS created_at
FROM run WHERE newly_escalated
"""


def breaches_due_soon(
    t: DataFrame, dims: Dims, as_of: _dt.datetime, hours: float = 4.0, policy: SlaPolicy = DEFAULT_SLA
) -> DataFrame:
    """Active tickets not yet overdue whose response deadline falls within the next ``hours``.

    One projection over the SLA clock: a deadline in (as_of, as_of + hours]
    qualifies. ``minutes_left`` is the exact time to the deadline.
    """
    clock = sla_clock(t, dims, as_of, policy, keep=("assignee", "team_id"))
    horizon = as_of + _dt.timedelta(hours=hours)
    due = clock.where(~F.col("overdue") & (F.col("sla_deadline") <= F.lit(horizon)))
    return due.select(
        "id", "priority", "team_id", "assignee", "sla_deadline",
        ((F.unix_micros("sla_deadline") - F.unix_micros(F.lit(as_of))).cast("double") / F.lit(60_000_000.0)).alias(
            "minutes_left"
        ),
    )


BREACHES_DUE_SOON_SQL = """
WITH c AS (""" + SLA_CLOCK_SQL + """)
SELECT c.id, c.priority, t.team_id, t.assignee, c.sla_deadline,
       (epoch_us(c.sla_deadline) - epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00'))::DOUBLE / 60000000 AS minutes_left
FROM c JOIN tickets t ON t.id = c.id
WHERE NOT c.overdue AND c.sla_deadline <= TIMESTAMPTZ '2025-04-01 04:00:00+00'
"""
