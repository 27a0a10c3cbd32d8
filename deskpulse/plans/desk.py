"""Jobs that continue from each other's results in one growing store.

The command journal, the health monitor and the SLA engine each add a load
(see :mod:`deskpulse.sources.loads`) to the store that the one before left.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse import schemas
from deskpulse.config import DEFAULT_SLA, JOURNAL_END, SNAPSHOT_AS_OF, SlaPolicy
from deskpulse.functions.joins import growing
from deskpulse.operators import alerts as A
from deskpulse.operators import assignment
from deskpulse.operators import commands as C
from deskpulse.operators import health as H
from deskpulse.operators import history
from deskpulse.operators import reports as R
from deskpulse.operators import revisions
from deskpulse.operators import sla as E
from deskpulse.operators import suggestions
from deskpulse.operators.views import with_names
from deskpulse.plans.commands import journal_changes
from deskpulse.plans.health import gauge_history
from deskpulse.session import scratch_path
from deskpulse.sources.loads import LoadedStore, month_of
from deskpulse.sources.tables import distinct_commands, read_dims, read_if_written, read_table, table_path, written_once


def largest_id(*tables: DataFrame, named_by: DataFrame | None = None) -> int:
    """The largest id in use, also counting the ticket ids that commands name."""
    found = [t.agg(F.max("id")).first()[0] for t in tables]
    if named_by is not None:
        found.append(named_by.agg(F.max("ticket_id")).first()[0])
    return max((x for x in found if x is not None), default=0)


def raise_incidents(store: LoadedStore, samples: DataFrame, ticket_base: int | None = None) -> str:
    """Find incidents and add a load with a ticket for each; returns its folder.

    The load holds the tickets with a 'created' event each, health_checks (a row per sample, with the
    incident's ticket_id), and an outbox of alerts for critical and high
    tickets. Samples are labelled once; everything else derives from that.
    """
    spark, dims = store.spark, store.dims()
    staged = scratch_path(spark, "labelled")
    labelled = written_once(H.label_incidents(H.classify(H.normalise_samples(samples))), staged, "samples")
    incidents = written_once(H.incidents_from_labels(labelled), staged, "incidents")
    base = F.lit(largest_id(store.tickets()) if ticket_base is None else ticket_base).cast("long")
    raised = H.monitor_tickets(incidents, dims, base)
    event_base = F.lit(largest_id(store.events())).cast("long")
    events = raised.select(
        (event_base + F.col("incident_id")).alias("id"),
        F.lit(None).cast("string").alias("author"),
        F.col("id").alias("ticket_id"),
        F.lit("created").alias("event_type"),
        F.lit(f"Created by {H.MONITOR_ACTOR} via auto").alias("message"),
        "created_at",
    )
    checks = H.health_log(labelled).withColumn("ticket_id", base + F.col("incident_id"))
    alerts = A.new_ticket_alerts(raised.select(F.col("id").alias("ticket_id"), "title", "priority", "category"))
    return store.write("monitor", tickets=raised, events=events, health_checks=checks, outbox=alerts.withColumn("created_at", F.current_timestamp()))


def monitor_samples(spark: SparkSession, location: str) -> DataFrame:
    """Monitor all samples of a store: tickets, events, alerts and the health log in a new load; returns the log."""
    store = LoadedStore(spark, scratch_path(spark, "monitor"), location)
    folder = raise_incidents(store, read_table(spark, location, "health_samples"))
    return spark.read.parquet(table_path(folder, "health_checks")).drop("ticket_id")


def escalate(store: LoadedStore, as_of: _dt.datetime, policy: SlaPolicy = DEFAULT_SLA) -> str:
    """One SLA run over the current tickets, as a load with the tickets it changed; returns its folder.

    The load also holds the 'escalated' events, the run's active tickets
    (``active``), their alerts (``outbox``) and the ``summary``.
    """
    staged = scratch_path(store.spark, "escalation")
    run = written_once(E.escalation_run(store.tickets(), store.dims(), as_of, policy), staged, "active")
    base = F.lit(largest_id(store.events())).cast("long")
    events = E.escalation_events(run, as_of).select((base + F.col("ticket_id")).alias("id"), *schemas.TICKET_EVENTS.names[1:])
    return store.write(
        f"escalation {as_of.isoformat()}",
        tickets=run.where("newly_breached or newly_escalated").select(*schemas.TICKETS.names),
        events=events,
        active=run,
        outbox=A.breach_alerts(run).unionByName(A.escalation_alerts(run)).withColumn("created_at", F.lit(as_of)),
        summary=E.escalation_summary(run),
    )


def apply_commands(store: LoadedStore, label: str, commands: DataFrame, as_of: _dt.datetime, ticket_base: int, event_base: int, **others) -> dict:
    """Add a load with what the commands change, their outcomes and rejects; returns the changes."""
    bases = {"ticket_base": F.lit(ticket_base).cast("long"), "event_base": F.lit(event_base).cast("long")}
    new = journal_changes(commands, store.tickets(), store.events(), store.dims(), as_of, **bases)
    staged = scratch_path(store.spark, "changes")
    used = ("born", "changed", "patched", "gone", "events", "users", "outcomes")
    new = {name: written_once(new[name], staged, name) for name in used}
    rejects = new["outcomes"].where("not accepted").select(*C.REJECT_COLUMNS)
    more = {name: make(new) for name, make in others.items()}
    store.write(
        label, tickets=new["changed"], removed=new["gone"], events=new["events"], users=new["users"],
        outcomes=new["outcomes"], rejects=rejects, **more,
    )
    return new


def run_desk_cycle(spark: SparkSession, location: str, as_of: _dt.datetime = JOURNAL_END) -> DataFrame:
    """Apply all commands, raise tickets for incidents and run the SLA engine, one after another; then count.

    Returns, per status and priority, how many tickets the final store holds,
    how many of them are escalated, breached and resolved, and their events.
    """
    store = LoadedStore(spark, scratch_path(spark, "desk"), location)
    commands = read_table(spark, location, "desk_commands")
    named = largest_id(store.tickets(), named_by=commands)
    apply_commands(store, "journal", commands, as_of, named, largest_id(store.events()))
    raise_incidents(store, read_table(spark, location, "health_samples"), max(named, largest_id(store.tickets())))
    escalate(store, as_of)
    return count_tickets(store)


def count_tickets(store: LoadedStore) -> DataFrame:
    """Tickets of the store by status and priority, with their events."""
    per_ticket = store.events().groupBy(F.col("ticket_id").alias("id")).agg(F.count(F.lit(1)).alias("events"))
    tickets = store.tickets().join(growing(per_ticket), "id", "left")
    flagged = {"escalated": "escalated", "breached": "sla_breached", "resolved": "resolved_at is not null"}
    counts = tickets.groupBy("status_id", "priority_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        *[F.count_if(F.expr(condition)).alias(name) for name, condition in flagged.items()],
        F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
    )
    named = with_names(counts, store.dims(), ("status", "priority"))
    sums = [F.sum(c).alias(c) for c in ("tickets", *flagged, "events")]
    return named.groupBy("status", "priority").agg(*sums)


def _daily_report(new: dict, day: _dt.date, current: DataFrame) -> DataFrame:
    """Per creation month, what a day's commands changed, and the tickets it holds afterwards."""
    before = current.select("id", month_of("created_at").alias("month"))
    every = before.unionByName(new["born"].select("id", month_of("created_at").alias("month")))
    left = every.join(growing(new["gone"]), "id", "left_anti")
    patched = new["patched"].select("id").distinct()
    events = new["events"].groupBy(F.col("ticket_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    one = F.lit(1).cast("long").alias("n")
    parts = {
        "added": new["born"].select(month_of("created_at").alias("month"), one),
        "removed": every.join(growing(new["gone"]), "id", "left_semi").select("month", one),
        "changed": left.join(growing(patched), "id", "left_semi").select("month", one),
        "events_added": left.join(growing(events), "id").select("month", "n"),
        "tickets_after": left.groupBy("month").agg(F.count(F.lit(1)).alias("n")),
    }
    rows = None
    for name, part in parts.items():
        part = part.select("month", "n", F.lit(name).alias("what"))
        rows = part if rows is None else rows.unionByName(part)
    counts = rows.groupBy("month").agg(*[F.coalesce(F.sum(F.when(F.col("what") == name, F.col("n"))), F.lit(0)).alias(name) for name in parts])
    counts = counts.where("added + removed + changed + events_added > 0")
    return counts.select(F.lit(day).alias("day"), F.to_date("month", "yyyy-MM").alias("month"), *parts)


def load_days(store: LoadedStore, commands: DataFrame, as_of: _dt.datetime = JOURNAL_END) -> DataFrame:
    """Apply the commands day by day (UTC), each day as one load; days loaded before are left out.

    Returns, for all loaded days, what each changed per month of ticket creation.
    """
    commands = distinct_commands(commands).withColumn("__day", F.to_date("at"))
    done = {r["label"] for r in store.loads()}
    base = read_table(store.spark, store.base, "tickets")
    # Every command has ids of its own above these, whatever day it comes.
    ticket_base = largest_id(base, named_by=commands)
    event_base = largest_id(read_table(store.spark, store.base, "ticket_events"))
    for day in sorted(r["__day"] for r in commands.select("__day").distinct().collect()):
        if day.isoformat() not in done:
            own = commands.where(F.col("__day") == F.lit(day)).drop("__day")
            current = store.tickets()
            apply_commands(
                store, day.isoformat(), own, as_of, ticket_base, event_base,
                report=lambda new, day=day, current=current: _daily_report(new, day, current),
            )
    return store.table("report").drop("load")


def load_daily_changes(spark: SparkSession, location: str) -> DataFrame:
    """Load the command journal day by day into a store kept by creation month."""
    store = LoadedStore(spark, scratch_path(spark, "daily"), location)
    return load_days(store, read_table(spark, location, "desk_commands"))


def deliver_runs(store: LoadedStore, runs: list[_dt.datetime], sender: Callable, every: int = 60) -> DataFrame:
    """Deliver the alerts of SLA runs at these evenly spaced times; returns all attempts.

    The runs' alerts form an outbox in the store. Attempts are stored after
    ``every`` runs; a restart goes on after the last stored ones, and never sends an alert again that they sent.
    """
    tickets, dims = read_table(store.spark, store.base, "tickets"), store.dims()
    interval = int((runs[1] - runs[0]).total_seconds()) if len(runs) > 1 else 1
    done = [_dt.datetime.fromisoformat(r["label"].split()[1]) for r in store.loads() if r["label"].startswith("deliveries ")]
    left = [run for run in runs if not done or run > max(done)]
    for first in range(0, len(left), every):
        some = left[first : first + every]
        # What the runs so far put into the outbox, each alert with the time of its run.
        replay = E.escalation_replay(tickets, dims, runs[0], some[-1], interval)
        rows = E.replayed_alert_rows(tickets, replay, dims)
        new = [make(rows).join(rows.select(F.col("id").alias("ticket_id"), F.col("run_at").alias("created_at")), "ticket_id") for make in (A.breach_alerts, A.escalation_alerts)]
        outbox = written_once(new[0].unionByName(new[1]).where(F.col("created_at") >= F.lit(some[0])), scratch_path(store.spark, "outbox"), "outbox")
        waiting = store.table("outbox")
        every_alert = outbox if waiting is None else outbox.unionByName(waiting.drop("load"))
        attempts = A.delivery_attempts(every_alert, store.table("attempts"), some, sender)
        store.write(f"deliveries {some[-1].isoformat()}", outbox=outbox, attempts=attempts)
    return store.table("attempts").drop("load")


def alert_delivery_history(
    spark: SparkSession,
    location: str,
    start: _dt.datetime = SNAPSHOT_AS_OF,
    hours: int = 6,
    interval: int = 120,
    sender: Callable = A.unsteady_sender,
) -> DataFrame:
    """Every attempt to deliver the alerts of the SLA runs in the hours after ``start``."""
    store = LoadedStore(spark, scratch_path(spark, "deliveries"), location)
    runs = [start + _dt.timedelta(seconds=at) for at in range(0, hours * 3600 + 1, interval)]
    return deliver_runs(store, runs, sender)


def give_out_tickets(store: LoadedStore, as_of: _dt.datetime) -> DataFrame:
    """Give the active tickets that nobody works on to members of their teams, as one load; returns the new owners."""
    tickets = store.tickets()
    owners = written_once(assignment.assign_unowned(tickets, store.dims()), scratch_path(store.spark, "owners"), "owners")
    store.write(
        f"assignment {as_of.isoformat()}",
        tickets=assignment.assigned_tickets(tickets, owners, as_of),
        events=assignment.assignment_events(owners, as_of, F.lit(largest_id(store.events())).cast("long")),
    )
    return owners


def assign_unowned_tickets(spark: SparkSession, location: str) -> DataFrame:
    """Find owners for all active tickets without one; the tickets and events go to a new load."""
    return give_out_tickets(LoadedStore(spark, scratch_path(spark, "assignment"), location), SNAPSHOT_AS_OF)


def suggest_categories(spark: SparkSession, location: str) -> DataFrame:
    """Suggest a category for every ticket request of the journal; what was learned is stored for later requests."""
    categories = read_table(spark, location, "ticket_categories").orderBy("id").collect()
    learned = suggestions.learn_wording(read_table(spark, location, "tickets"), categories)
    learned = written_once(learned, scratch_path(spark, "learned"), "category_wording")
    return suggestions.suggest_categories(suggestions.category_requests(read_table(spark, location, "desk_commands")), learned, categories)


def load_samples(store: LoadedStore, samples: DataFrame) -> DataFrame:
    """Bring the stored incidents up to date with the samples, by day of delivery (UTC); returns all revisions so far.

    Days loaded before are left out. The revisions are the incident table:
    :func:`deskpulse.operators.revisions.current_incidents` gives its present state.
    """
    days, loaded = samples.select(F.to_date("received_at").alias("day")).distinct(), store.table("sample_days")
    if loaded is not None:
        days = days.join(loaded, "day", "left_anti")
    staged = scratch_path(store.spark, "deliveries")
    days = written_once(days, staged, "sample_days")
    if loaded is None or not days.isEmpty():
        classified = written_once(H.classify(H.normalise_samples(samples)), staged, "samples")
        store.write("samples", sample_days=days, revisions=revisions.revised_incidents(classified, days))
    return store.table("revisions").drop("load")


def revise_incidents(spark: SparkSession, location: str) -> DataFrame:
    """Every day's changes to the known incidents, as samples arrive late and out of order."""
    store = LoadedStore(spark, scratch_path(spark, "incidents"), location)
    return load_samples(store, read_table(spark, location, "health_samples"))


def gauge_snapshots(spark: SparkSession, location: str, first: _dt.datetime, last: _dt.datetime, step_seconds: int = 15) -> DataFrame:
    """Tickets by status and health checks by type and status, as they stood at each step from ``first`` to ``last``.

    Tickets count as the commands up to a step left them, and samples once
    they were delivered. A health series begins with its first sample.
    """
    tickets, dims = read_table(spark, location, "tickets"), read_dims(spark, location)
    commands = read_table(spark, location, "desk_commands")
    base = F.lit(largest_id(tickets, named_by=commands)).cast("long")
    known = commands.where(F.col("at") <= F.lit(last))
    new = journal_changes(known, tickets, read_table(spark, location, "ticket_events"), dims, last, ticket_base=base)
    names = dims.statuses.select(F.col("id").alias("status_id"), F.col("name").alias("label"))
    changes = history.status_count_changes(tickets, new["statuses"]).join(F.broadcast(names), "status_id").select("label", "at", "n")
    empty = names.select("label", F.lit(None).cast("timestamp").alias("at"), F.lit(0).cast("long").alias("n"))
    by_status = R.counts_over_time(changes.unionByName(empty), first, last, step_seconds)
    samples = H.classify_samples(read_table(spark, location, "health_samples"))
    delivered = samples.select(F.concat_ws("/", "check_type", "status").alias("label"), F.col("received_at").alias("at"), F.lit(1).alias("n"))
    checks = R.counts_over_time(delivered, first, last, step_seconds).where("value > 0")
    series = by_status.withColumn("metric", F.lit("tickets_by_status")).unionByName(checks.withColumn("metric", F.lit("health_checks")))
    return series.select(*schemas.GAUGES.names)


def gauge_series(
    spark: SparkSession,
    location: str,
    as_of: _dt.datetime = JOURNAL_END,
    lookback: _dt.timedelta = _dt.timedelta(hours=1),
    stored: str | None = None,
    step_seconds: int = 15,
) -> DataFrame:
    """The stored gauge snapshots from ``lookback`` before ``as_of`` up to then.

    Snapshots that the folder ``stored`` (else a fresh one) lacks at its end are
    taken first; earlier ones are never taken again. Those older than seven days are not read.
    """
    stored = stored or scratch_path(spark, "gauge-series")
    first, step = as_of - lookback, _dt.timedelta(seconds=step_seconds)
    earlier = read_if_written(spark, stored)
    newest = None if earlier is None else earlier.agg(F.max(F.unix_micros("observed_at"))).first()[0]
    if newest is not None:
        taken = _dt.datetime.fromtimestamp(0, _dt.timezone.utc) + _dt.timedelta(microseconds=newest)
        first += max(0, (taken - first) // step + 1) * step
    if first <= as_of:
        gauge_snapshots(spark, location, first, as_of, step_seconds).write.mode("append").parquet(stored)
    return gauge_history(spark, stored, as_of).where(F.col("observed_at") >= F.lit(as_of - lookback))
