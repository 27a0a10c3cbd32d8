"""SLA jobs: the clock, one escalation run with its outputs, and a replay of runs.

``run_escalation`` is the recurring job: it writes the new ticket snapshot,
the escalation events, the outbox alerts and the run summary under a target
folder, each output in its own sub-folder named by the run instant, so a
reader can take the latest complete run and a rerun never overwrites the
input it reads.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse import schemas
from deskpulse.config import DEFAULT_SLA, SNAPSHOT_AS_OF, SlaPolicy
from deskpulse.operators import alerts as A
from deskpulse.operators import sla as E
from deskpulse.plans.desk import escalate
from deskpulse.session import scratch_path
from deskpulse.sources.loads import LoadedStore
from deskpulse.sources.tables import read_dims, read_table, table_path, write_store, written_once

RUN_COLUMNS = [
    "id", "sla_hours", "age_hours", "overdue", "newly_breached", "newly_escalated", "status",
    "sla_breached", "escalated", "escalation_count", "updated_at",
]


def _run(spark: SparkSession, location: str, as_of: _dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    return E.escalation_run(read_table(spark, location, "tickets"), read_dims(spark, location), as_of)


def sla_clock(spark: SparkSession, location: str) -> DataFrame:
    return E.sla_clock(read_table(spark, location, "tickets"), read_dims(spark, location), SNAPSHOT_AS_OF)


def breaches_due_soon(spark: SparkSession, location: str) -> DataFrame:
    return E.breaches_due_soon(read_table(spark, location, "tickets"), read_dims(spark, location), SNAPSHOT_AS_OF, 4.0)


def escalation_run(spark: SparkSession, location: str) -> DataFrame:
    """One SLA run at the snapshot time, written as a load of what it changed; returns its active tickets as stored."""
    folder = escalate(LoadedStore(spark, scratch_path(spark, "escalation-run"), location), SNAPSHOT_AS_OF)
    return spark.read.parquet(table_path(folder, "active")).select(*RUN_COLUMNS)


def escalation_events(spark: SparkSession, location: str) -> DataFrame:
    return E.escalation_events(_run(spark, location), SNAPSHOT_AS_OF).select(
        "ticket_id", "event_type", "author", "message", "created_at"
    )


def escalation_summary(spark: SparkSession, location: str) -> DataFrame:
    return E.escalation_summary(_run(spark, location))


def breach_alerts(spark: SparkSession, location: str) -> DataFrame:
    return A.breach_alerts(_run(spark, location)).select(*A.ALERT_COLUMNS)


def escalation_alerts(spark: SparkSession, location: str) -> DataFrame:
    return A.escalation_alerts(_run(spark, location)).select(*A.ALERT_COLUMNS)


def escalation_replay(spark: SparkSession, location: str) -> DataFrame:
    start = SNAPSHOT_AS_OF
    return E.escalation_replay(
        read_table(spark, location, "tickets"), read_dims(spark, location), start, start + _dt.timedelta(hours=6), 120
    )


def deliver_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run delivery of the snapshot run's alerts through a payload-checking sender; sends once and keeps the outcomes."""
    run = _run(spark, location)
    outbox = A.breach_alerts(run).unionByName(A.escalation_alerts(run))
    return written_once(A.deliver_alerts(outbox, None, A.json_payload_sender), scratch_path(spark, "delivery"), "outcomes")


def run_escalation(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: _dt.datetime,
    policy: SlaPolicy = DEFAULT_SLA,
    event_id_base: int | None = None,
) -> DataFrame:
    """One escalation run, written as by ``write_escalation``; returns its summary."""
    folder = write_escalation(spark, source, target, as_of, policy, event_id_base)
    return spark.read.parquet(table_path(folder, "summary"))


def write_escalation(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: _dt.datetime,
    policy: SlaPolicy = DEFAULT_SLA,
    event_id_base: int | None = None,
) -> str:
    """One escalation run at ``as_of`` from the store at ``source``, written under ``target``.

    Writes ``tickets`` (the full new snapshot), ``ticket_events`` (existing
    events plus one ``escalated`` event per escalation), ``outbox`` (breach
    and escalation alerts) and ``summary`` into a new folder named by the run
    instant, then a ``_COMPLETE`` marker; nothing written before is replaced.
    Event ids continue after the largest existing id, ordered by ticket id,
    so a replayed run writes the same ids. The folder is a complete store; returns its path.
    """
    tickets = read_table(spark, source, "tickets")
    events = read_table(spark, source, "ticket_events")
    dims = read_dims(spark, source)
    passed = E.escalation_pass(tickets, dims, as_of, policy)
    run_dir = f"{target.rstrip('/')}/run={as_of.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"

    snapshot = passed.select(*[f.name for f in schemas.TICKETS.fields])
    run = written_once(passed.where(F.col("active")), run_dir, "active")
    if event_id_base is None:
        event_id_base = events.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new_events = E.escalation_events(run, as_of).select(
        (F.lit(event_id_base) + F.col("ticket_id")).alias("id"),
        "author", "ticket_id", "event_type", "message", "created_at",
    )
    write_store(spark, source, run_dir, {"tickets": snapshot, "ticket_events": events.unionByName(new_events)})

    outbox = A.breach_alerts(run).unionByName(A.escalation_alerts(run)).withColumn("created_at", F.lit(as_of))
    outbox.write.parquet(f"{run_dir}/outbox.parquet")

    summary = E.escalation_summary(run).withColumn("as_of", F.lit(as_of))
    summary.write.parquet(f"{run_dir}/summary.parquet")
    spark.createDataFrame([(as_of,)], "as_of timestamp").write.parquet(f"{run_dir}/_COMPLETE")
    return run_dir
