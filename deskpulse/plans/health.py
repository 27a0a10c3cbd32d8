"""Health-monitoring jobs over the raw sample table of a store."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.config import JOURNAL_END
from deskpulse.operators import alerts as A
from deskpulse.operators import health as H
from deskpulse.operators import reports as R
from deskpulse.session import scratch_path
from deskpulse.sources.tables import read_dims, read_table


def _samples(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "health_samples")


def classify_samples(spark: SparkSession, location: str) -> DataFrame:
    return H.classify_samples(_samples(spark, location)).select(*H.CLASSIFIED_COLUMNS)


def detect_incidents(spark: SparkSession, location: str) -> DataFrame:
    return H.detect_incidents(_samples(spark, location)).select(*H.INCIDENT_COLUMNS)


def incident_tickets(spark: SparkSession, location: str) -> DataFrame:
    return H.incident_tickets(H.detect_incidents(_samples(spark, location)))


def new_ticket_alerts(spark: SparkSession, location: str) -> DataFrame:
    tickets = H.incident_tickets(H.detect_incidents(_samples(spark, location))).withColumnRenamed(
        "incident_id", "ticket_id"
    )
    return A.new_ticket_alerts(tickets).select("kind", "ticket_id", "color", "heading", "ticket_line", "fields")


def recent_checks(spark: SparkSession, location: str) -> DataFrame:
    """The latest 50 checks. Incidents are looked for only in the histories of the targets among them."""
    checks = H.classify(H.normalise_samples(_samples(spark, location)))
    latest = checks.select(*H.KEY, "checked_at", "id").distinct().orderBy(F.desc("checked_at"), F.desc("id")).limit(50)
    of_targets = checks.join(F.broadcast(latest.select(*H.KEY).distinct()), H.KEY, "left_semi")
    return H.recent_checks(H.health_log(H.label_incidents(of_targets)), 50)


def health_gauges(spark: SparkSession, location: str) -> DataFrame:
    return H.health_gauges(H.classify_samples(_samples(spark, location)))


def sustained_load(spark: SparkSession, location: str) -> DataFrame:
    return H.sustained_load(_samples(spark, location), 90.0, 2.0)


def disk_full_forecast(spark: SparkSession, location: str) -> DataFrame:
    return H.disk_full_forecast(_samples(spark, location), JOURNAL_END)


def target_availability(spark: SparkSession, location: str) -> DataFrame:
    samples = _samples(spark, location)
    return H.target_availability(H.classify_samples(samples), H.detect_incidents(samples))


def incident_daily_summary(spark: SparkSession, location: str) -> DataFrame:
    return H.incident_daily_summary(H.detect_incidents(_samples(spark, location)))


def approx_failing_targets_daily(spark: SparkSession, location: str) -> DataFrame:
    return H.failing_targets_daily(H.classify_samples(_samples(spark, location)))


def gauge_refresh(spark: SparkSession, location: str, observed_at=JOURNAL_END, history: str | None = None) -> DataFrame:
    """Append a gauge snapshot to ``history`` (else a fresh folder); returns what that holds of it.

    Readers take the last seven days of a history with :func:`gauge_history`.
    """
    history = history or scratch_path(spark, "gauges")
    gauge_snapshot(spark, location, observed_at).write.mode("append").parquet(history)
    return gauge_history(spark, history, observed_at).where(F.col("observed_at") == F.lit(observed_at))


def gauge_history(spark: SparkSession, history: str, as_of=JOURNAL_END, days: int = 7) -> DataFrame:
    """The snapshots of the last ``days`` up to ``as_of``; a snapshot appended again by a rerun counts once."""
    at = F.col("observed_at")
    return spark.read.parquet(history).where(at.between(F.lit(as_of - _dt.timedelta(days=days)), F.lit(as_of))).distinct()


def gauge_snapshot(spark: SparkSession, location: str, observed_at=JOURNAL_END) -> DataFrame:
    """One gauge snapshot of tickets and classified health samples at ``observed_at``."""
    tickets = R.ticket_gauge_snapshot(read_table(spark, location, "tickets"), read_dims(spark, location))
    checks = H.health_gauges(H.classify_samples(_samples(spark, location))).select(
        F.lit("health_checks").alias("metric"),
        F.concat_ws("/", "check_type", "status").alias("label"),
        F.col("total").cast("long").alias("value"),
    )
    return tickets.unionByName(checks).withColumn("observed_at", F.lit(observed_at))


def gauge_levels(spark: SparkSession, location: str) -> DataFrame:
    return R.gauge_levels(gauge_snapshot(spark, location))


def incident_ticket_load(spark: SparkSession, location: str) -> DataFrame:
    """Tickets raised for incidents: each incident's request goes through ticket creation.

    One row per incident with the new ticket id, the resolved lookup ids and
    the creation outcome (monitor requests skip the user check).
    """
    from deskpulse.operators import commands as C

    incidents = H.detect_incidents(_samples(spark, location))
    commands = H.incident_ticket_commands(H.incident_tickets(incidents), incidents)
    created = C.create_tickets(commands, read_table(spark, location, "tickets"), read_dims(spark, location))
    return created.rows.select(
        F.col("seq").alias("incident_id"), "ticket_id", "accepted", "code", "title", "reporter",
        "priority_id", "category_id", "source_id", "created_at",
    )
