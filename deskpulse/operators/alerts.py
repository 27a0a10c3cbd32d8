"""Outbox alerts for breaches, escalations and monitor-created tickets, and their delivery.

An alert is a row keyed by ``(kind, ticket_id, escalation_count)`` holding
the rendered parts (colour, heading, ticket line, labelled fields) and a JSON
payload in the chat-attachment layout: a coloured attachment with a heading,
a divider, the ticket line, the fields and a footer. Delivery reads pending
rows from the outbox, so a repeated job never alerts twice for the same key.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.session import ship_with_tasks
from deskpulse.config import DEFAULT_ALERT_STYLE, AlertStyle
from deskpulse.functions.columns import capitalize, float_text, fmt1, map_lookup

ship_with_tasks(__name__)

ALERT_COLUMNS = ["kind", "ticket_id", "escalation_count", "color", "heading", "ticket_line", "fields"]


def priority_emoji(priority: str | Column, style: AlertStyle = DEFAULT_ALERT_STYLE) -> Column:
    return map_lookup(priority, dict(style.emoji), style.default_emoji)


def priority_color(priority: str | Column, style: AlertStyle = DEFAULT_ALERT_STYLE) -> Column:
    return map_lookup(priority, dict(style.colors), style.default_color)


def _priority_field(priority: Column, style: AlertStyle) -> Column:
    return F.concat(priority_emoji(priority, style), F.lit(" "), F.coalesce(capitalize(priority), F.lit("")))


def _assignee(c: Column) -> Column:
    return F.when(F.coalesce(c, F.lit("")) == "", F.lit("_Unassigned_")).otherwise(c)


def _ticket_line(ticket_id: Column, title: Column) -> Column:
    return F.concat(F.lit("*#"), ticket_id.cast("string"), F.lit(" — "), F.coalesce(title, F.lit("")), F.lit("*"))


def _fields(pairs: list[tuple[str, Column]]) -> Column:
    args = []
    for label, value in pairs:
        args += [F.lit(label), value]
    return F.create_map(*args)


def _section(text: Column) -> Column:
    return F.struct(
        F.lit("section").alias("type"), F.struct(F.lit("mrkdwn").alias("type"), text.alias("text")).alias("text")
    )


def _payload(pairs: list[tuple[str, Column]], footer: str) -> Column:
    """Chat-attachment JSON: colour, heading, divider, ticket line, fields, footer."""
    field_blocks = F.array(
        *[
            F.struct(F.lit("mrkdwn").alias("type"), F.concat(F.lit(f"*{label}*\n"), value).alias("text"))
            for label, value in pairs
        ]
    )
    blocks = F.concat_ws(
        ",",
        F.to_json(_section(F.col("heading"))),
        F.to_json(F.struct(F.lit("divider").alias("type"))),
        F.to_json(_section(F.col("ticket_line"))),
        F.to_json(F.struct(F.lit("section").alias("type"), field_blocks.alias("fields"))),
        F.to_json(
            F.struct(
                F.lit("context").alias("type"),
                F.array(F.struct(F.lit("mrkdwn").alias("type"), F.lit(footer).alias("text"))).alias("elements"),
            )
        ),
    )
    # The "color" member as JSON text, without the enclosing braces.
    color = F.regexp_replace(F.to_json(F.struct(F.col("color").alias("color"))), "^[{]|[}]$", "")
    return F.concat(
        F.lit('{"attachments":[{'),
        color,
        F.lit(',"blocks":['),
        blocks,
        F.lit("]}]}"),
    )


def breach_alerts(run: DataFrame, style: AlertStyle = DEFAULT_ALERT_STYLE) -> DataFrame:
    """One alert per ticket whose breach the run detected first; always the breach colour."""
    rows = run.where(F.col("newly_breached"))
    over = F.col("age_hours") - F.col("sla_hours")
    pairs = [
        ("Priority", _priority_field(F.col("priority"), style)),
        ("SLA limit", F.concat(float_text("sla_hours"), F.lit("h"))),
        ("Ticket age", F.concat(fmt1("age_hours"), F.lit("h ("), fmt1(over), F.lit("h over SLA)"))),
        ("Assignee", _assignee(F.col("assignee"))),
    ]
    out = rows.select(
        F.lit("sla_breach").alias("kind"),
        F.col("id").alias("ticket_id"),
        F.col("escalation_count").cast("int").alias("escalation_count"),
        F.lit(style.breach_color).alias("color"),
        F.lit("⚠️ *SLA Breach detected*").alias("heading"),
        _ticket_line(F.col("id"), F.col("title")).alias("ticket_line"),
        _fields(pairs).alias("fields"),
        *[v.alias(f"__f{i}") for i, (_, v) in enumerate(pairs)],
    )
    return _with_payload(out, pairs, f"{style.product_name} · SLA Engine")


def escalation_alerts(run: DataFrame, style: AlertStyle = DEFAULT_ALERT_STYLE) -> DataFrame:
    """One alert per escalation made by the run, coloured by priority."""
    rows = run.where(F.col("newly_escalated"))
    pairs = [
        ("Priority", _priority_field(F.col("priority"), style)),
        ("Escalation count", F.col("escalation_count").cast("string")),
        ("Ticket age", F.concat(fmt1("age_hours"), F.lit("h"))),
        ("Assignee", _assignee(F.col("assignee"))),
    ]
    out = rows.select(
        F.lit("escalation").alias("kind"),
        F.col("id").alias("ticket_id"),
        F.col("escalation_count").cast("int").alias("escalation_count"),
        priority_color(F.col("priority"), style).alias("color"),
        F.concat(F.lit("⏫ *Ticket escalated* (#"), F.col("escalation_count").cast("string"), F.lit(")")).alias("heading"),
        _ticket_line(F.col("id"), F.col("title")).alias("ticket_line"),
        _fields(pairs).alias("fields"),
        *[v.alias(f"__f{i}") for i, (_, v) in enumerate(pairs)],
    )
    return _with_payload(out, pairs, f"{style.product_name} · SLA Engine")


def new_ticket_alerts(tickets: DataFrame, style: AlertStyle = DEFAULT_ALERT_STYLE) -> DataFrame:
    """Alerts for monitor-created tickets of priority critical or high only.

    Input columns: ``ticket_id``, ``title``, ``priority``, ``category`` and
    ``assignee`` (may be absent: monitor tickets have no assignee).
    """
    rows = tickets.where(F.col("priority").isin("critical", "high"))
    assignee = F.col("assignee") if "assignee" in tickets.columns else F.lit(None).cast("string")
    pairs = [
        ("Priority", _priority_field(F.col("priority"), style)),
        ("Category", capitalize(F.col("category"))),
        ("Assignee", _assignee(assignee)),
        ("Source", F.lit("🤖 Health Monitor")),
    ]
    out = rows.select(
        F.lit("new_ticket").alias("kind"),
        F.col("ticket_id"),
        F.lit(0).cast("int").alias("escalation_count"),
        priority_color(F.col("priority"), style).alias("color"),
        F.concat(
            priority_emoji(F.col("priority"), style), F.lit(" *New "), F.upper("priority"), F.lit(" ticket auto-created*")
        ).alias("heading"),
        _ticket_line(F.col("ticket_id"), F.col("title")).alias("ticket_line"),
        _fields(pairs).alias("fields"),
        *[v.alias(f"__f{i}") for i, (_, v) in enumerate(pairs)],
    )
    return _with_payload(out, pairs, f"{style.product_name} · Health Monitor")


def _with_payload(df: DataFrame, pairs: list[tuple[str, Column]], footer: str) -> DataFrame:
    stored = [(label, F.col(f"__f{i}")) for i, (label, _) in enumerate(pairs)]
    return df.withColumn("payload", _payload(stored, footer)).drop(*[f"__f{i}" for i in range(len(pairs))])


OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("ticket_id", T.LongType()),
        T.StructField("escalation_count", T.IntegerType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

ALERT_KEY = ["kind", "ticket_id", "escalation_count"]


def pending_alerts(outbox: DataFrame, delivered: DataFrame | None) -> DataFrame:
    """Outbox rows not yet delivered, one per alert key."""
    pending = outbox.dropDuplicates(ALERT_KEY)
    if delivered is not None:
        pending = pending.join(delivered.where(F.col("outcome") == "sent").select(*ALERT_KEY), ALERT_KEY, "left_anti")
    return pending


def deliver_alerts(
    outbox: DataFrame, delivered: DataFrame | None, sender: Callable[[str], bool] | None
) -> DataFrame:
    """Hand each pending alert's payload to ``sender`` and record the outcome.

    ``sender`` runs on the executors, in parallel over the outbox partitions;
    it returns True on success. An exception or False is recorded as
    ``failed`` with the error text and never stops the job; with no sender
    every alert is recorded as ``skipped`` and stays pending.
    """
    pending = pending_alerts(outbox, delivered).select(*ALERT_KEY, "payload")

    def send_all(batches: Iterator) -> Iterator:
        import pandas as pd

        for pdf in batches:
            outcomes, errors = [], []
            for payload in pdf["payload"]:
                if sender is None:
                    outcomes.append("skipped")
                    errors.append(None)
                    continue
                try:
                    ok = bool(sender(payload))
                    outcomes.append("sent" if ok else "failed")
                    errors.append(None if ok else "sender returned false")
                except Exception as exc:  # a failing sender must not stop delivery
                    outcomes.append("failed")
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame(
                {
                    "kind": pdf["kind"],
                    "ticket_id": pdf["ticket_id"],
                    "escalation_count": pdf["escalation_count"],
                    "outcome": outcomes,
                    "error": errors,
                }
            )

    return pending.mapInPandas(send_all, OUTCOME_SCHEMA)


ATTEMPTS = "kind string, ticket_id long, escalation_count int, attempt int, run_at timestamp, outcome string, error string"


def delivery_attempts(
    outbox: DataFrame, attempts: DataFrame | None, runs: list[_dt.datetime], sender: Callable[[dict, int], None]
) -> DataFrame:
    """Hand every alert that is not yet sent to ``sender`` at each of the runs, until it is.

    ``outbox`` rows take part from their ``created_at`` on; ``attempts`` are the
    stored attempts of earlier runs. ``sender`` gets the alert (kind, ticket_id,
    escalation_count, payload) and the number of the attempt, runs on the
    executors and raises an error when it fails, which never stops the others.
    Returns one row per attempt. A task that is repeated after a lost
    executor may send an alert again.
    """
    pending = outbox.select(*ALERT_KEY, "payload", F.unix_micros("created_at").alias("since")).dropDuplicates(ALERT_KEY)
    if attempts is not None:
        before = attempts.groupBy(*ALERT_KEY).agg(F.count(F.lit(1)).alias("tries"), F.max(F.col("outcome") == "sent").alias("sent"))
        pending = pending.join(before, ALERT_KEY, "left").where("sent is null or not sent").drop("sent")
    else:
        pending = pending.withColumn("tries", F.lit(0).cast("long"))
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    times = [(run - epoch) // _dt.timedelta(microseconds=1) for run in sorted(runs)]

    def send_all(batches: Iterator) -> Iterator:
        import pandas as pd

        for pdf in batches:
            made = []
            for row in pdf.fillna({"tries": 0}).to_dict("records"):
                since, tries = row.pop("since"), int(row.pop("tries"))
                for at in times:
                    if at < since:
                        continue
                    tries, error = tries + 1, None
                    try:
                        sender(row, tries)
                    except Exception as failure:
                        error = str(failure)
                    made.append((*[row[k] for k in ALERT_KEY], tries, at, error))
                    if error is None:
                        break
            yield pd.DataFrame(made, columns=[*ALERT_KEY, "attempt", "at", "error"])

    sent = pending.mapInPandas(send_all, "kind string, ticket_id long, escalation_count int, attempt int, at long, error string")
    outcome = F.when(F.col("error").isNull(), "sent").otherwise("failed")
    return sent.select(*ALERT_KEY, "attempt", F.timestamp_micros("at").alias("run_at"), outcome.alias("outcome"), "error")


def unsteady_sender(alert: dict, attempt: int) -> None:
    """A sender for dry runs that reaches nobody and fails up to twice for an alert, depending on its ticket."""
    if attempt <= alert["ticket_id"] % 3:
        raise ConnectionError("HTTP 503")


def json_payload_sender(payload: str) -> bool:
    """A sender that accepts any well-formed attachment payload (for dry runs)."""
    import json

    doc = json.loads(payload)
    return bool(doc.get("attachments"))
