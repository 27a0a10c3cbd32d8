"""Streaming jobs equal their batch counterparts across batch splits and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

from deskpulse import schemas
from deskpulse.operators import alerts as A
from tests.helpers import frame

ONCE = {"availableNow": True}


def land(df, folder, parts):
    """Write ``parts`` files into a landing folder, one per arrival batch, in delivery order."""
    rows = df.orderBy("received_at", "id").collect() if "received_at" in df.columns else df.collect()
    size = max(1, -(-len(rows) // parts))
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def stream_of(spark, folder, name, files_per_trigger=1):
    return (
        spark.readStream.schema(schemas.TABLES[name]).option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true").parquet(folder)
    )


def test_delivery_records_failures_and_skips_sent(spark):
    # Made-up outbox rows; the second payload is deliberately not JSON.
    outbox = spark.createDataFrame(
        [("escalation", 1, 1, '{"attachments": [1]}'), ("escalation", 2, 1, "not json"), ("sla_breach", 3, 1, '{"attachments": [1]}')],
        "kind string, ticket_id long, escalation_count int, payload string",
    )
    delivered = spark.createDataFrame([("sla_breach", 3, 1, "sent", None)], A.OUTCOME_SCHEMA)
    got = {r["ticket_id"]: (r["outcome"], r["error"] is None) for r in A.deliver_alerts(outbox, delivered, A.json_payload_sender).collect()}
    assert got == {1: ("sent", True), 2: ("failed", False)}
    skipped = {r["outcome"] for r in A.deliver_alerts(outbox, None, None).collect()}
    assert skipped == {"skipped"}
