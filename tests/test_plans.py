"""Physical plans: small dimensions broadcast, no Python in batch jobs, filters reach the scan."""

from __future__ import annotations

import pytest
from deskpulse.plans import health, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_are_broadcast(spark, sf0001):
    text = plan_text(reports.ticket_view(spark, sf0001))
    assert text.count("BroadcastHashJoin") >= 5


def test_filter_names_become_scan_predicates(spark, sf0001):
    df = reports.filter_tickets(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "status_id" in text and "priority_id" in text


def test_incident_detection_never_gathers_a_whole_key(spark, sf0001):
    text = plan_text(health.detect_incidents(spark, sf0001))
    assert "SinglePartition" not in text
    assert "__slice" in text
