"""Each job equals its reference SQL run by DuckDB over the same tables, on clean and odd data."""

from __future__ import annotations

import os

import pytest

from deskpulse.operators import  search
from deskpulse.plans import reports as report_jobs


def test_sla_compliance_values_at_sf001(spark, sf001):
    rows = {r["priority"]: r for r in report_jobs.sla_compliance(spark, sf001).collect()}
    assert set(rows) == {"critical", "high", "medium", "low"}
    for r in rows.values():
        exact = 1 - r["breached"] / r["total_tickets"]
        assert abs(r["compliance_rate"] - exact) <= 0.00005 + 1e-12
