"""Runbook rule jobs: certificate expiry and report bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.config import JOURNAL_END
from deskpulse.operators import rules as RU
from deskpulse.sources.tables import read_table


def expiring_certificates(spark: SparkSession, location: str) -> DataFrame:
    return RU.expiring_certificates(read_table(spark, location, "certificates"), JOURNAL_END, 14)


def report_bursts(spark: SparkSession, location: str) -> DataFrame:
    return RU.report_bursts(read_table(spark, location, "tickets"), "vpn", 3, 30)
