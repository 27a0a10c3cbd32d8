"""Spark-native analytics for IT support operations.

Reports, search, SLA escalation, health monitoring, alerting and bulk ticket
changes, written as DataFrame operators and Structured Streaming jobs over
a store of Parquet tables.
"""

__version__ = "0.1.0"
