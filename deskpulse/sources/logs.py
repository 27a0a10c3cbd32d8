"""Service logs as files of JSON lines: read raw lines, write formatted lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators.logs import parse_log_lines


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Parsed records of the JSON-lines files under ``path`` (one row per line)."""
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return parse_log_lines(lines)


def write_logs(lines: DataFrame, path: str, mode: str = "append") -> None:
    """Write a ``line`` column as JSON-lines text files, for example formatted request logs."""
    lines.select("line").write.mode(mode).text(path)
