"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write df once under the session's checkpoint folder and read it from there.

    Cuts the lineage, so that a lost executor never causes the steps before
    to run again, and lets adaptive execution split skewed joins on the result.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows that a Python worker gets at once; it holds several copies of them.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Send whole texts to Python workers in smaller batches than Spark's default, unless the session has a limit of its own."""
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(limit) == "10000":
        spark.conf.set(limit, str(BATCH_ROWS))
