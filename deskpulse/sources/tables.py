"""Typed scans and writes of the help-desk tables.

A store location is a folder holding one Parquet dataset per table, named
``<table>.parquet``. Reads always carry the declared schema so a scan never
infers types, and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse import schemas
from deskpulse.session import prepare


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    prepare(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(location, name))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict,
    num_partitions: int = 64,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Scan a table from a relational database, split into id ranges.

    With ``bounds`` given the read is partitioned on ``id`` so that the
    database is queried by ``num_partitions`` parallel tasks.
    """
    prepare(spark)
    reader = spark.read.options(**properties)
    if bounds is None:
        return reader.jdbc(url, name)
    return reader.jdbc(
        url, name, column="id", lowerBound=bounds[0], upperBound=bounds[1], numPartitions=num_partitions
    )


def write_table(df: DataFrame, location: str, name: str, mode: str = "append") -> None:
    """Persist a table in its declared column order."""
    cols = [f.name for f in schemas.TABLES[name].fields] if name in schemas.TABLES else df.columns
    df.select(*cols).write.mode(mode).parquet(table_path(location, name))


STORE_TABLES = ["tickets", "ticket_events", "users", "teams", *schemas.LOOKUP_TABLES]


def write_store(spark: SparkSession, source: str, target: str, changed: dict[str, DataFrame]) -> None:
    """Write a complete new store: the changed tables, and those of ``source`` that did not change.

    ``read_table`` and every job read ``target`` like any other store. It must
    not hold these tables yet: earlier results are never replaced.
    """
    kept = {name: read_table(spark, source, name) for name in STORE_TABLES if name not in changed}
    for name, df in (kept | changed).items():
        write_table(df, target, name, "errorifexists")


def written_once(df: DataFrame, location: str, name: str) -> DataFrame:
    """Write a job's rows and return them as stored, so that reading them again runs nothing again."""
    path = table_path(location, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet rows at a path, or None where nothing has been written yet. Other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass(frozen=True)
class Dims:
    """The six dimension tables of the ticket store."""

    priorities: DataFrame
    statuses: DataFrame
    categories: DataFrame
    sources: DataFrame
    teams: DataFrame
    users: DataFrame


def read_dims(spark: SparkSession, location: str) -> Dims:
    return Dims(
        priorities=read_table(spark, location, "ticket_priorities"),
        statuses=read_table(spark, location, "ticket_statuses"),
        categories=read_table(spark, location, "ticket_categories"),
        sources=read_table(spark, location, "ticket_sources"),
        teams=read_table(spark, location, "teams"),
        users=read_table(spark, location, "users"),
    )


def empty_like(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.TABLES[name])


def distinct_commands(commands: DataFrame, kind: str | None = None) -> DataFrame:
    """Command rows of one kind, with redelivered copies (same seq) counted once.

    Copies of a command are exact, so keeping any one row per ``seq`` is exact.
    """
    if kind is not None:
        commands = commands.where(F.col("kind") == kind)
    return commands.dropDuplicates(["seq"])
