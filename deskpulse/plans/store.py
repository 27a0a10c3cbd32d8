"""Store jobs: validation of the stored tables, dimension loads and the initial load."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse import schemas
from deskpulse.config import CATEGORIES
from deskpulse.operators import store as ST
from deskpulse.session import scratch_path
from deskpulse.sources.tables import empty_like, read_if_written, read_table, table_path, write_table, written_once

STORE_TABLES = ["tickets", "ticket_events", "users", "teams", *schemas.LOOKUP_TABLES]

# The stand-in list of category names to load: the seven categories, a
# trailing-space variant and a new name in two spellings.
DEFAULT_CATEGORY_NAMES = [*CATEGORIES, "hardware ", "Facilities", "facilities"]


def validate_ticket_store(spark: SparkSession, location: str) -> DataFrame:
    """Every row that breaks a rule of its table, as written to a fresh violations table."""
    found = ST.validate_ticket_store({name: read_table(spark, location, name) for name in STORE_TABLES})
    return written_once(found, scratch_path(spark, "validation"), "violations")


def load_dimensions(spark: SparkSession, location: str) -> DataFrame:
    """The categories with missing names added, as written to a fresh folder."""
    names = ST.load_dimension(spark, read_table(spark, location, "ticket_categories"), DEFAULT_CATEGORY_NAMES)
    return written_once(names, scratch_path(spark, "dimensions"), "ticket_categories")


def append_users(users: DataFrame, teams: DataFrame, incoming: DataFrame, target: str) -> DataFrame:
    """Write the users with the unseen ones of ``incoming`` added to ``target``; returns the added rows as stored."""
    added = written_once(ST.load_users(users, teams, incoming), target, "added_users")
    write_table(users.unionByName(added, allowMissingColumns=True), target, "users", "errorifexists")
    return added


LATEST = "_LATEST"
BATCH_TABLES = ["tickets", "ticket_events", "health_checks"]


def latest_batch(spark: SparkSession, target: str) -> str | None:
    """The folder of the last complete batch written under ``target``, if any."""
    batches = read_if_written(spark, f"{target.rstrip('/')}/{LATEST}")
    last = batches and batches.orderBy(F.desc("written_at")).first()
    return last["batch"] if last else None


def write_ticket_store(
    spark: SparkSession,
    tickets: DataFrame,
    events: DataFrame,
    target: str,
    checks: DataFrame | None = None,
    force: bool = False,
) -> DataFrame:
    """Initial load of tickets, events and health rows into ``target``.

    Skipped when the target's current tickets hold a row, unless forced.
    A load writes all three tables into a new batch folder and only then
    records the batch in ``_LATEST``, so readers switch to the three new
    tables together and a failed load leaves the previous batch current.
    Returns one row per table with its row count at the target.
    """
    target = target.rstrip("/")
    current = latest_batch(spark, target)
    has_rows = current is not None and not spark.read.parquet(table_path(current, "tickets")).isEmpty()
    if force or not has_rows:
        batch = f"{target}/batch-{uuid.uuid4().hex}"
        checks = checks if checks is not None else empty_like(spark, "health_checks")
        for name, df in (("tickets", tickets), ("ticket_events", events), ("health_checks", checks)):
            cols = [f.name for f in schemas.TABLES[name].fields]
            df.select(*cols).write.mode("errorifexists").parquet(table_path(batch, name))
        marker = spark.createDataFrame([(batch,)], "batch string").withColumn("written_at", F.current_timestamp())
        marker.write.mode("append").parquet(f"{target}/{LATEST}")
        current = batch
    counts = [(name, spark.read.parquet(table_path(current, name)).count()) for name in BATCH_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count long")


def initial_load(spark: SparkSession, location: str) -> DataFrame:
    """Initial load of the store's tickets and events into a fresh folder under the checkpoint root."""
    return write_ticket_store(
        spark,
        read_table(spark, location, "tickets"),
        read_table(spark, location, "ticket_events"),
        scratch_path(spark, "ticket-store"),
    )
