"""Status periods of tickets, replayed from the command journal."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.columns import hours_between
from deskpulse.functions.sequences import with_neighbours
from deskpulse.operators import commands as C
from deskpulse.operators.views import join_name
from deskpulse.sources.tables import Dims, distinct_commands

#: Commands of one ticket are ordered in slices of so many sequence numbers.
SLICE = 100_000


def ticket_status_history(
    commands: DataFrame, tickets: DataFrame, events: DataFrame, dims: Dims, snapshot_at: _dt.datetime, slice_size: int = SLICE
) -> DataFrame:
    """One row per ticket and period in which its status stayed the same.

    The first period starts at ``snapshot_at`` with the stored status. Every
    accepted patch to another status starts a new one; an accepted delete ends the last.
    Returns ticket_id, position (from 1), status, changed_by (null for the
    first), started_at, ended_at and hours (null while the period lasts).
    """
    commands = distinct_commands(commands)
    alive = C.Lifetimes.of_snapshot(tickets)
    deletes = C.delete_tickets(commands, alive, dims.users, events).where(F.col("accepted"))
    deleted = deletes.select("ticket_id", "seq").join(commands.select("seq", "at"), "seq")
    deaths = deleted.select(F.col("ticket_id").alias("__tid"), F.col("seq").alias("__death"))
    lifetimes = C.Lifetimes(alive.frame.drop("__death").join(deaths, "__tid", "left"))
    patches = C.validate_ticket_patches(commands, lifetimes, dims)
    changes = patches.where(F.col("code").isNull() & C.has("status")).select(
        "ticket_id", "seq", F.col("__status_id").alias("status_id"), F.col("actor").alias("changed_by"), F.col("at").alias("started_at")
    )
    # The stored status comes before every command.
    start = tickets.select(
        F.col("id").alias("ticket_id"),
        F.lit(-1).cast("long").alias("seq"),
        "status_id",
        F.lit(None).cast("string").alias("changed_by"),
        F.lit(snapshot_at).alias("started_at"),
    )
    set_to = with_neighbours(start.unionByName(changes), ["ticket_id"], "seq", F.col("status_id"), slice_size)
    new = F.col("previous").isNull() | ~F.col("status_id").eqNullSafe(F.col("previous.v"))
    periods = set_to.where(new).drop("previous", "following", "position")
    periods = with_neighbours(periods, ["ticket_id"], "seq", F.col("started_at"), slice_size)
    periods = periods.join(deleted.select("ticket_id", F.col("at").alias("deleted_at")), "ticket_id", "left")
    ended = F.when(F.col("following").isNotNull(), F.col("following.v")).otherwise(F.col("deleted_at"))
    named = join_name(periods.withColumn("ended_at", ended), dims.statuses, "status_id", "status")
    return named.select(
        "ticket_id", "position", "status", "changed_by", "started_at", "ended_at", hours_between("started_at", "ended_at").alias("hours")
    )


def status_count_changes(tickets: DataFrame, statuses: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """How the number of tickets of each status changes: status_id, at and n, which may be negative.

    ``statuses`` are the statuses that commands gave to tickets (ticket_id,
    seq, status_id, at), null for a deleted one. What ``tickets`` hold counts from the
    beginning, so its at is null.
    """
    held = tickets.groupBy("status_id").agg(F.count(F.lit(1)).alias("n")).withColumn("at", F.lit(None).cast("timestamp"))
    changed = tickets.withColumnRenamed("id", "ticket_id").join(statuses.select("ticket_id").distinct(), "ticket_id", "left_semi")
    start = changed.select("ticket_id", F.lit(-1).cast("long").alias("seq"), "status_id", F.lit(None).cast("timestamp").alias("at"))
    steps = with_neighbours(start.unionByName(statuses), ["ticket_id"], "seq", F.col("status_id"), slice_size).where("seq >= 0")
    left = F.struct(F.col("previous.v").alias("status_id"), F.lit(-1).cast("long").alias("n"))
    entered = F.struct("status_id", F.lit(1).cast("long").alias("n"))
    moves = steps.select("at", F.explode(F.array(left, entered)).alias("move")).select("move.*", "at")
    return held.unionByName(moves).where("status_id is not null")
