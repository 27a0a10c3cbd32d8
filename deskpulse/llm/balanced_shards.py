"""Shards of equal row counts that keep linked documents together, by balanced label propagation.

Documents that share a group are linked. Large groups take their places first,
the largest ahead, and only one that no shard has room for is cut. Then, every
round, each other group looks where most of its documents are and asks to move
there; a shard admits as many as it has room for, and the rest ask elsewhere in
the next round. At the end only the surplus of too full shards moves on, which makes
sizes exact.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.storage import stored

#: Moves into a shard are admitted by the hash of their group, in so many steps.
STEPS = 4096
#: Positions are counted in pieces, so that no task sorts a whole shard.
PIECES = 256
#: Groups larger than this fraction of a shard are placed one by one; each shard has room for fewer than so many.
LARGE = 64


def positions(rows: DataFrame, within: str, piece: Column) -> DataFrame:
    """Add `slot`, the place of a row among those of equal `within` from 0: by piece, then by unit and key."""
    rows = rows.withColumn("piece", piece)
    sizes = rows.groupBy(within, "piece").count()
    ahead = F.sum("count").over(Window.partitionBy(within).orderBy("piece")) - F.col("count")
    sizes = sizes.select(within, "piece", ahead.alias("ahead"))
    place = F.row_number().over(Window.partitionBy(within, "piece").orderBy("unit", "key"))
    ranked = rows.withColumn("place", place).join(F.broadcast(sizes), [within, "piece"])
    return ranked.withColumn("slot", F.col("ahead") + F.col("place") - 1).drop("piece", "place", "ahead")


def place_large(sizes: dict[int, int], room: list[int]) -> list[tuple[int, int, int, int]]:
    """Parts (unit, start, end, shard) of units, the largest first, each in the fullest shard that has room for all of it.

    A unit that fits nowhere fills the emptiest shard, and its rest is placed
    like another unit. What the parts take is subtracted from room.
    """
    free = sorted((n, s) for s, n in enumerate(room))
    waiting = [(-size, unit, 0) for unit, size in sizes.items()]
    heapq.heapify(waiting)
    parts = []
    while waiting:
        size, unit, start = heapq.heappop(waiting)
        n, shard = free.pop(min(bisect_left(free, (-size, -1)), len(free) - 1))
        taken = min(n, -size)
        parts.append((unit, start, start + taken, shard))
        room[shard] = n - taken
        insort(free, (n - taken, shard))
        if taken < -size:
            heapq.heappush(waiting, (size + taken, unit, start + taken))
    return parts


def wanted_shard(room: list[int], able: list[int], turn: int) -> Column:
    """The first able shard that a unit holds rows in, or else one that a hash deals it to, in proportion to the room."""
    bounds = list(accumulate(room[s] for s in able))
    at = F.pmod(F.xxhash64("unit", F.lit(turn)), F.lit(bounds[-1]))
    other = F.get(F.lit(able), F.size(F.filter(F.lit(bounds), lambda bound: bound <= at)))
    return F.coalesce(F.get(F.filter("held", lambda s: s.isin(able)), F.lit(0)), other).cast("int")


def settle(units: DataFrame, room: list[int], rounds: int) -> DataFrame:
    """Add `to` to units (unit, size, held: their shards, best first): the shard that admits them, or null if none did."""
    units = units.withColumn("to", F.lit(None).cast("int"))
    step = F.pmod(F.xxhash64("unit", F.lit(3)), F.lit(STEPS)).cast("int")
    room, able = list(room), [s for s, n in enumerate(room) if n > 0]
    for turn in range(rounds):
        if not able:
            break
        wanted = wanted_shard(room, able, turn)
        asked = units.where(F.col("to").isNull()).groupBy(wanted.alias("wanted"), step.alias("step")).agg(F.sum("size").alias("size"))
        asked = asked.withColumn("so_far", F.sum("size").over(Window.partitionBy("wanted").orderBy("step")))
        fits = F.col("so_far") <= F.get(F.lit(room), F.col("wanted"))
        last, taken = F.max(F.when(fits, F.col("step"))), F.max(F.when(fits, F.col("so_far")))
        answers = asked.groupBy("wanted").agg(last.alias("last"), taken.alias("taken"), F.sum("size").alias("size")).collect()
        if not answers:
            break
        until = [-1] * len(room)
        for r in answers:
            if r["taken"]:
                until[r["wanted"]] = r["last"]
                room[r["wanted"]] -= r["taken"]
            if r["size"] > (r["taken"] or 0) or not room[r["wanted"]]:
                # Less room is left than the next step asks for.
                able.remove(r["wanted"])
        admitted = F.when(step <= F.get(F.lit(until), wanted), wanted)
        units = stored(units.withColumn("to", F.coalesce("to", admitted)), "units")
    return units


def balanced_shards(documents: DataFrame, group: Column, shards: int = 24, rounds: int = 4) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (gapless from 0) to every row of documents.

    Shard counts differ by one row at most. Rows with equal non-null `group` are
    linked and stay together as far as that allows: a large group is cut only
    if no shard has room for all of it, and then fills whole shards. Null groups
    are linked with nothing. Repeated rows count each; existing columns of these
    names are replaced.
    """
    rows = documents.drop("shard", "slot")
    rows = rows.select(F.struct("*").alias("row"), F.xxhash64(*rows.columns).alias("key"), group.alias("group"))
    # A row without a group is a unit by itself.
    unit = F.when(F.col("group").isNotNull(), F.xxhash64("group")).otherwise(F.col("key"))
    start = F.pmod(F.xxhash64("key", F.lit(2)), F.lit(shards)).cast("int")
    rows = stored(rows.select("row", "key", unit.alias("unit"), F.col("group").isNotNull().alias("grouped"), start.alias("shard")), "rows")
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    votes = rows.where("grouped").groupBy("unit", "shard").count()
    # Ties go to the shard that a hash of the unit prefers.
    held = F.sort_array(F.collect_list(F.struct("count", F.xxhash64("unit", "shard").alias("tie"), "shard")), asc=False)
    units = votes.groupBy("unit").agg(F.sum("count").alias("size"), held["shard"].alias("held")).where("size > 1")
    units = stored(units, "votes")

    large, room = F.col("size") > total // (LARGE * shards), list(quota)
    parts = place_large({r["unit"]: r["size"] for r in units.where(large).select("unit", "size").collect()}, room)
    small = settle(units.where(~large), room, rounds)
    cut = {unit for unit, start, *_ in parts if start}
    spark = documents.sparkSession
    whole = F.broadcast(spark.createDataFrame([(p[0], p[3]) for p in parts if p[0] not in cut], "unit long, to int"))
    parts = F.broadcast(spark.createDataFrame([p for p in parts if p[0] in cut], "unit long, start long, end long, to int"))
    spread = F.pmod(F.xxhash64("key"), F.lit(PIECES))
    ranked = positions(rows.join(parts, "unit", "left_semi"), "unit", spread)
    ranked = ranked.join(parts, "unit").where("slot >= start and slot < end")
    # Units that no shard admitted gather where most of their rows are. They make way in the end, after rows without links.
    level = F.when(F.col("size").isNull(), 2).when(F.col("to").isNull(), 1).otherwise(0)
    others = rows.join(whole, "unit", "left_anti").join(parts, "unit", "left_anti").join(small, "unit", "left")
    others = others.select("row", "key", "unit", F.coalesce("to", F.get("held", F.lit(0)), "shard").alias("shard"), level.alias("level"))
    current = others
    for placed in (rows.join(whole, "unit"), ranked):
        # Their rows spread over all pieces of the shard.
        current = current.unionByName(placed.select("row", "key", F.col("key").alias("unit"), F.col("to").alias("shard"), F.lit(0).alias("level")))
    current = stored(current, "labels")

    # The rows beyond a shard's share move to the free places of others, those without links first.
    piece = F.pmod(F.xxhash64("unit"), F.lit(PIECES)) + F.col("level") * PIECES
    placed = stored(positions(current, "shard", piece), "placed")
    sizes = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    free = [(s, sizes.get(s, 0), quota[s] - sizes.get(s, 0)) for s in range(shards) if quota[s] > sizes.get(s, 0)]
    over = [(s, quota[s], sizes[s] - quota[s]) for s in range(shards) if sizes.get(s, 0) > quota[s]]
    moves, i, j, used, taken = [], 0, 0, 0, 0
    while i < len(over):
        n = min(over[i][2] - used, free[j][2] - taken)
        moves.append((over[i][0], over[i][1] + used, over[i][1] + used + n, free[j][0], free[j][1] + taken))
        used, taken = used + n, taken + n
        if used == over[i][2]:
            i, used = i + 1, 0
        if taken == free[j][2]:
            j, taken = j + 1, 0
    shard, slot = F.col("shard"), F.col("slot")
    for source, start, end, to, at in moves:
        goes = (F.col("shard") == source) & (F.col("slot") >= start) & (F.col("slot") < end)
        shard, slot = F.when(goes, to).otherwise(shard), F.when(goes, F.col("slot") - start + at).otherwise(slot)
    return placed.select("row.*", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))
