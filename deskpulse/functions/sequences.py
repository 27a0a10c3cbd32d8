"""Neighbours and positions within ordered groups of any size.

A plain window puts each group into one task. Here a group is cut into slices
of its order; windows run within slices, and only one summary row per slice
meets in the group's window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(df: DataFrame, keys: list[str], order: str, value: Column, slice_size: int) -> DataFrame:
    """Add ``previous`` and ``following`` (null at the ends) and ``position`` (from 1) to every row.

    ``previous`` and ``following`` are structs whose ``v`` is the neighbour's
    value, which may be null itself. ``order`` is a long column, unique within a group or
    with interchangeable ties; ``slice_size`` is a slice's extent in it.
    Null keys form groups of their own.
    """
    df = df.withColumns({"__slice": F.floor(F.col(order) / F.lit(slice_size)).cast("long"), "__v": F.struct(value.alias("v"))})
    inside = Window.partitionBy(*keys, "__slice").orderBy(order, F.to_json("__v"))
    rows = df.withColumns(
        {"__before": F.lag("__v").over(inside), "__after": F.lead("__v").over(inside), "__n": F.row_number().over(inside)}
    )
    at = F.struct(F.col(order), F.to_json("__v"))
    slices = df.groupBy(*[F.col(k).alias(f"__{k}") for k in keys], F.col("__slice").alias("__of")).agg(
        F.min_by("__v", at).alias("__first"), F.max_by("__v", at).alias("__last"), F.count(F.lit(1)).alias("__rows")
    )
    across = Window.partitionBy(*[f"__{k}" for k in keys]).orderBy("__of")
    slices = slices.select(
        *[f"__{k}" for k in keys],
        "__of",
        F.lag("__last").over(across).alias("__earlier"),
        F.lead("__first").over(across).alias("__later"),
        F.coalesce(F.sum("__rows").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__passed"),
    )
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys], F.col("__slice") == F.col("__of"))
    added = {
        "previous": F.coalesce("__before", "__earlier"),
        "following": F.coalesce("__after", "__later"),
        "position": (F.col("__n") + F.col("__passed")).cast("int"),
    }
    return rows.join(slices, same).select(*[c for c in df.columns if not c.startswith("__")], *[c.alias(k) for k, c in added.items()])


def running_total(df: DataFrame, keys: list[str], order: str, value: Column, name: str, slice_size: int = 100_000) -> DataFrame:
    """Add ``name``: the sum of a whole-number value over a row and those before it in its group.

    ``order`` is a long column, unique within a group; ``slice_size`` is a
    slice's extent in it. Rows with a null key are left out.
    """
    df = df.withColumns({"__slice": F.floor(F.col(order) / F.lit(slice_size)).cast("long"), "__add": value.cast("long")})
    earlier = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = df.groupBy(*keys, "__slice").agg(F.sum("__add").alias("__sum"))
    slices = slices.select(*keys, "__slice", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__passed"))
    inside = Window.partitionBy(*keys, "__slice").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.col("__passed") + F.sum("__add").over(inside)
    return df.join(slices, [*keys, "__slice"]).withColumn(name, total).drop("__slice", "__add", "__passed")
