"""Distributed positions in a total order.

A position over a whole, possibly huge, result cannot come from a window
without ``partitionBy``: that window runs in a single task. Instead rows are
cut into ordered buckets (for example the hour of a timestamp), each bucket
is counted, the counts are turned into offsets over the small table of
buckets, and each row gets ``offset + row_number()`` inside its bucket. The
bucket windows run in parallel; only the per-bucket counts are ordered as a
whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_positions(
    df: DataFrame,
    bucket: Column,
    bucket_order: Column,
    order: list[Column],
    name: str = "position",
) -> DataFrame:
    """Add ``name`` = 1-based rank of each row in the total order ``order``.

    ``bucket`` must be monotone in that order: every row of an earlier bucket
    comes before every row of a later one, where buckets are ordered by
    ``bucket_order`` (an ordering expression over the column ``__bucket``).
    Ties in ``order`` must be broken by a unique key so positions are stable.
    """
    with_bucket = df.withColumn("__bucket", bucket)
    counts = with_bucket.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__bucket",
        F.coalesce(
            F.sum("__n").over(Window.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    joined = with_bucket.join(offsets, with_bucket["__bucket"].eqNullSafe(offsets["__bucket"]), "left").drop(
        offsets["__bucket"]
    )
    w = Window.partitionBy("__bucket").orderBy(*order)
    return joined.withColumn(name, (F.col("__offset") + F.row_number().over(w)).cast("long")).drop(
        "__bucket", "__offset"
    )


def top_positions(df: DataFrame, order: list[Column], limit: int, offset: int = 0, name: str = "position") -> DataFrame:
    """Rows ranked ``offset+1`` to ``offset+limit`` in ``order``, with their rank.

    The sort-and-limit is planned as a top-k per task followed by a merge of
    at most ``offset + limit`` rows, so no full sort of the input happens.
    """
    k = offset + limit
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.where(F.col(name) > F.lit(offset))
