"""How tables that grow with the store are joined."""

from __future__ import annotations

from pyspark.sql import DataFrame


def growing(df: DataFrame) -> DataFrame:
    """A table that grows with the store, as one side of a join.

    The planner estimates sizes from compressed files and would broadcast such
    a table as long as it looks small, which takes it whole through the
    driver, at several times its size. Here both sides are shuffled instead.
    """
    return df.hint("merge")
