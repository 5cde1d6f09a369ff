"""Comparing two snapshots of a table by key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_snapshots(day1: DataFrame, day2: DataFrame, key: str) -> DataFrame:
    """Keys added, removed or changed between two snapshots (null equal to null).

    One full outer join on the key; unchanged keys are not listed.
    """
    cols = [c for c in day1.columns if c != key]
    a = day1.select(key, F.struct(*cols).alias("a"))
    b = day2.select(key, F.struct(*cols).alias("b"))
    j = a.join(b, key, "full_outer")
    same = reduce(lambda x, y: x & y,
                  [F.col("a")[c].eqNullSafe(F.col("b")[c]) for c in cols], F.lit(True))
    change = (
        F.when(F.col("a").isNull(), "added")
        .when(F.col("b").isNull(), "removed")
        .when(~same, "changed")
    )
    return j.select(key, change.alias("change")).where(F.col("change").isNotNull())
