"""The version of a key that is valid at a point in time, by one merge in time order."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.ordered import CHUNK, chunk_by_range

_ORDER = ["k", "at", "is_point", "tie"]


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Answer points from rows in time order.

    Per key a stack holds the versions that may still win: the latest start on top, and below
    it only versions that outlast it. Each version is pushed and popped once.
    """
    key, stack = None, []
    for frame in frames:
        ids, found = [], []
        for chunk, k, is_point, tie, until in zip(*[frame[c] for c in (CHUNK, "k", "is_point", "tie", "until")]):
            if (chunk, k) != key:
                key, stack = (chunk, k), []
            if is_point:
                while stack and stack[-1][0] <= until:  # a point's own time
                    stack.pop()
                ids.append(tie)
                found.append(stack[-1][1] if stack else None)
            else:
                while stack and stack[-1][0] <= until:
                    stack.pop()
                stack.append((until, tie))
        yield pd.DataFrame({"point": ids, "version": pd.array(found, "Int64")})


def valid_versions(points: DataFrame, versions: DataFrame, partitions: int | None = None) -> DataFrame:
    """(point, version): the version valid at each point in time, null if there is none.

    ``points`` has k, at (a timestamp) and point, a unique number; ``versions`` has k, since,
    until (null: still valid) and version, a unique number. A version is valid from since up to,
    not including, until. Of several valid ones the latest since wins, then the larger version.

    Both sides are merged in order of key and time instead of being paired. A key with many rows
    is cut into several ranges; each range starts with the versions still valid at its beginning.
    """
    micros = lambda c: F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col(c).cast("timestamp_ntz"))
    forever = F.lit((1 << 63) - 1)
    spans = versions.where("k is not null").select(
        "k", micros("since").alias("at"), F.lit(False).alias("is_point"), F.col("version").alias("tie"),
        F.coalesce(micros("until"), forever).alias("until"))
    asked = points.where("k is not null").select(
        "k", micros("at").alias("at"), F.lit(True).alias("is_point"), F.col("point").alias("tie"), micros("at").alias("until"))
    chunks = chunk_by_range(spans.unionByName(asked), [], _ORDER, partitions)
    begins = chunks.groupBy(CHUNK).agg(F.min(F.struct(*_ORDER)).alias("first"))  # one small row per range
    before = spans.join(F.broadcast(begins), (F.col("k") == F.col("first.k")) & (F.col("until") > F.col("first.at"))
                        & (F.struct(*_ORDER) < F.col("first"))).select(*spans.columns, CHUNK)
    n = partitions or int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = chunks.unionByName(before).repartition(n, CHUNK).sortWithinPartitions(CHUNK, *_ORDER)
    answered = merged.mapInPandas(_sweep, "point long, version long")
    return answered.unionByName(points.where("k is null").select("point", F.lit(None).cast("long").alias("version")))
