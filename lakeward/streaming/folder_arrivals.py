"""Objects arriving per folder and day of modification, from a stream of bucket listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeward.functions.text import folder_of
from lakeward.functions.times import instant_wall_clock, wall_clock_instant
from lakeward.streaming.common import read_update_log, update_log_writer

KEYS = ["folder", "day"]


def daily_arrivals(objects: DataFrame, lateness: str | None = None) -> DataFrame:
    """Objects and bytes per folder and day, late listings included.

    The state holds one small row per folder and day. With ``lateness`` it forgets days older
    than that, and drops the listings that still arrive for them.
    """
    timed = objects.select(
        folder_of(F.col("object_key")).alias("folder"), "size_bytes",
        wall_clock_instant(F.col("last_modified")).alias("event"))
    if lateness is not None:
        timed = timed.withWatermark("event", lateness)
    return (
        timed.groupBy("folder", F.window("event", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").alias("bytes"))
        .select("folder", F.to_date(instant_wall_clock(F.col("w.start"))).alias("day"),
                "objects", "bytes")
    )


def start_daily_arrivals(objects: DataFrame, table: str, checkpoint: str,
                         lateness: str | None = None, available_now: bool = True) -> StreamingQuery:
    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        daily_arrivals(objects, lateness).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(update_log_writer(table, KEYS))
        .trigger(**trig).start()
    )


def read_daily_arrivals(spark: SparkSession, table: str) -> DataFrame:
    return read_update_log(spark, table, KEYS)
