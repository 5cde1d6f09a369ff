"""Hourly put counts per loader host from a stream of puts, late puts included.

Puts are deduplicated by ``put_id`` within the lateness bound, then counted in tumbling
hours of issue time. The watermark trails the latest issue time by the lateness bound, so
a put arriving up to that late still lands in its hour, and state older than that is
dropped. Changed counts are emitted every micro-batch (update mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeward.functions.times import instant_wall_clock, wall_clock_instant
from lakeward.streaming.common import read_update_log, update_log_writer

KEYS = ["window_start", "loader"]


def hourly_counts(puts: DataFrame, lateness: str = "31 days") -> DataFrame:
    timed = puts.select("put_id", "loader", wall_clock_instant(F.col("put_ts")).alias("event"))
    deduped = timed.withWatermark("event", lateness).dropDuplicatesWithinWatermark(["put_id"])
    return (
        deduped.groupBy(F.window("event", "1 hour").alias("w"), "loader")
        .agg(F.count(F.lit(1)).alias("puts"))
        .select(instant_wall_clock(F.col("w.start")).alias("window_start"), "loader", "puts")
    )


def start_hourly_counts(puts: DataFrame, table: str, checkpoint: str,
                        lateness: str = "31 days", available_now: bool = True) -> StreamingQuery:
    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        hourly_counts(puts, lateness).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(update_log_writer(table, KEYS))
        .trigger(**trig).start()
    )


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_update_log(spark, table, KEYS)
