"""Keyed product table maintained from a stream of puts.

The winning put per product is the one with the latest ``put_ts`` (ties to the larger
``put_id``), whatever the arrival order, so a late put never replaces a newer one. The
state store keeps one winner per product; replays after a restart change nothing because
taking the maximum is idempotent. Puts without a product id go to a quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeward.streaming.common import read_update_log, update_log_writer

KEYS = ["product_id"]
WINNER_FIELDS = ("put_ts", "put_id", "version", "name")


def winners(puts: DataFrame) -> DataFrame:
    """Streaming aggregation: per product, the put with the greatest (put_ts, put_id)."""
    return (
        puts.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.max(F.struct(*[F.col(c) for c in WINNER_FIELDS])).alias("w"))
        .select("product_id", *[F.col("w")[c].alias(c) for c in WINNER_FIELDS])
    )


def start_product_upsert(puts: DataFrame, table: str, quarantine: str, checkpoint: str,
                         available_now: bool = True) -> list[StreamingQuery]:
    """Start the upsert and the quarantine queries over the streaming frame ``puts``."""
    trig = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    upsert = (
        winners(puts).writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/upsert")
        .foreachBatch(update_log_writer(table, KEYS))
        .trigger(**trig).start()
    )
    held = (
        puts.where(F.col("product_id").isNull()).writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .option("path", quarantine).outputMode("append")
        .trigger(**trig).start()
    )
    return [upsert, held]


def read_product_table(spark: SparkSession, table: str) -> DataFrame:
    """Current product table: one row per product with its winning put."""
    return read_update_log(spark, table, KEYS).select(
        "product_id", "put_id", "version", "name")
