"""Division changes appended, as they are entered, to a table partitioned by year_month.

Double submissions repeat a ``change_id``; the stream drops every repeat however late it
comes, so the deduplication state holds each change id seen. The Parquet file sink with its
checkpoint makes the append exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_division_append(changes: DataFrame, table: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    # Deduplication leaves every month in every task. A month goes to a quarter of the tasks at
    # most, so that few files are written and a batch with a single month still has many writers.
    writers = max(1, int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4)
    by_month = changes.dropDuplicates(["change_id"]).repartition(
        "year_month", F.pmod(F.xxhash64("change_id"), F.lit(writers)))
    return (
        by_month.writeStream.format("parquet")
        .partitionBy("year_month").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", table)
        .trigger(**trig).start()
    )


def changes_per_month(spark: SparkSession, table: str, schema) -> DataFrame:
    """Distinct changes per year_month as read back from the appended table."""
    return (
        spark.read.schema(schema).parquet(table)
        .groupBy("year_month").agg(F.count_distinct("change_id").alias("changes"))
    )
