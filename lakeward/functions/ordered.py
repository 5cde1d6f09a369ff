"""Order-dependent calculations per key that stay parallel when one key is huge.

A window partitioned by key sends every row of a key to one task. Here rows are instead
range-partitioned on (key, order), so a hot key is cut into several contiguous chunks
handled by different tasks. Each chunk is processed locally, and a small per-chunk summary
(one row per key and chunk) carries values across chunk boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.session import shared_dir

CHUNK = "_chunk"


def chunk_by_range(df: DataFrame, keys: list[str], order: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` on keys + order and tag each row with its chunk number.

    The tagged frame is checkpointed to the shared checkpoint folder, so chunk numbers stay
    fixed if tasks are retried or executors are lost.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *[F.col(c) for c in keys + order])
        .withColumn(CHUNK, F.spark_partition_id())
    )
    shared_dir(spark)
    return tagged.checkpoint(eager=True)


def previous_value(df: DataFrame, keys: list[str], order: list[str], value: str,
                   out: str = "previous", partitions: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the preceding row of the same key in ``order``.

    The first row of each key gets null. Rows must be unique in keys + order.
    """
    tagged = chunk_by_range(df, keys, order, partitions)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    local = (
        tagged.withColumn(out, F.lag(value).over(w))
        .withColumn("_first", F.row_number().over(w) == 1)
    )
    ordkey = F.struct(*[F.col(c) for c in order])
    last_of_chunk = tagged.groupBy(*keys, CHUNK).agg(
        F.max_by(F.col(value), ordkey).alias("_last")
    )
    carry = last_of_chunk.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy(CHUNK))
    ).select(*keys, CHUNK, "_carry")
    joined = local.join(carry, on=[*keys, CHUNK], how="left")
    return joined.withColumn(
        out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out))
    ).drop("_first", "_carry", CHUNK)


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str,
                out: str = "running", partitions: int | None = None) -> DataFrame:
    """Add ``out``: sum of ``value`` over the rows of the key up to and including this one."""
    tagged = chunk_by_range(df, keys, order, partitions)
    w = (Window.partitionBy(*keys, CHUNK).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = tagged.withColumn(out, F.sum(value).over(w))
    totals = tagged.groupBy(*keys, CHUNK).agg(F.sum(value).alias("_total"))
    before = totals.withColumn(
        "_before",
        F.coalesce(
            F.sum("_total").over(
                Window.partitionBy(*keys).orderBy(CHUNK)
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(*keys, CHUNK, "_before")
    return (
        local.join(before, on=[*keys, CHUNK], how="left")
        .withColumn(out, F.col(out) + F.col("_before"))
        .drop("_before", CHUNK)
    )
