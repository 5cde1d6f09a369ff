"""Shards of near-equal bytes through sampled splitters, in DataFrame functions only.

Documents are ordered by a hash of their text. A size-weighted sample of the keys gives
quantile boundaries, which cut the order into many ranges of about equal bytes; a range that
turns out overfull holds copies of one text and is subdivided by document. Shards are then
cut from the running byte total over the ranges. All this is planned on sizes and hashes; the
records themselves are moved once, range-partitioned in the order of the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.session import read_table, shared_dir

#: Ranges per shard; each is sorted by one task, and a range is the most that a shard can
#: Bytes of text that a range holds, about, between the fewest and the most ranges of a shard.
RANGE_BYTES, MIN_RANGES, MAX_RANGES = 256 << 20, 64, 4096
#: Expected sampled keys per range.
SAMPLE_PER_RANGE = 64
#: A range of this many times the mean bytes is subdivided.
OVERFULL = 3


def _lower_bound(splitters: str, n: int, key: Column) -> Column:
    """How many of the sorted ``splitters`` lie below ``key``, by binary search."""
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(max(n, 1).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.coalesce(F.get(splitters, at + step - 1) < key, F.lit(False)), at + step).otherwise(at))


def shard_by_bytes(docs: DataFrame, shards: int = 16, ranges_per_shard: int | None = None) -> DataFrame:
    """Deal documents to shards 0 to ``shards`` - 1 of near-equal bytes.

    Reads ``doc_id`` and ``text``. Returns the whole records with two more columns, shard and
    slot (gapless from 0 in each shard), range-partitioned and sorted by them, so that
    ``write.partitionBy("shard")`` gives each shard a few files in order of slot. A record
    counts as the UTF-8 bytes of its text plus 1; a null text has none. Equal texts share a
    shard unless their range was overfull. Without ``ranges_per_shard`` their number grows with
    the bytes. Own columns named shard or slot are replaced.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    order = {"__size": (F.octet_length(text) + 1).cast("long"), "__key": F.xxhash64(text), "__tie": F.xxhash64("doc_id", F.lit(1))}
    rows = docs.select(*[c.alias(name) for name, c in order.items()]).checkpoint()
    total = rows.agg(F.sum("__size")).first()[0] or 0
    n = shards * (ranges_per_shard or min(max(MIN_RANGES, total // (shards * RANGE_BYTES)), MAX_RANGES))

    rate = n * SAMPLE_PER_RANGE / max(total, 1)  # sampled keys per byte
    drawn = F.pmod(F.xxhash64("__key", "__tie"), F.lit(1 << 40)) < F.col("__size") * rate * float(1 << 40)
    copies = F.greatest(F.lit(1), F.round(F.col("__size") * rate)).cast("int")  # of keys longer than a sampling step
    quantiles = F.percentile_approx("__key", [i / n for i in range(1, n)], 10 * n)
    splitters = (
        rows.where(drawn).select("__key", F.explode(F.sequence(F.lit(1), copies)))
        .agg(F.sort_array(F.array_distinct(quantiles)).alias("__splitters")).checkpoint()
    )

    def ranged(records: DataFrame) -> DataFrame:
        return records.join(F.broadcast(splitters)).withColumn(
            "__range", _lower_bound("__splitters", n, F.col("__key"))).drop("__splitters")

    mean = max(total / n, 1)
    fill = ranged(rows).groupBy("__range").agg(F.sum("__size").alias("bytes"))
    split = F.when(F.col("bytes") > OVERFULL * mean, F.ceil(F.col("bytes") / mean)).otherwise(1).cast("int")
    parts = fill.select("__range", split.alias("__parts")).checkpoint()

    def in_cells(records: DataFrame) -> DataFrame:
        return (
            ranged(records).join(F.broadcast(parts), "__range")
            .withColumn("__part", F.pmod("__tie", "__parts").cast("int"))
            .withColumn("__tie", F.when(F.col("__parts") > 1, F.col("__tie")).otherwise(0)).drop("__parts")
        )

    cells = in_cells(rows)
    ahead = Window.orderBy("__range", "__part").rowsBetween(Window.unboundedPreceding, -1)
    before = cells.groupBy("__range", "__part").agg(F.sum("__size").alias("b"), F.count(F.lit(1)).alias("r")).select(
        "__range", "__part", F.coalesce(F.sum("b").over(ahead), F.lit(0)).alias("__bytes_before"),
        F.coalesce(F.sum("r").over(ahead), F.lit(0)).alias("__rows_before")).checkpoint()
    own = Window.partitionBy("__range", "__part").orderBy("__key", "__tie")  # equal keys are counted together

    def placed(records: DataFrame) -> DataFrame:
        upto = F.col("__bytes_before") + F.col("__upto")
        return (
            records.withColumns({"__upto": F.sum("__size").over(own), "__nth": F.row_number().over(own) - 1})
            .join(F.broadcast(before), ["__range", "__part"])
            .withColumn("shard", F.least(F.lit(shards - 1), F.floor((upto - 1) * shards / max(total, 1))).cast("int"))
            .withColumn("__rank", F.col("__rows_before") + F.col("__nth"))
        )

    first = placed(cells).groupBy("shard").agg(F.min("__rank").alias("__first")).checkpoint()
    moved = in_cells(docs.withColumns(order)).repartitionByRange("__range", "__part")
    return (
        placed(moved).join(F.broadcast(first), "shard")
        .select(*[F.col(c) for c in docs.columns if c.lower() not in ("shard", "slot")], "shard", (F.col("__rank") - F.col("__first")).alias("slot"))
        .sortWithinPartitions("shard", "slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of all documents with near-equal bytes: size, checksum and place of each."""
    text = F.coalesce("text", F.lit(""))
    return shard_by_bytes(read_table(spark, tables_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
