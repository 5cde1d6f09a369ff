"""Profiles of the incoming product puts, taken before a keyed load.

Retried puts repeat whole rows under the same ``put_id``, so every profile counts a put
once. Aggregations are keyed so that partial (map-side) aggregation collapses hot product
ids before the shuffle; nothing is grouped into a single task.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.functions.ordered import previous_value
from lakeward.operators.keyed import PRODUCT_COLUMNS, UpsertRejected, generate_products, upsert_by_key
from lakeward.session import read_table, work_dir


def dedup_puts(puts: DataFrame) -> DataFrame:
    """One row per ``put_id``; rows sharing a ``put_id`` are identical copies."""
    return puts.dropDuplicates(["put_id"])


def puts_per_product(puts: DataFrame) -> DataFrame:
    """(product_id, puts): distinct puts per non-null product id.

    Planned as an aggregation on (product_id, put_id) followed by a partial count per
    product, so a hot product is spread over tasks by put_id.
    """
    return (
        puts.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count_distinct("put_id").alias("puts"))
    )


def hot_keys_top(puts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product ids with most distinct puts; ties go to the smaller id."""
    top = puts_per_product(puts).orderBy(F.desc("puts"), F.asc("product_id")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("puts"), F.asc("product_id")))
        .cast("int").alias("rank"),
        "product_id", "puts",
    )


def late_puts(puts: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Puts that arrived more than ``lateness_seconds`` after they were issued."""
    late = puts.where(
        F.col("received_at") > F.col("put_ts") + F.make_dt_interval(secs=F.lit(lateness_seconds))
    )
    return dedup_puts(
        late.select(
            "put_id", "product_id",
            F.timestamp_diff("SECOND", F.col("put_ts"), F.col("received_at"))
            .cast("bigint").alias("late_seconds"),
        )
    )


def tag_counts(puts: DataFrame) -> DataFrame:
    """Per tag: distinct puts carrying it and total occurrences (repeats in a list count).

    Retried copies of a put carry the same list, so an occurrence is a distinct list
    position of a put. Rows are shuffled once by put_id (copies meet, a hot tag is spread),
    positions are deduplicated and counted per (put_id, tag) without another shuffle, then
    a partial count per tag feeds the second and last shuffle.
    """
    per_put = (
        puts.select("put_id", F.posexplode("tags").alias("pos", "tag"))
        .where(F.col("tag").isNotNull())
        .repartition("put_id")
        .groupBy("put_id", "tag").agg(F.count_distinct("pos").alias("n"))
    )
    return per_put.groupBy("tag").agg(
        F.count(F.lit(1)).alias("puts"), F.sum("n").cast("bigint").alias("occurrences")
    )


def key_violations(puts: DataFrame, key: str = "product_id") -> DataFrame:
    """Keys that block a keyed upsert: the null key, or a key carried by several puts."""
    per_key = puts.groupBy(key).agg(F.count_distinct("put_id").alias("puts"))
    return per_key.where(F.col(key).isNull() | (F.col("puts") >= 2))


def version_history(puts: DataFrame) -> DataFrame:
    """Per product: puts, version range, first and last put time, version regressions.

    A regression is a put whose version is lower than that of the product's previous put
    (put_ts order, ties by put_id), both versions known. The previous put is found with a
    range-chunked pass, so a product receiving a large share of puts is not one task.
    """
    slim = dedup_puts(
        puts.where(F.col("product_id").isNotNull())
        .select("product_id", "put_id", "put_ts", "version")
    )
    with_prev = previous_value(slim, ["product_id"], ["put_ts", "put_id"], "version",
                               out="prev_version")
    return with_prev.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("puts"),
        F.min("version").alias("min_version"),
        F.max("version").alias("max_version"),
        F.min("put_ts").alias("first_put"),
        F.max("put_ts").alias("last_put"),
        F.count_if(F.col("version") < F.col("prev_version")).cast("bigint").alias("regressions"),
    )


def heavy_hitters(puts: DataFrame, share: float = 0.01) -> DataFrame:
    """Product ids receiving at least ``share`` of all distinct puts, with their counts.

    One scan feeds both the per-product counts and the total (a rollup), and partial
    aggregation bounds the shuffle by the number of products per task. The per-product
    count equals the exact number of distinct puts.
    """
    per = (
        dedup_puts(puts.select("put_id", "product_id").where(F.col("product_id").isNotNull()))
        .rollup("product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("g"))
    )
    total = per.where(F.col("g") == 1).select(F.col("n").alias("total"))
    counts = per.where(F.col("g") == 0)
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("n") >= F.lit(share) * F.col("total"))
        .select("product_id", F.col("n").cast("double").alias("puts_estimate"))
    )


# Query entry points over a folder of Parquet tables.

def product_puts_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product puts without retried copies: one row per put_id, columns unchanged."""
    return dedup_puts(read_table(spark, tables_dir, "product_puts"))


def product_hot_keys_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten product ids by distinct puts, to spot hot keys before a keyed load."""
    return hot_keys_top(read_table(spark, tables_dir, "product_puts"), 10)


def product_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-product put summary with version regressions."""
    return version_history(read_table(spark, tables_dir, "product_puts"))


def product_late_puts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Puts that arrived more than an hour after issue, with their lateness in seconds."""
    return late_puts(read_table(spark, tables_dir, "product_puts"), 3600)


def product_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each tag appears on product puts."""
    return tag_counts(read_table(spark, tables_dir, "product_puts"))


def upsert_key_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the puts into the generated product table; the keys for which that is refused.

    The merged table is written only if no key is null or repeated.
    """
    puts = dedup_puts(read_table(spark, tables_dir, "product_puts"))
    with suppress(UpsertRejected):
        merged = upsert_by_key(generate_products(spark), puts.select(*PRODUCT_COLUMNS), "product_id")
        merged.write.parquet(work_dir(spark, "products"))
    return key_violations(puts, "product_id")


def approx_hot_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids receiving at least 1% of all distinct puts."""
    return heavy_hitters(read_table(spark, tables_dir, "product_puts"), 0.01)


PRODUCT_PUTS_DEDUP_SQL = "SELECT DISTINCT * FROM product_puts"

TOP10_PRODUCTS_BY_PUTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT put_id) DESC, product_id) AS INTEGER)
         AS rank,
       product_id, count(DISTINCT put_id) AS puts
FROM product_puts WHERE product_id IS NOT NULL
GROUP BY product_id ORDER BY rank LIMIT 10
"""

VERSION_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT product_id, put_id, put_ts, version FROM product_puts
           WHERE product_id IS NOT NULL),
     l AS (SELECT *, lag(version) OVER (PARTITION BY product_id ORDER BY put_ts, put_id)
                  AS prev FROM p)
SELECT product_id, count(*) AS puts, min(version) AS min_version, max(version) AS max_version,
       min(put_ts) AS first_put, max(put_ts) AS last_put,
       CAST(count(*) FILTER (WHERE version < prev) AS BIGINT) AS regressions
FROM l GROUP BY product_id
"""

LATE_PUTS_SQL = """
SELECT DISTINCT put_id, product_id,
       CAST((epoch_us(received_at) - epoch_us(put_ts)) // 1000000 AS BIGINT) AS late_seconds
FROM product_puts WHERE received_at > put_ts + INTERVAL 1 HOUR
"""

TAG_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT put_id, tags FROM product_puts),
     e AS (SELECT put_id, unnest(tags) AS tag FROM p)
SELECT tag, count(DISTINCT put_id) AS puts, count(*) AS occurrences
FROM e WHERE tag IS NOT NULL GROUP BY tag
"""

KEY_VIOLATIONS_SQL = """
SELECT product_id, count(DISTINCT put_id) AS puts FROM product_puts
GROUP BY product_id HAVING product_id IS NULL OR count(DISTINCT put_id) >= 2
"""

HEAVY_HITTERS_SQL = """
WITH c AS (SELECT product_id, count(DISTINCT put_id) AS n FROM product_puts
           WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT product_id, CAST(n AS DOUBLE) AS puts_estimate FROM c
WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""
