"""Profiles of candidate partition keys: how many folders a write would make, how large
they are, what the folders are called, and how a written dataset is laid out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators.partitioning import partition_folder_name, write_partitioned
from lakeward.session import read_table, work_dir

# Candidate partition keys per source table, in profile order.
CANDIDATE_KEYS = (
    ("dimcompany", "companycode"),
    ("division_changes", "year_month"),
    ("division_changes", "companycode"),
    ("enrollments", "instructor"),
    ("enrollments", "cid"),
    ("enrollments", "term"),
    ("product_puts", "loader"),
    ("bucket_objects", "bucket"),
    ("bucket_objects", "storage_class"),
)

_NULL_FOLDER = "\u0000null"


def _stacked(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """(table_name, key, value) with one row per source row and key: one scan per table.

    Null and the empty string share the default-partition folder, so both map to one value.
    """
    pairs = F.array(*[
        F.struct(F.lit(k).alias("key"), F.col(k).cast("string").alias("value")) for k in keys
    ])
    return df.select(F.lit(table).alias("table_name"), F.inline(pairs)).select(
        "table_name", "key",
        F.when(F.col("value").isNull() | (F.col("value") == ""), F.lit(_NULL_FOLDER))
        .otherwise(F.col("value")).alias("value"),
    )


def _candidates(tables: dict[str, DataFrame], candidates) -> DataFrame:
    by_table: dict[str, list[str]] = {}
    for t, k in candidates:
        by_table.setdefault(t, []).append(k)
    return reduce(DataFrame.unionByName,
                  [_stacked(tables[t], t, ks) for t, ks in by_table.items()])


def key_cardinality(tables: dict[str, DataFrame], candidates=CANDIDATE_KEYS,
                    limit: int = 100) -> DataFrame:
    """Exact profile per candidate: partitions, null or empty rows, largest, over the limit."""
    per_value = _candidates(tables, candidates).groupBy("table_name", "key", "value").agg(
        F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("table_name", "key").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.coalesce(F.sum(F.when(F.col("value") == _NULL_FOLDER, F.col("n"))), F.lit(0))
        .cast("bigint").alias("null_rows"),
        F.max("n").alias("largest"),
    ).withColumn("over_100", F.col("partitions") > limit)


def approx_key_cardinality(tables: dict[str, DataFrame], candidates=CANDIDATE_KEYS,
                           limit: int = 100, rsd: float = 0.01) -> DataFrame:
    """Estimated partitions per candidate from a HyperLogLog sketch, in one pass per table.

    The sketch is a few kilobytes per candidate whatever the data size, so the only
    shuffle carries one small buffer per task and candidate.
    """
    return (
        _candidates(tables, candidates)
        .groupBy("table_name", "key")
        .agg(F.approx_count_distinct("value", rsd).cast("double").alias("partitions_estimate"))
        .withColumn("over_100", F.col("partitions_estimate") > limit)
    )


def folder_names(tables: dict[str, DataFrame], keys: list[tuple[str, str]]) -> DataFrame:
    """Per key and distinct raw value: the partition folder name and the rows it holds."""
    parts = [
        tables[t].groupBy(F.col(k).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(k).alias("key"), "value",
                partition_folder_name(k, F.col("value")).alias("folder"), "rows")
        for t, k in keys
    ]
    return reduce(DataFrame.unionByName, parts)


def file_report(spark: SparkSession, path: str, key: str, schema=None) -> DataFrame:
    """Per partition folder of a written dataset: data files, their bytes, and rows.

    Built from the scan's file metadata, so it is one distributed pass over the dataset.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    per_file = (
        df.select(F.col(key).cast("string").alias("part_value"),
                  F.col("_metadata.file_path").alias("file"),
                  F.col("_metadata.file_size").alias("size"))
        .groupBy("part_value", "file")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size"))
    )
    return per_file.groupBy("part_value").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").cast("bigint").alias("bytes"),
        F.sum("rows").cast("bigint").alias("rows"),
    )


# Query entry points over a folder of Parquet tables.

def _profile_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, tables_dir, t) for t in {t for t, _ in CANDIDATE_KEYS}}


def partition_key_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact partition profile of every candidate key."""
    return key_cardinality(_profile_tables(spark, tables_dir))


def approx_partition_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated partition count of every candidate key."""
    return approx_key_cardinality(_profile_tables(spark, tables_dir))


def partition_folder_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder names of every distinct instructor and year_month value."""
    tables = {t: read_table(spark, tables_dir, t) for t in ("enrollments", "division_changes")}
    return folder_names(tables, [("enrollments", "instructor"),
                                 ("division_changes", "year_month")])


def partition_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write enrollments partitioned by instructor, then report files, bytes and rows."""
    enrollments = read_table(spark, tables_dir, "enrollments")
    target = work_dir(spark, "enrollments_by_instructor")
    write_partitioned(enrollments, target, "instructor")
    return file_report(spark, target, "instructor", schema=enrollments.schema)


def _candidate_sql(template: str) -> str:
    return "\nUNION ALL\n".join(template.format(t=t, k=k) for t, k in CANDIDATE_KEYS)


KEY_CARDINALITY_SQL = """
WITH v AS ({stack})
SELECT table_name, key, count(*) AS partitions,
       CAST(coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS null_rows,
       max(n) AS largest, count(*) > 100 AS over_100
FROM (SELECT table_name, key, value, count(*) AS n FROM v GROUP BY ALL) GROUP BY ALL
""".format(stack=_candidate_sql(
    "SELECT '{t}' AS table_name, '{k}' AS key, nullif(CAST({k} AS VARCHAR), '') AS value FROM {t}"))

FOLDER_NAMES_SQL = """
WITH v AS (
  SELECT 'instructor' AS key, instructor AS value, count(*) AS rows FROM enrollments GROUP BY 2
  UNION ALL
  SELECT 'year_month', year_month, count(*) FROM division_changes GROUP BY 2)
SELECT key, value,
  key || '=' || CASE WHEN value IS NULL OR value = '' THEN '__HIVE_DEFAULT_PARTITION__'
  ELSE array_to_string(list_transform(string_split(value, ''), lambda c:
       CASE WHEN ord(c) < 32 OR ord(c) = 127 OR c IN ('"', '#', '%', '''', '*', '/', ':', '=',
                                                    '?', '\\', '{', '[', ']', '^')
            THEN '%' || lpad(upper(to_hex(ord(c))), 2, '0') ELSE c END), '') END AS folder,
  rows
FROM v
"""

ROWS_PER_INSTRUCTOR_FOLDER_SQL = """
SELECT nullif(instructor, '') AS part_value, count(*) AS rows FROM enrollments GROUP BY 1
"""
