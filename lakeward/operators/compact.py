"""Compaction: rewrite a dataset stored as many files into a chosen number of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward import fs
from lakeward.operators.partitioning import check_target


class TargetExists(FileExistsError):
    """The compaction target already holds data and overwrite was not asked for."""


def compact_to_parquet(df: DataFrame, path: str, files: int = 1,
                       mode: str = "errorifexists") -> str:
    """Write ``df`` to ``path`` as exactly ``files`` Parquet files, rows unchanged.

    A round-robin repartition (not ``coalesce``) keeps the read of the input parallel; only
    the final write runs as ``files`` tasks. An existing target is refused unless
    ``mode="overwrite"``, and one that overlaps the source always is.
    """
    spark = df.sparkSession
    if mode != "overwrite" and fs.exists(spark, path):
        raise TargetExists(f"compaction target {path} already exists")
    check_target(spark, df, path)
    df.repartition(files).write.mode("overwrite" if mode == "overwrite" else "errorifexists") \
        .parquet(path)
    return path


def files_for(spark: SparkSession, path: str, file_bytes: int = 128 << 20) -> int:
    """How many files of about ``file_bytes`` the dataset at ``path`` fills."""
    return max(1, round(sum(f.length for f in fs.data_files(spark, path)) / file_bytes))


def parquet_file_count(spark: SparkSession, path: str) -> int:
    """Number of visible Parquet data files below ``path``."""
    return sum(1 for f in fs.data_files(spark, path) if f.name.endswith(".parquet"))
