"""Exact row counts of catalog tables, one table or the whole catalog."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward import fs
from lakeward.sources.catalog import catalog_entries, qualified

COUNT_SCHEMA = T.StructType([
    T.StructField("tableName", T.StringType()),
    T.StructField("count", T.LongType()),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("table_schema", T.StringType()),
    T.StructField("tableName", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("error", T.StringType()),
])


def count_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """One row: the table's name (without database) and its exact row count.

    All-null and repeated rows count; an empty table gives 0. The plan is a column-free scan
    with a partial count per task and one final sum.
    """
    return (
        spark.table(qualified(database, table))
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        .select(F.lit(table).alias("tableName"), "count")
    )


def _count_one(spark: SparkSession, database: str, table: str) -> tuple:
    try:
        n = spark.table(qualified(database, table)).count()
        return (database, table, int(n), None)
    except Exception as exc:  # a broken table is reported, the run goes on
        return (database, table, None, f"{type(exc).__name__}: {str(exc).strip()}")


def count_tables(
    spark: SparkSession, tables: list[tuple[str, str]], parallelism: int = 8
) -> list[tuple]:
    """Count the given (database, table) pairs as concurrent Spark jobs.

    Each table is its own job, so one unreadable table gives an error row instead of failing
    the others. ``parallelism`` bounds how many jobs are submitted at once.
    """
    if not tables:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        return list(pool.map(lambda t: _count_one(spark, t[0], t[1]), tables))


def count_all_tables(
    spark: SparkSession, databases: list[str] | None = None, parallelism: int = 8
) -> DataFrame:
    """Row count of every table and permanent view in every database.

    One row per (table_schema, tableName); a table that cannot be read gets a null count and
    the error message. Only counts reach the driver.
    """
    entries = [(db, name) for db, name, _ in catalog_entries(spark, databases)]
    rows = count_tables(spark, entries, parallelism)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def write_count_report(report: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Store a count report as one CSV file with a header and every field quoted.

    The report has one row per table, so a single output task is the right size.
    """
    (
        report.coalesce(1).write.mode(mode)
        .option("header", True).option("quoteAll", True)
        .csv(path)
    )
    return path


def read_count_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report written by :func:`write_count_report`, counts parsed as integers."""
    df = spark.read.option("header", True).csv(path)
    cols = [F.col(c) for c in df.columns]
    out = df.select(*[c.cast("bigint").alias("count") if n == "count" else c
                      for c, n in zip(cols, df.columns)])
    return out


def count_all_tables_resumable(
    spark: SparkSession, progress_dir: str, databases: list[str] | None = None,
    batch_size: int = 8, parallelism: int = 8, tables: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """Catalog-wide count that saves its progress after each batch of tables.

    Tables already saved with a count in ``progress_dir`` are kept; the others (absent, or
    saved with an error) are counted in batches, each batch saved as its own report part
    before the next starts. Rerunning after a stop therefore counts only what is missing
    and ends with the same report as an uninterrupted run; each table appears once.
    ``tables`` replaces the catalog listing with an explicit work list.
    """
    saved = read_progress(spark, progress_dir)
    done = {(r["table_schema"], r["tableName"]) for r in
            saved.where(F.col("count").isNotNull() & F.col("error").isNull())
            .select("table_schema", "tableName").collect()}
    work = tables if tables is not None else [
        (db, name) for db, name, _ in catalog_entries(spark, databases)]
    todo = [t for t in work if t not in done]
    existing = len([e for e in fs.list_dir(spark, progress_dir) if e.name.startswith("batch-")])
    for i in range(0, len(todo), batch_size):
        rows = count_tables(spark, todo[i:i + batch_size], parallelism)
        part = f"{progress_dir.rstrip('/')}/batch-{existing + i // batch_size:06d}"
        spark.createDataFrame(rows, REPORT_SCHEMA).coalesce(1).write.mode("overwrite") \
            .parquet(part)
    return latest_report(spark, progress_dir)


def read_progress(spark: SparkSession, progress_dir: str) -> DataFrame:
    parts = sorted(e.path for e in fs.list_dir(spark, progress_dir)
                   if e.is_dir and e.name.startswith("batch-"))
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).parquet(*parts).withColumn(
        "_part", F.col("_metadata.file_path"))


def latest_report(spark: SparkSession, progress_dir: str) -> DataFrame:
    """The saved report: per table, its latest saved result (a count wins over an error)."""
    saved = read_progress(spark, progress_dir)
    if "_part" not in saved.columns:
        return saved
    ranked = saved.groupBy("table_schema", "tableName").agg(
        F.max_by(F.struct("count", "error"),
                 F.struct(F.col("count").isNotNull(), F.col("_part"))).alias("r"))
    return ranked.select("table_schema", "tableName", F.col("r.count").alias("count"),
                         F.col("r.error").alias("error"))


CHANGE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("previous", T.LongType()),
    T.StructField("current", T.LongType()),
    T.StructField("delta", T.LongType()),
    T.StructField("status", T.StringType()),
])


def compare_count_reports(previous: DataFrame, current: DataFrame,
                          name: str = "tableName") -> DataFrame:
    """Per table in either report: both counts, the change, and new/gone/shrank/grew/same."""
    p = previous.select(F.col(name).alias("table_name"), F.col("count").alias("previous"))
    c = current.select(F.col(name).alias("table_name"), F.col("count").alias("current"))
    j = p.join(c, "table_name", "full_outer")
    delta = F.col("current") - F.col("previous")
    status = (
        F.when(F.col("previous").isNull(), "new")
        .when(F.col("current").isNull(), "gone")
        .when(delta < 0, "shrank").when(delta > 0, "grew").otherwise("same")
    )
    return j.select("table_name", "previous", "current", delta.alias("delta"),
                    status.alias("status"))
