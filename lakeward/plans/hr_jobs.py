"""The HR warehouse rewrite jobs.

Two source tables are rewritten each run: the company dimension partitioned by
``companycode`` and the monthly division-change lookup partitioned by ``year_month``. The
overwrite job replaces the previous output; the snapshot job adds a dated copy per run.
Both then register the written tables in the catalog.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators.partitioning import (
    SNAPSHOT_COLUMN, check_snapshot, check_target, run_date_text, snapshot_path, validate_partition_key,
    write_partitioned, write_snapshot,
)
from lakeward.plans.register import REGISTER_SCHEMA, register_dataset, register_day
from lakeward.session import unique_name, work_dir
from lakeward.sources.catalog import attach_parquet_tables, qualified, scan_table


@dataclass(frozen=True)
class SourceTable:
    database: str
    table: str
    key: str


# The two HR sources, the databases they are catalogued in, and their partition keys.
HR_SOURCES = (
    SourceTable("hr_core", "dimcompany", "companycode"),
    SourceTable("hr_staging", "division_changes", "year_month"),
)


def attach_hr_sources(spark: SparkSession, tables_dir: str) -> tuple[SourceTable, ...]:
    """Catalogue the HR source tables found in ``tables_dir`` under their databases."""
    for s in HR_SOURCES:
        attach_parquet_tables(spark, tables_dir, s.database, [s.table])
    return HR_SOURCES


def _validated(spark: SparkSession, sources, check) -> list[tuple[SourceTable, DataFrame, str]]:
    """Every source with its exact key, after ``check`` has refused none of them."""
    out = []
    for s in sources:
        df = scan_table(spark, s.database, s.table)
        check(s, df)
        out.append((s, df, validate_partition_key(df, s.key)))
    return out


def _each(checked, work) -> None:
    """Run ``work`` for every validated source as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=max(1, len(checked))) as pool:
        for f in [pool.submit(work, *item) for item in checked]:
            f.result()


def run_overwrite(spark: SparkSession, sources, root: str, database: str) -> DataFrame:
    """Rewrite each source to ``<root>/<table>/`` by its key and register the results.

    Every source is validated before anything is written; the tables are then written as
    concurrent jobs.
    """
    checked = _validated(spark, sources, lambda s, df: check_target(
        spark, df, f"{root.rstrip('/')}/{s.table}", allow_dated=False, key=validate_partition_key(df, s.key)))
    _each(checked, lambda s, df, key: write_partitioned(df, f"{root.rstrip('/')}/{s.table}", key))
    rows = [register_dataset(spark, f"{root.rstrip('/')}/{s.table}", database, s.table,
                             hint=df.schema, written_schema=df.schema)
            for s, df, _ in checked]
    return spark.createDataFrame(rows, REGISTER_SCHEMA)


def run_snapshot(spark: SparkSession, sources, root: str, database: str,
                 run_date: dt.date | str | None = None) -> DataFrame:
    """Write each source as the day's snapshot under ``<root>/<table>/date=<day>/``.

    The run date is taken once for the whole run, every source is validated before anything
    is written, and the tables are written as concurrent jobs. The day is then added to the
    registered tables, which are partitioned by (date, key), with every day visible.
    """
    day = run_date_text(run_date)
    checked = _validated(spark, sources, lambda s, df: check_snapshot(df, root, s.table, s.key, day))
    _each(checked, lambda s, df, key: write_snapshot(df, root, s.table, key, day))
    rows = [register_day(spark, snapshot_path(root, s.table, day), database, s.table, df.schema)
            for s, df, _ in checked]
    return spark.createDataFrame(rows, REGISTER_SCHEMA)


def rows_per_partition(spark: SparkSession, database: str, sources,
                       dated: bool) -> DataFrame:
    """Registered tables read back: rows per (table, [snapshot date,] key value)."""
    parts = []
    for s in sources:
        t = spark.table(qualified(database, s.table))
        key = next(c for c in t.columns if c.lower() == s.key.lower())
        cols = [F.lit(s.table).alias("table_name")]
        if dated:
            cols.append(F.col(SNAPSHOT_COLUMN).alias("snapshot_date"))
        cols.append(F.col(key).cast("string").alias("part_value"))
        group = [c for c in ["table_name", "snapshot_date", "part_value"] if dated or c != "snapshot_date"]
        parts.append(t.select(*cols).groupBy(*group).agg(F.count(F.lit(1)).alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hr_overwrite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite job over the HR tables in ``tables_dir``; rows per table and key value."""
    sources = attach_hr_sources(spark, tables_dir)
    root = work_dir(spark, "hr_overwrite")
    database = unique_name("hr_curated")
    run_overwrite(spark, sources, root, database)
    return rows_per_partition(spark, database, sources, dated=False)


def hr_dated_snapshot_job(spark: SparkSession, tables_dir: str,
                          run_date: dt.date | str | None = None) -> DataFrame:
    """Daily snapshot job over the HR tables; rows per table, day and key value."""
    sources = attach_hr_sources(spark, tables_dir)
    root = work_dir(spark, "hr_snapshot")
    database = unique_name("hr_snapshots")
    run_snapshot(spark, sources, root, database, run_date)
    return rows_per_partition(spark, database, sources, dated=True)


ROWS_PER_KEY_VALUE_SQL = """
SELECT 'dimcompany' AS table_name, nullif(companycode, '') AS part_value, count(*) AS rows
FROM dimcompany GROUP BY 2
UNION ALL
SELECT 'division_changes', nullif(year_month, ''), count(*) FROM division_changes GROUP BY 2
"""

ROWS_PER_DAY_AND_KEY_VALUE_SQL = """
SELECT 'dimcompany' AS table_name, current_date AS snapshot_date,
       nullif(companycode, '') AS part_value, count(*) AS rows
FROM dimcompany GROUP BY 3
UNION ALL
SELECT 'division_changes', current_date, nullif(year_month, ''), count(*)
FROM division_changes GROUP BY 3
"""
