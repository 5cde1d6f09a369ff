"""Catalog jobs over the lake's source tables: scans by name, exact counts, the catalog
listing and the catalog-wide row-count report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward.operators.counts import (
    count_all_tables, count_table, read_count_report, write_count_report,
)
from lakeward.session import work_dir
from lakeward.sources.catalog import attach_parquet_tables, catalog_table_listing, scan_table

LAKE_DATABASE = "lake"
# The lake's own source tables, catalogued together in one database.
LAKE_TABLES = ("dimcompany", "division_changes", "enrollments", "product_puts",
               "bucket_objects", "partition_specs")


def attach_lake_tables(spark: SparkSession, tables_dir: str,
                       database: str = LAKE_DATABASE) -> list[str]:
    """Catalogue the six lake tables of ``tables_dir`` in ``database``."""
    return attach_parquet_tables(spark, tables_dir, database, list(LAKE_TABLES))


def scan_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the company dimension, read through the catalog."""
    attach_lake_tables(spark, tables_dir)
    return scan_table(spark, LAKE_DATABASE, "dimcompany")


def count_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row count of the product puts table, labelled with its name."""
    attach_lake_tables(spark, tables_dir)
    return count_table(spark, LAKE_DATABASE, "product_puts")


def catalog_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table and permanent view in the catalog, the count job's work list."""
    attach_lake_tables(spark, tables_dir)
    return catalog_table_listing(spark)


def catalog_row_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every table and view of the catalog, store the report as CSV, return it."""
    attach_lake_tables(spark, tables_dir)
    report = count_all_tables(spark)
    write_count_report(report, work_dir(spark, "row_count_report"))
    return report


def write_count_report_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of two tables stored as a quoted CSV report and read back."""
    attach_lake_tables(spark, tables_dir)
    counts = count_table(spark, LAKE_DATABASE, "dimcompany").unionByName(
        count_table(spark, LAKE_DATABASE, "enrollments"))
    path = write_count_report(counts, work_dir(spark, "count_report"))
    return read_count_report(spark, path)


SCAN_DIMCOMPANY_SQL = "SELECT * FROM dimcompany"
COUNT_PRODUCT_PUTS_SQL = "SELECT 'product_puts' AS tableName, count(*) AS count FROM product_puts"
TWO_TABLE_COUNTS_SQL = """
SELECT 'dimcompany' AS tableName, count(*) AS count FROM dimcompany
UNION ALL SELECT 'enrollments', count(*) FROM enrollments
"""
