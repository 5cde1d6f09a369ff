"""Catalog access: scanning tables by database and name, listing what the catalog holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeward.session import table_path

SYSTEM_DATABASES = ("information_schema",)


def quote_ident(name: str) -> str:
    """Quote one identifier so keyword-like or odd names resolve literally."""
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    return f"{quote_ident(database)}.{quote_ident(table)}"


def scan_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Every row and column of catalog table ``database.table``, in table column order.

    The scan is lazy: filters and projections applied later reach the Parquet reader, and a
    count reads no columns at all.
    """
    return spark.table(qualified(database, table))


def attach_parquet_tables(
    spark: SparkSession, tables_dir: str, database: str, names: list[str],
    as_names: dict[str, str] | None = None,
) -> list[str]:
    """Register existing ``<tables_dir>/<name>.parquet`` datasets as external catalog tables.

    Existing definitions of the same names are replaced; the data files are only referenced,
    never copied or changed.
    """
    as_names = as_names or {}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}")
    registered = []
    for name in names:
        target = as_names.get(name, name)
        q = qualified(database, target)
        spark.sql(f"DROP TABLE IF EXISTS {q}")
        loc = table_path(tables_dir, name).replace("'", "\\'")
        spark.sql(f"CREATE TABLE {q} USING parquet LOCATION '{loc}'")
        registered.append(target)
    return registered


def list_databases(spark: SparkSession) -> list[str]:
    return [r[0] for r in spark.sql("SHOW DATABASES").collect()]


def catalog_entries(
    spark: SparkSession, databases: list[str] | None = None
) -> list[tuple[str, str, str]]:
    """(database, name, 'TABLE' or 'VIEW') for every table and permanent view.

    All entries are listed, not one page; temporary views and system databases are left out.
    Only names travel to the driver.
    """
    dbs = databases if databases is not None else list_databases(spark)
    out: list[tuple[str, str, str]] = []
    for db in dbs:
        if db.lower() in SYSTEM_DATABASES:
            continue
        qdb = quote_ident(db)
        views = {
            r["viewName"] for r in spark.sql(f"SHOW VIEWS IN {qdb}").collect()
            if not r["isTemporary"]
        }
        for r in spark.sql(f"SHOW TABLES IN {qdb}").collect():
            if r["isTemporary"]:
                continue
            name = r["tableName"]
            out.append((db, name, "VIEW" if name in views else "TABLE"))
    return sorted(out)


CATALOG_LISTING_SCHEMA = T.StructType([
    T.StructField("table_schema", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("table_type", T.StringType()),
])


def catalog_table_listing(spark: SparkSession, databases: list[str] | None = None) -> DataFrame:
    """The catalog as a relation: one row per table or permanent view."""
    return spark.createDataFrame(catalog_entries(spark, databases), CATALOG_LISTING_SCHEMA)
